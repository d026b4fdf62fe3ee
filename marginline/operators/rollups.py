"""Play → drive → team-game and team-quarter roll-ups, and the one-row-per-game header.

Every roll-up here groups by a key that starts with ``game_id``. The play input is
hash-partitioned by ``game_id`` once (see ``sources.tables.distinct_plays``), so drives,
quarters, team-games and game headers are all computed without another shuffle of plays.
A drive counts wholly in one quarter: the quarter of its first play.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginline.functions.expressions import CLOCK_PATTERN, clock_seconds, first_non_null
from marginline.sources.schema import GAME_ATTRIBUTES
from marginline.sources.tables import first_values

QUARTERS = (1, 2, 3, 4, 5)

DRIVE_KEYS = ["game_id", "posteam", "fixed_drive"]

# Columns a drive roll-up needs from the play table.
DRIVE_INPUT_COLUMNS = [
    "game_id", "play_id", "posteam", "defteam", "fixed_drive", "qtr", "passing_yards", "rushing_yards",
    "yards_after_catch", "sack", "interception", "first_down_rush", "first_down_pass", "first_down_penalty",
    "drive_time_of_possession", "drive_play_count", "drive_first_downs",
]
HEADER_INPUT_COLUMNS = ["game_id", "play_id", *GAME_ATTRIBUTES, "result", "spread_line"]


def possession_plays(plays: DataFrame) -> DataFrame:
    """Plays with a team in possession: posteam neither NULL nor empty (no trimming or case folding)."""
    return plays.filter(F.col("posteam").isNotNull() & (F.col("posteam") != F.lit("")))


def drive_rollup(plays: DataFrame) -> DataFrame:
    """One row per (game_id, posteam, fixed_drive) from possession plays.

    Yardage, sacks, interceptions and first-down kinds are summed (NULL when all NULL).
    defteam, qtr, the clock text, play count and first-down count are drive attributes:
    each is the value of the drive's first play (by play_id) where it is not NULL.
    """
    return possession_plays(plays).groupBy(*DRIVE_KEYS).agg(
        first_non_null("defteam").alias("defteam"),
        first_non_null("qtr").alias("qtr"),
        F.sum("passing_yards").alias("pass_yards"),
        F.sum("rushing_yards").alias("rush_yards"),
        F.sum("yards_after_catch").alias("yac"),
        F.sum("sack").alias("sacks"),
        F.sum("interception").alias("ints"),
        F.sum("first_down_rush").alias("rush_first_downs"),
        F.sum("first_down_pass").alias("pass_first_downs"),
        F.sum("first_down_penalty").alias("penalty_first_downs"),
        first_non_null("drive_time_of_possession").alias("drive_time_of_possession"),
        first_non_null("drive_play_count").alias("drive_play_count"),
        first_non_null("drive_first_downs").alias("drive_first_downs"),
    )


def defense_drives(plays: DataFrame) -> DataFrame:
    """Drives faced, grouped by (game_id, defteam, fixed_drive); a NULL defteam is its own group."""
    return possession_plays(plays).groupBy("game_id", "defteam", "fixed_drive").agg(
        F.sum("sack").alias("sacks"), F.sum("interception").alias("ints")
    )


def drive_seconds(drives: DataFrame) -> DataFrame:
    """Each drive's clock text and its length in seconds (NULL when missing or malformed)."""
    return drives.select(
        *DRIVE_KEYS, "drive_time_of_possession",
        clock_seconds("drive_time_of_possession").alias("drive_seconds"),
    )


def game_header(plays: DataFrame) -> DataFrame:
    """One row per game: each attribute is its first non-NULL value by play_id.

    ``result`` is carried as ``point_differential``. Reads all distinct plays,
    possession or not.
    """
    return first_values(plays, [*GAME_ATTRIBUTES, "result", "spread_line"]).withColumnRenamed("result", "point_differential")


# ---------------------------------------------------------------------------------------------
# Team-game and team-quarter metrics. Each metric is an aggregate over drives, optionally
# restricted by a mask, so the same definitions serve own metrics, a quarter's metrics and the
# opponent's ("allowed") metrics in one pass.
# ---------------------------------------------------------------------------------------------


# Drive clock text to seconds, as SQL: 60 * M + SS for "M:SS", NULL when missing or malformed.
CLOCK_SECONDS_SQL = (
    "CASE WHEN drive_time_of_possession RLIKE '" + CLOCK_PATTERN.replace("\\", "\\\\") + "' THEN "
    "try_add(try_multiply(try_cast(regexp_extract(drive_time_of_possession, '"
    + CLOCK_PATTERN.replace("\\", "\\\\") + "', 1) AS INT), 60), "
    "try_cast(regexp_extract(drive_time_of_possession, '" + CLOCK_PATTERN.replace("\\", "\\\\") + "', 2) AS INT)) END"
)

# Every team metric is one aggregate over drives: (kind, drive column). Kinds:
#   sum        sum of the column, NULL when all are NULL
#   count      number of drives, NULL (not 0) when no drive matches the mask
#   per_drive  sum divided by the number of drives, drives with a NULL value included
#   avg        mean of the non-NULL values
#   time_total summed drive seconds, 0 when no drive has a readable clock
#   time_avg   mean drive seconds
GAME_METRIC_SPECS: dict[str, tuple[str, str | None]] = {
    "off_pass_yards_tot": ("sum", "pass_yards"),
    "off_rush_yards_tot": ("sum", "rush_yards"),
    "total_drives": ("count", None),
    "off_pass_yards_drive_avg": ("per_drive", "pass_yards"),
    "off_rush_yards_drive_avg": ("per_drive", "rush_yards"),
    "total_yac": ("sum", "yac"),
    "yac_drive_avg": ("per_drive", "yac"),
    "total_time_pos": ("time_total", None),
    "avg_drive_time_pos": ("time_avg", None),
    "total_plays": ("sum", "drive_play_count"),
    "avg_plays_per_drive": ("avg", "drive_play_count"),
    "total_sacks_allow": ("sum", "sacks"),
    "avg_sacks_allow_per_drive": ("avg", "sacks"),
    "total_ints_throw": ("sum", "ints"),
    "avg_ints_throw_per_drive": ("avg", "ints"),
    "first_down_tot": ("sum", "drive_first_downs"),
    "rush_conv_first_down_tot": ("sum", "rush_first_downs"),
    "pass_conv_first_down_tot": ("sum", "pass_first_downs"),
    "penalty_conv_first_down_tot": ("sum", "penalty_first_downs"),
    "first_down_tot_drive_avg": ("per_drive", "drive_first_downs"),
    "rush_conv_first_down_tot_drive_avg": ("per_drive", "rush_first_downs"),
    "pass_conv_first_down_tot_drive_avg": ("per_drive", "pass_first_downs"),
    "penalty_conv_first_down_tot_drive_avg": ("per_drive", "penalty_first_downs"),
}

# Per team-quarter metrics (names without the quarter suffix).
QUARTER_METRIC_SPECS: dict[str, tuple[str, str | None]] = {
    "off_passing_yards": ("sum", "pass_yards"),
    "off_rushing_yards": ("sum", "rush_yards"),
    "drive_count": ("count", None),
    "off_pass_yds_drive_avg": ("per_drive", "pass_yards"),
    "off_rush_yds_drive_avg": ("per_drive", "rush_yards"),
    "total_yac": ("sum", "yac"),
    "yac_drive_avg": ("per_drive", "yac"),
    "first_downs": ("sum", "drive_first_downs"),
    "rush_conversions_first_down": ("sum", "rush_first_downs"),
    "pass_conversions_first_down": ("sum", "pass_first_downs"),
    "penalty_conversions_first_down": ("sum", "penalty_first_downs"),
    "first_down_drive_avg": ("per_drive", "drive_first_downs"),
    "rush_conv_first_down_drive_avg": ("per_drive", "rush_first_downs"),
    "pass_conv_first_down_drive_avg": ("per_drive", "pass_first_downs"),
    "penalty_conv_first_down_drive_avg": ("per_drive", "penalty_first_downs"),
}

DEFENSE_METRIC_SPECS: dict[str, tuple[str, str | None]] = {
    "total_sacks": ("sum", "sacks"),
    "avg_sacks_per_drive": ("avg", "sacks"),
    "total_ints": ("sum", "ints"),
    "avg_ints_per_drive": ("avg", "ints"),
}


def metric_column(kind: str, source: str | None, mask: str | None = None) -> Column:
    """One aggregate over the drives selected by the SQL condition ``mask`` (all drives when None).

    Built as SQL text so that a box score of a hundred metrics is parsed in a handful of calls.
    """

    def m(x: str) -> str:
        return x if mask is None else f"CASE WHEN {mask} THEN {x} END"

    count = f"sum({m('1')})"
    if kind == "count":
        expr = count
    elif kind == "time_avg":
        expr = f"avg({m(CLOCK_SECONDS_SQL)})"
    elif kind == "time_total":
        # A sum of only unreadable clocks is 0 seconds, not NULL.
        expr = f"CASE WHEN {count} IS NOT NULL THEN CAST(coalesce(sum({m(CLOCK_SECONDS_SQL)}), 0) AS BIGINT) END"
    elif kind == "sum":
        expr = f"sum({m(source)})"
    elif kind == "avg":
        expr = f"avg({m(source)})"
    elif kind == "per_drive":
        expr = f"try_divide(sum({m(source)}), {count})"
    else:
        raise ValueError(kind)
    return F.expr(expr)


def _build(specs: dict[str, tuple[str, str | None]], names: Sequence[str] | None, mask: str | None):
    chosen = specs if names is None else {n: specs[n] for n in names}
    return {n: metric_column(kind, src, mask) for n, (kind, src) in chosen.items()}


def game_metrics(mask: str | None = None, names: Sequence[str] | None = None) -> dict[str, Column]:
    """Per team-game totals and rates over the drives selected by ``mask`` (only ``names`` if given)."""
    return _build(GAME_METRIC_SPECS, names, mask)


def quarter_metrics(mask: str | None = None, names: Sequence[str] | None = None) -> dict[str, Column]:
    """Per team-quarter values over the drives selected by ``mask`` (names without the quarter)."""
    return _build(QUARTER_METRIC_SPECS, names, mask)


def defense_metrics(mask: str | None = None, names: Sequence[str] | None = None) -> dict[str, Column]:
    return _build(DEFENSE_METRIC_SPECS, names, mask)


def quarter_pivot_names(names: Sequence[str], quarters: Sequence[int] = QUARTERS) -> list[str]:
    return [f"{name}_qtr_{q}" for name in names for q in quarters]


def quarter_pivot_metrics(
    names: Sequence[str], quarters: Sequence[int] = QUARTERS, mask: str | None = None
) -> dict[str, Column]:
    """``<metric>_qtr_<q>`` for each metric and quarter: a conditional aggregate per quarter.

    Quarters are passed explicitly, so the output schema never depends on the data.
    """
    out: dict[str, Column] = {}
    for name in names:
        kind, src = QUARTER_METRIC_SPECS[name]
        for q in quarters:
            qmask = f"qtr = {int(q)}"
            out[f"{name}_qtr_{q}"] = metric_column(kind, src, qmask if mask is None else f"({mask}) AND {qmask}")
    return out


def _by_team(drives: DataFrame, metrics: dict[str, Column], extra_keys: Sequence[str] = ()) -> DataFrame:
    return (
        drives.withColumnRenamed("posteam", "team")
        .groupBy("game_id", "team", *extra_keys)
        .agg(*[c.alias(n) for n, c in metrics.items()])
    )


def team_yards(drives: DataFrame) -> DataFrame:
    names = ["off_pass_yards_tot", "off_rush_yards_tot", "total_drives",
             "off_pass_yards_drive_avg", "off_rush_yards_drive_avg"]
    return _by_team(drives, game_metrics(names=names))


def team_quarter_yards(drives: DataFrame) -> DataFrame:
    names = ["off_passing_yards", "off_rushing_yards", "drive_count",
             "off_pass_yds_drive_avg", "off_rush_yds_drive_avg"]
    return _by_team(drives, quarter_metrics(names=names), ["qtr"])


def team_yac(drives: DataFrame) -> DataFrame:
    return _by_team(drives, game_metrics(names=["total_yac", "yac_drive_avg"]))


def team_yac_by_quarter(drives: DataFrame) -> DataFrame:
    return _by_team(drives, quarter_metrics(names=["total_yac", "yac_drive_avg"]), ["qtr"])


def time_of_possession(drives: DataFrame) -> DataFrame:
    return _by_team(drives, game_metrics(names=["total_time_pos", "avg_drive_time_pos"]))


def play_counts(drives: DataFrame) -> DataFrame:
    return _by_team(drives, game_metrics(names=["total_plays", "avg_plays_per_drive"]))


def offense_sacks_ints(drives: DataFrame) -> DataFrame:
    names = ["total_sacks_allow", "avg_sacks_allow_per_drive", "total_ints_throw", "avg_ints_throw_per_drive"]
    return _by_team(drives, game_metrics(names=names))


def defense_sacks_ints(def_drives: DataFrame) -> DataFrame:
    """Per (game_id, defending team): sacks and interceptions made, in total and per drive faced."""
    return (
        def_drives.withColumnRenamed("defteam", "team")
        .groupBy("game_id", "team")
        .agg(*[c.alias(n) for n, c in defense_metrics().items()])
    )


def first_downs(drives: DataFrame) -> DataFrame:
    names = ["first_down_tot", "rush_conv_first_down_tot", "pass_conv_first_down_tot", "penalty_conv_first_down_tot",
             "first_down_tot_drive_avg", "rush_conv_first_down_tot_drive_avg", "pass_conv_first_down_tot_drive_avg",
             "penalty_conv_first_down_tot_drive_avg"]
    return _by_team(drives, game_metrics(names=names))


def first_downs_by_quarter(drives: DataFrame) -> DataFrame:
    names = ["first_downs", "rush_conversions_first_down", "pass_conversions_first_down",
             "penalty_conversions_first_down", "first_down_drive_avg", "rush_conv_first_down_drive_avg",
             "pass_conv_first_down_drive_avg", "penalty_conv_first_down_drive_avg"]
    return _by_team(drives, quarter_metrics(names=names), ["qtr"])


def quarter_pivot_yards(drives: DataFrame, quarters: Sequence[int] = QUARTERS) -> DataFrame:
    """One column per quarter for passing yards, rushing yards and drive count; absent quarters are NULL."""
    return _by_team(drives, quarter_pivot_metrics(["off_passing_yards", "off_rushing_yards", "drive_count"], quarters))


def distinct_teams(games: DataFrame) -> DataFrame:
    """Teams from the home-team column only (a team that never hosts is absent)."""
    return games.select(F.col("home_team").alias("team")).distinct()


def game_count(plays: DataFrame) -> DataFrame:
    """Number of distinct games in the play table (grouped by game_id first, so the distinct
    count combines map-side instead of gathering every key in one task)."""
    return plays.groupBy("game_id").count().agg(F.count("*").alias("games"))
