"""Pre-game form jobs: trailing means, weighted trailing rates, momentum ratios and the basic model input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginline.functions.expressions import json_number
from marginline.operators import series
from marginline.operators.catalogue import form_values
from marginline.operators.sides import wide_name
from marginline.operators.trailing import Trailing, trailing_means, trailing_specs
from marginline.plans.box_score import _DRIVE_SECONDS, _DRIVES, _HEADER, _POSSESSION, _TEAM_GAMES
from marginline.plans.inputs import PlayTables
from marginline.sources.tables import scan_table

BASIC_VALUES = ["points", "off_pass_yards_tot", "off_rush_yards_tot", "margin"]


def basic_rows(tables: PlayTables) -> DataFrame:
    """Per team and game, the values of the basic form table."""
    return tables.team_stats(["off_pass_yards_tot", "off_rush_yards_tot"], []).select(
        "game_id", "team", "side", "season", "week", *BASIC_VALUES
    )


def basic_form(rows: DataFrame, counted: str | None = None) -> DataFrame:
    """Both teams' five-game trailing means per game, looking back only on games that ``counted`` marks, if given."""
    values = {v: None for v in BASIC_VALUES}
    rolled = series.team_trailing(rows, values, widths=(5,), keep=["game_id", "team", "side"], counted=counted)
    return series.pair_sides(
        rolled, {f"{v}_5w_avg": {s: f"{wide_name(v, s)}_5w_avg" for s in ("home", "away")} for v in BASIC_VALUES}
    )


def pregame_form_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Going into each game, both teams' five-game trailing means of points, passing and rushing yards and margin."""
    t = PlayTables(spark, data_dir)
    paired = basic_form(basic_rows(t))
    games = t.games.select("game_id", "season", "week", "point_differential")
    return games.join(paired, "game_id", "left").select(
        "game_id", "season", "week", "point_differential",
        "home_score_5w_avg", "away_score_5w_avg",
        "off_pass_yards_tot_home_5w_avg", "off_pass_yards_tot_away_5w_avg",
        "off_rush_yards_tot_home_5w_avg", "off_rush_yards_tot_away_5w_avg",
        "home_point_differential_5w_avg", "away_point_differential_5w_avg",
    )


TEAM_MEAN_VALUES = ["points", "off_pass_yards_tot", "off_rush_yards_tot", "total_drives", "total_time_pos"]


def trailing_team_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and game, plain means of five game totals over the previous five and three games."""
    rows = PlayTables(spark, data_dir).team_stats(["off_pass_yards_tot", "off_rush_yards_tot", "total_drives", "total_time_pos"], [])
    return series.team_trailing(rows, {v: None for v in TEAM_MEAN_VALUES})


def trailing_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and game, the mean signed margin over the previous five and three games."""
    rows = PlayTables(spark, data_dir).team_games
    return series.team_trailing(rows, {"margin": None})


WEIGHTED_RATES = {
    "off_pass_yards_drive_avg": "total_drives",
    "off_rush_yards_drive_avg": "total_drives",
    "yac_drive_avg": "total_drives",
}


def weighted_trailing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and game, drive-weighted trailing means of per-drive rates over the previous five and three games."""
    rows = PlayTables(spark, data_dir).team_stats(sorted(set(WEIGHTED_RATES) | set(WEIGHTED_RATES.values())), [])
    return series.team_trailing(rows, WEIGHTED_RATES)


def momentum_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and game, the three-game mean over the five-game mean of points, passing and rushing yards."""
    means = trailing_team_means(spark, data_dir)
    return series.ratios(means, ["points", "off_pass_yards_tot", "off_rush_yards_tot"], keep=["game_id", "team"])


def form_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trailing mean of the metric catalogue, own and allowed, for both widths, per team and game."""
    rows = PlayTables(spark, data_dir, stored=True).team_stats()
    return series.team_trailing(rows, form_values(), keep=["game_id", "team", "side", "season", "week"])


def stack_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-team trailing-margin blocks concatenated by column name, keeping every row.

    The blocks are the home and the away rows of one trailing-margin result.
    """
    rows = PlayTables(spark, data_dir).team_games
    margins = series.team_trailing(rows, {"margin": None}, keep=["game_id", "team", "side"])
    return series.stack_blocks(*[margins.filter(F.col("side") == s).drop("side") for s in ("home", "away")])


def _event_order() -> list:
    return [F.col("ts").asc_nulls_first(), F.col("event_id"), F.col("value")]


def _event_block() -> list:
    return [F.to_date("ts")]


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "events").filter(F.col("user_id").isNotNull()).distinct()


def events_trailing_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's mean value over its user's previous five and three events."""
    specs = trailing_specs({"value": None}, (5, 3), suffix="{n}_avg")
    return trailing_means(
        _events(spark, data_dir), ["user_id"], _event_order(), specs, block=_event_block(),
        keep=["event_id", "user_id", "ts", "value"],
    )


def events_weighted_trailing_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's value averaged over its user's previous events, weighted by the ``k`` property."""
    ev = _events(spark, data_dir).withColumn("k", json_number("props", "k"))
    specs = [Trailing(f"wvalue_{n}_avg", "value", n, "k") for n in (5, 3)]
    return trailing_means(
        ev, ["user_id"], _event_order(), specs, block=_event_block(), keep=["event_id", "user_id", "ts", "value"],
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the form jobs; windows state the trailing frames directly.
# ---------------------------------------------------------------------------------------------


_SERIES = "PARTITION BY team ORDER BY season, week, game_id ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING"


def _trailing(x: str, n: int, out: str, series: str = _SERIES) -> str:
    w = series.format(n=n)
    return f"CASE WHEN COUNT({x}) OVER ({w}) = {n} THEN AVG({x}) OVER ({w}) END AS {out}"


def _weighted(x: str, k: str, n: int, out: str) -> str:
    w = _SERIES.format(n=n)
    return (f"CASE WHEN COUNT({x} * {k}) OVER ({w}) = {n} AND SUM({k}) OVER ({w}) <> 0 "
            f"THEN SUM({x} * {k}) OVER ({w}) / SUM({k}) OVER ({w}) END AS {out}")


_FORM_WITH = (
    "WITH p AS (SELECT DISTINCT * FROM plays), " + _POSSESSION + ", " + _DRIVES + ", " + _DRIVE_SECONDS
    + ", " + _HEADER + ", " + _TEAM_GAMES + """,
box AS (SELECT game_id, posteam AS team, SUM(pass_yards) AS off_pass_yards_tot, SUM(rush_yards) AS off_rush_yards_tot,
    COUNT(*) AS total_drives, SUM(pass_yards) / COUNT(*) AS off_pass_yards_drive_avg,
    SUM(rush_yards) / COUNT(*) AS off_rush_yards_drive_avg, SUM(yac) / COUNT(*) AS yac_drive_avg,
    CAST(COALESCE(SUM(drive_seconds), 0) AS BIGINT) AS total_time_pos
  FROM ds GROUP BY game_id, posteam),
rows AS (SELECT tg.*, box.off_pass_yards_tot, box.off_rush_yards_tot, box.total_drives, box.total_time_pos,
    box.off_pass_yards_drive_avg, box.off_rush_yards_drive_avg, box.yac_drive_avg
  FROM tg LEFT JOIN box USING (game_id, team))"""
)

TRAILING_TEAM_MEANS_SQL = _FORM_WITH + "\nSELECT game_id, team, " + ", ".join(
    _trailing(v, n, f"{v}_{n}w_avg") for v in TEAM_MEAN_VALUES for n in (5, 3)
) + " FROM rows"
TRAILING_MARGIN_SQL = _FORM_WITH + "\nSELECT game_id, team, " + ", ".join(
    _trailing("margin", n, f"margin_{n}w_avg") for n in (5, 3)
) + " FROM rows"
STACK_BLOCKS_SQL = TRAILING_MARGIN_SQL
WEIGHTED_TRAILING_RATES_SQL = _FORM_WITH + "\nSELECT game_id, team, " + ", ".join(
    _weighted(v, "total_drives", n, f"{v}_{n}w_avg") for v in WEIGHTED_RATES for n in (5, 3)
) + " FROM rows"
MOMENTUM_RATIOS_SQL = "WITH m AS (" + TRAILING_TEAM_MEANS_SQL + ")\nSELECT game_id, team, " + ", ".join(
    f"CASE WHEN {v}_5w_avg <> 0 THEN {v}_3w_avg / {v}_5w_avg END AS {v}_3w_avg_RATIO_{v}_5w_avg"
    for v in ("points", "off_pass_yards_tot", "off_rush_yards_tot")
) + " FROM m"
PREGAME_FORM_BASIC_SQL = _FORM_WITH + """,
rolled AS (SELECT game_id, side, """ + ", ".join(
    _trailing(v, 5, f"{v}_5") for v in ("points", "off_pass_yards_tot", "off_rush_yards_tot", "margin")
) + """ FROM rows)
SELECT g.game_id, g.season, g.week, g.point_differential,
  h.points_5 AS home_score_5w_avg, a.points_5 AS away_score_5w_avg,
  h.off_pass_yards_tot_5 AS off_pass_yards_tot_home_5w_avg, a.off_pass_yards_tot_5 AS off_pass_yards_tot_away_5w_avg,
  h.off_rush_yards_tot_5 AS off_rush_yards_tot_home_5w_avg, a.off_rush_yards_tot_5 AS off_rush_yards_tot_away_5w_avg,
  h.margin_5 AS home_point_differential_5w_avg, a.margin_5 AS away_point_differential_5w_avg
FROM hdr g LEFT JOIN rolled h ON h.game_id = g.game_id AND h.side = 'home'
LEFT JOIN rolled a ON a.game_id = g.game_id AND a.side = 'away'"""

_EVENT_SERIES = "PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id, value ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING"
_EVENTS = """e AS (SELECT event_id, user_id, ts, value,
    CASE WHEN isnan(value) THEN NULL ELSE value END AS v,
    CASE WHEN json_valid(props) AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'INTEGER')
         THEN CAST(json_extract(props, '$.k') AS DOUBLE) END AS k
  FROM (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL))"""
EVENTS_TRAILING_MEAN_SQL = f"WITH {_EVENTS} SELECT event_id, user_id, ts, value, " + ", ".join(
    _trailing("v", n, f"value_{n}_avg", _EVENT_SERIES) for n in (5, 3)
) + " FROM e"
EVENTS_WEIGHTED_TRAILING_MEAN_SQL = f"WITH {_EVENTS} SELECT event_id, user_id, ts, value, " + ", ".join(
    f"CASE WHEN COUNT(CASE WHEN isnan(k) THEN NULL ELSE v * k END) OVER ({_EVENT_SERIES.format(n=n)}) = {n} "
    f"AND SUM(k) OVER ({_EVENT_SERIES.format(n=n)}) <> 0 "
    f"THEN SUM(v * k) OVER ({_EVENT_SERIES.format(n=n)}) / SUM(k) OVER ({_EVENT_SERIES.format(n=n)}) END AS wvalue_{n}_avg"
    for n in (5, 3)
) + " FROM e"
