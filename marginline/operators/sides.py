"""Home and away sides of a game.

Team statistics are aggregated per (game_id, team) from drives, which are already
hash-partitioned by ``game_id``, so the aggregation needs no exchange of its own. Sides are then
attached with small left joins at team-game grain (one row per team and game, a bounded number per
game), so a hot team never concentrates in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginline.operators.rollups import (
    GAME_METRIC_SPECS,
    QUARTERS,
    defense_sacks_ints,
    game_metrics,
    quarter_pivot_metrics,
    quarter_pivot_names,
)

SIDES = ("home", "away")
OTHER = {"home": "away", "away": "home"}

# Long-form metric name → base of the prefix-form wide name (``<side>_<base>``).
# Every other metric is named in suffix form (``<metric>_<side>``).
PREFIX_NAMES = {
    "points": "score",
    "total_yac": "yac",
    "yac_drive_avg": "yac_drive_avg",
    "total_plays": "total_plays",
    "avg_plays_per_drive": "plays_per_drive",
    "total_time_pos": "total_time_pos",
    "avg_drive_time_pos": "avg_drive_time_pos",
    "elo": "elo",
    "margin": "point_differential",
}

QUARTER_PIVOTED = [
    "off_passing_yards", "off_rushing_yards", "drive_count", "off_pass_yds_drive_avg", "off_rush_yds_drive_avg",
    "total_yac", "yac_drive_avg", "first_downs", "rush_conversions_first_down", "pass_conversions_first_down",
    "penalty_conversions_first_down", "first_down_drive_avg", "rush_conv_first_down_drive_avg",
    "pass_conv_first_down_drive_avg", "penalty_conv_first_down_drive_avg",
]


def wide_name(metric: str, side: str, allowed: bool = False) -> str:
    """Wide column name of a long-form metric for one side.

    ``allowed`` names what that side's defence allowed (the opponent's value).
    """
    if allowed:
        return f"{metric}_{side}_defense_allowed"
    if metric in PREFIX_NAMES:
        return f"{side}_{PREFIX_NAMES[metric]}"
    return f"{metric}_{side}"


def team_games(games: DataFrame) -> DataFrame:
    """Two rows per game, one from each team's own side, with points, points allowed and margin."""

    def side(s: str) -> Column:
        o = OTHER[s]
        return F.struct(
            F.col("game_id").alias("game_id"),
            F.col(f"{s}_team").alias("team"),
            F.lit(s).alias("side"),
            F.col(f"{o}_team").alias("opponent"),
            F.col("season").alias("season"),
            F.col("week").alias("week"),
            F.col(f"{s}_score").alias("points"),
            F.col(f"{o}_score").alias("points_allowed"),
            (F.col(f"{s}_score") - F.col(f"{o}_score")).alias("margin"),
        )

    return games.select(F.inline(F.array(side("home"), side("away"))))


def team_box(drives: DataFrame, names: Sequence[str] | None = None, quarters: Sequence[int] = QUARTERS) -> DataFrame:
    """Per (game_id, team) own offensive box score: game totals, per-drive rates and quarter pivots.

    Drives are hash-partitioned by game_id, which already clusters (game_id, team), so this
    aggregation adds no exchange of its own. ``names`` restricts the metrics (default: all).
    """
    names = list(names) if names is not None else box_score_names(quarters)
    game = [n for n in names if n in GAME_METRIC_SPECS]
    pivots: dict[str, list[int]] = {}
    for n in names:
        if n not in GAME_METRIC_SPECS:
            base, q = n.rsplit("_qtr_", 1)
            pivots.setdefault(base, []).append(int(q))
    metrics = game_metrics(names=game)
    for base, qs in pivots.items():
        metrics.update(quarter_pivot_metrics([base], qs))
    return drives.groupBy("game_id", F.col("posteam").alias("team")).agg(*[metrics[n].alias(n) for n in names])


def box_score_names(quarters: Sequence[int] = QUARTERS) -> list[str]:
    """Long-form names of every offensive team-game metric."""
    return list(GAME_METRIC_SPECS) + quarter_pivot_names(QUARTER_PIVOTED, quarters)


DEFENCE_NAMES = ["total_sacks", "avg_sacks_per_drive", "total_ints", "avg_ints_per_drive"]


def team_game_stats(
    games: DataFrame,
    drives: DataFrame,
    def_drives: DataFrame,
    names: Sequence[str] | None = None,
    allowed_names: Sequence[str] | None = None,
    quarters: Sequence[int] = QUARTERS,
) -> DataFrame:
    """The central long table: one row per team and game (two per game, from ``team_games``).

    Holds the team's own box score, its defensive sacks and interceptions, and the opponent's
    offensive box score as ``<metric>_allowed``. A game without statistics still has both rows,
    with NULL metrics. ``names`` and ``allowed_names`` restrict the own and allowed metrics.
    """
    own_names = list(names) if names is not None else box_score_names(quarters)
    opp_names = list(allowed_names) if allowed_names is not None else own_names
    box = team_box(drives, sorted(set(own_names) | set(opp_names)), quarters)
    return attach_stats(games, box, defense_sacks_ints(def_drives), own_names, opp_names, quarters)


def attach_stats(
    games: DataFrame,
    box: DataFrame,
    defence: DataFrame,
    names: Sequence[str] | None = None,
    allowed_names: Sequence[str] | None = None,
    quarters: Sequence[int] = QUARTERS,
) -> DataFrame:
    """``team_game_stats`` from statistics per team and game: offensive ones (``team_box``) and defensive ones."""
    own_names = list(names) if names is not None else box_score_names(quarters)
    opp_names = list(allowed_names) if allowed_names is not None else own_names
    own = box.select("game_id", "team", *own_names)
    opp = box.select(
        "game_id", F.col("team").alias("opponent"), *[F.col(n).alias(f"{n}_allowed") for n in opp_names]
    )
    return (
        team_games(games)
        .join(own, ["game_id", "team"], "left")
        .join(defence, ["game_id", "team"], "left")
        .join(opp, ["game_id", "opponent"], "left")
    )


GAME_BOX_METRICS = [
    "off_pass_yards_tot", "off_rush_yards_tot", "total_drives", "total_yac", "total_plays", "total_time_pos",
    "total_sacks", "total_ints", "first_down_tot",
]


def _side_join(games: DataFrame, stats: DataFrame, side: str, renames: dict[str, str]) -> DataFrame:
    s = stats.select(
        "game_id", F.col("team").alias(f"{side}_team"), *[F.col(c).alias(out) for c, out in renames.items()]
    )
    return games.join(s, ["game_id", f"{side}_team"], "left")


def game_box_score(
    games: DataFrame, drives: DataFrame, def_drives: DataFrame, metrics: Sequence[str] = GAME_BOX_METRICS
) -> DataFrame:
    """One row per game with each side's box score beside the other's, in wide names."""
    offence = [m for m in metrics if m not in DEFENCE_NAMES]
    defence = [m for m in metrics if m in DEFENCE_NAMES]
    box = team_box(drives, offence)
    de = defense_sacks_ints(def_drives)
    g = games.select("game_id", "home_team", "away_team")
    for s in SIDES:
        g = _side_join(g, box, s, {m: wide_name(m, s) for m in offence})
        g = _side_join(g, de, s, {m: wide_name(m, s) for m in defence})
    return g.select("game_id", *[wide_name(m, s) for s in SIDES for m in metrics])


YARDS_ALLOWED_METRICS = [
    "off_pass_yards_tot", "off_rush_yards_tot", "total_drives", "off_pass_yards_drive_avg", "off_rush_yards_drive_avg",
]
FIRST_DOWNS_ALLOWED_METRICS = [
    "first_down_tot", "rush_conv_first_down_tot", "pass_conv_first_down_tot", "penalty_conv_first_down_tot",
]


def allowed(games: DataFrame, drives: DataFrame, metrics: Sequence[str], source: str = "opponent") -> DataFrame:
    """Per game, what each side's defence allowed: the other side's offensive values.

    ``source="self"`` reads the side's own offence instead (a same-team variant kept for comparison).
    """
    box = team_box(drives, list(metrics))
    g = games.select("game_id", "home_team", "away_team")
    for s in SIDES:
        other = OTHER[s] if source == "opponent" else s
        g = _side_join(g, box, other, {m: wide_name(m, s, allowed=True) for m in metrics})
    return g.select("game_id", *[wide_name(m, s, allowed=True) for s in SIDES for m in metrics])


def yards_allowed(games: DataFrame, drives: DataFrame) -> DataFrame:
    return allowed(games, drives, YARDS_ALLOWED_METRICS)


def first_downs_allowed(games: DataFrame, drives: DataFrame, source: str = "opponent") -> DataFrame:
    return allowed(games, drives, FIRST_DOWNS_ALLOWED_METRICS, source)
