"""What a team's past games were known to hold at a later game's kickoff, when some of their plays came late."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginline.functions.expressions import nan_to_null
from marginline.operators.series import GAME_BLOCK, GAME_ORDER
from marginline.operators.trailing import POSITION, series_position


def known_means(
    team_games: DataFrame, kickoffs: DataFrame, plays: DataFrame, values: Mapping[str, str], width: int = 5
) -> DataFrame:
    """Means of a team's totals over its previous ``width`` games, as known at kickoff and as known now.

    ``kickoffs`` has game_id and kickoff of the games to look back from, ``plays`` distinct possession plays with feed_ts.
    ``values`` maps output names to play columns. Per game and side, ``<name>_known`` counts only plays published before
    the kickoff and ``<name>_final`` all of them. A total without any value is NULL, and so is a mean over one.

    Every play meets the at most ``width`` later games of its team inside the partition of its own game, and only totals
    are passed on, so neither a popular team nor the look-back multiplies what is shuffled.
    """
    placed = series_position(
        team_games.select("game_id", "team", "side", "season", "week"), ["team"], GAME_BLOCK, GAME_ORDER
    )
    back = F.sequence(F.col(POSITION) - width, F.col(POSITION) - 1)
    later = placed.join(kickoffs, "game_id").select(
        F.col("game_id").alias("later_game"), "side", "team", "kickoff", F.explode(back).alias(POSITION)
    )
    looks = later.join(placed.select("team", POSITION, "game_id"), ["team", POSITION])
    seen = plays.withColumnRenamed("posteam", "team").join(looks, ["game_id", "team"])
    in_time = F.col("feed_ts") < F.col("kickoff")
    totals = seen.groupBy("game_id", "team", "later_game", "side").agg(*[
        nan_to_null(F.sum(F.when(condition, F.col(c)))).alias(f"{name}_{state}")
        for name, c in values.items()
        for state, condition in (("known", in_time), ("final", F.lit(True)))
    ])
    means = [
        F.when(F.count(f"{name}_{state}") == width, F.avg(f"{name}_{state}")).alias(f"{name}_{state}")
        for name in values
        for state in ("known", "final")
    ]
    return totals.groupBy(F.col("later_game").alias("game_id"), "side").agg(*means)
