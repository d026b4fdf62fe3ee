"""Rating jobs: pre-game Elo ratings, their per-game changes, weekly standings and each season's final ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginline.operators import ratings
from marginline.plans.inputs import PlayTables


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlayTables(spark, data_dir)
    rated = ratings.elo_ratings(t.games)
    outcome = t.games.select("game_id", "point_differential")
    return ratings.rating_changes(rated.join(outcome, "game_id"))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both teams' pre-game ratings for every game, reset each season."""
    return ratings.elo_ratings(PlayTables(spark, data_dir).games)


def elo_rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game: outcome, expected home score, rating change and both post-game ratings."""
    return _changes(spark, data_dir).select(
        "game_id", "outcome", "expected_home", "delta", "home_elo_after", "away_elo_after"
    )


def season_final_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's rating after its last game of each season, with its number of games."""
    return ratings.season_final_ratings(_changes(spark, data_dir))


def rating_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and week, every team's current rating and rank."""
    return ratings.rating_leaderboard(_changes(spark, data_dir))
