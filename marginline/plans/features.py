"""Feature-table jobs: the stored wide pre-game table, model input sets, selection and splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginline.operators import catalogue, features, ratings
from marginline.plans.box_score import HEADER_WITH
from marginline.plans.form import PREGAME_FORM_BASIC_SQL, pregame_form_basic
from marginline.plans.inputs import PlayTables
from marginline.session import work_dir
from marginline.sources.store import publish_version

SELECT_COLUMNS = [
    "game_id", "season", "week", "season_type", "home_team", "away_team", "home_score", "away_score",
    "point_differential", "spread_line",
]
TASK_INDICATORS = 5_000_000


def game_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All plays turned into one wide pre-game row per game (lazy, not stored)."""
    t = PlayTables(spark, data_dir, stored=True)
    rated = ratings.elo_ratings(t.games)
    return features.catalogue_game_features(t.games, t.team_stats(), rated)


def build_game_features(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Build the wide pre-game feature table, store it partitioned by season, and return the stored table."""
    dest = dest or work_dir(spark, "game-features")
    version = publish_version(game_feature_table(spark, data_dir), dest)
    return spark.read.parquet(version)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and side, how many games have each pre-game feature, with its mean and spread.

    A jump between seasons points to a change in the feed. Features are the metric catalogue's trailing means and
    momentum ratios, and the pre-game rating.
    """
    t = PlayTables(spark, data_dir, stored=True)
    values, ratios = catalogue.form_values(), catalogue.ratio_values()
    form = features.team_form(
        t.team_stats(), values, ratio_values=ratios, keep=["game_id", "side", "season"], least_divisor=1e-9
    )
    rated = ratings.elo_ratings(t.games).select("game_id", F.expr("stack(2, 'home', home_elo, 'away', away_elo) AS (side, elo)"))
    columns = {f"{v}_{n}w_avg": f"{v}_{n}w_avg" for v in values for n in features.WIDTHS}
    columns |= {f"{v}__ratio": f"{v}_3w_avg_RATIO_{v}_5w_avg" for v in ratios} | {"elo": "elo"}
    return features.summarise(form.join(rated, ["game_id", "side"], "left"), columns, ["season", "side"])


def select_games(spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None) -> DataFrame:
    """Regular-season games of the chosen seasons (default: every season present)."""
    games = PlayTables(spark, data_dir).games
    return features.select_games(games, seasons, "REG").select(*SELECT_COLUMNS)


def _default_split(games: DataFrame, train: Sequence[int] | None, test: Sequence[int] | None):
    if test is None:
        latest = features.latest_season(games)
        test = [] if latest is None else [latest]
    if train is None:
        train = [s for s in features.seasons_present(games) if not test or s < min(test)]
    return list(train), list(test)


def season_split(
    spark: SparkSession, data_dir: str, train: Sequence[int] | None = None, test: Sequence[int] | None = None
) -> DataFrame:
    """Regular-season games labelled 'train' or 'test' by season (default: latest season is the test set)."""
    games = features.select_games(PlayTables(spark, data_dir).games, None, "REG")
    train, test = _default_split(games, train, test)
    return features.season_split(games, train, test).select("game_id", "season", "split")


def basic_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first model's input: pre-game basic form rows of regular-season games."""
    rows = pregame_form_basic(spark, data_dir)
    types = PlayTables(spark, data_dir).games.select("game_id", "season_type")
    return rows.join(types, "game_id").filter(F.col("season_type") == F.lit("REG")).select(*rows.columns)


def holdout_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows as all basic model rows minus the training rows (seasons before the latest)."""
    all_rows = basic_feature_set(spark, data_dir)
    latest = features.latest_season(all_rows)
    train = all_rows.filter(F.col("season") < F.lit(latest)) if latest is not None else all_rows.limit(0)
    return features.holdout_except(all_rows, train)


def large_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuning model's input for regular-season games: key, label, 886 numeric features and 5 categories."""
    table = game_feature_table(spark, data_dir)
    return features.select_games(table, None, "REG").select(
        "game_id", "point_differential", *features.large_feature_columns(), *features.CATEGORY_COLUMNS
    )


def category_indicators(spark: SparkSession, data_dir: str, task_indicators: int = TASK_INDICATORS) -> DataFrame:
    """Regular-season games with a 0/1 column per coach, roof, surface and start-time level.

    Levels are learned from the training seasons (all but the latest); a level seen only in the
    test season gets no column, and its rows are 0 in every indicator of that category.

    Levels grow in number with the games, so games are dealt to as many tasks as the indicators call for. A game's header
    is small, and Spark would put all of them into a few tasks.
    """
    games = features.select_games(PlayTables(spark, data_dir, stored=True).games, None, "REG")
    train, _ = _default_split(games, None, None)
    levels = features.learn_levels(games.filter(F.col("season").isin(train)), features.CATEGORY_COLUMNS)
    base = games.select("game_id", "season", *features.CATEGORY_COLUMNS)
    tasks = 1 + base.count() * sum(map(len, levels.values())) // task_indicators
    return features.one_hot(base.repartition(tasks, "game_id"), levels)


# Reference SQL (DuckDB dialect) for the selection jobs.
SELECT_GAMES_SQL = f"{HEADER_WITH} SELECT {', '.join(SELECT_COLUMNS)} FROM hdr WHERE season_type = 'REG'"
SEASON_SPLIT_SQL = f"""{HEADER_WITH}, r AS (SELECT * FROM hdr WHERE season_type = 'REG')
SELECT game_id, season, CASE WHEN season = (SELECT MAX(season) FROM r) THEN 'test' ELSE 'train' END AS split FROM r"""
BASIC_FEATURE_SET_SQL = f"""WITH b AS ({PREGAME_FORM_BASIC_SQL}),
t AS ({HEADER_WITH} SELECT game_id, season_type FROM hdr)
SELECT b.* FROM b JOIN t USING (game_id) WHERE t.season_type = 'REG'"""
HOLDOUT_EXCEPT_SQL = f"""WITH a AS ({BASIC_FEATURE_SET_SQL})
SELECT * FROM a EXCEPT SELECT * FROM a WHERE season < (SELECT MAX(season) FROM a)"""
