"""Table scans with declared schemas, and the de-duplicated play input shared by every play job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginline.functions.expressions import first_non_null
from marginline.sources.schema import SCHEMAS

TASK_PLAYS = 300_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Lazy Parquet scan of one named table with its declared schema.

    Passing ``columns`` prunes the scan: only those columns reach ``ReadSchema``.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def first_values(plays: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per game, each column's value in the play with the smallest play_id that has one.

    A game's plays mostly agree in such columns. Those that agree in all of them become one row before any value is picked:
    Spark counts such rows in a hash table, but would have to sort every play to pick text from it.
    """
    # Grouping by a number turns -0.0 into 0.0, so these columns are told apart by their text.
    numbers = [c for c, kind in plays.dtypes if c in columns and kind == "double"]
    keys = [F.col(c).cast("string").alias(f"_{c}") if c in numbers else c for c in columns]
    agreeing = plays.groupBy("game_id", *keys).agg(F.min("play_id").alias("play_id"), *[F.first(c).alias(c) for c in numbers])
    return agreeing.groupBy("game_id").agg(*[first_non_null(c).alias(c) for c in columns])


def distinct_plays(plays: DataFrame, partition_by_game: bool = True, task_plays: int = TASK_PLAYS) -> DataFrame:
    """One copy of each play.

    Rows equal in (game_id, play_id) are re-sent copies, so de-duplicating on that
    key is the same as whole-row DISTINCT but hashes two columns instead of all.
    The rows are hash-partitioned by game_id first: every later play roll-up groups
    by a key that starts with game_id (drive, team-game, quarter, game), so this one
    exchange serves them all and no second shuffle of play rows is needed. game_id
    is never skewed (a game has a bounded number of plays), unlike team keys.

    Every task sorts its plays in memory. Tables too large for one round of tasks are therefore counted first, and
    dealt so that a task gets ``task_plays`` on average.
    """
    if partition_by_game:
        tasks = -(-plays.count() // task_plays)
        many = tasks > plays.sparkSession.sparkContext.defaultParallelism
        plays = plays.repartition(tasks, "game_id") if many else plays.repartition("game_id")
    return plays.dropDuplicates(["game_id", "play_id"])


def play_input(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct plays, pruned to ``columns`` before the shuffle."""
    cols = list(columns) if columns else None
    if cols is not None:
        for key in ("game_id", "play_id"):
            if key not in cols:
                cols.insert(0, key)
    return distinct_plays(scan_table(spark, data_dir, "plays", cols))
