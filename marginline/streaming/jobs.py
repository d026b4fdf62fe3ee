"""Structured Streaming jobs: play ingest, live team totals and forecast upserts.

All three use ``foreachBatch`` with writes that are safe to repeat, so a micro-batch replayed
after a crash or restart (Spark replays the same files for the same batch id) never loses or
doubles a row:

* the play store is appended to after an anti-join against the rows it already holds, reading
  only the seasons present in the batch;
* live totals keep the distinct plays already counted and additive per-batch deltas, both
  partitioned by batch id and rewritten whole for a replayed batch;
* forecast upserts log, per batch, the best forecast of each (game, model), and now and then fold the
  log into a snapshot. The stored table is the best over the snapshot and what was logged since: taking the
  latest-issued forecast is associative and idempotent, so the merge can happen in any order and any
  number of times.

No state grows inside the streaming engine: what has been seen lives in Parquet tables that
are partitioned so a batch reads only the slice it can collide with.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginline.functions.expressions import nan_to_null
from marginline.sources.schema import FORECASTS, PLAYS
from marginline.sources.store import PLAY_KEY, current_version, publish_version

LOG = "log-"
SPAN_BATCHES = 50
FORECAST_COLUMNS = ["game_id", "model", "forecast_id", "issued_at", "predicted_margin"]
SEEN_SCHEMA = (
    "game_id string, play_id int, posteam string, passing_yards double, rushing_yards double, season int, batch_id long"
)
DELTA_SCHEMA = "game_id string, team string, pass_yards double, rush_yards double, plays long, batch_id long"


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None while it holds no file, as after a first batch without rows."""
    if not _exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def _possession():
    return F.col("posteam").isNotNull() & (F.col("posteam") != F.lit(""))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _batch_seasons(batch: DataFrame) -> list[int]:
    """Distinct seasons in one micro-batch (a handful of values)."""
    return [r["season"] for r in batch.select("season").distinct().collect()]


def _run(query_writer, trigger_once: bool):
    if trigger_once:
        q = query_writer.trigger(availableNow=True).start()
    else:
        q = query_writer.start()
    if trigger_once:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


# ---------------------------------------------------------------------------------------------
# Play ingest
# ---------------------------------------------------------------------------------------------


def append_new_plays(batch: DataFrame, store: str) -> None:
    """Append the batch's plays that the store does not hold yet, partitioned by season."""
    spark = batch.sparkSession
    rows = batch.dropDuplicates(PLAY_KEY)
    if _exists(spark, store):
        seasons = _batch_seasons(batch)
        held = spark.read.schema(PLAYS).parquet(store).filter(F.col("season").isin(seasons)).select("season", *PLAY_KEY)
        rows = rows.join(held.hint("merge"), ["season", *PLAY_KEY], "left_anti")
    rows.select(*PLAYS.fieldNames()).write.mode("append").partitionBy("season").parquet(store)


def stream_ingest_plays(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    files_per_batch: int = 1,
    trigger_once: bool = True,
):
    """Append play files arriving under ``source`` to the season-partitioned store at ``store``.

    The stream reads with the declared schema; progress is kept in ``checkpoint``, so a restart
    resumes with the first unprocessed file.
    """
    stream = spark.readStream.schema(PLAYS).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    writer = (
        stream.writeStream.foreachBatch(lambda df, _: append_new_plays(df, store))
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, trigger_once)


def read_play_store(spark: SparkSession, store: str) -> DataFrame:
    """The appended play store with the play table's column order."""
    return spark.read.schema(PLAYS).parquet(store).select(*PLAYS.fieldNames())


# ---------------------------------------------------------------------------------------------
# Live team totals
# ---------------------------------------------------------------------------------------------


def _dynamic_overwrite(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def update_team_totals(batch: DataFrame, batch_id: int, root: str) -> None:
    """Count the batch's not-yet-counted possession plays into per-(game, team) deltas.

    ``<root>/seen`` holds the counted plays by (season, batch_id); ``<root>/deltas`` the per-batch
    sums. Plays counted by this same batch id in an earlier attempt are ignored, and both outputs
    for the batch id are rewritten whole, so a replay gives the same result as one run.

    Counted plays are gathered by season before they are stored. Otherwise every task would add a file to every season,
    and later batches would have to open them all.
    """
    spark = batch.sparkSession
    seen_path, delta_path = f"{root}/seen", f"{root}/deltas"
    possession = batch.filter(_possession()).select("season", *PLAY_KEY, "posteam", "passing_yards", "rushing_yards")
    plays = possession.dropDuplicates(PLAY_KEY)
    counted = _stored(spark, seen_path)
    if counted is not None:
        seasons = _batch_seasons(possession)
        seen = (
            counted.filter(F.col("season").isin(seasons) & (F.col("batch_id") != F.lit(batch_id)))
            .select("season", *PLAY_KEY)
        )
        plays = plays.join(seen.hint("merge"), ["season", *PLAY_KEY], "left_anti")
    fresh = plays.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "season")
    _dynamic_overwrite(fresh, seen_path, ["season", "batch_id"])
    stored = spark.read.schema(SEEN_SCHEMA).parquet(seen_path).filter(F.col("batch_id") == F.lit(batch_id))
    deltas = stored.groupBy("batch_id", "game_id", F.col("posteam").alias("team")).agg(
        F.sum("passing_yards").alias("pass_yards"),
        F.sum("rushing_yards").alias("rush_yards"),
        F.count("*").alias("plays"),
    )
    _dynamic_overwrite(deltas, delta_path, ["batch_id"])


def stream_live_team_totals(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    files_per_batch: int = 1,
    trigger_once: bool = True,
):
    """Maintain per-(game, team) passing yards, rushing yards and play counts from streaming plays."""
    stream = spark.readStream.schema(PLAYS).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    writer = stream.writeStream.foreachBatch(lambda df, bid: update_team_totals(df, bid, root)).option(
        "checkpointLocation", checkpoint
    )
    return _run(writer, trigger_once)


def read_team_totals(spark: SparkSession, root: str) -> DataFrame:
    """Current totals: the sum of every batch's deltas (NULL sums stay NULL when all are NULL)."""
    deltas = _stored(spark, f"{root}/deltas")
    if deltas is None:
        deltas = spark.createDataFrame([], DELTA_SCHEMA)
    return (
        deltas.groupBy("game_id", "team")
        .agg(
            F.sum("pass_yards").alias("pass_yards"),
            F.sum("rush_yards").alias("rush_yards"),
            F.sum("plays").cast("long").alias("plays"),
        )
    )


# ---------------------------------------------------------------------------------------------
# Forecast upserts
# ---------------------------------------------------------------------------------------------


def _best():
    """The latest-issued forecast, ties to the larger id."""
    return F.max_by(F.struct("forecast_id", "issued_at", "predicted_margin"), F.struct("issued_at", "forecast_id"))


def _spans(spark: SparkSession, root: str) -> list[int]:
    """The numbers of the log's spans of batches, ascending."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(n.removeprefix(LOG)) for n in names if n.startswith(LOG))


def _forecast_state(spark: SparkSession, root: str) -> DataFrame:
    """The best forecast of each (game_id, model), from the latest snapshot and the spans logged after it."""
    try:
        snapshot = _stored(spark, current_version(spark, f"{root}/snapshot"))
    except FileNotFoundError:
        snapshot = None
    folded = -1 if snapshot is None else snapshot.agg(F.max("span")).first()[0]
    logs = [_stored(spark, f"{root}/{LOG}{span}") for span in _spans(spark, root) if span > folded]
    parts = [t.select(*FORECAST_COLUMNS) for t in (snapshot, *logs) if t is not None]
    known = reduce(DataFrame.union, parts, spark.createDataFrame([], FORECASTS).select(*FORECAST_COLUMNS))
    return known.groupBy("game_id", "model").agg(_best().alias("f")).select("game_id", "model", "f.*")


def log_best_forecasts(
    batch: DataFrame, batch_id: int, kickoffs: DataFrame, root: str, span_batches: int = SPAN_BATCHES
) -> None:
    """Log, for the batch, the best pre-kickoff forecast of each (game_id, model).

    Every ``span_batches`` batches the state so far becomes a new snapshot, so that a reader opens one snapshot and at most
    that many batches, however long the stream has run. A replayed batch rewrites its own part of the log. If it ends a
    span it also publishes that snapshot again; the earlier one stays readable until the new one is complete.
    """
    span = batch_id // span_batches
    eligible = batch.join(kickoffs, "game_id", "inner").filter(F.col("issued_at") <= F.col("kickoff"))
    best = eligible.groupBy("game_id", "model").agg(_best().alias("f")).select(
        F.lit(batch_id).alias("batch_id"), "game_id", "model", "f.*"
    )
    _dynamic_overwrite(best, f"{root}/{LOG}{span}", ["batch_id"])
    if batch_id % span_batches == span_batches - 1:
        state = _forecast_state(batch.sparkSession, root).withColumn("span", F.lit(span))
        publish_version(state, f"{root}/snapshot", ("span",))


def stream_forecast_upserts(
    spark: SparkSession,
    source: str,
    schedules: DataFrame,
    root: str,
    checkpoint: str,
    files_per_batch: int = 1,
    trigger_once: bool = True,
):
    """Upsert the forecast in force at kickoff per (game_id, model) as forecast files stream in."""
    kickoffs = schedules.dropDuplicates(["game_id"]).select("game_id", "kickoff")
    stream = spark.readStream.schema(FORECASTS).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: log_best_forecasts(df, bid, kickoffs, root)
    ).option("checkpointLocation", checkpoint)
    return _run(writer, trigger_once)


def read_forecasts_in_force(spark: SparkSession, root: str) -> DataFrame:
    """The stored table: per (game_id, model), the best logged forecast. Empty while none was in time for its game."""
    return _forecast_state(spark, root).withColumn("predicted_margin", nan_to_null("predicted_margin"))
