"""Large play tables are dealt over enough tasks, and no task has to hold more than its share."""

from __future__ import annotations

from pyspark.sql import functions as F

from marginline.operators import rollups
from marginline.sources.schema import PLAYS
from marginline.sources.tables import distinct_plays, scan_table


def made_up_plays(spark, games=80, plays=10, seasons=8):
    # Made up for the test: plays without any facts but their keys.
    keyed = spark.range(games * plays).selectExpr(
        f"concat('g', id % {games}) AS game_id", f"CAST(id div {games} AS INT) AS play_id",
        f"CAST(2000 + id % {games} % {seasons} AS INT) AS season",
    )
    return keyed.select(*[F.col(f.name) if f.name in keyed.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in PLAYS])


def test_game_headers_are_found_without_sorting_plays(spark, sf001, capsys):
    rollups.game_header(scan_table(spark, sf001, "plays", rollups.HEADER_INPUT_COLUMNS)).explain()
    by_task = capsys.readouterr().out.rsplit("Exchange", 1)[1]
    assert "HashAggregate" in by_task and "Sort" not in by_task


def test_a_header_takes_each_value_from_the_first_play_that_has_one(spark):
    plays = made_up_plays(spark, games=1, plays=4).withColumns({
        "roof": F.expr("CASE play_id WHEN 1 THEN '' WHEN 2 THEN 'dome' END"),
        "surface": F.expr("CASE WHEN play_id >= 2 THEN concat('grass', play_id) END"),
        "home_score": F.expr("CASE play_id WHEN 3 THEN 7 END"),
        "spread_line": F.expr("CASE play_id WHEN 1 THEN -0D WHEN 2 THEN 0D END"),
    })
    header = rollups.game_header(plays.union(plays)).collect()
    assert [(r.game_id, r.roof, r.surface, r.home_score, r.weather) for r in header] == [("g0", "", "grass2", 7, None)]
    assert str(header[0].spread_line) == "-0.0"


def test_tasks_for_distinct_plays_follow_their_number(spark):
    plays = made_up_plays(spark)
    dealt = distinct_plays(plays.union(plays), task_plays=100)
    assert dealt.rdd.getNumPartitions() == 16
    assert dealt.count() == 800


def test_no_task_gets_many_more_plays_than_its_share(spark):
    plays = spark.range(30_000 * 100).selectExpr("concat('g', id % 30000) AS game_id", "id div 30000 AS play_id")
    by_task = distinct_plays(plays).groupBy(F.spark_partition_id()).count()
    assert by_task.agg(F.max("count")).first()[0] < 400_000
