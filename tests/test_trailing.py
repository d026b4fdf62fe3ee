"""Trailing means: chunked evaluation equals one window per entity; no look-ahead; hot entities."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marginline.operators import series
from marginline.operators.trailing import Trailing, trailing_means


def make_rows(spark, n_hot=400, seed=7):
    # Made-up series: one hot entity holding most rows, a few small ones, NULL values and ties.
    rnd = random.Random(seed)
    rows = []
    for e, n in [("HOT", n_hot), ("A", 12), ("B", 3), ("C", 1)]:
        for i in range(n):
            v = None if rnd.random() < 0.05 else rnd.uniform(-10, 10)
            k = None if rnd.random() < 0.03 else float(rnd.randint(0, 4))
            rows.append((e, 2020 + i // 50, i % 50 // 5, f"g{i:05d}", v, k))
    return spark.createDataFrame(rows, "team string, season int, week int, game_id string, x double, k double")


SPECS = [Trailing("x_5", "x", 5), Trailing("x_3", "x", 3), Trailing("wx_5", "x", 5, "k")]


def single_window(df):
    w = Window.partitionBy("team").orderBy("season", "week", "game_id")
    out = [F.col("team"), F.col("game_id")]
    for s in SPECS:
        f = w.rowsBetween(-s.n, -1)
        if s.weight is None:
            out.append(F.when(F.count("x").over(f) == s.n, F.avg("x").over(f)).alias(s.output))
        else:
            xk = F.col("x") * F.col("k")
            out.append(F.when(F.count(xk).over(f) == s.n,
                              F.try_divide(F.sum(xk).over(f), F.sum("k").over(f))).alias(s.output))
    return df.select(*out)


@pytest.mark.parametrize("chunk_rows", [5, 7, 64, 4096])
def test_chunked_equals_single_window(spark, chunk_rows):
    df = make_rows(spark)
    got = trailing_means(df, ["team"], ["season", "week", "game_id"], SPECS, block=["season", "week"],
                         chunk_rows=chunk_rows, keep=["team", "game_id"])
    want = single_window(df)
    g = {(r["team"], r["game_id"]): r for r in got.collect()}
    w = {(r["team"], r["game_id"]): r for r in want.collect()}
    assert g.keys() == w.keys()
    for key, r in w.items():
        for s in SPECS:
            a, b = g[key][s.output], r[s.output]
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-12, abs=1e-12)


def test_means_share_one_window_function(spark, capsys):
    df = make_rows(spark, n_hot=5)
    functions = []
    for specs in (SPECS[:1], SPECS):
        trailing_means(df, ["team"], ["season", "week", "game_id"], specs).explain()
        functions.append(capsys.readouterr().out.count("windowspecdefinition"))
    assert functions[0] == functions[1]


def test_changing_a_game_never_changes_earlier_rows(spark):
    df = make_rows(spark, n_hot=60)
    target = "g00030"
    changed = df.withColumn("x", F.when((F.col("team") == "HOT") & (F.col("game_id") == target), F.lit(999.0))
                            .otherwise(F.col("x")))
    a = trailing_means(df, ["team"], ["season", "week", "game_id"], SPECS, chunk_rows=8, keep=["team", "game_id"])
    b = trailing_means(changed, ["team"], ["season", "week", "game_id"], SPECS, chunk_rows=8, keep=["team", "game_id"])
    ra = {(r["team"], r["game_id"]): r for r in a.collect()}
    rb = {(r["team"], r["game_id"]): r for r in b.collect()}
    for (team, gid), r in ra.items():
        if team == "HOT" and gid <= target:
            assert r == rb[(team, gid)]


def test_stacked_blocks_match_by_name(spark):
    above = spark.createDataFrame([(1, "a"), (1, "a")], "x int, y string")
    below = spark.createDataFrame([("b", 2)], "y string, x int")
    assert sorted(map(tuple, series.stack_blocks(above, below, above.select("x")).collect()), key=repr) == [
        (1, "a"), (1, "a"), (1, None), (1, None), (2, "b")]
