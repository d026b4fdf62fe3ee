"""Hand-worked cases for the column expressions: drive clocks, the bet rule and game outcomes."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from marginline.functions.expressions import bet_result, clock_seconds, game_outcome, json_number


def test_clock_seconds(spark):
    cases = [
        ("4:32", 272), ("0:00", 0), ("12:05", 725), ("123:59", 7439),
        ("4:7", None), ("--", None), ("", None), ("45", None), (" 4:32", None), ("4:32 ", None),
        ("4:60", None), ("4:32\n", None), ("٤:٣٢", None), (None, None),
    ]
    df = spark.createDataFrame(cases, "t string, want int")
    got = df.select("want", clock_seconds("t").alias("got")).collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]


def test_json_number_is_strict(spark):
    # Deliberately malformed JSON, made up for the test.
    cases = [
        ('{"k": 2}', 2.0), ('{"a": [1], "k": 2.5} ', 2.5), ('{"k": null}', None), ('{"a": 1}', None), (None, None), ("", None),
        ("{'k': 2}", None), ('{"k":4} xx', None), ('{"k":4},{"k":5}', None), ('{"k":"Infinity"}', None), ('{"k":NaN}', None),
        ('{"k":"4"}', None), ('{"k":true}', None), ('{"k":', None), ('[{"k":4}]', None),
    ]
    rows = spark.createDataFrame(cases, "props string, want double").select("props", "want", json_number("props", "k").alias("got"))
    assert [(r.props, r.got) for r in rows.collect()] == cases


def test_bet_rule_examples(spark):
    nan = float("nan")
    cases = [
        (3.0, 7, 5.0, "Win"), (3.0, 3, 1.0, "Lose"), (-3.0, -3, 0.0, "Lose"), (-3.0, 0, 1.0, "Win"),
        (3.0, 3, 3.0, "Win"), (-3.0, -3, -3.0, "Win"), (0.0, 7, 5.0, "Lose"), (0.0, -7, -5.0, "Lose"),
        (None, 7, 5.0, "Lose"), (3.0, None, 5.0, "Lose"), (3.0, 7, None, "Lose"), (nan, 7, 5.0, "Lose"),
        (3.0, 7, nan, "Lose"), (-6.5, -10, -7.0, "Win"), (-6.5, -3, -7.0, "Lose"),
    ]
    df = spark.createDataFrame(cases, "s double, a int, p double, want string")
    rows = df.select("want", bet_result("s", "a", "p").alias("got")).collect()
    assert [r["got"] for r in rows] == [r["want"] for r in rows]


def test_game_outcome(spark):
    df = spark.createDataFrame([(7,), (0,), (-3,), (None,)], "m int")
    got = [r[0] for r in df.select(game_outcome("m")).collect()]
    assert got[:3] == [1.0, 0.5, 0.0] and got[3] is None
    assert not any(isinstance(g, float) and math.isnan(g) for g in got[:3])


def test_no_python_in_expression_plans(spark):
    df = spark.createDataFrame([("4:32", 3.0, 7, 5.0)], "t string, s double, a int, p double")
    plan = df.select(clock_seconds("t"), bet_result("s", "a", "p"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None
