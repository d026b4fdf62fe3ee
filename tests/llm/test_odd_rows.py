"""Rows that share ids, blank lines, and tables without anything to learn from; all made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from marginline.llm import language_id, quality, repeated_lines


def lines_kept(rows: list[tuple]) -> dict[tuple, str]:
    """The remaining text of each different (id, text): of equal windows of three lines only one with the least id stays,
    and of several in one document the first. Ids must not share a window with another text of the same id."""
    seen, kept = set(), {}
    for doc, text in sorted(set(rows)):
        lines, gone = text.split("\n"), set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i : i + 3])
            if "".join(window).split():
                gone.update(range(i, i + 3) if window in seen else ())
                seen.add(window)
        kept[doc, text] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return kept


def test_repeated_lines_among_blank_lines_and_shared_ids(spark):
    pick = random.Random(9)
    rows = [(i, "\n".join(pick.choices(["a", "b", "", " ", "\t"], k=pick.randint(1, 12)))) for i in range(60)]
    rows += [(100, "c\n\n\n\nd"), (101, "e\n\n\n\nf"), (102, "\n\n\n\n")]
    rows += [(103, "x\ny\nz"), (103, "u\nv\nw"), (103, "u\nv\nw"), (104, "q\nu\nv\nw")]
    table = spark.createDataFrame([(i, t, t) for i, t in rows], "doc_id long, text string, whole string").repartition(4)
    got = repeated_lines.remove_repeated_lines(table).collect()
    want = lines_kept(rows)
    assert len(got) == len(rows)
    assert all(r.text == want[r.doc_id, r.whole] for r in got)
    assert want[100, "c\n\n\n\nd"] == "c\n\n\n\nd" and want[103, "u\nv\nw"] == "u\nv\nw" and want[104, "q\nu\nv\nw"] == "q"


@pytest.fixture(scope="module")
def few(spark):
    return spark.createDataFrame([(1, "some words"), (2, None), (3, "")], "doc_id long, text string")


def test_no_language_without_labels(spark, few):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    for table in (few, few.where("false")):
        found = language_id.identify(table, language_id.fit_languages(none)).collect()
        assert len(found) == table.count() and all((r.lang_pred, r.score) == ("und", 0.0) for r in found)


def test_no_grades_without_ratings_above_the_lowest(few):
    lowest = few.select("doc_id").withColumn("grade", F.lit(0))
    for ratings in (lowest, lowest.where("false")):
        model = quality.train(few.withColumn("grade", F.lit("clashes")), ratings)
        assert [(r.reaches, r.expected_grade) for r in quality.grade(few, model).collect()] == [([], 0.0)] * 3
