"""Pairs of near copies within a large group, against a comparison of all sets. The texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marginline.llm import similar


def variants(count: int) -> dict[int, str]:
    """Texts of unlike lengths that share most of one text, around the limit of similarity."""
    pick = random.Random(4)
    base = [f"w{k}" for k in range(160)]
    out = {}
    for doc in range(count):
        words = base[: pick.randint(110, 160)]
        for place in pick.sample(range(len(words)), pick.randint(0, 5)):
            words[place] = f"own{doc}at{place}"
        out[doc] = " ".join(words)
    return out


def shingles(text: str) -> set:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_outlines_never_differ_more_than_sets():
    draw = np.random.default_rng(1)
    for size in (1, 40, 900, 5000):
        common, a, b = (draw.integers(0, 1 << 63, n, dtype=np.uint64) for n in (size, size // 7, size // 3))
        one, other = similar.outline(np.concatenate([common, a])), similar.outline(np.concatenate([common, b]))
        assert sum(int(x).bit_count() for x in (one ^ other).view(np.uint64)) <= len(a) + len(b)


def test_no_similar_pair_of_a_large_group_is_left_out(spark):
    texts = variants(60)
    sets = {d: shingles(t) for d, t in texts.items()}
    want = {
        (a, b) for a in texts for b in texts
        if a < b and sets[a] != sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    }
    docs = spark.createDataFrame(list(texts.items()), "doc long, text string").repartition(2)
    found = similar.shared_prefixes(docs, similar.count_sketch(docs.select("text"))).cache()
    nodes = found.where("kind = 'doc'").groupBy(F.col("b").alias("node")).agg(
        F.min("a").alias("doc"), *[F.first(c).alias(c) for c in ("n", "rest", "outline")]
    )
    tokens = found.where("kind = 'token'").select(F.col("a").alias("token"), F.col("b").alias("node"), F.col("b").alias("root"))
    owners = tokens.groupBy("token").agg(F.count("*").alias("owners"))
    assert owners.agg(F.max("owners")).first()[0] > similar.SHORT_LIST
    pairs = similar.plausible(similar.remaining_pairs(tokens.join(owners, "token"), nodes), nodes)
    doc = {r.node: r.doc for r in nodes.collect()}
    got = {tuple(sorted((doc[r.a], doc[r.b]))) for r in pairs.collect()}
    distinct = set(doc.values())
    assert 0 < len(want) < 60 * 59 // 2
    assert {p for p in want if set(p) <= distinct} <= got


def test_rare_shingles_are_told_apart_in_a_large_corpus(spark):
    texts = spark.range(2000).selectExpr("concat_ws(' ', cast(sequence(id * 1000, id * 1000 + 999) as array<string>)) as text")
    levels = similar.count_sketch(texts)
    # Of two million different shingles, most have a cell of their own.
    assert (levels == similar.LEVELS).sum() > 1_000_000


@pytest.mark.parametrize("crowd", [0, similar.CROWD])
def test_components_do_not_depend_on_the_number_of_turns(spark, monkeypatch, crowd):
    monkeypatch.setattr(similar, "CROWD", crowd)
    texts = variants(40)
    sets = {d: shingles(t) for d, t in texts.items()}
    want = {d: d for d in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    want[a] = min(want[a], want[b])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in similar.similar_documents(docs).collect()} == want
