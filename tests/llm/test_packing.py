"""Packing tokenised documents: exact pieces, gapless sequences and certified counts, on rows made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from marginline.llm import packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), packing.TOKENIZER_FILE)


def sequences(rows: list, capacity: int) -> int:
    """The number of sequences, after checking that each is filled from 0 without gaps and not beyond its capacity."""
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length or 0))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity or len(places) == 1
    return len(by_sequence)


def fewest(lengths: list[int], capacity: int) -> int:
    """The least number of bins, by trying every placement that is not a copy of another."""
    best = len(lengths)

    def place(i: int, spaces: tuple[int, ...]) -> None:
        nonlocal best
        if len(spaces) >= best:
            return
        if i == len(lengths):
            best = len(spaces)
            return
        for k, space in enumerate(spaces):
            if space >= lengths[i] and space not in spaces[:k]:
                place(i + 1, (*spaces[:k], space - lengths[i], *spaces[k + 1 :]))
        place(i + 1, (*spaces, capacity - lengths[i]))

    place(0, ())
    return best


def test_pieces_equal_the_library(spark):
    library = Tokenizer.from_file(TOKENIZER)
    texts = [None, "", " ", "Two  words\n", "x" * 3000, "<|endoftext|> it's É ΑΣ\t12", " ".join(map(str, range(900)))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = docs.selectExpr("*", "'kept' as other", "'old' as ids").repartition(3)
    got = {(r.doc_id, r.piece): r for r in packing.token_pieces(docs, TOKENIZER, capacity=100).collect()}
    want = {}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        want |= {(i, k // 100): ids[k : k + 100] for k in range(0, len(ids), 100)}
    assert {k: np.frombuffer(r.ids, "<u4").tolist() for k, r in got.items()} == want
    assert all(r.start == 100 * r.piece and r.length == len(r.ids) // 4 and r.other == "kept" for r in got.values())


def test_bounds_never_pass_the_fewest_sequences():
    pick = random.Random(4)
    met = 0
    for _ in range(300):
        capacity = pick.randint(5, 30)
        lengths = sorted((pick.randint(1, capacity) for _ in range(pick.randint(1, 9))), reverse=True)
        bound = packing.sequences_needed(np.array(lengths), np.ones(len(lengths), np.int64), capacity)
        least = fewest(lengths, capacity)
        bins, _ = packing.best_fit_decreasing(np.array(lengths), capacity)
        assert bound <= least <= bins.max() + 1
        met += bound == least
    assert met > 270


@pytest.mark.parametrize("longest", [40, 100])
def test_groups_exchange_what_their_last_sequences_hold(spark, longest):
    pick = random.Random(longest)
    lengths = [pick.randint(1, longest) for _ in range(3000)]
    table = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "name long, length long")
    rows = packing.pack(table, 100, group_pieces=200).collect()
    assert sorted((r.name, r.length) for r in rows) == list(enumerate(lengths))
    needed = packing.sequences_needed(np.array(lengths), np.ones(3000, np.int64), 100)
    alone = packing.best_fit_decreasing(np.array(sorted(lengths, reverse=True)), 100)[0].max() + 1
    assert needed <= sequences(rows, 100) <= 1.01 * alone  # fifteen small groups against one that holds all


def test_odd_lengths_clashing_names_and_no_rows(spark):
    values = [(1, None), (1, None), (2, 0), (3, 250), (4, 100), (5, 60), (6, 40), (None, 1)]
    table = spark.createDataFrame(values, "item long, length long").selectExpr("*", "'x' as row", "'y' as offset")
    rows = packing.pack(table, 100).collect()
    assert sorted(map(str, ((r.item, r.length) for r in rows))) == sorted(map(str, values))
    assert sequences(rows, 100) == 4
    assert packing.pack(table.where("item > 9"), 100).collect() == []
