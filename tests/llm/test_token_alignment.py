"""Token alignment against a plain computation over byte ranges, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from marginline.llm import token_alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATHS = [os.path.join(FOLDER, f) for f in (token_alignment.BYTE_LEVEL_FILE, token_alignment.PIECE_FILE)]
BITS = ["a", "Été", "é", " ", "  ", "\n", "\t", "\x1c", "\xa0", "'s", "<|endoftext|>", "<s>", "12", "漢字", "🙂", "...", "hello"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    pick = random.Random(3)
    mixed = ["".join(pick.choices(BITS, k=pick.randint(1, 40))) for _ in range(150)]
    return [None, "", " ", "holds the ▁ sign", "x" * 3000, "hello world", "hello world", " trailing ", *mixed]


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    a_side, b_side = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a_side.encode_special_tokens = True
    names = {i: name for name, i in a_side.get_vocab().items()}

    def piece(i: int) -> bytes:
        name = b_side.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if b_side.is_byte(i) else name.replace("▁", " ").encode()

    def ranges(ids: list[int], spell) -> tuple[list[tuple[int, int, int]], bytes]:
        out, raw = [], b""
        for i in ids:
            out.append((len(raw), len(raw) + len(spell(i)), i))
            raw += spell(i)
        return out, raw

    found = []
    for text in texts:
        spaced = " " + (text or "")
        a, a_raw = ranges(a_side.encode(spaced).ids, lambda i: bytes(token_alignment.BYTE_OF[c] for c in names[i]))
        b, b_raw = ranges(b_side.encode(text or ""), piece)
        if not text or not a_raw == b_raw == spaced.encode():
            found.append(([], [], "", []))
            continue
        start, groups = 0, []
        for end in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
            sides = [",".join(str(i) for s, _, i in side if start <= s < end) for side in (a, b)]
            groups.append("|".join(sides))
            start = end
        links = [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]
        found.append((a, b, ";".join(groups), links))
    counts = Counter(pair for *_, links in found for pair in set(links))
    highest = {}
    for (i, _), docs in counts.items():
        highest[i] = max(docs, highest.get(i, 0))
    return [
        (len(a), len(b), groups.count(";") + bool(groups), len(links),
         sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links), groups)
        for a, b, groups, links in found
    ]


@pytest.mark.parametrize("links_at_once", [token_alignment.LINKS_AT_ONCE, 100])
def test_alignment_equals_a_plain_computation(spark, texts, links_at_once):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    docs = docs.selectExpr("*", "'kept' as other", "'old' as n_a")
    rows = token_alignment.align_tokens(docs, *PATHS, with_groups=True, links_at_once=links_at_once).orderBy("doc_id").collect()
    assert [(r.doc_id, r.other) for r in rows] == [(i, "kept") for i in range(len(texts))]
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert [tuple(r[n] for n in names) for r in rows] == plain_alignment(texts)
    assert all(r.groups_sha256 == (hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else "") for r in rows)
    assert rows[3].n_links == 0 and rows[4].n_links > 0


def test_whole_texts_align_like_their_words(texts):
    with open(PATHS[0], encoding="utf-8") as a, open(PATHS[1], "rb") as b:
        known = token_alignment.Parts(a.read(), b.read())
    assert known.by_word
    for text in texts:
        if text:
            whole, parts = known.aligned(text), known.of_text(text)
            assert (whole.groups if whole else "") == ";".join(p.groups for p in parts)


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(docs, *PATHS).collect() == []
