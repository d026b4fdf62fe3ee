"""The text-corpus operations against brute-force versions, on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from marginline.llm import (
    decontaminate,
    language_id,
    mixing,
    nearest,
    quality,
    repeated_bytes,
    repeated_lines,
    similar,
    token_counts,
    web_archive,
)
from marginline.session import work_dir

SYLLABLES = ["ka", "lo", "mi", "ru", "te", "so", "né", "va", "zu", "pi"]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages, and odd rows: null, empty, blank, short, and one very long word."""
    base, passage = prose(1, 120), prose(2, 40)
    near = base.split()
    near[10] = "changed"
    return {
        1: base, 2: base.upper(), 3: " ".join(near), 4: base, 5: None, 6: "", 7: " \n\t", 8: "two words", 9: "Two  words",
        10: prose(3, 30) + " " + passage, 11: passage + "\n" + prose(4, 50), 12: "x" * 5000, 13: prose(5, 4000),
        14: "a\nb\nc\nd", 15: "z\na\nb\nc", 16: "a\na\na\na\na", 17: passage,
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)


def test_repeated_passages(docs, texts):
    seen, want = set(), {}
    for doc, text in sorted(texts.items()):
        raw = (text or "").encode()
        own = [raw[i : i + 50] for i in range(len(raw) - 49)]
        gone = {i + k for i, w in enumerate(own) if w in seen for k in range(50)}
        seen.update(own)
        want[doc] = (len(gone), bytes(b for i, b in enumerate(raw) if i not in gone))
    got = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in repeated_bytes.remove_repeats(docs).collect()}
    assert got == want
    assert want[4] == (len(texts[4].encode()), b"")


def shingles(text: str | None) -> set:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_copies(docs, texts):
    sets = {d: shingles(t) for d, t in texts.items()}
    root = {d: d for d in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_documents(docs).collect()}
    assert got == {d: (len(sets[d]), root[d]) for d in texts}
    assert root[3] == 1 and root[9] == 8


def test_repeated_lines(docs):
    got = {r.doc_id: (r.text, r.n_lines_removed) for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert got[14] == ("a\nb\nc\nd", 0)
    assert got[15] == ("z", 3)
    assert got[16] == ("a", 4)
    assert got[5] == (None, 0)


def test_contamination(spark, docs, texts):
    items = spark.createDataFrame([(7, texts[17]), (8, "two words"), (9, None), (10, ""), (11, prose(9, 20))], "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.contamination(docs, items).collect()}
    assert len(got) == len(texts)
    assert (got[11].n_hit, got[11].item_ids, got[11].contaminated) == (40, ["7"], True)
    assert (got[9].n_words, got[9].n_hit, got[9].item_ids) == (2, 2, ["8"])
    assert (got[5].n_words, got[5].n_hit, got[5].contaminated) == (0, 0, False)
    assert not got[13].contaminated


def test_no_items(docs):
    none = docs.where("false").withColumnRenamed("doc_id", "item_id")
    assert not decontaminate.contamination(docs, none).where("contaminated").count()


def test_token_counts_match_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()}
    assert got == {d: len(library.encode(t or "")) for d, t in texts.items()}
    counts = token_counts.ChunkCounts(token_counts.read_ranks(path))
    for odd in ["  a   b ", "². m².", "<s> </s>", "▁a▁", "字🐍\x00", "don't.The", " " * 50]:
        assert counts.of_text(odd) == len(library.encode(odd))


def test_web_archive_round_trip(spark):
    big = "é" * 600
    pages = [(1, "http://a.example/x y", big), (2, None, big), (3, "http://b.example", big), (4, "u", None), (5, "u", "s"), (6, "u", "s")]
    folder = work_dir(spark, "test-archive")
    index = web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = {r.page_id: r for r in web_archive.read_records(index, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 3), 2: ("revisit", 3), 3: ("response", None), 4: ("response", None), 5: ("response", None), 6: ("response", None)
    }
    for number, _, html in pages:
        assert got[number].payload_digest == hashlib.sha1((html or "").encode()).hexdigest()
        assert got[number].payload_bytes == len((html or "").encode())
    assert bytes(got[3].payload).decode() == big
    assert [r.page_id for r in web_archive.read_records(index.where("page_id = 5"), folder).collect()] == [5]


def test_nearest_neighbours_are_exact(spark):
    random_ = np.random.default_rng(3)
    vectors = {i: [float(x) for x in random_.integers(-3, 4, 6)] for i in range(700)}
    rows = [*vectors.items(), (900, None), (901, [0.0] * 6), (902, [float("nan")] * 6), (903, [None] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    usable = {i: np.array(v) for i, v in vectors.items() if any(v)}
    found = nearest.nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=5, shard_rows=300).collect()
    want = []
    for q in (i for i in usable if i % 50 == 0):
        order = sorted((float(np.sqrt(((v - usable[q]) ** 2).sum())), i) for i, v in usable.items() if i != q)[:5]
        want += [(q, rank, i, apart) for rank, (apart, i) in enumerate(order, 1)]
    assert sorted((q, rank, i, round(apart, 9)) for q, rank, i, apart in found) == [(*w[:3], round(w[3], 9)) for w in sorted(want)]


def test_language_held_out(spark):
    words = {"xx": ["kalo", "miru", "teso"], "yy": ["strum", "brand", "fleck"], "zz": ["oua", "eui", "aio"]}
    pick = random.Random(5)
    rows = [(i, " ".join(pick.choices(words[lang], k=20)), lang) for i in range(90) for lang in [list(words)[i % 3]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(table.where("doc_id < 60"))
    odd = spark.createDataFrame([(100, None, "xx"), (101, "12 !", "xx")], table.schema)
    got = language_id.identify(table.where("doc_id >= 60").union(odd), model).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 100 else "und") for r in got)
    assert all(0 <= r.score <= 1 for r in got)


def test_texts_without_letters_have_no_language(spark):
    table = spark.createDataFrame([(1, "kalo miru teso", "xx"), (2, "strum brand fleck", "yy")], "doc_id long, text string, lang string")
    signs = ["•" * 18, "— " * 400, "┌─┐│" * 3000, "🐍🎈" * 60, "12 !" * 500, "", None]
    odd = spark.createDataFrame([*enumerate(signs), (100, "•" * 400 + "é")], "doc_id long, text string")
    got = {r.doc_id: r for r in language_id.identify(odd, language_id.fit_languages(table)).collect()}
    assert got.pop(100).lang_pred in ("xx", "yy")
    assert [(r.lang_pred, r.score, r.ambiguous) for r in got.values()] == [("und", 0.0, False)] * len(signs)


def test_quality_grades_held_out(spark):
    pick = random.Random(6)
    rows = []
    for i in range(600):  # made-up grades: a marker word for 0, sign-laden text for 1, plain prose for 2
        grade = i % 3
        text = prose(1000 + i, 30)
        text = text + " vilecode" if grade == 0 else " %% ".join(text.split()) if grade == 1 else text
        rows.append((i, text, grade))
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.train(table.drop("grade"), table.where("doc_id < 450").select("doc_id", "grade"))
    got = quality.grade(table.where("doc_id >= 450"), model).collect()
    right = [sum(p >= 0.5 for p in r.reaches) == r.grade for r in got]
    assert np.mean(right) > 0.95
    assert all(r.reaches == sorted(r.reaches, reverse=True) for r in got)


def test_most_texts_of_the_lowest_grade_are_found():
    """Made-up texts as feature numbers: a tenth are of grade 0, and each of those has two of 50 words that only they use."""
    pick = np.random.default_rng(4)
    grades = np.where(np.arange(4000) % 10 == 0, 0, 1 + pick.integers(0, 2, 4000))
    features = [
        np.unique(np.concatenate([pick.integers(100, 900, 30), pick.choice(50, 2 * (g == 0), replace=False)])).astype(np.int32)
        for g in grades
    ]
    model = quality.fit_validated(features[:2000], grades[:2000])
    low = quality.above_lowest(model, features[2000:]) < model.cut
    assert low[grades[2000:] == 0].mean() > 0.9
    assert low[grades[2000:] > 0].mean() < 0.04


def test_mixing_meets_targets():
    tokens = np.array([100.0, 300, 50, 550])
    codes = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    targets = [np.array([200.0, 300]), np.array([120.0, 380])]
    taken = mixing.fit_cells(tokens, codes, targets)
    for code, target in zip(codes, targets):
        assert np.bincount(code, taken) == pytest.approx(target, rel=1e-3)
    assert (taken <= tokens).all()


def test_mix_keeps_every_row(spark, docs):
    table = docs.withColumns({"source": F.when(F.col("doc_id") % 2 == 0, "web"), "lang": F.lit("xx")})
    got = mixing.mix(table).collect()
    assert len(got) == docs.count() and all(0 <= r.keep_probability <= 1 for r in got)


def test_rare_sources_have_targets_of_their_own(spark, monkeypatch):
    """One source with a third of the tokens and 600 small ones: each target follows its own source's size."""
    rows = [("hot", "xx", "t", 300)] + [(f"s{i}", "xx", "t", 1) for i in range(600)]
    table = spark.createDataFrame(rows, "source string, lang string, topic string, n_tokens long")
    want = 0.5 * 900 * 300**0.7 / (300**0.7 + 600) / 300
    for few in (mixing.FEW_CELLS, 0):  # in memory, then as a Spark table
        monkeypatch.setattr(mixing, "FEW_CELLS", few)
        got = {r.source: r.keep_probability for r in mixing.keep_probabilities(table).collect()}
        assert got["hot"] == pytest.approx(want, rel=1e-3)
        assert [got[f"s{i}"] for i in range(600)] == pytest.approx([(450 - 300 * want) / 600] * 600, rel=1e-3)


@pytest.mark.parametrize("few, kept_share", [(mixing.FEW_CELLS, 0.5), (0, 0.1)])
def test_mix_meets_given_shares_and_topics(spark, monkeypatch, few, kept_share):
    monkeypatch.setattr(mixing, "FEW_CELLS", few)
    rows = [(i, "ka lo mi ru", "ab"[i % 7 == 0], "yy" if i % 5 == 0 else "xx", "rare" if i % 10 == 3 else "usual") for i in range(700)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string")
    got = mixing.mix(table, kept_share=kept_share, shares={"lang": {"yy": 0.6}, "topic": {"rare": 0.25}}).collect()
    assert {r.doc_id: r.topic for r in got} == {r[0]: r[4] for r in rows}
    total = sum(r.keep_probability for r in got)
    assert sum(r.keep_probability for r in got if r.lang == "yy") / total == pytest.approx(0.6, rel=0.01)
    assert sum(r.keep_probability for r in got if r.topic == "rare") / total == pytest.approx(0.25, rel=0.01)


def test_mix_refuses_shares_that_no_mix_can_have(docs):
    table = docs.withColumns({"source": F.lit("web"), "lang": F.lit("xx")})
    for shares in ({"lang": {"xx": 0.7, "yy": 0.6}}, {"lang": {"yy": 0.5}}, {"lang": {"xx": 0.5}}, {"size": {"big": 1.0}}):
        with pytest.raises(ValueError):
            mixing.mix(table, shares=shares)


def test_mixing_as_a_table_equals_mixing_in_memory(spark, monkeypatch):
    pick = random.Random(8)
    rows = [(pick.choice("aabcd"), pick.choice(["xx", "xx", "yy", None]), pick.choice("tuv"), pick.randint(0, 90)) for _ in range(60)]
    table = spark.createDataFrame(list(enumerate(rows)), "id long, p struct<source:string,lang:string,topic:string,n_tokens:long>")
    table = table.select("id", "p.*")
    found = []
    for few in (mixing.FEW_CELLS, 0):
        monkeypatch.setattr(mixing, "FEW_CELLS", few)
        found.append({r.id: r.keep_probability for r in mixing.keep_probabilities(table).collect()})
    assert found[1] == pytest.approx(found[0], rel=1e-6)


@pytest.mark.parametrize(
    "operation",
    [repeated_bytes.remove_repeats, similar.similar_documents, repeated_lines.remove_repeated_lines],
)
def test_empty_table(docs, operation):
    assert operation(docs.where("false")).collect() == []
