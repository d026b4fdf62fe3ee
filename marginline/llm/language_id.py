"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. One binary classifier per bit, a log-odds model over hashed
three-byte sequences, splits the languages into two groups. A text gets the language whose codeword
has the smallest loss against the classifiers' scores; each bit's loss is weighted by how well its
classifier separates that language in training. Texts whose two best codewords are close are ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginline.llm.text import slices, text_bytes

UNDETERMINED = "und"
BUCKETS = 1 << 13
SLICE_BYTES = 1 << 19
SHARPNESS = 6.0
AMBIGUOUS_BELOW = 0.4
HELD_OUT_FOLDS = 5

# Bytes as symbols: letters without case, UTF-8 bytes as they are, everything else one separator.
_SYMBOLS = np.zeros(256, dtype=np.uint32)
_SYMBOLS[97:123] = np.arange(1, 27)
_SYMBOLS[65:91] = np.arange(1, 27)
_SYMBOLS[128:] = np.arange(27, 155)


class LanguageModel(NamedTuple):
    languages: list[str]
    codewords: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # buckets x bits, scaled log odds
    trust: np.ndarray  # languages x bits, summing to 1 for each language


def sequence_counts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Texts x buckets counts of three-byte sequences that hold a letter."""
    rows = len(offsets) - 1
    symbols = _SYMBOLS[raw]
    counts = np.zeros((rows, BUCKETS), dtype=np.float32)
    if len(symbols) < 3:
        return counts
    codes = symbols[:-2] * np.uint32(24029) + symbols[1:-1] * np.uint32(155) + symbols[2:]
    hashed = ((codes * np.uint32(2654435761)) >> np.uint32(19)).astype(np.int64)
    lettered = codes > 0
    for row, (first, last) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        if last - first > 2:
            part = hashed[first : last - 2][lettered[first : last - 2]]
            counts[row] = np.bincount(part, minlength=BUCKETS)
    return counts


def codeword_matrix(languages: int) -> np.ndarray:
    """Codewords of -1 and 1: every split of up to six languages, else the widest-spaced of random codes."""
    if languages <= 6:
        splits = range(1, 1 << (languages - 1)) if languages > 1 else range(0, 1)
        return np.array([[1 if s >> i & 1 else -1 for s in splits] for i in range(languages)], dtype=np.float64)
    random = np.random.Generator(np.random.PCG64(11))
    bits = int(12 * np.ceil(np.log2(languages)))
    best, spacing = None, -1
    while best is None or spacing < 1:
        for _ in range(40):
            code = random.choice([-1.0, 1.0], (languages, bits))
            code = code[:, np.abs(code.sum(axis=0)) < languages]
            apart = code.shape[1] - (code @ code.T)
            np.fill_diagonal(apart, np.inf)
            if apart.min() / 2 > spacing:
                best, spacing = code, apart.min() / 2
    return best


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit the bit classifiers from all labelled rows; rows without text or label are left out.

    Tasks return one count vector per language, so what reaches the driver depends on the number of
    languages alone. Fails if no row has both a text and a label.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            raw, offsets = text_bytes(batch.column(0))
            langs = np.array(batch.column(1).to_pylist(), dtype=object)
            for start, end in slices(offsets, SLICE_BYTES):
                at = offsets[start : end + 1]
                counts = sequence_counts(raw[at[0] : at[-1]], at - at[0])
                for lang in set(langs[start:end]):
                    part = counts[langs[start:end] == lang].sum(axis=0, dtype=np.float64)
                    totals[lang] = totals.get(lang, 0) + part
        if totals:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(totals)), pa.array([list(v) for v in totals.values()], pa.list_(pa.float64()))],
                ["lang", "counts"],
            )

    def add(lang: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS)
        for batch in batches:
            for row in range(len(batch)):
                total += batch.column(1)[row].values.to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang[0].as_py()]), pa.array([list(total)], pa.list_(pa.float64()))], ["lang", "counts"]
        )

    schema = "lang string, counts array<double>"
    rows = (
        labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
        .where("text is not null and lang is not null")
        .mapInArrow(count, schema)
        .groupBy("lang")
        .applyInArrow(add, schema)
        .collect()
    )
    if not rows:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((BUCKETS, 0), np.float32), np.zeros((0, 0)))
    rows.sort(key=lambda r: r["lang"])
    shares = np.array([r["counts"] for r in rows]) + 0.5
    shares /= shares.sum(axis=1, keepdims=True)
    code = codeword_matrix(len(rows))
    weights = np.zeros((BUCKETS, code.shape[1]))
    for bit in range(code.shape[1]):
        yes, no = shares[code[:, bit] > 0], shares[code[:, bit] < 0]
        if len(yes) and len(no):
            weights[:, bit] = np.log(yes.mean(axis=0) / no.mean(axis=0))
    margins = (shares @ weights) * code
    scale = np.maximum(np.abs(margins).mean(axis=0), 1e-9)
    trust = np.maximum(margins / scale, 0.05)
    return LanguageModel(
        [r["lang"] for r in rows], code, (weights / scale).astype(np.float32), trust / trust.sum(axis=1, keepdims=True)
    )


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, replacing columns of these names.

    A null text, or one without a letter, is ``und`` with score 0 and not ambiguous. So are all texts if the model has
    learnt no language.
    """
    nothing = {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "ambiguous": F.lit(False)}
    if not model.languages:
        return docs.withColumns(nothing)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = "struct<lang_pred:string,score:double,ambiguous:boolean>"

    @F.arrow_udf(kind)
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, code, weights, trust = shared.value
        names = np.array(languages, dtype=object)
        for texts in columns:
            raw, offsets = text_bytes(texts)
            chosen, score = [], []
            for start, end in slices(offsets, SLICE_BYTES):
                at = offsets[start : end + 1]
                counts = sequence_counts(raw[at[0] : at[-1]], at - at[0])
                seen = np.maximum(counts.sum(axis=1, keepdims=True), 1)
                scores = (counts @ weights) / seen
                loss = (np.logaddexp(0, -2 * code * scores[:, None, :]) * trust).sum(axis=2)
                odds = np.exp(-SHARPNESS * (loss - loss.min(axis=1, keepdims=True)))
                best = loss.argmin(axis=1)
                sure = 1 / odds.sum(axis=1)
                chosen.append(best)
                score.append(sure)
            best = np.concatenate(chosen) if chosen else np.zeros(0, np.int64)
            sure = np.concatenate(score) if score else np.zeros(0)
            yield pa.StructArray.from_arrays(
                [pa.array(names[best], pa.string()), pa.array(sure, pa.float64()), pa.array(sure < AMBIGUOUS_BELOW)],
                ["lang_pred", "score", "ambiguous"],
            )

    lettered = F.col(text_col).rlike(r"\p{L}")
    found = docs.withColumns({"_language": predict(F.col(text_col)), "_lettered": lettered})
    return found.withColumns(
        {c: F.when(F.col("_lettered"), F.col(f"_language.{c}")).otherwise(none) for c, none in nothing.items()}
    ).drop("_language", "_lettered")


def held_out(doc_id: str = "doc_id"):
    """True for the fixed fifth of documents that models never learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % HELD_OUT_FOLDS == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language, learnt from the labelled documents outside the held-out fifth."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~F.coalesce(held_out(), F.lit(False))))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "ambiguous"
    )
