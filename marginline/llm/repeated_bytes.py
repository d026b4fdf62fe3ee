"""Removal of passages that occur in an earlier document, found by ordering suffixes to a limited depth.

Every position of a text starts a suffix; two passages of ``DEPTH`` bytes are equal when their suffixes agree to that depth.
Suffixes are dealt into groups in two radix passes. A suffix's leading digit is the least hash among the ``DIGIT``-byte
strings of its passage. Neighbouring suffixes share it, so that the first pass handles a run of them as one: a run that a
smaller document has too is settled. Only the first holder of a run whose digit also leads other runs has suffixes left to
order. The second pass groups those by all their ``DEPTH`` bytes; groups of several documents are the repeated passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginline.llm.postings import PACKED, bucket_count, key_runs, pack, packed_rows, release_shuffles, shared_keys, unpack
from marginline.llm.text import BYTE_CODES, finish, slices, text_bytes
from marginline.session import work_dir

DEPTH = 50
DIGIT = 24
RUN = 32
DIGIT_BYTES, RUN_BYTES = 5, 7
SLICE_BYTES = 1 << 19
GROUP_BYTES = 1 << 25  # of the documents whose keys one task puts together
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def passage_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every position with ``DEPTH`` bytes to go: the hash of those bytes, and their leading digit."""
    size = len(raw)
    ups = np.cumprod(np.full(size, _STEP, np.uint64))
    downs = np.cumprod(np.full(size, _BACK, np.uint64))
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(BYTE_CODES[raw] * ups, out=sums[1:])
    whole = finish((sums[DEPTH:] - sums[:-DEPTH]) * downs[: size - DEPTH + 1])
    digit = finish((sums[DIGIT:] - sums[:-DIGIT]) * downs[: size - DIGIT + 1])
    span, reach = DEPTH - DIGIT + 1, 1
    while 2 * reach <= span:
        digit = np.minimum(digit[:-reach], digit[reach:])
        reach *= 2
    if reach < span:
        digit = np.minimum(digit[: reach - span], digit[span - reach :])
    return whole, digit


def _texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Row number, bytes, passage hashes and digits of each text."""
    raw, offsets = text_bytes(column)
    none = np.zeros(0, np.uint64)
    for a, b in slices(offsets, SLICE_BYTES):
        part = raw[offsets[a] : offsets[b]]
        whole, digit = passage_hashes(part) if len(part) >= DEPTH else (none, none)
        for row in range(a, b):
            first, last = offsets[row] - offsets[a], offsets[row + 1] - offsets[a]
            end = max(last - DEPTH + 1, first)
            yield row, part[first:last], whole[first:end], digit[first:end]


def runs_of(whole: np.ndarray, digit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, leading digit and hash of each run of suffixes with one digit, of ``RUN`` suffixes at most."""
    if not len(digit):
        return np.zeros(0, np.int64), digit, digit
    changes = np.flatnonzero(np.append(True, digit[1:] != digit[:-1]))
    place = np.arange(len(digit)) - np.repeat(changes, np.diff(changes, append=len(digit)))
    starts = np.flatnonzero(place % RUN == 0)
    ends = np.append(starts[1:], len(digit)) - 1
    # The first and last passage of a run overlap, so they hold all of its bytes.
    run = finish(whole[starts] + finish(whole[ends] + (ends - starts).astype(np.uint64)))
    return starts, digit[starts], run & np.uint64((1 << 8 * RUN_BYTES) - 1)


def packed_by_document(docs: np.ndarray, keys: np.ndarray, settled: np.ndarray, groups: int) -> pa.RecordBatch:
    """One row for each group of documents, so that a document's keys from many buckets are not as many rows."""
    group = (finish(docs.view(np.uint64)) % np.uint64(groups)).astype(np.int32)
    order = np.lexsort((docs, group))
    docs, keys, settled, group = docs[order], keys[order], settled[order], group[order]
    rows = []
    for a, n in zip(*key_runs(group)):
        starts = key_runs(docs[a : a + n])[0]
        own = [np.split(part[a : a + n], starts[1:]) for part in (keys, settled.astype(np.uint64))]
        rows += pack(docs[a + starts].tolist(), own[0], 1, 8, own[1], 1)["packed"].to_pylist()
    return packed_rows(group[key_runs(group)[0]].tolist(), rows)


def by_document(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of each document of a group: those that smaller documents have, and the unsettled ones."""
    keys, docs, settled = unpack((blob.as_py() for batch in batches for blob in batch.column("packed")), 8, 1)
    order = np.argsort(docs, kind="stable")
    docs, keys, settled = docs[order], keys[order], settled[order]
    starts, lengths = key_runs(docs)
    for at in range(0, len(starts), 10_000):
        own = [(keys[a : a + n], settled[a : a + n]) for a, n in zip(starts[at : at + 10_000], lengths[at : at + 10_000])]
        parts = [pa.array([k[r == state].tobytes() for k, r in own], pa.binary()) for state in (1, 0)]
        yield pa.RecordBatch.from_arrays([pa.array(docs[starts[at : at + 10_000]]), *parts], ["doc", "repeated", "unsettled"])


def settle_runs(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents and runs of a bucket that smaller documents have (true) or that need the second pass (false)."""
    digit, doc, run = unpack((blob.as_py() for batch in batches for blob in batch.column("packed")), DIGIT_BYTES, RUN_BYTES)
    order = np.lexsort((doc, run, digit))
    digit, doc, run = digit[order], doc[order], run[order]
    if not len(digit):
        return doc, run, np.zeros(0, bool)
    new_digit = np.append(True, digit[1:] != digit[:-1])
    new_run = new_digit | np.append(True, run[1:] != run[:-1])
    new_doc = new_run | np.append(True, doc[1:] != doc[:-1])
    starts, lengths = np.flatnonzero(new_digit), np.diff(np.flatnonzero(new_digit), append=len(digit))
    several = np.repeat(np.add.reduceat(new_run.astype(np.int64), starts) > 1, lengths)
    first = np.repeat(doc[new_run], np.diff(np.flatnonzero(new_run), append=len(digit)))
    kept = new_doc & ((doc != first) | several)
    return doc[kept], run[kept], (doc != first)[kept]


def settle_passages(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents and passages of a bucket that smaller documents have."""
    passage, doc = shared_keys(blob.as_py() for batch in batches for blob in batch.column("packed"))
    later = np.ones(len(passage), bool)
    later[key_runs(passage)[0]] = False
    return doc[later], passage[later], np.ones(int(later.sum()), bool)


def _settled(posted: DataFrame, settle, groups: int) -> DataFrame:
    """The results of ``settle`` over all buckets, stored with one row for each document."""
    spark = posted.sparkSession
    folder = work_dir(spark, "passages")

    def settled(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield packed_by_document(*settle(batches), groups)

    found = posted.groupBy("bucket").applyInArrow(settled, PACKED).groupBy("bucket")
    found.applyInArrow(by_document, "doc long, repeated binary, unsettled binary").write.parquet(folder)
    release_shuffles(spark)
    return spark.read.parquet(folder)


def _keys(packed: bytes | None) -> np.ndarray:
    return np.frombuffer(packed or b"", np.uint64)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with ``kept`` (binary: the bytes that stay), ``n_removed`` and ``n_spans``.

    A byte goes if it lies in any ``DEPTH`` bytes that also start somewhere in a document with a smaller id. Nothing
    removed counts as missing: passages are judged on the input. Null texts are empty; shorter texts are never
    touched. Rows that repeat an id never count as repeating each other; null ids are left out.
    """
    texts = docs.where(F.col(id_col).isNotNull()).withColumns({"doc": F.col(id_col).cast("long"), "text_": F.col(text_col)})
    plain = texts.select("doc", F.col("text_").alias("text"))
    size = plain.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    runs, passages = bucket_count(2 * size / (DEPTH - DIGIT + 2)), bucket_count(size / 10)
    groups = int(size / GROUP_BYTES) + 1

    def post_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [runs_of(whole, digit)[1:] for _, _, whole, digit in _texts(batch.column(1))]
            digits, hashes = [d for d, _ in found], [h for _, h in found]
            yield pack(batch.column(0).to_pylist(), digits, runs, DIGIT_BYTES, hashes, RUN_BYTES)

    def post_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            open_runs = batch.column(2)
            found = [np.unique(whole[_in_runs(whole, digit, _keys(open_runs[row].as_py()))])
                     for row, _, whole, digit in _texts(batch.column(1))]
            yield pack(batch.column(0).to_pylist(), found, passages)

    @F.arrow_udf("struct<kept:binary,n_removed:long,n_spans:long>")
    def cut(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, by_run, by_passage in columns:
            kept, removed, spans = [], [], []
            for row, raw, whole, digit in _texts(column):
                known = _in_runs(whole, digit, _keys(by_run[row].as_py()))
                starts = np.flatnonzero(known | np.isin(whole, _keys(by_passage[row].as_py())))
                edges = np.zeros(len(raw) + 1, np.int32)
                edges[starts] += 1
                edges[starts + DEPTH] -= 1
                gone = np.cumsum(edges)[:-1] > 0
                kept.append(raw[~gone].tobytes())
                removed.append(int(gone.sum()))
                spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum()))
            yield pa.StructArray.from_arrays(
                [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                ["kept", "n_removed", "n_spans"],
            )

    first = _settled(plain.mapInArrow(post_runs, PACKED), settle_runs, groups)
    unsettled = first.where(F.octet_length("unsettled") > 0).select("doc", "unsettled")
    second = _settled(plain.join(unsettled, "doc").select("doc", "text", "unsettled").mapInArrow(post_passages, PACKED), settle_passages, groups)
    by_run = first.select("doc", F.col("repeated").alias("by_run_"))
    by_passage = second.select("doc", F.col("repeated").alias("by_passage_"))
    known = by_run.join(by_passage, "doc", "full")
    found = texts.join(known, "doc", "left").withColumn("cut_", cut("text_", "by_run_", "by_passage_"))
    results = {c: F.col(f"cut_.{c}") for c in ("kept", "n_removed", "n_spans")}
    return found.withColumns(results).drop("doc", "text_", "by_run_", "by_passage_", "cut_")


def _in_runs(whole: np.ndarray, digit: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which suffixes belong to one of the ``wanted`` runs."""
    starts, _, run = runs_of(whole, digit)
    return np.repeat(np.isin(run, wanted), np.diff(starts, append=len(whole))) if len(starts) else np.zeros(0, bool)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size, what was removed from it, and the digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
