"""Removal of repeated lines, found as overlapping windows of three consecutive lines.

A window that occurs more than once in the whole table is repeated. Its first occurrence, by document id and
then position, stays; the lines covered by any later occurrence go. Overlapping windows are merged, so a long
repeated passage is removed as a whole, while a single common line never is.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_LINES = 3


def later_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, the sorted positions of windows that occurred before: ``doc``, ``version``, ``starts``.

    ``version`` is a hash of the text, which tells documents that share an id apart.
    """
    lines = F.split(F.col(text_col), "\n", -1)
    starts = F.sequence(F.lit(0), F.size("lines") - WINDOW_LINES)

    def window(i):
        parts = [F.get("lines", i + k) for k in range(WINDOW_LINES)]
        text = F.concat_ws("\n", *parts)
        # Two independent 64-bit hashes: chance matches stay out of reach for any table size.
        return F.struct(i.alias("at"), F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"),
                        text.rlike(r"\S").alias("filled"))

    windows = (
        docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("version"), lines.alias("lines"))
        .where(F.size("lines") >= WINDOW_LINES)
        .select("doc", "version", F.inline(F.transform(starts, window)))
        .where("filled")
        .drop("filled")
    )
    place = F.struct("doc", "version", "at")
    repeated = windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(repeated.select("a", "b", "first"), ["a", "b"]).where(place != F.col("first"))
    return later.groupBy("doc", "version").agg(F.sort_array(F.collect_set("at")).alias("starts"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with repeated lines taken out of the text, plus ``n_lines`` and ``n_lines_removed``.

    Null texts stay null, with no lines; texts of fewer than three lines and windows of blank lines are left as
    they are. Rows that are equal in id and text count as one document and stay alike.
    """

    @F.arrow_udf("struct<text:string,n_lines:long,n_removed:long>")
    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, starts in columns:
            rows = []
            for text, windows in zip(texts.to_pylist(), starts.to_pylist()):
                lines = text.split("\n") if text is not None else []
                if windows:
                    covered, kept, reach = set(windows), [], 0
                    for at, line in enumerate(lines):
                        if at in covered:
                            reach = at + WINDOW_LINES
                        if at >= reach:
                            kept.append(line)
                    rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
                else:
                    rows.append((text, len(lines), 0))
            kept_texts, counts, removed = zip(*rows) if rows else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(kept_texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                ["text", "n_lines", "n_removed"],
            )

    later = later_windows(docs, id_col, text_col).toDF("_doc", "_version", "_starts")
    same = F.col(id_col).eqNullSafe(F.col("_doc")) & (F.xxhash64(text_col) == F.col("_version"))
    joined = docs.join(later, same, "left").withColumn("_cut", cut(F.col(text_col), "_starts"))
    found = {text_col: "text", "n_lines": "n_lines", "n_lines_removed": "n_removed"}
    return joined.withColumns({out: F.col(f"_cut.{c}") for out, c in found.items()}).drop("_doc", "_version", "_starts", "_cut")


def document_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that earlier documents, or earlier lines, already hold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_lines_removed", "text")
