"""Packing tokenised documents into as few sequences of a fixed capacity as possible.

Groups of pieces are packed by best-fit decreasing. Lower bounds from dual feasible functions tell how many sequences any
packing needs: a group that meets its bound is certified, and so is the whole once all groups together meet theirs.
Until then groups with gaps exchange documents and are packed again.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marginline.llm.remembered import Remembered
from marginline.session import work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 4096
END_ID = 1
GROUP_PIECES = 500_000
EXCHANGES = 6
PLACED = "item long, length long, sequence_id long, offset long, open boolean"
REMEMBERED_WORDS = 500_000
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
WORDS = re.compile(f"[{LETTERS}]+(?=[ ,.;:!?\n]|\\Z)|[,.;:!?\n]+(?=[ {LETTERS}]|\\Z)|[^ ]+")


@lru_cache(maxsize=1)
def word_ids(definition: str) -> Remembered:
    """Token ids of each word, as little-endian 32-bit numbers; kept between a worker's tasks.

    No token reaches across one of the cuts that ``WORDS`` makes, so a text's ids are its words' ids in a row.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encoded(word: str) -> bytes:
        return array("I", tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    return Remembered(encoded, REMEMBERED_WORDS)


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID, text_col: str = "text"
) -> DataFrame:
    """Each document's token ids and ``end_id``, cut into pieces of ``capacity`` tokens; only the last may be shorter.

    The text column gives way to ``piece`` (from 0), ``start`` (tokens before it), ``length`` and ``ids`` (little-endian
    32-bit numbers). Other columns of these names are replaced. Null and empty texts are one piece of ``end_id`` alone.
    The tokenizer must drop white space and join no letter to a punctuation mark, as those that mark the ends of words do.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity

    @F.arrow_udf("array<binary>")
    def pieces(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = word_ids(definition.value)
        for texts in columns:
            whole = (b"".join(map(known.__getitem__, WORDS.findall(t.as_py() or ""))) + end for t in texts)
            yield pa.array([[ids[i : i + width] for i in range(0, len(ids), width)] for ids in whole], pa.list_(pa.binary()))

    names = ("piece", "start", "length", "ids")
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (*names, text_col)]
    cut = docs.select(*others, F.posexplode(pieces(F.col(text_col))).alias("piece", "ids"))
    return cut.select(
        *others, "piece", (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"), "ids",
    )


def sequences_needed(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can go below.

    A dual feasible function never gives the pieces of one sequence more than 1 in all, so its sum over all pieces is
    such a bound. Tried are those that round pieces over ``capacity - t`` up to a whole sequence and those below ``t`` down
    to nothing, for every ``t``, and those that round to multiples of ``1 / k``.
    """
    by_length = np.zeros(capacity + 1, np.int64)
    np.add.at(by_length, np.minimum(lengths, capacity), counts)
    size = np.arange(capacity + 1)
    pieces, tokens = np.cumsum(by_length), np.cumsum(by_length * size)
    t = np.arange(capacity // 2 + 1)
    below = np.where(t > 0, tokens[t - 1], 0)
    best = int((pieces[-1] - pieces[capacity - t] + -(-(tokens[capacity - t] - below) // capacity)).max())
    for k in range(1, 33):
        exact = (k + 1) * size % capacity == 0
        value = np.where(exact, k * size, (k + 1) * size // capacity * capacity)
        best = max(best, -(-int((by_length * value).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every piece, given longest first; each goes where it leaves the least space.

    Bit ``s`` of one integer tells whether any bin has ``s`` tokens of space.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_space: dict[int, list[int]] = {}
    spaces = count = 0
    for i, length in enumerate(lengths.tolist()):
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            own = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, own = max(capacity, length), count
            count += 1
        bins[i], offsets[i] = own, max(capacity, length) - space
        left = space - length
        by_space.setdefault(left, []).append(own)
        spaces |= 1 << left
    return bins, offsets


def pack_group(table: pa.Table, capacity: int, first_id: int) -> pa.Table:
    """One group's pieces packed anew, or left as they were if that takes no fewer sequences.

    ``open`` marks what should be exchanged with other groups: all sequences with space left if the group misses its
    bound, else only the emptiest one, since several groups' last sequences may fit into one.
    """
    item, length = table["item"].to_numpy(), table["length"].to_numpy()
    order = np.lexsort((item, -length))
    item, length = item[order], length[order]
    bins, offset = best_fit_decreasing(length, capacity)
    sequence, count = first_id + bins, int(bins.max()) + 1
    if not table["sequence_id"].null_count:
        before = table["sequence_id"].to_numpy()[order]
        old, old_bins = np.unique(before, return_inverse=True)
        if len(old) <= count:
            sequence, bins, count, offset = before, old_bins, len(old), table["offset"].to_numpy()[order]
    space = capacity - np.bincount(bins, length).astype(np.int64)
    certified = count == sequences_needed(length, np.ones(len(length), np.int64), capacity)
    open_ = (np.arange(count) == space.argmax() if certified else True) & (space > 0)
    return pa.table({"item": item, "length": length, "sequence_id": sequence, "offset": offset, "open": open_[bins]})


def packer(capacity: int, step: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Packs a group under sequence numbers that no other group or step has."""

    def packed(key: tuple, table: pa.Table) -> pa.Table:
        return pack_group(table, capacity, (step << 60) + (key[0].as_py() << 32))

    return packed


def pack(
    pieces: DataFrame, capacity: int = CAPACITY, length_col: str = "length", group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """All rows of ``pieces`` with the sequence each is put in and its place there: ``sequence_id``, ``offset``.

    Columns of these names are replaced, all others stay. Sequences are filled from offset 0 without gaps. Null lengths
    count as 0; a row longer than ``capacity`` gets a sequence of its own. Repeated rows are packed each on their own.

    The rows and every exchange's result are stored in the shared folder, so a lost executor costs one step. Packing
    moves only an item number and a length for each row. A group holds about ``group_pieces`` rows, which bounds a task.
    """
    spark = pieces.sparkSession
    folder = work_dir(spark, "packing")

    def stored(name: str, found: DataFrame) -> DataFrame:
        found.write.parquet(f"{folder}/{name}")
        return spark.read.schema(found.schema).parquet(f"{folder}/{name}")

    length = F.greatest(F.coalesce(F.col(length_col).cast("long"), F.lit(0)), F.lit(0))
    kept = [F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")]
    sized = pieces.select(length.alias("length"), F.struct(*kept).alias("row")).sortWithinPartitions("length")
    rows = stored("rows", sized.withColumn("item", F.monotonically_increasing_id()))
    sizes = rows.groupBy(F.least("length", F.lit(capacity)).alias("length")).count().toPandas()
    needed = sequences_needed(sizes["length"].to_numpy(np.int64), sizes["count"].to_numpy(np.int64), capacity)

    none = F.lit(None).cast("long")
    waiting = rows.select("item", "length", none.alias("sequence_id"), none.alias("offset"))
    left, placed, used = int(sizes["count"].sum()), [], 0
    for step in range(EXCHANGES + 1):
        groups = max(1, -(-left // group_pieces))
        if step:  # a sequence's pieces stay together, so that it can be kept as it is
            group = F.pmod(F.xxhash64("sequence_id", F.lit(step)), F.lit(groups))
        else:  # items are numbered by length in each partition, so every group gets its share of each length
            group = (F.shiftright("item", 33) + F.col("item").bitwiseAND((1 << 33) - 1)) % groups
        dealt = waiting.groupBy(group.alias("group")).applyInArrow(packer(capacity, step), PLACED)
        latest = stored(f"step-{step}", dealt)
        placed.append(latest)
        facts = latest.agg(
            F.count_distinct("sequence_id").alias("all"),
            F.count_distinct(F.when(F.col("open"), F.col("sequence_id"))).alias("open"),
            F.count_if("open").alias("left"),
        ).first()
        if groups == 1 or facts["open"] < 2 or used + facts["all"] == needed:
            break
        used += facts["all"] - facts["open"]
        left, waiting = facts["left"], latest.where("open").drop("open")
    final = placed.pop()
    for earlier in placed:
        final = final.union(earlier.where("not open"))
    return rows.join(final.select("item", "sequence_id", "offset"), "item").select("row.*", "sequence_id", "offset")


def document_packing(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces of at most 4096 tokens, each with its sequence and its place there."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    pieces = token_pieces(docs, os.path.join(folder, TOKENIZER_FILE))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
