"""Aligning the tokens that two vocabularies make of the same texts.

Places where tokens of both end at the same byte cut a text into groups. They are found by divide and conquer: a shared end
near the middle splits a stretch, and both halves are searched in turn until a stretch has none. Tokens of a group that
share bytes are linked; how many documents link two token ids tells which ids stand for each other.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marginline.llm.remembered import Remembered
from marginline.session import work_dir

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
PIECE_SPACE = "▁"
LINKS_AT_ONCE = 5_000_000
REMEMBERED_PARTS = 250_000
WHITE = "\t-\r \x85\xa0  -     　"
WORD_END = re.compile(f"(?<=[^{WHITE}]) (?=.)", re.DOTALL)
JOINED_WORDS = re.compile(f"[^{WHITE}] ".encode())
OWN = (
    "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string, links binary, times binary"
)

# Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as the characters from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_OF = {chr(b): b for b in PRINTABLE} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}


def shared_end(a_ends: list[int], b_ends: list[int], a0: int, a1: int, b0: int, b1: int) -> tuple[int, int] | None:
    """Of tokens ``a0`` to ``a1`` and ``b0`` to ``b1``, which cover the same bytes, how many end by the shared end that
    is nearest to the middle; None if only their last ends are shared."""
    middle = ((a_ends[a0 - 1] if a0 else 0) + a_ends[a1 - 1]) // 2
    right = bisect_left(a_ends, middle, a0, a1 - 1)
    left = right - 1
    while left >= a0 or right < a1 - 1:
        if right == a1 - 1 or (left >= a0 and middle - a_ends[left] <= a_ends[right] - middle):
            i, left = left, left - 1
        else:
            i, right = right, right + 1
        j = bisect_left(b_ends, a_ends[i], b0, b1)
        if b_ends[j] == a_ends[i]:
            return i + 1, j + 1
    return None


def shared_groups(a_ends: list[int], b_ends: list[int]) -> list[tuple[int, int, int, int]]:
    """First and last token (exclusive) of either side for every group, in order. Both sides must end at one byte."""
    groups, waiting = [], [(0, len(a_ends), 0, len(b_ends))] if a_ends else []
    while waiting:
        a0, a1, b0, b1 = waiting.pop()
        cut = shared_end(a_ends, b_ends, a0, a1, b0, b1) if a1 - a0 > 1 < b1 - b0 else None
        if cut:
            waiting += [(cut[0], a1, cut[1], b1), (a0, cut[0], b0, cut[1])]
        else:
            groups.append((a0, a1, b0, b1))
    return groups


class Part(NamedTuple):
    """What a stretch of text adds to its document; ``links`` has the number of every linked occurrence's pair of ids."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: bytes


NOTHING = Part(0, 0, 0, "", b"")


class Parts:
    """Each stretch of text seen with its aligned tokens; None where the tokens don't spell the text.

    A space after a word starts a new token in most vocabularies. Both sides then always share the end of that word, so
    texts are cut there and every different word is aligned once. Other vocabularies align whole texts.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_size = self.b.get_piece_size()
        names = self.a.get_vocab(with_added_tokens=True)
        self.a_bytes = {i: bytes(map(BYTE_OF.__getitem__, name)) for name, i in names.items()}
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
            else self.b.id_to_piece(i).replace(PIECE_SPACE, " ").encode()
            for i in range(self.b_size)
        ]
        self.link_type = "I" if len(names) * self.b_size <= 1 << 32 else "Q"
        self.known = Remembered(self.aligned, REMEMBERED_PARTS)
        self.by_word = not any(map(JOINED_WORDS.search, [*self.a_bytes.values(), *self.b_bytes]))

    def aligned(self, text: str) -> Part | None:
        spaced = " " + text
        a, b = self.a.encode(spaced, add_special_tokens=False).ids, self.b.encode(text)
        a_bytes, b_bytes = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == spaced.encode():
            return None
        a_ends, b_ends = [*accumulate(map(len, a_bytes))], [*accumulate(map(len, b_bytes))]
        groups, links = shared_groups(a_ends, b_ends), array(self.link_type)
        for i, a1, j, b1 in groups:
            while i < a1:
                links.append(a[i] * self.b_size + b[j])
                i, j = i + (a_ends[i] <= b_ends[j]), j + (b_ends[j] <= a_ends[i])
        a_names, b_names = [*map(str, a)], [*map(str, b)]
        written = [f"{','.join(a_names[a0:a1])}|{','.join(b_names[b0:b1])}" for a0, a1, b0, b1 in groups]
        return Part(len(a), len(b), len(groups), ";".join(written), links.tobytes())

    def of_text(self, text: str | None) -> list[Part]:
        """The text's parts in order; none if the text is null or empty or any of its tokens don't spell it."""
        if not text:
            return []
        found = [*map(self.known.__getitem__, WORD_END.split(text) if self.by_word else [text])]
        return [] if None in found else found


@lru_cache(maxsize=1)
def known_parts(byte_level: str, pieces: bytes) -> Parts:
    """Kept between a worker's tasks."""
    return Parts(byte_level, pieces)


def encoded(vocabularies: object, with_groups: bool) -> object:
    """Arrow function of a text column: each text's own figures, its different links and how often it has each."""

    @F.arrow_udf(OWN)
    def own(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = known_parts(*vocabularies.value)

        def row(text: str | None) -> tuple:
            n_a, n_b, n_groups, groups, links = zip(*known.of_text(text) or [NOTHING])
            link, times = np.unique(np.frombuffer(b"".join(links), known.link_type), return_counts=True)
            written = ";".join(groups)
            digest = hashlib.sha256(written.encode()).hexdigest() if written else ""
            return (
                sum(n_a), sum(n_b), sum(n_groups), int(times.sum()), digest, written if with_groups else None,
                link.tobytes(), times.astype(np.uint32).tobytes(),
            )

        names = [field.split()[0] for field in OWN.split(", ")]
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.binary()] * 2
        for texts in columns:
            values = zip(*(row(t.as_py()) for t in texts)) if len(texts) else [[]] * len(names)
            yield pa.StructArray.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names)

    return own


def numbers(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All numbers that a column of binary values holds, and how many each value has."""
    size = np.dtype(kind).itemsize
    values = column.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = values.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if len(values) and data is not None else b""
    return np.frombuffer(raw, kind), np.diff(offsets) // size


def link_counts(links: DataFrame, kind: str, b_size: int) -> DataFrame:
    """How many rows of the only column have each link: ``link``, ``docs``, and ``best`` if no other b is linked to its a
    in more. Every batch is counted before anything is shuffled."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            link, docs = np.unique(numbers(batch.column(0), kind)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(link.astype(np.int64)), pa.array(docs)], ["link", "docs"])

    summed = links.mapInArrow(counted, "link long, docs long").groupBy("link").agg(F.sum("docs").alias("docs"))
    highest = F.max("docs").over(Window.partitionBy(F.floor(F.col("link") / b_size)))
    return summed.withColumn("best", F.col("docs") == highest)


def summed(counts: object, kind: str) -> object:
    """Arrow function of links and their numbers of times: how many are best ones, and their counts in all."""

    @F.arrow_udf("n_best long, count_sum long")
    def sums(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        held, docs, best = counts.value
        for links, times in columns:
            link, sizes = numbers(links, kind)
            place = np.minimum(np.searchsorted(held, link), len(held) - 1)
            repeats = np.where(held[place] == link, numbers(times, "I")[0], 0) if len(held) else np.zeros(0, np.int64)
            ends = np.cumsum(sizes)
            totals = [np.append(0, np.cumsum(repeats * values[place])) for values in (best, docs)]
            yield pa.StructArray.from_arrays([pa.array(t[ends] - t[ends - sizes]) for t in totals], ["n_best", "count_sum"])

    return sums


def align_tokens(
    docs: DataFrame, byte_level_path: str, piece_path: str, text_col: str = "text", with_groups: bool = False,
    links_at_once: int = LINKS_AT_ONCE,
) -> DataFrame:
    """Each text's alignment between a byte-level vocabulary (a) and a SentencePiece vocabulary (b).

    Both encode the text after one space, without special tokens. The text column gives way to ``n_a`` and ``n_b``
    (tokens), ``n_groups``, ``n_links`` (pairs of token occurrences that share bytes), ``n_best`` (links to the b that
    most documents link to that a, ties included), ``count_sum`` (the documents that have each link's ids, summed over
    links), ``groups_sha256``, and with ``with_groups`` the ``groups`` themselves, written ``a1,a2|b1;a3|b2,b3``. Other
    columns of these names are replaced. Null and empty texts, and those that either side's tokens don't spell, have no
    tokens: zeros and an empty digest. Repeated rows count each.

    Texts are encoded once and never shuffled. Their links are stored in the shared folder, counted, and summed up against
    the counts, ``links_at_once`` of which go to every task at a time. Vocabularies, not the number of texts, limit how
    many there are; the table is stored again after each such block but the last.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "alignment")

    def stored(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    with open(byte_level_path, encoding="utf-8") as a, open(piece_path, "rb") as b:
        definitions = a.read(), b.read()
    parts = known_parts(*definitions)
    kind, b_size = parts.link_type, parts.b_size
    vocabularies = spark.sparkContext.broadcast(definitions)

    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", *["groups"] * with_groups]
    others = [c for c in docs.columns if c not in (*names, text_col)]
    row = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.lit(None)
    found = stored("texts", docs.select(row.alias("row"), encoded(vocabularies, with_groups)(F.col(text_col)).alias("own")))
    counts = stored("counts", link_counts(found.select("own.links"), kind, b_size))
    zero = F.lit(0).cast("long")
    found = found.withColumn("sums", F.struct(zero.alias("n_best"), zero.alias("count_sum")))
    blocks = max(1, -(-counts.count() // links_at_once))
    for block in range(blocks):
        own = counts.where(F.pmod(F.xxhash64("link"), F.lit(blocks)) == block)
        held = spark.sparkContext.broadcast([c.to_numpy() for c in own.orderBy("link").toArrow().columns])
        more = summed(held, kind)(F.col("own.links"), F.col("own.times"))
        found = found.withColumn("more", more).withColumn("sums", F.struct(*[
            (F.col(f"sums.{n}") + F.col(f"more.{n}")).alias(n) for n in ("n_best", "count_sum")
        ])).drop("more")
        if block < blocks - 1:
            found = stored(f"block-{block}", found)
    places = {n: F.col(f"{'sums' if n in ('n_best', 'count_sum') else 'own'}.{n}").alias(n) for n in names}
    return found.select(*[F.col(f"row.`{c}`") for c in others], *places.values())


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies match in every document, with a digest of the alignment."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return align_tokens(docs, os.path.join(folder, BYTE_LEVEL_FILE), os.path.join(folder, PIECE_FILE))
