"""Token counts under a byte-pair vocabulary, without producing token identifiers.

A text's count is its number of initial symbols less the number of merges. Merges are found with a heap
of adjacent pairs over a linked list of symbols: the pair whose merged piece ranks lowest is joined
first, ties from the left.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
REMEMBERED_CHUNKS = 1_000_000
SIZES = 1 << 12


def read_ranks(model_path: str) -> dict[str, int]:
    """Piece to merge rank (lower merges first) of a SentencePiece BPE model with byte fallback and no
    text normalisation."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    scores = {
        model.id_to_piece(i): model.get_score(i)
        for i in range(model.get_piece_size())
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    }
    order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
    return {piece: order[score] for piece, score in scores.items()}


def punctuation_class(ranks: dict[str, int]) -> str:
    """Characters that pieces join to ASCII punctuation, directly or through one another.

    No merge can cross from these characters to any others, so texts may be cut there.
    """
    neighbours: dict[str, set[str]] = {}
    for piece in ranks:
        for a, b in zip(piece, piece[1:]):
            if SPACE not in (a, b):
                neighbours.setdefault(a, set()).add(b)
                neighbours.setdefault(b, set()).add(a)
    reached = set("\n\t!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
    waiting = list(reached)
    while waiting:
        for other in neighbours.get(waiting.pop(), ()):
            if other not in reached:
                reached.add(other)
                waiting.append(other)
    return "".join(sorted(reached))


class ChunkCounts(dict):
    """Token count of each chunk seen; computed by merging when first asked for."""

    def __init__(self, ranks: dict[str, int]):
        super().__init__()
        self.ranks = ranks
        self.symbols = {piece for piece in ranks if len(piece) == 1}
        joined = re.escape(punctuation_class(ranks))
        self.chunks = re.compile(f"{SPACE}*[{joined}]+|{SPACE}*[^{SPACE}{joined}]+|{SPACE}+")

    def __missing__(self, chunk: str) -> int:
        if len(self) >= REMEMBERED_CHUNKS:
            self.clear()
        count = self[chunk] = self.merged(chunk)
        return count

    def merged(self, chunk: str) -> int:
        """Initial symbols (a character outside the vocabulary is one symbol per UTF-8 byte) less merges.

        A heap entry is one integer: rank, then position, then the length of the merged piece, which
        tells whether either symbol has changed since.
        """
        ranks = self.ranks
        end = len(chunk)
        total = end if self.symbols.issuperset(chunk) else sum(1 if c in ranks else len(c.encode()) for c in chunk)
        heap = []
        step = end * SIZES
        for i in range(end - 1):
            rank = ranks.get(chunk[i : i + 2])
            if rank is not None:
                heap.append(rank * step + i * SIZES + 2)
        if not heap:
            return total
        heapq.heapify(heap)
        stops = list(range(1, end + 1))  # where the symbol that starts here ends; 0 once merged away
        previous = list(range(-1, end - 1))
        while heap:
            left, size = divmod(heapq.heappop(heap) % step, SIZES)
            right = stops[left]
            if not right or right == end or stops[right] - left != size:
                continue
            after = stops[left] = stops[right]
            stops[right] = 0
            total -= 1
            if after < end:
                previous[after] = left
                rank = ranks.get(chunk[left : stops[after]])
                if rank is not None:
                    heapq.heappush(heap, rank * step + left * SIZES + stops[after] - left)
            before = previous[left]
            if before >= 0:
                rank = ranks.get(chunk[before:after])
                if rank is not None:
                    heapq.heappush(heap, rank * step + before * SIZES + after - before)
        return total

    def of_text(self, text: str | None) -> int:
        if not text:
            return 0
        spaced = SPACE + text.replace(" ", SPACE)
        return sum(map(self.__getitem__, self.chunks.findall(spaced)))


def count_tokens(docs: DataFrame, model_path: str, text_col: str = "text", out: str = "n_tokens") -> DataFrame:
    """Add each whole text's token count as ``out``; null and empty texts count 0.

    Repeated rows are counted each on their own, and a column already named ``out`` is replaced. The
    vocabulary is read once and sent to the executors; only the text column reaches Python.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(model_path))

    @F.arrow_udf("long")
    def counts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = ChunkCounts(shared.value)
        for texts in columns:
            yield pa.array([known.of_text(t.as_py()) for t in texts], pa.int64())

    return docs.withColumn(out, counts(F.col(text_col)))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds the context limit."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(docs, os.path.join(folder, MODEL_FILE))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
