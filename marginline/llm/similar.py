"""Near-duplicate documents: an exact Jaccard join over word shingles with multi-match prefixes.

Shingles are ordered by how rare they are. Two sets that are similar enough must share some of their first
shingles, and the longer the prefixes, the more of them. A document's prefix is lengthened while the expected cost of
its candidates falls. Pairs that share fewer prefix shingles than their lengths demand are never compared.

Documents with equal sets are one node. Large groups of near copies share nearly everything, so comparing all their pairs
would grow with the square of the group. Each shared shingle therefore first pairs its documents with one
of them; once those pairs have been checked, only pairs that are still unconnected are looked at. Of a shingle that many
documents share, only documents of like size are brought together, and only pairs whose outlines differ little enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginline.llm.components import connected_components
from marginline.llm.postings import PACKED, bucket_count, pack, packed_rows, release_shuffles, shared_keys
from marginline.llm.text import finish, rolling_shingles, shingle_sets, slices, text_bytes, words
from marginline.session import work_dir

PERCENT = 75
SHINGLE_WORDS = 5
SKETCH = 1 << 22  # the fewer shingles share a cell, the better rare ones are told from common ones
SKETCH_PARTS = 256
LEVELS = 8  # of a cell's count, for each doubling
OCCURRENCES = np.exp2(np.arange(256) / LEVELS) - 1  # that a level stands for
LONGEST_MATCH = 8
COMPARE_COST = 50.0  # of one candidate, in prefix shingles
GROUP_SHINGLES = 1 << 19  # of the sets that one task compares at a time
SMALL_TABLE_ROWS = 1_000_000  # rows of a few numbers each
TOKEN_BITS = 40
CENTRES = 16
FEWER = 8  # one in so many shingles pairs its documents before all do,
CROWD = 64  # if an unsettled document shares its shingles with more others than this, on average
OUTLINE_WORDS = 16
SHORT_LIST = 8  # owners of a shingle that are paired without comparing outlines


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    raw, offsets = text_bytes(texts)
    for a, b in slices(offsets, 1 << 20):
        yield from shingle_sets(raw[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], SHINGLE_WORDS)


def node_of(shingles: np.ndarray) -> int:
    """The hash by which equal sets are one node."""
    return int(finish(np.array([shingles.sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def outline(shingles: np.ndarray) -> np.ndarray:
    """One bit per hash cell: whether the set has an odd number of shingles there.

    Shingles that two sets share cancel out, so their outlines differ in no more bits than the sets do in shingles.
    """
    cells = np.bincount((shingles >> np.uint64(32)).astype(np.int64) % (64 * OUTLINE_WORDS), minlength=64 * OUTLINE_WORDS)
    return np.packbits((cells & 1).astype(np.uint8)).view(np.int64)


def count_sketch(texts: DataFrame) -> np.ndarray:
    """How often shingles of each of ``SKETCH`` hash cells occur; an upper estimate for every shingle.

    Counts are given as levels, which take a byte each (see ``OCCURRENCES``).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SKETCH, np.uint32)
        for batch in batches:
            raw, offsets = text_bytes(batch.column(0))
            for a, b in slices(offsets, 1 << 20):
                hashes, _, _ = words(raw[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                cells = rolling_shingles(hashes, SHINGLE_WORDS) & np.uint64(SKETCH - 1)
                np.add.at(total, cells, 1)
        parts = [p.tobytes() for p in np.split(total, SKETCH_PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SKETCH_PARTS), pa.int32()), pa.array(parts)], ["part", "counts"])

    def add(part: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SKETCH // SKETCH_PARTS, np.int64)
        for batch in batches:
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_buffer(), np.uint32)
        level = np.minimum(np.rint(LEVELS * np.log2(total + 1)), 255).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([part[0].as_py()], pa.int32()), pa.array([level.tobytes()])], ["part", "counts"])

    kind = "part int, counts binary"
    rows = texts.mapInArrow(count, kind).groupBy("part").applyInArrow(add, kind).collect()
    if not rows:
        return np.zeros(SKETCH, np.uint8)
    return np.concatenate([np.frombuffer(r["counts"], np.uint8) for r in sorted(rows, key=lambda r: r["part"])])


def prefix(shingles: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, int]:
    """The shingles that this set is looked up by, and the number of matches that its prefix length stands for.

    ``others`` says how many other documents each shingle is expected in. A prefix that stands for ``m``
    matches has ``m - 1`` shingles more than the shortest one. Similar sets share at least the lesser ``m`` of the two.
    """
    size = len(shingles)
    order = np.argsort(np.ceil(np.log2(others + 1)), kind="stable")
    least = -(-PERCENT * size // 100)
    shortest = size - least + 1
    matches = np.arange(1, min(LONGEST_MATCH, least) + 1)
    expected = np.cumsum(others[order[: shortest + len(matches) - 1]])[shortest - 1 :]
    chosen = int(np.argmin(matches + expected + COMPARE_COST * expected / matches)) + 1
    return shingles[order[: shortest + chosen - 1]], chosen


def shared_prefixes(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """Two kinds of rows: ``doc`` (a: document, b: node, n: set size, rest: shingles after the prefix, outline) and
    ``token`` (a: shingle, b: node) for prefix shingles that several nodes have."""
    cells = np.bincount(levels, minlength=256)
    typical = max(float(OCCURRENCES[np.searchsorted(cells.cumsum(), SKETCH / 2)]), 1.0)
    excess = np.maximum(OCCURRENCES / typical - 1, 0)
    buckets = bucket_count(cells @ OCCURRENCES * (100 - PERCENT) / 100)
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, rows, found = [], [], []
            for doc, shingles in zip(batch.column(0).to_pylist(), _sets(batch.column(1))):
                size = len(shingles)
                node = node_of(shingles)
                others = excess[shared.value[(shingles & np.uint64(SKETCH - 1)).astype(np.int64)]]
                first, matches = prefix(shingles, others) if size else (shingles, 0)
                rows.append((doc, node, size, -(-PERCENT * size // 100) - matches, *outline(shingles)))
                if size:
                    nodes.append(node)
                    found.append(first)
            parts = np.array(rows, dtype=np.int64).reshape(-1, 4 + OUTLINE_WORDS)
            # Documents travel beside the shingles, in buckets with negative numbers.
            yield packed_rows([-1 - (len(parts) and int(parts[0, 0]) % 16)], [parts.tobytes()])
            ids, first_at = np.unique(np.array(nodes, np.int64), return_index=True)  # copies in a batch are posted once
            yield pack(ids.tolist(), [finish(found[i]) for i in first_at], buckets, TOKEN_BITS // 8)

    def gather(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = key[0].as_py()
        blobs = (blob.as_py() for batch in batches for blob in batch.column("packed"))
        if bucket < 0:
            for blob in blobs:
                part = np.frombuffer(blob, np.int64).reshape(-1, 4 + OUTLINE_WORDS)
                outlines = pa.FixedSizeListArray.from_arrays(part[:, 4:].ravel(), OUTLINE_WORDS).cast(pa.list_(pa.int64()))
                yield _kind("doc", outlines, *part[:, :4].T)
            return
        # Shortened shingles may meet by chance; such pairs fail the comparison of whole sets.
        token, node = shared_keys(blobs, TOKEN_BITS // 8)
        token = token.astype(np.int64)
        none = pa.nulls(len(node), pa.list_(pa.int64()))
        yield _kind("token", none, token + (bucket << TOKEN_BITS), node, 0 * node, 0 * node)

    posted = docs.mapInArrow(post, PACKED)
    return posted.groupBy("bucket").applyInArrow(gather, "kind string, a long, b long, n long, rest long, outline array<long>")


def _kind(kind: str, outlines: pa.Array, *columns: np.ndarray) -> pa.RecordBatch:
    names = pa.array([kind] * len(outlines), pa.string())
    numbers = [pa.array(c.astype(np.int64)) for c in columns]
    return pa.RecordBatch.from_arrays([names, *numbers, outlines], ["kind", "a", "b", "n", "rest", "outline"])


def outlines_fit() -> Column:
    """Whether two sets, ``n_a`` and ``n_b`` shingles large, can be similar for all that their outlines tell.

    Similar sets differ in ``(100 - PERCENT) (n_a + n_b) / (100 + PERCENT)`` shingles at most.
    """
    apart = " + ".join(f"bit_count(outline_a[{k}] ^ outline_b[{k}])" for k in range(OUTLINE_WORDS))
    return F.expr(f"{100 + PERCENT} * ({apart}) <= {100 - PERCENT} * (n_a + n_b)")


def plausible(pairs: DataFrame, nodes: DataFrame, share: float = 1.0) -> DataFrame:
    """Pairs whose sizes and shared prefix shingles (``met``) allow them to be similar.

    Sets of sizes a and b need an overlap of ``PERCENT (a + b) / (100 + PERCENT)``; at most the shingles after one of the
    prefixes can be missing from ``met``. ``share`` below 1 asks for that part of it only. Outlines must allow it, too.
    """
    a = nodes.select(*[F.col(c).alias(d) for c, d in (("node", "a"), ("n", "n_a"), ("rest", "rest_a"), ("outline", "outline_a"))])
    b = nodes.select(*[F.col(c).alias(d) for c, d in (("node", "b"), ("n", "n_b"), ("rest", "rest_b"), ("outline", "outline_b"))])
    needed = F.ceil(PERCENT * (F.col("n_a") + F.col("n_b")) / (100 + PERCENT)) - F.greatest("rest_a", "rest_b")
    alike = 100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b")
    return pairs.join(a, "a").join(b, "b").where(alike & (F.col("met") >= needed * share) & outlines_fit()).select("a", "b", "n_b")


def similar_pairs(docs: DataFrame, pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Those of ``pairs`` whose shingle sets are similar, compared in full.

    Every pair's second set (of ``n_b`` shingles) travels to its first one. A node with many or large partners is dealt
    over several groups.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.sum("n_b") / GROUP_SHINGLES).alias("parts"))
    dealt = pairs.join(parts, "a").withColumn("part", F.pmod(F.xxhash64("b"), "parts")).select("a", "b", "part")
    firsts = dealt.select(F.col("a").alias("node"), "a", "part", F.lit(True).alias("first")).distinct()
    seconds = dealt.select(F.col("b").alias("node"), "a", "part", F.lit(False).alias("first"))
    places = (
        firsts.union(seconds)
        .join(nodes.select("node", "doc"), "node")
        .groupBy("doc", "node")
        .agg(F.collect_list(F.struct("a", "part", "first")).alias("places"))
    )
    wanted = _stored(places, "places")
    if wanted.count() <= SMALL_TABLE_ROWS:
        wanted = F.broadcast(wanted)

    def pack_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, packed, held = batch.column("node").to_pylist(), [], 0
            for row, shingles in enumerate(_sets(batch.column("text")), 1):
                # Null for rows that repeat the id with another text.
                packed.append(shingles.tobytes() if node_of(shingles) == nodes[row - 1] else None)
                held += len(shingles)
                if held >= GROUP_SHINGLES or row == len(nodes):
                    part = batch.slice(row - len(packed), len(packed))
                    columns = [part.column("node"), part.column("places"), pa.array(packed, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["node", "places", "shingles"])
                    packed, held = [], 0

    def compare(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        first = np.frombuffer(table.filter(table["first"])["shingles"][0].as_py(), np.uint64)
        others = table.filter(pa.compute.invert(table["first"]))
        linked = []
        for node, blob in zip(others["node"].to_pylist(), others["shingles"]):
            second = np.frombuffer(blob.as_py(), np.uint64)
            at = np.minimum(np.searchsorted(first, second), len(first) - 1)
            both = int((first[at] == second).sum())
            if 100 * both >= PERCENT * (len(first) + len(second) - both):
                linked.append(node)
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()] * len(linked), pa.int64()), pa.array(linked, pa.int64())], ["a", "b"]
        )

    kind = "node long, places array<struct<a:long,part:long,first:boolean>>, shingles binary"
    sets = docs.join(wanted, "doc").select("text", "node", "places").mapInArrow(pack_sets, kind).where("shingles is not null")
    return sets.select("node", "shingles", F.inline("places")).groupBy("a", "part").applyInArrow(compare, "a long, b long")


def open_tokens(tokens: DataFrame, roots: DataFrame) -> DataFrame:
    """The rows of shingles whose nodes are not all in one component yet, with each node's ``root`` and the shingle's number
    of ``owners``."""
    known = tokens.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    spread = known.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("owners"))
    return known.join(spread.where("low < high").select("token", "owners"), "token")


def star_pairs(tokens: DataFrame) -> DataFrame:
    """Pairs of each shingle's chosen node with its other nodes: a, b and the shingles they ``met`` by.

    Shingles choose by one of ``CENTRES`` orders, so members of a large group of near copies meet several centres.
    """
    order = F.xxhash64("node", F.pmod("token", F.lit(CENTRES)))
    centres = tokens.groupBy("token").agg(F.min(F.struct(order, "node")).alias("centre"))
    met = tokens.join(centres, "token").where("node <> centre.node")
    return met.groupBy(F.col("centre.node").alias("a"), F.col("node").alias("b")).agg(F.count("*").alias("met"))


def remaining_pairs(tokens: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs that share prefix shingles but no component: a, b and the shingles they ``met`` by.

    Owners of a shingle are dealt into bands of set sizes. Similar sets lie in the same band or in neighbouring ones.
    Pairs whose outlines rule them out are not formed; all others meet by every prefix shingle they share.
    """
    band = F.floor(F.log("n") / math.log(100 / PERCENT) + 1e-9)
    sized = tokens.where(F.col("owners") > SHORT_LIST).join(nodes.select("node", "n", "outline"), "node").withColumn("band", band)
    smaller = sized.select("token", "band", *[F.col(c).alias(f"{c}_a") for c in ("node", "root", "n", "outline")])
    larger = sized.select(
        "token", F.explode(F.array("band", F.col("band") - 1)).alias("band"), *[F.col(c).alias(f"{c}_b") for c in ("node", "root", "n", "outline")]
    )
    ordered = (F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("node_a") < F.col("node_b")))
    near = smaller.join(larger, ["token", "band"]).where(ordered & (F.col("root_a") != F.col("root_b")) & outlines_fit())
    few = tokens.where(F.col("owners") <= SHORT_LIST)
    a = few.select("token", F.col("node").alias("node_a"), F.col("root").alias("root_a"))
    b = few.select("token", F.col("node").alias("node_b"), F.col("root").alias("root_b"))
    short = a.join(b, "token").where("node_a < node_b and root_a <> root_b")
    pair = F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")
    return near.select(*pair).union(short.select(*pair)).groupBy("a", "b").agg(F.count("*").alias("met"))


def _stored(table: DataFrame, name: str) -> DataFrame:
    folder = work_dir(table.sparkSession, name)
    table.write.parquet(folder)
    release_shuffles(table.sparkSession)
    return table.sparkSession.read.parquet(folder)


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ``n_shingles`` and ``component_id``: the least id reachable over links of similar documents.

    Documents without words have no shingles and are linked with nothing. Rows that repeat an id are each placed by
    their own text. Null ids are left out.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    found = _stored(shared_prefixes(texts, count_sketch(texts.select("text"))), "prefixes")
    members = found.where("kind = 'doc'").select(F.col("a").alias("doc"), F.col("b").alias("node"), "n", "rest", "outline")
    nodes = members.where("n > 0").groupBy("node").agg(F.min("doc").alias("doc"), F.first("n").alias("n"), F.first("rest").alias("rest"), F.first("outline").alias("outline"))
    tokens = found.where("kind = 'token'").select(F.col("a").alias("token"), F.col("b").alias("node"))

    def joined(pairs: DataFrame, roots: DataFrame | None = None) -> DataFrame:
        """The components after those of ``pairs`` that are similar have been linked, too."""
        links = similar_pairs(texts, _stored(pairs, "pairs"), nodes)
        known = links if roots is None else roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(links)
        return connected_components(known)

    roots = joined(plausible(star_pairs(tokens), nodes, 0.5 / CENTRES))
    unsettled = _stored(open_tokens(tokens, roots), "open")
    if (unsettled.agg(F.avg("owners")).first()[0] or 0) > CROWD:
        # Members of a large group share many shingles, so a few of these already join most of it.
        some = remaining_pairs(unsettled.where(F.pmod("token", F.lit(FEWER)) == 0), nodes)
        roots = joined(plausible(some, nodes, 0.5 / FEWER), roots)
        unsettled = _stored(open_tokens(tokens, roots), "open")
    roots = joined(plausible(remaining_pairs(unsettled, nodes), nodes), roots)
    placed = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = placed.where("n > 0").groupBy("root").agg(F.min("doc").alias("component"))
    own = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc"))
    return placed.join(least, "root", "left").select(
        F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), own.alias("component_id")
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
