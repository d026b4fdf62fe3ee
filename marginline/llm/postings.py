"""Finding keys that several owners share, for far more keys than could be shuffled as rows.

Each Arrow batch packs its (owner, key) pairs into one binary value per bucket of keys. A bucket is sorted in one task,
where keys with a single owner are dropped. The number of buckets follows the number of keys, which bounds a task's memory.
"""

from __future__ import annotations

import gc
import time
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

PACKED = "bucket int, packed binary"
BUCKET_KEYS = 1_000_000


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of passes whose results are stored.

    Spark deletes them when the driver's JVM collects the plans that they belong to, which may otherwise be long after.
    The JVM learns a moment late what Python has let go, and some plans only go in a second collection.
    """
    gc.collect()
    for _ in range(2):
        time.sleep(1)
        spark.sparkContext._jvm.System.gc()


def bucket_count(keys: float) -> int:
    return int(keys / BUCKET_KEYS) + 1


def pack(
    owners: list[int], keys: list[np.ndarray], buckets: int, width: int = 8,
    values: list[np.ndarray] | None = None, value_width: int = 0,
) -> pa.RecordBatch:
    """One row per bucket with the low ``width`` bytes of each key, and those of its value if there are values.

    The bucket comes from a key's high bytes, so that ``width`` may leave some of them out.
    """
    flat = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
    ids = np.array(owners, dtype=np.int64)
    bucket = (flat >> np.uint64(40)) % np.uint64(buckets)
    order = np.argsort(bucket.astype(np.uint16) if buckets < 65536 else bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    parts = [flat.view(np.uint8).reshape(-1, 8)[:, :width]]
    if values:
        parts.append(np.concatenate(values).view(np.uint8).reshape(-1, 8)[:, :value_width])
    packed = []
    for a, b in zip(edges[:-1], edges[1:]):
        part = order[a:b]  # still by owner
        own, runs = np.unique(owner[part], return_counts=True)
        head = np.int64(len(own)).tobytes() + ids[own].tobytes() + runs.astype(np.int32).tobytes()
        packed.append(head + b"".join(p[part].tobytes() for p in parts))
    return packed_rows(range(buckets), packed)


def unpack(blobs: Iterable[bytes], width: int = 8, value_width: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, owners and values of a bucket, as packed."""
    found = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for blob in blobs:
        count = int(np.frombuffer(blob, np.int64, 1)[0])
        runs = np.frombuffer(blob, np.int32, count, 8 + 8 * count)
        rows, at = int(runs.sum()), 8 + 12 * count
        found[1].append(np.repeat(np.frombuffer(blob, np.int64, count, 8), runs))
        for column, size in ((0, width), (2, value_width)):
            if size:
                wide = np.zeros((rows, 8), np.uint8)
                wide[:, :size] = np.frombuffer(blob, np.uint8, rows * size, at).reshape(-1, size)
                found[column].append(wide.view(np.uint64).ravel())
                at += rows * size
    return np.concatenate(found[0]), np.concatenate(found[1]), np.concatenate(found[2])


def packed_rows(buckets: Iterable[int], packed: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(buckets, pa.int32()), pa.array(packed, pa.binary())], ["bucket", "packed"])


def shared_keys(blobs: Iterable[bytes], width: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a bucket that have several owners, and those owners; sorted by key, then owner."""
    key, owner, _ = unpack(blobs, width)
    order = np.argsort(key)
    key, owner = key[order], owner[order]
    several = np.zeros(len(key), bool)
    several[1:] = key[1:] == key[:-1]
    several[:-1] |= several[1:]
    key, owner = key[several], owner[several]
    order = np.lexsort((owner, key))
    key, owner = key[order], owner[order]
    fresh = np.ones(len(key), bool)
    fresh[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
    key, owner = key[fresh], owner[fresh]
    starts, runs = key_runs(key)
    kept = np.repeat(runs > 1, runs)
    return key[kept], owner[kept]


def key_runs(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal keys."""
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    return starts, np.diff(np.append(starts, len(key)))
