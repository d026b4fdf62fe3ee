"""Mixing documents to target shares of several properties at once, by iterative proportional fitting.

Tokens are summed per cell (a combination of source, language and topic). The cells' tokens are scaled to meet the
targets of one property after another until all hold together; no cell may exceed what it has. Each document
is then kept with the probability of its cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginline.llm.text import slices, text_bytes, words
from marginline.session import work_dir

NONE = "(none)"
FEW_CELLS = 100_000
ROUNDS = 200
LARGEST_MISS = 1e-4
TOPICS = 8
TERM_BYTES = 8
PROPERTIES = ("source", "lang", "topic")
KEPT_SHARE = 0.5
FLATTENING = 0.7

Shares = Mapping[str, Mapping[str, float]]  # property, category, share of the mix's tokens


def add_topics(docs: DataFrame, text_col: str = "text", topics: int = TOPICS) -> DataFrame:
    """Add ``n_tokens`` (words between white space) and ``topic``.

    The vocabulary of long words is dealt into ``topics`` groups; a text belongs to the group that most of its
    long words are in, as texts on one subject repeat its terms. Texts without long words have topic null.
    """

    @F.arrow_udf("struct<n_tokens:long,topic:string>")
    def read(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            raw, offsets = text_bytes(texts)
            rows = len(offsets) - 1
            counts, chosen = np.zeros(rows, np.int64), np.zeros(rows, dtype=object)
            for a, b in slices(offsets, 1 << 19):
                hashes, owner, starts = words(raw[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                counts[a:b] = np.bincount(owner, minlength=b - a)
                long = np.diff(np.append(starts, offsets[b] - offsets[a])) > TERM_BYTES
                cell = owner[long] * topics + (hashes[long] % np.uint64(topics)).astype(np.int64)
                table = np.bincount(cell, minlength=(b - a) * topics).reshape(b - a, topics)
                chosen[a:b] = np.where(table.any(axis=1), np.char.add("t", table.argmax(axis=1).astype(str)), None)
            yield pa.StructArray.from_arrays(
                [pa.array(counts), pa.array(chosen, pa.string())], ["n_tokens", "topic"]
            )

    found = docs.withColumn("_read", read(F.col(text_col)))
    return found.withColumns({c: F.col(f"_read.{c}") for c in ("n_tokens", "topic")}).drop("_read")


def flattening_factor(sums: Callable[[float], tuple[float, float]], budget: float) -> float:
    """The factor for which the targets ``least(held, factor * held ** FLATTENING)`` add up to ``budget``.

    ``sums`` gets a bound and gives two sums over the categories: the tokens of those that hold at most the bound, and
    ``held ** FLATTENING`` of the others.
    """
    bound = factor = 0.0
    while True:
        full, rest = sums(bound)
        if not rest:
            return factor
        factor = max(budget - full, 0.0) / rest
        reach = factor ** (1 / (1 - FLATTENING))
        if reach <= bound * (1 + 1e-9):
            return factor
        bound = reach


def flattened_targets(held: np.ndarray, budget: float) -> np.ndarray:
    """``budget`` tokens shared out so that small categories gain; none gets more than it holds."""

    def sums(bound: float) -> tuple[float, float]:
        full = held <= bound
        return held[full].sum(), (held[~full] ** FLATTENING).sum()

    return np.minimum(held, flattening_factor(sums, budget) * held**FLATTENING)


def reachable_budget(cells: DataFrame, budget: float, shares: Shares) -> float:
    """``budget``, or less if a category holds too few tokens for its share of it. Fails for shares that no mix can have."""
    for p, wanted in shares.items():
        rest = 1 - sum(wanted.values())
        if p not in PROPERTIES or rest < -1e-9 or min(wanted.values(), default=0) < 0:
            raise ValueError(f"shares of {p!r} must be of {', '.join(PROPERTIES)}, not negative and 1 together at most")
        named = F.when(F.col(p).isin(list(wanted)), F.col(p))
        held = dict(cells.groupBy(named.alias(p)).agg(F.sum("tokens")).collect())
        for name, share in [*wanted.items(), (None, rest)]:
            if share > 1e-9:
                if not held.get(name):
                    raise ValueError(f"{p} {name or 'other than those given'!r} has no tokens for its share of {share:.3g}")
                budget = min(budget, held[name] / share)
    return budget


def settled(misses: list[float]) -> bool:
    """Whether all targets are met, or five more rounds have brought them no nearer because they can't hold together."""
    return misses[-1] < LARGEST_MISS or len(misses) > 5 and misses[-1] > 0.99 * misses[-6]


def fit_cells(
    tokens: np.ndarray, codes: list[np.ndarray], targets: list[np.ndarray], taken: np.ndarray | None = None
) -> np.ndarray:
    """Tokens to take from each cell so that every property's categories reach their targets.

    ``codes`` has each cell's category number for every property. Stops when all targets are met to one in ten
    thousand, or when rounds bring them no nearer. Starts from ``taken``, else from equal parts.
    """
    if taken is None:
        taken = tokens * (targets[0].sum() / max(tokens.sum(), 1))
    misses = []
    for _ in range(ROUNDS):
        worst = 0.0
        for code, target in zip(codes, targets):
            held = np.bincount(code, taken, minlength=len(target))
            scale = target / np.maximum(held, 1e-12)
            worst = max(worst, np.abs(scale[held > 0] - 1).max(initial=0))
            taken = np.minimum(taken * scale[code], tokens)
        misses.append(worst)
        if settled(misses):
            break
    return taken


def fit_in_memory(cells: DataFrame, budget: float, shares: Shares) -> DataFrame:
    """``cells`` plus ``taken``. Targets that follow from ``shares`` are fitted once more at the end, so that they hold
    where derived ones stand against them."""
    table = cells.toPandas().sort_values(list(PROPERTIES), ignore_index=True)
    tokens = table["tokens"].to_numpy(float)
    codes, targets = {}, {}
    for p in PROPERTIES:
        names, codes[p] = np.unique(table[p], return_inverse=True)
        wanted = shares.get(p, {})
        given = np.array([wanted.get(n, np.nan) for n in names], dtype=float)
        open_ = np.where(np.isnan(given), np.bincount(codes[p], tokens, minlength=len(names)), 0)
        rest = flattened_targets(open_, budget * max(1 - sum(wanted.values()), 0))
        targets[p] = np.where(np.isnan(given), rest, given * budget)
    taken = None
    for part in (PROPERTIES, tuple(shares)):
        if part and tokens.any():
            taken = fit_cells(tokens, [codes[p] for p in part], [targets[p] for p in part], taken)
    table["taken"] = tokens if taken is None else taken
    kinds = ", ".join(f"{p} string" for p in PROPERTIES) + ", tokens long, taken double"
    return cells.sparkSession.createDataFrame(table.values.tolist(), kinds)


def fit_table(cells: DataFrame, budget: float, shares: Shares) -> DataFrame:
    """The targets and steps of ``fit_in_memory`` as Spark tables, for any number of cells.

    Every step's table is written to the shared folder, over the last but one.
    """
    spark, folder = cells.sparkSession, work_dir(cells.sparkSession, "mixing")
    steps = count()

    def stored(found: DataFrame, name: str | None = None) -> DataFrame:
        path = f"{folder}/{name or next(steps) % 2}"
        found.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    def target(totals: DataFrame, p: str) -> Column:
        wanted = shares.get(p, {})
        given = F.coalesce(*[F.when(F.col(p) == name, F.lit(float(share))) for name, share in wanted.items()], F.lit(None))
        open_ = F.when(given.isNull(), F.col("held")).otherwise(0.0)

        def sums(bound: float) -> tuple[float, float]:
            full = open_ <= bound
            found = totals.agg(F.sum(F.when(full, open_)), F.sum(F.when(~full, F.pow(open_, F.lit(FLATTENING)))))
            return tuple(float(n or 0) for n in found.first())

        factor = flattening_factor(sums, budget * max(1 - sum(wanted.values()), 0))
        return F.coalesce(given * budget, F.least(open_, factor * F.pow(open_, F.lit(FLATTENING))))

    share = budget / max(cells.agg(F.sum("tokens")).first()[0] or 0, 1)
    current = cells.withColumn("taken", F.col("tokens") * share)
    for p in PROPERTIES:
        totals = stored(cells.groupBy(p).agg(F.sum("tokens").cast("double").alias("held")), p)
        current = current.join(totals.select(p, target(totals, p).alias(f"_{p}")), p)
    current = stored(current)
    for part in filter(None, (PROPERTIES, tuple(shares))):
        misses = []
        for _ in range(ROUNDS):
            worst = 0.0
            for p in part:
                held = current.groupBy(p).agg(F.sum("taken").alias("_held"), F.first(f"_{p}").alias("_target"))
                scales = stored(held.select(p, "_held", (F.col("_target") / F.greatest("_held", F.lit(1e-12))).alias("_scale")), p)
                worst = max(worst, scales.where("_held > 0").agg(F.max(F.abs(F.col("_scale") - 1))).first()[0] or 0)
                scaled = F.least(F.col("taken") * F.col("_scale"), F.col("tokens"))
                current = stored(current.join(scales, p).withColumn("taken", scaled).drop("_held", "_scale"))
            misses.append(worst)
            if settled(misses):
                break
    return current.select(*PROPERTIES, "tokens", "taken")


def keep_probabilities(docs: DataFrame, kept_share: float = KEPT_SHARE, shares: Shares | None = None) -> DataFrame:
    """``docs`` (with source, lang, topic and n_tokens) plus ``keep_probability``, calibrated over all rows.

    Every category has a target of its own, and null is one. Up to ``FEW_CELLS`` cells are fitted in memory, more as
    a Spark table. Texts without tokens are kept with ``kept_share``. ``shares`` is as for ``mix``.
    """
    shares = {p: wanted for p, wanted in (shares or {}).items() if wanted}
    named = {p: F.coalesce(F.col(p).cast("string"), F.lit(NONE)) for p in PROPERTIES}
    cells = docs.groupBy(*[named[p].alias(p) for p in PROPERTIES]).agg(F.sum("n_tokens").alias("tokens")).persist()
    number, total = cells.agg(F.count("*"), F.sum("tokens")).first()
    budget = reachable_budget(cells, total * kept_share, shares) if total else 0.0
    fitted = fit_table(cells, budget, shares) if number > FEW_CELLS else F.broadcast(fit_in_memory(cells, budget, shares))
    cells.unpersist()
    rate = F.when(F.col("tokens") > 0, F.col("taken") / F.col("tokens")).otherwise(F.lit(kept_share))
    rates = fitted.select(*[F.col(p).alias(f"_{p}") for p in PROPERTIES], rate.alias("keep_probability"))
    matched = [named[p] == F.col(f"_{p}") for p in PROPERTIES]
    return docs.drop("keep_probability").join(rates, matched, "left").drop(*[f"_{p}" for p in PROPERTIES])


def mix(
    docs: DataFrame, id_col: str = "doc_id", kept_share: float = KEPT_SHARE, shares: Shares | None = None
) -> DataFrame:
    """``docs`` with n_tokens, topic, keep_probability and ``sampled``.

    ``shares`` are the parts of the mix's tokens that categories shall have, such as ``{"lang": {"de": 0.6}}``; the
    categories not named share the rest by their size, flattened. If a category holds too little for its share, the whole mix
    gets smaller. A ``topic`` column in ``docs`` is used as it is; only without one are topics derived from the texts.

    The draw is a hash of the id, so a rerun samples the same documents; rows that repeat an id go together.
    """
    read = add_topics(docs.withColumnRenamed("topic", "_topic"))
    if "topic" in docs.columns:
        read = read.drop("topic").withColumnRenamed("_topic", "topic")
    draw = F.pmod(F.xxhash64(F.lit("mix"), id_col), F.lit(1 << 30)) / (1 << 30)
    return keep_probabilities(read, kept_share, shares).withColumn("sampled", draw < F.col("keep_probability"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's calibrated probability and whether it is in the mix."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source", "lang")
    return mix(docs).select("doc_id", "source", "lang", "topic", "n_tokens", "keep_probability", "sampled")
