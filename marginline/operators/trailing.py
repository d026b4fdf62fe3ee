"""Trailing (lagged) window means over an entity's ordered series, safe for hot entities.

A trailing mean at a row covers the n rows before it in its entity's series, never the
row itself. A plain ``Window.partitionBy(entity)`` would put a hot entity's whole series
into one task (one touring team plays in a fifth of all games). Instead the series is cut
into fixed-size chunks:

1. ``series_position`` numbers each row within its entity without one task per entity:
   rows are counted per (entity, block), where a block is a prefix of the order such as
   (season, week); a small window over those counts gives each block's offset, and a
   ``row_number`` within the block adds the rest.
2. Rows are grouped into chunks of ``chunk_rows`` consecutive positions. The last
   ``n_max`` rows of every chunk are copied into the next chunk as a read-only halo, so
   every frame of ``n_max`` preceding rows lies inside one chunk.
3. The window runs per (entity, chunk) and halo copies are dropped.

Each task then holds at most ``chunk_rows + n_max`` rows, whatever the skew, and the
results are exactly those of the single-partition window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginline.functions.expressions import col

POSITION = "_series_pos"
_POS, _OFFSET, _CHUNK, _HALO = POSITION, "_block_offset", "_series_chunk", "_series_halo"
_ROW, _PAST = "_series_row", "_series_past"


def series_position(
    df: DataFrame,
    entity: Sequence[str],
    block: Sequence[str | Column],
    order: Sequence[str | Column],
    counted: str | None = None,
) -> DataFrame:
    """Add ``_series_pos``, the 0-based position of each row in its entity's series.

    ``block`` must be a coarsening of ``order``: sorting by ``block`` then ``order`` is the
    same as sorting by ``order``. Block values may be NULL (sorted first).

    ``counted`` names a boolean column: only rows where it is true take a position, and every other row
    gets that of the next counted row, so that it can look back over the counted rows before it.
    """
    one = F.lit(1) if counted is None else F.coalesce(F.col(counted).cast("int"), F.lit(0))
    block_names = [f"_block_{i}" for i in range(len(block))]
    keyed = df.select("*", *[col(b).alias(n) for b, n in zip(block, block_names)])
    counts = keyed.groupBy(*entity, *block_names).agg(F.sum(one).alias("count"))
    before = Window.partitionBy(*entity).orderBy(*block_names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *entity, *block_names, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(_OFFSET)
    )
    cond = [keyed[c].eqNullSafe(offsets[c]) for c in [*entity, *block_names]]
    joined = keyed.join(offsets, cond, "inner").select(keyed["*"], offsets[_OFFSET])
    within = Window.partitionBy(*entity, *block_names).orderBy(*[col(o) for o in order])
    earlier = F.row_number().over(within) - F.lit(1)
    if counted is not None:
        earlier = F.coalesce(F.sum(one).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return joined.select(
        *[c for c in df.columns],
        (F.col(_OFFSET) + earlier).alias(_POS),
    )


@dataclass(frozen=True)
class Trailing:
    """One trailing mean: ``output`` = mean of ``value`` over the previous ``n`` rows.

    With ``weight`` it is sum(value * weight) / sum(weight). The result is NULL when fewer
    than ``n`` rows precede, when any of them has a NULL (or NaN) value or weight, or when
    the weights sum to 0.
    """

    output: str
    value: str
    n: int
    weight: str | None = None


def trailing_means(
    df: DataFrame,
    entity: Sequence[str],
    order: Sequence[str | Column],
    specs: Sequence[Trailing],
    block: Sequence[str | Column] | None = None,
    chunk_rows: int = 1024,
    keep: Sequence[str] | None = None,
    counted: str | None = None,
) -> DataFrame:
    """Add every trailing mean in ``specs`` to ``df`` (one output row per input row).

    ``keep`` selects the input columns to carry (default: all). Values and weights are read
    with NaN as NULL. All specs share one window function, which gathers the rows before each row.

    With ``counted``, a boolean column, the means cover only the last ``n`` rows where it is true; the others get their
    means but never enter one.
    """
    if not specs:
        return df
    n_max = max(s.n for s in specs)
    if chunk_rows < n_max:
        raise ValueError("chunk_rows must be at least the widest frame")
    keep = list(keep) if keep is not None else list(df.columns)
    needed = sorted({s.value for s in specs} | {s.weight for s in specs if s.weight})
    if block is None:
        block = order[:1]
    # Column pruning is left to the optimizer: only keep, entity, order and the values reach the scan.
    pos = series_position(df, entity, block, order, counted)

    chunk = F.floor(F.col(_POS) / F.lit(chunk_rows))
    in_halo = (F.col(_POS) % F.lit(chunk_rows)) >= F.lit(chunk_rows - n_max)
    targets = F.when(in_halo, F.array(chunk, chunk + 1)).otherwise(F.array(chunk))
    expanded = pos.select("*", F.explode(targets).alias(_CHUNK)).withColumn(_HALO, F.col(_CHUNK) != chunk)

    # Expressions are written as SQL text and parsed by Spark in one call per projection, which
    # keeps plan construction fast however many means are requested. Values and weights are read
    # with NaN as NULL.
    clean = {c: f"__v{i}" for i, c in enumerate(needed)}
    cleaned = expanded.selectExpr(
        "*", *[f"CASE WHEN NOT isnan(CAST({_q(c)} AS DOUBLE)) THEN CAST({_q(c)} AS DOUBLE) END AS {v}" for c, v in clean.items()]
    )

    # The numbers that a mean adds up: its values, or their products with the weights and the weights.
    def terms(spec: Trailing) -> list[str]:
        x = clean[spec.value]
        return [x] if spec.weight is None else [f"{x} * {clean[spec.weight]}", clean[spec.weight]]

    fields = {t: f"t{i}" for i, t in enumerate(dict.fromkeys(t for s in specs for t in terms(s)))}
    row = f"struct({', '.join(f'{t} AS {name}' for t, name in fields.items())})"
    if counted is not None:
        row = f"CASE WHEN {_q(counted)} THEN {row} END"
    # Uncounted rows share the position of the next counted row, so their frames go by position and not by row.
    kind = "ROWS" if counted is None else "RANGE"
    partition = ", ".join(_q(c) for c in [*entity, _CHUNK])
    frame = f"(PARTITION BY {partition} ORDER BY {_POS} {kind} BETWEEN {n_max} PRECEDING AND 1 PRECEDING)"
    # The rows before each row are gathered once for all means. A window function per mean would go through them every time.
    gathered = cleaned.selectExpr("*", f"{row} AS {_ROW}").selectExpr(
        *[_q(c) for c in keep], _HALO, f"collect_list({_ROW}) OVER {frame} AS {_PAST}"
    )
    back = [f"get({_PAST}, size({_PAST}) - {k}) AS _back_{k}" for k in range(1, n_max + 1)]
    past = gathered.filter(~F.col(_HALO)).selectExpr(*[_q(c) for c in keep], *back)

    def total(term: str, n: int) -> str:
        return f"_sum_{fields[term]}_{n}"

    # A sum is NULL if a row or its number is missing.
    sums = {total(t, s.n): " + ".join(["0D", *[f"_back_{k}.{fields[t]}" for k in range(s.n, 0, -1)]]) for s in specs for t in terms(s)}
    summed = past.selectExpr(*[_q(c) for c in keep], *[f"{expr} AS {name}" for name, expr in sums.items()])
    outs = []
    for spec in specs:
        top, *weights = [total(t, spec.n) for t in terms(spec)]
        outs.append(f"try_divide({top}, {weights[0] if weights else f'{spec.n}D'}) AS {_q(spec.output)}")
    return summed.selectExpr(*[_q(c) for c in keep], *outs)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def trailing_specs(values: Mapping[str, str | None], widths: Sequence[int], suffix: str = "{n}w_avg") -> list[Trailing]:
    """Specs named ``<value>_<suffix>`` for every value (mapped to its weight, or None) and width."""
    return [
        Trailing(f"{v}_{suffix.format(n=n)}", v, n, w)
        for v, w in values.items()
        for n in widths
    ]
