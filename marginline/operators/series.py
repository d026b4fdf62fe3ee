"""Team series: per-team trailing features over games, and pairing the two sides back into one row per game."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginline.operators.trailing import Trailing, trailing_means, trailing_specs

WIDTHS = (5, 3)

# A team's series runs over seasons (post-season included) in this order.
GAME_ORDER = ["season", "week", "game_id"]
# Order prefix used to number a team's games without one task per team.
GAME_BLOCK = ["season", "week"]


def stack_blocks(*blocks: DataFrame) -> DataFrame:
    """All rows of the blocks, matched by column name; a column that a block lacks is NULL there."""
    return reduce(lambda above, below: above.unionByName(below, allowMissingColumns=True), blocks)


def team_trailing(
    team_rows: DataFrame,
    values: Mapping[str, str | None],
    widths: Sequence[int] = WIDTHS,
    keep: Sequence[str] = ("game_id", "team"),
    chunk_rows: int = 1024,
    counted: str | None = None,
) -> DataFrame:
    """Trailing means per team over its games, excluding the current game.

    ``values`` maps each column to its weight column (None for a plain mean). Outputs are
    named ``<value>_<n>w_avg``. With ``counted``, only games where that column is true are looked back on.
    """
    specs = trailing_specs(values, widths)
    return trailing_means(
        team_rows, ["team"], GAME_ORDER, specs, block=GAME_BLOCK, chunk_rows=chunk_rows, keep=list(keep), counted=counted
    )


def pair_sides(team_rows: DataFrame, columns: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """One row per game from its two team rows.

    ``columns`` maps each team-row column to ``{"home": name, "away": name}``, the output names
    for the two sides. Each side's columns travel as one struct through a single aggregation by
    game_id (two rows per game), which replaces a self-join and keeps the aggregate narrow
    however many columns are paired.
    """
    srcs = list(columns)
    fields = ", ".join(f"{_q(c)}" for c in srcs)
    aggs = [
        f"first(CASE WHEN side = '{side}' THEN struct({fields}) END, true) AS _{side}" for side in ("home", "away")
    ]
    paired = team_rows.groupBy("game_id").agg(*[F.expr(a) for a in aggs])
    out = [
        f"_{side}.{_q(src)} AS {_q(names[side])}"
        for src, names in columns.items()
        for side in ("home", "away")
        if side in names
    ]
    return paired.selectExpr("game_id", *out)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ratios(df: DataFrame, metrics: Sequence[str], short: int = 3, long: int = 5, keep: Sequence[str] = ()) -> DataFrame:
    """Momentum ratios ``<m>_<short>w_avg_RATIO_<m>_<long>w_avg``; NULL when either is NULL or the long mean is 0."""
    cols = [
        F.try_divide(F.col(f"{m}_{short}w_avg"), F.col(f"{m}_{long}w_avg")).alias(
            f"{m}_{short}w_avg_RATIO_{m}_{long}w_avg"
        )
        for m in metrics
    ]
    return df.select(*keep, *cols)


__all__ = ["Trailing", "team_trailing", "pair_sides", "ratios", "WIDTHS", "GAME_ORDER"]
