"""Joining rows whose spans of time overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Widths of the time grids, from about a minute to about 36 years, as powers of two in microseconds.
GRIDS = [*range(26, 51, 3)]


def _micros(time: str) -> Column:
    return F.unix_micros(F.col(time).cast("timestamp"))


def overlap_join(left: DataFrame, right: DataFrame, on: list[str], left_span: tuple[str, str], right_span: tuple[str, str]) -> DataFrame:
    """Inner join of rows that agree in ``on`` and whose spans share a moment, each pair once.

    Spans are pairs of timestamp columns and include both ends.  Apart from
    ``on``, the two sides must not share column names.  Rows with a null end,
    or one before the start, match nothing.

    Every span is posted on the finest grid whose cells are at least as long,
    so in two cells at most, and looks for longer ones on the coarser grids.
    So a span's cost does not grow with its length, and short spans are never
    compared with others that are far away.
    """
    posted = {}
    for side, rows, (start, end) in (("l", left, left_span), ("r", right, right_span)):
        begin, until = _micros(start), _micros(end)
        own = F.lit(GRIDS[-1])
        for grid in reversed(GRIDS[:-1]):
            own = F.when(until - begin < (1 << grid), grid).otherwise(own)
        rows = rows.where(begin <= until).select("*", begin.alias(f"{side}_begin"), until.alias(f"{side}_until"), own.alias(f"{side}_grid"))
        cells = F.sequence(F.expr(f"shiftright({side}_begin, grid)"), F.expr(f"shiftright({side}_until, grid)"))
        grids = rows.select("*", F.explode(F.filter(F.array(*map(F.lit, GRIDS)), lambda g: g >= F.col(f"{side}_grid"))).alias("grid"))
        asked = grids.select("*", F.explode(cells).alias("cell"))
        posted[side] = asked, asked.where(F.col("grid") == F.col(f"{side}_grid"))
    keys = [*on, "grid", "cell"]
    longer_right = posted["l"][0].join(posted["r"][1], keys)
    longer_left = posted["l"][1].join(posted["r"][0].where("grid > r_grid"), keys)
    # Two spans can meet in several cells; the one where their overlap begins counts.
    met = F.greatest("l_begin", "r_begin")
    both = longer_right.unionByName(longer_left).where((met <= F.least("l_until", "r_until")) & (F.expr("shiftright(greatest(l_begin, r_begin), grid)") == F.col("cell")))
    return both.select(*on, *(c for c in left.columns if c not in on), *(c for c in right.columns if c not in on))
