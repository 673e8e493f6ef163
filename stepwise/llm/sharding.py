"""Shards of nearly equal size that keep the rows of a group together.

Groups stand in the order of a hash.  The smallest capacity with which a
greedy pass fits them into the given number of contiguous shards is found by
search; the groups are then cut within that capacity as evenly as they allow.

Running totals over the whole table are kept in a table of group ends.  For a
capacity known to suffice, every cut lies in a known range of totals.  While
those ranges hold more groups than the driver may read, Spark checks a set of
capacities in one pass and narrows the ranges; the search ends on the few
groups that are left.

Rows with a null group form one group; null sizes count as 0.  A group larger
than an even share gets a shard as large as itself.  An empty table gives an
empty result.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepwise.llm.tables import stored

#: Stretches of the hash order whose totals the driver holds, as a power of two.
STRETCH_BITS = 12
#: Capacities that Spark checks in one pass.
TRIED = 24
#: Group ends that the driver reads at most.
READ = 100_000
#: Parts into which the rows of a stretch of each shard are dealt for numbering.
PARTS, PART_BITS = 64, 9


def stretch(group: Column, bits: int) -> Column:
    return F.shiftright(group, 64 - bits).cast("int")


#: The (end, group) before the first group.
START = (0, -(1 << 63))


@dataclass
class FewEnds:
    """Group ends that fit into the driver, in order."""

    found: list[tuple[int, int]]
    total: int

    def around(self, x: int) -> tuple[tuple[int, int], tuple[int, int]]:
        i = bisect_right(self.found, (x, 1 << 63))
        return self.found[i - 1] if i else START, self.found[i] if i < len(self.found) else (self.total, None)


@dataclass
class Ends:
    """The running total of sizes at the end of each group, in hash order."""

    table: DataFrame
    starts: list[tuple[int, int]]  # (total before it, stretch) of each stretch that has groups
    total: int

    def near(self, limits: list[int]) -> DataFrame:
        """The groups of the stretches that hold the given totals, and of their neighbours."""
        wanted = set()
        for x in limits:
            i = bisect_right(self.starts, (x, 1 << 62)) - 1
            wanted.update(s for _, s in self.starts[max(0, i - 1) : i + 2])
        return self.table.where(F.col("stretch").isin(sorted(wanted)))

    def last_before(self, limits: list[int]) -> list[int]:
        """For each limit the last group end at or below it, or 0."""
        row = self.near(limits).agg(*(F.max(F.when(F.col("end") <= x, F.col("end"))) for x in limits)).first()
        return [x or 0 for x in row]

    def around(self, x: int) -> tuple[tuple[int, int], tuple[int, int]]:
        """The (end, group) at or below x, and the one above it."""
        at, end = F.struct("end", "group"), F.col("end")
        below, above = self.near([x]).agg(F.max(F.when(end <= x, at)), F.min(F.when(end > x, at))).first()
        return tuple(below) if below else START, tuple(above) if above else (self.total, None)

    def between(self, ranges: list[tuple[int, int]], most: int) -> list[tuple[int, int]] | None:
        """(end, group) of the groups that end in one of the ranges, unless they are too many."""
        inside = F.lit(False)
        for a, b in ranges:
            inside |= F.col("end").between(a, b)
        found = self.table.where(inside).select("end", "group")
        return None if found.count() > most else sorted(map(tuple, found.collect()))


def group_ends(groups: DataFrame) -> tuple[Ends, int]:
    """The ends of all groups (columns group and size), and the largest size."""
    placed = stored(groups.withColumn("stretch", stretch(F.col("group"), STRETCH_BITS)), "groups")
    totals = placed.groupBy("stretch").agg(F.sum("size"), F.max("size")).orderBy("stretch").collect()
    starts, total = [], 0
    for s, size, _ in totals:
        starts.append((total, s))
        total += size
    spark = groups.sparkSession
    before = spark.createDataFrame([(s, t) for t, s in starts], "stretch int, before long")
    inside = Window.partitionBy("stretch").orderBy("group")
    ends = placed.join(F.broadcast(before), "stretch").repartitionByRange("stretch").select(
        "stretch", "group", (F.col("before") + F.sum("size").over(inside)).alias("end")
    )
    return Ends(stored(ends, "group-ends"), starts, total), max((m for _, _, m in totals), default=0)


def narrowed(ends: Ends, low: int, high: int, shards: int) -> tuple[int, int]:
    """Closer bounds of the smallest capacity, from one greedy pass for many capacities."""
    tried = list(range(low, high, max(1, (high - low) // TRIED)))
    reached = [0] * len(tried)
    for _ in range(shards):
        reached = [max(x) for x in zip(reached, ends.last_before([p + c for p, c in zip(reached, tried, strict=True)]), strict=True)]
    fits = [c for c, p in zip(tried, reached, strict=True) if p >= ends.total]
    high = min(fits, default=high)
    return max((c + 1 for c in tried if c < high), default=low), high


def smallest_capacity(few: FewEnds, low: int, high: int, shards: int) -> int:
    """Binary search between the bounds, with a greedy pass over the few group ends at each step."""
    while low < high:
        middle, reached = (low + high) // 2, 0
        for _ in range(shards - 1):
            reached = few.around(reached + middle)[0][0]
        low, high = (low, middle) if few.total - reached <= middle else (middle + 1, high)
    return high


def even_cuts(ends: Ends | FewEnds, capacity: int, shards: int) -> list[int]:
    """The last group of each shard but the last: as even as the capacity lets the rest still fit."""
    least = [(ends.total, 0)]  # where each shard must end at the earliest
    for _ in range(shards - 1):
        limit = least[-1][0] - capacity
        least.append(ends.around(limit - 1)[1] if limit > 0 else START)
    out, reached = [], 0
    for left, needed in zip(range(shards, 1, -1), least[:0:-1], strict=True):
        even = reached + (ends.total - reached) // left
        below, above = ends.around(even)
        cut = above if above[0] <= reached + capacity and above[0] - even < even - below[0] and above[1] is not None else below
        cut = max(cut, needed)
        out.append(cut[1])
        reached = cut[0]
    return out


def shard_cuts(groups: DataFrame, shards: int, read: int = READ) -> list[int]:
    """The last group of each shard but the last; ``groups`` has the columns group and size."""
    ends, largest = group_ends(groups)
    if not ends.total:
        return []
    even = -(-ends.total // shards)
    low, high = max(even, largest), even + largest  # the second always suffices
    while low < high:
        ranges = [(ends.total - (shards - j) * high, j * high) for j in range(1, shards)]
        if (found := ends.between(ranges, read)) is not None:
            few = FewEnds(found, ends.total)
            return even_cuts(few, smallest_capacity(few, low, high, shards), shards)
        low, high = narrowed(ends, low, high, shards)
    return even_cuts(ends, high, shards)


def assign_shards(rows: DataFrame, group: Column, size: Column, key: str, shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (a row's number in its shard, gapless from 0).

    ``group`` is a hash of what must stay together and ``key`` names a column
    that tells the rows of a group apart; rows equal in it are numbered in
    any order.  Columns that are already called ``shard`` or ``slot`` are replaced.
    """
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    placed = rows.select(F.struct(*(rows[c] for c in names)).alias("row"), group.alias("group"), F.coalesce(size, F.lit(0)).alias("size"), F.xxhash64(rows[key]).alias("key"))
    placed = stored(placed, "sharded-rows")
    groups = placed.groupBy("group").agg(F.sum("size").alias("size"))
    last = shard_cuts(groups, shards)
    shard = sum(((F.col("group") > F.lit(c)).cast("int") for c in last), F.lit(0))

    part = (stretch(F.col("group"), PART_BITS) * PARTS + F.pmod("key", F.lit(PARTS))).cast("int")
    placed = placed.select("row", "key", shard.alias("shard"), part.alias("part"))
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("shard", "part").orderBy("key")
    numbered = placed.withColumn("within", F.row_number().over(inside) - 1).join(counts, ["shard", "part"])
    return numbered.select("row.*", "shard", (F.col("before") + F.col("within")).alias("slot"))
