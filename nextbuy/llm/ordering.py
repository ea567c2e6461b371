"""Places and running sums over a whole sorted table, with no task that sees all of it.

The table is dealt into ranges of the order. Ranges are cut between rows, not
keys, so a frequent key spreads over several of them if the order goes on behind
it. Each range works alone and starts from what the ranges before it add up to.
Null comes first; rows that are equal in the order follow each other in any way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.workspace import cut, sent_if_small


def _in_ranges(rows: DataFrame, order: list[str]) -> tuple[DataFrame, list]:
    """(row, range) as a written table, and the columns to sort by."""
    keys = [F.col(f"row.`{c}`") for c in order]
    return cut(rows.select(F.struct("*").alias("row")).repartitionByRange(*keys).withColumn("range", F.spark_partition_id())), keys


def with_running_sums(rows: DataFrame, order: list[str], sums: dict[str, str | int]) -> DataFrame:
    """``rows`` with new columns that sum a column (or a constant) over all rows before.

    ``rows`` is read twice, once to find the ranges. A column of ``rows`` named like a new one is replaced.
    """
    ranged, keys = _in_ranges(rows, order)
    add = {n: F.lit(c).cast("long") if isinstance(c, int) else F.col(f"row.`{c}`") for n, c in sums.items()}
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("range").agg(*[F.sum(c).alias(f"all_{i}") for i, c in enumerate(add.values())])
    starts = totals.select("range", *[F.coalesce(F.sum(f"all_{i}").over(earlier), F.lit(0)).alias(f"start_{i}") for i in range(len(add))])
    inside = Window.partitionBy("range").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumns({f"to_{i}": F.coalesce(F.sum(c).over(inside), F.lit(0)) for i, c in enumerate(add.values())})
    # One row for each range, as many as the shuffle has partitions.
    placed = within.join(F.broadcast(starts), "range")
    kept = [F.col(f"row.`{c}`") for c in rows.columns if c not in sums]
    return placed.select(*kept, *[(F.col(f"start_{i}") + F.col(f"to_{i}")).alias(n) for i, n in enumerate(add)])


def with_places(rows: DataFrame, group: str, order: list[str], place: str) -> DataFrame:
    """``rows`` with their place (from 0) among the rows of their group, by ``order``; a group may be of any size.

    Rows whose group is null are left out. Only groups that reach over the end of
    a range need to know how many of their rows came before it.
    """
    ranged, keys = _in_ranges(rows.filter(F.col(group).isNotNull()), [group, *order])
    of_group = F.col(f"row.`{group}`")
    counts = ranged.groupBy(of_group.alias("of"), "range").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = sent_if_small(cut(counts.withColumn("before", F.sum("n").over(earlier)).filter("before > 0").drop("n")))
    inside = Window.partitionBy("range", of_group).orderBy(*keys)
    placed = ranged.withColumn("at", F.row_number().over(inside) - 1).join(carried.withColumnRenamed("range", "part"), (F.col("range") == F.col("part")) & (of_group == F.col("of")), "left")
    kept = [F.col(f"row.`{c}`") for c in rows.columns if c != place]
    return placed.select(*kept, (F.col("at") + F.coalesce("before", F.lit(0))).alias(place))
