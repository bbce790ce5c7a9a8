"""Global order without funnelling rows through one task.

A window with no ``partitionBy`` sends every row to a single task. Instead, rows are
range-partitioned on the sort keys, numbered inside each partition, and shifted by the number of
rows in all earlier partitions. The offset table has one row per range partition, so its size
is bounded by the partition count and it is safe to broadcast. Ties on the sort keys are broken
by a row id taken from the input, so exact copies of a row land in different partitions instead
of piling into one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_root

_TIE = "__order_tie"
_PART = "__order_part"
_LOCAL = "__order_local"
_OFFSET = "__order_offset"
_TOTAL = "__order_total"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def _ranged(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    """Range-partitioned, sorted rows with their partition id and in-partition index.

    The result is checkpointed to the shared checkpoint folder: the offsets and the rows must
    come from one and the same partitioning, and a recomputed range shuffle may sample other
    bounds or fetch blocks in another order.
    """
    shared_root(df.sparkSession)
    n = _partitions(df, partitions)
    keys = list(order) + [F.col(_TIE)]
    ranged = (df.withColumn(_TIE, F.monotonically_increasing_id())
                .repartitionByRange(n, *keys)
                .sortWithinPartitions(*keys)
                .withColumn(_PART, F.spark_partition_id()))
    # After the in-partition sort the generated id counts rows in sorted order; its low 33 bits
    # are the row's index inside its partition.
    ranged = ranged.withColumn(
        _LOCAL,
        F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33) + 1)
    return ranged.checkpoint(eager=True)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "pos",
                  total: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` across the whole DataFrame.

    With ``total`` set, also add the DataFrame's row count under that name.
    """
    ranged = _ranged(df, order, partitions)
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PART,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFFSET),
        F.sum("__n").over(Window.partitionBy()).alias(_TOTAL))
    out = ranged.join(F.broadcast(offsets), _PART)
    out = out.withColumn(name, (F.col(_OFFSET) + F.col(_LOCAL)).cast("long"))
    if total:
        out = out.withColumnRenamed(_TOTAL, total)
    return out.drop(_TIE, _PART, _LOCAL, _OFFSET, _TOTAL)


def with_running_sums(df: DataFrame, order: Sequence[Column], sums: dict[str, str],
                      name: str | None = None, partitions: int | None = None,
                      include_next: Sequence[str] = (), keep_order: bool = False) -> DataFrame:
    """Add inclusive running sums over the global ``order``.

    ``sums`` maps an input column to the name of its running sum. ``name`` adds the 1-based
    position. ``include_next`` names columns whose value in the following row (in the global
    order) is added as ``next_<col>``, null on the last row. With ``keep_order`` the rows keep what
    ``renumbered`` needs.
    """
    ranged = _ranged(df, order, partitions)
    within = Window.partitionBy(_PART).orderBy(*order, F.col(_TIE))
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [F.sum(src).over(running).alias(f"__run_{src}") for src in sums]
    cols += [F.lead(c).over(within).alias(f"__lead_{c}") for c in include_next]
    ranged = ranged.select("*", *cols)
    agg = [F.sum(src).alias(f"__tot_{src}") for src in sums] + [F.count(F.lit(1)).alias("__n")]
    agg += [F.min_by(c, F.col(_LOCAL)).alias(f"__first_{c}") for c in include_next]
    sizes = ranged.groupBy(_PART).agg(*agg)
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(_PART).rowsBetween(1, Window.unboundedFollowing)
    off = [F.coalesce(F.sum(f"__tot_{src}").over(before), F.lit(0)).alias(f"__off_{src}") for src in sums]
    off.append(F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFFSET))
    off.append(F.col("__n").alias("__size"))
    # The row after a partition's last row is the first row of the next non-empty partition.
    off += [F.first(f"__first_{c}", ignorenulls=False).over(after).alias(f"__next_{c}") for c in include_next]
    offsets = sizes.select(_PART, *off)
    out = ranged.join(F.broadcast(offsets), _PART)
    for src, dst in sums.items():
        out = out.withColumn(dst, F.col(f"__run_{src}") + F.col(f"__off_{src}"))
    if name:
        out = out.withColumn(name, (F.col(_LOCAL) + F.col(_OFFSET)).cast("long"))
    for c in include_next:
        out = out.withColumn(f"next_{c}", F.when(F.col(_LOCAL) == F.col("__size"), F.col(f"__next_{c}"))
                                           .otherwise(F.col(f"__lead_{c}")))
    drop = [_TIE, _OFFSET, "__size"] + ([] if keep_order else [_PART, _LOCAL]) + [f"__run_{s}" for s in sums] + [f"__off_{s}" for s in sums]
    drop += [f"__lead_{c}" for c in include_next] + [f"__next_{c}" for c in include_next]
    return out.drop(*drop)


def renumbered(df: DataFrame, name: str = "pos") -> DataFrame:
    """Number the rows left of a result of ``with_running_sums(keep_order=True)``, without sorting all again."""
    within = Window.partitionBy(_PART).orderBy(_LOCAL)
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
               .select(_PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFFSET)))
    return (df.withColumn(name, F.row_number().over(within)).join(F.broadcast(offsets), _PART)
            .withColumn(name, (F.col(name) + F.col(_OFFSET)).cast("long")).drop(_PART, _LOCAL, _OFFSET))
