"""What differs between two states of one table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def state_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys, ``change`` (``added``, ``removed`` or ``changed``), and the rows' other columns as
    structs ``before`` and ``after``.

    Both states have the same columns, and no key twice. Null is a key, and a value, like any other.
    Rows that are equal in both states are left out. Both states are shuffled once, by key.
    """
    values = F.struct(*[c for c in before.columns if c not in keys])
    none = F.lit(None)
    sides = (before.select(*keys, values.alias("before"), none.alias("after"))
             .unionByName(after.select(*keys, none.alias("before"), values.alias("after"))))
    both = sides.groupBy(*keys).agg(F.first("before", ignorenulls=True).alias("before"),
                                    F.first("after", ignorenulls=True).alias("after"))
    change = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
              .when(~F.col("before").eqNullSafe(F.col("after")), "changed"))
    return both.select(*keys, change.alias("change"), "before", "after").where("change is not null")
