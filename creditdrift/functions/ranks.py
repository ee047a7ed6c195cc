"""Exact ranks without gathering all rows in one task.

A global window (`Window.orderBy(...)` with no partition) sends every row to
one task. `counts_below` finds the same ranks in parallel, by one method at
every size:

1. Rows are counted per distinct value, so that ties are combined before they
   are shuffled.
2. Each value has a bucket by its magnitude. The bucket never decreases as the
   value grows, so lower buckets hold smaller values only. Buckets are narrow
   (about half a percent of a value), and their number has a fixed bound.
3. Values are added up inside their bucket, and bucket sizes over all buckets.

Values must not be NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Values closer to 0 than this share a bucket; about so many buckets lie between a value and its triple.
_SMALLEST = 1e-9
_STEPS = 200


def _bucket(value: Column) -> Column:
    return (F.signum(value) * F.floor(F.log1p(F.abs(value) / _SMALLEST) * _STEPS)).cast("long")


def counts_below(df: DataFrame, col: str, out: str, group: str) -> DataFrame:
    """Add `out`, the rows of the same `group` whose `col` is strictly smaller, and `<out>_n`, its rows with a value.

    Both are NULL for a row whose `col` or `group` is NULL. Negate a column to
    count strictly greater values.
    """
    values = df.where(F.col(col).isNotNull()).groupBy(group, col).agg(F.count(F.lit(1)).alias("_rows"))
    values = values.withColumn("_bucket", _bucket(F.col(col)))
    earlier = (Window.unboundedPreceding, -1)
    every = Window.partitionBy(group)
    sizes = values.groupBy(group, "_bucket").agg(F.sum("_rows").alias("_size"))
    offsets = sizes.select(
        group,
        "_bucket",
        F.coalesce(F.sum("_size").over(every.orderBy("_bucket").rowsBetween(*earlier)), F.lit(0)).alias("_offset"),
        F.sum("_size").over(every).alias(f"{out}_n"),
    )
    inside = Window.partitionBy(group, "_bucket").orderBy(col).rowsBetween(*earlier)
    ranks = (
        values.withColumn("_inside", F.coalesce(F.sum("_rows").over(inside), F.lit(0)))
        .join(offsets, [group, "_bucket"])
        .select(group, col, (F.col("_offset") + F.col("_inside")).cast("long").alias(out), f"{out}_n")
    )
    return df.join(ranks, [group, col], "left").select(*df.columns, out, f"{out}_n")


def percent_rank_from(below: str, n: str) -> Column:
    """(rows strictly before) / (n - 1), 0 when n is 1: the value of `percent_rank()`."""
    return F.when(F.col(below).isNull(), F.lit(None).cast("double")).when(
        F.col(n) > 1, F.col(below).cast("double") / (F.col(n) - F.lit(1)).cast("double")
    ).otherwise(F.lit(0.0))
