"""Places in a total order over all rows, found without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditdrift.llm.storage import written

#: `monotonically_increasing_id` keeps the number of a row inside its partition in so many bits.
_ROW_BITS = 33


def placed(rows: DataFrame, *order: Column | str, name: str = "place") -> DataFrame:
    """Add `name`, the place from 0 of each row of `rows` in `order`.

    Rows are dealt to ranges of the order and sorted there, and the ranges are
    written once, so that their borders stay the same for all who read them.
    The number of rows in the earlier ranges (one figure a range) then gives
    every row its place. Rows that are equal in `order` share a range; name
    enough columns to keep such groups small.
    """
    ranged = written(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), "ranges"
    )
    part = F.shiftright("_at", _ROW_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    inside = F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        ranged.withColumn("_part", part)
        .join(offsets, "_part")
        .withColumn(name, (F.col("_before") + inside).cast("bigint"))
        .select(*rows.columns, name)
    )
