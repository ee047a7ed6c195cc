"""Bounded samples that send little more than themselves to the driver."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sampled(rows: DataFrame, most: int, total: int, *key: str) -> DataFrame:
    """The `most` rows with the smallest hashes of `key`, out of `total` in all.

    Rows whose hash is too great to be among them are left out where they are
    read. Without that, every task would send `most` rows of its own.
    """
    ticket = F.xxhash64(*key)
    share = (most + 8 * math.sqrt(most) + 8) / max(1, total)
    near = rows if share >= 1 else rows.where(ticket < int((share - 0.5) * 2**64))
    return near.orderBy(ticket, *key).limit(most)
