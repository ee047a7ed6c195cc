"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditdrift.config import LOAD_DEFAULTS

log = logging.getLogger(__name__)

#: Bytes that a value takes besides its text.
VALUE_BYTES = 8


def table_bytes(df: DataFrame) -> int:
    """Size of the rows of `df` in memory: texts by their bytes, other values by a fixed width."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if isinstance(f.dataType, T.StringType)]
    return df.agg(F.sum(sum(texts, F.lit(VALUE_BYTES * len(df.columns))))).first()[0] or 0


def small_side(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Return `df` with a broadcast hint when its rows take at most `max_bytes`.

    Measuring is one job over a lookup-sized input (companies, display names,
    a set of touched company ids). It spares the large side a shuffle that a
    switch at run time would come too late for. Above the limit the hint is
    left off and Spark plans a shuffle join.
    """
    limit = LOAD_DEFAULTS.broadcast_bytes if max_bytes is None else max_bytes
    size = table_bytes(df)
    if size <= limit:
        return F.broadcast(df)
    log.warning("lookup side takes %d bytes, more than %d; planning a shuffle join", size, limit)
    return df
