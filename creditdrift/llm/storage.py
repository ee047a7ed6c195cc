"""Intermediate tables of the corpus operators, written to the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from creditdrift.sources.tables import shared_dir

#: Most bytes that Spark hands to a Python worker at once; both sides hold a batch in memory.
BATCH_BYTES = 8 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def new_folder(spark, name: str) -> str:
    """A folder name under the session's shared folder that no other run uses."""
    return f"{shared_dir(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"


@contextmanager
def small_transfers(spark: SparkSession) -> Iterator[None]:
    """Hand at most `BATCH_BYTES` to a Python worker at once, in jobs that run inside this block."""
    before = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, before)


def written(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write `df` as Parquet to shared storage and read it back.

    This cuts the lineage: a lost executor costs a reread, not the work before it.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    with small_transfers(spark):
        df.write.options(**{"compression": "zstd", **options}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
