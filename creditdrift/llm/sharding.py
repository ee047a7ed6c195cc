"""Shards that each hold the same mixture of sources.

The rows of a source are put in a random order by a seeded hash, and a row's
place there, divided by the size of its source, is its fraction. Sorted by
fraction, the sources lie interleaved in proportion to their sizes, so equal
cuts of that order have equal mixtures, and so has every stretch of a shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditdrift.llm.order import placed

SHARDS = 24
SEED = 12
#: Multiples of the golden ratio, less their whole parts, fill the range from 0 to 1 evenly.
GOLDEN = 0.6180339887498949


def interleave(rows: DataFrame, shards: int = SHARDS, by: str = "source", key: str = "doc_id", seed: int = SEED) -> DataFrame:
    """Deal `rows` to `shards` shards whose row counts differ by one at most.

    Returns the rows with all their columns, and `shard` and `slot`, a row's
    place in its shard from 0. A column of `rows` with one of these names is
    replaced. Each shard holds the share of every value of `by` that all rows
    hold, up to a few rows; null is a value of its own. The same rows and seed
    give the same shards. Rows that share a `key` are dealt each for itself,
    and rows that are equal in every column may swap places. With fewer rows
    than shards some shards stay empty, and an empty table stays empty.

    All columns move through two sorts. To place long texts, pass the columns
    `by` and `key` alone, and join the result to the texts.
    """
    own = [c for c in rows.columns if c not in ("shard", "slot")]
    packed = rows.select(F.struct(*own).alias("row"), F.col(by).alias("source"), F.xxhash64(F.lit(seed), F.col(key)).alias("ticket"))
    # In the order of sources, a row's place less the first place of its source is its rank there.
    ranked = placed(packed, F.col("source").asc_nulls_last(), "ticket", F.xxhash64("row"), name="rank")
    sources = ranked.groupBy(F.col("source").alias("name")).agg(F.min("rank").alias("first"), F.count("*").alias("size"))
    start = F.pmod(F.col("first") * GOLDEN, F.lit(1.0))  # spreads sources with few rows evenly
    fractions = ranked.join(sources, F.col("source").eqNullSafe(F.col("name"))).select(
        "row", "ticket", ((F.col("rank") - F.col("first") + start) / F.col("size")).alias("fraction"), "rank"
    )
    dealt = placed(fractions, "fraction", "rank")
    total = ranked.agg(F.count("*").alias("total"))
    shard = F.expr(f"place * {shards} div total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")  # the first place of a shard
    return (
        dealt.crossJoin(F.broadcast(total))  # one row
        .withColumn("shard", shard)
        .select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("place") - first).alias("slot"))
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document of `folder`, with the size and the checksum of its text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return interleave(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
