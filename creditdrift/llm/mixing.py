"""Mixing sources to target weights.

The size of a corpus is fixed in words and shared among its sources by
weight; small sources repeat, up to a limit. The documents of a source lie in
blocks, by hash, and blocks are drawn in a permuted order until the target is
met; of the last block, only the first documents are taken, whole ones always. A tree then
splits the drawn blocks among the output shards: at every node a multivariate
hypergeometric draw decides how many blocks of each source go to either side,
as if all blocks had been shuffled together, while every quota stays exact.
Each shard takes its own stretch of each source's permuted blocks, and only
shuffles what it has. All of it is built from Spark SQL expressions, and the
same documents and seed give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditdrift.llm.columns import set_aside
from creditdrift.llm.rules import let, words_of
from creditdrift.llm.storage import written

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Size of the mix, as a multiple of the size of all sources.
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 1 << 20
BLOCKS_PER_SHARD = 16
SEED = 17
#: What `mix` adds to its documents.
ADDED = ("size", "source_size", "target", "taken", "whole", "shard", "shard_again")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE) -> DataFrame:
    """Add `target`, in words, to a table of sources (source, source_size).

    All targets make `share` times all sizes. A target stops at `MAX_REPEATS`
    times its source, and the others take over the excess by weight. With the
    sources in the order in which they reach their limits, the common amount
    for a weight of 1 is the largest that any of them would leave to itself
    and those behind it.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(by_name) - 1) % len(weights))
    limit = F.col("source_size") * float(MAX_REPEATS)
    order = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    before, behind = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("amount", left / F.sum("weight").over(behind))
        .withColumn("target", F.least(limit, F.col("weight") * F.max("amount").over(everything)))
        .drop("amount", "weight")
    )


def hypergeometric(everything: Column, good: Column, drawn: Column, chance: Column) -> Column:
    """How many of `drawn` blocks are `good` ones, out of `everything`, for a uniform `chance` in [0, 1).

    The exact distribution is added up from its lower end; what lies more than
    twelve standard deviations from the mean has no part in it.
    """
    mean = drawn * good / everything
    spread = F.sqrt(mean * (everything - good) / everything) * 12 + 12
    low = F.greatest(F.lit(0), drawn + good - everything, F.floor(mean - spread)).cast("bigint")
    high = F.least(drawn, good, F.ceil(mean + spread)).cast("bigint")

    def pick(ends: Column) -> Column:
        def following(weight: Column, k: Column) -> Column:
            return weight * (good - k) * (drawn - k) / ((k + 1) * (everything - good - drawn + k + 1))

        steps = F.sequence(ends["low"], ends["high"])
        start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"), ends["low"].alias("k"))
        total = F.aggregate(
            steps, start, lambda a, k: F.struct(following(a["weight"], k).alias("weight"), (a["sum"] + a["weight"]).alias("sum"), k.alias("k"))
        )["sum"]
        return let(
            total,
            lambda t: F.aggregate(
                steps,
                start,
                lambda a, k: F.struct(
                    following(a["weight"], k).alias("weight"),
                    (a["sum"] + a["weight"]).alias("sum"),
                    F.when(a["sum"] <= chance * t, k).otherwise(a["k"]).alias("k"),
                ),
            )["k"],
        )

    return let(F.struct(low.alias("low"), high.alias("high")), lambda e: F.when(e["low"] >= e["high"], e["low"]).otherwise(pick(e)))


def _chance(*of: Column) -> Column:
    return F.pmod(F.xxhash64(*of), F.lit(1 << 52)) / float(1 << 52)


def split_quotas(quotas: DataFrame, levels: int, seed: int = SEED) -> DataFrame:
    """Split the blocks of all sources among 2 ** `levels` shards of equal size.

    `quotas` has one row: `quotas`, an array with the number of blocks of each
    source. The result has a row per shard (shard, quotas), and for each
    source the quotas of all shards add up to the given one.
    """
    nodes = quotas.select(F.lit(0).cast("bigint").alias("shard"), "quotas")
    for level in range(levels):
        size = F.aggregate("quotas", F.lit(0).cast("bigint"), lambda a, q: a + q)

        node = F.struct(F.lit(seed), F.lit(level), F.col("shard"))

        def draw(state: Column, quota: Column) -> Column:
            chance = _chance(F.col("node"), F.size(state["left"]))
            taken = F.when((state["room"] == 0) | (quota == 0), F.lit(0).cast("bigint")).otherwise(
                hypergeometric(state["rest"], quota, state["room"], chance)
            )
            return let(
                taken,
                lambda x: F.struct(
                    F.concat(state["left"], F.array(x)).alias("left"), (state["room"] - x).alias("room"), (state["rest"] - quota).alias("rest")
                ),
            )

        start = F.struct(
            F.array().cast("array<bigint>").alias("left"), F.floor(F.col("size") / 2).cast("bigint").alias("room"), F.col("size").alias("rest")
        )
        right = F.zip_with("quotas", "left", lambda q, x: q - x)
        nodes = (
            nodes.withColumn("size", size)
            .withColumn("node", node)
            .withColumn("left", F.aggregate("quotas", start, draw)["left"])
            .select("shard", F.posexplode(F.array("left", right)).alias("side", "quotas"))
            .select((F.col("shard") * 2 + F.col("side")).alias("shard"), "quotas")
        )
    return nodes


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    """`docs` with `size` in words and `ticket`, its place in the permuted order."""
    return docs.withColumn("size", F.size(words_of(F.coalesce(F.col("text").cast("string"), F.lit("")))).cast("bigint")).withColumn(
        "ticket", F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint"), "size")
    )


def _block(n_blocks: str | Column) -> Column:
    return F.pmod("ticket", F.col(n_blocks) if isinstance(n_blocks, str) else n_blocks)


def mix(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """Decide what the mix takes of each row of `docs` (doc_id, source, text).

    Adds `size`, `source_size` and `target` (of the row's source), `taken`
    (words, repeats counted), `whole` (whether every word is taken once before
    any is repeated), and the output shards `shard` and `shard_again` of the
    first and the second taking, null where there is none. A null text has no
    words, a null source is a source of its own, and rows that share a
    `doc_id` are taken or left each for itself. All rows and columns stay, but
    a column of `docs` with one of the added names is replaced. A source's
    total misses its target by half a document at most.
    """
    spark = docs.sparkSession
    docs, own = set_aside(docs, "doc_id", "source", "text")
    rows = _sized(docs, seed)
    narrow = written(rows.select("source", "size", "ticket", F.col("doc_id").cast("bigint").alias("doc_id")), "sizes")
    # From here to the shards, a row is a source or a block.
    sources = source_targets(narrow.groupBy("source").agg(F.sum("size").alias("source_size")))
    goal = F.round("target").cast("bigint")
    sources = written(
        sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1)
        .withColumn("whole", goal >= F.col("source_size"))
        .withColumn("budget", goal - F.when(F.col("whole"), F.col("source_size")).otherwise(0))
        .withColumn("n_blocks", F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words)).cast("bigint")),
        "sources",
    )
    named = sources.withColumnRenamed("source", "_source")
    parts = narrow.join(named, narrow["source"].eqNullSafe(named["_source"])).withColumn("block", _block("n_blocks"))
    permuted = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(seed), "source_no", "block"), "block")
    blocks = written(
        parts.groupBy("source_no", "block", "budget", "whole")
        .agg(F.sum("size").alias("words"))
        .withColumn("left", F.col("budget") - F.sum("words").over(permuted) + F.col("words")),
        "blocks",
    )

    takings = blocks.select(
        "source_no",
        "block",
        F.explode(F.filter(F.array(F.when(F.col("whole"), 0), F.when(F.col("left") > 0, 1)), lambda x: x.isNotNull())).alias("turn"),
    )
    shuffled = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(seed + 1), "source_no", "block", "turn"), "block", "turn")
    takings = written(takings.withColumn("place", F.row_number().over(shuffled).cast("bigint") - 1), "takings")
    counts = sources.join(takings.groupBy("source_no").agg(F.count("*").alias("n")), "source_no", "left")
    listed = F.array_sort(F.collect_list(F.struct("source_no", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))))
    levels = max(0, (takings.count() // BLOCKS_PER_SHARD).bit_length())
    shards = split_quotas(counts.agg(listed.alias("l")).select(F.transform("l", lambda x: x["n"]).alias("quotas")), levels, seed)
    earlier = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        shards.select("shard", F.posexplode("quotas").alias("source_no", "n"))
        .withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .where("n > 0")
        .select("source_no", "shard", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n") - 1)).alias("place"))
    )
    dealt = (
        takings.join(places, ["source_no", "place"])
        .groupBy("source_no", "block")
        .agg(F.max(F.when(F.col("turn") == 0, F.col("shard"))).alias("shard_0"), F.max(F.when(F.col("turn") == 1, F.col("shard"))).alias("shard_1"))
    )
    plan = written(blocks.join(dealt, ["source_no", "block"], "left").select("source_no", "block", "words", "left", "shard_0", "shard_1"), "mix-plan")

    # One block of each source is taken in part; only its documents are put in order.
    cut = plan.where("left > 0 and left < words").select("source_no", "block", "left")
    inside = Window.partitionBy("source_no").orderBy("ticket", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    some = (
        parts.select("source_no", "block", "ticket", "doc_id", "size")
        .join(cut, ["source_no", "block"])
        .withColumn("_room", F.col("left") - F.coalesce(F.sum("size").over(inside), F.lit(0)))
        # The document in which the target lies is taken if that ends closer to it.
        .withColumn("_extra", F.when(F.col("_room") * 2 >= F.col("size"), F.col("size")).otherwise(0))
        # Rows alike in all of these can't be told apart: the first of them speaks for all.
        .groupBy("source_no", "ticket", F.col("doc_id").alias("_id"))
        .agg(F.max("_extra").alias("_extra"))
        .withColumnRenamed("source_no", "_no")
        .withColumnRenamed("ticket", "_ticket")
    )
    joined = (
        rows.join(named, rows["source"].eqNullSafe(named["_source"]))
        .withColumn("block", _block("n_blocks"))
        .join(plan, ["source_no", "block"])
    )
    same = (joined["source_no"] == some["_no"]) & (joined["ticket"] == some["_ticket"]) & joined["doc_id"].cast("bigint").eqNullSafe(some["_id"])
    in_full = F.when(F.col("left") >= F.col("words"), F.col("size")).otherwise(0)
    extra = F.when((F.col("left") > 0) & (F.col("left") < F.col("words")), F.coalesce("_extra", F.lit(0))).otherwise(in_full)
    return (
        joined.join(some, same, "left")
        .withColumn("_again", extra)
        .withColumn("taken", F.when(F.col("whole"), F.col("size")).otherwise(0) + F.col("_again"))
        .withColumn("shard", F.when(F.col("whole"), F.col("shard_0")).otherwise(F.when(F.col("_again") > 0, F.col("shard_1"))))
        .withColumn("shard_again", F.when(F.col("whole") & (F.col("_again") > 0), F.col("shard_1")))
        .select(*(c for name, c in own.items() if name not in ADDED), *ADDED)
    )


def mixed_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix itself: the columns of `docs`, with a row for each taking of a document.

    Documents without words are left out. Shards are kept together, and each
    is shuffled in itself.
    """
    rows, own = set_aside(docs, "doc_id", "source", "text")
    takings = F.filter(F.array("shard", "shard_again"), lambda s: s.isNotNull())
    out = mix(rows, seed=seed).where("taken > 0").select(*rows.columns, F.posexplode(takings).alias("turn", "shard"))
    return (
        out.repartition("shard")
        .sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "shard", "doc_id", "turn"))
        .select(*own.values())
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of each document of `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken", "shard", "shard_again")
