"""Links between similar items, and the groups that links form.

`bucket_links` compares items that share a bucket. Buckets overlap, so a pair
may meet many times; it is compared in the first bucket that both items have,
and nowhere else. Pairs never leave the task that compares them: it returns
how many links each item got and a chain of links through each group it saw,
which is all that `components` needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditdrift.llm.storage import written

#: Items of a bucket that are compared at once; more are compared chunk against chunk.
CHUNK = 512


def shared_buckets(keys: DataFrame) -> DataFrame:
    """Reduce `keys` (id, bucket) to buckets of at least two items, without repeats.

    Of buckets with the very same items one is enough, and stays. Adds `n`,
    the number of items. An item is in a bucket once at most.
    """
    sizes = keys.groupBy("bucket").agg(
        F.count("*").alias("n"),
        F.sum(F.xxhash64("id").cast("decimal(20,0)")).cast("string").alias("items"),
        F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("mix"),
    )
    kept = sizes.where("n > 1").groupBy("n", "items", "mix").agg(F.min("bucket").alias("bucket"))
    return keys.join(kept.select("bucket", "n"), "bucket")


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> Iterator[tuple[int, int]]:
    """The links among (a, b) that join items not joined before."""
    root = list(range(n))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        p, q = top(x), top(y)
        if p != q:
            root[max(p, q)] = min(p, q)
            yield x, y


def _met_before(own: list[np.ndarray], bucket: int) -> np.ndarray:
    """Which pairs of items share a bucket with a smaller number than `bucket`."""
    earlier = [np.asarray(x)[np.asarray(x) < bucket] for x in own]
    if not any(len(x) for x in earlier):
        return np.zeros((len(own), len(own)), dtype=bool)
    _, which = np.unique(np.concatenate(earlier), return_inverse=True)
    has = np.zeros((len(own), which.max() + 1), dtype=np.float32)
    has[np.repeat(np.arange(len(own)), [len(x) for x in earlier]), which] = 1
    return has @ has.T > 0


def bucket_links(buckets: DataFrame, items: DataFrame, payload: str, similar: Callable, chunk: int = CHUNK) -> DataFrame:
    """Compare all items that share a bucket.

    `buckets` is what `shared_buckets` returns. `items` has `id`, `weight`
    (how many equal things the item stands for) and the column `payload`.
    `similar` takes a list of payloads and returns a square matrix of
    booleans. Returns (id, other, n_links): rows whose `other` is the item itself
    say with how many things it is linked, the rest are links. A bucket larger
    than `chunk` goes to several tasks, each with two of its parts.
    """
    own = buckets.groupBy("id").agg(F.collect_set("bucket").alias("own"))
    parts = F.ceil(F.col("n") / chunk).cast("int")
    part = F.pmod(F.xxhash64("id"), parts).cast("int")
    rows = (
        buckets.withColumn("_parts", parts)
        .withColumn("_part", part)
        .withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .select(
            "id", "bucket", F.least("_part", "_with").alias("low"), F.greatest("_part", "_with").alias("high"), F.col("_part").alias("part")
        )
        .join(items.select("id", "weight", payload).join(own, "id"), "id")
    )

    def compare(group: pd.DataFrame) -> Iterator[tuple[int, int, int]]:
        group = group.drop_duplicates("id")  # an item that is listed twice counts once
        ids, weight, side = (group[c].to_numpy() for c in ("id", "weight", "part"))
        bucket, low, high = (int(group[c].iloc[0]) for c in ("bucket", "low", "high"))
        linked = similar(list(group[payload])) & ~_met_before(list(group["own"]), bucket)
        np.fill_diagonal(linked, False)
        if low != high:  # each part is compared with itself elsewhere
            linked &= side[:, None] != side[None, :]
        counts = linked @ weight
        for k in np.flatnonzero(counts).tolist():
            yield int(ids[k]), int(ids[k]), int(counts[k])
        a, b = np.nonzero(np.triu(linked))
        for x, y in _forest(a, b, len(ids)):
            yield int(ids[x]), int(ids[y]), 0

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Groups lie behind one another; the last one of a batch may go on in the next."""
        rest: list[pd.DataFrame] = []

        def done(frame: pd.DataFrame) -> pd.DataFrame:
            found = [x for _, g in frame.groupby(["bucket", "low", "high"], sort=False) for x in compare(g)]
            return pd.DataFrame(np.array(found, dtype=np.int64).reshape(-1, 3), columns=["id", "other", "n_links"])

        for batch in batches:
            if batch.empty:
                continue
            keys = batch[["bucket", "low", "high"]].to_numpy()
            if rest and (keys[0] != rest[-1][["bucket", "low", "high"]].to_numpy()[-1]).any():
                yield done(pd.concat(rest))
                rest = []
            changes = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1))
            if len(changes):
                cut = int(changes[-1]) + 1
                yield done(pd.concat([*rest, batch.iloc[:cut]]))
                rest, batch = [], batch.iloc[cut:]
            rest.append(batch)
        if rest:
            yield done(pd.concat(rest))

    return written(
        rows.repartition("bucket", "low", "high")
        .sortWithinPartitions("bucket", "low", "high")
        .mapInPandas(stream, "id bigint, other bigint, n_links bigint"),
        "links",
    )


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: (id, component).

    In turn, every id hands its smallest neighbour to its larger neighbours,
    and then to its smaller ones, until all links lead straight to the
    smallest id. The number of rounds grows with the logarithm of the longest
    chain, the number of links never grows, and only a yes or no per round
    reaches the driver. `links` has (id, other).
    """
    pairs = written(
        links.select(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b")).where("a <> b").distinct(), "components"
    )
    while True:
        # Larger neighbours of each id get its smallest neighbour, or the id itself.
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Then each id and its smaller neighbours get the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        after = written(
            small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b"))).distinct(),
            "components",
        )
        # Done when every id has one link, and none leads to an id that has one itself.
        if after.join(after.select(F.col("a").alias("b")), "b", "left_semi").isEmpty() and after.groupBy("a").count().where("count > 1").isEmpty():
            return after.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                after.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        pairs = after


def linked_rows(rows: DataFrame, name: str, sets: DataFrame, links: DataFrame) -> DataFrame:
    """What the links of items mean for the rows they stand for.

    `rows` has `name`, the rows' own number, and `id`, the item of a row, or
    null for a row that links with nothing. `sets` has `id` and `weight`, the
    number of rows of an item; `links` is what `bucket_links` returns. Adds
    `n_links` (other rows linked directly, equal ones included), `component`
    (an id common to all rows that links lead to, null without an item) and
    `first`, the smallest `name` among them.
    """
    counts = links.where("other = id").groupBy("id").agg(F.sum("n_links").alias("linked"))
    items = sets.select("id", "weight").join(counts, "id", "left").join(components(links), "id", "left")
    items = items.select(
        "id", (F.col("weight") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    out = written(rows.join(items, "id", "left").drop("id"), "linked-rows")
    names = out.where("component is not null").groupBy("component").agg(F.min(name).alias("_first"))
    first = F.when(F.col("component").isNull(), F.col(name)).otherwise(F.col("_first"))
    return out.join(names, "component", "left").withColumn("first", first).withColumn("n_links", F.coalesce("n_links", F.lit(0))).drop("_first")
