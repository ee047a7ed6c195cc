"""Texts that share most of their word sequences.

A text is the set of its runs of five words. Texts with equal sets form one
class at once. The others are found by a chosen-path join: in each run, sets
are split by the token that comes first in a random order of all tokens, so
that similar sets mostly go the same way; buckets that are still large are
split again by another order, unless most of a bucket stays together, which
means that its sets really are similar. All sets of a bucket are then
compared exactly. A pair with the least similarity that counts stays together
with a chance of at least that similarity per split, and the runs make up for
the rest: ten runs of up to three splits miss fewer than one such pair in a
thousand, and of the usual single split one in ten million.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditdrift.llm.columns import set_aside
from creditdrift.llm.links import bucket_links, linked_rows, shared_buckets
from creditdrift.llm.storage import written
from creditdrift.llm.tokens import small_batches

WORDS = 5
SIMILARITY = 0.8
RUNS = 10
SPLITS = 3
#: A bucket of so many sets is compared and not split.
SMALL_BUCKET = 128


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers over the whole number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_runs(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The set of hashed runs of `words` words of each text, sorted, one behind the other, and their sizes.

    Words are longest runs without ASCII white space. A text with fewer words
    has one run of all its words, and one without words has none.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    chars = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, dtype=np.uint8)
    bounds = bounds - bounds[0]
    blank = (chars == 32) | ((chars >= 9) & (chars <= 13))
    first = ~blank
    first[1:] &= blank[:-1]
    inner = bounds[(bounds > 0) & (bounds < len(chars))]
    first[inner] = ~blank[inner]
    at = np.flatnonzero(~blank)
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts), dtype=np.int64)
    opening = np.searchsorted(at, starts)
    length = np.diff(np.append(opening, len(at)))
    place = np.arange(len(at)) - np.repeat(opening, length)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(int(length.max()), 0x9E3779B97F4A7C15, dtype=np.uint64))
        word = _mixed(np.add.reduceat((chars[at].astype(np.uint64) + np.uint64(1)) * powers[place], opening))
        doc = np.searchsorted(bounds, starts, side="right") - 1
        n_words = np.bincount(doc, minlength=len(texts))
        run = np.zeros(len(word), dtype=np.uint64)
        for k in range(words):
            together = doc[k:] == doc[: len(doc) - k]
            run[: len(word) - k] += np.where(together, word[k:] * np.uint64(2 * k + 3), 0).astype(np.uint64)
        run = _mixed(run)
    number = np.arange(len(word)) - (np.cumsum(n_words) - n_words)[doc]
    whole = (number + words <= n_words[doc]) | (number == 0)
    run, doc = run[whole], doc[whole]
    order = np.lexsort((run, doc))
    run, doc = run[order], doc[order]
    new = np.concatenate([[True], (run[1:] != run[:-1]) | (doc[1:] != doc[:-1])])
    return run[new], np.bincount(doc[new], minlength=len(texts))


def _keyed(docs: DataFrame) -> DataFrame:
    """doc_id, text and `doc_key`, which tells apart rows that share a `doc_id`."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn(
        "doc_key", F.xxhash64("doc_id", "text")
    )


def _sketches(docs: DataFrame, runs: int, splits: int) -> DataFrame:
    """For each document a hash of its set (null without words), and the first tokens of the set in `runs * splits` orders."""

    def sketch(batches):
        orders = _mixed(np.arange(1, runs * splits + 1, dtype=np.uint64))
        for batch in small_batches(batches):
            tokens, sizes = word_runs(batch.column("text"))
            some = sizes > 0
            starts = (np.cumsum(sizes) - sizes)[some]
            whole, firsts = np.zeros(len(sizes), dtype=np.uint64), np.zeros((len(sizes), len(orders)), dtype=np.uint64)
            if some.any():
                with np.errstate(over="ignore"):
                    whole[some] = np.add.reduceat(_mixed(tokens + np.uint64(1)), starts)
                    for k, order in enumerate(orders):
                        firsts[some, k] = np.minimum.reduceat((tokens ^ order) * np.uint64(0x9E3779B97F4A7C15), starts)
            offsets = np.arange(len(sizes) + 1, dtype=np.int32) * len(orders)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("doc_key"),
                    pa.array(whole.view(np.int64), mask=~some),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(firsts.view(np.int64).ravel())),
                ],
                names=["doc_id", "doc_key", "id", "firsts"],
            )

    return written(_keyed(docs).mapInArrow(sketch, "doc_id bigint, doc_key bigint, id bigint, firsts array<bigint>"), "sketches")


def _paths(sets: DataFrame, runs: int, splits: int, small: int) -> DataFrame:
    """The bucket (id, bucket) in which each set ends in each run."""
    def path(run: int, depth: int):
        return F.xxhash64(F.lit(run), *(F.get("firsts", F.lit(run * splits + k)) for k in range(depth)))

    taken = F.explode(F.array(*(F.struct(*(path(r, d + 1).alias(f"p{d}") for d in range(splits))) for r in range(runs))))
    ways = sets.select("id", taken.alias("p")).select("id", "p.*")
    alone = ways.groupBy("p0").agg(F.count("*").alias("n")).where("n > 1").select("p0")
    ways = written(ways.join(alone, "p0"), "paths")
    bucket, stops = F.col(f"p{splits - 1}"), []
    for d in range(splits - 1):
        sizes = ways.groupBy(f"p{d}", f"p{d + 1}").agg(F.count("*").alias("n")).groupBy(f"p{d}")
        stops.append(sizes.agg(((F.sum("n") <= small) | (2 * F.max("n") >= F.sum("n"))).alias(f"stop{d}")))
    for d in reversed(range(splits - 1)):
        ways = ways.join(stops[d], f"p{d}")
        bucket = F.when(F.col(f"stop{d}"), F.col(f"p{d}")).otherwise(bucket)
    return ways.select("id", bucket.alias("bucket"))


def _alike(similarity: float):
    """A function that says which of some sets have at least this Jaccard similarity."""

    def compare(sets: list[bytes]) -> np.ndarray:
        tokens = [np.frombuffer(s, dtype=np.uint64) for s in sets]
        sizes = np.array([len(t) for t in tokens])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, column, found = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
        shared = found[column] > 1
        owner, column = owner[shared], (np.cumsum(found > 1) - 1)[column[shared]]
        common = np.zeros((len(sets), len(sets)))
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        # The sets as rows of zeros and ones, some thousand tokens at a time.
        for a in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            low, high = np.searchsorted(column, [a, a + 4096])
            has = np.zeros((len(sets), int(column[high - 1]) - a + 1), dtype=np.float32)
            has[owner[low:high], column[low:high] - a] = 1
            common += has @ has.T
        return common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-9

    return compare


def link_texts(docs: DataFrame, similarity: float = SIMILARITY, runs: int = RUNS, splits: int = SPLITS, small: int = SMALL_BUCKET) -> DataFrame:
    """Join `docs` (doc_id, text) with themselves on similar texts.

    Returns a row per row of `docs`: `doc_id`, `doc_key` (a hash of the row's
    id and text), `class_id` (the smallest `doc_id` that links lead to, its
    own included), `n_links` (other documents with at least this Jaccard
    similarity) and `component`, which tells classes apart. Texts without words, null ones among them, link with
    nothing. Rows that share a `doc_id` are separate documents; a class in
    which no row has an id has a null `class_id`.
    """
    rows = _sketches(docs, runs, splits)
    sets = written(
        rows.where("id is not null").groupBy("id").agg(F.count("*").alias("weight"), F.min("doc_key").alias("doc_key"), F.first("firsts").alias("firsts")),
        "text-sets",
    )
    buckets = written(shared_buckets(_paths(sets, runs, splits, small).distinct()), "buckets")
    needed = sets.join(buckets.select("id").distinct(), "id", "left_semi").select("id", "weight", "doc_key")

    def tokens(batches):
        for batch in small_batches(batches):
            found, sizes = word_runs(batch.column("text"))
            ends = np.concatenate([[0], np.cumsum(sizes)]) * 8
            data = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(found)])
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("weight"), data], names=["id", "weight", "tokens"])

    texts = _keyed(docs).join(needed, "doc_key").select("id", "weight", "text")
    items = texts.mapInArrow(tokens, "id bigint, weight bigint, tokens binary")
    links = bucket_links(buckets, items, "tokens", _alike(similarity))
    out = linked_rows(rows.select("doc_id", "doc_key", "id"), "doc_id", sets, links)
    return out.select("doc_id", "doc_key", F.col("first").alias("class_id"), "n_links", "component")


def without_similar_texts(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """`docs` with one document of each class of similar texts, the one with the smallest `doc_id`.

    Documents without words all stay, but of rows with the same `doc_id` and
    text only one does.
    """
    rows = link_texts(docs, similarity)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "doc_key")).alias("first")
    classes = rows.groupBy(F.coalesce("component", "doc_key").alias("class"), F.col("component").isNull().alias("wordless"))
    kept = classes.agg(first).select(F.col("first.doc_key").alias("_key"))
    docs, own = set_aside(docs, "doc_id", "text")
    keyed = docs.withColumn("_key", F.xxhash64(F.col("doc_id").cast("bigint"), F.col("text").cast("string")))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*own.values())


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of all documents of `folder`."""
    return link_texts(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "class_id", "n_links")
