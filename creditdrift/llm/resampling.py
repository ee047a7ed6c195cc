"""Drawing documents that resemble a target collection.

Runs of words are features, hashed to buckets by CRC-32. A bucket that is more
common in the target than in the corpus gains, and a document weighs as much
as its features gain together. With Gumbel noise added to the weights, the
highest scores are a random draw in which a document's chance follows its
weight.

A document's words, joined by single spaces, are read once. The running
checksum behind each word is kept, and the checksum of any run of words comes
from two of them: shifting the one before the run over the length of the run,
which is a linear map over GF(2), cancels it out of the one at its end.
"""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditdrift.llm.order import placed
from creditdrift.llm.storage import written
from creditdrift.llm.tokens import small_batches

BUCKETS = 10_000
MAX_WORDS = 1
MIN_WORDS = 20
SHARE_PERCENT = 10
SEED = 2024

#: Bytes of words stay: digits, letters in lower case and all that is not ASCII. Others separate words.
_PLAIN = bytes(b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def _shift(tables: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Apply a linear map, given by its values for each byte of its argument."""
    return tables[0][sums & 255] ^ tables[1][(sums >> 8) & 255] ^ tables[2][(sums >> 16) & 255] ^ tables[3][sums >> 24]


def _shift_tables(levels: int = 32) -> np.ndarray:
    """For each k below `levels`, the map that carries a checksum over 2 ** k zero bytes."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1)  # the polynomial of CRC-32
    values = np.arange(256, dtype=np.uint32)[None, :] << np.array([[0], [8], [16], [24]], dtype=np.uint32)
    maps = [step[values & 255] ^ (values >> 8)]
    while len(maps) < levels:
        maps.append(_shift(maps[-1], maps[-1]))
    return np.stack(maps)


def run_checksums(texts: list[str | None], max_words: int = MAX_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every run of one to `max_words` words in each text.

    Returns the checksums of all texts one behind the other, the number of
    them in each text, and the number of words in each text.
    """
    maps = _shift_tables()
    ends, lengths, words = [], [], []
    for text in texts:
        own = (text or "").encode().translate(_PLAIN).split()
        ends.extend(accumulate(own, lambda before, word: zlib.crc32(word, zlib.crc32(b" ", before)), initial=0))
        lengths.append(0)
        lengths.extend(map(len, own))
        words.append(len(own))
    ends, lengths, words = np.array(ends, dtype=np.uint32), np.array(lengths, dtype=np.int64), np.array(words, dtype=np.int64)
    # Entry 0 of each text stands before its first word.
    doc = np.repeat(np.arange(len(words)), words + 1)
    number = np.arange(len(ends)) - np.repeat(np.cumsum(words + 1) - words - 1, words + 1)
    openings = _shift(maps[0], ends) ^ np.uint32(zlib.crc32(b" "))  # with the space behind each entry
    through = np.cumsum(lengths + 1)
    sums, owners = [], []
    for n in range(1, max_words + 1):
        last = np.flatnonzero(number >= n)
        span, carried = through[last] - through[last - n] - 1, openings[last - n]
        for k in range(int(span.max(initial=0)).bit_length()):
            carried = np.where(span >> k & 1, _shift(maps[k], carried), carried)
        sums.append(ends[last] ^ carried)
        owners.append(doc[last])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(sums)[order], np.bincount(owners, minlength=len(words)), words


def bucketed(docs: DataFrame, buckets: int = BUCKETS, max_words: int = MAX_WORDS) -> DataFrame:
    """Replace `text` by `n_words` and `features`, the buckets of its runs of words. A null text has none."""

    def hashed(batches):
        for batch in small_batches(batches):
            sums, counts, words = run_checksums(batch.column("text").to_pylist(), max_words)
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            features = pa.ListArray.from_arrays(pa.array(ends), pa.array((sums % buckets).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words), features], names=["doc_id", "n_words", "features"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        hashed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words bigint, features array<int>"
    )


def bucket_counts(rows: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """How many features of all `rows` fall into each bucket (bucket, n); buckets without any are left out."""

    def counted(batches):
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch.column("features").flatten().to_numpy(), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["bucket", "n"])

    return rows.select("features").mapInArrow(counted, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """The gain of each bucket in thousandths: how much more common it is in the target, on a logarithmic scale."""
    spark = corpus.sparkSession
    sides = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    for name, counts in (("s", corpus), ("t", target)):
        sides = sides.join(counts.withColumnRenamed("n", name), "bucket", "left")
    sides = sides.select("bucket", F.coalesce("s", F.lit(0)).alias("s"), F.coalesce("t", F.lit(0)).alias("t"))
    sums = sides.agg(F.sum("s").alias("all_s"), F.sum("t").alias("all_t"))
    ratio = ((F.col("t") + 1.0) * (F.col("all_s") + buckets)) / ((F.col("s") + 1.0) * (F.col("all_t") + buckets))
    gains = np.zeros(buckets, dtype=np.int64)
    for row in sides.crossJoin(F.broadcast(sums)).select("bucket", F.floor(F.log(ratio) * 1000).alias("gain")).collect():  # a row a bucket
        gains[row["bucket"]] = row["gain"]
    return gains


def weighed(rows: DataFrame, gains: np.ndarray) -> DataFrame:
    """Replace `features` by `n_features` and `weight`, the sum of their gains."""

    def summed(batches):
        for batch in batches:
            lists = batch.column("features")
            ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            through = np.concatenate([[0], np.cumsum(gains[lists.flatten().to_numpy()])])
            columns = [batch.column("doc_id"), batch.column("n_words"), pa.array(np.diff(ends).astype(np.int64)), pa.array(np.diff(through[ends]))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    return rows.mapInArrow(summed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_features bigint, weight bigint")


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of the seed and the id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.log(-F.log((number + 0.5) / float(1 << 32))) * -1000)


def resample(
    docs: DataFrame,
    target: DataFrame,
    share_percent: int = SHARE_PERCENT,
    min_words: int = MIN_WORDS,
    max_words: int = MAX_WORDS,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Draw `share_percent` % of the `docs` (doc_id, text) with `min_words` words or more, by likeness to `target` (text).

    Returns every document, drawn or not: `doc_id`, `n_features`, `weight`,
    `score` and `rank`, which numbers the drawn ones from 1 and is null for
    others. A null or empty text has no features and weighs 0. Rows that share
    a `doc_id` are drawn each for itself; those with equal scores too may swap
    ranks. Without a target all buckets gain nearly alike, and an empty table
    gives an empty result. Other columns are ignored.
    """
    rows = written(bucketed(docs, buckets, max_words), "features")
    aims = bucketed(target.select(F.lit(0).alias("doc_id"), "text"), buckets, max_words)
    gains = bucket_gains(bucket_counts(rows, buckets), bucket_counts(aims, buckets), buckets)
    scored = weighed(rows, gains).withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed))
    able = F.col("n_words") >= min_words
    ordered = placed(scored.withColumn("_able", able), F.col("_able").desc(), F.col("score").desc(), "doc_id")
    drawn = rows.where(able).agg(F.expr(f"count(*) * {share_percent} div 100").alias("_drawn"))
    rank = F.when(F.col("_able") & (F.col("place") < F.col("_drawn")), F.col("place") + 1)
    return ordered.crossJoin(F.broadcast(drawn)).select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def drawn_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw from the documents of `folder` those that resemble its benchmark texts."""
    return resample(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
