"""Best-fit packing of token sequences by minimum bin slack.

Documents are cut into pieces of at most `capacity` tokens, and pieces are
put together into as few sequences as possible. For each sequence a
subset-sum search over the lengths in stock, kept as bits of one integer,
finds the fullest combination that fits with the longest piece left; the
combination is taken out of the stock. Only the number of pieces of each
length matters for that, so the search runs on at most `capacity` counts
however large the corpus is, and a combination repeats for as long as the
stock allows. Spark then deals the pieces to the planned places.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditdrift.llm.storage import written
from creditdrift.llm.tokens import encoder, small_batches

CAPACITY = 1024
END_ID = 2

_PIECES = "doc_id bigint, piece int, start bigint, length int, ids binary, part int, place bigint"
_PLAN = "length int, first bigint, each bigint, sequence bigint, offset int"


def fullest(stock: Mapping[int, int], room: int) -> list[int]:
    """Lengths from `stock` (length: how many) with the largest sum up to `room`.

    Bit s of an integer says whether the sum s can be reached. Lengths are
    added from the longest on, and the state before each is kept, so that the
    way back takes long pieces first and leaves short ones for later.
    """
    reach, steps = 1, []
    full = (1 << (room + 1)) - 1
    for length in sorted((k for k, n in stock.items() if n and k <= room), reverse=True):
        for _ in range(min(stock[length], room // length)):
            more = (reach | reach << length) & full
            if more == reach:
                break
            steps.append((length, reach))
            reach = more
            if reach >> room:
                break
        if reach >> room:
            break
    left, taken = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> left & 1:
            taken.append(length)
            left -= length
    return taken


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces: rows of (length, first, each, sequence, offset).

    The pieces of a length are numbered from 0. A row says that the pieces
    `first` to `first + each - 1` lie at `offset` in the sequences numbered
    from `sequence` on, one in each. There are at most as many combinations
    as lengths, and a combination has at most `capacity` pieces.
    """
    stock = {k: n for k, n in counts.items() if n}
    used, plan, sequence = dict.fromkeys(stock, 0), [], 0
    while stock:
        longest = max(stock)
        stock[longest] -= 1
        chosen = [longest, *fullest(stock, capacity - longest)]
        stock[longest] += 1
        times = min(stock[k] // chosen.count(k) for k in set(chosen))
        offset = 0
        for length in chosen:
            plan.append((length, used[length], times, sequence, offset))
            used[length] += times
            offset += length
            stock[length] -= times
        stock = {k: n for k, n in stock.items() if n}
        sequence += times
    return plan


def cut_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Encode `docs` (doc_id, text) and cut them into pieces of at most `capacity` tokens.

    Every document ends with `end_id`; a null text counts as empty. Only
    documents longer than `capacity` are cut, and then the first piece takes
    the remainder. `ids` holds little-endian unsigned 32-bit ids. `part` and
    `place` number the pieces of each length within the task that made them.
    Rows that share a `doc_id`, or have none, are separate documents. The
    pieces are written to shared storage once.
    """

    def cut(batches):
        encode, part = encoder(tokenizer_file).encode, TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in small_batches(batches):
            ids, counts = encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            counts = counts + 1
            pieces = -(-counts // capacity)
            doc = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = counts - (pieces - 1) * capacity
            length = np.where(piece == 0, first[doc], capacity)
            start = np.where(piece == 0, 0, first[doc] + (piece - 1) * capacity)
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
            place = np.empty(len(length), dtype=np.int64)
            at = np.arange(len(length))
            place[order] = at - np.maximum.accumulate(np.where(new, at, 0)) + seen[ranked]
            seen += np.bincount(length, minlength=capacity + 1)
            ends = np.concatenate([[0], np.cumsum(length)]) * 4
            data = pa.Array.from_buffers(
                pa.binary(), len(length), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(ids))]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(doc)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(start),
                    pa.array(length.astype(np.int32)),
                    data,
                    pa.array(np.full(len(length), part, dtype=np.int32)),
                    pa.array(place),
                ],
                names=["doc_id", "piece", "start", "length", "ids", "part", "place"],
            )

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return written(rows.mapInArrow(cut, _PIECES), "pieces")


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a `sequence_id` and its `offset` there.

    `pieces` is what `cut_pieces` wrote, or some of its columns with `length`,
    `part` and `place`; the other columns are kept. Offsets in a sequence run
    gapless from 0. An empty table gives an empty table.
    """
    spark = pieces.sparkSession
    counts = written(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    # At most `capacity` rows come to the driver, whatever the corpus.
    stock = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(plan_sequences(stock, capacity), _PLAN)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    numbered = pieces.join(offsets, ["length", "part"]).withColumn("number", F.col("place") + F.col("earlier"))
    # All places of a length in one array, so that the join is on the length alone and keeps the number of rows.
    spots = plan.groupBy("length").agg(F.collect_list(F.struct("first", "each", "sequence", "offset")).alias("spots"))
    spot = F.filter("spots", lambda s: (s["first"] <= F.col("number")) & (F.col("number") < s["first"] + s["each"]))[0]
    return (
        numbered.join(F.broadcast(spots), "length")
        .withColumn("spot", spot)
        .withColumn("sequence_id", F.col("spot.sequence") + F.col("number") - F.col("spot.first"))
        .withColumn("offset", F.col("spot.offset").cast("bigint"))
        .drop("spots", "spot", "number", "earlier", "part", "place")
    )


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pack `docs` and return a row per piece with its checksum, sequence and offset."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = cut_pieces(docs, tokenizer_file, capacity)
    rows = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "part", "place")
    return place_pieces(rows, capacity).select(
        "doc_id", "piece", "start", F.col("length").cast("bigint").alias("length"), "ids_crc32", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of `folder`, packed into sequences of at most 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
