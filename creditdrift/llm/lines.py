"""Removal of lines that many documents share.

Every line becomes a 64-bit hash of its key. The hashes are dealt to tasks by
range and sorted by document and position, so a task sees the occurrences of
a line one after another and needs to remember only those of a line that has
not yet been found in enough documents. A line too frequent for one range
runs on in the next; only the first and the last line of a range can do that,
and their counts are added up afterwards. The result is a compressed bitmap
for each document that loses lines, not text.

A shared line goes everywhere, or with `keep_first` everywhere but in the
first document that has it, at its first position there. So one copy of a text
stays whole, however many there are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType

from creditdrift.llm.columns import set_aside
from creditdrift.llm.storage import written

MIN_DOCUMENTS = 10

BLANKS = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_FOUND = "state string, line bigint, doc_id bigint, doc_key bigint, pos int, n_docs bigint"


def line_key(line: Column) -> Column:
    """What two lines must have in common to count as the same: blanks at the ends and the case of A-Z do not matter."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), _UPPER, _UPPER.lower())


def _identified(docs: DataFrame) -> DataFrame:
    """`docs` with a null text as an empty one, and with `doc_key`, which tells apart rows that share a `doc_id`."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumn("text", text).withColumn("doc_key", F.xxhash64(F.col("doc_id").cast("bigint"), "text"))


class _Runs:
    """The occurrences of a range of lines, in order, batch after batch."""

    def __init__(self, min_docs: int, keep_first: bool = False):
        self.min_docs = min_docs
        self.keep_first = keep_first
        self.last = None  # line, doc_id and doc_key of the last row
        self.first = None  # first row of the line that is still running
        self.n_docs = 0  # its documents
        self.first_line = True
        self.held: list[np.ndarray] = []  # its rows, until it has enough documents

    def rows(self, state: str, rows: np.ndarray, n_docs: int = 0) -> pa.RecordBatch:
        n = len(rows)
        columns = [pa.array([state] * n, pa.string()), *(pa.array(rows[:, k]) for k in range(3)), pa.array(rows[:, 3].astype(np.int32))]
        return pa.RecordBatch.from_arrays([*columns, pa.array(np.full(n, n_docs))], names=["state", "line", "doc_id", "doc_key", "pos", "n_docs"])

    def close(self, edge: bool) -> Iterator[pa.RecordBatch]:
        """End the running line. `edge`: it may have more occurrences in another range."""
        if edge:
            yield self.rows("count", self.first[None, :], self.n_docs)
            if self.held:
                yield self.rows("open", np.concatenate(self.held))
        self.held, self.n_docs, self.first_line = [], 0, False

    def take(self, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        """`rows`: line, doc_id, doc_key and position."""
        changed = np.concatenate([[True], rows[1:, 0] != rows[:-1, 0]])
        new_doc = changed | np.concatenate([[True], (rows[1:, 1:3] != rows[:-1, 1:3]).any(axis=1)])
        goes_on = self.last is not None and self.last[0] == rows[0, 0]
        if goes_on:
            new_doc[0] = tuple(rows[0, :3]) != self.last
        elif self.last is not None:
            yield from self.close(edge=self.first_line)
        if not goes_on:
            self.first = rows[0]
        starts = np.flatnonzero(changed)
        counts = np.add.reduceat(new_doc.astype(np.int64), starts)
        ends = np.append(starts[1:], len(rows))
        # The first run may continue an earlier batch, and the last one may go on in the next.
        yield from self._extend(rows[: ends[0]], int(counts[0]))
        if len(starts) > 1:
            self.last = tuple(rows[ends[0] - 1, :3])
            yield from self.close(edge=self.first_line)
            inner = np.repeat(counts >= self.min_docs, ends - starts)
            inner[: ends[0]] = inner[starts[-1] :] = False
            if self.keep_first:
                inner &= (rows != np.repeat(rows[starts], ends - starts, axis=0)).any(axis=1)
            if inner.any():
                yield self.rows("drop", rows[inner])
            self.first = rows[starts[-1]]
            yield from self._extend(rows[starts[-1] :], int(counts[-1]))
        self.last = tuple(rows[-1, :3])

    def _extend(self, rows: np.ndarray, n_docs: int) -> Iterator[pa.RecordBatch]:
        self.n_docs += n_docs
        # A repeated document has the same row again, and keeps its line as well.
        self.held.append(rows[(rows != self.first).any(axis=1)] if self.keep_first else rows)
        if self.n_docs >= self.min_docs:
            yield self.rows("drop", np.concatenate(self.held))
            self.held = []


def shared_lines(docs: DataFrame, min_docs: int = MIN_DOCUMENTS, keep_first: bool = False) -> DataFrame:
    """Positions (doc_id, doc_key, pos) of all lines whose key is found in at least `min_docs` documents.

    Lines without a key (blank ones) are never shared. Documents are told
    apart by `doc_id` and text, so an exactly repeated row counts once.
    `keep_first` leaves out the first position of each shared line, in order
    of `doc_id`, `doc_key` and `pos`.
    """
    lines = (
        _identified(docs)
        .select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)).alias("doc_id"), "doc_key", F.posexplode(F.split("text", "\n")).alias("pos", "text"))
        .select(line_key(F.col("text")).alias("key"), "doc_id", "doc_key", "pos")
        .where("key <> ''")
        .select(F.xxhash64("key").alias("line"), "doc_id", "doc_key", "pos")
    )

    def stream(batches):
        runs = _Runs(min_docs, keep_first)
        for batch in batches:
            if batch.num_rows:
                yield from runs.take(np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]))
        if runs.last is not None:
            yield from runs.close(edge=True)

    found = written(
        lines.repartitionByRange("line", "doc_id", "doc_key")
        .sortWithinPartitions("line", "doc_id", "doc_key", "pos")
        .mapInArrow(stream, _FOUND),
        "shared-lines",
    )
    # At most two lines of each range get here.
    edges, place = found.where("state = 'count'"), F.struct("doc_id", "doc_key", "pos")
    shared = edges.groupBy("line").agg(F.sum("n_docs").alias("total"), F.min(place).alias("first")).where(F.col("total") >= min_docs)
    later = found.where("state = 'open'").join(shared, "line", "left_semi")
    dropped = found.where("state = 'drop'").unionByName(later).select("doc_id", "doc_key", "pos")
    if keep_first:  # each range has left out its own first row, and only one of them is the first of all
        dropped = dropped.unionByName(edges.join(shared, "line").where(place != F.col("first")).select("doc_id", "doc_key", "pos"))
    return dropped


@F.pandas_udf(BinaryType())
def _to_bitmap(positions: pd.Series) -> pd.Series:
    def pack(dropped) -> bytes:
        keep = np.ones(max(dropped) // 8 * 8 + 8, dtype=bool)
        keep[dropped] = False
        return zlib.compress(np.packbits(keep, bitorder="little").tobytes())

    return positions.map(pack)


@F.pandas_udf(ArrayType(BooleanType()))
def _from_bitmap(bitmaps: pd.Series) -> pd.Series:
    return bitmaps.map(lambda b: np.unpackbits(np.frombuffer(zlib.decompress(b), dtype=np.uint8), bitorder="little").astype(bool))


def keep_bitmaps(docs: DataFrame, min_docs: int = MIN_DOCUMENTS, keep_first: bool = False) -> DataFrame:
    """A row (doc_id, doc_key, keep) for each document that loses lines.

    `keep` is a zlib-compressed bitmap, lowest bit first, with a bit for each
    line: 0 drops it. Lines behind the last dropped one stay.
    """
    dropped = shared_lines(docs, min_docs, keep_first).groupBy("doc_id", "doc_key").agg(F.collect_set("pos").alias("dropped"))
    return dropped.select("doc_id", "doc_key", _to_bitmap("dropped").alias("keep"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """`docs` with the kept lines of each text, and with `n_lines` (before dropping) and `n_dropped`.

    A null text is one empty line. All rows and columns stay, but a column of
    `docs` with one of the two names is replaced.
    """
    docs, own = set_aside(docs, "doc_id", "text")
    counts = ("n_lines", "n_dropped")
    keep = bitmaps.select(
        F.col("doc_id").alias("_id"), F.col("doc_key").alias("_key"), _from_bitmap("keep").alias("_keep")
    )
    lines = F.split("text", "\n")
    kept = F.filter(F.col("_lines"), lambda _, i: F.coalesce(F.get("_keep", i), F.lit(True)))
    rows = _identified(docs)
    return (
        rows.join(keep, (F.coalesce(rows["doc_id"].cast("bigint"), F.lit(-1)) == keep["_id"]) & (rows["doc_key"] == keep["_key"]), "left")
        .withColumn("_lines", lines)
        .withColumn("n_lines", F.size("_lines").cast("bigint"))
        .withColumn("_kept", F.when(F.col("_keep").isNotNull(), kept))
        .withColumn("n_dropped", F.coalesce(F.col("n_lines") - F.size("_kept"), F.lit(0)).cast("bigint"))
        .withColumn("text", F.when(F.col("_keep").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n")))
        .select(*(c for name, c in own.items() if name not in counts), *counts)
    )


def without_shared_lines(docs: DataFrame, min_docs: int = MIN_DOCUMENTS, keep_first: bool = False) -> DataFrame:
    """`docs` without the lines found in at least `min_docs` documents, and with `n_lines` and `n_dropped`.

    With `keep_first`, the first occurrence of each of these lines stays.
    """
    return apply_bitmaps(docs, keep_bitmaps(docs, min_docs, keep_first))


def with_first_lines(docs: DataFrame, min_docs: int = MIN_DOCUMENTS) -> DataFrame:
    """`docs`, its columns unchanged, in which only the first occurrence stays of each line that many documents share."""
    rows, own = set_aside(docs, "doc_id", "text")
    return without_shared_lines(rows, min_docs, keep_first=True).select(*own.values())


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What the documents of `folder` keep: the number of lines, of dropped lines, and a digest of the rest."""
    rows = without_shared_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
