"""Token ids of a corpus as Parquet files made for selective reading.

One row per document, in ascending order of `doc_id` over all files. The ids
are a plain Parquet list column with dictionary encoding; where a row group
has too many different ids, the version 2 writer goes over to delta encoding.
Row groups and pages have a set size, and the format's page indexes let a
reader fetch the ids of a few documents, or the metadata columns alone,
without touching the other pages.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditdrift.llm.storage import new_folder, small_transfers
from creditdrift.llm.tokens import encoder, small_batches

#: Token id written behind each document.
END_ID = 0
ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES = 256 << 10
PAGE_ROWS = 2_000

_SCHEMA = "doc_id bigint, part int, part_start bigint, n_tokens bigint, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode `docs` (doc_id, text) and write one row per document to `path`.

    A null text counts as empty, and has the end id only. Rows with a null
    `doc_id` come first; rows that share a `doc_id` stay apart, next to each
    other. Other columns of `docs` are ignored. Ranges of `doc_id` are dealt
    to tasks, so no task holds more than its share. `part` numbers the ranges
    and `part_start` is the number of ids before the document in its range.
    """

    def encode(batches):
        encoded, part, before = encoder(tokenizer_file).encode, TaskContext.get().partitionId(), 0
        for batch in small_batches(batches, max_bytes=1_500_000):
            ids, counts = encoded(batch.column("text"))
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end_id)
            counts = counts + 1
            bounds = np.concatenate([[0], np.cumsum(counts)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.full(len(counts), part, dtype=np.int32)),
                    pa.array(before + bounds[:-1]),
                    pa.array(counts),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32))),
                ],
                names=["doc_id", "part", "part_start", "n_tokens", "ids"],
            )
            before += int(bounds[-1])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    encoded_rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, _SCHEMA)
    with small_transfers(docs.sparkSession):
        (
            encoded_rows.write.option("compression", "zstd")
            .option("parquet.compression.codec.zstd.level", 1)  # encoded ids hardly shrink further at higher levels
            .option("parquet.writer.version", "PARQUET_2_0")
            .option("parquet.enable.dictionary", "true")
            .option("parquet.block.size", ROW_GROUP_BYTES)
            .option("parquet.page.size", PAGE_BYTES)
            .option("parquet.page.row.count.limit", PAGE_ROWS)
            .parquet(path)
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written documents: doc_id, start, n_tokens, ids.

    `start` is the number of ids of all documents before this one. Selecting
    only some of the columns reads only those from the files.
    """
    rows = spark.read.schema(_SCHEMA).parquet(path)
    # One row per written range, each a sum: small beside the documents.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    return rows.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("offset") + F.col("part_start")).alias("start"), "n_tokens", "ids"
    )


def id_checksums(rows: DataFrame) -> DataFrame:
    """Replace `ids` by `n_tokens`, counted anew, and the CRC-32 of the ids as little-endian 32-bit integers."""

    def digest(batches):
        for batch in batches:
            lists = batch.column("ids")
            data = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4")
            bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            sums = [zlib.crc32(data[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return rows.select("doc_id", "start", "ids").mapInArrow(
        digest, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )


def token_file_digests(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the documents of `folder` as token files, read them back and return a digest of each document."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_file)
    return id_checksums(read_token_files(spark, path))
