"""Continuous upsert of landed documents read as a file stream.

Landed documents arrive as Parquet files of (file_name, landed_at, body).
Each micro-batch is only flattened and added as a small delta: its rows, and
the landing time of each document. The cost of a file so does not depend on
the size of the table. Once the files at hand are consumed, one merge

1. keeps, per file name, the rows of the document that landed last, whenever
   it arrived;
2. upserts them into the base table, and publishes the table, the kept rows
   and the list of unused documents together.

The result equals one batch upsert of the whole landing, whatever the split
into micro-batches and the arrival order. The stream's checkpoint records
progress. A batch that is done again after a stop adds the same rows again,
which the merge takes once; deltas that a stopped run left are merged by the
next one. Checkpoint and tables belong together: keep or drop both.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import takewhile
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditdrift import schemas
from creditdrift.config import LOAD_DEFAULTS, LoadSettings
from creditdrift.sources import landing as L
from creditdrift.sources import merge as U
from creditdrift.sources.tables import Warehouse, new_version


@dataclass(frozen=True)
class StreamTarget:
    """What a landing stream maintains: table name, key, which row of a key stays, columns and flattener."""

    name: str
    key: str
    order: tuple[str, ...]
    columns: tuple[str, ...]
    flatten: Callable[[DataFrame, DataFrame, LoadSettings], DataFrame]
    source: str


FACTS_TARGET = StreamTarget("facts", "fact_key", L.FACT_ORDER, schemas.FACT_COLUMNS, L.flatten_facts, L.SOURCE_FACTS)
FILINGS_TARGET = StreamTarget("filings", "filing_key", L.FILING_ORDER, schemas.FILING_COLUMNS, L.flatten_filings, L.SOURCE_SUBMISSIONS)


class LandingStream:
    """Keeps one warehouse table upserted from a stream of landed documents."""

    def __init__(
        self,
        spark: SparkSession,
        target: StreamTarget,
        base: DataFrame,
        companies: DataFrame,
        warehouse: Warehouse | None = None,
        prefix: str = "stream",
        s: LoadSettings = LOAD_DEFAULTS,
    ):
        self.spark = spark
        self.target = target
        self.base = base.select(*target.columns)
        self.companies = companies
        self.wh = warehouse or Warehouse(spark)
        self.s = s
        self.table_name = f"{prefix}/{target.name}"
        self.delta_name = f"{prefix}/{target.name}_deltas"

    @property
    def checkpoint(self) -> str:
        return f"{self.wh.root}/{self.table_name}_checkpoint"

    def current(self) -> DataFrame:
        """The maintained table as merged last, else the base table."""
        merged = self.wh.read_set(self.table_name, "table")
        return self.base if merged is None else merged["table"]

    def unused(self) -> DataFrame | None:
        """Landed documents that the maintained table does not use, with the reason; None before the first merge."""
        merged = self.wh.read_set(self.table_name, "unused")
        return merged and merged["unused"]

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add one micro-batch of landed documents as a delta (the foreachBatch body)."""
        landed = L.newest_landings(batch, self.s).select(L.cik_from_name().alias("cik"), "landed_at").distinct()
        rows = self.target.flatten(batch, self.companies, self.s).select(*self.target.columns)
        landings = L.judged_landings(batch, self.target.source).withColumn("batch_id", F.lit(batch_id).cast("long"))
        self.wh.write_set(
            {"rows": rows.join(landed, "cik"), "landings": landings}, self.delta_name, f"b{batch_id:010d}-{new_version()}"
        )

    def _deltas_after(self, batch_id: int) -> list[str]:
        """Paths of the published deltas of later batches."""
        later = takewhile(lambda v: int(v[0][1:11]) > batch_id, self.wh.versions(self.delta_name))
        return [self.wh.path(self.delta_name, version) for version, published in later if published]

    def merge(self) -> DataFrame:
        """Bring all deltas into the maintained table and return it."""
        merged = self.wh.read_set(self.table_name, "rows", "landings")
        last = -1 if merged is None else merged["landings"].agg(F.max("batch_id")).first()[0]
        deltas = self._deltas_after(-1 if last is None else last)
        if not deltas:
            return self.current()

        def with_deltas(name: str) -> DataFrame:
            added = self.spark.read.parquet(*[f"{path}/{name}" for path in deltas])
            return added if merged is None else merged[name].unionByName(added)

        path = self.wh.path(self.table_name, new_version())
        landings = with_deltas("landings").groupBy("file_name", "landed_at").agg(
            F.max("usable").alias("usable"), F.max("batch_id").alias("batch_id")
        )
        landings.write.parquet(f"{path}/landings")
        landings = self.spark.read.parquet(f"{path}/landings")
        newest = L.newest_landings(landings, self.s).select(L.cik_from_name().alias("cik"), "landed_at")
        rows = with_deltas("rows").join(newest, ["cik", "landed_at"], "left_semi")
        L.one_per_key(rows, self.target.key, self.target.order).write.parquet(f"{path}/rows")
        rows = self.spark.read.parquet(f"{path}/rows").select(*self.target.columns)
        U.merge_upsert(self.base, rows, self.target.key).write.parquet(f"{path}/table")
        L.unused_landings(landings, self.target.source, self.s).write.parquet(f"{path}/unused")
        self.wh.publish(path)
        return self.current()

    def run(self, source_path: str, max_files_per_trigger: int = 1, base_path: str | None = None) -> DataFrame:
        """Consume every landed file available now, then return the maintained table.

        `source_path` is a landing folder or a glob of landed files; when it
        names files rather than a folder, `base_path` is their folder.
        """
        reader = self.spark.readStream.schema(schemas.TABLES["fact_docs"]).option(
            "maxFilesPerTrigger", max_files_per_trigger
        )
        if base_path:
            reader = reader.option("basePath", base_path)
        stream = reader.parquet(source_path)
        query = (
            stream.writeStream.foreachBatch(self.add_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.merge()


def stream_fact_landing(
    spark: SparkSession,
    source_path: str,
    facts: DataFrame,
    companies: DataFrame,
    warehouse: Warehouse | None = None,
    prefix: str = "stream",
    base_path: str | None = None,
) -> DataFrame:
    """Facts kept upserted from company-facts files landing under `source_path`."""
    return LandingStream(spark, FACTS_TARGET, facts, companies, warehouse, prefix).run(source_path, base_path=base_path)


def stream_filing_landing(
    spark: SparkSession,
    source_path: str,
    filings: DataFrame,
    companies: DataFrame,
    warehouse: Warehouse | None = None,
    prefix: str = "stream",
    base_path: str | None = None,
) -> DataFrame:
    """Filings kept upserted from submission files landing under `source_path`."""
    return LandingStream(spark, FILINGS_TARGET, filings, companies, warehouse, prefix).run(source_path, base_path=base_path)
