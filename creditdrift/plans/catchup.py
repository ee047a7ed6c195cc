"""Working off a landing of several days, one load after another.

The landing of each day is flattened and published as a small batch, facts
and filings with one marker. The tables between two loads are the stored ones
with all batches so far upserted; only their keys are read to see what a load
adds. When the last day is done, the batches are merged into the tables in one
step. A run that was stopped continues with its first unfinished day.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditdrift import schemas
from creditdrift.config import LOAD_DEFAULTS, LoadSettings
from creditdrift.plans.ingest import TABLES, Landing, Stored, last_tables, load_companies
from creditdrift.sources import landing as L
from creditdrift.sources import merge as U
from creditdrift.sources.tables import Warehouse, new_version

log = logging.getLogger(__name__)

RUNS = "catch_up"
KEYS = {"facts": "fact_key", "filings": "filing_key"}
REPORT_SCHEMA = "load_date date, table_name string, rows bigint, new_keys bigint, replaced_keys bigint"


def landing_date(landed_at: Column) -> Column:
    """The UTC date of a landing time, whatever the session's time zone."""
    return F.date_add(F.lit(dt.date(1970, 1, 1)), F.floor(F.unix_seconds(landed_at) / 86_400).cast("int"))


def _of_day(docs: DataFrame, day: dt.date) -> DataFrame:
    return docs.where(landing_date(F.col("landed_at")) == F.lit(day))


class CatchUp:
    """One run over a landing: its folder, the tables it starts from, and the days it has finished."""

    def __init__(self, spark: SparkSession, stored: Stored, landing: Landing, warehouse: Warehouse | None = None, s: LoadSettings = LOAD_DEFAULTS):
        self.spark, self.landing, self.s = spark, landing, s
        self.wh = warehouse or Warehouse(spark)
        version, finished = next(self.wh.versions(RUNS), (None, True))
        self.version = new_version() if finished else version
        self.run = f"{RUNS}/{self.version}"
        self.base = last_tables(spark, self.wh) or stored
        columns = {"facts": schemas.FACT_COLUMNS, "filings": schemas.FILING_COLUMNS}
        self.columns = {name: list(columns[name]) for name in KEYS}

    def days(self) -> list[dt.date]:
        """Every date on which something landed, in order (a row a day)."""
        landed = self.landing.fact_docs.select("landed_at").union(self.landing.submission_docs.select("landed_at"))
        return sorted(r[0] for r in landed.select(landing_date(F.col("landed_at"))).distinct().collect())

    def companies(self) -> DataFrame:
        """The companies of this run, resolved once before its first load."""
        name = f"{self.run}/companies"
        known = self.wh.read(name)
        return self.wh.write_published(load_companies(self.landing), name) if known is None else known

    def batches(self) -> dict[dt.date, dict[str, DataFrame]]:
        """What each finished day loaded, and its report."""
        found = {day: self.wh.read_set(f"{self.run}/{day}", *KEYS, "report") for day in self.days()}
        return {day: tables for day, tables in found.items() if tables is not None}

    def tables(self) -> dict[str, DataFrame]:
        """Facts and filings as the last finished day left them."""
        out, batches = {}, self.batches()
        for name, key in KEYS.items():
            cols, table = self.columns[name], getattr(self.base, name)
            latest = None
            for day, batch in batches.items():
                rows = batch[name].withColumn("_day", F.lit(day))
                latest = rows if latest is None else latest.unionByName(rows)
            if latest is not None:
                newest = latest.groupBy(key).agg(F.max_by(F.struct(*cols), "_day").alias("_row")).select("_row.*")
                table = U.merge_upsert(table.select(*cols), newest.select(*cols), key)
            out[name] = table.select(*cols)
        return out

    def load(self, day: dt.date, companies: DataFrame, before: dict[dt.date, dict[str, DataFrame]]) -> dict[str, DataFrame]:
        """Flatten the documents of `day`, compare their keys with all stored before, and publish the batch."""
        version = new_version()
        fact_docs, submission_docs = _of_day(self.landing.fact_docs, day), _of_day(self.landing.submission_docs, day)
        flat = {"facts": L.flatten_facts(fact_docs, companies, self.s), "filings": L.flatten_filings(submission_docs, companies, self.s)}
        tables, report = {}, []
        for name, key in KEYS.items():
            path = self.wh.write(flat[name].select(*self.columns[name]), f"{self.run}/flat/{name}", version)
            batch = tables[name] = self.spark.read.parquet(path)
            # Only companies of the batch can hold its keys.
            old = getattr(self.base, name).join(U.touched_companies(batch), "cik", "left_semi").select(key)
            for earlier in before.values():
                old = old.union(earlier[name].select(key))
            replaced = batch.select(key).join(old, key, "left_semi").count()
            new = batch.count() - replaced
            rows = self._rows_after(name, before) + new
            report.append((day, name, rows, new, replaced))
            log.info("%s of %s: %d new keys, %d replaced", name, day, new, replaced)
        tables["report"] = self.spark.createDataFrame(report, REPORT_SCHEMA)
        tables["errors"] = L.landed_doc_errors(fact_docs, submission_docs, self.s)
        return self.wh.write_set(tables, f"{self.run}/{day}", version)

    def _rows_after(self, name: str, loads: dict[dt.date, dict[str, DataFrame]]) -> int:
        if not loads:
            return getattr(self.base, name).count()
        return loads[max(loads)]["report"].where(F.col("table_name") == name).first()["rows"]

    def finish(self, companies: DataFrame) -> Stored:
        """Merge all batches into the tables, publish these together, and close the run."""
        loaded = self.wh.write_set({"companies": companies, **self.tables()}, TABLES)
        self.wh.publish(self.wh.path(RUNS, self.version))
        return Stored(**loaded)


def catch_up(
    spark: SparkSession, stored: Stored, landing: Landing, warehouse: Warehouse | None = None, s: LoadSettings = LOAD_DEFAULTS
) -> DataFrame:
    """Load every day of `landing` in order, and report two rows a day: the facts and the filings.

    The first run of a warehouse starts from `stored`, later ones from the
    tables that the last one published. `rows` counts the table after the
    load, `new_keys` and `replaced_keys` the keys of the batch that were not
    or were stored before it. Running over the same landing again adds no
    keys. A run that was stopped keeps its finished days as they are: call
    this again with the same landing, and what landed late for such a day is
    loaded by the next run.
    """
    run = CatchUp(spark, stored, landing, warehouse, s)
    companies, done = run.companies(), run.batches()
    for day in run.days():
        if day not in done:
            done[day] = run.load(day, companies, done)
    report = spark.createDataFrame([], REPORT_SCHEMA)
    for day in sorted(done):
        report = report.union(done[day]["report"])
    run.finish(companies)
    return report
