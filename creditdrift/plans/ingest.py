"""The daily load: refresh companies, upsert facts and filings from the landing.

The three tables are written as one new version and published together, so a
stop midway leaves the previous tables in place and a rerun computes the same
tables from them. `last_tables` gives the next load what the last one left.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditdrift import schemas
from creditdrift.config import LOAD_DEFAULTS, LoadSettings
from creditdrift.sources import landing as L
from creditdrift.sources import merge as U
from creditdrift.sources.tables import Warehouse, new_version

log = logging.getLogger(__name__)


@dataclass
class Landing:
    """Today's delivery: ticker map, configured basket and landed documents."""

    ticker_map: DataFrame
    basket: DataFrame
    fact_docs: DataFrame
    submission_docs: DataFrame


@dataclass
class Stored:
    """The warehouse tables as last loaded."""

    companies: DataFrame
    facts: DataFrame
    filings: DataFrame


@dataclass
class LoadResult:
    companies: DataFrame
    facts: DataFrame
    filings: DataFrame
    report: DataFrame
    errors: DataFrame
    fact_batch: DataFrame

    @property
    def stored(self) -> Stored:
        return Stored(self.companies, self.facts, self.filings)


TABLES = "tables"


def last_tables(spark: SparkSession, warehouse: Warehouse | None = None) -> Stored | None:
    """The tables as the last load published them, or None before the first load."""
    found = (warehouse or Warehouse(spark)).read_set(TABLES, "companies", "facts", "filings")
    return None if found is None else Stored(**found)


def load_companies(landing: Landing) -> DataFrame:
    """The new companies table: the basket resolved through today's ticker map."""
    return L.resolve_universe(landing.ticker_map, landing.basket)


def merge_facts(stored_facts: DataFrame, landing: Landing, companies: DataFrame, s: LoadSettings = LOAD_DEFAULTS) -> DataFrame:
    """Facts after upserting today's flattened fact landing by fact_key."""
    batch = L.flatten_facts(landing.fact_docs, companies, s)
    return U.merge_upsert(stored_facts.select(*schemas.FACT_COLUMNS), batch.select(*schemas.FACT_COLUMNS), "fact_key")


def merge_filings(stored_filings: DataFrame, landing: Landing, companies: DataFrame, s: LoadSettings = LOAD_DEFAULTS) -> DataFrame:
    """Filings after upserting today's flattened filing landing by filing_key."""
    batch = L.flatten_filings(landing.submission_docs, companies, s)
    return U.merge_upsert(
        stored_filings.select(*schemas.FILING_COLUMNS), batch.select(*schemas.FILING_COLUMNS), "filing_key"
    )


def ingest_run(
    spark: SparkSession,
    stored: Stored,
    landing: Landing,
    warehouse: Warehouse | None = None,
    s: LoadSettings = LOAD_DEFAULTS,
) -> LoadResult:
    """Run the load and publish companies, facts and filings together.

    Flattening uses the refreshed companies. Every landed document is parsed
    once: the flattened batches are written and read back. The report has one
    row per table with its row count after the run and the number of new keys.
    """
    wh = warehouse or Warehouse(spark)
    version = new_version()
    L.warn_unresolved(wh.write_published(L.unresolved_tickers(landing.ticker_map, landing.basket), "unresolved_tickers", version))

    errors = wh.write_published(L.landed_doc_errors(landing.fact_docs, landing.submission_docs, s), "landed_doc_errors", version)
    new_companies = spark.read.parquet(wh.write(load_companies(landing), "landed/companies", version))
    fact_batch = L.flatten_facts(landing.fact_docs, new_companies, s).select(*schemas.FACT_COLUMNS)
    fact_batch = spark.read.parquet(wh.write(fact_batch, "landed/facts", version))
    filing_batch = L.flatten_filings(landing.submission_docs, new_companies, s).select(*schemas.FILING_COLUMNS)
    filing_batch = spark.read.parquet(wh.write(filing_batch, "landed/filings", version))

    loaded = wh.write_set(
        {
            "companies": new_companies,
            "facts": U.merge_upsert(stored.facts.select(*schemas.FACT_COLUMNS), fact_batch, "fact_key"),
            "filings": U.merge_upsert(stored.filings.select(*schemas.FILING_COLUMNS), filing_batch, "filing_key"),
        },
        TABLES,
        version,
    )
    companies, facts, filings = loaded["companies"], loaded["facts"], loaded["filings"]

    def sizes(name: str, after: DataFrame, fresh: DataFrame) -> DataFrame:
        return after.agg(F.count(F.lit(1)).cast("long").alias("rows")).crossJoin(
            fresh.agg(F.count(F.lit(1)).cast("long").alias("new_keys"))
        ).select(F.lit(name).alias("table_name"), "rows", "new_keys")

    report = (
        sizes("companies", companies, companies.select("ticker").join(stored.companies.select("ticker"), "ticker", "left_anti"))
        .unionByName(sizes("facts", facts, U.new_keys(stored.facts, fact_batch, "fact_key")))
        .unionByName(sizes("filings", filings, U.new_keys(stored.filings, filing_batch, "filing_key")))
    )
    return LoadResult(companies, facts, filings, report, errors, fact_batch)
