"""Moving companies that left the basket out of the tables, and back when they return.

A company that leaves the basket is gone from the companies table with the
next load, while its facts and filings stay. The build then refuses to publish,
since these rows refer to no known company. Here they move to an archive.

Tables and archive are written as one version and published with one marker.
A stop therefore leaves every row where it was, and no row is ever lost or in
both places.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditdrift.config import DEFAULTS, LOAD_DEFAULTS, LoadSettings, Thresholds
from creditdrift.functions import lenient_date
from creditdrift.functions.joins import small_side
from creditdrift.plans.build import BuildResult, daily_build
from creditdrift.plans.ingest import TABLES, Landing, Stored, ingest_run, last_tables
from creditdrift.sources.merge import merge_upsert
from creditdrift.sources.tables import Warehouse

log = logging.getLogger(__name__)

KEYS = {"facts": "fact_key", "filings": "filing_key"}


def archived_tables(spark: SparkSession, warehouse: Warehouse | None = None) -> dict[str, DataFrame] | None:
    """Facts and filings in the archive, or None while nothing was ever moved."""
    found = (warehouse or Warehouse(spark)).read_set(TABLES, *(f"archived_{name}" for name in KEYS))
    return None if found is None else {name: found[f"archived_{name}"] for name in KEYS}


def departed_companies(tables: Stored) -> DataFrame:
    """Companies that facts or filings refer to and the companies table lacks, with their numbers of rows."""
    none = F.lit(None).cast("string")
    rows = tables.facts.select("cik", F.lit(1).alias("fact"), none.alias("filed")).union(
        tables.filings.select("cik", F.lit(0), F.col("filing_date"))
    )
    return (
        rows.where(F.col("cik").isNotNull())
        .groupBy("cik")
        .agg(
            F.count_if(F.col("fact") == 1).alias("facts_moved"),
            F.count_if(F.col("fact") == 0).alias("filings_moved"),
            lenient_date(F.max("filed")).alias("last_filed"),
        )
        .join(tables.companies.select("cik"), "cik", "left_anti")
    )


def move_departed(spark: SparkSession, tables: Stored, warehouse: Warehouse | None = None) -> tuple[DataFrame, Stored]:
    """Archive the rows of departed companies and bring back those of companies that returned.

    Returns the departed companies and the tables without them. Where a
    returned company's row was loaded anew, the archived one is dropped. When
    there is nothing to move, nothing is written but an empty report.
    """
    wh = warehouse or Warehouse(spark)
    departed = spark.read.parquet(wh.write(departed_companies(tables), "departed_companies"))
    archive = archived_tables(spark, wh) or {name: getattr(tables, name).limit(0) for name in KEYS}
    known = small_side(tables.companies.select("cik").distinct())
    returned = {name: rows.join(known, "cik", "left_semi") for name, rows in archive.items()}
    if departed.isEmpty() and all(rows.isEmpty() for rows in returned.values()):
        return departed, tables

    gone, out = small_side(departed.select("cik")), {"companies": tables.companies}
    for name, key in KEYS.items():
        table, cols = getattr(tables, name), getattr(tables, name).columns
        back = returned[name].join(table.select(key), key, "left_anti")
        out[name] = table.join(gone, "cik", "left_anti").select(*cols).unionByName(back.select(*cols))
        still_away = archive[name].join(known, "cik", "left_anti").select(*cols)
        out[f"archived_{name}"] = merge_upsert(still_away, table.join(gone, "cik", "left_semi").select(*cols), key)
    written = wh.write_set(out, TABLES)
    log.info("moved the rows of %d departed companies to the archive", departed.count())
    return departed, Stored(written["companies"], written["facts"], written["filings"])


def retire_companies(
    spark: SparkSession,
    stored: Stored,
    landing: Landing,
    warehouse: Warehouse | None = None,
    t: Thresholds = DEFAULTS,
    s: LoadSettings = LOAD_DEFAULTS,
) -> tuple[DataFrame, BuildResult]:
    """Load today's landing, archive companies that left the basket, then build, check and publish.

    The first run of a warehouse starts from `stored`, later ones from the
    tables that the last one published. Running over the same landing again
    moves nothing.
    """
    wh = warehouse or Warehouse(spark)
    loaded = ingest_run(spark, last_tables(spark, wh) or stored, landing, wh, s).stored
    departed, kept = move_departed(spark, loaded, wh)
    return departed, daily_build(spark, kept.companies, kept.facts, kept.filings, wh, t)
