"""Build, test and publish jobs over the warehouse tables.

`daily_build` rebuilds every derived table, runs the 31 checks on the
written tables and publishes the run only when no blocking check fails.
`daily_refresh` runs the load first. `incremental_credit_metrics` rebuilds
only the companies whose facts an upsert changed.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditdrift.config import DEFAULTS, LOAD_DEFAULTS, LoadSettings, Thresholds
from creditdrift.functions.joins import small_side
from creditdrift.operators import quality as Q
from creditdrift.plans.ingest import Landing, LoadResult, Stored, ingest_run
from creditdrift.plans.model import CreditModel, MetricsModel
from creditdrift.sources import landing as L
from creditdrift.sources import merge as U
from creditdrift.sources.tables import Warehouse, new_version

log = logging.getLogger(__name__)


@dataclass
class BuildResult:
    model: CreditModel
    report: DataFrame
    published: bool

    @property
    def ranking(self) -> DataFrame:
        return self.model.stress_ranking


def build_tables(model: CreditModel) -> dict[str, DataFrame]:
    """The seven checked tables of a build."""
    return {
        "stage_companies": model.stage_companies,
        "latest_restatement": model.latest_restatement,
        "stage_filings": model.stage_filings,
        "discrete_quarters": model.discrete_quarters,
        "quarterly_metrics": model.quarterly_metrics,
        "credit_metrics": model.credit_metrics,
        "stress_ranking": model.stress_ranking,
    }


def _blocking_failures(report: DataFrame) -> list[str]:
    """Log the failed checks of a report and name the blocking ones."""
    failed = report.where(~F.col("passed")).collect()  # 31 rows at most
    for r in failed:
        (log.error if r.severity == "error" else log.warning)("%s: %d failures", r.check_name, r.n_failures)
    return [r.check_name for r in failed if r.severity == "error"]


def publish_checked(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    warehouse: Warehouse | None = None,
    t: Thresholds = DEFAULTS,
    later: tuple[str, ...] = ("period_end",),
) -> DataFrame:
    """Check tables that another run built; publish them together unless a blocking check fails.

    Returns the report. What was published before stays in place after a
    failure. `later` orders the quarters of a company, for tables that hold
    several rows of one date.
    """
    wh = warehouse or Warehouse(spark)
    path = wh.path("checked_build", new_version())
    Q.quality_report(spark, tables, t, later).write.parquet(f"{path}/quality_report")
    report = spark.read.parquet(f"{path}/quality_report")
    blocking = _blocking_failures(report)
    if blocking:
        log.error("tables not published: %d blocking checks failed", len(blocking))
        return report
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}")
    wh.publish(path)
    return report


def daily_build(
    spark: SparkSession,
    companies: DataFrame,
    facts: DataFrame,
    filings: DataFrame,
    warehouse: Warehouse | None = None,
    t: Thresholds = DEFAULTS,
) -> BuildResult:
    """Rebuild, check, and publish when every blocking check passes.

    The quality report (31 rows) is written with the run and collected to
    decide publication. On a blocking failure nothing of the run is
    published and the previously published tables stay current; warnings
    are logged and never stop the build.
    """
    model = CreditModel(spark, companies, facts, filings, t, warehouse=warehouse)
    tables = build_tables(model)
    report = model._keep("quality_report", Q.quality_report(spark, tables, t))
    blocking = _blocking_failures(report)
    if not blocking:
        model.publish()
    else:
        log.error("build not published: %d blocking checks failed", len(blocking))
    return BuildResult(model, report, not blocking)


def daily_refresh(
    spark: SparkSession,
    stored: Stored,
    landing: Landing,
    warehouse: Warehouse | None = None,
    t: Thresholds = DEFAULTS,
    s: LoadSettings = LOAD_DEFAULTS,
) -> tuple[LoadResult, BuildResult]:
    """Load today's landing, then build and test, then report freshness.

    A failing step raises and stops the later ones. Every step writes new
    versions and publishes last, so a rerun after a stop gives the same
    tables as one clean run.
    """
    wh = warehouse or Warehouse(spark)
    loaded = ingest_run(spark, stored, landing, wh, s)
    built = daily_build(spark, loaded.companies, loaded.facts, loaded.filings, wh, t)
    report_path = wh.write(Q.freshness_report(built.ranking), "freshness_report", built.model.version)
    wh.publish(report_path)
    totals = Q.freshness_totals(built.ranking).first()
    log.info(
        "freshness: %d stale (%d SEC lag, %d metric gap); list at %s",
        totals.stale, totals.sec_lag, totals.metric_gap, report_path,
    )
    return loaded, built


def updated_credit_metrics(
    spark: SparkSession,
    credit_metrics: DataFrame,
    touched: DataFrame,
    companies: DataFrame,
    facts: DataFrame,
    filings: DataFrame,
    t: Thresholds = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Credit metrics with the rows of `touched` companies (cik) built anew from the given tables.

    A company's credit metrics depend only on its own facts and its company
    rows, so those of all other companies carry over unchanged.
    """
    changed = small_side(touched)
    own_facts = facts.join(changed, "cik", "left_semi")
    rebuilt = MetricsModel(spark, companies, own_facts, filings, t, warehouse).credit_metrics
    cols = credit_metrics.columns
    return credit_metrics.join(changed, "cik", "left_anti").select(*cols).unionByName(rebuilt.select(*cols))


def incremental_credit_metrics(
    spark: SparkSession,
    credit_metrics: DataFrame,
    facts: DataFrame,
    companies: DataFrame,
    filings: DataFrame,
    fact_docs: DataFrame,
    t: Thresholds = DEFAULTS,
    s: LoadSettings = LOAD_DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Credit metrics after an upsert of `fact_docs`, recomputing only companies whose facts changed.

    The result equals a full rebuild from the merged facts, and is published
    as a whole.
    """
    wh = warehouse or Warehouse(spark)
    batch = spark.read.parquet(wh.write(L.flatten_facts(fact_docs, companies, s).select(*facts.columns), "landed/facts"))
    merged = U.merge_upsert(facts, batch, "fact_key")
    touched = spark.read.parquet(wh.write(U.changed_companies(facts, batch), "touched_companies"))
    updated = updated_credit_metrics(spark, credit_metrics, touched, companies, merged, filings, t, wh)
    return wh.write_published(updated, "credit_metrics")
