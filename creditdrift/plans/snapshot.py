"""Publishing a snapshot for serving, and refreshing the report datasets from it.

A snapshot holds the whole ranking, twelve columns of metric history since a
cut-off date, and a one-row description. Its three tables are written under
one new version and published together.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditdrift.config import DEFAULTS
from creditdrift.operators import serving as V
from creditdrift.sources.tables import Warehouse, new_version

HISTORY_COLUMNS = (
    "quarter_id",
    "ticker",
    "company_name",
    "subsector",
    "period_end",
    "total_debt",
    "debt_method",
    "ebitda",
    "ebitda_method",
    "interest_expense",
    "debt_to_ebitda",
    "interest_coverage",
)

_MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def metric_history(fct: DataFrame, since: str = DEFAULTS.export_since) -> DataFrame:
    """Credit-metric rows from `since` on, twelve columns (pushed down to the scan when read from Parquet)."""
    return fct.where(F.col("period_end") >= F.lit(_dt.date.fromisoformat(since))).select(*HISTORY_COLUMNS)


def snapshot_label(exported_at: _dt.datetime) -> str:
    """dd Mon yyyy in UTC with an English month abbreviation."""
    at = exported_at.astimezone(_dt.timezone.utc) if exported_at.tzinfo else exported_at
    return f"{at.day:02d} {_MONTHS[at.month - 1]} {at.year}"


def snapshot_meta(ranking: DataFrame, history: DataFrame, exported_at: _dt.datetime) -> DataFrame:
    """One row: export time, its label, newest ranking period and both row counts."""
    stamp = exported_at if exported_at.tzinfo else exported_at.replace(tzinfo=_dt.timezone.utc)
    r = ranking.agg(
        F.max("latest_period").alias("latest_period"), F.count(F.lit(1)).cast("long").alias("ranking_rows")
    )
    h = history.agg(F.count(F.lit(1)).cast("long").alias("metric_rows"))
    return r.crossJoin(h).select(
        F.lit(stamp).cast("timestamp").alias("exported_at"),
        F.lit(snapshot_label(stamp)).alias("exported"),
        "latest_period",
        "ranking_rows",
        "metric_rows",
    )


@dataclass
class Snapshot:
    ranking: DataFrame
    history: DataFrame
    meta: DataFrame


def export_snapshot(
    spark: SparkSession,
    ranking: DataFrame,
    fct: DataFrame,
    exported_at: _dt.datetime,
    since: str = DEFAULTS.export_since,
    warehouse: Warehouse | None = None,
) -> Snapshot:
    """Write the ranking, the metric history and its description, then publish all three."""
    wh = warehouse or Warehouse(spark)
    path = wh.path("snapshot", new_version())
    ranking.write.parquet(f"{path}/stress_ranking")
    metric_history(fct, since).write.parquet(f"{path}/metrics_quarterly")
    ranking_copy, history = (spark.read.parquet(f"{path}/{n}") for n in ("stress_ranking", "metrics_quarterly"))
    snapshot_meta(ranking_copy, history, exported_at).write.parquet(f"{path}/snapshot_meta")
    wh.publish(path)  # one marker for all three: readers see the old snapshot or the new one, never a mix
    return Snapshot(ranking_copy, history, spark.read.parquet(f"{path}/snapshot_meta"))


def read_snapshot(spark: SparkSession, warehouse: Warehouse | None = None) -> Snapshot | None:
    """The newest published snapshot, or None."""
    wh = warehouse or Warehouse(spark)
    path = wh.latest_path("snapshot")
    if path is None:
        return None
    return Snapshot(*(spark.read.parquet(f"{path}/{n}") for n in ("stress_ranking", "metrics_quarterly", "snapshot_meta")))


@dataclass
class ReportFilters:
    sector: str | None = None
    data_status: str | None = None
    trend: str | None = None
    min_score: str | None = None
    page_size: int | None = None


def report_datasets(snapshot: Snapshot, display_names: DataFrame, filters: ReportFilters = ReportFilters()) -> dict[str, DataFrame]:
    """Every dataset of the interactive report, computed from one snapshot."""
    labelled = V.display_labels(snapshot.ranking, display_names)
    scored = V.scorecard(labelled)
    filtered = V.filter_scorecard(scored, filters.sector, filters.data_status, filters.trend, filters.min_score)
    return {
        "sector_options": V.sector_options(labelled),
        "company_options": V.company_options(labelled),
        "scorecard": scored,
        "summary_counts": V.summary_counts(filtered),
        "ranking_table": V.ranking_table(filtered, filters.page_size),
        "change_scatter": V.change_scatter(filtered),
        "company_history": snapshot.history.where(F.col("debt_to_ebitda").isNotNull()).select(
            "ticker", "period_end", "debt_to_ebitda", "interest_coverage"
        ),
        "data_status_report": V.data_status_report(scored),
        "snapshot_meta": snapshot.meta,
    }


def report_refresh(
    spark: SparkSession,
    snapshot: Snapshot,
    display_names: DataFrame,
    filters: ReportFilters = ReportFilters(),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write all report datasets under one version, publish them, and list them with row counts."""
    wh = warehouse or Warehouse(spark)
    version = new_version()
    paths = {name: wh.write(df, f"report/{name}", version) for name, df in report_datasets(snapshot, display_names, filters).items()}
    for p in paths.values():
        wh.publish(p)
    parts = [
        spark.read.parquet(p).agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(name).alias("dataset"), "rows", F.lit(p).alias("path")
        )
        for name, p in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def serve_report(
    spark: SparkSession, display_names: DataFrame, filters: ReportFilters = ReportFilters(), warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the report from the snapshot published last; data loaded since then does not show."""
    wh = warehouse or Warehouse(spark)
    snapshot = read_snapshot(spark, wh)
    if snapshot is None:
        raise RuntimeError("no snapshot has been published yet: run export_snapshot first")
    return report_refresh(spark, snapshot, display_names, filters, wh)
