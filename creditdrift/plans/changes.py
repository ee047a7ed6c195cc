"""What a load changes: in the published ranking, and in the credit metrics of the companies it touched."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditdrift.config import DEFAULTS, LOAD_DEFAULTS, LoadSettings, Thresholds
from creditdrift.functions.joins import small_side
from creditdrift.plans.build import BuildResult, daily_refresh, updated_credit_metrics
from creditdrift.plans.ingest import Landing, LoadResult, Stored, ingest_run
from creditdrift.plans.model import MetricsModel
from creditdrift.sources import merge as U
from creditdrift.sources.tables import Warehouse

log = logging.getLogger(__name__)


def compare_rankings(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row for each company and ticker in either ranking: who entered, left or moved, and freshness gaps.

    `places_up` is positive for a move towards rank 1. A gap is open while a
    company's ratios lag its filings; a row missing from the old ranking
    counts as up to date there, and a row missing from the new one closes
    nothing.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        values = F.struct(F.col("rank_status").alias("status"), F.col("stress_score").alias("score"), F.col("stress_rank").alias("rank"), "is_stale")
        return df.select("cik", "ticker", values.alias(name))

    before, after = F.col("old"), F.col("new")
    was_stale, is_stale = (F.coalesce(x["is_stale"], F.lit(False)) for x in (before, after))
    return side(old, "old").join(side(new, "new"), ["cik", "ticker"], "full").select(
        "cik",
        "ticker",
        F.when(before.isNull(), "entered").when(after.isNull(), "left").otherwise("stayed").alias("change"),
        before["status"].alias("old_status"),
        after["status"].alias("new_status"),
        before["score"].alias("old_score"),
        after["score"].alias("new_score"),
        before["rank"].alias("old_rank"),
        after["rank"].alias("new_rank"),
        (before["rank"] - after["rank"]).alias("places_up"),
        (is_stale & ~was_stale).alias("gap_opened"),
        (was_stale & after.isNotNull() & ~is_stale).alias("gap_closed"),
    )


def refresh_and_compare(
    spark: SparkSession,
    stored: Stored,
    landing: Landing,
    warehouse: Warehouse | None = None,
    t: Thresholds = DEFAULTS,
    s: LoadSettings = LOAD_DEFAULTS,
) -> tuple[DataFrame, LoadResult, BuildResult]:
    """Run the daily refresh and compare its ranking with the one that was published before it.

    The changes are published as `ranking_changes`. Companies whose freshness
    gap opened are published as `freshness_alerts` and counted in a warning.
    """
    wh = warehouse or Warehouse(spark)
    old = wh.read("stress_ranking")
    loaded, built = daily_refresh(spark, stored, landing, wh, t, s)
    if old is None:
        old = built.ranking.limit(0)
    changes = wh.write_published(compare_rankings(old, built.ranking), "ranking_changes", built.model.version)
    alerts = wh.write_published(
        changes.where("gap_opened").select("cik", "ticker", "new_status", "new_rank"), "freshness_alerts", built.model.version
    )
    opened = alerts.count()
    if opened:
        log.warning("%d companies now lag their filings; list at %s", opened, wh.latest_path("freshness_alerts"))
    return changes, loaded, built


def touched_by_load(before: Stored, loaded: LoadResult) -> DataFrame:
    """Companies (cik) with a new or changed fact row, or with an added, changed or removed company row."""
    facts = U.differing_companies(loaded.facts, before.facts.select(*loaded.facts.columns)).where(F.col("cik").isNotNull())
    old, new = (c.select("cik", "ticker", "name", "subsector") for c in (before.companies, loaded.companies))
    return facts.union(old.exceptAll(new).union(new.exceptAll(old)).select("cik")).distinct()


def differing_rows(a: DataFrame, b: DataFrame, keys: tuple[str, ...] = ("quarter_id", "ticker"), tolerance: float = 1e-9) -> int:
    """Rows of either table that the other lacks or holds with other values; doubles may differ in their last digits.

    Companies whose rows are exactly the same in both are told by their sums;
    only the rows of the others are shuffled and compared one by one.
    """
    apart = small_side(U.differing_companies(a, b.select(*a.columns)).withColumnRenamed("cik", "_apart"))
    a, b = (df.join(apart, F.col("cik").eqNullSafe(F.col("_apart")), "left_semi") for df in (a, b))

    def packed(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*a.columns))).alias(name))  # one row a key, unless repeated

    def same(c: str, kind: str):
        def equal(x, y):
            if kind == "double":
                return x[c].eqNullSafe(y[c]) | F.coalesce(F.abs(x[c] - y[c]) <= tolerance * F.greatest(F.abs(x[c]), F.abs(y[c])), F.lit(False))
            return x[c].eqNullSafe(y[c])

        return equal

    tests = [same(c, kind) for c, kind in a.dtypes]

    def all_equal(x, y):
        result = F.lit(True)
        for test in tests:
            result = result & test(x, y)
        return result

    alike = F.coalesce((F.size("_a") == F.size("_b")) & F.forall(F.zip_with("_a", "_b", all_equal), lambda ok: ok), F.lit(False))
    return packed(a, "_a").join(packed(b, "_b"), list(keys), "full").where(~alike).count()


def load_and_update(
    spark: SparkSession,
    stored: Stored,
    landing: Landing,
    credit_metrics: DataFrame,
    warehouse: Warehouse | None = None,
    t: Thresholds = DEFAULTS,
    s: LoadSettings = LOAD_DEFAULTS,
) -> tuple[DataFrame, DataFrame]:
    """Load the landing, then recompute `credit_metrics`, built from `stored`, for touched companies only.

    The result is compared with a full rebuild and published only if both
    agree; otherwise this raises, and the table published before stays.
    Returns the updated table and the touched companies.
    """
    wh = warehouse or Warehouse(spark)
    loaded = ingest_run(spark, stored, landing, wh, s)
    touched = spark.read.parquet(wh.write(touched_by_load(stored, loaded), "touched_companies"))
    updated = updated_credit_metrics(spark, credit_metrics, touched, loaded.companies, loaded.facts, loaded.filings, t, wh)
    path = wh.write(updated, "credit_metrics")
    updated = spark.read.parquet(path)
    rebuilt = MetricsModel(spark, loaded.companies, loaded.facts, loaded.filings, t, wh).credit_metrics
    wrong = differing_rows(updated, rebuilt)
    if wrong:
        raise RuntimeError(f"incremental credit metrics differ from a full rebuild in {wrong} quarters; nothing was published")
    wh.publish(path)
    return updated, touched
