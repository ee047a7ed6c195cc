"""Report datasets over a ranking snapshot: labels, scorecard, filters and lists.

These run on company-grain tables (one row per ranked company), so the
sorts and the few global windows here touch a row per company at most. The
viewer's filter values are bound as literals, never spliced into SQL text.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditdrift.config import (
    DEFAULTS,
    EBITDA_BASIS_LABELS,
    FILTER_OFF_VALUES,
    RANK_INSUFFICIENT,
    RANK_NOT_CURRENT,
    RANK_RANKED,
    REASON_INSUFFICIENT,
    REASON_NOT_CURRENT,
    REASON_SEC_LAG,
    SECTOR_LABELS,
    STATUS_AWAITING,
    STATUS_NOT_RANKED,
    STATUS_UP_TO_DATE,
    TREND_DRIFTING,
    TREND_NOT_RANKED,
    TREND_STABLE,
    Thresholds,
)
from creditdrift.functions import lookup, ratio_path
from creditdrift.functions.joins import small_side
from creditdrift.sources.tables import replace_table

SCORECARD_COLUMNS = (
    "stress_rank",
    "rank_sort",
    "ticker",
    "company_name",
    "sector",
    "rank_status",
    "leverage_path",
    "coverage_path",
    "stress_score",
    "first_debt_to_ebitda",
    "latest_debt_to_ebitda",
    "first_interest_coverage",
    "latest_interest_coverage",
    "lev_change",
    "cov_change",
    "trend",
    "risk_level",
    "data_status",
    "reason",
    "ebitda_basis",
    "latest_period",
    "latest_filed_period",
)

UNRANKED_SORT = 999


def display_labels(ranking: DataFrame, display_names: DataFrame) -> DataFrame:
    """Ranking rows with report names, sector labels and EBITDA basis labels."""
    names = small_side(display_names.select("ticker", "display_name"))
    cols = [c for c in ranking.columns]
    return (
        ranking.join(names, "ticker", "left")
        .withColumns(
            {
                "company_name": F.coalesce(F.col("display_name"), F.col("company_name")),
                "sector": lookup("subsector", SECTOR_LABELS),
                "ebitda_basis": lookup("latest_ebitda_method", EBITDA_BASIS_LABELS),
            }
        )
        .select(*cols, "sector", "ebitda_basis")
    )


def with_risk_level(df: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Absolute risk of ranked companies from their latest ratios; 'n/a' otherwise."""
    lev = F.col("latest_debt_to_ebitda")
    cov = F.col("latest_interest_coverage")
    return df.withColumn(
        "risk_level",
        F.when(F.col("rank_status") != F.lit(RANK_RANKED), F.lit("n/a"))
        .when((lev >= t.high_leverage) | (cov < t.high_coverage), F.lit("High"))
        .when((lev >= t.elevated_leverage) | (cov < t.elevated_coverage), F.lit("Elevated"))
        .otherwise(F.lit("Moderate")),
    )


def risk_headroom(ranking: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """How far each ranked company is from the High risk level.

    `ebitda_fall` is the share of trailing EBITDA that can go, with debt and
    interest as they are, before either ratio reaches its limit;
    `binding_ratio` names the ratio that reaches it first. A negative share
    is what a High company lacks. `years_to_high` carries the present trend
    on from the latest period; it is NULL when neither ratio gets worse.
    """
    lev, cov = F.col("latest_debt_to_ebitda"), F.col("latest_interest_coverage")
    lev_slope, cov_slope = F.col("leverage_slope_per_yr"), F.col("coverage_slope_per_yr")
    by_leverage, by_coverage = 1 - lev / t.high_leverage, 1 - t.high_coverage / cov
    years = F.least(
        F.when(lev_slope > 0, (t.high_leverage - lev) / lev_slope),
        F.when(cov_slope < 0, (t.high_coverage - cov) / cov_slope),
    )
    return with_risk_level(ranking.where(F.col("rank_status") == RANK_RANKED), t).select(
        "cik",
        "ticker",
        F.least(by_leverage, by_coverage).alias("ebitda_fall"),
        F.when(by_coverage < by_leverage, "coverage").otherwise("leverage").alias("binding_ratio"),
        F.when(F.col("risk_level") == "High", 0.0).otherwise(years).alias("years_to_high"),
    )


def with_status_labels(df: DataFrame) -> DataFrame:
    """Display texts: trend, data status and the reason a company is not fully current."""
    ranked = F.col("rank_status") == F.lit(RANK_RANKED)
    lag = F.coalesce(F.col("is_sec_lag"), F.lit(False))
    return df.withColumns(
        {
            "trend": F.when(~ranked, F.lit(TREND_NOT_RANKED))
            .when(F.col("drifting_toward_stress") == F.lit(True), F.lit(TREND_DRIFTING))
            .otherwise(F.lit(TREND_STABLE)),
            "data_status": F.when(~ranked, F.lit(STATUS_NOT_RANKED))
            .when(lag, F.lit(STATUS_AWAITING))
            .otherwise(F.lit(STATUS_UP_TO_DATE)),
            "reason": F.when(F.col("rank_status") == F.lit(RANK_INSUFFICIENT), F.lit(REASON_INSUFFICIENT))
            .when(F.col("rank_status") == F.lit(RANK_NOT_CURRENT), F.lit(REASON_NOT_CURRENT))
            .when(lag, F.lit(REASON_SEC_LAG))
            .otherwise(F.lit("")),
        }
    )


def scorecard(labelled: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """The scored list behind the report, one row per labelled ranking row."""
    ranked = F.col("rank_status") == F.lit(RANK_RANKED)
    df = with_status_labels(with_risk_level(labelled, t))
    return df.select(
        "stress_rank",
        F.coalesce(F.col("stress_rank"), F.lit(UNRANKED_SORT).cast("long")).alias("rank_sort"),
        "ticker",
        "company_name",
        "sector",
        "rank_status",
        F.when(ranked, ratio_path("first_debt_to_ebitda", "latest_debt_to_ebitda")).alias("leverage_path"),
        F.when(ranked, ratio_path("first_interest_coverage", "latest_interest_coverage")).alias("coverage_path"),
        F.coalesce(F.col("stress_score"), F.lit(0.0)).alias("stress_score"),
        "first_debt_to_ebitda",
        "latest_debt_to_ebitda",
        "first_interest_coverage",
        "latest_interest_coverage",
        (F.col("latest_debt_to_ebitda") - F.col("first_debt_to_ebitda")).alias("lev_change"),
        (F.col("latest_interest_coverage") - F.col("first_interest_coverage")).alias("cov_change"),
        "trend",
        "risk_level",
        "data_status",
        "reason",
        "ebitda_basis",
        "latest_period",
        "latest_filed_period",
    )


def _pattern_on(value: str | None) -> bool:
    return value is not None and value not in FILTER_OFF_VALUES


def parse_min_score(value: str | float | None) -> float:
    """A viewer's minimum score: a number, else 0 (empty, 'undefined', or not a number)."""
    text = "" if value is None else str(value).strip()
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return 0.0
    x = float(text)
    return x if math.isfinite(x) else 0.0


def filter_scorecard(
    scored: DataFrame,
    sector: str | None = None,
    data_status: str | None = None,
    trend: str | None = None,
    min_score: str | float | None = None,
) -> DataFrame:
    """Rows matching case-insensitive LIKE patterns and a minimum score.

    A pattern that is None, '', 'undefined' or 'null' matches every row.
    """
    cond = F.col("stress_score") >= F.lit(parse_min_score(min_score))
    for column, pattern in (("sector", sector), ("data_status", data_status), ("trend", trend)):
        if _pattern_on(pattern):
            # Only % and _ are special; a backslash stands for itself.
            cond = cond & F.col(column).ilike(pattern.replace("\\", "\\\\"))
    return scored.where(cond)


def summary_counts(filtered: DataFrame) -> DataFrame:
    """Headline counts of the filtered scorecard; one row, zeros on empty input."""

    def n_if(cond):
        return F.count(F.when(cond, F.lit(1))).cast("long")

    return filtered.agg(
        F.count(F.lit(1)).cast("long").alias("shown"),
        n_if(F.col("rank_status") == RANK_RANKED).alias("ranked"),
        n_if(F.col("trend") == TREND_DRIFTING).alias("drifting"),
        n_if(F.col("risk_level") == "High").alias("high_risk"),
        n_if(F.col("data_status") == STATUS_AWAITING).alias("awaiting"),
    )


def _display_order() -> list:
    return [F.col("stress_rank").asc_nulls_last(), F.col("company_name").asc(), F.col("ticker").asc()]


def number_rows(df: DataFrame) -> DataFrame:
    """Add `row_no`, the position from 1 in display order.

    The rows are dealt to ranges of the display order, numbered inside each
    range in parallel, and shifted by the sizes of the earlier ranges (one row
    per range). The ranges are written once and read back: planned anew for
    the sizes and for the rows, their borders could differ.
    """
    ranged = replace_table(
        df.sparkSession,
        df.repartitionByRange(*_display_order()).withColumn("_range", F.spark_partition_id()),
        "report/display_ranges",
    )
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_range").orderBy(*_display_order())
    return (
        ranged.withColumn("_inside", F.row_number().over(inside))
        .join(offsets, "_range")
        .withColumn("row_no", (F.col("_offset") + F.col("_inside")).cast("long"))
        .select(*df.columns, "row_no")
    )


def ranking_table(filtered: DataFrame, limit: int | None = None) -> DataFrame:
    """Filtered scorecard in display order with its position; optionally one page."""
    out = number_rows(filtered)
    if limit is not None:
        out = out.where(F.col("row_no") <= F.lit(int(limit)))
    return out.orderBy("row_no")


def change_scatter(filtered: DataFrame) -> DataFrame:
    """Leverage change against coverage change for ranked rows."""
    return filtered.where(F.col("rank_status") == RANK_RANKED).select(
        "ticker", "company_name", "sector", "lev_change", "cov_change", "risk_level", "trend"
    )


def sector_options(labelled: DataFrame) -> DataFrame:
    """Distinct non-NULL sector labels, sorted."""
    return labelled.where(F.col("sector").isNotNull()).select("sector").distinct().orderBy("sector")


def company_options(labelled: DataFrame) -> DataFrame:
    """Ticker and display name of every labelled row, sorted by name then ticker."""
    return labelled.select("ticker", "company_name").orderBy("company_name", "ticker")


def company_history(history: DataFrame, ticker: str) -> DataFrame:
    """Both ratios by quarter for one ticker from the exported history."""
    return (
        history.where((F.col("ticker") == F.lit(ticker)) & F.col("debt_to_ebitda").isNotNull())
        .select("period_end", "debt_to_ebitda", "interest_coverage")
        .orderBy("period_end")
    )


def data_status_report(scored: DataFrame) -> DataFrame:
    """Companies not ranked and up to date, with the reason, ignoring viewer filters."""
    return (
        scored.where(F.col("data_status") != F.lit(STATUS_UP_TO_DATE))
        .select("ticker", "company_name", "data_status", "rank_status", "reason")
        .orderBy("data_status", "company_name", "ticker")
    )
