"""Trend window, freshness, eligibility and the stress ranking.

Per company: the latest eight quarters with both ratios form the trend
window; least-squares slopes per year tell how fast leverage rises and
coverage falls. Companies whose window is current and long enough are scored
0 to 100 against each other and ranked.

All per-company steps are keyed by cik and run where the credit table is
partitioned. Scoring compares companies with each other and runs at company
grain (one row per company), exact and in parallel at every size.
`approx_stress_scores` trades exactness for fewer passes: sketched percent
ranks inside a stated error.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditdrift.config import (
    DEFAULTS,
    ORIGINAL_FORMS,
    RANK_INSUFFICIENT,
    RANK_NOT_CURRENT,
    RANK_RANKED,
    Thresholds,
)
from creditdrift.functions import company_columns, days_between, round_half_away
from creditdrift.functions.ranks import counts_below, percent_rank_from

RANKING_COLUMNS = (
    "cik",
    "ticker",
    "company_name",
    "subsector",
    "quarters_in_window",
    "latest_period",
    "window_start",
    "leverage_slope_per_yr",
    "coverage_slope_per_yr",
    "latest_debt_to_ebitda",
    "first_debt_to_ebitda",
    "latest_interest_coverage",
    "first_interest_coverage",
    "latest_ebitda_method",
    "latest_filed_period",
    "latest_facts_period",
    "is_sec_lag",
    "has_metric_gap",
    "is_stale",
    "days_behind_filings",
    "is_current",
    "has_enough_history",
    "drifting_toward_stress",
    "rank_status",
    "stress_score",
    "stress_rank",
)

_COMPANY = ("cik", "ticker", "company_name", "subsector")


def recent_usable(fct: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Each company's latest quarters (up to eight) with both ratios, and time in years."""
    w = Window.partitionBy("cik", "ticker").orderBy(F.col("period_end").desc())
    epoch = F.lit(_dt.date.fromisoformat(t.epoch))
    return (
        fct.where(F.col("debt_to_ebitda").isNotNull() & F.col("interest_coverage").isNotNull())
        .withColumn("_recent", F.row_number().over(w))
        .where(F.col("_recent") <= t.window_quarters)
        .select(
            "quarter_id",
            *_COMPANY,
            "period_end",
            "debt_to_ebitda",
            "interest_coverage",
            "ebitda_method",
            (days_between(epoch, "period_end").cast("double") / F.lit(t.days_per_year)).alias("yrs"),
        )
    )


def ranking_quarters(fct: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """The rows of the credit table that a ranking reads: those of each trend window, and each company's newest."""
    usable = F.col("debt_to_ebitda").isNotNull() & F.col("interest_coverage").isNotNull()
    w = Window.partitionBy(*company_columns(fct), "ticker", "_usable").orderBy(F.col("period_end").desc())
    return (
        fct.withColumn("_usable", usable)
        .withColumn("_recent", F.rank().over(w))
        .where(F.col("_recent") <= F.when(F.col("_usable"), F.lit(t.window_quarters)).otherwise(F.lit(1)))
        .select("quarter_id", *_COMPANY, "period_end", "debt_to_ebitda", "interest_coverage", "ebitda_method")
    )


def _slope(y: str) -> Column:
    """OLS slope of y on yrs; NULL (never NaN) with fewer than two rows."""
    return F.when(F.count(F.lit(1)) >= 2, F.regr_slope(F.col(y), F.col("yrs")))


def window_summary(window: DataFrame) -> DataFrame:
    """Slopes, window bounds and endpoint values per company, in one aggregate."""
    return window.groupBy(*_COMPANY).agg(
        F.count(F.lit(1)).cast("long").alias("quarters_in_window"),
        F.max("period_end").alias("latest_period"),
        F.min("period_end").alias("window_start"),
        _slope("debt_to_ebitda").alias("leverage_slope_per_yr"),
        _slope("interest_coverage").alias("coverage_slope_per_yr"),
        F.max_by("debt_to_ebitda", "period_end").alias("latest_debt_to_ebitda"),
        F.min_by("debt_to_ebitda", "period_end").alias("first_debt_to_ebitda"),
        F.max_by("interest_coverage", "period_end").alias("latest_interest_coverage"),
        F.min_by("interest_coverage", "period_end").alias("first_interest_coverage"),
        F.max_by("ebitda_method", "period_end").alias("latest_ebitda_method"),
    )


def trend_slopes(window: DataFrame) -> DataFrame:
    """Least-squares slope per year of leverage and coverage, with window bounds."""
    return window_summary(window).select(
        *_COMPANY,
        "quarters_in_window",
        "latest_period",
        "window_start",
        "leverage_slope_per_yr",
        "coverage_slope_per_yr",
    )


def window_endpoints(window: DataFrame) -> DataFrame:
    """First and latest ratio values in the window, and the latest EBITDA method."""
    return window_summary(window).select(
        "cik",
        "ticker",
        "latest_debt_to_ebitda",
        "first_debt_to_ebitda",
        "latest_interest_coverage",
        "first_interest_coverage",
        "latest_ebitda_method",
    )


def latest_filed_periods(filings: DataFrame) -> DataFrame:
    """Newest report period of an original 10-Q or 10-K per company; amendments never count."""
    return (
        filings.where(F.col("form").isin(*ORIGINAL_FORMS) & F.col("report_date").isNotNull())
        .groupBy("cik")
        .agg(F.max("report_date").alias("latest_filed_period"))
    )


def latest_fact_periods(metrics: DataFrame) -> DataFrame:
    """Newest quarter-metrics date per company."""
    return metrics.groupBy("cik").agg(F.max("period_end").alias("latest_facts_period"))


def latest_periods(filings: DataFrame, metrics: DataFrame) -> DataFrame:
    """Newest filed period and newest metrics date per company found in either."""
    return latest_filed_periods(filings).join(latest_fact_periods(metrics), "cik", "full").select(
        "cik", "latest_filed_period", "latest_facts_period"
    )


def with_freshness(df: DataFrame) -> DataFrame:
    """Add lag, gap and staleness flags (NULL compares as false) and days behind filings."""
    filed = F.col("latest_filed_period")
    facts = F.col("latest_facts_period")
    latest = F.col("latest_period")
    return df.withColumns(
        {
            "is_sec_lag": F.coalesce(filed > facts, F.lit(False)),
            "has_metric_gap": F.coalesce(facts > latest, F.lit(False)),
            "is_stale": F.coalesce(filed > latest, F.lit(False)),
            "days_behind_filings": days_between(latest, filed),
        }
    )


def newest_period(fct: DataFrame, group: Column | None = None) -> DataFrame:
    """The newest period_end in the whole credit table, or one row for each `group` of it."""
    newest = F.max("period_end").alias("_newest")
    return fct.agg(newest) if group is None else fct.groupBy(group.alias("_group")).agg(newest)


def with_eligibility(df: DataFrame, fct: DataFrame, t: Thresholds = DEFAULTS, group: Column | None = None) -> DataFrame:
    """Add is_current and has_enough_history, measured against the newest date in the data, or in the row's `group`."""
    newest = newest_period(fct, group)
    current = F.coalesce(days_between("latest_period", "_newest") <= t.max_age_days, F.lit(False))
    enough = (
        current
        & (F.col("quarters_in_window") >= t.min_quarters)
        & (days_between("window_start", "latest_period") <= t.max_window_span_days)
    )
    if group is None:
        dated = df.crossJoin(F.broadcast(newest))  # one row
    else:
        dated = df.withColumn("_group", group).join(newest, "_group")
    return dated.withColumns({"is_current": current, "has_enough_history": enough}).drop("_newest", "_group")


def with_drift(df: DataFrame) -> DataFrame:
    """Leverage rising and coverage falling; three-valued when a slope is NULL."""
    return df.withColumn(
        "drifting_toward_stress",
        (F.col("leverage_slope_per_yr") > 0) & (F.col("coverage_slope_per_yr") < 0),
    )


def with_rank_status(df: DataFrame) -> DataFrame:
    """Why a company is or is not ranked: the first failing condition."""
    return df.withColumn(
        "rank_status",
        F.when(~F.col("is_current"), F.lit(RANK_NOT_CURRENT))
        .when(~F.col("has_enough_history"), F.lit(RANK_INSUFFICIENT))
        .otherwise(F.lit(RANK_RANKED)),
    )


def _score(raw: Column) -> Column:
    return round_half_away((F.lit(100.0) * raw) / F.lit(2.0), 1)


def with_stress_scores(df: DataFrame, group: Column | None = None) -> DataFrame:
    """Exact percent-rank score and rank among companies with enough history.

    The values are those of `percent_rank()` and `rank()` over all eligible
    companies, or over those of the same `group`. They are counted in parallel
    (see `functions.ranks`), so no task holds all companies.
    """
    elig = F.col("has_enough_history")
    base = df.withColumns(
        {
            "_group": F.when(elig, F.lit(0) if group is None else group),
            "_lev": F.when(elig, F.col("leverage_slope_per_yr")),
            "_neg_cov": F.when(elig, -F.col("coverage_slope_per_yr")),
        }
    )
    ranked = counts_below(counts_below(base, "_lev", "_lev_below", "_group"), "_neg_cov", "_cov_below", "_group")
    raw = percent_rank_from("_lev_below", "_lev_below_n") + percent_rank_from("_cov_below", "_cov_below_n")
    higher = counts_below(ranked.withColumn("_raw", raw).withColumn("_neg_raw", -F.col("_raw")), "_neg_raw", "_higher", "_group")
    return higher.select(
        *[c for c in df.columns if c not in ("stress_score", "stress_rank")],
        F.when(elig, _score(F.col("_raw"))).alias("stress_score"),
        F.when(elig, F.col("_higher") + F.lit(1)).cast("long").alias("stress_rank"),
    )


def approx_stress_scores(
    df: DataFrame, grid: int = 1000, accuracy: int = 100_000
) -> DataFrame:
    """Stress score and rank with sketched percent ranks, for very large company sets.

    A distributed quantile sketch (`percentile_approx`) gives `grid + 1`
    quantiles of each slope over eligible companies; a company's percent rank
    is the share of quantiles strictly beyond its slope, scaled by n / (n-1).
    The grid adds at most 1/grid and the sketch about 1/accuracy of rank
    error, each doubled at worst by the scaling, so each percent rank stays
    within 0.01 of the exact one. The raw score is a whole number of grid
    steps, so ranks come from counts per distinct step: at most
    2 * grid + 3 rows, whatever the number of companies.
    """
    elig = df.where(F.col("has_enough_history"))
    probs = [j / grid for j in range(grid + 1)]
    sketch = elig.agg(
        F.percentile_approx("leverage_slope_per_yr", probs, accuracy).alias("_q_lev"),
        F.percentile_approx("coverage_slope_per_yr", probs, accuracy).alias("_q_cov"),
        F.count(F.lit(1)).alias("_n"),
    )
    n = F.col("_n").cast("double")
    step = F.when(F.col("_n") > 1, n / (F.lit(float(grid + 1)) * (n - F.lit(1.0)))).otherwise(F.lit(0.0))
    lev = F.col("leverage_slope_per_yr")
    cov = F.col("coverage_slope_per_yr")
    steps = (
        F.size(F.filter(F.col("_q_lev"), lambda q: q < lev))
        + F.size(F.filter(F.col("_q_cov"), lambda q: q > cov))
    )
    placed = elig.crossJoin(F.broadcast(sketch)).withColumn("_steps", steps).withColumn(
        "_raw", F.least(F.col("_steps").cast("double") * step, F.lit(2.0))
    )
    counts = placed.groupBy("_steps").agg(F.count(F.lit(1)).alias("_c"))
    higher = counts.withColumn(
        "_rank",
        F.lit(1)
        + F.coalesce(
            F.sum("_c").over(Window.orderBy(F.col("_steps").desc()).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_steps", F.col("_rank").cast("long").alias("_rank"))
    scored = (
        placed.join(F.broadcast(higher), "_steps")
        .withColumn("stress_score", _score(F.col("_raw")))
        .withColumn("stress_rank", F.col("_rank"))
        .drop("_steps", "_raw", "_rank", "_q_lev", "_q_cov", "_n")
    )
    rest = df.where(~F.col("has_enough_history")).withColumn(
        "stress_score", F.lit(None).cast("double")
    ).withColumn("stress_rank", F.lit(None).cast("long"))
    return scored.unionByName(rest)


def ranking_inputs(
    fct: DataFrame,
    filings: DataFrame,
    metrics: DataFrame,
    t: Thresholds = DEFAULTS,
    newest_from: DataFrame | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Per-company window summary with freshness, eligibility, drift and status (no scores).

    `newest_from` is the credit table to take the newest date from when `fct`
    is a re-partitioned copy (the global maximum needs no partitioning).
    `group`, an expression of `cik`, keeps groups of companies apart that
    share no newest date.
    """
    summary = window_summary(recent_usable(fct, t))
    with_periods = summary.join(latest_filed_periods(filings), "cik", "left").join(
        latest_fact_periods(metrics), "cik", "left"
    )
    newest = fct if newest_from is None else newest_from
    return with_rank_status(with_drift(with_eligibility(with_freshness(with_periods), newest, t, group)))


def stress_ranking(
    fct: DataFrame, filings: DataFrame, metrics: DataFrame, t: Thresholds = DEFAULTS
) -> DataFrame:
    """The flagship table: per company trend window, freshness, eligibility, score and rank.

    `filings` is the staged filings table; `metrics` the quarterly metrics
    (their newest date is the company's newest facts period).
    """
    return with_stress_scores(ranking_inputs(fct, filings, metrics, t)).select(*RANKING_COLUMNS)


def approx_stress_ranking(
    fct: DataFrame, filings: DataFrame, metrics: DataFrame, t: Thresholds = DEFAULTS
) -> DataFrame:
    """The ranking with sketched percent ranks (see `approx_stress_scores`)."""
    return approx_stress_scores(ranking_inputs(fct, filings, metrics, t)).select(*RANKING_COLUMNS)
