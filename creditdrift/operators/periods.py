"""Year-to-date flow figures to discrete quarters.

Filers report flows as three-month figures and as six-, nine- and
twelve-month year-to-date totals; fourth quarters arrive only inside the
annual figure. A quarter is taken directly when a three-month figure exists,
otherwise as the difference of two year-to-date figures with the same start
that are three months apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditdrift.config import DEFAULTS, DERIVATION_DIRECT, DERIVATION_YTD, Thresholds
from creditdrift.functions import company_columns


def bucket_duration(flows: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Add `m`, the period length in months from the inclusive day count, or NULL."""
    d = F.col("duration_days")
    m = None
    for months, low, high in t.duration_buckets:
        cond = d.between(low, high)
        m = F.when(cond, F.lit(months)) if m is None else m.when(cond, F.lit(months))
    return flows.withColumn("m", m.cast("int"))


def direct_quarters(bucketed: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Three-month figures as direct candidates, with their distance from a 91-day quarter."""
    return bucketed.where(F.col("m") == 3).select(
        *company_columns(bucketed),
        "concept",
        "period_start",
        "period_end",
        "val",
        F.lit(DERIVATION_DIRECT).alias("derivation"),
        F.abs(F.col("duration_days") - F.lit(t.quarter_days)).cast("long").alias("dist"),
    )


def ytd_difference(bucketed: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Quarters as a year-to-date figure minus the one three months shorter with the same start.

    Planned as a window, not a self-join: rows of one (cik, concept, start)
    ordered by month bucket, and the frame exactly three months back gathers
    every partner. Each partner gives one row; a figure without a partner
    gives none. On company-partitioned input the window needs no exchange.
    """
    company = company_columns(bucketed)
    w = (
        Window.partitionBy(*company, "concept", "period_start")
        .orderBy("m")
        .rangeBetween(-3, -3)
    )
    partners = F.collect_list(F.struct(F.col("period_end"), F.col("val"))).over(w)
    return (
        bucketed.where(F.col("m").isNotNull())
        .withColumn("_partners", partners)
        .select(
            *company,
            "concept",
            "period_start",
            "period_end",
            F.col("val").alias("_val"),
            F.explode("_partners").alias("_p"),
        )
        .select(
            *company,
            "concept",
            "period_start",
            "period_end",
            F.col("_p.period_end").alias("prior_end"),
            (F.col("_val") - F.col("_p.val")).alias("val"),
            F.lit(DERIVATION_YTD).alias("derivation"),
            F.lit(t.ytd_distance).cast("long").alias("dist"),
        )
    )


def traced_quarters(flows: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """`discrete_quarters` with the period of the figure behind each value.

    `period_start` is the start of that figure. `prior_end` is the end of the
    figure that was subtracted from it, which has the same start; it is NULL
    for a direct figure.
    """
    bucketed = bucket_duration(flows, t)
    direct = direct_quarters(bucketed, t).withColumn("prior_end", F.lit(None).cast("date"))
    candidates = direct.unionByName(ytd_difference(bucketed, t))
    company = company_columns(flows)
    w = Window.partitionBy(*company, "concept", "period_end").orderBy(
        F.col("dist").asc(),
        F.col("period_start").desc(),
        F.col("prior_end").desc_nulls_last(),
    )
    return (
        candidates.withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .select(*company, "concept", "period_start", "period_end", "prior_end", "val", "derivation")
    )


def discrete_quarters(flows: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """One value per (cik, concept, period_end): a direct figure first, else a difference.

    The lowest distance wins, so any direct figure beats a difference and the
    length closest to 91 days wins among direct ones. Remaining ties go to
    the later start, then the later end of the subtracted figure.
    """
    return traced_quarters(flows, t).select(*company_columns(flows), "concept", "period_end", "val", "derivation")


def annual_reconciliation(flows: DataFrame, quarters: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Twelve-month figures that their discrete quarters do not add up to.

    A year's quarters can come from other filings than the year itself, so a
    restatement of one of them alone leaves a difference. Years without
    exactly four quarters are listed too. Years meet quarters by the calendar
    year of the quarter end, so each year reads only the few quarters near it.
    """
    keys = ("cik", "concept", "period_start", "period_end")
    years = (
        bucket_duration(flows, t)
        .where(F.col("m") == 12)
        .select(*keys, F.col("val").alias("annual_val"))
        .withColumn("_year", F.explode(F.sequence(F.year("period_start"), F.year("period_end"))))
    )
    ends = quarters.select("cik", "concept", F.year("period_end").alias("_year"), F.col("period_end").alias("_end"), "val")
    inside = F.col("_end").isNotNull() & (F.col("_end") > F.col("period_start")) & (F.col("_end") <= F.col("period_end"))
    difference = F.col("annual_val") - F.col("quarters_sum")
    return (
        years.join(ends, ["cik", "concept", "_year"], "left")
        .groupBy(*keys, "annual_val")
        .agg(F.count_if(inside).alias("quarters"), F.sum(F.when(inside, F.col("val"))).alias("quarters_sum"))
        .withColumn("difference", difference)
        .where((F.col("quarters") != 4) | (F.abs("difference") > t.annual_tolerance))
    )
