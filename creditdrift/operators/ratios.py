"""Trailing four-quarter sums and the two credit ratios.

Leverage is debt over trailing-twelve-month EBITDA; coverage is trailing
EBITDA over trailing interest. A trailing sum needs four complete rows that
lie close together, so a gap in reporting never yields a bogus annual figure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditdrift.config import DEFAULTS, Thresholds
from creditdrift.functions import company_columns, days_between
from creditdrift.functions.joins import small_side

CREDIT_METRIC_COLUMNS = (
    "quarter_id",
    "cik",
    "ticker",
    "company_name",
    "subsector",
    "period_end",
    "total_assets",
    "cash",
    "total_debt",
    "debt_method",
    "ebitda",
    "ebitda_method",
    "interest_expense",
    "ttm_ebitda",
    "ttm_interest",
    "debt_to_ebitda",
    "interest_coverage",
)


def _trailing(col: str, company: tuple[str, ...], t: Thresholds) -> Column:
    """Sum over the row and the previous three when all four exist and lie close together."""
    w = Window.partitionBy(*company).orderBy("period_end").rowsBetween(-(t.trailing_quarters - 1), 0)
    complete = (
        (F.count(F.lit(1)).over(w) == t.trailing_quarters)
        & (F.count(F.col(col)).over(w) == t.trailing_quarters)
        & (days_between(F.min("period_end").over(w), F.col("period_end")) <= t.trailing_max_span_days)
    )
    return F.when(complete, F.sum(F.col(col)).over(w))


def with_trailing_sums(metrics: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Add ttm_ebitda and ttm_interest; each column is judged on its own."""
    company = company_columns(metrics)
    return metrics.withColumns(
        {"ttm_ebitda": _trailing("ebitda", company, t), "ttm_interest": _trailing("interest_expense", company, t)}
    )


def trailing_sums(metrics: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Trailing EBITDA and interest per quarter row."""
    return with_trailing_sums(metrics, t).select(
        "quarter_id", "cik", "period_end", "ttm_ebitda", "ttm_interest"
    )


def with_credit_ratios(df: DataFrame) -> DataFrame:
    """Add leverage (debt / TTM EBITDA, EBITDA > 0) and coverage (TTM EBITDA / TTM interest, interest > 0)."""
    ttm_e = F.col("ttm_ebitda")
    ttm_i = F.col("ttm_interest")
    return df.withColumns(
        {
            "debt_to_ebitda": F.when(F.col("total_debt").isNotNull() & (ttm_e > 0), F.col("total_debt") / ttm_e),
            "interest_coverage": F.when(ttm_e.isNotNull() & (ttm_i > 0), ttm_e / ttm_i),
        }
    )


def credit_ratios(metrics: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Leverage and coverage per quarter row."""
    return with_credit_ratios(with_trailing_sums(metrics, t)).select(
        "quarter_id", "cik", "period_end", "debt_to_ebitda", "interest_coverage"
    )


def credit_metrics(metrics: DataFrame, companies: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """The quarterly credit fact table: metrics, trailing sums, ratios and company attributes.

    Trailing sums run over every quarter of a company before the join, and
    quarters of companies missing from `companies` are dropped by the inner
    join. The company table is broadcast behind a size check. Copies of a
    company take the attributes of the company itself.
    """
    company = company_columns(metrics)
    rated = with_credit_ratios(with_trailing_sums(metrics, t))
    dims = small_side(companies.select(F.col("cik").alias(company[0]), "ticker", "company_name", "subsector"))
    return rated.join(dims, company[0], "inner").select(*company[:-1], *CREDIT_METRIC_COLUMNS)


def ratio_blockers(metrics: DataFrame, companies: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """What keeps each company from current ratios, one row per reason; none for a company that has them.

    Judged on the latest four quarters, the ones that a trailing sum needs:

    * `no_quarters`: no quarter at all; `few_quarters`: under four of them;
    * `outdated`: the latest one is too old, measured from the newest of all companies;
    * `gap`: they lie too far apart;
    * `debt`: none in the latest quarter; `depreciation`, `income`, `interest`: missing in one of the four;
    * `loss`, `no_interest`: trailing EBITDA or interest is not above zero.

    `last_period` tells when a missing input was last there.
    """
    latest_first = Window.partitionBy("cik").orderBy(F.col("period_end").desc())
    rated = with_trailing_sums(metrics, t).withColumn("_recent", F.row_number().over(latest_first) <= t.trailing_quarters)
    da, ebitda, interest = F.col("depreciation_amortization"), F.col("ebitda"), F.col("interest_expense")

    def missing(what: Column) -> Column:
        return F.bool_or(F.col("_recent") & what)

    def last(column: str) -> Column:
        return F.max(F.when(F.col(column).isNotNull(), F.col("period_end")))

    state = rated.groupBy("cik").agg(
        F.count_if("_recent").alias("quarters"),
        F.max("period_end").alias("latest"),
        F.min(F.when(F.col("_recent"), F.col("period_end"))).alias("first"),
        F.max_by(F.struct("total_debt", "ttm_ebitda", "ttm_interest"), "period_end").alias("now"),
        missing(da.isNull()).alias("no_da"),
        missing(da.isNotNull() & ebitda.isNull()).alias("no_income"),
        missing(interest.isNull()).alias("no_interest"),
        last("total_debt").alias("debt_end"),
        last("depreciation_amortization").alias("da_end"),
        last("ebitda").alias("ebitda_end"),
        last("interest_expense").alias("interest_end"),
    )
    newest = metrics.join(companies.select("cik"), "cik", "left_semi").agg(F.max("period_end").alias("newest"))
    followed = companies.select("cik", "ticker").join(state, "cik", "left").crossJoin(F.broadcast(newest))  # one row
    never = F.lit(None).cast("date")
    reasons = [
        ("no_quarters", F.col("latest").isNull(), never),
        ("outdated", days_between("latest", "newest") > t.max_age_days, never),
        ("few_quarters", F.col("quarters") < t.trailing_quarters, never),
        ("gap", days_between("first", "latest") > t.trailing_max_span_days, never),
        ("debt", F.col("latest").isNotNull() & F.col("now.total_debt").isNull(), F.col("debt_end")),
        ("depreciation", F.col("no_da"), F.col("da_end")),
        ("income", F.col("no_income"), F.col("ebitda_end")),
        ("interest", F.col("no_interest"), F.col("interest_end")),
        ("loss", F.col("now.ttm_ebitda") <= 0, never),
        ("no_interest", F.col("now.ttm_interest") <= 0, never),
    ]
    found = F.array(*[F.when(holds, F.struct(F.lit(name).alias("blocker"), end.alias("last_period"))) for name, holds, end in reasons])
    return followed.select("cik", "ticker", F.inline(F.array_compact(found)))


def sector_benchmarks(fct: DataFrame) -> DataFrame:
    """Median and pooled leverage, and median coverage, of each sub-sector by calendar quarter.

    A company counts once in a quarter, with its latest row there. Pooled
    leverage divides all debt by all trailing EBITDA, so it weighs companies
    by their size.
    """
    quarter = F.trunc("period_end", "quarter").alias("quarter_start")
    values = F.struct("subsector", "debt_to_ebitda", "interest_coverage", "total_debt", "ttm_ebitda")
    latest = fct.groupBy("cik", "ticker", quarter).agg(F.max_by(values, "period_end").alias("r")).select("quarter_start", "r.*")
    rated = F.col("debt_to_ebitda").isNotNull()
    return latest.groupBy("subsector", "quarter_start").agg(
        F.count(F.lit(1)).alias("companies"),
        F.median("debt_to_ebitda").alias("median_leverage"),
        F.median("interest_coverage").alias("median_coverage"),
        (F.sum(F.when(rated, F.col("total_debt"))) / F.sum(F.when(rated, F.col("ttm_ebitda")))).alias("pooled_leverage"),
    )
