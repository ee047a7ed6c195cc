"""Quarterly metrics: balance and flow pivots, debt and EBITDA derivation.

Filers tag debt and earnings inconsistently. Debt is the largest of ten
labelled formulas over fifteen balance tags; EBITDA is the first of four
formulas that the reported flows allow. The standalone operators below each
answer one question; `quarterly_metrics` computes them all in a single
aggregate over balances and flows, keyed by (cik, period_end), and windows
partitioned by cik, so on company-partitioned input it adds no exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditdrift.config import (
    BALANCE_COLUMNS,
    DEBT_METHODS,
    DEFAULTS,
    EBITDA_NET_NO_TAX,
    EBITDA_NET_TAX,
    EBITDA_OPERATING,
    EBITDA_PRETAX,
    FALLBACK_CHAINS,
    FLOW_TAGS,
    GAIN_TAGS,
    IMPAIRMENT_TAGS,
    REJECTED_DEBT_LABEL,
    SINGLE_FLOW_COLUMNS,
    USED_BALANCE_TAGS,
    Thresholds,
)
from creditdrift.functions import company_columns, iso, tag_value

_KEYS = ("cik", "period_end")

METRIC_COLUMNS = (
    "quarter_id",
    "cik",
    "period_end",
    "total_assets",
    "cash",
    "revenues",
    "operating_income",
    "pretax_income",
    "net_income",
    "income_tax",
    "interest_expense",
    "depreciation_amortization",
    "impairment",
    "gain_on_sale",
    "total_debt",
    "debt_method",
    "ebitda",
    "ebitda_method",
)


# ---------------------------------------------------------------- balances


def period_spine(balances: DataFrame) -> DataFrame:
    """Distinct (cik, period_end) with a reported total-assets balance."""
    return balances.where(F.col("concept") == "Assets").select(*_KEYS).distinct()


def _balance_tags_wide(balances: DataFrame) -> DataFrame:
    return balances.groupBy(*_KEYS).agg(*[tag_value(t) for t in USED_BALANCE_TAGS])


def _balance_named(wide: DataFrame) -> list[Column]:
    return [F.col(f"`{tag}`").alias(name) for name, tag in BALANCE_COLUMNS]


def pivot_balances(balances: DataFrame) -> DataFrame:
    """The fifteen balance tags as columns, one row per company and balance date."""
    wide = _balance_tags_wide(balances)
    return wide.select(*_KEYS, *_balance_named(wide))


def _company_order(company: tuple[str, ...]) -> Window:
    return Window.partitionBy(*company).orderBy("period_end")


def senior_notes_filled(rows: int = DEFAULTS.senior_notes_carry_rows, company: tuple[str, ...] = ("cik",)) -> Column:
    """Senior notes, else the nearest reported value among the previous `rows` balance rows.

    Only reported values are looked up, so a filled value never travels on.
    """
    w = _company_order(company)
    sn = F.col("senior_notes")
    return F.coalesce(sn, *[F.lag(sn, k).over(w) for k in range(1, rows + 1)])


def carry_forward_senior_notes(pivot: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Balance pivot rows with `senior_notes_filled` (every balance date counts as a row)."""
    return pivot.select(
        *_KEYS, "senior_notes", senior_notes_filled(t.senior_notes_carry_rows).alias("senior_notes_filled")
    )


def _debt_values() -> list[Column]:
    """The ten candidate values, by priority; `x?` terms count NULL as 0."""

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    either_secured = F.col("secured").isNotNull() | F.col("unsecured").isNotNull()
    return [
        F.col("ltd"),
        F.col("ltd_cl_incl"),
        F.col("debt_cap_lease"),
        F.col("senior_notes_filled") + z("line_of_credit") + z("secured") + z("unsecured"),
        F.when(either_secured, z("secured") + z("unsecured")),
        F.col("notes_loans"),
        F.col("debt_carrying"),
        F.col("notes_payable"),
        F.col("ltd_cl"),
        F.col("ltd_noncurrent") + z("ltd_current"),
    ]


def _debt_candidate_array() -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("priority"),
                F.lit(method).alias("method"),
                value.cast("double").alias("value"),
            )
            for i, (method, value) in enumerate(zip(DEBT_METHODS, _debt_values()))
        ]
    )


def _largest_debt(candidates: Column) -> Column:
    """Struct (value, neg_priority, method) of the largest positive candidate, or NULL.

    Struct comparison is field by field, so equal values go to the lowest
    priority number.
    """
    ranked = F.transform(
        F.filter(candidates, lambda c: c["value"] > 0),
        lambda c: F.struct(
            c["value"].alias("value"),
            (-c["priority"]).alias("neg_priority"),
            c["method"].alias("method"),
        ),
    )
    return F.array_max(ranked)


def debt_candidates(pivot: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Long form of the ten labelled debt formulas per company and balance date."""
    return (
        pivot.withColumn("senior_notes_filled", senior_notes_filled(t.senior_notes_carry_rows))
        .select(*_KEYS, F.inline(_debt_candidate_array()))
        .where(
            (F.col("method") != F.lit(DEBT_METHODS[4])) | F.col("value").isNotNull()
        )
        .select(*_KEYS, "method", F.col("priority").cast("int"), "value")
    )


def largest_debt(pivot: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Largest strictly positive debt candidate per company and date, with its label."""
    best = _largest_debt(_debt_candidate_array())
    return (
        pivot.withColumn("senior_notes_filled", senior_notes_filled(t.senior_notes_carry_rows))
        .select(*_KEYS, best.alias("_best"))
        .where(F.col("_best").isNotNull())
        .select(*_KEYS, F.col("_best.value").alias("debt_raw"), F.col("_best.method").alias("method_raw"))
    )


def _total_debt_columns(debt_raw: Column, method_raw: Column, t: Thresholds) -> tuple[Column, Column]:
    rejected = debt_raw < F.lit(t.min_debt_share_of_assets) * F.col("total_assets")
    total = F.when(rejected, F.lit(None).cast("double")).otherwise(debt_raw)
    method = (
        F.when(debt_raw.isNull(), F.lit(None).cast("string"))
        .when(rejected, F.lit(REJECTED_DEBT_LABEL))
        .otherwise(method_raw)
    )
    return total, method


def total_debt(balances: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Total debt per spine date; a largest candidate under 3 % of assets is rejected."""
    pivot = pivot_balances(balances)
    best = _largest_debt(_debt_candidate_array())
    with_best = pivot.withColumn(
        "senior_notes_filled", senior_notes_filled(t.senior_notes_carry_rows)
    ).withColumn("_best", best)
    total, method = _total_debt_columns(F.col("_best.value"), F.col("_best.method"), t)
    return with_best.where(F.col("total_assets").isNotNull()).select(
        *_KEYS, "total_assets", total.alias("total_debt"), method.alias("debt_method")
    )


# ------------------------------------------------------------------- flows


def _flow_tags_wide(quarters: DataFrame) -> DataFrame:
    return quarters.groupBy(*_KEYS).agg(*[tag_value(t) for t in FLOW_TAGS])


def _t(tag: str) -> Column:
    return F.col(f"`{tag}`")


def single_flow_columns() -> list[Column]:
    return [_t(tag).alias(name) for name, tag in SINGLE_FLOW_COLUMNS]


def fallback_columns() -> list[Column]:
    return [F.coalesce(*[_t(tag) for tag in chain]).alias(name) for name, chain in FALLBACK_CHAINS]


def impairment_column() -> Column:
    return F.greatest(*[F.coalesce(_t(tag), F.lit(0.0)) for tag in IMPAIRMENT_TAGS])


def gain_column() -> Column:
    """Signed value of largest magnitude among the gain tags; ties go to the earlier tag."""
    entries = F.array(
        *[
            F.struct(F.abs(_t(tag)).alias("size"), F.lit(-i).alias("neg_priority"), _t(tag).alias("val"))
            for i, tag in enumerate(GAIN_TAGS)
        ]
    )
    return F.array_max(F.filter(entries, lambda e: e["val"].isNotNull()))["val"]


def pivot_flows(quarters: DataFrame) -> DataFrame:
    """Single-tag flow metrics as columns per company and quarter end."""
    return _flow_tags_wide(quarters).select(*_KEYS, *single_flow_columns())


def tag_fallback(quarters: DataFrame) -> DataFrame:
    """First available tag of each chain (net income, interest, D&A), chosen per quarter."""
    return _flow_tags_wide(quarters).select(*_KEYS, *fallback_columns())


def largest_impairment(quarters: DataFrame) -> DataFrame:
    """Greatest of the three impairment tags, each 0 when missing."""
    return _flow_tags_wide(quarters).select(*_KEYS, impairment_column().alias("impairment"))


def dominant_gain(quarters: DataFrame) -> DataFrame:
    """Signed gain on sale of largest magnitude; NULL when no gain tag is present."""
    return _flow_tags_wide(quarters).select(*_KEYS, gain_column().alias("gain_on_sale"))


def _ebitda() -> tuple[Column, Column]:
    """The EBITDA waterfall as (value, label); NULL without D&A."""

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    da = F.col("depreciation_amortization")
    op = F.col("operating_income")
    pre = F.col("pretax_income")
    net = F.col("net_income")
    interest = F.col("interest_expense")
    tax = F.col("income_tax")
    has_op = da.isNotNull() & op.isNotNull()
    has_pre = da.isNotNull() & pre.isNotNull() & interest.isNotNull()
    has_net = da.isNotNull() & net.isNotNull() & interest.isNotNull()
    value = (
        F.when(has_op, op + da + z("impairment"))
        .when(has_pre, pre + interest + da + z("impairment") - z("gain_on_sale"))
        .when(has_net, net + z("income_tax") + interest + da + z("impairment") - z("gain_on_sale"))
    )
    label = (
        F.when(has_op, F.lit(EBITDA_OPERATING))
        .when(has_pre, F.lit(EBITDA_PRETAX))
        .when(has_net & tax.isNotNull(), F.lit(EBITDA_NET_TAX))
        .when(has_net, F.lit(EBITDA_NET_NO_TAX))
    )
    return value, label


def _flow_metrics(wide: DataFrame, has_flow: Column) -> list[Column]:
    return [
        *single_flow_columns()[:3],
        fallback_columns()[0],
        single_flow_columns()[3],
        *fallback_columns()[1:],
        F.when(has_flow, impairment_column()).alias("impairment"),
        gain_column().alias("gain_on_sale"),
    ]


def derive_ebitda(balances: DataFrame, quarters: DataFrame) -> DataFrame:
    """EBITDA and its formula label per spine date."""
    metrics = quarterly_metrics(balances, quarters)
    return metrics.select(*_KEYS, "ebitda", "ebitda_method")


# --------------------------------------------------------------- combined


def quarterly_metrics(balances: DataFrame, quarters: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """One row per company and asset-balance date with balances, flows, debt and EBITDA.

    Balances and discrete quarters are pivoted together in one aggregate.
    Flow-only dates are kept apart by a flag: the senior-notes carry counts
    balance dates only, and the spine keeps dates with total assets.
    """
    company = company_columns(balances)
    keys = (*company, "period_end")
    long = balances.select(*keys, "concept", "val", F.lit(True).alias("_bal")).unionByName(
        quarters.select(*keys, "concept", "val", F.lit(False).alias("_bal"))
    )
    wide = long.groupBy(*keys).agg(
        *[tag_value(tag) for tag in USED_BALANCE_TAGS],
        *[tag_value(tag) for tag in FLOW_TAGS],
        F.max(F.col("_bal").cast("int")).alias("_has_bal"),
        F.min(F.col("_bal").cast("int")).alias("_has_flow_inv"),
    )
    has_flow = F.col("_has_flow_inv") == 0
    balance_rows = wide.where(F.col("_has_bal") == 1).select(
        *keys,
        *_balance_named(wide),
        *_flow_metrics(wide, has_flow),
    )
    with_notes = balance_rows.withColumn(
        "senior_notes_filled", senior_notes_filled(t.senior_notes_carry_rows, company)
    )
    spine = with_notes.where(F.col("total_assets").isNotNull()).withColumn(
        "_best", _largest_debt(_debt_candidate_array())
    )
    total, method = _total_debt_columns(F.col("_best.value"), F.col("_best.method"), t)
    ebitda, ebitda_method = _ebitda()
    return spine.withColumns(
        {
            "total_debt": total,
            "debt_method": method,
            "ebitda": ebitda,
            "ebitda_method": ebitda_method,
            "quarter_id": F.concat(F.col("cik").cast("string"), F.lit("|"), iso("period_end")),
        }
    ).select(*company[:-1], *METRIC_COLUMNS)
