"""From a quarter's debt, EBITDA and interest back to the filed figures behind them.

The labels that `quarterly_metrics` keeps tell which formula gave a value. Its
terms are looked up among the tags of the quarter, and each term leads to one
filed figure, or to two when the quarter is a difference of year-to-date
figures. All of them are found by one join on the fact id.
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
    GAIN_TAGS,
    IMPAIRMENT_TAGS,
    SINGLE_FLOW_COLUMNS,
    Thresholds,
)
from creditdrift.functions import iso, key

#: Columns of the balance pivot that each debt formula adds up, in the order of DEBT_METHODS.
DEBT_TERMS: tuple[tuple[str, ...], ...] = (
    ("ltd",),
    ("ltd_cl_incl",),
    ("debt_cap_lease",),
    ("senior_notes", "line_of_credit", "secured", "unsecured"),
    ("secured", "unsecured"),
    ("notes_loans",),
    ("debt_carrying",),
    ("notes_payable",),
    ("ltd_cl",),
    ("ltd_noncurrent", "ltd_current"),
)

#: Flow metrics that each EBITDA formula uses; a gain on sale is subtracted.
_COMMON = ("depreciation_amortization", "impairment")
EBITDA_TERMS: tuple[tuple[str, tuple[str, ...]], ...] = (
    (EBITDA_OPERATING, ("operating_income", *_COMMON)),
    (EBITDA_PRETAX, ("pretax_income", "interest_expense", "gain_on_sale", *_COMMON)),
    (EBITDA_NET_TAX, ("net_income", "income_tax", "interest_expense", "gain_on_sale", *_COMMON)),
    (EBITDA_NET_NO_TAX, ("net_income", "interest_expense", "gain_on_sale", *_COMMON)),
)

#: Flow metric -> the tags that can supply it, the preferred one first.
SUPPLIERS: tuple[tuple[str, tuple[str, ...]], ...] = (
    *((name, (tag,)) for name, tag in SINGLE_FLOW_COLUMNS),
    *FALLBACK_CHAINS,
    ("impairment", IMPAIRMENT_TAGS),
    ("gain_on_sale", GAIN_TAGS),
)


def _constant(pairs: dict[str, Column]) -> Column:
    return F.create_map(*[x for k, v in pairs.items() for x in (F.lit(k), v)])


def flow_suppliers(traced: DataFrame) -> DataFrame:
    """The tag behind each flow metric of a quarter, with the periods of its figures.

    The first tag of a chain wins, the greatest impairment above zero, and
    the gain of largest magnitude; equal values go to the earlier tag.
    """
    places = _constant(
        {tag: F.struct(F.lit(name).alias("term"), F.lit(-n).alias("place")) for name, tags in SUPPLIERS for n, tag in enumerate(tags)}
    )
    term = F.col("_of.term")
    size = F.when(term == "impairment", F.col("val")).when(term == "gain_on_sale", F.abs("val")).otherwise(0.0)
    return (
        traced.withColumn("_of", F.try_element_at(places, F.col("concept")))
        .where(F.col("_of").isNotNull() & ((term != "impairment") | (F.col("val") > 0)))
        .groupBy("cik", "period_end", term.alias("term"))
        .agg(F.max_by(F.struct("concept", "period_start", "prior_end"), F.struct(size, F.col("_of.place"))).alias("by"))
    )


def _flow_references(metrics: DataFrame, traced: DataFrame) -> DataFrame:
    terms = _constant({method: F.array(*map(F.lit, names)) for method, names in EBITDA_TERMS})
    term = F.col("term")
    in_ebitda = F.col("ebitda").isNotNull() & F.array_contains(F.try_element_at(terms, F.col("ebitda_method")), term)
    in_interest = F.col("interest_expense").isNotNull() & (term == "interest_expense")
    sign = F.when(term == "gain_on_sale", -1).otherwise(1)
    uses = F.array(
        F.when(in_ebitda, F.struct(F.lit("ebitda").alias("metric"), sign.alias("sign"))),
        F.when(in_interest, F.struct(F.lit("interest_expense").alias("metric"), F.lit(1).alias("sign"))),
    )
    figures = F.array(
        F.struct(F.col("period_end").alias("end"), F.lit(1).alias("part")),
        F.when(F.col("by.prior_end").isNotNull(), F.struct(F.col("by.prior_end").alias("end"), F.lit(-1).alias("part"))),
    )
    return (
        metrics.join(flow_suppliers(traced), ["cik", "period_end"])
        .select("quarter_id", "cik", "period_end", "by", F.inline(F.array_compact(uses)))
        .select("quarter_id", "cik", "by", "metric", "sign", F.inline(F.array_compact(figures)))
        .select(
            "quarter_id",
            "metric",
            key("cik", "by.concept", iso("by.period_start"), iso("end")).alias("fact_id"),
            (F.col("sign") * F.col("part")).alias("sign"),
        )
    )


def _debt_references(metrics: DataFrame, balances: DataFrame, t: Thresholds) -> DataFrame:
    tags = dict(BALANCE_COLUMNS)
    notes = tags["senior_notes"]
    by_date = Window.partitionBy("cik").orderBy("period_end")
    reported = F.col("_notes")
    noted = (
        balances.groupBy("cik", "period_end")
        .agg(F.max(F.when(F.col("concept") == notes, F.col("period_end"))).alias("_notes"))
        .withColumn("notes_end", F.coalesce(reported, *[F.lag(reported, k).over(by_date) for k in range(1, t.senior_notes_carry_rows + 1)]))
    )
    terms = _constant({method: F.array(*[F.lit(tags[c]) for c in names]) for method, names in zip(DEBT_METHODS, DEBT_TERMS)})
    end = F.when(F.col("concept") == notes, F.col("notes_end")).otherwise(F.col("period_end"))
    return (
        metrics.where(F.col("total_debt").isNotNull())
        .join(noted.select("cik", "period_end", "notes_end"), ["cik", "period_end"])
        .withColumn("concept", F.explode(F.try_element_at(terms, F.col("debt_method"))))
        .select("quarter_id", F.lit("total_debt").alias("metric"), key("cik", "concept", F.lit(""), iso(end)).alias("fact_id"), F.lit(1).alias("sign"))
    )


def figure_sources(
    metrics: DataFrame, staged: DataFrame, balances: DataFrame, traced: DataFrame, t: Thresholds = DEFAULTS
) -> DataFrame:
    """Every filed figure in the total debt, EBITDA and interest expense of each quarter.

    `staged` holds the deduplicated facts, `balances` and `traced` what the
    metrics were built from. The amounts of a quarter and metric add up to its
    value: `amount` is the figure's value, with the opposite sign where it is
    subtracted. Figures of zero are left out.
    """
    wanted = _debt_references(metrics, balances, t).unionByName(_flow_references(metrics, traced))
    # A negative balance is no term of a debt formula.
    counted = (F.col("val") > 0) | ((F.col("val") < 0) & (F.col("metric") != "total_debt"))
    return (
        wanted.join(staged.select("fact_id", "concept", "accn", "filed", "val"), "fact_id")
        .where(counted)
        .select("quarter_id", "metric", "fact_id", "concept", "accn", "filed", "val", (F.col("val") * F.col("sign")).alias("amount"))
    )
