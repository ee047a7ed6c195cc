"""The stress ranking as it stood at past quarter ends, all of them in one plan.

A reported figure is valid from the day it was filed until a later filing
restates it. Every quarter end falls into one such interval of each figure, so
one window over the facts tells what was known at each of them. A company is
then followed once for each quarter end, under an id of its own, and the whole
model runs over all of them together; only the newest date and the ranks are
taken per quarter end.

Facts are copied only where the model reads them: they are dealt out by
company first, and all copies of a company stay in its task until only the
quarters that a ranking reads are left.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditdrift.config import DEFAULTS, RANK_RANKED, Thresholds
from creditdrift.operators import metrics as M
from creditdrift.operators import periods as P
from creditdrift.operators import ranking as R
from creditdrift.operators import ratios as X
from creditdrift.operators import staging as S
from creditdrift.operators.serving import with_risk_level
from creditdrift.plans.model import CreditModel
from creditdrift.sources.tables import Warehouse

#: Quarter ends that a company id has room for: more than a thousand years.
_ROOM = 4096
#: Copied facts that a task holds, on average.
_TASK_COPIES = 1_000_000

BACKTEST_COLUMNS = (
    "latest_period", "latest_debt_to_ebitda", "latest_interest_coverage", "leverage_slope_per_yr",
    "coverage_slope_per_yr", "is_stale", "rank_status", "stress_score", "stress_rank",
)


def _quarter(date: Column) -> Column:
    return F.year(date) * 4 + F.quarter(date) - 1


class DatedModel(CreditModel):
    """The credit model with a copy of each company for every quarter end from `since` to `until`, both included."""

    def __init__(self, *args, since: dt.date, until: dt.date, **kw):
        super().__init__(*args, **kw)
        self.ranked_apart = F.col("cik") % _ROOM
        self.first = since.year * 4 + (since.month - 1) // 3
        following = until + dt.timedelta(days=1)  # a quarter end counts on its own day
        self.quarters = following.year * 4 + (following.month - 1) // 3 - self.first

    def _valid(self, df: DataFrame, valid_from: Column | None = None, valid_to: Column | None = None) -> DataFrame:
        """Add the first and the last quarter end from `valid_from` on and before `valid_to`; rows without any go."""
        first = F.lit(0) if valid_from is None else F.greatest(F.lit(0), _quarter(valid_from) - self.first)
        last = F.lit(self.quarters - 1)
        if valid_to is not None:
            last = F.least(last, _quarter(valid_to) - self.first - 1)  # NULL, for a figure never restated, does not count
        return df.withColumns({"_first": first.cast("int"), "_last": last.cast("int")}).where("_first <= _last")

    @staticmethod
    def _copies(valid: DataFrame) -> DataFrame:
        """A copy of each row for every quarter end at which it is valid."""
        dated = valid.withColumn("_quarter", F.explode(F.sequence("_first", "_last")))
        return dated.withColumn("cik", F.col("cik") * _ROOM + F.col("_quarter")).drop("_first", "_last", "_quarter")

    @cached_property
    def stage_filings(self) -> DataFrame:
        return self._copies(self._valid(S.stage_filings(self.filings), F.col("filing_date")))

    @cached_property
    def _versions(self) -> DataFrame:
        """Every version of each figure with the quarter ends at which it was the newest."""
        versions = Window.partitionBy("cik", "concept", "period_start", "period_end").orderBy("filed", "accn", "val", "ticker")
        typed = S.dealt_out(S.type_facts(self.facts), "cik", "period_end", tasks=self._tasks)
        restated = typed.withColumn("restated", F.lead("filed").over(versions))
        return self._valid(restated, F.col("filed"), F.col("restated")).drop("restated")

    @cached_property
    def latest_restatement(self) -> DataFrame:
        return self._copies(self._versions)

    @cached_property
    def _staged_by_company(self) -> DataFrame:
        """The copied facts, each in the task of its `company`."""
        known = self._keep("known_facts", self._versions.select(
            "cik", "concept", "period_start", "period_end", "duration_days", "val", "_first", "_last"
        ))
        copies = known.agg(F.sum(F.col("_last") - F.col("_first") + 1)).first()[0] or 0
        tasks = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), -(-copies // _TASK_COPIES))
        return self._copies(known.withColumn("company", F.col("cik")).repartition(tasks, "company"))

    @cached_property
    def discrete_quarters(self) -> DataFrame:
        return P.discrete_quarters(self.flow_facts, self.t)

    @cached_property
    def quarterly_metrics(self) -> DataFrame:
        return M.quarterly_metrics(self.balance_facts, self.discrete_quarters, self.t)

    @cached_property
    def credit_metrics(self) -> DataFrame:
        """The quarters that a ranking reads."""
        rated = X.credit_metrics(self.quarterly_metrics, self.stage_companies, self.t)
        return self._keep("credit_metrics", R.ranking_quarters(rated, self.t))

    @cached_property
    def ranking_inputs(self) -> DataFrame:
        fct = self._fct_by_company
        return self._keep("ranking_inputs", R.ranking_inputs(fct, self.stage_filings, fct, self.t, self.credit_metrics, self.ranked_apart))

    @cached_property
    def dated_ranking(self) -> DataFrame:
        """The ranking with the true company id and `as_of`, its quarter end."""
        quarter = (F.col("cik") % _ROOM + self.first).cast("int")
        as_of = F.last_day(F.make_date(F.floor(quarter / 4).cast("int"), quarter % 4 * 3 + 3, F.lit(1)))
        return self.stress_ranking.select(
            as_of.alias("as_of"), F.floor(F.col("cik") / _ROOM).cast("long").alias("cik"), "ticker", *BACKTEST_COLUMNS
        )


def ranking_backtest(
    spark: SparkSession,
    companies: DataFrame,
    facts: DataFrame,
    filings: DataFrame,
    since: dt.date = dt.date.fromisoformat(DEFAULTS.export_since),
    t: Thresholds = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """One row for each quarter end since `since` and each company ranked then, from what had been filed by then.

    The last quarter end is the last one up to the newest filing of `facts`.
    Companies are those of today. Filings made after a quarter end, such as
    later restatements, never change its rows.
    """
    newest = facts.agg(F.max("filed")).first()[0]
    until = max(since - dt.timedelta(days=1), dt.date.fromisoformat(newest)) if newest else since - dt.timedelta(days=1)
    return DatedModel(spark, companies, facts, filings, t, warehouse, since=since, until=until).dated_ranking


def score_foresight(
    spark: SparkSession,
    companies: DataFrame,
    facts: DataFrame,
    filings: DataFrame,
    t: Thresholds = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """How the companies of each score band stood one year later, at every quarter end that is a year old.

    Both rankings come from what had been filed by then. A company is
    followed if it is ranked at both dates. `turned_high` counts those that
    were not at the High risk level and are a year later.
    """
    first, last = facts.agg(F.min("filed"), F.max("filed")).first()
    since, until = (dt.date.fromisoformat(d or "1970-01-01") for d in (first, last))
    if not first:
        until -= dt.timedelta(days=1)
    model = DatedModel(spark, companies, facts, filings, t, warehouse, since=since, until=until)
    ranked = with_risk_level(model.dated_ranking.where(F.col("rank_status") == RANK_RANKED), t).select(
        "as_of", "cik", "ticker", "stress_score", F.col("latest_debt_to_ebitda").alias("leverage"),
        F.col("latest_interest_coverage").alias("coverage"), (F.col("risk_level") == "High").alias("high"),
    )
    later = ranked.select(
        F.add_months("as_of", -12).alias("_month"), "cik", "ticker", *[F.col(c).alias(f"{c}_later") for c in ("leverage", "coverage", "high")]
    ).select(F.last_day("_month").alias("as_of"), "*").drop("_month")
    band = F.greatest(*[F.when(F.col("stress_score") >= b, F.lit(b)) for b in t.score_bands])
    followed, calm = F.col("high_later").isNotNull(), ~F.col("high")
    return (
        ranked.where(F.add_months("as_of", 12) <= F.lit(until))
        .join(later, ["as_of", "cik", "ticker"], "left")
        .groupBy("as_of", band.alias("min_score"))
        .agg(
            F.count(F.lit(1)).alias("companies"),
            F.count_if(followed).alias("followed"),
            F.count_if(followed & calm).alias("not_high"),
            F.count_if(calm & F.col("high_later")).alias("turned_high"),
            F.median(F.col("leverage_later") - F.col("leverage")).alias("median_leverage_change"),
            F.median(F.col("coverage_later") - F.col("coverage")).alias("median_coverage_change"),
        )
    )
