"""Data-quality checks on the built tables.

A check returns its violating rows; an empty result passes. Blocking checks
(severity 'error') stop publication; monitors (severity 'warn') are reported
only. Each check is an aggregate or an anti-join planned by Spark. The quality
report counts all checks that judge single rows in one pass over each table,
and unions the failure counts into one 31-row table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditdrift.config import DEFAULTS, DERIVATION_DIRECT, DERIVATION_YTD, Thresholds
from creditdrift.functions import key
from creditdrift.functions.joins import small_side
from creditdrift.operators.staging import dealt_out, tasks_for

#: Keys that a task counts at most, on average.
TASK_KEYS = 500_000

# (table, key columns) of the uniqueness checks.
UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("stage_companies", ("cik",)),
    ("stage_companies", ("ticker",)),
    ("latest_restatement", ("fact_id",)),
    ("stage_filings", ("filing_key",)),
    ("quarterly_metrics", ("quarter_id",)),
    ("credit_metrics", ("quarter_id",)),
    ("stress_ranking", ("cik",)),
    ("discrete_quarters", ("cik", "concept", "period_end")),
)

# (table, column) of the not-null checks.
NOT_NULL_COLUMNS: tuple[tuple[str, str], ...] = (
    ("stage_companies", "cik"),
    ("stage_companies", "ticker"),
    ("latest_restatement", "fact_id"),
    ("latest_restatement", "cik"),
    ("latest_restatement", "period_end"),
    ("latest_restatement", "val"),
    ("stage_filings", "filing_key"),
    ("quarterly_metrics", "quarter_id"),
    ("quarterly_metrics", "cik"),
    ("quarterly_metrics", "period_end"),
    ("credit_metrics", "quarter_id"),
    ("credit_metrics", "cik"),
    ("stress_ranking", "cik"),
)

# Tables whose cik must be a known company.
RELATIONSHIP_TABLES: tuple[str, ...] = (
    "latest_restatement",
    "stage_filings",
    "quarterly_metrics",
    "credit_metrics",
)

ACCEPTED_DERIVATIONS: tuple[str, ...] = (DERIVATION_DIRECT, DERIVATION_YTD)

MONITORS: tuple[str, ...] = (
    "monitor_ratio_bounds",
    "monitor_debt_plausibility",
    "monitor_debt_method",
    "monitor_staleness",
)


@dataclass(frozen=True)
class CheckSpec:
    name: str
    severity: str


def check_catalog() -> list[CheckSpec]:
    """The 31 build checks in report order: 27 blocking, 4 warnings."""
    specs = [CheckSpec(f"check_unique_{t}_{'_'.join(cols)}", "error") for t, cols in UNIQUE_KEYS]
    specs += [CheckSpec(f"check_not_null_{t}_{c}", "error") for t, c in NOT_NULL_COLUMNS]
    specs += [CheckSpec(f"check_relationships_{t}_cik", "error") for t in RELATIONSHIP_TABLES]
    specs += [
        CheckSpec("check_accepted_derivation", "error"),
        CheckSpec("check_negative_debt", "error"),
    ]
    specs += [CheckSpec(m, "warn") for m in MONITORS]
    return specs


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated key values with their counts, per uniqueness check.

    Single-column checks ignore NULL keys; the three-column check groups
    NULLs together. Nearly all keys occur once, so counting them before they
    are dealt out would only fill the memory of the tasks that read them.
    """
    parts = []
    for table, cols in UNIQUE_KEYS:
        df = tables[table].select(*cols)
        tasks = tasks_for(df, TASK_KEYS)
        if len(cols) == 1:
            df = df.where(F.col(cols[0]).isNotNull())
        if tasks is not None:
            df = dealt_out(df, *cols, tasks=tasks)
        parts.append(
            df.groupBy(*cols)
            .agg(F.count(F.lit(1)).cast("long").alias("n"))
            .where(F.col("n") > 1)
            .select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(cols)).alias("key_columns"),
                key(*[F.col(c) for c in cols]).alias("key_value"),
                "n",
            )
        )
    return _union(parts)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Per checked column with NULLs, the number of NULL rows (one pass per table)."""
    parts = []
    for table in dict.fromkeys(t for t, _ in NOT_NULL_COLUMNS):
        cols = [c for t, c in NOT_NULL_COLUMNS if t == table]
        counts = tables[table].agg(
            *[F.count(F.when(F.col(c).isNull(), F.lit(1))).cast("long").alias(c) for c in cols]
        )
        rows = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_null")) for c in cols]
        )
        parts.append(
            counts.select(F.inline(rows))
            .where(F.col("n_null") > 0)
            .select(F.lit(table).alias("table_name"), "column_name", "n_null")
        )
    return _union(parts)


def check_relationships(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose cik is not a known company, counted per table and cik."""
    known = small_side(tables["stage_companies"].select("cik").where(F.col("cik").isNotNull()).distinct())
    parts = []
    for table in RELATIONSHIP_TABLES:
        parts.append(
            tables[table]
            .select("cik")
            .where(F.col("cik").isNotNull())
            .join(known, "cik", "left_anti")
            .groupBy("cik")
            .agg(F.count(F.lit(1)).cast("long").alias("n"))
            .select(F.lit(table).alias("table_name"), "cik", "n")
        )
    return _union(parts)


def _other_derivation() -> Column:
    return F.col("derivation").isNotNull() & ~F.col("derivation").isin(*ACCEPTED_DERIVATIONS)


def check_accepted_derivation(discrete: DataFrame) -> DataFrame:
    """Derivation labels other than direct and ytd_diff, with counts; NULL passes."""
    return (
        discrete.where(_other_derivation())
        .groupBy("derivation")
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
    )


def check_negative_debt(fct: DataFrame) -> DataFrame:
    """Quarters carrying negative total debt."""
    return fct.where(F.col("total_debt") < 0).select("quarter_id", "ticker", "total_debt")


def _implausible_ratios(t: Thresholds) -> Column:
    lev = F.col("debt_to_ebitda")
    cov = F.col("interest_coverage")
    return (
        (lev > t.bound_max_leverage)
        | (cov < t.bound_min_coverage)
        | ((cov > t.bound_high_coverage) & (lev > t.bound_high_coverage_leverage))
    )


def monitor_ratio_bounds(fct: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Quarters with implausible leverage or coverage (warning)."""
    return fct.where(_implausible_ratios(t)).select("quarter_id", "ticker", "debt_to_ebitda", "interest_coverage")


def monitor_debt_plausibility(fct: DataFrame, t: Thresholds = DEFAULTS, later: tuple[str, ...] = ("period_end",)) -> DataFrame:
    """Latest quarter per company without debt, or with debt above 80 % of assets (warning)."""
    w = Window.partitionBy("cik", "ticker").orderBy(*(F.col(c).desc() for c in later))
    latest = fct.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
    return latest.where(
        F.col("total_debt").isNull() | (F.col("total_debt") > F.lit(t.debt_plausible_share) * F.col("total_assets"))
    ).select("ticker", "period_end", "debt_method", "total_debt", "total_assets")


def monitor_debt_method(fct: DataFrame, t: Thresholds = DEFAULTS, later: tuple[str, ...] = ("period_end",)) -> DataFrame:
    """Companies with more than one debt method in their latest leverage history (warning)."""
    w = Window.partitionBy("cik", "ticker").orderBy(*(F.col(c).desc() for c in later))
    recent = (
        fct.where(F.col("debt_to_ebitda").isNotNull())
        .withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") <= t.window_quarters)
    )
    return (
        recent.groupBy("cik", "ticker")
        .agg(
            F.count_distinct("debt_method").cast("long").alias("n_methods"),
            F.array_join(F.array_sort(F.collect_set("debt_method")), ", ").alias("methods"),
        )
        .where(F.col("n_methods") > 1)
        .select("ticker", "n_methods", "methods")
    )


def monitor_staleness(ranking: DataFrame) -> DataFrame:
    """Ranked companies whose window ends before their latest filed period (warning)."""
    return ranking.where(F.col("is_stale")).select(
        "ticker",
        "latest_period",
        "latest_facts_period",
        "latest_filed_period",
        "is_sec_lag",
        "has_metric_gap",
    )


def freshness_report(ranking: DataFrame) -> DataFrame:
    """Stale companies by ticker, for the operator after each build."""
    return (
        ranking.where(F.col("is_stale"))
        .select("ticker", "latest_period", "latest_filed_period", "is_sec_lag", "has_metric_gap")
        .orderBy("ticker")
    )


def freshness_totals(ranking: DataFrame) -> DataFrame:
    """One row: stale companies and their (overlapping) causes; zeros when none."""
    stale = ranking.where(F.col("is_stale"))

    def n_if(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1))).cast("long")

    return stale.agg(
        F.count(F.lit(1)).cast("long").alias("stale"),
        n_if(F.col("is_sec_lag")).alias("sec_lag"),
        n_if(F.col("has_metric_gap")).alias("metric_gap"),
    )


def row_failures(tables: dict[str, DataFrame], t: Thresholds = DEFAULTS) -> DataFrame:
    """(check_name, n): failing rows of every check that judges single rows, in one pass over each table."""
    known = small_side(tables["stage_companies"].select("cik").where(F.col("cik").isNotNull()).distinct())
    failing: dict[str, dict[str, Column]] = {table: {} for table in tables}
    for table, column in NOT_NULL_COLUMNS:
        failing[table][f"check_not_null_{table}_{column}"] = F.col(column).isNull()
    for table in RELATIONSHIP_TABLES:
        failing[table][f"check_relationships_{table}_cik"] = F.col("cik").isNotNull() & F.col("_known").isNull()
    failing["discrete_quarters"]["check_accepted_derivation"] = _other_derivation()
    failing["credit_metrics"]["check_negative_debt"] = F.col("total_debt") < 0
    failing["credit_metrics"]["monitor_ratio_bounds"] = _implausible_ratios(t)
    failing["stress_ranking"]["monitor_staleness"] = F.col("is_stale")
    parts = []
    for table, conditions in failing.items():
        rows = tables[table]
        if table in RELATIONSHIP_TABLES:
            rows = rows.join(known.withColumn("_known", F.lit(True)), "cik", "left")
        counts = rows.agg(*[F.count_if(condition).alias(name) for name, condition in conditions.items()])
        named = F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("n")) for name in conditions])
        parts.append(counts.select(F.inline(named)))
    return _union(parts)


def quality_report(
    spark: SparkSession, tables: dict[str, DataFrame], t: Thresholds = DEFAULTS, later: tuple[str, ...] = ("period_end",)
) -> DataFrame:
    """All 31 checks with severity, failure count and pass flag.

    `tables` holds stage_companies, latest_restatement, stage_filings,
    discrete_quarters, quarterly_metrics, credit_metrics and stress_ranking.
    The debt monitors order a company's quarters by `later`.
    """
    fct = tables["credit_metrics"]
    counts = [
        check_unique(tables).select(
            F.concat(F.lit("check_unique_"), F.col("table_name"), F.lit("_"), F.regexp_replace("key_columns", ",", "_")).alias("check_name"),
            F.lit(1).cast("long").alias("n"),
        ),
        row_failures(tables, t),
        _rows("monitor_debt_plausibility", monitor_debt_plausibility(fct, t, later)),
        _rows("monitor_debt_method", monitor_debt_method(fct, t, later)),
    ]
    failures = _union(counts).groupBy("check_name").agg(F.sum("n").cast("long").alias("n_failures"))
    catalog = spark.createDataFrame(
        [(i, s.name, s.severity) for i, s in enumerate(check_catalog())],
        "pos int, check_name string, severity string",
    )
    return (
        catalog.join(F.broadcast(failures), "check_name", "left")
        .select(
            "pos",
            "check_name",
            "severity",
            F.coalesce(F.col("n_failures"), F.lit(0).cast("long")).alias("n_failures"),
        )
        .withColumn("passed", F.col("n_failures") == 0)
        .orderBy("pos")
        .drop("pos")
    )


def _rows(name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("check_name"), F.lit(1).cast("long").alias("n"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
