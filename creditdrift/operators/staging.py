"""Typed staging of the warehouse tables and restatement handling.

A fact is one observation of one tag over one period in one filing. Filings
repeat earlier periods as comparatives and amendments restate them, so the
same (company, tag, start, end) arrives many times; `latest_restatement`
keeps the newest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditdrift.config import FLOW_TAGS, USED_BALANCE_TAGS
from creditdrift.functions import company_columns, days_between, iso, key, lenient_date, strict_date

#: Tags that metrics are computed from.
METRIC_TAGS = USED_BALANCE_TAGS + FLOW_TAGS

STAGED_FACT_COLUMNS = (
    "fact_id",
    "cik",
    "ticker",
    "concept",
    "period_start",
    "period_end",
    "duration_days",
    "val",
    "accn",
    "form",
    "filed",
)


def stage_companies(companies: DataFrame) -> DataFrame:
    """Company dimension: cik, ticker, company_name, subsector, values unchanged."""
    return companies.select(
        F.col("cik").cast("long").alias("cik"),
        F.col("ticker").cast("string").alias("ticker"),
        F.col("name").cast("string").alias("company_name"),
        F.col("subsector").cast("string").alias("subsector"),
    )


def stage_filings(filings: DataFrame) -> DataFrame:
    """Typed filings: a filing date that is not a date fails; a bad report date is NULL."""
    return filings.select(
        F.col("filing_key").cast("string").alias("filing_key"),
        F.col("cik").cast("long").alias("cik"),
        F.col("ticker").cast("string").alias("ticker"),
        F.col("accn").cast("string").alias("accn"),
        F.col("form").cast("string").alias("form"),
        strict_date("filing_date", "filing_date").alias("filing_date"),
        lenient_date("report_date").alias("report_date"),
    )


def _typed_columns(facts: DataFrame) -> DataFrame:
    """The columns of typed facts that are read from the input, without those that follow from them."""
    return facts.select(
        F.col("cik").cast("long").alias("cik"),
        F.col("ticker").cast("string").alias("ticker"),
        F.col("concept").cast("string").alias("concept"),
        lenient_date("period_start").alias("period_start"),
        strict_date("period_end", "period_end").alias("period_end"),
        F.col("val").cast("double").alias("val"),
        F.col("accn").cast("string").alias("accn"),
        F.col("form").cast("string").alias("form"),
        strict_date("filed", "filed").alias("filed"),
    )


def _identified(typed: DataFrame) -> DataFrame:
    """Add the inclusive duration and the fact id."""
    return typed.withColumns(
        {
            "duration_days": days_between("period_start", "period_end") + F.lit(1),
            "fact_id": key("cik", "concept", iso("period_start"), iso("period_end")),
        }
    ).select(*STAGED_FACT_COLUMNS)


def type_facts(facts: DataFrame) -> DataFrame:
    """Typed facts with fact id and inclusive duration, one row per input row.

    An impossible start date (such as day 00) reads as NULL, so the fact then
    counts as a balance at its end date.
    """
    return _identified(_typed_columns(facts))


def dealt_out(df: DataFrame, *columns: str, tasks: int | None = None) -> DataFrame:
    """Hash-partition by `columns`, over `tasks` tasks or as many as the session sets."""
    return df.repartition(*columns) if tasks is None else df.repartition(tasks, *columns)


def tasks_for(df: DataFrame, rows: int) -> int | None:
    """Tasks to deal `df` out to, for `rows` of its rows each; None, which leaves it to Spark, if there are cores for all of them at once.

    Left to itself, Spark joins small shuffle partitions until each has 64 MB. Facts compress so well that
    this makes tasks of several million, however many partitions the session sets.
    """
    needed = -(-df.count() // rows)
    return needed if needed > df.sparkSession.sparkContext.defaultParallelism else None


def latest_restatement(typed: DataFrame, tasks: int | None = None) -> DataFrame:
    """Keep the newest version of each (cik, concept, period_start, period_end).

    Newest means the greatest `filed`, then the greatest `accn`; value and
    ticker only break ties that the key cannot. Rows are dealt out by company
    and end date, so one company that re-reports a long history in many
    filings spreads over many tasks, while the figures of one balance sheet,
    which compress well together, stay together. They are dealt out before they are
    sorted: facts compress so well that a task which reads a part of a file
    holds many millions of them, too many to sort there.
    """
    identity = ("cik", "concept", "period_start", "period_end")
    newest = [F.col(c).desc() for c in ("filed", "accn", "val", "ticker") if c in typed.columns]
    w = Window.partitionBy(*identity).orderBy(*newest)
    return (
        dealt_out(typed, "cik", "period_end", tasks=tasks)
        .withColumn("_version", F.row_number().over(w))
        .where(F.col("_version") == 1)
        .drop("_version")
    )


def restatement_log(facts: DataFrame) -> DataFrame:
    """Figures that were reported with more than one value: first and latest value, and the change.

    Versions are ordered by `filed`, then `accn`, then `fact_key`. One
    aggregate on the whole fact identity, combined before its shuffle.
    """
    versions = type_facts(facts.withColumn("form", F.col("fact_key")))  # carries the key through the typing
    order = F.struct("filed", "accn", "form")
    seen = F.struct("val", "filed")
    change = F.col("latest.val") - F.col("first.val")
    return (
        versions.groupBy("fact_id", "cik", "concept", "period_start", "period_end")
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.size(F.collect_set("val")).cast("long").alias("n_values"),
            F.min_by(seen, order).alias("first"),
            F.max_by(seen, order).alias("latest"),
        )
        .where("n_values > 1")
        .select(
            "fact_id", "cik", "concept", "period_start", "period_end", "n_versions", "n_values",
            F.col("first.val").alias("first_val"),
            F.col("first.filed").alias("first_filed"),
            F.col("latest.val").alias("latest_val"),
            F.col("latest.filed").alias("latest_filed"),
            change.alias("change"),
            F.when(F.col("first.val") != 0, change / F.abs("first.val")).alias("relative_change"),
        )
    )


def stage_facts(facts: DataFrame, tasks: int | None = None) -> DataFrame:
    """Raw facts to the deduplicated staging table: type, keep the newest, then add what follows from its columns."""
    return _identified(latest_restatement(_typed_columns(facts), tasks))


def metric_figures(facts: DataFrame, tasks: int | None = None) -> DataFrame:
    """The newest version of each figure that metrics are computed from, with no more than they read of it.

    `tag` is the place of the figure's tag in METRIC_TAGS: names take a third
    of what is shuffled. `named_figures` puts them back.
    """
    places = F.create_map(*[F.lit(x) for n, tag in enumerate(METRIC_TAGS, 1) for x in (tag, n)])
    typed = _typed_columns(facts).where(F.col("concept").isin(*METRIC_TAGS)).drop("ticker", "form")
    numbered = typed.withColumn("concept", F.try_element_at(places, "concept"))
    return latest_restatement(numbered, tasks).select("cik", F.col("concept").alias("tag"), "period_start", "period_end", "val")


def named_figures(figures: DataFrame) -> DataFrame:
    """`metric_figures` with the columns of staged facts that `balance_facts` and `flow_facts` read."""
    return figures.select(
        "cik",
        F.element_at(F.array(*map(F.lit, METRIC_TAGS)), F.col("tag")).alias("concept"),
        "period_start",
        "period_end",
        (days_between("period_start", "period_end") + F.lit(1)).alias("duration_days"),
        "val",
    )


def balance_facts(staged: DataFrame) -> DataFrame:
    """Non-negative instants of the fifteen balance tags that feed assets, cash and debt.

    The filter comes after deduplication on purpose: a negative restatement
    removes the balance and the older version does not come back.
    """
    return staged.where(
        F.col("duration_days").isNull()
        & (F.col("val") >= 0)
        & F.col("concept").isin(*USED_BALANCE_TAGS)
    ).select(*company_columns(staged), "concept", "period_end", "val")


def flow_facts(staged: DataFrame) -> DataFrame:
    """Durations of the 27 flow tags; negative values stay."""
    return staged.where(
        F.col("duration_days").isNotNull() & F.col("concept").isin(*FLOW_TAGS)
    ).select(*company_columns(staged), "concept", "period_start", "period_end", "duration_days", "val")


def by_company(df: DataFrame, tasks: int | None = None) -> DataFrame:
    """Hash-partition by company id.

    Every later window and aggregate is keyed by cik plus something, so this
    one exchange serves them all. It is applied after deduplication, when a
    company's rows are bounded by its distinct tags and periods rather than by
    how often it re-files.
    """
    return dealt_out(df, "cik", tasks=tasks)
