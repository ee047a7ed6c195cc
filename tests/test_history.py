"""Restatements, sector benchmarks and snapshots, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import re

from creditdrift import jobs, schemas
from creditdrift.operators.ranking import ranking_quarters
from creditdrift.operators.ratios import sector_benchmarks
from creditdrift.operators.staging import restatement_log, stage_facts
from creditdrift.plans import model
from creditdrift.plans import snapshot as N
from creditdrift.plans.build import publish_checked
from creditdrift.plans.model import CreditModel, MetricsModel
from creditdrift.sources.landing import flatten_facts
from creditdrift.sources.merge import changed_companies, differing_companies
from creditdrift.sources.tables import Warehouse, read_table


def test_restatement_log_keeps_changed_figures_only(spark):
    def fact(concept, start, val, accn, filed):
        return (f"1|{concept}|{accn}", 1, "T1", concept, start, "2024-03-31", val, accn, None, None, "10-Q", filed, None)

    facts = spark.createDataFrame(
        [
            fact("Assets", None, 100.0, "a1", "2024-05-01"),
            fact("Assets", "2024-01-00", 80.0, "a2", "2024-08-01"),  # an impossible start date reads as none
            fact("Assets", None, 90.0, "a3", "2024-08-01"),
            fact("Revenues", "2024-01-01", 5.0, "a1", "2024-05-01"),
            fact("Revenues", "2024-01-01", 5.0, "a2", "2024-08-01"),
            fact("NetIncomeLoss", "2024-01-01", 0.0, "a1", "2024-05-01"),
            fact("NetIncomeLoss", "2024-01-01", -2.0, "a2", "2024-05-01"),
        ],
        schemas.TABLES["facts"],
    )
    rows = {r.concept: r for r in restatement_log(facts).collect()}
    assert set(rows) == {"Assets", "NetIncomeLoss"}
    r = rows["Assets"]
    assert (r.n_versions, r.n_values, r.first_val, r.latest_val, r.change, r.relative_change) == (3, 3, 100.0, 90.0, -10.0, -0.1)
    assert (r.first_filed, r.latest_filed) == (dt.date(2024, 5, 1), dt.date(2024, 8, 1))
    assert (rows["NetIncomeLoss"].change, rows["NetIncomeLoss"].relative_change) == (-2.0, None)


def test_sector_benchmarks_count_each_company_once(spark):
    schema = "cik long, ticker string, subsector string, period_end date, debt_to_ebitda double, interest_coverage double, total_debt double, ttm_ebitda double"
    d = dt.date
    fct = spark.createDataFrame(
        [
            (1, "A", "office", d(2024, 1, 31), 9.0, 9.0, 9.0, 1.0),
            (1, "A", "office", d(2024, 3, 31), 2.0, 4.0, 20.0, 10.0),
            (2, "B", "office", d(2024, 2, 29), 6.0, None, 600.0, 100.0),
            (3, "C", "office", d(2024, 3, 31), None, None, 50.0, None),
            (3, "C", "office", d(2024, 4, 1), None, None, 50.0, None),
        ],
        schema,
    )
    rows = {r.quarter_start: tuple(r)[2:] for r in sector_benchmarks(fct).collect()}
    assert rows == {d(2024, 1, 1): (3, 4.0, 4.0, 620.0 / 110.0), d(2024, 4, 1): (1, None, None, None)}


def test_a_stopped_export_leaves_the_old_snapshot(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path))
    ranking = spark.createDataFrame([(1, dt.date(2024, 3, 31))], "cik long, latest_period date")
    fct = spark.createDataFrame([], ", ".join(f"{c} {'date' if c == 'period_end' else 'string'}" for c in N.HISTORY_COLUMNS))
    at = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    assert N.read_snapshot(spark, wh) is None
    N.export_snapshot(spark, ranking, fct, at, warehouse=wh)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(N, "snapshot_meta", stop)
    try:
        N.export_snapshot(spark, ranking.union(ranking), fct, at, warehouse=wh)
    except RuntimeError:
        pass
    kept = N.read_snapshot(spark, wh)
    assert kept.ranking.count() == 1 and kept.meta.first().ranking_rows == 1


def test_damaged_tables_are_refused_and_the_old_ones_stay(spark, tmp_path):
    wh, folder = Warehouse(spark, str(tmp_path)), f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    tables = {name: spark.read.parquet(f"{folder}/{source}.parquet") for name, source in jobs.DAMAGED_TABLES.items()}
    clean = publish_checked(spark, {name: df.limit(0) for name, df in tables.items()}, wh)
    assert clean.count() == 31 and clean.where("not passed").isEmpty()
    published = wh.latest_path("checked_build")
    assert published is not None
    report = {r.check_name: r for r in publish_checked(spark, tables, wh, later=("period_end", "row_no")).collect()}
    assert len(report) == 31 and wh.latest_path("checked_build") == published
    debts = [r.total_debt for r in tables["credit_metrics"].collect()]
    assert report["check_negative_debt"].n_failures == sum(x is not None and x < 0 for x in debts)
    ciks = [r.cik for r in tables["latest_restatement"].collect()]
    assert report["check_not_null_latest_restatement_cik"].n_failures == ciks.count(None)
    assert any(r.severity == "error" and not r.passed for r in report.values())


def test_facts_are_dealt_out_before_they_are_sorted(spark):
    """A task that reads a part of a file only passes its rows on; made-up versions of two figures then meet."""
    rows = [
        (f"1|{concept}|{n}", 1, "T1", concept, None, "2024-03-31", float(n), f"a{n}", None, None, "10-Q", f"2024-05-{n + 1:02d}", None)
        for concept in ("Assets", "LongTermDebt") for n in range(9)
    ]
    staged = stage_facts(spark.createDataFrame(rows, schemas.TABLES["facts"]).repartition(3))
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert "Sort [" not in plan[plan.index("Exchange hashpartitioning"):]
    assert {(r.concept, r.val, r.fact_id) for r in staged.collect()} == {(c, 8.0, f"1|{c}||2024-03-31") for c in ("Assets", "LongTermDebt")}


def test_a_ranking_reads_the_trend_window_and_the_newest_quarter(spark):
    ends = [dt.date(2020 + n // 4, 3 * (n % 4) + 1, 28) for n in range(14)]
    rows = [(f"1|{d}", 1, "A", "Made-up A", "office", d, None if n in (0, 5, 12, 13) else 2.0, 3.0, "direct") for n, d in enumerate(ends)]
    rows.append(("2|x", 2, "B", "Made-up B", "office", ends[3], None, None, None))
    fct = spark.createDataFrame(
        rows, "quarter_id string, cik long, ticker string, company_name string, subsector string, period_end date, "
        "debt_to_ebitda double, interest_coverage double, ebitda_method string",
    )
    kept = sorted((r.cik, r.period_end) for r in ranking_quarters(fct).collect())
    assert kept == [(1, ends[n]) for n in (3, 4, 6, 7, 8, 9, 10, 11, 13)] + [(2, ends[3])]


def test_changed_companies_are_found_by_short_digests(spark):
    """Only company ids and digests are shuffled; a value that went missing or moved to another column counts as a change."""
    schema = "key string, cik long, a string, b string, val double"
    before = spark.createDataFrame([("1", 1, "x", None, 1.0), ("2", 2, "x", None, 1.0), ("3", 3, "x", "y", None), ("4", 4, "x", "y", 2.0)], schema)
    batch = spark.createDataFrame([("1", 1, "x", None, 1.0), ("2", 2, None, "x", 1.0), ("3", 3, "x", "y", 0.0), ("5", 5, "x", "y", 2.0)], schema)
    changed = changed_companies(before, batch)
    assert sorted(r.cik for r in changed.collect()) == [2, 3, 5]
    assert "Exchange hashpartitioning(cik" in (plan := changed._jdf.queryExecution().executedPlan().toString()) and "hashpartitioning(key" not in plan


def test_more_facts_are_dealt_out_to_more_tasks(spark, monkeypatch):
    """However few tasks the session sets, none gets more than its share of the facts."""
    facts = read_table(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001", "facts")
    few = CreditModel(spark, facts, facts, facts, materialise=False).discrete_quarters
    monkeypatch.setattr(model, "TASK_FACTS", (facts.count() + 39) // 40)
    many = CreditModel(spark, facts, facts, facts, materialise=False).discrete_quarters
    plan = many._jdf.queryExecution().executedPlan().toString()
    tasks = set(re.findall(r"hashpartitioning\([^)]*, (\d+)\)", plan))
    assert len(tasks) == 1 and 35 <= int(*tasks) <= 40
    assert sorted(map(tuple, few.collect())) == sorted(map(tuple, many.collect()))


def test_small_partitions_of_facts_are_not_joined_into_large_tasks(spark, monkeypatch):
    """A session with many partitions leaves facts in tasks of the intended size, too."""
    facts = read_table(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001", "facts")
    monkeypatch.setattr(model, "TASK_FACTS", (facts.count() + 19) // 20)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "400")
    try:
        staged = CreditModel(spark, facts, facts, facts, materialise=False).latest_restatement
        assert 15 <= staged.rdd.getNumPartitions() <= 20
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_differing_companies_are_found_by_sums(spark):
    """Rows that moved, changed, went missing or repeat another number of times count; their order does not."""
    schema = "cik long, a string, b string, val double"
    old = [(1, "x", None, 1.0), (1, "y", None, 2.0), (2, "x", None, 1.0), (3, "x", "y", 1.0), (3, "x", "y", 1.0), (4, "x", "y", None), (None, "x", "y", 1.0)]
    new = [(1, "y", None, 2.0), (1, "x", None, 1.0), (2, None, "x", 1.0), (3, "x", "y", 1.0), (4, "x", "y", 0.0), (None, "x", "y", 1.0), (5, "x", "y", 1.0)]
    found = differing_companies(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema))
    assert sorted(r.cik for r in found.collect()) == [2, 3, 4, 5]


def test_metrics_alone_read_little_of_each_fact(spark, tmp_path):
    """The same credit metrics as those of the whole model, from facts without names, forms and accession numbers."""
    src = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    tables = [read_table(spark, src, t) for t in ("companies", "facts", "filings")]
    alone = MetricsModel(spark, *tables, warehouse=Warehouse(spark, str(tmp_path)))
    whole = CreditModel(spark, *tables, materialise=False).credit_metrics
    assert sorted(map(str, alone.credit_metrics.collect())) == sorted(map(str, whole.collect()))
    assert spark.read.parquet(alone.written["metric_figures"]).columns == ["cik", "tag", "period_start", "period_end", "val"]


def test_landed_facts_are_dealt_out_without_their_key(spark):
    src = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    plan = flatten_facts(*(read_table(spark, src, t) for t in ("fact_docs", "companies")))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(cik" in plan and "hashpartitioning(fact_key" not in plan
