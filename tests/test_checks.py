"""Blocking checks fire on seeded damage and stay silent on clean rows (all rows invented)."""

from __future__ import annotations

import datetime as dt
import re

from creditdrift.operators import quality as Q

D = dt.date(2024, 3, 31)


def _tables(spark, damaged: bool):
    companies = [(1, "T1", "One", "office"), (2, "T2", "Two", "retail")]
    if damaged:
        companies += [(1, "T1B", "One again", "office"), (3, None, "No ticker", "office")]
    facts = [("1|Assets||2024-03-31", 1, "Assets", D, 10.0)]
    if damaged:
        facts += [("1|Assets||2024-03-31", 1, "Assets", D, 11.0), ("9|Assets||2024-03-31", 9, "Assets", D, 5.0)]
    filings = [("1|a", 1)] + ([(None, 2)] if damaged else [])
    quarters = [(1, "Revenues", D, 1.0, "direct")]
    if damaged:
        quarters += [(1, "Revenues", D, 2.0, "guess"), (1, None, D, 3.0, None), (1, None, D, 4.0, "ytd_diff")]
    metrics = [("1|2024-03-31", 1, D)]
    fct = [("1|2024-03-31", 1, "T1", D, 100.0, 2.0, 5.0, 1000.0, "LongTermDebt")]
    if damaged:
        fct += [("2|2024-03-31", 2, "T2", D, -5.0, None, None, 1000.0, "LongTermDebt")]
    ranking = [(1, "T1", False, False, False, D, D, D)]
    return {
        "stage_companies": spark.createDataFrame(companies, "cik long, ticker string, company_name string, subsector string"),
        "latest_restatement": spark.createDataFrame(facts, "fact_id string, cik long, concept string, period_end date, val double"),
        "stage_filings": spark.createDataFrame(filings, "filing_key string, cik long"),
        "discrete_quarters": spark.createDataFrame(quarters, "cik long, concept string, period_end date, val double, derivation string"),
        "quarterly_metrics": spark.createDataFrame(metrics, "quarter_id string, cik long, period_end date"),
        "credit_metrics": spark.createDataFrame(
            fct,
            "quarter_id string, cik long, ticker string, period_end date, total_debt double, debt_to_ebitda double, "
            "interest_coverage double, total_assets double, debt_method string",
        ),
        "stress_ranking": spark.createDataFrame(
            ranking,
            "cik long, ticker string, is_stale boolean, is_sec_lag boolean, has_metric_gap boolean, "
            "latest_period date, latest_facts_period date, latest_filed_period date",
        ),
    }


def test_blocking_checks_fire_on_seeded_damage(spark):
    report = {r.check_name: r for r in Q.quality_report(spark, _tables(spark, True)).collect()}
    assert len(report) == 31
    assert report["check_unique_stage_companies_cik"].n_failures == 1
    assert report["check_unique_latest_restatement_fact_id"].n_failures == 1
    assert report["check_unique_discrete_quarters_cik_concept_period_end"].n_failures == 2
    assert report["check_not_null_stage_companies_ticker"].n_failures == 1
    assert report["check_not_null_stage_filings_filing_key"].n_failures == 1
    assert report["check_relationships_latest_restatement_cik"].n_failures == 1
    assert report["check_accepted_derivation"].n_failures == 1
    assert report["check_negative_debt"].n_failures == 1
    assert report["monitor_debt_plausibility"].severity == "warn"


def test_blocking_checks_silent_on_clean_rows(spark):
    report = Q.quality_report(spark, _tables(spark, False)).collect()
    assert all(r.passed for r in report if r.severity == "error")


def test_more_keys_are_counted_by_more_tasks(spark, monkeypatch):
    """However few tasks the session sets, none counts more than its share of the keys, and no key is split."""
    keys = spark.range(2000).selectExpr(
        "id % 1990 cik", "concat('T', id) ticker", "id fact_id", "id filing_key", "id quarter_id", "id % 2 concept", "id % 5 period_end"
    )
    tables = dict.fromkeys((table for table, _ in Q.UNIQUE_KEYS), keys)
    few = Q.check_unique(tables)
    monkeypatch.setattr(Q, "TASK_KEYS", 50)
    many = Q.check_unique(tables)
    assert "hashpartitioning(fact_id" in (plan := many._jdf.queryExecution().executedPlan().toString())
    assert set(re.findall(r"hashpartitioning\([^)]*, (\d+)\)", plan)) == {"40"}
    assert len(found := many.collect()) == 30 and sorted(found) == sorted(few.collect())
