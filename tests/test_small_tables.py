"""Hand-computed cases for the load, freshness, report and monitor operators; all rows are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from test_cases import companies_df, model

from creditdrift import schemas
from creditdrift.operators import quality as Q
from creditdrift.operators import ranking as R
from creditdrift.operators import serving as V
from creditdrift.plans.snapshot import snapshot_meta
from creditdrift.sources import landing as L
from creditdrift.sources import merge as U
from creditdrift.sources.tables import Warehouse, replace_table

D = dt.date
MAR, JUN, SEP, DEC = D(2024, 3, 31), D(2024, 6, 30), D(2024, 9, 30), D(2024, 12, 31)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# --- load --------------------------------------------------------------------------------


def test_later_map_entry_gives_the_company_and_tickers_match_exactly(spark):
    entries = spark.createDataFrame(
        [(7, 11, "AA", "New"), (1, 10, "AA", "Old"), (2, 20, "BB", "Other")], schemas.TABLES["ticker_map"]
    )
    basket = spark.createDataFrame([("AA", "office"), ("bb", "hotel"), ("CC", "retail")], schemas.TABLES["basket"])
    assert _rows(L.read_ticker_map(entries)) == [("AA", 11, "New"), ("BB", 20, "Other")]
    assert _rows(L.resolve_universe(entries, basket)) == [("AA", 11, "New", "office")]
    assert _rows(L.unresolved_tickers(entries, basket)) == [("CC",), ("bb",)]


def test_filing_arrays_are_read_up_to_the_shortest(spark):
    recent = {
        "accessionNumber": ["a1", "a2", "a3"],
        "filingDate": ["2024-05-01", "2024-05-02", "2025-02-01"],
        "reportDate": ["2024-03-31", ""],
        "form": ["10-Q", "8-K", "10-K"],
    }
    body = json.dumps({"filings": {"recent": recent}})
    landed = dt.datetime(2025, 3, 1)
    docs = spark.createDataFrame(
        [("CIK0000000001.json", landed, body), ("CIK0000000002.json", landed, body)], schemas.TABLES["submission_docs"]
    )
    got = _rows(L.flatten_filings(docs, companies_df(spark, [1])))
    assert got == [("1|a1", "a1", 1, "T1", "10-Q", "2024-05-01", "2024-03-31")]


def test_replaced_table_shows_complete_versions_only(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    replace_table(spark, spark.range(3), "numbers", wh)
    assert replace_table(spark, spark.range(5), "numbers", wh).count() == 5
    wh.write(spark.range(9), "numbers")  # never published
    assert wh.read("numbers").count() == 5


def test_extract_holds_the_named_tickers(spark):
    wanted = spark.createDataFrame([("T2",), ("T2",), ("t1",)], "ticker string")
    assert [r.cik for r in U.subset_by_tickers(companies_df(spark, [1, 2, 3]), wanted).collect()] == [2]


def test_credit_metrics_hold_known_companies_only(spark):
    rows = [(c, "Assets", None, "2024-03-31", 1000 * c, "a1", "2024-05-01") for c in (1, 2)]
    (got,) = model(spark, rows, ciks=(1,)).credit_metrics.collect()
    assert (got.cik, got.ticker, got.company_name, got.subsector) == (1, "T1", "Company 1", "office")
    assert got.total_assets == 1000 and got.debt_to_ebitda is None and got.interest_coverage is None


# --- freshness ---------------------------------------------------------------------------


def test_endpoints_are_those_of_the_first_and_last_quarter(spark):
    window = spark.createDataFrame(
        [(1, "T1", "One", "office", JUN, 6.0, 3.0, "b", 24.5), (1, "T1", "One", "office", MAR, 5.0, 4.0, "a", 24.2),
         (1, "T1", "One", "office", SEP, 5.5, 2.0, "c", 24.7)],
        "cik long, ticker string, company_name string, subsector string, period_end date, debt_to_ebitda double, "
        "interest_coverage double, ebitda_method string, yrs double",
    )
    assert _rows(R.window_endpoints(window)) == [(1, "T1", 5.5, 5.0, 2.0, 4.0, "c")]


def test_amendments_do_not_move_the_latest_filed_period(spark):
    filings = spark.createDataFrame(
        [(1, "10-Q", MAR), (1, "10-K/A", DEC), (1, "10-Q", None), (3, "10-K", DEC)], "cik long, form string, report_date date"
    )
    metrics = spark.createDataFrame([(1, MAR), (1, JUN), (2, SEP)], "cik long, period_end date")
    assert _rows(R.latest_periods(filings, metrics)) == [(1, MAR, JUN), (2, None, SEP), (3, DEC, None)]


@pytest.mark.parametrize(
    "filed,facts,expected",
    [
        (JUN, MAR, (True, False, True, 91)),
        (JUN, JUN, (False, True, True, 91)),
        (MAR, MAR, (False, False, False, 0)),
        (None, JUN, (False, True, False, None)),
    ],
)
def test_freshness_flags_name_the_cause(spark, filed, facts, expected):
    df = spark.createDataFrame([(MAR, filed, facts)], "latest_period date, latest_filed_period date, latest_facts_period date")
    r = R.with_freshness(df).first()
    assert (r.is_sec_lag, r.has_metric_gap, r.is_stale, r.days_behind_filings) == expected


# --- report ------------------------------------------------------------------------------


def test_labels_replace_known_codes_and_names(spark):
    ranking = spark.createDataFrame(
        [("T1", "ONE INC", "data_center", "operating_income+da"), ("T2", "TWO INC", "farm", None)],
        "ticker string, company_name string, subsector string, latest_ebitda_method string",
    )
    names = spark.createDataFrame([("T1", "One Trust")], schemas.TABLES["display_names"])
    got = {r.ticker: (r.company_name, r.sector, r.ebitda_basis) for r in V.display_labels(ranking, names).collect()}
    assert got == {"T1": ("One Trust", "Data Center", "Operating income + D&A"), "T2": ("TWO INC", "farm", None)}


@pytest.mark.parametrize(
    "status,leverage,coverage,expected",
    [
        ("ranked", 8.0, 9.0, "High"),
        ("ranked", 1.0, 2.4, "High"),
        ("ranked", 6.0, 9.0, "Elevated"),
        ("ranked", 1.0, 3.9, "Elevated"),
        ("ranked", 5.9, 4.0, "Moderate"),
        ("not_current", 9.0, 1.0, "n/a"),
    ],
)
def test_risk_levels_at_their_limits(spark, status, leverage, coverage, expected):
    df = spark.createDataFrame(
        [(status, leverage, coverage)], "rank_status string, latest_debt_to_ebitda double, latest_interest_coverage double"
    )
    assert V.with_risk_level(df).first().risk_level == expected


@pytest.fixture
def scored(spark):
    labelled = spark.createDataFrame(
        [
            (1, "A", "Alpha", "Office", "ranked", 90.0, 6.25, 8.0, 4.0, 3.0, True, False, "x", MAR, MAR),
            (2, "B", "Beta", "Retail", "ranked", 10.0, 5.0, 4.5, 4.0, 5.0, False, True, "x", MAR, JUN),
            (None, "C", "Gamma", "Office", "insufficient_history", None, 5.0, 9.0, 4.0, 1.0, True, False, None, MAR, MAR),
        ],
        "stress_rank long, ticker string, company_name string, sector string, rank_status string, stress_score double, "
        "first_debt_to_ebitda double, latest_debt_to_ebitda double, first_interest_coverage double, "
        "latest_interest_coverage double, drifting_toward_stress boolean, is_sec_lag boolean, ebitda_basis string, "
        "latest_period date, latest_filed_period date",
    )
    return V.scorecard(labelled)


def test_scorecard_of_ranked_and_unranked_companies(scored):
    a, b, c = sorted(scored.collect(), key=lambda r: r.ticker)
    assert (a.rank_sort, a.leverage_path, a.coverage_path) == (1, "6.3x to 8.0x", "4.0x to 3.0x")
    assert (a.trend, a.risk_level, a.data_status, a.reason) == ("Drifting toward stress", "High", "Ranked, up to date", "")
    assert (b.trend, b.risk_level, b.data_status) == ("Stable or improving", "Moderate", "Ranked, awaiting SEC data")
    assert (c.rank_sort, c.leverage_path, c.stress_score, c.lev_change) == (999, None, 0.0, 4.0)
    assert (c.trend, c.risk_level, c.data_status) == ("Not ranked", "n/a", "Not ranked")
    assert c.reason == "Fewer than 6 recent quarters of usable ratios"


def test_report_datasets_of_one_scorecard(scored):
    assert tuple(V.summary_counts(scored).first()) == (3, 2, 1, 1, 1)
    assert tuple(V.summary_counts(scored.limit(0)).first()) == (0, 0, 0, 0, 0)
    scatter = {r.ticker: (r.lev_change, r.cov_change) for r in V.change_scatter(scored).collect()}
    assert scatter == {"A": (1.75, -1.0), "B": (-0.5, 1.0)}
    assert [r.sector for r in V.sector_options(scored).collect()] == ["Office", "Retail"]
    assert [tuple(r) for r in V.company_options(scored).collect()] == [("A", "Alpha"), ("B", "Beta"), ("C", "Gamma")]
    assert [r.ticker for r in V.data_status_report(scored).collect()] == ["C", "B"]


def test_history_and_description_of_a_snapshot(spark):
    history = spark.createDataFrame(
        [("A", JUN, 5.0, None), ("A", MAR, 4.0, 3.0), ("A", SEP, None, 2.0), ("B", MAR, 1.0, 1.0)],
        "ticker string, period_end date, debt_to_ebitda double, interest_coverage double",
    )
    assert [tuple(r) for r in V.company_history(history, "A").collect()] == [(MAR, 4.0, 3.0), (JUN, 5.0, None)]
    ranking = spark.createDataFrame([(MAR,), (DEC,), (None,)], "latest_period date")
    meta = snapshot_meta(ranking, history, dt.datetime(2025, 3, 5, 23, 30, tzinfo=dt.timezone.utc)).first()
    assert (meta.exported, meta.latest_period, meta.ranking_rows, meta.metric_rows) == ("05 Mar 2025", DEC, 3, 4)


# --- monitors ----------------------------------------------------------------------------


def test_implausible_ratios_are_listed(spark):
    rows = [("a", 60.5, 5.0), ("b", 60.0, 0.5), ("c", 1.0, 0.4), ("d", 2.5, 150.0), ("e", 2.0, 150.0), ("f", None, None)]
    fct = spark.createDataFrame(
        [(k, "T", lev, cov) for k, lev, cov in rows],
        "quarter_id string, ticker string, debt_to_ebitda double, interest_coverage double",
    )
    assert [r.quarter_id for r in Q.monitor_ratio_bounds(fct).orderBy("quarter_id").collect()] == ["a", "c", "d"]


def test_debt_monitors_judge_the_latest_quarters(spark):
    quarters = [D(2022 + i // 4, 3 * (i % 4) + 1, 1) for i in range(9)]
    rows = [(1, "old method changed", q, "x" if i else "y", 100.0 if i else None, 1000.0, 5.0) for i, q in enumerate(quarters)]
    rows += [(2, "changed lately", q, "x" if i < 8 else "y", 800.0, 1000.0, 5.0) for i, q in enumerate(quarters)]
    rows += [(3, "too much", MAR, "x", 801.0, 1000.0, 5.0), (4, "none", MAR, None, None, 1000.0, None)]
    fct = spark.createDataFrame(
        rows,
        "cik long, ticker string, period_end date, debt_method string, total_debt double, total_assets double, debt_to_ebitda double",
    )
    assert {r.ticker for r in Q.monitor_debt_plausibility(fct).collect()} == {"too much", "none"}
    assert _rows(Q.monitor_debt_method(fct)) == [("changed lately", 2, "x, y")]


def test_stale_companies_are_listed_and_counted(spark):
    schema = (
        "ticker string, latest_period date, latest_facts_period date, latest_filed_period date, "
        "is_stale boolean, is_sec_lag boolean, has_metric_gap boolean"
    )
    rows = [("B", MAR, MAR, JUN, True, True, False), ("A", MAR, JUN, SEP, True, True, True), ("C", MAR, JUN, MAR, False, False, True)]
    ranking = spark.createDataFrame(rows, schema)
    assert _rows(Q.monitor_staleness(ranking)) == [("A", MAR, JUN, SEP, True, True), ("B", MAR, MAR, JUN, True, False)]
    assert [r.ticker for r in Q.freshness_report(ranking).collect()] == ["A", "B"]
    assert tuple(Q.freshness_totals(ranking).first()) == (2, 2, 1)
    assert tuple(Q.freshness_totals(ranking.limit(0)).first()) == (0, 0, 0)
