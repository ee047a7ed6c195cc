"""Hand-computed cases for each rule of the credit model, on small invented tables."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from creditdrift import jobs, schemas
from creditdrift.functions.ranks import counts_below
from creditdrift.operators import metrics as M
from creditdrift.operators import periods as P
from creditdrift.operators import ranking as R
from creditdrift.operators import ratios as X
from creditdrift.operators import staging as S
from creditdrift.plans.model import CreditModel
from creditdrift.sources import merge as U

D = dt.date


def facts_df(spark, rows):
    """Raw facts from (cik, concept, start, end, val, accn, filed) tuples; invented values."""
    full = [
        (
            f"{c}|{k}|{s or ''}|{e}|{a}", c, f"T{c}", k, s, e, float(v), a, None, None, "10-Q", f, None
        )
        for c, k, s, e, v, a, f in rows
    ]
    return spark.createDataFrame(full, schemas.TABLES["facts"])


def companies_df(spark, ciks):
    return spark.createDataFrame(
        [(f"T{c}", c, f"Company {c}", "office") for c in ciks], schemas.TABLES["companies"]
    )


def model(spark, rows, ciks=(1,), filings=None):
    filings = filings if filings is not None else spark.createDataFrame([], schemas.TABLES["filings"])
    return CreditModel(spark, companies_df(spark, ciks), facts_df(spark, rows), filings, materialise=False)


# --- A. restatements ---------------------------------------------------------------------


def test_latest_restatement_keeps_newest_filed_then_accn(spark):
    rows = [
        (1, "Assets", None, "2024-03-31", 1000, "a1", "2024-05-01"),
        (1, "Assets", None, "2024-03-31", 1100, "a2", "2025-02-20"),
        (1, "Assets", None, "2024-03-31", 1200, "a3", "2025-02-20"),
    ]
    got = S.stage_facts(facts_df(spark, rows)).collect()
    assert len(got) == 1
    assert got[0].val == 1200 and got[0].duration_days is None
    assert got[0].fact_id == "1|Assets||2024-03-31"


def test_negative_restatement_removes_balance(spark):
    rows = [
        (1, "Assets", None, "2024-03-31", 1200, "a3", "2025-02-20"),
        (1, "Assets", None, "2024-03-31", -5, "a4", "2025-05-01"),
    ]
    m = model(spark, rows)
    assert [r.val for r in m.latest_restatement.collect()] == [-5.0]
    assert m.balance_facts.count() == 0


def test_impossible_start_date_counts_as_balance(spark):
    rows = [(1, "Assets", "2024-01-00", "2024-03-31", 7, "a1", "2024-05-01")]
    r = S.type_facts(facts_df(spark, rows)).first()
    assert r.period_start is None and r.duration_days is None


def test_strict_filing_date_fails_on_bad_value(spark):
    bad = spark.createDataFrame(
        [("1|x", "x", 1, "T1", "10-Q", "2024-02-30", "")], schemas.TABLES["filings"]
    )
    with pytest.raises(Exception):
        S.stage_filings(bad).collect()
    good = spark.createDataFrame([("1|x", "x", 1, "T1", "10-Q", "2024-02-28", "")], schemas.TABLES["filings"])
    assert S.stage_filings(good).first().report_date is None


# --- B. discrete quarters ----------------------------------------------------------------

YTD = [
    (1, "Revenues", "2024-01-01", "2024-03-31", 100, "q1", "2024-05-01"),
    (1, "Revenues", "2024-01-01", "2024-06-30", 210, "q2", "2024-08-01"),
    (1, "Revenues", "2024-01-01", "2024-09-30", 330, "q3", "2024-11-01"),
    (1, "Revenues", "2024-01-01", "2024-12-31", 460, "k1", "2025-02-01"),
]


def _quarters(spark, rows):
    m = model(spark, rows)
    return {r.period_end: (r.val, r.derivation) for r in P.discrete_quarters(m.flow_facts).collect()}


def test_year_to_date_differences(spark):
    assert _quarters(spark, YTD) == {
        D(2024, 3, 31): (100, "direct"),
        D(2024, 6, 30): (110, "ytd_diff"),
        D(2024, 9, 30): (120, "ytd_diff"),
        D(2024, 12, 31): (130, "ytd_diff"),
    }


def test_direct_quarter_beats_difference(spark):
    rows = YTD + [(1, "Revenues", "2024-04-01", "2024-06-30", 111, "q2", "2024-08-01")]
    got = _quarters(spark, rows)
    assert got[D(2024, 6, 30)] == (111, "direct")
    assert got[D(2024, 9, 30)] == (120, "ytd_diff")


def test_missing_nine_months_loses_q3_and_q4(spark):
    got = _quarters(spark, [r for r in YTD if r[3] != "2024-09-30"])
    assert D(2024, 9, 30) not in got and D(2024, 12, 31) not in got


@pytest.mark.parametrize(
    "days,months",
    [(80, 3), (100, 3), (170, 6), (195, 6), (260, 9), (290, 9), (350, 12), (380, 12),
     (79, None), (101, None), (169, None), (196, None), (259, None), (291, None), (349, None), (381, None)],
)
def test_bucket_edges(spark, days, months):
    start = D(2024, 1, 1)
    end = start + dt.timedelta(days=days - 1)
    rows = [(1, "Revenues", start.isoformat(), end.isoformat(), 1, "a", "2025-01-01")]
    m = model(spark, rows)
    assert P.bucket_duration(m.flow_facts).first().m == months


# --- C. debt -----------------------------------------------------------------------------


def _debt(spark, tags, dates=("2024-03-31",)):
    rows = []
    for d in dates:
        rows.append((1, "Assets", None, d, 1000, "a", "2024-05-01"))
    for tag, val, d in tags:
        rows.append((1, tag, None, d, val, "a", "2024-05-01"))
    m = model(spark, rows)
    return {r.period_end: (r.total_debt, r.debt_method) for r in M.total_debt(m.balance_facts).collect()}


@pytest.mark.parametrize(
    "tags,expected",
    [
        ([("LongTermDebt", 400), ("NotesPayable", 40)], (400, "LongTermDebt")),
        ([("LongTermDebt", -5), ("NotesPayable", 40)], (40, "NotesPayable")),
        ([("SecuredDebt", 100)], (100, "Secured+Unsecured")),
        ([("SeniorNotes", 300), ("LineOfCredit", 50), ("SecuredDebt", 100)], (450, "SeniorNotes+LineOfCredit+Secured+Unsecured")),
        ([("LongTermDebtNoncurrent", 300), ("LongTermDebtCurrent", 20)], (320, "LongTermDebtNoncurrent+Current")),
        ([("LineOfCredit", 500)], (None, None)),
        ([("LongTermDebtCurrent", 500)], (None, None)),
        ([("LongTermDebt", 0)], (None, None)),
        ([("LongTermDebt", 29)], (None, "rejected_under_3pct_of_assets")),
        ([("LongTermDebt", 30)], (30, "LongTermDebt")),
        ([("LongTermDebt", 400), ("NotesPayable", 400)], (400, "LongTermDebt")),
    ],
)
def test_debt_rules(spark, tags, expected):
    got = _debt(spark, [(t, v, "2024-03-31") for t, v in tags])
    assert got[D(2024, 3, 31)] == expected


def test_senior_notes_carry_three_balance_rows(spark):
    dates = ["2024-03-31", "2024-06-30", "2024-09-30", "2024-12-31", "2025-03-31"]
    got = _debt(spark, [("SeniorNotes", 300, dates[0])], dates)
    assert [got[D.fromisoformat(d)][0] for d in dates] == [300, 300, 300, 300, None]


# --- D. EBITDA ---------------------------------------------------------------------------

BASE_FLOWS = {"DepreciationAndAmortization": 30, "InterestExpense": 20, "AssetImpairmentCharges": 5,
              "GainLossOnSaleOfProperties": 8}


def _ebitda(spark, flows, drop=()):
    rows = [(1, "Assets", None, "2024-03-31", 1000, "a", "2024-05-01")]
    merged = {**{k: v for k, v in BASE_FLOWS.items() if k not in drop}, **flows}
    for tag, val in merged.items():
        rows.append((1, tag, "2024-01-01", "2024-03-31", val, "a", "2024-05-01"))
    m = model(spark, rows)
    r = m.quarterly_metrics.first()
    return r.ebitda, r.ebitda_method


@pytest.mark.parametrize(
    "flows,drop,expected",
    [
        ({"OperatingIncomeLoss": 100, "IncomeLossFromContinuingOperationsBeforeIncomeTaxesExtraordinaryItemsNoncontrollingInterest": 70}, (), (135, "operating_income+da")),
        ({"IncomeLossFromContinuingOperationsBeforeIncomeTaxesExtraordinaryItemsNoncontrollingInterest": 70}, (), (117, "pretax+interest+da")),
        ({"IncomeLossFromContinuingOperationsBeforeIncomeTaxesExtraordinaryItemsNoncontrollingInterest": 70, "GainsLossesOnSalesOfInvestmentRealEstate": -12}, (), (137, "pretax+interest+da")),
        ({"NetIncomeLoss": 60, "IncomeTaxExpenseBenefit": 4}, (), (111, "net_income+tax+interest+da")),
        ({"NetIncomeLoss": 60}, (), (107, "net_income+interest+da (tax=0)")),
        ({"OperatingIncomeLoss": 100}, ("DepreciationAndAmortization",), (None, None)),
        ({"IncomeLossFromContinuingOperationsBeforeIncomeTaxesExtraordinaryItemsNoncontrollingInterest": 70}, ("InterestExpense",), (None, None)),
    ],
)
def test_ebitda_waterfall(spark, flows, drop, expected):
    assert _ebitda(spark, flows, drop) == expected


def test_interest_chain_and_impairment(spark):
    rows = [(1, "Assets", None, "2024-03-31", 1000, "a", "2024-05-01")]
    for tag, val in [("InterestAndDebtExpense", 21), ("InterestExpenseNonoperating", 22),
                     ("ImpairmentOfRealEstate", -3), ("AssetImpairmentCharges", -2),
                     ("ImpairmentOfLongLivedAssetsHeldForUse", -1)]:
        rows.append((1, tag, "2024-01-01", "2024-03-31", val, "a", "2024-05-01"))
    r = model(spark, rows).quarterly_metrics.first()
    assert r.interest_expense == 21 and r.impairment == -1


def test_impairment_zero_with_flows_null_without(spark):
    rows = [
        (1, "Assets", None, "2024-03-31", 1000, "a", "2024-05-01"),
        (1, "Assets", None, "2024-06-30", 1000, "a", "2024-08-01"),
        (1, "ImpairmentOfRealEstate", "2024-01-01", "2024-03-31", -3, "a", "2024-05-01"),
    ]
    got = {r.period_end: r.impairment for r in model(spark, rows).quarterly_metrics.collect()}
    assert got == {D(2024, 3, 31): 0.0, D(2024, 6, 30): None}


# --- E. trailing ratios ------------------------------------------------------------------


def _metrics(spark, ends, ebitda, interest, debt=2300.0):
    def num(x):
        return None if x is None else float(x)

    rows = [(f"1|{e}", 1, D.fromisoformat(e), float(debt), num(ebit), num(inte)) for e, ebit, inte in zip(ends, ebitda, interest)]
    return spark.createDataFrame(
        rows, "quarter_id string, cik long, period_end date, total_debt double, ebitda double, interest_expense double"
    )


QE = ["2024-03-31", "2024-06-30", "2024-09-30", "2024-12-31"]


@pytest.mark.parametrize(
    "ends,ebitda,interest,expected",
    [
        (QE, [100, 110, 120, 130], [20] * 4, (460, 80, 5.0, 5.75)),
        (QE, [100, 110, 120, 130], [20, None, 20, 20], (460, None, 5.0, None)),
        (QE, [100, 110, 120, -410], [20] * 4, (-80, 80, None, -1.0)),
        (["2024-03-31", "2024-09-30", "2024-12-31", "2025-03-31"], [100, 110, 120, 130], [20] * 4, (None, None, None, None)),
    ],
)
def test_trailing_sums_and_ratios(spark, ends, ebitda, interest, expected):
    out = X.with_credit_ratios(X.with_trailing_sums(_metrics(spark, ends, ebitda, interest)))
    rows = out.orderBy("period_end").collect()
    assert all(r.ttm_ebitda is None for r in rows[:3])
    last = rows[-1]
    assert (last.ttm_ebitda, last.ttm_interest, last.debt_to_ebitda, last.interest_coverage) == expected


# --- F. ranking --------------------------------------------------------------------------

QUARTERS = [D(2023, 3, 31), D(2023, 6, 30), D(2023, 9, 30), D(2023, 12, 31),
            D(2024, 3, 31), D(2024, 6, 30), D(2024, 9, 30), D(2024, 12, 31)]


def _fct(spark):
    rows = []

    def add(cik, lev, cov, quarters=QUARTERS):
        for i, q in enumerate(quarters):
            l, c = lev(i), cov(i)
            rows.append((f"{cik}|{q}", cik, f"T{cik}", f"C{cik}", "office", q, l, c, "operating_income+da"))

    add(1, lambda i: 5 + 0.5 * i, lambda i: 4 - 0.25 * i)
    add(2, lambda i: 5 + 0.25 * i, lambda i: 5 + 0.125 * i)
    add(3, lambda i: 5 - 0.25 * i, lambda i: 5 + 0.25 * i)
    add(4, lambda i: 5 + 0.5 * (i + 3), lambda i: 4 - 0.25 * (i + 3), QUARTERS[3:])
    add(5, lambda i: 5 + 0.5 * i, lambda i: 4 - 0.25 * i, [q.replace(year=q.year - 1) for q in QUARTERS])
    add(6, lambda i: None, lambda i: 4 - 0.25 * i)
    return spark.createDataFrame(
        rows,
        "quarter_id string, cik long, ticker string, company_name string, subsector string, period_end date, "
        "debt_to_ebitda double, interest_coverage double, ebitda_method string",
    )


def test_stress_ranking_cases(spark):
    fct = _fct(spark)
    filings = spark.createDataFrame([], "cik long, form string, report_date date")
    metrics = fct.select("cik", "period_end")
    got = {r.cik: r for r in R.stress_ranking(fct, filings, metrics).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert got[1].leverage_slope_per_yr == pytest.approx(1.994858, abs=1e-6)
    assert got[1].coverage_slope_per_yr == pytest.approx(-0.997429, abs=1e-6)
    assert [(got[c].stress_score, got[c].stress_rank) for c in (1, 2, 3)] == [(100.0, 1), (50.0, 2), (0.0, 3)]
    assert [got[c].rank_status for c in (1, 2, 3, 4, 5)] == ["ranked"] * 3 + ["insufficient_history", "not_current"]
    assert got[4].stress_score is None and got[5].stress_rank is None
    assert got[1].drifting_toward_stress and got[4].drifting_toward_stress and not got[2].drifting_toward_stress


def test_parallel_ranks_equal_window_ranks(spark):
    """Ties, missing values and all magnitudes, in two groups; made-up numbers."""
    rng = random.Random(8)
    values = [0.0, -0.0, 1e-300, -1e-12, 5.0, 5.0, 5.000001, -7e30, None] + [rng.choice([rng.gauss(0, 1), round(rng.gauss(0, 1), 1)]) for _ in range(900)]
    df = spark.createDataFrame([(k, k % 2, v) for k, v in enumerate(values)], "id int, part int, v double")
    got = {r.id: (r.below, r.below_n) for r in counts_below(df, "v", "below", "part").collect()}
    for k, v in enumerate(values):
        same = [x for j, x in enumerate(values) if j % 2 == k % 2 and x is not None]
        assert got[k] == ((None, None) if v is None else (sum(x < v for x in same), len(same)))


def test_approx_ranking_keeps_every_column_and_row(spark):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    exact = jobs.stress_ranking(spark, src)
    approx = jobs.approx_stress_ranking(spark, src)
    assert approx.columns == exact.columns
    e = {r.cik: r for r in exact.collect()}
    a = {r.cik: r for r in approx.collect()}
    assert set(a) == set(e)
    for cik, row in e.items():
        assert a[cik].rank_status == row.rank_status
        if row.stress_score is None:
            assert a[cik].stress_score is None
        else:
            assert abs(a[cik].stress_score - row.stress_score) <= 1.1


def test_approx_scores_stay_within_error(spark):
    fct = _fct(spark)
    filings = spark.createDataFrame([], "cik long, form string, report_date date")
    inputs = R.ranking_inputs(fct, filings, fct.select("cik", "period_end"))
    exact = {r.cik: r.stress_score for r in R.with_stress_scores(inputs).collect()}
    approx = {r.cik: r.stress_score for r in R.approx_stress_scores(inputs).collect()}
    for cik, score in exact.items():
        if score is None:
            assert approx[cik] is None
        else:
            assert abs(approx[cik] - score) <= 1.1


# --- I. upserts --------------------------------------------------------------------------


def test_upsert_replaces_and_is_idempotent(spark):
    schema = "key string, cik long, v long"
    target = spark.createDataFrame([("k1", 1, 1), ("k2", 1, 2)], schema)
    batch = spark.createDataFrame([("k2", 1, 20), ("k3", 2, 3)], schema)
    once = U.merge_upsert(target, batch, "key")
    twice = U.merge_upsert(once, batch, "key")
    expected = {("k1", 1, 1), ("k2", 1, 20), ("k3", 2, 3)}
    assert {tuple(r) for r in once.collect()} == expected
    assert {tuple(r) for r in twice.collect()} == expected


def test_no_python_evaluation_in_flagship_plan(spark):
    fct = _fct(spark)
    filings = spark.createDataFrame([], "cik long, form string, report_date date")
    plan = R.stress_ranking(fct, filings, fct.select("cik", "period_end"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert F is not None


def test_every_row_of_a_large_report_gets_its_own_number(spark, tmp_path):
    from creditdrift.operators import serving as V

    n = 600_000
    rows = spark.range(n).select(
        F.when(F.col("id") % 3 > 0, F.pmod(F.xxhash64("id"), F.lit(1000))).alias("stress_rank"),
        F.concat(F.lit("company "), F.pmod(F.hash("id"), F.lit(5000))).alias("company_name"),
        F.col("id").cast("string").alias("ticker"),
        *(F.repeat(F.col("id").cast("string"), F.lit(9)).alias(f"wide_{k}") for k in range(6)),
    )
    path = str(tmp_path / "numbered")
    V.number_rows(rows).write.parquet(path)
    out = spark.read.parquet(path)
    got = out.agg(F.count("*"), F.countDistinct("row_no"), F.countDistinct("ticker"), F.min("row_no"), F.max("row_no")).first()
    assert tuple(got) == (n, n, n, 1, n)
    order = out.select("row_no", F.coalesce("stress_rank", F.lit(10**6)).alias("r"))
    assert order.where("r = 1000000").agg(F.min("row_no")).first()[0] == order.where("r < 1000000").count() + 1


def test_report_filter_takes_parameters_as_values(spark):
    from creditdrift.operators import serving as V

    rows = spark.createDataFrame([("Office", 5.0), ("a\\b", 20.0), ("Retail", 0.0)], "sector string, stress_score double")

    def found(**parameters):
        return sorted(r.sector for r in V.filter_scorecard(rows.withColumns({"data_status": F.lit("x"), "trend": F.lit("y")}), **parameters).collect())

    assert found(sector="off%") == ["Office"] and found(sector="_ffice") == ["Office"]
    assert found(sector="a\\b") == ["a\\b"] and found(sector="office\\") == []
    assert found(min_score="10") == ["a\\b"] and len(found(min_score="1_0")) == 3 and len(found(min_score="x", sector="null")) == 3


def test_only_one_whole_json_document_is_read(spark):
    from creditdrift.sources import landing as L

    # Damaged on purpose: text behind the document, single quotes, two documents, a cut one, no text.
    good = '{"facts": {"us-gaap": {}}}'
    bodies = [good, good + " x", good.replace('"', "'"), good + "," + good, good + good, good[:-4], "", None]
    day = dt.datetime(2026, 1, 1)
    docs = [(f"CIK{k:010d}.json", day, b) for k, b in enumerate(bodies)] + [("CIK0000000099.json\n", day, good)]
    df = spark.createDataFrame(docs, "file_name string, landed_at timestamp, body string")
    got = {r.file_name: r.reason for r in L.landed_doc_errors(df, df.limit(0)).collect()}
    assert got == {**{f"CIK{k:010d}.json": "unparsable" for k in range(1, 8)}, "CIK0000000099.json\n": "bad_name"}


def test_dates_need_eight_digits(spark):
    from creditdrift.functions import columns

    texts = ["2024-01-10", "2024-01-1 ", "2024-01-1T", "2024-1-010", "2024-02-30", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(columns.lenient_date("t")).collect()
    assert [r[0] for r in rows] == [dt.date(2024, 1, 10)] + [None] * 6
