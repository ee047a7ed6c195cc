"""Jobs that explain ratios and scores, and the archive of departed companies."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from conftest import folder

from creditdrift import jobs, schemas
from creditdrift.operators import periods as P
from creditdrift.operators.ratios import ratio_blockers
from creditdrift.operators.serving import risk_headroom
from creditdrift.plans import retire as E
from creditdrift.plans.backtest import ranking_backtest
from creditdrift.plans.ingest import Landing, Stored, last_tables
from creditdrift.plans.model import CreditModel
from creditdrift.sources.tables import Warehouse, read_table

D = dt.date


# ------------------------------------------------------------- annual figures


def test_a_restated_quarter_leaves_a_difference(spark):
    def flow(concept, start, end, val):
        return (1, concept, start, end, (end - start).days + 1, float(val))

    ends = [(D(2024, 1, 1), D(2024, 3, 31)), (D(2024, 4, 1), D(2024, 6, 30)), (D(2024, 7, 1), D(2024, 9, 30)), (D(2024, 10, 1), D(2024, 12, 31))]
    rows = [flow("Revenues", D(2024, 1, 1), D(2024, 12, 31), 460), flow("NetIncomeLoss", D(2024, 1, 1), D(2024, 12, 31), 460)]
    rows += [flow("Revenues", *period, val) for period, val in zip(ends, (100, 110, 120, 130))]
    rows += [flow("NetIncomeLoss", *period, val) for period, val in zip(ends, (100, 115, 120, 130))]
    rows += [flow("ProfitLoss", D(2023, 1, 1), D(2023, 12, 31), 7)]
    flows = spark.createDataFrame(rows, "cik long, concept string, period_start date, period_end date, duration_days long, val double")
    got = {r.concept: tuple(r)[4:] for r in P.annual_reconciliation(flows, P.discrete_quarters(flows)).collect()}
    assert got == {"NetIncomeLoss": (460.0, 4, 465.0, -5.0), "ProfitLoss": (7.0, 0, None, None)}


# ------------------------------------------------------------------- headroom


def test_headroom_of_made_up_companies(spark):
    schema = "cik long, ticker string, rank_status string, latest_debt_to_ebitda double, latest_interest_coverage double, leverage_slope_per_yr double, coverage_slope_per_yr double"
    ranking = spark.createDataFrame(
        [
            (1, "A", "ranked", 6.0, 5.0, 0.5, -0.5),
            (2, "B", "ranked", 4.0, 4.0, -1.0, -0.5),
            (3, "C", "ranked", 10.0, 5.0, 1.0, 1.0),
            (4, "D", "ranked", 4.0, 5.0, 0.0, 0.0),
            (5, "E", "not_current", 4.0, 5.0, 0.0, 0.0),
        ],
        schema,
    )
    got = {r.ticker: tuple(r)[2:] for r in risk_headroom(ranking).collect()}
    assert got == {
        "A": (0.25, "leverage", 4.0),
        "B": (0.375, "coverage", 3.0),
        "C": (-0.25, "leverage", 0.0),
        "D": (0.5, "leverage", None),
    }


# ------------------------------------------------------------------- blockers


def test_blockers_of_made_up_companies(spark):
    schema = "quarter_id string, cik long, period_end date, total_debt double, depreciation_amortization double, ebitda double, interest_expense double"
    ends = [D(2024, 3, 31), D(2024, 6, 30), D(2024, 9, 30), D(2024, 12, 31)]

    def company(cik, *changes):
        rows = [[None, cik, end, 50.0, 1.0, 10.0, 2.0] for end in ends]
        for quarter, column, value in changes:
            rows[quarter][column] = value
        return rows

    rows = company(1) + company(2, (3, 3, None), (0, 4, None), (0, 5, None)) + company(3, (1, 5, None), (2, 6, None))
    rows += company(4, *((k, 5, -1.0) for k in range(4)), *((k, 6, 0.0) for k in range(4))) + company(5)[:1]
    metrics = spark.createDataFrame([tuple(r) for r in rows], schema)
    companies = spark.createDataFrame([(k, f"T{k}") for k in range(1, 7)], "cik long, ticker string")
    got = {(r.cik, r.blocker): r.last_period for r in ratio_blockers(metrics, companies).collect()}
    assert got == {
        (2, "debt"): ends[2], (2, "depreciation"): ends[3],
        (3, "income"): ends[3], (3, "interest"): ends[3],
        (4, "loss"): None, (4, "no_interest"): None,
        (5, "few_quarters"): None,  # its quarter is 275 days old, which is not outdated
        (6, "no_quarters"): None,
    }


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_companies_without_blockers_have_current_ratios(spark, name):
    src = folder(name)
    blocked = {(r.cik, r.ticker) for r in jobs.ratio_blockers(spark, src).collect()}
    fct = jobs.credit_metrics(spark, src)
    newest = fct.agg(F.max("period_end")).first()[0]
    latest = fct.groupBy("cik", "ticker").agg(F.max_by(F.struct("debt_to_ebitda", "interest_coverage", "period_end"), "period_end").alias("q"))
    current = {
        (r.cik, r.ticker)
        for r in latest.collect()
        if None not in (r.q.debt_to_ebitda, r.q.interest_coverage) and (newest - r.q.period_end).days <= 280
    }
    companies = {(r.cik, r.ticker) for r in jobs.stage_companies(spark, src).collect()}
    assert companies - blocked == current & companies


# -------------------------------------------------------------------- sources


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_sources_add_up_to_the_metrics(spark, name):
    src = folder(name)
    rows = jobs.figure_sources(spark, src).collect()
    assert len({(r.quarter_id, r.metric, r.fact_id) for r in rows}) == len(rows)
    sums = defaultdict(float)
    for r in rows:
        assert r.amount in (r.val, -r.val) and r.val != 0
        sums[r.quarter_id, r.metric] += r.amount
    seen = set()
    for q in jobs.quarterly_metrics(spark, src).collect():
        for metric in ("total_debt", "ebitda", "interest_expense"):
            if q[metric] is not None:
                seen.add((q.quarter_id, metric))
                assert abs(sums.get((q.quarter_id, metric), 0.0) - q[metric]) < 0.01, (q, metric)
    assert set(sums) <= seen and any(r.amount == -r.val for r in rows)


def test_carried_notes_and_differences_point_to_their_figures(spark):
    def fact(concept, start, end, val, accn="a"):
        return (f"1|{concept}|{start}|{end}|{accn}", 1, "T", concept, start, end, float(val), accn, None, None, "10-Q", "2024-11-01", None)

    facts = spark.createDataFrame(
        [
            fact("Assets", None, "2024-06-30", 1000),
            fact("SeniorNotes", None, "2024-03-31", 300),
            fact("LineOfCredit", None, "2024-06-30", 50),
            fact("UnsecuredDebt", None, "2024-06-30", -5),
            fact("InterestExpense", "2024-01-01", "2024-03-31", 10),
            fact("InterestExpense", "2024-01-01", "2024-06-30", 25),
            fact("ProfitLoss", "2024-04-01", "2024-06-30", 40),
            fact("Depreciation", "2024-04-01", "2024-06-30", 8),
            fact("GainLossOnSaleOfProperties", "2024-04-01", "2024-06-30", 3),
            fact("GainLossOnDispositionOfAssets", "2024-04-01", "2024-06-30", -4),
            fact("AssetImpairmentCharges", "2024-04-01", "2024-06-30", 0),
        ],
        schemas.TABLES["facts"],
    )
    model = CreditModel(spark, None, facts, None, materialise=False)
    traced = P.traced_quarters(model.flow_facts)
    rows = jobs.G.figure_sources(model.quarterly_metrics, model.latest_restatement, model.balance_facts, traced).collect()
    got = {(r.metric, r.concept, r.fact_id[-10:]): r.amount for r in rows}
    interest = {("InterestExpense", "2024-06-30"): 25.0, ("InterestExpense", "2024-03-31"): -10.0}
    assert got == {
        ("total_debt", "SeniorNotes", "2024-03-31"): 300.0,
        ("total_debt", "LineOfCredit", "2024-06-30"): 50.0,
        **{(metric, *k): v for metric in ("ebitda", "interest_expense") for k, v in interest.items()},
        ("ebitda", "ProfitLoss", "2024-06-30"): 40.0,
        ("ebitda", "Depreciation", "2024-06-30"): 8.0,
        ("ebitda", "GainLossOnDispositionOfAssets", "2024-06-30"): 4.0,
    }


# ------------------------------------------------------------------ foresight


def test_foresight_follows_companies_for_a_year(spark):
    src = folder("sf0.001")
    facts = read_table(spark, src, "facts")
    first, last = (D.fromisoformat(x) for x in facts.agg(F.min("filed"), F.max("filed")).first())
    past = ranking_backtest(spark, read_table(spark, src, "companies"), facts, read_table(spark, src, "filings"), first)
    ranked = {(r.as_of, r.cik, r.ticker): r for r in past.where("rank_status = 'ranked'").collect()}

    def high(r):
        return r.latest_debt_to_ebitda >= 8 or r.latest_interest_coverage < 2.5

    bands = defaultdict(list)
    for (as_of, *who), r in ranked.items():
        later = as_of.replace(year=as_of.year + 1)
        if later <= last:
            band = max(b for b in (0, 50, 70, 85) if b <= r.stress_score)
            bands[as_of, band].append((r, ranked.get((later, *who))))
    want = {}
    for group, pairs in bands.items():
        both = [(a, b) for a, b in pairs if b]
        calm = [b for a, b in both if not high(a)]
        changes = [[b[c] - a[c] for a, b in both] for c in ("latest_debt_to_ebitda", "latest_interest_coverage")]
        want[group] = (len(pairs), len(both), len(calm), sum(map(high, calm)), *(pytest.approx(median(x)) if x else None for x in changes))
    got = {(r.as_of, r.min_score): tuple(r)[2:] for r in jobs.score_foresight(spark, src).collect()}
    assert got == want and any(w[1] for w in want.values())


# -------------------------------------------------------------------- archive


def test_departed_companies_move_out_and_back(spark, tmp_path):
    src, wh = folder("sf0.001"), Warehouse(spark, str(tmp_path))
    stored = Stored(*(read_table(spark, src, t) for t in ("companies", "facts", "filings")))
    leaver = stored.facts.join(stored.companies, "cik", "left_semi").groupBy("cik").count().orderBy("count").first().cik
    left = Stored(stored.companies.where(F.col("cik") != leaver), stored.facts, stored.filings)
    departed, kept = E.move_departed(spark, left, wh)
    known = {r.cik for r in left.companies.collect()}
    rows = {name: [r.asDict() for r in getattr(left, name).collect()] for name in E.KEYS}
    want = {r["cik"] for name in E.KEYS for r in rows[name]} - known
    got = {r.cik: r for r in departed.collect()}
    assert set(got) == want and leaver in want
    filed = [r["filing_date"] for r in rows["filings"] if r["cik"] == leaver]
    assert (got[leaver].filings_moved, str(got[leaver].last_filed)) == (len(filed), max(filed))
    for name, key in E.KEYS.items():
        stay, away = (sorted(r[0] for r in df.select(key).collect()) for df in (getattr(kept, name), E.archived_tables(spark, wh)[name]))
        assert stay == sorted(r[key] for r in rows[name] if r["cik"] in known)
        assert away == sorted(r[key] for r in rows[name] if r["cik"] not in known)

    again, same = E.move_departed(spark, last_tables(spark, wh), wh)
    assert again.isEmpty() and same.facts.count() == kept.facts.count()

    # The company returns, and one of its archived filings is loaded anew.
    anew = stored.filings.where(F.col("cik") == leaver).limit(1).withColumn("form", F.lit("10-K/A"))
    back = Stored(stored.companies, kept.facts, kept.filings.unionByName(anew.select(*kept.filings.columns)))
    nobody, whole = E.move_departed(spark, back, wh)
    mine = whole.filings.where(F.col("cik") == leaver)
    assert nobody.isEmpty() and mine.count() == len(filed) and mine.where("form = '10-K/A'").count() >= 1
    assert whole.facts.where(F.col("cik") == leaver).count() == got[leaver].facts_moved
    assert E.archived_tables(spark, wh)["facts"].where(F.col("cik") == leaver).isEmpty()


def test_retiring_lets_the_build_publish(spark, tmp_path):
    src, wh = folder("sf0.001"), Warehouse(spark, str(tmp_path))
    stored = Stored(*(read_table(spark, src, t) for t in ("companies", "facts", "filings")))
    landing = Landing(*(read_table(spark, src, t) for t in ("ticker_map", "basket", "fact_docs", "submission_docs")))
    leaver = stored.facts.join(stored.companies.join(landing.basket, "ticker").select("cik"), "cik", "left_semi").first().cik
    landing.basket = landing.basket.join(stored.companies.where(F.col("cik") == leaver), "ticker", "left_anti")
    departed, built = E.retire_companies(spark, stored, landing, wh)
    assert leaver in {r.cik for r in departed.collect()}
    related = built.report.where("check_name like '%relationships%'")
    assert not related.isEmpty() and related.where("not passed").isEmpty()
    again, _ = E.retire_companies(spark, stored, landing, wh)
    assert again.isEmpty()
