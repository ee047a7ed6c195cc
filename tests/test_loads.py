"""Loads that continue from earlier ones, what they change, and rankings of the past."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import folder
from oracle import rows_equal

from creditdrift import schemas
from creditdrift.operators import staging as S
from creditdrift.plans import catchup as K
from creditdrift.plans import changes as C
from creditdrift.plans import snapshot as N
from creditdrift.plans.backtest import BACKTEST_COLUMNS, ranking_backtest
from creditdrift.plans.ingest import Landing, Stored, ingest_run, last_tables, load_companies, merge_facts
from creditdrift.plans.model import CreditModel
from creditdrift.sources import landing as L
from creditdrift.sources.tables import Warehouse, read_table


@pytest.fixture
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def inputs(spark, name="sf0.001"):
    src = folder(name)
    stored = Stored(*(read_table(spark, src, t) for t in ("companies", "facts", "filings")))
    return stored, Landing(*(read_table(spark, src, t) for t in ("ticker_map", "basket", "fact_docs", "submission_docs")))


def same(a, b):
    ok, message = rows_equal([tuple(r) for r in a.collect()], [tuple(r) for r in b.select(*a.columns).collect()])
    assert ok, message


# ------------------------------------------------------------------ landing


def test_only_valid_json_is_read(spark):
    good = '{"cik": 1, "facts": {}, "more": [1, "x"]}'
    bodies = [good, f" {good}\n", f"{good}] trailing", f"{good}}}", f"{good} {good}", f"{good},{good}", good[:-1], "", None, "[1]", "NaN"]
    bodies += [good.replace("1,", f"{word},", 1) for word in ("NaN", "Infinity", "-INF", "'1'", "01")]
    docs = spark.createDataFrame(list(enumerate(bodies)), "n int, body string")
    read = docs.where(L.json_document("body", schemas.facts_presence_doc())["facts"].isNotNull())
    assert sorted(r.n for r in read.collect()) == [0, 1]


# ----------------------------------------------------------------- catch up


def test_catch_up_resumes_at_the_first_unfinished_day(spark, wh, monkeypatch):
    stored, landing = inputs(spark, "odd")
    whole = K.catch_up(spark, stored, landing, Warehouse(spark, wh.root + "-whole")).collect()
    load, days = K.CatchUp.load, []

    def stop_at_third(self, day, *args):
        if len(days) == 2:
            raise RuntimeError("stopped")
        days.append(day)
        return load(self, day, *args)

    monkeypatch.setattr(K.CatchUp, "load", stop_at_third)
    with pytest.raises(RuntimeError, match="stopped"):
        K.catch_up(spark, stored, landing, wh)
    assert last_tables(spark, wh) is None
    resumed = []
    monkeypatch.setattr(K.CatchUp, "load", lambda self, day, *args: resumed.append(day) or load(self, day, *args))
    assert sorted(K.catch_up(spark, stored, landing, wh).collect()) == sorted(whole)
    assert resumed and not set(days) & set(resumed)

    # The tables are those of one daily load after another.
    facts, companies = stored.facts, load_companies(landing)
    for day in days + resumed:
        docs = landing.fact_docs.where(K.landing_date(F.col("landed_at")) == F.lit(day))
        facts = spark.read.parquet(wh.write(merge_facts(facts, Landing(None, None, docs, None), companies), f"expected-{day}"))
    after = last_tables(spark, wh)
    same(after.facts, facts)
    rows = {r.table_name: r.rows for r in whole if r.load_date == max(days + resumed)}
    assert rows == {"facts": after.facts.count(), "filings": after.filings.count()}

    again = K.catch_up(spark, stored, landing, wh).collect()
    assert {r.new_keys for r in again} == {0} and sum(r.replaced_keys for r in again) > 0
    assert {r.rows for r in again if r.table_name == "facts"} == {rows["facts"]}


# ----------------------------------------------------------------- backtest


def test_backtest_equals_a_build_of_what_was_known(spark, wh):
    stored, _ = inputs(spark)
    since = dt.date(2025, 2, 1)
    got = ranking_backtest(spark, stored.companies, stored.facts, stored.filings, since, warehouse=wh)
    dates = sorted({r.as_of for r in got.select("as_of").collect()})
    newest = dt.date.fromisoformat(stored.facts.agg(F.max("filed")).first()[0])
    assert dates[0] == dt.date(2025, 3, 31) and dates[-1] <= newest
    for as_of in (dates[0], dates[-1]):
        known = [stored.companies, stored.facts.where(F.col("filed") <= str(as_of)), stored.filings.where(F.col("filing_date") <= str(as_of))]
        want = CreditModel(spark, *known, warehouse=wh).stress_ranking.select("cik", "ticker", *BACKTEST_COLUMNS)
        same(want, got.where(F.col("as_of") == F.lit(as_of)))

    # Everything restated after a date leaves its ranking as it was.
    late = stored.facts.withColumns({"val": F.col("val") * 3, "filed": F.lit("2026-01-05"), "accn": F.concat("accn", F.lit("x"))})
    late = late.withColumn("fact_key", F.concat("fact_key", F.lit("x")))
    changed = ranking_backtest(spark, stored.companies, stored.facts.union(late), stored.filings, since, warehouse=wh)
    before = F.col("as_of") < F.lit(dt.date(2026, 1, 5))
    same(got.where(before), changed.where(before))


def test_backtest_without_facts_is_empty(spark, wh):
    stored, _ = inputs(spark)
    assert ranking_backtest(spark, stored.companies, stored.facts.limit(0), stored.filings, warehouse=wh).count() == 0


# ------------------------------------------------------------------ changes


def test_ranking_changes_of_made_up_companies(spark):
    schema = "cik long, ticker string, rank_status string, stress_score double, stress_rank long, is_stale boolean"
    old = [(1, "A", "ranked", 90.0, 1, False), (2, "B", "ranked", 50.0, 2, True), (3, "C", "not_current", None, None, True), (4, "D", "ranked", 1.0, 3, False)]
    new = [(1, "A", "ranked", 40.0, 3, True), (2, "B", "ranked", 95.0, 1, False), (4, "D2", "ranked", 60.0, 2, True), (5, "E", "not_current", None, None, False)]
    rows = C.compare_rankings(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect()
    got = {(r.cik, r.ticker): (r.change, r.old_rank, r.new_rank, r.places_up, r.gap_opened, r.gap_closed) for r in rows}
    assert got == {
        (1, "A"): ("stayed", 1, 3, -2, True, False),
        (2, "B"): ("stayed", 2, 1, 1, False, True),
        (3, "C"): ("left", None, None, None, False, False),
        (4, "D"): ("left", 3, None, None, False, False),
        (4, "D2"): ("entered", None, 2, None, True, False),
        (5, "E"): ("entered", None, None, None, False, False),
    }


def test_refresh_compares_with_the_published_ranking(spark, wh):
    stored, landing = inputs(spark)
    first, loaded, built = C.refresh_and_compare(spark, stored, landing, wh)
    assert {r.change for r in first.collect()} == {"entered"}  # nothing was published before
    wh.publish(built.model.written["stress_ranking"])
    again, _, _ = C.refresh_and_compare(spark, loaded.stored, landing, wh)
    assert {(r.change, r.places_up or 0, r.gap_opened, r.gap_closed) for r in again.collect()} == {("stayed", 0, False, False)}


# -------------------------------------------------------------- incremental


def test_only_touched_companies_are_recomputed(spark, wh, monkeypatch):
    stored, landing = inputs(spark, "sf0.01")
    built = CreditModel(spark, stored.companies, stored.facts, stored.filings, warehouse=wh).credit_metrics
    updated, touched = C.load_and_update(spark, stored, landing, built, wh)
    loaded = last_tables(spark, wh)
    same(updated, CreditModel(spark, loaded.companies, loaded.facts, loaded.filings, warehouse=wh).credit_metrics)
    companies = {r.cik for r in loaded.companies.collect()}
    assert 0 < touched.count() < len(companies | {r.cik for r in stored.companies.collect()})
    again, touched = C.load_and_update(spark, loaded, landing, updated, wh)
    assert touched.count() == 0
    same(again, updated)

    published = wh.latest_path("credit_metrics")
    monkeypatch.setattr(C, "updated_credit_metrics", lambda spark, metrics, *rest: metrics.withColumn("total_debt", F.col("total_debt") + 1))
    with pytest.raises(RuntimeError, match="differ"):
        C.load_and_update(spark, loaded, landing, updated, wh)
    assert wh.latest_path("credit_metrics") == published


# ------------------------------------------------------------------- report


def test_report_reads_the_snapshot_alone(spark, wh):
    stored, landing = inputs(spark)
    names = read_table(spark, folder("sf0.001"), "display_names")
    with pytest.raises(RuntimeError, match="no snapshot"):
        N.serve_report(spark, names, warehouse=wh)
    model = CreditModel(spark, stored.companies, stored.facts, stored.filings, warehouse=wh)
    N.export_snapshot(spark, model.stress_ranking, model.credit_metrics, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), warehouse=wh)
    before = {r.dataset: r.rows for r in N.serve_report(spark, names, warehouse=wh).collect()}
    ingest_run(spark, stored, landing, wh)
    assert {r.dataset: r.rows for r in N.serve_report(spark, names, warehouse=wh).collect()} == before
    path = wh.latest_path("snapshot")
    for name, df in N.report_datasets(N.read_snapshot(spark, wh), names).items():
        read = {f.removeprefix("file://") for f in df.inputFiles()}
        assert all(f.startswith((path, folder("sf0.001") + "/display_names", f"{wh.root}/report")) or "/report/" in f for f in read), name


def test_versions_of_a_figure_are_valid_one_after_the_other(spark, wh):
    """A figure filed, then restated twice on one day; the last accession number counts."""
    def fact(val, accn, filed):
        return (f"1|Assets||2022-12-31|{accn}", 1, "T1", "Assets", None, "2022-12-31", val, accn, None, None, "10-K", filed, None)

    from creditdrift.plans.backtest import DatedModel

    facts = spark.createDataFrame([fact(1.0, "a", "2023-02-01"), fact(2.0, "b", "2023-06-30"), fact(3.0, "c", "2023-06-30")], schemas.TABLES["facts"])
    dated = DatedModel(spark, facts, facts, facts, warehouse=wh, since=dt.date(2023, 1, 1), until=dt.date(2023, 9, 30))
    assert sorted((r.cik % 4096, r.val) for r in dated.latest_restatement.collect()) == [(0, 1.0), (1, 3.0), (2, 3.0)]
    assert set(S.STAGED_FACT_COLUMNS) == set(dated.latest_restatement.columns)


def test_copied_facts_are_not_moved(spark, wh):
    """Facts are copied for each quarter end after they were dealt out by company; nothing deals the copies out again."""
    from creditdrift.plans.backtest import DatedModel

    stored, _ = inputs(spark)
    dated = DatedModel(
        spark, stored.companies, stored.facts, stored.filings, warehouse=wh, since=dt.date(2024, 1, 1), until=dt.date(2024, 12, 31)
    )
    plan = dated.quarterly_metrics._jdf.queryExecution().executedPlan().toString()
    copied = plan.index("Generate explode")
    assert "Exchange" not in plan[:copied] and "Exchange hashpartitioning(company" in plan[copied:]
    assert {r.cik // 4096 for r in dated.credit_metrics.select("cik").collect()} <= {r.cik for r in stored.companies.collect()}
