"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

Every function reads the tables it needs from `folder` (one `<name>.parquet`
per table), runs the operators, and returns the result as a DataFrame.
Jobs that publish tables write them under the session's warehouse root (see
`creditdrift.sources.tables`).
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditdrift.config import DEFAULTS
from creditdrift.operators import lineage as G
from creditdrift.operators import metrics as M
from creditdrift.operators import periods as P
from creditdrift.operators import quality as Q
from creditdrift.operators import ranking as R
from creditdrift.operators import ratios as X
from creditdrift.operators import serving as V
from creditdrift.operators import staging as S
from creditdrift.plans import backtest as K
from creditdrift.plans import build as B
from creditdrift.plans import changes as C
from creditdrift.plans import ingest as I
from creditdrift.plans import retire as E
from creditdrift.plans import snapshot as N
from creditdrift.plans.catchup import catch_up
from creditdrift.plans.model import CreditModel, MetricsModel
from creditdrift.sources import landing as L
from creditdrift.sources import merge as U
from creditdrift.sources.tables import Warehouse, new_version, read_table, replace_table, warehouse_root
from creditdrift.streaming import landing as ST

# The export time a snapshot job stamps when none is given.
DEFAULT_EXPORTED_AT = _dt.datetime(2027, 1, 9, tzinfo=_dt.timezone.utc)


def _model(spark: SparkSession, folder: str, materialise: bool = False) -> CreditModel:
    return CreditModel.from_folder(spark, folder, materialise=materialise)


def _landing(spark: SparkSession, folder: str) -> I.Landing:
    return I.Landing(
        read_table(spark, folder, "ticker_map"),
        read_table(spark, folder, "basket"),
        read_table(spark, folder, "fact_docs"),
        read_table(spark, folder, "submission_docs"),
    )


def _stored(spark: SparkSession, folder: str) -> I.Stored:
    return I.Stored(
        read_table(spark, folder, "companies"),
        read_table(spark, folder, "facts"),
        read_table(spark, folder, "filings"),
    )


def _own_warehouse(spark: SparkSession) -> Warehouse:
    """A warehouse for one run, so that a job over a folder starts from its tables and not from what others published."""
    return Warehouse(spark, f"{warehouse_root(spark).rstrip('/')}/runs/{new_version()}")


# ------------------------------------------------------------------ load


def read_ticker_map(spark: SparkSession, folder: str) -> DataFrame:
    return L.read_ticker_map(read_table(spark, folder, "ticker_map"))


def resolve_universe(spark: SparkSession, folder: str) -> DataFrame:
    return L.resolve_universe(read_table(spark, folder, "ticker_map"), read_table(spark, folder, "basket"))


def unresolved_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return L.unresolved_tickers(read_table(spark, folder, "ticker_map"), read_table(spark, folder, "basket"))


def load_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the companies table with today's resolved basket; warn about unresolved tickers."""
    landing = _landing(spark, folder)
    L.warn_unresolved(L.unresolved_tickers(landing.ticker_map, landing.basket))
    return replace_table(spark, I.load_companies(landing), "companies")


def flatten_facts(spark: SparkSession, folder: str) -> DataFrame:
    return L.flatten_facts(read_table(spark, folder, "fact_docs"), read_table(spark, folder, "companies"))


def flatten_filings(spark: SparkSession, folder: str) -> DataFrame:
    return L.flatten_filings(read_table(spark, folder, "submission_docs"), read_table(spark, folder, "companies"))


def merge_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert today's fact landing into facts, publish the merged table whole, record unusable files."""
    landing = _landing(spark, folder)
    companies = read_table(spark, folder, "companies")
    wh = Warehouse(spark)
    wh.write_published(L.landed_doc_errors(landing.fact_docs, landing.submission_docs), "landed_doc_errors")
    return wh.write_published(I.merge_facts(read_table(spark, folder, "facts"), landing, companies), "facts")


def merge_filings(spark: SparkSession, folder: str) -> DataFrame:
    landing = _landing(spark, folder)
    companies = read_table(spark, folder, "companies")
    return Warehouse(spark).write_published(
        I.merge_filings(read_table(spark, folder, "filings"), landing, companies), "filings"
    )


def landed_doc_errors(spark: SparkSession, folder: str) -> DataFrame:
    return L.landed_doc_errors(read_table(spark, folder, "fact_docs"), read_table(spark, folder, "submission_docs"))


def ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    return I.ingest_run(spark, _stored(spark, folder), _landing(spark, folder)).report


def catch_up_loads(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load a landing of several days, a day at a time.

    Name a `warehouse` to continue from what the last run published there, or
    to resume a run that was stopped; without one, the tables of `folder` are
    the start.
    """
    return catch_up(spark, _stored(spark, folder), _landing(spark, folder), warehouse or _own_warehouse(spark))


def subset_entities(spark: SparkSession, folder: str, tickers: DataFrame | None = None) -> DataFrame:
    """Cut companies, facts and filings to a ticker list (default: the configured basket)."""
    wanted = tickers if tickers is not None else read_table(spark, folder, "basket").select("ticker")
    wh = Warehouse(spark)
    parts = []
    for name, df in _stored(spark, folder).__dict__.items():
        cut = wh.write_published(U.subset_by_tickers(df, wanted), f"subset/{name}")
        parts.append(cut.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ----------------------------------------------------------------- build


def daily_build(spark: SparkSession, folder: str) -> DataFrame:
    stored = _stored(spark, folder)
    return B.daily_build(spark, stored.companies, stored.facts, stored.filings).ranking


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    _, built = B.daily_refresh(spark, _stored(spark, folder), _landing(spark, folder))
    return built.ranking


def ingest_then_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Today's load, then credit metrics updated for the companies it touched and checked against a full rebuild."""
    wh, stored = _own_warehouse(spark), _stored(spark, folder)
    built = MetricsModel(spark, stored.companies, stored.facts, stored.filings, warehouse=wh).credit_metrics
    return C.load_and_update(spark, stored, _landing(spark, folder), built, wh)[0]


def ranking_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the ranking of the stored tables, refresh with today's landing, and compare the two."""
    wh, stored = _own_warehouse(spark), _stored(spark, folder)
    model = CreditModel(spark, stored.companies, stored.facts, stored.filings, warehouse=wh)
    model.stress_ranking  # writes it
    wh.publish(model.written["stress_ranking"])
    return C.refresh_and_compare(spark, stored, _landing(spark, folder), wh)[0]


def ranking_backtest(spark: SparkSession, folder: str, since: _dt.date = _dt.date.fromisoformat(DEFAULTS.export_since)) -> DataFrame:
    """The ranking as it stood at each quarter end since `since`."""
    stored = _stored(spark, folder)
    return K.ranking_backtest(spark, stored.companies, stored.facts, stored.filings, since)


def score_foresight(spark: SparkSession, folder: str) -> DataFrame:
    """How the companies of each score band stood one year later."""
    stored = _stored(spark, folder)
    return K.score_foresight(spark, stored.companies, stored.facts, stored.filings)


def retire_companies(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load today's landing, archive companies that left the basket, and build from the rest.

    Name a `warehouse` to continue from what the last run published there.
    """
    return E.retire_companies(spark, _stored(spark, folder), _landing(spark, folder), warehouse or _own_warehouse(spark))[0]


def incremental_credit_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Credit metrics after today's fact landing, rebuilding only the companies it changed."""
    model = _model(spark, folder, materialise=True)
    return B.incremental_credit_metrics(
        spark,
        model.credit_metrics,
        model.facts,
        model.companies,
        model.filings,
        read_table(spark, folder, "fact_docs"),
    )


def _stream_prefix(source: str) -> str:
    return "stream/" + hashlib.sha1(source.encode()).hexdigest()[:12]


def stream_fact_landing(spark: SparkSession, folder: str) -> DataFrame:
    source = f"{folder.rstrip('/')}/fact_docs.parquet*"
    return ST.stream_fact_landing(
        spark, source, read_table(spark, folder, "facts"), read_table(spark, folder, "companies"),
        prefix=_stream_prefix(source), base_path=folder,
    )


def stream_filing_landing(spark: SparkSession, folder: str) -> DataFrame:
    source = f"{folder.rstrip('/')}/submission_docs.parquet*"
    return ST.stream_filing_landing(
        spark, source, read_table(spark, folder, "filings"), read_table(spark, folder, "companies"),
        prefix=_stream_prefix(source), base_path=folder,
    )


# --------------------------------------------------------------- staging


def stage_companies(spark: SparkSession, folder: str) -> DataFrame:
    return S.stage_companies(read_table(spark, folder, "companies"))


def stage_filings(spark: SparkSession, folder: str) -> DataFrame:
    return S.stage_filings(read_table(spark, folder, "filings"))


def type_facts(spark: SparkSession, folder: str) -> DataFrame:
    return S.type_facts(read_table(spark, folder, "facts"))


def latest_restatement(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).latest_restatement


def restatement_log(spark: SparkSession, folder: str) -> DataFrame:
    return S.restatement_log(read_table(spark, folder, "facts"))


def balance_facts(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).balance_facts


def flow_facts(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).flow_facts


def bucket_duration(spark: SparkSession, folder: str) -> DataFrame:
    return P.bucket_duration(_model(spark, folder).flow_facts)


def direct_quarters(spark: SparkSession, folder: str) -> DataFrame:
    return P.direct_quarters(P.bucket_duration(_model(spark, folder).flow_facts))


def ytd_difference(spark: SparkSession, folder: str) -> DataFrame:
    return P.ytd_difference(P.bucket_duration(_model(spark, folder).flow_facts))


def discrete_quarters(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder, materialise=True).discrete_quarters


def annual_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve-month figures that their four quarters do not add up to."""
    model = _model(spark, folder, materialise=True)
    return P.annual_reconciliation(model.flow_facts, model.discrete_quarters)


# --------------------------------------------------------------- metrics


def period_spine(spark: SparkSession, folder: str) -> DataFrame:
    return M.period_spine(_model(spark, folder).balance_facts)


def pivot_balances(spark: SparkSession, folder: str) -> DataFrame:
    return M.pivot_balances(_model(spark, folder).balance_facts)


def carry_forward_senior_notes(spark: SparkSession, folder: str) -> DataFrame:
    return M.carry_forward_senior_notes(M.pivot_balances(_model(spark, folder).balance_facts))


def debt_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return M.debt_candidates(M.pivot_balances(_model(spark, folder).balance_facts))


def largest_debt(spark: SparkSession, folder: str) -> DataFrame:
    return M.largest_debt(M.pivot_balances(_model(spark, folder).balance_facts))


def total_debt(spark: SparkSession, folder: str) -> DataFrame:
    return M.total_debt(_model(spark, folder).balance_facts)


def pivot_flows(spark: SparkSession, folder: str) -> DataFrame:
    return M.pivot_flows(_model(spark, folder).discrete_quarters)


def tag_fallback(spark: SparkSession, folder: str) -> DataFrame:
    return M.tag_fallback(_model(spark, folder).discrete_quarters)


def largest_impairment(spark: SparkSession, folder: str) -> DataFrame:
    return M.largest_impairment(_model(spark, folder).discrete_quarters)


def dominant_gain(spark: SparkSession, folder: str) -> DataFrame:
    return M.dominant_gain(_model(spark, folder).discrete_quarters)


def derive_ebitda(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).quarterly_metrics.select("cik", "period_end", "ebitda", "ebitda_method")


def quarterly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).quarterly_metrics


def trailing_sums(spark: SparkSession, folder: str) -> DataFrame:
    return X.trailing_sums(_model(spark, folder).quarterly_metrics)


def credit_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return X.credit_ratios(_model(spark, folder).quarterly_metrics)


def credit_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder, materialise=True).credit_metrics


def figure_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The filed figures behind every quarter's debt, EBITDA and interest."""
    model = _model(spark, folder, materialise=True)
    return G.figure_sources(
        model.quarterly_metrics, model.latest_restatement, model.balance_facts, P.traced_quarters(model.flow_facts)
    )


def ratio_blockers(spark: SparkSession, folder: str) -> DataFrame:
    """Why companies have no current ratios."""
    model = _model(spark, folder, materialise=True)
    return X.ratio_blockers(model.quarterly_metrics, model.stage_companies)


def sector_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    return X.sector_benchmarks(_model(spark, folder, materialise=True).credit_metrics)


# --------------------------------------------------------------- ranking


def recent_usable(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).recent_usable


def trend_slopes(spark: SparkSession, folder: str) -> DataFrame:
    return R.trend_slopes(_model(spark, folder).recent_usable)


def window_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    return R.window_endpoints(_model(spark, folder).recent_usable)


def latest_periods(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return R.latest_periods(m.stage_filings, m.quarterly_metrics)


def _inputs(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder, materialise=True).ranking_inputs


def freshness_flags(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).select(
        "cik", "ticker", "latest_period", "latest_filed_period", "latest_facts_period",
        "is_sec_lag", "has_metric_gap", "is_stale", "days_behind_filings",
    )


def eligibility(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).select("cik", "ticker", "is_current", "has_enough_history")


def drift_flag(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).select("cik", "ticker", "drifting_toward_stress")


def rank_status(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).select("cik", "ticker", "rank_status")


def stress_score(spark: SparkSession, folder: str) -> DataFrame:
    return R.with_stress_scores(_inputs(spark, folder)).select("cik", "ticker", "stress_score")


def stress_rank(spark: SparkSession, folder: str) -> DataFrame:
    return R.with_stress_scores(_inputs(spark, folder)).select("cik", "ticker", "stress_rank")


def stress_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship ranking, written and published as a whole."""
    model = _model(spark, folder, materialise=True)
    ranking = model.stress_ranking
    model.warehouse.publish(model.written["stress_ranking"])
    return ranking


def approx_stress_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ranking table with sketched percent ranks, for very large company sets."""
    return R.approx_stress_scores(_inputs(spark, folder)).select(*R.RANKING_COLUMNS)


def approx_stress_score(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_stress_scores(_inputs(spark, folder)).select("cik", "ticker", "stress_score", "stress_rank")


# ---------------------------------------------------------------- checks


def _checked_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return B.build_tables(_model(spark, folder, materialise=True))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_unique(_checked_tables(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_not_null(_checked_tables(spark, folder))


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_relationships(_checked_tables(spark, folder))


def check_accepted_derivation(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_accepted_derivation(_model(spark, folder).discrete_quarters)


def check_negative_debt(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_negative_debt(_model(spark, folder).credit_metrics)


def monitor_ratio_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return Q.monitor_ratio_bounds(_model(spark, folder).credit_metrics)


def monitor_debt_plausibility(spark: SparkSession, folder: str) -> DataFrame:
    return Q.monitor_debt_plausibility(_model(spark, folder).credit_metrics)


def monitor_debt_method(spark: SparkSession, folder: str) -> DataFrame:
    return Q.monitor_debt_method(_model(spark, folder).credit_metrics)


def _ranking(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder, materialise=True).stress_ranking


def monitor_staleness(spark: SparkSession, folder: str) -> DataFrame:
    return Q.monitor_staleness(_ranking(spark, folder))


def freshness_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.freshness_report(_ranking(spark, folder))


def freshness_totals(spark: SparkSession, folder: str) -> DataFrame:
    return Q.freshness_totals(_ranking(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.quality_report(spark, _checked_tables(spark, folder))


#: The tables of a second warehouse that take the place of the built ones.
DAMAGED_TABLES = {
    "stage_companies": "damaged_companies",
    "latest_restatement": "damaged_facts",
    "stage_filings": "damaged_filings",
    "discrete_quarters": "damaged_flows",
    "quarterly_metrics": "damaged_quarters",
    "credit_metrics": "damaged_metrics",
    "stress_ranking": "damaged_ranking",
}


def quality_report_on_damaged_copy(spark: SparkSession, folder: str) -> DataFrame:
    """All checks on the tables that a faulty run left; none of them is published while a blocking check fails."""
    tables = {name: spark.read.parquet(f"{folder}/{source}.parquet") for name, source in DAMAGED_TABLES.items()}
    return B.publish_checked(spark, tables, later=("period_end", "row_no"))


# ---------------------------------------------------------------- serving


def export_snapshot(spark: SparkSession, folder: str, since: str = DEFAULTS.export_since) -> DataFrame:
    model = _model(spark, folder, materialise=True)
    return N.export_snapshot(spark, model.stress_ranking, model.credit_metrics, DEFAULT_EXPORTED_AT, since).history


def snapshot_meta(spark: SparkSession, folder: str, exported_at: _dt.datetime = DEFAULT_EXPORTED_AT) -> DataFrame:
    model = _model(spark, folder, materialise=True)
    return N.snapshot_meta(model.stress_ranking, N.metric_history(model.credit_metrics), exported_at)


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    return V.display_labels(_ranking(spark, folder), read_table(spark, folder, "display_names"))


def display_labels(spark: SparkSession, folder: str) -> DataFrame:
    return _labelled(spark, folder)


def risk_level(spark: SparkSession, folder: str) -> DataFrame:
    return V.with_risk_level(_ranking(spark, folder)).select("cik", "ticker", "risk_level")


def risk_headroom(spark: SparkSession, folder: str) -> DataFrame:
    """How far ranked companies are from the High risk level."""
    return V.risk_headroom(_ranking(spark, folder))


def status_labels(spark: SparkSession, folder: str) -> DataFrame:
    return V.with_status_labels(_ranking(spark, folder)).select("cik", "ticker", "trend", "data_status", "reason")


def scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return V.scorecard(_labelled(spark, folder))


def filter_scorecard(spark: SparkSession, folder: str, sector=None, data_status=None, trend=None, min_score=None) -> DataFrame:
    return V.filter_scorecard(scorecard(spark, folder), sector, data_status, trend, min_score)


def summary_counts(spark: SparkSession, folder: str) -> DataFrame:
    return V.summary_counts(filter_scorecard(spark, folder))


def ranking_table(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    return V.ranking_table(filter_scorecard(spark, folder), limit)


def change_scatter(spark: SparkSession, folder: str) -> DataFrame:
    return V.change_scatter(filter_scorecard(spark, folder))


def sector_options(spark: SparkSession, folder: str) -> DataFrame:
    return V.sector_options(_labelled(spark, folder))


def company_options(spark: SparkSession, folder: str) -> DataFrame:
    return V.company_options(_labelled(spark, folder))


def company_history(spark: SparkSession, folder: str, ticker: str | None = None) -> DataFrame:
    """Ratio history of one ticker (default: the best-ranked company, ties by ticker)."""
    model = _model(spark, folder, materialise=True)
    history = N.metric_history(model.credit_metrics)
    if ticker is not None:
        return V.company_history(history, ticker)
    order = F.struct(F.col("stress_rank").isNull(), F.col("stress_rank"), F.col("ticker"))
    top = model.stress_ranking.agg(F.min_by("ticker", order).alias("ticker"))
    return (
        history.join(F.broadcast(top), "ticker", "left_semi")
        .where(F.col("debt_to_ebitda").isNotNull())
        .select("period_end", "debt_to_ebitda", "interest_coverage")
        .orderBy("period_end")
    )


def data_status_report(spark: SparkSession, folder: str) -> DataFrame:
    return V.data_status_report(scorecard(spark, folder))


def report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Export a snapshot, then refresh every report dataset from it."""
    model = _model(spark, folder, materialise=True)
    snap = N.export_snapshot(spark, model.stress_ranking, model.credit_metrics, DEFAULT_EXPORTED_AT)
    return N.report_refresh(spark, snap, read_table(spark, folder, "display_names"))


def report_from_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Export a snapshot, load newer data without a new export, and make the report from the snapshot."""
    wh, stored = _own_warehouse(spark), _stored(spark, folder)
    model = CreditModel(spark, stored.companies, stored.facts, stored.filings, warehouse=wh)
    N.export_snapshot(spark, model.stress_ranking, model.credit_metrics, DEFAULT_EXPORTED_AT, warehouse=wh)
    I.ingest_run(spark, stored, _landing(spark, folder), wh)
    report = N.serve_report(spark, read_table(spark, folder, "display_names"), warehouse=wh)
    return report.where(F.col("dataset") != "snapshot_meta").select("dataset", "rows")
