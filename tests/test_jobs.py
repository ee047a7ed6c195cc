"""Properties of the load, build and stream jobs on the small input folders."""

from __future__ import annotations

import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import folder
from oracle import rows_equal

from creditdrift import jobs
from creditdrift.plans import build as B
from creditdrift.plans import ingest as I
from creditdrift.plans.model import CreditModel
from creditdrift.sources import landing as L
from creditdrift.sources.tables import Warehouse, read_table
from creditdrift.streaming.landing import FACTS_TARGET, FILINGS_TARGET, LandingStream


def _same(a, b):
    ok, msg = rows_equal([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])
    assert ok, msg


def _fresh_warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))


def _split_landing(src: str, table: str, seed: int, parts: int) -> str:
    """Write each landed document of `table` as its own file, in a shuffled arrival order."""
    rows = pq.read_table(os.path.join(src, f"{table}.parquet")).to_pylist()
    random.Random(seed).shuffle(rows)
    out = tempfile.mkdtemp(prefix="landing-")
    size = max(1, -(-len(rows) // parts))
    import pyarrow as pa

    for i in range(0, len(rows), size):
        chunk = pa.Table.from_pylist(rows[i : i + size], schema=pq.read_schema(os.path.join(src, f"{table}.parquet")))
        pq.write_table(chunk, os.path.join(out, f"part-{i:05d}.parquet"))
    return out


@pytest.mark.parametrize("seed,parts", [(1, 3), (7, 100)])
def test_fact_stream_equals_one_batch_upsert(spark, seed, parts):
    src = folder("odd")
    landing = _split_landing(src, "fact_docs", seed, parts)
    stream = LandingStream(
        spark, FACTS_TARGET, read_table(spark, src, "facts"), read_table(spark, src, "companies"), _fresh_warehouse(spark)
    )
    got = stream.run(landing)
    _same(got, jobs.merge_facts(spark, src))
    docs = read_table(spark, src, "fact_docs")
    _same(stream.unused(), L.landed_doc_errors(docs, docs.limit(0)))


def test_filing_stream_restart_neither_loses_nor_repeats(spark):
    src = folder("odd")
    landing = _split_landing(src, "submission_docs", 3, 100)
    files = sorted(os.listdir(landing))
    held = tempfile.mkdtemp(prefix="held-")
    for f in files[len(files) // 2 :]:
        os.rename(os.path.join(landing, f), os.path.join(held, f))
    wh = _fresh_warehouse(spark)

    def stream():
        return LandingStream(spark, FILINGS_TARGET, read_table(spark, src, "filings"), read_table(spark, src, "companies"), wh)

    stream().run(landing)
    for f in os.listdir(held):
        os.rename(os.path.join(held, f), os.path.join(landing, f))
    got = stream().run(landing)
    _same(got, jobs.merge_filings(spark, src))


def test_load_twice_adds_no_keys(spark):
    src = folder("sf0.01")
    wh = _fresh_warehouse(spark)
    landing = I.Landing(*(read_table(spark, src, t) for t in ("ticker_map", "basket", "fact_docs", "submission_docs")))
    first = I.ingest_run(spark, I.Stored(*(read_table(spark, src, t) for t in ("companies", "facts", "filings"))), landing, wh)
    again = I.ingest_run(spark, I.Stored(first.companies, first.facts, first.filings), landing, wh)
    report = {r.table_name: (r.rows, r.new_keys) for r in again.report.collect()}
    before = {r.table_name: r.rows for r in first.report.collect()}
    assert all(report[t] == (before[t], 0) for t in ("companies", "facts", "filings"))
    _same(again.facts, first.facts)


def test_flattened_facts_have_unique_keys_and_known_forms(spark):
    src = folder("odd")
    flat = jobs.flatten_facts(spark, src)
    assert flat.count() == flat.select("fact_key").distinct().count()
    assert flat.where(~F.col("form").isin("10-K", "10-Q", "10-K/A", "10-Q/A")).count() == 0


def test_incremental_credit_metrics_equals_full_rebuild(spark):
    src = folder("sf0.01")
    incremental = jobs.incremental_credit_metrics(spark, src)
    merged = I.merge_facts(read_table(spark, src, "facts"), I.Landing(
        read_table(spark, src, "ticker_map"), read_table(spark, src, "basket"),
        read_table(spark, src, "fact_docs"), read_table(spark, src, "submission_docs"),
    ), read_table(spark, src, "companies"))
    full = CreditModel(
        spark, read_table(spark, src, "companies"), merged, read_table(spark, src, "filings"), materialise=False
    ).credit_metrics
    _same(incremental.select(*full.columns), full)


def test_build_publishes_only_without_blocking_failures(spark):
    src = folder("sf0.01")
    stored = [read_table(spark, src, t) for t in ("companies", "facts", "filings")]
    wh = _fresh_warehouse(spark)
    failing = B.daily_build(spark, *stored, warehouse=wh)
    assert not failing.published and wh.read("stress_ranking") is None
    known = stored[0].select("cik")
    clean = B.daily_build(
        spark,
        stored[0],
        stored[1].join(known, "cik", "left_semi"),
        stored[2].join(known, "cik", "left_semi"),
        warehouse=wh,
    )
    blocking = [r.check_name for r in clean.report.collect() if r.severity == "error" and not r.passed]
    assert clean.published == (not blocking)
    if clean.published:
        assert wh.read("stress_ranking").count() == clean.ranking.count()


def test_quality_report_has_31_checks(spark):
    report = jobs.quality_report(spark, folder("sf0.001")).collect()
    assert len(report) == 31
    assert sum(r.severity == "error" for r in report) == 27


def test_landing_errors_name_each_bad_file(spark):
    src = folder("odd")
    errors = {(r.source, r.file_name, r.reason) for r in jobs.landed_doc_errors(spark, src).collect()}
    docs = read_table(spark, src, "fact_docs").collect()
    for d in docs:
        if not d.file_name.endswith(".json"):
            assert ("facts", d.file_name, "bad_name") in errors


def test_ranking_does_not_depend_on_partitioning(spark):
    src = folder("sf0.01")
    facts = read_table(spark, src, "facts")
    a = CreditModel(spark, read_table(spark, src, "companies"), facts, read_table(spark, src, "filings"), materialise=False)
    b = CreditModel(
        spark, read_table(spark, src, "companies"), facts.repartition(13, "fact_key"), read_table(spark, src, "filings"),
        materialise=False,
    )
    _same(a.stress_ranking, b.stress_ranking)


def test_truncated_document_is_never_parsed(spark):
    """A document cut off mid-body, under a valid name, gives no rows and is quarantined."""
    docs = read_table(spark, folder("sf0.01"), "fact_docs").where(F.col("file_name").endswith(".tmp"))
    docs = docs.withColumn("file_name", F.regexp_replace("file_name", r"\.tmp$", ""))
    assert docs.count() == 1
    assert L.parse_fact_observations(docs).count() == 0
    assert [r.reason for r in L.landed_doc_errors(docs, docs.limit(0)).collect()] == ["unparsable"]
