"""Readers of today's landing: the ticker map and the landed JSON documents.

Documents are one per company (`CIK` + ten-digit id + `.json`). Parsing runs
on executors with `from_json` against declared schemas that name only the
parts a load keeps (one taxonomy, one unit), so the parser skips the rest.
Bodies never cross a shuffle: the newest landing per file name is found on
(file_name, landed_at) alone and applied with a semi-join.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditdrift import schemas
from creditdrift.config import LOAD_DEFAULTS, LoadSettings
from creditdrift.functions import key
from creditdrift.functions.joins import small_side

log = logging.getLogger(__name__)

SOURCE_FACTS = "facts"
SOURCE_SUBMISSIONS = "submissions"

#: Of rows with the same key, the one with the greatest values of these columns stays.
FACT_ORDER = ("filed", "val", "ticker", "fy", "fp", "frame")
FILING_ORDER = ("filing_date", "report_date", "ticker", "form")


# ------------------------------------------------------------- ticker map


def read_ticker_map(ticker_map: DataFrame) -> DataFrame:
    """One entry per exact ticker; among repeats the greatest entry_no wins."""
    return ticker_map.groupBy("ticker").agg(
        F.max_by(F.struct(F.col("cik_str").alias("cik"), F.col("title").alias("name")), F.col("entry_no")).alias("_e")
    ).select("ticker", F.col("_e.cik").cast("long").alias("cik"), F.col("_e.name").alias("name"))


def resolve_universe(ticker_map: DataFrame, basket: DataFrame) -> DataFrame:
    """Basket tickers found in the map (exact match), with cik, map title and sub-sector."""
    return basket.select("ticker", "subsector").join(read_ticker_map(ticker_map), "ticker", "inner").select(
        "ticker", "cik", "name", "subsector"
    )


def unresolved_tickers(ticker_map: DataFrame, basket: DataFrame) -> DataFrame:
    """Basket tickers with no map entry of exactly the same ticker."""
    return basket.select("ticker").join(ticker_map.select("ticker"), "ticker", "left_anti")


# -------------------------------------------------------------- documents


def _valid_name(s: LoadSettings) -> Column:
    return F.col("file_name").rlike(s.file_name_pattern)


def cik_from_name() -> Column:
    return F.substring(F.col("file_name"), 4, 10).cast("long")


def json_document(body: str, schema: T.StructType) -> Column:
    """The one JSON document in a column; NULL when the text is anything else.

    The parser stops behind the first document it finds and takes some words
    for numbers. So the text is read as the only element of an array with a
    field behind it: that field is reached only if all before it is valid.
    """
    whole = T.StructType([T.StructField("documents", T.ArrayType(schema)), T.StructField("reached", T.IntegerType())])
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(F.concat(F.lit('{"documents":['), F.col(body), F.lit('],"reached":1}')), whole, strict)
    return F.when((parsed["reached"] == 1) & (F.size(parsed["documents"]) == 1), F.get(parsed["documents"], F.lit(0)))


def newest_landings(docs: DataFrame, s: LoadSettings = LOAD_DEFAULTS) -> DataFrame:
    """Rows of validly named documents that carry their file's latest landed_at.

    The newest time per file name is computed without the bodies and joined
    back with a semi-join, so large bodies stay where they were read.
    """
    named = docs.where(_valid_name(s))
    newest = named.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    return named.join(small_side(newest), ["file_name", "landed_at"], "left_semi")


def _observation_ok() -> Column:
    o = F.col("o")
    return (
        o["end"].isNotNull()
        & o["val"].isNotNull()
        & o["accn"].isNotNull()
        & o["form"].isNotNull()
        & o["filed"].isNotNull()
    )


def parse_fact_observations(docs: DataFrame, s: LoadSettings = LOAD_DEFAULTS) -> DataFrame:
    """(cik, concept, observation) for the loaded tags and unit of newest documents."""
    parsed = newest_landings(docs, s).select(
        cik_from_name().alias("cik"),
        json_document("body", schemas.company_facts_doc(s.taxonomy, s.unit)).alias("d"),
    )
    tags = F.array(*[F.lit(t) for t in dict.fromkeys(s.tags)])
    kept = F.map_filter(F.col("d.facts").getField(s.taxonomy), lambda k, v: F.array_contains(tags, k))
    concepts = parsed.select("cik", F.explode(kept).alias("concept", "c"))
    return concepts.select(
        "cik", "concept", F.explode(F.col("c.units").getField(s.unit)).alias("o")
    ).where(_observation_ok() & F.col("o.form").isin(*s.forms))


def flatten_facts(docs: DataFrame, companies: DataFrame, s: LoadSettings = LOAD_DEFAULTS) -> DataFrame:
    """Raw fact rows from landed company-facts documents, one per fact_key.

    Only companies in `companies` load (ticker from there). A repeated
    fact_key keeps the greatest filed, then the greatest val. Rows are dealt
    out by company before they get their key, which repeats what they hold.
    """
    obs = parse_fact_observations(docs, s)
    dims = small_side(companies.select(F.col("cik").cast("long").alias("cik"), "ticker"))
    rows = obs.join(dims, "cik", "inner").select(
        "cik",
        "ticker",
        "concept",
        F.col("o.start").alias("period_start"),
        F.col("o.end").alias("period_end"),
        F.col("o.val").alias("val"),
        F.col("o.accn").alias("accn"),
        F.col("o.fy").alias("fy"),
        F.col("o.fp").alias("fp"),
        F.col("o.form").alias("form"),
        F.col("o.filed").alias("filed"),
        F.col("o.frame").alias("frame"),
    ).repartition("cik")
    fact_key = key("cik", "concept", "period_start", "period_end", "accn").alias("fact_key")
    return one_per_key(rows.select(fact_key, "*"), "fact_key", FACT_ORDER, "cik")


def flatten_filings(docs: DataFrame, companies: DataFrame, s: LoadSettings = LOAD_DEFAULTS) -> DataFrame:
    """Raw filing rows: the four parallel arrays zipped up to the shortest, periodic forms only."""
    parsed = newest_landings(docs, s).select(
        cik_from_name().alias("cik"),
        json_document("body", schemas.submissions_doc()).alias("d"),
    )
    arrays = {a: F.coalesce(F.col(f"d.filings.recent.{a}"), F.array().cast("array<string>")) for a in schemas.RECENT_ARRAYS}
    shortest = F.least(*[F.size(c) for c in arrays.values()])
    zipped = F.arrays_zip(*[F.slice(c, 1, shortest).alias(a) for a, c in arrays.items()])
    rows = (
        parsed.select("cik", F.inline(zipped))
        .where(F.col("form").isin(*s.forms) & F.col("accessionNumber").isNotNull())
    )
    dims = small_side(companies.select(F.col("cik").cast("long").alias("cik"), "ticker"))
    out = rows.join(dims, "cik", "inner").select(
        key("cik", "accessionNumber").alias("filing_key"),
        F.col("accessionNumber").alias("accn"),
        "cik",
        "ticker",
        "form",
        F.col("filingDate").alias("filing_date"),
        F.col("reportDate").alias("report_date"),
    )
    return one_per_key(out, "filing_key", FILING_ORDER)


def one_per_key(df: DataFrame, key_col: str, order: tuple[str, ...], *part_of_key: str) -> DataFrame:
    """Keep one row per key: the greatest values of `order`, compared in turn, then those of the other columns.

    Name columns that are a part of the key in `part_of_key` if `df` is dealt out by them: it then stays as it is.
    """
    keys = (*part_of_key, key_col)
    best = F.max(F.struct(*order, *[c for c in df.columns if c not in (*keys, *order)]))  # holds each value once
    return df.groupBy(*keys).agg(best.alias("_r")).select(*keys, "_r.*").select(*df.columns)


def judged_landings(docs: DataFrame, source: str) -> DataFrame:
    """(file_name, landed_at, usable) of landed documents, without their bodies.

    Company facts are usable with a facts object, submissions with a
    filings.recent object.
    """
    if source == SOURCE_FACTS:
        found = json_document("body", schemas.facts_presence_doc())["facts"]
    else:
        found = json_document("body", schemas.submissions_doc())["filings"]["recent"]
    return docs.groupBy("file_name", "landed_at").agg(F.max(found.isNotNull()).alias("usable"))


def unused_landings(landings: DataFrame, source: str, s: LoadSettings = LOAD_DEFAULTS) -> DataFrame:
    """Judged landings that a load does not use, with the first reason that applies."""
    newest = landings.groupBy("file_name").agg(F.max("landed_at").alias("_newest"))
    return (
        landings.join(newest, "file_name")
        .select(
            F.lit(source).alias("source"),
            "file_name",
            "landed_at",
            F.when(~_valid_name(s), F.lit("bad_name"))
            .when(F.col("landed_at") < F.col("_newest"), F.lit("superseded"))
            .when(~F.col("usable"), F.lit("unparsable"))
            .alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def landed_doc_errors(fact_docs: DataFrame, submission_docs: DataFrame, s: LoadSettings = LOAD_DEFAULTS) -> DataFrame:
    """Landed files a load does not use, with the first reason that applies.

    'bad_name': not `CIK` + ten digits + `.json`; 'superseded': the same file
    landed again later; 'unparsable': not JSON, or without the facts object
    (company facts) or the filings.recent object (submissions).
    """
    landed = {SOURCE_FACTS: fact_docs, SOURCE_SUBMISSIONS: submission_docs}
    facts, submissions = (unused_landings(judged_landings(docs, source), source, s) for source, docs in landed.items())
    return facts.unionByName(submissions)


def warn_unresolved(unresolved: DataFrame, sample: int = 20) -> int:
    """Log basket tickers the map does not know; returns how many there are."""
    n = unresolved.count()
    if n:
        shown = [r.ticker for r in unresolved.orderBy("ticker").limit(sample).collect()]
        log.warning("%d basket tickers not in the ticker map, skipped: %s", n, ", ".join(shown))
    return n
