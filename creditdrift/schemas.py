"""Declared schemas of the input tables and of the landed JSON documents.

Inputs are read with these types instead of trusting inference; `conform`
casts and orders the columns so every operator sees the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLES: dict[str, T.StructType] = {
    "companies": _struct(("ticker", S), ("cik", L), ("name", S), ("subsector", S)),
    "facts": _struct(
        ("fact_key", S),
        ("cik", L),
        ("ticker", S),
        ("concept", S),
        ("period_start", S),
        ("period_end", S),
        ("val", D),
        ("accn", S),
        ("fy", L),
        ("fp", S),
        ("form", S),
        ("filed", S),
        ("frame", S),
    ),
    "filings": _struct(
        ("filing_key", S),
        ("accn", S),
        ("cik", L),
        ("ticker", S),
        ("form", S),
        ("filing_date", S),
        ("report_date", S),
    ),
    "ticker_map": _struct(("entry_no", L), ("cik_str", L), ("ticker", S), ("title", S)),
    "basket": _struct(("ticker", S), ("subsector", S)),
    "display_names": _struct(("ticker", S), ("display_name", S)),
    "fact_docs": _struct(("file_name", S), ("landed_at", TS), ("body", S)),
    "submission_docs": _struct(("file_name", S), ("landed_at", TS), ("body", S)),
}

FACT_COLUMNS = tuple(f.name for f in TABLES["facts"].fields)
FILING_COLUMNS = tuple(f.name for f in TABLES["filings"].fields)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table `name`, cast to their declared types."""
    schema = TABLES.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def observation_type() -> T.StructType:
    """One observation of a tag in a company-facts document."""
    return _struct(
        ("start", S),
        ("end", S),
        ("val", D),
        ("accn", S),
        ("fy", L),
        ("fp", S),
        ("form", S),
        ("filed", S),
        ("frame", S),
    )


def company_facts_doc(taxonomy: str, unit: str) -> T.StructType:
    """Company-facts document, reading only one taxonomy and one unit.

    Fields outside the schema (other taxonomies and units, labels,
    descriptions) are skipped by the parser instead of being materialised.
    """
    concept = _struct(("units", _struct((unit, T.ArrayType(observation_type(), True)))))
    return _struct(
        ("facts", T.StructType([T.StructField(taxonomy, T.MapType(S, concept, True), True)])),
    )


def facts_presence_doc() -> T.StructType:
    """Just enough of a company-facts document to tell whether it has a facts object."""
    return _struct(("facts", T.MapType(S, S, True)))


RECENT_ARRAYS = ("accessionNumber", "filingDate", "reportDate", "form")


def submissions_doc() -> T.StructType:
    """Filing-index document: the parallel arrays under filings.recent."""
    recent = _struct(*[(a, T.ArrayType(S, True)) for a in RECENT_ARRAYS])
    return _struct(("filings", _struct(("recent", recent))))
