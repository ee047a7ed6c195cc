"""Reference SQL (DuckDB dialect) for the landing readers, with DuckDB's own JSON functions."""

from creditdrift.config import LOADED_TAGS
from creditdrift.operators.staging_sql import in_list, with_ctes

TICKER_MAP_CTE = """map_latest AS (
  SELECT ticker, CAST(arg_max(cik_str, entry_no) AS BIGINT) AS cik, arg_max(title, entry_no) AS name
  FROM ticker_map GROUP BY ticker
)"""

UNIVERSE_CTE = """universe AS (
  SELECT b.ticker, m.cik, m.name, b.subsector FROM basket b JOIN map_latest m ON b.ticker = m.ticker
)"""


def _newest_docs(table: str, name: str) -> str:
    return f"""{name} AS (
  SELECT d.file_name, d.landed_at, d.body, CAST(substr(d.file_name, 4, 10) AS BIGINT) AS cik
  FROM {table} d
  JOIN (SELECT file_name, max(landed_at) AS newest FROM {table}
        WHERE regexp_full_match(file_name, 'CIK[0-9]{{10}}\\.json') GROUP BY file_name) x
    ON d.file_name = x.file_name AND d.landed_at = x.newest
  WHERE json_valid(d.body)
)"""


FACT_DOCS_CTE = _newest_docs("fact_docs", "fact_doc_newest")
SUBMISSION_DOCS_CTE = _newest_docs("submission_docs", "submission_doc_newest")

FACT_CONCEPTS_CTE = f"""fact_concepts AS (
  SELECT cik, concept, json_extract(body, '$.facts."us-gaap"."' || concept || '"') AS c
  FROM (SELECT cik, body, unnest(json_keys(json_extract(body, '$.facts."us-gaap"'))) AS concept
        FROM fact_doc_newest WHERE json_type(json_extract(body, '$.facts."us-gaap"')) = 'OBJECT')
  WHERE concept IN {in_list(LOADED_TAGS)}
)"""

FACT_OBS_CTE = """fact_obs AS (
  SELECT cik, concept, unnest(CAST(json_extract(c, '$.units.USD') AS JSON[])) AS o
  FROM fact_concepts WHERE json_type(json_extract(c, '$.units.USD')) = 'ARRAY'
)"""

def flat_facts_cte(companies: str = "companies") -> str:
    """Flattened fact landing, loading only companies of relation `companies`."""
    return """flat_facts AS (
  SELECT fact_key, cik, ticker, concept, period_start, period_end, val, accn, fy, fp, form, filed, frame FROM (
    SELECT *, row_number() OVER (PARTITION BY fact_key ORDER BY filed DESC, val DESC, ticker DESC) AS pick FROM (
      SELECT concat_ws('|', CAST(o.cik AS VARCHAR), o.concept, coalesce(o.o ->> '$.start', ''), o.o ->> '$.end', o.o ->> '$.accn') AS fact_key,
        o.cik, c.ticker, o.concept,
        o.o ->> '$.start' AS period_start, o.o ->> '$.end' AS period_end,
        CAST(o.o -> '$.val' AS DOUBLE) AS val, o.o ->> '$.accn' AS accn,
        CAST(o.o -> '$.fy' AS BIGINT) AS fy, o.o ->> '$.fp' AS fp, o.o ->> '$.form' AS form,
        o.o ->> '$.filed' AS filed, o.o ->> '$.frame' AS frame
      FROM fact_obs o JOIN """ + companies + """ c ON o.cik = c.cik
      WHERE o.o ->> '$.form' IN ('10-K', '10-Q', '10-K/A', '10-Q/A')
        AND (o.o ->> '$.end') IS NOT NULL AND json_type(o.o -> '$.val') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND (o.o ->> '$.accn') IS NOT NULL AND (o.o ->> '$.filed') IS NOT NULL))
  WHERE pick = 1
)"""


FLAT_FACTS_CTE = flat_facts_cte()

def flat_filings_cte(companies: str = "companies") -> str:
    """Flattened filing landing, loading only companies of relation `companies`."""
    return """flat_filings AS (
  SELECT filing_key, accn, cik, ticker, form, filing_date, report_date FROM (
    SELECT *, row_number() OVER (PARTITION BY filing_key ORDER BY filing_date DESC, report_date DESC, ticker DESC) AS pick FROM (
      SELECT CAST(z.cik AS VARCHAR) || '|' || z.accn AS filing_key, z.accn, z.cik, c.ticker, z.form, z.filing_date, z.report_date
      FROM (
        SELECT cik,
          unnest(CAST(body -> '$.filings.recent.accessionNumber' AS VARCHAR[])[1:n]) AS accn,
          unnest(CAST(body -> '$.filings.recent.filingDate' AS VARCHAR[])[1:n]) AS filing_date,
          unnest(CAST(body -> '$.filings.recent.reportDate' AS VARCHAR[])[1:n]) AS report_date,
          unnest(CAST(body -> '$.filings.recent.form' AS VARCHAR[])[1:n]) AS form
        FROM (SELECT cik, body, least(
                coalesce(json_array_length(body, '$.filings.recent.accessionNumber'), 0),
                coalesce(json_array_length(body, '$.filings.recent.filingDate'), 0),
                coalesce(json_array_length(body, '$.filings.recent.reportDate'), 0),
                coalesce(json_array_length(body, '$.filings.recent.form'), 0)) AS n
              FROM submission_doc_newest)
        WHERE n > 0) z
      JOIN """ + companies + """ c ON z.cik = c.cik
      WHERE z.form IN ('10-K', '10-Q', '10-K/A', '10-Q/A') AND z.accn IS NOT NULL))
  WHERE pick = 1
)"""


FLAT_FILINGS_CTE = flat_filings_cte()

DOC_ERRORS_CTE = """doc_errors AS (
  SELECT source, file_name, landed_at, reason FROM (
    SELECT source, file_name, landed_at,
      CASE WHEN NOT regexp_full_match(file_name, 'CIK[0-9]{10}\\.json') THEN 'bad_name'
           WHEN landed_at < max(landed_at) OVER (PARTITION BY source, file_name) THEN 'superseded'
           WHEN NOT ok THEN 'unparsable' END AS reason
    FROM (
      SELECT 'facts' AS source, file_name, landed_at,
             bool_or(CASE WHEN json_valid(body) THEN json_type(json_extract(body, '$.facts')) = 'OBJECT' ELSE false END) AS ok
      FROM fact_docs GROUP BY file_name, landed_at
      UNION ALL
      SELECT 'submissions', file_name, landed_at,
             bool_or(CASE WHEN json_valid(body) THEN json_type(json_extract(body, '$.filings.recent')) = 'OBJECT' ELSE false END)
      FROM submission_docs GROUP BY file_name, landed_at))
  WHERE reason IS NOT NULL
)"""

LANDING_CTES = [
    TICKER_MAP_CTE,
    UNIVERSE_CTE,
    FACT_DOCS_CTE,
    SUBMISSION_DOCS_CTE,
    FACT_CONCEPTS_CTE,
    FACT_OBS_CTE,
    FLAT_FACTS_CTE,
    FLAT_FILINGS_CTE,
    DOC_ERRORS_CTE,
]

READ_TICKER_MAP_SQL = with_ctes(LANDING_CTES, "SELECT * FROM map_latest")
RESOLVE_UNIVERSE_SQL = with_ctes(LANDING_CTES, "SELECT * FROM universe")
LOAD_COMPANIES_SQL = RESOLVE_UNIVERSE_SQL
UNRESOLVED_TICKERS_SQL = with_ctes(
    LANDING_CTES, "SELECT ticker FROM basket WHERE ticker NOT IN (SELECT ticker FROM ticker_map)"
)
FLATTEN_FACTS_SQL = with_ctes(LANDING_CTES, "SELECT * FROM flat_facts")
FLATTEN_FILINGS_SQL = with_ctes(LANDING_CTES, "SELECT * FROM flat_filings")
LANDED_DOC_ERRORS_SQL = with_ctes(LANDING_CTES, "SELECT * FROM doc_errors")
MERGED_FACTS_CTE = """merged_facts AS (
  SELECT * FROM flat_facts UNION ALL
  SELECT fact_key, cik, ticker, concept, period_start, period_end, val, accn, fy, fp, form, filed, frame
  FROM facts WHERE fact_key NOT IN (SELECT fact_key FROM flat_facts)
)"""

MERGED_FILINGS_CTE = """merged_filings AS (
  SELECT * FROM flat_filings UNION ALL
  SELECT filing_key, accn, cik, ticker, form, filing_date, report_date
  FROM filings WHERE filing_key NOT IN (SELECT filing_key FROM flat_filings)
)"""


def landing_ctes(companies: str = "companies") -> list[str]:
    """The landing chain, flattening against relation `companies`, with both merged tables."""
    return [
        TICKER_MAP_CTE,
        UNIVERSE_CTE,
        FACT_DOCS_CTE,
        SUBMISSION_DOCS_CTE,
        FACT_CONCEPTS_CTE,
        FACT_OBS_CTE,
        flat_facts_cte(companies),
        flat_filings_cte(companies),
        DOC_ERRORS_CTE,
        MERGED_FACTS_CTE,
        MERGED_FILINGS_CTE,
    ]


MERGE_FACTS_SQL = with_ctes(
    LANDING_CTES,
    "SELECT * FROM flat_facts UNION ALL"
    " SELECT fact_key, cik, ticker, concept, period_start, period_end, val, accn, fy, fp, form, filed, frame"
    " FROM facts WHERE fact_key NOT IN (SELECT fact_key FROM flat_facts)",
)
MERGE_FILINGS_SQL = with_ctes(
    LANDING_CTES,
    "SELECT * FROM flat_filings UNION ALL"
    " SELECT filing_key, accn, cik, ticker, form, filing_date, report_date"
    " FROM filings WHERE filing_key NOT IN (SELECT filing_key FROM flat_filings)",
)
STREAM_FACT_LANDING_SQL = MERGE_FACTS_SQL
STREAM_FILING_LANDING_SQL = MERGE_FILINGS_SQL
SUBSET_ENTITIES_SQL = (
    "SELECT 'companies' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM companies WHERE ticker IN (SELECT ticker FROM basket)"
    " UNION ALL SELECT 'facts', CAST(count(*) AS BIGINT) FROM facts WHERE ticker IN (SELECT ticker FROM basket)"
    " UNION ALL SELECT 'filings', CAST(count(*) AS BIGINT) FROM filings WHERE ticker IN (SELECT ticker FROM basket)"
)
