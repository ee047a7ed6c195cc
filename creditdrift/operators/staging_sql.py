"""Reference SQL (DuckDB dialect) for the staging operators, used to test them.

Each `*_CTE` names one derived relation over the input tables `facts`,
`filings` and `companies`; each `*_SQL` is a complete query.
"""

from creditdrift.config import FLOW_TAGS, USED_BALANCE_TAGS


def in_list(values) -> str:
    """A SQL IN-list of string literals."""
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


def with_ctes(ctes: list[str], select: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + select


def typed_facts_cte(source: str = "facts") -> str:
    """Typed facts read from relation `source`."""
    return """typed_facts AS (
  SELECT
    concat_ws('|', CAST(cik AS VARCHAR), concept,
              coalesce(strftime(CAST(try_strptime(period_start, '%Y-%m-%d') AS DATE), '%Y-%m-%d'), ''),
              strftime(CAST(period_end AS DATE), '%Y-%m-%d')) AS fact_id,
    CAST(cik AS BIGINT) AS cik,
    CAST(ticker AS VARCHAR) AS ticker,
    CAST(concept AS VARCHAR) AS concept,
    CAST(try_strptime(period_start, '%Y-%m-%d') AS DATE) AS period_start,
    CAST(period_end AS DATE) AS period_end,
    CAST(date_diff('day', CAST(try_strptime(period_start, '%Y-%m-%d') AS DATE), CAST(period_end AS DATE)) + 1 AS BIGINT) AS duration_days,
    CAST(val AS DOUBLE) AS val,
    accn,
    form,
    CAST(filed AS DATE) AS filed
  FROM """ + source + """
)"""


TYPED_FACTS_CTE = typed_facts_cte()

STAGED_FACTS_CTE = """staged_facts AS (
  SELECT fact_id, cik, ticker, concept, period_start, period_end, duration_days, val, accn, form, filed
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cik, concept, period_start, period_end
      ORDER BY filed DESC, accn DESC, val DESC, ticker DESC) AS version_no
    FROM typed_facts)
  WHERE version_no = 1
)"""

BALANCE_ROWS_CTE = f"""balance_rows AS (
  SELECT cik, concept, period_end, val FROM staged_facts
  WHERE duration_days IS NULL AND val >= 0 AND concept IN {in_list(USED_BALANCE_TAGS)}
)"""

FLOW_ROWS_CTE = f"""flow_rows AS (
  SELECT cik, concept, period_start, period_end, duration_days, val FROM staged_facts
  WHERE duration_days IS NOT NULL AND concept IN {in_list(FLOW_TAGS)}
)"""

def staged_companies_cte(source: str = "companies") -> str:
    return f"""staged_companies AS (
  SELECT CAST(cik AS BIGINT) AS cik, ticker, name AS company_name, subsector FROM {source}
)"""


STAGED_COMPANIES_CTE = staged_companies_cte()

def staged_filings_cte(source: str = "filings") -> str:
    return """staged_filings AS (
  SELECT filing_key, CAST(cik AS BIGINT) AS cik, ticker, accn, form,
         CAST(filing_date AS DATE) AS filing_date,
         CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE) AS report_date
  FROM """ + source + """
)"""


STAGED_FILINGS_CTE = staged_filings_cte()

FACT_CTES = [TYPED_FACTS_CTE, STAGED_FACTS_CTE, BALANCE_ROWS_CTE, FLOW_ROWS_CTE]

STAGE_COMPANIES_SQL = with_ctes([STAGED_COMPANIES_CTE], "SELECT * FROM staged_companies")
STAGE_FILINGS_SQL = with_ctes([STAGED_FILINGS_CTE], "SELECT * FROM staged_filings")
TYPE_FACTS_SQL = with_ctes([TYPED_FACTS_CTE], "SELECT * FROM typed_facts")
LATEST_RESTATEMENT_SQL = with_ctes(FACT_CTES[:2], "SELECT * FROM staged_facts")
BALANCE_FACTS_SQL = with_ctes(FACT_CTES[:3], "SELECT * FROM balance_rows")
FLOW_FACTS_SQL = with_ctes(FACT_CTES[:2] + [FLOW_ROWS_CTE], "SELECT * FROM flow_rows")
