"""Reference SQL (DuckDB dialect) for the build checks and monitors."""

from creditdrift.operators.quality import NOT_NULL_COLUMNS, RELATIONSHIP_TABLES, UNIQUE_KEYS, check_catalog
from creditdrift.operators.serving_sql import SERVING_CTES
from creditdrift.operators.staging_sql import with_ctes

# The relation that holds each checked table in the reference SQL.
RELATION = {
    "stage_companies": "staged_companies",
    "latest_restatement": "staged_facts",
    "stage_filings": "staged_filings",
    "discrete_quarters": "discrete_q",
    "quarterly_metrics": "metrics_q",
    "credit_metrics": "credit",
    "stress_ranking": "ranking",
}


def _text(col: str) -> str:
    return f"coalesce(CAST({col} AS VARCHAR), '')"


UNIQUE_CTE = (
    "unique_fail AS (\n"
    + "\n  UNION ALL\n".join(
        f"  SELECT '{t}' AS table_name, '{','.join(cols)}' AS key_columns,"
        f" concat_ws('|', {', '.join(_text(c) for c in cols)}) AS key_value, CAST(count(*) AS BIGINT) AS n"
        f" FROM {RELATION[t]}"
        + (f" WHERE {cols[0]} IS NOT NULL" if len(cols) == 1 else "")
        + f" GROUP BY {', '.join(cols)} HAVING count(*) > 1"
        for t, cols in UNIQUE_KEYS
    )
    + "\n)"
)

NOT_NULL_CTE = (
    "not_null_fail AS (\n  SELECT * FROM (\n"
    + "\n  UNION ALL\n".join(
        f"  SELECT '{t}' AS table_name, '{c}' AS column_name,"
        f" CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null FROM {RELATION[t]}"
        for t, c in NOT_NULL_COLUMNS
    )
    + ") WHERE n_null > 0\n)"
)

RELATIONSHIP_CTE = (
    "relationship_fail AS (\n"
    + "\n  UNION ALL\n".join(
        f"  SELECT '{t}' AS table_name, cik, CAST(count(*) AS BIGINT) AS n FROM {RELATION[t]}"
        " WHERE cik IS NOT NULL AND cik NOT IN (SELECT cik FROM staged_companies WHERE cik IS NOT NULL)"
        " GROUP BY cik"
        for t in RELATIONSHIP_TABLES
    )
    + "\n)"
)

DERIVATION_CTE = """derivation_fail AS (
  SELECT derivation, CAST(count(*) AS BIGINT) AS n FROM discrete_q
  WHERE derivation IS NOT NULL AND derivation NOT IN ('direct', 'ytd_diff') GROUP BY derivation
)"""

NEGATIVE_DEBT_CTE = """negative_debt AS (SELECT quarter_id, ticker, total_debt FROM credit WHERE total_debt < 0)"""

RATIO_BOUNDS_CTE = """ratio_bounds AS (
  SELECT quarter_id, ticker, debt_to_ebitda, interest_coverage FROM credit
  WHERE debt_to_ebitda > 60 OR interest_coverage < 0.5 OR (interest_coverage > 100 AND debt_to_ebitda > 2)
)"""

DEBT_PLAUSIBLE_CTE = """debt_plausible AS (
  SELECT ticker, period_end, debt_method, total_debt, total_assets FROM (
    SELECT *, row_number() OVER (PARTITION BY cik, ticker ORDER BY period_end DESC) AS n FROM credit)
  WHERE n = 1 AND (total_debt IS NULL OR total_debt > CAST(0.8 AS DOUBLE) * total_assets)
)"""

DEBT_METHOD_CTE = """debt_method_drift AS (
  SELECT ticker, CAST(count(DISTINCT debt_method) AS BIGINT) AS n_methods,
         array_to_string(list_sort(list_distinct(list(debt_method) FILTER (WHERE debt_method IS NOT NULL))), ', ') AS methods
  FROM (
    SELECT *, row_number() OVER (PARTITION BY cik, ticker ORDER BY period_end DESC) AS n
    FROM credit WHERE debt_to_ebitda IS NOT NULL)
  WHERE n <= 8
  GROUP BY cik, ticker HAVING count(DISTINCT debt_method) > 1
)"""

STALENESS_CTE = """staleness AS (
  SELECT ticker, latest_period, latest_facts_period, latest_filed_period, is_sec_lag, has_metric_gap
  FROM ranking WHERE is_stale
)"""

QUALITY_CTES = SERVING_CTES + [
    UNIQUE_CTE,
    NOT_NULL_CTE,
    RELATIONSHIP_CTE,
    DERIVATION_CTE,
    NEGATIVE_DEBT_CTE,
    RATIO_BOUNDS_CTE,
    DEBT_PLAUSIBLE_CTE,
    DEBT_METHOD_CTE,
    STALENESS_CTE,
]


def _failure_counts() -> str:
    parts = [
        "SELECT 'check_unique_' || table_name || '_' || replace(key_columns, ',', '_') AS check_name, CAST(1 AS BIGINT) AS n FROM unique_fail",
        "SELECT 'check_not_null_' || table_name || '_' || column_name, n_null FROM not_null_fail",
        "SELECT 'check_relationships_' || table_name || '_cik', n FROM relationship_fail",
        "SELECT 'check_accepted_derivation', n FROM derivation_fail",
        "SELECT 'check_negative_debt', 1 FROM negative_debt",
        "SELECT 'monitor_ratio_bounds', 1 FROM ratio_bounds",
        "SELECT 'monitor_debt_plausibility', 1 FROM debt_plausible",
        "SELECT 'monitor_debt_method', 1 FROM debt_method_drift",
        "SELECT 'monitor_staleness', 1 FROM staleness",
    ]
    return " UNION ALL ".join(parts)


_CATALOG_VALUES = ", ".join(f"({i}, '{s.name}', '{s.severity}')" for i, s in enumerate(check_catalog()))

CHECK_UNIQUE_SQL = with_ctes(QUALITY_CTES, "SELECT * FROM unique_fail")
CHECK_NOT_NULL_SQL = with_ctes(QUALITY_CTES, "SELECT * FROM not_null_fail")
CHECK_RELATIONSHIPS_SQL = with_ctes(QUALITY_CTES, "SELECT * FROM relationship_fail")
CHECK_ACCEPTED_DERIVATION_SQL = with_ctes(QUALITY_CTES, "SELECT * FROM derivation_fail")
CHECK_NEGATIVE_DEBT_SQL = with_ctes(QUALITY_CTES, "SELECT * FROM negative_debt")
MONITOR_RATIO_BOUNDS_SQL = with_ctes(QUALITY_CTES, "SELECT * FROM ratio_bounds")
MONITOR_DEBT_PLAUSIBILITY_SQL = with_ctes(QUALITY_CTES, "SELECT * FROM debt_plausible")
MONITOR_DEBT_METHOD_SQL = with_ctes(QUALITY_CTES, "SELECT * FROM debt_method_drift")
MONITOR_STALENESS_SQL = with_ctes(QUALITY_CTES, "SELECT * FROM staleness")
FRESHNESS_REPORT_SQL = with_ctes(
    QUALITY_CTES,
    "SELECT ticker, latest_period, latest_filed_period, is_sec_lag, has_metric_gap FROM ranking"
    " WHERE is_stale ORDER BY ticker",
)
FRESHNESS_TOTALS_SQL = with_ctes(
    QUALITY_CTES,
    "SELECT CAST(count(*) AS BIGINT) AS stale, CAST(count(*) FILTER (WHERE is_sec_lag) AS BIGINT) AS sec_lag,"
    " CAST(count(*) FILTER (WHERE has_metric_gap) AS BIGINT) AS metric_gap FROM ranking WHERE is_stale",
)
QUALITY_REPORT_SQL = with_ctes(
    QUALITY_CTES + [f"failure_counts AS ({_failure_counts()})"],
    f"SELECT c.check_name, c.severity, CAST(coalesce(f.n, 0) AS BIGINT) AS n_failures, coalesce(f.n, 0) = 0 AS passed"
    f" FROM (VALUES {_CATALOG_VALUES}) AS c(pos, check_name, severity)"
    " LEFT JOIN (SELECT check_name, sum(n) AS n FROM failure_counts GROUP BY check_name) f USING (check_name)"
    " ORDER BY c.pos",
)
