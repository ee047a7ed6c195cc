"""Reference SQL (DuckDB dialect) for trailing sums and credit ratios."""

from creditdrift.operators.metrics_sql import METRIC_CTES
from creditdrift.operators.staging_sql import STAGED_COMPANIES_CTE, with_ctes

TRAILING_CTE = """trailing_q AS (
  SELECT *,
    CASE WHEN count(*) OVER w4 = 4 AND count(ebitda) OVER w4 = 4
              AND date_diff('day', min(period_end) OVER w4, period_end) <= 290
         THEN sum(ebitda) OVER w4 END AS ttm_ebitda,
    CASE WHEN count(*) OVER w4 = 4 AND count(interest_expense) OVER w4 = 4
              AND date_diff('day', min(period_end) OVER w4, period_end) <= 290
         THEN sum(interest_expense) OVER w4 END AS ttm_interest
  FROM metrics_q
  WINDOW w4 AS (PARTITION BY cik ORDER BY period_end ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
)"""

RATIOS_CTE = """rated AS (
  SELECT *,
    CASE WHEN total_debt IS NOT NULL AND ttm_ebitda > 0 THEN total_debt / ttm_ebitda END AS debt_to_ebitda,
    CASE WHEN ttm_ebitda IS NOT NULL AND ttm_interest > 0 THEN ttm_ebitda / ttm_interest END AS interest_coverage
  FROM trailing_q
)"""

CREDIT_CTE = """credit AS (
  SELECT r.quarter_id, r.cik, c.ticker, c.company_name, c.subsector, r.period_end, r.total_assets, r.cash,
         r.total_debt, r.debt_method, r.ebitda, r.ebitda_method, r.interest_expense,
         r.ttm_ebitda, r.ttm_interest, r.debt_to_ebitda, r.interest_coverage
  FROM rated r JOIN staged_companies c ON r.cik = c.cik
)"""

CREDIT_CTES = METRIC_CTES + [TRAILING_CTE, RATIOS_CTE, STAGED_COMPANIES_CTE, CREDIT_CTE]

TRAILING_SUMS_SQL = with_ctes(
    CREDIT_CTES, "SELECT quarter_id, cik, period_end, ttm_ebitda, ttm_interest FROM trailing_q"
)
CREDIT_RATIOS_SQL = with_ctes(
    CREDIT_CTES, "SELECT quarter_id, cik, period_end, debt_to_ebitda, interest_coverage FROM rated"
)
CREDIT_METRICS_SQL = with_ctes(CREDIT_CTES, "SELECT * FROM credit")

RATIO_BLOCKERS_SQL = with_ctes(
    CREDIT_CTES
    + [
        "numbered AS (SELECT *, row_number() OVER (PARTITION BY cik ORDER BY period_end DESC) AS n FROM trailing_q)",
        "recent AS (SELECT * FROM numbered WHERE n <= 4)",
        "q AS (SELECT c.ticker, n.* FROM staged_companies c JOIN numbered n ON n.cik = c.cik AND n.n = 1)",
    ],
    """SELECT cik, ticker, 'no_quarters' AS blocker, CAST(NULL AS DATE) AS last_period
  FROM staged_companies WHERE cik NOT IN (SELECT cik FROM numbered)
UNION ALL SELECT cik, ticker, 'outdated', NULL FROM q WHERE date_diff('day', period_end, (SELECT max(period_end) FROM credit)) > 280
UNION ALL SELECT cik, ticker, 'few_quarters', NULL FROM q WHERE (SELECT count(*) FROM recent r WHERE r.cik = q.cik) < 4
UNION ALL SELECT cik, ticker, 'gap', NULL FROM q
  WHERE date_diff('day', (SELECT min(period_end) FROM recent r WHERE r.cik = q.cik), period_end) > 290
UNION ALL SELECT cik, ticker, 'debt', (SELECT max(period_end) FROM numbered m WHERE m.cik = q.cik AND total_debt IS NOT NULL)
  FROM q WHERE total_debt IS NULL
UNION ALL SELECT cik, ticker, 'depreciation',
    (SELECT max(period_end) FROM numbered m WHERE m.cik = q.cik AND depreciation_amortization IS NOT NULL)
  FROM q WHERE cik IN (SELECT cik FROM recent WHERE depreciation_amortization IS NULL)
UNION ALL SELECT cik, ticker, 'income', (SELECT max(period_end) FROM numbered m WHERE m.cik = q.cik AND ebitda IS NOT NULL)
  FROM q WHERE cik IN (SELECT cik FROM recent WHERE ebitda IS NULL AND depreciation_amortization IS NOT NULL)
UNION ALL SELECT cik, ticker, 'interest', (SELECT max(period_end) FROM numbered m WHERE m.cik = q.cik AND interest_expense IS NOT NULL)
  FROM q WHERE cik IN (SELECT cik FROM recent WHERE interest_expense IS NULL)
UNION ALL SELECT cik, ticker, 'loss', NULL FROM q WHERE ttm_ebitda <= 0
UNION ALL SELECT cik, ticker, 'no_interest', NULL FROM q WHERE ttm_interest <= 0""",
)
