"""Reference SQL (DuckDB dialect) for the year-to-date to quarter operators."""

from creditdrift.operators.staging_sql import FACT_CTES, with_ctes

BUCKETED_CTE = """bucketed AS (
  SELECT *, CAST(CASE
      WHEN duration_days BETWEEN 80 AND 100 THEN 3
      WHEN duration_days BETWEEN 170 AND 195 THEN 6
      WHEN duration_days BETWEEN 260 AND 290 THEN 9
      WHEN duration_days BETWEEN 350 AND 380 THEN 12 END AS INTEGER) AS m
  FROM flow_rows
)"""

DIRECT_CTE = """direct_q AS (
  SELECT cik, concept, period_start, period_end, val, 'direct' AS derivation,
         CAST(abs(duration_days - 91) AS BIGINT) AS dist
  FROM bucketed WHERE m = 3
)"""

YTD_CTE = """ytd_q AS (
  SELECT c.cik, c.concept, c.period_start, c.period_end, p.period_end AS prior_end,
         c.val - p.val AS val, 'ytd_diff' AS derivation, CAST(1000 AS BIGINT) AS dist
  FROM bucketed c
  JOIN bucketed p
    ON c.cik = p.cik AND c.concept = p.concept AND c.period_start = p.period_start AND c.m = p.m + 3
)"""

DISCRETE_CTE = """discrete_q AS (
  SELECT cik, concept, period_end, val, derivation FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cik, concept, period_end
      ORDER BY dist ASC, period_start DESC, prior_end DESC NULLS LAST) AS pick
    FROM (
      SELECT cik, concept, period_start, period_end, CAST(NULL AS DATE) AS prior_end, val, derivation, dist FROM direct_q
      UNION ALL
      SELECT cik, concept, period_start, period_end, prior_end, val, derivation, dist FROM ytd_q))
  WHERE pick = 1
)"""

QUARTER_CTES = FACT_CTES + [BUCKETED_CTE, DIRECT_CTE, YTD_CTE, DISCRETE_CTE]

BUCKET_DURATION_SQL = with_ctes(QUARTER_CTES[:5], "SELECT * FROM bucketed")
DIRECT_QUARTERS_SQL = with_ctes(QUARTER_CTES[:6], "SELECT * FROM direct_q")
YTD_DIFFERENCE_SQL = with_ctes(QUARTER_CTES[:5] + [YTD_CTE], "SELECT * FROM ytd_q")
DISCRETE_QUARTERS_SQL = with_ctes(QUARTER_CTES, "SELECT * FROM discrete_q")
ANNUAL_RECONCILIATION_SQL = with_ctes(
    QUARTER_CTES,
    """SELECT *, annual_val - quarters_sum AS difference FROM (
  SELECT y.cik, y.concept, y.period_start, y.period_end, y.val AS annual_val,
         count(q.period_end) AS quarters, sum(q.val) AS quarters_sum
  FROM bucketed y LEFT JOIN discrete_q q
    ON q.cik = y.cik AND q.concept = y.concept AND q.period_end > y.period_start AND q.period_end <= y.period_end
  WHERE y.m = 12 GROUP BY ALL)
WHERE quarters <> 4 OR abs(annual_val - quarters_sum) > 0.5""",
)
