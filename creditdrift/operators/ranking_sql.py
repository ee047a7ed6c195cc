"""Reference SQL (DuckDB dialect) for the trend window, flags and ranking."""

from creditdrift.operators.ratios_sql import CREDIT_CTES
from creditdrift.operators.staging_sql import (
    STAGED_COMPANIES_CTE,
    STAGED_FILINGS_CTE,
    TYPED_FACTS_CTE,
    staged_companies_cte,
    staged_filings_cte,
    typed_facts_cte,
    with_ctes,
)

USABLE_CTE = """usable AS (
  SELECT quarter_id, cik, ticker, company_name, subsector, period_end, debt_to_ebitda, interest_coverage,
         ebitda_method, CAST(date_diff('day', DATE '2000-01-01', period_end) AS DOUBLE) / CAST(365.25 AS DOUBLE) AS yrs
  FROM (
    SELECT *, row_number() OVER (PARTITION BY cik, ticker ORDER BY period_end DESC) AS recent
    FROM credit WHERE debt_to_ebitda IS NOT NULL AND interest_coverage IS NOT NULL)
  WHERE recent <= 8
)"""

SUMMARY_CTE = """window_summary AS (
  SELECT cik, ticker, company_name, subsector,
    CAST(count(*) AS BIGINT) AS quarters_in_window,
    max(period_end) AS latest_period,
    min(period_end) AS window_start,
    CASE WHEN count(*) >= 2 THEN regr_slope(debt_to_ebitda, yrs) END AS leverage_slope_per_yr,
    CASE WHEN count(*) >= 2 THEN regr_slope(interest_coverage, yrs) END AS coverage_slope_per_yr,
    arg_max(debt_to_ebitda, period_end) AS latest_debt_to_ebitda,
    arg_min(debt_to_ebitda, period_end) AS first_debt_to_ebitda,
    arg_max(interest_coverage, period_end) AS latest_interest_coverage,
    arg_min(interest_coverage, period_end) AS first_interest_coverage,
    arg_max(ebitda_method, period_end) AS latest_ebitda_method
  FROM usable GROUP BY cik, ticker, company_name, subsector
)"""

FILED_LATEST_CTE = """filed_latest AS (
  SELECT cik, max(report_date) AS latest_filed_period FROM staged_filings
  WHERE form IN ('10-Q', '10-K') AND report_date IS NOT NULL GROUP BY cik
)"""

FACTS_LATEST_CTE = """facts_latest AS (SELECT cik, max(period_end) AS latest_facts_period FROM metrics_q GROUP BY cik)"""

NEWEST_CTE = """newest AS (SELECT max(period_end) AS newest FROM credit)"""

FLAGGED_CTE = """flagged AS (
  SELECT s.*, fl.latest_filed_period, ml.latest_facts_period,
    coalesce(fl.latest_filed_period > ml.latest_facts_period, false) AS is_sec_lag,
    coalesce(ml.latest_facts_period > s.latest_period, false) AS has_metric_gap,
    coalesce(fl.latest_filed_period > s.latest_period, false) AS is_stale,
    CAST(date_diff('day', s.latest_period, fl.latest_filed_period) AS BIGINT) AS days_behind_filings,
    coalesce(date_diff('day', s.latest_period, n.newest) <= 280, false) AS is_current
  FROM window_summary s
  LEFT JOIN filed_latest fl USING (cik)
  LEFT JOIN facts_latest ml USING (cik)
  CROSS JOIN newest n
)"""

ELIGIBLE_CTE = """eligible AS (
  SELECT *,
    is_current AND quarters_in_window >= 6 AND date_diff('day', window_start, latest_period) <= 800 AS has_enough_history,
    leverage_slope_per_yr > 0 AND coverage_slope_per_yr < 0 AS drifting_toward_stress
  FROM flagged
)"""

STATUS_CTE = """statused AS (
  SELECT *, CASE WHEN NOT is_current THEN 'not_current'
                 WHEN NOT has_enough_history THEN 'insufficient_history'
                 ELSE 'ranked' END AS rank_status
  FROM eligible
)"""

RAW_SCORE_CTE = """raw_scores AS (
  SELECT cik, ticker,
    percent_rank() OVER (ORDER BY leverage_slope_per_yr ASC) + percent_rank() OVER (ORDER BY coverage_slope_per_yr DESC) AS raw
  FROM statused WHERE has_enough_history
)"""

SCORES_CTE = """scores AS (
  SELECT cik, ticker,
    sign(100.0 * raw / 2.0) * floor(abs(100.0 * raw / 2.0) * 10 + 0.5) / 10 + 0.0 AS stress_score,
    CAST(rank() OVER (ORDER BY raw DESC) AS BIGINT) AS stress_rank
  FROM raw_scores
)"""

RANKING_CTE = """ranking AS (
  SELECT s.cik, s.ticker, s.company_name, s.subsector, s.quarters_in_window, s.latest_period, s.window_start,
    s.leverage_slope_per_yr, s.coverage_slope_per_yr, s.latest_debt_to_ebitda, s.first_debt_to_ebitda,
    s.latest_interest_coverage, s.first_interest_coverage, s.latest_ebitda_method,
    s.latest_filed_period, s.latest_facts_period, s.is_sec_lag, s.has_metric_gap, s.is_stale,
    s.days_behind_filings, s.is_current, s.has_enough_history, s.drifting_toward_stress, s.rank_status,
    sc.stress_score, sc.stress_rank
  FROM statused s LEFT JOIN scores sc USING (cik, ticker)
)"""

RANKING_CTES = CREDIT_CTES + [
    STAGED_FILINGS_CTE,
    USABLE_CTE,
    SUMMARY_CTE,
    FILED_LATEST_CTE,
    FACTS_LATEST_CTE,
    NEWEST_CTE,
    FLAGGED_CTE,
    ELIGIBLE_CTE,
    STATUS_CTE,
    RAW_SCORE_CTE,
    SCORES_CTE,
    RANKING_CTE,
]

RECENT_USABLE_SQL = with_ctes(RANKING_CTES, "SELECT * FROM usable")
TREND_SLOPES_SQL = with_ctes(
    RANKING_CTES,
    "SELECT cik, ticker, company_name, subsector, quarters_in_window, latest_period, window_start, "
    "leverage_slope_per_yr, coverage_slope_per_yr FROM window_summary",
)
WINDOW_ENDPOINTS_SQL = with_ctes(
    RANKING_CTES,
    "SELECT cik, ticker, latest_debt_to_ebitda, first_debt_to_ebitda, latest_interest_coverage, "
    "first_interest_coverage, latest_ebitda_method FROM window_summary",
)
LATEST_PERIODS_SQL = with_ctes(
    RANKING_CTES,
    "SELECT coalesce(f.cik, m.cik) AS cik, f.latest_filed_period, m.latest_facts_period "
    "FROM filed_latest f FULL OUTER JOIN facts_latest m ON f.cik = m.cik",
)
FRESHNESS_FLAGS_SQL = with_ctes(
    RANKING_CTES,
    "SELECT cik, ticker, latest_period, latest_filed_period, latest_facts_period, is_sec_lag, "
    "has_metric_gap, is_stale, days_behind_filings FROM ranking",
)
ELIGIBILITY_SQL = with_ctes(RANKING_CTES, "SELECT cik, ticker, is_current, has_enough_history FROM ranking")
DRIFT_FLAG_SQL = with_ctes(RANKING_CTES, "SELECT cik, ticker, drifting_toward_stress FROM ranking")
RANK_STATUS_SQL = with_ctes(RANKING_CTES, "SELECT cik, ticker, rank_status FROM ranking")
STRESS_SCORE_SQL = with_ctes(RANKING_CTES, "SELECT cik, ticker, stress_score FROM ranking")
STRESS_RANK_SQL = with_ctes(RANKING_CTES, "SELECT cik, ticker, stress_rank FROM ranking")
STRESS_RANKING_SQL = with_ctes(RANKING_CTES, "SELECT * FROM ranking")


def ranking_ctes(facts: str = "facts", companies: str = "companies", filings: str = "filings") -> list[str]:
    """The whole ranking chain over other relations holding facts, companies and filings."""
    swap = {
        TYPED_FACTS_CTE: typed_facts_cte(facts),
        STAGED_COMPANIES_CTE: staged_companies_cte(companies),
        STAGED_FILINGS_CTE: staged_filings_cte(filings),
    }
    return [swap.get(c, c) for c in RANKING_CTES]
