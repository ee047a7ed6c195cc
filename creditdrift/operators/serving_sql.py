"""Reference SQL (DuckDB dialect) for the report datasets over the ranking."""

from creditdrift.config import EBITDA_BASIS_LABELS, SECTOR_LABELS
from creditdrift.operators.ranking_sql import RANKING_CTES
from creditdrift.operators.staging_sql import with_ctes


def _case(col: str, pairs) -> str:
    return f"CASE {col} " + " ".join(f"WHEN '{a}' THEN '{b}'" for a, b in pairs) + f" ELSE {col} END"


def _r1(x: str) -> str:
    return f"(sign({x}) * floor(abs({x}) * 10 + 0.5) / 10 + 0.0)"


LABELLED_CTE = f"""labelled AS (
  SELECT r.cik, r.ticker, coalesce(d.display_name, r.company_name) AS company_name, r.subsector,
    r.quarters_in_window, r.latest_period, r.window_start, r.leverage_slope_per_yr, r.coverage_slope_per_yr,
    r.latest_debt_to_ebitda, r.first_debt_to_ebitda, r.latest_interest_coverage, r.first_interest_coverage,
    r.latest_ebitda_method, r.latest_filed_period, r.latest_facts_period, r.is_sec_lag, r.has_metric_gap,
    r.is_stale, r.days_behind_filings, r.is_current, r.has_enough_history, r.drifting_toward_stress,
    r.rank_status, r.stress_score, r.stress_rank,
    {_case('r.subsector', SECTOR_LABELS)} AS sector,
    {_case('r.latest_ebitda_method', EBITDA_BASIS_LABELS)} AS ebitda_basis
  FROM ranking r LEFT JOIN display_names d ON r.ticker = d.ticker
)"""

STATUS_TEXT_CTE = """status_text AS (
  SELECT *,
    CASE WHEN rank_status <> 'ranked' THEN 'n/a'
         WHEN latest_debt_to_ebitda >= 8 OR latest_interest_coverage < 2.5 THEN 'High'
         WHEN latest_debt_to_ebitda >= 6 OR latest_interest_coverage < 4 THEN 'Elevated'
         ELSE 'Moderate' END AS risk_level,
    CASE WHEN rank_status <> 'ranked' THEN 'Not ranked'
         WHEN drifting_toward_stress THEN 'Drifting toward stress'
         ELSE 'Stable or improving' END AS trend,
    CASE WHEN rank_status <> 'ranked' THEN 'Not ranked'
         WHEN is_sec_lag THEN 'Ranked, awaiting SEC data'
         ELSE 'Ranked, up to date' END AS data_status,
    CASE WHEN rank_status = 'insufficient_history' THEN 'Fewer than 6 recent quarters of usable ratios'
         WHEN rank_status = 'not_current' THEN 'Latest usable ratios are over 9 months old (a required input stopped being reported)'
         WHEN is_sec_lag THEN 'Newer 10-Q is on file but SEC has not yet published its figures, so ratios stop a quarter earlier'
         ELSE '' END AS reason
  FROM labelled
)"""

SCORED_CTE = f"""scored AS (
  SELECT stress_rank, coalesce(stress_rank, 999) AS rank_sort, ticker, company_name, sector, rank_status,
    CASE WHEN rank_status = 'ranked' THEN printf('%.1fx to %.1fx', {_r1('first_debt_to_ebitda')}, {_r1('latest_debt_to_ebitda')}) END AS leverage_path,
    CASE WHEN rank_status = 'ranked' THEN printf('%.1fx to %.1fx', {_r1('first_interest_coverage')}, {_r1('latest_interest_coverage')}) END AS coverage_path,
    coalesce(stress_score, 0.0) AS stress_score,
    first_debt_to_ebitda, latest_debt_to_ebitda, first_interest_coverage, latest_interest_coverage,
    latest_debt_to_ebitda - first_debt_to_ebitda AS lev_change,
    latest_interest_coverage - first_interest_coverage AS cov_change,
    trend, risk_level, data_status, reason, ebitda_basis, latest_period, latest_filed_period
  FROM status_text
)"""

FILTERED_CTE = """filtered AS (SELECT * FROM scored WHERE stress_score >= 0)"""

HISTORY_CTE = """history AS (
  SELECT quarter_id, ticker, company_name, subsector, period_end, total_debt, debt_method, ebitda,
         ebitda_method, interest_expense, debt_to_ebitda, interest_coverage
  FROM credit WHERE period_end >= DATE '2022-01-01'
)"""

SERVING_CTES = RANKING_CTES + [LABELLED_CTE, STATUS_TEXT_CTE, SCORED_CTE, FILTERED_CTE, HISTORY_CTE]

DISPLAY_LABELS_SQL = with_ctes(SERVING_CTES, "SELECT * FROM labelled")
RISK_LEVEL_SQL = with_ctes(SERVING_CTES, "SELECT cik, ticker, risk_level FROM status_text")
STATUS_LABELS_SQL = with_ctes(SERVING_CTES, "SELECT cik, ticker, trend, data_status, reason FROM status_text")
SCORECARD_SQL = with_ctes(SERVING_CTES, "SELECT * FROM scored")
FILTER_SCORECARD_SQL = with_ctes(SERVING_CTES, "SELECT * FROM filtered")
SUMMARY_COUNTS_SQL = with_ctes(
    SERVING_CTES,
    "SELECT CAST(count(*) AS BIGINT) AS shown,"
    " CAST(count(*) FILTER (WHERE rank_status = 'ranked') AS BIGINT) AS ranked,"
    " CAST(count(*) FILTER (WHERE trend = 'Drifting toward stress') AS BIGINT) AS drifting,"
    " CAST(count(*) FILTER (WHERE risk_level = 'High') AS BIGINT) AS high_risk,"
    " CAST(count(*) FILTER (WHERE data_status = 'Ranked, awaiting SEC data') AS BIGINT) AS awaiting"
    " FROM filtered",
)
RANKING_TABLE_SQL = with_ctes(
    SERVING_CTES,
    "SELECT *, CAST(row_number() OVER (ORDER BY stress_rank ASC NULLS LAST, company_name ASC, ticker ASC) AS BIGINT)"
    " AS row_no FROM filtered ORDER BY row_no",
)
CHANGE_SCATTER_SQL = with_ctes(
    SERVING_CTES,
    "SELECT ticker, company_name, sector, lev_change, cov_change, risk_level, trend FROM filtered"
    " WHERE rank_status = 'ranked'",
)
SECTOR_OPTIONS_SQL = with_ctes(
    SERVING_CTES, "SELECT DISTINCT sector FROM labelled WHERE sector IS NOT NULL ORDER BY sector"
)
COMPANY_OPTIONS_SQL = with_ctes(
    SERVING_CTES, "SELECT ticker, company_name FROM labelled ORDER BY company_name, ticker"
)
COMPANY_HISTORY_SQL = with_ctes(
    SERVING_CTES,
    "SELECT period_end, debt_to_ebitda, interest_coverage FROM history"
    " WHERE debt_to_ebitda IS NOT NULL AND ticker = ("
    "SELECT ticker FROM ranking ORDER BY stress_rank ASC NULLS LAST, ticker ASC LIMIT 1)"
    " ORDER BY period_end",
)
DATA_STATUS_REPORT_SQL = with_ctes(
    SERVING_CTES,
    "SELECT ticker, company_name, data_status, rank_status, reason FROM scored"
    " WHERE data_status <> 'Ranked, up to date' ORDER BY data_status, company_name, ticker",
)
EXPORT_SNAPSHOT_SQL = with_ctes(SERVING_CTES, "SELECT * FROM history")
SNAPSHOT_META_SQL = with_ctes(
    SERVING_CTES,
    "SELECT TIMESTAMP '2027-01-09 00:00:00' AS exported_at, '09 Jan 2027' AS exported,"
    " (SELECT max(latest_period) FROM ranking) AS latest_period,"
    " (SELECT CAST(count(*) AS BIGINT) FROM ranking) AS ranking_rows,"
    " (SELECT CAST(count(*) AS BIGINT) FROM history) AS metric_rows",
)
RISK_HEADROOM_SQL = with_ctes(
    SERVING_CTES,
    """SELECT cik, ticker,
  CASE WHEN latest_debt_to_ebitda / 8 < 2.5 / latest_interest_coverage THEN 1 - 2.5 / latest_interest_coverage
       ELSE 1 - latest_debt_to_ebitda / 8 END AS ebitda_fall,
  CASE WHEN latest_debt_to_ebitda / 8 < 2.5 / latest_interest_coverage THEN 'coverage' ELSE 'leverage' END AS binding_ratio,
  CASE WHEN latest_debt_to_ebitda >= 8 OR latest_interest_coverage < 2.5 THEN 0.0
       ELSE least(CASE WHEN leverage_slope_per_yr > 0 THEN (8 - latest_debt_to_ebitda) / leverage_slope_per_yr END,
                  CASE WHEN coverage_slope_per_yr < 0 THEN (2.5 - latest_interest_coverage) / coverage_slope_per_yr END)
  END AS years_to_high
FROM ranking WHERE rank_status = 'ranked'""",
)
