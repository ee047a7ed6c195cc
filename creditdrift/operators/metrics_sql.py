"""Reference SQL (DuckDB dialect) for the quarterly metrics operators."""

from creditdrift.config import (
    BALANCE_COLUMNS,
    DEBT_METHODS,
    FALLBACK_CHAINS,
    GAIN_TAGS,
    IMPAIRMENT_TAGS,
    SINGLE_FLOW_COLUMNS,
)
from creditdrift.operators.periods_sql import QUARTER_CTES
from creditdrift.operators.staging_sql import in_list, with_ctes


def _tag(tag: str) -> str:
    return f"max(CASE WHEN concept = '{tag}' THEN val END)"


SPINE_CTE = """spine AS (SELECT DISTINCT cik, period_end FROM balance_rows WHERE concept = 'Assets')"""

BAL_PIVOT_CTE = (
    "bal_pivot AS (\n  SELECT cik, period_end,\n    "
    + ",\n    ".join(f"{_tag(tag)} AS {name}" for name, tag in BALANCE_COLUMNS)
    + "\n  FROM balance_rows GROUP BY cik, period_end\n)"
)

BAL_NOTES_CTE = """bal_notes AS (
  SELECT *, coalesce(senior_notes,
                     lag(senior_notes, 1) OVER (PARTITION BY cik ORDER BY period_end),
                     lag(senior_notes, 2) OVER (PARTITION BY cik ORDER BY period_end),
                     lag(senior_notes, 3) OVER (PARTITION BY cik ORDER BY period_end)) AS senior_notes_filled
  FROM bal_pivot
)"""

_DEBT_VALUES = (
    "ltd",
    "ltd_cl_incl",
    "debt_cap_lease",
    "senior_notes_filled + coalesce(line_of_credit, 0) + coalesce(secured, 0) + coalesce(unsecured, 0)",
    "coalesce(secured, 0) + coalesce(unsecured, 0)",
    "notes_loans",
    "debt_carrying",
    "notes_payable",
    "ltd_cl",
    "ltd_noncurrent + coalesce(ltd_current, 0)",
)

DEBT_CANDS_CTE = (
    "debt_cands AS (\n"
    + "\n  UNION ALL\n".join(
        f"  SELECT cik, period_end, '{m}' AS method, CAST({i + 1} AS INTEGER) AS priority, CAST({v} AS DOUBLE) AS value FROM bal_notes"
        + (" WHERE secured IS NOT NULL OR unsecured IS NOT NULL" if i == 4 else "")
        for i, (m, v) in enumerate(zip(DEBT_METHODS, _DEBT_VALUES))
    )
    + "\n)"
)

DEBT_BEST_CTE = """debt_best AS (
  SELECT cik, period_end, value AS debt_raw, method AS method_raw FROM (
    SELECT *, row_number() OVER (PARTITION BY cik, period_end ORDER BY value DESC, priority ASC) AS pick
    FROM debt_cands WHERE value > 0)
  WHERE pick = 1
)"""

TOTAL_DEBT_CTE = """total_debt_q AS (
  SELECT s.cik, s.period_end, b.total_assets,
    CASE WHEN d.debt_raw < CAST(0.03 AS DOUBLE) * b.total_assets THEN NULL ELSE d.debt_raw END AS total_debt,
    CASE WHEN d.debt_raw IS NULL THEN NULL
         WHEN d.debt_raw < CAST(0.03 AS DOUBLE) * b.total_assets THEN 'rejected_under_3pct_of_assets'
         ELSE d.method_raw END AS debt_method
  FROM spine s JOIN bal_pivot b USING (cik, period_end) LEFT JOIN debt_best d USING (cik, period_end)
)"""

_CHAIN_SQL = {
    name: "coalesce(" + ", ".join(_tag(t) for t in chain) + ")" for name, chain in FALLBACK_CHAINS
}

FLOW_PIVOT_CTE = (
    "flow_pivot AS (\n  SELECT cik, period_end,\n    "
    + ",\n    ".join(
        [f"{_tag(tag)} AS {name}" for name, tag in SINGLE_FLOW_COLUMNS]
        + [f"{expr} AS {name}" for name, expr in _CHAIN_SQL.items()]
        + ["greatest(" + ", ".join(f"coalesce({_tag(t)}, 0)" for t in IMPAIRMENT_TAGS) + ") AS impairment"]
    )
    + "\n  FROM discrete_q GROUP BY cik, period_end\n)"
)

GAIN_CTE = (
    "gain_pick AS (\n  SELECT cik, period_end, val AS gain_on_sale FROM (\n"
    "    SELECT cik, period_end, val, row_number() OVER (PARTITION BY cik, period_end ORDER BY abs(val) DESC, CASE concept "
    + " ".join(f"WHEN '{t}' THEN {i}" for i, t in enumerate(GAIN_TAGS))
    + f" END) AS pick\n    FROM discrete_q WHERE concept IN {in_list(GAIN_TAGS)})\n  WHERE pick = 1\n)"
)

FLOW_ALL_CTE = """flow_all AS (
  SELECT f.*, g.gain_on_sale FROM flow_pivot f LEFT JOIN gain_pick g USING (cik, period_end)
)"""

METRICS_BASE_CTE = """metrics_base AS (
  SELECT CAST(t.cik AS VARCHAR) || '|' || strftime(t.period_end, '%Y-%m-%d') AS quarter_id,
    t.cik, t.period_end, t.total_assets, b.cash,
    f.revenues, f.operating_income, f.pretax_income, f.net_income, f.income_tax, f.interest_expense,
    f.depreciation_amortization, f.impairment, f.gain_on_sale, t.total_debt, t.debt_method
  FROM total_debt_q t JOIN bal_pivot b USING (cik, period_end) LEFT JOIN flow_all f USING (cik, period_end)
)"""

METRICS_CTE = """metrics_q AS (
  SELECT *,
    CASE WHEN depreciation_amortization IS NULL THEN NULL
         WHEN operating_income IS NOT NULL THEN operating_income + depreciation_amortization + coalesce(impairment, 0)
         WHEN pretax_income IS NOT NULL AND interest_expense IS NOT NULL
           THEN pretax_income + interest_expense + depreciation_amortization + coalesce(impairment, 0) - coalesce(gain_on_sale, 0)
         WHEN net_income IS NOT NULL AND interest_expense IS NOT NULL
           THEN net_income + coalesce(income_tax, 0) + interest_expense + depreciation_amortization + coalesce(impairment, 0) - coalesce(gain_on_sale, 0)
    END AS ebitda,
    CASE WHEN depreciation_amortization IS NULL THEN NULL
         WHEN operating_income IS NOT NULL THEN 'operating_income+da'
         WHEN pretax_income IS NOT NULL AND interest_expense IS NOT NULL THEN 'pretax+interest+da'
         WHEN net_income IS NOT NULL AND interest_expense IS NOT NULL AND income_tax IS NOT NULL THEN 'net_income+tax+interest+da'
         WHEN net_income IS NOT NULL AND interest_expense IS NOT NULL THEN 'net_income+interest+da (tax=0)'
    END AS ebitda_method
  FROM metrics_base
)"""

METRIC_CTES = QUARTER_CTES + [
    SPINE_CTE,
    BAL_PIVOT_CTE,
    BAL_NOTES_CTE,
    DEBT_CANDS_CTE,
    DEBT_BEST_CTE,
    TOTAL_DEBT_CTE,
    FLOW_PIVOT_CTE,
    GAIN_CTE,
    FLOW_ALL_CTE,
    METRICS_BASE_CTE,
    METRICS_CTE,
]

PERIOD_SPINE_SQL = with_ctes(METRIC_CTES, "SELECT * FROM spine")
PIVOT_BALANCES_SQL = with_ctes(METRIC_CTES, "SELECT * FROM bal_pivot")
CARRY_FORWARD_SENIOR_NOTES_SQL = with_ctes(
    METRIC_CTES, "SELECT cik, period_end, senior_notes, senior_notes_filled FROM bal_notes"
)
DEBT_CANDIDATES_SQL = with_ctes(
    METRIC_CTES, "SELECT cik, period_end, method, priority, value FROM debt_cands"
)
LARGEST_DEBT_SQL = with_ctes(METRIC_CTES, "SELECT * FROM debt_best")
TOTAL_DEBT_SQL = with_ctes(METRIC_CTES, "SELECT * FROM total_debt_q")
PIVOT_FLOWS_SQL = with_ctes(
    METRIC_CTES, "SELECT cik, period_end, revenues, operating_income, pretax_income, income_tax FROM flow_pivot"
)
TAG_FALLBACK_SQL = with_ctes(
    METRIC_CTES, "SELECT cik, period_end, net_income, interest_expense, depreciation_amortization FROM flow_pivot"
)
LARGEST_IMPAIRMENT_SQL = with_ctes(METRIC_CTES, "SELECT cik, period_end, impairment FROM flow_pivot")
DOMINANT_GAIN_SQL = with_ctes(METRIC_CTES, "SELECT cik, period_end, gain_on_sale FROM flow_all")
DERIVE_EBITDA_SQL = with_ctes(METRIC_CTES, "SELECT cik, period_end, ebitda, ebitda_method FROM metrics_q")
QUARTERLY_METRICS_SQL = with_ctes(METRIC_CTES, "SELECT * FROM metrics_q")
