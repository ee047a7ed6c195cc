"""Domain constants: reported tags, metric rules, thresholds and display labels.

Everything the operators treat as a business rule lives here, so a team can
tune a threshold or add a tag to a fallback chain without touching the plans.
"""

from __future__ import annotations

from dataclasses import dataclass

# Balance tags (instants), in reporting order. The first fifteen feed assets,
# cash and debt; the last two are loaded but never read by the metrics.
BALANCE_TAGS: tuple[str, ...] = (
    "Assets",
    "CashAndCashEquivalentsAtCarryingValue",
    "LongTermDebt",
    "LongTermDebtNoncurrent",
    "LongTermDebtCurrent",
    "DebtInstrumentCarryingAmount",
    "DebtAndCapitalLeaseObligations",
    "SecuredDebt",
    "UnsecuredDebt",
    "SeniorNotes",
    "LineOfCredit",
    "NotesPayable",
    "NotesAndLoansPayable",
    "LongTermDebtAndCapitalLeaseObligations",
    "LongTermDebtAndCapitalLeaseObligationsIncludingCurrentMaturities",
    "UnsecuredLongTermDebt",
    "LongTermNotesPayable",
)
USED_BALANCE_TAGS: tuple[str, ...] = BALANCE_TAGS[:15]

# Flow tags (durations), in reporting order.
FLOW_TAGS: tuple[str, ...] = (
    "Revenues",
    "OperatingIncomeLoss",
    "IncomeLossFromContinuingOperationsBeforeIncomeTaxesExtraordinaryItemsNoncontrollingInterest",
    "NetIncomeLoss",
    "ProfitLoss",
    "NetIncomeLossAvailableToCommonStockholdersBasic",
    "IncomeTaxExpenseBenefit",
    "InterestExpense",
    "InterestExpenseDebt",
    "InterestAndDebtExpense",
    "InterestExpenseNonoperating",
    "InterestExpenseDebtExcludingAmortization",
    "InterestExpenseBorrowings",
    "InterestExpenseOperating",
    "DepreciationDepletionAndAmortization",
    "DepreciationAndAmortization",
    "DepreciationAmortizationAndAccretionNet",
    "RealEstateInvestmentPropertyDepreciation",
    "Depreciation",
    "ImpairmentOfRealEstate",
    "AssetImpairmentCharges",
    "ImpairmentOfLongLivedAssetsHeldForUse",
    "GainLossOnSaleOfProperties",
    "GainsLossesOnSalesOfInvestmentRealEstate",
    "GainLossOnDispositionOfAssets1",
    "GainLossOnDispositionOfAssets",
    "GainLossOnDispositionOfRealEstateDiscontinuedOperations",
)

# All 44 tags a load keeps from a company-facts document.
LOADED_TAGS: tuple[str, ...] = BALANCE_TAGS + FLOW_TAGS

# Periodic report forms a load keeps; amendments included.
PERIODIC_FORMS: tuple[str, ...] = ("10-K", "10-Q", "10-K/A", "10-Q/A")
# Original (non-amended) periodic forms, the ones that move the filed period.
ORIGINAL_FORMS: tuple[str, ...] = ("10-Q", "10-K")

# Balance pivot: output column -> tag.
BALANCE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("total_assets", "Assets"),
    ("cash", "CashAndCashEquivalentsAtCarryingValue"),
    ("ltd", "LongTermDebt"),
    ("secured", "SecuredDebt"),
    ("unsecured", "UnsecuredDebt"),
    ("senior_notes", "SeniorNotes"),
    ("line_of_credit", "LineOfCredit"),
    ("ltd_cl_incl", "LongTermDebtAndCapitalLeaseObligationsIncludingCurrentMaturities"),
    ("notes_loans", "NotesAndLoansPayable"),
    ("debt_carrying", "DebtInstrumentCarryingAmount"),
    ("notes_payable", "NotesPayable"),
    ("debt_cap_lease", "DebtAndCapitalLeaseObligations"),
    ("ltd_cl", "LongTermDebtAndCapitalLeaseObligations"),
    ("ltd_noncurrent", "LongTermDebtNoncurrent"),
    ("ltd_current", "LongTermDebtCurrent"),
)

# Single-tag flow metrics: output column -> tag.
SINGLE_FLOW_COLUMNS: tuple[tuple[str, str], ...] = (
    ("revenues", "Revenues"),
    ("operating_income", "OperatingIncomeLoss"),
    ("pretax_income", "IncomeLossFromContinuingOperationsBeforeIncomeTaxesExtraordinaryItemsNoncontrollingInterest"),
    ("income_tax", "IncomeTaxExpenseBenefit"),
)

# Fallback chains: the first tag present in a quarter wins.
FALLBACK_CHAINS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("net_income", ("NetIncomeLoss", "ProfitLoss", "NetIncomeLossAvailableToCommonStockholdersBasic")),
    (
        "interest_expense",
        (
            "InterestExpense",
            "InterestExpenseDebt",
            "InterestAndDebtExpense",
            "InterestExpenseNonoperating",
            "InterestExpenseDebtExcludingAmortization",
            "InterestExpenseBorrowings",
            "InterestExpenseOperating",
        ),
    ),
    (
        "depreciation_amortization",
        (
            "DepreciationDepletionAndAmortization",
            "DepreciationAndAmortization",
            "DepreciationAmortizationAndAccretionNet",
            "RealEstateInvestmentPropertyDepreciation",
            "Depreciation",
        ),
    ),
)

# Impairment: the greatest of these, each 0 when missing.
IMPAIRMENT_TAGS: tuple[str, ...] = (
    "ImpairmentOfRealEstate",
    "AssetImpairmentCharges",
    "ImpairmentOfLongLivedAssetsHeldForUse",
)

# Gain on sale: the signed value of largest magnitude; ties go to the earlier tag.
GAIN_TAGS: tuple[str, ...] = (
    "GainLossOnSaleOfProperties",
    "GainsLossesOnSalesOfInvestmentRealEstate",
    "GainLossOnDispositionOfAssets1",
    "GainLossOnDispositionOfAssets",
    "GainLossOnDispositionOfRealEstateDiscontinuedOperations",
)

# Debt method labels, by priority 1 to 10 (ties between equal candidates go to
# the lower number).
DEBT_METHODS: tuple[str, ...] = (
    "LongTermDebt",
    "LongTermDebtAndCapitalLeaseObligationsIncludingCurrent",
    "DebtAndCapitalLeaseObligations",
    "SeniorNotes+LineOfCredit+Secured+Unsecured",
    "Secured+Unsecured",
    "NotesAndLoansPayable",
    "DebtInstrumentCarryingAmount",
    "NotesPayable",
    "LongTermDebtAndCapitalLeaseObligations(noncurrent)",
    "LongTermDebtNoncurrent+Current",
)
REJECTED_DEBT_LABEL = "rejected_under_3pct_of_assets"

# EBITDA formula labels, in the order they are tried.
EBITDA_OPERATING = "operating_income+da"
EBITDA_PRETAX = "pretax+interest+da"
EBITDA_NET_TAX = "net_income+tax+interest+da"
EBITDA_NET_NO_TAX = "net_income+interest+da (tax=0)"

DERIVATION_DIRECT = "direct"
DERIVATION_YTD = "ytd_diff"

# Sub-sector code -> sector label shown in reports.
SECTOR_LABELS: tuple[tuple[str, str], ...] = (
    ("industrial", "Industrial"),
    ("retail", "Retail"),
    ("office", "Office"),
    ("residential", "Residential"),
    ("healthcare", "Healthcare"),
    ("data_center", "Data Center"),
    ("tower", "Cell Towers"),
    ("storage", "Self-Storage"),
    ("hotel", "Hotels & Lodging"),
    ("gaming_netlease", "Gaming & Net Lease"),
    ("specialty", "Specialty"),
    ("life_science", "Life Science"),
)

# EBITDA method -> basis label shown in reports.
EBITDA_BASIS_LABELS: tuple[tuple[str, str], ...] = (
    (EBITDA_OPERATING, "Operating income + D&A"),
    (EBITDA_PRETAX, "Pre-tax income + interest + D&A"),
    (EBITDA_NET_TAX, "Net income + tax + interest + D&A"),
    (EBITDA_NET_NO_TAX, "Net income + interest + D&A (no tax line)"),
)

RANK_NOT_CURRENT = "not_current"
RANK_INSUFFICIENT = "insufficient_history"
RANK_RANKED = "ranked"

TREND_NOT_RANKED = "Not ranked"
TREND_DRIFTING = "Drifting toward stress"
TREND_STABLE = "Stable or improving"
STATUS_NOT_RANKED = "Not ranked"
STATUS_AWAITING = "Ranked, awaiting SEC data"
STATUS_UP_TO_DATE = "Ranked, up to date"
REASON_INSUFFICIENT = "Fewer than 6 recent quarters of usable ratios"
REASON_NOT_CURRENT = (
    "Latest usable ratios are over 9 months old (a required input stopped being reported)"
)
REASON_SEC_LAG = (
    "Newer 10-Q is on file but SEC has not yet published its figures, so ratios stop a quarter earlier"
)

# Filter values that switch a viewer filter off.
FILTER_OFF_VALUES: tuple[str, ...] = ("", "undefined", "null")


@dataclass(frozen=True)
class Thresholds:
    """Numeric rules of the credit model; defaults are the published ones."""

    # Inclusive day ranges of year-to-date buckets, months -> (low, high).
    duration_buckets: tuple[tuple[int, int, int], ...] = (
        (3, 80, 100),
        (6, 170, 195),
        (9, 260, 290),
        (12, 350, 380),
    )
    quarter_days: int = 91
    ytd_distance: int = 1000
    annual_tolerance: float = 0.5
    senior_notes_carry_rows: int = 3
    min_debt_share_of_assets: float = 0.03
    trailing_quarters: int = 4
    trailing_max_span_days: int = 290
    window_quarters: int = 8
    epoch: str = "2000-01-01"
    days_per_year: float = 365.25
    max_age_days: int = 280
    min_quarters: int = 6
    max_window_span_days: int = 800
    high_leverage: float = 8.0
    high_coverage: float = 2.5
    elevated_leverage: float = 6.0
    elevated_coverage: float = 4.0
    score_bands: tuple[int, ...] = (0, 50, 70, 85)
    bound_max_leverage: float = 60.0
    bound_min_coverage: float = 0.5
    bound_high_coverage: float = 100.0
    bound_high_coverage_leverage: float = 2.0
    debt_plausible_share: float = 0.8
    export_since: str = "2022-01-01"


DEFAULTS = Thresholds()


@dataclass(frozen=True)
class LoadSettings:
    """What a load keeps from landed documents."""

    taxonomy: str = "us-gaap"
    unit: str = "USD"
    tags: tuple[str, ...] = LOADED_TAGS
    forms: tuple[str, ...] = PERIODIC_FORMS
    file_name_pattern: str = r"^CIK[0-9]{10}\.json\z"
    # Largest lookup table (bytes of its rows) that may be broadcast to every executor.
    broadcast_bytes: int = 128 << 20


LOAD_DEFAULTS = LoadSettings()
