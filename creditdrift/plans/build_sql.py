"""Reference SQL (DuckDB dialect) for the refresh and incremental build jobs."""

from creditdrift.operators.ranking_sql import STRESS_RANKING_SQL, ranking_ctes
from creditdrift.operators.staging_sql import with_ctes
from creditdrift.sources.landing_sql import landing_ctes

# The ranking after loading today's landing: refreshed companies, merged facts and filings.
DAILY_REFRESH_SQL = with_ctes(
    landing_ctes("universe") + ranking_ctes("merged_facts", "universe", "merged_filings"),
    "SELECT * FROM ranking",
)

# Credit metrics rebuilt from the merged facts and the stored companies.
INCREMENTAL_CREDIT_METRICS_SQL = with_ctes(
    landing_ctes("companies") + ranking_ctes("merged_facts", "companies", "filings"),
    "SELECT * FROM credit",
)

# The rows a build returns: the ranking rebuilt from the stored warehouse tables.
DAILY_BUILD_SQL = STRESS_RANKING_SQL
