"""Reference SQL (DuckDB dialect) for the daily load report."""

from creditdrift.operators.staging_sql import with_ctes
from creditdrift.sources.landing_sql import landing_ctes

# Row counts after the load and keys the load added, per table.
INGEST_RUN_SQL = with_ctes(
    landing_ctes("universe"),
    "SELECT 'companies' AS table_name, CAST((SELECT count(*) FROM universe) AS BIGINT) AS rows,"
    " CAST((SELECT count(*) FROM universe WHERE ticker NOT IN (SELECT ticker FROM companies)) AS BIGINT) AS new_keys"
    " UNION ALL SELECT 'facts', CAST((SELECT count(*) FROM merged_facts) AS BIGINT),"
    " CAST((SELECT count(*) FROM flat_facts WHERE fact_key NOT IN (SELECT fact_key FROM facts)) AS BIGINT)"
    " UNION ALL SELECT 'filings', CAST((SELECT count(*) FROM merged_filings) AS BIGINT),"
    " CAST((SELECT count(*) FROM flat_filings WHERE filing_key NOT IN (SELECT filing_key FROM filings)) AS BIGINT)",
)
