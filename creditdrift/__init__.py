"""creditdrift: credit-stress analytics over company financial filings, on Spark.

Flattens landed XBRL-style company-facts documents into fact tables, keeps the
latest restatement of each figure, turns year-to-date flows into discrete
quarters, derives debt and EBITDA from inconsistently tagged line items, and
ranks companies by how fast leverage rises and interest coverage falls.
"""

__version__ = "0.1.0"
