"""Spark analytics over a trademark register snapshot.

Sources are read as Parquet tables (or parsed from delimited extracts), staged with
code-table lookups and company-name canonicalisation, and summarised into count marts,
reports and audits. Every transformation is a plain function over DataFrames, so callers
compose them into one Catalyst plan.
"""

__version__ = "0.1.0"
