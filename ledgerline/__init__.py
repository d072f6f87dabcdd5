"""ledgerline: batch ETL and sales analytics for a shop, written as Spark DataFrame jobs.

Sources read extracts, landed files and API responses; operators clean, cast, filter,
enrich and aggregate them; sinks load warehouse tables by append, replace or upsert;
plans are the jobs and reports built from those pieces.
"""

__version__ = "0.1.0"
