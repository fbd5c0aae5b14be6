"""offerlake: turn stored retail pages and product API responses into a clean offer catalog.

The package works on Spark DataFrames.  It reads stored captures (``payloads``)
with their request context, chooses the pages a crawl would have read, cuts
product tiles out of HTML and hits out of JSON, resolves prices, URLs and
SKUs, joins product detail pages, normalizes and validates the rows, and
publishes them to a daily CSV history and an insert-only catalog keyed by URL.
It never fetches pages itself.
"""

__all__ = ["functions", "operators", "plans", "queries", "schemas", "session", "sinks", "sources", "streaming"]
