"""snapmart: Spark jobs for periodic snapshot data of short-term-rental listings.

Raw snapshot files (listings, calendar, reviews) are loaded as text with lineage,
typed and deduplicated in staging, turned into slowly-changing dimensions and a
point-in-time calendar fact, and summarised into occupancy, revenue and price
analytics. Data-quality checks and load audits run over the same tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
