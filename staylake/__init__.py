"""staylake: short-term rental analytics on Apache Spark.

Raw host, listing and review data is landed from CSV, refined through
bronze, silver and gold tables, checked for quality, matched to calendar
events such as full moons, and summarised into report tables.  Every step
is a DataFrame transformation, so the same code runs on a laptop and on a
cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
