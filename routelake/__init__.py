"""routelake: trip analytics on Spark.

Trip files land as text, are refined into bronze, silver and gold Parquet
layers, and feed route, regional, spatial and data-source questions. Every
transform is a DataFrame -> DataFrame function built from Spark's own
operators, so Catalyst plans and distributes the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
