"""Regulatory data engine on Spark.

Loads raw drug, device and food safety extracts into nested tables,
links them to shared product identifiers, keeps them current with
incremental loads, answers search / count / sort / page requests and
writes partitioned bulk exports. Every operator is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
