"""landfall: a Spark-native loader and analytics layer for a bank's CSV landing area.

Raw CSV objects land in a bucket. landfall routes each object to a target table by a
manifest, binds and validates its lines against a field contract, stages the valid rows,
quarantines the rejects with their reasons, promotes a staged table to the curated layer
only when its quality gate passes, and reports monthly spend per customer and the top
customers by lifetime value, in batch or as objects arrive.

Everything runs as DataFrame / Spark SQL / Structured Streaming plans; no row-at-a-time
Python runs in the data path.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
