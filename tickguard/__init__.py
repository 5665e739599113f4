"""tickguard: integrity checks for a prediction-market price feed, built on Spark.

The library turns raw venue frames into canonical events, gates them with a data
contract, flags suspicious price and volume behaviour in batch and in Structured
Streaming, rebuilds reporting marts from the landed lake, reconciles streaming
alerts against a batch recomputation and scores final prices against outcomes.

Every operator is a ``DataFrame -> DataFrame`` function written with built-in
Spark SQL expressions, so Catalyst can prune columns, push filters into the
Parquet scan and keep the work inside whole-stage code generation.
"""

__all__ = ["schemas"]
