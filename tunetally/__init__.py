"""Royalty analytics on Spark.

Reads a music distributor's royalty exports for any number of artist catalogs
and computes revenue breakdowns, per-stream rates, release strategy, anomaly,
forecast and segmentation reports as Spark DataFrame operators.

Every operator takes prepared sale lines (see ``tunetally.operators.prepare``)
and a catalog key ``by`` (default ``("account_id",)``) and returns a flat
DataFrame with one row per catalog and report key.
"""

CATALOG = ("account_id",)

__all__ = ["CATALOG"]
