"""Spark-based validation, warehousing and engagement analytics for a video-sharing site."""

__version__ = "0.1.0"
