"""Fraud analytics for hotel bookings on Apache Spark."""

from staywatch.settings import Settings
from staywatch.sources.readers import Sources
from staywatch.sources.store import TableStore

__all__ = ["Settings", "Sources", "TableStore"]
