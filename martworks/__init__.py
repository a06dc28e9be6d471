"""PySpark jobs for an e-commerce data warehouse: ingestion, marts, history, data quality checks and streaming."""

from martworks.session import build_session
from martworks.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
