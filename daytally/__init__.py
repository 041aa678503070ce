"""Build daily habit facts and monthly goal reports from chat messages with Apache Spark."""

from daytally.session import build_session
from daytally.sources.warehouse import Snapshot, Warehouse

__all__ = ["Snapshot", "Warehouse", "build_session"]
