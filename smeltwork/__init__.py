"""Bronze, silver and gold customer tables and release-notes digests on Apache Spark."""

from smeltwork.run import Run
from smeltwork.session import build_session
from smeltwork.sources.managed import ManagedNamespace
from smeltwork.sources.tables import Namespace, Storage

__all__ = ["ManagedNamespace", "Namespace", "Run", "Storage", "build_session"]
