"""Curbline ingests raw taxi trip files into validated, typed and quality-checked Spark tables."""

from curbline.session import build_session
from curbline.sources.warehouse import BuildError, Table, Warehouse

__all__ = ["BuildError", "Table", "Warehouse", "build_session"]
