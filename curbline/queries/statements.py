"""DuckDB SQL equivalents of the queries, written against views named after the input files.

A statement may reference ``<input>_staged``, ``<input>_valid`` and ``<input>_clean`` for any trip
input, as well as ``latest_deliveries``. Their definitions are prepended as CTEs.
"""

from __future__ import annotations

from importlib.resources import files

from curbline.queries import inputs

_SQL_DIR = files(__package__) / "sql"
_TRIP_INPUTS = (inputs.MONTH, inputs.NEXT_MONTH, inputs.EARLIER_LOAD, inputs.FEED)


def list_statement_names() -> list[str]:
    names = (file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())
    return sorted(name for name in names if not name.startswith("_"))


def load_statement(name: str) -> str:
    return prepend_ctes(_read(name))


def prepend_ctes(sql: str) -> str:
    shared_ctes = [_read("_latest_deliveries")] if "latest_deliveries" in sql else []
    used_sources = [
        source
        for source in _TRIP_INPUTS
        if _references_source(source, "".join([sql, *shared_ctes]))
    ]
    ctes = [*map(_render_trip_ctes, used_sources), *shared_ctes]
    if not ctes:
        return sql
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})"


def _references_source(source: str, sql: str) -> bool:
    return any(f"{source}_{suffix}" in sql for suffix in ("staged", "valid", "clean"))


def _render_trip_ctes(source: str) -> str:
    return _read("_trip_tables").format(
        source=source,
        nanos="" if source == inputs.EARLIER_LOAD else "epoch_ns",
        carried=", delivery_id, batch_id, received_at" if source == inputs.FEED else "",
    )


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
