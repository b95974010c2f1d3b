"""Layer, table and column descriptions, shown to SQL users by ``DESCRIBE``."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field


@dataclass(frozen=True)
class Descriptions:
    """Descriptions keyed by layer, table or column name.

    A table key is ``table`` or ``layer.table``, and a column key is ``column``, ``table.column``
    or ``layer.table.column``. Matching is case-insensitive, and the most qualified name wins.
    """

    layers: Mapping[str, str] = field(default_factory=dict)
    tables: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        for section, descriptions in asdict(self).items():
            if not isinstance(descriptions, Mapping):
                raise ValueError(f"{section} must map names to descriptions")
            for name, text in descriptions.items():
                if not isinstance(text, str) or not text.strip():
                    raise ValueError(
                        f"the description of {name} is blank or not a text"
                    )

    @classmethod
    def from_json(cls, text: str) -> Descriptions:
        try:
            return cls(**json.loads(text))
        except TypeError as error:
            raise ValueError(
                f"descriptions are layers, tables and columns: {error}"
            ) from error

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    def of(self, *path: str) -> str | None:
        """Return the description for a (layer), (layer, table) or (layer, table, column) path."""
        declared = (self.layers, self.tables, self.columns)[len(path) - 1]
        descriptions = {name.lower(): text for name, text in declared.items()}
        candidates = (".".join(path[start:]).lower() for start in range(len(path)))
        return next(
            (descriptions[name] for name in candidates if name in descriptions), None
        )


def resolve_description(sources: Sequence[Descriptions], *path: str) -> str | None:
    """Return the first description of ``path`` found in ``sources``, or None."""
    return next(filter(None, (source.of(*path) for source in sources)), None)


DEFAULT_DESCRIPTIONS = Descriptions(
    layers={
        "raw": "Landed files as they came, with times as epoch nanoseconds",
        "bronze": "Trips with ids and verdicts, split into clean and rejected",
        "silver": "Trips with names for their codes, and the versions of corrected trips",
        "gold": "Aggregates for reports",
        "monitoring": "Results of checks, and the health of the feed",
    },
    tables={
        "yellow_taxi_trips_raw": "The latest trip file, under its own column names",
        "stg_taxi_trips": "Every raw row with its trip id and verdict; repeats stay",
        "stg_taxi_trips_clean": "The valid trips with exact types",
        "stg_taxi_trips_rejected": "The rows that break a rule, as staged",
        "stg_taxi_trips_quarantine": "Valid trips with a value too large for its clean type",
        "stg_taxi_trips_distinct": "One clean row for each trip id",
        "stg_taxi_trips_history": "The staged rows of many sources, each reloadable alone",
    },
    columns={
        "trip_id": "MD5 of vendor, both times, total, both locations and the forwarding flag",
        "vendor_id": "The vendor that reported the trip",
        "pickup_datetime": "Wall-clock start; a whole number is nanoseconds since 1970",
        "dropoff_datetime": "Wall-clock end; a whole number is nanoseconds since 1970",
        "stg_taxi_trips_clean.pickup_datetime": "Wall-clock start, floored to microseconds",
        "stg_taxi_trips_clean.dropoff_datetime": "Wall-clock end, floored to microseconds",
        "trip_distance": "Miles",
        "pu_location_id": "The zone of the pickup",
        "do_location_id": "The zone of the dropoff",
        "total_amount": "The amount billed, meant to be the sum of the charges",
        "reason_flag": "The first rule that the row breaks, or Valid",
        "stg_taxi_trips_rejected.reason_flag": "The first rule that the row breaks",
        "extra_columns": "The file's undeclared columns; read one as extra_columns:name::type",
    },
)
