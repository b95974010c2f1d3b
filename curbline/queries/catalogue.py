"""Registry of all public query functions, keyed by name."""

from __future__ import annotations

import inspect

from curbline.queries import (
    audits,
    bronze,
    estimates,
    incremental,
    layers,
    marts,
    steps,
    streams,
)

QUERIES = {
    name: function
    for module in (
        bronze,
        layers,
        steps,
        audits,
        incremental,
        marts,
        streams,
        estimates,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
