"""Tests that QUERIES.md stays in sync with the code."""

import inspect
import re
from pathlib import Path

from curbline.queries.catalogue import QUERIES


def test_every_query_is_listed_with_its_docstring():
    text = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    documented_queries = dict(
        re.findall(r"^\| `(\w+)` \| (.*) \|$", text, re.MULTILINE)
    )
    assert documented_queries == {
        name: inspect.getdoc(query) for name, query in QUERIES.items()
    }
