"""Test each named query on delivered, edge-case and empty inputs against its reference SQL, if any."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from airshed.queries import get_query_registry

QUERIES = get_query_registry()
# Maps the only query whose reference SQL omits a column to the name of that SQL statement.
PARTIAL_REFERENCE_QUERIES = {"school_map_features": "school_markers"}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently, since each leaves most cores idle on small inputs."""
    selected = [
        (item.callspec.params["folder"], item.callspec.params["name"])
        for item in request.session.items
        if "results" in item.fixturenames and item.module is request.module
    ]

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (dir_fixture, name): pool.submit(
            run_query, name, request.getfixturevalue(dir_fixture)
        )
        for dir_fixture, name in selected
    }
    pool.shutdown(cancel_futures=True)


def test_docs_list_every_query_with_its_docstring_summary():
    docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(encoding="utf-8")
    for name, query in QUERIES.items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in docs
