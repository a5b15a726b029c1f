"""Every query that has cross-check SQL returns the same rows as that SQL does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import (
    assert_same_rows,
    query_duckdb,
    session_with_new_database,
    collect_dicts,
    write_inputs,
)
from wardlens.cli import available_queries
from wardlens.plans import deployment, publishing

QUERIES = available_queries()


def get_cross_check_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_cross_check_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]
CASES = [
    (data, name) for data in ("medium", "awkward", "empty") for name in QUERIES_WITH_SQL
]


@pytest.fixture(scope="module")
def folders(medium_dir, awkward_dir, tmp_path_factory):
    empty_dir = write_inputs(tmp_path_factory.mktemp("empty"))
    return {"medium": medium_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def pending(request, spark, folders):
    """The future rows of this module's selected cases. Small queries overlap well."""

    def run(data: str, name: str) -> list[dict]:
        publishes = QUERIES[name].__module__ in (
            publishing.__name__,
            deployment.__name__,
        )
        return collect_dicts(
            QUERIES[name](
                session_with_new_database(spark) if publishes else spark, folders[data]
            )
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {(case["data"], case["name"]): pool.submit(run, **case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data, name", CASES)
def test_query_agrees_with_sql(folders, pending, data, name):
    expected = query_duckdb(folders[data], get_cross_check_sql(name))
    assert_same_rows(pending[data, name].result(), expected)


@pytest.mark.parametrize(
    "data, name", [("empty", name) for name in QUERIES_WITHOUT_SQL]
)
def test_query_without_sql_handles_empty_tables(pending, data, name):
    rows = pending[data, name].result()
    if name == "model_run":
        assert [list(row.values()) for row in rows] == [
            [4, 0, None, None, 0, 0, None, 0, None]
        ]
    elif name == "catalog_publish":
        assert {row["registros"] for row in rows} == {0}
    elif name == "delivery_check":
        assert len(rows) == 19 and {row["observed"] for row in rows} == {0}
    else:
        assert rows == []
