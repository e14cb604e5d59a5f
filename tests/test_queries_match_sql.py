"""Every query with a reference SQL statement returns the same rows and schema as DuckDB."""

import importlib
import math
import pkgutil
from pathlib import Path

import duckdb
import pytest

import colink.queries


def load_query_specs() -> dict[str, tuple]:
    specs = {}
    for module_info in pkgutil.iter_modules(colink.queries.__path__):
        module = importlib.import_module(f"colink.queries.{module_info.name}")
        for attr_name, statement in vars(module).items():
            if attr_name.endswith("_SQL"):
                name = attr_name.removesuffix("_SQL").lower()
                specs[name] = getattr(module, name), statement
    return specs


QUERIES = load_query_specs()


@pytest.fixture(scope="module")
def results(request, spark, background):
    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    items = (item for item in request.session.items if item.module is request.module)
    selected_cases = (item.callspec.params for item in items)
    return {
        (case["name"], case["data"]): background(
            run_query, QUERIES[case["name"]][0], request.getfixturevalue(case["data"])
        )
        for case in selected_cases
    }


def same_value(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12) or repr(actual) == repr(
            expected
        )
    return actual == expected


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_query_matches_sql(request, results, name, data):
    conn = duckdb.connect()
    for table_path in Path(request.getfixturevalue(data)).glob("*.parquet"):
        conn.read_parquet(str(table_path)).create_view(table_path.stem)
    expected = conn.sql(QUERIES[name][1])
    actual = conn.from_arrow(results[name, data].result())

    assert (actual.columns, actual.types) == (expected.columns, expected.types)
    columns_doubles_last = sorted(
        zip(expected.types, expected.columns), key=lambda c: c[0] == "DOUBLE"
    )
    order_by = ", ".join(f'"{column}"' for _, column in columns_doubles_last)
    actual = actual.order(order_by).fetchall()
    expected = expected.order(order_by).fetchall()
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(same_value, actual_row, expected_row)
        ), (actual_row, expected_row)
