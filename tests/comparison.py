"""Compare Spark results with each other and with reference SQL run on the same input directory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from studylake.queries.definitions import sql_definition


def run_sql(sql: str, input_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in ``input_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table in Path(input_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.sql(f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def run_reference_query(name: str, input_dir: str | Path) -> list[dict]:
    """Run the named SQL definition and return its rows."""
    return run_sql(sql_definition(name), input_dir).to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _normalize_table(table: pa.Table) -> pa.Table:
    fields = [
        pa.field(
            f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        )
        for f in table.schema
    ]
    names = sorted(
        table.column_names,
        key=lambda name: (pa.types.is_floating(table[name].type), name),
    )
    return (
        table.cast(pa.schema(fields))
        .select(names)
        .sort_by([(name, "ascending") for name in names])
    )


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring order. Floats are compared with a tolerance."""
    left, right = (
        _normalize_table(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert dict(zip(left.column_names, left.schema.types)) == dict(
        zip(right.column_names, right.schema.types)
    )
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows instead of {right.num_rows}"
    for name in left.column_names:
        if pa.types.is_floating(left[name].type):
            assert left[name].null_count == right[name].null_count, name
            np.testing.assert_allclose(
                left[name].to_numpy(), right[name].to_numpy(), 1e-9, 1e-11, err_msg=name
            )
        elif not left[name].equals(right[name]):
            index = next(
                i
                for i, (a, b) in enumerate(
                    zip(left[name].to_pylist(), right[name].to_pylist())
                )
                if a != b
            )
            raise AssertionError(
                f"{name}: {left.slice(index, 1).to_pylist()} != {right.slice(index, 1).to_pylist()}"
            )


def assert_matches_reference(
    actual: DataFrame | pa.Table, name: str, input_dir: str | Path
) -> None:
    """Assert that ``actual`` matches the result of the named SQL definition on ``input_dir``."""
    assert_same_table(actual, run_sql(sql_definition(name), input_dir))


def prefetch_results(
    request: pytest.FixtureRequest, run_job: Callable[[str], Any]
) -> Iterator[dict[str, Future]]:
    """Call ``run_job`` concurrently on the ``name`` parameter of each selected test that uses the calling fixture.

    Jobs on tiny inputs mostly wait on their own steps, so this takes about half as long as running them sequentially.
    """
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = dict.fromkeys(item.callspec.params["name"] for item in test_items)
    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(run_job, name) for name in names}
        pool.shutdown(cancel_futures=True)
