"""Test helpers for comparing rows regardless of order and for inspecting query plans."""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def collect_rows(frame: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in frame.toArrow().columns)))


def get_executed_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def executed_steps(frame: DataFrame, name: str, column: str) -> list:
    """Execute the DataFrame and return the final plan's nodes that have the given name and output `column`."""

    def walk_plan(node) -> Iterator:
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    execution = frame._jdf.queryExecution()
    execution.toRdd().count()
    matching_nodes = (
        node for node in walk_plan(execution.executedPlan()) if node.nodeName() == name
    )
    return [
        node for node in matching_nodes if column in list(node.schema().fieldNames())
    ]


def n_shuffled(frame: DataFrame, column: str) -> int:
    """Execute the DataFrame and count the records written by shuffles that include `column`."""
    shuffles = executed_steps(frame, "Exchange", column)
    return sum(
        shuffle.metrics().apply("shuffleRecordsWritten").value() for shuffle in shuffles
    )


def assert_scalable_plan(frame: DataFrame) -> None:
    """Assert that the plan has no Cartesian or nested loop join, row-at-a-time Python UDF, or unpartitioned window."""
    match = re.search(
        r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort .*\n.*SinglePartition",
        get_executed_plan(frame),
    )
    assert not match, match[0]


def read_table_rows(warehouse: str, table: str) -> list[dict]:
    return pq.read_table(f"{warehouse}/{table}.parquet").to_pylist()


def connect_duckdb(warehouse: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(warehouse).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows and value types match in any order. Floats use a tolerance, as summation order can vary."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_cells_equal, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched: {(actual_rows[len(expected_rows) :] or expected_rows[len(actual_rows) :])[:3]}"


def assert_matches_sql(frame: DataFrame, warehouse: str, sql: str) -> None:
    with connect_duckdb(warehouse) as connection:
        expected = connection.sql(sql)
        assert frame.columns == expected.columns
        assert_scalable_plan(frame)
        assert_same_rows(frame, expected.fetchall())


def _row_sort_key(row: tuple) -> tuple:
    non_float_cells = [repr(cell) for cell in row if not isinstance(cell, float)]
    return non_float_cells, [
        f"{cell:.6e}" if isinstance(cell, float) else "" for cell in row
    ]


def _cells_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return type(one) is type(other) and one == other
