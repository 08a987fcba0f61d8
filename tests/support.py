"""Test helpers for building small tables and comparing results with each other and with DuckDB."""

import io
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.schema import TableSpec

# Disable partition coalescing and automatic broadcasts so small tables are joined and sorted like large ones.
NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class Stopped(Exception):
    """Raised to simulate a crash."""


def fail_after(
    target_cls: type, method_name: str, when: Callable[[object], bool] = lambda _: True
):
    """Return a patch that runs the method and then raises ``Stopped`` if ``when(instance)`` is true."""
    original = getattr(target_cls, method_name)

    def call_then_raise(self, *args):
        result = original(self, *args)
        if when(self):
            raise Stopped(method_name)
        return result

    return patch.object(target_cls, method_name, call_then_raise)


def fail_before(target_cls: type, method_name: str):
    """Return a patch that raises ``Stopped`` instead of running the method."""
    return patch.object(target_cls, method_name, side_effect=Stopped(method_name))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        _to_arrow_table(
            schema, [dict(zip(schema.names, row, strict=True)) for row in rows]
        ),
        schema,
    )


def create_df_from_spec(
    spark: SparkSession, spec: TableSpec, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the spec's schema, using null for columns missing from a row."""
    return spark.createDataFrame(_to_arrow_table(spec.schema, rows), spec.schema)


def local_path(uri: str) -> Path:
    return Path(unquote(urlparse(uri).path))


def write_dataset(
    data_dir: Path, spec: TableSpec, rows: Iterable[dict], name: str | None = None
) -> None:
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(spec.schema, rows), data_dir / f"{name or spec.name}.parquet"
    )


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return sorted(map(tuple, rows), key=_sort_key)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, tolerating floating-point error caused by summation order."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(actual, expected)


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in row
        if type(value) is not float
    ]
    return repr(exact_values), [value for value in row if type(value) is float]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
