"""Helpers for building small data folders and comparing results with their SQL definitions."""

import json
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.maintenance.appended_table import AppendOnlyTable
from tallyhouse.maintenance.keyed_table import KeyedTable
from tallyhouse.operators.frames import literal_frame
from tallyhouse.sources.data_folder import LANDED_LOG_SCHEMAS, RESPONSES_SCHEMA
from tallyhouse.sources.schemas import WHOLE, make_struct
from tallyhouse.storage.files import Location

BUDGET_PLAN_SCHEMA = make_struct(
    "budget_id", "category_id", **{f"m2026_{month:02}": WHOLE for month in range(1, 13)}
)
TABLE_SCHEMAS = {
    **LANDED_LOG_SCHEMAS,
    "api_responses": RESPONSES_SCHEMA,
    "budget_plan": BUDGET_PLAN_SCHEMA,
}

# Disable automatic broadcast joins so that jobs use the code paths meant for large tables.
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

Row = dict[str, object]


def sample_folder(scale_factor: str) -> str:
    """Return the path of the sample data folder for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_timestamp(day: int, month: int = 1) -> str:
    """Return the run timestamp for noon UTC on the given day in 2026."""
    return f"2026{month:02}{day:02}T120000Z"


def as_table(table_name: str, rows: Iterable[Row]) -> pa.Table:
    """Build an Arrow table from rows using the named table's schema.

    Missing fields become null. Dicts and lists in string columns are serialized as JSON.
    """
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])

    def serialize_value(column: str, value: object) -> object:
        is_json = schema.field(column).type == pa.string() and isinstance(
            value, dict | list
        )
        return json.dumps(value) if is_json else value

    records = [
        {column: serialize_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def as_frame(spark: SparkSession, table_name: str, rows: Iterable[Row]) -> DataFrame:
    """Build a DataFrame from rows in the same way as :func:`as_table`."""
    values = [list(row.values()) for row in as_table(table_name, rows).to_pylist()]
    return literal_frame(spark, values, TABLE_SCHEMAS[table_name].toDDL())


def write_folder(data_dir: Path, **tables: Iterable[Row]) -> str:
    """Write a data folder of Parquet tables. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            as_table(name, tables.pop(name, ())), data_dir / f"{name}.parquet"
        )
    assert not tables, f"Unknown tables: {list(tables)}"
    return str(data_dir)


def data_files(location: Location) -> dict[str, int]:
    """Map each Parquet file under a location to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(location.path).rglob("*.parquet")
    }


def corrupt_file(path: Path) -> None:
    """Zero out a file, preserving its size and timestamps, to verify that it is never read."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override configuration on the shared Spark session."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_after_update(number: int) -> Iterator[None]:
    """Inject a job failure immediately after the n-th keyed table update is applied."""
    update_counter = count(1)

    def patch_update(table_cls: type) -> AbstractContextManager:
        original_update = table_cls.update

        def update_then_fail(*args: object, **kwargs: object) -> DataFrame:
            applied_df = original_update(*args, **kwargs)
            if next(update_counter) == number:
                raise SimulatedJobFailure
            return applied_df

        return mock.patch.object(table_cls, "update", update_then_fail)

    with patch_update(KeyedTable), patch_update(AppendOnlyTable):
        yield


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in an in-process DuckDB with a view for each table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def to_arrow(df: DataFrame) -> pa.Table:
    """Convert a DataFrame to an Arrow table with timezone-naive UTC timestamps."""
    table = df.toArrow()
    naive_fields = [
        pa.field(
            f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        )
        for f in table.schema
    ]
    return table.cast(pa.schema(naive_fields))


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples ordered by :func:`sort_rows`."""
    table = to_arrow(result) if isinstance(result, DataFrame) else result
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sort_rows(zip(*values, strict=True))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order with nulls first."""
    return sorted(rows, key=_sort_key)


def _sort_key(row: Sequence) -> list[tuple]:
    def value_sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, value)
        return (0,) if value is None else (1, value)

    return [value_sort_key(value) for value in row]


def assert_tables_equal(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual = to_arrow(result) if isinstance(result, DataFrame) else result
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for got, wanted in zip(
        collect_rows(actual, *sort_columns), collect_rows(expected, *sort_columns)
    ):
        assert all(
            map(_values_match, got, wanted)
        ), f"{sort_columns}\n   got {got}\nwanted {wanted}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted
