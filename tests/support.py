"""Helpers for building test inputs and comparing results."""

from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally import schemas
from playtally.definitions import with_shared_views
from playtally.sources.tables import Partition, StoredTable

TABLE_SCHEMAS = {
    "manifests": schemas.MANIFESTS,
    "segments": schemas.SEGMENTS,
    "content_catalog": schemas.CATALOG,
    "routes": schemas.ROUTES,
    "xml_objects": schemas.OBJECTS,
    "playback_history": schemas.PLAYBACKS,
}


def make_arrow_table(records: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Columns missing from a dict are null."""
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, records: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def write_snapshot(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write a Parquet snapshot and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_records(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def fetch_sql_rows(folder: str, sql: str) -> list[tuple]:
    """Run a query in DuckDB with the shared views available and return its rows."""
    with connect_duckdb(folder) as connection:
        return connection.sql(with_shared_views(sql)).fetchall()


def _to_hashable(row: Iterable) -> tuple:
    return tuple(tuple(value) if isinstance(value, list) else value for value in row)


def rows(df: DataFrame) -> list[tuple]:
    table = df.toArrow()
    return [
        _to_hashable(row)
        for row in zip(*(c.to_pylist() for c in table.columns), strict=True)
    ]


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows and their counts match, ignoring order and with a float tolerance."""
    actual_counts, expected_counts = (
        Counter(rows(data) if isinstance(data, DataFrame) else map(_to_hashable, data))
        for data in (actual, expected)
    )
    extra = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    assert len(extra) == len(missing), f"extra: {extra[:3]}, lacking: {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_rows_equal(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After an action, this is the final AQE plan."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def list_input_files(table: StoredTable, *partitions: Partition) -> list[str]:
    return sorted(table.read(partitions or None).inputFiles())
