"""Test helpers for comparing results and building input tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicloom.operators.blocks import BLOCK_SIZE_KEY
from topicloom.operators.joins import BROADCAST_LIMIT_KEY
from topicloom.sources.tables import SCHEMAS
from topicloom.sources.text import SPLIT_BYTES_KEY

# Lower every size limit so that small inputs exercise the large-data code paths.
SMALL_LIMITS_CONF = {
    BROADCAST_LIMIT_KEY: 600,
    BLOCK_SIZE_KEY: 200,
    SPLIT_BYTES_KEY: 7,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 16,
}
DATASET_CONFS = {"sample": {}, "awkward": SMALL_LIMITS_CONF, "empty": {}}


def parametrize_plans(*plans):
    """Parametrize a test so that the ``result`` fixture provides each plan's output."""
    return pytest.mark.parametrize("plan", plans, ids=lambda plan: plan.__name__)


def run_sql(sql, data_dir):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return pa.table(connection.sql(sql).arrow())


def read_rows(data_dir, table_name):
    """Read an input table as a list of dictionaries."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def append_rows(data_dir, table_name, rows):
    """Append row tuples to an input table as a new Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def collect_sorted_rows(df, *keys):
    """Collect a DataFrame as a list of dictionaries sorted by ``keys``."""
    return df.toArrow().sort_by([(key, "ascending") for key in keys]).to_pylist()


def group_rows(rows, key):
    """Group rows into lists by ``key``, preserving input order."""
    groups = {}
    for row in rows:
        groups.setdefault(row[key], []).append(row)
    return groups


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the query's columns, types and rows, ignoring row order (float tolerance 1e-9)."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert actual_field.type.id == expected_field.type.id, actual_field.name
    assert_same_rows(_as_tuples(actual), _as_tuples(expected))


def assert_same_rows(actual, expected):
    """Assert that two collections of tuples are equal, ignoring order (float tolerance 1e-9)."""
    assert len(actual) == len(expected)
    sorted_results = (
        sorted(rows, key=lambda row: repr(_mask_floats(row)))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results):
        assert _close(actual_row, expected_row), (actual_row, expected_row)


def _as_tuples(table):
    columns = [
        (
            [value and sorted(value) for value in column.to_pylist()]
            if pa.types.is_map(column.type)
            else column.to_pylist()
        )
        for column in table.columns
    ]
    return list(zip(*columns))


def _mask_floats(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return [_mask_floats(item) for item in value]
    return 0 if isinstance(value, float) else value


def _close(a, b):
    if isinstance(a, dict) and isinstance(b, dict):
        return _close(list(a.items()), list(b.items()))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
