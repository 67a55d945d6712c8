"""Helpers for building small test inputs and comparing results as multisets of rows."""

import struct
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyweir.operators.interval_join import PAIRS_PER_TILE
from tallyweir.operators.ordered import BLOCK_SIZE
from tallyweir.operators.skew import HOT_KEY_ROWS, MAX_BROADCAST_BYTES
from tallyweir.plans.places import INPUT_SCHEMAS
from tallyweir.sources.schemas import RAW_RECORD_SCHEMA

START_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)
HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

# Force small inputs through the large-input code paths: blocks, sorts, grids and salted joins.
LARGE_INPUT_CONF = {
    BLOCK_SIZE.key: "4",
    HOT_KEY_ROWS.key: "8",
    PAIRS_PER_TILE.key: "4",
    MAX_BROADCAST_BYTES.key: "-1",
}


def at(ms: float) -> datetime:
    return START_TIME + timedelta(milliseconds=ms)


def wire(content: str | int | bytes | None) -> bytes | None:
    """Serialize text as UTF-8 and integers as big-endian int64. Pass bytes and None through."""
    if isinstance(content, int):
        return struct.pack(">q", content)
    return content.encode() if isinstance(content, str) else content


def record(offset, key=None, value=None, ms=0, partition=0, **extra_columns) -> dict:
    return {
        "partition_no": partition,
        "log_offset": offset,
        "sent_at": at(ms),
        "record_key": wire(key),
        "record_value": wire(value),
        **extra_columns,
    }


def create_dataframe(spark, rows, schema=RAW_RECORD_SCHEMA):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def append_input_files(data_dir: Path, **inputs) -> None:
    """Append one Parquet file with the given rows to each named input table."""
    for name, rows in inputs.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        staging_path = table_dir / f"_{uuid.uuid4().hex}.parquet"
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[name])),
            staging_path,
        )
        staging_path.rename(table_dir / staging_path.name.lstrip("_"))


def run_checks_concurrently(spark, request, check) -> dict:
    """Run ``check(session, job)`` for each job the fixture's tests use; return completed futures.

    Jobs run concurrently because single-threaded query planning dominates on small inputs.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    jobs = [test.callspec.params["job"] for test in tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {job: pool.submit(check, spark.newSession(), job) for job in jobs}


def run_duckdb_query(data_dir: Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql).arrow())


def to_row_multiset(result) -> Counter:
    """Convert a DataFrame or Arrow table to a row multiset, rounding floats to 10 significant digits."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [map(_normalize_value, column.to_pylist()) for column in table.columns]
    return Counter(zip(*columns))


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_rows_equal(result, expected) -> None:
    actual = to_row_multiset(result)
    expected = Counter(expected)
    missing = list(expected - actual)[:5]
    unexpected = list(actual - expected)[:5]
    assert not missing and not unexpected, f"missing {missing}, surplus {unexpected}"


def assert_matches_sql(df, data_dir: Path, sql: str) -> int:
    """Assert that column names, types and rows match the DuckDB result. Return the row count."""
    actual = df.toArrow()
    expected = run_duckdb_query(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_rows_equal(actual, to_row_multiset(expected))
    return actual.num_rows


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(value.values())
    if isinstance(value, list):
        return tuple(value)
    return float(f"{value:.10g}") if isinstance(value, float) else value
