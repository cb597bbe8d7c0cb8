"""Helpers for building test data lakes, running reference SQL in DuckDB and comparing unordered results."""

import math
import os
import random
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from remitlake import definitions, schemas
from remitlake.sources.versions import VersionStore


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schemas.TABLES[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schemas.TABLES[table_name]
    )


def write_lake(lake_dir: str | Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each table, setting mtimes so streams read files in write order."""
    for table_name, rows in tables.items():
        table_dir = Path(lake_dir, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        file_path = table_dir / f"part-{part_number}.parquet"
        pq.write_table(make_arrow_table(table_name, rows), file_path)
        os.utime(file_path, (1.7e9 + part_number,) * 2)
    return str(lake_dir)


def read_source_rows(lake_dir: str, table_name: str) -> list[dict]:
    """Read a source table's rows without Spark."""
    return pq.read_table(Path(lake_dir, f"{table_name}.parquet")).to_pylist()


def run_sql(lake_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the lake's source tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in schemas.TABLES:
            path = Path(lake_dir, f"{table_name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table_name} AS FROM '{file_pattern}'")
        return connection.sql(query).to_arrow_table()


def run_reference_sql(lake_dir: str | Path, query_name: str) -> pa.Table:
    """Run the named reference SQL query against the lake."""
    return run_sql(lake_dir, definitions.sql(query_name))


def collect_rows(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Collect a result as a list of dictionaries, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else result


def index_by_key(result, key_col: str, value_col: str | None = None) -> dict:
    """Map each key to its row, or to `value_col` if given, and assert that keys are unique."""
    rows = collect_rows(result)
    by_key = {row[key_col]: row[value_col] if value_col else row for row in rows}
    assert len(by_key) == len(rows), f"{key_col} is not unique"
    return by_key


def group_by_key(
    rows: Iterable[dict], key_fn: Callable[[dict], object]
) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return groups


def _normalize_value(value) -> str:
    if isinstance(value, datetime):
        return str(value.astimezone(UTC))
    return repr(value.normalize() if isinstance(value, Decimal) else value)


def _sort_key(row: dict) -> tuple:
    exact_values = [
        _normalize_value(value)
        for value in row.values()
        if not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row.values() if isinstance(value, float)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right and isinstance(left, float) == isinstance(right, float)


def assert_same_rows(actual, expected) -> None:
    """Assert that two results have the same columns and rows, ignoring row order."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} != {list(expected_row)}"
        assert all(
            _values_equal(actual_row[col], expected_row[col]) for col in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"


def fuzz_samples(samples: list[str], characters: str, count: int = 20_000) -> list[str]:
    """Return the samples plus variants with random insertions, replacements and deletions."""
    rng, corpus = random.Random(5), set(samples)
    for _ in range(count):
        text = rng.choice(samples)
        for _ in range(rng.choice([1, 1, 2])):
            offset = rng.randrange(len(text) + 1)
            delete_count = rng.choice([0, 0, 1, 1, 4, 999])
            text = (
                text[:offset]
                + rng.choice([*characters, "", text])
                + text[offset + delete_count :]
            )
        corpus.add(text)
    return sorted(corpus)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def stopped_before(table: str, write: int = 1) -> Iterator[None]:
    """Inject a failure just before the table's n-th write and assert that the block raises it."""
    original_publish = VersionStore.publish
    write_attempts = []

    def publish_or_fail(self, *args):
        if self.name == table:
            write_attempts.append(self)
            if len(write_attempts) == write:
                raise InterruptedError("stopped for the test")
        original_publish(self, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(VersionStore, "publish", publish_or_fail)
        yield
