"""Tests for file drop ingestion, using synthetic valid and malformed records."""

from decimal import Decimal
from pathlib import Path

from remitlake.sources.tables import read_table
from remitlake.streaming.file_drops import FILE_DROP_COLUMNS, load_file_drops
from tests.rows import parse_utc
from tests.support import index_by_key, stopped_before

HEADER = ",".join(FILE_DROP_COLUMNS)


def drop(landing_dir: str, filename: str, *lines: str) -> None:
    file_path = Path(landing_dir, filename.rpartition(".")[2], filename)
    file_path.parent.mkdir(parents=True, exist_ok=True)
    file_path.write_text("\n".join(lines) + "\n", encoding="utf-8", newline="")


def test_loads_each_file_once_and_quarantines_malformed_records(spark, source, target):
    valid_record = (
        '1,T1," a ""b"",\r\né ",0.10,6.000001,,0.25,true,2025-12-31T12:00:00.000001Z'
    )
    drop(source, "monday.csv", HEADER, valid_record, "2,T2,,lots,6,,,,", "3,T3")
    drop(
        source,
        "monday.json",
        '{"transaction_sk": 4, "remit_reference": ""}',
        '{"transa',
        "{}",
    )
    loaded_rows = index_by_key(load_file_drops(spark, source, target), "transaction_sk")
    assert loaded_rows.keys() == {1, 4}
    assert loaded_rows[1]["remit_reference"] == ' a "b",\r\né '
    assert loaded_rows[1]["fx_rate"] == Decimal("6.000001")
    assert loaded_rows[1]["ingestion_timestamp"] == parse_utc(
        "2025-12-31 12:00:00.000001"
    )
    assert (loaded_rows[4]["file_format"], loaded_rows[4]["remit_reference"]) == (
        "json",
        None,
    )

    drop(source, "tuesday.json", '{"transaction_sk": 5}')
    with stopped_before("erp_transfers_errors"):
        load_file_drops(spark, source, target)
    assert index_by_key(
        load_file_drops(spark, source, target), "transaction_sk"
    ).keys() == {1, 4, 5}
    error_counts_df = (
        read_table(spark, target, "erp_transfers_errors").groupBy("file_format").count()
    )
    assert index_by_key(error_counts_df, "file_format", "count") == {
        "csv": 2,
        "json": 2,
    }
