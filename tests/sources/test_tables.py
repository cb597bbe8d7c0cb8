"""Tests that table writes are atomic and idempotent."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from remitlake.folders import HadoopFileSystem
from remitlake.schemas import BIGINT, build_struct
from remitlake.session import overriding
from remitlake.sources.catalog import DATABASES_SETTING
from remitlake.sources.fact_table import REQUIRED_COLUMNS, FactTable
from remitlake.sources.tables import BatchTable, Table, UpsertTable, register_views
from tests import rows as make
from tests.support import (
    assert_same_rows,
    read_source_rows,
    make_df,
    index_by_key,
    get_query_plan,
    collect_rows,
    write_lake,
)


def ids(table: Table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_replace_supports_self_overwrite_and_preserves_data_on_failure(spark, target):
    table = Table(spark, target, "numbers")
    table.replace(spark.range(3))
    table.replace(table.read().filter("id > 0"))
    with pytest.raises(Exception, match="disk full"):
        table.replace(table.read().filter(F.raise_error("disk full").isNull()))
    assert ids(table) == [1, 2]
    assert table.superseded() == [f"{target}/numbers/version=0"]


def test_failed_write_cleans_up_only_its_own_staging_directory(spark, target):
    table = Table(spark, target, "numbers")
    spark.range(1, numPartitions=1).write.parquet(f"{table.drafts}/killed")

    def write_then_fail(staging_path: str) -> None:
        spark.range(3).write.parquet(staging_path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        table.publish(write_then_fail, table.version_folder(0))
    assert [Path(file).parent.name for file in table.stray_files()] == ["killed"]


def test_replayed_batch_is_ignored_even_after_compaction(spark, target):
    table = BatchTable(spark, target, "numbers", build_struct(id=BIGINT))
    assert ids(table) == []
    table.append(spark.range(2), 0)
    table.append(spark.range(2), 0)
    table.replace(table.read())
    table.append(spark.range(2), 0)
    table.append(spark.range(2, 3), 1)
    assert ids(table) == [0, 1, 2]


def test_sequential_append_does_not_list_existing_batches(spark, target, monkeypatch):
    table = BatchTable(spark, target, "numbers", build_struct(id=BIGINT))
    table.append(spark.range(1), 0)
    monkeypatch.delattr(BatchTable, "next_batch")
    for batch_id in (1, 1, 2):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert ids(table) == [0, 1, 2]


def test_remove_rewrites_only_affected_files_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    table = BatchTable(
        spark, f"{tmp_path}/a lake, 100%", "numbers", build_struct(id=BIGINT)
    )
    for batch_id in range(3):
        table.append(
            spark.range(2 * batch_id, 2 * batch_id + 2, numPartitions=1), batch_id
        )

    def get_inodes() -> dict:
        return {
            file: file.stat().st_ino
            for file in tmp_path.rglob("batch=*/part-*.parquet")
        }

    original_inodes = get_inodes()
    table.remove(F.col("id") > 99, table.lake)
    assert get_inodes() == original_inodes and not table.superseded()

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(HadoopFileSystem, "copy_time")
        table.remove(spark.range(3), table.lake)
    table.remove(spark.range(3), table.lake)
    assert ids(table) == [3, 4, 5] and get_inodes().keys() == original_inodes.keys()
    assert [
        file.parent.name
        for file, inode in get_inodes().items()
        if original_inodes[file] == inode
    ] == ["batch=2"]
    assert spark.read.parquet(*table.superseded()).count() == 4


def test_fact_table_keeps_catalog_name_across_loads_and_versions(spark, source):
    table = FactTable(
        spark, write_lake(source, transaction_fact=[make.fact(1), make.fact(2)])
    )
    with overriding(spark, {DATABASES_SETTING: f"other=/elsewhere,curated={source}"}):
        assert table.declare() == "curated.transaction_fact"
        table.remove(F.col("transaction_sk") == 1, source)
        table.insert(
            make_df(
                spark,
                "transaction_fact",
                [make.fact(3), make.fact(4, date_sk=20260101)],
            )
        )
        table.remove(F.col("transaction_sk") == 3, source)
    assert index_by_key(
        spark.table("curated.transaction_fact"), "transaction_sk"
    ).keys() == {2, 4}


def test_upsert_keeps_latest_row_across_compaction(spark, target, monkeypatch):
    monkeypatch.setattr(UpsertTable, "FOLD_AFTER", 2)
    table = UpsertTable(
        spark, target, "latest", build_struct(id=BIGINT, value=BIGINT), ["id"]
    )
    for batch_id in (0, 1, 2, 2, 3):
        table.upsert(
            spark.range(batch_id, 4).withColumn("value", F.lit(batch_id).cast(BIGINT)),
            batch_id,
        )
    assert index_by_key(table.read(), "id", "value") == {0: 0, 1: 1, 2: 2, 3: 3}
    assert len(table.batches()) <= 2


def test_append_extends_source_table_without_modifying_source_files(spark, source):
    write_lake(source, kyc_profiles=[make.profile("old")])
    table = BatchTable(spark, source, "kyc_profiles")
    table.append(make_df(spark, "kyc_profiles", [make.profile("new")]), 0)
    assert register_views(spark, source) == ["kyc_profiles"]
    assert index_by_key(
        spark.sql("SELECT * FROM kyc_profiles"), "customer_id"
    ).keys() == {"old", "new"}
    assert len(read_source_rows(source, "kyc_profiles")) == 1


def test_repartitions_only_tables_with_few_files(spark, source):
    table = Table(
        spark,
        write_lake(source, customer_dim=[make.customer_version(1)]),
        "customer_dim",
    )
    assert "Exchange" in get_query_plan(table.spread(table.read()))
    for key in range(spark.sparkContext.defaultParallelism):
        write_lake(source, customer_dim=[make.customer_version(2 + key)])
    assert "Exchange" not in get_query_plan(table.spread(table.read()))


def test_fact_table_is_registered_with_description_properties_and_defaults(
    spark, target
):
    table = FactTable(spark, target)
    start_time = datetime.now(UTC)
    table.insert(
        make_df(spark, "transaction_fact", [make.fact(1)]).select(*REQUIRED_COLUMNS)
    )
    name = table.create_if_missing()
    [row] = collect_rows(spark.table(name))
    assert start_time <= row["ingestion_timestamp"] == row["last_updated_timestamp"]
    assert row["fraud_score"] is None
    assert spark.catalog.getTable(name).description
    properties = index_by_key(spark.sql(f"SHOW TBLPROPERTIES {name}"), "key", "value")
    assert (
        properties.items()
        >= {"domain": "finance", "sla": "high", "pii": "false"}.items()
    )


@pytest.mark.parametrize("column", ["date_sk", "fx_rate"])
def test_null_in_required_column_fails_entire_insert(spark, target, column):
    table = FactTable(spark, target)
    fact_df = make_df(
        spark, "transaction_fact", [make.fact(1), make.fact(2, **{column: None})]
    )
    with pytest.raises(Exception, match=f"{column} must not be null"):
        table.insert(fact_df)
    assert table.read().isEmpty()


def test_skewed_date_partition_is_split_into_files_sorted_by_customer(
    spark, hostile_lake, target
):
    table = FactTable(spark, target)
    table.insert(FactTable(spark, hostile_lake).read())
    assert_same_rows(table.read(), read_source_rows(hostile_lake, "transaction_fact"))

    single_day_df = table.read().withColumn("date_sk", F.lit(20251231).cast(BIGINT))
    table.replace(single_day_df)
    files = list(Path(table.location(), "date_sk=20251231").glob("*.parquet"))
    assert len(files) > 3
    for file in files:
        customer_keys = pq.ParquetFile(file).read()["customer_sk"].to_pylist()
        assert customer_keys == sorted(customer_keys)
