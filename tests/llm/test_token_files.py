"""Tests that token files round-trip token IDs in order and have the ORC layout that readers rely on."""

from itertools import accumulate
from pathlib import Path

import pytest

from remitlake.llm import queries
from remitlake.llm.token_files import read_token_files, write_token_files
from remitlake.session import overriding
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    crc32,
    make_documents_df,
    library_ids,
    generate_prose,
)
from tests.support import read_source_rows, index_by_key, get_query_plan


def test_round_trips_all_rows_in_doc_id_order(spark, odd_docs, byte_tokenizer, target):
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(odd_docs, byte_tokenizer, target, end_id=2)
    assert len(list(Path(target, "shards").glob("*.orc"))) > 3

    stored = read_token_files(spark, target).orderBy("start").collect()
    expected = [
        (doc_id, [*library_ids(byte_tokenizer, text), 2])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.ids) for row in stored
    ) == to_sorted_tuples(expected)
    non_null_ids = sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None)
    assert [row.doc_id for row in stored] == non_null_ids + [None] * (
        len(EDGE_CASE_ROWS) - len(non_null_ids)
    )
    assert [row.start + row.n_tokens for row in stored] == list(
        accumulate(len(row.ids) for row in stored)
    )


def test_empty_output_is_readable_and_not_overwritten(
    spark, no_docs, byte_tokenizer, target
):
    write_token_files(no_docs, byte_tokenizer, target, end_id=2)
    assert read_token_files(spark, target).collect() == []
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_files(no_docs, byte_tokenizer, target, end_id=2)


@pytest.fixture(scope="module")
def striped(spark, byte_tokenizer, tmp_path_factory) -> str:
    """Write one multi-stripe ORC shard with the even doc IDs below 24,000 and return the output directory."""
    output_dir = str(tmp_path_factory.mktemp("striped"))
    docs = make_documents_df(
        spark, [(2 * n, generate_prose(n, 20)) for n in range(12_000)]
    )
    with overriding(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_files(
            docs, byte_tokenizer, output_dir, end_id=2, stripe_bytes=2**16
        )
    return output_dir


def test_stripes_use_run_length_encoding_and_doc_id_bloom_filter(spark, striped):
    [shard_path] = Path(striped, "shards").glob("*.orc")
    apache = spark._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(
        apache.hadoop.fs.Path(str(shard_path)), options
    )
    assert len(reader.getStripes()) > 3 and reader.getRowIndexStride() == 1_000

    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {
        (stream.getColumn(), stream.getKind().name())
        for stream in footer.getStreamsList()
    }
    assert {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= streams
    assert (
        footer.getColumns(reader.getSchema().getMaximumId()).getKind().name()
        == "DIRECT_V2"
    )


def test_single_file_is_split_across_tasks(spark, striped):
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        partition_ids_df = read_token_files(spark, striped).selectExpr(
            "spark_partition_id() AS task"
        )
        assert (
            partition_ids_df.distinct().count() > 3
            and partition_ids_df.count() == 12_000
        )


@pytest.mark.parametrize(
    "doc_id, found, rows_decoded", [(3_010, 1, 1_000), (3_011, 0, 0)]
)
def test_point_lookup_decodes_at_most_one_row_group(
    spark, striped, doc_id, found, rows_decoded
):
    lookup = read_token_files(spark, striped).filter(f"doc_id = {doc_id}")
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert len(lookup.collect()) == found
    assert f"EqualTo(doc_id,{doc_id})" in get_query_plan(lookup)
    scan = lookup._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == rows_decoded


def test_query_reports_offsets_and_checksums(spark, sample_lake, byte_tokenizer):
    expected, start = [], 0
    for doc_id, text in sorted(
        index_by_key(
            read_source_rows(sample_lake, "documents"), "doc_id", "text"
        ).items()
    ):
        ids = [*library_ids(byte_tokenizer, text), 2]
        expected.append((doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    assert to_sorted_tuples(
        queries.token_file_index(spark, sample_lake)
    ) == to_sorted_tuples(expected)
