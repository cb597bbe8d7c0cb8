"""Tests that recorded lineage matches runs of all jobs and the propagation of synthetic email addresses."""

import re
from concurrent.futures import ThreadPoolExecutor
from inspect import signature
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from remitlake import tracing
from remitlake.cli import main
from remitlake.jobs import JOBS
from remitlake.plans.privacy import lineage
from remitlake.plans.privacy.masking import ENCRYPTION_KEY_SETTING
from remitlake.session import overriding, stage_as_parquet
from remitlake.sources.tables import Table, read_table
from tests import rows as make
from tests.support import collect_rows, write_lake


def find_email_columns(table_name: str, table: pa.Table) -> set[str]:
    email_pattern = re.compile(r"@[\w.]+\.example")
    return {
        f"{table_name}.{name}"
        for name, values in table.to_pydict().items()
        if email_pattern.search(str(values))
    }


@pytest.fixture(scope="module")
def runs(spark, hostile_folder, tmp_path_factory) -> dict[str, tuple[list, set]]:
    """Run each job and return its traced flows and the output columns containing email addresses."""
    base_dir = tmp_path_factory.mktemp("lineage")
    for file_format in ("csv", "json"):
        Path(base_dir, "drops", file_format).mkdir(parents=True)
    Path(base_dir, "drops/json/1").write_text(
        '{"transaction_sk": 1, "remit_reference": "a@b.example"}'
    )

    def run_job(name: str) -> tuple[list, set]:
        job, target = JOBS[name], base_dir / name
        source = f"{base_dir}/drops" if name == "load_file_drops" else hostile_folder
        options = (
            {"target": str(target)} if "target" in signature(job).parameters else {}
        )
        result_df, flows = lineage.trace_job(
            spark, name, lambda: job(spark, source, **options)
        )
        leaked_columns = find_email_columns(lineage.RESULT, result_df.toArrow())
        for file in target.rglob("part-*.parquet"):
            table_path = (
                str(file.relative_to(target))
                .replace("raw/source=", "raw_")
                .removeprefix("refined/")
            )
            leaked_columns |= find_email_columns(
                table_path.partition("/")[0], pq.ParquetFile(file).read()
            )
        return flows, leaked_columns

    with overriding(spark, {ENCRYPTION_KEY_SETTING: "00" * 16}), ThreadPoolExecutor(
        6
    ) as pool:
        return dict(zip(JOBS, pool.map(run_job, JOBS)))


def test_lineage_snapshot_matches_traced_jobs(runs, tmp_path):
    assert all(flows for flows, _ in runs.values())
    actual_path = tmp_path / lineage.RECORD.name
    actual_path.write_text(
        lineage.format_lineage_tsv(flow for flows, _ in runs.values() for flow in flows)
    )
    if actual_path.read_text() != lineage.RECORD.read_text():
        pytest.fail(
            f"The lineage has changed. Review {actual_path} and copy it to {lineage.RECORD}"
        )


def test_all_plaintext_email_columns_are_reported_as_exposed(
    spark, hostile_folder, runs
):
    graph = collect_rows(lineage.lineage_graph(spark, hostile_folder))
    assert {flow["job"] for flow in graph} == JOBS.keys()
    exposed = {(flow["job"], flow["writes"]) for flow in graph if flow["exposed"]}
    # File drops are external to the lake and are not scanned for PII.
    leaked = {
        (job, column)
        for job, (_, columns) in runs.items()
        for column in columns
        if job != "load_file_drops"
    }
    assert len(leaked) > 20 and leaked - exposed == set()
    protected = {
        ("pii_tokenize", "result.email_token"),
        ("pii_encrypt_columns", "treaty_claims_encrypted.email_cipher"),
        ("transaction_fact_load", "transaction_fact.amount_eur"),
        ("regulatory_rate_sync", "taxrate_dim.rate_pct"),
    }
    assert protected <= {(flow["job"], flow["writes"]) for flow in graph} - exposed


def test_graph_includes_recorded_runs_with_custom_options_and_new_jobs(spark, source):
    write_lake(source, kyc_messages=[make.kyc_message(1, make.kyc_payload())])
    main(
        [
            "kyc_ingest_stream",
            source,
            "--target",
            source,
            "--table",
            "people",
            "--lineage",
            source,
        ]
    )

    def export_then_fail():
        Table(spark, source, "mailing").replace(
            read_table(spark, source, "people").select("customer_id")
        )
        raise InterruptedError

    log_counts = []
    for _ in range(2):
        with pytest.raises(InterruptedError):
            lineage.record_job(spark, source, "export", export_then_fail)
        log_counts.append(lineage.LineageLog(spark, source).read().count())
    assert log_counts[0] == log_counts[1]

    graph = lineage.lineage_graph(spark, source).collect()
    exposed = {flow[:3] for flow in graph if flow.exposed}
    assert (
        "kyc_ingest_stream",
        "kyc_messages.payload",
        "people.customer_id",
    ) in exposed
    assert ("export", "people.customer_id", "mailing.customer_id") in exposed
    assert {flow.job for flow in graph} == {*JOBS, "export"}
    assert len({flow[:4] for flow in graph}) == len(graph)


def test_traces_columns_through_structs_unions_and_staging(spark):
    def job():
        source_df = tracing.read(
            "t", spark.createDataFrame([("a", "b", "c", "d")], ["a", "b", "c", "d"])
        )
        staged_df = stage_as_parquet(
            source_df.filter("d != ''").select(
                F.struct("a", F.sha2("b", 256).alias("b")).alias("both")
            )
        )
        return staged_df.select("both.*", F.length("both.a").alias("n")).union(
            source_df.selectExpr("c", "''", "0")
        )

    _, flows = lineage.trace_job(spark, "job", job)
    assert sorted(flow[1:] for flow in flows) == [
        ("result.*", "derived", "t.d"),
        ("result.a", "clear", "t.a t.c"),
        ("result.b", "tokenized", "t.b"),
        ("result.n", "derived", "t.a"),
    ]


def test_plaintext_traversal_stops_at_protected_edges_and_cycles(spark):
    edges = [("a", "b", "tokenized"), ("b", "c", "clear"), ("c", "b", "clear")]
    reachable_df = lineage.find_plaintext_reachable_columns(
        spark.createDataFrame(edges, ["reads", "writes", "protection"])
    )
    assert sorted(map("".join, reachable_df.collect())) == [
        "aa",
        "bb",
        "bc",
        "cb",
        "cc",
    ]
