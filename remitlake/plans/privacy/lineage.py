"""Column-level lineage: what each job reads and writes, and how PII propagates.

``job_lineage.tsv`` is generated. :func:`trace_job` derives its lines from a run's query plans, and a test
fails, pointing to a regenerated copy, whenever a job has lineage that the file does not record.

The file covers the library's jobs with their default options. :func:`record_job` appends the flows of any
other run to a lake's ``job_flows``, and the graph is built from both.
"""

import csv
import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable
from contextlib import suppress
from functools import cache
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake import schemas, tracing
from remitlake.functions import pii
from remitlake.functions.measures import is_true
from remitlake.operators.joins import union_all
from remitlake.session import run_concurrently, stage_as_parquet
from remitlake.sources.tables import Table, read_table, resolve_target_folder
from remitlake.sources.versions import VersionStore, literal_path
from remitlake.tracing import CLEAR, DERIVED, ROWS

RECORD = Path(__file__).with_name("job_lineage.tsv")

# Pseudo-table name for the DataFrame that a job returns.
RESULT = "result"


class ColumnLineage(NamedTuple):
    """A lineage record: ``job`` ``writes`` a ``table.column`` from the space-separated columns in ``reads``."""

    job: str
    writes: str
    protection: str
    reads: str


def _lineage_to_df(spark: SparkSession, flows: Iterable[ColumnLineage]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([flow._asdict() for flow in flows])
    )


class LineageLog(VersionStore):
    """Stores the lineage of a lake's recorded runs. Safe for concurrent appends."""

    def __init__(self, spark: SparkSession, lake: str):
        super().__init__(spark, lake, "job_flows")

    def exists(self) -> bool:
        return self.folders.exists(self.root)

    def append(self, flows: list[ColumnLineage]) -> None:
        """Write ``flows`` to a content-addressed folder, so that repeated runs and batches are idempotent."""
        folder = f"{self.root}/{hashlib.sha256(format_lineage_tsv(flows).encode()).hexdigest()}"
        if flows and not self.folders.exists(folder):
            with suppress(FileExistsError):
                self.publish(
                    _lineage_to_df(self.spark, flows).coalesce(1).write.parquet, folder
                )

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(
            ", ".join(f"{name} string" for name in ColumnLineage._fields)
        )
        return tracing.read(
            self.name, reader.parquet(literal_path(self.root), recursiveFileLookup=True)
        )


def _extract_lineage(job: str, trace: tracing.Trace) -> list[ColumnLineage]:
    reads = defaultdict(set)
    # Iterate over a copy, since the job's other threads may be updating the trace.
    for column, origins in trace.flows.copy().items():
        for origin, protection in origins:
            if protection != DERIVED or (origin, CLEAR) not in origins:
                reads[column, protection].add(origin)
    return [
        ColumnLineage(job, *output, " ".join(sorted(origins)))
        for output, origins in reads.items()
    ]


def trace_job(
    spark: SparkSession,
    job: str,
    run: Callable[[], DataFrame],
    on_write: Callable[[tracing.Trace], None] | None = None,
) -> tuple[DataFrame, list[ColumnLineage]]:
    """Run a job and return its result, along with the lineage of the result and of every table written."""
    with tracing.traced(spark, on_write) as trace:
        result = run()
        tracing.record_write(RESULT, result)
    # Fall back to table-level lineage for inputs that reach the output only via a model or a collected value.
    traced_tables = {
        origin.partition(".")[0]
        for origins in trace.flows.values()
        for origin, _ in origins
    }
    for table in trace.tables_read - traced_tables:
        trace.flows[f"{RESULT}.{ROWS}"] |= {(f"{table}.{ROWS}", DERIVED)}
    return result, _extract_lineage(job, trace)


def record_job(
    spark: SparkSession, lake: str, job: str, run: Callable[[], DataFrame]
) -> DataFrame:
    """Run a job, append its flows to the ``job_flows`` of ``lake``, and return its result.

    Each write is recorded immediately, which also covers jobs that later fail and streams that never terminate.
    """
    log = LineageLog(spark, lake)
    result, flows = trace_job(
        spark, job, run, lambda trace: log.append(_extract_lineage(job, trace))
    )
    log.append(flows)
    return result


def format_lineage_tsv(flows: Iterable[ColumnLineage]) -> str:
    """Serialize ``flows`` in the ``job_lineage.tsv`` format."""
    return "".join(
        "\t".join(line) + "\n" for line in [ColumnLineage._fields, *sorted(flows)]
    )


@cache
def recorded_flows() -> list[ColumnLineage]:
    return [
        ColumnLineage(**line)
        for line in csv.DictReader(RECORD.read_text().splitlines(), delimiter="\t")
    ]


def get_written_columns() -> dict[str, set[str]]:
    """Return the columns written by any job, grouped by table."""
    columns = defaultdict(set)
    for flow in recorded_flows():
        table, _, column = flow.writes.partition(".")
        columns[table].add(column)
    return {table: names for table, names in columns.items() if table != RESULT}


def _count_pii_values(spark: SparkSession, source: str) -> DataFrame:
    """Count the values containing PII in each of the lake's string and binary columns, keyed by ``origin``."""

    def unpivot_text_columns(table: str) -> DataFrame:
        df = read_table(spark, source, table, spread=True)
        text_structs = [
            F.struct(
                F.lit(f"{table}.{name}").alias("origin"),
                F.col(name).cast("string").alias("text"),
            )
            for name, dtype in df.dtypes
            if dtype in ("string", "binary")
        ]
        return df.select(
            F.inline(
                F.array(*text_structs).cast("array<struct<origin string, text string>>")
            )
        )

    match_counts = [
        pii.count_matches(F.col("text"), pii_type) for pii_type in pii.PATTERNS
    ]
    return (
        union_all(
            unpivot_text_columns(table)
            for table in schemas.TABLES
            if Table(spark, source, table).exists()
        )
        .groupBy("origin")
        .agg(F.count_if(F.greatest(*match_counts) > 0).alias("personal_values"))
    )


def _resolve_decryption_edges(edges: DataFrame) -> DataFrame:
    """Return plaintext edges linking each decrypted column to the source column that was encrypted."""
    encrypted = edges.filter("protection = 'encrypted'").select(
        "reads", F.col("writes").alias("cipher")
    )
    decrypted = edges.filter("protection = 'decrypted'").withColumnRenamed(
        "reads", "cipher"
    )
    return (
        decrypted.join(encrypted, "cipher")
        .drop("cipher")
        .withColumn("protection", F.lit(CLEAR))
        .distinct()
    )


def find_plaintext_reachable_columns(edges: DataFrame) -> DataFrame:
    """Return the transitive closure of plaintext edges as ``(origin, reads)`` pairs, including self-pairs."""
    plaintext_edges = (
        edges.filter(F.col("protection") == CLEAR).select("reads", "writes").distinct()
    )
    reachable = frontier = stage_as_parquet(
        edges.select(F.col("reads").alias("origin"), "reads").distinct()
    )
    while not frontier.isEmpty():
        successors = frontier.join(plaintext_edges, "reads").select(
            "origin", F.col("writes").alias("reads")
        )
        frontier = stage_as_parquet(successors.subtract(reachable))
        reachable = reachable.union(frontier)
    return reachable


def lineage_graph(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each job's column-to-column edges and their PII exposure to ``column_lineage``.

    Every text column in the lake is fully scanned for PII. ``personal_origins`` lists the columns with
    matches whose plaintext can reach the edge's input column through any number of jobs.
    An edge is ``exposed`` if it propagates all or part of that plaintext, which is where access must
    be restricted. The table ``result`` denotes a job's return value, and the column ``*`` row selection.

    The graph covers every library job with its default options, and every run recorded in the
    ``job_flows`` of ``source``. Flows from earlier runs are retained, since their output may still exist.
    """
    flows = _lineage_to_df(spark, recorded_flows())
    log = LineageLog(spark, source)
    if log.exists():
        flows = flows.unionByName(log.read())
    edges = flows.select(
        "job", F.explode(F.split("reads", " ")).alias("reads"), "writes", "protection"
    )
    edges = edges.unionByName(_resolve_decryption_edges(edges)).distinct()
    reachable, pii_counts = run_concurrently(
        spark,
        lambda: find_plaintext_reachable_columns(edges),
        lambda: stage_as_parquet(_count_pii_values(spark, source)),
    )
    upstream_pii = (
        reachable.join(pii_counts.filter(F.col("personal_values") > 0), "origin")
        .groupBy("reads")
        .agg(
            F.sort_array(F.collect_list("origin")).alias("personal_origins"),
            F.sum("personal_values").alias("personal_values"),
        )
    )
    is_exposed = (F.col("protection") == CLEAR) & is_true(F.col("personal_values") > 0)
    table = Table(spark, resolve_target_folder(spark, target), "column_lineage")
    table.replace(
        edges.join(upstream_pii, "reads", "left").select(
            *edges.columns,
            "personal_origins",
            "personal_values",
            is_exposed.alias("exposed"),
        )
    )
    return table.read()
