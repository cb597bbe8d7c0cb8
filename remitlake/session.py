"""Session configuration, shared cluster storage, and helpers for materializing intermediate results."""

import tempfile
import uuid
import warnings
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from remitlake import tracing
from remitlake.folders import HadoopFileSystem

SALT_SETTING = "spark.remitlake.secret.salt"
DEMO_SALT = "demo-salt"

# These settings only improve performance; they do not affect results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs repeat their query plans; these two settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_assumed: dict[str, str] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("remitlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting that is not already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def set_fallback_settings(settings: Mapping[str, str]) -> None:
    """Register process-wide fallback ``spark.remitlake`` settings, for sessions created elsewhere."""
    _assumed.update(settings)


def get_setting(spark: SparkSession, name: str) -> str | None:
    """Return a library setting from the session, or its fallback value if unset."""
    return spark.conf.get(name, _assumed.get(name))


def resolve_token_salt(
    spark: SparkSession, salt: str | None = None, *, lasting: bool = False
) -> str:
    """Return the tokenization salt: ``salt`` if given, otherwise the configured one.

    If neither is set, raise for persistent (``lasting``) tokens; otherwise warn and use the public demo salt.
    """
    if salt is None:
        salt = get_setting(spark, SALT_SETTING)
    if salt is None:
        if lasting:
            raise ValueError(f"Pass a salt or set {SALT_SETTING}")
        warnings.warn(
            f"{SALT_SETTING} is not set: tokens use the public demo salt", stacklevel=2
        )
        return DEMO_SALT
    return salt


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder, named by ``spark.checkpoint.dir``, that every executor can reach."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="remitlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/remitlake/{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession) -> str:
    """Create a temporary folder inside the shared folder. It is deleted when the application exits."""
    staging_folder = f"{get_shared_folder(spark)}/remitlake/staging"
    return HadoopFileSystem(spark, staging_folder).create_temporary(staging_folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a small DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return tracing.record_copy(rows, rows.checkpoint())


def stage_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet files that are kept until the application exits.

    Reads are several times faster than with :func:`checkpoint`, prune columns, and plan joins by actual size.
    """
    spark = rows.sparkSession
    folder = create_temp_folder(spark)
    rows.write.mode("append").parquet(folder)
    return tracing.record_copy(rows, spark.read.schema(rows.schema).parquet(folder))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` so that size statistics are accurate, and unpersist on exit."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
