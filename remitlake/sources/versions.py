"""Versioned directories with atomic commits."""

import re
from collections.abc import Callable

from pyspark.sql import SparkSession

from remitlake.folders import HadoopFileSystem


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat ``path`` literally."""
    return re.sub(r"([][{}*?\\])", r"\\\1", path)


class VersionStore:
    """Manages a directory of ``version=<n>`` subdirectories."""

    def __init__(self, spark: SparkSession, base_path: str, name: str):
        self.spark = spark
        self.name = name
        self.lake = str(base_path).rstrip("/")
        self.root = f"{self.lake}/{name}"
        self.drafts = f"{self.root}/_drafts"
        self.folders = HadoopFileSystem(spark, self.root)

    def versions(self) -> list[int]:
        return self.folders.numbers(self.root, "version")

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def version_folder(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def publish(self, write_fn: Callable[[str], None], path: str) -> None:
        """Call ``write_fn`` with a staging directory, then commit by renaming it to ``path``."""
        with self.folders.draft(self.drafts) as staging_dir:
            write_fn(staging_dir)
            self.folders.rename(staging_dir, path)
