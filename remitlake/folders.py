"""File operations for tables on any Hadoop-compatible file system."""

import json
import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import partial
from typing import Any

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for the file system containing ``root``. It cannot delete caller-supplied paths."""

    def __init__(self, spark: SparkSession, root: str):
        self._java = partial(getattr, spark._jvm)
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        # Join the paths into one string in the JVM to avoid two Py4J calls per entry.
        statuses = self._system.listStatus(self._path(directory))
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._java("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        return sorted(f",{joined_paths}".split(f",{self.absolute(directory)}/")[1:])

    def numbers(self, directory: str, column: str) -> list[int]:
        """Return the sorted partition values of a directory's ``<column>=<number>`` entries."""
        parts = (name.partition("=") for name in self.names(directory))
        return sorted(int(value) for name, _, value in parts if name == column)

    def parquet_files(self, path: str) -> Iterator[tuple[int, int]]:
        """Lazily yield the size in bytes and row group count of each Parquet file under a path."""
        parquet_reader = self._java("org.apache.parquet.hadoop.ParquetFileReader")
        for status in self._visible_files(path):
            footer = parquet_reader.readFooter(self._system.getConf(), status)
            yield status.getLen(), footer.getBlocks().size()

    def parquet_paths(self, path: str) -> list[str]:
        """List the Parquet files under a path, including those in hidden directories."""
        paths = (status.getPath().toString() for status in self._visible_files(path))
        return sorted(
            file_path for file_path in paths if file_path.endswith(".parquet")
        )

    def _visible_files(self, path: str) -> Iterator[Any]:
        statuses = self._system.listFiles(self._path(path), True)
        while statuses.hasNext():
            status = statuses.next()
            if not status.getPath().getName().startswith(("_", ".")):
                yield status

    def create(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def create_temporary(self, parent: str) -> str:
        """Create a temporary directory under ``parent`` that is deleted when the application exits."""
        temp_dir = f"{parent}/{uuid.uuid4().hex}"
        self.create(temp_dir)
        self._system.deleteOnExit(self._path(temp_dir))
        return temp_dir

    @contextmanager
    def draft(self, parent: str) -> Iterator[str]:
        """Yield a unique staging path under ``parent``, and delete it if the block raises."""
        staging_dir = f"{parent}/{uuid.uuid4().hex}"
        try:
            yield staging_dir
        except Exception:
            self._system.delete(self._path(staging_dir), True)
            raise

    def rename(self, staging_path: str, target_path: str) -> None:
        """Move staged output to its final path, which must not already exist."""
        destination = self._path(target_path)
        self._system.mkdirs(destination.getParent())
        if self.exists(target_path) or not self._system.rename(
            self._path(staging_path), destination
        ):
            raise FileExistsError(
                f"Cannot publish {target_path}; is another job writing this table?"
            )

    def write_note(self, path: str, value: Any) -> None:
        """Atomically write a small value to a new JSON file."""
        staging_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
        self._write(staging_path, json.dumps(value).encode())
        self.rename(staging_path, path)

    def read_note(self, path: str) -> Any:
        """Read a value written by :meth:`write_note`, or return None if the file does not exist."""
        return json.loads(self._read(path)) if self.exists(path) else None

    def copy(self, source_path: str, target_path: str) -> None:
        """Copy a small file to a path that must not already exist."""
        self._write(target_path, self._read(source_path))

    def _read(self, path: str) -> bytes:
        with closing(self._system.open(self._path(path))) as stream:
            return stream.readAllBytes()

    def _write(self, path: str, content: bytes) -> None:
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(content)

    def copy_time(self, source_path: str, target_path: str) -> None:
        """Copy the modification time from one file to another."""
        epoch_ms = self._system.getFileStatus(
            self._path(source_path)
        ).getModificationTime()
        self._system.setTimes(self._path(target_path), epoch_ms, -1)

    def date_in_name_order(self, directory: str) -> None:
        """Set increasing modification times on a directory's files, in file name order."""
        for epoch_ms, name in enumerate(
            self.names(directory), start=time.time_ns() // 1_000_000
        ):
            self._system.setTimes(self._path(f"{directory}/{name}"), epoch_ms, -1)
