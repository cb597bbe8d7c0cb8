"""Copy-on-write row deletion that rewrites only the affected files.

A rewritten file keeps its path and modification time. File streams that have already processed it
do not reprocess it, and other streams read it without the deleted rows.

Replacement files are first committed under ``_removals`` with a manifest of the files they replace.
Each original is then moved there and its replacement moved into place. The swap is idempotent, so the
next deletion completes an interrupted one; until then, the file that was being swapped may be missing.
"""

import hashlib
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.sources.versions import VersionStore, literal_path


class DeletionManager(VersionStore):
    """Manages row deletions for one table. Each deletion retains the original files in ``superseded``."""

    def rewrite(
        self, uris: list[str], filter_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite each Parquet file with only the rows returned by ``filter_fn``, preserving row order."""
        paths_by_hash = {
            hashlib.sha256(uri.encode()).hexdigest(): unquote(uri) for uri in uris
        }
        position_columns = {
            "file": F.sha2("_metadata.file_path", 256),
            "_row": F.col("_metadata.row_index"),
        }
        df = self.spark.read.option("mergeSchema", True).parquet(
            *map(literal_path, paths_by_hash.values())
        )
        retained_df = (
            filter_fn(df.withColumns(position_columns))
            .repartition("file")
            .sortWithinPartitions(*position_columns)
        )

        def write_replacements(staging_dir: str) -> None:
            retained_df.drop("_row").write.option("maxRecordsPerFile", 0).parquet(
                staging_dir, partitionBy="file"
            )
            retained_df.drop(*position_columns).limit(0).write.parquet(
                f"{staging_dir}/file=none"
            )
            self.folders.write_note(f"{staging_dir}/_replaces", paths_by_hash)

        self.publish(write_replacements, self.version_folder(self.next_version()))
        self.finish()

    def finish(self) -> None:
        """Complete any pending file swaps from the latest deletion."""
        version_dir = self.version_folder(self.next_version() - 1)
        fs = self.folders
        if not fs.exists(version_dir) or fs.exists(f"{version_dir}/_finished"):
            return
        for path_hash, path in fs.read_note(f"{version_dir}/_replaces").items():
            backup_path = f"{version_dir}/superseded/{path_hash}.parquet"
            if not fs.exists(backup_path):
                fs.rename(path, backup_path)
            if not fs.exists(path):
                replacement_path = self._replacement(version_dir, path_hash)
                fs.copy_time(backup_path, replacement_path)
                fs.rename(replacement_path, path)
        fs.create(f"{version_dir}/_finished")

    def _replacement(self, version_dir: str, path_hash: str) -> str:
        """Return the replacement path. If no rows remain, use an empty file, as a stream may still expect it."""
        if file_names := self.folders.names(f"{version_dir}/file={path_hash}"):
            return f"{version_dir}/file={path_hash}/{file_names[0]}"
        empty_file = self.folders.names(f"{version_dir}/file=none")[-1]
        copy_path = f"{version_dir}/{uuid.uuid4().hex}"
        self.folders.copy(f"{version_dir}/file=none/{empty_file}", copy_path)
        return copy_path

    def superseded(self) -> list[str]:
        return [
            f"{self.version_folder(version)}/superseded" for version in self.versions()
        ]
