"""Versioned Parquet tables with atomic commits, for upserts and exactly-once streaming sinks."""

import json
import logging
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources import filesystem
from footfall.sources.outputs import STAGING_DIR

logger = logging.getLogger(__name__)

Progress = Mapping[str, Any]


class VersionedTable:
    """A table whose current snapshot is the list of folders in its latest version file.

    Each commit writes new folders under ``data/`` and then adds one file under ``versions/``.
    That file also stores the writer's ``progress``, so data and progress are committed atomically.
    Readers always see a consistent snapshot, and an interrupted write leaves the table unchanged.
    Concurrent writers are not supported.

    With a ``partition`` expression, a commit rewrites only the specified partitions. To bound
    disk usage in long-running streams, a writer deletes its own folders once none of the last
    ``retained_versions`` references them. Folders written by earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None = None,
        retained_versions: int = 100,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        partition_value = (
            F.lit("all") if partition is None else partition.cast("string")
        )
        self.partition = F.coalesce(partition_value, F.lit("none"))
        self.retained_versions = retained_versions
        # Folders written by this instance, with the last version that references each partition.
        self._own_folders: dict[filesystem.ScratchDirectory, dict[str, int]] = {}
        self._version = 0
        self._state: dict[str, Any] = {"folders": [], "progress": {}}
        for name in filesystem.children(spark, f"{path}/versions")[-1:]:
            self._load(int(name.removesuffix(".json")))

    @property
    def version(self) -> int:
        """The current version, equal to the number of commits."""
        self._refresh()
        return self._version

    @property
    def progress(self) -> Progress:
        """The progress metadata stored with the latest commit."""
        self._refresh()
        return self._state["progress"]

    @property
    def folders(self) -> list[str]:
        """The data folders in the current version, relative to the table path."""
        self._refresh()
        return self._state["folders"]

    @property
    def partitions(self) -> Counter[str]:
        """The number of data folders per partition value in the current version."""
        return Counter(map(_parse_partition_value, self.folders))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally pruned to ``partitions``."""
        paths = [
            f"{self.path}/{folder}"
            for folder in self.folders
            if partitions is None or _parse_partition_value(folder) in partitions
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def with_part(self, df: DataFrame) -> DataFrame:
        """Add the ``part`` partition column if missing. Presorting by it avoids a sort on write."""
        return df if "part" in df.columns else df.withColumn("part", self.partition)

    def append(self, df: DataFrame, progress: Progress) -> None:
        """Append ``df`` to the table."""
        self._commit(df, self.folders, progress)

    def replace(
        self,
        df: DataFrame,
        progress: Progress,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given ``partitions``, with ``df``."""
        replaced = self.partitions if partitions is None else partitions
        retained_folders = [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) not in replaced
        ]
        self._commit(df, retained_folders, progress)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        progress: Progress,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Upsert ``changes`` by applying ``combine`` to their union with the existing rows."""
        self.replace(
            combine(changes.unionByName(self.read(partitions))), progress, partitions
        )

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:012d}.json"

    def _load(self, version: int) -> None:
        self._state = json.loads(
            filesystem.read_text(self.spark, self._version_file(version))
        )
        self._version = version

    def _refresh(self) -> None:
        while filesystem.exists(self.spark, self._version_file(self._version + 1)):
            self._load(self._version + 1)

    def _commit(
        self, df: DataFrame, retained_folders: list[str], progress: Progress
    ) -> None:
        version = self._version + 1
        folder = filesystem.ScratchDirectory(
            self.spark, f"{self.path}/data", f"{version:012d}"
        )
        self.with_part(df).write.parquet(folder.path, partitionBy="part")
        parts = filesystem.children(self.spark, folder.path)
        new_folders = [f"data/{folder.name}/{part}" for part in parts]
        state = {"folders": retained_folders + new_folders, "progress": progress}
        staging_path = filesystem.unique_path(f"{self.path}/versions", STAGING_DIR)
        filesystem.write_text(self.spark, staging_path, json.dumps(state, indent=1))
        filesystem.move(self.spark, staging_path, self._version_file(version))
        self._version, self._state = version, state
        self._own_folders[folder] = dict.fromkeys(parts, version)
        logger.info("%s is at version %d", self.path, version)
        self._remove_expired_folders()

    def _remove_expired_folders(self) -> None:
        referenced = set(self._state["folders"])
        cutoff = self._version - self.retained_versions
        for folder, parts in list(self._own_folders.items()):
            active_parts = [
                part for part in parts if f"data/{folder.name}/{part}" in referenced
            ]
            parts |= dict.fromkeys(active_parts, self._version)
            retained = {
                part: version for part, version in parts.items() if version > cutoff
            }
            if not retained or retained != parts:
                folder.remove(keep=retained)
            self._own_folders[folder] = retained
        self._own_folders = {
            folder: parts for folder, parts in self._own_folders.items() if parts
        }


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("part=")[2]
