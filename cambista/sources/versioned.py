"""Versioned Parquet tables with atomic, idempotent merges.

Plain Parquet can't be updated in place: a job that overwrites the table it reads loses data if it
fails midway, and a retry double-counts its input. Instead, each commit writes the affected
partitions to a new directory, then publishes a small manifest that maps every partition to its
current directory::

    totals/_versions/7.json
    totals/write=6-5f0c.../event_date=2024-03-04/part-....parquet
    totals/write=7-91ab.../event_date=2024-03-05/part-....parquet

Readers never see a partial commit. The caller supplies the version number, such as a micro-batch
ID, and the write is skipped if the table is already at or past that version. Concurrent writers
are not supported.
"""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cambista.operators.lookup import null_safe_join
from cambista.sources.files import Location, UniqueFolder, OwnLocation
from cambista.sources.workspace import cached

# Retain superseded files for this many more versions so that in-flight reads can finish.
_RETAINED_VERSIONS = 10
_WRITE_FOLDER_PATTERN = re.compile(r"write=(?P<version>-?\d+)-\w+")


class VersionedTable:
    """A versioned table at `path`, optionally partitioned by a non-null date or bucket column.

    Writes are rebalanced: each small partition becomes one file, and large ones span several tasks.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self._spark = spark
        self._root = Location(spark, path)
        self._partition_by = partition_by
        self._n_commits = 0
        self._last_needed: dict[OwnLocation, int] = {}
        self._written_version: int | None = None

    @property
    def version(self) -> int | None:
        """The latest committed version, or None before the first commit."""
        # The single writer can trust its cached version, saving several listings per micro-batch.
        if self._written_version is not None:
            return self._written_version
        manifest_names = (self._root / "_versions").names()
        return max(
            (int(name.removesuffix(".json")) for name in manifest_names), default=None
        )

    def has_reached(self, version: int) -> bool:
        """Return whether `version` or a later version has been committed."""
        current = self.version
        return current is not None and current >= version

    def read(self, empty_schema: StructType | str | None = None) -> DataFrame:
        """Read the latest snapshot, falling back to an empty DataFrame if `empty_schema` is set."""
        manifest = self._manifest()
        if manifest:
            return self._scan(manifest, list(manifest["folders"]))
        if empty_schema is None:
            raise FileNotFoundError(f"no table has been written at {self._root.path}")
        return self._spark.read.schema(empty_schema).parquet()

    def replace(
        self, df: DataFrame, version: int, within: DataFrame | None = None
    ) -> None:
        """Overwrite the whole table with `df`, or only the partitions present in `within`."""
        if not self.has_reached(version):
            self._commit(
                df, {} if within is None else self._touched_by(within)[1], version
            )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        version: int,
        deleted: DataFrame | None = None,
    ) -> None:
        """Remove the rows matching `deleted`, then upsert `df` on `keys`.

        Only partitions present in either input are read and rewritten, so a row that changes
        partition must appear in `deleted` with its old partition value. Both inputs are evaluated
        several times, so cache them if they are expensive to compute.
        """
        if self.has_reached(version):
            return
        key_and_partition_cols = list(
            dict.fromkeys([*keys, *filter(None, [self._partition_by])])
        )
        changed_keys = df.select(key_and_partition_cols)
        if deleted is not None:
            changed_keys = changed_keys.unionByName(
                deleted.select(key_and_partition_cols)
            )
        existing_df, unchanged_dirs = self._touched_by(changed_keys)
        if existing_df is not None:
            df = null_safe_join(
                existing_df, changed_keys.select(*keys), keys, "left_anti"
            ).unionByName(df)
        self._commit(df, unchanged_dirs, version)

    def accumulate(
        self,
        partials: DataFrame,
        agg_funcs: Mapping[str, Callable[[str], Column]],
        version: int,
    ) -> None:
        """Merge partial aggregates into the stored aggregates.

        `agg_funcs` maps each value column to its aggregate function. All other columns are grouping
        keys, and `partials` must have one row per key.
        """
        if self.has_reached(version):
            return
        keys = [name for name in partials.columns if name not in agg_funcs]
        is_read_twice = self._partition_by and self.version is not None
        with cached(partials) if is_read_twice else nullcontext(partials) as df:
            existing_df, unchanged_dirs = self._touched_by(partials)
            if existing_df is not None:
                agg_exprs = (
                    agg_func(name).alias(name) for name, agg_func in agg_funcs.items()
                )
                merged_df = (
                    existing_df.unionByName(partials).groupBy(*keys).agg(*agg_exprs)
                )
                df = merged_df.select(partials.columns)
            self._commit(df, unchanged_dirs, version)

    def unused_folders(self) -> list[str]:
        """List unreferenced directories left by superseded or failed writes."""
        version = self.version
        if version is None:
            return []
        active_dirs = set(self._manifest_file(version).read_json()["folders"].values())
        matches = filter(
            None,
            map(_WRITE_FOLDER_PATTERN.fullmatch, set(self._root.names()) - active_dirs),
        )
        # A directory with a higher version may belong to a write that is still in progress.
        unused_dirs = (
            match[0] for match in matches if int(match["version"]) <= version
        )
        return sorted(f"{self._root.path}/{name}" for name in unused_dirs)

    def _manifest(self) -> dict | None:
        version = self.version
        return None if version is None else self._manifest_file(version).read_json()

    def _manifest_file(self, version: int) -> Location:
        return self._root / f"_versions/{version}.json"

    def _scan(self, manifest: dict, partitions: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        paths = [
            f"{self._root.path}/{manifest['folders'][name]}/{name}"
            for name in partitions
        ]
        reader = self._spark.read.schema(schema).option("basePath", self._root.path)
        return reader.parquet(*paths).select(schema.names)

    def _touched_by(
        self, changes: DataFrame
    ) -> tuple[DataFrame | None, dict[str, str]]:
        """Return existing rows from the affected partitions, and the directories of the rest."""
        manifest = self._manifest()
        if manifest is None:
            return None, {}
        partition_dirs = manifest["folders"]
        affected = set(partition_dirs)
        if self._partition_by:
            values = (
                changes.select(F.col(self._partition_by).cast("string"))
                .distinct()
                .collect()
            )
            affected &= {f"{self._partition_by}={value}" for (value,) in values}
        unchanged_dirs = {
            name: path for name, path in partition_dirs.items() if name not in affected
        }
        return (
            self._scan(manifest, sorted(affected)) if affected else None
        ), unchanged_dirs

    def _commit(
        self, df: DataFrame, unchanged_dirs: dict[str, str], version: int
    ) -> None:
        write_dir = UniqueFolder(self._root, f"write={version}")
        partition_cols = [self._partition_by] if self._partition_by else []
        df.hint("rebalance", *partition_cols).write.partitionBy(
            *partition_cols
        ).parquet(write_dir.path)
        partition_dirs = unchanged_dirs | dict.fromkeys(
            write_dir.names() if partition_cols else [""], write_dir.name
        )
        manifest = {"schema": json.loads(df.schema.json()), "folders": partition_dirs}
        manifest_file = self._manifest_file(version).create_json(manifest)
        self._written_version = version
        self._tidy([manifest_file, write_dir], set(partition_dirs.values()))

    def _tidy(self, new_locations: list[OwnLocation], active_dirs: set[str]) -> None:
        """Delete superseded manifests and directories this instance wrote, once past retention."""
        self._n_commits += 1
        self._last_needed |= dict.fromkeys(new_locations, self._n_commits)
        for location, last_needed in list(self._last_needed.items()):
            if location.name in active_dirs:
                self._last_needed[location] = self._n_commits
            elif self._n_commits - last_needed > _RETAINED_VERSIONS:
                location.remove()
                del self._last_needed[location]
