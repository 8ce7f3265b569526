"""Versioned Parquet output tables with atomic, crash-safe commits.

Spark's overwrite mode deletes the old files before the new ones exist, and cannot write to a directory that
the same plan reads. Here every write goes to a new directory under ``data/`` and becomes visible only once a
numbered manifest under ``_versions/`` references it, so readers always see a consistent snapshot.
Files are never deleted: ``superseded`` lists what a retention job may remove. Each table supports a single writer.
"""

import json
import threading
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattvane.errors import ConcurrentWriteError, MissingTableError
from wattvane.sources.files import StoragePath

_DEFAULT_PARTITION = "all"
_PART = "part"
_CHANGE = "_change"
_DELETED = "_deleted"
# A partition of a keyed table is compacted into one directory once it has this many change directories.
MAX_CHANGE_FOLDERS = 16


@dataclass(frozen=True)
class TableLayout:
    """Partitioning, keys and write options for a table.

    Tables are partitioned by the month of ``month_column`` and into ``buckets`` by a hash of ``bucket_column``.
    Each partition (``part``) is read and rewritten independently. Setting ``keys`` enables ``upsert``, which
    keeps the row with the highest ``precedence`` values for each key, breaking ties by the latest write.
    """

    month_column: str | None = None
    bucket_column: str | None = None
    buckets: int = 1
    keys: Sequence[str] = ()
    precedence: Sequence[str] = ()
    write_options: Mapping[str, int | str] = field(default_factory=dict)

    @property
    def is_split(self) -> bool:
        return bool(self.month_column or self.bucket_column)

    def part(self) -> Column:
        """Return each row's partition value, such as ``202501`` or ``202501-7``. Null dates map to month 0."""
        components = []
        if self.month_column:
            components.append(
                F.coalesce(
                    F.year(self.month_column) * 100 + F.month(self.month_column),
                    F.lit(0),
                )
            )
        if self.bucket_column:
            components.append(F.pmod(F.xxhash64(self.bucket_column), self.buckets))
        return (
            F.concat_ws("-", *components) if components else F.lit(_DEFAULT_PARTITION)
        )


PARQUET_LAYOUT = TableLayout()
MONTHLY_LAYOUT = TableLayout(month_column="obs_date")
# Use small row groups: readers buffer thousands of a group's rows at once, too many when each is a full JSON page.
LARGE_ROW_LAYOUT = TableLayout(
    write_options={
        "parquet.block.size": 4 * 1024 * 1024,
        "parquet.page.size.row.check.min": 4,
    }
)


@dataclass(frozen=True)
class Manifest:
    """A schema and its data directories, relative to the table's ``data/`` and grouped by partition."""

    schema: StructType
    folders: dict[str, list[str]]


class VersionedTable:
    """A handle to the latest committed version of the table at ``root``. ``layout`` applies only to new tables."""

    def __init__(
        self, spark: SparkSession, root: str, layout: TableLayout = PARQUET_LAYOUT
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.layout = layout
        self.version = 0
        self._contents = Manifest(StructType(), {})
        self._last_batch = -1
        self._appending = threading.Lock()
        self._last_manifest = self._count_manifests()
        self._load_current()

    def exists(self) -> bool:
        return self.version > 0

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the stream writing to this table has already committed micro-batch ``batch_id``."""
        return batch_id <= self._last_batch

    def has_part(self, part: str) -> bool:
        return part in self._contents.folders

    def parts_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``df``. The result size is bounded by months times buckets."""
        return [row[0] for row in df.select(self.layout.part()).distinct().collect()]

    def locations(self) -> list[str]:
        """Return the current version's data directories, for tools that read the files directly."""
        return self._paths(self._contents)

    def superseded(self) -> list[str]:
        """Return the data directories that the current version does not reference."""
        referenced = {
            path.split("/")[0]
            for dirs in self._contents.folders.values()
            for path in dirs
        }
        data_dir = f"{self.root}/data"
        return [
            f"{data_dir}/{name}"
            for name in StoragePath(self.spark, data_dir).names()
            if name not in referenced
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        if not self.exists():
            raise MissingTableError(f"No table has been written to {self.root}")
        df = self._scan(self._contents, partitions)
        if self.layout.keys:
            return (
                self._newest_per_key(df)
                .filter(~F.col(_DELETED))
                .drop(_CHANGE, _DELETED)
            )
        return df

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            if self.layout.keys:
                schema = (
                    StructType(list(schema))
                    .add(_CHANGE, "integer")
                    .add(_DELETED, "boolean")
                )
            self.commit(Manifest(schema, {}))

    def stage(
        self, df: DataFrame, part: str = _DEFAULT_PARTITION, gathered: bool = False
    ) -> Manifest:
        """Write ``df`` to a new directory that is not visible to readers until committed.

        Rows are rebalanced by partition first, so the file count depends on partition size rather than task count.
        Set ``gathered`` to skip that shuffle when rows are already clustered, with few partitions per task.
        For unpartitioned layouts, ``part`` sets the partition name.
        """
        dir_name = self._new_folder_name()
        path = f"{self.root}/data/{dir_name}"
        if not self.layout.is_split:
            df.write.save(path, "parquet", **self.layout.write_options)
            return Manifest(df.schema, {part: [dir_name]})
        with_partition = df.withColumn(_PART, self.layout.part())
        clustered = (
            with_partition if gathered else with_partition.hint("rebalance", _PART)
        )
        clustered.write.save(
            path, "parquet", partitionBy=_PART, **self.layout.write_options
        )
        partition_dirs = [
            child
            for child in StoragePath(self.spark, path).names()
            if child.startswith(f"{_PART}=")
        ]
        return Manifest(
            df.schema,
            {
                child.partition("=")[2]: [f"{dir_name}/{child}"]
                for child in partition_dirs
            },
        )

    def stage_parts(self, df: DataFrame, gathered: bool = False) -> Manifest:
        """Stage a dynamic partition overwrite, replacing only the partitions present in ``df``."""
        staged = self.stage(df, gathered=gathered)
        return Manifest(staged.schema, self._contents.folders | staged.folders)

    def adopt(self, folder: StoragePath, schema: StructType) -> Manifest:
        """Stage Parquet files this run wrote elsewhere by moving them in. A missing ``folder`` stages no rows."""
        if not folder.exists():
            return Manifest(schema, {})
        dir_name = self._new_folder_name()
        folder.move_to(f"{self.root}/data/{dir_name}")
        return Manifest(schema, {_DEFAULT_PARTITION: [dir_name]})

    def commit(
        self, manifest: Manifest, batch_id: int | None = None, awaits: str | None = None
    ) -> None:
        """Commit ``manifest`` as the full table, pending until any ``awaits`` marker file exists beside the table."""
        version = self._last_manifest + 1
        last_batch = self._last_batch if batch_id is None else batch_id
        metadata = {
            "layout": asdict(self.layout),
            "schema": manifest.schema.jsonValue(),
            "folders": manifest.folders,
            "last_batch": last_batch,
            "awaits": awaits,
        }
        if not self._manifest(version).create_text(json.dumps(metadata)):
            raise ConcurrentWriteError(
                f"Version {version} of {self.root} was written by another job"
            )
        self.version = self._last_manifest = version
        self._contents, self._last_batch = manifest, last_batch

    def replace(self, df: DataFrame, gathered: bool = False) -> DataFrame:
        """Overwrite the table and return the written rows."""
        self.commit(self.stage(df, gathered=gathered))
        return self.read()

    def replace_parts(self, df: DataFrame, gathered: bool = False) -> None:
        """Overwrite only the partitions present in ``df``."""
        self.commit(self.stage_parts(df, gathered))

    def append(
        self, df: DataFrame, batch_id: int | None = None, part: str = _DEFAULT_PARTITION
    ) -> DataFrame:
        """Append ``df`` and return the written rows. Already committed micro-batches are skipped.

        Threads sharing this instance can append concurrently.
        """
        if batch_id is not None and self.has_batch(batch_id):
            return df.limit(0)
        staged = self.stage(df, part)
        with self._appending:
            existing = self._contents.folders
            updated = {
                partition: existing.get(partition, []) + dirs
                for partition, dirs in staged.folders.items()
            }
            self.commit(Manifest(staged.schema, existing | updated), batch_id)
        return self._scan(staged)

    def upsert(
        self,
        changes: DataFrame,
        batch_id: int | None = None,
        delete_flag: str | None = None,
    ) -> None:
        """Insert or update rows by key, deleting keys whose ``delete_flag`` column is true.

        Changes are appended to the affected partitions, deduplicated by key if the layout defines a precedence.
        A partition is compacted once it has ``MAX_CHANGE_FOLDERS`` directories. No other partition is read or written.
        """
        is_deleted = F.col(delete_flag) if delete_flag else F.lit(False)
        changelog = changes.withColumns(
            {_CHANGE: F.lit(self._last_manifest + 1), _DELETED: is_deleted}
        )
        changelog = changelog.drop(delete_flag) if delete_flag else changelog
        self.append(
            self._newest_per_key(changelog) if self.layout.precedence else changelog,
            batch_id,
        )
        to_compact = {
            part
            for part, dirs in self._contents.folders.items()
            if len(dirs) >= MAX_CHANGE_FOLDERS
        }
        if to_compact:
            compacted = self.stage(
                self._newest_per_key(self._scan(self._contents, to_compact)).filter(
                    ~F.col(_DELETED)
                )
            )
            unchanged = {
                part: dirs
                for part, dirs in self._contents.folders.items()
                if part not in to_compact
            }
            self.commit(Manifest(compacted.schema, unchanged | compacted.folders))

    def _newest_per_key(self, changes: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(*self.layout.keys).orderBy(
            *map(F.desc, (*self.layout.precedence, _CHANGE))
        )
        return (
            changes.withColumn("_place", F.row_number().over(latest_first))
            .filter("_place = 1")
            .drop("_place")
        )

    def _new_folder_name(self) -> str:
        return f"{self._last_manifest + 1:08d}-{uuid.uuid4().hex[:8]}"

    def _paths(
        self, manifest: Manifest, partitions: Iterable[str] | None = None
    ) -> list[str]:
        selected = manifest.folders if partitions is None else partitions
        return [
            f"{self.root}/data/{name}"
            for part in selected
            for name in manifest.folders.get(part, [])
        ]

    def _scan(
        self, manifest: Manifest, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        return self.spark.read.load(
            self._paths(manifest, partitions), "parquet", manifest.schema
        )

    def _manifest(self, version: int) -> StoragePath:
        return StoragePath(self.spark, f"{self.root}/_versions/{version:08d}.json")

    def _count_manifests(self) -> int:
        """Count manifests by exponential search, avoiding a directory listing. Relies on contiguous versions."""
        upper = 1
        while self._manifest(upper).exists():
            upper *= 2
        return bisect_left(
            range(1, upper),
            True,
            upper // 2,
            key=lambda v: not self._manifest(v).exists(),
        )

    def _load_current(self) -> None:
        """Load the latest manifest, skipping those from incomplete multi-table commits."""
        for version in range(self._last_manifest, 0, -1):
            metadata = json.loads(self._manifest(version).read_text())
            if (
                not metadata["awaits"]
                or StoragePath(
                    self.spark, f"{self.root}/../{metadata['awaits']}"
                ).exists()
            ):
                self.version, self.layout = version, TableLayout(**metadata["layout"])
                self._contents = Manifest(
                    StructType.fromJson(metadata["schema"]), metadata["folders"]
                )
                self._last_batch = metadata["last_batch"]
                return


def commit_atomically(staged: Mapping[VersionedTable, Manifest]) -> None:
    """Atomically commit tables that share a parent directory. A marker file, written last, makes them all visible."""
    commit_marker = f"_commits/{uuid.uuid4().hex}"
    for table, manifest in staged.items():
        table.commit(manifest, awaits=commit_marker)
    first_table = next(iter(staged))
    StoragePath(
        first_table.spark, f"{first_table.root}/../{commit_marker}"
    ).create_text("")
