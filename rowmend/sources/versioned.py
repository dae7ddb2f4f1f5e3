"""A versioned Parquet table that switches atomically from one set of data folders to the next.

::

    <root>/data/_write=<id>/...                    immutable data files
    <root>/versions/0000000007/version.json        the folders and schema that make up version 7

Spark reads and writes all data; this module only tracks the list of folders. A commit renames a small
metadata folder to the next version number. Readers therefore see either the old table or the new one, only
one of two concurrent writers can succeed, and earlier versions stay readable. This requires an atomic folder
rename, as on HDFS, POSIX mounts and object stores with a hierarchical namespace. Elsewhere tables are read-only.
"""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowmend.errors import ConcurrentUpdateError, SchemaMismatchError, TableError
from rowmend.functions.names import column, quote_identifier, quote_identifiers
from rowmend.sources.folders import FileSystem, ManagedFolder, unique_path
from rowmend.sources.inline import inline_rows
from rowmend.sources.staging import StagedData, stage, stage_partitions
from rowmend.sources.table import PrePublishCheck, Snapshot, Table

ATOMIC_RENAME_SETTING = "spark.rowmend.atomicRenameSchemes"

# Hadoop file system schemes with an atomic folder rename. The setting above overrides this default.
ATOMIC_RENAME_SCHEMES = "file,hdfs,webhdfs,swebhdfs,viewfs,ofs,adl,abfs,abfss"

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Version:
    """Metadata for one published table version.

    ``previous`` is the version that a rollback restores. ``notes`` record a job's progress; they are
    committed atomically with the data, and later versions inherit them.
    """

    number: int = 0
    previous: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict = field(default_factory=dict)
    partition_by: str | None = None
    notes: dict = field(default_factory=dict)
    writer: str = ""


@dataclass(frozen=True)
class VersionSnapshot(Snapshot):
    """An immutable snapshot of one version, unaffected by later commits."""

    version: Version


class VersionedTable(Table):
    """A versioned table stored under ``root``, which need not exist yet.

    All versions are retained unless ``keep`` is set. Jobs that publish frequently, such as streams,
    should set it: data written by this instance is then deleted as soon as none of the last ``keep``
    versions references it. Data written by other runs is never deleted; see `unused_folders`.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        if keep is not None and keep < 1:
            raise ValueError("a table must keep at least its latest version")
        self._files = FileSystem(spark, root)
        super().__init__(spark, self._files.qualified(root))
        self.keep = keep
        self._data, self._own_staging = f"{self.name}/data", f"{self.name}/staging"
        self._written: list[ManagedFolder] = []
        self._known_number = 0

    @property
    def default_staging(self) -> str:
        """The staging folder used when the caller does not specify one."""
        return self._own_staging

    def exists(self) -> bool:
        return self._latest_number() > 0

    def adopt(self, source_path: str) -> Self:
        """Create the table from existing unpartitioned Parquet files, which are never copied or modified."""
        source_fs = FileSystem(self.spark, source_path)
        if source_fs.names(f"{source_path}/*=*"):
            raise TableError(
                f"{source_path} is stored in partition folders; copy it with create() instead"
            )
        schema = self.spark.read.parquet(source_path).schema
        self._claim(
            Version(
                number=1,
                folders=[source_fs.qualified(source_path)],
                schema=schema.jsonValue(),
            )
        )
        return self

    def create(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        notes: Mapping | None = None,
    ) -> Self:
        """Create the table from ``df``, optionally partitioned by one column.

        The partition column may contain nulls, but not empty strings.
        """
        self._publish_after(
            Version(), self._staged(df, None, partition_by), notes=notes
        )
        return self

    def ensure(self, schema: StructType | str, partition_by: str | None = None) -> Self:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            parsed_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            with suppress(ConcurrentUpdateError):
                self._claim(
                    Version(
                        number=1,
                        schema=parsed_schema.jsonValue(),
                        partition_by=partition_by,
                    )
                )
        return self

    def write(self, df: DataFrame) -> Self:
        """Create or overwrite the table with ``df``."""
        if not self.exists():
            return self.create(df)
        self.overwrite(lambda _: df)
        return self

    def version(self, number: int | None = None) -> Version:
        """Return the metadata of a published version, by default the latest."""
        latest = self._latest_number()
        if not latest:
            raise TableError(f"there is no table at {self.name}")
        if number is not None and not 1 <= number <= latest:
            raise TableError(f"{self.name} has versions 1 to {latest}, not {number}")
        return self._read_version(number or latest)

    def snapshot(self, number: int | None = None) -> VersionSnapshot:
        """Return a snapshot of version ``number``, by default the latest."""
        version = self.version() if number is None else self._stored_version(number)
        return VersionSnapshot(self._rows(version, version.folders), version)

    def partitions(self, values: Collection[str | None]) -> VersionSnapshot:
        """Return the latest snapshot pruned to these partition values, given as strings. No other folder is listed."""
        version = self.version()
        requested_values = {
            NULL_PARTITION if value is None else value for value in values
        }
        if not version.partition_by:
            raise TableError(f"{self.name} is not partitioned")
        folders = [
            folder
            for folder in version.folders
            if unquote(folder.rpartition("=")[2]) in requested_values
        ]
        return VersionSnapshot(self._rows(version, folders), version)

    def stage(
        self,
        df: DataFrame,
        base_snapshot: VersionSnapshot,
        staging_dir: str | None = None,
    ) -> StagedData:
        """Stage ``df``. Publishing is a rename within the table's file system, and a Spark copy from any other."""
        return self._staged(df, staging_dir, base_snapshot.version.partition_by)

    def confirm(self, base_snapshot: VersionSnapshot) -> None:
        """Publish the same folders as a new version, so that every run can be rolled back by one step."""
        self._claim(
            replace(
                base_snapshot.version,
                number=base_snapshot.version.number + 1,
                previous=base_snapshot.version.number,
            )
        )

    def publish(
        self,
        staged: StagedData,
        base_snapshot: VersionSnapshot,
        notes: Mapping | None = None,
    ) -> None:
        """Commit the staged data. Raises `ConcurrentUpdateError` if ``base_snapshot`` is no longer the latest version."""
        self._publish_after(base_snapshot.version, staged, notes=notes)

    def append(
        self,
        df: DataFrame,
        base_snapshot: VersionSnapshot,
        staging_dir: str | None = None,
    ) -> None:
        """Append rows without rewriting existing files. New columns read as null in existing rows."""
        _require_stored_columns(df, base_snapshot.rows)
        self._publish_after(
            base_snapshot.version,
            self.stage(df, base_snapshot, staging_dir),
            kept=base_snapshot.version.folders,
        )

    def replace_partitions(
        self,
        data: DataFrame | Mapping[object, DataFrame],
        base_snapshot: VersionSnapshot,
        staging_dir: str | None = None,
        check: PrePublishCheck | None = None,
        is_shuffled: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``data``, leaving the files of all others untouched.

        ``check`` receives the full resulting table. No shuffle is needed if the rows are still partitioned
        as they were read, or if they are passed as one DataFrame per partition value.
        """
        if not base_snapshot.version.partition_by:
            raise TableError(f"{self.name} is not partitioned")
        if isinstance(data, Mapping):
            self._require_atomic_rename()
            for partition_df in data.values():
                _require_stored_columns(partition_df, base_snapshot.rows)
            staged = stage_partitions(
                data,
                staging_dir or self._own_staging,
                base_snapshot.version.partition_by,
            )
        else:
            _require_stored_columns(data, base_snapshot.rows)
            staged = self._staged(
                data,
                staging_dir,
                base_snapshot.version.partition_by,
                gather=is_shuffled,
            )
        replaced_partitions = set(staged.partition_names())
        retained_folders = [
            folder
            for folder in base_snapshot.version.folders
            if folder.rpartition("/")[2] not in replaced_partitions
        ]
        if check:
            check(
                base_snapshot.rows,
                staged.read().unionByName(
                    self._rows(base_snapshot.version, retained_folders)
                ),
            )
        self._publish_after(base_snapshot.version, staged, kept=retained_folders)

    def rollback(self) -> None:
        """Republish the previous version without moving data. Each further call rolls back one more version."""
        current = self.version()
        if not current.previous:
            raise TableError(f"{self.name} has no earlier state")
        self._claim(
            replace(self._stored_version(current.previous), number=current.number + 1)
        )

    def unused_folders(self, keep: int) -> list[str]:
        """List the data folders that none of the last ``keep`` versions references.

        They are safe to delete, provided no job was publishing while they were listed.
        """
        data_folders = {
            f"{self._data}/{name}" for name in self._files.names(f"{self._data}/*")
        }
        return sorted(data_folders - self._needed_folders(keep))

    def _rows(self, version: Version, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        reader = self.spark.read.schema(schema)
        if not folders:
            return inline_rows(self.spark, [], schema)
        if version.partition_by:
            return (
                reader.option("basePath", self._data)
                .parquet(*folders)
                .selectExpr(*quote_identifiers(schema.names))
            )
        return reader.parquet(*folders)

    def _staged(
        self,
        df: DataFrame,
        staging_dir: str | None,
        partition_by: str | None,
        gather: bool = True,
    ) -> StagedData:
        """Stage ``df``. ``gather`` rebalances it to avoid one file per task per partition; Spark splits large partitions."""
        self._require_atomic_rename()
        if partition_by and gather:
            df = df.hint("rebalance", column(partition_by))
        return stage(df, staging_dir or self._own_staging, partition_by)

    def _require_atomic_rename(self) -> None:
        if self._files.scheme not in self.spark.conf.get(
            ATOMIC_RENAME_SETTING, ATOMIC_RENAME_SCHEMES
        ).split(","):
            raise TableError(
                f"{self.name} cannot be published safely without an atomic folder rename; use a catalog table, "
                f"or list {self._files.scheme} in {ATOMIC_RENAME_SETTING} if it has one"
            )

    def _version_folder(self, number: int) -> str:
        return f"{self.name}/versions/{number:010d}"

    def _latest_number(self) -> int:
        """Return the latest version number. Streams create many versions, so list once and then probe for newer ones."""
        number = self._known_number or int(
            self._files.last_name(f"{self.name}/versions/[0-9]*") or 0
        )
        while self._files.exists(self._version_folder(number + 1)):
            number += 1
        self._known_number = number
        return number

    def _read_version(self, number: int) -> Version:
        return Version(
            **json.loads(
                self._files.read_text(f"{self._version_folder(number)}/version.json")
            )
        )

    def _stored_version(self, number: int) -> Version:
        version = self.version(number)
        if not all(
            FileSystem(self.spark, folder).exists(folder) for folder in version.folders
        ):
            raise TableError(
                f"the rows of version {number} of {self.name} are no longer kept"
            )
        return version

    def _needed_folders(self, keep: int) -> set[str]:
        """Return the top-level write folders referenced by the latest version and the ``keep - 1`` before it."""
        latest = self.version()
        referenced_folders = set()
        for version in [
            latest,
            *map(
                self._read_version,
                range(max(1, latest.number - keep + 1), latest.number),
            ),
        ]:
            referenced_folders |= {
                folder.rpartition("/")[0] if version.partition_by else folder
                for folder in version.folders
            }
        return referenced_folders

    def _publish_after(
        self,
        base_version: Version,
        staged: StagedData,
        kept: Sequence[str] = (),
        notes: Mapping | None = None,
    ) -> None:
        partitions = staged.partition_names()
        write_folder = self._take_in(staged)
        new_folders = (
            [f"{write_folder.path}/{name}" for name in partitions]
            if staged.partition_by
            else [write_folder.path]
        )
        version = Version(
            number=base_version.number + 1,
            previous=base_version.number,
            folders=[*kept, *new_folders],
            schema=staged.schema.jsonValue(),
            partition_by=staged.partition_by,
            notes={**base_version.notes, **(notes or {})},
        )
        try:
            self._claim(version)
        except ConcurrentUpdateError:
            write_folder.remove()
            raise
        if self.keep:
            self._written.append(write_folder)
            self._remove_outdated_writes()

    def _take_in(self, staged: StagedData) -> ManagedFolder:
        if not staged.folder.is_same_as(self._files):
            with staged as df:
                staged = stage(df, self._own_staging, staged.partition_by)
        # Name the folder like a partition, so that partition discovery finds the real partitions across writes.
        write_folder = ManagedFolder(self.spark, self._data, "_write=w")
        if not self._files.move(staged.path, write_folder.path):
            raise TableError(f"could not move {staged.path} into {self.name}")
        return write_folder

    def _claim(self, version: Version) -> None:
        """Commit ``version``, failing if its number is already taken.

        Renaming onto an existing version does not overwrite it, but does not always report failure
        either. The version is read back to check which writer committed it.
        """
        self._require_atomic_rename()
        version = replace(version, writer=uuid.uuid4().hex)
        temp_path = unique_path(self._own_staging, "version")
        self._files.write_text(f"{temp_path}/version.json", json.dumps(asdict(version)))
        self._files.move(temp_path, self._version_folder(version.number))
        if self._read_version(version.number).writer != version.writer:
            raise ConcurrentUpdateError(
                f"another job has published version {version.number} of {self.name}"
            )

    def _remove_outdated_writes(self) -> None:
        if len(self._written) <= self.keep:
            return
        referenced_folders = self._needed_folders(self.keep)
        for folder in [
            folder for folder in self._written if folder.path not in referenced_folders
        ]:
            folder.remove()
            self._written.remove(folder)


def _require_stored_columns(new_df: DataFrame, existing_df: DataFrame) -> None:
    new_dtypes = dict(new_df.dtypes)
    for name, data_type in existing_df.dtypes:
        if new_dtypes.get(name) != data_type:
            raise SchemaMismatchError(
                f"new rows need the table's column {quote_identifier(name)} of type {data_type}"
            )
