"""Time-partitioned Parquet tables with atomic, idempotent writes.

An `AppendOnlyTable` only supports appends. A `Table` is copy-on-write: it rewrites the affected partitions and then
commits a small snapshot file listing the current folder of every partition. Both stage each write and rename it into
place, so a failed job never exposes partially written files, and the cost of processing a few minutes of data does not
grow with the table's history. Like Spark's own checkpoints, this requires storage with atomic renames.

Tables support a single writer and any number of concurrent readers. An instance deletes only the folders it wrote
itself; folders left by earlier runs are reported for the storage owner to clean up.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, unix_seconds
from pyspark.sql.types import StructType

from logpulse import filesystem
from logpulse.functions.clock import DAY, HOUR
from logpulse.periods import Period, in_periods, bounding_period
from logpulse.session import cached

# Snapshot retention: a reader can lag this many versions behind before the folders it reads are deleted.
KEPT_VERSIONS = 30

# Align partitions to midnight in the service's time zone, so expiring whole days requires no rewrite.
_UTC_OFFSET_SECONDS = 8 * HOUR
_PARTITION = "_partition"


class WriteId(NamedTuple):
    """Idempotency key that makes a retried write a no-op. Batch IDs must increase monotonically per writer."""

    writer: str
    batch: int = 0

    def __str__(self) -> str:
        return f"{quote(self.writer, safe='')}-{self.batch}"


class _PartitionedTable:
    """Base table stored as PATH/NUMBER/NAME, where NUMBER indexes `partition_seconds` intervals of `time_column`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        time_column: str | None = None,
        partition_seconds: int = DAY,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._time_column = time_column
        self._seconds = partition_seconds
        self._file_format = file_format

    def _extent(self, number: int) -> Period:
        start = number * self._seconds - _UTC_OFFSET_SECONDS
        return Period(start, start + self._seconds - 1)

    def _number_of_row(self) -> Column:
        return floor(
            (unix_seconds(self._time_column) + _UTC_OFFSET_SECONDS) / self._seconds
        )

    def _overlapping(
        self, partitions: Iterable[int], periods: Sequence[Period] | None
    ) -> list[int]:
        return [
            number
            for number in partitions
            if periods is None or any(map(self._extent(number).overlaps, periods))
        ]

    def _stored_folders(self, periods: Sequence[Period] | None = None) -> list[str]:
        partitions = [
            int(name)
            for name in filesystem.list_names(self.spark, self.path)
            if not name.startswith("_")
        ]
        partition_paths = [
            f"{self.path}/{number}" for number in self._overlapping(partitions, periods)
        ]
        return [
            f"{folder}/{name}"
            for folder in partition_paths
            for name in filesystem.list_names(self.spark, folder)
        ]

    def _scan(
        self, folders: Sequence[str], periods: Sequence[Period] | None = None
    ) -> DataFrame:
        df = (
            self.spark.read.format(self._file_format)
            .schema(self.schema)
            .load(list(folders))
        )
        if not folders:
            return df.limit(0)
        return (
            df if periods is None else df.filter(in_periods(self._time_column, periods))
        )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[dict[int, str]]:
        """Write `df` to a staging directory and yield each partition's folder, ready to be renamed into place."""
        staging_path = f"{self.path}/_staging/{uuid.uuid4().hex}"
        typed_df = df.selectExpr(
            *[
                f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
                for field in self.schema
            ]
        )
        try:
            if self._time_column:
                partitioned_df = typed_df.withColumn(_PARTITION, self._number_of_row())
                partitioned_df.write.save(
                    staging_path, self._file_format, partitionBy=_PARTITION
                )
                names = [
                    name
                    for name in filesystem.list_names(self.spark, staging_path)
                    if name.startswith(_PARTITION)
                ]
                yield {
                    int(name.partition("=")[2]): f"{staging_path}/{name}"
                    for name in names
                }
            else:
                typed_df.write.save(staging_path, self._file_format)
                yield {0: staging_path}
        finally:
            filesystem.remove(self.spark, staging_path)


class AppendOnlyTable(_PartitionedTable):
    """Append-only table. Each folder name encodes the time range of its rows and the write ID."""

    def __init__(self, *args, **options):
        super().__init__(*args, **options)
        self._own: set[str] = set()

    def append(
        self, df: DataFrame, write_id: WriteId, periods: Sequence[Period] = ()
    ) -> None:
        """Append `df`, whose timestamps must be within `periods`. Retrying a write ID adds only missing partitions."""
        with self._staged(df) as staged_folders:
            for number, folder in staged_folders.items():
                partition_period = self._extent(number)
                start, end = (
                    bounding_period(
                        period.within(partition_period) for period in periods
                    )
                    or partition_period
                )
                target_path = f"{self.path}/{number}/{start}_{end}_{write_id}"
                if not filesystem.exists(self.spark, target_path):
                    filesystem.rename(self.spark, folder, target_path)
                    self._own.add(target_path)

    def read(self, periods: Sequence[Period] | None = None) -> DataFrame:
        """Read the table, optionally filtered to rows within `periods`."""
        folders = self._stored_folders(periods)
        matching = [
            folder
            for folder in folders
            if periods is None
            or any(map(_parse_folder_period(folder).overlaps, periods))
        ]
        return self._scan(matching, periods)

    def free_storage(self, before: int) -> list[str]:
        """Delete this instance's folders ending before epoch second `before`. Return earlier runs' expired folders."""
        expired = {
            folder
            for folder in self._stored_folders()
            if _parse_folder_period(folder).last < before
        }
        for folder in expired & self._own:
            filesystem.remove(self.spark, folder)
        return sorted(expired - self._own)


class _Snapshot(NamedTuple):
    """Metadata for a table version: each partition's folder name, each writer's last batch and the time range covered."""

    number: int
    folders: dict[int, str]
    batches: dict[str, int]
    span: Period | None


class Table(_PartitionedTable):
    """Copy-on-write table with overwrites by period and upserts by `key`. Any `time_column` must be part of the key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        **options,
    ):
        super().__init__(spark, path, schema, **options)
        self.key = list(key)
        # Maps each path written by this instance to the last version that references it.
        self._own: dict[str, int] = {}

    def read(self, periods: Sequence[Period] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally filtered to rows within `periods`."""
        snapshot = self._latest()
        return self._scan(
            self._paths(snapshot, self._overlapping(snapshot.folders, periods)), periods
        )

    def span(self) -> Period | None:
        """Return the time range covered by all writes so far."""
        return self._latest().span

    def replace(
        self, df: DataFrame, write_id: WriteId | None = None, span: Period | None = None
    ) -> None:
        """Overwrite the table with `df` and record `span` as covered. `df` may be derived from the table itself."""
        self._rewrite(self._latest().folders, lambda _: df, write_id, span)

    def replace_during(
        self, periods: Sequence[Period], df: DataFrame | None = None
    ) -> None:
        """Overwrite the rows within `periods` with `df`, or delete them if it is None. Other rows are unchanged."""

        def overwrite_periods(existing_df: DataFrame) -> DataFrame:
            retained_df = existing_df.filter(~in_periods(self._time_column, periods))
            return (
                retained_df
                if df is None
                else retained_df.union(df.select(*self.schema.names))
            )

        self._rewrite(
            self._overlapping(self._latest().folders, periods),
            overwrite_periods,
            None,
            bounding_period(periods),
        )

    def upsert(
        self,
        df: DataFrame,
        write_id: WriteId | None = None,
        instead_of: DataFrame | None = None,
    ) -> None:
        """Upsert `df`. In the same commit, delete rows whose keys are in `instead_of` but not in `df`."""
        with cached(df.select(*self.schema.names)) as updates_df:
            keys_df = updates_df.select(*self.key)
            if instead_of is not None:
                keys_df = keys_df.union(instead_of.select(*self.key))
            self._rewrite_keys(
                keys_df,
                lambda existing_df: existing_df.join(
                    keys_df, self.key, "left_anti"
                ).unionByName(updates_df),
                write_id,
            )

    def accumulate(
        self, df: DataFrame, agg_exprs: Sequence[Column], write_id: WriteId
    ) -> None:
        """Merge `df` into the table, aggregating new and existing rows with the same key using `agg_exprs`."""
        with cached(df.select(*self.schema.names)) as updates_df:

            def merge_aggregates(existing_df: DataFrame) -> DataFrame:
                merged_df = (
                    existing_df.join(updates_df, self.key, "left_semi")
                    .unionByName(updates_df)
                    .groupBy(*self.key)
                    .agg(*agg_exprs)
                )
                return existing_df.join(updates_df, self.key, "left_anti").unionByName(
                    merged_df
                )

            self._rewrite_keys(updates_df, merge_aggregates, write_id)

    def free_storage(self) -> list[str]:
        """Delete this instance's superseded folders immediately. Return the superseded folders from earlier runs."""
        snapshot = self._latest()
        self._remove_own(snapshot, grace=0)
        return sorted(
            set(self._stored_folders()) - set(self._paths(snapshot, snapshot.folders))
        )

    def _rewrite_keys(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        write_id: WriteId | None,
    ) -> None:
        if not self._time_column:
            self._rewrite([0], transform, write_id, None)
            return
        epoch_seconds = unix_seconds(self._time_column)
        bounds = (
            keys_df.groupBy(self._number_of_row())
            .agg(F.min(epoch_seconds), F.max(epoch_seconds))
            .collect()
        )
        self._rewrite(
            [row[0] for row in bounds],
            transform,
            write_id,
            bounding_period(Period(*row[1:]) for row in bounds),
        )

    def _rewrite(
        self,
        partitions: Iterable[int],
        transform: Callable[[DataFrame], DataFrame],
        write_id: WriteId | None,
        span: Period | None,
    ) -> None:
        """Rewrite `partitions` by applying `transform` to their rows, then commit a new snapshot."""
        old_snapshot = self._latest()
        affected_partitions = set(partitions)
        if write_id and old_snapshot.batches.get(write_id.writer, -1) >= write_id.batch:
            return
        folder_name = uuid.uuid4().hex
        with self._staged(
            transform(self._scan(self._paths(old_snapshot, affected_partitions)))
        ) as staged_folders:
            for number, folder in staged_folders.items():
                filesystem.rename(
                    self.spark, folder, f"{self.path}/{number}/{folder_name}"
                )
                self._own[f"{self.path}/{number}/{folder_name}"] = old_snapshot.number
        unchanged = {
            number: folder
            for number, folder in old_snapshot.folders.items()
            if number not in affected_partitions
        }
        folders = unchanged | dict.fromkeys(staged_folders, folder_name)
        batches = old_snapshot.batches | (
            {write_id.writer: write_id.batch} if write_id else {}
        )
        new_snapshot = _Snapshot(
            old_snapshot.number + 1,
            folders,
            batches,
            bounding_period([old_snapshot.span, span]),
        )
        filesystem.create_text_file(
            self.spark, self._file_of(new_snapshot), json.dumps(new_snapshot._asdict())
        )
        self._own[self._file_of(new_snapshot)] = new_snapshot.number
        self._remove_own(new_snapshot, grace=KEPT_VERSIONS)

    def _file_of(self, snapshot: _Snapshot) -> str:
        return f"{self.path}/_versions/{snapshot.number:010d}.json"

    def _latest(self) -> _Snapshot:
        versions_path = f"{self.path}/_versions"
        file_names = [
            name
            for name in filesystem.list_names(self.spark, versions_path)
            if name.endswith(".json")
        ]
        if not file_names:
            return _Snapshot(0, {}, {}, None)
        snapshot = _Snapshot(
            **json.loads(
                filesystem.read_text(self.spark, f"{versions_path}/{file_names[-1]}")
            )
        )
        folders = {int(number): name for number, name in snapshot.folders.items()}
        return snapshot._replace(
            folders=folders, span=snapshot.span and Period(*snapshot.span)
        )

    def _paths(self, snapshot: _Snapshot, partitions: Iterable[int]) -> list[str]:
        return [
            f"{self.path}/{number}/{snapshot.folders[number]}"
            for number in partitions
            if number in snapshot.folders
        ]

    def _remove_own(self, snapshot: _Snapshot, grace: int) -> None:
        """Delete this instance's paths that neither `snapshot` nor the preceding `grace` versions reference."""
        referenced_paths = {
            self._file_of(snapshot),
            *self._paths(snapshot, snapshot.folders),
        }
        self._own |= dict.fromkeys(referenced_paths & self._own.keys(), snapshot.number)
        for path in [
            path
            for path, last_version in self._own.items()
            if last_version < snapshot.number - grace
        ]:
            filesystem.remove(self.spark, path)
            del self._own[path]


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and return the stored data."""
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def _parse_folder_period(folder: str) -> Period:
    start, end, _ = folder.rpartition("/")[2].split("_", 2)
    return Period(int(start), int(end))
