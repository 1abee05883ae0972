"""A Parquet table with a fixed schema and retry-safe write operations.

A table supports one writer at a time. Partition and file listings are held in driver memory; Spark needs the same
listings anyway to plan a scan.
"""

import math
import secrets
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallycast.operators import bloom
from tallycast.schemas import DELETED, Schema, to_ddl
from tallycast.sources.folders import Folder
from tallycast.sources.scratch import materialise

Partition = tuple

# Partition values that aren't valid folder names are encoded as this prefix plus a hash. This column keeps the original.
_HASH_PREFIX = "~sha256-"
_FULL_TEXT = "_full_text"

# Escaping may triple a name's length, and file systems allow 255 bytes.
_MAX_NAME_BYTES = 64

# Boolean column indicating whether a row's file is large enough to be rewritten without merging it with other files.
IN_LARGE_FILE = "_in_large_file"
_LARGE_FILE_BYTES = 256 * 2**10

# Streaming checkpoint and sink metadata directories inside the table's folder.
_STREAM_STATE_DIRS = ("_checkpoint", "_spark_metadata")


@dataclass(frozen=True)
class Table:
    """A Parquet table stored under ``path``. Empty strings in partition columns are read back as null.

    ``sort_by`` sorts each file, so filters on those columns can skip data using Parquet statistics.
    ``free_text`` names the partition column, if any, that may contain arbitrary text of any length. Adaptive query
    execution splits only large partitions; smaller ones are written by up to ``writers`` tasks. With ``writers=0``,
    each task writes its own rows without a shuffle.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    free_text: str | None = None
    writers: int = 4

    @property
    def folder(self) -> Folder:
        """The table's folder. Names starting with an underscore can be used for metadata files."""
        return Folder(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return any(self.folder.data_names())

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the table with columns in schema order. If ``partitions`` is given, all others are pruned."""
        return self._read(partitions)

    def read_with_size(
        self, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but add :data:`IN_LARGE_FILE`. Filtering on it skips files without opening them."""
        return self._read(
            partitions,
            (F.col("_metadata.file_size") >= _LARGE_FILE_BYTES).alias(IN_LARGE_FILE),
        )

    def read_stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream rows from the table's existing and newly added files."""
        reader = self.spark.readStream.schema(to_ddl(self._stored_schema))
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # A streaming source needs a folder or a glob, but an unpartitioned table may be a single file.
        parent, slash, name = self.path.rpartition("/")
        source = (
            parent + slash + "{" + name + "}" if self.folder.is_file() else self.path
        )
        return self._restored(reader.parquet(source))

    def read_partition(self, *values) -> DataFrame:
        """Read one partition, given its values in ``partition_by`` order."""
        return self.read([values])

    def partition_values(self) -> list[Column]:
        """Return the partition columns, normalised to match the values read back from storage."""
        return [
            self._as_read(name, F.col(name)).alias(name) for name in self.partition_by
        ]

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        return {
            tuple(row)
            for row in df.select(self.partition_values()).distinct().collect()
        }

    def within(self, partitions: Iterable[Partition]) -> Column:
        """Return a predicate matching rows in the given partitions."""
        return self._is_among(
            [self._as_filed(name, F.col(name)) for name in self.partition_by],
            partitions,
        )

    def files(self) -> DataFrame:
        """Return each non-empty partition's values and its total ``rows``, ``files`` and ``bytes``."""
        files = self._scan().groupBy(
            *self.partition_by, "_metadata.file_path", "_metadata.file_size"
        )
        files = files.agg(
            F.count("*").alias("rows"),
            F.max(_FULL_TEXT if self.free_text else F.lit("")).alias("full"),
        )
        if self.free_text:
            files = files.withColumn(self.free_text, F.coalesce("full", self.free_text))
        return files.groupBy(*self.partition_by).agg(
            F.sum("rows").alias("rows"),
            F.count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
        )

    def arranged(
        self, df: DataFrame, clustered_df: DataFrame | None = None
    ) -> DataFrame:
        """Rebalance rows for writing, so small partitions produce few files and skewed ones are split across tasks.

        ``clustered_df`` holds additional rows that are already clustered by partition and skip the shuffle.
        """
        df = self._gathered(self._filed(df))
        return df if clustered_df is None else df.unionByName(self._filed(clustered_df))

    def overwrite(
        self,
        df: DataFrame,
        clustered_df: DataFrame | None = None,
        *,
        counting: Column | bool = True,
    ) -> int:
        """Overwrite the whole table and return the number of written rows matching ``counting`` (all by default).

        Existing rows are preserved if the job fails, because partitions are swapped on commit. If the whole folder must
        be replaced instead, e.g. because it contains streaming state, the new rows are materialised first.
        ``clustered_df`` is also written; see :meth:`arranged`.
        """
        old_files = set(self._scan().inputFiles()) if self.exists() else set()
        if (
            not old_files
            or not self._has_own_layout(min(old_files))
            or any(map(self.folder.has, _STREAM_STATE_DIRS))
        ):
            if old_files:
                df = materialise(df)
                clustered_df = (
                    None if clustered_df is None else materialise(clustered_df)
                )
            return self._write(
                self.arranged(df, clustered_df),
                "overwrite",
                counting,
                partitionOverwriteMode="static",
            )
        row_count = self._swap(self.arranged(df, clustered_df), old_files, counting)
        if self._is_staged():
            self._release_staged()
        return row_count

    def append(self, df: DataFrame) -> int:
        """Append rows without modifying existing files and return the number written."""
        # Hadoop commits every finished task it finds under its attempt ID, including those of a job that was killed.
        attempt_options = {
            "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**31 - 1)
        }
        return self._write(self.arranged(df), "append", True, **attempt_options)

    def replace_partitions(
        self,
        df: DataFrame,
        stale: Iterable[Partition] = (),
        *,
        counting: Column | bool = True,
        file_counts: dict[Partition, int] | None = None,
        is_grouped: bool = False,
    ) -> int:
        """Overwrite the partitions present in ``df`` and truncate any ``stale`` partitions that receive no rows.

        Files in other partitions are untouched. ``file_counts`` limits the number of files per partition. Without it,
        ``is_grouped`` skips the shuffle for rows that are already clustered by partition. Returns a row count as in
        :meth:`overwrite`.
        """
        if file_counts:
            df = self._dealt(df, file_counts)
        else:
            df = self._filed(df) if is_grouped else self.arranged(df)
        values = [
            F.coalesce(_FULL_TEXT, name) if name == self.free_text else name
            for name in self.partition_by
        ]
        observation = Observation()
        df = df.observe(observation, F.collect_set(F.struct(*values)).alias("filled"))
        row_count = self._write(
            df, "overwrite", counting, partitionOverwriteMode="dynamic"
        )
        if to_truncate := set(stale) - {
            tuple(partition) for partition in observation.get["filled"]
        }:
            files_df = (
                self._scan()
                .filter(self._is_among(self.partition_by, to_truncate))
                .select("_metadata.file_path")
            )
            self._empty_folders_of(file for (file,) in files_df.distinct().collect())
        return row_count

    def upsert(self, changes_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows by key and delete those marked ``DELETED``, within the partitions present in ``changes_df``.

        Unchanged rows in large files are copied without a shuffle. Those in small files are merged with the changes.
        """
        self.recover()
        if DELETED not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED, F.lit(False))
        if not self.exists():
            self.append(self._no_rows())
        changes_df = changes_df.withColumns(
            dict(zip(self.partition_by, self.partition_values()))
        )
        changes_df = changes_df.select(*self._staged.schema).persist()
        try:
            if affected_partitions := self.partitions_of(changes_df):
                self._rewrite(affected_partitions, changes_df, keys)
        finally:
            changes_df.unpersist()

    def compact(self, target_file_bytes: int) -> int:
        """Compact partitions with more than twice as many files as the target size requires, leaving rows unchanged.

        Returns the number of partitions that were rewritten.
        """
        self.recover()
        file_counts = {}
        for *partition, _, num_files, total_bytes in self.files().collect():
            if num_files > math.ceil(2 * total_bytes / target_file_bytes):
                file_counts[tuple(partition)] = math.ceil(
                    total_bytes / target_file_bytes
                )
        if file_counts:
            self._stage(self.read(file_counts).withColumn(DELETED, F.lit(False)))
            self._apply_staged(set(file_counts), file_counts=file_counts)
        return len(file_counts)

    def recover(self) -> None:
        """Complete an upsert or compaction that was interrupted after staging."""
        if self._is_staged():
            self._apply_staged(self.partitions_of(self._staged.read()))

    def _rewrite(
        self, partitions: set[Partition], changes_df: DataFrame, keys: Sequence[str]
    ) -> None:
        # Equal keys produce the same hash only if their types match.
        join_key = F.struct(
            *(F.col(name).cast(self.schema[name]).alias(name) for name in keys)
        )
        staging_cols = [*self.schema, F.lit(False).alias(DELETED)]

        def apply_changes(df: DataFrame) -> DataFrame:
            unchanged_df = df.withColumn("_key", join_key).join(
                changes_df.select(join_key.alias("_key")), "_key", "left_anti"
            )
            return unchanged_df.select(staging_cols).unionByName(changes_df)

        existing_df = self.read_with_size(partitions)
        if has_large_files := not existing_df.filter(IN_LARGE_FILE).isEmpty():
            existing_df = bloom.flag_possible_matches(
                existing_df, changes_df.select(*keys), join_key, changes_df.count()
            )
            is_passthrough = F.col(IN_LARGE_FILE) & ~F.col(bloom.MAY_MATCH_COLUMN)
            passthrough_df = existing_df.filter(is_passthrough).select(staging_cols)
            self._stage(
                self._gathered(
                    apply_changes(existing_df.filter(~is_passthrough))
                ).unionByName(passthrough_df)
            )
        else:
            self._stage(apply_changes(existing_df))
        self._apply_staged(partitions, is_grouped=has_large_files)

    @property
    def _staged(self) -> "Table":
        return Table(
            self.spark,
            (self.folder / "_upsert/rows").uri,
            {**self.schema, DELETED: "boolean"},
        )

    def _is_staged(self) -> bool:
        return self._staged.folder.read_note("_state") == "ready"

    def _stage(self, df: DataFrame) -> None:
        """Write the new partition contents to the staging table before overwriting the existing data.

        Spark's commit deletes a partition before moving the new one in, so a failure between those steps would
        otherwise lose the unchanged rows. Nothing else reads the staged copy, so it uses stronger compression.
        """
        if self.folder.has("_spark_metadata"):
            raise ValueError(
                f"{self.path} is read through a stream's log of files, which can't be rewritten"
            )
        df.write.parquet(self._staged.path, mode="overwrite", compression="zstd")
        self._staged.folder.write_note("_state", "ready")

    def _apply_staged(self, partitions: set[Partition], **options) -> None:
        self.replace_partitions(
            self._staged.read().filter(~F.col(DELETED)), partitions, **options
        )
        self._release_staged()

    def _release_staged(self) -> None:
        self._staged.folder.write_note("_state", "applied")
        self._staged._no_rows().write.parquet(self._staged.path, mode="overwrite")

    @property
    def _stored_schema(self) -> Schema:
        return {**self.schema, _FULL_TEXT: "string"} if self.free_text else self.schema

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(self._stored_schema)).parquet(self.path)

    def _read(
        self, partitions: Iterable[Partition] | None, *extra_cols: Column
    ) -> DataFrame:
        df = (
            self._scan()
            if partitions is None
            else self._scan().filter(self._is_among(self.partition_by, partitions))
        )
        # Restoring hashed values prevents partition pruning on that column, so skip it when none are hashed.
        return (
            self._restored(df, *extra_cols)
            if self._has_digests()
            else df.select(*self.schema, *extra_cols)
        )

    def _as_read(self, name: str, value: Column) -> Column:
        value = value.cast(self.schema[name])
        return F.when(value != "", value) if self.schema[name] == "string" else value

    def _as_filed(self, name: str, value: Column) -> Column:
        value = self._as_read(name, value)
        if name == self.free_text:
            value = F.when(
                _is_invalid_partition_name(value),
                F.concat(F.lit(_HASH_PREFIX), F.sha2(value, 256)),
            ).otherwise(value)
        return value.alias(name)

    def _is_among(
        self, encoded_cols: Sequence[Column | str], partitions: Iterable[Partition]
    ) -> Column:
        encode_literal = cache(lambda name, value: self._as_filed(name, F.lit(value)))
        partition_structs = [
            F.struct(*map(encode_literal, self.partition_by, partition))
            for partition in partitions
        ]
        return F.struct(*encoded_cols).isin(partition_structs)

    def _filed(self, df: DataFrame) -> DataFrame:
        columns = {
            name: self._as_filed(name, F.col(name)) for name in self.partition_by
        }
        if self.free_text:
            columns[_FULL_TEXT] = F.when(
                _is_invalid_partition_name(F.col(self.free_text)), F.col(self.free_text)
            )
        return df.select(*self.schema).withColumns(columns)

    def _restored(self, df: DataFrame, *extra_cols: Column) -> DataFrame:
        if self.free_text:
            df = df.withColumn(self.free_text, F.coalesce(_FULL_TEXT, self.free_text))
        return df.select(*self.schema, *extra_cols)

    def _has_digests(self) -> bool:
        if not self.free_text:
            return False
        return self.folder.has_match(
            "*=*/" * self.partition_by.index(self.free_text)
            + f"{self.free_text}={_HASH_PREFIX}*"
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        if not self.partition_by or not self.writers:
            return df
        salted_df = df.withColumn("_salt", F.spark_partition_id() % self.writers)
        return salted_df.hint("rebalance", *self.partition_by, "_salt").drop("_salt")

    def _dealt(self, df: DataFrame, file_counts: dict[Partition, int]) -> DataFrame:
        """Repartition rows for writing, using at most ``file_counts[partition]`` tasks per table partition."""
        partitions_by_count = defaultdict(list)
        for partition, count in file_counts.items():
            partitions_by_count[count].append(partition)
        count = F.coalesce(
            *(
                F.when(
                    self._is_among(self.partition_by, partitions_by_count[count]), count
                )
                for count in partitions_by_count
            )
        )
        bucket = F.pmod(F.hash(*self.schema), count)
        return self._filed(df).repartitionByRange(
            sum(file_counts.values()), *self.partition_by, bucket
        )

    def _has_own_layout(self, file: str) -> bool:
        """Return whether the table is partitioned and the file's parent folders match its partition columns."""
        folders = [folder.partition("=")[0] for folder in file.split("/")[:-1]]
        return (
            bool(self.partition_by)
            and tuple(folders[-len(self.partition_by) :]) == self.partition_by
        )

    def _swap(self, df: DataFrame, old_files: set[str], counting: Column | bool) -> int:
        row_count = self._write(
            df, "overwrite", counting, partitionOverwriteMode="dynamic"
        )
        self._empty_folders_of(old_files.intersection(self._scan().inputFiles()))
        return row_count

    def _write(
        self, df: DataFrame, mode: str, counting: Column | bool, **options
    ) -> int:
        """Write prepared rows, counting them with an observation to avoid recomputing the DataFrame."""
        observation = Observation()
        df = df.observe(observation, F.count_if(F.lit(counting)).alias("rows"))
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        df.write.options(**options).partitionBy(*self.partition_by).parquet(
            self.path, mode=mode
        )
        return observation.get["rows"]

    def _no_rows(self) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {sql_type}) AS `{name}`"
            for name, sql_type in self.schema.items()
        )
        return self.spark.range(1).selectExpr(*null_exprs).limit(0)

    def _empty_folders_of(self, files: Iterable[str]) -> None:
        """Truncate each partition containing these files, since dynamic overwrite skips partitions with no new rows."""
        for folder in {file.rpartition("/")[0] for file in files}:
            self._no_rows().drop(*self.partition_by).write.parquet(
                unquote(folder), mode="overwrite"
            )


def _is_invalid_partition_name(value: Column) -> Column:
    is_reserved = value.startswith(_HASH_PREFIX) | (
        value == "__HIVE_DEFAULT_PARTITION__"
    )
    return (
        (F.octet_length(value) > _MAX_NAME_BYTES) | value.contains("\0") | is_reserved
    )
