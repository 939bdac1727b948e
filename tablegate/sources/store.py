"""Output tables with atomic commits, so that an interrupted job can safely be rerun.

Each write is staged in a hidden directory, committed by a small marker file in ``_commits``, and
then published once the data it replaces has been moved to ``_superseded``. Readers of the directory
therefore never see duplicate rows or partial writes, a failed run leaves the last good output in
place, and nothing is overwritten or deleted. Retention of the hidden directories is left to the
storage owner.
"""

import json
import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from tablegate.functions.columns import as_column, quoted
from tablegate.sources import files

AuditCallback = Callable[[DataFrame], None]

_WRITE_PARTITION_PREFIX = "tablegate_write="


class _CommitLogTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self.partition_by = list(partition_by)

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        names = files.list_directory(self.spark, f"{self.path}/_commits")
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def exists(self) -> bool:
        return bool(self.numbers())

    def _write(
        self, rows: DataFrame, version: int, audit: AuditCallback | None = None
    ) -> DataFrame:
        commit = {
            "folder": files.generate_unique_name(
                f"{_WRITE_PARTITION_PREFIX}{version:06d}"
            ),
            "format": self.file_format,
            "schema": rows.schema.jsonValue(),
        }
        writer = rows.write.format(self.file_format).partitionBy(self.partition_by)
        writer.option("ignoreNullFields", False).save(
            f"{self.path}/_drafts/{commit['folder']}"
        )
        if audit:
            audit(self._load([commit], f"{self.path}/_drafts"))
        files.write_text(self.spark, self._marker(version), json.dumps(commit))
        self._publish([commit["folder"]])
        return self._load([commit], self.path)

    def _read(self, versions: Sequence[int]) -> DataFrame:
        if not versions:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        commits = [
            json.loads(files.read_text(self.spark, self._marker(v))) for v in versions
        ]
        # A writer may have been interrupted after committing but before publishing.
        self._publish([commit["folder"] for commit in commits])
        return self._load(commits, self.path)

    def _publish(self, data_dirs: Sequence[str]) -> None:
        for name in set(data_dirs) & set(
            files.list_directory(self.spark, f"{self.path}/_drafts")
        ):
            self._move(f"_drafts/{name}", name)

    def _move(self, source: str, target: str) -> None:
        """Move a directory, tolerating a concurrent reader or writer having moved it first."""
        try:
            files.move(self.spark, f"{self.path}/{source}", f"{self.path}/{target}")
        except OSError:
            if not files.exists(self.spark, f"{self.path}/{target}"):
                raise

    def _load(self, commits: Sequence[dict], base_path: str) -> DataFrame:
        latest = commits[-1]
        data_dirs = [f"{base_path}/{commit['folder']}" for commit in commits]
        schema = StructType.fromJson(latest["schema"])
        reader = self.spark.read.format(latest["format"]).schema(schema)
        # The subdirectories are named like partitions, so Spark reads them all in a single scan.
        df = reader.option("basePath", base_path).load(data_dirs)
        return df.select([quoted(name) for name in schema.names])

    def _marker(self, version: int) -> str:
        return f"{self.path}/_commits/{version}.json"


class OverwriteTable(_CommitLogTable):
    """A table in which each write replaces the previous contents."""

    def replace(
        self,
        rows: DataFrame,
        audit: AuditCallback | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored data.

        ``audit`` receives the staged data before it is committed and can raise to abort the write.
        """
        return self._write(
            rows, self.next_number() if version is None else version, audit
        )

    def read(self) -> DataFrame:
        return self._read(self.numbers()[-1:])

    def _publish(self, data_dirs: Sequence[str]) -> None:
        for name in files.list_directory(self.spark, self.path):
            if name.startswith(_WRITE_PARTITION_PREFIX) and name < data_dirs[0]:
                self._move(name, f"_superseded/{name}")
        super()._publish(data_dirs)


class AppendOnlyTable(_CommitLogTable):
    """An append-only table in which each numbered batch is written atomically and exactly once."""

    def has_batch(self, batch_id: int) -> bool:
        return files.exists(self.spark, self._marker(batch_id))

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append ``rows`` unless a batch with this ID is already committed."""
        batch_id = self.next_number() if batch_id is None else batch_id
        if not self.has_batch(batch_id):
            self._write(rows, batch_id)

    def read(self) -> DataFrame:
        return self._read(self.numbers())

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._read([batch_id])


class UpsertTable:
    """A merge-on-read table with one row per key, updated by batches with increasing IDs.

    Rows are deduplicated by key, keeping the highest by ``precedence`` (nulls sort lowest) and
    breaking ties by the latest batch. A batch writes only its own rows, so its cost does not grow
    with the table; every ``compact_every`` batches the changes are compacted into a new snapshot.
    Without ``precedence``, keys must be unique within a batch. ``partition_by`` lists
    low-cardinality key columns, so that filters on them benefit from partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        compact_every: int = 16,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.precedence = list(precedence)
        self.compact_every = compact_every
        self.partition_by = partition_by
        self._snapshot = OverwriteTable(
            spark, f"{path}/snapshot", partition_by=partition_by
        )

    def exists(self) -> bool:
        return self._changes(0).exists()

    def has_batch(self, batch_id: int) -> bool:
        return self._changes(batch_id).has_batch(batch_id)

    def next_batch_id(self) -> int:
        return max(self._changes().next_number(), self._snapshot.next_number())

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch into the table. Reapplying a committed batch is a no-op."""
        if self.has_batch(batch_id):
            return
        changelog = self._changes()
        if batch_id < self.next_batch_id():
            raise ValueError(
                f"batch {batch_id} is older than a batch that is stored already"
            )
        batch_df = rows.withColumn("_batch_id", lit(batch_id).cast("long"))
        changelog.append(
            self._winners(batch_df) if self.precedence else batch_df, batch_id
        )
        if len(changelog.numbers()) >= self.compact_every:
            self.compact()

    def compact(self) -> None:
        """Compact all batches into one snapshot, which can be read without a shuffle."""
        if pending_ids := self._changes().numbers():
            self._snapshot.replace(
                self._winners(self._versions()), version=pending_ids[-1]
            )

    def read(self, only_keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to full or partial keys in ``only_keys``."""
        df = self._versions()
        if only_keys is not None:
            # Keys in a batch tend to be clustered, so a range filter lets the scan skip most data.
            leading_key = as_column(only_keys.columns[0])
            min_key, max_key = only_keys.agg(
                F.min(leading_key), F.max(leading_key)
            ).first()
            df = df.filter(leading_key.between(min_key, max_key))
            df = df.join(only_keys, only_keys.columns, "left_semi")
        return (self._winners(df) if self._changes().exists() else df).drop("_batch_id")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the rows written by one batch, including any that have since been superseded."""
        return self._changes(batch_id).read_batch(batch_id).drop("_batch_id")

    def _changes(self, batch_id: float = math.inf) -> AppendOnlyTable:
        """Return the changelog between snapshots that covers ``batch_id`` (default: the latest)."""
        snapshot_version = max(
            (v for v in self._snapshot.numbers() if v < batch_id), default=-1
        )
        changelog_dir = f"{self.path}/changes-from-{snapshot_version + 1}"
        return AppendOnlyTable(
            self.spark, changelog_dir, partition_by=self.partition_by
        )

    def _versions(self) -> DataFrame:
        tables = [
            table for table in (self._snapshot, self._changes()) if table.exists()
        ]
        if not tables:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        return reduce(DataFrame.unionByName, (table.read() for table in tables))

    def _winners(self, rows: DataFrame) -> DataFrame:
        value_columns = [name for name in rows.columns if name not in self.keys]
        latest_row = max_by(
            struct(*value_columns), struct(*self.precedence, "_batch_id")
        )
        return (
            rows.groupBy(self.keys)
            .agg(latest_row.alias("_row"))
            .select(*self.keys, "_row.*")
        )
