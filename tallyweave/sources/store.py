"""A store of Parquet tables that are updated together in atomic, idempotent batches.

A batch writes new Parquet directories, then one small manifest listing the applied batch ids and the directories
that make up each table. Readers use the latest manifest, so they never see a partial batch, and a replayed
batch is detected and skipped. Published data is never modified or deleted.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, substring_index

from tallyweave.functions.columns import column
from tallyweave.sources.filesystem import TempPath, Location

# A table's newest directories are compacted into one whenever this many accumulate in the same tier. Keyed tables
# are merged on read, so they are compacted sooner.
KEYED_FOLD_WIDTH, APPENDED_FOLD_WIDTH = 4, 8

# Writes a DataFrame as Parquet to a new directory.
Layout = Callable[[DataFrame, str], object]

_MANIFESTS = "_manifests"
_WRITE_ID_COLUMN = "store_write"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _latest(value: Column) -> Column:
    return max_by(value, substring_index(_WRITE_ID_COLUMN, "-", 1).cast("bigint"))


_COMBINERS = {"sum": F.sum, "min": F.min, "max": F.max, "latest": _latest}


def partitioned_by(*partition_cols: str) -> Layout:
    """Return a layout that partitions the output by the given columns."""
    return lambda df, path: df.write.parquet(path, partitionBy=list(partition_cols))


@dataclass
class _TableMetadata:
    columns: str
    folders: list[str] = field(default_factory=list)
    writes: int = 0
    appends: int = 0
    keys: list[str] = field(default_factory=list)
    combine: dict[str, str] = field(default_factory=dict)
    gone_at_zero: str | None = None

    def one_row_per_key(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            _COMBINERS[rule](column(name)).alias(name)
            for name, rule in self.combine.items()
        ]
        return self.present(df.groupBy(*map(column, self.keys)).agg(*agg_exprs))

    def present(self, df: DataFrame) -> DataFrame:
        return df.filter(column(self.gone_at_zero) != 0) if self.gone_at_zero else df


class Snapshot:
    """A point-in-time view of a store's tables, based on the latest manifest when the snapshot was taken.

    ``notes`` holds a small amount of JSON job metadata that is committed together with the tables.
    """

    def __init__(self, spark: SparkSession, root: Location):
        self._spark, self._root = spark, root
        latest_manifest_name = (root / f"{_MANIFESTS}/*.json").last_match()
        self.version = (
            int(latest_manifest_name.removesuffix(".json"))
            if latest_manifest_name
            else 0
        )
        manifest = (
            json.loads(self._manifest(self.version).read_bytes())
            if self.version
            else {}
        )
        self.batches: list[str] = manifest.get("batches", [])
        self.notes: dict = manifest.get("notes", {})
        self._tables = {
            name: _TableMetadata(**table)
            for name, table in manifest.get("tables", {}).items()
        }

    def has_table(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Read a table, raising ``LookupError`` if no batch has written it yet."""
        if name not in self._tables:
            raise LookupError(f"{self._root} has no table {name}")
        table = self._tables[name]
        df = self._scan(name, table.folders)
        return (
            table.one_row_per_key(df)
            if table.keys and len(table.folders) > 1
            else df.drop(_WRITE_ID_COLUMN)
        )

    def read_partitions(self, name: str, by: str, values: Collection[int]) -> DataFrame:
        """Read selected partitions of an append-only table ``partitioned_by`` a column, without listing the others."""
        pattern = ",".join(f"{by}={value}" for value in values)
        folders = self._tables[name].folders if values else []
        paths = [
            path
            for folder in folders
            for path in (self._root / f"{name}/{folder}/{{{pattern}}}").matches()
        ]
        return self._scan(
            name, ["/".join(path.split("/")[-2:]) for path in paths]
        ).drop(_WRITE_ID_COLUMN)

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's data directories."""
        return [
            f"{self._root / name}/{folder}" for folder in self._tables[name].folders
        ]

    def unused_folders(self) -> list[str]:
        """Return unreferenced directories: superseded, orphaned by a killed batch or being written by a running one."""
        active = {
            folder.split("/")[0]
            for table in self._tables.values()
            for folder in table.folders
        }
        return [
            path
            for path in (self._root / f"*/{_WRITE_ID_COLUMN}=*").matches()
            if basename(path) not in active
        ]

    def _scan(self, name: str, folders: Sequence[str]) -> DataFrame:
        base_dir = str(self._root / name)
        reader = self._spark.read.schema(
            f"{self._tables[name].columns}, {_WRITE_ID_COLUMN} string"
        )
        return reader.option("basePath", base_dir).parquet(
            *(f"{base_dir}/{folder}" for folder in folders)
        )

    def _manifest(self, version: int) -> Location:
        return self._root / f"{_MANIFESTS}/{version:010d}.json"


class Commit(Snapshot):
    """The changes of one batch, visible to its own ``read`` immediately and to other readers once committed."""

    def __init__(self, spark: SparkSession, root: Location):
        super().__init__(spark, root)
        self._drafts: list[TempPath] = []

    def append(
        self, name: str, df: DataFrame, layout: Layout = partitioned_by()
    ) -> DataFrame:
        """Append ``df`` to a table as a new directory and return a DataFrame that reads those rows back.

        Older directories are compacted as in ``upsert``, so their count is logarithmic in the number of batches.
        """
        table = self._tables.setdefault(name, _TableMetadata(_nullable_schema_ddl(df)))
        if num_to_compact := table.appends and _num_folders_to_compact(
            table.appends, APPENDED_FOLD_WIDTH
        ):
            compacted_df = self._scan(name, table.folders[-1 - num_to_compact :]).drop(
                _WRITE_ID_COLUMN
            )
            table.folders[-1 - num_to_compact :] = [
                self._write(name, compacted_df, layout).name
            ]
        table.appends += 1
        table.folders.append(self._write(name, df, layout).name)
        return self._scan(name, table.folders[-1:]).drop(_WRITE_ID_COLUMN)

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        folder = self._write(name, df)
        self._tables[name].folders = [folder.name]

    def replace_partitions(
        self, name: str, df: DataFrame, by: str, values: Collection | None = None
    ) -> None:
        """Overwrite the partitions for ``values`` of a date or integer column (all if ``None``) with ``df``."""
        folder = self._write(name, df, partitioned_by(by))
        table = self._tables[name]
        new_paths = [
            f"{folder.name}/{basename(path)}" for path in (folder / f"{by}=*").matches()
        ]
        replaced = {
            f"{by}={_NULL_PARTITION if value is None else value}"
            for value in values or ()
        }
        retained_paths = (
            []
            if values is None
            else [path for path in table.folders if basename(path) not in replaced]
        )
        table.folders = retained_paths + new_paths

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        combine: Mapping[str, str] | None = None,
        gone_at_zero: str | None = None,
    ) -> None:
        """Insert new keys and update existing ones; ``df`` must have one row per key.

        ``combine`` maps each column to the rule for merging new and stored values: ``sum``, ``min``, ``max`` or
        ``latest`` (the default). A batch writes only its own keys, and directories are merged by tiered
        compaction. As a result, the cost of a batch doesn't grow with the table, each row is rewritten a
        logarithmic number of times, and a reader merges a logarithmic number of directories. A key is deleted
        when the summed column named by ``gone_at_zero`` reaches 0.
        """
        rules = {
            col_name: (combine or {}).get(col_name, "latest")
            for col_name in df.drop(*keys).columns
        }
        df = df.select(*map(column, [*keys, *rules]))
        requested = _TableMetadata(
            _nullable_schema_ddl(df),
            keys=list(keys),
            combine=rules,
            gone_at_zero=gone_at_zero,
        )
        table = self._tables.setdefault(name, requested)
        if (table.keys, table.combine, table.gone_at_zero) != (
            requested.keys,
            rules,
            gone_at_zero,
        ):
            raise ValueError(
                f"table {name} is keyed by {table.keys} and combined as {table.combine}"
            )
        num_retained = max(
            0,
            len(table.folders)
            - _num_folders_to_compact(table.writes + 1, KEYED_FOLD_WIDTH),
        )
        if folders_to_compact := table.folders[num_retained:]:
            updates_df = df.withColumn(_WRITE_ID_COLUMN, lit(str(table.writes + 1)))
            df = table.one_row_per_key(
                self._scan(name, folders_to_compact).unionByName(updates_df)
            )
        table.folders = [
            *table.folders[:num_retained],
            self._write(name, table.present(df)).name,
        ]

    def _write(
        self, name: str, df: DataFrame, layout: Layout = partitioned_by()
    ) -> Location:
        table = self._tables.setdefault(name, _TableMetadata(_nullable_schema_ddl(df)))
        if table.columns != _nullable_schema_ddl(df):
            raise ValueError(
                f"table {name} has the columns {table.columns}, not {_nullable_schema_ddl(df)}"
            )
        table.writes += 1
        folder = TempPath(self._root / name, f"{_WRITE_ID_COLUMN}={table.writes:010d}-")
        self._drafts.append(folder)
        layout(df, str(folder))
        return folder

    def _publish(self) -> None:
        tables = {name: asdict(table) for name, table in self._tables.items()}
        staged_manifest = TempPath(self._root / _MANIFESTS, "draft-")
        staged_manifest.write_text(
            json.dumps({"batches": self.batches, "notes": self.notes, "tables": tables})
        )
        staged_manifest.move_to(self._manifest(self.version + 1))

    def _abandon(self) -> None:
        for uncommitted_dir in self._drafts:
            uncommitted_dir.discard()


class Store:
    """A single-writer directory of tables. If two batches run concurrently, the later commit fails."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)

    def snapshot(self) -> Snapshot:
        """Return a view of all tables and the applied ``batches`` that is isolated from later commits."""
        return Snapshot(self.spark, self.root)

    def read(self, name: str) -> DataFrame:
        """Read a table as of the last committed batch."""
        return self.snapshot().read(name)

    def apply(
        self,
        batch_id: str,
        update_fn: Callable[[Commit], object],
        forget: str | None = None,
    ) -> bool:
        """Run ``update_fn`` as one atomic batch. Do nothing and return ``False`` if the batch was already applied.

        ``forget`` is the id of an earlier batch that will never be replayed and can be pruned from the manifest.
        """
        commit = Commit(self.spark, self.root)
        if batch_id in commit.batches:
            return False
        try:
            update_fn(commit)
        except BaseException:
            commit._abandon()
            raise
        commit.batches = [
            *(applied_id for applied_id in commit.batches if applied_id != forget),
            batch_id,
        ]
        commit._publish()
        return True


def _num_folders_to_compact(write_number: int, width: int) -> int:
    """Count the newest directories to compact: ``width - 1`` for each time ``width`` divides ``write_number``."""
    if write_number % width:
        return 0
    return width - 1 + _num_folders_to_compact(write_number // width, width)


def _nullable_schema_ddl(df: DataFrame) -> str:
    return df.schema.toNullable().toDDL()
