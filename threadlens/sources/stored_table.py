"""A merge-on-read Parquet table that supports upserts by key without a full scan or rewrite."""

from collections.abc import Collection, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadlens.sources import files
from threadlens.sources.versions import VersionedOutput

N_PARTITIONS = 256

_DELETED_COLUMN = "_deleted"
_VERSION_COLUMN = "_version"
_PARTITION_COLUMN = "stored_part"
# IDs are sequential, so keys that differ only in their last few characters tend to change together.
_RANGE_CHARACTERS = 4

# Maps each partition to its base folder, followed by its delta folders.
_Layout = dict[str, list[str]]


class StoredTable:
    """A table partitioned by ranges of the first key column, with a base and deltas per partition.

    A merge writes only its own rows, and readers can prune to the partitions of given keys, so a
    batch's cost scales with the data it touches. Reads apply a partition's deltas to its base; once
    `max_changes` deltas accumulate, only that partition is compacted into a new base. Each write
    may include commit metadata (`note`), which is published atomically with its rows. `n_parts` is
    fixed by the table's first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        max_changes: int = 16,
        n_parts: int = N_PARTITIONS,
    ):
        self._spark = spark
        self._versions = VersionedOutput(spark, path)
        self.key = list(key)
        self._max_changes = max_changes
        self._n_parts = (self._versions.latest() or {}).get("n_parts", n_parts)

    def exists(self) -> bool:
        return self._versions.count() > 0

    def note(self) -> dict:
        """Return the latest commit metadata, or an empty dict before the first write."""
        manifest = self._versions.latest()
        return manifest["note"] if manifest else {}

    def part(self) -> Column:
        """Return an expression that computes a row's partition from its key."""
        key = F.col(self.key[0]).cast("string") if self.key else F.lit("")
        key_prefix = F.left(key, F.length(key) - _RANGE_CHARACTERS)
        return F.pmod(F.xxhash64(key_prefix), F.lit(self._n_parts)).cast("string")

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that the keys in `df` map to, whether or not they exist yet."""
        return df.agg(F.collect_set(self.part())).first()[0]

    def read(
        self, last_write: str | None = None, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to the partitions in `parts`.

        `last_write` names an extra boolean column that flags rows set by the latest write.
        """
        manifest = self._versions.current()
        schema = StructType.fromJson(manifest["schema"])
        layout = {
            p: folders
            for p, folders in manifest["layout"].items()
            if parts is None or p in parts
        }
        flag_columns = (
            [(F.col(_VERSION_COLUMN) == manifest["version"]).alias(last_write)]
            if last_write
            else []
        )
        return self._resolve(layout, schema).select(*schema.names, *flag_columns)

    def replace(self, df: DataFrame, note: dict | None = None) -> None:
        """Replace the table's contents with `df`."""
        self._publish({}, df, df.schema, note)

    def merge(
        self, df: DataFrame, deleted: DataFrame | None = None, note: dict | None = None
    ) -> None:
        """Upsert `df` and delete the keys in `deleted`. Keys must be unique across both inputs."""
        layout = (self._versions.latest() or {}).get("layout", {})
        if to_compact := {
            p: folders
            for p, folders in layout.items()
            if len(folders) > self._max_changes
        }:
            to_keep = {
                p: folders for p, folders in layout.items() if p not in to_compact
            }
            layout = self._add(to_keep, self._resolve(to_compact, df.schema))
        changes_df = df
        if deleted is not None:
            tombstones_df = deleted.select(
                *self.key, F.lit(True).alias(_DELETED_COLUMN)
            )
            changes_df = df.unionByName(tombstones_df, allowMissingColumns=True)
        self._publish(layout, changes_df, df.schema, note)

    def _resolve(self, layout: _Layout, schema: StructType) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        storage_schema = (
            StructType([*schema])
            .add(_VERSION_COLUMN, "long")
            .add(_DELETED_COLUMN, "boolean")
        )
        base_paths, delta_paths = [], []
        for partition, folders in layout.items():
            base, *deltas = (
                self._versions.path(f"{folder}/{_PARTITION_COLUMN}={partition}")
                for folder in folders
            )
            base_paths.append(base)
            delta_paths += deltas
        df = self._spark.read.schema(storage_schema).parquet(*base_paths)
        if delta_paths:
            latest_row = F.max_by(
                F.struct(*storage_schema.names), _VERSION_COLUMN
            ).alias("latest")
            changes_df = self._spark.read.schema(storage_schema).parquet(*delta_paths)
            latest_df = changes_df.groupBy(*self.key).agg(latest_row).select("latest.*")
            join_condition = [df[name].eqNullSafe(latest_df[name]) for name in self.key]
            df = df.join(latest_df, join_condition, "left_anti").unionByName(latest_df)
        return df.filter(F.col(_DELETED_COLUMN).isNull())

    def _add(self, layout: _Layout, df: DataFrame) -> _Layout:
        """Write `df` to a new folder and return the layout with it added to affected partitions."""
        folder = self._versions.new_folder()
        path = self._versions.path(folder)
        output_df = df.withColumn(_PARTITION_COLUMN, self.part())
        # Rebalance so that small partitions get one file each and large ones are split across tasks.
        output_df.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(path)
        written_partitions = files.list_name_suffixes(
            self._spark, path, f"{_PARTITION_COLUMN}="
        )
        return layout | {p: [*layout.get(p, []), folder] for p in written_partitions}

    def _publish(
        self,
        layout: _Layout,
        changes_df: DataFrame,
        schema: StructType,
        note: dict | None,
    ) -> None:
        version = self._versions.count()
        layout = self._add(
            layout, changes_df.withColumn(_VERSION_COLUMN, F.lit(version).cast("long"))
        )
        self._versions.publish(
            sorted(set(chain(*layout.values()))),
            layout=layout,
            n_parts=self._n_parts,
            version=version,
            schema=schema.jsonValue(),
            note=note or {},
        )
