"""Upsert crawls into stored tables that keep the latest fetch of each comment.

A merge reads only the partitions for the incoming ids, writes only new or updated rows, and
commits them atomically. Merging the same crawl again changes no rows, so merges are idempotent
and can be replayed in any order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.cluster import cached
from threadlens.operators.comments import (
    is_scorable,
    get_latest_fetches,
    select_working_columns,
)
from threadlens.operators.scoring import Model, score
from threadlens.sources.stored_table import StoredTable
from threadlens.tags import tag_columns


def filter_newer_fetches(
    fetches: DataFrame, table: StoredTable, *columns: str
) -> DataFrame:
    """Return the latest fetch per id where the id is new or the fetch is newer than the stored row.

    The stored row's `retrieved_on` and the requested `columns` are added as the `stored` struct.
    """
    stored = table.read(parts=table.parts_of(fetches))
    # A left join can't broadcast its left side, but this semi join can broadcast the ids of a small
    # crawl, which filters the stored table without a shuffle.
    matched = stored.join(fetches.select("id").distinct(), "id", "semi")
    existing = matched.select("id", F.struct("retrieved_on", *columns).alias("stored"))
    is_newer = F.isnull("stored") | (
        F.col("retrieved_on") > F.col("stored.retrieved_on")
    )
    return get_latest_fetches(fetches).join(existing, "id", "left").filter(is_newer)


class CommentTable:
    """A table with one raw row per comment id. `layout` options are passed to `StoredTable`."""

    def __init__(self, spark: SparkSession, path: str, **layout: int):
        self._table = StoredTable(spark, path, key=["id"], **layout)

    def merge(self, fetches: DataFrame) -> None:
        """Upsert by id, replacing an existing row entirely when its fetch is newer."""
        if self._table.exists():
            change = F.when(F.isnull("stored"), "inserted").otherwise("updated")
            upserts = filter_newer_fetches(fetches, self._table)
        else:
            change = F.lit("inserted")
            upserts = get_latest_fetches(fetches)
        self._table.merge(upserts.withColumn("change", change).drop("stored"))

    def read(self) -> DataFrame:
        return self._table.read().drop("change")

    def read_with_changes(self) -> DataFrame:
        """Read all rows with their `change` in the last merge: inserted, updated or unchanged."""
        change = F.when(F.col("is_fresh"), F.col("change")).otherwise("unchanged")
        return (
            self._table.read(last_write="is_fresh")
            .withColumn("change", change)
            .drop("is_fresh")
        )


class ScoredTable:
    """A table with one scored row per comment id whose latest body is scorable.

    A hash of the body is stored with the flags, so a fetch that only changes votes isn't rescored.
    Filtered-out comments are stored as tombstones, which prevents an older fetch from reinserting
    them. All flags in a table must come from the same model.
    """

    _BOOKKEEPING = ("retrieved_on", "body_hash", "is_deleted")

    def __init__(self, spark: SparkSession, path: str, model: Model, **layout: int):
        self._table = StoredTable(spark, path, key=["id"], **layout)
        self._model = model

    def merge(self, fetches: DataFrame) -> None:
        """Upsert or soft-delete rows to reflect the latest fetch of each id."""
        metadata = {"body_hash": F.unhex(F.md5("body")), "is_deleted": ~is_scorable()}
        rows = select_working_columns(fetches.withColumns(metadata), *self._BOOKKEEPING)
        rows = rows.withColumn(
            "body", F.when(F.col("is_deleted"), "").otherwise(F.col("body"))
        )
        if not self._table.exists():
            # An initial load has few duplicate ids, so scoring before deduplicating is cheaper than
            # shuffling the text.
            self._table.replace(get_latest_fetches(score(rows, self._model)))
            return

        flags = tag_columns("pred")
        is_same_text = F.col("stored").isNotNull() & F.col("body_hash").eqNullSafe(
            F.col("stored.body_hash")
        )
        with cached(
            filter_newer_fetches(rows, self._table, "body_hash", *flags)
        ) as newer:
            reused = newer.filter(is_same_text).withColumns(
                {f: F.col("stored")[f] for f in flags}
            )
            rescored = score(newer.filter(~is_same_text), self._model)
            self._table.merge(rescored.unionByName(reused.drop("body")).drop("stored"))

    def read(self) -> DataFrame:
        return self._table.read().filter(~F.col("is_deleted")).drop(*self._BOOKKEEPING)
