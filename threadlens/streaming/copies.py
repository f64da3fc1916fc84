"""Pre-aggregate duplicate rows to limit skew in stateful operators.

Unlike an aggregation, a streaming join or deduplication has no map-side combine before its shuffle,
so a row that is delivered a billion times would reach one task a billion times.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collapse_duplicates(df: DataFrame, count_column: str) -> DataFrame:
    """Deduplicate rows within each Arrow batch, storing occurrence counts in `count_column`."""

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.schema.names
            groups = pa.Table.from_batches([batch]).group_by(columns, use_threads=False)
            counts = groups.aggregate([([], "count_all")]).rename_columns(
                {"count_all": count_column}
            )
            yield from counts.select([*columns, count_column]).to_batches()

    return df.mapInArrow(
        deduplicate_batches, df.withColumn(count_column, F.lit(0).cast("bigint")).schema
    )


def expand_duplicates(df: DataFrame, *count_columns: str) -> DataFrame:
    """Repartition, then repeat each row as many times as the product of its `count_columns`."""
    df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    for count_column in count_columns:
        df = df.withColumn(count_column, F.explode(F.sequence(F.lit(1), count_column)))
    return df.drop(*count_columns)
