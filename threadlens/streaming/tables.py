"""Streaming jobs that populate tables: comments, scored comments, labelled comments and recrawls."""

from pyspark.sql import DataFrame

from threadlens.cluster import Scratch, cached
from threadlens.operators.comments import prepare_comments
from threadlens.operators.labels import binarize_ratings
from threadlens.operators.scoring import Model, score
from threadlens.plans.ingest import OUTCOME, sort_lines
from threadlens.plans.recrawl import CommentTable
from threadlens.sources import files, schemas
from threadlens.streaming.copies import collapse_duplicates, expand_duplicates
from threadlens.streaming.jobs import LiveJob, StreamOutput, state_on_disk


def ingest_comments(lines_df: DataFrame, output: StreamOutput) -> LiveJob:
    """Append incoming dump lines to a table in the same format as the batch ingest.

    Use `plans.ingest.accepted` and `quarantined` to select the valid and rejected rows.
    """
    return output.append(
        sort_lines(lines_df, "comments"), "comments", partition_by=[OUTCOME]
    )


def score_comments(
    fetches_df: DataFrame, model: Model, output: StreamOutput
) -> LiveJob:
    """Deduplicate comment fetches on `id` and `retrieved_on`, and append a scored row for each.

    Duplicates may arrive arbitrarily late, so keys cannot be evicted by a watermark. The state store
    holds only the keys, on disk. Each batch is written to its own folder, atomically and only once.
    """
    spark = fetches_df.sparkSession
    path = output.path("scored")
    key_fields = {name: schemas.COMMENTS[name] for name in ("id", "retrieved_on")}
    fields = key_fields | schemas.SCORED

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_folder = f"batch={batch_id}"
        if files.exists(spark, f"{path}/{batch_folder}"):
            # A replayed batch must still be consumed so that the state store is updated.
            batch_df.write.format("noop").mode("append").save()
            return
        with cached(batch_df), Scratch(batch_df.sparkSession) as scratch:
            scored_df = score(batch_df, model.saving_to(scratch)).select(*fields)
            files.write_folder_atomically(
                spark, path, batch_folder, scored_df.write.parquet
            )

    def read_output() -> DataFrame:
        paths = [path] if files.exists(spark, path) else []
        return spark.read.schema(schemas.to_ddl(fields)).parquet(*paths).select(*fields)

    collapsed_df = collapse_duplicates(
        prepare_comments(fetches_df, "retrieved_on"), "copies"
    ).drop("copies")
    writer = collapsed_df.dropDuplicates(list(key_fields)).writeStream.foreachBatch(
        append_batch
    )
    with state_on_disk(spark):
        return LiveJob([output.start(writer, "scored")], read_output)


def join_streaming_labels(
    comments_df: DataFrame, labels_df: DataFrame, output: StreamOutput
) -> LiveJob:
    """Join comments to ratings, appending each match once both have arrived, in either order.

    A comment can be rated at any later time, so both sides remain in the on-disk state store. Each
    batch looks up only its own join keys.
    """
    bodies_df = collapse_duplicates(
        prepare_comments(comments_df).select("id", "body"), "comment_copies"
    )
    ratings_df = binarize_ratings(
        labels_df.dropna(subset="input_id")
    ).withColumnRenamed("input_id", "id")
    joined_df = bodies_df.join(collapse_duplicates(ratings_df, "label_copies"), "id")
    with state_on_disk(comments_df.sparkSession):
        return output.append(
            expand_duplicates(joined_df, "comment_copies", "label_copies"), "labelled"
        )


def merge_recrawls(
    fetches_df: DataFrame, table: CommentTable, output: StreamOutput
) -> LiveJob:
    """Upsert each batch of fetches into `table`. The merge is idempotent and order-independent."""
    writer = fetches_df.writeStream.foreachBatch(
        lambda batch_df, _: table.merge(batch_df)
    )
    return LiveJob([output.start(writer, "recrawls")], table.read)
