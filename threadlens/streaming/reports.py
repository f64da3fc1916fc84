"""Streaming report jobs. Each takes a stream of raw comments and a model of any size.

Arbitrarily late comments are still counted, so none of these jobs uses a watermark. Each micro-batch
is scored as a static DataFrame and added to stored totals per day, state or thread. The totals are
committed together with the batch ID, so replaying a batch after a restart is idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from threadlens.cluster import Scratch, cached
from threadlens.functions.dates import SECONDS_PER_DAY, utc_date
from threadlens.operators import bursts, threads
from threadlens.operators.comments import prepare_comments
from threadlens.operators.scoring import Model, score
from threadlens.operators.states import filter_by_state_flair
from threadlens.operators.timeline import daily_shares
from threadlens.operators.totals import (
    sum_totals,
    tag_shares,
    top_n_per_group,
    totals_by,
)
from threadlens.sources.stored_table import StoredTable
from threadlens.streaming.jobs import LiveJob, StreamOutput


def daily_sentiment(
    comments_df: DataFrame, model: Model, output: StreamOutput
) -> LiveJob:
    """Publish the daily report after each batch; late comments update the day they were created."""
    spark = comments_df.sparkSession
    totals_table = StoredTable(
        spark, output.path("day_totals"), key=["date"], n_parts=1
    )
    report_table = StoredTable(spark, output.path("daily_sentiment"))

    def publish(day_totals_df: DataFrame, batch_id: int) -> None:
        upsert_totals(totals_table, day_totals_df, batch_id)
        report_table.replace(daily_shares(totals_table.read()))

    writer = _aggregate_micro_batches(
        prepare_comments(comments_df),
        model,
        lambda df: totals_by(df, utc_date()),
        publish,
    )
    return LiveJob([output.start(writer, "daily_sentiment")], report_table.read)


def top_threads(
    comments_df: DataFrame,
    submissions_df: DataFrame,
    model: Model,
    output: StreamOutput,
    min_comments: int = 10,
) -> LiveJob:
    """Upsert totals for the threads in each batch, and publish the top ten per tag.

    The top ten of each partition are persisted, so only affected partitions are re-ranked.
    """
    spark = comments_df.sparkSession
    totals_table = StoredTable(spark, output.path("thread_totals"), key=["link_id"])
    candidates_table = StoredTable(spark, output.path("part_leaders"))
    report_table = StoredTable(spark, output.path("top_threads"))

    def publish(thread_totals_df: DataFrame, batch_id: int) -> None:
        partitions = upsert_totals(totals_table, thread_totals_df, batch_id)
        affected_df = totals_table.read(parts=partitions).withColumn(
            "part", totals_table.part()
        )
        candidates_df = threads.rank_threads(
            affected_df, [min_comments], within=["part"]
        )
        if candidates_table.exists():
            candidates_df = candidates_df.union(
                candidates_table.read().filter(~F.col("part").isin(partitions))
            )
        candidates_table.replace(candidates_df)

        # Only ten rows per tag: push their IDs down to the submissions scan, before any shuffle.
        top_df = top_n_per_group(
            candidates_table.read(), ["tag"], "average", "link_id", threads.TOP_N
        )
        top_arrow = top_df.toArrow()
        titles_df = threads.get_thread_titles(
            submissions_df.filter(F.col("id").isin(top_arrow["link_id"].to_pylist()))
        )
        report_df = spark.createDataFrame(top_arrow).join(titles_df, "link_id", "left")
        report_table.replace(
            report_df.select(
                "tag", "place", "link_id", "title", "n_comments", "average"
            )
        )

    writer = _aggregate_micro_batches(
        prepare_comments(comments_df), model, threads.thread_totals, publish
    )
    return LiveJob([output.start(writer, "top_threads")], report_table.read)


def state_windows(
    comments_df: DataFrame,
    states_df: DataFrame,
    model: Model,
    output: StreamOutput,
    window_days: int = 7,
    max_delay: int = SECONDS_PER_DAY,
) -> LiveJob:
    """Publish the six tag shares per state over windows of `window_days` that slide by one day.

    A comment is included if it was fetched within `max_delay` seconds of its creation; the rest go
    to the `set_aside` table. Comparing each row's own timestamps instead of using a watermark makes
    the result independent of batch boundaries.
    """
    spark = comments_df.sparkSession
    totals_table = StoredTable(
        spark, output.path("state_day_totals"), key=["date", "state"], n_parts=1
    )
    report_table = StoredTable(spark, output.path("state_windows"))
    state_comments_df = filter_by_state_flair(
        prepare_comments(comments_df, "retrieved_on"), states_df
    )
    delay = F.try_subtract("retrieved_on", "created_utc")
    is_on_time = delay.between(0, max_delay).eqNullSafe(True)

    # Aggregate by day first, then explode the daily totals into windows rather than every comment.
    def publish(day_totals_df: DataFrame, batch_id: int) -> None:
        upsert_totals(totals_table, day_totals_df, batch_id)
        window_start = F.explode(
            F.sequence(F.date_sub("date", window_days - 1), "date")
        )
        windows = (
            totals_table.read()
            .withColumn("window_start", window_start)
            .groupBy("state", "window_start")
        )
        report_table.replace(
            windows.agg(*sum_totals()).select(
                "state", "window_start", "n_comments", *tag_shares()
            )
        )

    writer = _aggregate_micro_batches(
        state_comments_df.filter(is_on_time),
        model,
        lambda df: totals_by(df, utc_date(), "state"),
        publish,
    )
    quarantine_job = output.append(state_comments_df.filter(~is_on_time), "set_aside")
    return LiveJob(
        [output.start(writer, "state_windows"), *quarantine_job.queries],
        report_table.read,
    )


def thread_bursts(
    comments_df: DataFrame,
    model: Model,
    output: StreamOutput,
    max_gap_seconds: int = bursts.MAX_GAP_SECONDS,
) -> LiveJob:
    """Sessionize each thread into bursts with their sentiment; a late comment may merge two bursts.

    Spark's session windows would need a watermark, and would sort all comments of a thread in one
    task. Instead, each batch is aggregated into partial bursts and merged with the stored ones.
    """
    table = StoredTable(
        comments_df.sparkSession, output.path("bursts"), key=["link_id", "start_utc"]
    )
    writer = _aggregate_micro_batches(
        prepare_comments(comments_df),
        model,
        lambda df: bursts.aggregate_partial_bursts(df, max_gap_seconds),
        lambda partial_df, batch_id: upsert_bursts(
            table, partial_df, batch_id, max_gap_seconds
        ),
    )
    return LiveJob(
        [output.start(writer, "bursts")], lambda: bursts.burst_report(table.read())
    )


def upsert_totals(table: StoredTable, totals_df: DataFrame, batch_id: int) -> list[str]:
    """Add a batch to the stored totals unless already applied, and return its partitions."""
    partitions = table.parts_of(totals_df)
    if _is_batch_applied(table, batch_id):
        return partitions
    if table.exists():
        stored_df = table.read(parts=partitions)
        matched_df = stored_df.join(
            totals_df,
            [stored_df[k].eqNullSafe(totals_df[k]) for k in table.key],
            "semi",
        )
        totals_df = (
            totals_df.unionByName(matched_df).groupBy(*table.key).agg(*sum_totals())
        )
    table.merge(totals_df, note={"batch_id": batch_id})
    return partitions


def upsert_bursts(
    table: StoredTable, partial_df: DataFrame, batch_id: int, max_gap_seconds: int
) -> None:
    """Merge a batch's partial bursts into the table, unless the batch was already applied."""
    if _is_batch_applied(table, batch_id):
        return
    metadata = {"batch_id": batch_id}
    if not table.exists():
        table.replace(bursts.merge_bursts(partial_df, max_gap_seconds), metadata)
        return
    with cached(
        bursts.compute_burst_updates(
            table.read(parts=table.parts_of(partial_df)), partial_df, max_gap_seconds
        )
    ) as updates_df:
        stale_starts = F.explode(
            F.array_remove("former_starts", F.col("start_utc"))
        ).alias("start_utc")
        table.merge(
            updates_df.drop("former_starts"),
            updates_df.select("link_id", stale_starts),
            metadata,
        )


def _is_batch_applied(table: StoredTable, batch_id: int) -> bool:
    return batch_id <= table.note().get("batch_id", -1)


def _aggregate_micro_batches(
    comments_df: DataFrame,
    model: Model,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    publish_fn: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Score, aggregate and materialize each micro-batch so `publish_fn` never recomputes it."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(batch_df.sparkSession) as scratch:
            publish_fn(
                scratch.save(
                    aggregate_fn(score(batch_df, model.saving_to(scratch)))
                ).rows,
                batch_id,
            )

    return comments_df.writeStream.foreachBatch(process_batch)
