"""Build, write and read the standard set of 34 reports."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.cluster import Scratch, run_concurrently, create_local_df
from threadlens.functions.dates import utc_date
from threadlens.operators import states, threads, timeline, votes
from threadlens.operators.totals import totals_by
from threadlens.sources import schemas
from threadlens.sources.report_files import ReportFolder
from threadlens.tags import SUBJECTS, TAGS, Tag

# Each comment-score report is written under both bucket widths. Scores are not bucketed, so the
# two outputs are identical; see `votes.sentiment_by_score_bucket` for the bucketed report.
SCORE_BUCKET_WIDTHS = (1, 100)

MEASURES = ("average", "sentiment", "sentiment_p", "sentiment_n", "avg_pos", "avg_neg")


def daily_report_name(subject: str) -> str:
    return f"sentiment-time-{subject}"


def write_reports(
    scored: DataFrame,
    submissions: DataFrame,
    state_names: DataFrame,
    folder: ReportFolder,
    thread_totals: DataFrame | None = None,
) -> None:
    """Write all reports with four scans of the scored table: by thread, day, score and state.

    Pass `thread_totals` to reuse totals that are already materialised.
    """
    with Scratch(scored.sparkSession) as scratch:
        if thread_totals is None:
            thread_totals = scratch.save(threads.thread_totals(scored)).rows
        folder.write(
            _build_standard_reports(
                scored, thread_totals, submissions, state_names, scratch
            )
        )


def write_reports_from_tables(
    spark: SparkSession,
    scored_path: str,
    submissions_path: str,
    output_folder: str,
    state_names: DataFrame | None = None,
) -> ReportFolder:
    """Write all reports from two Parquet tables, without requiring dumps, labels or a model.

    The tables can come from any job. Quarantined rows have a null id, so they match no thread.
    """
    folder = ReportFolder(spark, output_folder)
    state_names = states.us_states(spark) if state_names is None else state_names
    # Ingesting empty dumps writes no files to infer the schema from.
    submissions = spark.read.schema(schemas.to_ddl(schemas.SUBMISSIONS)).parquet(
        submissions_path
    )
    write_reports(spark.read.parquet(scored_path), submissions, state_names, folder)
    return folder


def write_state_gaps(
    state_totals: DataFrame, tag_pairs: Iterable[tuple[Tag, Tag]], folder: ReportFolder
) -> None:
    """Write map data with the per-state difference between each pair of tags."""
    with Scratch(state_totals.sparkSession) as scratch:
        totals = scratch.save(state_totals).rows
        folder.write(
            {
                f"map_data_diff_{a.name}-{b.name}": states.tag_gap(totals, a, b)
                for a, b in tag_pairs
            }
        )


def _build_standard_reports(
    scored: DataFrame,
    thread_totals: DataFrame,
    submissions: DataFrame,
    state_names: DataFrame,
    scratch: Scratch,
) -> dict[str, DataFrame]:
    intermediates = [
        totals_by(scored, utc_date()),
        votes.sentiment_by_comment_score(scored),
        states.state_totals(scored, state_names),
        threads.top_threads(thread_totals, submissions).hint("rebalance"),
        votes.with_submission_score(thread_totals, submissions),
    ]
    saved = run_concurrently(scored.sparkSession, scratch.save, intermediates)
    by_day, by_score, by_state, top_threads, threads_with_score = (
        table.rows for table in saved
    )
    daily = timeline.daily_shares(by_day)
    by_submission = votes.sentiment_by_submission_score(threads_with_score)
    state_shares = states.state_sentiment(by_state)
    state_gaps = states.state_sentiment_gap(by_state)

    reports = {
        "overall_scatter": votes.combined_sentiment_by_submission_score(
            threads_with_score
        )
    }
    for subject in SUBJECTS:
        subject_filter = F.col("subject") == subject
        tag_pair = f"{subject}P-{subject}N"
        # There is at most one row per day, so write a single sorted file to preserve date order.
        sorted_daily = (
            daily.filter(subject_filter).coalesce(1).sortWithinPartitions("date")
        )
        reports[daily_report_name(subject)] = sorted_daily
        reports[f"map_data_diff_{tag_pair}"] = state_gaps.filter(subject_filter)
        reports[f"scatter_sub_{tag_pair}"] = by_submission.filter(subject_filter)
        for width in SCORE_BUCKET_WIDTHS:
            reports[f"scatter_com_{width}_{tag_pair}"] = by_score.filter(subject_filter)
    for tag in TAGS:
        tag_filter = F.col("tag") == tag.name
        reports[f"map_data_{tag.name}"] = state_shares.filter(tag_filter)
        for min_comments in threads.MIN_COMMENTS:
            tag_threads = top_threads.filter(
                tag_filter & (F.col("min_comments") == min_comments)
            )
            sorted_threads = tag_threads.sortWithinPartitions(
                F.desc("average"), "link_id"
            )
            reports[f"top_{min_comments}-{tag.name}"] = sorted_threads
    return reports


def read_daily_reports(folder: ReportFolder) -> DataFrame:
    """Read the daily reports of all subjects into one DataFrame."""
    return reduce(
        DataFrame.union, folder.read(*map(daily_report_name, SUBJECTS)).values()
    )


def summarize_reports(folder: ReportFolder) -> DataFrame:
    """Return each written report's row count and the sum of its measures as a control total."""

    def sum_measures(name: str, report: DataFrame) -> DataFrame:
        total_expr = " + ".join(
            column for column in report.columns if column in MEASURES
        )
        return report.select(
            F.lit(name).alias("report"), F.expr(total_expr).alias("total")
        )

    reports = folder.read()
    rows = reduce(
        DataFrame.union,
        [sum_measures(name, report) for name, report in reports.items()],
    )
    names = create_local_df(
        rows.sparkSession, [[name] for name in reports], "report string"
    )
    totals = rows.groupBy("report").agg(
        F.count("*").alias("n_rows"), F.sum("total").alias("total")
    )
    return names.join(totals, "report", "left").fillna(0)
