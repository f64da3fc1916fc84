"""Sentiment per thread.

Comments are aggregated with `thread_totals` before being joined to submissions. This avoids skew:
even a thread with a third of all comments is a single row in the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.cluster import materialize, save_table
from threadlens.functions.dates import SECONDS_PER_HOUR, utc_month
from threadlens.operators.membership import bloom_filter_join
from threadlens.operators.scoring import Model, score
from threadlens.operators.totals import (
    sum_totals,
    unpivot_by_subject,
    unpivot_by_tag,
    share,
    subject_shares,
    tag_shares,
    top_n_per_group,
    totals_by,
)

TOP_N = 10
# A thread qualifies for a ranking only if it has strictly more comments than the ranking's minimum.
MIN_COMMENTS = (1, 10)


def thread_totals(scored: DataFrame) -> DataFrame:
    """Aggregate totals by `link_id`, skipping comments where it is null."""
    return totals_by(scored.dropna(subset="link_id"), "link_id")


def get_thread_attribute(submissions: DataFrame, name: str, value: Column) -> DataFrame:
    """Deduplicate submissions to one row per `link_id`, keeping the minimum non-null `value`."""
    non_null = submissions.select(
        F.col("id").alias("link_id"), value.alias(name)
    ).dropna(subset=name)
    return non_null.groupBy("link_id").agg(F.min(name).alias(name))


def get_thread_titles(submissions: DataFrame) -> DataFrame:
    """Return one `title` per `link_id`."""
    return get_thread_attribute(submissions, "title", F.col("title"))


def with_title(df: DataFrame, submissions: DataFrame) -> DataFrame:
    """Add the thread `title` to a small DataFrame, which is materialized to avoid recomputation.

    Submissions are filtered to its threads first, so only the matching titles are shuffled.
    """
    saved = save_table(df.withColumnRenamed("link_id", "id"), "leaders")
    matched_titles = get_thread_titles(
        bloom_filter_join(submissions, saved, "id", "left_semi")
    )
    return saved.rows.withColumnRenamed("id", "link_id").join(
        matched_titles, "link_id", "left"
    )


def rank_threads(
    threads: DataFrame,
    min_comments: Sequence[int] = MIN_COMMENTS,
    top_n: int = TOP_N,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the top threads by flagged share (`average`) for each tag and minimum comment count.

    `within` lists additional columns to partition the rankings by.
    """
    group_cols = [*within, "tag", "min_comments"]
    candidates = (
        unpivot_by_tag(threads.filter(F.col("n_comments") > min(min_comments)), "count")
        .withColumn("min_comments", F.explode(F.lit(list(min_comments))))
        .filter(F.col("n_comments") > F.col("min_comments"))
        .select(*group_cols, "link_id", "n_comments", share().alias("average"))
    )
    return top_n_per_group(candidates, group_cols, "average", "link_id", top_n)


def top_threads(
    threads: DataFrame,
    submissions: DataFrame,
    min_comments: Sequence[int] = MIN_COMMENTS,
    top_n: int = TOP_N,
) -> DataFrame:
    """Return the top-ranked threads, joined to each of their submission rows.

    Ranking happens before the join, so a thread without a submission is dropped and not replaced.
    """
    # Safe to broadcast: at most `top_n` rows per tag and minimum, regardless of the thread count.
    ranked = F.broadcast(rank_threads(threads, min_comments, top_n))
    titles = submissions.select(F.col("id").alias("link_id"), "title")
    return titles.join(ranked, "link_id").select(
        "tag", "min_comments", "link_id", "title", "average"
    )


def top_threads_backfilled(
    threads: DataFrame,
    submissions: DataFrame,
    min_comments: Sequence[int] = MIN_COMMENTS,
    top_n: int = TOP_N,
) -> DataFrame:
    """Rank only the threads that have a submission, giving rankings with no gaps or duplicates."""
    eligible = threads.join(
        submissions.select(F.col("id").alias("link_id")), "link_id", "semi"
    )
    return with_title(rank_threads(eligible, min_comments, top_n), submissions).select(
        "tag", "min_comments", "place", "link_id", "title", "n_comments", "average"
    )


def divisive_threads(
    scored: DataFrame,
    submissions: DataFrame,
    min_comments: int = 10,
    top_n: int = TOP_N,
) -> DataFrame:
    """Rank threads per subject and month by the smaller of their positive and negative shares."""
    monthly_totals = totals_by(scored, utc_month(), "link_id").dropna(
        subset=["month", "link_id"]
    )
    candidates = (
        unpivot_by_subject(monthly_totals.filter(F.col("n_comments") > min_comments))
        .withColumn("divisiveness", F.least(share("positive"), share("negative")))
        .filter(F.col("divisiveness") > 0)
    )
    ranked = top_n_per_group(
        candidates, ["subject", "month"], "divisiveness", "link_id", top_n
    )
    return with_title(ranked, submissions).select(
        "subject", "month", "place", "link_id", "title", "n_comments", "divisiveness"
    )


def host_sentiment(threads: DataFrame, submissions: DataFrame) -> DataFrame:
    """Compute tag shares per linked host, lowercased and stripped of any leading `www.`."""
    host = F.regexp_replace(F.lower("link_host"), r"\Awww\.", "")
    return (
        threads.join(get_thread_attribute(submissions, "host", host), "link_id")
        .groupBy("host")
        .agg(F.count("*").alias("n_threads"), *sum_totals())
        .select("host", "n_threads", "n_comments", *tag_shares())
    )


def sentiment_by_thread_age(
    scored: DataFrame, submissions: DataFrame, max_hours: int = 48
) -> DataFrame:
    """Compute sentiment shares by thread age in whole hours, clamped to [-1, `max_hours`]."""
    # Comments are joined unaggregated here. Materialize the start times so that Spark can split
    # the skewed partition of a hot thread.
    start_times = materialize(
        get_thread_attribute(submissions, "start_utc", F.col("created_utc")), "starts"
    )
    hours = F.floor(
        (F.col("created_utc").cast("double") - F.col("start_utc")) / SECONDS_PER_HOUR
    )
    age = (
        F.least(F.greatest(hours, F.lit(-1)), F.lit(max_hours))
        .cast("int")
        .alias("age_hours")
    )
    age_totals = totals_by(
        scored.dropna(subset="created_utc").join(start_times, "link_id"), age
    )
    return subject_shares(age_totals, "age_hours", "n_comments")


def compare_title_and_comment_sentiment(
    threads: DataFrame, submissions: DataFrame, model: Model
) -> DataFrame:
    """Compare comment sentiment per tag between threads with flagged and unflagged titles."""
    scored_titles = score(
        threads.join(get_thread_titles(submissions), "link_id"), model, text="title"
    )
    return (
        unpivot_by_tag(scored_titles, "pred", "count")
        .groupBy("tag", (F.col("pred") == 1).alias("title_flagged"))
        .agg(
            F.count("*").alias("n_threads"),
            F.sum("n_comments").alias("n_comments"),
            (F.sum("count") / F.sum("n_comments")).alias("comment_share"),
            F.avg(share()).alias("mean_thread_share"),
        )
    )
