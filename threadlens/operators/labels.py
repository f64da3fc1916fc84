"""Join manual ratings to comments and convert them to one binary label per tag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.cluster import materialize
from threadlens.functions.fields import parse_decimal
from threadlens.operators.membership import apply_bloom_filter
from threadlens.operators.totals import unpivot_by_tag, sum_columns
from threadlens.tags import STANCES, SUBJECTS, TAGS, rating_column

RATING_COLUMNS = tuple(map(rating_column, SUBJECTS))


def _parse_rating(subject: str) -> Column:
    return parse_decimal(F.col(rating_column(subject)))


def _unpivot_ratings() -> Column:
    stack_args = [
        col for subject in SUBJECTS for col in (F.lit(subject), _parse_rating(subject))
    ]
    return F.stack(F.lit(len(SUBJECTS)), *stack_args).alias("subject", "rating")


def match_labels(comments: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join prepared comments to their ratings. Duplicate ids on either side fan out.

    Ratings grow with the corpus and compress so well that Spark would broadcast a million of them,
    so this forces a sort-merge join, with skewed partitions split. The driver receives only a Bloom
    filter of bounded size, which drops nearly all unrated comments before the shuffle.
    """
    ratings = labels.select(F.col("input_id").alias("id"), *RATING_COLUMNS)
    bodies = comments.select("id", "body", "created_utc")
    candidates = apply_bloom_filter(
        bodies, bodies.id, ratings.select("id"), ratings.count()
    )
    return candidates.join(ratings.hint("merge"), "id")


def with_tag_labels(rated: DataFrame) -> DataFrame:
    """Add the six binary labels. Ratings other than 1 or -1 give 0 for both of a subject's tags."""
    ratings = {subject: _parse_rating(subject) for subject in SUBJECTS}
    return rated.withColumns(
        {
            tag.label: ratings[tag.subject].eqNullSafe(tag.stance).cast("int")
            for tag in TAGS
        }
    )


def binarize_ratings(rated: DataFrame) -> DataFrame:
    """Replace the three rating columns with the six binary label columns."""
    return with_tag_labels(rated).drop(*RATING_COLUMNS)


def class_balance(rated: DataFrame) -> DataFrame:
    """Report class sizes, invalid ratings and comments with conflicting labels for each tag."""

    def sum_or_zero(col: Column | str) -> Column:
        return F.coalesce(F.sum(col), F.lit(0))

    n_rows = F.col("n_rows")
    comment_aggs = [F.count("*").alias("n_rows")]
    global_aggs = [sum_or_zero(n_rows).alias("n_rows")]
    for tag in TAGS:
        positive_col = tag.column("n_positive")
        valid_col = tag.column("n_valid")
        comment_aggs += [
            F.sum(tag.label).alias(positive_col),
            F.count_if(_parse_rating(tag.subject).isin(*STANCES)).alias(valid_col),
        ]
        global_aggs += [
            sum_or_zero(positive_col).alias(positive_col),
            sum_or_zero(n_rows - F.col(valid_col)).alias(tag.column("n_invalid")),
            F.count_if(F.col(positive_col).between(1, n_rows - 1)).alias(
                tag.column("n_conflicting")
            ),
        ]
    wide = with_tag_labels(rated).groupBy("id").agg(*comment_aggs).agg(*global_aggs)
    metrics = ("n_positive", "n_invalid", "n_conflicting")
    trainable = F.col("n_positive").between(1, n_rows - 1).alias("trainable")
    return unpivot_by_tag(wide, *metrics).select("tag", "n_rows", *metrics, trainable)


def rater_agreement(labels: DataFrame) -> DataFrame:
    """Compute pairwise agreement of valid ratings and Krippendorff's alpha for each subject.

    No classifier can be shown to outperform the raters, so this is an upper bound on the other
    metrics. Agreeing pairs are derived from each comment's stance counts rather than enumerated.
    """
    vote_cols = {f"votes_{i}": stance for i, stance in enumerate(STANCES)}
    n_ratings = sum(map(F.col, vote_cols))
    coincidences = sum(
        F.col(name) * ((F.col(name) - 1) / (n_ratings - 1)) for name in vote_cols
    )
    observed = F.col("alike_within") / n_ratings
    expected = coincidences / n_ratings
    return (
        labels.dropna(subset="input_id")
        .select("input_id", _unpivot_ratings())
        .groupBy("input_id", "subject")
        .agg(
            *[
                F.count_if(F.col("rating") == vote_cols[name]).alias(name)
                for name in vote_cols
            ]
        )
        .filter(n_ratings > 1)
        .groupBy("subject")
        .agg(
            F.count("*").alias("n_comments"),
            F.sum(coincidences).alias("alike_within"),
            *sum_columns(*vote_cols),
        )
        .select(
            "subject",
            "n_comments",
            n_ratings.alias("n_ratings"),
            observed.alias("agreement"),
            expected.alias("chance_agreement"),
            F.try_divide(observed - expected, 1 - expected).alias("alpha"),
        )
    )


def rater_reliability(rating_log: DataFrame) -> DataFrame:
    """Compute each rater's mean agreement with the other raters of the same comment and subject.

    Keeps only a rater's latest rating of a comment, ordered by time (nulls first) and then by id.
    It is compared with the comment's stance counts, so pairs of raters are never enumerated.
    """
    latest = F.max_by(
        F.struct(*RATING_COLUMNS), F.struct("rated_utc", "rating_id")
    ).alias("last")
    deduped = (
        rating_log.dropna(subset=["rater_id", "input_id"])
        .groupBy("rater_id", "input_id")
        .agg(latest)
    )
    ratings = materialize(
        deduped.select("rater_id", "input_id", "last.*")
        .select("rater_id", "input_id", _unpivot_ratings())
        .filter(F.col("rating").isin(*STANCES)),
        "final-ratings",
    )
    votes = F.array(
        *[F.count_if(F.col("rating") == stance) for stance in STANCES]
    ).alias("votes")
    vote_counts = ratings.groupBy("input_id", "subject").agg(
        votes, F.count("*").alias("n_raters")
    )
    n_agreeing = F.col("votes")[(F.col("rating") - min(STANCES)).cast("int")]
    agreement = F.avg((n_agreeing - 1) / (F.col("n_raters") - 1)).alias("agreement")
    return (
        ratings.join(
            materialize(vote_counts.filter("n_raters > 1"), "votes"),
            ["input_id", "subject"],
        )
        .groupBy("rater_id")
        .agg(F.count("*").alias("n_compared"), agreement)
    )
