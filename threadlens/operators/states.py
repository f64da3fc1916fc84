"""Sentiment by US state, with the state inferred from the author's free-text flair."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.cluster import create_local_df
from threadlens.functions.dates import utc_month
from threadlens.operators.comments import has_known_author
from threadlens.operators.totals import (
    sum_totals,
    unpivot_by_subject,
    unpivot_by_tag,
    share,
    sum_columns,
    tag_shares,
    totals_by,
)
from threadlens.tags import Tag

# The fifty state names, spelled as they must appear in a flair.
US_STATES = (
    "Alabama",
    "Alaska",
    "Arizona",
    "Arkansas",
    "California",
    "Colorado",
    "Connecticut",
    "Delaware",
    "Florida",
    "Georgia",
    "Hawaii",
    "Idaho",
    "Illinois",
    "Indiana",
    "Iowa",
    "Kansas",
    "Kentucky",
    "Louisiana",
    "Maine",
    "Maryland",
    "Massachusetts",
    "Michigan",
    "Minnesota",
    "Mississippi",
    "Missouri",
    "Montana",
    "Nebraska",
    "Nevada",
    "New Hampshire",
    "New Jersey",
    "New Mexico",
    "New York",
    "North Carolina",
    "North Dakota",
    "Ohio",
    "Oklahoma",
    "Oregon",
    "Pennsylvania",
    "Rhode Island",
    "South Carolina",
    "South Dakota",
    "Tennessee",
    "Texas",
    "Utah",
    "Vermont",
    "Virginia",
    "Washington",
    "West Virginia",
    "Wisconsin",
    "Wyoming",
)


def us_states(spark: SparkSession) -> DataFrame:
    """Return the fifty states as a lookup table with a `state_name` column."""
    return create_local_df(spark, [[name] for name in US_STATES], "state_name string")


def filter_by_state_flair(df: DataFrame, states: DataFrame) -> DataFrame:
    """Keep rows whose flair exactly matches a `state_name`, and rename the flair to `state`."""
    state_names = states.select(F.col("state_name").alias("state"))
    return df.withColumnRenamed("author_flair_text", "state").join(
        state_names, "state", "semi"
    )


def state_totals(scored: DataFrame, states: DataFrame, *keys: Column) -> DataFrame:
    """Aggregate totals by `state` and any additional keys.

    Rows are aggregated before the join because the join key is skewed: half of all flairs are null.
    """
    return filter_by_state_flair(totals_by(scored, "author_flair_text", *keys), states)


def state_sentiment(totals: DataFrame) -> DataFrame:
    """Compute the flagged share per tag and state from the output of `state_totals`."""
    return unpivot_by_tag(totals, "count").select(
        "tag", "state", "n_comments", share().alias("sentiment")
    )


def state_sentiment_gap(totals: DataFrame) -> DataFrame:
    """Compute the absolute gap between the positive and negative shares per subject and state."""
    gap = F.abs(share("positive") - share("negative"))
    return unpivot_by_subject(totals).select("subject", "state", gap.alias("sentiment"))


def tag_gap(totals: DataFrame, tag_a: Tag, tag_b: Tag) -> DataFrame:
    """Compute the absolute gap between the flagged shares of two tags per state."""
    gap = F.abs(share(tag_a.column("count")) - share(tag_b.column("count")))
    tag_names = F.lit(tag_a.name).alias("tag_a"), F.lit(tag_b.name).alias("tag_b")
    return totals.select(*tag_names, "state", gap.alias("sentiment"))


def state_sentiment_intervals(
    scored: DataFrame, states: DataFrame, z: float = 1.96
) -> DataFrame:
    """Compute `state_sentiment` with a margin of error of `z` cluster-robust standard errors.

    Comments by one author aren't independent, so errors are clustered by author; a comment with no
    known author is its own cluster. A state dominated by a few prolific authors gets a wide
    interval, and a state with a single cluster gets a null margin.
    """
    fallback_cluster_id = F.when(~has_known_author().eqNullSafe(True), F.col("id"))
    clusters = totals_by(
        filter_by_state_flair(scored, states), "state", "author", fallback_cluster_id
    )
    n = F.col("n_comments").cast("double")
    n_flagged = F.col("count").cast("double")
    moments = (
        unpivot_by_tag(clusters, "count")
        .groupBy("tag", "state")
        .agg(
            F.count("*").alias("n_voices"),
            *sum_columns("n_comments", "count"),
            F.sum(n * n).alias("nn"),
            F.sum(n * n_flagged).alias("nf"),
            F.sum(n_flagged * n_flagged).alias("ff"),
        )
    )
    residual_sum_sq = (
        F.col("ff") - 2 * share() * F.col("nf") + share() ** 2 * F.col("nn")
    )
    bias_correction = F.try_divide("n_voices", F.col("n_voices") - 1)
    margin = (
        z
        * F.sqrt(bias_correction * F.greatest(residual_sum_sq, F.lit(0.0)))
        / F.col("n_comments")
    )
    return moments.withColumns(
        {"sentiment": share(), "margin_of_error": margin}
    ).select("tag", "state", "n_comments", "n_voices", "sentiment", "margin_of_error")


def map_intensity(totals: DataFrame, states: DataFrame) -> DataFrame:
    """Compute a colour-scale value, `1 - sqrt(share)`, for every state and tag."""
    all_states = states.select(F.col("state_name").alias("state")).join(
        totals, "state", "left"
    )
    return unpivot_by_tag(all_states, "count").select(
        "tag",
        "state",
        share().alias("sentiment"),
        (1 - F.sqrt(share())).alias("intensity"),
    )


def state_month_cube(scored: DataFrame, states: DataFrame) -> DataFrame:
    """Compute tag shares over a cube of state and month, with the aggregation level in `grain`."""
    grain = F.lit(["state_month", "state", "month", "all"])[F.grouping_id().cast("int")]
    return (
        state_totals(scored, states, utc_month())
        .dropna(subset="month")
        .cube("state", "month")
        .agg(grain.alias("grain"), *sum_totals())
        .select("grain", "state", "month", "n_comments", *tag_shares())
    )


def state_sentiment_by_author(scored: DataFrame, states: DataFrame) -> DataFrame:
    """Compute state sentiment with all authors weighted equally.

    Each author is assigned to the state that appears most often in their flairs. Matching ignores
    ASCII case and any leading or trailing spaces and colons.
    """

    def normalize_case(text: Column | str) -> Column:
        return F.translate(text, ascii_uppercase, ascii_lowercase).alias("spelling")

    state_names = states.groupBy(normalize_case("state_name")).agg(
        F.min("state_name").alias("state")
    )
    flair = normalize_case(F.btrim("author_flair_text", F.lit(" :")))
    state_sort_key = F.when(
        F.col("state").isNotNull(), F.struct(-F.col("n_comments"), "state")
    )
    author_totals = (
        totals_by(scored.filter(has_known_author()), "author", flair)
        .join(state_names, "spelling", "left")
        .groupBy("author")
        .agg(F.min(state_sort_key)["state"].alias("state"), *sum_totals())
        .dropna(subset="state")
    )
    return (
        unpivot_by_tag(author_totals, "count")
        .groupBy("tag", "state")
        .agg(F.count("*").alias("n_authors"), F.avg(share()).alias("sentiment"))
    )
