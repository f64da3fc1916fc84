"""Reconstruct reply trees from parent ids.

Chains are traversed by pointer jumping: in each pass a comment follows its ancestors' pointers,
which multiplies its jump distance. A chain of any depth is resolved in a logarithmic number of
passes, no pass enumerates ancestor-descendant pairs, and no thread has to fit in a single task.
Each pass is written to shared storage, so a lost executor costs at most one pass, and both sides
of every join are plain scans whose skewed partitions Spark can split.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.cluster import Scratch, materialize
from threadlens.operators.comments import is_scorable, get_latest_fetches
from threadlens.operators.scoring import Model, score
from threadlens.operators.totals import subject_shares, sum_columns, totals_by
from threadlens.tags import SUBJECTS, TAGS, polar_tags, tag_columns

# The type prefixes of a raw `parent_id`.
COMMENT_PREFIX = "t1_"
THREAD_PREFIX = "t3_"

# A subject's stance, indexed by its positive flag plus twice its negative flag.
STANCE_NAMES = ["none", "positive", "negative", "mixed"]

# Three hops quadruple the jump distance, and all three reuse one shuffle of the lookup table.
_HOPS_PER_PASS = 3


def reply_nodes(fetches: DataFrame) -> DataFrame:
    """Return the `id` and raw `parent_id` from each comment's latest fetch."""
    return get_latest_fetches(fetches.select("id", "parent_id", "retrieved_on"))


def scored_reply_nodes(fetches: DataFrame, model: Model) -> DataFrame:
    """Return `reply_nodes` with `author`, `is_scored` and the six flags.

    Unscorable comments are kept with all flags set to 0, since they still connect their tree.
    Scoring runs before deduplicating to the latest fetch so that no text is shuffled.
    """
    texts = fetches.select(
        "id",
        "parent_id",
        "retrieved_on",
        "author",
        is_scorable().alias("is_scored"),
        F.when(is_scorable(), F.col("body")).otherwise("").alias("body"),
    )
    flags = {
        tag.flag: F.when(F.col("is_scored"), F.col(tag.flag)).otherwise(0.0)
        for tag in TAGS
    }
    return get_latest_fetches(score(texts, model).withColumns(flags))


def reply_depth(nodes: DataFrame) -> DataFrame:
    """Compute each comment's topmost ancestor `root_id` and its `depth` below that ancestor.

    `complete` is true if the root replies directly to the thread, and false if the chain is broken.
    Chains that lead into a cycle have a null root and depth.
    """
    # `root_id` is the highest ancestor found so far, and `next` is that ancestor's parent comment.
    initial = nodes.select(
        "id",
        F.col("id").alias("root_id"),
        F.lit(0).cast("bigint").alias("depth"),
        F.col("parent_id").startswith(THREAD_PREFIX).eqNullSafe(True).alias("complete"),
        parent_comment_id().alias("next"),
        F.lit(False).alias("is_carried"),
    )

    def advance_pointers(active: DataFrame, resolved: DataFrame) -> DataFrame:
        # Carry a resolved row into the next pass only while an active row still points to it.
        targets = active.select(F.col("next").alias("id")).distinct()
        carried = resolved.join(targets, "id", "semi").withColumn(
            "is_carried", F.lit(True)
        )
        ancestors = active.union(resolved)
        for _ in range(_HOPS_PER_PASS):
            active = _look_up_next(active, ancestors).select(
                "id",
                F.coalesce("found.root_id", "root_id").alias("root_id"),
                (F.col("depth") + F.coalesce(F.col("found.depth") + 1, F.lit(0))).alias(
                    "depth"
                ),
                F.coalesce("found.complete", "complete").alias("complete"),
                "found.next",
                "is_carried",
            )
        return active.union(carried)

    with Scratch(nodes.sparkSession) as scratch:
        resolved, cyclic = _traverse_chains(initial, advance_pointers, scratch)
        rooted = resolved.filter(~F.col("is_carried")).select(
            "id", "root_id", F.col("depth").cast("int"), "complete"
        )
        depths = rooted.unionByName(
            cyclic.select("id", "complete"), allowMissingColumns=True
        )
        return materialize(depths, "reply-depths")


def subtree_totals(scored_nodes: DataFrame) -> DataFrame:
    """Compute descendant count, height and descendant flag counts for each comment with replies.

    Comments whose chain leads into a cycle are excluded.
    """
    node_counts = {
        "n_descendants": F.lit(1),
        "n_scored": F.col("is_scored"),
        **{tag.column("count"): F.col(tag.flag) for tag in TAGS},
    }
    node_counts = {name: value.cast("bigint") for name, value in node_counts.items()}
    # Each row aggregates a comment and its descendants fewer than `reach` levels below it; `next`
    # is the ancestor `reach` levels above.
    initial = scored_nodes.select(
        "id",
        parent_comment_id().alias("next"),
        F.lit(1).cast("bigint").alias("reach"),
        F.lit(0).cast("bigint").alias("height"),
        *[value.alias(name) for name, value in node_counts.items()],
    )

    def propagate_to_ancestors(active: DataFrame, _: DataFrame) -> DataFrame:
        pointers = active.select("id", "next")
        paths = active.withColumn("stops", F.array("id"))
        for _ in range(_HOPS_PER_PASS):
            updates = {
                "stops": F.array_append("stops", F.col("next")),
                "next": F.col("found.next"),
            }
            paths = _look_up_next(paths, pointers).withColumns(updates).drop("found")
        hops = F.col("hops")
        jump_distance = F.col("reach")
        return (
            paths.drop("id")
            .select("*", F.posexplode(F.array_compact("stops")).alias("hops", "id"))
            .groupBy("id")
            .agg(
                F.max(F.when(hops == 0, F.col("next"))).alias("next"),
                F.max(jump_distance * (_HOPS_PER_PASS + 1)).alias("reach"),
                F.max(F.col("height") + hops * jump_distance).alias("height"),
                *sum_columns(*node_counts),
            )
        )

    with Scratch(scored_nodes.sparkSession) as scratch:
        partial_totals, _ = _traverse_chains(initial, propagate_to_ancestors, scratch)
        totals = partial_totals.groupBy("id").agg(
            F.max("height").cast("int").alias("height"), *sum_columns(*node_counts)
        )
        subtrees = materialize(totals.filter(F.col("height") > 0), "subtrees")
    return (
        subtrees.join(scored_nodes, "id")
        .withColumns({name: F.col(name) - value for name, value in node_counts.items()})
        .select("id", "n_descendants", "height", "n_scored", *tag_columns("count"))
    )


def sentiment_by_depth(scored_nodes: DataFrame, depths: DataFrame) -> DataFrame:
    """Compute sentiment shares by subject and depth for scored comments in complete chains."""
    with_depth = scored_nodes.filter("is_scored").join(depths.filter("complete"), "id")
    return subject_shares(totals_by(with_depth, "depth"), "depth", "n_comments")


def stance_transitions(scored_nodes: DataFrame) -> DataFrame:
    """Count parent-to-reply stance transitions between scored comments for each subject."""
    stance_codes = [
        (F.col(positive.flag) + 2 * F.col(negative.flag)).cast("int")
        for positive, negative in map(polar_tags, SUBJECTS)
    ]
    scored = scored_nodes.filter("is_scored")
    parents = scored.select("id", F.array(*stance_codes).alias("parent"))
    # Pre-aggregate replies by stance combination so each parent joins to at most 64 rows.
    replies = (
        scored.filter(parent_comment_id() != F.col("id"))
        .groupBy(parent_comment_id().alias("id"), F.array(*stance_codes).alias("reply"))
        .agg(F.count("*").alias("n_pairs"))
    )
    per_subject = F.inline(
        F.arrays_zip(F.lit(list(SUBJECTS)).alias("subject"), "parent", "reply")
    )
    stances = [
        F.lit(STANCE_NAMES)[F.col(c)].alias(f"{c}_stance") for c in ("parent", "reply")
    ]
    parent_stance_total = F.sum("n_pairs").over(
        Window.partitionBy("subject", "parent_stance")
    )
    return (
        replies.join(parents, "id")
        .select("n_pairs", per_subject)
        .groupBy("subject", *stances)
        .agg(*sum_columns("n_pairs"))
        .withColumn("share", F.col("n_pairs") / parent_stance_total)
    )


def parent_comment_id() -> Column:
    """Return the parent comment's id, or null if the parent is not a comment."""
    parent = F.col("parent_id")
    return F.when(
        parent.startswith(COMMENT_PREFIX),
        F.substr(parent, F.lit(len(COMMENT_PREFIX) + 1)),
    )


def _look_up_next(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add a `found` struct holding the `lookup` row whose id equals `next`, or null if none."""
    entries = lookup.select(
        F.col("id").alias("key"), F.struct(*lookup.columns[1:]).alias("found")
    )
    # Rows with a null `next` join on their own id; otherwise they would all hash to one partition.
    joined = df.join(entries, F.coalesce("next", "id") == F.col("key"), "left").drop(
        "key"
    )
    return joined.withColumn("found", F.when(F.col("next").isNotNull(), F.col("found")))


def _traverse_chains(
    df: DataFrame,
    advance: Callable[[DataFrame, DataFrame], DataFrame],
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Apply `advance(active, resolved)` repeatedly until it makes no more progress.

    A row is active while it has a `next`, and resolved otherwise. Returns the resolved rows from
    all passes and the active rows from the last one. Every pass resolves at least one row while any
    acyclic chain remains, so once the active count stops falling, only rows in or below a cycle
    are left.
    """
    has_next = F.col("next").isNotNull()
    resolved_dfs, prev_n_active = [], None
    while True:
        df = scratch.save(df).rows
        resolved_dfs.append(df.filter(~has_next))
        active = df.filter(has_next)
        n_active = active.count()
        if n_active in (0, prev_n_active):
            return reduce(DataFrame.union, resolved_dfs), active
        df = advance(active, resolved_dfs[-1])
        prev_n_active = n_active
