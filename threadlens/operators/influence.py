"""Author influence, computed with PageRank on the reply graph."""

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from threadlens.cluster import (
    Scratch,
    MaterializedTable,
    cached,
    materialize,
    create_local_df,
)
from threadlens.operators.comments import has_known_author
from threadlens.operators.replies import parent_comment_id
from threadlens.operators.totals import count_flags, sum_columns
from threadlens.tags import tag_columns

_MIN_EDGES_PER_TASK = 50_000
_MAX_EDGES_PER_TASK = 2_000_000


def author_influence(
    scored_nodes: DataFrame, damping: float = 0.85, max_error: float = 0.001
) -> DataFrame:
    """Return each known author's count of replies from others, `influence` and flag counts.

    Each reply is an edge to the parent comment's author. Dangling nodes (authors who reply to
    nobody) distribute their influence evenly across all authors. The scores sum to 1, and each has
    a relative error of at most `max_error`.
    """
    posts = scored_nodes.filter(has_known_author())
    author_aggs = F.count_if("is_scored").alias("n_scored"), *count_flags()
    with Scratch(posts.sparkSession) as scratch:
        # Materialize so the generated node ids, which replace author names below, stay stable.
        totals = posts.groupBy("author").agg(*author_aggs)
        authors = scratch.save(
            totals.withColumn("node", F.monotonically_increasing_id())
        )
        edges = _build_reply_edges(
            posts, authors.rows.select("author", "node"), scratch
        )
        base_rank, ranks = _page_rank(
            edges, max(authors.n_rows, 1), damping, max_error, scratch
        )
        report = (
            authors.rows.join(
                edges.rows.groupBy("node").agg(*sum_columns("n_replies")),
                "node",
                "left",
            )
            .join(ranks, "node", "left")
            .fillna(0, ["n_replies", "received"])
            .withColumn("influence", base_rank + F.col("received"))
            .select(
                "author", "n_replies", "influence", "n_scored", *tag_columns("count")
            )
        )
        return materialize(report, "author-influence")


def _build_reply_edges(
    posts: DataFrame, nodes: DataFrame, scratch: Scratch
) -> MaterializedTable:
    """Count the replies from each `source` to each target `node`, excluding self-replies."""
    author_posts = posts.select("id", parent_comment_id().alias("answered"), "author")
    node_posts = scratch.save(
        author_posts.join(nodes.hint("merge"), "author").drop("author")
    ).rows
    replies = node_posts.select(
        F.col("answered").alias("id"), F.col("node").alias("source")
    )
    return scratch.save(
        replies.join(node_posts.select("id", "node").hint("merge"), "id")
        .filter(F.col("source") != F.col("node"))
        .groupBy("source", "node")
        .agg(F.count("*").alias("n_replies"))
    )


def _page_rank(
    edges: MaterializedTable,
    n_authors: int,
    damping: float,
    max_error: float,
    scratch: Scratch,
) -> tuple[float, DataFrame]:
    """Return the base rank common to all nodes, and the additional rank each `node` has `received`.

    The exact ranks are a non-negative linear map of the base rank. So once an iteration changes no
    rank by more than a small fraction of the base rank, the relative error of every rank is at most
    about twice that fraction.

    The edges are partitioned by source once and cached. Each iteration shuffles only the ranks and
    each partition's partial sums per node.
    """
    spark = edges.rows.sparkSession
    parallelism = min(
        edges.n_rows // _MIN_EDGES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    n_partitions = max(2, parallelism, math.ceil(edges.n_rows / _MAX_EDGES_PER_TASK))
    by_source = edges.rows.repartition(n_partitions, "source")
    out_degrees = by_source.groupBy("source").agg(F.sum("n_replies").alias("n_sent"))
    weight = (damping * F.col("n_replies") / F.col("n_sent")).alias("weight")
    weighted = by_source.join(out_degrees.hint("shuffle_hash"), "source").select(
        "source", "node", weight
    )
    base_rank = 1 / n_authors
    ranks = create_local_df(spark, [], "node long, received double")
    prev_received = F.coalesce("earlier", F.lit(0.0))
    max_delta = F.max(F.abs(F.col("received") - prev_received)).alias("moved")
    with cached(weighted.sortWithinPartitions("node")) as cached_edges:
        # Populate the cache first; Spark only uses its partitioning once it is materialized.
        cached_edges.count()
        while True:
            prev_ranks = (
                ranks.toDF("at", "earlier")
                .repartition(n_partitions, "at")
                .hint("shuffle_hash")
            )
            observation = Observation()
            ranks = scratch.save(
                cached_edges.join(prev_ranks, F.col("source") == F.col("at"), "left")
                .groupBy("node")
                .agg(
                    F.sum(F.col("weight") * (base_rank + prev_received)).alias(
                        "received"
                    )
                )
                .join(prev_ranks, F.col("node") == F.col("at"), "left")
                .observe(observation, F.sum("received").alias("total"), max_delta)
                .select("node", "received")
            ).rows
            total, delta = (observation.get[name] or 0.0 for name in ("total", "moved"))
            prev_base_rank, base_rank = base_rank, (1 - total) / n_authors
            if delta + abs(base_rank - prev_base_rank) <= base_rank * max_error / (
                2 + max_error
            ):
                return base_rank, ranks
