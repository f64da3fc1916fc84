"""Find discussion topics by clustering threads on their word counts with spherical k-means."""

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.cluster import Scratch, MaterializedTable, create_local_df
from threadlens.functions.vectors import sparse_vector
from threadlens.operators.terms import is_ngram, partial_token_counts
from threadlens.operators.threads import get_thread_attribute, with_title
from threadlens.operators.totals import sum_totals, subject_shares, top_n_per_group

_THREADS_PER_TASK = 20_000
_FEATURES_PER_WORD = 16


def topic_sentiment(
    comments: DataFrame,
    threads: DataFrame,
    submissions: DataFrame,
    max_topics: int = 40,
    max_similarity: float = 0.5,
    min_threads: int = 3,
    min_lift: float = 2.0,
    max_features: int = 1 << 16,
    n_leading: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Report the top terms, size, busiest thread and sentiment shares per topic and subject.

    `comments` holds prepared comments and `threads` their flag totals. A thread's document consists
    of the words in its title and comments that pass `select_topical_words`, hashed into at most
    `max_features` features. Threads with no such words are reported under a null topic, so the
    output reconciles with the thread totals.

    The number of topics depends on the data: k-means fits `max_topics` clusters, then those whose
    centroids have a cosine similarity above `max_similarity` are merged.
    """
    spark = comments.sparkSession
    with Scratch(spark) as scratch:
        word_counts = scratch.save(_word_counts(comments, submissions)).rows
        topical_words = scratch.save(
            select_topical_words(word_counts, min_threads, min_lift, scratch)
        )
        topical_counts = scratch.save(word_counts.join(topical_words.rows, "term")).rows
        assignments = create_local_df(spark, [], "link_id string, topic int")
        if topical_words.n_rows:
            n_features = min(_FEATURES_PER_WORD * topical_words.n_rows, max_features)
            vectors = scratch.save(_count_vectors(topical_counts, n_features))
            assignments = scratch.save(
                _assign_topics(vectors, max_topics, max_similarity, seed)
            ).rows
        topics = (
            threads.join(assignments, "link_id", "left")
            .groupBy("topic")
            .agg(
                F.count("*").alias("n_threads"),
                F.max(F.struct("n_comments", "link_id"))["link_id"].alias("link_id"),
                *sum_totals(),
            )
            .join(
                _top_terms(topical_counts.join(assignments, "link_id"), n_leading),
                "topic",
                "left",
            )
            .withColumn("leading_terms", F.coalesce("leading_terms", F.array()))
        )
        topics_with_titles = with_title(topics, submissions)
    columns = ("topic", "leading_terms", "n_threads", "n_comments", "link_id", "title")
    return subject_shares(topics_with_titles, *columns).withColumnsRenamed(
        {"link_id": "busiest_link_id", "title": "busiest_title"}
    )


def select_topical_words(
    word_counts: DataFrame, min_threads: int, min_lift: float, scratch: Scratch
) -> DataFrame:
    """Select terms that occur in at least `min_threads` threads with a lift of at least `min_lift`.

    Lift is how often a term recurs within a thread relative to chance. Function words and generic
    praise or abuse are spread randomly across threads and have a lift near 1, so they are filtered
    out in any language without a stop word list.
    """
    count = F.col("count")
    doc_lengths = scratch.save(
        word_counts.groupBy("link_id").agg(F.sum(count).alias("length"))
    ).rows
    n_words = doc_lengths.agg(F.sum("length")).first()[0]
    lift = F.col("repeats") * n_words / F.col("term_freq") ** 2
    return (
        word_counts.join(doc_lengths, "link_id")
        .groupBy("term")
        .agg(
            F.count("*").alias("n_threads"),
            F.sum(count).alias("term_freq"),
            F.sum(count * ((count - 1) / F.col("length"))).alias("repeats"),
        )
        .filter((F.col("n_threads") >= min_threads) & (lift >= min_lift))
        .select("term")
    )


def _word_counts(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Count words by thread, once per text, so that one repetitive comment can't create a topic."""
    titles = get_thread_attribute(submissions, "body", F.col("title"))
    texts = comments.select("link_id", "body").dropna().unionByName(titles)
    words = partial_token_counts(
        texts, "link_id", max_gram=1, once_per_text=True
    ).filter(is_ngram())
    return words.groupBy("link_id", "term").agg(F.sum("n_tokens").alias("count"))


def _count_vectors(word_counts: DataFrame, n_features: int) -> DataFrame:
    """Build a sparse count vector per thread using feature hashing.

    Each collected list has at most `n_features` entries, regardless of thread size.
    """
    index = F.pmod(F.hash("term"), F.lit(n_features)).alias("index")
    entries = F.sort_array(F.collect_list(F.struct("index", "count"))).alias("cells")
    vector = sparse_vector(n_features, F.col("cells.index"), F.col("cells.count"))
    return (
        word_counts.groupBy("link_id", index)
        .agg(F.sum("count").alias("count"))
        .groupBy("link_id")
        .agg(entries)
        .select("link_id", vector.alias("features"), F.size("cells").alias("n_terms"))
    )


def _assign_topics(
    vectors: MaterializedTable, max_topics: int, max_similarity: float, seed: int
) -> DataFrame:
    # Initial centroids are sampled per partition, so partitioning and row order must depend only
    # on the data for the result to be reproducible.
    n_partitions = math.ceil(vectors.n_rows / _THREADS_PER_TASK)
    model = KMeans(
        k=max_topics, distanceMeasure="cosine", weightCol="n_terms", seed=seed
    ).fit(
        vectors.rows.repartition(n_partitions, "link_id").sortWithinPartitions(
            "link_id"
        )
    )
    cluster_to_topic = _merge_similar_clusters(
        np.array(model.clusterCenters()), max_similarity
    )
    topic = F.lit(cluster_to_topic)[F.col("prediction")]
    return model.transform(vectors.rows).select("link_id", topic.alias("topic"))


def _merge_similar_clusters(centroids: np.ndarray, max_similarity: float) -> list[int]:
    """Group centroids by agglomerative clustering and return the group index of each.

    The two most similar groups are merged until no cosine similarity exceeds `max_similarity`.
    """
    gram = centroids @ centroids.T
    groups = np.eye(len(centroids))
    while True:
        group_gram = groups @ gram @ groups.T
        cosines = np.triu(
            group_gram
            / np.sqrt(np.outer(group_gram.diagonal(), group_gram.diagonal())),
            1,
        )
        i, j = np.unravel_index(cosines.argmax(), cosines.shape)
        if cosines[i, j] <= max(max_similarity, 0):
            return groups.argmax(axis=0).tolist()
        groups[i] += groups[j]
        groups = np.delete(groups, j, axis=0)


def _top_terms(word_counts: DataFrame, n_leading: int) -> DataFrame:
    """Return each topic's top terms. Counts are log-scaled so very large threads don't dominate."""
    weight = F.round(F.sum(F.log1p("count")), 6).alias("weight")
    weights = word_counts.groupBy("topic", "term").agg(weight)
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    ranked = top_n_per_group(weights, ["topic"], "weight", "term", n_leading)
    return ranked.groupBy("topic").agg(sorted_terms.alias("leading_terms"))
