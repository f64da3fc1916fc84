"""Small synthetic corpora and shared test helpers."""

import random
import re

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.cluster import BROADCAST_ROWS_SETTING, create_local_df

NO_BROADCAST_CONF = {
    BROADCAST_ROWS_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    *"id key value root line position document item size words digest found found_key".split(),
    *"role flag row group before start length window bucket label Part a.b filter".split(),
)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi ne tu ra ße ño vi zé pa do".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = generate_text(rng.random(), 1)
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, "?!"),
    (5, generate_text(5, 30)),
    (5, generate_text(5, 30)),
    (5, generate_text(6, 30)),
    (None, generate_text(7, 30)),
    (None, None),
    (-8, "😂 中文 é \0"),
    (9, generate_text(9, 30_000)),
    (2**63 - 1, "a" * 50_000),
]


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").coalesce(2)


def create_documents_from_texts(spark: SparkSession, texts) -> DataFrame:
    return create_documents_df(spark, enumerate(texts))


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    return create_documents_df(spark, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    )


def collect_ordered_by_doc_id(df: DataFrame, column: str) -> list:
    return [value for _, value in sorted(df.select("doc_id", column).collect())]


def assert_other_columns_preserved(rows: list, *added_columns: str) -> None:
    assert list(rows[0].asDict()) == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        *added_columns,
    ]
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_shuffle(df: DataFrame) -> None:
    assert not re.search(r"\bExchange", get_executed_plan(df))


def tokenize_words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def find_connected_components(items: list, has_edge) -> list[int]:
    """Return, for each item, the lowest index in its connected component."""
    labels = list(range(len(items)))
    for i, item in enumerate(items):
        for j in range(i):
            if labels[j] != labels[i] and has_edge(items[j], item):
                min_label, max_label = sorted((labels[j], labels[i]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return labels
