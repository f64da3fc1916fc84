"""Explicit schemas. Inference would require an extra pass over the input and allow type drift."""

from threadlens.tags import SUBJECTS, rating_column, tag_columns

Fields = dict[str, str]

COMMENTS: Fields = {
    "id": "string",
    "body": "string",
    "author": "string",
    "author_flair_text": "string",
    "created_utc": "bigint",
    "score": "bigint",
    "link_id": "string",
    "parent_id": "string",
    "retrieved_on": "bigint",
}

SCORED: Fields = {
    name: data_type
    for name, data_type in COMMENTS.items()
    if name not in ("body", "retrieved_on")
} | dict.fromkeys(tag_columns("pred"), "double")

SUBMISSIONS: Fields = {
    "id": "string",
    "title": "string",
    "score": "bigint",
    "author": "string",
    "created_utc": "bigint",
    "link_host": "string",
    "selftext": "string",
}

LABELS: Fields = dict.fromkeys(["input_id", *map(rating_column, SUBJECTS)], "string")

RATING_LOG: Fields = (
    dict.fromkeys(["rating_id", "rater_id", "rated_utc"], "bigint") | LABELS
)

LINES: Fields = {"line_id": "bigint", "file_name": "string", "raw_line": "string"}

TABLES: dict[str, Fields] = {
    "forum_comments": COMMENTS,
    "comment_recrawls": COMMENTS,
    "submissions": SUBMISSIONS,
    "hand_labels": LABELS,
    "label_ratings": RATING_LOG,
    "comment_lines": LINES,
    "submission_lines": LINES,
    "label_lines": LINES,
    "term_weights": {"term": "string"} | dict.fromkeys(tag_columns("weight"), "double"),
    "tag_intercepts": {"tag": "string", "intercept": "double"},
    "state_names": {"state_name": "string"},
    "contractions": {"bare": "string", "restored": "string"},
}


def to_ddl(fields: Fields) -> str:
    """Format the fields as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
