"""Finding and removing passages of test sets in training text, with DataFrame functions only.

A word is a longest run of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased.
A window is `window_size` consecutive words of a test item, or all the words of a shorter item. A
document's word is hit if it lies in an occurrence of a window.
"""

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.cluster import Scratch, fits_broadcast, save_table
from threadlens.functions.reuse import bind_once, evaluate_once, temp_column_name
from threadlens.llm.columns import join_sparse_results, content_hash, text_or_empty
from threadlens.operators.membership import apply_bloom_filter

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
# Text is set against the broadcast limit at this many bytes per row.
_ROW_BYTES = 32


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    words_per_hit: int = 20,
) -> DataFrame:
    """Add `n_words`, `n_hit`, the sorted `item_ids` whose windows occur, and `contaminated`.

    A document is contaminated if it has a hit, and at least one per `words_per_hit` words.
    `benchmark` has `item_id, text`; a window of an item without an id hits, but lists nothing.

    Texts of any length are read whole. Null and empty texts have no words, on either side, so an
    empty benchmark hits nothing. Repeated items count once. Repeated documents and null ids stay,
    and an empty table stays empty.
    """
    no_items = F.array().cast(
        f"array<{benchmark.schema['item_id'].dataType.simpleString()}>"
    )

    def columns(found: Column) -> dict[str, Column]:
        return {
            "n_hit": F.coalesce(found["n_hit"], F.lit(0)),
            "item_ids": F.coalesce(found["item_ids"], no_items),
            "contaminated": F.coalesce(found["contaminated"], F.lit(False)),
        }

    with Scratch(docs.sparkSession) as scratch:
        hits = _find_benchmark_hits(docs, benchmark, window_size, scratch)
        verdict = _is_contaminated(words_per_hit).alias("contaminated")
        verdicts = save_table(
            hits.select("digest", "n_hit", "item_ids", verdict), "hits"
        )
    counted = docs.withColumn("n_words", F.size(_tokenize_words()).cast("long"))
    return join_sparse_results(
        counted, content_hash(text_or_empty()), verdicts, columns
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    words_per_hit: int = 20,
) -> DataFrame:
    """The rows that `mark_contamination` doesn't call contaminated, unchanged."""
    with Scratch(docs.sparkSession) as scratch:
        hits = _find_benchmark_hits(docs, benchmark, window_size, scratch)
        unwanted = save_table(
            hits.filter(_is_contaminated(words_per_hit)).select("digest"), "hits"
        )
    flag = temp_column_name(docs, "flag")
    key = content_hash(text_or_empty())
    marked = join_sparse_results(
        docs, key, unwanted, lambda found: {flag: found.isNull()}
    )
    return marked.filter(flag).drop(flag)


def remove_hit_spans(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 13
) -> DataFrame:
    """Cut every hit word, and the separators behind it, out of `text`. All rows stay."""

    def columns(found: Column) -> dict[str, Column]:
        def keep(words: Column) -> Column:
            kept = F.array_except(F.sequence(F.lit(0), F.size(words) - 1), found["hit"])
            return F.array_join(F.transform(kept, lambda position: words[position]), "")

        separators = re.escape(_SEPARATORS)
        lead = F.regexp_extract("text", f"^[{separators}]*", 0)
        words = F.regexp_extract_all(
            "text", F.lit(f"[^{separators}]+[{separators}]*"), 0
        )
        shortened = F.concat(lead, bind_once(words, keep))
        return {"text": F.when(found.isNull(), F.col("text")).otherwise(shortened)}

    with Scratch(docs.sparkSession) as scratch:
        hits = _find_benchmark_hits(docs, benchmark, window_size, scratch)
        positions = save_table(hits.select("digest", "hit"), "hits")
    return join_sparse_results(docs, content_hash(text_or_empty()), positions, columns)


def _is_contaminated(words_per_hit: int) -> Column:
    return words_per_hit * F.col("n_hit") >= F.col("n_words")


def _find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window_size: int, scratch: Scratch
) -> DataFrame:
    """`digest, n_words, hit, item_ids, n_hit` of the texts with hits; `hit` lists word positions.

    Every window of the documents is tested against a broadcast set of hashes of bounded size. Only
    the few that pass are spelled out and verified against the test windows themselves, which are
    broadcast too while they are small enough.
    """
    items = _with_words(benchmark, F.col("item_id"), "item_id")
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window_size)))
    tests = scratch.save(
        _explode_windows(items.filter("length > 0"))
        .select(_window_hash().alias("hash"), _window_text(), "length", "item_id")
        .distinct()
    )
    size = F.coalesce(F.sum(F.octet_length("window")), F.lit(0))
    lengths, n_bytes = tests.rows.agg(F.collect_set("length"), size).first()
    by_window = tests.rows.select("window", "item_id")
    if fits_broadcast(docs.sparkSession, tests.n_rows + n_bytes // _ROW_BYTES):
        by_window = F.broadcast(by_window)

    texts = _with_words(docs, content_hash(text_or_empty()), "digest")
    texts = texts.withColumn(
        "length", F.explode(F.lit(sorted(lengths)).cast("array<int>"))
    )
    likely = apply_bloom_filter(
        _explode_windows(texts), _window_hash(), tests.rows, tests.n_rows
    )
    n_words = F.size("words").alias("n_words")
    spelled = likely.select("digest", n_words, "start", "length", _window_text())
    verified = scratch.save(spelled.join(by_window, "window", "left_semi")).rows

    covered = F.explode(F.sequence("start", F.col("start") + F.col("length") - 1))
    positions = verified.select("digest", "n_words", covered.alias("position"))
    sources = verified.drop("start", "length").distinct().join(by_window, "window")
    return (
        positions.unionByName(sources.drop("window"), allowMissingColumns=True)
        .groupBy("digest", "n_words")
        .agg(
            F.collect_set("position").alias("hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .withColumn("n_hit", F.size("hit").cast("long"))
    )


def _tokenize_words() -> Column:
    """One table lookup per character is several times faster than a regular expression."""
    spaces = " " * len(_SEPARATORS)
    plain = F.translate(
        text_or_empty(), ascii_uppercase + _SEPARATORS, ascii_lowercase + spaces
    )
    return F.array_remove(F.split(plain, " "), "")


def _with_words(rows: DataFrame, key: Column, name: str) -> DataFrame:
    keyed = rows.select("text", evaluate_once(key).alias(name))
    return keyed.select(name, evaluate_once(_tokenize_words()).alias("words"))


def _explode_windows(texts: DataFrame) -> DataFrame:
    """A row for each `start` at which `length` of the `words` are left."""
    last = F.size("words") - F.col("length")
    return texts.withColumn(
        "start", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last)))
    )


def _window_hash() -> Column:
    """A hash of a window's length and four of its words, which needs no copy of the window."""
    places = (
        F.expr(f"start + int((length - 1) * {third} DIV 3)") for third in range(4)
    )
    return F.xxhash64("length", *(F.col("words")[place] for place in places))


def _window_text() -> Column:
    """Never null, or the join on it would have a null test build it for every window."""
    return F.concat_ws(
        " ", F.slice("words", F.col("start") + 1, F.col("length"))
    ).alias("window")
