"""Text normalisation and n-grams. Every pattern runs in time linear in the length of the text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadlens.functions.reuse import bind_once

# Sentence punctuation. At a word boundary, each character becomes a token that no n-gram spans.
PUNCTUATION = ".,?!:;"
# Markup and other symbols. Stripped from both ends of a word but preserved inside it.
SYMBOLS = "*(){}[]<>/+=_~`'\"@#$%^&"

MAX_GRAM = 3
# Emitted when a text is too short for an n-gram size, so models can use shortness as a feature.
PAD_TOKEN = ""


def _escape_chars(characters: str) -> str:
    return "".join("\\" + character for character in characters)


# Unicode whitespace and the four ASCII separators, split into Latin-1 and non-Latin-1 characters.
_SPACE_CHARS = r" \t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\xa0"
_WIDE_SPACE_CHARS = r"\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_ALL_SPACE_CHARS = _SPACE_CHARS + _WIDE_SPACE_CHARS
_BOUNDARY_CHARS = _escape_chars(PUNCTUATION + SYMBOLS)

# In both link patterns, the second alternative consumes and preserves a partial match. Without it,
# the search would restart at each `[` or `http` in a long sequence, which takes quadratic time.
_MARKDOWN_LINK_PATTERN = r"\[([^\]]*+)\]\([^)]*+\)|(\[[^\]]*+(?:\]\([^)]*+\z)?)"
_BARE_URL_PATTERN = rf"http[^{_ALL_SPACE_CHARS}][^{_ALL_SPACE_CHARS}.]*+\.[^{_ALL_SPACE_CHARS}]++|(http[^{_ALL_SPACE_CHARS}]*+)"

# A word is a whitespace-delimited token without leading or trailing punctuation and symbols.
_TOKEN_PATTERN = rf"[^{_SPACE_CHARS}{_BOUNDARY_CHARS}][^{_SPACE_CHARS}]*(?<![{_BOUNDARY_CHARS}])|[{_escape_chars(PUNCTUATION)}]"


def normalized(text: Column) -> Column:
    """Replace Markdown links with their labels, remove bare URLs and lowercase the text."""
    for marker, pattern, replacement in (
        ("](", _MARKDOWN_LINK_PATTERN, "$1$2"),
        ("http", _BARE_URL_PATTERN, "$1"),
    ):
        text = F.when(
            text.contains(marker), F.regexp_replace(text, pattern, replacement)
        ).otherwise(text)
    return F.lower(text)


def clean_tokens(text: Column) -> Column:
    """Tokenise text into lowercase words and punctuation, dropping URLs and surrounding symbols."""
    # Java matches a class of single Latin-1 characters with one table lookup, but checks ranges one
    # by one. Replace the rare non-Latin-1 spaces first to keep ranges out of the hot token pattern.
    is_ascii = F.octet_length(text) == F.length(text)
    cleaned = F.when(is_ascii, text).otherwise(
        F.regexp_replace(text, f"[{_WIDE_SPACE_CHARS}]", " ")
    )
    return F.regexp_extract_all(
        bind_once(cleaned, normalized), F.lit(_TOKEN_PATTERN), 0
    )


def clean_text(text: Column) -> Column:
    """`clean_tokens` separated by single spaces: `**Wait...no?!**` gives `wait...no ? !`."""
    return F.array_join(clean_tokens(text), " ")


def ngrams(tokens: Column, size: int) -> Column:
    """Build `_`-joined n-grams of `size` words from `clean_tokens`, never spanning punctuation."""
    return bind_once(
        _mask_punctuation(tokens), lambda words: _build_ngrams(words, size)
    )


def feature_tokens(text: Column, max_gram: int = MAX_GRAM) -> Column:
    """Return classifier features: n-grams up to `max_gram`, with `PAD_TOKEN` for an empty size."""

    def build_all_ngrams(words: Column) -> Column:
        ngrams_by_size = F.array(
            *[_build_ngrams(words, size) for size in range(1, max_gram + 1)]
        )
        return F.flatten(F.transform(ngrams_by_size, pad_if_empty))

    def pad_if_empty(grams: Column) -> Column:
        return F.when(F.size(grams) == 0, F.array(F.lit(PAD_TOKEN))).otherwise(grams)

    return bind_once(_mask_punctuation(clean_tokens(text)), build_all_ngrams)


def _mask_punctuation(tokens: Column) -> Column:
    return F.transform(
        tokens, lambda token: F.when(~F.lit(PUNCTUATION).contains(token), token)
    )


def _build_ngrams(words: Column, size: int) -> Column:
    """Build n-grams. Masked punctuation is null, so `concat` nulls out any n-gram spanning it."""

    def build_ngram_at(word: Column, index: Column) -> Column:
        parts = [word]
        for offset in range(1, size):
            parts += [F.lit("_"), F.get(words, index + offset)]
        return F.concat(*parts)

    return F.array_compact(words if size == 1 else F.transform(words, build_ngram_at))
