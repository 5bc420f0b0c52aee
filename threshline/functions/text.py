"""Column expressions for whitespace handling, word counts and prompt formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threshline.config import TOKEN_FACTOR, Template, Whitespace
from threshline.functions.columns import as_column
from threshline.functions.words import UNICODE_WHITESPACE, count_words_in_slices


def _spaces_only(whitespace: Whitespace) -> bool:
    if whitespace not in ("space", "unicode"):
        raise ValueError(f"unknown white space rule {whitespace!r}")
    return whitespace == "space"


def strip(text: Column | str, whitespace: Whitespace = "space") -> Column:
    """Trim leading and trailing whitespace."""
    if _spaces_only(whitespace):
        return F.trim(text)
    # Spark scans the whole string to right-trim it, so skip that if the last byte is visible ASCII.
    trim_chars = F.lit(UNICODE_WHITESPACE)
    skip_rtrim = F.substring(as_column(text).cast("binary"), -1, 1).between(b"!", b"~")
    return F.when(skip_rtrim, F.ltrim(text, trim_chars)).otherwise(
        F.btrim(text, trim_chars)
    )


def has_content(text: Column | str, whitespace: Whitespace = "space") -> Column:
    """Check whether the text contains a non-whitespace character. Null input returns null."""
    trimmed = (
        F.ltrim(text)
        if _spaces_only(whitespace)
        else F.ltrim(text, F.lit(UNICODE_WHITESPACE))
    )
    return trimmed != ""


def is_longer_than(text: Column | str, n_chars: int) -> Column:
    """Check whether the text exceeds ``n_chars`` code points after trimming Unicode whitespace."""
    # Checking for content past the limit gives the same result without scanning a long text.
    remainder = F.substr(F.ltrim(text, F.lit(UNICODE_WHITESPACE)), F.lit(n_chars + 1))
    return has_content(remainder, "unicode")


def word_count(text: Column | str, whitespace: Whitespace = "space") -> Column:
    """Count words, ignoring leading and trailing whitespace.

    In ``"space"`` mode the count is the number of inner spaces plus one, so a double space adds a
    word and a line break does not. In ``"unicode"`` mode a word is a sequence of non-whitespace
    characters.
    """
    if _spaces_only(whitespace):
        return (
            F.octet_length(F.trim(text))
            - F.octet_length(F.replace(text, F.lit(" ")))
            + 1
        )
    # regexp_count allocates a string per match, making it five times as costly as an Arrow UDF.
    return F.arrow_udf(count_words_in_slices, "int")(text)


def estimated_tokens(
    text: Column | str,
    whitespace: Whitespace = "space",
    tokens_per_word: float = TOKEN_FACTOR,
) -> Column:
    """Estimate tokens as ``floor(words * tokens_per_word)``. Null or blank input returns null."""
    estimate = F.floor(word_count(text, whitespace) * tokens_per_word).cast("int")
    return F.when(has_content(text, whitespace), estimate)


def in_template(text: Column | str, template: Template) -> Column:
    """Wrap the unmodified text in the template's prefix and suffix. Null input returns null."""
    return F.concat(F.lit(template.prefix), text, F.lit(template.suffix))


def after_prompt(
    prompt: Column | str, response: Column | str, max_chars: int
) -> Column:
    """Return up to ``max_chars`` code points of the response, skipping the prompt's length."""
    return F.substr(response, F.length(prompt) + 1, F.lit(max_chars))
