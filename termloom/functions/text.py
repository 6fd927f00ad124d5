"""Tokenization, normalization and semantic tag parsing for terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_PATTERN = r"[\p{L}\p{N}]+"
# Anchor with \z because $ would also match before a trailing newline.
_SEMANTIC_TAG_PATTERN = r"\(([^()]+)\)\z"


def tokenize(text: Column | str) -> Column:
    """Split the text into lowercase alphanumeric tokens, preserving their order."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def word_set(text: Column | str) -> Column:
    """Return the text's distinct tokens, sorted so that equal sets compare equal."""
    return F.sort_array(F.array_distinct(tokenize(text)))


def normalize_text(text: Column | str) -> Column:
    """Join the lowercase tokens with single spaces, dropping punctuation and extra whitespace."""
    return F.array_join(tokenize(text), " ")


def extract_semantic_tag(full_name: Column | str) -> Column:
    """Extract the semantic tag from a full name's trailing parentheses, or null if absent."""
    return F.nullif(F.regexp_extract(full_name, _SEMANTIC_TAG_PATTERN, 1), F.lit(""))


def strip_semantic_tag(full_name: Column | str) -> Column:
    """Remove the trailing semantic tag from a full name."""
    return F.regexp_replace(full_name, _SEMANTIC_TAG_PATTERN, "")


def count_occurrences(text: Column | str, character: str) -> Column:
    """Count the occurrences of a character in the text."""
    return F.length(text) - F.length(F.replace(text, F.lit(character)))
