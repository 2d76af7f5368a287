"""Helpers for the comma-separated lists in the clickstream and in analysts' filter conditions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    lit,
    regexp_extract_all,
    split,
    transform,
    trim,
)

# An id has at most 18 digits, so that it always fits a bigint. Surrounding spaces are ignored.
_ID_PATTERN = r" *+([0-9]{1,18}+) *+"


def parse_ids(text: Column | str) -> Column:
    """Parse a list into ids, preserving order and duplicates. Invalid elements are skipped, and null stays null."""
    return regexp_extract_all(text, lit(rf"(?<![^,]){_ID_PATTERN}(?![^,])"), 1).cast(
        "array<bigint>"
    )


def has_invalid_id(text: Column) -> Column:
    """Check whether any list element is empty or not a valid id. Returns false for a null list."""
    return text.isNotNull() & text.rlike(rf"(?<![^,])(?!{_ID_PATTERN}(?![^,]))")


def parse_words(text: Column | str) -> Column:
    """Split a list into its trimmed, non-empty elements. Null stays null."""
    return array_remove(transform(split(text, ","), lambda word: trim(word)), "")


def join_ids(ids: Column, separator: str) -> Column:
    """Join an array of ids into a delimited string."""
    return array_join(ids.cast("array<string>"), separator)
