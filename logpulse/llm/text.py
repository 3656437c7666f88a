"""Text column expressions shared by several operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    translate,
    when,
    xxhash64,
)


def sanitize_text(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only. `translate` is slow, so pure ASCII text uses `lower` as a fast path."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def document_key() -> Column:
    """Return a 64-bit key that distinguishes documents even with null or duplicate ids. Duplicate rows share a key."""
    return xxhash64("doc_id", "text")
