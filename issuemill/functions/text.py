"""Column expressions for text and paths."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    split,
    translate,
    when,
)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only ASCII letters, so results do not depend on the locale or Unicode version.

    Pure ASCII input uses ``lower``, which gives the same result and is ten times faster.
    """
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def issue_text() -> Column:
    """Concatenate an issue's full title and body, separated by a newline."""
    return concat(null_to_empty("title"), lit("\n"), null_to_empty("body"))


def tokenize_words(text: Column) -> Column:
    """Split text into an ordered array of lowercase words (runs of letters in any script)."""
    return regexp_extract_all(lower(text), lit(r"\p{L}[\p{L}\p{M}]*"), 0)


def extract_entity(source_file: Column | str = "source_file") -> Column:
    """Extract ENTITY from ``raw/ENTITY/REPOSITORY/NAME``, or null if it is missing."""
    return get(split(source_file, "/"), 1)


def extract_repository(source_file: Column | str = "source_file") -> Column:
    """Extract REPOSITORY from ``raw/ENTITY/REPOSITORY/NAME``, or null if it is missing."""
    return get(split(source_file, "/"), 2)


def sibling_url(issue_url: Column | str, issue_number: Column | str) -> Column:
    """Build the URL for ``issue_number`` in the same repository as ``issue_url``."""
    return concat(regexp_extract(issue_url, r"(?s)^.*/", 0), issue_number)
