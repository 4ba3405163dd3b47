"""String column helpers for URLs, genre lists and tag sets."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.casts import empty_as_null

GENRE_SEPARATOR = ", "
TAG_SEPARATOR = ","


def add_prefix(prefix: str, text: Column) -> Column:
    """Prepend `prefix` to `text`, preserving nulls."""
    return F.concat(F.lit(prefix), text)


def lookup_value(text: Column, mapping: Mapping[str, str | float]) -> Column:
    """Look up `text` in `mapping`, returning null for missing keys."""
    literals = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*literals), text)


def join_genres(genres: Column) -> Column:
    """Join an array of genre names in order, returning null if the array is empty."""
    return F.when(F.size(genres) > 0, F.array_join(genres, GENRE_SEPARATOR))


def split_genres(text: Column) -> Column:
    """Split a `join_genres` string into distinct, non-empty genre names."""
    return F.array_remove(F.array_distinct(F.split(text, GENRE_SEPARATOR)), "")


def main_genre(text: Column) -> Column:
    """Return the first genre name in a `join_genres` string, or null if that name is empty."""
    return empty_as_null(F.substring_index(text, GENRE_SEPARATOR, 1))


def split_tags(text: Column) -> Column:
    """Split comma-separated tags without trimming. Null or empty input returns an empty array."""
    return F.when(text != "", F.split(text, TAG_SEPARATOR)).otherwise(F.array())


def join_tags(tags: Column) -> Column:
    """Deduplicate an array of tags, sort by code point and join with commas."""
    return F.array_join(F.sort_array(F.array_distinct(tags)), TAG_SEPARATOR)


def add_tags(text: Column, tags: Column) -> Column:
    """Merge an array of tags into a comma-separated tag set."""
    return join_tags(F.concat(split_tags(text), tags))
