"""Column expressions: surrogate keys, labels, exact shares and JSON renderings."""

from setlist.functions.columns import (
    BLANK_GENRE,
    SURROGATE_KEY_NULL,
    UNCATEGORIZED,
    additional_artists_json,
    default_label,
    genres_json,
    parse_utc_instant,
    primary_artist,
    request_count,
    share,
    sorted_set,
    surrogate_key,
    utc_wall_clock,
    with_run_stamps,
)

__all__ = [
    "BLANK_GENRE",
    "SURROGATE_KEY_NULL",
    "UNCATEGORIZED",
    "additional_artists_json",
    "default_label",
    "genres_json",
    "parse_utc_instant",
    "primary_artist",
    "request_count",
    "share",
    "sorted_set",
    "surrogate_key",
    "utc_wall_clock",
    "with_run_stamps",
]
