"""Classify captured URLs against the blocklists and allowlists in effect at fetch time.

Each list is a change log of timestamped entries. These are converted to validity intervals, and an
as-of join finds the interval active at each fetch. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    rtrim,
    sequence,
    size,
    struct,
    timestamp_micros,
    transform,
    try_url_decode,
    unix_micros,
    when,
)

from farecraft.llm.expressions import bind_once, extract_matches
from farecraft.llm.frames import attach, unique_column_name
from farecraft.operators.skew import broadcast_if_small, with_running_best
from farecraft.session import checkpoint_reliably

# In ascending order of precedence, for entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = (
    r"^\s*+(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?+(?:[^/\\?#]*@)?"
    r"(\[[0-9A-Fa-f:.]+\]|[^\s/\\?#:@\[\]]+)(?::[0-9]*)?([/\\][^?#]*|(?=[?#]|\s*$))"
)
# A day, an hour, a minute, a second, a millisecond and a microsecond, in microseconds.
_TIME_UNITS_MICROS = (86_400 * 10**6, 3_600 * 10**6, 60 * 10**6, 10**6, 10**3, 1)


def _host_labels(url: Column | str) -> Column:
    """Return the lowercase labels of a URL's host, or an empty array if it has no host."""
    return extract_matches(lower(regexp_extract(url, _URL_PATTERN, 1)), r"[^.]+")


def _path_segments(url: Column | str) -> Column:
    """Return the non-empty, percent-decoded segments of a URL's path."""
    path = rtrim(regexp_extract(url, _URL_PATTERN, 2))
    decoded = try_url_decode(replace(path, lit("+"), lit("%2B")))
    return extract_matches(coalesce(decoded, path), r"[^/\\]+")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _floor_to_unit(time_col: str, unit: int = _TIME_UNITS_MICROS[0]) -> Column:
    return unix_micros(time_col) - pmod(unix_micros(time_col), unit)


def _coarsest_time_unit(time_col: str) -> Column:
    aligned_units = (
        when(unix_micros(time_col) % unit == 0, unit) for unit in _TIME_UNITS_MICROS
    )
    return greatest(*aligned_units)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries to validity intervals with ``list_name``, ``pattern`` and ``action``.

    Entries have a ``list_name``, a ``pattern`` (a domain, optionally with a path), an ``action``
    from ``ACTIONS``, a ``listed_at`` timestamp and an optional ``expires_at``. An entry is valid
    from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is the earlier of its expiry
    and the list's next entry for the pattern, or null if open-ended. Entries without a host, a
    known action or a timestamp are dropped, a null list name becomes an empty string, and repeated
    entries are deduplicated.
    """
    expiry = col("expires_at") if "expires_at" in entries.columns else lit(None)
    valid_entries = entries.select(
        coalesce(col("list_name").cast("string"), lit("")).alias("list_name"),
        _build_pattern(_host_labels("pattern"), _path_segments("pattern")).alias(
            "pattern"
        ),
        col("listed_at").cast("timestamp").alias("valid_from"),
        array_position(lit(list(ACTIONS)), lower("action")).alias("strength"),
        lower("action").alias("action"),
        expiry.cast("timestamp").alias("expires_at"),
    ).filter("pattern != '' and strength > 0 and valid_from is not null")
    top_entry = F.max(struct("strength", isnull("expires_at"), "expires_at", "action"))
    changes = valid_entries.groupBy("list_name", "pattern", "valid_from").agg(
        top_entry.alias("entry")
    )
    with_next_change = with_running_best(
        checkpoint_reliably(changes),
        "next_change",
        F.min,
        col("valid_from"),
        keys=["list_name", "pattern"],
        order=[desc("valid_from")],
        band=-_floor_to_unit("valid_from"),
    )
    valid_to = least("next_change", "entry.expires_at").alias("valid_to")
    intervals = with_next_change.select(
        "list_name", "pattern", "entry.action", "valid_from", valid_to
    )
    return intervals.filter(col("action") != "remove")


def _candidate_patterns(url: Column, max_labels: int, max_segments: int) -> Column:
    """Return every combination of a URL's host suffixes and path prefixes, up to the max depths."""

    def build_candidates(url_parts: Column) -> Column:
        labels, segments = url_parts[0], url_parts[1]

        def build_suffix_patterns(label_count: Column) -> Column:
            depths = sequence(lit(0), least(size(segments), lit(max_segments)))
            host = F.slice(labels, -label_count, label_count)
            return transform(
                depths, lambda depth: _build_pattern(host, F.slice(segments, 1, depth))
            )

        label_counts = transform(F.slice(labels, 1, max_labels), lambda _, i: i + 1)
        return flatten(transform(label_counts, build_suffix_patterns))

    return bind_once(array(_host_labels(url), _path_segments(url)), build_candidates)


def _as_of_join(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each (``list_name``, ``pattern``, ``at``) to the ``entry`` active at that time.

    Lookups and interval starts are unioned and ordered by time, and each lookup takes the latest
    start at or before it. The timeline is bucketed by day, so no task gets all of a pattern's rows.
    """
    entry = struct("valid_from", "valid_to", "action").alias("start")
    starts = intervals.select(
        "list_name", "pattern", col("valid_from").alias("at"), entry
    )
    timeline = with_running_best(
        starts.unionByName(lookups, allowMissingColumns=True),
        "entry",
        F.max,
        col("start"),
        keys=["list_name", "pattern"],
        order=["at", isnull("start")],
        band=_floor_to_unit("at"),
    )
    is_active = isnull("entry.valid_to") | (col("at") < col("entry.valid_to"))
    return timeline.filter(isnull("start") & isnotnull("entry") & is_active).drop(
        "start"
    )


def _find_deciding_entries(fetches: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the highest-precedence entry for each fetch ``key`` (``url``, ``at``) with a match.

    Fetch times are truncated to the precision of the lists' timestamps. This changes no verdict,
    and lets all fetches from a high-traffic site within one day, or second, share a single lookup.
    """
    intervals = checkpoint_reliably(build_validity_intervals(entries))
    depths = size(_host_labels("pattern")), regexp_count("pattern", lit("/"))
    precision = F.min(
        least(_coarsest_time_unit("valid_from"), _coarsest_time_unit("valid_to"))
    )
    unit, *max_depths = (
        value or 0 for value in intervals.agg(precision, *map(F.max, depths)).first()
    )
    listed_patterns = broadcast_if_small(
        intervals.select(col("pattern").alias("key"), "list_name").distinct()
    )
    candidates = fetches.withColumn(
        "pattern", explode(_candidate_patterns(col("key.url"), *max_depths))
    )
    lookup_time = timestamp_micros(_floor_to_unit("key.at", unit or 1))
    candidates = checkpoint_reliably(
        attach(candidates, col("pattern"), listed_patterns, "inner").withColumn(
            "at", lookup_time
        )
    )
    join_keys = ["list_name", "pattern", "at"]
    active_entries = _as_of_join(candidates.select(*join_keys).distinct(), intervals)
    active_entries = active_entries.select(struct(*join_keys).alias("key"), "entry")
    precedence = struct(
        *depths, "entry.action", "list_name", "pattern", "entry.valid_from"
    )
    return (
        attach(candidates, struct(*join_keys), active_entries, "inner")
        .groupBy("key")
        .agg(F.max(precedence).alias("ruling"))
        .select(
            "key",
            col("ruling.action").alias("verdict"),
            "ruling.list_name",
            "ruling.pattern",
            col("ruling.valid_from").alias("listed_at"),
        )
    )


def _fetch_key(url: str, fetched_at: str) -> Column:
    return struct(col(url).alias("url"), col(fetched_at).cast("timestamp").alias("at"))


def _select_fetch_keys(captures: DataFrame, fetch_key: Column) -> DataFrame:
    return captures.select(fetch_key.alias("key")).filter(isnotnull("key.at"))


def classify_captures(
    captures: DataFrame,
    entries: DataFrame,
    *,
    url: str = "url",
    fetched_at: str = "fetched_at",
) -> DataFrame:
    """Add a ``verdict`` and the deciding entry's ``list_name``, ``pattern`` and ``listed_at``.

    A pattern also matches its subdomains and subpaths, on whole labels and segments. Among the
    entries active at fetch time (see ``build_validity_intervals``), precedence goes to the longest
    host, then the longest path, then ``block`` over ``allow``, then the list name that sorts last.
    With no match, the verdict is ``invalid_url`` if the URL is null or has no host, ``undated`` if
    the fetch time is null, and ``unlisted`` otherwise. Duplicate captures are preserved.
    """
    fetch_key = _fetch_key(url, fetched_at)
    fallback = (
        when(size(_host_labels(url)) == 0, "invalid_url")
        .when(isnull(fetched_at), "undated")
        .otherwise("unlisted")
    )
    classified = attach(
        captures,
        fetch_key,
        _find_deciding_entries(_select_fetch_keys(captures, fetch_key), entries),
    )
    return classified.withColumn("verdict", coalesce("verdict", fallback))


def drop_blocked_captures(
    captures: DataFrame,
    entries: DataFrame,
    *,
    url: str = "url",
    fetched_at: str = "fetched_at",
) -> DataFrame:
    """Drop captures whose ``classify_captures`` verdict is ``block``, keeping the input schema."""
    fetch_key = _fetch_key(url, fetched_at)
    blocked = _find_deciding_entries(
        _select_fetch_keys(captures, fetch_key), entries
    ).filter("verdict = 'block'")
    flag_col = unique_column_name(captures, "_blocked")
    flagged = attach(
        captures, fetch_key, blocked.select("key", lit(True).alias(flag_col))
    )
    return flagged.filter(isnull(flag_col)).drop(flag_col)
