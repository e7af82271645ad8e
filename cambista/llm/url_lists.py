"""Filter crawled pages against URL blocklists and allowlists as of each page's fetch time.

A list entry has a ``pattern``, an ``action``, a ``listed_at`` timestamp and an optional
``expires_at``. A pattern is a host, which also matches its subdomains, with an optional path, which
also matches its subpaths. The action is `BLOCK`, `ALLOW` or `REMOVE`, which delists the pattern.
Entries are converted to validity intervals. Each capture is then as-of joined on its fetch time to
the intervals of the few patterns that could match its URL, and the most specific match applies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambista.llm.corpus import (
    broadcast_if_small,
    deduplicate_by_id,
    stored,
    row_struct,
)
from cambista.operators.ordered import SlicedWindow, following, last_seen

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"
UNLISTED, INVALID = "unlisted", "invalid"

# In ascending precedence, to break ties between entries with the same pattern and timestamp.
_ACTIONS = (REMOVE, ALLOW, BLOCK)
# Matches an optional scheme and user, the host (group 1), an optional port, and the path (group 2).
_URL = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[0-9a-f:.]++\]|[\p{L}\p{M}\p{N}._-]++)(?::[0-9]*+)?(/[^?#]*+)?(?:[?#]|\s*$)"
)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each pattern's ``action`` over ``[valid_from, valid_to)``; a null end is open-ended.

    An entry is valid until it expires or the pattern's next entry supersedes it, so a pattern's
    intervals never overlap. Timestamp ties are broken by action (block first), then by latest
    expiry. Entries without a parsable pattern, a known action or a timestamp are ignored. The
    ``expires_at`` column is optional.
    """
    expires_at = F.col("expires_at") if "expires_at" in entries.columns else F.lit(None)
    precedence = F.array_position(F.lit(list(_ACTIONS)), F.lower(F.trim("action")))
    labels = _host_labels("pattern")
    segments = _path_segments("pattern")
    normalised = entries.where((precedence > 0) & (F.size(labels) > 0)).select(
        F.concat_ws("/", F.array_join(labels, "."), segments).alias("pattern"),
        F.col("listed_at").cast("timestamp").alias("valid_from"),
        F.struct(
            precedence.alias("strictness"),
            expires_at.isNull().alias("is_lasting"),
            expires_at.cast("timestamp").alias("expires_at"),
            F.lower(F.trim("action")).alias("action"),
        ).alias("entry"),
    )
    changes = (
        normalised.dropna()
        .groupBy("pattern", "valid_from")
        .agg(F.max("entry").alias("entry"))
    )
    changes = stored(changes, "list-changes")
    window = SlicedWindow(changes, ["pattern"], ["valid_from"])
    valid_to = F.least("entry.expires_at", "next_change")
    return (
        window.scan(changes, next_change=following("valid_from"))
        .where(F.col("entry.action") != REMOVE)
        .where(valid_to.isNull() | (valid_to > F.col("valid_from")))
        .select("pattern", "entry.action", "valid_from", valid_to.alias("valid_to"))
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each capture's ``page_id``, ``url``, ``fetched_at``, ``verdict`` and matched interval.

    The verdict is the action of the active pattern with the longest host, then the longest path, or
    `UNLISTED` if none matches. It is `INVALID` if the fetch time is null or the URL has no host.
    Matching ignores case, scheme, user, port, query and fragment. Ids are handled as in
    `deduplicate_by_id`.
    """
    fetched_at = F.col("fetched_at").cast("timestamp")
    pages = deduplicate_by_id(captures, "url", fetched_at, id_column="page_id")
    is_valid = fetched_at.isNotNull() & (F.size(_host_labels("url")) > 0)
    intervals = stored(validity_intervals(entries), "list-intervals")

    # Cap candidate patterns at the maximum depth in the list, regardless of URL length.
    max_depths = (
        F.max(F.size(split("pattern"))) for split in (_host_labels, _path_segments)
    )
    max_labels, max_segments = (
        depth or 0 for depth in intervals.agg(*max_depths).first()
    )
    candidates = pages.where(is_valid).withColumns(
        {"labels": _host_labels("url"), "segments": _path_segments("url")}
    )
    candidates = candidates.select(
        "page_id",
        fetched_at.alias("at"),
        _explode_covering_patterns(max_labels, max_segments),
    )
    candidates = candidates.join(
        broadcast_if_small(intervals.select("pattern")), "pattern", "semi"
    )
    matches = _asof_join_intervals(stored(candidates, "list-probes"), intervals)

    best_matches = matches.groupBy("page_id").agg(
        F.max_by("interval", "specificity").alias("interval")
    )
    verdict = F.when(
        is_valid, F.coalesce("interval.action", F.lit(UNLISTED))
    ).otherwise(INVALID)
    return pages.join(best_matches, "page_id", "left").select(
        *pages.columns,
        verdict.alias("verdict"),
        *(f"interval.{name}" for name in ("pattern", "valid_from", "valid_to")),
    )


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the captures that `classify_captures` marks allowed or unlisted, with all columns."""
    rejected = classify_captures(captures, entries).where(
        F.col("verdict").isin(BLOCK, INVALID)
    )
    rejected = broadcast_if_small(
        stored(rejected.select("page_id"), "refused-captures")
    )
    deduplicated = deduplicate_by_id(
        captures, "url", "fetched_at", row_struct(), id_column="page_id"
    )
    return deduplicated.join(rejected, "page_id", "anti").select("row.*")


def _asof_join_intervals(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each candidate to its pattern's active ``interval``, dropping unmatched rows.

    The inputs are unioned and sorted by time within each pattern, which avoids a many-to-many join.
    To handle skew, the timeline of a host that makes up much of the crawl is split into slices.
    """
    interval_starts = intervals.select(
        "pattern", F.col("valid_from").alias("at"), F.struct("*").alias("interval")
    )
    # Interval rows have a null page_id, so they sort before captures with the same timestamp.
    timeline = candidates.unionByName(interval_starts, allowMissingColumns=True)
    timeline = SlicedWindow(timeline, ["pattern"], ["at", "page_id"]).scan(
        timeline, latest=last_seen("interval")
    )
    is_active = F.coalesce(
        F.col("at") < F.col("latest.valid_to"), F.col("latest").isNotNull()
    )
    matches = timeline.where(F.col("page_id").isNotNull() & is_active)
    return matches.select("page_id", "specificity", F.col("latest").alias("interval"))


def _explode_covering_patterns(max_labels: int, max_segments: int) -> Column:
    """Explode a row's labels and segments into every matching ``pattern`` and its specificity."""
    labels = F.col("labels")
    segments = F.col("segments")

    def build_pattern(n_labels: Column, n_segments: Column) -> Column:
        host = F.array_join(F.slice(labels, -n_labels, n_labels), ".")
        return F.struct(
            F.concat_ws("/", host, F.slice(segments, 1, n_segments)).alias("pattern"),
            (n_labels.cast("long") * (max_segments + 1) + n_segments).alias(
                "specificity"
            ),
        )

    host_depths = F.sequence(
        F.lit(1), F.least(F.size(labels), F.lit(max(max_labels, 1)))
    )
    path_depths = F.sequence(F.lit(0), F.least(F.size(segments), F.lit(max_segments)))
    patterns = F.transform(
        host_depths, lambda n: F.transform(path_depths, lambda m: build_pattern(n, m))
    )
    return F.inline(F.flatten(patterns))


def _host_labels(url: str) -> Column:
    return _split_url_component(url, 1, r"\.")


def _path_segments(url: str) -> Column:
    return _split_url_component(url, 2, "/")


def _split_url_component(url: str, group: int, separator: str) -> Column:
    component = F.regexp_extract(
        F.lower(F.trim(F.coalesce(url, F.lit("")))), _URL, group
    )
    return F.array_remove(F.split(component, separator), "")
