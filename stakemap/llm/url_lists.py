"""Evaluate URL captures against the blocklists and allowlists in effect at fetch time.

A list is a change log of entries: ``list_name``, ``pattern``, ``action`` (block, allow or remove),
``effective_at`` and, optionally, ``expires_at``. A pattern is a host, which also matches its
subdomains, and an optional path, which also matches its subpaths. Matching ignores host case,
schemes, ports, user names, queries and fragments. URLs are normalised as in a browser so that they
cannot bypass a rule: percent-encoded letters are decoded, ``.`` and ``..`` path segments are
resolved, and backslashes become slashes. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_remove,
    col,
    concat_ws,
    count,
    expr,
    floor,
    greatest,
    lead,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    size,
    split,
    struct,
    transform,
    unix_seconds,
    url_decode,
    when,
)

from stakemap.llm.frames import filter_rows
from stakemap.operators.joins import null_safe_join
from stakemap.sources.scratch import materialize

_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
# Matches a percent sign that encodes neither an RFC 3986 unreserved character nor a non-ASCII byte.
_PRESERVED_PERCENT_PATTERN = (
    "(?i)%(?!2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E|[89A-F][0-9A-F])"
)
_RULE_KEY = ["list_name", "rule"]
_VERDICT_COLUMNS = ["action", "list_name", "rule", "valid_from", "valid_to"]
_SECONDS_PER_DAY = 86_400
_PERIOD_SECONDS = (_SECONDS_PER_DAY, 300)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the ``[valid_from, valid_to)`` interval of each ``action``, per list and ``rule``.

    An entry is valid until it expires or is superseded by a later entry for the same list and rule;
    ``valid_to`` is null if neither happens. Timestamp ties are broken by action (block, then allow,
    then remove) and then by latest expiry. Entries without a host, a timestamp or a known action
    are ignored, and a null ``list_name`` is treated as a separate list.
    """
    labels = _extract_host_labels("pattern")
    segments = _extract_path_segments("pattern")
    expiry = col("expires_at") if "expires_at" in entries.columns else lit(None)
    changes = (
        entries.where(size(labels) > 0)
        .select(
            "list_name",
            _format_rule(labels, segments).alias("rule"),
            col("effective_at").cast("timestamp").alias("valid_from"),
            expiry.cast("timestamp").alias("expires_at"),
            expr(
                "array_position(array('remove', 'allow', 'block'), action) AS strictness"
            ),
            "action",
        )
        .where("strictness > 0 AND valid_from IS NOT NULL")
        .groupBy(*_RULE_KEY, "valid_from")
        .agg(
            expr(
                "max(struct(strictness, expires_at IS NULL, expires_at, action)) AS entry"
            )
        )
        .withColumn("day", _time_bucket(_SECONDS_PER_DAY))
    )
    # Find the next change within each day, then across days, so no window partition holds a full log.
    cross_day_window = Window.partitionBy(*_RULE_KEY).orderBy("day")
    intraday_window = Window.partitionBy(*_RULE_KEY, "day").orderBy("valid_from")
    days = changes.groupBy(*_RULE_KEY, "day").agg(
        F.min("valid_from").alias("first_change")
    )
    days = days.select(
        *_RULE_KEY,
        "day",
        lead("first_change").over(cross_day_window).alias("on_a_later_day"),
    )
    with_next_change = changes.withColumn(
        "on_the_same_day", lead("valid_from").over(intraday_window)
    )
    return (
        null_safe_join(with_next_change, days, [*_RULE_KEY, "day"])
        .selectExpr(
            *_RULE_KEY,
            "entry.action",
            "valid_from",
            "least(on_the_same_day, on_a_later_day, entry.expires_at) AS valid_to",
        )
        .where("action != 'remove' AND (valid_to > valid_from) IS NOT FALSE")
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the applicable rule to each capture (``url``, ``fetched_at``).

    ``n_active`` counts the intervals that match the capture. The longest host takes precedence,
    then the longest path, then block over allow, then the list name that sorts first. The selected
    interval's columns are added, and are null if nothing matches, as with a null URL or timestamp.

    All rows are kept, including duplicates. Added columns replace input columns of the same name.
    """
    join_keys = ["url", "fetched_at"]
    rows = captures.select(
        struct("*").alias("row"), "url", col("fetched_at").cast("timestamp")
    )
    intervals = materialize(build_validity_intervals(entries))
    active_rules = _join_as_of(
        _generate_candidate_rules(
            rows.select(*join_keys).dropna().distinct(), intervals
        ),
        intervals,
    )
    precedence = "-n_labels, -n_segments, action = 'allow'"
    verdicts = active_rules.groupBy(*join_keys).agg(
        count("*").alias("n_active"),
        expr(f"min(struct({precedence}, {', '.join(_VERDICT_COLUMNS)})) AS deciding"),
    )
    added_columns = ["blocked", "n_active", *_VERDICT_COLUMNS]
    return null_safe_join(rows, verdicts, join_keys, "left").select(
        *(
            col("row")[name].alias(name)
            for name in captures.columns
            if name.lower() not in added_columns
        ),
        expr("deciding.action <=> 'block' AS blocked"),
        expr("coalesce(n_active, 0) AS n_active"),
        *(f"deciding.{name}" for name in _VERDICT_COLUMNS),
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the captures that were not blocked at fetch time, with only their original columns."""
    return filter_rows(
        captures,
        ["url", "fetched_at"],
        lambda df: flag_blocked_captures(df, entries).where("NOT blocked"),
    )


def _extract_url_part(url_col: str, group: int) -> Column:
    raw_part = regexp_extract(
        replace(url_col, lit("\\"), lit("/")), _URL_PATTERN, group
    )
    escaped = replace(
        regexp_replace(raw_part, _PRESERVED_PERCENT_PATTERN, "%25"),
        lit("+"),
        lit("%2B"),
    )
    return url_decode(escaped)


def _extract_host_labels(url_col: str) -> Column:
    labels = split(lower(_extract_url_part(url_col, 1)), r"\.")
    return array_remove(array_remove(labels, ""), "*")


def _extract_path_segments(url_col: str) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, greatest(size(path) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(path, segment))

    def resolve_path(segments: Column) -> Column:
        resolved = aggregate(segments, array().cast("array<string>"), apply_segment)
        return when(array_contains(segments, ".."), resolved).otherwise(segments)

    raw_segments = array_remove(
        array_remove(split(rtrim(_extract_url_part(url_col, 2)), "/"), ""), "."
    )
    # The transform only binds the segments to a lambda variable, to avoid parsing the URL twice.
    return transform(array(raw_segments), resolve_path)[0]


def _format_rule(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _time_bucket(seconds: int) -> Column:
    return floor(unix_seconds("valid_from") / seconds)


def _generate_candidate_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Generate every ``rule`` that could match a capture, up to the longest listed host and path."""
    max_labels, max_segments = intervals.selectExpr(
        "coalesce(max(size(split(substring_index(rule, '/', 1), '[.]'))), 1)",
        "coalesce(max(size(split(rule, '/')) - 1), 0)",
    ).first()
    host = expr("slice(labels, -n_labels, n_labels)")
    path = F.slice("segments", 1, "n_segments")
    return (
        captures.withColumns(
            {
                "labels": _extract_host_labels("url"),
                "segments": _extract_path_segments("url"),
            }
        )
        .where("size(labels) > 0")
        .selectExpr(
            "*", f"explode(sequence(1, least(size(labels), {max_labels}))) n_labels"
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, least(size(segments), {max_segments}))) n_segments",
        )
        .select(
            *captures.columns,
            "n_labels",
            "n_segments",
            _format_rule(host, path).alias("rule"),
        )
    )


def _join_as_of(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each candidate to its rule's interval that was valid at fetch time, in each list.

    A rule's intervals do not overlap, so neither do their daily or five-minute spans. Joining from
    coarse to fine spans limits fan-out under skew. With second-precision timestamps, a capture
    joins to a few hundred spans per level, even if its host accounts for a third of all entries.
    """
    is_active = (
        "valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)"
    )
    join_keys = ["rule"]
    for seconds in _PERIOD_SECONDS:
        period_col = f"period_of_{seconds}"
        intervals = intervals.withColumn(period_col, _time_bucket(seconds))
        next_keys = [*_RULE_KEY, period_col]
        spans = intervals.groupBy(*dict.fromkeys(join_keys + next_keys)).agg(
            F.min("valid_from").alias("valid_from"),
            expr("if(count(valid_to) = count(*), max(valid_to), NULL) AS valid_to"),
        )
        candidates = (
            null_safe_join(candidates, spans, join_keys)
            .where(is_active)
            .drop("valid_from", "valid_to")
        )
        join_keys = next_keys
    return null_safe_join(candidates, intervals, join_keys).where(is_active)
