"""URL allow and block rules, matched with a sort-merge range join that uses only built-in functions.

With its labels reversed, a host is a prefix of all its subdomains, and the strings that share a prefix form
an interval. These intervals nest, so a sweep over the sorted boundaries and URLs can track the matching rules
on a stack. One sweep matches hosts and a second matches paths. The rules table can be any size, because it is
sorted along with the URLs instead of being broadcast. Nothing is joined or grouped by host, so the URLs
of a hot host are split across tasks and cause no skew.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.checkpoints import materialize
from tillbook.llm.tables import text_or_empty
from tillbook.operators.ordering import (
    SORT_POSITION,
    WindowMeasure,
    OrderedFrame,
    running_sum,
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so it sorts after every continuation of a prefix.
_PREFIX_UPPER_BOUND = b"\xff"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    key_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each page's key, ``host``, ``path``, best-matching ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains if its
    path is a prefix of the URL's. The longest rule takes precedence, with ties broken by the longer host and
    then by block over allow. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased, and the path continues to
    ``?`` or ``#``. Both are empty for a null URL or one without ``://``. Each input row yields one output row, even
    with a null or duplicate key. Rules with a null host or verdict are ignored, and a rule without a path matches
    every path. Extra columns in both tables are ignored, and either table may be empty.
    """
    rules = _deduplicate_rules(rules)
    host, path = (
        F.regexp_extract(text_or_empty(url_col), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    urls = pages.select(
        F.col(key_col).alias("page"),
        _lower_ascii(host).alias("host"),
        path.alias("path"),
    )
    matches = _match_path_rules(_match_host_rules(urls, rules), rules)
    best_matches = matches.groupBy("row", *urls.columns).agg(
        F.max(F.array_max("stack")).alias("won")
    )
    verdict = F.coalesce("won.verdict", F.lit(default))
    return best_matches.select(
        F.col("page").alias(key_col),
        "host",
        "path",
        "won.rule",
        verdict.alias("verdict"),
    )


def _match_host_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Give each URL a ``row`` id and emit one row per matching rule host in ``ruled``, which is null if none match."""
    intervals = rules.select(
        _host_key("host").alias("prefix"), F.col("host").alias("value")
    ).distinct()
    matches = match_prefixes(urls.withColumn("point", _host_key("host")), intervals)
    return matches.select(
        F.col(SORT_POSITION).alias("row"),
        *urls.columns,
        F.explode_outer("stack").alias("ruled"),
    )


def _match_path_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a ``stack`` of the ``ruled`` host's rules that match the path. Its maximum element takes precedence."""
    rule = F.concat("host", "path").alias("rule")
    precedence = F.struct(
        F.length(rule).alias("length"), F.length("host").alias("depth"), "verdict", rule
    )
    intervals = rules.select(
        _path_key(F.col("host")).alias("prefix"), precedence.alias("value")
    )
    # Hosts never contain a slash, so the "/" placeholder keeps URLs with no matching host out of every interval.
    return match_prefixes(
        urls.withColumn("point", _path_key(F.coalesce("ruled", F.lit("/")))).drop(
            "ruled"
        ),
        intervals,
    )


def match_prefixes(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Replace ``point`` with its ``SORT_POSITION`` and a ``stack`` of the ``value`` of each matching ``prefix``.

    Prefixes must be distinct. The stack is ordered from shortest to longest prefix, and may be null if none match.
    """
    other_cols = [name for name in points.columns if name != "point"]
    # Boundary rows have a null origin, so they sort before probe rows at the same point.
    probes = points.withColumns(
        {"point": F.col("point").cast("binary"), "origin": F.spark_partition_id()}
    )
    merged = probes.unionByName(
        _build_boundary_stacks(intervals), allowMissingColumns=True
    )
    # Break ties on origin and the other columns so that a hot key can be split across slices.
    with_stacks = OrderedFrame.by(merged, "point", "origin", *other_cols).annotate(
        stack=_last_non_null(F.col("after"))
    )
    return with_stacks.filter(F.col("origin").isNotNull()).select(
        *other_cols, SORT_POSITION, "stack"
    )


def _build_boundary_stacks(intervals: DataFrame) -> DataFrame:
    """Return each ``point`` where an interval opens or closes, with the stack of intervals open ``after`` it."""
    start = F.col("prefix").cast("binary")
    push = F.struct(start.alias("point"), F.lit(1).alias("step"))
    pop = F.struct(
        F.concat(start, F.lit(_PREFIX_UPPER_BOUND)).alias("point"),
        F.lit(-1).alias("step"),
    )
    boundaries = OrderedFrame.by(
        intervals.select("value", F.inline(F.array(push, pop))), "point"
    )
    boundaries = materialize(boundaries.annotate(height=running_sum("step")))
    heights = range(1, (boundaries.agg(F.max("height")).first()[0] or 1) + 1)
    # Each stack level holds the value most recently pushed at that height.
    push_height = F.when(F.col("step") == 1, F.col("height"))
    levels = {
        f"level_{height}": _last_non_null(F.when(push_height == height, F.col("value")))
        for height in heights
    }
    stack = F.slice(F.array(*levels), 1, F.col("height").cast("int"))
    return (
        OrderedFrame(boundaries)
        .annotate(**levels)
        .select("point", stack.alias("after"))
    )


def _last_non_null(value: Column) -> WindowMeasure:
    """Forward-fill ``value`` with the last non-null value up to and including the current row."""
    return WindowMeasure(
        within_slice=lambda row_window: F.last(value, True).over(
            row_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        slice_summary=F.max_by(value, F.when(value.isNotNull(), F.col(SORT_POSITION))),
        from_other_slices=lambda last_value, slice_window: F.last(
            last_value, True
        ).over(slice_window.rowsBetween(Window.unboundedPreceding, -1)),
        combine=F.coalesce,
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    return (
        rules.filter(F.col("host").isNotNull() & F.col("verdict").isNotNull())
        .groupBy(
            _lower_ascii(F.col("host")).alias("host"),
            text_or_empty("path").alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _host_key(host_col: str) -> Column:
    """``blog.example.com`` becomes ``com.example.blog.``, whose last dot keeps ``com.examples.`` apart."""
    return F.concat(F.array_join(F.reverse(F.split(host_col, r"\.")), "."), F.lit("."))


def _path_key(host: Column) -> Column:
    return F.concat(host, F.lit("#"), "path")
