"""URL allowlists and blocklists as a sort-merge range join, using only built-in Spark functions.

Reversing the labels of ``www.example.org`` gives ``org.example.www.``, so a host and all its
subdomains share a key prefix and form one interval in sort order. The same holds for paths. Prefix
intervals are either nested or disjoint, so a sweep over the sorted keys and interval endpoints only
needs a stack of the open intervals.

The first sweep matches each URL to the hosts and parent domains that have rules, and the second
matches the path rules within each of those. Neither rules nor URLs are broadcast, and the cost
doesn't grow with their product. Rows are range-partitioned into slices on the full key, so a skewed
host with a third of all URLs is spread over many tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrail.functions.text import ascii_lower
from tallyrail.llm.slicing import compute_slice_boundaries, assign_slice
from tallyrail.operators.joins import join_skewed
from tallyrail.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns based on each row's ``url``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest rule (host plus path) takes
    precedence; ties go to the longer host, then to ``block``. If no rule matches, ``rule`` is null
    and the verdict is ``default``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased;
    the path continues to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    Duplicate rows are preserved, and existing columns with the output names are replaced. A rule
    with a null path matches every path; rules with no host or an unknown verdict are ignored.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"unknown verdict {default!r}")
    url = F.make_valid_utf8(F.coalesce("url", F.lit("")))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = pages.drop("rule", "verdict").withColumns(
        {"host": ascii_lower(host), "path": path}
    )
    distinct_urls = materialize(parsed.select("host", "path").distinct())
    matched_rules = _find_most_specific_rules(
        distinct_urls, materialize(_normalize_rules(rules))
    )
    keyed_pages = parsed.select("host", "path", F.struct("*").alias("page"))
    joined = join_skewed(keyed_pages, matched_rules, ["host", "path"], "left")
    return joined.select(
        "page.*", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def with_matching_prefixes(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Replace ``key`` with ``stack``, the values of its matching prefixes, shortest prefix first.

    ``prefixes`` has a unique ``key`` and a ``value``. Each prefix interval is replicated to every
    slice it overlaps, so slices can be processed independently.
    """
    binary_key = F.col("key").cast("binary")
    df, prefixes = df.withColumn("key", binary_key), prefixes.withColumn(
        "key", binary_key
    )
    boundaries = compute_slice_boundaries(
        df.select("key").union(prefixes.select("key"))
    )
    # The byte 0xFF never occurs in UTF-8, so appending it gives an upper bound for the prefix.
    start = F.col("key")
    end = F.concat("key", F.lit(b"\xff"))
    push = F.struct(start.alias("key"), F.lit(1).alias("step"))
    pop = F.struct(end.alias("key"), F.lit(-1).alias("step"))
    slices = F.sequence(assign_slice(start, boundaries), assign_slice(end, boundaries))
    endpoints = prefixes.withColumn("slice", F.explode(slices)).select(
        "slice", "value", F.inline(F.array(push, pop))
    )
    lookups = df.withColumns(
        {"slice": assign_slice(start, boundaries), "step": F.lit(0)}
    )

    slice_window = Window.partitionBy("slice").orderBy("key", F.desc("step"))
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    depth = F.sum("step").over(running_window).alias("depth")
    max_depth = endpoints.select(depth).agg(F.max("depth")).first()[0] or 1
    stack_entries = [
        F.last(F.expr(f"IF(step = 1 AND depth = {level}, value, NULL)"), True).over(
            running_window
        )
        for level in range(1, max_depth + 1)
    ]
    return (
        lookups.unionByName(endpoints, allowMissingColumns=True)
        .select("*", depth)
        .withColumn(
            "stack", F.slice(F.array(*stack_entries), 1, F.col("depth").cast("int"))
        )
        .filter("step = 0")
        .select(*(name for name in df.columns if name != "key"), "stack")
    )


def _reverse_host(host: Column | str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules to one verdict per host and path, dropping those that can never match."""
    host = ascii_lower("host")
    path = F.coalesce("path", F.lit(""))
    return (
        rules.filter(F.col("verdict").isin(ALLOW, BLOCK))
        .filter(host.rlike(r"\A[^/?#]+\z") & ~path.rlike("[?#]"))
        .groupBy(host.alias("host"), path.alias("path"))
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("domain", _reverse_host("host"))
    )


def _find_most_specific_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    domains = rules.select(
        F.col("domain").alias("key"), F.col("domain").alias("value")
    ).distinct()
    keyed_by_host = urls.withColumn("key", F.concat(_reverse_host("host"), "path"))
    domain_matches = with_matching_prefixes(keyed_by_host, domains)
    url_domains = materialize(
        domain_matches.select("host", "path", F.explode("stack").alias("domain"))
    )

    # '#' and '?' are safe delimiters because neither a domain nor a path can contain them. The host
    # is appended only to avoid skew from the many URLs that share a path.
    path_key = F.concat("domain", F.lit("#"), "path")
    keyed_by_path = url_domains.withColumn(
        "key", F.concat(path_key, F.lit("?"), "host")
    )
    rule_name = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule_name), F.length("host"), rule_name.alias("rule"), "verdict"
    )
    path_prefixes = rules.select(path_key.alias("key"), precedence.alias("value"))
    return (
        with_matching_prefixes(keyed_by_path, path_prefixes)
        .filter(F.size("stack") > 0)
        .groupBy("host", "path")
        .agg(F.max(F.element_at("stack", -1)).alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )
