"""URL allowlist and blocklist filtering using only built-in Spark functions.

Rules apply directly to the URLs they match. Redirects and canonical links connect URLs into alias
groups, and a block propagates to every alias that no rule explicitly allows.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    least,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    substring_index,
    transform,
    translate,
    when,
    zip_with,
)

from caremarts.functions.arrays import let, prefix_scan
from caremarts.operators.graphs import connected_components
from caremarts.operators.joins import lookup
from caremarts.schemas import STRING, table_schema
from caremarts.sources.literals import literal_table
from caremarts.sources.scratch import materialize

# Also matches comments and scripts so that tags inside them are skipped.
_LINK_AND_META_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+))"
)
_CANONICAL_TARGET_PATTERN = (
    r"""(?is)^link(?=.*\srel\s*+=[\s"']*+canonical\b).*?\shref\s*+=[\s"']*+([^\s"']+)"""
)
_REFRESH_TARGET_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*+=[\s"']*+refresh\b).*?\burl\s*+=[\s"']*+([^\s"']+)"""
_URL_PARTS_PATTERN = r"(?s)^([^/?#]*://[^/?#]*)([^?#]*)(.*)"
# Query parameters used only for traffic attribution.
_TRACKING_PARAMETER_PATTERN = "^(utm_[a-z]+|gclid|fbclid|msclkid)="


def _extract(text: Column, pattern: str) -> Column:
    return coalesce(regexp_extract(text, pattern, 1), lit(""))


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return translate(_extract(url, "://([^/?#]*)"), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. Host and path are empty if ``://`` is missing."""
    return _extract(url, "://[^/?#]*([^?#]*)")


def normalize_url(url: Column) -> Column:
    """Strip the scheme, default port, tracking parameters and fragment. Null if there is no host."""
    host = nullif(regexp_replace(extract_host(url), r":(80|443)\z", ""), lit(""))
    path = coalesce(nullif(extract_path(url), lit("")), lit("/"))
    params = split(_extract(url, r"^[^?#]*+\?([^#]*)"), "&")
    filtered_params = F.filter(
        params, lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER_PATTERN)
    )
    return concat(host, path, lit("?"), array_join(filtered_params, "&"))


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against the ``base`` URL, returning null if it cannot be resolved."""

    def normalize_path(url: Column) -> Column:
        prefix, path, suffix = (
            regexp_extract(url, _URL_PARTS_PATTERN, n) for n in (1, 2, 3)
        )
        normalized = concat(prefix, _remove_dot_segments(path), suffix)
        return when(path.contains("/."), normalized).otherwise(url)

    origin = nullif(_extract(base, r"^([^/?#]*://[^/?#]+)"), lit(""))
    base_dir = regexp_replace(extract_path(base), r"/[^/]*+\z", "")
    absolute_url = (
        when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), concat(lit("https:"), reference))
        .when(reference.startswith("/"), concat(origin, reference))
        .when(reference.startswith("?"), concat(origin, extract_path(base), reference))
        .when(reference.startswith("#"), base)
        .otherwise(concat(origin, base_dir, lit("/"), reference))
    )
    return let(absolute_url, normalize_path)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..`` in a path, dropping segments that a later ``..`` cancels."""

    def depth_delta(segment: Column) -> Column:
        return when(segment == "/..", -1).when(segment == "/.", 0).otherwise(1)

    def is_suffix_minimum(depths: Column) -> Column:
        suffix_minima = reverse(prefix_scan(reverse(depths), least))
        return zip_with(
            depths, suffix_minima, lambda depth, min_depth: depth == min_depth
        )

    def mask_removed_segments(segments: Column) -> Column:
        depths = prefix_scan(transform(segments, depth_delta), lambda acc, x: acc + x)
        return zip_with(
            segments,
            let(depths, is_suffix_minimum),
            lambda segment, keep: when(keep & (depth_delta(segment) == 1), segment),
        )

    padded_path = regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return array_join(
        let(regexp_extract_all(padded_path, lit("/[^/]*"), 0), mask_removed_segments),
        "",
    )


def extract_alias_urls(url: Column, html: Column) -> Column:
    """Extract and resolve a page's canonical link and meta refresh targets."""
    tags = regexp_extract_all(
        coalesce(html, lit("")), lit(_LINK_AND_META_TAG_PATTERN), 1
    )
    targets = transform(
        tags,
        lambda tag: concat(
            _extract(tag, _CANONICAL_TARGET_PATTERN),
            _extract(tag, _REFRESH_TARGET_PATTERN),
        ),
    )
    resolved = transform(
        array_remove(targets, ""),
        lambda target: resolve_url(url, replace(target, lit("&amp;"), lit("&"))),
    )
    return array_compact(resolved)


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Parse rules like ``("block", "example.org/es/")`` into ``action``, ``host``, ``path`` rows."""
    rows = []
    for action, rule in rules:
        host, slash, path = rule.partition("/")
        rows.append((action, host.lower(), slash + path))
    return literal_table(
        spark, rows, table_schema(action=STRING, host=STRING, path=STRING)
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked by its URL.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_by``.

    ``rules`` can be any size and has ``action`` (``allow`` or ``block``), a lowercase ``host`` and
    a ``path``. A rule matches its host and all subdomains when its path is a prefix of the URL's.
    The longest rule takes precedence, with ties going to ``allow``. A page with no matching rule
    is blocked if any alias is, even an uncrawled one; ``blocked_by`` is the alphabetically first
    such rule. Aliases come from ``html`` and the ``source`` and ``target`` URLs in ``redirects``.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. Null or empty
    HTML declares no aliases, and long HTML is never truncated. Returns one row per input row,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    url = col("url").cast("string")
    aliases = extract_alias_urls(url, col("html").cast("string"))
    page_aliases = materialize(
        pages.select("page_id", url.alias("url"), aliases.alias("aliases"))
    )
    edges = page_aliases.selectExpr("url AS source", "explode(aliases) AS target")
    if redirects is not None:
        edges = edges.union(redirects.select("source", "target"))
    components = connected_components(
        edges.select(
            *(normalize_url(edges[name]).alias(name) for name in edges.columns)
        )
    ).toDF("address", "first_address")

    endpoints = edges.selectExpr("explode(array(source, target)) AS url")
    linked_urls = endpoints.distinct().withColumn("is_page", lit(False))
    crawled_urls = page_aliases.selectExpr("page_id", "url", "true AS is_page")
    all_urls = crawled_urls.unionByName(
        linked_urls, allowMissingColumns=True
    ).withColumns(
        {
            "host": extract_host(url),
            "path": extract_path(url),
            "address": normalize_url(url),
        }
    )
    with_rules = lookup(
        all_urls, _find_best_matching_rules(all_urls, rules), ["host", "path"]
    )
    alias_class = coalesce("first_address", "address")
    with_components = lookup(with_rules, components, ["address"]).withColumn(
        "alias_class", alias_class
    )
    evaluated_urls = materialize(with_components.drop("address", "first_address"))

    blocked_urls = evaluated_urls.filter("action = 'block' AND alias_class IS NOT NULL")
    blocked_groups = blocked_urls.groupBy("alias_class").agg(
        F.min("rule").alias("inherited")
    )
    return lookup(
        evaluated_urls.filter("is_page"), blocked_groups, ["alias_class"]
    ).selectExpr(
        "page_id",
        "url",
        "host",
        "path",
        "rule",
        "coalesce(action, if(inherited IS NULL, 'allow', 'block')) AS verdict",
        "CASE WHEN action = 'block' THEN rule WHEN action IS NULL THEN inherited END AS blocked_by",
    )


def _find_best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and ``action`` per matched ``host`` and ``path``.

    Both steps are equi-joins: first on host suffixes, then on path prefixes, which are generated
    only for the lengths that occur in that domain's rules.
    """
    valid_rules = rules.filter(
        "action IN ('allow', 'block') AND host != ''"
    ).selectExpr("action", "host AS domain", "coalesce(path, '') AS prefix")
    max_depth = valid_rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    prefix_lengths = valid_rules.groupBy("domain").agg(
        collect_set(length("prefix")).alias("lengths")
    )
    host_suffixes = array(
        *(substring_index("host", ".", -n) for n in range(1, max_depth + 1))
    )
    matches = (
        urls.select(
            "host", "path", explode(array_distinct(host_suffixes)).alias("domain")
        )
        .transform(lookup, prefix_lengths, ["domain"], "inner")
        .withColumn("prefix", explode(transform("lengths", lambda n: left("path", n))))
        .join(valid_rules, ["domain", "prefix"])
        .withColumn("rule", concat("domain", "prefix"))
    )
    best_rule = expr(
        "max(struct(length(rule), action = 'allow', rule, action)) AS winner"
    )
    best_matches = matches.groupBy("host", "path").agg(best_rule)
    return best_matches.select("host", "path", "winner.rule", "winner.action")
