"""Block and allow rules for URLs, with blocks propagated to aliases.

Redirects and canonical links group URLs into connected components that serve the same content. A
page with no matching rule is blocked if any URL in its component is, however many hops away.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platemark.llm.rows import nest_rows, prevent_inlining, stored, unnest_rows
from platemark.operators.components import find_component_roots
from platemark.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Matches a host and its parent domains, up to the 253-character limit on domain names.
_DOMAINS = r"(?s)(?<![^.])(?=(.{0,253}+)\z)"
_TRACKING_PARAMETER = r"(?i)^(utm_\w+|gclid|fbclid)=|^$"
_REFRESH_TARGET = r"""(?i)url\s*=\s*['"]?([^'"]*)"""
# Comments and scripts are matched only to skip them; the group captures the tags outside them.
_HEAD_TAG = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^<>]*>)"
)


def create_url_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a ``verdict``, ``host``, ``path`` table from pairs like ``("block", "org/en/")``."""
    rows = [(verdict, *rule.partition("/")[::2]) for verdict, rule in rules]
    structs = (
        F.struct(F.lit(v), F.lit(host), F.lit(f"/{path}")) for v, host, path in rows
    )
    rule_array = F.array(*structs).cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rule_array))


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return the page ``url`` and absolute ``target`` of each canonical link and meta refresh."""

    def extract_target(tag: Column) -> Column:
        refresh_url = F.regexp_extract(
            _extract_attribute(tag, "content"), _REFRESH_TARGET, 1
        )
        return F.when(
            _extract_attribute(tag, "rel").rlike(r"(?i)(^|\s)canonical(\s|$)"),
            _extract_attribute(tag, "href"),
        ).when(F.lower(_extract_attribute(tag, "http-equiv")) == "refresh", refresh_url)

    tags = F.regexp_extract_all("html", F.lit(_HEAD_TAG), 1)
    href = F.trim(F.replace(extract_target(F.col("tag")), F.lit("&amp;"), F.lit("&")))
    return (
        pages.select("url", F.explode(tags).alias("tag"))
        .filter(F.col("tag").rlike("(?i)canonical|refresh"))
        .select("url", prevent_inlining(href).alias("href"))
        .filter(F.col("href").rlike("^[^#]"))
        .select("url", _resolve_href(F.col("href"), F.col("url")).alias("target"))
    )


def with_url_verdict(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` to each page.

    Pages have ``page_id``, ``url`` and ``html``. A rule matches its host and all subdomains by path
    prefix. The longest matching rule applies, and ``allow`` wins ties. An explicit verdict takes
    precedence over aliases. A page with no matching rule is blocked if a rule blocks any of its
    aliases (``blocked_alias`` is the smallest such URL), and is otherwise allowed.

    Aliases come from ``extract_page_links`` and from ``redirects``, a table of ``url`` and
    ``target``; they need not be in ``pages``. URLs that differ only in scheme, default port,
    fragment or tracking parameters are also aliases. A URL that is null or lacks ``://`` has an
    empty host and path, no rule and no alias, and is allowed. Duplicate rows are preserved, and
    rules containing a null are ignored.
    """
    links = extract_page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    links = stored(links)
    all_urls = pages.select("url").union(
        links.select(F.explode(F.array("url", "target")))
    )
    url_verdicts = stored(
        _with_matching_rule(all_urls.filter(F.isnotnull("url")).distinct(), rules)
    )

    edges = links.select(
        _normalize_url(F.col("url")).alias("a"),
        _normalize_url(F.col("target")).alias("b"),
    )
    roots = find_component_roots(edges.dropna()).withColumnRenamed("node", "address")
    components = lookup(url_verdicts, roots, ["address"], spread_by="url", how="left")
    components = stored(components.withColumn("root", F.coalesce("root", "address")))
    blocked = (
        components.filter(F.col("verdict") == BLOCK)
        .groupBy("root")
        .agg(F.min("url").alias("by"))
    )
    propagated = lookup(components, blocked, ["root"], spread_by="url", how="left")

    nested = nest_rows(pages, url=F.col("url"), page_id=F.col("page_id"))
    blocked_alias = F.when(F.isnull("rule"), F.col("by"))
    return unnest_rows(
        lookup(nested, propagated, ["url"], spread_by="page_id", how="left"),
        host=url_host(F.col("url")),
        path=url_path(F.col("url")),
        rule=F.col("rule"),
        verdict=F.coalesce(
            "verdict", F.when(blocked_alias.isNull(), ALLOW).otherwise(BLOCK)
        ),
        blocked_alias=blocked_alias,
    )


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct ``url`` with its normalized ``address``, best ``rule`` and ``verdict``.

    Paths are truncated to each prefix length in their domain's rules, then equi-joined on prefix.
    This avoids a cross product of pages and rules for hosts that have many of both.
    """
    valid_rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    )
    verdict = F.when(F.bool_or(F.col("verdict") == ALLOW), ALLOW).otherwise(BLOCK)
    rule_key = _ascii_lower(F.col("host")).alias("domain"), F.col("path").alias(
        "prefix"
    )
    verdicts = stored(valid_rules.groupBy(*rule_key).agg(verdict.alias("verdict")))
    lengths = verdicts.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )

    domains = F.regexp_extract_all(url_host(F.col("url")), F.lit(_DOMAINS), 1)
    by_domain = urls.select("url", F.explode_outer(domains).alias("domain"))
    prefixes = F.transform(
        "lengths", lambda length: F.left(url_path(F.col("url")), length)
    )
    by_prefix = lookup(
        by_domain, stored(lengths), ["domain"], spread_by="url", how="left"
    ).select(
        "url", "domain", F.explode_outer(F.array_distinct(prefixes)).alias("prefix")
    )
    rule = F.concat("domain", "prefix").alias("rule")
    best_match = F.max(F.when(F.isnotnull("verdict"), _rule_precedence(rule)))
    return (
        lookup(by_prefix, verdicts, ["domain", "prefix"], spread_by="url", how="left")
        .groupBy("url")
        .agg(best_match.alias("best"))
        .select(
            "url",
            _normalize_url(F.col("url")).alias("address"),
            "best.rule",
            "best.verdict",
        )
    )


def _rule_precedence(rule: Column) -> Column:
    return F.struct(F.length(rule), F.col("verdict") == ALLOW, rule, "verdict")


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS, group), F.lit(""))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _normalize_url(url: Column) -> Column:
    """Strip the URL parts that do not affect content. Return null if the URL has no host."""
    host = F.nullif(F.regexp_replace(url_host(url), r":(80|443)\z", ""), F.lit(""))
    path = F.coalesce(F.nullif(url_path(url), F.lit("")), F.lit("/"))
    query_params = F.filter(
        F.split(_extract_url_part(url, 3), "&"), lambda p: ~p.rlike(_TRACKING_PARAMETER)
    )
    return F.concat(host, path, F.lit("?"), F.array_join(query_params, "&"))


def _extract_attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|[^\s>]*)""", 1)
    return F.regexp_replace(value, """^["']""", "")


def _resolve_href(href: Column, base: Column) -> Column:
    """Resolve ``href`` against the ``base`` URL and return an absolute URL."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        child = F.array_append(acc, segment)
        return (
            F.when(segment == "..", parent).when(segment == ".", acc).otherwise(child)
        )

    href_path = F.regexp_extract(href, "^[^?#]*", 0)
    base_dir = F.concat(F.regexp_replace(url_path(base), r"/[^/]*\z", ""), F.lit("/"))
    path = (
        F.when(href_path == "", url_path(base))
        .when(href_path.startswith("/"), href_path)
        .otherwise(F.concat(base_dir, href_path))
    )
    segments = F.split(F.regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    resolved_path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    origin = F.regexp_extract(base, "^[^:]*://[^/?#]*", 0)
    return (
        F.when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), href)
        .when(
            href.startswith("//"), F.concat(F.regexp_extract(base, "^[^:]*:", 0), href)
        )
        .otherwise(
            F.concat(origin, resolved_path, F.regexp_extract(href, "(?s)[?#].*", 0))
        )
    )
