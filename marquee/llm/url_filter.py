"""URL filtering that follows aliases: pages that redirect to one another share a block decision.

Each address is a node of a graph, whether its page is in the table or is only linked to.  An address leads
to its plain form (no scheme, ``www.``, fragment, final slash or ``.html``), where sites redirect every
spelling of it, and to the targets of the page's canonical link and refresh redirect.  Addresses with
different queries are different pages unless such a link joins them.  Connected components of this graph are pages under different names.  A page that no rule fits is blocked if one of
its aliases is blocked and none is explicitly allowed.  Everything here is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.components import connected_components
from marquee.sources.tables import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_VALUE = r"""\s*=\s*("[^"]*"|'[^']*'|[^\s"'>][^\s>]*)"""
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*(?:"[^">]*|'[^'>]*)?\bcanonical\b)[^>]*?(?<![\w-])href""" + _VALUE
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?\s*refresh\b)[^>]*?(?<![\w-])content""" + _VALUE
_BASE = r"(?is)<base\b[^>]*?(?<![\w-])href" + _VALUE
# Comments and elements whose content is text, however much it looks like markup.
_NO_MARKUP = r"(?is)<!--.*?(?:-->|$)|<(script|style|textarea|title|xmp)\b.*?(?:</\1\b|$)"
# Character references that stand for a part of an address; the ampersand is last, so that none is decoded twice.
_REFERENCES = {"'": "apos|#0*39|#x0*27", '"': "quot|#0*34|#x0*22", "/": "sol|#0*47|#x0*2f", ":": "colon|#0*58|#x0*3a",
               "?": "quest|#0*63|#x0*3f", "=": "equals|#0*61|#x0*3d", "&": "amp|#0*38|#x0*26"}


@dataclass(frozen=True)
class Rule:
    """Block or allow a host and its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """Host of a URL with A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Path of a URL, up to its query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def plain_address(url: Column) -> Column:
    """The form to which sites redirect the other spellings of an address."""
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]+)", 1)
    return F.concat(host, F.regexp_replace(url_path(url), r"(\.html?|/)$", ""), query)


def _host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each host the rules of it and of the domains above it."""
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda start: F.array_join(F.slice(labels, start, F.size(labels)), "."))
    return (hosts.select("host", F.explode(domains).alias("domain"))
            .join(rules, "domain").groupBy("host")
            .agg(F.collect_list(F.struct(F.length(F.concat("domain", "prefix")).alias("size"), "domain", "prefix", "verdict")).alias("rules")))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, so that expressions which need it often stay small."""
    return F.transform(F.array(value), use)[0]


def _attribute(pattern: str) -> Column:
    """Value of the first attribute in ``html`` that fits, without quotes and character references."""
    value = F.regexp_replace(F.regexp_extract("html", pattern, 1), r"""(?s)^(["'])(.*)\1$""", "$2")
    for character, names in _REFERENCES.items():
        value = F.regexp_replace(value, f"(?i)&(?:{names});", character)
    return value


def _refresh_target(content: Column) -> Column:
    """The address in a refresh: what follows the delay, with or without ``url=`` and quotes."""
    target = F.regexp_extract(content, r"(?is)^\s*[\d.]*\s*[;,\s]\s*(?:url\s*=\s*)?(.*)$", 1)
    return F.regexp_replace(target, r"""(?s)^(["'])(.*?)(?:\1.*)?$""", "$2")


def _without_dots(path: Column) -> Column:
    """A path that starts with a slash, with its ``.`` and ``..`` steps taken."""
    steps = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    taken = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: (
        F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step)))))
    return F.when(path.contains("/."), F.array_join(taken, "/")).otherwise(path)


def absolute_url(link: Column, base: Column) -> Column:
    """The address that a link on the page ``base`` leads to, without fragment.

    Null for links that stay on the page and for schemes without a host, such as ``mailto:``.
    """
    def joined(link: Column, base: Column) -> Column:
        site, path = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1), url_path(base)
        return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
                .when((link == "") | link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
                .when(link.startswith("//"), F.concat(F.regexp_extract(base, r"(?s)^(.*?:)//", 1), link))
                .when(link.startswith("/"), F.concat(site, link))
                .when(link.startswith("?"), F.concat(site, path, link))
                .otherwise(F.concat(site, F.regexp_replace(path, r"[^/]*$", ""), F.when(path == "", "/").otherwise(""), link)))

    def tidy(full: Column) -> Column:
        return F.concat(F.regexp_extract(full, r"(?s)^(.*?://[^/?#]*)", 1), _bound(url_path(full), _without_dots),
                        F.regexp_extract(full, r"(?s)^[^?]*(.*)$", 1))

    bare = F.regexp_replace(F.regexp_replace(link, r"^[\x00-\x20]+|[\x00-\x20]+$|[\t\r\n]", ""), r"(?s)#.*$", "")
    return _bound(_bound(F.struct(bare.alias("link"), base.alias("base")), lambda one: joined(one["link"], one["base"])), tidy)


def _redirects(pages: DataFrame) -> DataFrame:
    """Pairs of a page's address and the full address that it names as its own or leads to."""
    links = F.array(_attribute(_CANONICAL), _refresh_target(_attribute(_REFRESH)))
    base = F.coalesce(absolute_url(F.col("base"), F.col("url")), "url")
    return (pages.where(F.col("url").contains("://") & F.col("html").rlike("(?i)canonical|refresh"))
            .withColumn("html", F.regexp_replace("html", _NO_MARKUP, " "))
            .select("url", _attribute(_BASE).alias("base"), F.explode(links).alias("link")).where("link <> ''")
            .select("url", "link", base.alias("base"))
            .select("url", absolute_url(F.col("link"), F.col("base")).alias("target")).where("target is not null").distinct())


def _judged(named: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the host and path of each ``url``, and the best of the rules that fit them."""
    named = named.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    fitting = F.filter("rules", lambda rule: F.col("path").startswith(rule["prefix"]))
    best = F.array_max(F.transform(fitting, lambda rule: F.struct(
        rule["size"].alias("size"), (rule["verdict"] == "allow").alias("allows"),
        F.concat(rule["domain"], rule["prefix"]).alias("rule"), rule["verdict"].alias("verdict"))))
    return (named.join(_host_rules(named.select("host").distinct(), rules), "host", "left")
            .select(*named.columns, best.alias("best")).select(*named.columns, "best.rule", "best.verdict"))


def filter_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Decide for every page whether its address is allowed.

    ``pages`` needs ``page_id``, ``url`` and ``html`` (searched for redirects); other columns are ignored.
    Of the rules that fit, the longest wins, and of equally long ones an ``allow``.  Returns ``page_id``,
    ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.  A null URL or one without ``://`` has
    an empty host and path, fits no rule, has no aliases and is allowed.  Repeated rows are judged alike.
    """
    spark = pages.sparkSession
    table = spark.createDataFrame([(rule.host, rule.path, rule.verdict) for rule in rules],
                                  "domain string, prefix string, verdict string")
    judged = stored(_judged(pages.select("page_id", "url"), table), "judged-urls")
    redirects = stored(_redirects(pages.select("url", "html")), "redirects")
    targets = redirects.select(F.col("target").alias("url")).distinct()
    addresses = pages.select("url").where(F.col("url").contains("://")).unionByName(targets)
    spellings = addresses.select(F.col("url").alias("a"), plain_address(F.col("url")).alias("b"))
    groups = stored(connected_components(spellings.union(redirects)), "aliases")
    decided = judged.select("url", "verdict").unionByName(_judged(targets, table).select("url", "verdict"))
    blocked = (decided.where("verdict is not null").distinct()
               .join(groups, F.col("url") == F.col("node")).groupBy("component")
               .agg(F.bool_or(F.col("verdict") == "block").alias("blocks"), F.bool_or(F.col("verdict") == "allow").alias("allows"))
               .where("blocks and not allows").select("component"))
    through_alias = groups.join(blocked, "component").select(F.col("node").alias("url"), F.lit("block").alias("inherited"))
    return (judged.join(through_alias, "url", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", "inherited", F.lit("allow")).alias("verdict")))
