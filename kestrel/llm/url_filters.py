"""Allow and block decisions for page addresses that follow redirects and canonical links.

A page reached under several addresses must not escape a block because one of them is not on
the list. Addresses joined by redirects or canonical links form a component, and a block of one
of them reaches all of its aliases. An explicit allow takes precedence: an address that a rule
allows stays allowed whatever it is joined with. It takes no part in a component, so it neither hands on a
block nor frees the other aliases from one.

Addresses: the host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end; the path
follows up to ``?``, ``#`` or the end. NULL and addresses without ``://`` have neither, fit no rule and
are allowed. Repeated pages are judged alike; extra columns are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.sources.tables import read_table

# (verdict, host and path prefix); the longest fitting rule decides.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def with_rule(urls: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Adds ``host``, ``path``, the longest fitting ``rule`` and its verdict ``ruled`` (NULL if none fits).

    A rule fits its host and all subdomains where the path starts with the rule's. Among equal
    rules the allowing one wins. Rules are a list kept with the job, so they need no join.
    """
    fits = F.lit(None).cast("struct<rule string, ruled string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[0] == "allow")):
        name, slash, rest = rule.partition("/")
        on_host = (F.col("host") == name) | F.col("host").endswith("." + name)
        fits = F.when(
            on_host & F.col("path").startswith(slash + rest), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("ruled"))
        ).otherwise(fits)
    return (
        urls.withColumn("host", host(F.col("url")))
        .withColumn("path", path(F.col("url")))
        .withColumn("_fits", fits)
        .withColumns({"rule": F.col("_fits.rule"), "ruled": F.col("_fits.ruled")})
        .drop("_fits")
    )


def address(url: Column) -> Column:
    """``url`` without its fragment, the host in lower case: equal for the same address."""
    full = F.regexp_extract(url, r"(?s)^(.*?://)", 1)
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(url.contains("://"), F.concat(full, host(url), rest))


def _without_dots(path: Column) -> Column:
    """``path`` with its segments ``.`` and ``..`` carried out."""
    parts = F.split(path, "/")

    def step(kept: Column, part: Column) -> Column:
        up = F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(0)))
        return F.when(part == "..", up).when(part == ".", kept).otherwise(F.concat(kept, F.array(part)))

    # A path that ends in dots names a folder, so an empty last segment follows.
    ended = F.when(path.rlike(r"/\.\.?$"), F.concat(parts, F.array(F.lit("")))).otherwise(parts)
    kept = F.aggregate(F.slice(ended, F.lit(2), F.size(ended)), F.array().cast("array<string>"), step)
    return F.concat(F.lit("/"), F.array_join(kept, "/"))


def resolve(target: Column, url: Column) -> Column:
    """The address that ``target`` names on the page ``url``."""
    scheme, origin = F.regexp_extract(url, r"(?s)^(.*?:)//", 1), F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    way, rest = F.regexp_extract(target, r"(?s)^([^?#]*)", 1), F.regexp_extract(target, r"(?s)^[^?#]*(.*)", 1)
    folder = F.concat(F.regexp_extract(path(url), r"(?s)^(.*)/", 1), F.lit("/"))
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), target)
        .when(target.startswith("//"), F.concat(scheme, target))
        .when(target.startswith("/"), F.concat(origin, _without_dots(way), rest))
        .when(target.startswith("?"), F.concat(origin, path(url), target))
        .when(target.startswith("#"), url)
        .otherwise(F.concat(origin, _without_dots(F.concat(folder, way)), rest))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target): where a page's markup redirects to or names its canonical address."""
    found = pages.where(F.col("html").rlike("(?i)canonical|refresh")).select(
        "url", F.explode(F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1))).alias("to")
    )
    target = F.regexp_replace("to", "(?i)&(amp|#38|#x26);", "&")
    return found.where("to <> ''").select("url", resolve(target, F.col("url")).alias("target"))


def judge(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) per page; ``links`` are (url, target) aliases."""
    ends = links.select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b"))
    for end in ("a", "b"):
        ends = with_rule(ends.withColumn("url", F.col(end)), rules).where("coalesce(ruled, '') <> 'allow'").select("a", "b")
    members = connected_components(ends, "a", "b")
    blocked = (
        with_rule(members.withColumnRenamed("node", "url"), rules)
        .where("ruled = 'block'")
        .select("component")
        .distinct()
    )
    aliases = members.join(blocked, "component").select(F.col("node").alias("_address"), F.lit("block").alias("_alias"))
    return (
        with_rule(pages.select("page_id", "url"), rules)
        .withColumn("_address", address(F.col("url")))
        .join(aliases, "_address", "left")
        .select("page_id", "host", "path", "rule", F.coalesce("ruled", "_alias", F.lit("allow")).alias("verdict"))
    )


def judge_pages_at(spark: SparkSession, folder: str) -> DataFrame:
    pages = read_table(spark, folder, "pages")
    return judge(pages, page_links(pages))
