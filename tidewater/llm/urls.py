"""URL filter that follows redirects: aliases of a blocked page are blocked too."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.graph import components

LINK = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*?\burl\s*=\s*[\"']?([^\"'\s>]+)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def same_page(url: Column) -> Column:
    """A url as it is compared with others: no fragment, and scheme and host lower-cased."""
    start = r"(?s)^([^:/?#]*://[^/?#]*)"
    plain = F.regexp_replace(url, r"(?s)#.*$", "")
    return F.concat(F.lower(F.regexp_extract(plain, start, 1)), F.regexp_replace(plain, start, ""))


def alias_links(pages: DataFrame) -> DataFrame:
    """Links between urls that lead to one page: ``url, alias``.

    A canonical link or an immediate redirect in the html names the other url;
    without ``://`` it is taken on the page's own host.  Both are written as
    ``same_page`` does, and an ``&amp;`` in the html is an ``&``.
    """
    url = same_page(F.col("url"))
    ends = [F.regexp_extract("html", pattern, 1) for pattern in (LINK, REFRESH)]
    found = pages.where("url like '%://%'").select(url.alias("url"), F.explode(F.array(*ends)).alias("to")).where("to != ''")
    site = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    to = F.regexp_replace(F.regexp_replace("to", "(?i)&(amp|#38|#x26);", "&"), r"(?s)#.*$", "")
    scheme = F.regexp_extract("url", r"(?s)^(.*?:)//", 1)
    whole = F.when(to.contains("://"), to).when(to.startswith("//"), F.concat(scheme, to)).when(to.startswith("/"), F.concat(site, to))
    folder = F.regexp_replace(F.regexp_replace("url", r"(?s)\?.*$", ""), r"(?s)(?<![/:])/[^/]*$", "")
    return found.select("url", same_page(F.coalesce(whole, F.concat(folder, F.lit("/"), to))).alias("alias"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Allow or block every row of ``pages`` (``page_id, url, html``).

    A rule is an action and ``host/path``.  It fits its host and all subdomains
    if the url's path starts with the rule's; the longest rule that fits wins
    and always stands, so an explicit allow is never overruled.  Urls without a
    rule are blocked if a url with which they share redirects or canonical
    links, over any number of steps, is blocked by a rule, and allowed otherwise.

    Adds ``host, path, rule, verdict`` to ``page_id``.  Null urls and urls
    without ``://`` have an empty host and path and are allowed.  Repeated rows
    are judged alike and all returned.  Only columns derived from urls are
    shuffled, never html.
    """
    entries = F.array(*[F.struct(F.lit(len(r)).alias("size"), F.lit(r).alias("rule"), F.lit(r.partition("/")[0].lower()).alias("site"), F.lit("/" + r.partition("/")[2]).alias("start"), F.lit(action).alias("action")) for action, r in rules])

    def ruled(df: DataFrame) -> DataFrame:
        """The longest rule for each url; the list of rules is a constant of the plan."""
        df = df.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
        fits = lambda r: ((F.col("host") == r["site"]) | F.col("host").endswith(F.concat(F.lit("."), r["site"]))) & F.col("path").startswith(r["start"])
        return df.withColumn("found", F.array_max(F.filter(entries, fits)))

    groups = components(alias_links(pages))
    blocked = ruled(groups.select(F.col("node").alias("url"), "component")).where("found.action = 'block'").select("component").distinct()
    aliases = groups.join(blocked, "component").select(F.col("node").alias("alias"))
    judged = ruled(pages.select("page_id", "url")).withColumn("plain", same_page(F.col("url")))
    judged = judged.join(aliases, F.col("plain") == F.col("alias"), "left")
    other = F.when(F.col("alias").isNotNull(), F.lit("block")).otherwise(F.lit("allow"))
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.action", other).alias("verdict"))
