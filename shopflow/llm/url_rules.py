"""Block and allow rules for URLs that also reach the other addresses of a page."""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import read_table, ready, stored
from shopflow.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"
CANONICAL = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
#: What HTML's named character references stand for.
NAMED = json.dumps({name[:-1]: value for name, value in html5.items() if name.endswith(";")})

RULES_SQL = """SELECT * FROM VALUES
    ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
    AS rules(verdict, rule_host, rule_path)"""


def _part(url: Column, n: int) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PARTS, n), F.lit(""))


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, query or fragment, with A-Z lower-cased; else empty."""
    return F.translate(_part(url, 1), UPPER, LOWER)


def path(url: Column) -> Column:
    return _part(url, 2)


def address(url: Column) -> Column:
    """Host, path and query: what a link must name to lead to a page. Null where there is no host."""
    return F.when(host(url) != "", F.concat(host(url), path(url), _part(url, 3)))


def decoded(text: Column) -> Column:
    """The text with HTML character references such as ``&amp;`` or ``&#38;`` replaced by what they stand for."""
    def replaced(part: Column) -> Column:
        name = F.substring_index(part, ";", 1)
        digits, hexadecimal = F.regexp_extract(name, "^#([0-9]{1,7})$", 1), F.regexp_extract(name, "^#[xX]([0-9a-fA-F]{1,6})$", 1)
        code = F.when(digits != "", F.conv(digits, 10, 16)).when(hexadecimal != "", hexadecimal)
        number = F.conv(code, 16, 10).cast("int")
        character = F.when(number.between(1, 0xD7FF) | number.between(0xE000, 0x10FFFF),
                           F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32"))
        value = F.coalesce(F.try_element_at(F.from_json(F.lit(NAMED), "map<string,string>"), name), character)
        return F.coalesce(F.when(part.contains(";"), F.concat(value, F.substring(part, F.length(name) + 2, F.length(part)))),
                          F.concat(F.lit("&"), part))

    parts = F.split(text, "&")
    return F.concat(parts[0], F.array_join(F.transform(F.slice(parts, 2, F.size(parts)), replaced), ""))


def resolved(to: Column, url: Column) -> Column:
    """The URL that a link on the page ``url`` leads to, which may still hold dot segments."""
    site = F.concat(F.lit("http://"), host(url))
    folder = F.concat(F.lit("/"), F.regexp_extract(path(url), "(?s)^/(.*/)?", 1))
    return F.when(to.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), to) \
        .when(to.startswith("//"), F.concat(F.lit("http:"), to)) \
        .when(to.startswith("/"), F.concat(site, to)) \
        .when(to.startswith("?"), F.concat(site, path(url), to)) \
        .when(to.startswith("#"), url) \
        .otherwise(F.concat(site, folder, to))


def without_dots(url: Column) -> Column:
    """The URL with the ``.`` and ``..`` segments of its path carried out."""
    names = F.split(path(url), "/")
    kept = F.aggregate(F.slice(names, 2, F.size(names)), F.array(F.lit("")), lambda kept, name: F.when(name == ".", kept)
                       .when(name == "..", F.slice(kept, 1, F.greatest(F.lit(1), F.size(kept) - 1)))
                       .otherwise(F.concat(kept, F.array(name))))
    folder = F.when(F.element_at(names, -1).isin(".", ".."), "/").otherwise("")
    return F.when(url.contains("://"), F.concat(F.lit("http://"), host(url), F.array_join(kept, "/"), folder, _part(url, 3)))


def page_links(pages: DataFrame) -> DataFrame:
    """``address, target`` for each canonical link and redirect that a page's HTML states.

    Relative targets are resolved against the page's URL.
    """
    url, html = F.col("url"), F.col("html")
    canonical = F.regexp_extract(F.regexp_extract(html, CANONICAL, 0), r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(F.regexp_extract(html, REFRESH, 0), r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    # Each step is a function over the array, so that the plan holds its expression once.
    targets = F.filter(F.array(canonical, refresh), lambda to: to != "")
    for step in (decoded, lambda to: resolved(to, url), without_dots, address):
        targets = F.transform(targets, step)
    return pages.select(address(url).alias("address"), F.explode(targets).alias("target")).where("address != target")


def matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct ``host, path``, with its ``verdict``; rows without one are left out.

    A rule fits its host and all hosts below it where the path begins with the
    rule's. Rules are met by each ending of the host, so a long list is one join.
    """
    names = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(names)),
                          lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))
    rule = F.concat("rule_host", "rule_path")
    return addresses.select("host", "path").distinct().withColumn("rule_host", F.explode(endings)) \
        .join(rules, "rule_host").where(F.expr("startswith(path, rule_path)")) \
        .groupBy("host", "path").agg(F.max(F.struct(F.length(rule).alias("n"), rule.alias("rule"), "verdict")).alias("best")) \
        .select("host", "path", "best.rule", "best.verdict")


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Whether each page's URL is allowed, by its own rule or else by those of its other addresses.

    ``rules`` has ``verdict`` (block or allow), ``rule_host`` and ``rule_path``. URLs
    are other addresses of one page if redirects and canonical links connect them,
    and for no other likeness. A URL without a rule is allowed if
    one of these is allowed by a rule, else blocked if one is blocked, else allowed.

    Returns ``page_id, host, path, rule, verdict`` for every row; ``rule`` is null
    without a rule, host and path are empty for a null URL or one without ``://``.
    """
    ready(pages)
    url = F.col("url")
    parsed = stored(pages.select("page_id", host(url).alias("host"), path(url).alias("path"), address(url).alias("address")))
    ruled = stored(matching_rules(parsed, rules))
    judged = parsed.join(ruled, ["host", "path"], "left")
    linked = stored(connected_components(page_links(pages)))
    known = judged.where("address IS NOT NULL AND verdict IS NOT NULL").groupBy("address") \
        .agg(F.min("verdict").alias("verdict"))  # allow sorts before block
    root = F.coalesce("component", "address").alias("root")
    known = stored(known.join(linked, F.col("address") == F.col("node"), "left").select(root, "verdict")
                   .groupBy("root").agg(F.min("verdict").alias("by_alias")))
    return judged.join(linked, F.col("address") == F.col("node"), "left").withColumn("root", root) \
        .join(known, "root", "left") \
        .select("page_id", "host", "path", "rule", F.coalesce("verdict", "by_alias", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rules' verdict for every row of ``pages``."""
    return judge_pages(read_table(spark, folder, "pages"), spark.sql(RULES_SQL))
