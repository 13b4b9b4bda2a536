"""URL filters that see through redirects and canonical links.

Rules allow or block a host with its subdomains below a path. Pages that redirect to
each other or name each other as canonical are aliases of one page: a block decision
reaches all aliases without a rule of their own, unless one of them is explicitly
allowed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from html import unescape
from typing import NamedTuple
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import tables
from tickwise.llm.components import connected_components
from tickwise.session import run_dir


class Rule(NamedTuple):
    """A decision for a host, its subdomains and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
COMMENT = re.compile(r"<!--.*?-->", re.S)
LINK_TAG = re.compile(r"<(?:link|meta)\b[^>]*>", re.I)
ATTRIBUTE = re.compile(r"""([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
REFRESH = re.compile(r"""url\s*=\s*['"]?([^'"]*)""", re.I)


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with A to Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does.

    Of two equally long rules the one with the longer host wins, then an allowing one.
    """
    found = F.lit(None)
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == "allow")):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def address(url: Column) -> Column:
    """What names a page in the alias graph: the URL without scheme and fragment; null without a host."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(host_of(url) != "", F.concat(host_of(url), F.when(rest == "", "/").otherwise(rest)))


def _page_targets(url: str, html: str) -> Iterator[str]:
    """The absolute URLs that a page names as its canonical form or redirects to."""
    for tag in LINK_TAG.findall(COMMENT.sub("", html)):
        found = {name.lower(): unescape(a or b or c).strip() for name, a, b, c in ATTRIBUTE.findall(tag)}
        target = found.get("href") if "canonical" in found.get("rel", "").lower().split() else None
        if found.get("http-equiv", "").lower() == "refresh" and (m := REFRESH.search(found.get("content", ""))):
            target = m[1].strip()
        if target:
            try:
                yield urljoin(url, target)
            except ValueError:  # such as a host with half a bracket
                continue


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Columns source and target: canonical links and redirects by refresh in the pages' markup."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(u, t) for u, h in zip(*(c.to_pylist() for c in batch.columns), strict=True) for t in _page_targets(u, h)]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.string()) for i in (0, 1)], names=["source", "target"])

    marked = F.col("html").rlike("(?i)<(?:link|meta)[^>]*(?:canonical|refresh)")
    return pages.select(F.col(url).alias("url"), F.col(html).cast("string").alias("html")).where(F.col("url").isNotNull() & marked).mapInArrow(run, "source string, target string")


def _parsed(df: DataFrame, url: Column, *keep: str) -> DataFrame:
    """Columns host, path and address of a URL beside ``keep``, worked out once for each row."""
    # A generator keeps the optimizer from copying the expressions into every use.
    parts = F.inline(F.array(F.struct(host_of(url).alias("host"), path_of(url).alias("path"), address(url).alias("address"))))
    return df.select(*keep, parts)


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule] = RULES, key: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: key, host, path, rule and verdict (allow or block).

    ``links`` has the URLs source and target of redirects and canonical links. A page
    with a rule follows it. Another is blocked if an alias is blocked by a rule and none
    is allowed by one; all others are allowed. A null URL, or one without ``://``, has an
    empty host and path and no aliases. Repeated rows are judged alike; other columns are
    left out.
    """
    spark = pages.sparkSession
    edges = links.select(address(F.col("source")).alias("a"), address(F.col("target")).alias("b")).where("a is not null and b is not null and a != b").distinct()
    path = f"{run_dir(spark, 'aliases')}/links"
    edges.write.parquet(path)
    groups = connected_components(spark.read.schema("a string, b string").parquet(path))
    # A node has no scheme, but the rules see only its host and path.
    by_rule = rule_for(F.col("host"), F.col("path"), rules)["verdict"]
    decided = _parsed(groups, F.concat(F.lit("://"), "node"), "component").select("component", by_rule.alias("by_rule"))
    decided = decided.groupBy("component").agg(F.min("by_rule").alias("alias_verdict"))  # allow sorts before block
    aliases = groups.join(decided.where("alias_verdict is not null"), "component").select(F.col("node").alias("address"), "alias_verdict")
    judged = _parsed(pages.select(F.col(key).alias("key"), F.col(url).alias("url")), F.col("url"), "key")
    judged = judged.withColumn("found", rule_for(F.col("host"), F.col("path"), rules)).join(aliases, "address", "left")
    return judged.select(
        F.col("key").alias(key), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "alias_verdict", F.lit("allow")).alias("verdict"),
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict for every page's URL, with the links that the pages themselves hold."""
    pages = tables.read(spark, folder, "pages")
    return judge_urls(pages, page_links(pages))
