"""URL filtering: host and path rules, then a list of unwanted pages.

The list may be large.  A blocked Bloom filter of its canonical URLs (each URL
sets its bits inside one 64-bit block) picks the pages that may be listed; only
those go through the exact join that removes false positives.  The filter has
a fixed number of blocks, which bounds what is broadcast; a longer list
only sends more pages to the exact join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from ledgerloom.llm.bloom import split_by_filter

#: Query parameters that say where a visitor came from, not what the page is.
TRACKING = r"(utm_\w+|ref|fbclid|gclid)"


def host(url: Column) -> Column:
    """What follows ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://`` or for null."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for all addresses of a page.

    Drops the scheme, ``www.`` and ``m.``, default ports, the fragment, tracking
    parameters, and a final slash.
    """
    name = F.regexp_replace(F.regexp_replace(host(url), r"^(www|m)\.", ""), r":(80|443)$", "")
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, rf"(^|&){TRACKING}=[^&]*", ""), r"^&+|&+$", "")
    return F.concat(name, F.regexp_replace(path(url), r"/+$", ""), F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))


def matching_rule(host_name: Column, url_path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null where none does.

    A rule is a host, the start of a path, and a verdict.  It fits its host and
    all subdomains of it.
    """
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, prefix, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host_name == name) | host_name.endswith(f".{name}")) & url_path.startswith(prefix)
        fitting = F.when(fits, F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def listed(df: DataFrame, listing: DataFrame, url_col: str, listed_col: str) -> DataFrame:
    """``df`` (with a column of canonical URLs) and a boolean ``listed``: whether ``listing`` has the URL."""
    entries = listing.select(F.col(listed_col).alias("entry")).where("entry is not null").distinct()
    possible, clear = split_by_filter(df, url_col, entries, "entry")
    packed = possible.select(F.struct("*").alias("row"), F.col(url_col).alias("url"))
    hits = packed.join(entries, F.col("url") == F.col("entry"), "left").select("row.*", F.col("entry").isNotNull().alias("listed"))
    return clear.withColumn("listed", F.lit(False)).unionByName(hits)


def judge_urls(pages: DataFrame, listing: DataFrame, rules: Sequence[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: ``host``, ``path``, the ``rule`` that decided (else null), ``verdict`` and ``listed``.

    The longest fitting rule decides; without one, a page is blocked exactly
    when its canonical URL is that of an entry in ``listing`` (column ``url``).
    A null url, or one without ``://``, has an empty host and path, fits no
    rule and is allowed unless listed in the same form; null entries of the
    list match nothing.  Rows that repeat each get their verdict.
    """
    url = F.col("url")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    rows = rows.select("id", host(url).alias("host"), path(url).alias("path"), F.coalesce(F.nullif(canonical_url(url), F.lit("")), url).alias("canonical"))
    entries = listing.select(F.coalesce(F.nullif(canonical_url(url), F.lit("")), url).alias("canonical"))
    marked = listed(rows, entries, "canonical", "canonical").withColumn("decided", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce(F.col("decided.verdict"), F.when(F.col("listed"), "block").otherwise("allow"))
    return marked.select(F.col("id").alias(id_col), "host", "path", F.col("decided.rule").alias("rule"), verdict.alias("verdict"), "listed")
