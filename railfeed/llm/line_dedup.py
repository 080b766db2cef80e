"""Site-relative removal of boilerplate lines from web pages.

Pages are grouped by host.  A line is boilerplate on a host when the share of
the host's pages that hold it exceeds a ratio: menus, cookie notices and
footers go, while a sentence that happens to occur on many sites stays.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railfeed.llm.common import corpus_table, join_spread, saved, stored

_UNSEEN = r"(?is)<!--.*?-->|<(script|style|template|noscript)\b.*?</\1\s*>|<head\b.*?</head\s*>"
_BREAKS = (
    r"(?i)</?(p|div|li|ul|ol|dl|dt|dd|tr|table|h[1-6]|br|hr|nav|article|section|header|footer|main|aside"
    r"|form|pre|blockquote|figure|figcaption|title)\b[^>]*>"
)


def host_of(url: Column) -> Column:
    """Lower-case host of an address, without user name and port; null if it has none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.nullif(host, F.lit(""))


def without_entities(text: Column) -> Column:
    """``text`` with character references decoded; unknown and impossible ones stay as they are."""
    names = F.create_map(*[F.lit(x) for name, code in name2codepoint.items() for x in (name, code)])
    reference = "^&(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);"

    def code_of(name: Column) -> Column:
        return (
            F.when(F.lower(name).startswith("#x"), F.conv(F.substr(name, F.lit(3)), 16, 10).cast("int"))
            .when(name.startswith("#"), F.substr(name, F.lit(2)).cast("int"))
            .when(name != "", F.try_element_at(names, name))
        )

    def decoded(piece: Column) -> Column:
        def put(code: Column) -> Column:
            possible = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
            char = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
            return F.when(possible, F.concat(char, F.substr(piece, F.instr(piece, ";") + 1))).otherwise(piece)

        # arrays of one value, so that each step is worked out once
        return F.transform(F.transform(F.array(F.regexp_extract(piece, reference, 1)), code_of), put)[0]

    return F.array_join(F.transform(F.split(text, "(?=&)"), decoded), "")


def page_lines(html: Column) -> Column:
    """The lines a page shows, in order: one per block element, white space collapsed.

    Character references are decoded, and no-break spaces become plain ones.
    """
    seen = F.translate(F.regexp_replace(html, _UNSEEN, " "), "\r\n\t\f\v", "     ")
    plain = F.regexp_replace(F.regexp_replace(seen, _BREAKS, "\n"), "<[^>]*>", "")
    tidy = F.trim(F.regexp_replace(plain, " {2,}", " "), F.lit(" \n"))
    lines = F.transform(F.split(tidy, r" ?\n[ \n]*"), lambda x: F.when(
        x.contains("&"), F.trim(F.regexp_replace(without_entities(x), r"[ \t\r\n\xA0]+", " "))
    ).otherwise(x))
    return F.coalesce(F.filter(lines, lambda x: x != ""), F.array().cast("array<string>"))


def drop_site_boilerplate(
    pages: DataFrame,
    max_ratio: float = 0.2,
    min_pages: int = 3,
    host: str = "host",
    lines: str = "lines",
) -> DataFrame:
    """``pages`` with boilerplate taken out of ``lines`` and counted in ``n_removed``.

    A line goes if more than ``max_ratio`` of its host's pages hold it and at
    least ``min_pages`` do; letter case does not matter, and a line repeated
    within a page counts once.  On two pages alone, a menu can't be told from a
    page stored twice.  Rows without a host belong to no site and
    keep everything.  Repeated rows count as pages of their own.

    Per host, fewer than (lines per page / max_ratio) lines can exceed the
    ratio, so each host's list of boilerplate stays as short as its pages,
    whatever the number of pages; only that list meets the texts again, and
    the pages of a large host are dealt over many tasks for it.
    """
    pages = pages.drop("n_removed")
    key = lambda x: F.xxhash64(F.lower(x))
    site = pages.where(F.col(host).isNotNull()).select(
        F.col(host).alias("__host"),
        F.array_distinct(F.transform(lines, key)).alias("__keys"),
    )
    # The host's page total travels as one more line that every page holds.
    seen = saved(
        site.select("__host", F.explode(F.concat(F.array(F.lit(None).cast("long")), "__keys")).alias("__key"))
        .groupBy("__host", "__key").agg(F.count(F.lit(1)).alias("__n"))
    )
    totals = seen.where(F.col("__key").isNull()).select("__host", F.col("__n").alias("__pages"))
    often = (
        seen.where(F.col("__key").isNotNull() & (F.col("__n") >= min_pages))
        .join(totals, "__host")
        .where(F.col("__n") > F.col("__pages") * max_ratio)
        .groupBy("__host").agg(F.collect_list("__key").alias("__often"))
    )
    named = pages.withColumn("__host", F.col(host))
    joined = join_spread(named, often, "__host", totals.withColumnRenamed("__pages", "n"))
    none = F.array().cast("array<bigint>")
    kept = F.filter(lines, lambda x: ~F.array_contains(F.coalesce("__often", none), key(x)))
    return joined.select(
        *[kept.alias(c) if c == lines else F.col(f"`{c}`") for c in pages.columns],
        (F.size(lines) - F.size(kept)).cast("long").alias("n_removed"),
    )


def page_texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's visible lines as one text, less the boilerplate of its site."""
    # Lines are counted first and filtered later; stored, the markup is read only once.
    pages = stored(corpus_table(spark, folder, "pages").select(
        "page_id", host_of(F.col("url")).alias("host"), page_lines(F.col("html")).alias("lines")
    ))
    return drop_site_boilerplate(pages).select(
        "page_id",
        "host",
        F.size("lines").cast("long").alias("n_kept"),
        "n_removed",
        F.array_join("lines", "\n").alias("text"),
    )
