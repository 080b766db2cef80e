"""Language identification that weighs a text against where it comes from.

For every text, byte-trigram models give a likelihood per language.  The
markup's declared language, the address suffix and the host's other documents
are further evidence.  How far each can be trusted is counted over the whole
table: declarations and suffixes by how often they agree with the texts, hosts
by a prior smoothed towards their domain and then towards the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railfeed.llm.common import corpus_table, join_spread, saved, type_of
from railfeed.llm.line_dedup import host_of

UNKNOWN = "und"
_CELLS = 1 << 16
# ASCII digits, punctuation and control characters tell nothing about language.
_SILENT = bytes(c for c in range(128) if not chr(c).isalpha() and c != 32)


def _codes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Cells of the text's byte trigrams, and its bytes; letter case is ignored."""
    letters = np.frombuffer(text.lower().replace("\n", " ").encode().translate(None, _SILENT), np.uint8)
    x = letters.astype(np.uint32)
    return ((x[:-2] * 7919 + x[1:-1] * 263 + x[2:]) * np.uint32(40503) >> np.uint32(5)) % _CELLS, letters


@dataclass(frozen=True)
class TextModel:
    """Log probability of each trigram cell per language, and of each byte in any."""

    languages: tuple[str, ...]
    cells: np.ndarray  # (cells, languages)
    byte: np.ndarray  # (256,)

    def score(self, text: str | None) -> list[float]:
        """Log likelihood per language and, last, in none of them.

        That is as bytes in no order, or as any trigrams at all, which is what
        fits a script that no language of the model is written in.
        """
        cells, letters = _codes(text or "")
        if not len(cells):
            return [0.0] * (len(self.languages) + 1)
        known = np.zeros(len(self.languages))
        for a in range(0, len(cells), 1 << 16):  # bounded memory for very long texts
            known += self.cells[cells[a:a + (1 << 16)]].sum(axis=0, dtype=np.float64)
        chance = self.byte[letters].astype(np.float64)
        unordered = float((chance[:-2] + chance[1:-1] + chance[2:]).sum())
        return [*known.tolist(), max(unordered, -len(cells) * float(np.log(_CELLS)))]


def primary_language(tag: Column) -> Column:
    """The language of a declared tag, without region and script; null for ``und`` and empty tags."""
    plain = F.regexp_extract(F.lower(tag), r"^\s*([^\s_-]+)", 1)
    return F.when(~plain.isin("", UNKNOWN), plain)


def fit_text_model(
    docs: DataFrame, sample_texts: int = 1000, min_texts: int = 5, max_languages: int = 250
) -> TextModel:
    """Trigram models from about ``sample_texts`` texts of every ``declared`` language.

    Each language is sampled by itself, by a hash over all its texts, so its
    share of the table doesn't matter.  Copies of a text count once.  Languages
    with fewer than ``min_texts`` different texts are left out, as their models
    would be too coarse.  A model takes 256 KB per language, so only the
    ``max_languages`` with the most texts get one: pages declare anything.
    """
    labelled = docs.select(
        primary_language(F.col("declared")).alias("declared"), "text", F.xxhash64("text", F.lit(5)).alias("hash")
    ).where(F.col("declared").isNotNull() & F.col("text").isNotNull())
    sizes = (
        labelled.groupBy("declared")
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("hash").alias("texts"))
        .where(F.col("rows") >= min_texts)
        .orderBy(F.desc("texts"), "declared")
        .limit(max_languages)
    )
    drawn = (
        labelled.join(F.broadcast(sizes), "declared")
        .where(F.pmod("hash", F.lit(1 << 30)) * F.col("texts") < F.lit(sample_texts << 30))
        .dropDuplicates(["declared", "hash"])
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, list] = {}
        for batch in batches:
            for tag, text in zip(batch["declared"], batch["text"], strict=True):
                cells, letters = _codes(text)
                sums = found.setdefault(tag, [0, np.zeros(_CELLS, np.int64), np.zeros(256, np.int64)])
                sums[0] += 1
                sums[1] += np.bincount(cells, minlength=_CELLS)
                sums[2] += np.bincount(letters, minlength=256)
        for tag, (n, c, b) in found.items():
            yield pd.DataFrame([(tag, n, c.tobytes(), b.tobytes())], columns=["tag", "n", "cells", "bytes"])

    sums: dict[str, list] = {}
    few = drawn.select("declared", "text").repartition(4)
    for r in few.mapInPandas(count, "tag string, n long, cells binary, bytes binary").toLocalIterator():
        own = sums.setdefault(r.tag, [0, 0, 0])
        own[0] += r.n
        own[1] = own[1] + np.frombuffer(r.cells, np.int64)
        own[2] = own[2] + np.frombuffer(r.bytes, np.int64)
    tags = tuple(sorted(t for t, s in sums.items() if s[0] >= min_texts))
    cells = [np.log((sums[t][1] + 0.05) / (sums[t][1].sum() + 0.05 * _CELLS)) for t in tags]
    letters = reduce(np.add, (s[2] for s in sums.values()), np.zeros(256, np.int64))
    return TextModel(
        tags,
        np.stack(cells, axis=1).astype(np.float32) if tags else np.zeros((_CELLS, 0), np.float32),
        np.log((letters + 0.5) / (letters.sum() + 128)).astype(np.float32),
    )


def address_suffix(host: Column) -> Column:
    """Last label of a host name; null for names without a dot and for numbers."""
    return F.nullif(F.regexp_extract(host, r"\.([a-z][a-z0-9-]*)$", 1), F.lit(""))


def address_domain(host: Column) -> Column:
    """The last two labels of a host name, or the name itself."""
    return F.coalesce(F.nullif(F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1), F.lit("")), host)


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    key: str = "doc_id",
    text_weight: float = 0.25,
    prior_rows: float = 20.0,
    min_probability: float = 0.5,
) -> DataFrame:
    """Language of every row of ``docs`` (columns ``key``, ``text``, ``declared``, ``host``).

    Returns ``key``, ``language``, ``probability``, ``text_language`` (by the
    text alone) and ``accepted``.  Trigrams overlap, so their log likelihood
    counts by ``text_weight``.  Hosts and domains count as if ``prior_rows``
    more rows followed the level above.

    Texts that fit no language better than bytes in random order, or that are
    in a script unknown to the model, are ``und`` and not accepted, unless they
    declare a language that has no model: nothing speaks against it, so it is
    accepted, with a null probability.  Null texts and texts without letters
    are never accepted.  A missing declaration, suffix or host is no evidence.
    Repeated rows are judged one by one.
    """
    names = [*model.languages, UNKNOWN]
    spark = docs.sparkSession
    # 256 KB per language; plain values, so that tasks can read them without this package
    shared = spark.sparkContext.broadcast((model.languages, model.cells, model.byte))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = TextModel(*shared.value)
        for batch in batches:
            out = batch.drop(columns="text")
            out["fit"] = [model.score(t) for t in batch["text"]]
            yield out

    host = F.lower(F.col("host"))
    scored = saved(
        docs.select(
            key, primary_language(F.col("declared")).alias("declared"), address_suffix(host).alias("suffix"),
            address_domain(host).alias("domain"), host.alias("host"), "text",
        ).mapInPandas(
            score, f"{key} {type_of(docs, key)}, declared string, suffix string, domain string, host string, fit array<double>"
        ).withColumn("best", F.array_position("fit", F.array_max("fit")).cast("int") - 1)
    )
    n = len(names)
    hits = [F.count_if(F.col("best") == i).cast("double") for i in range(n)]
    overall = scored.agg(*[h.alias(f"n{i}") for i, h in enumerate(hits)]).first()
    rows = max(sum(overall), 1.0)
    share = F.array(*[F.lit((c + 1.0) / (rows + n)) for c in overall])

    def tally(*by: str) -> DataFrame:
        return scored.where(F.col(by[0]).isNotNull()).groupBy(*by).agg(F.array(*hits).alias("hits"))

    def smoothed(counts: Column, prior: Column) -> Column:
        size = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
        return F.transform(
            F.arrays_zip(counts.alias("c"), prior.alias("p")),
            lambda x: (x["c"] + prior_rows * x["p"]) / (size + prior_rows),
        )

    domains = tally("domain").select("domain", smoothed(F.col("hits"), share).alias("domain_prior"))
    hosts = (
        tally("host", "domain").join(domains, "domain")
        .select("host", smoothed(F.col("hits"), F.col("domain_prior")).alias("prior"))
    )

    def evidence(column: str) -> DataFrame:
        """How much likelier each language makes this value: P(language | value) / P(language)."""
        return tally(column).select(
            column,
            F.transform(
                F.arrays_zip(smoothed(F.col("hits"), share).alias("a"), share.alias("b")), lambda x: x["a"] / x["b"]
            ).alias(f"{column}_says"),
        )

    nothing = F.array(*[F.lit(1.0)] * n)
    joined = (
        join_spread(scored, hosts, "host", scored.groupBy("host").agg(F.count(F.lit(1)).alias("n")))
        .join(evidence("declared"), "declared", "left")
        .join(evidence("suffix"), "suffix", "left")
    )
    logs = F.transform(
        F.arrays_zip(
            F.col("fit").alias("t"), F.coalesce("prior", share).alias("h"),
            F.coalesce("declared_says", nothing).alias("d"), F.coalesce("suffix_says", nothing).alias("s"),
        ),
        lambda x: x["t"] * text_weight + F.log(x["h"]) + F.log(x["d"]) + F.log(x["s"]),
    )
    top = F.array_max("logs")
    total = F.aggregate(F.transform("logs", lambda x: F.exp(x - top)), F.lit(0.0), lambda a, x: a + x)
    silent = F.forall("fit", lambda x: x == 0.0)
    label = lambda place: F.element_at(F.array(*map(F.lit, names)), place.cast("int"))
    # a language tag that no model could contradict
    untested = F.col("declared").rlike("^[a-z]{2,3}$") & ~F.col("declared").isin(*model.languages)
    judged = joined.select(key, "fit", "best", logs.alias("logs"), F.when(untested, F.col("declared")).alias("untested")).select(
        key,
        F.when(silent, UNKNOWN).otherwise(label(F.array_position("logs", top))).alias("language"),
        F.when(silent, 0.0).otherwise(1.0 / total).alias("probability"),
        F.when(silent, UNKNOWN).otherwise(label(F.col("best") + 1)).alias("text_language"),
        F.when(~silent, F.col("untested")).alias("untested"),
    )
    trusted = (F.col("language") == UNKNOWN) & F.col("untested").isNotNull()
    return judged.select(
        key,
        F.when(trusted, F.col("untested")).otherwise(F.col("language")).alias("language"),
        F.when(~trusted, F.col("probability")).alias("probability"),
        "text_language",
        (trusted | ((F.col("language") != UNKNOWN) & (F.col("probability") >= min_probability))).alias("accepted"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; its source stands for the host."""
    docs = corpus_table(spark, folder, "documents").select(
        "doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host")
    )
    return identify_languages(docs, fit_text_model(docs))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page, from its text, markup and address."""
    plain = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    declared = F.regexp_extract("html", r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]+)""", 1)
    docs = corpus_table(spark, folder, "pages").select(
        "page_id", plain.alias("text"), F.nullif(declared, F.lit("")).alias("declared"),
        host_of(F.col("url")).alias("host"),
    )
    return identify_languages(docs, fit_text_model(docs), key="page_id")
