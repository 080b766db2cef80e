"""Quality rules for documents, with lines judged by how many others hold them.

Rules on a text alone (too short, too repetitive) come first.  Then normalised
lines are hashed and their distinct documents counted per host; lines above a
limit are template text, and a document with little else is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railfeed.llm.common import corpus_table, saved

_SYMBOLS = re.compile(r"[#*$%&|<>]")
_DIGITS = re.compile(rb"[0-9]+")

_MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "text_key long, line_keys array<long>, line_words array<int>"
)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def repeated_words(words: list, width: int = 5) -> int:
    """Words inside ``width``-word windows that occur at least twice, the first included."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    numbers: dict = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(numbers) == len(words):
        return 0
    # A window's number comes from the numbers of the shorter window before it
    # and of its last word; renumbering at each step keeps them exact.
    window = codes
    for k in range(1, width):
        window = np.unique(window[:-1] * len(numbers) + codes[k:], return_inverse=True)[1]
    again = np.flatnonzero(np.bincount(window)[window] > 1)
    if not len(again):
        return 0
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, again, 1)
    np.add.at(edge, again + width, -1)
    return int(np.count_nonzero(np.cumsum(edge)))


def measure_text(text: str | None) -> tuple:
    """The measures of one text, and its lines as (hash, words); null is empty."""
    data = (text or "").encode()
    # bytes.split() parts at exactly the six ASCII white-space characters
    words = data.split()
    seen, duplicates, keys, sizes = set(), 0, [], []
    for line in data.split(b"\n"):
        parts = line.split()
        if not parts:
            continue
        duplicates += line in seen
        seen.add(line)
        keys.append(_signed(xxhash.xxh64_intdigest(_DIGITS.sub(b"0", b" ".join(parts).lower()))))
        sizes.append(len(parts))
    chars = len(b"".join(words).decode())
    return (len(words), chars, len(_SYMBOLS.findall(text or "")), duplicates, repeated_words(words),
            _signed(xxhash.xxh64_intdigest(data)), keys, sizes)


def judge_documents(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 10,
    max_repeat_percent: int = 20,
    max_documents: int = 50,
    max_host_percent: float = 5.0,
    min_documents: int = 3,
    min_left_percent: int = 30,
) -> DataFrame:
    """Measures and verdict of every document (columns ``doc_id``, ``text``, ``host``).

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated five-word windows.  ``kept``:
    not failed, and at least ``min_left_percent`` of the words, and
    ``min_words``, are left without the host's template lines.  Those are held
    by more than ``max_host_percent`` of its documents, and ``min_documents`` at
    least, or by more than ``max_documents``, which is enough on a host of any size.

    Lines are compared in lower case, with white space collapsed and numbers
    alike.  Documents with equal texts count once, so copies of a good
    document do not turn it into template text.  Null texts are empty and
    fail; rows without a host form one.  Repeated rows are judged one by one.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in _MEASURES.split(", ")]
        for batch in batches:
            found = pd.DataFrame([measure_text(t) for t in batch["text"]], columns=names, index=batch.index)
            yield pd.concat([batch[["doc_id", "host"]], found], axis=1)

    measured = saved(
        docs.select("doc_id", F.col(host).cast("string").alias("host"), "text")
        .mapInPandas(measure, f"doc_id long, host string, {_MEASURES}")
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("host", F.coalesce(F.concat(F.lit("="), "host"), F.lit("null")))
    )
    lines = measured.select(
        "row", "host", "text_key", F.explode(F.arrays_zip("line_keys", "line_words")).alias("line")
    ).select("row", "host", "text_key", F.col("line.line_keys").alias("key"), F.col("line.line_words").alias("words"))
    totals = measured.select("host", "text_key").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("texts"))
    common = (
        lines.select("host", "key", "text_key").distinct()
        .groupBy("host", "key").agg(F.count(F.lit(1)).alias("holders"))
        .where(F.col("holders") >= min_documents)
        .join(totals, "host")
        .where(
            (F.col("holders") > max_documents) | (F.col("holders") * 100 > F.col("texts") * max_host_percent)
        )
        .select("host", "key")
    )
    lost = lines.join(common, ["host", "key"]).groupBy("row").agg(F.sum("words").alias("lost"))
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    return measured.join(lost, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (left >= min_words) & (100 * left >= min_left_percent * F.col("n_words"))).alias("kept"),
        F.coalesce("lost", F.lit(0)).cast("long").alias("n_template_words"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document, with its source as the host."""
    return judge_documents(corpus_table(spark, folder, "documents"))
