"""Benchmark passages in a corpus, found by meaning first and by wording last.

The corpus is cut into passages, weighted by TF-IDF, and a randomised singular
value decomposition of them all gives a small latent space.  Windows of every
document close to a benchmark item there, that have enough of its words in
any order, are candidates.  A candidate is
a leak if the longest common subsequence of words covers enough of the item,
and of its answer, so paraphrases with words changed or added are found too.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railfeed.llm.common import corpus_table, stored, type_of

_CELLS = 1 << 13  # terms are hashed to so many dimensions
_PASSAGE = 64  # words of a passage in the decomposition
_STEP = 3  # windows start at every third word at most
_AT_ONCE = 1 << 14  # words searched in one step
_SLICE = 1 << 16  # numbers of a vector that are summed together
_GROUP = 256  # benchmark items compared in one step
_CODES = 1 << 18  # words are looked up in the items' vocabulary by so many of their hashes
_LONG = 32  # words of so many bytes or more are hashed one by one
_BLANK = 2
_EDGE = 1  # punctuation around words
_KINDS = bytes(_BLANK if k in b" \t\n\r\v\f" else _EDGE if k in b".,;:!?\"'()[]" else 0 for k in range(256))
_CRC = np.array([zlib.crc32(bytes([k ^ 0xFF])) ^ 0xFF000000 for k in range(256)], np.uint32)


def term_ids(texts: Iterable[str | None]) -> list[np.ndarray]:
    """CRC-32 of every word of each text, without letter case and surrounding punctuation.

    All words are hashed together, a byte of each at a time; only long ones
    are hashed by themselves.
    """
    encoded = [(text or "").lower().encode() for text in texts]
    data = b" ".join([*encoded, b""])
    raw = np.frombuffer(data, np.uint8)
    kinds = np.frombuffer(data.translate(_KINDS), np.uint8)
    edges = np.flatnonzero(np.diff(kinds == _BLANK, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    texts_end = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in encoded]))

    marked = np.flatnonzero(kinds.take(starts) | kinds.take(ends - 1))
    letters = np.flatnonzero(kinds == 0)
    first, last = (np.searchsorted(letters, side.take(marked)) for side in (starts, ends))
    some = last > first  # words of nothing but punctuation stay as they are
    starts[marked[some]] = letters[first[some]]
    ends[marked[some]] = letters[last[some] - 1] + 1

    sizes = np.minimum(ends - starts, _LONG).astype(np.uint8)
    order = np.argsort(sizes, kind="stable")[::-1]
    longer = len(sizes) - np.cumsum(np.bincount(sizes, minlength=_LONG + 1))  # words of over k bytes
    at, codes = starts[order], np.full(len(order), 0xFFFFFFFF, np.uint32)
    for k, n in enumerate(longer[:_LONG].tolist()):
        codes[:n] = _CRC.take((codes[:n] ^ raw.take(at[:n] + k)) & 0xFF) ^ (codes[:n] >> 8)
    terms = np.empty_like(codes)
    terms[order] = ~codes
    for k in order[:longer[_LONG - 1]].tolist():
        terms[k] = zlib.crc32(data[starts[k]:ends[k]])
    return np.split(terms, texts_end[:-1]) if encoded else []


def common_words(item: list[int], window: list[int]) -> int:
    """Length of the longest common subsequence, a machine word of the item at a time."""
    places: dict[int, int] = {}
    for k, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << k
    every = (1 << len(item)) - 1
    free = every
    for at in filter(None, map(places.get, window)):
        hit = free & at
        free = ((free + hit) | (free - hit)) & every
    return len(item) - free.bit_count()


def latent_space(tokens: DataFrame, rank: int, seed: int = 11) -> np.ndarray:
    """(cells, rank): the direction of every term in whitened latent coordinates.

    All terms count alike in a window: by their lengths, a few rare words next
    to a passage would outweigh the passage.

    One pass over all passages counts in how many of them each cell occurs.
    Another multiplies their matrix and its transpose with a random matrix.
    From that product the leading right singular vectors and values follow on
    the driver, which holds matrices of fixed size only.
    """
    def frequencies(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count, passages = np.zeros(_CELLS + 1, np.int64), 0
        for part in parts:
            for cells in _passages(part["terms"]):
                cells = np.sort(cells.astype(np.uint16), axis=1)
                count += np.bincount(cells[:, 0], minlength=_CELLS + 1)
                count += np.bincount(cells[:, 1:][cells[:, 1:] != cells[:, :-1]], minlength=_CELLS + 1)
                passages += len(cells)
        yield _partial(np.append(count[:_CELLS], passages).astype(np.float64))

    counts = _summed(tokens.mapInPandas(frequencies, _PARTIAL), _CELLS + 1)
    idf = np.log((counts[-1] + 1) / (counts[:-1] + 1)).astype(np.float32)
    probe = np.random.default_rng(seed).standard_normal((_CELLS, rank + 8)).astype(np.float32)

    def product(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, weighted = np.zeros(probe.shape[::-1]), np.vstack([probe * idf[:, None], np.zeros_like(probe[:1])])
        for part in parts:
            for cells in _passages(part["terms"]):
                places = cells.T  # word by word, so that only few rows are held at a time
                passages = [weighted.take(places[:, a:a + 32], axis=0).sum(axis=0) for a in range(0, len(cells), 32)]
                passages, flat = np.concatenate(passages).T.astype(np.float64), places.ravel()
                for k, row in enumerate(passages):  # adds each passage to the cells that it has
                    total[k] += np.bincount(flat, np.tile(row, _PASSAGE), _CELLS + 1)[:_CELLS]
        total = total.T
        yield _partial((total * idf[:, None]).ravel())

    image = _summed(tokens.mapInPandas(product, _PARTIAL), probe.size).reshape(probe.shape)
    core = probe.T.astype(np.float64) @ image
    core = (core + core.T) / 2
    values, vectors = np.linalg.eigh(core)
    solid = values > values.max(initial=0) * 1e-9
    if not solid.any():
        return np.zeros((_CELLS, rank), np.float32)
    left, scale, _ = np.linalg.svd(image @ (vectors[:, solid] / np.sqrt(values[solid])), full_matrices=False)
    terms = left[:, :rank] / np.maximum(scale[:rank], scale[0] * 1e-6) * idf[:, None]
    length = np.linalg.norm(terms, axis=1, keepdims=True)
    return np.divide(terms, length, out=np.zeros_like(terms), where=length > 0).astype(np.float32)


def _passages(texts: pd.Series, at_once: int = 1024) -> Iterator[np.ndarray]:
    """Cells of the texts' passages, one a row, filled up with the unused cell ``_CELLS``."""
    rows: list[np.ndarray] = []
    held = 0
    for data in texts:
        cells = np.frombuffer(data, np.uint32) % _CELLS
        filled = np.full(-(-len(cells) // _PASSAGE) * _PASSAGE, _CELLS)
        filled[:len(cells)] = cells
        rows.append(filled.reshape(-1, _PASSAGE))
        held += len(rows[-1])
        if held >= at_once:
            yield from np.array_split(np.concatenate(rows), held // at_once)
            rows, held = [], 0
    if held:
        yield np.concatenate(rows)


_PARTIAL = "task long, slice int, values binary"


def _partial(values: np.ndarray) -> pd.DataFrame:
    """One task's vector, in slices that are summed apart from each other."""
    slices = [values[a:a + _SLICE].tobytes() for a in range(0, len(values), _SLICE)]
    return pd.DataFrame({"task": TaskContext.get().partitionId(), "slice": range(len(slices)), "values": slices})


def _summed(partials: DataFrame, size: int) -> np.ndarray:
    """Sum of one vector per task, in two steps of bounded groups."""
    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(map(np.frombuffer, group["values"]))
        return pd.DataFrame({"task": group["task"].iloc[:1] // 64, "slice": group["slice"].iloc[:1], "values": [total.tobytes()]})

    for _ in range(2):
        partials = partials.groupBy(F.expr("task div 64"), "slice").applyInPandas(add, _PARTIAL)
    total = np.zeros(size)
    for row in partials.toLocalIterator():
        values = np.frombuffer(row["values"])
        total[row["slice"] * _SLICE:][:len(values)] += values
    return total


@dataclass(frozen=True)
class Items:
    """A block of benchmark items of about the same length."""

    width: int  # words of the windows they are compared with
    ids: list[int]
    words: list[list[int]]
    answers: list[list[int]]
    vectors: np.ndarray
    codes: np.ndarray  # (_CODES + 1,): row of ``holds`` for a word's hash; the last is for unused places
    holds: np.ndarray  # (codes, items): 1 where the item has a word with the code; small blocks share one
    first: int  # column of the block's first item there


def _prepared(rows: list, space: np.ndarray, min_words: int) -> list[Items]:
    classes: dict[int, list] = {}
    texts, answers = (term_ids(row[name] for row in rows) for name in ("text", "answer"))
    for row, words, answer in zip(rows, texts, answers, strict=True):
        if len(words) < min_words:
            continue
        if not row["answer"]:
            answer = words[-max(3, len(words) // 4):]
        size = int(np.ceil(np.log(len(words)) / np.log(1.25)))
        classes.setdefault(size, []).append((row["item_id"], words, answer))
    groups = [(size, found[k:k + _GROUP]) for size, found in classes.items() for k in range(0, len(found), _GROUP)]
    out, sharing = [], []
    for k, group in enumerate(groups):
        sharing.append(group)
        if k + 1 == len(groups) or sum(len(found) for _, found in [*sharing, groups[k + 1]]) > _GROUP:
            out += _blocks(sharing, space)
            sharing = []
    return out


def _blocks(groups: list[tuple[int, list]], space: np.ndarray) -> Iterator[Items]:
    """One block for each group (length class, items), with one table of words for all."""
    every = [words for _, found in groups for _, words, _ in found]
    known = np.unique(np.concatenate(every) % _CODES)
    codes = np.zeros(_CODES + 1, np.int32)
    codes[known] = np.arange(1, len(known) + 1)
    widths = [int(1.25 ** size) + 1 for size, _ in groups]
    # the words of a window with its margins are counted in the smallest type that holds them
    holds = np.zeros((len(known) + 1, len(every)), np.uint8 if 2 * max(widths) < 250 else np.uint16)
    for k, words in enumerate(every):
        holds[codes[words % _CODES], k] = 1
    first = 0
    for width, (_, found) in zip(widths, groups, strict=True):
        vectors = np.stack([space[w % _CELLS].sum(axis=0) for _, w, _ in found])
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9
        yield Items(width, [i for i, _, _ in found], [w.tolist() for _, w, _ in found],
                    [a.tolist() for _, _, a in found], vectors, codes, holds, first)
        first += len(found)


def _leaks(texts: list[np.ndarray], items: list[Items], space: np.ndarray, limits: tuple) -> list[dict]:
    """Items found in each text: id -> (cosine, share of the item's words, first word).

    Short texts are searched together and long ones in overlapping parts, so
    that every step of the search has about ``_AT_ONCE`` words.
    """
    found: list[dict] = [{} for _ in texts]
    lap = max(i.width for i in items) * 2
    parts, size = [], 0
    for text, words in zip(found, texts, strict=True):
        for offset in range(0, len(words), _AT_ONCE):
            parts.append((text, offset, words[offset:offset + _AT_ONCE + lap]))
            size += len(parts[-1][2])
            if size >= _AT_ONCE:
                _search(parts, items, space, limits)
                parts, size = [], 0
    if parts:
        _search(parts, items, space, limits)
    return found


def _sums_before(rows: np.ndarray, block: int = 32) -> np.ndarray:
    """Row k is the sum of the first k rows, added up in all blocks at once.

    Whole numbers may run over; differences of sums are right all the same.
    """
    n, width = rows.shape
    sums = np.zeros((-(-(n + 1) // block), block, width), rows.dtype)
    sums.reshape(-1, width)[1:n + 1] = rows
    for k in range(1, block):
        sums[:, k] += sums[:, k - 1]
    sums[1:] += np.cumsum(sums[:-1, -1], axis=0, dtype=rows.dtype)[:, None]
    return sums.reshape(-1, width)[:n + 1]


def _steps_before(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Row k is the sum of the table's rows for the places of the first k steps."""
    total = table.take(places[::_STEP], axis=0)
    for k in range(1, _STEP):
        total += table.take(places[k::_STEP], axis=0)
    return _sums_before(total)


def _search(parts: list[tuple[dict, int, np.ndarray]], items: list[Items], space: np.ndarray, limits: tuple) -> None:
    """Add the items found in parts of texts (found so far, offset, words) to what was found."""
    min_cosine, min_share, min_answer = limits
    steps = np.array([len(words) // _STEP + 1 for _, _, words in parts])
    ends = np.cumsum(steps)
    firsts = ends - steps
    cells = np.full(ends[-1] * _STEP, _CELLS)
    terms = np.full(len(cells), _CODES)
    for first, (_, _, words) in zip(firsts * _STEP, parts, strict=True):
        cells[first:first + len(words)] = words % _CELLS
        terms[first:first + len(words)] = words % _CODES
    sums, holds = _steps_before(space, cells), None
    for group in items:
        width, hop = -(-group.width // _STEP), max(1, group.width // 5 // _STEP)
        counts = -(-np.maximum(steps - width // 2, 1) // hop)
        owner = np.repeat(np.arange(len(parts)), counts)
        starts = (np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]) * hop
        here = starts + firsts[owner]
        stops = np.minimum(here + width, ends[owner])
        norm, closeness = np.empty(len(here), space.dtype), np.empty((len(here), len(group.ids)), space.dtype)
        for a in range(0, len(here), 512):  # few enough windows to stay in the cache
            some = slice(a, a + 512)
            windows = sums.take(stops[some], axis=0)
            windows -= sums.take(here[some], axis=0)
            norm[some] = np.sqrt(np.einsum("ij,ij->i", windows, windows)) + 1e-9
            closeness[some] = windows @ group.vectors.T
        # no subsequence is longer than the number of words in common
        if group.holds is not holds:
            holds = group.holds
            every = _steps_before(holds, group.codes.take(terms))
        common = np.ascontiguousarray(every[:, group.first:group.first + len(group.ids)])
        lap = group.width // 5
        shared = common.take(np.minimum(here - (-(group.width + lap) // _STEP), ends[owner]), axis=0)
        shared -= common.take(np.maximum(here - (-(-lap // _STEP)), firsts[owner]), axis=0)
        needed = np.ceil([min_share * len(words) - 1e-3 for words in group.words]).astype(shared.dtype)
        near = np.flatnonzero(shared >= needed)
        near = near[closeness.ravel()[near] >= min_cosine * norm[near // len(group.ids)]]
        for w, i in zip(*np.divmod(near, len(group.ids)), strict=True):
            found, offset, words = parts[owner[w]]
            start = int(starts[w]) * _STEP
            a = max(0, start - lap)
            window = words[a:start + group.width + lap].tolist()
            item, answer = group.words[i], group.answers[i]
            if sum(map(set(window).__contains__, item)) < min_share * len(item):
                continue
            share = common_words(item, window) / len(item)
            if share >= min_share and common_words(answer, window) >= min_answer * len(answer):
                best = found.get(group.ids[i])
                if best is None or share > best[1]:
                    found[group.ids[i]] = (float(closeness[w, i] / norm[w]), share, offset + a)


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rank: int = 96,
    min_cosine: float = 0.4,
    min_share: float = 0.7,
    min_answer: float = 0.6,
    min_words: int = 6,
    items_at_once: int = 5000,
) -> DataFrame:
    """Pairs (doc_id, item_id) where the document holds the benchmark item.

    ``docs`` has doc_id and text; ``benchmark`` has item_id, text and perhaps
    ``answer`` (else an item's closing quarter counts as its answer).  With the
    pair come ``cosine``, ``share`` (of the item's words found in order) and
    ``first_word`` (where the window begins).

    Every window of every text is compared with every item, items in blocks of
    ``items_at_once``, which is all that is sent to the tasks at a time.  Items
    under ``min_words`` words can't be told from chance and are left out; so
    are null texts.  Repeated rows give repeated pairs.
    """
    kind = type_of(docs, "doc_id")

    def doc_ids(ids: pd.Series) -> pd.Series:
        return ids if kind == "string" else ids.astype("Int64")

    def tokenize(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            terms = [ids.tobytes() for a in range(0, len(part), 64) for ids in term_ids(part["text"].iloc[a:a + 64])]
            yield pd.DataFrame({"doc_id": doc_ids(part["doc_id"]), "terms": terms})

    tokens = stored(docs.select("doc_id", "text").mapInPandas(tokenize, f"doc_id {kind}, terms binary"))
    # the last row is for the unused cell that fills up texts
    space = latent_space(tokens, rank)  # a small corpus may have fewer dimensions
    space = np.vstack([space, np.zeros_like(space[:1])])
    limits = (min_cosine, min_share, min_answer)
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.select("item_id", "text", answer.alias("answer")).toLocalIterator()
    schema = f"doc_id {kind}, item_id long, cosine double, share double, first_word long"
    leaks = docs.sparkSession.createDataFrame([], schema)
    while block := list(islice(rows, items_at_once)):
        items = _prepared(block, space, min_words)
        if not items:
            continue
        # plain values, so that tasks can read them without this package
        shared = docs.sparkSession.sparkContext.broadcast(([tuple(vars(i).values()) for i in items], space))

        def search(parts: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            plain, space = shared.value
            items = [Items(*values) for values in plain]
            for part in parts:
                texts = [np.frombuffer(data, np.uint32) for data in part["terms"]]
                found = [
                    (doc, item, *facts)
                    for doc, leaks in zip(part["doc_id"], _leaks(texts, items, space, limits), strict=True)
                    for item, facts in leaks.items()
                ]
                out = pd.DataFrame(found, columns=["doc_id", "item_id", "cosine", "share", "first_word"])
                yield out.assign(doc_id=doc_ids(out["doc_id"]), item_id=out["item_id"].astype("Int64"))

        leaks = leaks.unionByName(tokens.mapInPandas(search, schema))
    return leaks


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage."""
    return benchmark_leaks(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
