"""Benchmark passages in documents, found by embedding edit distance into Hamming distance.

A random walk over the words of a window repeats or advances at each step, by
a random bit of the word it stands on (Chakraborty, Goldenberg and Koucky,
2016).  Windows within a small edit distance then agree at most steps.  Each
repetition samples a few steps; windows that agree with a benchmark window at
all of them are candidates, and an exact edit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.tokens import Words, lower_ascii, mix, text_blocks, text_bytes, words

#: Sampled steps of each repetition.  Step 0 is in all of them: it rules out most windows before they walk.
LONG_SAMPLES = ((0, 2, 5, 8, 11), (0, 3, 4, 7, 10), (0, 1, 6, 9, 11))
#: Items of fewer than LONG_WORDS words have less room between their edits, so fewer and earlier steps are sampled.
SHORT_SAMPLES = ((0, 2, 5, 8), (0, 3, 4, 7), (0, 1, 3, 5), (0, 2, 4, 5))
SAMPLES = LONG_SAMPLES + SHORT_SAMPLES
LONG_WORDS = 16
STEPS = 12
#: A benchmark window begins at every so many words of a long item and at every word of a short one.
STRIDE = 4
#: Words that an item must have from a window's first on.
WINDOW_WORDS = 4
FILTER_BITS = 20
ITEMS_AT_ONCE = 20_000
ALIGNED_AT_ONCE = 2_048

MATCHES = "doc_id long, item_id long, distance long, item_words long"


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, edited: float = 0.2, min_words: int = 6) -> DataFrame:
    """Documents that hold a benchmark item with at most a share `edited` of its words changed.

    Returns doc_id, item_id, distance (word insertions, deletions and
    replacements against the best place in the document) and item_words, one
    row for each pair found.  Words are runs of letters, digits and non-ASCII
    characters with A-Z lower-cased, so punctuation and line breaks do not
    count.  At least nine in ten items with that many edits are found, whatever
    their length.  Items of fewer than `min_words` words are left out, for
    ordinary prose holds them too.  Null and empty texts match nothing; rows without an
    id and repeated rows are reported like any other.

    Documents are never shuffled.  The benchmark is sent to the tasks in
    blocks of at most ITEMS_AT_ONCE items, with a pass over the documents for
    each block.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    found = [_search(texts, items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k), edited, min_words) for k in range(max(1, blocks))]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame, edited: float = 0.2) -> DataFrame:
    """The documents that hold no benchmark item; rows without doc_id stay."""
    return docs.join(benchmark_matches(docs, benchmark, edited).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return benchmark_matches(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))


def _search(texts: DataFrame, items: DataFrame, edited: float, min_words: int) -> DataFrame:
    index = texts.sparkSession.sparkContext.broadcast(_index(items.toArrow(), edited, min_words))
    return texts.mapInArrow(lambda batches: _matches(batches, index.value), MATCHES)


@dataclass
class _Index:
    """Benchmark words item by item, and for each repetition the sorted keys of its windows with their places."""

    ids: pa.Array
    words: np.ndarray
    first: np.ndarray
    allowed: np.ndarray
    filters: list[list[np.ndarray]]
    keys: list[np.ndarray]
    places: list[np.ndarray]
    items: list[np.ndarray]


def _index(items: pa.Table, edited: float, min_words: int) -> _Index:
    items = items.combine_chunks()
    text = _plain_words(pa.chunked_array(items.column("text"), pa.string()).combine_chunks())
    sizes = np.diff(text.first)
    hashes, stops = text.hashes(), np.repeat(text.first[1:], sizes)
    item = np.repeat(np.arange(len(sizes)), sizes)
    offset = np.arange(len(hashes)) - text.first[item]
    begin = np.flatnonzero((stops - np.arange(len(hashes)) >= min(WINDOW_WORDS, min_words)) & (sizes[item] >= min_words))
    index = _Index(items.column("item_id").combine_chunks(), hashes, text.first, (sizes * edited).astype(np.int64), [], [], [], [])
    long = sizes[item[begin]] >= LONG_WORDS
    starts = begin[long & (offset[begin] % STRIDE == 0)], begin[~long]
    for repetition in range(len(SAMPLES)):
        filters: list[np.ndarray] = []
        at, keys = _walk(hashes, stops, starts[repetition >= len(LONG_SAMPLES)], repetition, filters, learn=True)
        order = np.argsort(keys)
        index.filters.append(filters)
        index.keys.append(keys[order])
        index.places.append(offset[at[order]])
        index.items.append(item[at[order]])
    return index


def _plain_words(column: pa.Array) -> Words:
    data, offsets = text_bytes(column)
    data = lower_ascii(data)
    data = np.where(((data - np.uint8(97)) < 26) | ((data - np.uint8(48)) < 10) | (data >= 128), data, np.uint8(32))
    return words(data, offsets)


def _walk(hashes: np.ndarray, stops: np.ndarray, begin: np.ndarray, repetition: int, filters: list[np.ndarray], learn: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Walk from every window start and return those still in the filters, with the key of their sampled words.

    `filters` has a bit table for each sampled step, of the keys that benchmark
    windows have there; with `learn` the tables are made.
    """
    at, place, keys = begin, begin, np.full(len(begin), repetition, np.uint64)
    for step in range(max(SAMPLES[repetition]) + 1):
        inside = place < stops[begin]
        word = np.where(inside, hashes[np.minimum(place, len(hashes) - 1)], 0) if len(hashes) else np.zeros(0, np.uint64)
        if step in SAMPLES[repetition]:
            keys = mix(keys ^ word)
            short = (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            if learn:
                table = np.zeros(1 << FILTER_BITS, bool)
                table[short] = True
                filters.append(table)
            else:
                live = np.flatnonzero(filters[SAMPLES[repetition].index(step)][short])
                at, begin, place, keys, word = at[live], begin[live], place[live], keys[live], word[live]
        place = place + ((word >> np.uint64(STEPS * (repetition % 4) + step)) & np.uint64(1)).astype(np.int64)
    return at, keys


def _matches(batches: Iterator[pa.RecordBatch], index: _Index) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches):
        text = _plain_words(batch.column("text"))
        hashes, sizes = text.hashes(), np.diff(text.first)
        stops = np.repeat(text.first[1:], sizes)
        row = np.repeat(np.arange(len(sizes)), sizes)
        found = []
        for repetition, keys in enumerate(index.keys):
            at, seen = _walk(hashes, stops, np.arange(len(hashes)), repetition, index.filters[repetition])
            low, high = np.searchsorted(keys, seen), np.searchsorted(keys, seen, side="right")
            entry = np.repeat(low - np.cumsum(high - low) + high - low, high - low)
            entry += np.arange(len(entry))
            at = np.repeat(at, high - low)
            found.append(np.stack([row[at], index.items[repetition][entry], at - index.places[repetition][entry]], axis=1))
        candidates = np.unique(np.concatenate(found), axis=0)
        best: dict[tuple[int, int], int] = {}
        for k in range(0, len(candidates), ALIGNED_AT_ONCE):
            part = candidates[k : k + ALIGNED_AT_ONCE]
            distance = _distances(hashes, text.first, part, index)
            for (r, item, _), d in zip(part[distance <= index.allowed[part[:, 1]]].tolist(), distance[distance <= index.allowed[part[:, 1]]].tolist()):
                best[r, item] = min(d, best.get((r, item), d))
        rows, item = (np.array([pair[k] for pair in best], np.int64) for k in (0, 1))
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id").take(pa.array(rows)),
                "item_id": index.ids.take(pa.array(item)),
                "distance": pa.array(list(best.values()), pa.int64()),
                "item_words": pa.array(np.diff(index.first)[item]),
            }
        )


def _distances(hashes: np.ndarray, first: np.ndarray, candidates: np.ndarray, index: _Index) -> np.ndarray:
    """Edit distance of each candidate's item to the best stretch of its document around the window."""
    row, item, start = candidates.T
    sizes, slack = np.diff(index.first)[item], index.allowed[item]
    width = int((sizes + 2 * slack).max())
    places = (start - slack)[:, None] + np.arange(width)
    inside = (places >= first[row][:, None]) & (places < np.minimum(first[row + 1], start + sizes + slack)[:, None])
    window = np.where(inside, hashes[np.clip(places, 0, len(hashes) - 1)], 0)
    shift = np.arange(width + 1, dtype=np.int32)
    costs, out = np.zeros((len(row), width + 1), np.int32), np.zeros(len(row), np.int64)
    for k in range(int(sizes.max())):
        word = index.words[np.minimum(index.first[item] + k, len(index.words) - 1)]
        replaced = costs[:, :-1] + (window != word[:, None])
        costs = costs + 1
        np.minimum(costs[:, 1:], replaced, out=costs[:, 1:])
        costs = np.minimum.accumulate(costs - shift, axis=1) + shift
        ended = sizes == k + 1
        out[ended] = costs[ended].min(axis=1)
    return out
