"""Removal of passages that occur earlier in the corpus, by a compressed FM-index for each shard.

A passage is found by its windows of a fixed number of words.  Each window
has an anchor, the four-word run in it with the least hash, so equal windows
have equal anchors wherever they stand.  Neighbouring windows with one anchor
make a segment.  Segments whose anchor occurs once in the corpus hold no
repeated window and go no further.  The others are dealt to shards by anchor;
each shard builds an FM-index of its segments and streams them through it,
which gives each window the interval of all its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.llm.fm_index import FMIndex
from foldwise.llm.store import stored
from foldwise.llm.tokens import Words, run_hashes, text_blocks, text_bytes, words

ANCHOR_WORDS = 4
#: Bits of an ordering key that hold a place in the block; a text has fewer words than this counts.
PLACE_BITS = 30
#: An anchor with more different segments than this has its windows counted one by one.
LARGE_ANCHOR = 4096
SHARD_BYTES = 2_000_000

SEGMENTS = "anchor long, words binary, doc_id long, start long"


def remove_repeated_passages(docs: DataFrame, window: int = 50, keep_layout: bool = True) -> DataFrame:
    """Cut every word covered by a window of words that also starts earlier.

    Earlier means in a row with a smaller doc_id, or further up in the same
    text.  Windows are judged on the texts as given, not on what is left of
    them.  Returns all columns of ``docs`` with ``text`` cut, and n_words and
    n_removed (both replace columns of that name).  With keep_layout the rest
    of a text keeps its white space; without, its words are joined by single
    spaces.  A null text stays null and has no words; a text shorter than a
    window is never cut.  Rows that repeat a doc_id count as one document, and
    rows without one are left whole and take no part.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    anchors = stored(texts.mapInArrow(lambda b: _anchors(b, window), "doc_id long, anchors array<long>"), "anchors")
    each = anchors.select("doc_id", F.explode("anchors").alias("anchor"))
    # A table of its own, so that the join below reads two plain shuffles: Spark then splits the rows of a very common anchor.
    repeated = stored(each.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated")
    hits = stored(each.join(repeated, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("_anchors")), "hits")

    segments = texts.join(hits, "doc_id").mapInArrow(lambda b: _segments(b, window), SEGMENTS)
    first = _first_windows(segments, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("_first"))
    known = hits.join(first, "doc_id", "left").withColumnRenamed("doc_id", "_id")

    plain = docs.drop("n_words", "n_removed")
    counts = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    joined = plain.join(known, F.col("doc_id") == F.col("_id"), "left").drop("_id")
    return joined.mapInArrow(lambda b: _cut(b, window, keep_layout), T.StructType(plain.schema.fields + counts))


def deduplicated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without 20-word passages seen earlier, as counts and a digest."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    cut = remove_repeated_passages(docs, window=20, keep_layout=False)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def _first_windows(segments: DataFrame, window: int) -> DataFrame:
    """(doc_id, start, windows): runs of windows at their first occurrence in the corpus."""
    place = F.min(F.struct("doc_id", "start")).alias("place")
    different = stored(segments.groupBy("anchor", "words").agg(place).select("anchor", "words", "place.*"), "segments")
    large = different.groupBy("anchor").count().where(F.col("count") > LARGE_ANCHOR).select("anchor")
    shards = different.join(large, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    searched = shards.mapInArrow(lambda b: _search_shards(b, window), "doc_id long, start long, windows long")
    single = different.join(large, "anchor", "left_semi").mapInArrow(lambda b: _single_windows(b, window), SEGMENTS)
    counted = single.groupBy("words").agg(place).select("place.*", F.lit(1).cast("long").alias("windows"))
    return searched.union(counted)


@dataclass
class _Segments:
    """Segments of a block: row, anchor, first word in the block, first word in the row, number of windows."""

    row: np.ndarray
    anchor: np.ndarray
    word: np.ndarray
    start: np.ndarray
    windows: np.ndarray


def _find_segments(found: Words, window: int) -> _Segments:
    grams = run_hashes(found.hashes(), ANCHOR_WORDS)
    sizes = np.diff(found.first)
    counts = np.maximum(sizes - window + 1, 0)
    row = np.repeat(np.arange(len(sizes)), counts)
    start = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    word = found.first[row] + start
    if not len(word):
        return _Segments(*[np.zeros(0, np.int64)] * 5)
    low = np.uint64((1 << PLACE_BITS) - 1)
    least, width, span = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1, window - ANCHOR_WORDS + 1
    while width < span:
        step = min(width, span - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    place = (least[word] & low).astype(np.int64)
    new = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (row[1:] != row[:-1])))
    return _Segments(row[new], grams[place[new]].view(np.int64), word[new], start[new], np.diff(np.append(new, len(word))))


def _anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches):
        found = _find_segments(words(*text_bytes(batch.column("text"))), window)
        ends = np.searchsorted(found.row, np.arange(batch.num_rows + 1))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "anchors": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.anchor))})


def _single_spaced(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The same words with one space after each."""
    found = words(data, offsets)
    sizes = found.end - found.start + 1
    ends = np.cumsum(sizes)
    source = np.repeat(found.start - ends + sizes, sizes)
    spaced = np.append(data, np.uint8(32))[source + np.arange(len(source))]
    spaced[ends - 1] = 32
    return Words(spaced, ends - sizes, ends - 1, found.first)


def _covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` places lie in one of the spans."""
    change = np.bincount(starts, minlength=size + 1)[: size + 1] - np.bincount(ends, minlength=size + 1)[: size + 1]
    return np.cumsum(change)[:size] > 0


def _repeated(found: _Segments, lists: pa.Array) -> np.ndarray:
    """Which segments have an anchor that their row's list names."""
    out = np.zeros(len(found.row), bool)
    bounds = np.searchsorted(found.row, np.arange(len(lists) + 1))
    for row in np.flatnonzero(lists.is_valid().to_numpy(zero_copy_only=False)).tolist():
        a, b = bounds[row], bounds[row + 1]
        out[a:b] = np.isin(found.anchor[a:b], lists[row].values.to_numpy())
    return out


def _segments(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches):
        text = _single_spaced(*text_bytes(batch.column("text")))
        found = _find_segments(text, window)
        picked = np.flatnonzero(_repeated(found, batch.column("_anchors")))
        first = found.word[picked]
        data = text.data.tobytes()
        spans = zip(text.start[first].tolist(), text.end[first + found.windows[picked] + window - 2].tolist())
        yield pa.record_batch(
            {
                "anchor": pa.array(found.anchor[picked]),
                "words": pa.array([data[a:b] for a, b in spans], pa.binary()),
                "doc_id": batch.column("doc_id").take(pa.array(found.row[picked])),
                "start": pa.array(found.start[picked]),
            }
        )


def _search_shards(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Index and search a partition's segments, sorted by anchor, in shards that hold whole anchors."""
    held = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, new]) if held else new
        if held.nbytes > SHARD_BYTES:
            anchors = held.column("anchor").to_numpy()
            if whole := int(np.searchsorted(anchors, anchors[-1])):
                yield _first_in_shard(held.slice(0, whole), window)
                held = held.slice(whole)
    if held:
        yield _first_in_shard(held, window)


def _first_in_shard(shard: pa.Table, window: int) -> pa.RecordBatch:
    text = words(*text_bytes(shard.column("words").combine_chunks()))
    sizes = np.diff(text.first)
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    codes = np.zeros(len(text.start) + len(sizes), np.int64)
    is_word = np.ones(len(codes), bool)
    is_word[ends] = False
    codes[is_word] = np.unique(text.hashes(), return_inverse=True)[1] + 1

    index = FMIndex(codes, window)
    length, interval = index.matching_statistics(codes, starts, ends)
    ids = np.unique(shard.column("doc_id").to_numpy(), return_inverse=True)
    offset = np.arange(len(codes)) - np.repeat(starts, sizes + 1)
    place = (np.repeat(ids[1], sizes + 1) << 32) + np.repeat(shard.column("start").to_numpy(), sizes + 1) + offset
    earliest = np.minimum.reduceat(place[index.rows], index.starts)
    first = np.flatnonzero(length == window)
    first = np.sort(place[first[earliest[interval[first]] == place[first]]])
    run = np.flatnonzero(np.append(True, first[1:] != first[:-1] + 1)[: len(first)])
    return pa.record_batch(
        {
            "doc_id": pa.array(ids[0][first[run] >> 32]),
            "start": pa.array(first[run] & 0xFFFFFFFF),
            "windows": pa.array(np.diff(np.append(run, len(first)))),
        }
    )


def _single_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches, "words"):
        text = words(*text_bytes(batch.column("words")))
        counts = np.diff(text.first) - window + 1
        row = np.repeat(np.arange(len(counts)), counts)
        shift = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        first, data = text.first[row] + shift, text.data.tobytes()
        spans = zip(text.start[first].tolist(), text.end[first + window - 1].tolist())
        yield pa.record_batch(
            {
                "anchor": batch.column("anchor").take(pa.array(row)),
                "words": pa.array([data[a:b] for a, b in spans], pa.binary()),
                "doc_id": batch.column("doc_id").take(pa.array(row)),
                "start": pa.array(batch.column("start").to_numpy()[row] + shift),
            }
        )


def _cut(batches: Iterator[pa.RecordBatch], window: int, keep_layout: bool) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches):
        column = batch.column("text")
        raw = text_bytes(column)
        text = words(*raw) if keep_layout else _single_spaced(*raw)
        sizes = np.diff(text.first)
        removed = np.zeros(len(text.start), bool)
        if batch.column("_anchors").null_count < batch.num_rows:
            found = _find_segments(text, window)
            picked = _repeated(found, batch.column("_anchors"))
            begin = found.word[picked]
            cut = _covered(begin, begin + found.windows[picked], len(text.start))
            for row in np.flatnonzero(batch.column("_first").is_valid().to_numpy(zero_copy_only=False)).tolist():
                own = batch.column("_first")[row].values
                begin = text.first[row] + own.field("start").to_numpy()
                cut &= ~_covered(begin, begin + own.field("windows").to_numpy(), len(cut))
            begin = np.flatnonzero(cut)
            removed = _covered(begin, begin + window, len(cut))
        left = _text_without(text, removed, raw[1] if keep_layout else None)
        new = {name: batch.column(name) for name in batch.schema.names if name not in ("_anchors", "_first")}
        new["text"] = pa.array([None if gone else t for t, gone in zip(left, column.is_null().to_pylist())], pa.string())
        new["n_words"] = pa.array(sizes)
        new["n_removed"] = pa.array(np.diff(np.append(0, np.cumsum(removed))[text.first]))
        yield pa.record_batch(new)


def _text_without(text: Words, removed: np.ndarray, offsets: np.ndarray | None) -> list[str]:
    """Each text without its removed words and the white space after them; no offsets: texts are single-spaced."""
    spaced = offsets is None
    if spaced:
        offsets = np.append(text.start, len(text.data))[text.first]
    following = np.append(text.start[1:], len(text.data))[: len(text.start)]
    rows = np.flatnonzero(np.diff(text.first))
    following[text.first[rows + 1] - 1] = offsets[rows + 1]
    gone = np.flatnonzero(removed)
    keep = ~_covered(text.start[gone], following[gone], len(text.data))
    kept, ends = text.data[keep].tobytes(), np.append(0, np.cumsum(keep))[offsets]
    return [kept[a : max(a, b - spaced)].decode("utf-8", "replace") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
