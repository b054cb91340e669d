"""Phrases whose words occur together far more often than apart.

A first pass counts words and pairs of neighbours.  A second one takes a
pointer to each place where a frequent pair begins, with the words that may
follow in a phrase.  These pointers are routed by their leading words, so that
all places of a phrase lie side by side, and each part is sorted by multikey
three-way quicksort.  The sizes of its partitions of equal beginnings are the
phrases' counts, and partitions too small to hold a frequent phrase are
abandoned unsorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.store import stored
from foldwise.llm.tokens import gather, lower_ascii, mix, text_blocks, text_bytes, words

#: Bytes that end a piece of text; no phrase goes beyond them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
BLOCK_BYTES = 1 << 21
#: Bits of the table of frequent pairs that every task gets.  A fuller table lets more rare pairs pass; they are counted, and dropped later.
PAIR_BITS = 26
#: Pointers that one part sorts, about.
PART_ROWS = 1 << 20
#: Parts of a language that are ranked by themselves first.
RANKED_APART = 64
SCORE = 2_000_000

_PLACE = np.uint64((1 << PAIR_BITS) - 1)
_NEXT = np.uint64(0x9E3779B97F4A7C15)
_END = np.iinfo(np.int64).min


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The `top` phrases of 2 to `longest` words in each language of ``docs`` (lang, text; other columns are ignored).

    Texts are lower-cased (A-Z) and end pieces at . , ; : ! ? and line breaks;
    words are parted by spaces and tabs.  A phrase counts with `least`
    occurrences or more.  Its score compares them with those of its two parts,
    at the cut where they fit together worst.  A phrase is dropped when a
    longer one holds `covered` percent of its occurrences.  Equal scores are
    ordered by count, then by the phrase's bytes.  Repeated rows count each
    time, a null language is ``und``, null and empty texts have no words, and
    an empty table gives no rows.  Words are told apart by 64-bit hashes.

    Returns lang, rank, phrase, a (its count), l and r (the counts of its
    parts), n (all words of the language) and score.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = texts.mapInArrow(_words_and_pairs, "key long, lang string, word string, n long")
    known = stored(counted.groupBy("key", "lang", "word").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("key").isNull()), "phrases")
    vocabulary = known.where("word is not null")

    pairs = texts.sparkSession.sparkContext.broadcast(_pair_table(known.where("key is not null and word is null")))
    places = stored(texts.mapInArrow(lambda b: _places(b, pairs.value, longest), "words array<long>, n long"), "phrases")
    parts = places.count() // PART_ROWS + 1
    found = places.repartitionByRange(parts, "words").mapInArrow(lambda b: _frequent(b, least, longest), "words array<long>, n long")
    phrases = stored(found.groupBy("words").agg(F.sum("n").alias("a")).where(F.col("a") >= least), "phrases")

    scored = _scored(phrases, phrases.union(vocabulary.select(F.array("key"), "n")))
    spelled = _spelled(_not_covered(scored, phrases, covered), vocabulary)
    return _ranked(spelled, top).join(known.where("key is null").select("lang", "n"), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet"))


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """words, a, l, r and score at each phrase's lowest-scoring cut, the first of equal ones."""
    size = F.size("words")
    cuts = phrases.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    parts = cuts.select("*", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("right"))
    both = parts.join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right")
    # Decimals hold products beyond 64 bits.
    score = F.expr(f"cast({SCORE} as decimal(7)) * cast(a as decimal(19)) div cast(l + r as decimal(19))")
    lowest = both.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return lowest.select("words", "a", "cut.l", "cut.r", "cut.score")


def _not_covered(scored: DataFrame, phrases: DataFrame, covered: int) -> DataFrame:
    """Without the phrases that a longer one mostly holds.

    One word more suffices: what holds for a still longer phrase also holds
    for its part that is one word longer than the phrase in question.
    """
    shorter = F.array(F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1))
    held = phrases.where(F.size("words") > 2).select(F.explode(shorter).alias("words"), "a").groupBy("words").agg(F.max("a").alias("longer"))
    much = F.col("longer").cast("decimal(19)") * 100 >= F.col("a").cast("decimal(19)") * covered
    return scored.join(held, "words", "left").where(~F.coalesce(much, F.lit(False))).drop("longer")


def _spelled(scored: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """With each phrase's language and text in place of its word hashes."""
    each = scored.select("*", F.posexplode("words").alias("at", "key")).join(vocabulary.select("key", "lang", "word"), "key")
    whole = each.groupBy("words", "a", "l", "r", "score", "lang").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelled"))
    return whole.select("lang", F.array_join("spelled.word", " ").alias("phrase"), "a", "l", "r", "score")


def _ranked(phrases: DataFrame, top: int) -> DataFrame:
    """The first `top` of each language; first those of its parts, so that no task sorts a whole language."""
    def best(rows: DataFrame, *group: str | Column) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    return best(best(phrases, "lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_APART))), "lang")


def _pair_table(pairs: DataFrame) -> np.ndarray:
    """A bit for each place that a frequent pair hashes to, 64 in a row; its size is fixed."""
    place = F.col("key").bitwiseAND(F.lit(int(_PLACE)))
    bit = F.expr("shiftleft(1L, cast(key & 63 as int))")
    rows = pairs.groupBy(F.shiftright(place, 6).cast("int").alias("row")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << PAIR_BITS - 6, np.int64)
    table[rows.column("row").to_numpy()] = rows.column("bits").to_numpy()
    return table.view(np.uint64)


def _coded(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's hash (language included), whether the next word follows it in its piece, its row, and its bytes' spans."""
    data, offsets = text_bytes(batch.column("text"))
    data = lower_ascii(data)
    ends = np.isin(np.arange(256), np.frombuffer(PIECE_ENDS, np.uint8))[data]
    data = np.where(ends, np.uint8(32), data)
    found = words(data, offsets)
    row = np.repeat(np.arange(batch.num_rows), np.diff(found.first))
    piece = np.searchsorted(np.flatnonzero(ends), found.start)
    follows = np.zeros(len(row), bool)
    follows[:-1] = (row[1:] == row[:-1]) & (piece[1:] == piece[:-1])
    langs = batch.column("lang").dictionary_encode()
    seeds = np.array([int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in langs.dictionary.to_pylist()], np.uint64)
    codes = mix(found.hashes() ^ seeds[langs.indices.to_numpy()][row])
    return codes, follows, row, np.stack([found.start, found.end]), data


def _pair_codes(codes: np.ndarray) -> np.ndarray:
    """Of each word and the next one."""
    return mix(codes[:-1] * _NEXT + codes[1:])


def _words_and_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each block: words with their text, pairs by hash alone, and all words of a language without a hash."""
    for batch in text_blocks(batches, size=BLOCK_BYTES):
        codes, follows, row, (start, end), data = _coded(batch)
        if not len(codes):
            continue
        word, first, n = np.unique(codes, return_index=True, return_counts=True)
        sizes = end[first] - start[first]
        places = pa.py_buffer(np.append(0, np.cumsum(sizes)).astype(np.int32))
        text = pa.StringArray.from_buffers(len(first), places, pa.py_buffer(gather(data, start[first], sizes)))
        yield _counts(pa.array(word.view(np.int64)), batch.column("lang").take(pa.array(row[first])), text, n)
        pair, n = np.unique(_pair_codes(codes)[follows[:-1]], return_counts=True)
        yield _counts(pa.array(pair.view(np.int64)), pa.nulls(len(pair), pa.string()), pa.nulls(len(pair), pa.string()), n)
        langs = batch.column("lang").dictionary_encode()
        n = np.bincount(langs.indices.to_numpy()[row], minlength=len(langs.dictionary))
        present = pa.array(np.flatnonzero(n))
        yield _counts(pa.nulls(len(present), pa.int64()), langs.dictionary.take(present), pa.nulls(len(present), pa.string()), n[n > 0])


def _counts(key: pa.Array, lang: pa.Array, word: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"key": key, "lang": lang, "word": word, "n": pa.array(n, pa.int64())})


def _places(batches: Iterator[pa.RecordBatch], pairs: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    """The words at each place of a block where a frequent pair begins, up to `longest` while pairs stay frequent; equal ones once, with their number."""
    for batch in text_blocks(batches, size=BLOCK_BYTES):
        codes, follows = _coded(batch)[:2]
        if len(codes) < 2:
            continue
        pair = _pair_codes(codes)
        place = pair & _PLACE
        alive = follows.copy()
        alive[:-1] &= (pairs[place >> np.uint64(6)] >> (pair & np.uint64(63)) & np.uint64(1)).astype(bool)
        at = np.flatnonzero(alive)
        size, whole, longer = np.full(len(at), 1), codes[at], np.arange(len(at))
        for k in range(1, longest):
            longer = longer[alive[at[longer] + k - 1]]
            size[longer] += 1
            whole[longer] = mix(whole[longer] * _NEXT + codes[at[longer] + k])
        first, n = np.unique(whole, return_index=True, return_counts=True)[1:]
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size[first])), pa.int32()), pa.array(gather(codes, at[first], size[first]).view(np.int64)))
        yield pa.record_batch({"words": lists, "n": pa.array(n, pa.int64())})


def _frequent(batches: Iterator[pa.RecordBatch], least: int, longest: int) -> Iterator[pa.RecordBatch]:
    """Sort a part's pointers by multikey three-way quicksort; yield phrases and their counts.

    Beginnings that the part's first or last pointer has may go on in the
    neighbouring parts, so they are given whatever their count.
    """
    table = pa.Table.from_batches(batches, pa.schema({"words": pa.list_(pa.int64()), "n": pa.int64()})).combine_chunks()
    if not table.num_rows:
        return
    lists = table.column("words").combine_chunks()
    size = lists.value_lengths().to_numpy()
    keys = np.full((len(size), longest), _END)
    keys[np.arange(longest) < size[:, None]] = lists.flatten().to_numpy()
    keys, weight = np.ascontiguousarray(keys.T), table.column("n").to_numpy()
    found, todo = [], [(np.arange(len(size)), 0, True, True)]
    while todo:
        rows, depth, first, last = todo.pop()
        if not (first or last) and weight[rows].sum() < least:
            continue
        own = keys[depth][rows]
        pivot = own[len(own) // 2]
        below, above = own < pivot, own > pivot
        less, more = rows[below], rows[above]
        same = rows[~(below | above)]
        if len(less):
            todo.append((less, depth, first, False))
        if len(more):
            todo.append((more, depth, False, last))
        if pivot == _END:
            continue
        first, last = first and not len(less), last and not len(more)
        n = int(weight[same].sum())
        if n >= least or first or last:
            if depth:
                found.append((keys[: depth + 1, same[0]], n))
            if depth + 1 < longest:
                todo.append((same, depth + 1, first, last))
    yield pa.record_batch({"words": pa.array([w for w, _ in found], pa.list_(pa.int64())), "n": pa.array([n for _, n in found], pa.int64())})
