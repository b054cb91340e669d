"""SentencePiece BPE encoding and decoding by merge rounds over flat arrays.

The distinct words of a block of texts are laid out as one array of symbols.
In each round every word finds its best pair, all words merge theirs at once,
and the array is compacted; words without a pair left are done.  The library
itself only reads the model file.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.llm.tokens import Words, gather, text_blocks, text_bytes

SPACE = "▁"
BLOCK = 4_000_000
NO_PAIR = np.iinfo(np.int32).max


class PairTable:
    """Hash table from pairs of piece ids to the id they merge into."""

    SLOT_BITS = 19

    def __init__(self, pairs: dict[int, int]):
        keys = np.fromiter(pairs, np.int64, len(pairs))
        slots = self._slots(keys)
        order = np.argsort(slots, kind="stable")
        sizes = np.bincount(slots, minlength=1 << self.SLOT_BITS)
        self.probes = int(sizes.max())
        self.first = (np.cumsum(sizes) - sizes).astype(np.int32)
        self.keys = np.append(keys[order], np.full(self.probes, -1))
        self.merged = np.append(np.fromiter(pairs.values(), np.int32, len(pairs))[order], np.zeros(self.probes, np.int32))

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.SLOT_BITS)).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The merged id of each key, or 0."""
        place, out = self.first[self._slots(keys)], np.zeros(len(keys), np.int32)
        for k in range(self.probes):
            hit = np.flatnonzero(self.keys[place + k] == keys)
            out[hit] = self.merged[place[hit] + k]
        return out


@dataclass
class PieceModel:
    """Lookup tables of a BPE model with byte fallback.  Symbols from `unknown` on are characters without a piece."""

    unknown: int
    first_byte: int
    chars: np.ndarray
    symbols: np.ndarray
    pairs: "PairTable"
    rank: np.ndarray
    repeatable: np.ndarray
    surface: np.ndarray
    surface_ends: np.ndarray


def read_model(path: str) -> PieceModel:
    """Read a SentencePiece BPE model file; fails on models with features that the encoder lacks."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.vocab_size()
    pieces = [model.id_to_piece(i) for i in range(size)]
    special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
    ids = {p: i for i, p in enumerate(pieces) if not special[i]}
    bytes_at = [i for i in range(size) if model.is_byte(i)]
    probe = " A  ﬁ\n"
    if len(bytes_at) != 256 or model.normalize(probe) != SPACE + probe.replace(" ", SPACE) or any(SPACE in p.lstrip(SPACE) for p in ids):
        raise ValueError(f"{path} needs byte fallback, unchanged text with a leading space, and pieces that end at spaces")

    order = {s: r for r, s in enumerate(sorted({model.get_score(i) for i in ids.values()}, reverse=True))}
    rank = np.full(size, NO_PAIR, np.int32)
    for i in ids.values():
        rank[i] = order[model.get_score(i)]
    repeatable = np.ones(size, bool)
    pairs = {}
    for piece, i in ids.items():
        for a in range(len(piece)):
            for b in range(a + 1, len(piece) + 1):
                inner = ids.get(piece[a:b], i)
                repeatable[inner] &= inner == i or rank[i] > rank[inner]
        for cut in range(1, len(piece)):
            if piece[:cut] in ids and piece[cut:] in ids:
                pairs[ids[piece[:cut]] * size + ids[piece[cut:]]] = i
    if missing := {c for p in ids for c in p} - ids.keys():
        raise ValueError(f"{path} has characters in pieces that are no pieces themselves: {sorted(missing)[:5]}")

    chars = sorted((ord(p), i) for p, i in ids.items() if len(p) == 1)
    surface = [b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i) else pieces[i].replace(SPACE, " ").encode() for i in range(size)]
    for value, i in enumerate(bytes_at):
        surface[i] = bytes([value])
    return PieceModel(
        size, bytes_at[0], np.array([c for c, _ in chars]), np.array([i for _, i in chars]), PairTable(pairs),
        rank, repeatable,
        np.frombuffer(b"".join(surface), np.uint8), np.cumsum([0] + [len(s) for s in surface]),
    )


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Add token_ids, the ids that the sentencepiece library gives for ``text``, without begin and end ids.

    A null or empty text has no ids.  All other columns stay; one named
    token_ids is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))
    plain = docs.drop("token_ids")
    schema = T.StructType([*plain.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    return plain.mapInArrow(lambda batches: _encode(batches, model.value), schema)


def decode_ids(docs: DataFrame, model_path: str) -> DataFrame:
    """Replace token_ids by decoded, the text that the ids stand for; null ids decode to an empty text."""
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))
    plain = docs.drop("decoded")
    rest = [f for f in plain.schema.fields if f.name != "token_ids"]
    return plain.mapInArrow(lambda batches: _decode(batches, model.value), T.StructType([*rest, T.StructField("decoded", T.StringType())]))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    path = model_path or default_model()
    encoded = encode_texts(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"), path)
    digests = encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        "token_ids",
    )
    return decode_ids(digests, path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def _encode(batches: Iterator[pa.RecordBatch], model: PieceModel) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches, size=BLOCK):
        units = _units(*text_bytes(batch.column("text")))
        _, one, unit = np.unique(units.hashes(), return_index=True, return_inverse=True)
        ids, starts, sizes = encode_words(gather(units.data, units.start[one], (units.end - units.start)[one]), (units.end - units.start)[one], model)
        ends = np.append(0, np.cumsum(sizes[unit]))[units.first]
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(gather(ids, starts[unit], sizes[unit]), pa.int32()))
        yield pa.record_batch({**{name: batch.column(name) for name in batch.schema.names}, "token_ids": lists})


def _units(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Texts with a space before each, cut before every run of spaces: no piece reaches over such a cut."""
    mark = SPACE.encode()
    if mark in (raw := data.tobytes()):
        texts = [raw[a:b].replace(mark, b" ") for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0] + [len(t) for t in texts])
    filled = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][filled], np.uint8(32))
    offsets = offsets + np.append(0, np.cumsum(filled))
    space = data == 32
    starts = space.copy()
    starts[1:] &= ~space[:-1]
    starts[offsets[:-1][filled]] = True
    start = np.flatnonzero(starts)
    return Words(data, start, np.append(start[1:], len(data))[: len(start)], np.searchsorted(start, offsets))


def encode_words(data: np.ndarray, sizes: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of words given as UTF-8 bytes one after the other: all ids, and where each word's begin and how many."""
    chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32).astype(np.int64)
    chars[chars == 32] = ord(SPACE)
    places = np.minimum(np.searchsorted(model.chars, chars), len(model.chars) - 1)
    symbol = np.where(model.chars[places] == chars, model.symbols[places], model.unknown + chars).astype(np.int32)
    begins = np.append(0, np.cumsum((data & 0xC0) != 0x80))[np.append(0, np.cumsum(sizes))]
    word = np.repeat(np.arange(len(sizes), dtype=np.int32), np.diff(begins))
    done = []
    pair, new = _pairs(symbol, word, np.arange(len(symbol)), model)
    while len(symbol):
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        best = np.minimum.reduceat(pair, first)
        best = np.repeat(best, np.diff(np.append(first, len(word))))
        ended = best == NO_PAIR
        done.append((word[ended], symbol[ended]))
        live = ~ended
        symbol, word, pair, new, best = symbol[live], word[live], pair[live], new[live], best[live]

        hits = np.flatnonzero(pair == best)
        leftmost = np.append(True, word[hits[1:]] != word[hits[:-1]])[: len(hits)]
        run = np.flatnonzero(np.append(True, hits[1:] != hits[:-1] + 1)[: len(hits)])
        odd = (np.arange(len(hits)) - np.repeat(run, np.diff(np.append(run, len(hits))))) & 1
        hits = hits[leftmost | (model.repeatable[new[hits]] & (odd == 0))]
        symbol[hits] = new[hits]
        keep = np.ones(len(symbol), bool)
        keep[hits + 1] = False
        at = hits - np.arange(len(hits))
        symbol, word, pair, new = symbol[keep], word[keep], pair[keep], new[keep]
        touched = np.zeros(len(symbol), bool)
        touched[at] = touched[at[at > 0] - 1] = True
        changed = np.flatnonzero(touched)
        pair[changed], new[changed] = _pairs(symbol, word, changed, model)
    word, symbol = (np.concatenate([d[k] for d in done]) if done else np.zeros(0, np.int64) for k in (0, 1))
    order = np.argsort(word, kind="stable")
    return _with_bytes(word[order], symbol[order], len(sizes), model)


def _pairs(symbol: np.ndarray, word: np.ndarray, at: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Rank and id of what each symbol at `at` makes with the next one of its word."""
    following = np.minimum(at + 1, len(symbol) - 1)
    left, right = symbol[at], symbol[following]
    known = np.flatnonzero((word[at] == word[following]) & (at < following) & (left < model.unknown) & (right < model.unknown))
    new, rank = np.zeros(len(at), np.int32), np.full(len(at), NO_PAIR, np.int32)
    new[known] = model.pairs.find(left[known].astype(np.int64) * model.unknown + right[known])
    found = np.flatnonzero(new)
    rank[found] = model.rank[new[found]]
    return rank, new


def _with_bytes(word: np.ndarray, symbol: np.ndarray, words: int, model: PieceModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace characters without a piece by the ids of their UTF-8 bytes."""
    char = symbol.astype(np.int64) - model.unknown
    width = 1 + ((char >= 0x80).astype(np.int64) + (char >= 0x800) + (char >= 0x10000))
    ids = np.repeat(symbol, width)
    ids[np.repeat(char >= 0, width)] = np.frombuffer("".join(map(chr, char[char >= 0].tolist())).encode("utf-8"), np.uint8).astype(np.int64) + model.first_byte
    sizes = np.bincount(word, width, words).astype(np.int64)
    return ids, np.cumsum(sizes) - sizes, sizes


def _decode(batches: Iterator[pa.RecordBatch], model: PieceModel) -> Iterator[pa.RecordBatch]:
    codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))
    for batch in text_blocks(batches, "token_ids", BLOCK // 4):
        column = batch.column("token_ids")
        ends = np.append(0, np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
        ids = column.flatten().to_numpy(zero_copy_only=False)
        starts, sizes = model.surface_ends[ids], np.diff(model.surface_ends)[ids]
        lead = ends[:-1][np.diff(ends) > 0]
        spaced = (sizes[lead] > 0) & (model.surface[np.minimum(starts[lead], len(model.surface) - 1)] == 32)
        starts[lead[spaced]] += 1
        sizes[lead[spaced]] -= 1
        data, offsets = gather(model.surface, starts, sizes), np.append(0, np.cumsum(sizes))[ends]
        raw = data.tobytes()
        texts = [raw[a:b].decode("utf-8", "each_byte") for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        rest = {name: batch.column(name) for name in batch.schema.names if name != "token_ids"}
        yield pa.record_batch({**rest, "decoded": pa.array(texts, pa.string())})
