"""Toxicity scores that see through disguised spelling.

Words written with look-alike characters, separators or repeated letters are
read as the output of a noisy channel: a Viterbi search over the letters that
each character may stand for finds the likeliest spelling under a character
model of the corpus.  The plain and the restored words are then scored by
terms that labelled texts have shown to be toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.store import stored
from foldwise.llm.tokens import Words, gather, lower_ascii, mix, text_blocks, text_bytes, words

#: Letters that a character may stand for, besides itself.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t"}
LETTERS = "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = ".-_*~"
#: Log-probabilities of the channel: a look-alike, a separator put in, and a letter repeated.
SWAPPED, SEPARATED, REPEATED = -1.0, -0.5, -2.5
#: Look-alikes that also count at the end of a word, where others are punctuation.
CLOSING = "0134578@$"
#: So many words of single characters, side by side, are read as words spelled out with spaces.
SPACED = 4
#: Restored words that a task remembers, and the longest of them.
REMEMBERED, LONGEST = 100_000, 64
PREFIXES = (4, 5)
#: Labelled rows of each class that are learned from.
ROWS_OF_CLASS = 10_000
MIN_DOCUMENTS = 2


@dataclass
class ToxicityModel:
    """Log-probabilities of a letter after two others, and hashed terms with the chance that a text with one is toxic."""

    letters: np.ndarray
    terms: np.ndarray
    chances: np.ndarray
    base: float


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_of_class: int = ROWS_OF_CLASS) -> ToxicityModel:
    """Learn from the texts of ``docs`` and from ``labels`` (doc_id, toxic 0 or 1).

    The character model counts letters over all documents.  Terms are learned
    from at most `rows_of_class` rows of each class, picked by a hash of
    doc_id.  Terms are chosen one after another, each for the toxic texts that
    no earlier one explains, so the rare words of a much copied toxic text do
    not all count as toxic.  Rows with a null label or id are left out.
    """
    letters = _letter_model(docs)
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1) and doc_id is not null")
    picked = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_of_class) for c in (0, 1)]
    sample = picked[0].union(picked[1]).dropDuplicates(["doc_id"])
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "toxic", "text")
    seen = stored(rows.mapInArrow(lambda b: _term_rows(b, letters), "doc_id long, toxic int, terms array<long>"), "terms")
    sizes = {r["toxic"]: r["count"] for r in seen.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return ToxicityModel(letters, np.zeros(0, np.uint64), np.zeros(0), 0.0)

    each = seen.select("doc_id", "toxic", F.explode("terms").alias("term"))
    counts = each.groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    telling = counts.where((F.col("bad") >= MIN_DOCUMENTS) & (F.col("bad") * (clean + 1) > 20 * F.col("good") * toxic))
    found = each.where("toxic = 1").join(telling, "term").select("doc_id", "term", "good").toArrow()
    terms, chances, unexplained = _cover(*(found.column(c).to_numpy() for c in ("doc_id", "term", "good")), toxic)
    return ToxicityModel(letters, terms, chances, unexplained / (unexplained + clean + 1))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is more toxic) of every whole text.

    The score is the chance that at least one term is meant as the labels had
    it.  Null and empty texts get the chance of a text without any term.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: _scores(batches, shared.value), "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for each document; a fifth of the ids, by checksum, is never learned from."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(docs, spark.read.parquet(f"{tables}/labels.parquet").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _letter_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of each letter after two others; place 26 stands for a word's edge."""
    counted = docs.select("text").mapInArrow(_count_letters, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(27**3, 0.1)
    counts[counted.column("gram").to_numpy()] += counted.column("n").to_numpy()
    counts = counts.reshape(27, 27, 27)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(27**3, np.int64)
    for batch in text_blocks(batches):
        data = lower_ascii(text_bytes(batch.column("text"))[0]) - np.uint8(97)
        code = np.minimum(data, 26).astype(np.int32)
        counts += np.bincount(code[:-2] * 729 + code[1:-1] * 27 + code[2:], minlength=27**3)
    seen = np.flatnonzero(counts)
    yield pa.record_batch({"gram": pa.array(seen, pa.int32()), "n": pa.array(counts[seen])})


def _cover(docs: np.ndarray, terms: np.ndarray, good: np.ndarray, toxic: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Choose terms until no other explains MIN_DOCUMENTS more toxic texts."""
    doc = np.unique(docs, return_inverse=True)[1]
    known, first, term = np.unique(terms, return_index=True, return_inverse=True)
    clean, left, chosen, chances = good[first], np.ones(len(doc), bool), [], []
    while len(known):
        counts = np.bincount(term[left], minlength=len(known))
        best = int(np.argmax(counts / (1 + clean)))
        if counts[best] < MIN_DOCUMENTS:
            break
        total = int(np.count_nonzero(term == best))
        chosen.append(known[best])
        chances.append(total / (total + clean[best] + 1))
        left &= ~np.isin(doc, doc[term == best])
    order = np.argsort(np.array(chosen, np.int64).view(np.uint64))
    return np.array(chosen, np.int64).view(np.uint64)[order], np.array(chances)[order], toxic - len(np.unique(doc)) + len(np.unique(doc[left]))


def _terms(column: pa.Array, speller: Speller) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, restored words included, with the row of each."""
    data, offsets = text_bytes(column)
    data = lower_ascii(data)
    letter = ((data - np.uint8(97)) < 26) | (data >= 128)
    plain = words(np.where(letter, data, np.uint8(32)), offsets)
    found = [(plain, np.repeat(np.arange(len(column)), np.diff(plain.first)))]
    restored = [(row, word) for row, noisy, spaced in _disguised(data, letter, offsets, speller.letters) for word in speller.restore(noisy, spaced).split()]
    if restored:
        joined = np.frombuffer(" ".join(w for _, w in restored).encode(), np.uint8)
        found.append((words(joined, np.array([0, len(joined)])), np.array([r for r, _ in restored])))
    hashes, rows = [], []
    for text, row in found:
        hashes.append(text.hashes())
        rows.append(row)
        for length in PREFIXES:
            long = np.flatnonzero(text.end - text.start >= length)
            begins = gather(text.data, text.start[long], np.full(len(long), length))
            ends = np.arange(1, len(long) + 1) * length
            hashes.append(mix(Words(begins, ends - length, ends, ends[:0]).hashes() + np.uint64(length)))
            rows.append(row[long])
    return np.concatenate(hashes), np.concatenate(rows)


def _disguised(data: np.ndarray, letter: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> Iterator[tuple[int, str, bool]]:
    """Row and text of words that may be disguised, and whether the text is a run of single characters.

    A word may be disguised when it mixes letters with look-alikes or
    separators, or doubles a letter where that is less likely than a slip.
    """
    text = words(data, offsets)
    if len(data) < 3 or not len(text.start):
        return
    odd = np.zeros(len(data), bool)
    swap, between, closing = (np.isin(data, np.frombuffer("".join(s).encode(), np.uint8)) for s in (LOOK_ALIKES, SEPARATORS, CLOSING))
    odd[:-1] = swap[:-1] & letter[1:]
    odd[1:] |= closing[1:] & letter[:-1]
    odd[:-3] |= letter[:-3] & between[1:-2] & letter[2:-1] & between[3:]
    double = np.flatnonzero(letter[1:] & (data[1:] == data[:-1]) & (data[1:] < 128)) + 1
    code = np.minimum(data - np.uint8(97), 26).astype(np.intp)
    odd[double] |= letters[code[np.maximum(double - 2, 0)], code[double - 1], code[double]] < REPEATED
    picked = np.unique(np.searchsorted(text.start, np.flatnonzero(odd), side="right") - 1)
    rows = np.searchsorted(text.first, picked, side="right") - 1
    for row, a, b in zip(rows.tolist(), text.start[picked].tolist(), text.end[picked].tolist()):
        yield row, data[a:b].tobytes().decode("utf-8", "replace"), False
    meant = swap | between | (letter & (data < 128))
    single = np.flatnonzero((text.end - text.start == 1) & meant[text.start])
    row = np.searchsorted(text.first, single, side="right") - 1
    breaks = np.flatnonzero(np.append(True, (np.diff(single) != 1) | (np.diff(row) != 0))[: len(single)])
    for a, b in zip(breaks.tolist(), np.append(breaks[1:], len(single)).tolist()):
        if b - a >= SPACED:
            yield int(row[a]), data[text.start[single[a:b]]].tobytes().decode("ascii"), True


class Speller:
    """Restores disguised words with one letter model."""

    def __init__(self, letters: np.ndarray):
        self.letters = letters
        self._model = letters.tolist()
        self._known: dict[tuple[str, bool], str] = {}

    def restore(self, noisy: str, spaced: bool = False) -> str:
        """The likeliest plain spelling, or "" if there is no reading in letters.

        With `spaced`, `noisy` holds the characters of words that were spelled
        out, and the result has the likeliest breaks between the words.
        """
        if len(noisy) > LONGEST:
            return self._decoded(noisy, spaced)
        if (noisy, spaced) not in self._known:
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            self._known[noisy, spaced] = self._decoded(noisy, spaced)
        return self._known[noisy, spaced]

    def _decoded(self, noisy: str, spaced: bool) -> str:
        model = self._model
        noisy = noisy.strip("".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c not in "@$"))
        # By the last two letters: the best score, and its letters as a chain of (earlier ones, letter).
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(26, 26): (0.0, None)}
        for char in noisy:
            meant = [(LETTERS.index(c), 0.0 if c == char else SWAPPED) for c in (char if char in LETTERS else LOOK_ALIKES.get(char, ""))]
            if not meant and char not in SEPARATORS:
                return ""
            following: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (before, last), (score, text) in paths.items():
                steps = [((last, c), score + cost + model[before][last][c], (text, LETTERS[c])) for c, cost in meant]
                steps += [((before, last), score + REPEATED + cost, text) for c, cost in meant if c == last]
                if spaced and last < 26:
                    steps += [((26, c), score + cost + model[before][last][26] + model[last][26][c], ((text, " "), LETTERS[c])) for c, cost in meant]
                if char in SEPARATORS:
                    steps.append(((before, last), score + SEPARATED, text))
                for state, total, spelled in steps:
                    if state not in following or total > following[state][0]:
                        following[state] = total, spelled
            paths = following
        text = max(((score + model[before][last][26], text) for (before, last), (score, text) in paths.items()), key=lambda end: end[0])[1]
        spelled = []
        while text:
            text, letter = text
            spelled.append(letter)
        return "".join(reversed(spelled))


def _term_rows(batches: Iterator[pa.RecordBatch], letters: np.ndarray) -> Iterator[pa.RecordBatch]:
    speller = Speller(letters)
    for batch in text_blocks(batches):
        hashes, rows = _terms(batch.column("text"), speller)
        lists = [np.unique(part).view(np.int64) for part in np.split(hashes[np.argsort(rows, kind="stable")], np.cumsum(np.bincount(rows, minlength=batch.num_rows))[:-1])]
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "toxic": batch.column("toxic"), "terms": pa.array(lists, pa.list_(pa.int64()))})


def _scores(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    speller = Speller(model.letters)
    likely = np.zeros(1 << 20, bool)
    likely[(model.terms >> np.uint64(44)).astype(np.int64)] = True
    for batch in text_blocks(batches):
        hashes, rows = _terms(batch.column("text"), speller)
        near = np.flatnonzero(likely[(hashes >> np.uint64(44)).astype(np.int64)])
        doubt = np.full(batch.num_rows, 1 - model.base)
        if len(near):
            place = np.minimum(np.searchsorted(model.terms, hashes[near]), len(model.terms) - 1)
            hit = model.terms[place] == hashes[near]
            pairs = np.unique(np.stack([rows[near][hit], place[hit]], axis=1), axis=0)
            np.multiply.at(doubt, pairs[:, 0], 1 - model.chances[pairs[:, 1]])
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(1 - doubt)})
