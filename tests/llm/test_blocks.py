"""Array code that runs inside tasks, against plain Python.  All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from foldwise.llm import pieces, toxicity
from foldwise.llm.decontamination import _index, _matches
from foldwise.llm.fm_index import FMIndex
from foldwise.llm.tokens import text_bytes, words

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_words_split_at_ascii_white_space_only():
    texts = [None, "", " \t", "a b", "b\na\x0bc", "x y", "x"]
    found = words(*text_bytes(pa.array(texts)))
    spelled = [found.data[a:b].tobytes().decode() for a, b in zip(found.start, found.end)]
    assert spelled == ["a", "b", "b", "a", "c", "x y", "x"]
    assert np.diff(found.first).tolist() == [0, 0, 0, 2, 3, 1, 1]
    hashes = found.hashes()
    assert [hashes[i] == hashes[j] for i, j in ((0, 3), (1, 2), (0, 1), (5, 6))] == [True, True, False, False]


def test_matching_statistics_equal_a_plain_search():
    draw = np.random.default_rng(7)
    for _ in range(60):
        depth, letters = int(draw.integers(2, 7)), int(draw.integers(2, 6))
        known = [draw.integers(1, letters + 1, draw.integers(1, 25)) for _ in range(5)]
        index = FMIndex(np.concatenate([np.append(k, 0) for k in known]), depth)
        asked = [draw.integers(1, letters + 3, draw.integers(1, 25)) for _ in range(4)] + known[:1]
        codes, ends = np.concatenate(asked), np.cumsum([len(a) for a in asked])
        length, interval = index.matching_statistics(codes, ends - [len(a) for a in asked], ends)
        runs = {tuple(k[i : i + n]) for k in known for i in range(len(k)) for n in range(1, depth + 1)}
        for text, end in zip(asked, ends):
            for i in range(end - len(text), end):
                want = max([n for n in range(1, min(depth, end - i) + 1) if tuple(codes[i : i + n]) in runs], default=0)
                assert (length[i], interval[i] >= 0) == (want, want == depth)


@pytest.mark.skipif(not os.path.exists(MODEL), reason="needs TOKENIZER_DIR")
def test_pieces_equal_the_library():
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    random.seed(5)
    texts = [None, "", " ", "  a  b ", "a" * 3000, " " * 300, "▁x", "\x00", "日本\U0001f600 é", "<s> </s>", "banananana thethethe"]
    texts += ["".join(random.choice(["th", "the", "in", " ", "a", "e", "é", "\n", "日", "7"]) for _ in range(random.randint(1, 120))) for _ in range(300)]
    model = pieces.read_model(MODEL)
    encoded = list(pieces._encode(iter([pa.record_batch({"text": pa.array(texts, pa.string())})]), model))
    want = library.encode([t or "" for t in texts])
    assert [ids for b in encoded for ids in b.column("token_ids").to_pylist()] == want
    assert [t for b in pieces._decode(iter(encoded), model) for t in b.column("decoded").to_pylist()] == [library.decode(w) for w in want]


@pytest.fixture(scope="module")
def speller():
    counts = np.full(27**3, 0.01)
    prose = pa.record_batch({"text": ["the idiot told a moron that trash is trash and the idiot is stupid as an ass " * 20]})
    for batch in toxicity._count_letters(iter([prose])):
        counts[batch["gram"].to_numpy()] += batch["n"].to_numpy()
    counts = counts.reshape(27, 27, 27)
    return toxicity.Speller(np.log(counts / counts.sum(axis=2, keepdims=True)))


def test_disguised_words_are_restored(speller):
    disguised = {"1d10t": "idiot", "i.d.i.o.t": "idiot", "m0r0n!!": "moron", "tr4$h": "trash", "stuuuupid": "stupid", "#?": "", "idio7": "idiot", "a$$": "ass", "iddiot": "idiot"}
    assert {noisy: speller.restore(noisy) for noisy in disguised} == disguised


def test_every_disguise_reaches_the_decoder(speller):
    """Look-alikes at either end, doubled letters, very long words and long runs of single letters."""
    passage = "the idiot told a moron that trash is trash and the idiot is stupid"
    texts = ["idio7", "a$$", "iddiot", "m0" + "r" * 90 + "0n", " ".join(passage.replace(" ", "")), passage, "## " + " ".join("idiot") + " &"]
    data, offsets = text_bytes(pa.array(texts))
    found = {k: "" for k in range(len(texts))}
    for row, noisy, spaced in toxicity._disguised(data, (data >= 97) & (data < 123), offsets, speller.letters):
        found[row] += speller.restore(noisy, spaced)
    assert list(found.values()) == ["idiot", "ass", "idiot", "moron", passage, "", "idiot"]


def test_edited_benchmark_items_are_found():
    random.seed(2)
    made_up = [f"w{k}" for k in range(3000)]
    items = [" ".join(random.choices(made_up, k=random.randint(15, 50))) for _ in range(60)]
    index = _index(pa.table({"item_id": list(range(60)), "text": items}), 0.2, 8)
    docs = []
    for item in items:
        own = item.upper().split()
        for _ in range(len(own) // 10):
            own[random.randrange(len(own))] = random.choice(made_up)
        docs.append(" ".join(random.choices(made_up, k=50) + own) + ". " + " ".join(random.choices(made_up, k=50)))
    clean = [" ".join(random.choices(made_up, k=200)) for _ in range(60)] + ["", None]
    batch = pa.record_batch({"doc_id": list(range(122)), "text": docs + clean})
    found = {(d, i) for b in _matches(iter([batch]), index) for d, i in zip(b["doc_id"].to_pylist(), b["item_id"].to_pylist())}
    assert len(found) >= 57 and all(d == i for d, i in found)


@pytest.mark.parametrize("size", [6, 7, 8, 10, 12, 16, 30])
def test_items_of_every_length_are_found_at_the_most_edits(size):
    """A fifth of the words are replaced, inserted or deleted."""
    random.seed(size)
    made_up = [f"w{k}" for k in range(3000)]
    items = [" ".join(random.choices(made_up, k=size)) for _ in range(300)]
    index = _index(pa.table({"item_id": list(range(300)), "text": items}), 0.2, 6)
    docs = []
    for item in items:
        own = item.split()
        for _ in range(size // 5):
            at = random.randrange(len(own))
            own[at : at + random.randint(0, 1)] = random.choices(made_up, k=random.randint(0, 1))
        docs.append(" ".join(random.choices(made_up, k=40) + own + random.choices(made_up, k=40)))
    batch = pa.record_batch({"doc_id": list(range(300)), "text": docs})
    found = {(d, i) for b in _matches(iter([batch]), index) for d, i in zip(b["doc_id"].to_pylist(), b["item_id"].to_pylist())}
    assert sum(d == i for d, i in found) >= 270
