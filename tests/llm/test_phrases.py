"""Phrases of small made-up texts, against a plain count of all of them."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from foldwise.llm import phrases


def _plain(rows, longest, least, covered, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            own = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(own)
            counts.setdefault(lang, Counter()).update(tuple(own[i : i + n]) for n in range(1, longest + 1) for i in range(len(own) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            if any(100 * b >= covered * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in candidates.items() if len(q) > len(p)):
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, text, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, text.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    random.seed(12)
    often, rare = ["the", "of", "Ünder", "river", "stone", "a", "x1"], [f"w{k}" for k in range(60)]
    made = [(None, None), ("en", ""), (None, " \t"), ("", "one. two"), ("de", "a b" * 3000)]
    for k in range(120):
        own = []
        for _ in range(60):
            own.append(random.choice(["Green River Bank", "the end of", random.choice(often), random.choice(rare)]) + random.choice([" ", " ", "  ", "\t", ", ", ".\n", "!"]))
        made.append((random.choice(["en", "fr", None, "und"]), "".join(own)))
    return made + made[20:40]


@pytest.mark.parametrize("part_rows, top", [(1 << 20, 2000), (50, 7)])
def test_phrases_equal_a_plain_count(spark, rows, monkeypatch, part_rows, top):
    monkeypatch.setattr(phrases, "PART_ROWS", part_rows)
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n int, words string")
    got = phrases.collocations(docs.repartition(3), 4, 5, 80, top).collect()
    assert sorted(map(tuple, got)) == _plain(rows, 4, 5, 80, top)


def test_no_documents_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
