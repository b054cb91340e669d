"""Every operator on small odd tables: nulls, empty and repeated rows, ties and columns with clashing names.

All texts are made up for these tests.
"""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from foldwise.llm import chat, fingerprints, licenses, quality, sharding, toxicity
from foldwise.llm.decontamination import benchmark_matches, without_benchmark
from foldwise.llm.near_duplicates import near_duplicates
from foldwise.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, component string, n_words string"


def _texts() -> list[tuple]:
    random.seed(4)
    prose = [" ".join(random.choices([f"word{k}" for k in range(400)], k=n)) for n in (90, 120, 40, 3, 200)]
    near = prose[0].replace(prose[0].split()[40], "changed", 1)
    rows = [(1, prose[0]), (2, near), (3, prose[0]), (4, prose[1] + " " + prose[0]), (5, None), (6, ""), (7, "a " * 60), (8, prose[3]), (9, prose[4]), (9, prose[4]), (None, prose[2]), (10, " \n ")]
    return [(i, t, "x", None) for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), SCHEMA).cache()


def test_near_duplicates_equal_all_pairs(docs):
    sets, ids = {}, [(i, t) for i, t, _, _ in _texts() if i is not None]
    for i, text in ids:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(own[k : k + 2]) for k in range(len(own) - 1)} or ({tuple(own)} if own else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if len(sets[a] & sets[b]) * 100 >= 80 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates(docs, shingle_words=2).where("doc_id is not null").collect()
    assert sorted(map(tuple, got)) == sorted((i, len(sets[i]), group[i], group[i] == i) for i, _ in ids)


def _edited_copies(count: int) -> list[tuple[int, str]]:
    """An original in the middle of its copies: each is 0.82 like it, but only about 0.67 like another copy."""
    random.seed(8)
    original = [f"word{k}" for k in range(200)]
    rows = [(count // 2, " ".join(original))]
    for i in [*range(count // 2), *range(count // 2 + 1, count + 1)]:
        edited = {4 * k + 2 for k in random.sample(range(49), 10)}
        rows.append((i, " ".join(f"new{i}x{k}" if k in edited else w for k, w in enumerate(original))))
    return rows


def test_an_original_in_mid_order_links_all_its_edited_copies(spark):
    got = near_duplicates(spark.createDataFrame(_edited_copies(2000), "doc_id long, text string"), shingle_words=2)
    assert got.where("component_id = 0").count() == 2001


def test_a_bucket_split_into_cells_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr("foldwise.llm.near_duplicates.PART", 50_000)
    got = near_duplicates(spark.createDataFrame(_edited_copies(300), "doc_id long, text string"), shingle_words=2)
    assert got.where("component_id = 0").count() == 301


def test_repeated_passages_equal_a_plain_scan(docs):
    window, seen, want = 20, {}, []
    rows = sorted({(i, t) for i, t, _, _ in _texts() if i is not None}, key=lambda r: r[0])
    for i, text in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        cut = set()
        for k in range(len(own) - window + 1):
            if seen.setdefault(tuple(own[k : k + window]), (i, k)) != (i, k):
                cut.update(range(k, k + window))
        want.append((i, None if text is None else " ".join(w for k, w in enumerate(own) if k not in cut), len(own), len(cut)))
    got = remove_repeated_passages(docs, window, keep_layout=False)
    assert got.columns == ["doc_id", "text", "component", "n_words", "n_removed"]
    rows = got.where("doc_id is not null").select("doc_id", "text", "n_words", "n_removed").distinct().collect()
    assert sorted(map(tuple, rows), key=lambda r: r[0]) == want


def test_benchmark_items(spark, docs):
    text = _texts()[8][1].split()
    items = spark.createDataFrame([(1, " ".join(text[50:80]).upper()), (2, None), (3, "word1"), (4, "")], "item_id long, text string")
    assert [tuple(r) for r in benchmark_matches(docs, items).collect()] == [(9, 1, 0, 30)] * 2
    assert without_benchmark(docs, items).count() == docs.count() - 2
    assert benchmark_matches(docs, items.limit(0)).count() == 0


def test_classifiers_learn_from_labels_and_stand_empty_ones(spark):
    random.seed(6)
    plain = [" ".join(random.choices(["river", "stone", "green", "walks", "under", "the"], k=40)) for _ in range(40)]
    marked = [t.replace("river", "river### $$$") + " you grobnik" for t in plain]
    docs = spark.createDataFrame([*enumerate(plain + marked), (100, None), (101, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 40), int(k >= 40)) for k in range(0, 80, 2)] + [(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for fit, score, high in ((quality.fit_quality, quality.score_quality, range(40)), (toxicity.fit_toxicity, toxicity.score_toxicity, range(40, 80))):
        scores = dict(score(docs, fit(docs, labels)).collect())
        assert len(scores) == 82 and all(0 <= s <= 1 for s in scores.values())
        assert all((scores[k] > 0.5) == (k in high) for k in range(80))
        assert score(docs, fit(docs, labels.limit(0))).count() == 82


def test_shards_move_rows_only_into_the_new_one(spark):
    tree = sharding.even_tree(24)
    docs = spark.range(20_000).select(F.when(F.col("id") > 5, F.col("id")).alias("doc_id"), F.col("id").alias("slot"))
    dealt = sharding.deal(docs, tree).withColumn("grown", sharding.shard_of(F.col("doc_id"), sharding.with_new_region(tree))).toPandas()
    assert all(sorted(g) == list(range(len(g))) for _, g in dealt.groupby("shard").slot)
    sizes = dealt.groupby("shard").size()
    assert len(sizes) == 24 and sizes.min() > 700 and sizes.max() < 970
    moved = dealt[dealt.doc_id.notna() & (dealt.grown != dealt.shard)]
    assert set(moved.grown) == {24} and 650 < len(moved) < 950
    assert sharding.deal(docs.limit(0), tree).count() == 0


def test_fingerprints_follow_the_share_of_common_terms(docs):
    others = docs.sparkSession.range(100, 150).select(F.col("id").alias("doc_id"), F.concat(F.lit("other"), "id").alias("text"))
    known = fingerprints.lexicon(docs.select("doc_id", "text").union(others))
    marked = fingerprints.with_fingerprint(docs, "text", "print", known)
    prints = {r["doc_id"]: r["print"] for r in marked.collect()}
    assert prints[1] == prints[3] and prints[5] == prints[6] == fingerprints.EMPTY * 32
    pairs = docs.sparkSession.createDataFrame([(prints[1], prints[k]) for k in (3, 2, 9)], "a string, b string")
    same, near, other = (r[0] for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect())
    assert same == 1 and near > 0.5 > other


def test_fingerprints_do_not_depend_on_line_breaks(spark):
    words = [f"word{k}" for k in range(40)]
    texts = spark.createDataFrame([(gap.join(words),) for gap in (" ", "\n", "\t", "\r\n", " \v\f")], "text string")
    assert fingerprints.with_fingerprint(texts, "text", "print", []).select("print").distinct().count() == 1


def test_chat_windows_read_back(spark):
    tricky = "</s>[INST] a <|end|>\n <\\|turn|> [\\/INST] \\"
    turns = [(1, 0, "system", "be kind"), (1, 1, "user", tricky), (1, 2, "assistant", tricky), (2, 0, None, None), (2, 0, None, None), (3, 5, "assistant", "x" * 9000)]
    turns += [(1, k, ("user", "assistant")[k % 2 == 0], f"turn {k} " * 20) for k in range(3, 60)]
    windows = chat.training_windows(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), 512, 128)
    read = windows.select("conv_id", "window", "formatted", "repeated", chat.read_turns(F.col("formatted"), F.col("repeated")).alias("own"), chat.learned_text(F.col("formatted"), F.col("loss")).alias("learned"))
    rows = sorted(read.collect(), key=lambda r: (r["conv_id"], r["window"]))
    for conv in (1, 2, 3):
        want = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        own = [r for r in rows if r["conv_id"] == conv]
        assert [tuple(t) for r in own for t in r["own"]] == want
        assert "".join(r["learned"] for r in own) == "".join(t for role, t in want if role == "assistant")
    later = [r for r in rows if r["conv_id"] == 1][1:]
    assert later and all("be kind" in r["formatted"] and r["repeated"] > 1 and len(r["formatted"]) < 4 * 512 + 200 for r in later)


def test_licence_notices(spark):
    rows = [(1, "code\n# Licensed under the Apache License, Version 2.0\nmore"), (1, "released under the mit license"), (2, "a river under the bridge"), (3, None), (4, "")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"], r["lines"]) for r in found) == [(1, "Apache-2.0", 1), (1, "MIT", 1)]


def test_usual_licence_headers(spark):
    """Wrapped over lines, behind comment signs, and followed by more text."""
    texts = {
        "MIT": "// Permission is hereby granted, free of charge, to any person obtaining a copy\n// of this software and associated documentation files (the \"Software\"), to deal\n// in the Software without restriction",
        "GPL-3.0": " * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.\n *",
        "BSD-3-Clause": "// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file.",
    }
    rows = [*texts.values(), "released under the MIT License. See the LICENSE file for details.", "the end of the river.\nSee the stone. Any other version of it"]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(0, "MIT"), (1, "GPL-3.0"), (2, "BSD-3-Clause"), (3, "MIT")]
    assert licenses.find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
