"""Near-duplicate documents by b-bit MinHash.

Each document becomes the set of its distinct word shingles.  The minima of
many hash functions are taken once: groups of them (bands) find candidates,
and the low two bits of each are kept as a packed signature.  The signature
of a candidate pair gives a collision-corrected estimate of their similarity
by counting bits; pairs that may be similar enough are confirmed on the full
sets, and the confirmed links are closed into groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.store import stored
from foldwise.llm.tokens import lower_ascii, mix, run_hashes, text_blocks, text_bytes, words
from foldwise.operators.components import connected_components

BANDS, ROWS = 32, 5
HASHES = BANDS * ROWS
KEPT_BITS = 2
#: How far a signature's estimate may fall below the limit before the pair is given up: five standard errors.
MARGIN = 0.2
#: About how many shingles one part of a bucket holds when all its members are compared.
PART = 1 << 20
#: What a member counts for besides its shingles, so that a part has at most some thousand members.
MEMBER = 512

SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature array<long>"


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of `percent` or more.

    Words are runs of other characters than space, tab, line feed, vertical
    tab, form feed and carriage return, with A-Z lower-cased.  A text of fewer
    words than a shingle is one shingle; a text without words, or a null one,
    has none and links with nothing.  Returns for each row of ``docs``
    (doc_id, text; other columns are ignored): doc_id, n_shingles,
    component_id (the smallest doc_id reachable over links, itself included)
    and kept (doc_id = component_id).  Rows that repeat a doc_id count as one
    document.  A row without doc_id stays only if no row with one has its
    shingles.

    Documents with equal sets are one class, and only its smallest doc_id
    takes part in the search, so a text copied a million times costs one
    candidate.  In each band bucket every member is first compared with the
    bucket's smallest and largest id, and the confirmed links make groups.
    Where a bucket then still holds more than one group, its members meet in
    cells of bounded size, together with their full sets.  A cell judges every
    likely pair of different groups and gives back only links that join two
    groups, so every pair that shares a bucket is either judged or already in
    one group, and no table of pairs is made.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(texts.mapInArrow(lambda batches: _sketch(batches, shingle_words), SKETCH), "sketches")
    classes = sketches.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class_id"))
    members = sketches.join(classes, ["set_a", "set_b"], "left")
    heads = stored(members.where("doc_id = class_id").select("doc_id", "n_shingles", "bands", "signature"), "heads")
    buckets = stored(_shared_buckets(heads), "buckets")

    shingles = stored(_shingles(texts, buckets, shingle_words), "shingles")

    least = percent / 100 - MARGIN
    first = stored(_likely(_to_bucket_ends(buckets), heads, least), "candidates")
    links = stored(_confirmed(first, shingles, percent), "links")
    cells = _cells(_members_apart(buckets, connected_components(links), heads)).join(shingles, "doc_id")
    joining = cells.groupBy("band", "row", "column").applyInArrow(lambda cell: _joining_links(cell, percent, least), "a long, b long")
    groups = connected_components(links.union(joining))
    found = (
        members.select("doc_id", "n_shingles", "class_id")
        .join(groups, F.col("class_id") == F.col("node"), "left")
        .withColumn("component_id", F.coalesce("component", "class_id", "doc_id"))
    )
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())
    return found.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate documents on pairs of neighbouring words."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), shingle_words=2)


def _shared_buckets(heads: DataFrame) -> DataFrame:
    """(band, doc_id, n_shingles, low, high) of every bucket with more than one member."""
    buckets = heads.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    ends = buckets.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    return buckets.join(ends, "band")


def _to_bucket_ends(buckets: DataFrame) -> DataFrame:
    return _ordered(buckets.select("doc_id", F.explode(F.array("low", "high")).alias("other")).where("doc_id <> other"))


def _members_apart(buckets: DataFrame, groups: DataFrame, heads: DataFrame) -> DataFrame:
    """Members of the buckets that still hold several groups, with their own group and the bucket's largest.

    `rows` and `columns` say into how many parts the members outside the
    largest group, and all members, are dealt when they are compared.
    """
    named = buckets.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    named = named.select("band", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("group"))
    sizes = named.groupBy("band", "group").agg(F.sum(F.col("n_shingles") + MEMBER).alias("n"))
    shapes = sizes.groupBy("band").agg(F.sum("n").alias("size"), F.max(F.struct("n", "group")).alias("main")).where("size > main.n")
    shapes = shapes.select("band", F.col("main.group").alias("main"), F.ceil((F.col("size") - F.col("main.n")) / PART).alias("rows"), F.ceil(F.col("size") / PART).alias("columns"))
    return named.drop("n_shingles").join(shapes, "band").join(heads.select("doc_id", "signature"), "doc_id")


def _cells(members: DataFrame) -> DataFrame:
    """Each member once in every cell of its bucket's grid where it has to meet others.

    All members are dealt to the columns, and those outside the largest group
    also to the rows.  A cell holds one part of each.
    """

    def cells(count: str, cell: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0).cast("long"), F.col(count) - 1), cell)

    row, column = F.pmod(F.xxhash64("doc_id"), "rows"), F.pmod(F.xxhash64("doc_id"), "columns")
    in_column = cells("rows", lambda r: F.struct(r.alias("row"), column.alias("column")))
    in_row = cells("columns", lambda c: F.struct(row.alias("row"), c.alias("column")))
    places = F.when(F.col("group") == F.col("main"), in_column).otherwise(F.array_union(in_column, in_row))
    return members.select("band", "doc_id", "group", "signature", F.explode(places).alias("cell")).select("*", "cell.*").drop("cell")


def _joining_links(cell: pa.Table, percent: int, least: float) -> pa.Table:
    """Links between members of different groups, as many as are needed to join those groups.

    Members with the most likely neighbours come first, as an original has
    among its edited copies: once it has drawn them into one group, they need
    not be compared with each other.
    """
    ids, group = cell.column("doc_id").to_numpy(), cell.column("group").to_numpy().copy()
    signatures = cell.column("signature").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)
    lists = cell.column("shingles").combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    names, codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    sets = np.split(codes, np.cumsum(sizes)[:-1])
    neighbours = [np.count_nonzero((_likeness_to(signatures, k) >= percent / 100) & (group != group[k])) for k in range(len(ids))]
    waiting, present, links = np.ones(len(ids), bool), np.zeros(len(names), bool), []
    for k in np.argsort(neighbours)[::-1]:
        waiting[k] = False
        fitting = 100 * np.minimum(sizes, sizes[k]) >= percent * np.maximum(sizes, sizes[k])
        likely = np.flatnonzero(waiting & fitting & (group != group[k]) & (_likeness_to(signatures, k) >= least))
        present[sets[k]] = True
        for other in likely:
            if group[other] != group[k]:
                shared = np.count_nonzero(present[sets[other]])
                if 100 * shared >= percent * (sizes[k] + sizes[other] - shared):
                    links.append((ids[k], ids[other]))
                    group[group == group[other]] = group[k]
        present[sets[k]] = False
    ends = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": ends[:, 0], "b": ends[:, 1]})


def _likeness_to(signatures: np.ndarray, k: int) -> np.ndarray:
    """Estimated similarity of each signature to the k-th one (see :func:`_likeness`)."""
    either = signatures ^ signatures[k]
    differing = np.bitwise_count((either | either >> np.uint64(1)) & np.uint64(0x5555555555555555)).sum(axis=1, dtype=np.int64)
    chance = 0.5**KEPT_BITS
    return (1 - differing / HASHES - chance) / (1 - chance)


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()


def _likely(pairs: DataFrame, heads: DataFrame, least: float) -> DataFrame:
    """Pairs whose signatures are alike enough."""
    left = heads.select(F.col("doc_id").alias("a"), F.col("signature").alias("sig_a"))
    right = heads.select(F.col("doc_id").alias("b"), F.col("signature").alias("sig_b"))
    return pairs.join(left, "a").join(right, "b").where(_likeness(F.col("sig_a"), F.col("sig_b")) >= least).select("a", "b")


def _likeness(x: Column, y: Column) -> Column:
    """Estimated similarity: how often two signatures agree, once chance agreement is taken out."""
    chance = 0.5**KEPT_BITS
    return (1 - _differing(x, y) / HASHES - chance) / (1 - chance)


def _differing(x: Column, y: Column) -> Column:
    """How many of the packed two-bit values differ."""
    low_bits = F.lit(0x5555555555555555)
    total = F.lit(0)
    for k in range(HASHES * KEPT_BITS // 64):
        either = x[k].bitwiseXOR(y[k])
        total = total + F.bit_count(either.bitwiseOR(F.shiftrightunsigned(either, 1)).bitwiseAND(low_bits))
    return total


def _shingles(texts: DataFrame, buckets: DataFrame, shingle_words: int) -> DataFrame:
    """The full shingle sets of all documents that share a bucket."""
    # Nothing bounds how many ids are named, so they are merged with the texts at every size.
    named = buckets.select("doc_id").distinct().hint("merge")
    return texts.join(named, "doc_id", "left_semi").mapInArrow(lambda batches: _sets(batches, shingle_words), "doc_id long, shingles array<long>")


def _confirmed(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Pairs that reach the similarity on their full shingle sets."""
    both = pairs.join(shingles.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a").join(
        shingles.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b"
    )
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _distinct_shingles(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one text after the other, and where each text's begin."""
    data, offsets = text_bytes(batch.column("text"))
    found = words(lower_ascii(data), offsets)
    hashes, first = found.hashes(), found.first
    runs = run_hashes(hashes, length)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        own = runs[a : b - length + 1].copy() if b - a >= length else run_hashes(hashes[a:b], b - a) if b > a else runs[:0]
        own.sort()
        sets.append(own[np.append(True, own[1:] != own[:-1])] if len(own) > 1 else own)
    sizes = np.array([len(s) for s in sets])
    return np.concatenate(sets), np.append(0, np.cumsum(sizes))


def _sets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches):
        shingles, starts = _distinct_shingles(batch, length)
        lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(shingles.view(np.int64)))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "shingles": lists})


def _sketch(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    seeds = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64))
    flips, factors = seeds[:HASHES].astype(np.uint32), seeds[HASHES:].astype(np.uint32) | np.uint32(1)
    for batch in text_blocks(batches):
        shingles, starts = _distinct_shingles(batch, length)
        full = np.flatnonzero(np.diff(starts))
        minima = np.zeros((len(full), HASHES), np.uint32)
        sums = np.zeros((2, batch.num_rows), np.uint64)
        if len(full):
            short = (shingles >> np.uint64(32)).astype(np.uint32)
            for k in range(HASHES):
                minima[:, k] = np.minimum.reduceat((short ^ flips[k]) * factors[k], starts[full])
            sums[0, full] = np.add.reduceat(shingles, starts[full])
            sums[1, full] = np.add.reduceat(mix(shingles ^ seeds[0]), starts[full])
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(full), BANDS)).copy()
        for k in range(ROWS):
            keys = mix(keys * seeds[1] + minima[:, k::ROWS])
        bits = np.unpackbits(minima.astype("<u4").view(np.uint8).reshape(len(full), HASHES, 4)[:, :, :1], axis=2, bitorder="little")
        packed = np.packbits(bits[:, :, :KEPT_BITS].reshape(len(full), -1), axis=1, bitorder="little").view("<i8")
        has_words = np.diff(starts) > 0
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array(np.diff(starts)),
                "set_a": pa.array(sums[0].view(np.int64)),
                "set_b": pa.array(sums[1].view(np.int64)),
                "bands": _lists(keys.view(np.int64), has_words),
                "signature": _lists(packed, has_words),
            }
        )


def _lists(rows: np.ndarray, present: np.ndarray) -> pa.ListArray:
    """One list for each text: the next row of `rows` where `present`, else an empty list."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(present * rows.shape[1])), pa.int32()), pa.array(rows.reshape(-1)))
