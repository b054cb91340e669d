"""Document fingerprints by I-Match with several randomised lexicons.

Terms that are neither rare nor everywhere say what a text is about.  Its
fingerprint hashes, for each of several random parts of that lexicon, the
sorted terms that the text has of it.  An edit changes only the parts whose
terms it touches, so the share of equal parts tells how alike two texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms are known by a hash of this many bits, which bounds the tables of their counts and of the lexicon.
TERM_BITS = 16
#: The band of document shares that the lexicon takes: inverse document frequencies of 1.6 to 4.6.
LEAST_SHARE, MOST_SHARE = 0.01, 0.2
#: Random lexicon parts, as (lowest bit, bits, parts): the named bits of a term's hash say which part it is in, if any.
#: Parts take one term in 8, 64 and 512: short texts need the large ones, long texts the small ones.
PARTS = ((0, 3, 8), (3, 6, 16), (7, 9, 8))
PART_DIGITS = 8
EMPTY = "0" * PART_DIGITS
#: What parts terms besides the space.
WHITE_SPACE = "\t\n\v\f\r"


def terms(text: Column) -> Column:
    """Hashes of a text's distinct lower-cased runs between white space; a null text has none."""
    spaced = F.translate(F.lower(F.coalesce(text, F.lit(""))), WHITE_SPACE, " " * len(WHITE_SPACE))
    found = F.array_remove(F.split(spaced, " "), "")
    return F.array_distinct(F.transform(found, lambda w: F.xxhash64(w).bitwiseAND(F.lit((1 << TERM_BITS) - 1)).cast("int")))


def lexicon(docs: DataFrame) -> list[int]:
    """Terms that a share of LEAST_SHARE to MOST_SHARE of all documents hold.

    There are never more of them than the mean number of distinct terms in a
    document divided by LEAST_SHARE, however large the corpus is.
    """
    counts = docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    total = docs.count()
    band = counts.where(F.col("count").between(LEAST_SHARE * total, MOST_SHARE * total))
    return sorted(r["term"] for r in band.select("term").collect())


def with_fingerprint(docs: DataFrame, text: str, name: str, lexicon: list[int]) -> DataFrame:
    """Add column `name`, the fingerprint of column `text`.

    It has PART_DIGITS hexadecimal digits for each lexicon part, zeros where
    the text has no term of it.  A text without any lexicon term is
    fingerprinted by all its terms.  Null and empty texts have zeros only.
    """
    words = [0] * (1 << TERM_BITS - 6)
    for term in lexicon:
        words[term >> 6] |= 1 << (term & 63)
    bits_of_terms = F.expr("array(" + ",".join(f"{w - (w >> 63 << 64)}BD" for w in words) + ")").cast("array<long>")
    held = docs.withColumn("_all", terms(F.col(text))).withColumn("_held", F.filter("_all", lambda t: F.getbit(F.get(bits_of_terms, F.shiftright(t, 6)), t.bitwiseAND(F.lit(63))) == 1))
    chosen = held.withColumn("_terms", F.array_sort(F.when(F.size("_held") > 0, F.col("_held")).otherwise(F.col("_all"))))
    levels = {f"_level{low}": _in_level(F.col("_terms"), low, bits, count) for low, bits, count in PARTS}
    chosen = chosen.withColumns(levels)
    parts = [_part(f"_level{low}", low, bits, number) for low, bits, count in PARTS for number in range(count)]
    return chosen.withColumn(name, F.concat(*parts)).drop("_all", "_held", "_terms", *levels)


def _in_level(terms: Column, low: int, bits: int, count: int) -> Column:
    return F.filter(terms, lambda t: _field(t, low, bits) < count)


def _field(term: Column, low: int, bits: int) -> Column:
    return F.shiftright(term, low).bitwiseAND(F.lit((1 << bits) - 1))


def _part(level: str, low: int, bits: int, number: int) -> Column:
    """Digits of the hash of a level's sorted terms in one part."""
    mine = F.filter(level, lambda t: _field(t, low, bits) == number)
    digits = F.substring(F.lpad(F.hex(F.xxhash64(mine)), 16, "0"), 17 - PART_DIGITS, PART_DIGITS)
    return F.when(F.size(mine) == 0, EMPTY).otherwise(digits)


def likeness(a: Column, b: Column) -> Column:
    """The share of equal parts among those that either text has; 1 for equal fingerprints."""
    pairs = [(F.substring(a, k * PART_DIGITS + 1, PART_DIGITS), F.substring(b, k * PART_DIGITS + 1, PART_DIGITS)) for k in range(sum(p[2] for p in PARTS))]
    either, same = F.lit(0), F.lit(0)
    for x, y in pairs:
        either += F.when((x != EMPTY) | (y != EMPTY), 1).otherwise(0)
        same += F.when((x != EMPTY) & (x == y), 1).otherwise(0)
    return F.when(a == b, 1.0).otherwise(same / F.greatest(either, F.lit(1)))
