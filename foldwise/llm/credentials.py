"""Secrets left in texts, told from copied examples by who else has them.

A value that many owners hold is an example from documentation.  One that
stands with few owners and looks random may still open a door.  Values leave
this module as hashes only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.store import stored


@dataclass(frozen=True)
class Kind:
    """Text to look for; the value is its `group`, which must have `least` characters."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


KINDS = (
    Kind("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Kind("access", r"AKIA[A-Z0-9]{16,}"),
    Kind("hex", r"[0-9a-f]{24,}"),
    Kind("mixed", r"[A-Za-z0-9_-]{20,}"),
)
#: A mixed value has all of these.
MIXED = ("[a-z]", "[A-Z]", "[0-9]")
#: Values with fewer different characters are placeholders.
LEAST_VARIETY = 8
#: A value with more than this share of all finds is joined apart from the others; at most so many values have it.
OFTEN = 1000
#: Lengths that are added up in one go.
SUMMED = 256


def find_secrets(docs: DataFrame, repository: str = "repository", owner: str = "owner", most_owners: int = 2) -> DataFrame:
    """Every find in ``docs`` (doc_id, text and the two named columns; others are ignored), one row each.

    Returns doc_id, kind, start and end (code points, end exclusive),
    value_hash, repositories and owners (how many different ones hold the
    value anywhere) and verdict: ``example`` for a value with more than
    `most_owners` owners, ``placeholder`` for one with few different
    characters, else ``live``.  Finds of one kind do not overlap, those of
    different kinds may.  A null repository or owner is not counted.  Null and
    empty texts and an empty table have no finds; repeated rows repeat theirs.
    """
    spans = F.concat(*[_spans(F.col("text"), kind) for kind in KINDS])
    named = docs.select("doc_id", "text", F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"))
    found = stored(named.select("doc_id", "repository", "owner", F.inline(spans)), "secrets")

    held = found.groupBy("value_hash").agg(F.count("*").alias("finds"))
    for column, counted in (("repository", "repositories"), ("owner", "owners")):
        different = found.select("value_hash", column).distinct().groupBy("value_hash").agg(F.count(column).alias(counted))
        held = held.join(different, "value_hash")
    held = stored(held, "secrets")
    often = F.col("finds") * OFTEN > found.count()
    common = F.broadcast(held.where(often))
    judged = found.join(common, "value_hash").unionByName(found.join(common, "value_hash", "left_anti").join(held.where(~often), "value_hash"))
    verdict = F.when(F.col("owners") > most_owners, "example").when(F.col("variety") < LEAST_VARIETY, "placeholder").otherwise("live")
    return judged.select("doc_id", "kind", "start", "end", "value_hash", "repositories", "owners", verdict.alias("verdict"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts and places of the known forms, and places of these and of live mixed values.

    Each document counts as a repository and its source as the owner.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = find_secrets(docs, repository="doc_id", owner="source")
    form = F.array_position(F.lit([k.name for k in KINDS]), F.col("kind"))
    known = F.col("kind") != "mixed"
    place = F.struct("start", form.alias("form"), F.concat_ws(":", "kind", "start", "end").alias("place"))
    each = found.where(known | (F.col("verdict") == "live")).groupBy("doc_id").agg(
        *[F.count_if(F.col("kind") == name).alias(f"n_{name}") for name in ("assign", "access", "hex")],
        F.sort_array(F.collect_list(F.when(known, place))).alias("base"),
        F.sort_array(F.collect_list(place)).alias("all"),
    )
    text = lambda spans: F.coalesce(F.array_join(F.col(spans)["place"], ","), F.lit(""))
    return docs.select("doc_id").join(each, "doc_id", "left").select(
        "doc_id", *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_assign", "n_access", "n_hex")], F.sha2(text("base"), 256).alias("base_sha256"), text("all").alias("spans")
    )


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often `use` names it."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, kind: Kind) -> Column:
    """kind, start, end, value_hash and variety of each match.

    Spark gives the matches and the texts between them, but no positions.  A
    match ends where the lengths of all that came before it, and its own, add up to.
    """
    whole = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)) if kind.group else whole

    def placed(matches: Column) -> Column:
        lengths = F.zip_with(F.split(text, kind.pattern, -1), matches["whole"], lambda gap, match: F.length(gap) + F.length(match))
        rows = F.arrays_zip(matches["whole"].alias("whole"), matches["value"].alias("value"), _running_sum(F.slice(lengths, F.lit(1), F.size(matches["whole"]))).alias("end"))
        return F.transform(F.filter(rows, lambda r: _counts(r["value"], kind)), lambda r: _span(r, kind))

    return _bound(F.struct(whole.alias("whole"), value.alias("value")), lambda m: F.when(F.size(m["whole"]) > 0, placed(m)).otherwise(F.array()))


def _counts(value: Column, kind: Kind) -> Column:
    enough = F.length(value) >= kind.least
    for part in MIXED if kind.name == "mixed" else ():
        enough = enough & value.rlike(part)
    return enough


def _span(row: Column, kind: Kind) -> Column:
    variety = F.size(F.array_distinct(F.split(row["value"], "")))
    return F.struct(
        F.lit(kind.name).alias("kind"), (row["end"] - F.length(row["whole"])).alias("start"), row["end"].alias("end"),
        F.sha2(row["value"].cast("binary"), 256).alias("value_hash"), variety.alias("variety"),
    )


def _running_sum(numbers: Column) -> Column:
    """Sums up to each number, by blocks, so that a text with very many matches takes no square of their number."""
    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda a, b: a + b)

    def within(own: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(own) - 1) / SUMMED).cast("int"))
        sums = F.transform(blocks, lambda b: total(F.slice(own, b * SUMMED + 1, F.lit(SUMMED))))

        def added(before: Column) -> Column:
            block = lambda i: F.floor(i / SUMMED).cast("int")
            return F.transform(own, lambda _, i: before[block(i)] + total(F.slice(own, block(i) * SUMMED + 1, i % SUMMED + 1)))

        starts = _bound(sums, lambda s: F.transform(s, lambda _, i: total(F.slice(s, F.lit(1), i))))
        return _bound(starts, added)

    return _bound(numbers, within)
