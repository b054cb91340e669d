"""Documents dealt to weighted shards by a hash tree of regions, racks and shards."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows that are numbered together in one task.
ROWS_AT_ONCE = 50_000


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: its number, where it stands, and how many rows it takes next to the others."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, regions: int = 2, racks: int = 3) -> list[Shard]:
    """Shards of weight one, filling `regions` regions of `racks` racks with equal numbers.

    Shards that are left over, or added later, each open a region of their own.
    """
    size = shards // (regions * racks)
    placed = size * regions * racks
    grid = [Shard(k, f"r{k // (size * racks)}", f"k{k // size % racks}") for k in range(placed)]
    return grid + [Shard(k, f"single{k}", "k0") for k in range(placed, shards)]


def with_new_region(tree: list[Shard]) -> list[Shard]:
    """The tree with one more shard, which takes rows from all others and moves none between them."""
    number = max(s.number for s in tree) + 1
    return [*tree, Shard(number, f"single{number}", "k0")]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard number of a key.

    From the root down, every child of a node draws an exponential number from
    a hash of the key and its own name, divided by the weight below it; the
    least draw wins.  A change of weight alters only the draws on the way from
    the root to the changed shard.  Rows then move only into that subtree
    (or out of it, if it got lighter), and those that enter a node are drawn
    anew among its children.  A shard in a region of its own so takes rows
    only into itself.
    """
    regions: dict[str, dict[str, list[Shard]]] = defaultdict(lambda: defaultdict(list))
    for shard in tree:
        regions[shard.region][shard.rack].append(shard)

    def within_rack(path: str, shards: list[Shard]) -> Column:
        return _least(key, [(f"{path}/{s.number}", s.weight, F.lit(s.number)) for s in shards])

    def within_region(name: str, racks: dict[str, list[Shard]]) -> Column:
        return _least(key, [(f"{name}/{r}", sum(s.weight for s in shards), within_rack(f"{name}/{r}", shards)) for r, shards in racks.items()])

    return _least(key, [(n, sum(s.weight for shards in racks.values() for s in shards), within_region(n, racks)) for n, racks in regions.items()])


def _least(key: Column, children: list[tuple[str, float, Column]]) -> Column:
    """What the child with the least draw gives; only that child's own draws are made."""
    if len(children) == 1:
        return children[0][2]
    draws = []
    for place, (name, weight, _) in enumerate(children):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(place).alias("place")))
    winner = F.array_min(F.array(*draws))["place"]
    return F.element_at(F.transform(F.array(winner), lambda w: _choose(w, [c for _, _, c in children])), 1)


def _choose(winner: Column, results: list[Column]) -> Column:
    chosen = F.when(winner == 0, results[0])
    for place, result in enumerate(results[1:], 1):
        chosen = chosen.when(winner == place, result)
    return chosen


def deal(docs: DataFrame, tree: list[Shard]) -> DataFrame:
    """Add shard and slot, a number without gaps from 0 within the shard.

    The doc_id alone decides the shard; rows without one are dealt by a hash of
    all their columns.  Columns named shard or slot are replaced.  Slots follow
    a hash order of the rows.  Each task numbers one slice of a shard, and the
    slices' sizes, one row each, give where their numbers begin; no task holds
    a whole shard.  Rows that are equal in all columns may swap their slots.
    """
    plain = docs.drop("shard", "slot")
    content = F.xxhash64(*[F.col(f"`{c}`") for c in plain.columns])
    slices = max(1, docs.count() // (ROWS_AT_ONCE * len(tree)) + 1)
    key = F.coalesce(F.col("doc_id").cast("long"), content)
    placed = plain.select("*", shard_of(key, tree).alias("shard"), F.pmod(F.xxhash64(key), F.lit(slices)).alias("_slice"))
    own = Window.partitionBy("shard", "_slice")
    sizes = placed.groupBy("shard", "_slice").count()
    earlier = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("shard", "_slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_begin"))
    numbered = placed.withColumn("_row", F.row_number().over(own.orderBy(F.col("doc_id"), content)))
    return numbered.join(begins, ["shard", "_slice"]).select(*plain.columns, "shard", (F.col("_begin") + F.col("_row") - 1).alias("slot"))


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write dealt documents as Parquet, a folder for each shard."""
    dealt.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of each document among 24, with its size and checksum, and its shard among 25."""
    tree = even_tree(24)
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    grown = shard_of(F.col("doc_id"), with_new_region(tree)).alias("grown_shard")
    return deal(docs, tree).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown)
