"""Exact k-means over integer vectors that skips most distances (norm-of-sum bounds).

Each vector keeps its distance to its own centroid and a lower bound on the
distance to every other one, both with the round in which they were measured.
All past centroids are kept.  A later round loosens a stored bound by how far
the centroid has moved in total since that round, which is never more than the
sum of its steps.  Only vectors whose loosened bounds overlap are measured again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.store import stored

#: Components become whole numbers in this unit.
STEPS = 256
#: Share by which bounds must differ, so that rounding never decides.
SLACK = 1e-9
STATE = "vec_id long, point array<long>, cluster int, before int, own double, own_at int, others double, others_at int"
RESULT = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, seed: int = 2) -> DataFrame:
    """Assign each vector of ``vectors`` (vec_id, embedding) to the nearest of `clusters` centroids.

    Vectors with another number of components than `size`, or with a null or
    non-finite one, are left out; other columns are ignored.  A component x
    counts as floor(256 x).  The centroids start as the vectors whose hashes of
    seed and id are smallest, and each round moves them to the floored means.
    Of equally near centroids the one with the smaller number wins, and an
    empty cluster keeps its centroid.  Repeated rows count each time; rows
    without an id are assigned too, but start no cluster before others do.
    With fewer vectors than clusters, each starts one; an empty table gives an
    empty result.  Returns vec_id, cluster, distance (squared), cluster_inertia,
    inertia and centroid_sha256.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False)))
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * STEPS))
    points = vectors.where((F.size(x) == size) & finite).select(F.col("vec_id").cast("long"), whole.alias("point"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = points.orderBy(order.asc_nulls_last(), "point").limit(clusters).collect()
    history = [np.array([r["point"] for r in first], np.int64).reshape(-1, size)]

    unseen = {"cluster": "int", "before": "int", "own": "double", "own_at": "int", "others": "double", "others_at": "int"}
    state = points.select("*", *[F.lit(-1).cast(kind).alias(name) for name, kind in unseen.items()])
    totals = np.zeros((len(first), size + 1), np.int64)
    for _ in range(rounds):
        state = stored(_assigned(state, history), "clusters")
        totals += _moved(state, totals.shape)
        counts = totals[:, -1:]
        history.append(np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), history[-1]))

    found = stored(_assigned(state, history, all_distances=True).select("vec_id", "cluster", F.col("own").cast("long").alias("distance")), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in history[-1].tolist()]
    rows = [(c, n, sum(inertia.values()), digests[c]) for c, n in inertia.items()]
    # One row for each cluster.
    return found.join(F.broadcast(found.sparkSession.createDataFrame(rows, RESULT)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Forty clusters of all embeddings."""
    return cluster_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))


def _assigned(state: DataFrame, history: list[np.ndarray], all_distances: bool = False) -> DataFrame:
    past = np.stack(history)
    return state.mapInArrow(lambda batches: _assign(batches, past, all_distances), STATE)


def _moved(state: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """What the vectors that changed their cluster add to each cluster's component sums and count."""
    sides = F.array(F.struct(F.col("cluster"), F.lit(1).alias("sign")), F.struct(F.col("before").alias("cluster"), F.lit(-1).alias("sign")))
    moves = state.where("cluster <> before").select("point", F.inline(sides)).where("cluster >= 0")
    sums = [F.sum(F.col("point")[k] * F.col("sign")) for k in range(shape[1] - 1)]
    change = np.zeros(shape, np.int64)
    for cluster, *added in moves.groupBy("cluster").agg(*sums, F.sum("sign")).collect():
        change[cluster] = added
    return change


def _assign(batches: Iterator[pa.RecordBatch], past: np.ndarray, all_distances: bool) -> Iterator[pa.RecordBatch]:
    """One round: `own` is the squared distance to the vector's centroid in round `own_at`."""
    now, centroids = len(past) - 1, past[-1]
    moved = np.sqrt(((past - centroids).astype(np.float64) ** 2).sum(axis=2))
    most = np.array([np.delete(moved, c, axis=1).max(axis=1, initial=0) for c in range(len(centroids))]).T.reshape(moved.shape)
    for batch in batches:
        if not batch.num_rows:
            continue
        points = batch.column("point").flatten().to_numpy().reshape(batch.num_rows, -1)
        points, centers = _exact(points, centroids)
        cluster, own, own_at, others, others_at = (batch.column(c).to_numpy().copy() for c in ("cluster", "own", "own_at", "others", "others_at"))
        before = cluster.copy()

        def unsure(rows: np.ndarray) -> np.ndarray:
            high = np.sqrt(own[rows]) + moved[own_at[rows], cluster[rows]]
            low = others[rows] - most[others_at[rows], cluster[rows]]
            return rows[high + SLACK * (high + 1) >= low]

        known = np.flatnonzero(cluster >= 0)
        again = known if all_distances else unsure(known)
        own[again] = ((points[again] - centers[cluster[again]]) ** 2).sum(axis=1)
        own_at[again] = now
        scan = np.concatenate([np.flatnonzero(cluster < 0), unsure(again)])
        if len(scan):
            near = points[scan]
            squares = (near**2).sum(axis=1)[:, None] - 2 * (near @ centers.T) + (centers**2).sum(axis=1)
            cluster[scan] = squares.argmin(axis=1)
            at = np.arange(len(scan)), cluster[scan]
            own[scan] = squares[at]
            squares[at] = np.inf
            others[scan] = np.sqrt(squares.min(axis=1))
            own_at[scan] = others_at[scan] = now
        yield pa.record_batch(
            {"vec_id": batch.column("vec_id"), "point": batch.column("point"), "cluster": cluster, "before": before, "own": own, "own_at": own_at, "others": others, "others_at": others_at}
        )


def _exact(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as floats, in which whole squared distances below 2**53 are exact."""
    widest = 2 * max(abs(int(end)) for part in (points, centroids) for end in (part.min(), part.max()))
    if points.shape[1] * widest**2 >= 1 << 53:
        raise OverflowError("components are too large for exact squared distances")
    return points.astype(np.float64), centroids.astype(np.float64)
