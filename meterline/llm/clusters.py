"""Clusters of vectors around centres, in exact whole numbers.

Vectors and centres are turned into Walsh-Hadamard coefficients, which keep distances: the
squared differences of all 64 coefficients add up to 64 times the squared distance. The first
ones compare whole vectors, halves and quarters, the later ones finer parts. Added up in that
order, the sum only grows, so a centre is out as soon as its sum exceeds the full distance of
a promising one. What is left after the last coefficient is exact, ties included.

Each round is one pass over the vectors. Tasks send back sums for each centre, never vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.session import run_folder
from meterline.sources.tables import read_table

SIZE = 64
SCALE = 256
CENTRES = 40
ROUNDS = 5
SEED = 2
# Larger components don't leave room in 64 bits for the sum of all squared differences.
LARGEST = 1 << 16
# Coefficients added in one go, coarse to fine.
STEPS = (0, 8, 16, 32, SIZE)
ROWS = 4096


def coefficients(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of whole-number vectors, the coarsest first."""
    out, width = vectors.reshape(len(vectors), 1, SIZE), SIZE
    while width > 1:
        width //= 2
        left, right = out[:, :, :width], out[:, :, width:]
        # The sums of a part come before its differences.
        out = np.concatenate([left + right, left - right], axis=1)
    return out.reshape(len(vectors), SIZE)


def nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centre of every vector, the smaller one of equals, and the squared
    distance. Both arguments are coefficients."""
    end = STEPS[1]
    coarse = np.square(vectors[:, None, :end] - centres[None, :, :end]).sum(axis=2)
    bound = np.square(vectors - centres[coarse.argmin(axis=1)]).sum(axis=1)
    rows, picks = np.nonzero(coarse <= bound[:, None])
    sums = coarse[rows, picks]
    for begin, end in zip(STEPS[1:-1], STEPS[2:]):
        sums = sums + np.square(vectors[rows, begin:end] - centres[picks, begin:end]).sum(axis=1)
        left = sums <= bound[rows]
        rows, picks, sums = rows[left], picks[left], sums[left]
    order = np.lexsort((picks, sums, rows))
    first = order[np.searchsorted(rows, np.arange(len(vectors)))]
    return picks[first], sums[first] // SIZE


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors as whole numbers, floor(256 * component)."""
    for batch in batches:
        batch = batch.filter(pc.equal(pc.list_value_length(batch.column("vector")), SIZE))
        values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, SIZE)
        usable = (np.abs(values) < LARGEST).all(axis=1)
        whole = np.floor(SCALE * values[usable]).astype(np.int64)
        offsets = np.arange(len(whole) + 1, dtype=np.int32) * SIZE
        yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(pa.array(usable)),
                                          pa.ListArray.from_arrays(offsets, whole.ravel())], ["vec_id", "vector"])


def _blocks(batches: Iterator[pa.RecordBatch], centres: np.ndarray):
    """(rows, vectors, cluster, distance) for a few thousand vectors at a time."""
    centres = coefficients(centres)
    for batch in batches:
        for begin in range(0, batch.num_rows, ROWS):
            rows = batch.slice(begin, ROWS)
            vectors = rows.column("vector").flatten().to_numpy().reshape(-1, SIZE)
            yield rows, vectors, *nearest_centres(coefficients(vectors), centres)


def cluster_sums(whole: DataFrame, centres: np.ndarray) -> list:
    """For every centre with vectors: cluster, n, distance (summed) and total (summed vectors).
    Each task returns one row for each centre."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centres), SIZE + 2), np.int64)
        for _, vectors, cluster, distance in _blocks(batches, centres):
            np.add.at(total, cluster, np.column_stack([np.ones(len(vectors), np.int64), distance, vectors]))
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(centres), dtype=np.int32), "sums": list(total)})

    sums = whole.mapInArrow(add, "cluster int, sums array<long>")
    return (sums.groupBy("cluster")
            .agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(SIZE + 2)]).alias("sums"))
            .where("sums[0] > 0").select("cluster", F.col("sums")[0].alias("n"), F.col("sums")[1].alias("distance"),
                                         F.slice("sums", 3, SIZE).alias("total")).collect())


def whole_vectors(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """vec_id and vector in whole numbers, stored once for all passes over them."""
    folder = f"{run_folder(vectors.sparkSession, 'clusters')}/vectors"
    (vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(column).cast("array<double>").alias("vector"))
     .where("vector is not null").mapInArrow(_whole, "vec_id long, vector array<long>").write.parquet(folder))
    return vectors.sparkSession.read.parquet(folder)


def fit_centres(whole: DataFrame, centres: int = CENTRES, rounds: int = ROUNDS, seed: int = SEED) -> np.ndarray:
    """Centres of the clusters after ``rounds`` rounds, from ``centres`` vectors drawn by the hash
    of their ids. A centre without vectors stays where it is. Only centres reach the driver."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.where("vec_id is not null").orderBy(drawn, "vector").limit(centres).collect()
    found = np.array([row.vector for row in first], np.int64).reshape(-1, SIZE)
    for _ in range(rounds if len(found) else 0):
        for row in cluster_sums(whole, found):
            found[row.cluster] = [total // row.n for total in row.total]
    return found


def assign_clusters(whole: DataFrame, centres: np.ndarray) -> DataFrame:
    """vec_id, cluster and squared distance of every vector of ``whole``."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, cluster, distance in _blocks(batches, centres):
            yield pa.RecordBatch.from_arrays([rows.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    return (whole if len(centres) else whole.limit(0)).mapInArrow(assign, "vec_id long, cluster int, distance long")


def cluster_vectors(vectors: DataFrame) -> DataFrame:
    """The cluster of every usable vector among ``vectors`` (vec_id, embedding).

    Returns vec_id, cluster, distance (squared, in steps of 1/256), cluster_inertia and inertia
    (distances summed over the cluster and over all) and centroid_sha256, a digest of the
    cluster's centre. Vectors take no part if they are null, don't have 64 components, or hold a
    null or non-finite one, or one of 65,536 or more. Rows that repeat an id are clustered each
    for itself; one without an id gets a cluster but is never a first centre. Fewer than 40
    vectors make as many clusters. Other columns are left out.
    """
    spark, whole = vectors.sparkSession, whole_vectors(vectors)
    centres = fit_centres(whole)
    sums = cluster_sums(whole, centres) if len(centres) else []
    inertia = sum(row.distance for row in sums)
    digests = [hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in centres.tolist()]
    about = spark.createDataFrame([(row.cluster, row.distance, inertia, digests[row.cluster]) for row in sums],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assign_clusters(whole, centres).join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of the stored embeddings."""
    return cluster_vectors(read_table(spark, base_dir, "embeddings"))
