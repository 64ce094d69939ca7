"""All pairs of similar vectors, by tiles of 8-bit products with proven error bounds.

Each vector is scaled to length one and rounded to 8-bit steps.  If ``u`` is a
unit vector, ``r`` its rounded form and ``e`` the length of ``u - r``, then the
true product of two vectors differs from the rounded one by at most
``|r1| * e2 + e1``.  A tile of vectors is multiplied with another in one matrix
product of small whole numbers, which single precision holds exactly.  Pairs
whose bound clears the threshold on either side are decided by it; only pairs
within the bound are computed again in double precision.

Every two tiles meet in exactly one task.  A task returns, for each vector, its
number of links and the smallest id it is connected to, so a large group of
equal vectors never becomes a list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.components import connected_components
from saleslake.llm.tables import map_batches, stored

TILE = 4096
STRIP = 512


class Tile:
    """Vectors of one tile with their rounded forms and error bounds."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        self.unit /= np.linalg.norm(self.unit, axis=1, keepdims=True)
        self.step = np.abs(self.unit).max(axis=1) / 127
        self.steps = np.rint(self.unit / self.step[:, None]).astype(np.int8)
        rounded = self.steps * self.step[:, None]
        self.length = np.linalg.norm(rounded, axis=1)
        self.error = np.linalg.norm(self.unit - rounded, axis=1) + 1e-12


def linked(a: Tile, b: Tile, threshold: float) -> np.ndarray:
    """Which vectors of ``a`` have cosine of at least ``threshold`` with which of ``b``."""
    out = np.empty((len(a.ids), len(b.ids)), bool)
    right = b.steps.T.astype(np.float32)
    # Sums of at most 1040 products of 8-bit numbers stay below 2**24 and are exact.
    width = 1040
    for start in range(0, len(a.ids), STRIP):
        s = slice(start, start + STRIP)
        left = a.steps[s].astype(np.float32)
        near = left[:, :width] @ right[:width]
        for k in range(width, left.shape[1], width):
            near = near + (left[:, k : k + width] @ right[k : k + width]).astype(np.float64)
        slack = (a.length[s].max() * b.error.max() + a.error[s].max()) * (1 + 1e-5) + 1e-5
        possible = near >= ((threshold - slack) / a.step[s])[:, None].astype(np.float32) / b.step.astype(np.float32)
        i, j = np.nonzero(possible)
        value = near[i, j] * a.step[s][i] * b.step[j]
        bound = a.length[s][i] * b.error[j] + a.error[s][i]
        above = value - bound >= threshold
        open_pairs = np.flatnonzero(~above & (value + bound >= threshold))
        for k in range(0, len(open_pairs), 1 << 16):
            p = open_pairs[k : k + (1 << 16)]
            above[p] = np.einsum("ij,ij->i", a.unit[s][i[p]], b.unit[j[p]]) >= threshold
        out[s] = False
        out[start + i[above], j[above]] = True
    return out & (a.ids[:, None] != b.ids[None, :])


def smallest_reachable(links: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the rows and columns of ``links``, the smallest id they are connected to inside it."""
    largest = np.iinfo(np.int64).max
    while True:
        low_a, low_b = a.copy(), b.copy()
        for start in range(0, len(a), STRIP):
            s = slice(start, start + STRIP)
            low_a[s] = np.minimum(a[s], np.where(links[s], b[None, :], largest).min(axis=1, initial=largest))
            low_b = np.minimum(low_b, np.where(links[s], low_a[s][:, None], largest).min(axis=0, initial=largest))
        if (low_a == a).all() and (low_b == b).all():
            return a, b
        a, b = low_a, low_b


def _compare(threshold: float):
    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """The rows of one pair of tiles at a time; they arrive sorted by it."""
        now, parts = None, []
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            for start, stop in zip(cuts[:-1], cuts[1:]):
                key = tuple(int(k) for k in keys[:, start])
                if key != now:
                    if parts:
                        yield now, pa.Table.from_batches(parts)
                    now, parts = key, []
                parts.append(batch.slice(start, stop - start))
        if parts:
            yield now, pa.Table.from_batches(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (size, one, two), rows in tasks(batches):
            rows = rows.combine_chunks()
            tile = rows.column("tile").to_numpy()
            ids, keys = rows.column("vec_id").to_numpy(), rows.column("vector_key").to_numpy()
            vectors = rows.column("embedding").chunk(0).flatten().to_numpy().astype(np.float64).reshape(-1, size)
            first, second = np.flatnonzero(tile == one), np.flatnonzero(tile == two)
            a = Tile(ids[first], vectors[first])
            b = a if one == two else Tile(ids[second], vectors[second])
            links = linked(a, b, threshold)
            rows_with, cols_with = links.any(axis=1), links.any(axis=0)
            among = links[np.ix_(rows_with, cols_with)]
            low_a, low_b = smallest_reachable(among, a.ids[rows_with], b.ids[cols_with])
            sides = [(first[rows_with], among.sum(axis=1), low_a)]
            if one != two:
                sides.append((second[cols_with], among.sum(axis=0), low_b))
            for who, count, low in sides:
                yield pa.record_batch(
                    [pa.array(ids[who]), pa.array(keys[who]), pa.array(count.astype(np.int64)), pa.array(low)],
                    names=["vec_id", "vector_key", "n_links", "low"],
                )

    return run


def similar_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link vectors by cosine and group what the links connect.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Returns one row per input row: ``vec_id, n_links`` (other vectors at or
    above ``threshold``), ``component_id`` (the smallest ``vec_id`` reachable)
    and ``kept`` (whether that is the row's own id).

    A vector that is null, empty or zero, or holds a null, NaN or infinite
    component, links with nothing, and so do vectors of different lengths.
    Repeated rows count as one vector, and rows that share a ``vec_id`` do not
    count as each other's links.  A row without an id has a null component and
    is kept.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).withColumn(
        "vector_key", F.xxhash64("embedding")
    )
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = (
        rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
        .dropDuplicates(["vec_id", "vector_key"])
        .withColumn("size", F.size("embedding"))
    )
    tiles = -(-vectors.count() // TILE) or 1
    spread = usable.withColumn("tile", F.pmod(F.xxhash64("vec_id", "vector_key"), F.lit(tiles)).cast("int"))
    dealt = spread.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))).select(
        "size",
        F.least("tile", "other").alias("one"),
        F.greatest("tile", "other").alias("two"),
        "tile",
        "vec_id",
        "vector_key",
        "embedding",
    )
    dealt = dealt.repartition("size", "one", "two").sortWithinPartitions("size", "one", "two")
    found = stored(
        map_batches(dealt, _compare(threshold), "vec_id long, vector_key long, n_links long, low long"), "vector_links"
    )
    counts = found.groupBy("vec_id", "vector_key").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(found.select("vec_id", "low")).withColumnRenamed("id", "vec_id")
    return (
        rows.select("vec_id", "vector_key")
        .join(counts, ["vec_id", "vector_key"], "left")
        .join(components, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
            F.coalesce(F.col("component").isNull() | (F.col("component") == F.col("vec_id")), F.lit(True)).alias("kept"),
        )
    )
