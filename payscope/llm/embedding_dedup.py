"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated pseudo-randomly (three rounds of random signs and a fast
Hadamard transform) and hashed to its nearest signed coordinate axis. Two such
hashes make a bucket of one table. A vector lives in its own bucket and also probes
the buckets it nearly fell into. Where vectors of one label meet, their cosine is
computed, and pairs at or above the threshold are links.

Equal vectors with equal labels are one point with a count. Buckets with very many
points are cut into chunks, and every two chunks meet in a task of their own. A pair
that meets in several places is counted in the first only. Tasks return link counts
and one link per point to a representative, never the pairs, and the components of
those links are the groups.

Vectors that are null, zero or hold null or non-finite components, and vectors
without a label, link with nothing, as do vectors of different lengths. Rows that
repeat an id count as vectors of their own; rows without an id link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.components import connected_components
from payscope.llm.storage import written
from payscope.llm.vectors import by_length, unit, usable

MIN_COSINE = 0.93
TABLES = 6
PROBES = 4
CHUNK_POINTS = 1500
SEED = 11


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the row length is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), n // (2 * half), 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def _nearest_axes(x: np.ndarray, rng: np.random.Generator, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The axes nearest to each rotated row, and how much farther each is than the first."""
    for _ in range(3):
        x = hadamard(x * rng.choice([-1.0, 1.0], x.shape[1]))
    size = np.abs(x)
    order = np.argsort(-size, axis=1, kind="stable")[:, :most]
    height = np.take_along_axis(size, order, 1)
    return 2 * order + (np.take_along_axis(x, order, 1) < 0), height[:, :1] - height


def buckets(points: np.ndarray, tables: int = TABLES, probes: int = PROBES, seed: int = SEED) -> np.ndarray:
    """Bucket numbers [point, table, probe]; the first probe is the point's own bucket."""
    width = 1 << max(1, int(np.ceil(np.log2(points.shape[1]))))
    padded = np.zeros((len(points), width))
    padded[:, : points.shape[1]] = points
    rng, out = np.random.default_rng([seed, points.shape[1]]), []
    for _ in range(tables):
        first, loss_1 = _nearest_axes(padded, rng, probes)
        second, loss_2 = _nearest_axes(padded, rng, probes)
        both = (first[:, :, None] * (2 * width) + second[:, None, :]).reshape(len(points), -1)
        loss = (loss_1[:, :, None] + loss_2[:, None, :]).reshape(len(points), -1)
        out.append(np.take_along_axis(both, np.argsort(loss, axis=1, kind="stable")[:, :probes], 1))
    return np.stack(out, 1)


def _meets_first(a: np.ndarray, b: np.ndarray, table: int, bucket: int) -> np.ndarray:
    """Whether pairs of points with these buckets meet here and nowhere before."""
    first = np.ones(len(a), bool)
    for t in range(table + 1):
        at_a = (b[:, t] == a[:, t, :1]).any(1)  # b comes to a's own bucket
        at_b = (a[:, t] == b[:, t, :1]).any(1)
        if t < table:
            first &= ~(at_a | at_b)
        else:
            none = np.iinfo(np.int64).max
            first &= np.minimum(np.where(at_a, a[:, t, 0], none), np.where(at_b, b[:, t, 0], none)) == bucket
    return first


def _link_block(points: dict[str, np.ndarray], min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of linked points, the links counted here, and a representative of each."""
    low, high = points["low"][0], points["high"][0]
    left = np.flatnonzero(points["chunk"] == low)
    right = np.flatnonzero(points["chunk"] == high)
    x, codes, home = points["vector"], points["codes"], points["home"]
    i, j = np.nonzero(x[left] @ x[right].T >= min_cosine)
    i, j = left[i], right[j]
    pair = (home[i] | home[j]) & (i != j)
    if low == high:
        pair &= i < j
    i, j = i[pair], j[pair]
    counts = np.zeros(len(x), np.int64)
    for at in range(0, len(i), 1 << 18):
        a, b = i[at : at + (1 << 18)], j[at : at + (1 << 18)]
        new = _meets_first(codes[a], codes[b], int(points["table"][0]), int(points["bucket"][0]))
        counts += np.bincount(a[new], points["copies"][b[new]], len(x)).astype(np.int64)
        counts += np.bincount(b[new], points["copies"][a[new]], len(x)).astype(np.int64)
    root, before = np.arange(len(x)), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, i, before[j])
        np.minimum.at(root, j, before[i])
        root = root[root]
    linked = np.unique(np.r_[i, j])
    return points["id"][linked], counts[linked], points["id"][root[linked]]


KEY = ["label", "size", "table", "bucket", "low", "high"]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of each key of a sorted partition, for keys with several rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = [batch.column(k).to_numpy(zero_copy_only=False) for k in KEY]
        change = np.zeros(max(0, len(batch) - 1), bool)
        for k in keys:
            change |= k[1:] != k[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), len(batch)]
        if held and len(batch) and any(held[-1].column(k)[-1].as_py() != batch.column(k)[0].as_py() for k in KEY):
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts, cuts[1:]):
            part = batch.slice(a, b - a)
            if b == len(batch):
                held.append(part)
            elif held:
                yield pa.Table.from_batches([*held, part])
                held = []
            elif b - a > 1:
                yield pa.Table.from_batches([part])
    if held:
        yield pa.Table.from_batches(held)


def _number_type(vectors: DataFrame) -> type:
    """NumPy's type for the components as they are stored."""
    return np.float32 if vectors.schema["vector"].dataType.elementType.simpleString() == "float" else np.float64


def _points(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """Distinct vectors of each label, as stored, with their buckets."""
    stored = _number_type(vectors)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in by_length(batch.column("vector")):
                own = batch.take(pa.array(rows))
                codes = buckets(unit(matrix), tables, probes).reshape(len(rows), -1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    own.column("label"), own.column("id"), own.column("copies"),
                    pa.array(np.full(len(rows), matrix.shape[1]), pa.int32()),
                    pa.array([v.tobytes() for v in matrix.astype(stored)], pa.binary()),
                    pa.array(list(codes), pa.list_(pa.int32()))], ["label", "id", "copies", "size", "vector", "codes"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("label", "id", "copies", "vector").mapInArrow(
        compute, f"label {label}, id long, copies long, size int, vector binary, codes array<int>")


def _block_links(points: DataFrame, stored: type, min_cosine: float, tables: int, probes: int, chunk_points: int) -> DataFrame:
    """(id, links, root) from every block where points meet."""
    entries = points.select("*", F.posexplode("codes").alias("at", "bucket")).withColumns({
        "table": F.floor(F.col("at") / probes).cast("int"), "home": F.col("at") % probes == 0})
    key = ["label", "size", "table", "bucket"]
    large = entries.groupBy(key).count().where(F.col("count") > chunk_points)
    large = written(large.withColumn("chunks", F.ceil(F.col("count") / chunk_points).cast("int")).drop("count"), "large-buckets")
    spread = entries.join(large, key, "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    spread = spread.withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int"))
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    spread = spread.withColumns({"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")})

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches):
            rows = rows.combine_chunks()
            if len(rows) < 2 or not any(rows["home"].to_pylist()):
                continue
            block = {k: rows[k].to_numpy() for k in ("id", "copies", "table", "bucket", "low", "high", "chunk", "home")}
            matrix = np.frombuffer(b"".join(rows["vector"].to_pylist()), stored).reshape(len(rows), -1)
            block["vector"] = unit(matrix.astype(np.float64))
            codes = rows["codes"].combine_chunks()
            block["codes"] = codes.flatten().to_numpy().astype(np.int64).reshape(len(rows), tables, probes)
            ids, counts, roots = _link_block(block, min_cosine)
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts), pa.array(roots)], ["id", "links", "root"])

    needed = [*KEY, "chunk", "home", "id", "copies", "vector", "codes"]
    return (spread.select(needed).repartition(*KEY).sortWithinPartitions(*KEY)
            .mapInArrow(link, "id long, links long, root long"))


def duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, tables: int = TABLES, probes: int = PROBES,
                      chunk_points: int = CHUNK_POINTS) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id and kept.

    n_links counts the other vectors linked directly, component_id is the smallest
    id that links lead to, and the vector with that id is kept.
    """
    takes_part = usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    digests = {"h1": F.xxhash64("embedding"), "h2": F.xxhash64(F.lit(SEED), "embedding")}
    known = vectors.select("vec_id", "embedding", "label").where(takes_part).withColumns(digests)
    same = known.groupBy("label", "h1", "h2", F.col("embedding").alias("vector"))
    distinct = written(same.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    points = written(_points(distinct, tables, probes), "hashed-vectors")
    found = written(_block_links(points, _number_type(distinct), min_cosine, tables, probes, chunk_points), "vector-links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = written(distinct.drop("vector").join(counts, "id", "left").join(groups, "id", "left").select(
        "label", "h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")), "vector-groups")
    every = vectors.select("vec_id", F.when(takes_part, F.col("label")).alias("label"),
                           *[F.when(takes_part, h).alias(k) for k, h in digests.items()])
    alone = every.where("label is null").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                                F.col("vec_id").alias("component_id"))
    grouped = every.where("label is not null").join(result, ["label", "h1", "h2"]).select("vec_id", "n_links", "component_id")
    return grouped.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
