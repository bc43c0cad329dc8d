"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation learned from a sample turns vectors into balanced binary codes in
which similar vectors agree on most bits. Each table files the codes under one
stretch of their bits; two vectors meet if they agree on any stretch, and are
then compared by the cosine of the original vectors. A pair is counted in the
first table in which it meets. Vectors of different lengths never meet: each length
has a rotation of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.config import cut_lineage
from rivulet.llm.components import connected_components, spanning_edges

# Tables and the bits each files codes under, for up to about a million vectors. With more
# vectors a table uses more bits, so that its nodes stay small; fewer near codes
# then agree in it, which more tables make up for.
TABLES, TABLE_BITS = 10, 10
NODE_VECTORS = 1024
BIT_AGREES = 0.86
BLOCK_VECTORS = 512
BITS = 64


def _units(vectors: np.ndarray) -> np.ndarray:
    # By the largest component first: squares of very small or large ones leave the range of doubles.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_rotation(sample: np.ndarray, bits: int, rounds: int = 40, seed: int = 3) -> np.ndarray:
    """A projection (dimensions x bits) whose signs are codes with little quantisation error.

    Principal directions are rotated so that the projected vectors lie close to
    the corners of a cube, alternating between the codes and the rotation.
    """
    _, _, directions = np.linalg.svd(sample - sample.mean(axis=0), full_matrices=False)
    directions = directions[:bits].T
    projected = sample @ directions
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(directions.shape[1],) * 2))
    for _ in range(rounds):
        codes = np.where(projected @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(codes.T @ projected)
        rotation = (left @ right).T
    return directions @ rotation


def projection_of(length: int, sample: list, seed: int = 3) -> np.ndarray:
    """A projection (``length`` x ``BITS``) whose signs are the codes of vectors of this length.

    What a short vector, or a sample too small to learn from, leaves open is filled with
    random directions.
    """
    random = np.random.default_rng(seed).normal(size=(length, BITS))
    if len(sample) <= length:
        return random
    learned = learn_rotation(_units(np.array(sample)), min(BITS, length))
    return np.c_[learned, random[:, learned.shape[1]:]]


def table_shape(vectors: int) -> tuple[int, int]:
    """The number of tables and the bits of each for a number of vectors."""
    width = max(TABLE_BITS, math.ceil(math.log2(max(vectors, 1) / NODE_VECTORS)))
    return math.ceil(TABLES * BIT_AGREES ** (TABLE_BITS - width)), width


@cache
def table_masks(tables: int = TABLES, width: int = TABLE_BITS) -> tuple[int, ...]:
    """The ``width`` code bits that each table uses.

    The bits are shuffled and cut into stretches that share none, as often as tables are needed.
    """
    shuffle, masks = np.random.default_rng(0).permutation, []
    while len(masks) < tables:
        order = shuffle(BITS).tolist()
        masks += [sum(1 << bit for bit in order[i:i + width]) for i in range(0, BITS - width + 1, width)]
    return tuple(masks[:tables])


def _coded(projections: dict[int, np.ndarray], shape: tuple[int, int]):
    """Each vector's bytes and code, and the node it is filed under in each table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy(zero_copy_only=False)
            for length in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == length))
                vectors = part["vector"].flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)
                if length not in projections:
                    projections[length] = projection_of(length, [])
                signs = _units(vectors) @ projections[length] >= 0
                powers = np.left_shift(np.uint64(1), np.arange(BITS, dtype=np.uint64))
                codes = (signs * powers).sum(axis=1, dtype=np.uint64)
                nodes = codes[:, None] & np.array(table_masks(*shape), np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["label"], part["length"], part["copies"],
                     pa.array([v.tobytes() for v in vectors], pa.binary()), pa.array(codes.view(np.int64)),
                     pa.array(list(nodes.view(np.int64)), pa.list_(pa.int64()))],
                    names=["id", "label", "length", "copies", "vector", "code", "nodes"],
                )

    return run


def _compare(ids, copies, vectors, codes, table: int, shape: tuple[int, int], least: float, split: int | None = None):
    """Rows (id, links, other): the linked copies of each vector, and edges that span the links.

    With ``split``, only pairs between the first ``split`` vectors and the rest count.
    """
    near = _units(vectors) @ _units(vectors).T >= least
    np.fill_diagonal(near, False)
    if split is not None:
        near[:split, :split] = near[split:, split:] = False
    i, j = np.nonzero(near)
    if not len(i):
        return []
    apart = codes[i] ^ codes[j]
    for earlier in table_masks(*shape)[:table]:
        near[i, j] &= (apart & np.int64(_signed(earlier))) != 0
    links = near @ copies
    a, b = spanning_edges(near)
    rows = [(int(ids[k]), int(links[k]), None) for k in np.flatnonzero(links)]
    return rows + [(int(x), 0, int(y)) for x, y in zip(ids[a], ids[b])]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


_FOUND = ("id bigint, links bigint, other bigint, label bigint, length int, table int, node bigint, first bigint, "
          "block binary")
_FOUND_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(),
                pa.binary()]
_FOUND_NAMES = [part.split()[0] for part in _FOUND.split(", ")]


def _emit(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * len(_FOUND_NAMES)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kind) for values, kind in zip(columns, _FOUND_TYPES)], names=_FOUND_NAMES
    )


def _pack(ids, copies, vectors, codes) -> bytes:
    return np.c_[ids, copies, codes].astype(np.int64).tobytes() + vectors.tobytes()


def _unpack(block: bytes, dimensions: int):
    rows = len(block) // (8 * (3 + dimensions))
    numbers = np.frombuffer(block[:24 * rows], np.int64).reshape(rows, 3)
    return numbers[:, 0], numbers[:, 1], np.frombuffer(block[24 * rows:]).reshape(rows, dimensions), numbers[:, 2]


def _joined(a, b):
    return [np.concatenate(pair) for pair in zip(a, b)]


def _within_nodes(shape: tuple[int, int], least: float):
    """Compares the vectors of each node that lies whole in a batch; hands on the others in blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.num_rows
            if not size:
                continue
            label, length, table, node, ids, copies, codes = (
                batch[c].to_numpy(zero_copy_only=False)
                for c in ("label", "length", "table", "node", "id", "copies", "code")
            )
            raw = batch["vector"].to_pylist()
            changes = np.any([c[1:] != c[:-1] for c in (label, length, table, node)], axis=0)
            cuts = np.r_[0, np.flatnonzero(changes) + 1, size]
            rows = []
            for start, end in zip(cuts[:-1], cuts[1:]):
                open_ended = start == 0 or end == size
                if end - start < 2 and not open_ended:
                    continue
                whole = not open_ended and end - start <= BLOCK_VECTORS
                for at in range(start, end, BLOCK_VECTORS):
                    part = slice(at, min(end, at + BLOCK_VECTORS))
                    vectors = np.frombuffer(b"".join(raw[part])).reshape(part.stop - at, -1)
                    block = ids[part], copies[part], vectors, codes[part]
                    if whole:
                        found = _compare(*block, int(table[start]), shape, least)
                        rows += [(*row, *[None] * 6) for row in found]
                    else:
                        rows.append((None, None, None, int(label[start]), int(length[start]), int(table[start]),
                                     int(node[start]), int(ids[at]), _pack(*block)))
            yield _emit(rows)

    return run


def _between_blocks(shape: tuple[int, int], least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table, dimensions, a, b in zip(*(batch[c].to_pylist() for c in ("table", "length", "a", "b"))):
                block, split = _unpack(a, dimensions), None
                if b is not None:
                    split = len(block[0])
                    block = _joined(block, _unpack(b, dimensions))
                found = _compare(*block, table, shape, least, split)
                yield _emit([(*row, *[None] * 6) for row in found])

    return run


def near_duplicates(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = 0.93,
    sample_rows: int = 10_000,
) -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept`` for every distinct vector row of ``df``.

    Vectors of equal, non-null labels link from ``min_cosine`` on. ``n_links``
    counts the other vectors linked directly, ``component_id`` is the smallest
    id reachable over links, and ``kept`` marks the row that has it. Vectors of
    different lengths do not link; those that are null, zero, or hold null or
    non-finite components link with nothing. The rotations are learned from
    about ``sample_rows`` vectors; every vector is indexed.
    """
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    rows = df.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.col(label_col).cast("bigint").alias("label"),
    ).distinct()
    # Equal vectors are one class, compared once and counted as often as they occur.
    classes = cut_lineage(
        rows.where(F.coalesce(usable, F.lit(False))).groupBy("label", "vector")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies")), "vectors",
    )
    total = classes.count()
    share = sample_rows / max(total, 1)
    spot = F.pmod(F.xxhash64("first_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    by_length: dict[int, list] = {}
    for row in classes.where(spot < share).select("vector").collect():
        by_length.setdefault(len(row["vector"]), []).append(row["vector"])
    projections = {length: projection_of(length, sample) for length, sample in by_length.items()}
    shape = table_shape(total)

    coded = classes.select(
        F.col("first_id").alias("id"), "label", F.size("vector").alias("length"), "copies", "vector"
    ).mapInArrow(
        _coded(projections, shape),
        "id bigint, label bigint, length int, copies bigint, vector binary, code bigint, nodes array<bigint>",
    )
    filed = coded.select("id", "label", "length", "copies", "vector", "code", F.posexplode("nodes").alias("table", "node"))
    order = ["label", "length", "table", "node", "id"]
    met = cut_lineage(
        filed.repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_within_nodes(shape, min_cosine), _FOUND), "vectors",
    )
    blocks = met.where("block is not null")
    pairs = blocks.alias("x").join(
        blocks.alias("y"),
        F.expr("x.label = y.label and x.length = y.length and x.table = y.table and x.node = y.node and x.first <= y.first"),
    ).select("x.table", "x.length", F.col("x.block").alias("a"), F.when(F.expr("x.first < y.first"), F.col("y.block")).alias("b"))
    found = cut_lineage(
        met.where("block is null").select("id", "links", "other").union(
            pairs.mapInArrow(_between_blocks(shape, min_cosine), _FOUND).select("id", "links", "other")
        ), "vectors",
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("other is not null"), "id", "other")
    linked = classes.join(links.withColumnRenamed("id", "first_id"), "first_id", "left").join(
        groups.withColumnRenamed("node", "first_id"), "first_id", "left"
    ).select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"),
    )
    return rows.join(linked, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component_id", "id")).alias("kept"),
    )
