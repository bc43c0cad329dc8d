"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints within ``radius`` bits are linked. The upper nodes of the index are
masked bit patterns: of the fingerprint's five blocks, two must agree for
any pair within three bits, so a pair meets below a node that holds
those two blocks. Below a node, fingerprints are sorted by Gray rank, which puts
codes with few differing bits side by side, and cut into leaves. A leaf factors
out the bits all of its codes share. Two leaves, and two groups of codes inside
them, are compared only while the differences in their shared bits stay within
the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.config import cut_lineage
from rivulet.llm.common import per_text
from rivulet.llm.components import connected_components, spanning_edges

HASH_SEED = 42
# Shingles hashed at a time, so that a very long text needs little memory.
SHINGLES = 1 << 16
LEAF_CODES = 512
GROUP_CODES = 32


def _fingerprint(width: int):
    def fingerprint(text: str | None) -> int:
        # Lower-cases A-Z and cuts at ASCII white space only, as bytes do.
        words = (text or "").encode().lower().split()
        if not words:
            return 0
        ones = np.zeros(64, np.int64)
        total = max(1, len(words) - width + 1)
        for start in range(0, total, SHINGLES):
            part = words[start:start + SHINGLES + width - 1]
            runs = zip(*(part[i:] for i in range(width))) if len(part) >= width else [part]
            shingles = list(map(b" ".join, runs))
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(shingles)
            )
            bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                                 bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
        majority = np.packbits(2 * ones > total, bitorder="little").view("<i8")
        return int(majority[0])

    return fingerprint


def fingerprint(text: Column, width: int = 3) -> Column:
    """The 64-bit SimHash of ``text`` over shingles of ``width`` words.

    Words are cut at ASCII white space after lower-casing A-Z; shingles count as
    often as they occur, and a text with fewer words is one shingle. Null texts
    and texts without words have fingerprint 0.
    """
    return per_text(lambda: _fingerprint(width), "bigint")(text)


def _block_masks(radius: int) -> list[int]:
    """Masks of which at least one covers only equal bits of any two codes within ``radius``."""
    blocks = radius + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(masks, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _gray_rank(code: Column) -> Column:
    """The position of ``code`` in Gray order (with its sign bit as the highest)."""
    for step in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, step))
    return code


def _leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts sorted rows (mask, node, code) into leaves of codes below one node.

    A node that fits one leaf is marked ``whole``; one that meets the edge of a
    batch may go on elsewhere and is not.
    """
    for batch in batches:
        size = batch.num_rows
        if not size:
            continue
        mask = batch["mask"].to_numpy(zero_copy_only=False)
        node = batch["node"].to_numpy(zero_copy_only=False)
        code = batch["code"].to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = np.flatnonzero((mask[1:] != mask[:-1]) | (node[1:] != node[:-1])) + 1
        starts, ends = np.r_[0, cuts], np.r_[cuts, size]
        open_ended = (starts == 0) | (ends == size)
        rows = []
        for start, end, is_open in zip(starts, ends, open_ended):
            if end - start < 2 and not is_open:
                continue
            whole = not is_open and end - start <= LEAF_CODES
            for at in range(start, end, LEAF_CODES):
                codes = code[at:min(end, at + LEAF_CODES)]
                every, some = np.bitwise_and.reduce(codes), np.bitwise_or.reduce(codes)
                rows.append((int(mask[start]), int(node[start]), int(codes[0]), whole,
                             int(~(every ^ some)), int(every), codes.tobytes()))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*rows), _LEAF_TYPES)],
                names=_LEAF_NAMES,
            )


_LEAF_NAMES = ["mask", "node", "first", "whole", "shared", "pattern", "codes"]
_LEAF_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.binary()]
_LEAF_SCHEMA = (
    "mask bigint, node bigint, first bigint, whole boolean, shared bigint, pattern bigint, "
    "codes binary"
)


def _near(codes: np.ndarray, radius: int) -> np.ndarray:
    """Which pairs of unsigned ``codes`` (in Gray order) differ in at most ``radius`` bits."""
    if len(codes) <= 2 * GROUP_CODES:
        return np.bitwise_count(codes[:, None] ^ codes[None, :]) <= radius
    near = np.zeros((len(codes), len(codes)), bool)
    starts = np.arange(0, len(codes), GROUP_CODES)
    every = np.bitwise_and.reduceat(codes, starts)
    shared = ~(every ^ np.bitwise_or.reduceat(codes, starts))
    apart = np.bitwise_count((every[:, None] ^ every) & shared[:, None] & shared)
    for i, j in zip(*np.nonzero(np.triu(apart <= radius))):
        a, b = slice(starts[i], starts[i] + GROUP_CODES), slice(starts[j], starts[j] + GROUP_CODES)
        near[a, b] = np.bitwise_count(codes[a, None] ^ codes[None, b]) <= radius
        near[b, a] = near[a, b].T
    return near


def _leaf_links(radius: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                codes = np.frombuffer(a if b is None else a + b, np.int64)
                i, j = spanning_edges(_near(codes.view(np.uint64), radius))
                left.append(codes[i])
                right.append(codes[j])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], names=["a", "b"]
            )

    return links


def fingerprint_links(codes: DataFrame, code_col: str = "code", radius: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``radius`` bits into their groups.

    ``codes`` holds distinct fingerprints. Not every near pair is returned, but
    every near pair is connected through returned ones, so a group of n similar
    fingerprints gives about n links instead of n squared.
    """
    masks = F.array(*(F.lit(_signed(m)) for m in _block_masks(radius)))
    rows = (
        codes.select(F.col(code_col).alias("code"), F.explode(masks).alias("mask"))
        .withColumn("node", F.col("code").bitwiseAND(F.col("mask")))
        .withColumn("rank", _gray_rank(F.col("code")))
    )
    # Ranges end anywhere below a node, so a node with many codes is shared out.
    ordered = rows.repartitionByRange("mask", "node", "rank").sortWithinPartitions("mask", "node", "rank")
    leaves = cut_lineage(
        ordered.select("mask", "node", "code").mapInArrow(_leaves, _LEAF_SCHEMA), "simhash"
    )
    single = leaves.where("whole").select(F.col("codes").alias("a"), F.lit(None).cast("binary").alias("b"))
    split = leaves.where("not whole")
    x, y = split.alias("x"), split.alias("y")
    apart = F.expr("bit_count((x.pattern ^ y.pattern) & x.shared & y.shared)")
    crossed = x.join(
        y, F.expr("x.mask = y.mask and x.node = y.node and x.first <= y.first") & (apart <= radius)
    ).select(
        F.col("x.codes").alias("a"),
        F.when(F.expr("x.first != y.first"), F.col("y.codes")).alias("b"),
    )
    return single.union(crossed).mapInArrow(_leaf_links(radius), "a bigint, b bigint")


def near_duplicates(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, radius: int = 3
) -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` per row of ``df``.

    ``component_id`` is the smallest id that can be reached over links between
    fingerprints at most ``radius`` bits apart, the row's own included. Equal
    fingerprints are linked; repeated rows are returned as often as they occur.
    """
    codes = cut_lineage(
        df.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), width).alias("code")), "simhash"
    )
    classes = cut_lineage(codes.groupBy("code").agg(F.min("id").alias("first_id")), "simhash")
    groups = connected_components(fingerprint_links(classes, "code", radius))
    grouped = classes.join(groups.withColumnRenamed("node", "code"), "code", "left").withColumn(
        "component", F.coalesce("component", "code")
    )
    lowest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = cut_lineage(grouped.join(lowest, "component").select("code", "component_id"), "simhash")
    return codes.join(found, "code").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def keep_first(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               width: int = 3, radius: int = 3) -> DataFrame:
    """The rows of ``df`` without near-duplicates of a row with a smaller id."""
    found = near_duplicates(df, id_col, text_col, width, radius)
    later = found.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return df.join(later, id_col, "left_anti").select(df.columns)
