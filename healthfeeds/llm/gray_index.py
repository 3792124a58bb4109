"""A hierarchical index in Gray order that links 64-bit codes within a Hamming distance.

Neighbours in Gray order agree in most leading bits. Each index node stores the bits shared by all
codes in its subtree, as the masks ``ones`` and ``zeros``. During top-down traversal, these give a
lower bound on the distance between two nodes, and the pair is pruned once it is too large (Tang et
al., "Efficient processing of Hamming-distance-based similarity-search queries over MapReduce").

The codes are indexed in ``radius + 1`` rotations. In one of them, a pair within the radius has no
difference in the first block of bits, at most one in the first two, and so on. That stricter test
prunes near the root, where the radius alone would prune nothing, and has no false negatives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bitwise_not,
    col,
    collect_list,
    expr,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
)

from healthfeeds.llm.slabs import Columns, map_slabs, to_numpy_columns
from healthfeeds.llm.storage import store
from healthfeeds.operators.components import find_component_roots
from healthfeeds.operators.ordering import with_row_numbers

# Levels above the pages are traversed with Spark joins; each page pair is searched within a task.
PAGE_CODES = 1024
_FANOUT_BITS, _PAGE_FANOUT = 5, 4

_SIDES = ("left", "right")


def find_hamming_edges(
    codes: DataFrame, radius: int, page_codes: int = PAGE_CODES
) -> DataFrame:
    """Return (``source``, ``target``) edges that connect ids whose codes are within ``radius``.

    ``codes`` has the columns ``id`` and ``code``, and the codes must be distinct. Each page pair
    emits a spanning forest of its matches instead of every matching pair. This preserves connected
    components, while a dense cluster yields few edges and is distributed across many tasks.
    """
    if not 0 <= radius < 32:
        raise ValueError("radius must be between 0 and 31")
    pages = _build_pages(codes, radius, page_codes)
    levels = [pages.drop("members")]
    last_page = pages.agg(F.max("node")).first()[0] or 0
    for _ in range(0, last_page.bit_length(), _FANOUT_BITS):
        parent = shiftright("node", _FANOUT_BITS).alias("node")
        levels.append(levels[-1].groupBy("rotation", parent).agg(*_shared_bits()))

    pairs = levels.pop().select(
        "rotation", *(col("node").alias(side) for side in _SIDES)
    )
    while levels:
        pairs = _expand_child_pairs(pairs, levels.pop(), radius)
    for side in _SIDES:
        members = pages.select("rotation", col("node").alias(side), col("members"))
        pairs = pairs.join(members, ["rotation", side]).withColumn(side, col("members"))
        pairs = pairs.drop("members")
    schema = "source bigint, target bigint"
    return map_slabs(
        pairs, lambda page_pair: _link_pages(page_pair, radius), schema, slab_bytes=1
    )


def _build_pages(codes: DataFrame, radius: int, page_codes: int) -> DataFrame:
    rotations = (
        shiftleft("code", bits).bitwiseOR(shiftrightunsigned("code", 64 - bits))
        for bits in (0, *_block_ends(radius)[:-1])
    )
    rotated = codes.select(
        "id", posexplode(array(*rotations)).alias("rotation", "code")
    )
    ranked = rotated.withColumn("gray_rank", col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        prefix_xor = col("gray_rank").bitwiseXOR(shiftrightunsigned("gray_rank", shift))
        ranked = ranked.withColumn("gray_rank", prefix_xor)

    members = sort_array(collect_list(struct("place", "code", "id"))).alias("members")
    pages = (
        with_row_numbers(ranked, ["rotation", "gray_rank"], "place")
        .withColumns({"ones": col("code"), "zeros": bitwise_not("code")})
        .groupBy("rotation", expr(f"place div {page_codes:d}").alias("node"))
        .agg(*_shared_bits(), members)
    )
    return store(pages, "gray-pages")


def _shared_bits() -> list[Column]:
    return [bit_and(mask).alias(mask) for mask in ("ones", "zeros")]


def _block_ends(radius: int) -> list[int]:
    """Return the prefix lengths, in bits, that allow 0, 1, ... ``radius`` differences."""
    return [64 * blocks // (radius + 1) for blocks in range(1, radius + 2)]


def _expand_child_pairs(
    pairs: DataFrame, children: DataFrame, radius: int
) -> DataFrame:
    """Expand node pairs into child pairs, pruning those that exceed a prefix distance limit."""
    for side in _SIDES:
        parent = shiftright("node", _FANOUT_BITS).alias(side)
        child = struct("node", "ones", "zeros").alias(f"{side}_child")
        pairs = pairs.join(
            children.select("rotation", parent, child), ["rotation", side]
        )
    left = col("left_child")
    right = col("right_child")
    diff_mask = left.ones.bitwiseAND(right.zeros).bitwiseOR(
        left.zeros.bitwiseAND(right.ones)
    )
    is_candidate = left.node <= right.node
    for max_distance, prefix_bits in enumerate(_block_ends(radius)):
        is_candidate &= (
            bit_count(shiftrightunsigned(diff_mask, 64 - prefix_bits)) <= max_distance
        )
    nodes = left.node.alias("left"), right.node.alias("right")
    return pairs.filter(is_candidate).select("rotation", *nodes)


def _link_pages(page_pair: pa.RecordBatch, radius: int) -> Columns:
    (left_codes, left_ids), (right_codes, right_ids) = (
        to_numpy_columns(
            pa.RecordBatch.from_struct_array(page_pair[side].flatten()), "code", "id"
        )
        for side in _SIDES
    )
    left, right = _find_close_node_pairs(
        _leaf_masks(left_codes), _leaf_masks(right_codes), radius
    )
    ids, nodes = np.unique(np.concatenate([left_ids, right_ids]), return_inverse=True)
    roots = ids[
        find_component_roots(len(ids), nodes[left], nodes[len(left_ids) + right])
    ]
    return {"source": ids[roots != ids], "target": roots[roots != ids]}


def _leaf_masks(codes: np.ndarray) -> np.ndarray:
    return np.array([codes, ~codes]).view(np.uint64)


def _find_close_node_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices of the node pairs within every prefix distance limit.

    Each input holds one level of nodes as two rows: the ``ones`` masks and the ``zeros`` masks.
    """
    left_idx = right_idx = np.zeros(1, np.int64)
    if max(left.shape[1], right.shape[1]) > 1:
        parents = (
            np.bitwise_and.reduceat(
                nodes, np.arange(0, nodes.shape[1], _PAGE_FANOUT), axis=1
            )
            for nodes in (left, right)
        )
        child_offsets = np.divmod(np.arange(_PAGE_FANOUT**2), _PAGE_FANOUT)
        left_idx, right_idx = (
            (parent[:, None] * _PAGE_FANOUT + offset).ravel()
            for parent, offset in zip(
                _find_close_node_pairs(*parents, radius), child_offsets, strict=True
            )
        )
        in_bounds = (left_idx < left.shape[1]) & (right_idx < right.shape[1])
        left_idx = left_idx[in_bounds]
        right_idx = right_idx[in_bounds]
    diff_mask = (left[0][left_idx] & right[1][right_idx]) | (
        left[1][left_idx] & right[0][right_idx]
    )
    is_candidate = np.ones(len(left_idx), bool)
    for max_distance, prefix_bits in enumerate(_block_ends(radius)):
        is_candidate &= (
            np.bitwise_count(diff_mask >> (64 - prefix_bits)) <= max_distance
        )
    return left_idx[is_candidate], right_idx[is_candidate]
