"""A hierarchical index for linking 64-bit fingerprints within a small Hamming distance.

Fingerprints that are adjacent in Gray code order share most of their leading bits. Each index node covers a range
of that ordering and stores the bits common to the whole range. If two nodes already differ in too many of those
bits, their subtrees are not compared. See Tang et al., "Efficient processing of Hamming-distance-based
similarity-search queries over MapReduce" (2015).

A single ordering prunes too late for billions of fingerprints. The bits are therefore split into blocks, some of which
must match for any two fingerprints within the distance. Each combination of blocks gets its own ordering, with those
blocks as its ``key``. Node pairs that differ in a key bit are pruned immediately, without losing any match.

The upper levels of the index are DataFrames, traversed with joins. Their leaves are pages of fingerprints, whose
subtrees are traversed within tasks. A task never compares more than two pages at a time, regardless of key skew.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from headrace.functions.sql import aggregate, with_columns, project
from headrace.operators.ranking import add_global_row_number
from headrace.storage.scratch import materialize, observe_metrics

PAGE_SIZE = 1024
FAN_OUT = 32

_PAGE_PAIRS_PER_TASK = 1000


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    key_blocks: int = 2,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` that span each connected component of close, distinct ``fingerprint`` values.

    Two values are close if their Hamming distance is at most ``max_distance``. A dense cluster yields a spanning
    forest per pair of pages rather than all pairwise edges. Raising ``key_blocks`` means more orderings to sort but
    fewer comparisons in each.
    """
    if not (max_distance >= 0 and key_blocks >= 1 and max_distance + key_blocks <= 64):
        raise ValueError(
            "Need max_distance >= 0 and key_blocks >= 1, together at most 64"
        )
    masks = build_key_masks(max_distance, key_blocks)
    pages, page_metrics = observe_metrics(
        _build_pages(fingerprints, masks, page_size), last="coalesce(max(page), 0)"
    )
    pages = materialize(pages)
    pairs, pair_metrics = observe_metrics(
        _find_candidate_page_pairs(pages, page_metrics.get["last"], max_distance),
        pairs="count(*)",
    )
    pairs = materialize(pairs)
    for side in ("left", "right"):
        page_contents = project(
            pages, "ordering", **{side: "page", f"{side}_page": "fingerprints"}
        )
        pairs = pairs.join(page_contents, ["ordering", side])
    task_inputs = project(
        pairs,
        "ordering",
        "left",
        "right",
        "left_page",
        right_page="IF(left = right, NULL, right_page)",
    )
    num_partitions = max(
        fingerprints.sparkSession.sparkContext.defaultParallelism,
        pair_metrics.get["pairs"] // _PAGE_PAIRS_PER_TASK,
    )
    return task_inputs.repartition(num_partitions).mapInArrow(
        partial(_find_edges_in_batches, masks, max_distance), "a bigint, b bigint"
    )


def build_key_masks(max_distance: int, key_blocks: int) -> list[int]:
    """Build bit masks such that any two values within ``max_distance`` are equal under at least one mask."""
    num_blocks = max_distance + key_blocks
    block_masks = [
        (1 << end) - (1 << start)
        for start, end in pairwise(
            64 * block // num_blocks for block in range(num_blocks + 1)
        )
    ]
    return [sum(combination) for combination in combinations(block_masks, key_blocks)]


def with_gray_ranks(df: DataFrame, **exprs: str) -> DataFrame:
    """Add a column for each named 64-bit expression, holding its rank in reflected Gray code order."""
    ranked = with_columns(df, **exprs)
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = with_columns(
            ranked,
            **{name: f"{name} ^ shiftrightunsigned({name}, {shift})" for name in exprs},
        )
    return ranked


def _build_pages(
    fingerprints: DataFrame, masks: list[int], page_size: int
) -> DataFrame:
    mask_literals = ", ".join(
        f"{mask}L" for mask in np.array(masks, np.uint64).view(np.int64)
    )
    entries = fingerprints.selectExpr(
        "fingerprint", f"posexplode(array({mask_literals})) AS (ordering, mask)"
    )
    ranked = with_gray_ranks(
        entries, key="fingerprint & mask", rank="fingerprint"
    ).drop("mask")
    paged = with_columns(
        add_global_row_number(ranked, "ordering, key, rank"),
        page=f"(place - 1) DIV {page_size}",
    )
    return aggregate(
        paged,
        ["ordering", "page"],
        fingerprints="sort_array(collect_list(struct(place, fingerprint))).fingerprint",
        ones="bit_and(fingerprint)",
        zeros="bit_and(~fingerprint)",
        first_key="min(key)",
        last_key="max(key)",
    )


def _find_candidate_page_pairs(
    pages: DataFrame, last_page: int, max_distance: int
) -> DataFrame:
    """Return the page pairs ``left <= right`` per ``ordering`` that may hold close fingerprints with the same key."""
    widths = [1]
    while widths[-1] * FAN_OUT <= last_page:
        widths.append(widths[-1] * FAN_OUT)
    node_aggs = {
        "ones": "bit_and(ones)",
        "zeros": "bit_and(zeros)",
        "first": "min(first_key)",
        "last": "max(last_key)",
    }
    min_distance_expr = "bit_count(l.ones & r.zeros | l.zeros & r.ones)"
    candidate_filter = f"l.node = r.node OR l.node < r.node AND l.last = r.first AND {min_distance_expr} <= {max_distance}"

    pairs = project(pages, "ordering", left="0L", right="0L").distinct()
    for width in reversed(widths):
        nodes = aggregate(
            with_columns(pages, node=f"page DIV {width}"),
            ["ordering", "node"],
            **node_aggs,
        )
        for side in ("left", "right"):
            children = project(
                nodes, "ordering", **{side: f"node DIV {FAN_OUT}", side[0]: "struct(*)"}
            )
            pairs = pairs.join(children, ["ordering", side])
        pairs = project(
            pairs.filter(candidate_filter), "ordering", left="l.node", right="r.node"
        )
    return pairs


def _find_edges_in_batches(
    masks: list[int], max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ordering, *pair in zip(
            batch["ordering"].to_pylist(), batch["left_page"], batch["right_page"]
        ):
            pages = [
                page.values.to_numpy().view(np.uint64) for page in pair if page.is_valid
            ]
            a, b = _find_page_edges(pages, masks[ordering], max_distance)
            if len(a):
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})


def _find_page_edges(
    pages: list[np.ndarray], key_mask: int, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the spanning forest of one page or, for two pages, only the extra edges from cross-page matches."""
    width = 1 << (max(map(len, pages)) - 1).bit_length()
    leaves = np.concatenate(
        [np.pad(page, (0, width - len(page)), "edge") for page in pages]
    )
    merge_leaves = partial(_merge_close_leaves, leaves, width, key_mask, max_distance)
    # Padding repeats a page's last leaf and shares its group.
    initial_groups = np.concatenate(
        [
            i * width + np.minimum(np.arange(width), len(page) - 1)
            for i, page in enumerate(pages)
        ]
    )
    roots = np.arange(len(pages))
    old_groups = initial_groups
    new_groups = merge_leaves(initial_groups, roots, roots)
    if len(pages) == 2:
        old_groups = new_groups
        new_groups = merge_leaves(new_groups, roots[:1], roots[1:])
    merged_indices = np.flatnonzero(
        (old_groups == np.arange(len(leaves))) & (new_groups != old_groups)
    )
    return leaves[merged_indices], leaves[new_groups[merged_indices]]


def _merge_close_leaves(
    leaves: np.ndarray,
    width: int,
    key_mask: int,
    max_distance: int,
    groups: np.ndarray,
    *node_pairs: np.ndarray,
) -> np.ndarray:
    """Merge the groups of close leaves under the given node pairs, where each node covers ``width`` leaves.

    One leaf pair is compared per node pair. In a dense cluster this quickly merges both nodes into a single group,
    after which the pair is pruned.
    """
    left, right = node_pairs
    while width and len(left):
        nodes = leaves.reshape(-1, width)
        ones = np.bitwise_and.reduce(nodes, axis=1)
        zeros = ~np.bitwise_or.reduce(nodes, axis=1)
        differing_bits = ones[left] & zeros[right] | zeros[left] & ones[right]
        is_candidate = (differing_bits & key_mask == 0) & (
            np.bitwise_count(differing_bits) <= max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]

        a, b = (left + 1) * width - 1, right * width
        is_close = np.bitwise_count(leaves[a] ^ leaves[b]) <= max_distance
        groups = _union_groups(groups, a[is_close], b[is_close])
        min_group = groups.reshape(-1, width).min(axis=1)
        max_group = groups.reshape(-1, width).max(axis=1)
        is_unmerged = np.minimum(min_group[left], min_group[right]) < np.maximum(
            max_group[left], max_group[right]
        )

        left = (2 * left[is_unmerged, None] + [0, 0, 1, 1]).ravel()
        right = (2 * right[is_unmerged, None] + [0, 1, 0, 1]).ravel()
        left, right, width = left[left <= right], right[left <= right], width // 2
    return groups


def _union_groups(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run union-find on the leaf pairs ``(a, b)`` and return each leaf's group id, the group's smallest leaf index."""
    while (is_disjoint := groups[a] != groups[b]).any():
        a = groups[a[is_disjoint]]
        b = groups[b[is_disjoint]]
        groups = groups.copy()
        np.minimum.at(groups, np.maximum(a, b), np.minimum(a, b))
        while (groups != (compressed := groups[groups])).any():
            groups = compressed
    return groups
