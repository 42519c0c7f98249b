"""Set similarity join using signature trees and dual-tree traversal.

Each node stores the bitwise OR of the token bitmaps in its subtree and the range of their set sizes. Two subtrees can
contain a similar pair only if their bitmaps overlap enough for the minimum sizes, so all other node pairs are pruned.
Each token shared by two or more sets has a dedicated bit, so the bound never drops a match and is exact at the leaves.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from ledger_sync.llm.shingles import run_starts

_FANOUT = 4

# Maximum number of bitmap words compared per traversal step.
_STEP_WORDS = 1 << 19


@dataclass(frozen=True)
class Level:
    """The nodes at one tree level. ``sizes`` and ``labels`` hold the minimum and maximum for each node's subtree."""

    bitmaps: np.ndarray
    sizes: tuple[np.ndarray, np.ndarray]
    labels: tuple[np.ndarray, np.ndarray]

    def parents(self) -> "Level":
        group_starts = np.arange(0, len(self.bitmaps), _FANOUT)
        sizes, labels = (
            (
                np.minimum.reduceat(min_values, group_starts),
                np.maximum.reduceat(max_values, group_starts),
            )
            for min_values, max_values in (self.sizes, self.labels)
        )
        return Level(np.bitwise_or.reduceat(self.bitmaps, group_starts), sizes, labels)


def find_similar_pairs(
    sets: Sequence[np.ndarray],
    labels: np.ndarray,
    percent: int,
    side_mask: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices and overlap of pairs with different labels and Jaccard similarity of at least ``percent``.

    Each set must be sorted and non-empty. If ``side_mask`` is given, only pairs with one set from each side are
    considered; otherwise this is a self-join.
    """
    bitmaps = _build_bitmaps(sets)
    sizes = np.array([len(tokens) for tokens in sets])
    # Similar sets usually share their minimum token, so sorting by it keeps the node bitmaps sparse.
    order = np.lexsort((sizes, labels, [tokens[0] for tokens in sets]))
    leaves = (
        [order]
        if side_mask is None
        else [order[~side_mask[order]], order[side_mask[order]]]
    )
    matches = [np.empty((3, 0), np.int64)]
    if all(map(len, leaves)):
        trees = [
            [Level(bitmaps[indices], (sizes[indices],) * 2, (labels[indices],) * 2)]
            for indices in leaves
        ]
        while any(len(tree[-1].bitmaps) > 1 for tree in trees):
            for tree in trees:
                tree.append(tree[-1].parents())
        root = np.zeros(1, np.int64)
        matches += _traverse(
            trees[0], trees[-1], root, root, len(trees[0]) - 1, percent
        )
    left, right, overlap = np.concatenate(matches, axis=1)
    return leaves[0][left], leaves[-1][right], overlap


def _traverse(
    left_tree: list[Level],
    right_tree: list[Level],
    left: np.ndarray,
    right: np.ndarray,
    height: int,
    percent: int,
) -> Iterator[np.ndarray]:
    """Prune the node pairs at ``height``, then recurse into both trees for the remaining candidates."""
    lhs, rhs = left_tree[height], right_tree[height]
    shared_bits = np.bitwise_count(lhs.bitmaps[left] & rhs.bitmaps[right]).sum(
        axis=1, dtype=np.int64
    )
    overlap = np.minimum(
        shared_bits, np.minimum(lhs.sizes[1][left], rhs.sizes[1][right])
    )
    union = (
        np.maximum(lhs.sizes[0][left], overlap)
        + np.maximum(rhs.sizes[0][right], overlap)
        - overlap
    )
    labels_differ = (lhs.labels[0][left] != rhs.labels[1][right]) | (
        lhs.labels[1][left] != rhs.labels[0][right]
    )
    is_candidate = labels_differ & (100 * overlap >= percent * union)
    left = left[is_candidate]
    right = right[is_candidate]
    if not height:
        yield np.stack([left, right, overlap[is_candidate]])
        return

    left_offsets, right_offsets = np.divmod(np.arange(_FANOUT**2), _FANOUT)
    batch_size = max(_STEP_WORDS // (_FANOUT**2 * lhs.bitmaps.shape[1]), 1)
    for start in range(0, len(left), batch_size):
        left_child = (
            left[start : start + batch_size, None] * _FANOUT + left_offsets
        ).ravel()
        right_child = (
            right[start : start + batch_size, None] * _FANOUT + right_offsets
        ).ravel()
        valid = (left_child < len(left_tree[height - 1].bitmaps)) & (
            right_child < len(right_tree[height - 1].bitmaps)
        )
        if left_tree is right_tree:
            valid &= left_child <= right_child
        yield from _traverse(
            left_tree,
            right_tree,
            left_child[valid],
            right_child[valid],
            height - 1,
            percent,
        )


def _build_bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one bitmap of 64-bit words per set. Tokens unique to one set cannot affect overlap and are omitted."""
    tokens = np.concatenate(sets)
    order = np.argsort(tokens)
    set_ids = np.repeat(np.arange(len(sets)), [len(token_set) for token_set in sets])[
        order
    ]
    is_run_start = run_starts(tokens[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    bits = np.cumsum(is_run_start[is_shared], dtype=np.uint64)
    bitmaps = np.zeros((len(sets), int(bits.max(initial=0)) // 64 + 1), np.uint64)
    np.add.at(
        bitmaps.ravel(),
        set_ids[is_shared] * bitmaps.shape[1] + (bits >> 6).view(np.int64),
        1 << (bits & 63),
    )
    return bitmaps
