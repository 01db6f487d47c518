"""Maximum-weight path search over a chain of sparse transfer matrices in the max-plus semiring."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import batched

# Maps (start state, end state) to the best path weight. A missing pair means there is no path.
Matrix = dict[tuple[int, int], float]


def max_plus_product(left: Matrix, right: Matrix) -> Matrix:
    """Return the best path weights through ``left`` followed by ``right``. The product is associative."""
    successors = defaultdict(list)
    for (middle, end), weight in right.items():
        successors[middle].append((end, weight))
    product: Matrix = {}
    for (start, middle), weight in left.items():
        for end, right_weight in successors[middle]:
            product[start, end] = max(
                weight + right_weight, product.get((start, end), -math.inf)
            )
    return product


def find_best_path(matrices: Sequence[Matrix]) -> list[int]:
    """Return the states of the maximum-weight path before, between and after the matrices. Ties go to the smaller state.

    The up-sweep multiplies adjacent matrices level by level, and the down-sweep recovers each pair's intermediate state.
    """
    levels = [list(matrices)]
    while len(levels[-1]) > 1:
        levels.append(
            [
                max_plus_product(*pair) if len(pair) == 2 else pair[0]
                for pair in batched(levels[-1], 2)
            ]
        )
    [root] = levels.pop()
    states = list(max(sorted(root), key=root.get))
    for level in reversed(levels):
        level_states = states[:1]
        for pair, end in zip(batched(level, 2), states[1:], strict=True):
            level_states += (
                [_best_intermediate_state(*pair, level_states[-1], end), end]
                if len(pair) == 2
                else [end]
            )
        states = level_states
    return states


def _best_intermediate_state(left: Matrix, right: Matrix, start: int, end: int) -> int:
    candidates = sorted(
        middle for source, middle in left if source == start and (middle, end) in right
    )
    return max(candidates, key=lambda middle: left[start, middle] + right[middle, end])
