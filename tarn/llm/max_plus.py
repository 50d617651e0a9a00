"""Find the highest-scoring path through a chain of transfer matrices using a scan in the max-plus semiring."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the best score from each state before ``left`` to each state after ``right``.

    The operation is associative.
    """
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def best_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the states before, between and after the matrices on the best path that starts and ends in state 0.

    Adjacent matrices are multiplied pairwise until one remains. As the recursion unwinds, the entry and exit states of
    each product determine its intermediate state. Negative infinity marks an invalid transition.
    """
    if len(matrices) == 1:
        if np.isneginf(matrices[0][0, 0]):
            raise ValueError("no path leads through the matrices")
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    unpaired = matrices[len(matrices) // 2 * 2 :]
    boundary_states = best_states(
        [*(max_plus_product(*pair) for pair in pairs), *unpaired]
    )
    states = []
    for (left, right), entry_state, exit_state in zip(
        pairs, boundary_states, boundary_states[1:]
    ):
        states += [
            entry_state,
            int((left[entry_state] + right[:, exit_state]).argmax()),
        ]
    return states + boundary_states[len(pairs) :]
