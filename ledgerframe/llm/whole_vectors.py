"""Vectors on a grid of whole numbers, and their exact inner products."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

EXACT = 2.0**53
LONGEST = 2**63 - 1


def on_grid(vectors: pd.Series, scale: int) -> np.ndarray:
    """floor(scale * x) of every component x, one row per vector.

    The rows hold doubles as long as these are exact, else Python's integers.
    """
    held = np.stack(vectors.to_numpy()).astype(np.float64)
    if (np.abs(held) < EXACT / scale).all():
        return np.floor(held * scale)
    # Doubles from 2**53 on are whole, so they are scaled as integers.
    whole = [[int(x) * scale if abs(x) >= EXACT / scale else math.floor(x * scale) for x in row] for row in held.tolist()]
    return np.array(whole, dtype=object)


def exact_pair(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both sides as doubles if all products between their rows are exact that way, else as Python's integers."""
    largest = [max(1, int(np.abs(side).max(initial=0))) for side in (left, right)]
    if largest[0] * largest[1] * left.shape[1] < EXACT:
        return left.astype(np.float64), right.astype(np.float64)
    return tuple(side if side.dtype == object else side.astype(np.int64).astype(object) for side in (left, right))


def as_longs(scores: np.ndarray) -> np.ndarray:
    """Whole scores as 64-bit integers; what lies beyond them becomes the nearest one."""
    if scores.dtype == object:
        scores = np.array([min(max(int(s), -LONGEST - 1), LONGEST) for s in scores], np.int64)
    return scores.astype(np.int64)


def first_best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to lower ids."""
    if scores.dtype == object:
        return np.array(sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i]))[:k], np.int64)
    return np.lexsort((ids, -scores))[:k]
