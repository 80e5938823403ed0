"""Bounded samples to fit small models on, and the optimizer that fits them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 11


def sampled(rows: DataFrame, label: str, about: int) -> DataFrame:
    """About that many rows of each label, evenly drawn; all of a label that has fewer.

    The column `weight` tells for how many rows of its label each one stands.
    """
    counts = {row[label]: row["count"] for row in rows.groupBy(label).count().collect()}
    share = {value: min(1.0, about / count) for value, count in counts.items()}
    weight = F.lit(1.0)
    for value, part in share.items():
        weight = F.when(F.col(label) == value, F.lit(1 / part)).otherwise(weight)
    return rows.sampleBy(label, share, SEED).withColumn("weight", weight)


class Adam:
    """Changes arrays in place, step by step, against their gradients."""

    def __init__(self, *arrays: np.ndarray, rate: float):
        self.arrays, self.rate, self.steps = arrays, rate, 0
        self.means, self.squares = ([np.zeros_like(a) for a in arrays] for _ in range(2))

    def step(self, *gradients: np.ndarray) -> None:
        self.steps += 1
        rate = self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for array, gradient, mean, square in zip(self.arrays, gradients, self.means, self.squares):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient * gradient - square)
            array -= (rate * mean / (np.sqrt(square) + 1e-8)).astype(array.dtype)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
