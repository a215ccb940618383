"""Shared classifier training utilities: bounded sampling and an optimiser."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from cuadre.llm.expressions import valid_utf8_text

MAX_CLASSES = 1000

Weights = dict[str, np.ndarray]


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> dict[str, pa.Array]:
    """Sample untruncated texts and labels as Arrow columns, up to ``max_rows`` and ``max_bytes``.

    ``labels`` has ``doc_id``, ``label`` and any passthrough columns; rows with a null are dropped.
    Classes get equal quotas, so rare classes are included in full. Sampling depends only on the
    ids, not on partitioning.
    """
    labels = labels.dropna()
    class_sizes = labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"a classifier takes at most {MAX_CLASSES} different labels")
    size_by_label = create_map(*[lit(value) for row in class_sizes for value in row])
    # Scaled by class size, this approximates a rank: about n rows per class have `turn` below n.
    uniform_hash = pmod(xxhash64("doc_id"), 1 << 53) / (1 << 53)
    sampled_labels = (
        labels.withColumn(
            "turn", uniform_hash * (size_by_label[col("label")] if class_sizes else 0)
        )
        .filter(col("turn") < max_rows)
        .distinct()
        .orderBy("turn", *labels.columns)
        .limit(max_rows)
    )
    max_bytes_per_class = max_bytes // max(len(class_sizes), 1)
    cumulative_window = Window.partitionBy("label").orderBy("turn", "text")
    sample = (
        docs.select("doc_id", valid_utf8_text())
        .join(broadcast(sampled_labels), "doc_id")
        .filter(octet_length("text") <= max_bytes_per_class)
        .distinct()
        .withColumn("used", F.sum(octet_length("text")).over(cumulative_window))
        .filter(col("used") <= max_bytes_per_class)
        .toArrow()
        .sort_by([(name, "ascending") for name in ("turn", "text", *labels.columns)])
    )
    return {name: sample[name].combine_chunks() for name in ("text", *labels.columns)}


class Adam:
    """Updates ``weights`` in place, decaying the learning rate linearly to zero over ``steps``."""

    def __init__(
        self, weights: Weights, rate: float, steps: int, decay: float = 0.0
    ) -> None:
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._decay = decay
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self._taken = 0

    def step(self, gradients: Weights) -> None:
        rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for name, gradient in gradients.items():
            mean = self._means[name]
            mean_square = self._squares[name]
            weight = self._weights[name]
            mean += 0.1 * (gradient - mean)
            mean_square += 0.001 * (gradient * gradient - mean_square)
            rms = np.sqrt(mean_square / (1 - 0.999**self._taken)) + 1e-8
            weight -= rate * (
                mean / (1 - 0.9**self._taken) / rms + self._decay * weight
            )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def softmax(values: np.ndarray, axis: int) -> np.ndarray:
    exp_values = np.exp(values - values.max(axis, keepdims=True))
    return exp_values / exp_values.sum(axis, keepdims=True)
