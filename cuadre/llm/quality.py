"""Document quality scoring with weak supervision.

Several heuristic labellers vote good or bad on a text, or abstain. Their votes overlap and are
noisy, so expectation-maximisation uses their agreement to estimate each one's confusion matrix
(Dawid and Skene, 1979). The posteriors then serve as soft labels for a linear scorer over hashed
features, which generalises to texts on which most labellers abstain.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    exp,
    length,
    lit,
    regexp_count,
    right,
    rtrim,
    size,
    split,
    try_divide,
    when,
)

from cuadre.llm import batches
from cuadre.llm.expressions import valid_utf8_text
from cuadre.llm.training import Adam, labelled_sample, sigmoid
from cuadre.sources.staging import stage

BAD, GOOD, ABSTAIN = range(3)
# Votes are counted by pattern over all documents, and 12 labellers have at most 531,441 patterns.
MAX_LABELLERS = 12
HASH_BUCKETS = 1 << 18

_MAX_EM_STEPS = 100_000


def default_labellers() -> dict[str, Column]:
    """Return language-agnostic rules over ``text``: true is good, false is bad, null abstains."""
    text = valid_utf8_text()
    char_count = length(text)
    words = array_remove(split(text, r"\s+"), "")
    word_count = size(words)

    def match_rate(pattern: str, total: Column) -> Column:
        return try_divide(regexp_count(text, lit(pattern)), total)

    def vote(
        metric: Column,
        good_range: tuple[float, float],
        allowed_range: tuple[float, float],
    ) -> Column:
        return when(metric.between(*good_range), True).when(
            ~metric.between(*allowed_range), False
        )

    # Vocabulary size grows sublinearly with text length.
    lexical_diversity = try_divide(size(array_distinct(words)), F.pow(word_count, 0.85))
    return {
        "enough_words": when(word_count < 10, False),
        "few_symbols": vote(
            match_rate(r"[#$%&*|~^=<>{}\\]+", word_count), (0, 0.02), (0, 0.1)
        ),
        "few_capitals": vote(
            match_rate(r"\p{Lu}{2,}", word_count), (0, 0.05), (0, 0.3)
        ),
        "varied_words": vote(lexical_diversity, (0.9, np.inf), (0.6, np.inf)),
        "sentence_length": vote(
            match_rate(r"[.!?。](?:\s|$)", word_count), (0.02, 0.25), (0.01, 0.4)
        ),
        "word_length": vote(try_divide(char_count, word_count), (4.5, 9), (3.5, 12)),
        "ends_a_sentence": right(rtrim(text), lit(3)).rlike(
            r"[\p{L}\p{N}\"')][.!?。]\s*$"
        ),
    }


@dataclass(frozen=True)
class LabelModel:
    """The prior of the good class and the vote probabilities ``voting[labeller, class, vote]``."""

    good_share: float
    voting: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit by EM on distinct ``[pattern, labeller]`` votes, initialised by majority vote."""
        one_hot_votes = np.eye(3)[patterns]
        p_good = (one_hot_votes[..., GOOD].sum(1) + 0.5) / (
            (patterns != ABSTAIN).sum(1) + 1
        )
        # Add-one smoothing, plus a pseudocount for the correct vote to prevent label switching.
        prior = 1 + np.eye(2, 3)
        for _ in range(_MAX_EM_STEPS):
            class_counts = np.stack([1 - p_good, p_good]) * counts
            vote_counts = np.einsum("cp,plv->lcv", class_counts, one_hot_votes) + prior
            good_share = (class_counts[GOOD].sum() + 1) / (counts.sum() + 2)
            model = cls(
                float(good_share), vote_counts / vote_counts.sum(2, keepdims=True)
            )
            p_good, prev_p_good = model.posterior(patterns), p_good
            if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-7):
                return model
        raise RuntimeError(f"the label model did not converge in {_MAX_EM_STEPS} steps")

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeller, excluding abstentions."""
        joint = self.voting[..., :ABSTAIN] * np.array(
            [[1 - self.good_share], [self.good_share]]
        )
        return np.trace(joint, axis1=1, axis2=2) / joint.sum((1, 2))

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good, given each vote pattern."""
        evidence = self._evidence[np.arange(len(self.voting)), patterns].sum(1)
        return sigmoid(self._prior_odds + evidence)

    def posterior_column(self, votes: Column) -> Column:
        evidence = [
            lit(row)[votes[index]] for index, row in enumerate(self._evidence.tolist())
        ]
        return 1 / (1 + exp(-sum(evidence, lit(self._prior_odds))))

    @property
    def _evidence(self) -> np.ndarray:
        return np.log(self.voting[:, GOOD] / self.voting[:, BAD])

    @property
    def _prior_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))


@dataclass(frozen=True)
class QualityModel:
    """The scorer's weight for each hash bucket, and the estimated accuracy of each labeller."""

    weights: np.ndarray
    accuracies: dict[str, float]

    def score(self) -> Column:
        """Return a column with the probability that ``text`` is good."""
        return batches.text_column(self.predict, "double")

    def predict(self, texts: pa.Array) -> pa.Array:
        text_idx, bucket, value = _extract_features(texts)
        logits = np.bincount(text_idx, self.weights[bucket] * value, len(texts))
        return pa.array(
            sigmoid(logits) * (np.bincount(text_idx, minlength=len(texts)) > 0)
        )


def train_quality(
    docs: DataFrame,
    labellers: Mapping[str, Column] | None = None,
    *,
    sample_rows: int = 4000,
    sample_bytes: int = 16 << 20,
    steps: int = 100,
) -> QualityModel:
    """Fit the label model on all documents, and the scorer on a sample capped in rows and bytes."""
    labellers = default_labellers() if labellers is None else labellers
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"give 1 to {MAX_LABELLERS} labellers")
    vote_cols = [
        coalesce(rule.cast("int"), lit(ABSTAIN)) for rule in labellers.values()
    ]
    votes = stage(docs.select("doc_id", array(*vote_cols).alias("votes")))
    pattern_counts = sorted(votes.groupBy("votes").count().collect())
    patterns = np.array([pattern for pattern, _ in pattern_counts], int).reshape(
        -1, len(labellers)
    )
    label_model = LabelModel.fit(
        patterns, np.array([count for _, count in pattern_counts])
    )

    labels = votes.select(
        "doc_id", label_model.posterior_column(col("votes")).alias("good")
    )
    labels = labels.withColumn("label", col("good") >= 0.5)
    sample = labelled_sample(docs, labels, sample_rows, sample_bytes)
    weights = _fit_scorer(sample["text"], sample["good"].to_numpy(), steps)
    return QualityModel(weights, dict(zip(labellers, label_model.accuracies.tolist())))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``(doc_id, score, keep)`` for every row, including those with duplicate or null ids.

    A null text, or one with no words, scores 0. ``keep`` is true for scores of at least 0.5. Texts
    are never truncated, and an empty table returns no rows.
    """
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("keep", col("score") >= 0.5)


def _fit_scorer(texts: pa.Array, soft_labels: np.ndarray, steps: int) -> np.ndarray:
    """Fit a logistic regression on soft labels. The L2 penalty limits overfitting to rare words."""
    weights = np.zeros(HASH_BUCKETS)
    chunks = [
        (chunk.start, *_extract_features(texts[chunk]))
        for chunk in batches.slice_by_bytes(texts)
    ]
    optimiser = Adam({"weights": weights}, rate=0.5, steps=steps)
    for _ in range(steps if chunks else 0):
        gradient = 1e-4 * weights
        for offset, text_idx, bucket, value in chunks:
            scores = sigmoid(np.bincount(text_idx, weights[bucket] * value))
            errors = (scores - soft_labels[offset : offset + len(scores)]) / len(texts)
            gradient += np.bincount(bucket, errors[text_idx] * value, HASH_BUCKETS)
        optimiser.step({"weights": gradient})
    return weights.astype(np.float32)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse hashed features as ``(text_idx, bucket, value)`` arrays.

    The features are words, word shapes, word rarity within the text, and text length. Each value is
    the square root of the fraction of the text's words that have the feature.
    """
    words = batches.Words.of(texts)
    text_idx = batches.segment_ids(words.counts)
    counts = words.counts
    pairs, term_freqs = np.unique(text_idx << 32 | words.ids, return_counts=True)
    text_idx, word_idx = np.divmod(pairs, 1 << 32)

    shapes = words.distinct
    for pattern, symbol in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), (r"\d+", "0")):
        encoded = shapes.dictionary_encode()
        shapes = pc.replace_substring_regex(encoded.dictionary, pattern, symbol).take(
            encoded.indices
        )
    features = (
        batches.hash_strings(words.distinct)[word_idx],
        batches.hash_strings(shapes)[word_idx],
        np.log2(counts[text_idx] / term_freqs).astype(np.uint64),
        np.log2(counts[text_idx]).astype(np.uint64),
    )
    buckets = [
        batches.splitmix64(batches.splitmix64(feature) + salt) % HASH_BUCKETS
        for salt, feature in enumerate(features, 1)
    ]
    flat_idx = np.tile(text_idx, len(features)) * HASH_BUCKETS + np.concatenate(
        buckets
    ).astype(np.int64)
    flat_idx, inverse = np.unique(flat_idx, return_inverse=True)
    text_idx, bucket = np.divmod(flat_idx, HASH_BUCKETS)
    return (
        text_idx,
        bucket,
        np.sqrt(
            np.bincount(inverse, np.tile(term_freqs, len(features))) / counts[text_idx]
        ),
    )
