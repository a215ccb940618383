"""Language identification with a small convolutional network over UTF-8 bytes.

Each fixed-length byte window is embedded, convolved with filters of several widths, max-pooled and
passed through a softmax layer to produce one probability per language. A text's probabilities are
the length-weighted mean over all its windows.

Softmax predicts a language even for scripts that are absent from the training data, so filtering
also checks what fraction of a text's byte trigrams is in the training vocabulary.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cuadre.llm.batches import (
    Windows,
    sizes_to_offsets,
    slice_by_bytes,
    text_column,
    utf8_bytes,
)
from cuadre.llm.training import Adam, Weights, labelled_sample, softmax

UNDETERMINED = "und"

WINDOW_BYTES = 96
FILTER_WIDTHS = (2, 3, 5)
EMBEDDING_SIZE = 8
# The vocabulary keeps the most frequent trigrams that cover this fraction of an average example.
TRIGRAM_COVERAGE = 0.995

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_WINDOW_BATCH_SIZE = 64


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: list[str]
    weights: Weights
    familiar_trigrams: np.ndarray

    def prediction(self) -> Column:
        """Return a struct of ``lang_pred`` and ``score`` for the ``text`` column."""
        return text_column(self.predict, "lang_pred string, score double")

    def predict(self, texts: pa.Array) -> pa.Array:
        data, windows = _byte_windows(texts)
        # Column 0 is the undetermined language, which argmax selects when no window contributes.
        totals = np.zeros((len(texts), 1 + len(self.languages)))
        for batch in windows.in_batches(_WINDOW_BATCH_SIZE) if self.languages else []:
            _, features = _convolve(self.weights, windows.read(data, batch, padding=0))
            weighted = (
                _pool_and_classify(self.weights, features)[1]
                * windows.length[batch, None]
            )
            np.add.at(totals[:, 1:], windows.owner[batch], weighted)
        totals[~_has_letter(texts)] = 0
        labels = pa.array([UNDETERMINED, *self.languages]).take(totals.argmax(1))
        scores = totals.max(1) / np.maximum(totals.sum(1), 1)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    def familiarity(self, texts: pa.Array) -> np.ndarray:
        """Return each text's fraction of in-vocabulary trigrams, or 1 if it has no trigrams."""
        trigrams, counts = _trigrams(texts)
        oov_indices = np.flatnonzero(
            ~np.isin(trigrams, self.familiar_trigrams, kind="table")
        )
        return 1 - np.diff(
            np.searchsorted(oov_indices, sizes_to_offsets(counts))
        ) / np.maximum(counts, 1)


def train_identifier(
    docs: DataFrame,
    *,
    sample_rows: int = 4000,
    sample_bytes: int = 32 << 20,
    filters_per_width: int = 16,
    steps: int = 600,
) -> LanguageIdentifier:
    """Train on non-null ``lang`` labels, sampling at most ``sample_rows`` and ``sample_bytes``.

    Texts with no letters are skipped. With no training examples, every prediction is ``und``.
    """
    labels = docs.select("doc_id", col("lang").alias("label"))
    sample = labelled_sample(docs, labels, sample_rows, sample_bytes)
    usable = _has_letter(sample["text"])
    languages, targets = np.unique(
        sample["label"].filter(usable).to_pylist(), return_inverse=True
    )
    examples = sample["text"].filter(usable)
    data, windows = _byte_windows(examples)
    window_offsets = sizes_to_offsets(np.bincount(windows.owner))

    rng = np.random.default_rng(0)
    weights = initial_weights(len(languages), filters_per_width, rng)
    optimiser = Adam(weights, rate=0.02, steps=steps, decay=0.01)
    for _ in range(steps if len(targets) else 0):
        rows = rng.integers(len(targets), size=_WINDOW_BATCH_SIZE)
        batch = rng.integers(window_offsets[rows], window_offsets[rows + 1])
        optimiser.step(
            gradients(weights, windows.read(data, batch, padding=0), targets[rows])[1]
        )
    return LanguageIdentifier(
        languages.tolist(), weights, _most_common_trigrams(examples)
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for every row, including duplicate or null ids.

    Texts that are null or have no letters get ``und`` with score 0. Ties go to the language that
    sorts first. Texts are never truncated, and empty input yields no rows.
    """
    return docs.select("doc_id", identifier.prediction().alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    *,
    languages: list[str] | None = None,
    min_score: float = 0.4,
    min_familiarity: float = 0.5,
) -> DataFrame:
    """Keep rows whose text is in one of ``languages`` (by default, any language seen in training).

    If the identifier has no trained languages and ``languages`` is not given, all rows are kept.
    """
    if languages is None and not identifier.languages:
        return docs
    allowed = pa.array(
        identifier.languages if languages is None else languages, pa.string()
    )

    def passes_filter(texts: pa.Array) -> pa.Array:
        labels, scores = identifier.predict(texts).flatten()
        confident = (scores.to_numpy() >= min_score) & (
            identifier.familiarity(texts) >= min_familiarity
        )
        return pc.and_(pc.is_in(labels, allowed), pa.array(confident))

    return docs.filter(text_column(passes_filter, "boolean"))


def initial_weights(
    num_classes: int, filters_per_width: int, rng: np.random.Generator
) -> Weights:
    num_filters = filters_per_width * len(FILTER_WIDTHS)
    weights = {
        "embedding": rng.normal(0, 0.5, (256, EMBEDDING_SIZE)),
        "filters": rng.normal(0, 0.2, (_MAX_FILTER_WIDTH * EMBEDDING_SIZE, num_filters))
        * _filter_masks(num_filters),
        "filter_bias": np.zeros(num_filters),
        "output": rng.normal(0, 0.1, (num_filters, num_classes)),
        "output_bias": np.zeros(num_classes),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def gradients(
    weights: Weights, windows: np.ndarray, targets: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean cross-entropy loss and gradients for a ``[position, window]`` byte array."""
    patches, features = _convolve(weights, windows)
    pooled, logit_grads = _pool_and_classify(weights, features)
    rows = np.arange(len(targets))
    loss = -np.log(logit_grads[rows, targets] + 1e-30).mean()
    logit_grads[rows, targets] -= 1
    logit_grads /= len(targets)

    pooled_grads = (logit_grads @ weights["output"].T) * (pooled > 0)
    argmax_indices = features.argmax(0), rows[:, None]
    patch_grads = (pooled_grads[:, :, None] * weights["filters"].T).reshape(
        -1, EMBEDDING_SIZE
    )
    argmax_bytes = _patch_bytes(windows)[argmax_indices].ravel()
    filter_grads = np.einsum("wfp,wf->pf", patches[argmax_indices], pooled_grads)
    return loss, {
        "embedding": np.stack(
            [np.bincount(argmax_bytes, grad, 256) for grad in patch_grads.T], 1
        ),
        "filters": filter_grads * _filter_masks(filter_grads.shape[1]),
        "filter_bias": pooled_grads.sum(0),
        "output": pooled.T @ logit_grads,
        "output_bias": logit_grads.sum(0),
    }


def _filter_masks(num_filters: int) -> np.ndarray:
    """Return a mask of each filter's receptive field.

    Zero-padding the narrower filters lets all widths share one matrix multiplication.
    """
    widths = np.repeat(FILTER_WIDTHS, num_filters // len(FILTER_WIDTHS))
    return (
        np.arange(_MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None] < widths * EMBEDDING_SIZE
    )


def _patch_bytes(windows: np.ndarray) -> np.ndarray:
    return sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=0)


def _convolve(weights: Weights, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedded byte patches and filter outputs at each position of each window."""
    embedded = weights["embedding"].take(_patch_bytes(windows), axis=0)
    patches = embedded.reshape(*embedded.shape[:2], -1)
    return patches, patches @ weights["filters"]


def _pool_and_classify(
    weights: Weights, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pooled = np.maximum(features.max(0) + weights["filter_bias"], 0)
    return pooled, softmax(pooled @ weights["output"] + weights["output_bias"], axis=1)


def _byte_windows(texts: pa.Array) -> tuple[np.ndarray, Windows]:
    """Return lowercased bytes and windows with just enough overlap to cover every filter n-gram."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    return data, Windows.over(
        offsets, WINDOW_BYTES, stride=WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
    )


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased byte trigrams packed as integers, and the trigram count per text."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    padded = np.pad(data, (0, 2)).astype(np.int32)
    is_valid = np.ones(len(data) + 2, bool)
    is_valid[offsets - 1] = is_valid[offsets - 2] = False
    trigrams = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    return trigrams[is_valid[:-2]], np.maximum(np.diff(offsets) - 2, 0)


def _most_common_trigrams(texts: pa.Array) -> np.ndarray:
    vocab, freqs = np.zeros(0, np.int32), np.zeros(0)
    for batch in slice_by_bytes(texts, 1 << 19):
        trigrams, counts = _trigrams(texts[batch])
        encoded = pa.array(np.concatenate([vocab, trigrams])).dictionary_encode()
        freqs = np.bincount(
            encoded.indices, np.concatenate([freqs, 1 / counts.repeat(counts)])
        )
        vocab = encoded.dictionary.to_numpy()
    order = np.argsort(-freqs, kind="stable")
    return vocab[
        order[np.cumsum(freqs[order]) - freqs[order] < TRIGRAM_COVERAGE * freqs.sum()]
    ]


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
