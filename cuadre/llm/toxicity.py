"""Toxicity scoring with a bidirectional RNN over word and character n-gram embeddings.

Each word embedding is concatenated with a subword embedding summed from its character n-grams, so
the model generalises to unseen inflections of labelled insults. The network scores overlapping
windows of a text, and the text's score is the maximum over its windows. Labels are document-level,
so training also uses each document's highest-scoring window.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cuadre.llm import batches, recurrent
from cuadre.llm.batches import Windows, Words
from cuadre.llm.training import Adam, Weights, labelled_sample, sigmoid
from cuadre.llm.vocabulary import Spellings, Vocabulary, tokenize_words

THRESHOLD = 0.5

WINDOW_WORDS = 48
WINDOW_STRIDE = 36
EMBEDDING_SIZE = 8
HIDDEN_SIZE = 8

_WINDOW_BATCH_SIZE = 512
# Number of (non-toxic, toxic) texts in each training batch.
_TEXTS_PER_CLASS = (24, 6)


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    weights: Weights

    def score(self) -> Column:
        """Return the probability that the ``text`` column is toxic, from 0 to 1."""
        return batches.text_column(self.predict, "double")

    def predict(self, texts: pa.Array) -> pa.Array:
        words = tokenize_words(texts)
        windows = Windows.over(words.offsets, WINDOW_WORDS, WINDOW_STRIDE)
        embeddings = _embed(self.weights, self.vocabulary.spell(words.distinct))
        max_logits = np.full(len(texts), -np.inf)
        for batch in windows.in_batches(_WINDOW_BATCH_SIZE):
            ids = windows.read(words.ids, batch, padding=-1)
            np.maximum.at(
                max_logits, windows.owner[batch], _logits(self.weights, embeddings, ids)
            )
        return pa.array(sigmoid(max_logits))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 6000,
    sample_bytes: int = 32 << 20,
    steps: int = 250,
    drop_near_duplicates: bool = True,
) -> ToxicityModel:
    """Train on ``labels(doc_id, toxic)``, sampling up to ``sample_rows`` and ``sample_bytes``.

    Null labels, labels with no matching document and texts with no words are ignored. If either
    class has no examples left, the model predicts every text as non-toxic.

    With ``drop_near_duplicates``, sampled texts are deduplicated by class and MinHash, since
    duplicates of a toxic text would bias all its words towards the toxic class.
    """
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("label")
    )
    binary_labels = binary_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = labelled_sample(docs, binary_labels, sample_rows, sample_bytes)
    texts = sample["text"]
    is_toxic = sample["label"].to_numpy(zero_copy_only=False)
    if drop_near_duplicates:
        unique_indices = _deduplicate_by_minhash(texts, is_toxic)
        texts = texts.take(unique_indices)
        is_toxic = is_toxic[unique_indices]
    return fit(texts, is_toxic, steps)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score, predicted)`` for every row, including duplicate and null ids.

    Null texts and texts with no words score 0. ``predicted`` is 1 for scores of at least 0.5. Texts
    are scored independently and never truncated. An empty input returns no rows.
    """
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(model.score() < threshold)


def fit(texts: pa.Array, is_toxic: np.ndarray, steps: int) -> ToxicityModel:
    """Train on batches with a fixed number of texts per class, regardless of class imbalance."""
    rng = np.random.default_rng(0)
    vocabulary = Vocabulary.choose(texts, is_toxic)
    weights = recurrent.initial_weights(2 * EMBEDDING_SIZE, HIDDEN_SIZE, rng) | {
        "words": np.zeros((1 + len(vocabulary.words), EMBEDDING_SIZE)),
        # All n-grams were selected as toxicity indicators, so they share one initial embedding.
        "grams": np.tile(
            rng.normal(0, 0.3, EMBEDDING_SIZE), (1 + len(vocabulary.grams), 1)
        ),
    }
    weights = {name: value.astype(np.float32) for name, value in weights.items()}
    model = ToxicityModel(vocabulary, weights)

    words = Words.joined(
        [
            tokenize_words(texts[chunk])
            for chunk in batches.slice_by_bytes(texts) or [slice(0)]
        ]
    )
    class_indices = [
        np.flatnonzero((is_toxic == label) & (words.counts > 0))
        for label in (False, True)
    ]
    if not all(map(len, class_indices)):
        weights["output_bias"][:] = -np.inf
        return model
    encodings = vocabulary.spell(words.distinct)
    windows = Windows.over(words.offsets, WINDOW_WORDS, WINDOW_STRIDE)
    window_offsets = batches.sizes_to_offsets(
        np.bincount(windows.owner, minlength=len(texts))
    )
    optimiser = Adam(weights, rate=0.02, steps=steps, decay=0.05)
    for _ in range(steps):
        batch = np.concatenate(list(map(rng.choice, class_indices, _TEXTS_PER_CLASS)))
        window_indices, window_counts = batches.select_segments(window_offsets, batch)
        ids = windows.read(words.ids, window_indices, padding=-1)
        top_windows = _top_scoring_windows(weights, encodings, ids, window_counts)
        optimiser.step(
            _gradients(weights, encodings, ids[:, top_windows], is_toxic[batch])
        )
    return model


def _top_scoring_windows(
    weights: Weights, encodings: Spellings, ids: np.ndarray, window_counts: np.ndarray
) -> np.ndarray:
    """Return the index of each text's highest-scoring window, given the window count per text."""
    encodings, ids = _reindex_words(encodings, ids)
    embeddings = _embed(weights, encodings)
    chunks = np.split(
        ids, range(_WINDOW_BATCH_SIZE, ids.shape[1], _WINDOW_BATCH_SIZE), axis=1
    )
    logits = np.concatenate([_logits(weights, embeddings, chunk) for chunk in chunks])
    return np.lexsort((logits, batches.segment_ids(window_counts)))[
        np.cumsum(window_counts) - 1
    ]


def _gradients(
    weights: Weights, encodings: Spellings, ids: np.ndarray, is_toxic: np.ndarray
) -> Weights:
    encodings, ids = _reindex_words(encodings, ids)
    embeddings = _embed(weights, encodings)
    mask = ids >= 0
    rnn_grads, input_grads = recurrent.gradients(
        weights, embeddings[ids].swapaxes(1, 2), mask, is_toxic
    )
    embedding_grads = _sum_rows_by_group(
        input_grads.swapaxes(1, 2)[mask], ids[mask], len(embeddings)
    )
    word_grads, subword_grads = np.split(embedding_grads, 2, axis=1)
    ngram_grads = (subword_grads * (1 - embeddings[:, EMBEDDING_SIZE:] ** 2))[
        encodings.gram_owners
    ]
    return rnn_grads | {
        "words": _sum_rows_by_group(
            word_grads, encodings.word_rows, len(weights["words"])
        ),
        "grams": _sum_rows_by_group(
            ngram_grads, encodings.gram_rows, len(weights["grams"])
        ),
    }


def _reindex_words(
    encodings: Spellings, ids: np.ndarray
) -> tuple[Spellings, np.ndarray]:
    """Reindex word ids so that only the words in the given windows need to be embedded."""
    unique_ids, new_ids = np.unique(ids.clip(0), return_inverse=True)
    return encodings.of(unique_ids), np.where(ids < 0, -1, new_ids.reshape(ids.shape))


def _embed(weights: Weights, encodings: Spellings) -> np.ndarray:
    ngram_embeddings = weights["grams"][encodings.gram_rows]
    ngram_sums = _sum_rows_by_group(
        ngram_embeddings, encodings.gram_owners, len(encodings.word_rows)
    )
    return np.hstack([weights["words"][encodings.word_rows], np.tanh(ngram_sums)])


def _logits(weights: Weights, embeddings: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return recurrent.logits(
        weights, embeddings.take(ids, axis=0).swapaxes(1, 2), ids >= 0
    )


def _sum_rows_by_group(
    values: np.ndarray, groups: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(groups, column, num_groups) for column in values.T], 1
    ).astype(values.dtype)


def _deduplicate_by_minhash(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Return one text index per class and MinHash, so duplicates do not bias word statistics."""
    min_hashes = np.full(len(texts), np.iinfo(np.uint64).max, np.uint64)
    for chunk in batches.slice_by_bytes(texts):
        words = tokenize_words(texts[chunk])
        hashes = batches.hash_strings(words.distinct)[words.ids]
        shingles = hashes
        for _ in range(3):
            shingles = batches.splitmix64(np.roll(shingles, 1)) + hashes
        np.minimum.at(min_hashes[chunk], batches.segment_ids(words.counts), shingles)
    return np.sort(np.unique(min_hashes ^ is_toxic, return_index=True)[1])
