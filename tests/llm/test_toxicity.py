import numpy as np
import pyarrow as pa
import pytest

from cuadre.llm import queries, recurrent, toxicity
from cuadre.llm.corpus import read_table
from cuadre.operators.rows import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_corpus,
    collect_ids,
    generate_text,
)

# Fictional insults used as synthetic test data.
INSULTS = ("grobnix", "grobnixes", "zuffwad", "zuffwads")


def make_labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    def make_text(n):
        insults = (
            [INSULTS[n // 4 % 4], INSULTS[n // 16 % 4]] if n % 4 == 0 else ["", ""]
        )
        return " ".join(
            [
                generate_text(n % 90, n),
                insults[0],
                generate_text(n % 70, -n),
                insults[1],
                generate_text(9, n),
            ]
        )

    labels = [
        *((n, int(n % 4 == 0)) for n in range(300)),
        (0, 1),
        (901, 1),
        (905, None),
        (None, 1),
    ]
    docs_df = make_corpus(
        spark, [*((n, make_text(n)) for n in range(300)), *EDGE_CASE_ROWS]
    )
    return toxicity.train_toxicity(docs_df, make_labels(spark, labels), steps=100)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    values = recurrent.initial_weights(3, 4, rng) | {
        "inputs": rng.normal(size=(7, 3, 5))
    }
    mask = np.arange(7)[:, None] < [7, 1, 4, 7, 6]
    targets = np.array([1, 0, 0, 1, 1])

    def compute_loss(params):
        logits = recurrent.logits(params, params["inputs"], mask)
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    weight_grads, input_grads = recurrent.gradients(
        values, values["inputs"], mask, targets
    )
    for name, gradient in (weight_grads | {"inputs": input_grads}).items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(values | {name: values[name] + step})
            for step in (delta, -delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def reference_logit(weights, inputs):
    """Compute the logit for one unpadded window, one word and one direction at a time."""

    def run_gru(direction, embeddings):
        state = np.zeros(weights["from_state"].shape[2])
        for embedding in embeddings:
            input_proj = (
                weights["from_input"][direction] @ embedding
                + weights["gate_bias"][direction, :, 0]
            )
            input_proj, state_proj = np.split(input_proj, 3), np.split(
                weights["from_state"][direction] @ state, 3
            )
            reset_gate, update_gate = (
                1 / (1 + np.exp(-input_proj[gate] - state_proj[gate]))
                for gate in (0, 1)
            )
            state = update_gate * state + (1 - update_gate) * np.tanh(
                input_proj[2] + reset_gate * state_proj[2]
            )
            yield state

    hidden_states = np.hstack(
        [list(run_gru(0, inputs)), list(run_gru(1, inputs[::-1]))[::-1]]
    )
    pooled = np.average(
        hidden_states, axis=0, weights=np.exp(hidden_states @ weights["attention"])
    )
    return pooled @ weights["output"] + weights["output_bias"][0]


def test_padded_window_logits_match_unpadded_reference():
    rng = np.random.default_rng(1)
    lengths = [7, 1, 4, 6]
    weights = recurrent.initial_weights(3, 4, rng)
    inputs = rng.normal(size=(7, 3, 4))
    weights["gate_bias"] += rng.normal(size=weights["gate_bias"].shape)
    expected = [
        reference_logit(weights, inputs[:length, :, n])
        for n, length in enumerate(lengths)
    ]
    mask = np.arange(7)[:, None] < lengths
    assert recurrent.logits(weights, inputs, mask) == pytest.approx(expected)


def test_score_is_independent_of_other_rows_in_batch(model):
    texts = [
        generate_text(word_count, seed=word_count) for word_count in range(1, 120, 7)
    ]
    individual_scores = [model.predict(pa.array([text]))[0].as_py() for text in texts]
    batch_scores = model.predict(pa.array([*texts, "zuffwad"])).to_pylist()
    assert batch_scores[:-1] == pytest.approx(individual_scores, abs=1e-6)


def test_detects_insults_anywhere_in_long_text_and_in_unseen_forms(spark, model):
    long_text = generate_text(20_000, seed=1)
    texts = [
        long_text,
        f"{long_text} zuffwad grobnix",
        f"{long_text} GROBNIX!! zuffwad## {long_text}",
        "ka grobnixing zuffwadly",
    ]
    results = collect_by_id(
        toxicity.score_toxicity(make_corpus(spark, list(enumerate(texts))), model)
    )
    assert [results[n].predicted for n in range(4)] == [0, 1, 1, 1]


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs_df = make_corpus(spark, [*EDGE_CASE_ROWS, (1, "zuffwad grobnix")])
    results = toxicity.score_toxicity(docs_df, model).collect()
    assert collect_ids([row for row in results if row.score == 0]) == [901, 902, 903]
    assert all(0 <= row.score <= 1 for row in results)
    non_toxic_df = toxicity.drop_toxic(docs_df, model)
    assert (collect_ids(non_toxic_df), non_toxic_df.columns) == (
        collect_ids(EDGE_CASE_ROWS),
        docs_df.columns,
    )


@pytest.mark.parametrize("marks", [[], [(905, 1)], [(905, 0)]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, marks):
    docs_df = make_corpus(spark, EDGE_CASE_ROWS)
    untrained_model = toxicity.train_toxicity(docs_df, make_labels(spark, marks))
    assert {
        row.score for row in toxicity.score_toxicity(docs_df, untrained_model).collect()
    } == {0}
    assert (
        toxicity.score_toxicity(make_corpus(spark, []), untrained_model).collect() == []
    )


def test_classifies_held_out_documents_accurately(spark, large_data):
    scores_df = queries.toxicity_scores(spark, large_data).filter("held_out")
    rows = scores_df.join(read_table(spark, large_data, "labels"), "doc_id").collect()
    # Low-quality documents can still be labelled toxic after corruption removed every toxic word.
    assert np.mean([row.predicted for row in rows if row.toxic and row.quality]) > 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.03
