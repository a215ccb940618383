import base64
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from cuadre.llm import language, queries
from cuadre.llm.corpus import read_table
from cuadre.operators.rows import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_corpus,
    collect_ids,
    generate_text,
)

# Syllables for three synthetic languages.
LANGUAGE_SYLLABLES = {
    "aa": ("ka", "lo", "mi"),
    "bb": ("ak", "ol", "im"),
    "cc": ("жа", "ло", "ми"),
}


def make_labelled_corpus(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, text string, lang string")


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, generate_text(60, n, LANGUAGE_SYLLABLES[lang]), lang)
        for n, lang in enumerate([*LANGUAGE_SYLLABLES] * 10)
    ]
    invalid_rows = [
        (100, None, "aa"),
        (101, "42", "dd"),
        (102, "ka lo", None),
        (None, "ka lo", "ee"),
    ]
    return language.train_identifier(
        make_labelled_corpus(spark, rows + invalid_rows), steps=100
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        k: v.astype(float) for k, v in language.initial_weights(3, 2, rng).items()
    }
    windows = rng.integers(256, size=(20, 6))
    targets = rng.integers(3, size=6)
    for name, gradient in language.gradients(weights, windows, targets)[1].items():
        perturbation = rng.normal(0, 1e-6, gradient.shape) * (
            name != "filters" or weights[name] != 0
        )
        loss_plus, loss_minus = (
            language.gradients(
                weights | {name: weights[name] + step}, windows, targets
            )[0]
            for step in (perturbation, -perturbation)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_prediction_uses_entire_document(spark, identifier):
    text = f"{generate_text(300, 1, LANGUAGE_SYLLABLES['aa'])} {generate_text(900, 2, LANGUAGE_SYLLABLES['bb']).upper()}"
    (prediction,) = language.identify_languages(
        make_corpus(spark, [(1, text)]), identifier
    ).collect()
    assert prediction == (1, "bb", pytest.approx(0.75, abs=0.05))


def test_texts_without_letters_are_undetermined(spark, identifier):
    predictions = language.identify_languages(
        make_corpus(spark, EDGE_CASE_ROWS), identifier
    ).collect()
    assert identifier.languages == list(LANGUAGE_SYLLABLES)
    assert collect_ids(predictions) == collect_ids(EDGE_CASE_ROWS)
    assert collect_ids([row for row in predictions if row[1:] == ("und", 0)]) == [
        901,
        902,
        903,
        904,
    ]
    assert all(
        0 <= row.score <= 1 and row.lang_pred in (*LANGUAGE_SYLLABLES, "und")
        for row in predictions
    )


def test_filter_keeps_only_requested_languages(spark, identifier):
    docs_df = make_corpus(
        spark,
        [
            *(
                (n, generate_text(30, 99, s))
                for n, s in enumerate(LANGUAGE_SYLLABLES.values())
            ),
            (9, None),
        ],
    )
    assert collect_ids(language.filter_by_language(docs_df, identifier)) == [0, 1, 2]
    filtered_df = language.filter_by_language(docs_df, identifier, languages=["cc"])
    assert (collect_ids(filtered_df), filtered_df.columns) == ([2], docs_df.columns)


def test_filter_drops_unseen_languages_regardless_of_model_confidence(
    spark, sample_data
):
    docs_df = read_table(spark, sample_data, "documents")
    # The sentences and random bytes are synthetic test data.
    out_of_distribution_texts = [
        "Сегодня библиотека закрывается раньше обычного.",
        "图书馆今天比平时早关门。",
        "تغلق المكتبة اليوم في وقت مبكر.",
        "Kirjasto suljetaan tänään tavallista aikaisemmin, koska henkilökunta kouluttautuu.",
        base64.b64encode(np.random.default_rng(0).bytes(600)).decode(),
    ]
    identifier = language.train_identifier(docs_df)
    assert (
        collect_ids(
            language.filter_by_language(
                make_corpus(spark, [*enumerate(out_of_distribution_texts)]), identifier
            )
        )
        == []
    )
    high_quality_df = docs_df.join(
        read_table(spark, sample_data, "labels").filter("quality = 1"), "doc_id"
    )
    assert (
        language.filter_by_language(high_quality_df, identifier).count()
        == high_quality_df.count()
    )


def test_scores_match_loop_based_reference(identifier):
    text = f"{generate_text(25, 1, LANGUAGE_SYLLABLES['aa'])} {generate_text(9, 2, LANGUAGE_SYLLABLES['cc'])}"
    weights = identifier.weights
    widths = np.repeat(language.FILTER_WIDTHS, 16)
    text_bytes, totals = text.encode(), 0
    for start in range(0, len(text_bytes) - 4, 92):
        window = text_bytes[start : start + 96]
        embedded = weights["embedding"][list(window.ljust(96, b"\0"))]
        max_activations = [
            max(
                embedded[pos : pos + width].ravel() @ kernel[: 8 * width]
                for pos in range(92)
            )
            for width, kernel in zip(widths, weights["filters"].T)
        ]
        pooled = np.maximum(max_activations + weights["filter_bias"], 0)
        exp_logits = np.exp(pooled @ weights["output"] + weights["output_bias"])
        totals += len(window) * exp_logits / exp_logits.sum()
    (prediction,) = identifier.predict(pa.array([text])).to_pylist()
    assert prediction["lang_pred"] == identifier.languages[totals.argmax()]
    assert prediction["score"] == pytest.approx(totals.max() / totals.sum(), abs=1e-5)


def test_ties_resolve_to_first_language(identifier):
    zero_weight_model = replace(
        identifier, weights={name: 0 * w for name, w in identifier.weights.items()}
    )
    assert zero_weight_model.predict(pa.array(["жало"]))[0]["lang_pred"].as_py() == "aa"


def test_empty_training_set_yields_undetermined_predictions(spark):
    untrained_model = language.train_identifier(make_labelled_corpus(spark, []))
    assert language.identify_languages(
        make_corpus(spark, [(1, "ka")]), untrained_model
    ).first() == (1, "und", 0)
    assert (
        language.identify_languages(make_corpus(spark, []), untrained_model).collect()
        == []
    )
    assert collect_ids(
        language.filter_by_language(make_corpus(spark, EDGE_CASE_ROWS), untrained_model)
    ) == collect_ids(EDGE_CASE_ROWS)


def test_accuracy_on_held_out_documents(spark, sample_data):
    predictions = collect_by_id(
        queries.document_languages(spark, sample_data).filter(col("held_out"))
    )
    labels = dict(
        read_table(spark, sample_data, "documents").select("doc_id", "lang").collect()
    )
    assert (
        np.mean(
            [row.lang_pred == labels[doc_id] for doc_id, row in predictions.items()]
        )
        > 0.98
    )
