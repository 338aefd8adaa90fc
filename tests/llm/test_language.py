from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from quotehouse.llm import language
from tests.llm.corpus import SYLLABLES, documents, generate_text
from tests.support import rows_of

LABELLED_DOCS = [
    (seed, generate_text(seed, 5 + seed % 40, lang), lang)
    for seed, lang in enumerate([*SYLLABLES, "en", "en"] * 60)
]
INVALID_DOCS = [
    (None, None, "xx"),
    (901, "1 2 3", "xx"),
    (902, generate_text(1, 9), None),
    LABELLED_DOCS[0],
]


@pytest.fixture(scope="module")
def model(spark):
    return language.train_language_model(
        documents(spark, LABELLED_DOCS + INVALID_DOCS), max_examples=150
    )


def test_classifies_held_out_documents_using_full_text(spark, model):
    rows = [
        (seed, generate_text(seed, 1 + seed % 20, lang), lang)
        for seed, lang in enumerate([*SYLLABLES] * 50, 1000)
    ]
    rows.append(
        (
            2000,
            f"{generate_text(1, 2_000, 'en')} {generate_text(2, 40_000, 'de')}",
            "de",
        )
    )
    predictions = (
        language.identify_language(documents(spark, rows), model)
        .toPandas()
        .set_index("doc_id")
    )
    assert model.languages == ("de", "en", "ru")
    assert (predictions["lang"] == predictions["lang_pred"]).mean() >= 0.98
    assert (
        predictions["score"].between(1 / 3, 1).all()
        and predictions["score"].mean() > 0.9
    )
    assert (model.weights == 0).mean() > 0.9


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    text = generate_text(5, 30)
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 - 3 ½"),
            (4, text),
            (4, text),
            (None, text.upper()),
        ],
    )
    predictions = rows_of(
        language.identify_language(docs_df, model).select(
            "doc_id", "lang_pred", "score"
        )
    )
    assert predictions == [
        (None, *predictions[4][1:]),
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        predictions[4],
        (4, "en", predictions[4][2]),
    ]
    filtered_df = language.filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert rows_of(filtered_df.select("doc_id", "score")) == [
        (None, "extra"),
        (4, "extra"),
        (4, "extra"),
    ]
    assert language.filter_by_language(docs_df, model, languages={"de", "ru"}).isEmpty()


def test_scores_match_reference_and_ties_resolve_to_first_language(model):
    def count_ngrams(text: str) -> Counter[int]:
        padded = f" {text.lower()}" + " " * language.NGRAM_SIZES
        counts = Counter({0: language.NGRAM_SIZES**2})
        for start in range(len(text) + 1):
            rolling_hash = 0
            for char in padded[start : start + language.NGRAM_SIZES]:
                rolling_hash = (rolling_hash + ord(char)) * 0x9E3779B1 % 2**32
                counts[rolling_hash >> 32 - language.FEATURE_BITS] += 1
        return counts

    training_texts = [text for _, text, _ in [*LABELLED_DOCS, LABELLED_DOCS[0]]]
    doc_frequency = Counter(
        feature for text in training_texts for feature in count_ngrams(text)
    )
    texts = [
        f"{generate_text(7, 2, 'en')} {generate_text(8, 2, 'de')}",
        generate_text(9, 3, "ru").upper(),
        "x",
    ]
    for text, predicted_lang, score in zip(texts, *model.predict(pa.array(texts))):
        idf = {
            feature: math.log((1 + len(training_texts)) / (1 + doc_frequency[feature]))
            + 1
            for feature in count_ngrams(text)
        }
        tfidf = np.array(
            [
                (1 + math.log(count)) * idf[feature]
                for feature, count in count_ngrams(text).items()
            ]
        )
        exp_logits = np.exp(
            model.weights[:, list(idf)]
            @ tfidf
            / np.linalg.norm(tfidf)
            / model.temperature
        )
        assert (predicted_lang.as_py(), score) == (
            model.languages[exp_logits.argmax()],
            pytest.approx(exp_logits.max() / exp_logits.sum(), 1e-4),
        )
    assert replace(model, weights=0 * model.weights).predict(pa.array(["x"]))[
        0
    ].to_pylist() == ["de"]


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs_df = documents(spark, [(1, "some words"), (2, "42")])
    model = language.train_language_model(docs_df)
    assert (
        rows_of(language.identify_language(docs_df, model).select("lang_pred", "score"))
        == [("und", 0.0)] * 2
    )
    assert rows_of(language.filter_by_language(docs_df, model).select("doc_id")) == [
        (1,)
    ]


def test_l1_penalty_zeroes_uninformative_feature():
    examples = [
        (np.array([label, 2]), np.float32([1, 0.05]), label) for label in [0, 1] * 100
    ]
    weights = language.fit_ftrl(examples, 3, 2, l1=0.2, l2=0.01)
    assert weights[0, 0] > 0 > weights[0, 1] and not weights[:, 2].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert language.fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)
