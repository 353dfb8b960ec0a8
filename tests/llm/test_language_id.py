"""Test language identification against a pure-Python reference and on held-out documents."""

import math
import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from aislewise.llm import queries
from aislewise.llm.language_id import train_language_model
from aislewise.operators.small_tables import create_small_table
from tests.llm.support import EDGE_CASE_ROWS, count_rows, make_documents, generate_text

# Three synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "abcdefg", "bb": "defghié", "cc": "aeiжзк"}
TRAINING = [
    (lang, generate_text(seed, 60 + 9 * len(alphabet) + ord(lang[0]), alphabet))
    for lang, alphabet in ALPHABETS.items()
    for seed in range(3)
]
LENGTHS = (0, 5, 4, 3, 2, 1)


def split_words(text):
    return re.findall(r"[^\W\d_]+", (text or "").lower())


def features(word, length):
    return (
        [f" {word} "[start : start + length] for start in range(len(word) + 3 - length)]
        if length
        else [word]
    )


def fit_reference_model():
    counts = defaultdict(Counter)
    for lang, text in TRAINING:
        for length in LENGTHS:
            counts[length, lang].update(
                feature
                for word in split_words(text)
                for feature in features(word, length)
            )
    return {
        key: {feature: count / freqs.total() for feature, count in freqs.items()}
        for key, freqs in counts.items()
    }


def reference_word_score(model, word, lang):
    for length in LENGTHS:
        tables = [model[length, other] for other in ALPHABETS]
        if known := [
            feature
            for feature in features(word, length)
            if any(feature in table for table in tables)
        ]:
            unseen_prob = min(min(table.values()) for table in tables) / 5
            return fmean(
                math.log(model[length, lang].get(feature, unseen_prob))
                for feature in known
            )
    return 0


@pytest.fixture(scope="module")
def training(spark):
    return create_small_table(
        spark,
        [*TRAINING, (None, "no label"), ("aa", None), ("zz", "123")],
        "lang string, text string",
    )


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training)


def test_scores_match_brute_force(spark, model):
    alphabets = [*ALPHABETS.values(), "aegiжxy"]
    texts = [
        generate_text(seed, 1 + seed % 4, alphabet)
        for alphabet in alphabets
        for seed in range(20, 28)
    ]
    texts += [TRAINING[0][1][:40].upper(), "ÉHÉ, 12 жз!"]
    frequencies = fit_reference_model()
    for doc_id, language, confidence in model.identify(
        make_documents(spark, enumerate(texts))
    ).collect():
        words = split_words(texts[doc_id])
        scores = {
            lang: fmean(reference_word_score(frequencies, word, lang) for word in words)
            for lang in ALPHABETS
        }
        likelihoods = {lang: math.exp(score) for lang, score in scores.items()}
        assert language == max(likelihoods, key=likelihoods.get)
        assert confidence == pytest.approx(
            likelihoods[language] / sum(likelihoods.values()), abs=1e-5
        )


def test_handles_edge_case_rows(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "12 + 3 🙂 ́"),
        (2, "漢字"),
        (3, "abc " * 1000 + "жзк " * 500_000),
        (4, "ж" * 300_000),
    ]
    predictions = model.identify(make_documents(spark, rows)).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert {
        (row.doc_id, row.confidence) for row in predictions if row.language == "und"
    } == {(doc_id, 0) for doc_id in (1, 9001, 9002, 9003, None)}
    assert {row.language for row in predictions if row.doc_id in (3, 4)} == {"cc"}
    assert set(model.languages) == set(ALPHABETS)


def test_small_model_backs_off_and_respects_max_features(spark, training):
    small_model = train_language_model(training, max_features=500)
    assert sum(len(table.hashes) for table in small_model.features.values()) <= 500
    texts = [
        (n, generate_text(50, 30, alphabet))
        for n, alphabet in enumerate(ALPHABETS.values())
    ]
    assert count_rows(
        small_model.identify(make_documents(spark, texts)), "doc_id", "language"
    ) == Counter(enumerate(ALPHABETS))


def test_handles_empty_inputs(spark, training, model):
    assert model.identify(make_documents(spark, [])).collect() == []
    untrained_model = train_language_model(training.limit(0))
    assert count_rows(
        untrained_model.identify(make_documents(spark, [(1, "words")]))
    ) == {(1, "und", 0): 1}


def test_held_out_accuracy(spark, shop, sample_documents):
    held_out = (
        queries.document_languages(spark, shop)
        .filter("held_out")
        .join(sample_documents, "doc_id")
    )
    num_documents, accuracy = held_out.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert 200 < num_documents < 300 and accuracy > 0.98
