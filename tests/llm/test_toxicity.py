"""Test Kneser-Ney smoothing against the textbook recursion, and toxicity scoring on held-out documents."""

import random
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from aislewise.llm import queries
from aislewise.llm.expressions import (
    SelectionCriteria,
    _add_g_statistic,
    _pair_counts,
    match_longest_expressions,
    select_discriminative_expressions,
)
from aislewise.llm.kneser_ney import (
    DISCOUNT,
    KneserNeyModels,
    KneserNeyTable,
    fit_kneser_ney,
    pack_ngrams,
)
from aislewise.llm.toxicity import train_toxicity_model
from aislewise.llm.words import tokenize_letters
from aislewise.operators.small_tables import create_small_table
from aislewise.session import HEAVY_KEY_ROWS_CONF
from aislewise.sources.tables import load
from tests.llm.support import (
    EDGE_CASE_ROWS,
    count_rows,
    make_documents,
    check_and_count_retained_rows,
    generate_text,
)
from tests.support import create_session

# Placeholder insults for testing.
INSULTS = ("zork", "quux", "wozzy")
COMMON_WORDS = generate_text(0, 400).split()
TOKENS = range(1, 7)
SEQUENCES = {0: [[1, 2, 3, 1, 2, 4], [2, 2, 1], [3]], 1: [[5, 1, 2, 5, 5], [1, 2, 5]]}


def pack(gram):
    return gram[0] << 40 | gram[1] << 20 | gram[2]


def count_trigrams(label):
    return Counter(
        gram
        for tokens in SEQUENCES[label]
        for gram in zip([0, 0, *tokens], [0, *tokens], tokens)
    )


def reference_probability(label, gram):
    def count_continuations(grams):
        return Counter(ngram[1:] for ngram in set(grams))

    bigrams = count_continuations(count_trigrams(label))
    pooled_unigrams = count_continuations(
        count_continuations(count_trigrams(0)) + count_continuations(count_trigrams(1))
    )
    probability = 1 / len(TOKENS)
    for counts, order in [
        (pooled_unigrams, 1),
        (count_continuations(bigrams), 1),
        (bigrams, 2),
        (count_trigrams(label), 3),
    ]:
        if context_counts := [
            count for ngram, count in counts.items() if ngram[:-1] == gram[-order:-1]
        ]:
            probability = (
                max(counts[gram[-order:]] - DISCOUNT, 0)
                + DISCOUNT * len(context_counts) * probability
            ) / sum(context_counts)
    return probability


def fit_model(spark, extra_counts=()):
    counts = [
        (label, list(gram), count)
        for label in SEQUENCES
        for gram, count in count_trigrams(label).items()
    ]
    counts_df = create_small_table(
        spark, [*counts, *extra_counts], "label int, gram array<bigint>, count bigint"
    )
    return fit_kneser_ney(counts_df, len(TOKENS))


def generate_message(seed, is_toxic, num_words=80):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(INSULTS if is_toxic and index % 25 == 7 else COMMON_WORDS)
        for index in range(num_words)
    )


def make_labels(spark, rows):
    return create_small_table(spark, rows, "doc_id bigint, toxic int").selectExpr(
        "*", "'theirs' AS text"
    )


@pytest.fixture(scope="module")
def model(large):
    duplicate_text = f"{generate_message(1, True)} harmless"
    rows = (
        [(n, generate_message(n, n % 5 == 0)) for n in range(300)]
        + [(n, duplicate_text) for n in range(300, 400, 5)]
        + EDGE_CASE_ROWS
    )
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (5, 0),
        (None, 1),
        (9001, 1),
        (9004, None),
        (9005, 0),
    ]
    return train_toxicity_model(make_documents(large, rows), make_labels(large, labels))


def test_ngrams_do_not_cross_document_boundaries():
    grams = pack_ngrams(np.array([1, 2, 3, 4, 5, 6]), np.array([0, 0, 0, 1, 3, 3]))
    assert grams.tolist() == [
        pack(gram)
        for gram in [(0, 0, 1), (0, 1, 2), (1, 2, 3), (0, 0, 4), (0, 0, 5), (0, 5, 6)]
    ]


def test_probabilities_match_reference(spark):
    models = fit_model(spark).collect(np.array(TOKENS))
    grams = list(product([0, *TOKENS], [0, *TOKENS], TOKENS))
    for label in SEQUENCES:
        actual = np.exp(
            models.log_probabilities(label, np.array([pack(gram) for gram in grams]))
        )
        assert actual == pytest.approx(
            [reference_probability(label, gram) for gram in grams]
        )


def test_joined_probabilities_match_reference(large):
    grams = list(product([0, *TOKENS], [0, *TOKENS], TOKENS))
    grams_df = create_small_table(
        large, [(list(gram),) for gram in grams], "gram array<bigint>"
    )
    rows = (
        fit_model(large)
        .log_probabilities({f"class_{label}": label for label in SEQUENCES}, grams_df)
        .collect()
    )
    for label in SEQUENCES:
        actual = {tuple(row.gram): np.exp(row[f"class_{label}"]) for row in rows}
        assert actual == pytest.approx(
            {gram: reference_probability(label, gram) for gram in grams}
        )


def test_model_with_skewed_counts_retains_all_ngrams_and_stays_normalized(spark):
    models = fit_model(spark, [(1, [6, 6, 6], 10**9)]).collect(np.array(TOKENS))
    assert set(models.levels[1, 3].grams) == set(
        map(pack, [*count_trigrams(1), (6, 6, 6)])
    )
    for label, *context in product(SEQUENCES, TOKENS, TOKENS):
        grams = np.array([pack((*context, token)) for token in TOKENS])
        assert np.exp(models.log_probabilities(label, grams)).sum() == pytest.approx(1)


def test_duplicate_toxic_documents_do_not_add_benign_words_to_vocabulary(model):
    assert len(model.vocabulary) == len(INSULTS)


def test_heavily_duplicated_long_toxic_document_does_not_change_scores(spark):
    long_text = f"{generate_message(1, False, 60_000)} {INSULTS[0]}"
    holdout_df = make_documents(
        spark, [(n, generate_message(n, n % 2)) for n in range(1000, 1040)]
    )

    def train_and_score(num_copies):
        rows = [
            (n, generate_message(n, n % 5 == 0) if n < 300 else long_text)
            for n in range(300 + num_copies)
        ]
        labels = make_labels(spark, [(n, int(n % 5 == 0 or n >= 300)) for n, _ in rows])
        scored_df = train_toxicity_model(make_documents(spark, rows), labels).score(
            holdout_df
        )
        return {
            (row.doc_id, column): row[column]
            for row in scored_df.collect()
            for column in ("toxic", "ordinary", "score")
        }

    scores = train_and_score(150)
    assert [n for n in range(1000, 1040) if scores[n, "score"] >= 0.5] == list(
        range(1001, 1040, 2)
    )
    assert scores == pytest.approx(train_and_score(1))


def test_distributed_model_scores_match_broadcast_model(spark, large):
    rows = [(n, generate_message(n, n % 5 == 0)) for n in range(150)] + EDGE_CASE_ROWS
    scores_by_type = {}
    for session in (spark, large):
        documents = make_documents(session, rows)
        model = train_toxicity_model(
            documents, make_labels(session, [(n, int(n % 5 == 0)) for n in range(100)])
        )
        scores_by_type[type(model.models)] = np.array(
            sorted(model.score(documents).fillna(-1, "doc_id").collect())
        )
    assert scores_by_type[KneserNeyTable] == pytest.approx(
        scores_by_type[KneserNeyModels]
    )


def test_drops_unseen_toxic_documents_and_retains_clean_ones(spark, model):
    clean_rows = [(n, generate_message(n, False)) for n in range(1000, 1040)] + [
        (1, "harmless " * 5),
        *EDGE_CASE_ROWS,
    ]
    toxic_rows = [(n, generate_message(n, True).upper()) for n in range(2000, 2040)]
    toxic_rows.append(
        (
            2,
            f"{generate_message(1, False, 100_000)} {generate_message(2, True, 300_000)}",
        )
    )
    documents = make_documents(spark, clean_rows + toxic_rows)
    assert check_and_count_retained_rows(
        model.drop_toxic(documents), documents
    ) == Counter(clean_rows)


def test_scores_are_length_normalized_and_empty_text_falls_back_to_prior(spark, model):
    rows = [
        (1, generate_message(7, True, 75)),
        (2, f"{generate_message(7, True, 75)} " * 50),
        *EDGE_CASE_ROWS,
    ]
    scored_rows = model.score(make_documents(spark, rows)).collect()
    by_id = {row.doc_id: row for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert by_id[1].toxic - by_id[1].ordinary == pytest.approx(
        by_id[2].toxic - by_id[2].ordinary, rel=0.01
    )
    assert by_id[9001].score == by_id[9002].score == pytest.approx(62 / (62 + 242 + 1))


def test_learns_toxic_bigram_of_benign_words_and_generalizes_to_stem_variants(spark):
    first, second = COMMON_WORDS[:2]

    def make_text(seed):
        phrase = {0: f" {first} {second} ", 4: f" wozzy{generate_text(seed, 1)} "}.get(
            seed % 8, f" {second} {first} "
        )
        return phrase.join(
            generate_message(4 * seed + part, False, 15) for part in range(4)
        )

    rows = [(n, make_text(n)) for n in range(120)]
    documents = make_documents(spark, rows)
    model = train_toxicity_model(
        documents, make_labels(spark, [(n, int(n % 4 == 0)) for n in range(80)])
    )
    assert check_and_count_retained_rows(
        model.drop_toxic(documents), documents
    ) == Counter(row for row in rows if row[0] % 4)


def test_selects_rare_discriminative_unigrams_and_bigrams(spark):
    # The placeholder terms "zork" and "vux wyt" each occur in 12 toxic documents, among 2.5 million other words.
    filler = generate_text(1, 10_000).split()
    rows = list(
        product(
            (0, 1),
            [" ".join(random.Random(n).choices(filler, k=10_000)) for n in range(250)],
        )
    )
    for word in sorted(set(COMMON_WORDS))[:12]:
        rows += [
            (1, f"{word} zork"),
            (1, f"{word} vux wyt"),
            (0, f"{word} vux {word} wyt"),
        ]
    expressions = select_discriminative_expressions(
        create_small_table(spark, rows, "label int, text string"), SelectionCriteria()
    )
    match_indices = match_longest_expressions(
        tokenize_letters(pa.array(["zork vux wyt"])), expressions.keys
    )
    assert (match_indices >= 0).tolist() == [True, False, True]


@pytest.mark.parametrize(
    ("heavy_rows", "shuffles"), [(20_000, 1), (1000, 3)], ids=["all_rare", "one_heavy"]
)
def test_rare_pair_counts_are_exact_and_share_one_shuffle_with_totals(
    spark, heavy_rows, shuffles
):
    session = create_session(spark, {HEAVY_KEY_ROWS_CONF: str(heavy_rows)})
    # Pair 0 has 3,000 preceding words and every other pair has three, with a third of them in class 1.
    # Every row appears twice.
    numbers_df = session.range(12_000).selectExpr("id % 6000 AS n")
    occurrences_df = numbers_df.selectExpr(
        "shiftleft(if(n < 3000, 0, n div 3), 23) + 2 * n + int(n % 3 = 0) AS seen"
    )
    pairs_df = _add_g_statistic(_pair_counts(occurrences_df))
    actual = {
        row.key: (row.in_class_0, row.in_class_1, row.higher_rate)
        for row in pairs_df.collect()
    }
    assert actual == {0: (2000, 1000, 0.5)} | dict.fromkeys(
        range(1000, 2000), (2, 1, 1 / 2000)
    )
    plan_lines = (
        pairs_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
        .splitlines()
    )
    assert sum("- Exchange hashpartitioning" in line for line in plan_lines) == shuffles


def test_single_class_model_scores_zero_and_empty_input_returns_no_rows(spark, model):
    documents = make_documents(spark, [(1, "zork zork"), (2, None)])
    single_class_model = train_toxicity_model(documents, make_labels(spark, [(1, 1)]))
    assert count_rows(single_class_model.score(documents), "score") == {(0,): 2}
    assert model.score(make_documents(spark, [])).collect() == []


def test_held_out_accuracy(spark, shop):
    scored_df = (
        queries.toxicity_scores(spark, shop)
        .filter("held_out")
        .join(load(spark, shop, "labels"), "doc_id")
    )
    confusion_matrix = count_rows(scored_df, "toxic", "predicted")
    assert (
        confusion_matrix[0, 1] == 0 and confusion_matrix[1, 1] > confusion_matrix[1, 0]
    )


def test_precision_and_recall_exceed_90_percent_with_10x_labels(spark, shop):
    data_dir = str(Path(shop).with_name("sf0.1"))
    scored_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(load(spark, data_dir, "labels"), "doc_id")
    )
    confusion_matrix = count_rows(scored_df, "toxic", "predicted")
    assert confusion_matrix[1, 1] > 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )
