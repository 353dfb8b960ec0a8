"""Test winnowing-based decontamination against a brute-force n-gram search."""

import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from aislewise.llm.decontamination import drop_contaminated, find_contamination, winnow
from aislewise.operators.small_tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    count_rows,
    make_documents,
    check_and_count_retained_rows,
    generate_text,
)

QUESTION = generate_text(1, 40)
ITEMS = [
    (2, QUESTION),
    (10, f"{QUESTION[:100]} and another ending"),
    (3, "Short ÉTÉ item"),
    (4, "solitary"),
    (5, "la " * 12),
    (6, None),
    (7, "?!"),
    (None, "very row comes"),
    (3, "ünïcödé 漢字"),
    *[(100 + seed, generate_text(seed, 14, "ab")) for seed in range(5)],
]


def make_corpus():
    rng, words = random.Random(3), QUESTION.split()
    excerpts = [
        " ".join(words[start : start + size])
        for start in range(0, 30, 4)
        for size in (9, 10, 11)
    ]
    texts = [
        f"{generate_text(n + 50, rng.randrange(9))} {excerpt.upper()}, {generate_text(n + 90, n % 3)}"
        for n, excerpt in enumerate(excerpts)
    ]
    texts += [
        " ".join(words[:5]),
        " ".join(words[5:10]),
        "short ÉTÉ-item; short été item",
        "solitary",
        "Solitary!",
    ]
    texts += [
        "la " * 9,
        "la " * 300,
        f"{generate_text(7, 100_000)} {QUESTION} x {QUESTION}",
        ITEMS[-1][1] + " " + ITEMS[-2][1],
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def reference_overlap(text, window=10):
    ngram_index = {}
    for item_id, item_text in ITEMS:
        item_key = "" if item_id is None else str(item_id)
        for start in range(max(len(split_words(item_text)) - window + 1, 1)):
            ngram_index.setdefault(
                split_words(item_text)[start : start + window], set()
            ).add(item_key)
    words = split_words(text)
    hits = set()
    item_ids = set()
    for size in {len(ngram) for ngram in ngram_index} - {0}:
        for start in range(len(words) - size + 1):
            if matched_ids := ngram_index.get(words[start : start + size]):
                hits.update(range(start, start + size))
                item_ids |= matched_ids
    spans = [
        list(positions)
        for is_hit, positions in groupby(range(len(words)), hits.__contains__)
        if is_hit
    ]
    return (
        len(words),
        len(hits),
        tuple((span[0], span[-1] + 1) for span in spans),
        tuple(sorted(item_ids)),
    )


def make_benchmark(spark, items=ITEMS):
    return create_small_table(spark, items, "item_id bigint, text string").selectExpr(
        "*", "1 AS size", "2 AS fingerprint"
    )


@pytest.mark.parametrize(("session", "window"), [("spark", 10), ("large", 4)])
def test_overlaps_match_brute_force(request, session, window):
    spark = request.getfixturevalue(session)
    actual = find_contamination(
        make_documents(spark, make_corpus(), partitions=1),
        make_benchmark(spark),
        window,
    ).collect()
    assert Counter(
        (*row[:3], tuple(map(tuple, row.spans)), tuple(row.item_ids)) for row in actual
    ) == Counter(
        (doc_id, *reference_overlap(text, window)) for doc_id, text in make_corpus()
    )


def test_drops_only_contaminated_rows(spark):
    documents = make_documents(spark, make_corpus())
    expected = Counter(row for row in make_corpus() if not reference_overlap(row[1])[1])
    assert (
        check_and_count_retained_rows(
            drop_contaminated(documents, make_benchmark(spark)), documents
        )
        == expected
    )


def test_winnowing_fingerprint_density_is_two_sevenths():
    hashes = np.random.default_rng(0).integers(0, 2**64, 70_009, np.uint64)
    assert winnow(hashes, np.arange(70_000), 10).shape[1] == pytest.approx(
        20_000, rel=0.06
    )


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(make_documents(spark, []), make_benchmark(spark)).collect()
        == []
    )
    result = find_contamination(
        make_documents(spark, [(1, QUESTION)]), make_benchmark(spark, [])
    )
    assert count_rows(result, "n_words", "n_hit") == {(40, 0): 1}
