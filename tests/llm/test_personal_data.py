"""Test seed detection against reference regexes, and bootstrapping on a corpus with known patterns.

All addresses, numbers and handles are synthetic test data.
"""

import random
import re
from collections import Counter

import pytest

from aislewise.llm.personal_data import BootstrapConfig, find_personal_data
from tests.llm.support import EDGE_CASE_ROWS, make_documents, generate_text


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(value):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [*" \n.-+@_(é🙂٣", "a", "x@y.z", "1.2.3.4", "256", "000000000012", "9" * 12]
FRAGMENTS += ["4111 1111-1111 1111", "+1 (555) 010-0199"]


def reference_seed_spans(text):
    matches = (
        (match, kind)
        for kind in REFERENCE_FORMATS
        for match in re.finditer(REFERENCE_FORMATS[kind][0], text or "")
    )
    return tuple(
        sorted(
            (*match.span(), kind, 1.0)
            for match, kind in matches
            if REFERENCE_FORMATS[kind][1](match[0])
        )
    )


def discover_span_confidences(spark, texts, config=BootstrapConfig()):
    rows = find_personal_data(make_documents(spark, enumerate(texts)), config).collect()
    spans = [
        (row.doc_id, span)
        for row in rows
        for span in row.spans
        if span.kind == "identifier"
    ]
    return {
        texts[doc_id][span.start : span.end]: span.confidence for doc_id, span in spans
    }


def make_forum_posts():
    """Build posts that need multiple bootstrap iterations.

    Email seeds yield the "reach me" pattern, which matches handles. The handles then support
    the "signed" pattern, which matches one more identifier.
    """
    texts = [
        f"{generate_text(n, 3)} 🙂 Reach me: user{n}@example.org {generate_text(n + 20, 3)}"
        for n in range(6)
    ]
    texts += [
        f"{generate_text(n + 40, 3)} reach me, handle_{n}. {generate_text(n + 50, 3)}"
        for n in range(3)
    ]
    texts += [
        f"{generate_text(n + 60, 3)} signed {name}"
        for n, name in enumerate(["handle_0", "handle_1", "handle_2"])
    ]
    texts += [
        f"{generate_text(n + 70, 3)} signed user{n}@example.org" for n in range(2)
    ] + ["It is signed (555) 010-0142"]
    texts += [
        f"{generate_text(n + 80, 2)} the 10.0.0.{n} {'the sun ' * 9}" for n in range(5)
    ] + ["see the catalogue2024"]
    return texts + ["copied hint same@example.org"] * 9 + ["copied hint model-x100"]


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(11)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(1500)]
    rows = [
        *enumerate([*texts, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8"]),
        *EDGE_CASE_ROWS,
        *[(None, "to a@b.org")] * 2,
    ]
    actual = find_personal_data(
        make_documents(spark, rows), BootstrapConfig(iterations=0)
    ).collect()
    expected = Counter((doc_id, reference_seed_spans(text)) for doc_id, text in rows)
    assert {span[2] for _, spans in expected for span in spans} == set(
        REFERENCE_FORMATS
    )
    assert (
        Counter((row.doc_id, tuple(map(tuple, row.spans))) for row in actual)
        == expected
    )


def test_seed_detection_scales_to_long_runs_and_many_matches(spark):
    runs = [unit * 200_000 + " ! z@y.org" for unit in ("a", "7", "7 ", "a-", "+1 ")]
    texts = [*runs, "x@y" + ".z" * 100_000, "é 1.2.3.4 , " * 20_000]
    spans_by_id = dict(
        find_personal_data(
            make_documents(spark, enumerate(texts)), BootstrapConfig(iterations=0)
        ).collect()
    )
    assert [[span.end for span in spans_by_id[n]] for n in range(6)] == [
        [len(text)] for text in texts[:6]
    ]
    assert [span.start for span in spans_by_id[6]] == list(range(2, 12 * 20_000, 12))


def test_first_iteration_finds_identifiers_from_seed_patterns(spark):
    confidences = discover_span_confidences(
        spark, make_forum_posts(), BootstrapConfig(iterations=1)
    )
    assert confidences == {f"handle_{n}": pytest.approx(6 / 10) for n in range(3)}


def test_later_iterations_learn_from_new_identifiers_and_ignore_common_words_and_duplicates(
    large,
):
    assert set(discover_span_confidences(large, make_forum_posts())) == {
        "handle_0",
        "handle_1",
        "handle_2",
        "(555) 010-0142",
    }


def test_bootstrapping_continues_while_confidence_rises_without_new_matches(spark):
    # "signed" scores 0.36, 0.468 and 0.5004 in iterations 2 to 4.
    texts = [f"reach user{n}@example.org" for n in range(6)] + ["signed late_comer"]
    texts += [f"{word} handle_{n}" for word in ("reach", "signed") for n in range(3)]
    expected = {f"handle_{n}": 6 / 7 for n in range(3)} | {"late_comer": 9 / 14}
    assert discover_span_confidences(spark, texts) == pytest.approx(expected, abs=1e-5)


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_documents(spark, [])).collect() == []
