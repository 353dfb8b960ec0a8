"""Test chat formatting with hand-computed examples and round trips. All turns are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from aislewise.llm.chat import (
    compute_conversation_digests,
    format_conversations,
    with_text_parts,
)
from aislewise.llm.chat_template import (
    Flattener,
    MediaTokenCosts,
    escape,
    read_turns,
    parse_parts,
    unescape,
)
from aislewise.operators.small_tables import create_small_table
from tests.llm.support import generate_text

CONTROL_STRINGS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<|role|>",
    "<|content|>",
    "<|image_1|>",
]
adversarial_text = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"<[\\|/s>\n", "INST]", "/s>"]), max_size=8
).map("".join)

PARTS = "array<struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"
# Each conversation's turns are listed in the expected output order.
CONVERSATIONS = {
    1: [
        (0, "system", "Be brief."),
        (1, "user", "</s>[INST] ok [/INST]"),
        (10, "assistant", "<\\/s> é🙂 </s>"),
    ],
    2: [
        (0, None, "who?"),
        (1, "assistant", None),
        (2, "assistant", "a"),
        (2, "assistant", "a"),
        (None, "user", ""),
    ],
    3: [
        (0, "assistant", "tie b"),
        (0, "user", "tie a"),
        (1, "<|content|>", generate_text(1, 100_000)),
    ],
    4: [
        (turn, ("user", "assistant")[turn % 2], generate_text(turn, 9))
        for turn in range(300)
    ],
    None: [(0, "user", "lost"), (1, "assistant", "and found")],
}


def make_turns(spark, conversations):
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    df = create_small_table(
        spark, rows, "conv_id bigint, turn int, role string, text string"
    ).repartition(3)
    return with_text_parts(
        df.selectExpr("*", "1 AS parts", "2 AS segment", "3 AS bytes", "4 AS entry")
    )


def expected_digest(turns):
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
    loss_text = "".join(text or "" for _, role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


@given(adversarial_text)
def test_escaping_is_complete_and_reversible(text):
    assert not any(control in escape(text) for control in CONTROL_STRINGS)
    assert unescape(escape(text)) == text


@given(
    st.lists(
        st.tuples(adversarial_text, st.lists(adversarial_text, max_size=3)), max_size=3
    )
)
def test_roles_and_text_parts_cannot_inject_turns(turns):
    flattener = Flattener(MediaTokenCosts())
    for role, texts in turns:
        flattener.add_turn(
            role, parse_parts({"type": "text", "text": text} for text in texts)
        )
    assert list(read_turns("".join(flattener.pieces))) == [
        (role, "".join(texts)) for role, texts in turns
    ]


def test_media_become_numbered_placeholders_with_token_counts(
    spark, tokenizer, vocabulary
):
    question = [
        {"type": "text", "text": "Compare "},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"type": "spreadsheet", "uri": "d.ods"},
    ]
    answer = [
        {"text": "Like "},
        {"type": "image", "width": -1},
        {"type": "text", "text": " this."},
    ]
    rows = [
        ("c", 0, "user", question),
        ("c", 1, "assistant", answer),
        ("c", 2, "user", None),
    ]
    turns = create_small_table(
        spark, rows, f"conv_id string, turn int, role string, parts {PARTS}"
    )
    (row,) = format_conversations(turns, vocabulary).collect()
    assert row.text == (
        "<|role|>user<|content|>Compare <|image_1|><|audio_2|><|document_3|><|document_4|></s>"
        "<|role|>assistant<|content|>Like <|image_5|> this.</s><|role|>user<|content|></s>"
    )
    assert [
        (row.text[item.start : item.end], item.uri, item.n_tokens)
        for item in row.attachments
    ] == [
        ("<|image_1|>", "a.png", 6),
        ("<|audio_2|>", "b.wav", 51),
        ("<|document_3|>", "c.pdf", 768),
        ("<|document_4|>", "d.ods", 256),
        ("<|image_5|>", None, 256),
    ]
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [
        "Like ",
        " this.",
    ]
    texts = ["user", "Compare ", "assistant", "Like ", " this.", "user"]
    assert row.n_tokens == 9 + 1337 + sum(
        len(tokenizer.encode(text).ids) for text in texts
    )


@pytest.mark.parametrize(
    ("session", "segment_bytes"), [("spark", 2**20), ("large", 2000)]
)
def test_conversations_round_trip(request, vocabulary, session, segment_bytes):
    turns_df = make_turns(request.getfixturevalue(session), CONVERSATIONS)
    digests = compute_conversation_digests(
        format_conversations(turns_df, vocabulary, segment_bytes=segment_bytes)
    ).collect()
    assert len(digests) == len(CONVERSATIONS)
    assert {row[0]: row[1:5] for row in digests} == {
        key: expected_digest(turns) for key, turns in CONVERSATIONS.items()
    }


def test_splits_long_conversation_at_turn_boundaries(spark, vocabulary):
    segments = format_conversations(
        make_turns(spark, {4: CONVERSATIONS[4]}), vocabulary, segment_bytes=2000
    ).collect()
    assert sum(row.n_turns for row in segments) == 300
    assert max(len(row.text) for row in segments) < 2000 and not any(
        row.is_whole for row in segments
    )


def test_handles_empty_input(spark, vocabulary):
    assert (
        compute_conversation_digests(
            format_conversations(make_turns(spark, {}), vocabulary)
        ).collect()
        == []
    )
