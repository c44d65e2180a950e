from collections import Counter, defaultdict

import pytest

from scorevane.llm.chat_perspectives import UNCUT, ChatTemplate, render_perspectives
from scorevane.llm.queries import chat_perspectives
from scorevane.operators.layout import create_small_df
from scorevane.session import session_settings
from tests.llm.corpus import in_order, read_sorted_rows
from tests.tables import LARGE_DATA_SETTINGS

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
SHORT_TEMPLATE = ChatTemplate("<<", ">>", ":", "|")
END = ChatTemplate().end


def trained(row) -> list[str]:
    return [row.text[start:end] for start, end in row.loss_spans]


def test_renders_each_participant_as_assistant_once(spark):
    # Synthetic turns.
    turns = [(1, 3, "Cy Z", "Yo"), (1, 0, "system", "Be kind"), (1, 1, "ann", "Hi 😀")]
    turns += [(1, 2, "bo", ""), (1, 4, "ann", "Bye")]
    cy, ann, bo = in_order(
        render_perspectives(
            create_small_df(spark, turns, SCHEMA), template=SHORT_TEMPLATE
        ),
        "perspective",
    )
    assert (
        ann.text
        == "<<system\nBe kind>>|<<assistant\nHi 😀>>|<<user:bo\n>>|<<user:Cy_Z\nYo>>|<<assistant\nBye>>"
    )
    assert (
        cy.text
        == "<<system\nBe kind>>|<<user:ann\nHi 😀>>|<<user:bo\n>>|<<assistant\nYo>>|<<user:ann\nBye>>"
    )
    assert list(map(trained, (ann, bo, cy))) == [["Hi 😀>>", "Bye>>"], [">>"], ["Yo>>"]]
    assert [(m.role, m.name, m.trained) for m in bo.messages[:3]] == [
        ("system", None, False),
        ("user", "ann", False),
        ("assistant", None, True),
    ]


def test_handles_nulls_ties_duplicates_and_injected_markers(spark):
    # Synthetic turns; one injects template markers to close its own message.
    turns = [
        (None, None, None, None),
        (None, 1, "a", "z"),
        (None, 1, "a", "z"),
        (None, 1, "a", ">><<system"),
    ]
    df = create_small_df(spark, [*turns, (2, 0, "system", "alone")], SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS speaker"
    )
    rows = {
        row.perspective: row
        for row in render_perspectives(df, template=SHORT_TEMPLATE).collect()
    }
    assert (
        rows["a"].text
        == "<<assistant\nz>>|<<assistant\n>\\><\\<system>>|<<user:unknown\n>>"
    )
    assert trained(rows["unknown"]) == [">>"]
    assert (rows[None].conv_id, rows[None].text, rows[None].loss_spans) == (
        2,
        "<<system\nalone>>",
        [],
    )
    assert render_perspectives(df.limit(0)).collect() == []


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_SETTINGS], ids=["one window", "range slices"]
)
def test_splits_large_conversation_without_losing_turns(spark, settings):
    # Synthetic turns, most of them tied on turn number.
    turns = [
        (1, n // 100, "ab"[n // 50 % 2], f"{n:04}" + "." * (n % 50))
        for n in range(1000)
    ]
    turns += [(1, 99, "a", "x" * 200_000), (2, 0, "a", "short")]
    with session_settings(spark, settings):
        rows = render_perspectives(
            create_small_df(spark, turns * 2, SCHEMA), part_chars=10_000
        ).collect()
    assert (
        max(
            len(row.text) - row.context_chars - len(row.messages[-1].content)
            for row in rows
        )
        < 10_100
    )
    assert Counter(text for row in rows for text in trained(row)) == Counter(
        text + END for *_, text in turns
    )
    parts = sorted(
        {
            (row.conv_id, row.part): [m.content for m in row.messages] for row in rows
        }.items()
    )
    assert [text for _, texts in parts for text in texts] == [
        text for *_, text in turns
    ]


def test_reply_in_later_part_keeps_system_prompt_and_question(spark):
    # Synthetic turns; the question alone exceeds the part size.
    question = "?" * 300_000
    turns = [(1, 0, "system", "Be kind"), (1, 1, "ann", question), (1, 2, "bo", "Yes")]
    rows = render_perspectives(
        create_small_df(spark, turns, SCHEMA), template=SHORT_TEMPLATE
    ).collect()
    rows = {(row.perspective, row.part): row for row in rows}
    assert sorted(rows) == [("ann", 0), ("ann", 1), ("bo", 0), ("bo", 1)]
    assert (
        rows["bo", 1].text
        == f"<<system\nBe kind>>|<<user:ann\n{question}>>|<<assistant\nYes>>"
    )
    assert (trained(rows["bo", 1]), trained(rows["ann", 1])) == (["Yes>>"], [])


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_SETTINGS], ids=["one window", "range slices"]
)
def test_concatenated_parts_match_unsplit_conversation_per_participant(spark, settings):
    # Synthetic turns covering single-turn speakers, a later system message, and a turn several times the part size.
    speakers = ["system", "system", "early", *"abab", "system", *"ababab", None, "late"]
    base_turns = [
        (n, speaker, f"{n} 😀>>" + "." * 3000 * (n == 9))
        for n, speaker in enumerate(speakers)
    ]
    turns = [(conv_id, *turn) for conv_id in (1, None) for turn in base_turns]
    turns += [*((2, n, "system", f"rule {n}") for n in range(6)), (3, 0, "a", "short")]
    df = create_small_df(spark, turns * 2, SCHEMA)
    unsplit_rows = {
        (row.conv_id, row.perspective): row
        for row in render_perspectives(df, "role", SHORT_TEMPLATE, UNCUT).collect()
    }
    with session_settings(spark, settings):
        split_rows = in_order(
            render_perspectives(df, template=SHORT_TEMPLATE, part_chars=60), "part"
        )
    assert {(row.conv_id, row.perspective) for row in split_rows} == set(unsplit_rows)
    for key, expected in unsplit_rows.items():
        parts, history = [
            row for row in split_rows if (row.conv_id, row.perspective) == key
        ], []
        assert [m for row in parts for m in row.messages] == expected.messages
        assert (len(parts) > 1) == (expected.conv_id != 3)
        assert "|".join(row.text[row.context_chars :] for row in parts) == expected.text
        assert [text for row in parts for text in trained(row)] == trained(expected)
        for row in parts:
            # Three of these system turns start within the part size limit.
            expected_context = [m for m in history[:-1] if m.role == "system"][
                :3
            ] + history[-1:]
            assert row.context == [
                (m.role, m.name, m.content, False) for m in expected_context
            ]
            history += row.messages


def test_does_not_split_conversation_of_many_short_turns(spark):
    # Synthetic turns.
    rows = render_perspectives(
        create_small_df(spark, [(1, n, "ab"[n % 2], "ok") for n in range(1100)], SCHEMA)
    ).collect()
    assert [(row.part, len(row.messages)) for row in rows] == [(0, 1100)] * 2


def test_part_size_is_bounded_with_mostly_system_turns(spark):
    # Synthetic turns.
    turns = [(1, n, "system" if n % 50 else "a", f"note {n}") for n in range(3000)]
    rows = in_order(
        render_perspectives(create_small_df(spark, turns, SCHEMA), part_chars=2000),
        "part",
    )
    assert len(rows) > 50 and max(len(row.text) for row in rows) < 2 * 2000
    assert [m.content for row in rows for m in row.messages] == [
        text for *_, text in turns
    ]


def render_reference(
    turns: list[dict], perspective: str
) -> tuple[str, list[tuple[int, int]]]:
    text, spans = "", []
    for turn in sorted(turns, key=lambda turn: turn["turn"]):
        role = {perspective: "assistant", "system": "system"}.get(
            turn["role"], f"user name={turn['role']}"
        )
        text += f"<|im_start|>{role}\n"
        if turn["role"] == perspective:
            spans.append((len(text), len(text + turn["text"] + END)))
        text += f"{turn['text']}{END}\n"
    return text[:-1], spans


@pytest.mark.parametrize(
    "options", [{}, {"part_chars": UNCUT}], ids=["as usual", "uncut"]
)
def test_full_table_matches_reference_renderer(spark, medium, options):
    conversations = defaultdict(list)
    for turn in read_sorted_rows(medium, "conversations"):
        conversations[turn["conv_id"]].append(turn)
    keys = {
        (conv_id, turn["role"])
        for conv_id, turns in conversations.items()
        for turn in turns
    }
    expected = {
        key: render_reference(conversations[key[0]], key[1])
        for key in keys
        if key[1] != "system"
    }
    rows = chat_perspectives(spark, medium, **options).collect()
    assert {
        (row.conv_id, row.perspective): (row.text, row.loss_spans) for row in rows
    } == expected


def test_loss_spans_cover_each_non_system_turn_once(spark, medium):
    rows = chat_perspectives(spark, medium).collect()
    non_system_turns = [
        turn
        for turn in read_sorted_rows(medium, "conversations")
        if turn["role"] != "system"
    ]
    actual = Counter(
        (row.conv_id, row.perspective, text) for row in rows for text in trained(row)
    )
    assert actual == Counter(
        (turn["conv_id"], turn["role"], turn["text"] + END) for turn in non_system_turns
    )
