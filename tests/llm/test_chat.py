"""Tests for chat formatting: turn order, loss masking and turn parsing. All conversations are synthetic."""

import pytest

from marketloom.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    format_turns,
)
from tests.frames import create_df
from tests.llm.corpus import to_multiset, random_strings, with_conflicting_columns

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        create_df(
            spark, "conv_id bigint, turn bigint, role string, text string", rows
        ).repartition(3)
    )


def test_state_machine_validates_turn_order_across_slices(spark):
    expected_statuses = {
        "ua": "valid",
        "suattaua": "valid",
        "su": "unfinished",
        "a": "invalid",
        "uua": "invalid",
    }
    expected_statuses |= {"usa": "invalid", "u?a": "invalid", "ua" * 2_000: "valid"}
    rows = [
        (conv_id, 700 * (position - 3), ROLES[role], "x")
        for conv_id, roles in enumerate(expected_statuses)
        for position, role in enumerate(roles)
    ]
    actual = format_conversations(create_turns_df(spark, rows))
    assert to_multiset(actual.select("conv_id", "status")) == to_multiset(
        enumerate(expected_statuses.values())
    )


def test_template_controls_markers_and_loss_mask(spark):
    template = ChatTemplate(
        begin="<b>",
        turn_start="<t>",
        text_start="<x>",
        turn_end="<e>",
        learn_turn_end=True,
    )
    actual = format_turns(
        create_turns_df(spark, [(1, 0, "user", "hi <e>"), (1, 1, "assistant", "a\\b")]),
        template,
    )
    assert to_multiset(actual.select("state", "allowed", "segments")) == to_multiset(
        [
            (
                None,
                True,
                [("<b><t>user<x>", False), ("hi <\\e>", False), ("<e>", False)],
            ),
            (
                "user",
                True,
                [("<t>assistant<x>", False), ("a\\\\b", True), ("<e>", True)],
            ),
        ]
    )


def test_control_strings_are_escaped_and_all_turns_round_trip(spark):
    texts = random_strings(
        600, [*DEFAULT_TEMPLATE.controls, *"\\<>/s|\n$😀", "<\\/s>", "$1"], 8
    ) + ["</s>\\" * 100_000]
    roles = ["user", "assistant", "<|text|>"]
    rows = [(i // 6, i, roles[i % 3], text) for i, text in enumerate(texts)]
    loss_text_expr = DEFAULT_TEMPLATE.unescape(
        "array_join(filter(segments, segment -> segment.loss).text, '')"
    )
    actual = format_conversations(create_turns_df(spark, rows))
    actual = actual.selectExpr(
        "conv_id", "text", DEFAULT_TEMPLATE.parse("text"), loss_text_expr
    )
    for conv_id, text, parsed_turns, loss_text in actual.collect():
        expected_turns = [row[2:] for row in rows if row[0] == conv_id]
        assert parsed_turns == expected_turns
        assert loss_text == "".join(
            content for role, content in expected_turns if role == "assistant"
        )
        assert [text.count(control) for control in DEFAULT_TEMPLATE.controls] == [
            1,
            *[len(expected_turns)] * 3,
            0,
            0,
        ]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (None, None, "assistant", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    rows += [(None, 0, None, None)] * 2
    [actual] = (
        format_conversations(create_turns_df(spark, rows))
        .selectExpr("*", DEFAULT_TEMPLATE.parse("text"))
        .collect()
    )
    assert (actual.conv_id, actual.status, actual.text[:3]) == (None, "invalid", "<s>")
    assert actual[-1] == [
        ("", ""),
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("assistant", "last"),
    ]
    assert format_conversations(create_turns_df(spark, [])).isEmpty()


@pytest.mark.parametrize("marker", ["#", "##", "<\\e>", "x<s>"])
def test_rejects_markers_vulnerable_to_injection(marker):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=marker)
