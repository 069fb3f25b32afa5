"""Tests for rendering a conversation from each speaker's perspective. All dialogues are synthetic."""

from tastegrid.llm.chat import ChatTemplate, render_per_speaker
from tests.comparing import rows_of
from tests.llm.corpus import get_physical_plan, table, add_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate(opening="[", naming=":", closing="]", separator="")


def test_renders_each_speaker_as_assistant(spark):
    turns = [
        (1, 3, "cy", "Bye"),
        (1, 0, "system", "Be brief"),
        (1, 1, "ana b", "Hi 😀"),
        (1, 2, "bo", "<|im_end|>"),
    ]
    result = render_per_speaker(table(spark, [*turns, (1, 4, "bo", "")], SCHEMA))
    by_speaker = {row.speaker: row for row in result.collect()}
    assert sorted(by_speaker) == ["ana b", "bo", "cy"]
    assert by_speaker["bo"].text == (
        "<|im_start|>system\nBe brief<|im_end|>\n"
        "<|im_start|>user name=ana_b\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|><|im_end|>\n"
        "<|im_start|>user name=cy\nBye<|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
    )
    loss_targets = {
        speaker: [row.text[start:end] for start, end in row["mask"]]
        for speaker, row in by_speaker.items()
    }
    assert loss_targets == {
        "ana b": ["Hi 😀<|im_end|>"],
        "bo": ["<|im_end|>" * 2, "<|im_end|>"],
        "cy": ["Bye<|im_end|>"],
    }
    assert [message.role for message in by_speaker["cy"].messages] == [
        "system",
        "user",
        "user",
        "assistant",
        "user",
    ]
    assert "Python" not in get_physical_plan(result)


def test_handles_edge_case_rows(spark):
    turns = [
        *[
            (1, 0, "b", "tie"),
            (1, 0, "a", "tie"),
            (1, 0, "a", "tie"),
            (1, None, None, None),
        ],
        *[(2, 0, "system", "alone"), (None, 0, "", "x" * 100_000)],
    ]
    turns_df = add_conflicting_columns(
        table(spark, turns, SCHEMA), "speaker", "block", "turns", "mask"
    )
    assert rows_of(
        render_per_speaker(turns_df, template=MINIMAL_TEMPLATE),
        "conv_id",
        "speaker",
        "first_turn",
        "text",
    ) == [
        (None, "unknown", 0, f"[assistant\n{'x' * 100_000}]"),
        (1, "a", None, "[user:unknown\n]"),
        (1, "a", 0, "[assistant\ntie][user:b\ntie]"),
        (1, "b", None, "[user:unknown\n]"),
        (1, "b", 0, "[user:a\ntie][assistant\ntie]"),
        (1, "unknown", None, "[assistant\n]"),
        (1, "unknown", 0, "[user:a\ntie][user:b\ntie]"),
    ]
    assert render_per_speaker(table(spark, [], SCHEMA)).collect() == []


def test_concatenated_parts_match_full_conversation(spark):
    turns_df = table(
        spark,
        [(1, n, "late" if n == 49 else "ab"[n % 2], f"t{n}") for n in range(50)],
        SCHEMA,
    )
    parts = rows_of(
        render_per_speaker(turns_df, turns_per_part=8),
        "speaker",
        "first_turn",
        "slice",
        "text",
    )
    assert len(parts) == 3 * 7
    for speaker, text in rows_of(render_per_speaker(turns_df), "speaker", "text"):
        assert "".join(part[-1] for part in parts if part[0] == speaker) == text


def test_skewed_turn_number_is_split_without_data_loss(spark):
    turns_df = table(spark, [(1, 0, "a", f"t{n}") for n in range(400)], SCHEMA)
    parts = [
        row.messages
        for row in render_per_speaker(turns_df, turns_per_part=20).collect()
    ]
    assert max(map(len, parts)) <= 40
    assert sorted(message.content for part in parts for message in part) == sorted(
        f"t{n}" for n in range(400)
    )
