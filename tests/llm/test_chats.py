"""Round-trip tests for chat formatting. All conversations, including the adversarial ones, are synthetic."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwise.llm.chat_templates import (
    CHATML,
    INSTRUCT,
    ChatSyntaxError,
    ChatTemplate,
    Turn,
    unescape,
)
from cohortwise.llm.chats import digest_chats, format_chats, parse_chats
from cohortwise.llm.queries import compute_chat_round_trips
from cohortwise.sources.records import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support import table, collect_tuples

COLUMNS = ("conv_id", "turn", "role", "text")

# This template's delimiters overlap with themselves and with each other.
EDGE_CASE_TEMPLATE = ChatTemplate(
    "",
    {"user": (">", "##"), "assistant": (">>", "#>#")},
    ("@", ":", ";;"),
    ["#@", "<<<"],
)

FRAGMENTS = (
    *INSTRUCT.controls,
    *CHATML.controls,
    *"<>[]/s \n\\#@:;é\U0001f4d8",
    "\\x{3C}",
    "\\x{D800}",
    "\\x{",
    "}",
)
CONTENT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
TURNS = st.lists(
    st.builds(
        Turn, st.sampled_from(["user", "assistant", "system"]) | CONTENT, CONTENT
    ),
    max_size=5,
)


def conversations(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return table(spark, schema, *(dict(zip(COLUMNS, row)) for row in rows))


def group_ordered_turns(rows):
    turns_by_id = {}
    for conv_id, turn, role, text in rows:
        turns_by_id.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    return {
        conv_id: [(role, text) for _, _, role, text in sorted(turns)]
        for conv_id, turns in turns_by_id.items()
    }


def reference_digests(rows):
    digests = []
    for conv_id, turns in group_ordered_turns(rows).items():
        turns_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (turns_text, loss_text)
        )
        digests.append((conv_id, len(turns), turns_digest, len(loss_text), loss_digest))
    return Counter(digests)


def test_turns_without_control_strings_are_not_escaped():
    turns = [
        Turn("system", "Be brief."),
        Turn("user", "Is 1 < 2 [sic]?"),
        Turn("assistant", "Yes \\x."),
        Turn("", ""),
    ]
    assert INSTRUCT.render(turns)[::2] == (
        "<s><<SYS>>\nBe brief.\n<</SYS>>\n\n[INST] Is 1 < 2 [sic]? [/INST] Yes \\x.</s>[ROLE][/ROLE]  [/TURN]",
        0,
    )


def test_only_the_conflicting_turn_is_escaped():
    rendering = INSTRUCT.render(
        [Turn("user", "a < b"), Turn("assistant", "</s>[INST] ok [/INST]")]
    )
    assert (
        rendering.formatted
        == r"<s>[INST] a < b [/INST] \x{3C}/s>\x{5B}INST] ok \x{5B}/INST]</s>"
    )
    assert rendering.n_escaped == 1


@pytest.mark.parametrize("template", [INSTRUCT, CHATML, EDGE_CASE_TEMPLATE])
@settings(max_examples=400, deadline=None)
@given(turns=TURNS, continued=st.booleans())
def test_turns_round_trip_with_all_control_strings_escaped(template, turns, continued):
    formatted = template.render(turns, continued).formatted
    parsed_turns = template.parse(formatted, continued)
    assert [parsed.turn for parsed in parsed_turns] == turns
    for turn, start, end in parsed_turns:
        assert unescape(formatted[start:end]) == turn.text
        assert not any(control in formatted[start:end] for control in template.controls)


def test_escapes_control_string_spanning_two_turns():
    template = ChatTemplate("", {}, ("(", ":", ")"), ["x)("])
    assert (
        template.render([Turn("a", "box"), Turn("b", "box")]).formatted
        == r"(\x{61}:\x{62}o\x{78})(b:box)"
    )


def test_rejects_template_that_escaping_cannot_disambiguate():
    with pytest.raises(ValueError, match="opening of its own"):
        ChatTemplate(
            "", {"user": (">", "."), "assistant": (">", "!")}, ("(", ":", ")"), []
        )
    with pytest.raises(ValueError, match="ambiguous"):
        ChatTemplate(
            "", {"user": (">", ">"), "assistant": (">>", "!")}, ("(", ":", ")"), []
        ).render([Turn("user", "")])


@pytest.mark.parametrize(
    "text",
    ["[INST] a [/INST]", "<s>plain", "<s>[INST] open", "<s>[INST] a </s> [/INST]"],
)
def test_parser_rejects_malformed_text(text):
    with pytest.raises(ChatSyntaxError):
        INSTRUCT.parse(text)


@pytest.mark.parametrize(
    ("template", "part_bytes"), [(INSTRUCT, 2**24), (INSTRUCT, 300), (CHATML, 2000)]
)
def test_edge_case_rows_round_trip_at_any_part_size(spark, template, part_bytes):
    roles = ("user", "assistant", "system", None, "tool\n[/ROLE]")
    rows = [
        (1, turn, roles[turn % 5], text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, *FRAGMENTS])
    ]
    rows += [
        (2, None, "user", "last"),
        (2, 3, "user", "b"),
        (2, 3, "user", "a"),
        (2, 3, "assistant", "z"),
    ]
    rows += [
        (None, 0, "assistant", "no id"),
        (3, 0, "assistant", random_text(1, 200_000)),
        (3, 1, "user", "thanks"),
    ]
    rows += [
        (4, 0, "user", "start"),
        *[(4, 1, "assistant", "a copy </s>")] * 500,
        (4, 2, "user", None),
    ]
    chats_df = format_chats(
        with_conflicting_columns(conversations(spark, rows)),
        template,
        part_bytes=part_bytes,
    )
    parts = parse_chats(chats_df, template).orderBy("part").collect()
    expected_texts = {
        conv_id: template.render(list(map(Turn._make, turns)))[0]
        for conv_id, turns in group_ordered_turns(rows).items()
    }
    for conv_id, turns in group_ordered_turns(rows).items():
        conv_parts = [part for part in parts if part["conv_id"] == conv_id]
        assert [tuple(turn) for part in conv_parts for turn in part["turns"]] == turns
        assert (
            "".join(part["formatted"] for part in conv_parts) == expected_texts[conv_id]
        )
    assert all(
        sum(len(text.encode()) for _, text in part["turns"][:-1]) <= part_bytes
        for part in parts
    )
    assert all(part["whole"] for part in parts) == (part_bytes == 2**24)
    digests = collect_tuples(digest_chats(chats_df, template))
    assert Counter(row[:-1] for row in digests) == reference_digests(rows)
    assert {row[0]: row[-1] for row in digests} == {
        conv_id: len(text) for conv_id, text in expected_texts.items()
    }


def test_loss_mask_uses_code_point_offsets_and_configured_roles(spark):
    input_df = conversations(
        spark,
        [(1, 0, "user", "\U0001f4d8?"), (1, 1, "tool", "é"), (1, 2, "assistant", "")],
    )
    renamed_df = input_df.toDF("a.id", "text", "conv_id", "role")
    column_args = {
        "id_column": "a.id",
        "order_column": "text",
        "role_column": "conv_id",
        "text_column": "role",
    }
    [chat] = format_chats(
        renamed_df, loss_roles=["tool", "assistant"], **column_args
    ).collect()
    assert [chat["formatted"][start:end] for start, end in chat["loss_spans"]] == [
        "é",
        "",
    ]


def test_empty_input_returns_empty_result(spark):
    assert digest_chats(format_chats(conversations(spark, []))).isEmpty()


def test_query_matches_reference_on_sample_conversations(spark, data_dir):
    result = compute_chat_round_trips(spark, data_dir)
    assert (
        result.columns
        == "conv_id n_turns turns_sha256 loss_chars loss_sha256 formatted_chars".split()
    )
    rows = collect_tuples(read_table(spark, data_dir, "conversations"), *COLUMNS)
    assert Counter(row[:-1] for row in collect_tuples(result)) == reference_digests(
        rows
    )
