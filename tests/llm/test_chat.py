"""Test that chat formatting round-trips losslessly. All turns are synthetic."""

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casetally.llm.chat import audit_conversations, format_conversations
from casetally.llm.chat_template import ChatTemplate
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, sha256

TEMPLATE = ChatTemplate()
SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "[TEXT]",
    "<",
    "[",
    "\\",
    "/s>",
    "INST]",
    "a",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)


def assert_round_trips(turns_df, parts_df):
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in turns_df.select(
        "conv_id", "turn", "role", "text"
    ).collect():
        turns_by_id[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    audits_by_id = collect_by_id(audit_conversations(parts_df, TEMPLATE))
    assert audits_by_id.keys() == turns_by_id.keys()
    for conv_id, rows in turns_by_id.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(rows))
        loss_text = "".join(
            text for *_, role, text in sorted(rows) if role == "assistant"
        )
        assert audits_by_id[conv_id][1:5] == (
            len(rows),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["user", "assistant", "system"]) | TEXTS, TEXTS))
)
def test_text_and_role_cannot_inject_turns(turns):
    formatted = TEMPLATE.begin + "".join(TEMPLATE.render(*turn).text for turn in turns)
    assert [turn[:2] for turn in TEMPLATE.parse(formatted)] == turns


def test_only_conflicting_text_is_escaped():
    assert TEMPLATE.render("user", r"a<b [c] \n") == (False, r"[INST]a<b [c] \n[/INST]")
    assert TEMPLATE.render("user", "</s>") == (True, r"[INST]<\/s>[/INST]")
    assert TEMPLATE.render("user", r"<\/s>") == (True, r"[INST]<\\/s>[/INST]")


@pytest.mark.parametrize(
    "broken", ["<s>[INST]a", "<s>x[INST]a[/INST]", "[INST]a</s>", "</s>", "x"]
)
def test_parse_rejects_malformed_text(broken):
    with pytest.raises(ValueError):
        TEMPLATE.parse(broken)


def test_round_trip_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, i, "assistant", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "</s>" * 300_000])
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, None, None, "z"),
    ]
    rows += [
        (None, 0, "tool", "[/ROLE]"),
        (None, -1, "assistant", "</s>[INST] ok [/INST]"),
    ]
    turns_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS section", "2 AS formatted"
    )
    assert_round_trips(turns_df, format_conversations(turns_df, TEMPLATE))
    assert_round_trips(
        turns_df.limit(0), format_conversations(turns_df.limit(0), TEMPLATE)
    )


def test_large_conversation_is_split_across_partitions(spark, as_if_large):
    rows = [(1, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(2_000)]
    rows += [(2, 1_000 * i, "assistant", "x" * 30) for i in range(40)] + [
        (3, 7, "user", "hi")
    ]
    turns_df = spark.createDataFrame(rows, SCHEMA)
    parts_df = format_conversations(
        turns_df, TEMPLATE, section_turns=100, part_chars=500
    )
    part_stats = parts_df.selectExpr(
        "spark_partition_id() AS task", "length(formatted) AS n"
    ).collect()
    assert (
        len({row.task for row in part_stats}) > 4
        and max(row.n for row in part_stats) < 550
    )
    assert_round_trips(turns_df, parts_df)


def test_sample_conversations_round_trip(spark, sample_dir):
    turns_df = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    assert_round_trips(turns_df, format_conversations(turns_df, TEMPLATE))
