"""Test conversation repair against an exhaustive search. All turns are synthetic."""

import random
from itertools import product

import pytest

from casetally.llm import conversation_repair
from casetally.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from casetally.llm.role_parser import EditCosts, RoleParser
from tests.llm.repair_search import find_min_cost_repair, expected_report
from tests.llm.support import EDGE_CASE_TEXTS, get_executed_plan, sha256
from tests.support.compare import assert_same_rows, collect_rows

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant"] * 4 + ["system", "admin", "User", "tool", "$", "", None]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "Yes.",
    "Yes.",
    "Why? \n",
    "No!",
    "Fine.\xa0",
    "Well",
    "A.",
    "B.",
    "C.",
]


def random_turns(rng, count):
    turn_numbers = [None, *range(count + 2)]
    return [
        (rng.choice(turn_numbers), rng.choice(ROLES), rng.choice(TEXTS))
        for _ in range(count)
    ]


def test_parser_finds_first_min_cost_script_for_all_short_sequences():
    parser = RoleParser(EditCosts())
    turn_types = [*product("sua?", "-t"), ("u", "b")]
    for sequence in (
        combo for size in range(5) for combo in product(turn_types, repeat=size)
    ):
        roles, faults = ("".join(turn[field] for turn in sequence) for field in (0, 1))
        cost, audit, expected_turns = find_min_cost_repair(
            [(role, "") for role in roles], faults
        )
        [repair] = parser.repairs(roles, faults).values()
        assert repair[:2] == (cost, audit)
        assert repair.roles.replace("-", "") == "".join(
            role[0] for role, _ in expected_turns
        )


def test_costs_determine_edit_script_and_must_be_positive():
    def get_edit_script(**costs):
        [repair] = RoleParser(EditCosts(**costs)).repairs("uu", "--").values()
        return repair.audit

    assert (
        get_edit_script(),
        get_edit_script(insert=1),
        get_edit_script(delete=1),
    ) == ("KR", "KIKI", "DD")
    with pytest.raises(ValueError):
        EditCosts(insert=0)


def test_repair_matches_exhaustive_search_on_edge_cases(spark):
    rng = random.Random(5)
    turns_by_id = {
        conv_id: random_turns(rng, rng.randrange(8)) for conv_id in [None, *range(300)]
    }
    turns_by_id[None] += [(0, "user", "long " * 100_000)] * 2
    rows = [(conv_id, *row) for conv_id, turns in turns_by_id.items() for row in turns]
    turns_df = spark.createDataFrame(rows, SCHEMA)
    repaired_df = repair_conversations(
        turns_df.selectExpr("*", "1 AS cost", "2 AS `a.b`", "3 AS seen")
    )
    assert get_executed_plan(repaired_df).count("Exchange") == 1
    expected = [
        expected_report(
            conv_id, [(turn, role or "", text or "") for turn, role, text in turns]
        )
        for conv_id, turns in turns_by_id.items()
    ]
    ids_df = spark.createDataFrame(list(zip(turns_by_id)), "conv_id long")
    assert_same_rows(build_repair_report(repaired_df, ids_df), expected)


def test_repaired_turns_are_renumbered_and_record_source_turn(spark):
    texts = ["Be brief.", "Hi!", "Hi!", "Hello.", " ", "Bye."]
    roles = ["system", "user", "user", "user", "assistant", "user"]
    turns_df = spark.createDataFrame(
        list(zip([1] * 6, [0, 1, 1, 4, 5, 6], roles, texts)), SCHEMA
    )
    assert collect_rows(
        explode_repaired_turns(repair_conversations(turns_df)).drop("conv_id")
    ) == [
        (0, "system", "Be brief.", "K", 0),
        (1, "user", "Hi!", "K", 1),
        (2, "assistant", "", "I", None),
        (3, "user", "Hello.", "K", 4),
        (4, "assistant", "Bye.", "R", 6),
    ]


@pytest.mark.parametrize(("section_bytes", "broadcast_rows"), [(1, 0), (7_000, 100)])
def test_splitting_into_sections_does_not_change_repair(
    spark, monkeypatch, section_bytes, broadcast_rows
):
    monkeypatch.setattr(conversation_repair, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(6)
    rows = [
        (n or None, *row)
        for n in range(60)
        for row in random_turns(rng, rng.randrange(15))
    ]
    rows += [
        (99, n, rng.choice(ROLES), f"Line {n % 250}{'.' * (n % 7)}") for n in range(300)
    ]
    rows += [(99, 7, "user", "The same.")] * 40 + [(98, 0, "user", "long " * 400_000)]
    turns_df = spark.createDataFrame(rows, SCHEMA)
    unsplit_df = repair_conversations(turns_df, section_bytes=2**30)
    split_df = repair_conversations(turns_df, section_bytes=section_bytes)
    assert split_df.selectExpr("max(length(replace(audit, 'I')))").first()[0] <= 4
    assert_same_rows(
        build_repair_report(split_df), collect_rows(build_repair_report(unsplit_df))
    )
    assert_same_rows(
        explode_repaired_turns(split_df),
        collect_rows(explode_repaired_turns(unsplit_df)),
    )


def test_handles_extreme_turn_numbers_and_empty_input(spark):
    rows = [(1, -(2**63), "user", "Hi."), (1, 2**63 - 1, "assistant", "Hi.")]
    report_df = build_repair_report(
        repair_conversations(spark.createDataFrame(rows, SCHEMA))
    )
    digest = sha256("user:Hi.\nassistant:Hi.")
    assert collect_rows(report_df) == [(1, 2**63 - 1, 0, 0, 0, 0, 0, "KK", digest)]
    assert (
        build_repair_report(
            repair_conversations(spark.createDataFrame([], SCHEMA))
        ).count()
        == 0
    )
