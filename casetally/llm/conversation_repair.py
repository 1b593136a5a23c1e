"""Repair conversations so that user and assistant turns alternate after an optional system turn.

Each turn gets at most one fault, the first that applies: *blank* (only spaces and U+0009 to
U+000D), *duplicate* (same role and text as an earlier turn) or *truncated* (does not end in one of
``.!?``). Blank and duplicate turns are always deleted. For the rest,
:mod:`casetally.llm.role_parser` finds the minimum-cost sequence of edits: keep a turn, reassign its
role, delete it or insert an empty turn. Roles are identified by their first letter.

A typical conversation is shuffled once, and only one or two characters per turn are sent to Python.
An oversized conversation is split into sections, each parsed in its own task from every possible
entry state. Combining those parses needs only a few numbers per section and gives the same repair.
"""

import hashlib
import json
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.llm.batches import Rows, map_rows
from casetally.llm.frames import stored, materialize_with_cleanup, text_or_empty
from casetally.llm.role_parser import (
    BLANK,
    DUPLICATE,
    SOUND,
    START_STATE,
    TRUNCATED,
    EditCosts,
    RoleParser,
)
from casetally.operators.columns import computed_once
from casetally.operators.joins import BROADCAST_ROWS, lookup
from casetally.operators.ordered import with_running_aggregates

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

# Minimum size counted for each turn, which also bounds the number of turns per section.
_MIN_TURN_BYTES = 2048
_MAX_GAPS = 2**63 - 1
_SECTION_KEY = ["conv_id", "section"]
_OPTION_TYPE = pa.struct(
    {
        "entry": pa.int32(),
        "exit": pa.int32(),
        "cost": pa.int64(),
        "audit": pa.string(),
        "roles": pa.string(),
    }
)


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), section_bytes: int = 2**20
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``section``, ``is_whole``, the :data:`COUNT_COLUMNS`, ``audit`` and
    ``turns``. A conversation of up to ``section_bytes`` produces one row with ``is_whole`` set.
    A turn's text is never split.

    - ``gaps`` counts skipped turn numbers, and ``illegal`` counts role transitions other than
      system-user, user-assistant and assistant-user. Both are measured before the repair.
    - ``audit`` has one letter per edit: K (keep), R (reassign role), D (delete) or I (insert).
      Cost ties are broken by choosing the audit string that sorts first.
    - ``turns`` is the result: ``turn`` from 0, ``role``, ``text``, ``edit`` and ``source_turn``.

    Rows are ordered by turn number with nulls first, then by role and text. A null role or text is
    treated as empty, and a repeated row counts as a duplicate. Rows with a null ``conv_id`` form
    one conversation. Empty input returns an empty DataFrame.
    """
    text_cols = (text_or_empty(name).alias(name) for name in ("role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("long"), *text_cols).selectExpr(
        "*",
        "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '?') AS initial",
        f"greatest(0L + octet_length(role) + octet_length(text), {_MIN_TURN_BYTES}) AS bytes",
    )
    sizes_df = rows.groupBy("conv_id").agg(F.sum("bytes").alias("all_bytes"))
    oversized_df = stored(
        sizes_df.filter(F.col("all_bytes") > section_bytes), "huge-conversations"
    )
    if not (n_oversized := oversized_df.count()):
        return _repair_whole(rows, costs)

    oversized_df, salt_by = (
        (F.broadcast(oversized_df), None)
        if n_oversized <= BROADCAST_ROWS
        else (oversized_df, "*")
    )
    rows = lookup(rows, oversized_df, ["conv_id"], salt_by=salt_by)
    split_df = _repair_in_sections(
        rows.filter("all_bytes IS NOT NULL"), costs, section_bytes
    )
    return _repair_whole(rows.filter("all_bytes IS NULL"), costs).unionByName(split_df)


def explode_repaired_turns(repaired_df: DataFrame) -> DataFrame:
    """Return one row per retained or inserted turn, ready to be formatted for training."""
    return repaired_df.select("conv_id", F.inline("turns"))


def build_repair_report(
    repaired_df: DataFrame, expected_df: DataFrame | None = None
) -> DataFrame:
    """Return the :data:`COUNT_COLUMNS`, full ``audit`` and ``repaired_sha256`` per ``conv_id``.

    ``repaired_sha256`` is the digest of all ``role:text`` lines. It must be computed sequentially,
    so the sections of an oversized conversation are streamed through a single task, one at a time.
    A ``conv_id`` in ``expected_df`` with no turns gets zero counts, an empty audit and the digest
    of the empty string.
    """

    def aggregate_sections(rows: Rows) -> Rows:
        for conv_id, sections in groupby(rows, itemgetter(0)):
            totals, audits, digest, separator = (
                [0] * len(COUNT_COLUMNS),
                [],
                hashlib.sha256(),
                "",
            )
            for _, *counts, audit, lines in sections:
                totals = [min(total + n, _MAX_GAPS) for total, n in zip(totals, counts)]
                audits.append(audit)
                if lines:
                    digest.update((separator + lines).encode())
                    separator = "\n"
            yield conv_id, *totals, digest.hexdigest(), "".join(audits)

    lines_expr = (
        "array_join(transform(turns, it -> it.role || ':' || it.text), '\\n') AS lines"
    )
    rows = repaired_df.selectExpr(
        *_SECTION_KEY, "is_whole", *COUNT_COLUMNS, "audit", lines_expr
    )
    whole_df = rows.filter("is_whole").selectExpr(
        "conv_id", *COUNT_COLUMNS, "audit", "sha2(lines, 256) AS repaired_sha256"
    )
    split_df = (
        rows.filter("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions(*_SECTION_KEY)
    )
    schema = (
        ", ".join(f"{name} long" for name in COUNT_COLUMNS)
        + ", repaired_sha256 string, audit string"
    )
    report_df = whole_df.unionByName(
        map_rows(
            split_df.drop("section", "is_whole"),
            aggregate_sections,
            ["conv_id"],
            schema,
        )
    )
    if expected_df is None:
        return report_df
    expected_ids_df = expected_df.selectExpr("conv_id AS expected_id").distinct()
    joined_df = report_df.join(
        expected_ids_df, F.expr("conv_id <=> expected_id"), "full"
    )
    joined_df = joined_df.withColumn(
        "conv_id", F.coalesce("conv_id", "expected_id")
    ).drop("expected_id")
    defaults = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return joined_df.fillna(dict.fromkeys(COUNT_COLUMNS, 0) | defaults)


def _repair_whole(rows: DataFrame, costs: EditCosts) -> DataFrame:
    grouped_df = (
        rows.withColumn("seen", F.lit(False))
        .groupBy("conv_id")
        .agg(_collect_sorted_turns())
    )
    sections = grouped_df.selectExpr(
        "*",
        "0L AS section",
        "CAST(NULL AS struct<turn: long, initial: string>) AS previous",
        "true AS is_last",
    )
    repair_exprs = ("options[0] AS repair", "0L AS first_turn", "true AS is_whole")
    return _apply_repairs(
        _parse_sections(sections, costs).selectExpr("*", *repair_exprs)
    )


def _repair_in_sections(
    rows: DataFrame, costs: EditCosts, section_bytes: int
) -> DataFrame:
    parsed_df = materialize_with_cleanup(
        lambda: _parse_sections(_split_into_sections(rows, section_bytes), costs),
        "parsed-sections",
    )
    sections = lookup(parsed_df, _find_min_cost_path(parsed_df), _SECTION_KEY)
    return _apply_repairs(
        sections.selectExpr("*", "options[choice] AS repair", "false AS is_whole")
    )


def _collect_sorted_turns() -> Column:
    turn = F.struct("turn", "role", "text", "initial", "seen")
    return F.sort_array(F.collect_list(turn)).alias("given")


def _split_into_sections(rows: DataFrame, section_bytes: int) -> DataFrame:
    """Group turns into sections of roughly ``section_bytes``.

    ``previous`` holds the turn preceding the section, and ``seen`` flags turns that duplicate one
    in an earlier section.
    """
    rows = stored(
        rows.withColumn("row_no", F.monotonically_increasing_id()), "huge-turns"
    )
    ordered_df = with_running_aggregates(
        rows,
        ["conv_id"],
        ["turn", "role", "text", "row_no"],
        totals={"bytes_before": "bytes"},
        latest={"previous": F.struct("turn", "initial")},
    )
    hash_expr = "unhex(md5(length(role) || ':' || role || text)) AS saying"
    sectioned_df = ordered_df.selectExpr(
        "*", f"bytes_before DIV {section_bytes} AS section", hash_expr
    )
    sectioned_df = stored(sectioned_df, "placed-turns")
    dedup_keys = ["conv_id", "saying"]
    ranges_df = sectioned_df.groupBy(*dedup_keys).agg(
        F.min("section").alias("first_section"), F.max("section")
    )
    duplicates_df = ranges_df.filter("first_section < `max(section)`").select(
        *dedup_keys, "first_section"
    )
    return (
        lookup(sectioned_df, duplicates_df, dedup_keys, salt_by="row_no")
        .withColumn("seen", F.expr("(first_section < section) IS TRUE"))
        .groupBy(*_SECTION_KEY)
        .agg(
            _collect_sorted_turns(),
            F.min_by("previous", "bytes_before").alias("previous"),
            F.expr("bool_or(bytes_before + bytes = all_bytes) AS is_last"),
        )
    )


def _parse_sections(sections: DataFrame, costs: EditCosts) -> DataFrame:
    """Add per-turn ``faults`` and the parser's repair ``options``, sorted by audit string."""

    @F.arrow_udf(
        "array<struct<entry: int, exit: int, cost: long, audit: string, roles: string>>"
    )
    def parse(signatures: pa.Array) -> pa.Array:
        parser = RoleParser(costs)
        encoded = signatures.dictionary_encode()
        options = []
        for roles, faults, *boundary_flags in map(
            str.split, encoded.dictionary.to_pylist()
        ):
            repairs = parser.repairs(
                roles, faults, *(flag == "true" for flag in boundary_flags)
            )
            candidates = ((*states, *repair) for states, repair in repairs.items())
            options.append(
                sorted(
                    candidates, key=itemgetter(_OPTION_TYPE.get_field_index("audit"))
                )
            )
        return pa.array(options, pa.list_(_OPTION_TYPE)).take(encoded.indices)

    def classify_turn(turn: Column, idx: Column) -> Column:
        last_char = F.right(F.rtrim(turn.text, F.lit(" \t\n\v\f\r")), F.lit(1))
        prior_turns = F.slice("given", 1, idx)
        is_duplicate = F.exists(
            prior_turns, lambda x: (x.text == turn.text) & (x.role == turn.role)
        )
        return (
            F.when(last_char == "", BLANK)
            .when(turn.seen | is_duplicate, DUPLICATE)
            .when(last_char.isin(".", "!", "?"), SOUND)
            .otherwise(TRUNCATED)
        )

    classified_df = computed_once(
        sections.withColumn("faults", F.transform("given", classify_turn)), "faults"
    )
    code_cols = (F.array_join(name, "") for name in ("given.initial", "faults"))
    signature = F.concat_ws(" ", *code_cols, F.isnull("previous"), "is_last")
    return classified_df.withColumn("options", parse(signature))


def _find_min_cost_path(parsed_df: DataFrame) -> DataFrame:
    """Return each section's optimal option index (``choice``) and post-repair ``first_turn``.

    A backward pass selects the option with the lowest remaining cost for each entry state. A
    forward pass then traces the path from the start state. Both passes stream over the sections.
    """

    def run_backward_pass(rows: Rows) -> Rows:
        for _, sections in groupby(rows, itemgetter(0)):
            cost_to_end = {}
            for *key, options in sections:
                best = {}
                for choice, (entry_state, exit_state, cost, n_turns) in enumerate(
                    json.loads(options)
                ):
                    candidate = (
                        cost + cost_to_end.get(exit_state, 0),
                        choice,
                        exit_state,
                        n_turns,
                    )
                    best[entry_state] = min(best.get(entry_state, candidate), candidate)
                cost_to_end = {
                    entry_state: candidate[0] for entry_state, candidate in best.items()
                }
                yield *key, json.dumps(best)

    def run_forward_pass(rows: Rows) -> Rows:
        for _, sections in groupby(rows, itemgetter(0)):
            state, first_turn = START_STATE, 0
            for *key, best in sections:
                _, choice, state, n_turns = json.loads(best)[str(state)]
                yield *key, choice, first_turn, best
                first_turn += n_turns

    summary_expr = (
        "it -> array(it.entry, it.exit, it.cost, length(replace(it.audit, 'D')))"
    )
    rows = parsed_df.selectExpr(
        *_SECTION_KEY, f"to_json(transform(options, {summary_expr})) AS options"
    )
    rows = rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.desc("section")
    )
    rows = map_rows(
        rows, run_backward_pass, _SECTION_KEY, "best string"
    ).sortWithinPartitions(*_SECTION_KEY)
    return map_rows(
        rows, run_forward_pass, _SECTION_KEY, "choice int, first_turn long, best string"
    ).drop("best")


def _apply_repairs(sections: DataFrame) -> DataFrame:
    """Count data quality issues in the ``given`` turns and apply the selected ``repair``."""
    prev_turn_expr = "IF(at = 0, previous, (given[at - 1].turn AS turn, given[at - 1].initial AS initial))"
    pairs_expr = f"transform(given, (it, at) -> ({prev_turn_expr} AS a, it AS b))"
    transitions_expr = f"filter({pairs_expr}, it -> it.a IS NOT NULL)"
    # Every edit except an insertion consumes one input turn.
    source_idx_expr = "transform(split(repair.audit, '(?<=[DKR])'), (it, at) -> array_repeat(at, length(it)))"
    edits_expr = f"""filter(
        arrays_zip(flatten({source_idx_expr}), split(repair.audit, ''), split(repair.roles, ''))
            ::array<struct<at: int, edit: string, role: string>>,
        it -> it.edit <> 'D')"""
    turns_expr = f"""transform({edits_expr}, (it, place) -> struct(
        first_turn + place AS turn,
        IF(it.edit = 'K', given[it.at].role, IF(it.role = 'u', 'user', 'assistant')) AS role,
        IF(it.edit = 'I', '', given[it.at].text) AS text,
        it.edit AS edit,
        IF(it.edit = 'I', NULL, given[it.at].turn) AS source_turn))"""
    gap_expr = "greatest(it.b.turn::decimal(20) - it.a.turn - 1, 0)"
    fault_codes = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    return sections.selectExpr(
        *_SECTION_KEY,
        "is_whole",
        f"aggregate({transitions_expr}, 0L, (n, it) -> bigint(least(n + {gap_expr}, {_MAX_GAPS}))) AS gaps",
        *(
            f"bigint(size(filter(faults, it -> it = '{code}'))) AS {name}"
            for name, code in fault_codes.items()
        ),
        f"""bigint(size(filter({transitions_expr}, it -> it.a.initial || it.b.initial
            NOT IN ('su', 'ua', 'au')))) AS illegal""",
        "repair.cost",
        "repair.audit",
        f"{turns_expr} AS turns",
    )
