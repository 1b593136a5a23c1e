"""Reference conversation repair using exhaustive edit-script search, for validating the parser."""

import re
from heapq import heappop, heappush
from itertools import pairwise

from tests.llm.support import sha256

VALID = re.compile("(s?(ua)+)?")
VIABLE = re.compile("s?(ua)*u?")


def find_faults(rows):
    faults = []
    for index, (role, text) in enumerate(rows):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        is_duplicate = (role, text) in rows[:index]
        faults.append(
            "b"
            if not last_char
            else "d" if is_duplicate else "-" if last_char in ".!?" else "t"
        )
    return faults


def find_min_cost_repair(rows, faults):
    """Return the best ``(cost, audit, turns)``, searching in tuple order without merging states."""
    heap = [(0, "", (), 0)]
    while True:
        cost, audit, turns, consumed = heappop(heap)
        role_codes = "".join(role[:1] or "?" for role, _ in turns)
        if consumed == len(rows) and VALID.fullmatch(role_codes):
            return cost, audit, turns
        if not VIABLE.fullmatch(role_codes):
            continue
        edits = [(3, "I", [(role, "")], 0) for role in ("user", "assistant")]
        if consumed < len(rows):
            edits.append((4, "D", [], 1))
        if consumed < len(rows) and faults[consumed] in "-t":
            keep_cost, text = 3 * (faults[consumed] == "t"), rows[consumed][1]
            edits.append((keep_cost, "K", [rows[consumed]], 1))
            edits += [
                (keep_cost + 3, "R", [(role, text)], 1)
                for role in ("user", "assistant")
            ]
        for edit_cost, edit, new_turns, step in edits:
            heappush(
                heap,
                (cost + edit_cost, audit + edit, (*turns, *new_turns), consumed + step),
            )


def expected_report(conv_id, turn_rows):
    """Build the expected report row from ``(turn, role, text)`` rows with non-null role and text."""
    turn_rows = sorted(
        turn_rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    )
    rows = [row[1:] for row in turn_rows]
    turn_numbers = {row[0] for row in turn_rows} - {None}
    faults = find_faults(rows)
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    cost, audit, turns = find_min_cost_repair(rows, faults)
    digest = sha256("\n".join(map(":".join, turns)))
    return (
        conv_id,
        gaps,
        *map(faults.count, "bdt"),
        invalid_transitions,
        cost,
        audit,
        digest,
    )
