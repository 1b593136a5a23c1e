"""Find the minimum-cost edits that make a role sequence match the conversation grammar.

Uses generalised LR parsing (Tomita, 1985) with weighted error actions. The next role may itself be
edited, so the parser uses no lookahead and explores every conflict in the LR(0) automaton with a
graph-structured stack. Under this grammar, stacks with the same top state accept the same
continuations, so they are merged into one node that keeps the minimum ``(cost, audit)``. Each turn
therefore takes constant work, regardless of how many parse paths reach it.
"""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

SYSTEM, USER, ASSISTANT, END = "s", "u", "a", "$"
GRAMMAR_RULES = (
    ("Input", ("Conversation", END)),
    ("Conversation", ()),
    ("Conversation", ("Opening", "Exchanges")),
    ("Opening", ()),
    ("Opening", (SYSTEM,)),
    ("Exchanges", ("Exchange",)),
    ("Exchanges", ("Exchanges", "Exchange")),
    ("Exchange", (USER, ASSISTANT)),
)
START_STATE = 0

SOUND = "-"
BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation, and the penalty for keeping a ``truncated`` turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError("an edit must cost 1 or more, and truncation 0 or more")


class Repair(NamedTuple):
    """An edit sequence: ``audit`` holds each edit's initial and ``roles`` the resulting roles."""

    cost: int = 0
    audit: str = ""
    roles: str = ""

    def then(self, cost: int, edit: str, role: str) -> "Repair":
        return Repair(self.cost + cost, self.audit + edit, self.roles + role)


class _Node(NamedTuple):
    """A node in the graph-structured stack. Each path from it to the root represents one stack."""

    state: int
    below: frozenset["_Node"]


# The current stack heads and their best repairs, keyed by parser state.
_StackHeads = dict[int, tuple[Repair, _Node]]


class RoleParser:
    """Repairs whole conversations, or conversation segments from any possible entry state."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._goto, self._reductions = _build_lr0_automaton()
        self._shifts: dict[tuple[_Node, str], list[_Node]] = {}
        self._entries = {START_STATE: _Node(START_STATE, frozenset())}
        worklist = list(self._entries.values())
        for head in worklist:
            for role in (SYSTEM, USER, ASSISTANT):
                new_nodes = [
                    node
                    for node in self._shift(head, role)
                    if node.state not in self._entries
                ]
                self._entries |= {node.state: node for node in new_nodes}
                worklist += new_nodes

    def repairs(
        self, roles: str, faults: str, is_first: bool = True, is_last: bool = True
    ) -> dict[tuple[int, int], Repair]:
        """Return the minimum-cost repair of the turns for each (entry state, exit state) pair.

        A whole conversation has exactly one. ``roles`` and ``faults`` hold one character per turn.
        """
        best_repairs = {}
        for entry_state in [START_STATE] if is_first else self._entries:
            heads = {entry_state: (Repair(), self._entries[entry_state])}
            for role, fault in zip(roles, faults):
                heads = self._after_turn(self._with_insertions(heads), role, fault)
            if is_last:
                heads = self._accepted(self._with_insertions(heads))
            best_repairs |= {
                (entry_state, state): repair for state, (repair, _) in heads.items()
            }
        return best_repairs

    def _after_turn(self, heads: _StackHeads, role: str, fault: str) -> _StackHeads:
        costs, next_heads = self._costs, {}
        keep_cost = costs.truncated if fault == TRUNCATED else 0
        edits = [
            (keep_cost, "K", role),
            *((keep_cost + costs.rerole, "R", target) for target in (USER, ASSISTANT)),
        ]
        for repair, head in heads.values():
            _merge_stack(next_heads, head, repair.then(costs.delete, "D", "-"))
            for cost, edit, new_role in () if fault in (BLANK, DUPLICATE) else edits:
                for node in self._shift(head, new_role):
                    _merge_stack(next_heads, node, repair.then(cost, edit, new_role))
        return next_heads

    def _with_insertions(self, heads: _StackHeads) -> _StackHeads:
        heads, worklist = dict(heads), list(heads)
        while worklist:
            repair, head = heads[worklist.pop()]
            for role in (USER, ASSISTANT):
                for node in self._shift(head, role):
                    if _merge_stack(
                        heads, node, repair.then(self._costs.insert, "I", role)
                    ):
                        worklist.append(node.state)
        return heads

    def _accepted(self, heads: _StackHeads) -> _StackHeads:
        accepted = {}
        for repair, head in heads.values():
            for node in self._shift(head, END):
                _merge_stack(accepted, node, repair)
        return accepted

    def _shift(self, head: _Node, role: str) -> list[_Node]:
        """Return the stack heads after applying all possible reductions and shifting ``role``."""
        if (head, role) not in self._shifts:
            reduced = [head]
            for node in reduced:
                for lhs, rhs_length in self._reductions[node.state]:
                    bases = {node}
                    for _ in range(rhs_length):
                        bases = {
                            predecessor for base in bases for predecessor in base.below
                        }
                    reduced += [
                        new_head
                        for new_head in self._pushed(bases, lhs)
                        if new_head not in reduced
                    ]
            self._shifts[head, role] = self._pushed(reduced, role)
        return self._shifts[head, role]

    def _pushed(self, bases: Iterable[_Node], symbol: str) -> list[_Node]:
        """Push ``symbol`` onto the stacks and return one shared head per target state."""
        predecessors = defaultdict(set)
        for base in bases:
            if (base.state, symbol) in self._goto:
                predecessors[self._goto[base.state, symbol]].add(base)
        return [_Node(state, frozenset(nodes)) for state, nodes in predecessors.items()]


def _merge_stack(heads: _StackHeads, node: _Node, repair: Repair) -> bool:
    """Merge a stack into the head with the same state, and return whether its repair is better."""
    best, existing = heads.get(node.state, (None, node))
    is_better = best is None or repair < best
    merged = (
        existing
        if node.below <= existing.below
        else _Node(node.state, existing.below | node.below)
    )
    heads[node.state] = (repair if is_better else best, merged)
    return is_better


def _build_lr0_automaton() -> (
    tuple[dict[tuple[int, str], int], list[list[tuple[str, int]]]]
):
    """Build the LR(0) transition table and per-state reductions for :data:`GRAMMAR_RULES`."""

    def closure(items: list[tuple]) -> list[tuple]:
        for _, rhs, dot in items:
            predicted = [
                (*rule, 0) for rule in GRAMMAR_RULES if rule[:1] == rhs[dot : dot + 1]
            ]
            items += [item for item in predicted if item not in items]
        return sorted(items)

    states = [closure([(*GRAMMAR_RULES[0], 0)])]
    goto = {}
    for state_id, items in enumerate(states):
        kernels = defaultdict(list)
        for lhs, rhs, dot in items:
            if dot < len(rhs):
                kernels[rhs[dot]].append((lhs, rhs, dot + 1))
        for symbol, kernel in kernels.items():
            if (target := closure(kernel)) not in states:
                states.append(target)
            goto[state_id, symbol] = states.index(target)
    return goto, [
        [(lhs, dot) for lhs, rhs, dot in state if dot == len(rhs)] for state in states
    ]
