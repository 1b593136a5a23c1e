"""Wrapper induction: infer a union-free regular expression for a host's pages by alignment.

See Crescenzi et al., "RoadRunner" (VLDB 2001). Each page starts as an expression that matches only
itself. Aligning two expressions generalises every mismatch: differing text becomes a data field,
elements with differing counts become a repeated group, and the rest become optional. Both inputs
are expressions, so tasks can build partial wrappers independently and merge them later.

Page nesting can exceed Python's recursion limit, so all traversals use an explicit stack.
"""

import json
import re
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from itertools import count, repeat
from os.path import commonprefix

from casetally.llm.html_blocks import Block

REPEAT = "+"

_CLASS_OR_ID_PATTERN = re.compile(r"(?<=\w)[.#].*", re.DOTALL)


@dataclass(slots=True)
class Term:
    """An element, text node or repeated group, with statistics aggregated over its matches."""

    label: str
    children: list["Term"] = field(default_factory=list)
    optional: bool = False
    count: int = 1
    chars: int = 0
    link_chars: int = 0
    texts: dict[int, int] = field(default_factory=dict)  # text_key -> page count
    # Cached so that the time to process a page does not grow with the wrapper.
    _places: dict | None = field(default=None, repr=False, compare=False)
    _totals: tuple | None = field(default=None, repr=False, compare=False)

    def places(self) -> dict[str, list[tuple[int, "Term", bool]]]:
        """Index the children by label, as ordered ``(position, term, is_repeated)`` tuples."""
        if self._places is None:
            self._places = {}
            for position, child in enumerate(self.children):
                for member in _alternatives(child):
                    entry = (position, member, member is not child)
                    self._places.setdefault(member.label, []).append(entry)
        return self._places

    def char_totals(self, min_pages: float) -> tuple[int, int]:
        """Return subtree character counts for all text and for text on at least ``min_pages``."""
        if self._totals is None or self._totals[0] != min_pages:
            chars = static = 0
            for term in self.walk():
                chars += term.chars
                static += sum(
                    (key >> 32) * n for key, n in term.texts.items() if n >= min_pages
                )
            self._totals = (min_pages, chars, static)
        return self._totals[1:]

    def walk(self) -> Iterator["Term"]:
        """Yield this term and its descendants in pre-order."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += reversed(term.children)

    def pattern(self) -> str:
        """Format the expression for display, e.g. ``div[h1[#text] (p[#text])+ ul[...]?]``."""
        stack = []
        for term in reversed(list(self.walk())):
            label = term.label
            inner = " ".join(stack.pop() for _ in term.children)
            body = (
                f"({inner})+" if label == REPEAT else label + f"[{inner}]" * bool(inner)
            )
            stack.append(body + "?" * term.optional)
        return stack.pop()


# Aligned (target, source) terms that are waiting to be merged.
_Pairs = list[tuple[Term, Term]]


def text_key(text: str) -> int:
    """Return a key with the text's length in the high bits and its CRC-32 in the low 32 bits."""
    return len(text) << 32 | zlib.crc32(text.encode("utf-8", "replace"))


def label_key(label: str) -> int:
    """Return an integer key for a label, negative to distinguish it from text keys."""
    return -text_key(label)


def wrapper_from_page(page: Block) -> Term:
    """Build the expression that matches exactly this page. Each text is counted once per page."""
    roots, seen = [], set()
    stack = [(page, roots)]
    while stack:
        block, siblings = stack.pop()
        siblings.append(term := Term(block.label))
        if block.text:
            term.chars, term.link_chars = len(block.text), block.link_chars
            if (key := text_key(block.text)) not in seen:
                term.texts[key] = 1
                seen.add(key)
        else:
            stack += [(child, term.children) for child in reversed(block.children)]
    return roots[0]


def generalise(wrapper: Term, other: Term) -> Term:
    """Merge ``other`` into ``wrapper`` in place so that it matches both. Consumes ``other``."""
    stack: _Pairs = []
    _pair(wrapper, other, stack)
    while stack:
        ours, theirs = stack.pop()
        ours._places = ours._totals = None
        ours.count += theirs.count
        ours.chars += theirs.chars
        ours.link_chars += theirs.link_chars
        for key, page_count in theirs.texts.items():
            ours.texts[key] = ours.texts.get(key, 0) + page_count
        pairs: _Pairs = []
        if ours.label == REPEAT:
            ours.children = _merge_iterations([ours.children, theirs.children], pairs)
        elif ours.children or theirs.children:
            ours.children = _align(ours.children, theirs.children, pairs)
        # Preserve pairing order so that a term is complete before it is merged into another.
        stack += reversed(pairs)
    return wrapper


def get_page_keys(page: Term) -> list[int]:
    """Return the distinct keys of a page's texts and of its labels that have a class or id."""
    terms = list(page.walk())
    qualified_labels = filter(
        _CLASS_OR_ID_PATTERN.search, {term.label for term in terms}
    )
    return [
        *map(label_key, qualified_labels),
        *(key for term in terms for key in term.texts),
    ]


def match_children(block: Block, term: Term) -> Iterator[tuple[Block, Term, bool]]:
    """Yield each child of ``block``, its matching term, and whether that term repeats."""
    label_index, cursor = term.places(), 0
    for child in block.children:
        entries = label_index.get(child.label) or label_index.get(
            _wildcard_label(child.label), ()
        )
        if (next_index := bisect_left(entries, (cursor,))) < len(entries):
            position, member, is_repeated = entries[next_index]
        else:
            position = cursor - 1
            member = wrapper_from_page(child)
            is_repeated = False
        cursor = position + (not is_repeated)
        yield child, member, is_repeated


def dumps(wrapper: Term, min_pages: float = 0) -> str:
    """Serialise a wrapper to a flat JSON list, omitting texts on fewer than ``min_pages`` pages."""

    def serialise_term(term: Term) -> list:
        texts = [entry for entry in term.texts.items() if entry[1] >= min_pages]
        totals = (term.optional, term.count, term.chars, term.link_chars)
        return [term.label, len(term.children), *totals, texts]

    return json.dumps(list(map(serialise_term, wrapper.walk())), separators=(",", ":"))


def loads(text: str, recurring: Container[int] | None = None, weight: int = 1) -> Term:
    """Deserialise the output of :func:`dumps`, multiplying all totals by ``weight``.

    For a single-page expression, ``recurring`` optionally lists the keys to retain. Other texts
    are dropped, and elements with other classes or ids are matched by tag only.
    """
    stack = []
    for label, n_children, optional, *totals, texts in reversed(json.loads(text)):
        texts = {
            key: n * weight for key, n in texts if recurring is None or key in recurring
        }
        if (
            recurring is not None
            and _CLASS_OR_ID_PATTERN.search(label)
            and label_key(label) not in recurring
        ):
            label = _wildcard_label(label)
        children = [stack.pop() for _ in range(n_children)]
        stack.append(
            Term(
                label, children, optional, *[total * weight for total in totals], texts
            )
        )
    return stack.pop()


def _wildcard_label(label: str) -> str:
    return _CLASS_OR_ID_PATTERN.sub(".*", label)


def _pair(ours: Term, theirs: Term, pairs: _Pairs) -> Term:
    ours.optional |= theirs.optional
    pairs.append((ours, theirs))
    return ours


def _align(
    ours: list[Term], theirs: list[Term], pairs: _Pairs, reordered: Iterable[str] = ()
) -> list[Term]:
    if len(ours) == len(theirs) and all(
        a.label == b.label != REPEAT for a, b in zip(ours, theirs)
    ):
        return list(map(_pair, ours, theirs, repeat(pairs)))

    groups = _find_repeated_groups([ours, theirs], reordered)
    our_keys, ours = _collapse_repeats(ours, groups, pairs)
    their_keys, theirs = _collapse_repeats(theirs, groups, pairs)
    if our_keys == their_keys:
        return list(map(_pair, ours, theirs, repeat(pairs)))
    matcher = SequenceMatcher(
        None,
        _number_occurrences(our_keys),
        _number_occurrences(their_keys),
        autojunk=False,
    )
    ops = [
        (tag == "equal", ours[a:b], theirs[c:d])
        for tag, a, b, c, d in matcher.get_opcodes()
    ]

    # A label that is optional in two positions is ambiguous, so treat it as an unordered repeat.
    our_unmatched, their_unmatched = (
        {label for op in ops if not op[0] for label in _labels(op[side])}
        for side in (1, 2)
    )
    if conflicts := our_unmatched & their_unmatched:
        return _align(
            ours, theirs, pairs, _find_conflict_labels(conflicts, ours, theirs)
        )
    aligned = []
    for is_equal, our_terms, their_terms in ops:
        paired = map(_pair, our_terms, their_terms, repeat(pairs))
        for term in paired if is_equal else our_terms + their_terms:
            term.optional |= not is_equal
            aligned.append(term)
    return aligned


def _number_occurrences(keys: list[str]) -> list[tuple[str, int]]:
    """Pair each key with its occurrence index so that long runs of one key align quickly."""
    occurrences = defaultdict(count)
    return [(key, next(occurrences[key])) for key in keys]


def _find_conflict_labels(
    conflicts: set[str], ours: list[Term], theirs: list[Term]
) -> set[str]:
    """Return ``conflicts`` plus all labels between the two sides' common prefix and suffix."""
    a, b = _labels(ours), _labels(theirs)
    prefix_len = len(commonprefix([a, b]))
    suffix_len = len(commonprefix([a[::-1], b[::-1]]))
    return conflicts.union(
        a[prefix_len : len(a) - suffix_len], b[prefix_len : len(b) - suffix_len]
    )


def _labels(terms: list[Term]) -> list[str]:
    return [member.label for term in terms for member in _alternatives(term)]


def _alternatives(term: Term) -> list[Term]:
    return term.children if term.label == REPEAT else [term]


def _find_repeated_groups(
    sides: list[list[Term]], reordered: Iterable[str]
) -> dict[str, str]:
    """Map each label in a repeated group to that group's representative label.

    A label repeats if it is already in a repeated group, or if it recurs with a different count
    on each side. Any label between two members of a group also joins that group.
    """
    sequences = [_labels(side) for side in sides]
    ours, theirs = map(Counter, sequences)
    groups = {
        k: k for k, n in (ours | theirs).items() if n > 1 and ours[k] != theirs[k]
    }
    repeats = (term for side in sides for term in side if term.label == REPEAT)
    pending = [reordered, *(_labels(term.children) for term in repeats)]
    while True:
        for labels in pending:
            to_merge = {groups.setdefault(label, label) for label in labels}
            if len(to_merge) > 1:
                root = min(to_merge)
                groups = {
                    k: root if group in to_merge else group
                    for k, group in groups.items()
                }
        pending = [
            span for seq in sequences for span in _find_interleaved_spans(seq, groups)
        ]
        if not pending:
            return groups


def _find_interleaved_spans(
    labels: list[str], groups: dict[str, str]
) -> Iterator[list[str]]:
    """Yield each span from a group's first member to its last that contains non-members."""
    last_position = {
        groups.get(label): position for position, label in enumerate(labels)
    }
    position = 0
    while position < len(labels):
        group = groups.get(labels[position])
        span = labels[position : last_position[group] + 1 if group else position + 1]
        if any(groups.get(label) != group for label in span):
            yield span
        position += len(span)


def _collapse_repeats(
    terms: list[Term], groups: dict[str, str], pairs: _Pairs
) -> tuple[list[str], list[Term]]:
    """Collapse each group into one repeated term. Return the alignment keys and the new terms."""
    keys, collapsed, iterations = [], [], {}
    for term in filter(_alternatives, terms):
        group = groups.get(_alternatives(term)[0].label)
        if group not in iterations:
            keys.append(REPEAT + group if group else term.label)
            collapsed.append(term)
        if group:
            group_iters = iterations.setdefault(group, [[]])
            if (
                group_iters[-1]
                and group_iters[-1][0].label == _alternatives(term)[0].label
            ):
                group_iters.append([])
            group_iters[-1] += _alternatives(term)
    for position, key in enumerate(keys):
        if key.startswith(REPEAT):
            members = _merge_iterations(iterations[key[1:]], pairs)
            collapsed[position] = Term(REPEAT, members, collapsed[position].optional)
    return keys, collapsed


def _merge_iterations(iterations: list[list[Term]], pairs: _Pairs) -> list[Term]:
    """Return one term per label, optional unless all iterations have the same label sequence."""
    merged: dict[str, Term] = {}
    for terms in iterations:
        for term in terms:
            if merged.setdefault(term.label, term) is not term:
                _pair(merged[term.label], term, pairs)
    is_uniform = all(
        [term.label for term in terms] == list(merged) for terms in iterations
    )
    for term in merged.values():
        term.optional = len(merged) > 1 and (term.optional or not is_uniform)
    return list(merged.values())
