"""Main content extraction from a page, using the wrapper induced for its host.

The search descends from the page root. At each level it finds the parts that usually contain most
of the non-template text, and keeps the range from the headline to the last part that continues
them. Tag names help when the wrapper has little data, such as for a host with a single page.

Template text is only trimmed from the ends of the article. Anything between two non-template texts
is kept, such as the heading "Ingredients" on a recipe site, as is all text in an ``article``
element.
"""

from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import groupby

from casetally.llm.html_blocks import HEADING_TAGS, PROSE_TAGS, Block
from casetally.llm.page_parts import TEMPLATE_SHARE, Part, build_part_tree
from casetally.llm.wrappers import Term

_LINK_DENSITY_THRESHOLD = 0.8
_FLOW_CONTENT_TAGS = PROSE_TAGS | {"table"}


def extract_main_text(page: Block, wrapper: Term) -> str:
    """Return the article's text blocks in document order, one per line."""
    parts = _select_article_parts(build_part_tree(page, wrapper))
    runs = list(_iter_text_runs(parts))
    content_indices = [
        idx for idx, run in enumerate(runs) if run.in_article or not run.template_chars
    ]
    # If a host's pages are duplicates of one article, do not trim that article as template text.
    if _is_mostly_non_template(parts, wrapper.count):
        runs = (
            runs[content_indices[0] : content_indices[-1] + 1]
            if content_indices
            else []
        )
    return "\n".join(run.block.text for run in runs)


def _select_article_parts(container: Part) -> list[Part]:
    """Return the parts in ``container`` that belong to the article."""
    before, after, has_title = [], deque(), False
    while container.parts and container.block.tag not in PROSE_TAGS:
        parts = container.parts
        body_indices = _find_dominant_group(parts)
        first, last = body_indices[0], body_indices[-1]
        title_idx = next(
            (idx for idx, part in enumerate(parts) if part.has_headline), None
        )
        if container.block.tag == "article":
            return [*before, *parts[: _find_article_end(parts, last)], *after]
        if title_idx is not None:
            if _contains_body(parts[title_idx], [parts[idx] for idx in body_indices]):
                container, has_title = parts[title_idx], False
                continue
            first = min(first, title_idx)
            last = max(last, title_idx)

        in_article_container = (
            has_title or title_idx == 0
        ) and container.block.tag != "body"
        while (
            title_idx is None
            and first
            and _continues_article(parts[first - 1], in_article_container)
        ):
            first -= 1
        while last + 1 < len(parts) and _continues_article(
            parts[last + 1], in_article_container
        ):
            last += 1
        if (
            len(body_indices) > 1
            or first < last
            and parts[body_indices[0]].block.tag == "table"
            and in_article_container
        ):
            return [*before, *parts[first : last + 1], *after]
        (body_idx,) = body_indices
        before += parts[first:body_idx]
        after.extendleft(reversed(parts[body_idx + 1 : last + 1]))
        container = parts[body_idx]
        has_title = has_title or title_idx is not None
    return [*before, container, *after]


def _find_dominant_group(parts: list[Part]) -> list[int]:
    """Return the indices of the highest-scoring group of parts.

    A group is the prose elements, the prose containers that share a label, or any other single part.
    """
    groups = defaultdict(list)
    for idx, part in enumerate(parts):
        if part.block.tag in PROSE_TAGS:
            groups[None if part.own_chars else idx].append(idx)
        else:
            groups[part.block.label if _is_prose_container(part) else idx].append(idx)
    return max(
        groups.values(), key=lambda indices: sum(parts[i].score() for i in indices)
    )


def _is_prose_container(container: Part) -> bool:
    """Return whether most of the container's text is prose in its direct children."""
    direct_chars = sum(
        part.own_chars for part in container.parts if _is_flow_content(part)
    )
    return (
        container.block.tag not in ("td", "article")
        and not container.is_record
        and 2 * direct_chars > container.chars
    )


def _is_flow_content(part: Part) -> bool:
    return (
        part.block.tag in _FLOW_CONTENT_TAGS
        or len(part.parts) == 1
        and not part.parts[0].parts
    )


def _contains_body(title_part: Part, body: list[Part]) -> bool:
    """Return whether the part with the headline is the whole article, not just its title or lead."""
    if (
        _is_flow_content(title_part)
        and title_part.block.tag != "table"
        or title_part.chars == title_part.opening().chars
    ):
        return False
    if title_part in body and len(body) > 1:
        return False
    is_substantial = 4 * title_part.weight >= sum(part.score() for part in body)
    return title_part.has_article or title_part.has_body or is_substantial


def _continues_article(part: Part, in_article_container: bool) -> bool:
    """Return whether ``part`` continues the article.

    Prose always does; tables and prose containers only do inside the article's own container.
    """
    if part.block.tag in PROSE_TAGS:
        return True
    is_text = (
        part.block.tag == "table"
        or _is_prose_container(part)
        and not part.opening().template_chars
    )
    return in_article_container and is_text


def _find_article_end(parts: list[Part], last_body_idx: int) -> int:
    """Return an ``article`` element's end index, excluding trailing signed or record containers."""
    end = len(parts)
    while (
        end - 1 > last_body_idx and parts[end - 1].block.tag not in _FLOW_CONTENT_TAGS
    ):
        last = parts[end - 1]
        if not (
            last.is_signed
            or any(part.is_signed or part.is_record for part in last.parts)
        ):
            break
        end -= 1
    return end


def _is_mostly_non_template(parts: list[Part], n_pages: int) -> bool:
    terms = {id(part.term): part.term for part in parts}.values()
    totals = [term.char_totals(TEMPLATE_SHARE * n_pages) for term in terms]
    return 2 * sum(template_chars for _, template_chars in totals) < sum(
        chars for chars, _ in totals
    )


def _iter_text_runs(parts: list[Part]) -> Iterator[Part]:
    """Yield the text runs, skipping link lists except inside headings and tables."""
    stack = _drop_link_lists(parts)[::-1]
    while stack:
        part = stack.pop()
        if (
            part.block.text
            or part.block.tag in HEADING_TAGS
            or part.block.tag == "table"
        ):
            yield from (node for node in part.walk() if node.block.text)
        else:
            stack += reversed(_drop_link_lists(part.parts))


def _drop_link_lists(siblings: list[Part]) -> list[Part]:
    """Drop list elements with high link density, and consecutive links with no words in between."""

    def is_bare_link(part: Part) -> bool:
        return part.is_all_links and not (
            part.has_headline or part.block.tag in HEADING_TAGS
        )

    def is_menu(part: Part) -> bool:
        return (
            part.block.tag in ("ul", "ol")
            and part.link_chars > _LINK_DENSITY_THRESHOLD * part.chars
        )

    content_parts = []
    for are_links, group in groupby(
        (sibling for sibling in siblings if not is_menu(sibling)), is_bare_link
    ):
        group_parts = list(group)
        if not are_links or sum(part.n_links for part in group_parts) < 2:
            content_parts += group_parts
    return content_parts
