"""Match a page against its host's wrapper and remove boilerplate by tag and name.

The wrapper records which text belongs to the host's template, which slots hold links, and how much
variable text each slot typically holds.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

from casetally.llm.html_blocks import HEADING_TAGS, PROSE_TAGS, TEXT_TAG, Block
from casetally.llm.wrappers import Term, match_children, wrapper_from_page, text_key

TEMPLATE_SHARE = 0.8

# Tags, and tokens in a class, id or role, that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("nav aside footer dialog menu".split())
_BOILERPLATE_NAMES = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead topbar
    banner footer contentinfo sidebar aside complementary widget related recommended share sharing
    social notice alert cookie cookies consent popup modal newsletter subscribe signup login search
    form ad ads advert adverts advertisement sponsor sponsored promo comment comments reply replies
    responses discussion""".split()
)
# Boilerplate names that can also be the topic of an article section.
_TOPIC_NAMES = frozenset(
    """navigation menu pagination header related recommended share sharing social alert cookies
    login search form responses discussion""".split()
)
_ADVERT_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo".split()
)
# A page-level layout frame may be a form, or have a name such as ``content-sidebar-wrap``.
_FRAMED_NAMES = frozenset(
    "form sidebar aside widget nav navigation menu ad ads".split()
)
_FRAME_WORDS = frozenset(
    "form wrap wrapper layout content container page main site".split()
)
# Captions that identify an advert.
_ADVERT_CAPTIONS = frozenset(
    "advertisement sponsored anzeige publicité publicidad".split()
)

_RECORD_TAGS = ("div", "li", "article")
_RECORD_WEIGHT = 0.1
_TEMPLATE_WEIGHT = 0.05
_TABLE_PARTS = frozenset("thead tbody tfoot tr td th caption".split())
_SECTION_CONTENT = PROSE_TAGS | {"table", "section"}
_QUESTION = re.compile(r"[?？]|^Q\d*[:.]")
_SENTENCE_ENDS = tuple(".!?。！？")
# Attribution verbs and timestamps that accompany an author's name in a byline.
_ATTRIBUTION = re.compile(
    r"(?i)\b(wrote|says|said|replied|posted|ago|(19|20)\d\d|\d\d?:\d\d)\b"
)


@dataclass(slots=True, eq=False)
class Part:
    """A page block annotated with statistics from its matching wrapper term."""

    block: Block
    term: Term
    repeats: bool = False
    parts: list["Part"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    n_links: int = 0
    is_all_links: bool = False
    has_field: bool = False
    in_article: bool = False  # whether it has an ``article`` ancestor
    template_chars: int = 0
    own_chars: int = 0  # characters outside template text and links
    weight: float = 0  # typical amount of variable, non-link text in this slot
    is_record: bool = (
        False  # whether it is a repeated item, such as a comment or teaser
    )
    is_signed: bool = False  # whether it starts with an author byline
    has_headline: bool = False
    has_article: bool = False
    has_body: bool = False  # whether its paragraph count varies across pages
    first_run: "Part | None" = None

    def walk(self) -> Iterator["Part"]:
        """Yield this part and its descendants in document order."""
        stack = [self]
        while stack:
            yield (part := stack.pop())
            stack += reversed(part.parts)

    def opening(self) -> "Part":
        """Return the first text run in this part."""
        return self.first_run or self

    def score(self) -> float:
        """Score how likely this part is to contain the article."""
        return self.weight * (8 if self.has_article else 1)


def build_part_tree(page: Block, wrapper: Term) -> Part:
    """Build the tree of parts that contain text, excluding those marked as boilerplate."""
    root = _annotate_parts(Part(page, wrapper), wrapper.count)
    if root.chars == root.template_chars:
        # A template cannot be inferred from duplicates of a single page.
        root = _annotate_parts(Part(page, wrapper_from_page(page)), 1)
    if headline := _find_headline(root):
        headline.has_headline = True
        _aggregate_tree_stats(root)
    _drop_boilerplate(root, set(_find_layout_frames(root)))
    return root


def _annotate_parts(root: Part, n_pages: int) -> Part:
    min_template_count = max(2, TEMPLATE_SHARE * n_pages)
    stack, containers = [root], []
    while stack:
        part = stack.pop()
        block, term = part.block, part.term
        if block.text:
            is_template = term.texts.get(text_key(block.text), 0) >= min_template_count
            part.chars, part.template_chars = (
                len(block.text),
                len(block.text) * is_template,
            )
            part.own_chars = 0 if is_template else part.chars - block.link_chars
            part.link_chars, part.n_links = block.link_chars, block.n_links
            part.is_all_links = block.is_all_links
            part.weight = (term.chars - term.link_chars) / term.count
            part.weight *= _TEMPLATE_WEIGHT if is_template else 1
        else:
            in_article = part.in_article or block.tag == "article"
            part.parts = [
                Part(*match, in_article=in_article)
                for match in match_children(block, term)
            ]
            stack += part.parts
            containers.append(part)
    for container in reversed(containers):
        container.parts = [part for part in container.parts if part.chars]
        _mark_records(container.parts)
        _aggregate_stats(container)
    return root


def _mark_records(siblings: list[Part]) -> None:
    """Flag repeated containers as records if they have a byline or a fixed shape in the wrapper."""
    containers = [
        part
        for part in siblings
        if len(part.parts) > 1 and part.block.tag in _RECORD_TAGS
    ]
    label_counts = (
        Counter(part.block.label for part in containers) if containers else {}
    )
    for part in containers:
        (first, second, *_), opening_text = part.parts, part.opening().block.text
        if (
            first.block.tag in HEADING_TAGS
            and first.own_chars
            or _QUESTION.search(opening_text)
        ):
            continue
        has_header = (
            first.block.label != second.block.label and 2 * first.chars < part.chars
        )
        has_byline = has_header and not opening_text.endswith(_SENTENCE_ENDS)
        has_attribution = 4 * first.link_chars > first.chars or _ATTRIBUTION.search(
            opening_text
        )
        part.is_signed = has_byline and bool(
            has_attribution or part.block.tag == "article"
        )
        is_repeated = part.repeats or label_counts[part.block.label] > 1
        part.is_record = (
            is_repeated and has_byline or part.repeats and not part.has_body
        )


def _aggregate_stats(part: Part) -> None:
    part.chars = part.template_chars = part.own_chars = part.weight = 0
    part.link_chars = part.n_links = 0
    part.has_headline = part.has_body = False
    part.is_all_links, part.has_field = True, part.block.has_field
    part.has_article = part.block.tag in ("article", "main")
    part.first_run = part.parts[0].opening() if part.parts else None
    for child in part.parts:
        part.chars += child.chars
        part.template_chars += child.template_chars
        part.own_chars += child.own_chars
        part.link_chars += child.link_chars
        part.n_links += child.n_links
        part.is_all_links &= child.is_all_links
        part.has_field |= child.has_field
        part.weight += child.weight
        part.has_headline |= child.has_headline
        part.has_article |= child.has_article
        part.has_body |= child.has_body or child.repeats and child.block.tag == "p"
    part.is_record &= not part.has_headline
    if part.is_record:
        part.weight, part.has_article, part.has_body = (
            part.weight * _RECORD_WEIGHT,
            False,
            False,
        )


def _aggregate_tree_stats(root: Part) -> None:
    for container in reversed([part for part in root.walk() if part.parts]):
        _aggregate_stats(container)


def _find_headline(root: Part) -> Part | None:
    """Return the text run in an ``h1`` or the page title that is followed by the most prose."""
    title, parts = root.block.title, list(root.walk())
    h1_runs = {part.opening() for part in parts if part.block.tag == "h1"}
    best, best_score, following_weight = None, 0, 0
    for run in (part for part in reversed(parts) if part.block.text):
        text = run.block.text
        is_long_enough = 3 * run.chars > len(title)
        in_title = text in title if is_long_enough else title.startswith(text)
        if (run in h1_runs or in_title and is_long_enough) and not run.template_chars:
            match_score = (run in h1_runs) + (
                2 * run.chars / len(title) if in_title else 0
            )
            if (score := match_score * (1 + following_weight)) >= best_score:
                best, best_score = run, score
            following_weight = 0
        else:
            following_weight = run.weight + following_weight / 2
    return best


def _get_boilerplate_names(part: Part) -> frozenset[str]:
    return _BOILERPLATE_NAMES.intersection((part.block.tag, *part.block.names))


def _find_layout_frames(root: Part) -> Iterator[Part]:
    """Yield parts that have boilerplate names but wrap the main content as well as boilerplate."""
    stack = list(root.parts)
    while stack:
        part = stack.pop()
        if part.has_headline or 2 * part.weight > root.weight:
            names = _get_boilerplate_names(part)
            tokens = (part.block.tag, *part.block.names)
            if names and names <= _FRAMED_NAMES and not _FRAME_WORDS.isdisjoint(tokens):
                descendants = (node for node in part.walk() if node is not part)
                wraps_page = part.chars == root.chars and _has_article_content(part)
                if (
                    wraps_page
                    or part.has_article
                    or any(map(_get_boilerplate_names, descendants))
                ):
                    yield part
            stack += part.parts


def _has_article_content(frame: Part) -> bool:
    """Return whether a page-level frame contains more than a form's title and labels."""
    parents = (
        node
        for node in frame.walk()
        if node.block.tag not in HEADING_TAGS and not node.block.has_field
    )
    texts = [
        part.block.text
        for parent in parents
        for part in parent.parts
        if part.block.text
    ]
    if frame.has_headline or frame.has_field:
        return frame.has_headline and bool(texts)
    has_layout = any(part.block.tag not in PROSE_TAGS for part in frame.parts)
    return has_layout or any(text.endswith(_SENTENCE_ENDS) for text in texts)


def _drop_boilerplate(root: Part, frames: set[Part]) -> None:
    stack, containers = [(root, False, False)], []
    while stack:
        container, in_main, has_title = stack.pop()
        in_main |= container.block.tag in ("article", "main")
        has_title |= any(
            part.has_headline and part.chars == part.opening().chars
            for part in container.parts
        )
        container.parts = [
            part
            for part in container.parts
            if part in frames
            or not _is_boilerplate(part, container, in_main)
            or (in_main or has_title)
            and _is_boilerplate_false_positive(part)
        ]
        stack += [(part, in_main, has_title) for part in container.parts if part.parts]
        containers.append(container)
    for container in reversed(containers):
        container.parts = [part for part in container.parts if part.chars]
        _aggregate_stats(container)


def _is_boilerplate(part: Part, parent: Part, in_main: bool) -> bool:
    """Return whether a part's tag, name or caption marks it as boilerplate.

    Containing the headline overrides a name such as ``entry-header``, except in a masthead.
    """
    tag = part.block.tag
    if tag in _BOILERPLATE_TAGS:
        return True
    if part.has_headline:
        is_masthead = parent.block.tag == "body" or 2 * part.own_chars < part.chars
        return (
            bool(_get_boilerplate_names(part))
            and is_masthead
            and not (in_main or part.has_article)
        )
    if _get_boilerplate_names(part):
        return True
    return tag not in PROSE_TAGS and _is_captioned_advert(part)


def _is_captioned_advert(container: Part) -> bool:
    """Return whether a container is an advert caption followed by at most one paragraph.

    Multiple paragraphs indicate real content that only starts with an advert.
    """
    caption, *rest = container.parts
    if caption.opening().block.text.lower() not in _ADVERT_CAPTIONS:
        return False
    paragraphs = [
        part
        for part in rest
        if not part.is_all_links and part.block.tag not in HEADING_TAGS
    ]
    return caption.chars == caption.opening().chars and len(paragraphs) < 2


def _is_boilerplate_false_positive(part: Part) -> bool:
    """Return whether a part with a boilerplate name is an article heading, table row or section."""
    block = part.block
    names = _get_boilerplate_names(part)
    if not names or block.tag in _BOILERPLATE_TAGS | {"form"} or part.has_field:
        return False
    has_heading = part.parts[0].block.tag in HEADING_TAGS
    if block.tag in HEADING_TAGS or block.tag == "header":
        return block.tag in HEADING_TAGS or has_heading and part.in_article
    if block.tag in _TABLE_PARTS:
        is_data = all(
            node.block.tag in _TABLE_PARTS | {"p", TEXT_TAG} for node in part.walk()
        )
        return is_data and names.isdisjoint(_ADVERT_NAMES)
    has_class = "." in block.label
    if block.tag in PROSE_TAGS or block.tag == "table":
        return not has_class and names <= _TOPIC_NAMES

    is_section = "section" in (block.tag, *block.names) or has_heading and not has_class
    # An anchor generated from the heading, such as ``comments-on-style``, describes the topic.
    heading_words = set(re.findall("[a-z]+", part.opening().block.text.lower()))
    is_anchor = (
        has_heading
        and heading_words <= set(block.names)
        and len(heading_words - names) > 1
    )
    body = part.parts[has_heading:]
    prose_chars = sum(
        child.chars - child.link_chars
        for child in body
        if child.block.tag in _SECTION_CONTENT
    )
    is_prose = 2 * prose_chars > sum(child.chars for child in body)
    return is_section and is_prose and (is_anchor or names <= _TOPIC_NAMES)
