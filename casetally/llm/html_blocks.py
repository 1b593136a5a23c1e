"""Parse HTML into a tree of block elements and text nodes.

Accepts any string and runs in linear time. Missing end tags are inferred and unmatched ones are
ignored.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {
    TEXT_TAG,
    *"p pre blockquote ul ol li dl dt dd figure figcaption".split(),
}

_LAYOUT_TAGS = (
    "div section article main center table thead tbody tfoot tr td th caption hgroup"
)
_PANEL_TAGS = (
    "nav aside header footer form dialog menu address details summary fieldset"
)
_BLOCK_TAGS = PROSE_TAGS | {*_LAYOUT_TAGS.split(), *_PANEL_TAGS.split()}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "button select svg template noscript iframe object video audio canvas".split()
)
_FORM_FIELD_TAGS = ("input", "select")
# Open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"tr", "td", "th"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    **dict.fromkeys((*HEADING_TAGS, "p"), HEADING_TAGS),
}

_TOKEN = re.compile(
    r"""(?P<text>[^<]++|<(?![a-z!?/]))
      | <!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea)(?=[\s/>]).*?(?:</(?P=raw)[^>]*+>?|\Z)
      | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[^>]*+>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_WORD_CHARACTER = re.compile(r"\w")
_NUMERIC_SUFFIX = re.compile(r"[-_]\d+")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as ``has-sidebar`` or ``tag-cookies`` do not describe the element's role.
_QUALIFIER = re.compile(r"(?<!\S)(?:has|with|without|no|category|tag)[-_]\S*+")
_TITLE = re.compile(r"<title[^<>]*+>([^<]*+)", re.IGNORECASE)


@dataclass(slots=True)
class Block:
    """An element with ``children``, or a ``text`` node whose tag is :data:`TEXT_TAG`."""

    tag: str
    label: str  # key for aligning pages: the tag plus the first class, the id or the first child
    names: tuple[str, ...] = ()  # tokens from the class, id and role attributes
    children: list["Block"] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0
    n_links: int = 0
    is_all_links: bool = False  # whether every word of the text is inside a link
    has_field: bool = False  # whether the block directly contains a form field
    title: str = ""  # page title, set only on the root block


def parse_blocks(html: str) -> Block:
    """Parse a page into a block tree and return the root. Nesting depth is unlimited."""
    builder = _BlockTreeBuilder()
    for text, _, slash, tag, raw_attrs in _TOKEN.findall(html):
        if text:
            builder.add_text(text)
        elif slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), raw_attrs)
    builder.end_run()
    if title := _TITLE.search(html):
        builder.open[0].title = " ".join(_decode_entities(title[1]).split())
    return builder.open[0]


class _BlockTreeBuilder:
    def __init__(self):
        self.open = [Block("body", "body")]
        self._unseen: list[str] = (
            []
        )  # stack of open tags, starting at the outermost hidden element
        self._unseen_boxes: list[str] = []  # the non-inline tags in _unseen
        # Tag counts for the open and hidden stacks, so an unmatched end tag needs no stack scan.
        self._open_tags: dict[str, int] = defaultdict(int)
        self._unseen_tags: dict[str, int] = defaultdict(int)
        self._run: list[str] = []
        self._link_chars = self._n_links = 0
        self._in_link = self._link_is_new = self._has_own_word = False

    def add_text(self, text: str) -> None:
        if not self._unseen:
            self._run.append(_decode_entities(text))
            if self._in_link and (link_text := self._run[-1].strip()):
                self._n_links += self._link_is_new or not self._link_chars
                self._link_chars, self._link_is_new = (
                    self._link_chars + len(link_text),
                    False,
                )
            elif not self._has_own_word:
                self._has_own_word = bool(_WORD_CHARACTER.search(self._run[-1]))

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in _FORM_FIELD_TAGS and "hidden" not in raw_attrs:
            self.open[-1].has_field = True
        if (
            tag in _VOID_TAGS
            or raw_attrs.endswith("/")
            and tag not in _BLOCK_TAGS
            and tag != "a"
        ):
            if tag in ("br", "hr") and not self._unseen:
                self.end_run()
            return
        is_block = tag in _BLOCK_TAGS
        attrs = (
            _parse_attributes(raw_attrs)
            if is_block or "hidden" in raw_attrs or "none" in raw_attrs
            else {}
        )
        is_hidden = "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", ""))
        while is_block and self._unseen and _ends(tag, self._innermost_box()):
            self._close_unseen()
        if self._unseen or is_hidden or tag in _IGNORED_TAGS:
            self._unseen.append(tag)
            self._unseen_tags[tag] += 1
            if is_block or tag in _IGNORED_TAGS:
                self._unseen_boxes.append(tag)
        elif is_block:
            self._start_block(tag, attrs)
        elif tag == "a":
            self._in_link = self._link_is_new = "href" in raw_attrs.lower()

    def end(self, tag: str) -> None:
        if self._unseen_tags.get(tag):
            while self._close_unseen() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self.end_run()
            if self._open_tags[tag]:
                while self._close() != tag:
                    pass
                self._unseen, self._unseen_boxes, self._in_link = [], [], False
                self._unseen_tags.clear()

    def end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                node = Block(
                    TEXT_TAG,
                    TEXT_TAG,
                    text=text,
                    link_chars=min(self._link_chars, len(text)),
                )
                node.n_links = self._n_links
                node.is_all_links = node.link_chars > 0 and not self._has_own_word
                self._add(node)
            self._run, self._link_chars, self._n_links, self._has_own_word = (
                [],
                0,
                0,
                False,
            )

    def _start_block(self, tag: str, attrs: dict[str, str]) -> None:
        self.end_run()
        while _ends(tag, self.open[-1].tag):
            self._close()
        block = Block(tag, tag)
        if identifiers := " ".join(
            attrs.get(key, "") for key in ("class", "id", "role")
        ).split():
            words = _NAME_WORD.findall(_QUALIFIER.sub("", " ".join(identifiers)))
            block.names = tuple(word.lower() for word in words)
            if attrs.get("class"):
                block.label = f"{tag}.{_NUMERIC_SUFFIX.sub('', identifiers[0])}"
            elif tag not in PROSE_TAGS:
                block.label = "#".join([tag, *_NAME_WORD.findall(identifiers[0])])
        self._add(block)
        self.open.append(block)
        self._open_tags[tag] += 1

    def _close(self) -> str:
        """Close the innermost open block and return its tag."""
        tag = self.open.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _close_unseen(self) -> str:
        """Close the innermost hidden element and return its tag."""
        tag = self._unseen.pop()
        self._unseen_tags[tag] -= 1
        if tag in _BLOCK_TAGS or tag in _IGNORED_TAGS:
            self._unseen_boxes.pop()
        return tag

    def _innermost_box(self) -> str:
        return self._unseen_boxes[-1] if self._unseen_boxes else self.open[-1].tag

    def _add(self, block: Block) -> None:
        parent = self.open[-1]
        if parent.label == "div":
            parent.label += f">{block.tag}"
        parent.children.append(block)


def _ends(start_tag: str, open_tag: str) -> bool:
    return open_tag == "p" or open_tag in _IMPLIED_END_TAGS.get(start_tag, ())


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs)
    }


def _decode_entities(text: str) -> str:
    """Decode HTML character references.

    Numeric references too long for Python to parse are outside Unicode, so they become U+FFFD.
    """
    if "&#" in text:
        text = re.sub(
            r"&#0*+([1-9]\d{0,7})?+\d*+(?<=\d)", lambda m: f"&#{m[1] or 0}", text
        )
    return unescape(text)
