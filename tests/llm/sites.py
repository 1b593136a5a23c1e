"""Synthetic websites for tests, each with its own layout and known article text."""

import random
from itertools import product

NAMING_SCHEMES = ("semantic", "named", "scrambled", "bare")

_WORDS = [
    "".join(parts) for parts in product("bdklmnrst", "aeiou", ("", "n", "ra", "lis"))
]
_TRAITS = """logo_h1 table page_form frame sidebar_first title_box body_box sections advert related
inner_comments plain_title""".split()
_SEMANTIC_TAGS = {
    "masthead": "header",
    "entry-header": "header",
    "chapter": "section",
    "menu": "nav",
    "content": "main",
    "story": "article",
    "sidebar": "aside",
    "footer": "footer",
    "comments": "section",
    "comment": "article",
}


class Site:
    """A site with a random layout. ``naming_scheme`` sets how descriptive tags and classes are."""

    def __init__(self, seed, naming_scheme):
        self._draw = rng = random.Random(f"{seed} {naming_scheme}")
        self._seed, self._naming = seed, naming_scheme
        self.title_tag = rng.choice(["h1", "h1", "h2", "div"])
        self.paragraph_tag = rng.choice(["p", "p", "p", "div", "br"])
        self.traits = {trait for trait in _TRAITS if rng.random() < 0.3}
        self._frame = rng.choice(["layout has-sidebar", "content-sidebar-wrap"])
        self._name, self._notice, self._legal = (
            self._text(2, 3),
            self._text(20, 40),
            self._text(),
        )
        self._menu = self._links(6)

    def page(self):
        """Generate a new page and return its HTML and expected article lines."""
        wrap = self._box
        has_trait = self.traits.__contains__
        article, lines = self._story()
        comments = wrap(
            "comments", "".join(self._remark() for _ in range(self._draw.randrange(6)))
        )
        inner_comments, outer_comments = (
            (comments, "") if has_trait("inner_comments") else ("", comments)
        )
        content = wrap("story", article + inner_comments) + outer_comments
        sidebar = f"<h3>More</h3><p>{self._text(10, 30)}</p>{self._links(self._draw.randint(3, 7))}"
        columns = [wrap("content", content), wrap("sidebar", sidebar)]
        columns = columns[::-1] if has_trait("sidebar_first") else columns
        main_html = "".join(columns)
        if has_trait("table"):
            main_html = f"<table><tr><td>{'</td><td>'.join(columns)}</td></tr></table>"
        logo = (
            f"<h1>{self._name}</h1>"
            if has_trait("logo_h1")
            else f"<a href=/>{self._name}</a>"
        )
        page = (
            wrap("cookie-notice", f"<p>{self._notice}</p><button>OK</button>")
            + wrap("masthead", logo + wrap("menu", self._menu))
            + (wrap(self._frame, main_html) if has_trait("frame") else main_html)
            + wrap("footer", f"<p>{self._legal}</p>{self._menu}")
        )
        page = f"<form method=post>{page}</form>" if has_trait("page_form") else page
        title = self._name if has_trait("plain_title") else f"{lines[0]} | {self._name}"
        return f"<title>{title}</title><body>{page}</body>", lines

    def _story(self):
        wrap = self._box
        has_trait = self.traits.__contains__
        title, (body, lines) = self._text(3, 9), self._body()
        for _ in range(self._draw.randrange(4) * has_trait("sections")):
            heading, (section_html, section_lines) = self._text(2, 6), self._body()
            body += wrap("chapter", f"<h2>{heading}</h2>{section_html}")
            lines += [heading, *section_lines]
        title_html = f"<{self.title_tag}>{title}</{self.title_tag}>"
        article = (
            wrap("entry-header", title_html) if has_trait("title_box") else title_html
        )
        article += wrap("text", body) if has_trait("body_box") else body
        article += wrap("related", f"<h3>Read next</h3>{self._links(3)}") * has_trait(
            "related"
        )
        return article, [title, *lines]

    def _body(self):
        rng = self._draw
        tag = self.paragraph_tag
        markup = ""
        lines = []
        for index in range(rng.randint(1, 10)):
            if index and rng.random() < 1 / 3:
                block_tag = rng.choice(["h3", "ul", "blockquote", "table"])
                child_tag = {"ul": "li", "table": "td", "blockquote": "p", "h3": "b"}[
                    block_tag
                ]
                texts = [
                    self._text(2, 9)
                    for _ in range(3 if child_tag in ("li", "td") else 1)
                ]
                markup += f"<{block_tag}>{''.join(f'<{child_tag}>{t}</{child_tag}>' for t in texts)}</{block_tag}>"
                lines += texts
            prefix = self._text()
            link_text = self._text(1, 3)
            suffix = self._text()
            text = f"{prefix} <a href=/x>{link_text}</a>\n {suffix}"
            markup += f"{text}<br><br>" if tag == "br" else f"<{tag}>{text}</{tag}>"
            lines.append(f"{prefix} {link_text} {suffix}")
            if "advert" in self.traits and index == 1:
                ad_html = f"<p>Advertisement</p><a href=/buy>{self._text(4, 9)}</a>"
                markup += self._box("advert", ad_html)
        return markup, lines

    def _remark(self):
        author = self._box("author", f"<a href=/u>{self._text(1, 2)}</a> wrote:")
        return self._box("comment", f"{author}<p>{self._text(5, 70)}</p>")

    def _box(self, role, inner_html):
        if self._naming == "bare":
            return f"<div>{inner_html}</div>"
        if self._naming == "scrambled":
            role = f"c{random.Random(f'{self._seed} {role}').randrange(10**6)}"
        tag = _SEMANTIC_TAGS.get(role, "div") if self._naming == "semantic" else "div"
        return f'<{tag} class="{role}">{inner_html}</{tag}>'

    def _links(self, n):
        return f"<ul>{''.join(f'<li><a href=/{i}>{self._text(1, 5)}</a>' for i in range(n))}</ul>"

    def _text(self, min_words=5, max_words=35):
        return " ".join(
            self._draw.choices(_WORDS, k=self._draw.randint(min_words, max_words))
        )
