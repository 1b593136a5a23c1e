"""Tests for wrapper inference and main text extraction, using synthetic pages."""

import html
import random
import re
from collections import Counter
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casetally.llm import html_extraction, queries, wrappers
from casetally.llm.html_blocks import parse_blocks
from casetally.llm.main_text import extract_main_text
from tests.llm.sites import NAMING_SCHEMES, Site
from tests.llm.support import collect_by_id

SCHEMA = "page_id long, url string, html string"
TOKENS = ["<p>a", "<h2>b</h2>", "<div>", "</div>", "<li>", "c"]


def infer_wrapper(pages):
    return reduce(
        wrappers.generalise,
        (wrappers.wrapper_from_page(parse_blocks(page)) for page in pages),
    )


def extract_single_page(page):
    return extract_main_text(parse_blocks(page), infer_wrapper([page]))


def make_article(n):
    return [
        f"Title {n}",
        *(f"Paragraph {i} of story {n} says a few things." for i in range(2 + n % 5)),
    ]


def make_page_without_hints(n):
    """Build a page with no tag or class hints, so extraction needs other pages from the host."""
    title, *paragraphs = make_article(n)
    comments = "".join(
        f"<div class=q><p>Reader {i} disagrees with {n}.</div>" for i in range(n % 4)
    )
    return (
        "<div><a href=/>Home</a> <a href=/b>More</a></div>"
        f"<div><h1>{title}</h1><p>{'<p>'.join(paragraphs)}<p>Tell all your friends about us."
        f"<ul><li><a href=/x>Story {n + 1}</a><li><a href=/y>Story {n + 2}</a></ul></div>"
        f"<div>{comments}</div><div><p>{'All rights are reserved. ' * 30}</p></div>"
    )


def test_mismatches_generalise_to_repeats_optionals_and_text_slots():
    pages = ["<h1>A</h1><p>1", "<h1>B</h1><h2>x</h2><p>2<p>3", "<h1>C</h1><p>4<p>5<p>6"]
    assert infer_wrapper(pages).pattern() == "body[h1[#text] h2[#text]? (p[#text])+]"
    list_pages = ["<dl><dt>a<dd>b</dl>", "<dl><dt>c<dd>d<dt>e<dd>f</dl>"]
    assert infer_wrapper(list_pages).pattern() == "body[dl[(dt[#text] dd[#text])+]]"


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(TOKENS)), min_size=1))
def test_wrapper_matches_all_training_pages(page_tokens):
    pages = ["".join(tokens) for tokens in page_tokens]
    partial_wrappers = [
        infer_wrapper(half) for half in (pages[::2], pages[1::2]) if half
    ]
    wrapper = wrappers.loads(
        wrappers.dumps(reduce(wrappers.generalise, partial_wrappers))
    )
    term_ids = set(map(id, wrapper.walk()))

    def matches(block, term):
        child_matches = wrappers.match_children(block, term)
        return id(term) in term_ids and all(
            matches(child, member) for child, member, _ in child_matches
        )

    assert all(matches(parse_blocks(page), wrapper) for page in pages)


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "just <b>te</b>xt &amp;lt; 1 < 2&nbsp;\n &#x41;&#0066;",
            "just text &lt; 1 < 2 AB",
        ),
        (
            "<p title='a>b'>x<!-- <p>no --><script>'</p>'</script>y<br>z<p hidden>no</p>",
            "xy\nz",
        ),
        ("<p>a <button><div>no</div></button>b <svg/>c<style>never closed", "a b c"),
        ("<div>" * 5_000 + "deep", "deep"),
        ("&#" + "9" * 5_000 + ";" + "<a " * 100_000, "�"),
        (
            "<header><h1>Site</h1></header><div class=with-sidebar><main><article>"
            "<header><h1>T</h1></header><p>Body</p><div class=ad-box>Buy</div><form>Mail</form>"
            "<table><tr><td>1<td>2</table><section id=comments><p>First!</section>"
            "</article></main><aside>S</aside></div>",
            "T\nBody\n1\n2",
        ),
    ],
    ids=["references", "markup", "controls", "deep", "hostile", "furniture"],
)
def test_extracts_text_from_single_page(page, text):
    assert extract_single_page(page) == text


@pytest.mark.parametrize(
    "frame",
    ["form", "div class='layout has-sidebar'", "div class=content-sidebar-wrap"],
)
def test_keeps_article_in_container_named_like_boilerplate(frame):
    page = f"<{frame}><div><h2>T</h2><p>The body.</div><div class=sidebar>More</div>"
    assert extract_single_page(page) == "T\nThe body."


def test_boilerplate_only_page_yields_empty_text():
    sidebar = "<div class=sidebar><p>All about this site.<div class=ad>Buy</div></div>"
    assert (
        extract_single_page(
            f"<header><h1>Site</h1></header>{sidebar}<footer>Legal</footer>"
        )
        == ""
    )
    assert extract_single_page("<form><p>Name<p>Password</form>") == ""


def test_page_title_distinguishes_headline_from_logo():
    article = "<div><div>A long headline</div><div><p>One thing.<p>Another.</div></div>"
    page = f"<title>A long headline | Site</title><div><h1>Site</h1></div>{article}<div>Legal</div>"
    assert extract_single_page(page) == "A long headline\nOne thing.\nAnother."


@pytest.mark.parametrize("naming", NAMING_SCHEMES)
@pytest.mark.parametrize("n_pages", [1, 3, 12])
def test_mean_f1_across_layouts(naming, n_pages):
    f1_scores = []
    for seed in range(2_000, 2_060):
        site = Site(seed, naming)
        pages = [site.page() for _ in range(n_pages)]
        wrapper = infer_wrapper(page for page, _ in pages)
        for page, lines in pages:
            actual = Counter(extract_main_text(parse_blocks(page), wrapper).split())
            expected = Counter(" ".join(lines).split())
            f1_scores.append(
                2 * (actual & expected).total() / (actual.total() + expected.total())
            )
    assert sum(f1_scores) / len(f1_scores) >= 0.97


def test_duplicate_articles_are_not_treated_as_template():
    pages = [
        f"<div class=ad>{n}</div><article><h1>T</h1><p>Body</article>" for n in range(9)
    ]
    assert extract_main_text(parse_blocks(pages[0]), infer_wrapper(pages)) == "T\nBody"


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_host_wrapper_extracts_articles_without_markup_hints(
    spark, monkeypatch, as_if_large, broadcast_bytes
):
    monkeypatch.setattr(html_extraction, "_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (n, f"https://{'aA'[n % 2]}.example:80/{n}", make_page_without_hints(n))
        for n in range(40)
    ]
    rows += [
        rows[0],
        (40, None, "<p>x"),
        (41, "http://a.example", None),
        (42, "?", "<p>y" * 50_000),
    ]
    pages = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS text", "2 AS host"
    )
    actual = html_extraction.extract_text(
        pages, html_extraction.learn_wrappers(pages)
    ).collect()
    expected = {n: "\n".join(make_article(n)) for n in range(40)}
    expected |= {40: "x", 41: "", 42: "\n".join("y" * 50_000)}
    assert (
        len(actual) == len(rows)
        and {row.page_id: row.text for row in actual} == expected
    )
    assert extract_single_page(make_page_without_hints(3)) != expected[3]


def run_extraction(spark, pages, n_partitions):
    rows = [(n, f"https://a.example/{n}", page) for n, page in enumerate(pages)]
    pages = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, n_partitions), SCHEMA
    )
    extracted = html_extraction.extract_text(
        pages, html_extraction.learn_wrappers(pages)
    )
    return [row.text.split("\n") for row in sorted(extracted.collect())]


@pytest.mark.parametrize("partitions", [1, 6])
@pytest.mark.parametrize(
    "n_paragraphs, n_notices", [(1_200, 1), (400, 300), (1_200, 300)]
)
def test_removes_template_from_large_pages_regardless_of_partitioning(
    spark, partitions, n_paragraphs, n_notices
):
    notices = "".join(f"<p>Notice {i}." for i in range(n_notices))
    articles = [
        [
            f"Title {n}",
            *(f"Paragraph {i} of story {n}." for i in range(n_paragraphs + n)),
        ]
        for n in range(6)
    ]
    pages = [
        f"<div><h1>{title}</h1><p>{'<p>'.join(body)}{notices}"
        for title, *body in articles
    ]
    assert run_extraction(spark, pages, partitions) == articles


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_each_host_uses_its_own_wrapper(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(html_extraction, "_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (
            n,
            f"https://h{n % 7}.example/{n}",
            make_page_without_hints(n).replace("about us", f"of {n % 7}"),
        )
        for n in range(70)
    ]
    pages = spark.createDataFrame(rows, SCHEMA)
    host_wrappers = html_extraction.learn_wrappers(pages.filter("page_id % 7 <> 3"))
    actual = {
        n: text
        for n, _, text in html_extraction.extract_text(pages, host_wrappers).collect()
    }
    assert actual == {
        n: extract_single_page(page) if n % 7 == 3 else "\n".join(make_article(n))
        for n, _, page in rows
    }


@pytest.mark.parametrize("n_with_notice", [7, 8])
def test_page_counts_are_exact_across_groups(spark, n_with_notice):
    articles = [make_article(n) for n in range(10)]
    page_lines = [
        lines + ["Tell a friend."] * (n < n_with_notice)
        for n, lines in enumerate(articles)
    ]
    pages = [
        f"<div><h1>{title}</h1><p>{'<p>'.join(body)}" for title, *body in page_lines
    ]
    assert run_extraction(spark, pages, 1) == (
        articles if n_with_notice == 8 else page_lines
    )


@pytest.mark.parametrize("box", ["article", "div"])
@pytest.mark.parametrize("n_pages", [1, 2, 3, 4, 40])
def test_keeps_shared_headings_regardless_of_page_count(box, n_pages):
    def make_recipe(n):
        return [
            f"Cake {n}",
            "Ingredients",
            f"Take {n} large eggs.",
            "Method",
            f"Bake {n} times.",
        ]

    markup = (
        "<nav>Home</nav><{0}><h1>{1}</h1><h2>{2}</h2><p>{3}<h2>{4}</h2><p>{5}</{0}>"
    )
    pages = [markup.format(box, *make_recipe(n)) for n in range(n_pages)]
    assert extract_main_text(parse_blocks(pages[0]), infer_wrapper(pages)) == "\n".join(
        make_recipe(0)
    )


@pytest.mark.parametrize("length", [1, 290, 310, 5_000])
def test_extraction_is_independent_of_text_title_and_class_length(length):
    text = "x" * length
    assert (
        extract_single_page(f"<form><div><h1>T</h1><p>{text}</p></div></form>")
        == f"T\n{text}"
    )
    assert (
        extract_single_page(f"<form><h1>Sign in</h1><p>{text} <input name=user></form>")
        == ""
    )
    article = f"<div><div>{text}</div><div><p>{text} one.<p>{text} two.</div></div>"
    titled_page = f"<title>{text}</title><div><h1>Site</h1></div>{article}"
    assert extract_single_page(titled_page) == f"{text}\n{text} one.\n{text} two."
    assert parse_blocks(f"<div class={text}y>").children[0].label == f"div.{text}y"


@pytest.mark.parametrize("n_pages", [1, 5])
@pytest.mark.parametrize(
    "markup, kept",
    [
        (
            "<section id=discussion><h2>Discussion</h2><p>So.</section>",
            "Discussion|So.",
        ),
        (
            "<div id=related-work><h2>Earlier work</h2><p>Much.</div>",
            "Earlier work|Much.",
        ),
        (
            "<section id=ads-and-you><h2>Ads and you</h2><p>Hm.</section>",
            "Ads and you|Hm.",
        ),
        ("<h2 id=binary-search>Binary search</h2><p>Halve.", "Binary search|Halve."),
        (
            "<table><tr class=header><th>A<th>B<tr><td><a href=/>1</a><td>2</table>",
            "A|B|1|2",
        ),
        (
            "<p>See <a href=/r>the whole long report of it</a>.",
            "See the whole long report of it.",
        ),
        (
            "<div><b>Safe?</b><p>Yes, very.</div>" * 2,
            "Safe?|Yes, very.|Safe?|Yes, very.",
        ),
        ("<div><b>Tip</b><p>Stir well.</div>" * 2, "Tip|Stir well.|Tip|Stir well."),
        (
            "<div>" + "<div><b>Why?</b><p>Because.</div>" * 2,
            "Why?|Because.|Why?|Because.",
        ),
        (
            "<p hidden>No<p>Yes<ul><li hidden><b>No<li>Also</ul><p>A<i hidden>No<p>B",
            "Yes|Also|A|B",
        ),
        ("<section id=comments><h2>Comments</h2><p>First!</section>", ""),
        (
            "<section id=discussion><h2>Talk</h2><div><b>Al</b><p>Wrong.</div></section>",
            "",
        ),
        ("<div><a href=/al>Al</a> wrote:<p>I do not think so at all.</div>", ""),
        (
            "<div class=related><h3>More</h3><p>Another story</div><p class=notice>Cookies!",
            "",
        ),
        (
            "<p><a href=/>Back</a> | <a href=/n>Next</a><ul><li><a href=/t>Top</a></ul>",
            "",
        ),
        ("<div><p>Advertisement<p>Buy it now.</div>", ""),
    ],
)
def test_removes_only_boilerplate_from_article(markup, kept, n_pages):
    articles = [make_article(n) for n in range(n_pages)]
    pages = [
        f"<article><h1>{title}</h1><p>{'<p>'.join(body)}{markup}"
        for title, *body in articles
    ]
    actual = extract_main_text(parse_blocks(pages[0]), infer_wrapper(pages))
    assert actual.split("\n") == [*articles[0], *filter(None, kept.split("|"))]


def test_wrappers_are_independent_of_partitioning(spark):
    rng = random.Random(7)
    rows = [(n, f"//h{n % 40}", "".join(rng.choices(TOKENS, k=12))) for n in range(400)]
    pages = spark.createDataFrame(rows + rows[:50], SCHEMA)
    results = list(
        map(html_extraction.learn_wrappers, (pages.coalesce(1), pages.repartition(7)))
    )
    assert collect_by_id(results[0]) == collect_by_id(results[1])
    assert sum(wrappers.loads(row.wrapper).count for row in results[0].collect()) == 450


def test_wrapper_size_is_bounded_with_generated_class_names(spark):
    rows = [
        (
            n,
            f"//{n_pages}.example",
            make_page_without_hints(n).replace("<div><h1>", f"<div class=c{n}x><h1>"),
        )
        for n_pages in (200, 2_000)
        for n in range(n_pages)
    ]
    pages = spark.createDataFrame(rows, SCHEMA)
    host_wrappers = html_extraction.learn_wrappers(pages)
    assert all(
        len(list(wrappers.loads(row.wrapper).walk())) < 40
        for row in host_wrappers.collect()
    )
    actual = html_extraction.extract_text(pages, host_wrappers).collect()
    assert all(text == "\n".join(make_article(n)) for n, _, text in actual)


def make_deeply_nested_page(n, opening_tags):
    title, *paragraphs = make_article(n)
    return (
        f"{opening_tags}<nav>Menu {n}</nav><article><h1>{title}</h1><p>{'<p>'.join(paragraphs)}"
        f"</article><aside>Tip {n}</aside><div class=comments>No {n}</div><footer>End {n}</footer>"
    )


@pytest.mark.parametrize("depth", [79, 5_000])
@pytest.mark.parametrize(
    "box", ["<div>", "<section class=row>", "<table><tr><td>", "<main>"]
)
def test_removes_boilerplate_at_any_depth(box, depth):
    assert extract_single_page(make_deeply_nested_page(1, box * depth)) == "\n".join(
        make_article(1)
    )


def test_excludes_hidden_text_at_any_depth():
    hidden = f"<div hidden>{'<div>' * 100}{'</div>' * 100}no</div>"
    assert extract_single_page(f"<article><p>a</p>{hidden}<p>b</article>") == "a\nb"


def test_learns_wrapper_from_deeply_nested_pages(spark):
    pages = [make_deeply_nested_page(n, "<div>" * 5_000) for n in range(4)]
    assert run_extraction(spark, pages, 2) == [make_article(n) for n in range(4)]


def test_removes_unlabelled_comments_inside_article_container():
    def make_page(n):
        title, *paragraphs = make_article(n)
        comments = "".join(
            f"<div><b>User {i}</b><p>{f'No {n}. ' * 90}</div>" for i in range(n)
        )
        return f"<div><h1>{title}</h1><p>{'<p>'.join(paragraphs)}<div>{comments}</div></div>"

    wrapper = infer_wrapper(map(make_page, range(5)))
    assert all(
        extract_main_text(parse_blocks(make_page(n)), wrapper)
        == "\n".join(make_article(n))
        for n in range(5)
    )


def test_empty_input(spark):
    pages = spark.createDataFrame([], SCHEMA)
    assert (
        html_extraction.extract_text(
            pages, html_extraction.learn_wrappers(pages)
        ).count()
        == 0
    )


def test_page_texts_query_matches_reference(spark, sample_dir):
    rows = collect_by_id(queries.page_texts(spark, sample_dir))
    for page_id, url, page in spark.read.parquet(
        f"{sample_dir}/pages.parquet"
    ).collect():
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        assert tuple(rows[page_id]) == (page_id, url, text, len(text))
