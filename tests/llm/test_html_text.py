import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastemill.llm.html_text import extract_main_text, find_templates
from tastemill.llm.kernels.article import extract_article_text
from tastemill.llm.kernels.outline import Outline
from tests.helpers import make_df, collect_dict
from tests.llm.samples import generate_text, add_conflicting_columns

# Synthetic page template with no semantic markup to identify the article.
PLAIN_PAGE_TEMPLATE = """
<html><body><div class="a1"><div>Welcome to our site</div><div>{legal}</div></div>
<div class="b2"><h1>{title}</h1>
  <div class="c3"><p>{first}</p><div class="d4">Offer number {offer}</div><p>{second}</p>
  <p>Tell your friends about us.</p></div>
  <div class="e5"><div class="f6"><p>{reply}</p></div></div>
</div><div class="g7">All rights reserved</div>
"""
FRAGMENTS = [
    *"<p> </p> <div> </div> <li> <td> <nav> <article> <h1> <br> </span> <script>".split(),
    *(
        "<span hidden>",
        "<a href=x>",
        "<!--",
        "-->",
        "<![",
        "<",
        "&",
        "&#x110000;",
        "text",
        " ",
    ),
]


def extract(spark, pages):
    pages_df = add_conflicting_columns(
        make_df(spark, pages, "page_id long, url string, html string")
    )
    return extract_main_text(pages_df).select("page_id", "text")


def make_plain_page(page_id, second_paragraph=None):
    content = {
        "title": generate_text(page_id, 5),
        "first": generate_text(100 + page_id, 30),
    }
    content["second"] = second_paragraph or generate_text(200 + page_id, 30)
    boilerplate = {
        "legal": generate_text(-1, 300),
        "offer": page_id % 3,
        "reply": generate_text(300 + page_id, 12),
    }
    return PLAIN_PAGE_TEMPLATE.format(**content, **boilerplate), "\n".join(
        content.values()
    )


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>One&nbsp;&amp;\n  <b>t</b>wo &#x41;<p>a<br>b<br> <br>c",
            "One & two A\na b\nc",
        ),
        (
            '<title>T</title><script>s="</p>"</script><style>p{}</style><!-- c -->Text',
            "Text",
        ),
        ("<ul><li>one<li>two<ol><li>three</ol></ul>", "one\ntwo\nthree"),
        (
            "<header>Site</header><nav>Menu</nav><article><header><h1>Title</h1></header>"
            '<p>Body <a href="/">link</a><div class="ad-slot">Buy</div><aside>More</aside>'
            '<p hidden>No</p><form>Sign up</form><p><a href="/">All link</a></p>'
            "<table><tr><td>1<td>2</table></article>"
            '<div id="userComments"><article><p>A much longer comment</article></div><footer>End',
            "Title\nBody link\nAll link\n1\n2",
        ),
        (
            '<form><div class="has-sidebar"><h1>Title</h1><p>Body</p></div></form>',
            "Title\nBody",
        ),
        (
            '<div><a href="/">Home</a> <a href="/x">News</a></div><div><p>A</p><p>B</div>',
            "A\nB",
        ),
        (
            "<h1>Title</h1><p>Hint</p><article><p>The body</p></article>",
            "Title\nThe body",
        ),
        (
            '<div class="post-header"><h1>Title</h1></div><div><p>The body</div>',
            "Title\nThe body",
        ),
        ("<div><button><div>Left open</div></div><p>Body", "Body"),
        ('<div class="with-sidebar"><p>A</p><p>B</p></div>', "A\nB"),
        (
            "<main><div class=a><p>The first part</div><div class=b><p>B</main>",
            "The first part\nB",
        ),
        (
            "<table><tr><td><p>Main</p><p>column</p><td><p>Side</p><p>bar</table>",
            "Main\ncolumn",
        ),
        (
            "<p>Hi<div><h1>T</h1><p>Short text</div><div class=x><p>A longer reply",
            "T\nShort text",
        ),
        ("<nav>Only a menu</nav>", ""),
        (
            '<article><p>Long ago<section id="social-history"><h2>H</h2><p>B',
            "Long ago\nH\nB",
        ),
        (
            '<article><p>A<h2 id="related-work">W</h2><h2 id="comments">C</h2><p>B',
            "A\nW\nC\nB",
        ),
        ('<p>The <span class="share-price">42 USD</span> price.', "The 42 USD price."),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        (
            '<div class="widget Blog"><p>The story</div><div class="widget"><p>Tags',
            "The story",
        ),
        ("<form><nav>Menu</nav><div><p>The</p><p>story</p></div></form>", "The\nstory"),
        (
            '<article class="post category-social"><p>Story</article><footer>A longer end',
            "Story",
        ),
        (
            "<article><p>See<ul><li><a href=a>A</a></ul><table><tr><td><a href=b>B</a>",
            "See\nA\nB",
        ),
        (
            "<ul><li><a href=/>Home</a></ul><p>See<ul><li><a href=a>A</a></ul><p>End",
            "See\nA\nEnd",
        ),
        (
            '<article><p>A <a class="ad" href=x>Buy</a><ins class="advert">Now</ins>B',
            "A B",
        ),
        (
            "<article><p>Story</p><article><p>A reader's longer reply</article></article>",
            "Story",
        ),
        (
            "<article><h1>Title</h1><article><p>Story</article></article>",
            "Title\nStory",
        ),
        ('<article><p>Story<div class="acme-share">Tweet</div>', "Story"),
        (
            '<div class=a><p>My<p>tale</div><div class="my-comments"><p>Longer<p>reply',
            "My\ntale",
        ),
        ("<article><p>One</article><article><p>Two</article>", "One"),
        ("<div>" * 5000 + "Deep", "Deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_article_text_using_markup_only(html, text):
    assert extract_article_text(Outline(html), {}, 0.5) == (text, 0)


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_malformed_html_produces_trimmed_blocks(html):
    text, _ = extract_article_text(Outline(html), {}, 0.5)
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_recurring_subtrees_are_removed_per_host(spark, any_scale):
    quotes = {page_id: "A line that the author likes." for page_id in range(4)}
    pages = {
        page_id: make_plain_page(page_id, quotes.get(page_id)) for page_id in range(13)
    }
    hosts = ["other.org" if page_id == 12 else "Site.example.com" for page_id in pages]
    actual = collect_dict(
        extract(spark, [(n, f"https://{hosts[n]}/{n}", pages[n][0]) for n in pages])
    )
    assert generate_text(-1, 300) in actual.pop(12)
    assert actual == {page_id: pages[page_id][1] for page_id in range(12)}


def test_preserves_headings_and_list_items_shared_across_articles(spark):
    recipe_template = "<article><h2>Ingredients</h2><ul><li>Salt<li>{}</ul><h2>Method</h2><p>{}<h3>Share"
    content = {
        page_id: (generate_text(page_id, 2), generate_text(page_id, 20))
        for page_id in range(3)
    }
    pages = [
        (page_id, "http://example.com/", recipe_template.format(*content[page_id]))
        for page_id in content
    ]
    expected = {
        page_id: "Ingredients\nSalt\n{}\nMethod\n{}".format(*content[page_id])
        for page_id in content
    }
    assert collect_dict(extract(spark, pages)) == expected


def test_subtree_counts_match_brute_force_including_rare_subtrees(spark):
    def make_subtrees(page_id):
        items = [
            f"<li>{generate_text(page_id % modulus, 2)}</li>" for modulus in (2, 70)
        ]
        return [*items, f"<ul>{''.join(items)}</ul>", f"<p>Story {page_id}</p>"]

    hosts = ["small.org" if page_id < 9 else "large.org" for page_id in range(300)]
    counts = Counter(
        (host, subtree)
        for page_id, host in enumerate(hosts)
        for subtree in {*make_subtrees(page_id)}
    )
    pages = [
        (f"http://{host}/", "".join(make_subtrees(page_id)[2:]))
        for page_id, host in enumerate(hosts)
    ]
    actual = collect_dict(
        find_templates(make_df(spark, pages * 2, "url string, html string")), 2
    )
    assert actual == {
        (host, Outline(subtree).elements[1].subtree): (
            n_pages,
            n_pages / hosts.count(host),
        )
        for (host, subtree), n_pages in counts.items()
        if n_pages >= 3
    }
    assert min(share for _, share in actual.values()) < 0.02


def test_template_detection_removes_boilerplate_without_markup_hints(spark, data_root):
    """Strip all markup hints, including the article tags, to test template detection in isolation."""
    pages, articles, boilerplate = [], {}, {}
    for page in pq.read_table(f"{data_root}/sf0.01/pages.parquet").to_pylist():
        plain_html = re.sub(r'</?a\b[^>]*>| (class|id)="[^"]*"', "", page["html"])
        plain_html = re.sub("(nav|footer|aside)>", "div>", plain_html)
        before, article, after = re.split("</?article>", plain_html)
        lines = [
            {block.text for block in Outline(fragment).blocks}
            for fragment in (article, before + after)
        ]
        if lines[0] not in articles.values():
            articles[page["page_id"]], boilerplate[page["page_id"]] = (
                lines[0],
                lines[1] - lines[0],
            )
            pages.append(
                (page["page_id"], "http://example.com/", before + article + after)
            )
    counts = Counter(line for lines in boilerplate.values() for line in lines)
    recurring = {
        line for line, n_pages in counts.items() if n_pages >= 3 and " " in line
    }
    pages_df = make_df(spark, pages, "page_id long, url string, html string")

    def count_pages_with_boilerplate(templates_df):
        texts = collect_dict(
            extract_main_text(pages_df, templates_df).select("page_id", "text")
        )
        assert all(
            articles[page_id] <= set(text.split("\n"))
            for page_id, text in texts.items()
        )
        return sum(
            bool(boilerplate[page_id] & recurring & {*texts[page_id].split("\n")})
            for page_id in texts
        )

    assert count_pages_with_boilerplate(None) == 0
    assert count_pages_with_boilerplate(
        make_df(spark, [], "host string, subtree long, share double")
    ) > 0.9 * len(pages)


def test_duplicate_articles_are_not_treated_as_templates(spark):
    html = "<div class=ad>Advert {}</div><div class=story><p>Same</p><p>story</p></div>"
    pages = [
        (page_id, "http://example.com/", html.format(page_id)) for page_id in range(6)
    ]
    assert set(collect_dict(extract(spark, pages)).values()) == {"Same\nstory"}


def test_edge_case_pages_each_produce_one_row(spark):
    long_text = generate_text(0, 100_000)
    cases = [
        ((1, None, "<p>No address"), "No address"),
        ((2, "http://example.com/", None), ""),
        ((3, "::not a url", ""), ""),
        ((None, "http://example.com/", f"<p>{long_text}"), long_text),
        *[((4, "http://example.com/", "Repeated"), "Repeated")] * 4,
    ]
    actual = extract(spark, [page for page, _ in cases]).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (page[0], text) for page, text in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert extract(spark, []).isEmpty()
    assert find_templates(make_df(spark, [], "url string, html string")).isEmpty()
