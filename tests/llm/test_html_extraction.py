"""Tests for extracting known articles from synthetic HTML pages, some deliberately malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows
from tests.llm.corpus import prose, table, with_extra_columns
from tripflow.llm.dom import Page
from tripflow.llm.html_extraction import extract_main_text
from tripflow.llm.wrappers import Shape, Slot, Wrapper, matched_nodes

PAGE_SCHEMA = "page_id long, url string, html string"
LINKS_TEMPLATE = "<ul><li><a href=/1>{one}</a><li><a href=/2>{two}</a></ul>"
LAYOUTS = {
    "declared": "<header><h1>Site</h1></header><nav>{one}</nav><div class='top ad'>{two}</div>"
    "<article><header><h1>{title}</h1></header>{body}<aside>{one}</aside><form>{two}</form>"
    "<section id=readerComments><p>{long}</p></section></article><footer>{one}</footer>",
    "nameless": f"<div>{LINKS_TEMPLATE}</div><div><div><h1>{{title}}</h1>{{body}}<div>Tell a friend</div>"
    "</div><div><p>{fixed}</p><p>{one}</p></div></div><div>All rights reserved</div>",
    "table": f"<table><tr><td>{LINKS_TEMPLATE}<td><h2>{{title}}</h2>{{body}}<p>Print this page"
    "<td><p>{fixed}<p>{one}</table>",
    "headline apart": "<div class=x1>{one}</div><div class=x2><h1>{title}</h1></div>"
    "<div class='y has-sidebar'>{body}</div><div class=z><p>{fixed}</p></div>",
    "in a form": "<form><div class=menu>{one}</div><div><h1>{title}</h1>{body}</div></form>",
    "flat": f"<p>Welcome to our site</p>{LINKS_TEMPLATE}<h1>{{title}}</h1>{{body}}<p>Imprint</p>",
    "numbered columns": "<div id=post-{number}><h1>{title}</h1><div class=col-8>{body}</div>"
    "<div class=col-4><p>{one}</p></div></div>",
    "unmarked replies": "<div class=a><h1>{title}</h1>{body}</div><div class=b><h3>Replies</h3>"
    "<div class=c><p>{one}</p></div><div class=c><p>{two}</p></div>"
    "<div class=c><p>{long}</p></div></div>",
}


def article(page_id: int) -> list[str]:
    return [
        prose(page_id, 5),
        *(prose(1_000 * page_id + n + 500, 30) for n in range(1 + page_id % 4)),
    ]


def page(layout: str, page_id: int, lines: list[str] | None = None) -> str:
    title, *paragraphs = lines or article(page_id)
    return LAYOUTS[layout].format(
        number=page_id,
        title=title,
        body="".join(f"<p>{text}</p>" for text in paragraphs),
        one=prose(90_000 + page_id, 6),
        two=prose(80_000 + page_id, 6),
        long=prose(70_000 + page_id, 150),
        fixed=prose(60_000, 200),
    )


def extract_articles(sources: list[str]) -> list[list[str]]:
    pages = list(map(Page, sources))
    return list(map(Wrapper(pages).article, pages))


@pytest.mark.parametrize(
    "source, blocks",
    [
        ("<p>a\n  <b>b</b>c &amp;&#233;&#x41;&lt;i&gt;&nbsp;d", ["a bc &éA<i> d"]),
        ("<p>a<P>b<br>c<li>d", ["a", "b", "c", "d"]),
        (
            '<title>t</title><script>x="</p><p>y"</script><style>p{}</style><!-- <p>z -->a',
            ["a"],
        ),
        ("""<p title="a>b" id='c>d'>1 < 2 &amp;amp; <i""", ["1 < 2 &amp;"]),
        ("<p>a<span hidden>b<span>c</span>d</span><button>e</button><svg/>f", ["af"]),
        (
            "<p>a<span class=ad>b</span><pre><span class=comment>c</span></pre>",
            ["a", "c"],
        ),
        (
            "<div>a<p>b</div></div>c<div style='display: none'>d</div><script>e",
            ["a", "b", "c"],
        ),
        ("<div>" * 5_000 + "deep&#" + "9" * 5_000, ["deep\ufffd"]),
    ],
    ids=[
        "text",
        "breaks",
        "unshown",
        "brackets",
        "controls",
        "spans",
        "unbalanced",
        "extreme",
    ],
)
def test_parses_text_blocks(source, blocks):
    assert [block.text for block in Page(source).blocks] == blocks


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from("<div> </div> <p> <h1> <li> <nav> <a < > a b".split()))
    )
)
def test_arbitrary_markup_extracts_only_source_text_without_errors(token_lists):
    sources = list(map("".join, token_lists))
    for source, lines in zip(sources, extract_articles(sources)):
        assert set(lines) <= {block.text for block in Page(source).blocks}


def test_tree_matching_respects_depth_and_sibling_order():
    def make_tree(node_cls, tag: str, *children):
        return node_cls(label=(tag, ""), children=children)

    wrapper = make_tree(
        Slot,
        "r",
        make_tree(Slot, "a", make_tree(Slot, "x"), make_tree(Slot, "y")),
        make_tree(Slot, "b"),
    )
    swapped = make_tree(
        Shape, "r", make_tree(Shape, "b"), make_tree(Shape, "a", make_tree(Shape, "y"))
    )
    assert matched_nodes(wrapper, swapped) == 3
    assert matched_nodes(wrapper, make_tree(Shape, "r", make_tree(Shape, "x"))) == 1


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_every_layout(layout):
    assert extract_articles([page(layout, n) for n in range(8)]) == [
        article(n) for n in range(8)
    ]


def test_extracts_article_split_by_boilerplate():
    first = f"<div class=part><p>{prose(1)}</div>"
    rest = "<div class=part><h2>More</h2><p>End</div>"
    assert extract_articles([f"{first}<div class=x>Buy</div>{rest}"]) == [
        [prose(1), "More", "End"]
    ]


def test_supports_multiple_layouts_per_host():
    sources = [page(["declared", "table"][n % 2], n) for n in range(12)]
    assert extract_articles(sources) == [article(n) for n in range(12)]


def test_detecting_unmarked_boilerplate_requires_multiple_pages():
    assert "Tell a friend" in extract_articles([page("nameless", 3)])[0]
    assert extract_articles([page("nameless", 3), page("nameless", 7)])[0] == article(3)


def test_duplicate_articles_are_not_treated_as_boilerplate():
    versions = [article(3)] * 3 + [[*article(3), f"Update {n}"] for n in range(5)]
    assert (
        extract_articles(
            [page("declared", n, lines) for n, lines in enumerate(versions)]
        )
        == versions
    )


def test_preserves_paragraphs_shared_between_articles():
    articles = [[f"Part {n}", prose(n, 30), prose(n + 1, 30)] for n in range(12)]
    assert (
        extract_articles(
            [page("declared", n, lines) for n, lines in enumerate(articles)]
        )
        == articles
    )


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_splits_large_hosts_and_processes_hosts_separately(spark, max_broadcast):
    layouts = ["nameless"] * 120 + ["table"] * 5 + ["declared"]
    rows = [
        (n, f"http://{layout}/{n}", page(layout, n)) for n, layout in enumerate(layouts)
    ]
    extracted_df = extract_main_text(
        table(spark, PAGE_SCHEMA, rows), 10_000, max_broadcast
    )
    assert_rows(extracted_df, [(n, url, "\n".join(article(n))) for n, url, _ in rows])


def test_edge_case_rows(spark):
    long_article = [prose(n, 20) for n in range(20_000)]
    cases = [
        (1, None, page("declared", 1), article(1)),
        (2, "no host", "just text", ["just text"]),
        (3, "h://a", None, []),
        (4, "h://a", "", []),
        (5, "h://a", "<nav>menu</nav>", []),
        (None, "h://b", page("declared", 6, long_article), long_article),
        *[(7, "h://b", page("declared", 7), article(7))] * 3,
    ]
    pages = with_extra_columns(
        table(spark, PAGE_SCHEMA, [case[:3] for case in cases]),
        "text",
        "host",
        "cohort",
    )
    assert_rows(
        extract_main_text(pages),
        [(n, url, "\n".join(text)) for n, url, _, text in cases],
    )
    assert_rows(extract_main_text(pages.limit(0)), [])
