"""Test main text extraction on synthetic sites with known article text."""

from __future__ import annotations

from math import log
from string import ascii_lowercase

import pytest

from studylake.llm.html_tree import parse_page
from studylake.llm.site_style import (
    extract_main_text,
    extract_article_text,
    build_site_style_trees,
)
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import replace_words, make_dataframe, random_words, text

PAGE_COLUMNS = "page_id url html"


def _make_article(seed):
    paragraphs = [text((seed, n), 25) for n in range(1 + len(str(seed)) % 4)]
    return [text((seed, "title"), 4), *paragraphs, "Thanks for reading."]


def _render_article(blocks):
    return f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}</p>" for block in blocks[1:])


def _nonsemantic_layout(n, blocks):
    """Render a page with no semantic markup and more boilerplate than article text."""
    return f"""<div class=a><h1>The Daily Example</h1><p>Edition of {n} March</p></div>
        <div class=b><div class=c><p>{text("about", 200)}</p><p>{text("terms", 50)}</p></div>
        <div class=d>{_render_article(blocks[:-1])}<div class=e>Support us today</div><p>{blocks[-1]}</p></div>
        <div class=f><div class=g><p>{text((n, "reader"), 12)}</p></div>
        <div class=g><p>{text((n, "reply"), 9)}</p></div>
        </div></div><div class=h>{text("legal", 30)}</div>"""


def _semantic_layout(n, blocks):
    return f"""<header><h1>{text((n, "site"), 2)}</h1></header><nav>{text((n, "menu"), 5)}</nav>
        <div id="cookieNotice">{text((n, "notice"), 9)}</div><div class="page has-sidebar"><main><article>
        {_render_article(blocks)}<div class="ad-slot">{text((n, "ad"), 8)}</div><footer>{text((n, "tags"), 3)}</footer>
        </article><section class=comments><article><p>{text((n, "reader"), 300)}</p></article></section></main>
        <aside>{text((n, "side"), 40)}</aside></div><form><label>Name</label><input></form>"""


def _numbered_layout(n, blocks):
    """Render a page with opaque class names, an occasional notice, and unique comments longer than the article."""
    notice = f"<div class=c7><p>{text('notice', 40)}</p></div>" * (n % 3 == 0)
    comments = "".join(f"<p>{text((n, 'reader', i), 30)}</p>" for i in range(4))
    return f"""{notice}<div class=c1><p>{text((n, "advert"), 12)}</p></div><div class=c2>{_render_article(blocks)}</div>
        <div class=c3>{comments}</div>"""


def _table_layout(n, blocks):
    links = "".join(f"<a href='/{i}'>{text((n, i), 3)}</a><br>" for i in range(9))
    return f"<table><tr><td>{links}<td>{_render_article(blocks)}<tr><td>{text('imprint', 90)}</table>"


def _classed_layout(n, blocks):
    lines = "".join(f"<p class=line>{block}</p>" for block in blocks[1:-1])
    return f"<div id=story{n}><h1>{blocks[0]}</h1>{lines}<p>{blocks[-1]}</p></div>"


def _make_site_pages(host, layout, seeds):
    articles = enumerate(map(_make_article, seeds))
    return [
        (f"http://{host}/{n}", layout(n, blocks), "\n".join(blocks))
        for n, blocks in articles
    ]


PAGES = [
    *_make_site_pages(
        "unnamed.example", _nonsemantic_layout, [*range(5, 25), *[7] * 10]
    ),
    *_make_site_pages("named.example", _semantic_layout, range(95, 105)),
    *_make_site_pages("lone.example", _semantic_layout, [1]),
    *_make_site_pages("copies.example", _semantic_layout, [2] * 12),
    *_make_site_pages("numbered.example", _numbered_layout, range(40, 55)),
    *_make_site_pages("table.example", _table_layout, range(995, 1005)),
    *_make_site_pages(
        "classed.example", _classed_layout, [*range(10, 30), *[100] * 10]
    ),
    (None, "<p>No address</p>", "No address"),
    ("http://named.example/null", None, ""),
    ("http://named.example/empty", "", ""),
    (
        "http://long.example/",
        f"<p>{text('long', 100_000)}</p>" + "<div>" * 5000,
        text("long", 100_000),
    ),
]


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcast"])
def test_extracts_exact_article_text(request, session):
    rows = [
        (None, *PAGES[0]),
        (0, *PAGES[0]),
        *((n, *page) for n, page in enumerate(PAGES)),
    ]
    extracted = extract_main_text(
        make_dataframe(
            request.getfixturevalue(session), [row[:3] for row in rows], PAGE_COLUMNS
        )
    )
    assert to_sorted_tuples(extracted) == [
        (page_id, url, article) for page_id, url, _, article in rows
    ]


def test_detecting_nonsemantic_boilerplate_requires_site_style_tree(spark):
    assert text("about", 200) in extract_article_text(parse_page(PAGES[0][1]), {})
    trees = build_site_style_trees(
        make_dataframe(
            spark,
            [(n, url, html) for n, (url, html, _) in enumerate(PAGES[:20])],
            PAGE_COLUMNS,
        )
    )
    nodes = {row.label: row for row in trees.collect()}
    assert {node.pages for node in nodes.values()} == {20}
    assert nodes["div.d"].importance > 0.9
    assert all(nodes[f"div.{name}"].importance < 0.1 for name in "aceh")
    assert nodes["body"].presentation < 0.1


def _make_pages_dataframe(spark, pages):
    return make_dataframe(
        spark, [(n, url, html) for n, (url, html, _) in enumerate(pages)], PAGE_COLUMNS
    )


def _assert_articles(spark, pages):
    extracted = to_sorted_tuples(
        extract_main_text(_make_pages_dataframe(spark, pages)), "page_id", "text"
    )
    assert extracted == [(n, article) for n, (_, _, article) in enumerate(pages)]


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcast"])
def test_removes_boilerplate_from_rare_layout_on_large_host(request, session):
    rare_pages = _make_site_pages("large.example", _nonsemantic_layout, range(5, 25))
    common_pages = _make_site_pages("large.example", _classed_layout, range(1000, 3500))
    _assert_articles(request.getfixturevalue(session), rare_pages + common_pages)


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcast"])
def test_removes_occasional_notices_but_keeps_table_in_near_duplicate_articles(
    request, session
):
    def layout(n, blocks):
        notice = f"<div class=n>{text('notice', 20)}</div>" * (n % 2)
        advert = f"<div class=v>{text('advert', 20)}</div>" * (n % 7 == 0)
        table = "".join(f"<table><tr><td>{cell}</table>" for cell in blocks[2:])
        return f"<div class=s>{_render_article(blocks[:2])}{notice}{table}{advert}</div><div>{text((n, 'reader'), 9)}</div>"

    articles = [[text((n, "title"), 4), text(n, 200)] for n in range(30)]
    articles += [
        [
            "Copied",
            " ".join(replace_words(random_words("copied", 200), 15 * n)),
            text("table", 20),
        ]
        for n in range(12)
    ]
    pages = [
        (f"http://some.example/{n}", layout(n, blocks), "\n".join(blocks))
        for n, blocks in enumerate(articles)
    ]
    _assert_articles(request.getfixturevalue(session), pages)


def test_importance_aggregates_across_layouts_in_deep_tree(spark):
    def layout(n, _):
        return (
            "<div>" * 1000
            + f"<div class=k{n % 6}><div>same</div><div>{ascii_lowercase[n] * 12}</div></div>"
        )

    nodes = build_site_style_trees(
        _make_pages_dataframe(
            spark, _make_site_pages("deep.example", layout, range(24))
        )
    ).collect()
    child_importance = (4 * (1 - log(4) / log(8)) + 12) / 16
    node_weight = 1 - 0.9**6
    expected = max(
        child_importance,
        node_weight * (1 - log(4) / log(28)) + (1 - node_weight) * child_importance,
    )
    assert len(nodes) == 1001 + 6 * 3
    assert [node.importance for node in nodes if node.pages == 24] == pytest.approx(
        [expected] * 1001
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p> a\n\tb <i>c</i>d &amp;lt; &#233;&eacute;&#x41; </p><p> </p><p>e<br>f",
            "a b cd &lt; ééA\ne\nf",
        ),
        (
            "<title>t</title><script>x = '</p><p>no'</script><STYLE>p{}</STYLE><!-- <p>no</p> -->yes",
            "yes",
        ),
        (
            "<p title='a > b'>1 < 2 <button>no</button>ok<p hidden>no<p style='display: none'>no",
            "1 < 2 ok",
        ),
        (
            "<article><header><h1>T</h1></header><ul><li>a<li>b</ul><p><b>c<p>d</article>no",
            "T\na\nb\nc\nd",
        ),
        (
            "<article><section><p>long long long</p></section><section><p>b</p></section></article>",
            "long long long\nb",
        ),
        (
            "<form><div><h1>T</h1><p>all of it</p></div></form><footer>no</footer>",
            "T\nall of it",
        ),
        ("<nav>menu</nav><footer>only furniture</footer>", ""),
        ("</div></p>stray<script>never closed", "stray"),
        ("a &#" + "9" * 5000 + "; <a " * 20_000, "a �"),
    ],
    ids=range(9),
)
def test_extracts_text_from_valid_and_malformed_html(html, expected):
    assert extract_article_text(parse_page(html), {}) == expected
