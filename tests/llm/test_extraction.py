"""Test wrapper inference and main-text extraction. All sites, articles and comments are synthetic."""

import re
from functools import reduce
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.extraction import extract_main_text, infer_wrappers
from martwright.llm.main_text import extract_main_blocks
from martwright.llm.markup import parse_html
from martwright.llm.wrappers import MAX_TERMS, Term
from tests.comparing import assert_rows_equal
from tests.feeds import create_df
from tests.llm.corpora import generate_text, with_conflicting_columns

# HTML templates for each site: (page, article paragraph, reader comment).
LAYOUTS = {
    "semantic": (
        """<title>{title}</title><header><h1>The Daily Pebble</h1></header><nav>{links}</nav><main><article>
        <header><h1>{title}</h1><p>{blurb}</p></header>{body}<div class="ad-slot">{blurb}</div>
        <footer>{blurb}</footer></article><section id="comments">{comments}</section></main><aside>{blurb}</aside>""",
        "<p>{}</p>",
        "<article><p>{}</p></article>",
    ),
    "meaningless-classes": (
        """<div class="xa">{links}</div><div class="xb">We count visits to this site. By reading on you agree.</div>
        <div class="xc"><div class="xd"><h1>{title}</h1><div class="xe">{body}</div>
        <div class="xf">Tell a friend</div></div><div class="xg">{blurb}</div>
        <div class="xh">{comments}</div></div><div class="xi">All ours since 1999</div>""",
        "<p>{}",
        '<div class="xj"><div class="xk">Reader</div><p>{}</p></div>',
    ),
    "bare-divs": (
        "<div><ul><li>{links}</ul></div><div><h1>{title}</h1>{body}</div><div>{comments}</div><div>{blurb}</div>",
        "<div>{}</div>",
        "<div><div>Reader</div><p>{}</p></div>",
    ),
    "table": (
        "<table><tr><td>{links}<td><h1>{title}</h1>{body}<td>{blurb}</table><form><label>Your address</label></form>",
        "{}<br><br>",
        "",
    ),
    "headline-apart": (
        """<form id="page"><div class="has-sidebar"><div class="top"><h1><a href="/self">{title}</a></h1></div>
        <div class="story">{body}<p class="more">{links}</p></div>
        <div class="sideBar sidebar">{blurb}</div></div></form>""",
        "<p>{}</p>",
        "",
    ),
}


def generate_site_pages(layout, num_pages):
    """Yield (HTML, article blocks) pairs for one layout. Comments are often longer than the article."""
    rng, (page_template, paragraph_template, comment_template) = (
        Random(layout),
        LAYOUTS[layout],
    )
    for _ in range(num_pages):
        title, *blocks = [
            generate_text(rng, 6),
            *(generate_text(rng, rng.randint(3, 60)) for _ in range(rng.randint(1, 8))),
        ]
        parts = {
            "body": "".join(map(paragraph_template.format, blocks)),
            "links": " ".join(
                f'<a href="/{index}">{generate_text(rng, 2)}</a>'
                for index in range(rng.randint(2, 6))
            ),
            "comments": "".join(
                comment_template.format(generate_text(rng, 30))
                for _ in range(rng.randint(0, 9))
            ),
        }
        yield page_template.format(
            title=title, blurb=generate_text(rng, 10), **parts
        ), [title, *blocks]


def merge_wrappers(wrappers):
    return reduce(lambda acc, wrapper: acc.absorb(wrapper) or acc, wrappers)


def induce_wrapper(pages):
    return merge_wrappers(Term.of(parse_html(html)) for html in pages)


def test_mismatches_generalize_to_slots_optionals_and_repeats():
    wrapper = induce_wrapper(
        [
            "<h1>Shop</h1><ul><li>a</ul><dl><dt>b<dd>c<dt>d<dd>e</dl>",
            "<h1>Shop</h1><p>Sale</p><ul><li>f<li>g</ul><dl><dt>h<dd>i</dl>",
        ]
    )
    assert (
        wrapper.pattern()
        == "body[h1[#fixed] p[#fixed]? ul[li[#slot]+] dl[(dt[#slot]* dd[#slot]*)+]]"
    )
    assert Term.from_json(wrapper.to_json()) == wrapper


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.lists(st.text("1234", max_size=6), min_size=1, max_size=3),
        min_size=1,
        max_size=3,
    )
)
def test_merged_wrapper_matches_all_source_pages(parts):
    wrapper = merge_wrappers(
        induce_wrapper(
            "".join(f"<h{level}></h{level}>" for level in page) for page in part
        )
        for part in parts
    )
    regex = re.sub(r"body|[h\[\] ]", "", wrapper.pattern())
    assert all(re.fullmatch(regex, page) for part in parts for page in part)


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_article_from_every_layout(name):
    pages = dict(generate_site_pages(name, 30))
    wrapper = induce_wrapper(pages)
    assert {
        html: extract_main_blocks(parse_html(html), wrapper) for html in pages
    } == pages


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>A<b>b</b> &amp;\n c&nbsp;&#233;&lt;i&gt; <a href='/x>y'>d</a>",
            ["Ab & c é<i> d"],
        ),
        (
            '<script>var t="</p><p>no";</script><!-- <p>no --><style>p{}</style><P>1 < 2',
            ["1 < 2"],
        ),
        (
            "<article><p><b>one<br><p>one</p><ul><li>two<li>three</ul></article>outside",
            ["one", "one", "two", "three"],
        ),
        (
            '<p hidden>no</p><p style="display: none">no</p><svg/><p>yes<button>no</button><p',
            ["yes"],
        ),
        ("<nav>Menu</nav><footer>Imprint</footer>", []),
        ("plain text", ["plain text"]),
        pytest.param("<div>" * 5000 + "deep", ["deep"], id="deep"),
    ],
)
def test_handles_edge_case_markup_without_wrapper(html, blocks):
    assert extract_main_blocks(parse_html(html), None) == blocks


@pytest.mark.parametrize("name", ["semantic", "meaningless-classes"])
@pytest.mark.parametrize("advert", ["", '<div class="ad">Offer {}</div>'])
def test_keeps_article_repeated_on_every_page_of_host(name, advert):
    html, blocks = max(
        generate_site_pages(name, 30),
        key=lambda page: len("".join(page[1])) / len(page[0]),
    )
    pages = [advert.format(number) + html for number in range(5)]
    assert (
        extract_main_blocks(parse_html(pages[0]), induce_wrapper(pages))[: len(blocks)]
        == blocks
    )


def test_extracts_blocks_pruned_from_wrapper():
    names = sorted(set(generate_text(Random(0), 5000).split()))
    page = parse_html(
        "<article>" + "".join(f'<p class="x{name}">{name}</p>' for name in names)
    )
    wrapper = Term.of(page)
    wrapper.prune()
    assert len(list(wrapper.walk())) == MAX_TERMS < len(names)
    assert extract_main_blocks(page, wrapper) == names


@pytest.mark.parametrize("partitions", [1, 5])
def test_host_exceeding_max_terms_keeps_counts_and_full_template(
    spark, as_on_a_cluster, partitions
):
    names = sorted(set(generate_text(Random(0), 5000).split()))[: MAX_TERMS + 200]
    # Each notice appears on three pages that are far apart in the input.
    notices = [
        "".join(
            f'<div class="x{name}">Tell a friend</div>' for name in names[offset::100]
        )
        for offset in range(100)
    ]
    rows = [
        (
            page_id,
            "https://wide.example.org",
            f"<article><h1>Title {page_id}</h1><p>Story {page_id}</p>{notice}</article>",
        )
        for page_id, notice in enumerate(notices * 3)
    ]
    pages_df = create_df(
        spark, "page_id bigint, url string, html string", rows
    ).repartition(partitions)
    wrappers = infer_wrappers(pages_df)
    assert_rows_equal(
        extract_main_text(pages_df, wrappers),
        [
            (page_id, url, f"Title {page_id}\nStory {page_id}")
            for page_id, url, _ in rows
        ],
    )
    terms = Term.from_json(wrappers.first().wrapper).walk()
    assert [term.seen for term in terms if term.label.startswith("div.x")] == [3] * len(
        names
    )


def test_handles_hosts_across_partitions_and_edge_case_rows(spark, as_on_a_cluster):
    pages = [
        (f"https://{name.upper()}.example.org:80/?to=//x", *page)
        for name in LAYOUTS
        for page in generate_site_pages(name, 30)
    ]
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    long_page_blocks = [f"block {number}" for number in range(30_000)]
    rows += [
        rows[0],
        (
            None,
            "https://long.example.org",
            "<article><p>" + "<p>".join(long_page_blocks),
            long_page_blocks,
        ),
        (900, None, "<nav>Menu</nav><p>No address", ["No address"]),
        (901, "https://semantic.example.org", None, []),
        (902, "nonsense", "", []),
    ]
    pages_df = create_df(spark, "page_id bigint, url string, html string", rows)
    pages_df = (
        with_conflicting_columns(pages_df)
        .selectExpr("*", "'x' AS text", "'x' AS host", "'x' AS wrapper")
        .repartition(5)
    )
    wrappers = infer_wrappers(pages_df)
    assert_rows_equal(
        wrappers.select("host"),
        [(f"{name}.example.org",) for name in (*LAYOUTS, "long")],
    )
    assert_rows_equal(
        extract_main_text(pages_df, wrappers),
        [(page_id, url, "\n".join(blocks)) for page_id, url, _, blocks in rows],
    )
