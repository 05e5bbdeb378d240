"""Test main text extraction on synthetic HTML pages, some of them deliberately malformed."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.extraction import (
    TokenWeights,
    find_max_subarray,
    fit_token_weights,
    with_main_text,
)
from tallyhouse.llm.markup import read_page
from tests.llm.corpus import collect_sorted, prose
from tests.support import make_df

FIRST, SECOND, REMARK = (prose(random.Random(seed), 60) for seed in range(3))
STORY = f"<h1>Title</h1><p>{FIRST}</p>\n<p>{SECOND}</p><p>End.</p>"
EXPECTED = f"Title\n\n{FIRST}\n\n{SECOND}\n\nEnd."
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(6))
    + "</ul>"
)
HEAD = '<!DOCTYPE html><head><title>Site</title><style>p>a{}</style><script>let t="</p>a<b";</script></head>'
HTML_FRAGMENTS = [
    *"<>/=\"' a&;\0",
    *"<p> </p> <a <li> <td> <h1> <article> <header> </div> <!--".split(),
]

LAYOUTS = {
    "semantic tags": f"{HEAD}<header>Site</header><nav>{LINKS}</nav><article>{STORY}</article><footer>{REMARK}",
    "named divs": (
        f'<div id="cookieBar">We bake</div><div class="c">{STORY}</div><div class="side-bar"><p>{REMARK}</p></div>'
        f'<div id="comments">{f"<div><p>{REMARK}</p></div>" * 5}</div>'
    ),
    "nameless divs": f"<div>{LINKS}</div><div>Buy our things now</div><div>{STORY}</div><div><p>Our print</p></div>",
    "table": f"<table><tr><td>{LINKS}<td>{STORY}<td>Weather today<tr><td>Small print of the site</table>",
    "flat": f"<body>{LINKS}{STORY}{LINKS}</body>",
    "wrapped": f'<form><div class="layout-sidebar"><main>{STORY}</main><aside>{REMARK}</aside></div></form>',
    "teasers": f"<article><h2>Other</h2><p>Read this too</p></article><article class='has-comments'>{STORY}</article>",
    "interrupted": (
        f"<article><header><h1>Title</h1>By us</header><div class=share>{LINKS}</div><p>{FIRST}"
        f'<p class="ad">Buy<p>{SECOND}<form><input value="a>b">Join us</form><div hidden>No</div><p>End.'
        f"<section class='comments'><article><p>{REMARK}</p></article></section></article>"
    ),
    "only teasers marked": f"<div>{STORY}</div><article><h2>Other</h2><p>Read this too</p></article>",
    "nested": f'<article><div itemprop="articleBody">{STORY}</div><article><p>{REMARK * 3}</p></article></article>',
    "headline above": f"<h1>Site</h1><div><h1>Title</h1><div>{STORY.partition('</h1>')[2]}</div></div><div>Print</div>",
    "in parts": (
        f'<div class="post"><div><h1 id="social-life">Title</h1><p>{FIRST}</div><div class="adbox">Buy</div>'
        f'<div><pre><span class="comment">{SECOND}</span></pre><p>End.</div><ol class="commentlist"><li>{REMARK}</div>'
    ),
    "line breaks": f"<div>{LINKS}</div><div><h1>Title</h1>{FIRST}<hr>{SECOND.replace(' ', '<br>')}<p>End.</div>",
}


def extract_main_texts(spark, html_pages, weights=None):
    pages_df = make_df(
        spark, enumerate(html_pages), "page_id long, html string"
    ).coalesce(2)
    return [
        row.text
        for row in collect_sorted(
            with_main_text(pages_df, weights or fit_token_weights(pages_df)).drop(
                "html"
            )
        )
    ]


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    max_sum = max(
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert sum(scores[find_max_subarray(scores)]) == max_sum


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_only_tags_have_negative_weight_in_malformed_html(fragments):
    for token in read_page("".join(fragments)).tokens:
        assert (TokenWeights().of(token.feature) < 0) == token.feature.is_tag


@pytest.mark.parametrize("weights", [None, TokenWeights()], ids=["learned", "prior"])
def test_extracts_article_from_every_layout(spark, weights):
    extracted = dict(
        zip(LAYOUTS, extract_main_texts(spark, LAYOUTS.values(), weights), strict=True)
    )
    assert extracted == dict.fromkeys(LAYOUTS, EXPECTED)


def test_keeps_short_title_and_ending_after_fitting_on_many_pages(spark):
    assert set(
        extract_main_texts(
            spark, [LAYOUTS["semantic tags"], LAYOUTS["interrupted"]] * 1000
        )
    ) == {EXPECTED}


def test_handles_html_entities_whitespace_and_edge_cases(spark):
    pages = {
        None: "",
        "": "",
        HEAD + LINKS: "",
        "no tags, 1 < 2": "no tags, 1 < 2",
        "<article><P> a&amp;lt;\n\t<B>b</B>c &#233;&nbsp;<a href=x>d</a> </P>": "a&lt; bc é d",
        f"&#{'0' * 5000}65; &#{'9' * 5000};": "A \ufffd",
        "<article><p>d<p> </p><p>e<!-- f --><i": "d\n\ne",
        "<article>" + "<p>word</p>" * 100_000: "\n\n".join(["word"] * 100_000),
        "<div>" * 50_000 + "deep" + "</span>" * 50_000 + "<a " * 50_000: "deep",
    }
    assert extract_main_texts(spark, pages) == list(pages.values())


def test_supervised_weights_outperform_priors(spark):
    rng = random.Random(4)

    def make_labelled_page():
        lead, body = prose(rng, 8), prose(rng, 60)
        return (
            f"<div>{LINKS}</div><h2>{lead}</h2><div><p>{body}</p></div><h6>{prose(rng, 8)}",
            f"{lead}\n\n{body}",
        )

    labelled_df = make_df(
        spark, [make_labelled_page() for _ in range(1500)], "html string, label string"
    ).coalesce(2)
    html_pages, expected = map(
        list, zip(*(make_labelled_page() for _ in range(20)), strict=True)
    )
    assert not set(extract_main_texts(spark, html_pages, TokenWeights())) & set(
        expected
    )
    assert (
        extract_main_texts(
            spark, html_pages, fit_token_weights(labelled_df, label="label")
        )
        == expected
    )


def make_html_paragraphs(*texts):
    return "".join(f"<p>{text}</p>" for text in texts)


@pytest.fixture(scope="module", params=["learned", "prior"])
def site_weights(request, spark):
    """Return the prior weights, or weights fitted on many pages with varied boilerplate outside ``<article>``."""
    if request.param == "prior":
        return TokenWeights()
    page = f"<div>{REMARK}</div><article>{STORY}</article><div><p>{REMARK}</p><ul><li><b>Print</b></ul></div>{LINKS}"
    return fit_token_weights(
        make_df(spark, [(page,)] * 3000, "html string").coalesce(2)
    )


def test_extracts_full_article_split_across_unnamed_containers(spark, site_weights):
    texts = [
        prose(random.Random(seed), size) for seed, size in enumerate((60, 60, 50, 50))
    ]
    first_half = make_html_paragraphs(*texts[:2])
    second_half = make_html_paragraphs(*texts[2:])
    splits = [
        f"<div>{first_half}</div><div>{second_half}</div>",
        f"<div>{first_half}</div><div class=ad>Buy</div><div>{LINKS}</div><div>{second_half}</div>",
        "".join(
            f"{'<div>' * 9}{part}{'</div>' * 9}" for part in (first_half, second_half)
        ),
        f"<table><tr><td>{first_half}<td>{second_half}</table>",
        "".join(f"<div>{text}<br></div>" for text in texts),
    ]
    with_boilerplate = [
        f"{LINKS}<div>Buy our things now</div>{split}<div><p>Our print</p></div>"
        for split in splits
    ]
    assert extract_main_texts(spark, splits + with_boilerplate, site_weights) == [
        "\n\n".join(texts)
    ] * 2 * len(splits)


def test_keeps_tables_and_short_blocks_within_article(spark, site_weights):
    table = f"<table>{'<tr><td>1<td><p>2' * 40}</table>"
    pages = {
        f"<div><p>{FIRST}</p>{table}<p>{SECOND}</p></div>": "\n\n".join(
            [FIRST, *"12" * 40, SECOND]
        ),
        f"<div><h1>Title</h1>{make_html_paragraphs(FIRST, SECOND)}<div><p>End.</p></div></div>": EXPECTED,
        f"<article><div><h1>Title</h1></div><div>{make_html_paragraphs(FIRST, SECOND)}</div><div>End.</div></article>": EXPECTED,
        f"<div><h1>Title</h1><main>{make_html_paragraphs(FIRST, SECOND, 'End.')}</main></div>": EXPECTED,
        f"<article><h1>Title</h1><p>{FIRST}</p><main>{make_html_paragraphs(SECOND, 'End.', REMARK)}</main></article>": (
            f"{EXPECTED}\n\n{REMARK}"
        ),
    }
    assert extract_main_texts(spark, pages, site_weights) == list(pages.values())


def test_excludes_unnamed_paragraph_outside_tagged_article(spark, site_weights):
    pages = [
        f"<div>{REMARK}</div><{tag}>{STORY}</{tag}><div><p>{REMARK}</p></div>"
        for tag in ("article", "main")
    ]
    assert extract_main_texts(spark, pages, site_weights) == [EXPECTED] * 2


def test_keeps_short_tagged_article_next_to_longer_text(spark, site_weights):
    pages = [
        f"<article><h1>Title</h1><p>End.</p></article><div>{make_html_paragraphs(REMARK) * repeats}</div>"
        for repeats in (1, 9)
    ]
    short_page_text, long_page_text = extract_main_texts(spark, pages, site_weights)
    assert short_page_text == "Title\n\nEnd."
    assert long_page_text.startswith(short_page_text)
