"""Tests for HTML main text extraction. All pages are synthetic, and some are deliberately malformed."""

import re
from html import unescape
from random import Random

import pytest

from issuemill.llm.html_extraction import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
)
from issuemill.llm.queries import corpus_table, page_texts
from tests.builders import make_dataframe
from tests.comparison import tuples
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

BLOCKS = ["A title", generate_text(1, 40), "Short.", generate_text(2, 25), "End."]
HEADING = f"<h1>{BLOCKS[0]}</h1>"
BODY = "".join(f"<p>{block}</p>\n" for block in BLOCKS[1:])
NAV_LINKS = "<ul>" + '<li><a href="/x?a>b">Another page</a>' * 8 + "</ul>"
BOILERPLATE_HTML = f"<p>{generate_text(3, 90)}</p>"

LAYOUTS = [
    f"<header><h1>Site</h1>{NAV_LINKS}</header><main><article><header>{HEADING}</header>{BODY}<footer>Tags</footer>"
    f'<section id="comments"><article>{BOILERPLATE_HTML}</article></section></article></main><aside>{BOILERPLATE_HTML}</aside>',
    f'<body class="has-sidebar"><div class=cookieNotice>{BOILERPLATE_HTML}</div><div class="post">{HEADING}{BODY}</div>'
    f'<div class="comment-list">{BOILERPLATE_HTML * 3}</div><div id="footer">Small print</div>',
    f"<div>{NAV_LINKS}</div><div><div>{HEADING}</div><div>{BODY}</div></div><div><h3>Replies</h3>{BOILERPLATE_HTML * 4}</div>",
    f"<form><table><tr><td>{NAV_LINKS}<td>{HEADING}{BODY}<td>{NAV_LINKS}<tr><td>Small print</table></form>",
    f'<ARTICLE>{HEADING}<div class="ad">{NAV_LINKS}{BOILERPLATE_HTML}</div><p class=promo>Buy<p hidden>Secret{BODY}'
    "<form><input><button>Send</button></form><script>'</p></article>'</script><!-- <p>Draft</p>",
    f"<html><head><title>Name</title><body>{NAV_LINKS}<p>{BLOCKS[0]}</p>{BODY}<div>{NAV_LINKS}</div><div>Imprint</div>",
]


@pytest.fixture(scope="module")
def weights(spark, corpus_dir) -> TokenWeights:
    return fit_token_weights(corpus_table(spark, corpus_dir, "pages"))


def extracted(spark, weights: TokenWeights, htmls: list[str | None]) -> list[str]:
    pages_df = with_conflicting_columns(
        create_documents_df(spark, htmls).withColumnRenamed("text", "html"), "text"
    )
    return collect_by_doc_id(extract_main_text(pages_df, weights), "text")


def test_max_subarray_matches_brute_force():
    rng = Random(1)
    for _ in range(500):
        scores = rng.choices(range(-5, 5), k=rng.randrange(15))
        subarrays = [
            scores[start:end]
            for end in range(len(scores) + 1)
            for start in range(end + 1)
        ]
        assert sum(scores[find_max_subarray(scores)]) == max(map(sum, subarrays))
    assert find_max_subarray([2, -5, 2]) == slice(0, 1)


def test_fitted_weights_reward_words_and_penalise_tags(weights):
    assert all(
        (weights.weight(kind, context) < 0) == kind.startswith("<")
        for kind, context in weights.counts
    )
    assert weights.weight("p words", "anywhere") > 100 * weights.weight(
        "link words", "anywhere"
    )
    assert weights.weight("<li>", "anywhere") < 100 * weights.weight("<p>", "anywhere")


def test_extracts_main_text_from_unseen_layouts(spark, weights):
    assert extracted(spark, weights, LAYOUTS) == ["\n\n".join(BLOCKS)] * len(LAYOUTS)


@pytest.mark.parametrize("tag", ["p", "div"])
def test_extracts_title_and_body_from_separate_containers(spark, weights, tag):
    header = ["Title", "By A", "1 Jan", "Teaser"]
    body = [generate_text(seed, 100) for seed in range(20)]
    title = "<div><h1>Title</h1><p>By A</p><p>1 Jan</p><p>Teaser</p></div>"
    blocks = "".join(f"<{tag}>{block}</{tag}>" for block in body)
    htmls = [
        f"{NAV_LINKS}{title}<div {attrs}>{blocks}</div>{NAV_LINKS}"
        for attrs in ("class=content", "")
    ]
    for token_weights in (weights, TokenWeights()):
        assert (
            extracted(spark, token_weights, htmls) == ["\n\n".join(header + body)] * 2
        )


def test_extracts_article_split_across_sibling_elements(spark, weights):
    first = f"<article>{HEADING}{BODY}</article>"
    continuation = f"<article>{BODY}</article>"
    htmls = [
        first + continuation,
        f"{first}<div class=ad>{BOILERPLATE_HTML}</div>{continuation}",
        continuation + first,
    ]
    expected = [BLOCKS + BLOCKS[1:], BLOCKS + BLOCKS[1:], BLOCKS[1:] + BLOCKS]
    assert extracted(spark, weights, htmls) == list(map("\n\n".join, expected))


def test_extracts_content_from_wrapper_without_h1(spark, weights):
    content = f"<h2>{BLOCKS[0]}</h2>{BODY}"
    htmls = [
        f"<form><nav>{NAV_LINKS}</nav>{content}<footer>Small print</footer></form>",
        f'<header><h1>Site</h1></header><div class="layout sidebar-left">{content}<p class=share>Share</div>',
        f'<form><div class="post comments-open">{content}</div></form><div id=comments>{BOILERPLATE_HTML * 3}</div>',
        f"{HEADING}<form>{BODY}</form>",
    ]
    assert extracted(spark, weights, htmls) == ["\n\n".join(BLOCKS)] * len(htmls)
    assert extracted(spark, weights, ["<form><h2>Title</h2><p>Text</p></form>"]) == [
        "Title\n\nText"
    ]


def test_excludes_legal_notices_sidebars_and_comments(spark, weights):
    boilerplate_blocks = [
        "<p>All rights reserved by the site</p>",
        f"<div class=sidebar>{BOILERPLATE_HTML * 3}</div>",
        f"<div><h3>50 comments</h3>{BOILERPLATE_HTML * 50}</div>",
    ]
    htmls = [
        f"<p>Welcome back</p><article>{HEADING}{BODY}</article>{block}"
        for block in boilerplate_blocks
    ]
    assert extracted(spark, weights, htmls) == ["\n\n".join(BLOCKS)] * len(htmls)


def test_learns_layout_without_semantic_markup_from_labelled_pages(spark):
    def make_page(seed: int) -> tuple[str, str]:
        article = generate_text(seed, 30)
        return (
            f"<p>{generate_text(seed + 100, 60)}</p><pre>{article}</pre><p>{generate_text(seed + 200, 60)}</p>",
            article,
        )

    labelled_df = make_dataframe(
        spark,
        [*map(make_page, range(20)), (None, "lost"), ("<p>a", None)],
        "html string, main string",
    )
    html, article = make_page(50)
    assert extracted(spark, TokenWeights(), [html]) != [article]
    assert extracted(
        spark, fit_token_weights(labelled_df, label_column="main"), [html]
    ) == [article]
    assert fit_token_weights(labelled_df.limit(20), 3, "main").counts[
        "<pre>", "anywhere"
    ] == (0, 3)


@pytest.mark.parametrize("label_column", [None, "main"])
def test_fit_uses_all_labelled_pages_when_labels_are_sparse(spark, label_column):
    labelled = [
        (
            f"<ARTICLE id=a><p>{generate_text(seed, 30)}</p></ARTICLE>",
            generate_text(seed, 30),
        )
        for seed in range(5)
    ]
    unlabelled = [
        (f"<article-list><p>{generate_text(seed, 30)}</p>", (None, "", " \n")[seed % 3])
        for seed in range(5, 1000)
    ]
    pages_df = make_dataframe(spark, labelled + unlabelled, "html string, main string")
    assert fit_token_weights(pages_df, 5, label_column).counts.get(
        ("p words", "anywhere")
    ) == (150, 150)


def test_handles_html_entities_whitespace_and_edge_case_pages(spark, weights):
    cases = {
        None: "",
        "": "",
        "<nav>Only a menu</nav><script>never closed": "",
        "plain 1 < 2": "plain 1 < 2",
        "<article><p> a\n\t<b>b</b>c&nbsp;&amp;lt; &#233;&#x20AC; <p><p>d<br>e<br> <br/>f": "a bc &lt; é€\n\nd e\n\nf",
        f"<p>&#{'9' * 5000}; &#xD800; &#{'0' * 20}65;": "\ufffd \ufffd A",
        "<div>" * 30_000 + "deep" + "</b>" * 30_000 + "<a b='" * 30_000: "deep",
        f"<article>{'<p>word' * 50_000}</article>": "\n\n".join(["word"] * 50_000),
    }
    assert extracted(spark, weights, [*cases, "twice", "twice"]) == [
        *cases.values(),
        "twice",
        "twice",
    ]


def test_page_texts_extracts_all_sample_articles(spark, sample_dir):
    def extract_article(html: str) -> str:
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = tuples(corpus_table(spark, sample_dir, "pages"))
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    ]
    assert tuples(page_texts(spark, sample_dir)) == expected


def test_empty_input_produces_default_weights_and_no_rows(spark):
    pages_df = make_dataframe(spark, [], "html string")
    assert fit_token_weights(pages_df) == TokenWeights()
    assert extract_main_text(pages_df, TokenWeights()).collect() == []
