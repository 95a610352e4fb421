"""Tests for HTML main-text extraction. All pages are synthetic."""

import re
from html import unescape

import numpy as np
import pytest

from smeltery.llm import queries
from smeltery.llm.html.blocks import parse_blocks
from smeltery.llm.html.examples import generate_synthetic_examples
from smeltery.llm.html.extraction import extract_main_text, fit_labeller
from smeltery.llm.html.network import Batch, BlockLabeller
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import create_df

TITLE = "A day at the docks"
FIRST = f"{generate_text(1, 50)}."
SECOND = f"{generate_text(2, 9)}."
THIRD = f"{generate_text(3, 70)}."
ARTICLE = "\n\n".join([TITLE, FIRST, SECOND, THIRD])
MENU = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/a>About us</a></ul>"
)
LAYOUTS = {
    "elements": f"""
        <header><h1>The Port Post</h1><nav>{MENU}</nav></header><div id=cookieBar><p>{generate_text(4, 20)}.</div>
        <main><article><header><h1>{TITLE}</h1></header><p>{FIRST}<div class=ad-slot>{generate_text(5, 9)}.</div>
        <ul><li>{SECOND}</ul><p>{THIRD}</article>
        <section id=comments><h2>Comments</h2><article><p>{generate_text(6, 40)}.</article></section></main>
        <aside><h3>More</h3><p>{generate_text(7, 30)}.</aside><form><p>Write to us<input></form><footer>© Port Post</footer>""",
    "names": f"""
        <body class="page has-sidebar"><div class=top-menu>{MENU}</div>
        <div class=entry-content><h2>{TITLE}</h2><div>{FIRST}</div><div>{SECOND}</div><div>{THIRD}</div></div>
        <div class=comment-list><div class=comment-body><p>{generate_text(6, 40)}.</div></div>
        <div class=sidebar><p>{generate_text(7, 30)}.</div><div id=site-footer>{generate_text(8, 12)}.</div>""",
    "a table": f"""
        <table><tr><td>{MENU}<td><h1>{TITLE}</h1><p>{FIRST}<p>{SECOND}<p>{THIRD}<tr><td>© 2020 Port Post</table>""",
    "prose all around": f"""
        <div>{MENU}</div><div><p>{generate_text(4, 20)}.</div><div><h1>{TITLE}</h1><p>{FIRST}<p>{SECOND}<p>{THIRD}</div>
        <div><p>{generate_text(7, 30)}.</div>""",
    "context alone": f"""
        <div class=q7>{MENU}</div><div class=zk><h1>{TITLE}</h1><p>{FIRST}<p>{SECOND}<p>{THIRD}</div>
        <div class=w2>{MENU}</div><div class=u9>© 2020 Port Post</div>""",
}


@pytest.fixture(scope="module")
def labeller(spark, small_dir):
    return fit_labeller(queries.read_table(spark, small_dir, "pages"))


def extract_texts(spark, labeller, html_pages: list[str | None]) -> list[str]:
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id long, html string", enumerate(html_pages))
    )
    return [row.text for row in sorted(extract_main_text(pages_df, labeller).collect())]


@pytest.mark.parametrize(
    "html, texts",
    [
        (
            "<p>a &amp;amp; <b>b</b>c<br>&#x64;&nbsp;\n e<p>f</div>g",
            ["a &amp; bc d e", "f", "g"],
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>c --><p>a<svg><g>s</g></svg>b",
            ["ab"],
        ),
        ("<div hidden><p>a</div><p style='display: none'>b<p>1 < 2", ["1 < 2"]),
        ("<div>" * 20_000 + "<![odd]>deep", ["deep"]),
    ],
    ids=["inline", "unshown", "hidden", "deep"],
)
def test_parse_blocks_splits_visible_text_on_block_tags(html, texts):
    assert [block.text for block in parse_blocks(html)] == texts


def test_gradients_match_finite_differences():
    pages, labels = zip(
        *generate_synthetic_examples([generate_text(1, 200)], 3, seed=0)
    )
    network = BlockLabeller()
    rng = np.random.default_rng(0)
    targets = np.concatenate(labels)
    for param, gradient in zip(
        network.parameters, network.gradients(Batch(pages), targets)
    ):
        perturbation = 1e-5 * rng.normal(size=param.shape)
        losses = []
        for step in (1, -2, 1):
            param += step * perturbation
            losses.append(
                -np.log(abs(1 - targets - network.probabilities(pages))).sum()
            )
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(spark, labeller, layout):
    assert extract_texts(spark, labeller, [LAYOUTS[layout]]) == [ARTICLE]


def test_extracts_exact_article_text_from_held_out_pages(spark, labeller, large_dir):
    def extract_expected_text(html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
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

    extracted = extract_main_text(
        queries.read_table(spark, large_dir, "pages"), labeller
    ).collect()
    assert (
        np.mean([row.text == extract_expected_text(row.html) for row in extracted])
        >= 0.998
    )


def test_labeller_accuracy_on_held_out_synthetic_pages(labeller):
    pages, labels = zip(
        *generate_synthetic_examples([generate_text(9, 5000)], 300, seed=99)
    )
    assert (
        np.mean((labeller.probabilities(pages) >= 0.5) == np.concatenate(labels)) > 0.97
    )


def test_extraction_handles_edge_case_pages(spark, labeller):
    long_page = "<article>" + f"<p>{SECOND}" * 5000
    texts = extract_texts(
        spark, labeller, [None, "", "<", f"<nav>{MENU}</nav>", FIRST, FIRST, long_page]
    )
    assert texts[:2] + texts[3:] == [
        "",
        "",
        "",
        FIRST,
        FIRST,
        "\n\n".join([SECOND] * 5000),
    ]


def test_training_and_extraction_handle_empty_input(spark):
    assert (
        extract_texts(
            spark,
            fit_labeller(
                create_df(spark, "html string", []), composed_pages=9, steps=2
            ),
            [],
        )
        == []
    )
