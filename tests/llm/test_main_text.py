"""Tests for main text extraction: parsing, decoding against brute force, and accuracy on held-out pages."""

import html
import re
from itertools import product

import numpy as np
import pytest

from tests.llm.layouts import BODY, LAYOUTS, NAV_LINKS, PARAGRAPHS, TITLE
from tests.llm.samples import LONG_TEXT, with_conflicting_columns
from tests.support import create_df, get_query_plan
from tillroll.llm.boosting import fit_trees
from tillroll.llm.dom import parse_pages
from tillroll.llm.main_text import (
    decode,
    default_extractor,
    extract_main_texts,
    fit_extractor,
    with_main_text,
)
from tillroll.llm.node_features import sum_over_subtree
from tillroll.llm.practice_pages import generate_synthetic_pages
from tillroll.llm.queries import page_main_texts

ARTICLE = "\n".join([TITLE, *PARAGRAPHS])


# The malformed markup is synthetic test data.
@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<P>a &amp;lt; b&#x21;\n\t <b>c</b>d&nbsp;e &amp", ["a &lt; b! cd e &"]),
        (
            "<p>one<p><b>two<br><br>three<ul><li>x<li>y</ul>z",
            ["one", "two", "three", "x", "y", "z"],
        ),
        (
            '<script>var t="</p>";</script >a<!-- <p>b --><style>p{}</style>c<SCRIPT>d',
            ["ac"],
        ),
        ('<a title="1 > 0" href=x/>link</a> 2 < 3 <4</i></div>', ["link 2 < 3 <4"]),
        (
            "<div hidden><p>a</div><p style='display: none'>b</p><select><option>c</select><svg/>d",
            ["d"],
        ),
        ("<p>a<button><div>b</div></button></p>c<div class='cut off", ["a", "c"]),
    ],
)
def test_parses_markup_into_text_blocks(page, blocks):
    assert [text for text in parse_pages([page]).texts if text] == blocks


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((5, 6000)).astype(np.float32)
    labels = (features[0] > 0.3) ^ (features[3] > 0.6)
    model = fit_trees(features[:, :5000], labels[:5000], n_trees=30, depth=3)
    assert np.mean((model.log_odds(features[:, 5000:]) > 0) == labels[5000:]) > 0.93


def test_decode_matches_brute_force_optimum():
    forest = parse_pages(["<div><p>aaa</p><p>b<br>cc</p></div><div></div>dddd"])
    weights = sum_over_subtree(forest, forest.chars)
    all_masks = map(np.array, product([False, True], repeat=len(weights)))
    valid_masks = [
        mask
        for mask in all_masks
        if mask[forest.parent[mask]].all() and weights[mask].all()
    ]
    for log_odds in np.random.default_rng(1).normal(0, 1, (200, len(weights))):
        best_mask = max(
            valid_masks, key=lambda mask, gains=log_odds * weights: gains[mask].sum()
        )
        assert decode(forest, log_odds).tolist() == best_mask.tolist()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_hand_written_layouts(layout):
    assert extract_main_texts(
        default_extractor(), [f"<html><body>{LAYOUTS[layout]}</body></html>"]
    ) == [ARTICLE]


def test_keeps_short_blocks_tables_and_links_in_article():
    snippet = "<ul><li>a<li>b</ul><table><tr><th>k<td>v</table><p><a href=x>See the full report</a> here.<h2>Costs</h2>"
    (text,) = extract_main_texts(
        default_extractor(),
        [LAYOUTS["semantic"].replace("<p>Until", f"{snippet}<p>Until")],
    )
    assert text == ARTICLE.replace(
        "Until", "a\nb\nk\nv\nSee the full report here.\nCosts\nUntil"
    )


def test_exact_match_rate_on_held_out_synthetic_pages():
    pages = generate_synthetic_pages(300, seed=1)
    forests = [parse_pages([page]) for page in pages]
    targets = [
        "\n".join(
            text for text, is_main in zip(dom.texts, dom.labelled_main) if is_main
        )
        for dom in forests
    ]
    assert (
        np.mean(
            [
                pred == target
                for pred, target in zip(
                    extract_main_texts(default_extractor(), pages), targets
                )
            ]
        )
        > 0.9
    )


def test_sample_page_text_matches_article_element(spark, sample_dir):
    def get_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = spark.read.parquet(f"{sample_dir}/pages.parquet").collect()
    expected = {
        (page.page_id, page.url, get_article(page.html), len(get_article(page.html)))
        for page in pages
    }
    assert set(map(tuple, page_main_texts(spark, sample_dir).collect())) == expected


def test_extractor_learns_from_custom_labels(spark):
    labelled = [
        (f'<h1>{TITLE}</h1>{BODY * (n % 3)}<ul data-main="1">{NAV_LINKS}</ul>',)
        for n in range(90)
    ] + [(None,)]
    model = fit_extractor(create_df(spark, "html string", labelled), max_pages=80)
    assert extract_main_texts(model, [f"<h1>x</h1>{BODY}<ul>{NAV_LINKS}</ul>"]) == [
        "Home\nLocal news\nSport\nWeather"
    ]


def test_handles_edge_case_pages(spark):
    cases = [
        (None, None, ""),
        (1, "", ""),
        (
            2,
            f"<nav><ul>{NAV_LINKS}</ul></nav><article></article><footer>{TITLE}</footer>",
            "",
        ),
        *[(3, LAYOUTS["semantic"], ARTICLE)] * 2,
        (4, f"<article><h1>{TITLE}</h1><p>{LONG_TEXT}", f"{TITLE}\n{LONG_TEXT}"),
        (5, "<div>" * 20_000 + LAYOUTS["semantic"], ARTICLE),
        (
            6,
            f"<nav>{NAV_LINKS}</nav><article><h1>{TITLE}</h1>{BODY * 3000}",
            "\n".join([TITLE, *PARAGRAPHS * 3000]),
        ),
        (7, PARAGRAPHS[0], PARAGRAPHS[0]),
    ]
    pages = with_conflicting_columns(
        create_df(spark, "page_id bigint, html string, text string", cases)
    )
    result_df = with_main_text(
        pages.withColumn("wanted", pages["text"]).withColumn("text", pages["html"])
    )
    assert "Exchange" not in get_query_plan(result_df)
    assert [row.page_id for row in result_df.collect() if row.text == row.wanted] == [
        row[0] for row in cases
    ]
    assert with_main_text(pages.limit(0)).isEmpty()
