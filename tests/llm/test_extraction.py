"""Tests for HTML parsing, tree model inference and content extraction on unseen pages."""

import itertools
import random

import numpy as np
import pytest

from rollbook.llm import dom, naming
from rollbook.llm.extraction import ContentExtractor
from rollbook.llm.tree_model import Forest, TreeModel
from tests.llm.corpus import get_physical_plan, prose, with_conflicting_columns
from tests.support import assert_rows_equal, make_df


def generate_page(rng: random.Random) -> tuple[str, str]:
    """Return (html, main_text) for a page where only ancestor elements distinguish content from boilerplate."""

    def generate_paragraphs() -> tuple[str, list[str]]:
        texts = [
            prose(rng, rng.choice([1, 3, 20, 80])) for _ in range(rng.randint(1, 5))
        ]
        return "".join(f"<p>{text}" for text in texts), texts

    headline, (body, texts) = prose(rng, 5), generate_paragraphs()
    sections = [
        f'<div class="story"><h1>{headline}</h1><div>{body}</div></div>',
        f'<div id="userComments"><div>{generate_paragraphs()[0]}</div></div>',
        f"<aside>{generate_paragraphs()[0]}</aside>",
        f'<ul><li><a href="/">{prose(rng, 1)}</a><li><a href="/">{prose(rng, 2)}</a></ul>',
    ]
    rng.shuffle(sections)
    return "".join(sections), "\n".join([headline, *texts])


def make_labelled_pages_df(spark, rows):
    return make_df(spark, rows, "html string, main_text string")


@pytest.fixture(scope="module")
def extractor(spark):
    rng = random.Random(0)
    return ContentExtractor.fit(
        make_labelled_pages_df(
            spark,
            [generate_page(rng) for _ in range(120)] + [(None, "a"), ("<p>a", None)],
        )
    )


@pytest.mark.parametrize(
    ("source", "runs"),
    [
        (
            "<title>t</title><style>p{}</style><SCRIPT>a='</p>'</script ><!-- <p>x -->a",
            ["a"],
        ),
        (
            "<p>a <b>b</b>c\n\t d<br>e<p>&amp;lt; &#233;&nbsp;&copy</p> ",
            ["a bc d e", "&lt; é ©"],
        ),
        (
            '<div title="a>b">x<svg/>y<svg><text>z</text></svg></div>1 < 2 <3',
            ["xy", "1 < 2 <3"],
        ),
        (
            "</div></p><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>f<hr>g",
            list("abcdefg"),
        ),
        ("<p>cut off <a href='x", ["cut off"]),
        ("a<script>never closed<p>b", ["a"]),
        ("a<!-->b<!-- x --!>c<video><p>Cannot be played</video>", ["abc"]),
        (
            "<p>a <span hidden>x<span>y</span><br>z</span>b<img hidden>c<i style='display: none'>x<p>d",
            ["a bc", "d"],
        ),
        (
            '<p><a title="the hidden truth">a</a> <span class=share>b</span> c',
            ["a b c"],
        ),
        (
            "<pre><span class=comment># a</span> b</pre><div><b>c</b> <i class=notice>d</i></div>",
            ["# a b", "c d"],
        ),
        pytest.param(
            f"&#{'9' * 5000};&#{'0' * 5000}65;&#{'0' * 5000};",
            ["\ufffdA\ufffd"],
            id="long references",
        ),
    ],
)
def test_parse_extracts_visible_text_runs(source, runs):
    assert [node.text for node in dom.parse(source) if node.text] == runs


def test_parse_closes_unclosed_elements_like_a_browser():
    nodes = dom.parse("<div><p>a<p><a href=x>bb</a></div><div></div><ul><li>c<li>d")
    elements = [
        (node.tag, nodes[node.parent].tag, node.chars, node.link_chars)
        for node in nodes[1:]
        if not node.text
    ]
    assert elements[:3] == [
        ("div", "#root", 3, 2),
        ("p", "div", 1, 0),
        ("p", "div", 2, 2),
    ]
    assert elements[3:] == [
        ("ul", "#root", 2, 0),
        ("li", "ul", 1, 0),
        ("li", "ul", 1, 0),
    ]


def test_inline_boilerplate_between_blocks_gets_separate_node():
    nodes = dom.parse(
        "<p>a</p> <span class=ad><span>b</span>c</span>d<hr><site-footer>e</site-footer><x-bold>f"
    )
    runs = [(node.text, nodes[node.parent].tag) for node in nodes if node.text]
    assert runs == [
        ("a", "p"),
        ("b", "span"),
        ("c", "span"),
        ("d", "#root"),
        ("e", "site-footer"),
        ("f", "#root"),
    ]


@pytest.mark.parametrize(
    ("attributes", "furniture"),
    [
        (" class=commentlist", True),
        (' id="pagefooter"', True),
        (" class='col topnav'", True),
        (" hidden", True),
        (" class=commentary", False),
        (" class='lead unrelated canvas'", False),
        (' data-hidden title="a hidden footer"', False),
    ],
)
def test_detects_boilerplate_from_attributes(attributes, furniture):
    assert naming.is_boilerplate("div", attributes) == furniture


def test_message_passing_matches_brute_force_marginals_and_gradients():
    rng = np.random.default_rng(0)
    parents = [-1, 0, 1, 1, 0, 4, 5, -1, 7, -1]
    kinds = rng.integers(2, size=10)
    model = TreeModel(2 * rng.normal(size=10), 2 * rng.normal(size=(2, 2, 2)))
    states = np.array(list(itertools.product([0, 1], repeat=10)))
    edge_scores = (
        model.edges[kinds[i], states[:, parent], states[:, i]]
        for i, parent in enumerate(parents)
        if parent >= 0
    )
    potentials = np.exp(states @ model.weights + sum(edge_scores))
    forest = Forest(parents, kinds, [[node] for node in range(10)])
    assert model.marginals(forest) == pytest.approx(
        potentials @ states / potentials.sum()
    )

    edge_counts = np.zeros((len(states), 2, 2, 2))
    for node, parent in enumerate(parents):
        edge_counts[
            np.arange(len(states)), kinds[node], states[:, parent], states[:, node]
        ] += (parent >= 0)
    weight_grads, edge_grads = model.gradients(forest, states[757])
    assert weight_grads == pytest.approx(
        states[757] - potentials @ states / potentials.sum()
    )
    assert edge_grads == pytest.approx(
        edge_counts[757] - np.average(edge_counts, axis=0, weights=potentials)
    )


def test_removes_boilerplate_from_unseen_pages(spark, extractor, capsys):
    rng = random.Random(1)
    extracted_df = extractor.extract(
        make_labelled_pages_df(spark, [generate_page(rng) for _ in range(100)])
    )
    assert all(
        row.text == row.main_text and row.confidence > 0.8
        for row in extracted_df.collect()
    )
    assert "Exchange" not in get_physical_plan(extracted_df, capsys)


def test_extract_handles_edge_case_pages(spark, extractor):
    template = '<div class="story"><h1>Head line</h1><div>{}</div></div>'
    long_page = (
        template.format("<p>ka lo mi tu ra ne" * 20_000),
        "Head line" + "\nka lo mi tu ra ne" * 20_000,
    )
    duplicate_page = template.format("<p>a &lt;b&gt; c"), "Head line\na <b> c"
    rows = [
        (None, ""),
        ("", ""),
        ("<script>x</script><p> </p>", ""),
        long_page,
        duplicate_page,
        duplicate_page,
    ]
    rows.append(
        (
            duplicate_page[0]
            + '<div id="userComments"><div>'
            + f"<p>{'kalo ' * 80}" * 500,
            duplicate_page[1],
        )
    )
    rows += [("<aside>" * 5000 + "<a href=x>deep", ""), ("<" + "a='" * 100_000, "")]
    extracted_df = extractor.extract(
        with_conflicting_columns(
            make_labelled_pages_df(spark, rows), ["text", "confidence", "note"]
        )
    )
    assert_rows_equal(
        extracted_df.selectExpr("text = main_text", "note"),
        [(True, "kept")] * len(rows),
    )


def test_fit_and_extract_handle_empty_input(spark, extractor):
    assert extractor.extract(make_labelled_pages_df(spark, [])).collect() == []
    assert (
        ContentExtractor.fit(make_labelled_pages_df(spark, []))
        .extract(make_labelled_pages_df(spark, [("<p>a",)]))
        .first()
        .text
        == ""
    )
