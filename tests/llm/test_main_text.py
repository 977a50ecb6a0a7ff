"""Tests for main-text extraction. All pages are synthetic, except the input dataset pages used to fit the weights."""

import html
import re
import time
from random import Random

import pytest

from spokehouse.llm.corpus import read_table
from spokehouse.llm.main_text import (
    find_max_subarray,
    extract_main_text,
    fit_weights,
    main_text,
    extract_publisher_labels,
)
from spokehouse.llm.queries import page_texts
from tests.builders import values
from tests.llm.builders import (
    read_input_rows,
    generate_text,
    table,
    with_conflicting_columns,
)


def generate_line(seed, num_words):
    return " ".join(generate_text(seed, num_words).split())


TITLE, *BLOCKS = [
    generate_line(seed, num_words)
    for seed, num_words in enumerate([7, 60, 3, 45, 80, 2])
]
PARTS = {
    "title": f"<h1>{TITLE}</h1>",
    "paragraphs": "".join(f"<p>{block}</p>\n" for block in BLOCKS),
    "unclosed": "".join(f"<p><b>{block}" for block in BLOCKS),
    "breaks": "<br><br>".join(BLOCKS),
    "boxes": "".join(f'<div class="t">{block}</div>' for block in BLOCKS),
    "sections": "".join(
        f"<section><p>{'</p><p>'.join(part)}</p></section>"
        for part in (BLOCKS[:2], BLOCKS[2:])
    ),
    "interrupted": f'<div class="inline-ad">{generate_line(10, 20)}</div>'.join(
        f"<p>{block}</p>" for block in BLOCKS
    ),
    "linked_ads": f'<div><a href="/buy">{generate_line(10, 9)}</a></div>'.join(
        f"<p>{block}</p>" for block in BLOCKS
    ),
    "parts": "".join(
        f"<div><p>{'</p><p>'.join(part)}</p></div>" for part in (BLOCKS[:2], BLOCKS[2:])
    ),
    "signed": f'<li><a href="/who">Someone</a> today<p>{generate_line(11, 300)}</p></li>'
    * 4,
    "name": TITLE,
    "links": "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_line(n, 3)}</a>' for n in range(20, 28))
    + "</ul>",
    "short": generate_line(30, 12),
    "long": generate_line(31, 50),
    "longer": generate_line(32, 400),
}
LAYOUTS = {
    "semantic": "<header><h1>Site</h1>{short}</header><nav>{links}</nav><main><article><header>{title}</header>"
    "{interrupted}<footer>{short}</footer></article><section id='comments'><article><p>{longer}</p></article>"
    "</section></main><aside><p>{long}</p></aside><form><p>{short}</p></form><footer>{long}</footer>",
    "named boxes": "<body class='has-sidebar'><div id='cookieNotice'><p>{long}</p></div><div class='menu'>{links}</div>"
    "<div class='post tag-social'>{title}{interrupted}<div class='comment-list'><p>{longer}</p></div></div>"
    "<div class='sidebar'><p>{longer}</p></div>",
    "nameless boxes": "<div class='a1'>{links}</div><div class='a2'>{short}</div><div class='a3'>{title}{paragraphs}"
    "</div><div class='a4'><div class='c'><p>{long}</p></div><div class='c'><p>{long}</p></div></div>"
    "<div>{short}</div>",
    "classless boxes": "<div>{links}</div><div><p>{short}</p></div><div>{title}{unclosed}</div>"
    "<div><p>{long}</p></div>",
    "title apart": "<div class='a'>{links}</div><div class='b'>{title}</div><div class='c'>{paragraphs}</div>"
    "<div class='d'>{long}</div>",
    "table": "<table><tr><td colspan=2>{short}<tr><td>{links}<td>{title}{breaks}<tr><td>{long}</table>",
    "box per paragraph": "<div>{links}</div><div id='x'>{title}{boxes}</div><div>{short}</div>",
    "sections": "<div>{links}</div><div id='x'>{title}{sections}</div><div><p>{long}</p></div>",
    "page inside a form": "<form><div class='content-sidebar-wrap'><div>{title}{paragraphs}</div>"
    "<div class='sidebar'>{long}</div></div></form>",
    "teaser articles": "<div>{title}{paragraphs}</div><div id='x'><article>{short}</article>"
    "<article>{short}</article></div>",
    "comments inside the box": "<div>{links}</div><div>{title}{paragraphs}<div class='k'><h3>Two voices</h3>"
    "<div class='c'><p>{long}</p></div><div class='c'><p>{long}</p></div></div></div>",
    "title above plain boxes": "<div><div>{links}</div>{title}<div>{paragraphs}</div><div><p>{long}</p></div></div>",
    "site name as a title": "<div class='a'><h1>Site</h1><p>{short}</p></div><div class='b'>{title}{breaks}</div>",
    "flat": "{links}<hr>{title}{paragraphs}<hr>{links}",
    "flat between menus": "<p>{short}</p><div>{links}</div>{title}{paragraphs}<div>{links}</div><p>{short}</p>",
    "nameless adverts in a box": "<div>{links}</div><div>{title}{linked_ads}</div><div>{short}</div>",
    "nameless adverts in an article": "<article>{title}{linked_ads}<div><h3>More</h3>{links}</div></article>",
    "article in parts": "<div>{links}</div><div>{title}{parts}<div><ol>{signed}</ol></div></div><div>{short}</div>",
    "comments as a list": "<div>{title}{paragraphs}</div><div><h3>Four voices</h3><ol>{signed}</ol></div>",
    "title in a lower heading": "<title>{name} | Site</title><div class='a'><h2>{name}</h2>{paragraphs}</div>"
    "<div class='b'><h2>Site</h2><p>{longer}</p></div>",
}


@pytest.fixture(scope="module")
def weights(spark, sample_data):
    return fit_weights(
        extract_publisher_labels(read_table(spark, sample_data, "pages"))
    )


def test_max_subarray_matches_brute_force():
    rng = Random(1)
    for _ in range(300):
        scores = [rng.randint(-5, 4) for _ in range(rng.randrange(12))]
        subarrays = (
            scores[start:end]
            for end in range(len(scores) + 1)
            for start in range(end + 1)
        )
        assert sum(scores[find_max_subarray(scores)]) == max(map(sum, subarrays))
    assert find_max_subarray([2, -2, -1, 2]) == slice(0, 1)


def test_weights_are_positive_for_words_and_negative_for_tags(weights):
    assert all(
        weight > 0 if kind.endswith("word") else weight < 0
        for (_, kind), weight in weights.items()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(weights, layout):
    assert main_text(LAYOUTS[layout].format(**PARTS), weights) == " ".join(
        [TITLE, *BLOCKS]
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; b&#233;&#x6F22; &copy</p>", "a &lt; bé漢 ©"),
        (
            "<article><p>un<b>bro</b>ken\n\t line<br>next</p><p>1 < 2</p></article>",
            "unbroken line next 1 < 2",
        ),
        (
            "<p>a<script>x='</p><p>no'</script><!-- <p>no --><STYLE>p{}</STYLE> b<img alt='x > y'></p>",
            "a b",
        ),
        (
            "<article><a href=x>All link</a><ul><li>one<li>two</ul><p hidden>no</p></article>",
            "All link one two",
        ),
        (
            "<pre>x = 1 <span class='comment'># one</span><button>Copy</button></pre>",
            "x = 1 # one",
        ),
        (
            "<article><div><h1><a href=x>Name</a></h1></div><table><td><a href=x>a</a><td>b</table>",
            "Name a b",
        ),
        (
            "<article><div class=p>a</div><div class=p><a href=x>b</a></div><div class=p>c</div></article>",
            "a b c",
        ),
        ("<title>no</title>plain text <a href='x", "plain text"),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
    ],
)
def test_handles_markup_html_entities_and_whitespace(weights, page, text):
    assert main_text(page, weights) == text


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        "<a b='",
        "<!--",
        "<script>",
        "<div>x",
        "</b>",
        "<p><b>x",
        "<b><div></b>",
        "<h1>x<div><p>y",
    ],
)
def test_malformed_pages_take_linear_time(weights, piece):
    start = time.process_time()
    main_text(piece * 50_000, weights)
    assert time.process_time() - start < 10


def test_weights_are_learned_from_labelled_pages(spark):
    page = (
        f"<div><h1>Title</h1><p>{generate_line(1, 40)}</p><div>Credit line</div></div>"
    )
    for label in (
        f"Title {generate_line(1, 40)}",
        f"Title {generate_line(1, 40)} Credit line",
    ):
        labelled_df = table(
            spark,
            [(page, label)] * 200 + [(None, None)],
            "html string, main_text string",
        )
        assert main_text(page, fit_weights(labelled_df)) == label


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_line(2, 200_000)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<p>x"),
        (3, "u", "<p>x"),
        (None, "u", f"<article>{long_text}"),
    ]
    pages_df = with_conflicting_columns(
        table(spark, rows, "page_id bigint, url string, html string, text string")
    )
    priors = fit_weights(extract_publisher_labels(pages_df.limit(0)))
    for weights in (priors, fit_weights(extract_publisher_labels(pages_df))):
        actual = values(extract_main_text(pages_df, weights))
        assert actual == [
            (1, None, ""),
            (2, "u", ""),
            (3, "u", "x"),
            (3, "u", "x"),
            (None, "u", long_text),
        ]
    assert extract_main_text(pages_df.limit(0), priors).isEmpty()


def test_extracts_dataset_articles_with_and_without_semantic_markup(
    spark, larger_data, weights
):
    expected, non_semantic_matches = [], 0
    for page_id, url, page in read_input_rows(
        larger_data, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
        non_semantic_page = re.sub(
            r"<(/?)(?:nav|article|footer|div)[^>]*>", r"<\1div>", page
        )
        non_semantic_matches += main_text(non_semantic_page, weights) == text
    assert values(page_texts(spark, larger_data)) == sorted(expected)
    assert non_semantic_matches >= 0.95 * len(expected)
