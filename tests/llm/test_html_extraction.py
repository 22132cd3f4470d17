"""Tests for main-text extraction from HTML. All pages are synthetic."""

import random
import re
from html import unescape
from itertools import combinations, product

import pytest

from rowgraft.llm import html_extraction
from rowgraft.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_content_blocks,
    extract_main_text,
    learn_block_weights,
)
from rowgraft.llm.min_cut import min_cut_labels
from rowgraft.llm.queries import read_corpus_table, page_texts
from tests.comparing import to_multiset
from tests.llm.corpora import index_by_key, random_text, load_sample_rows

LINKS = "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(5))
LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1><nav><ul>{links}</ul></nav></header><main><article><header>"
        "<h1>{title}</h1><p>By somebody</p></header>{first}<div class='ad-slot'>{other}</div>{rest}"
        "<footer>{other}</footer><section id='comments'><article><p>{long}</p></article></section>"
        "</article><aside><p>{other}</p></aside></main><form><label>{other}</label></form>"
    ),
    "classes": (
        "<div class='cookieNotice'><p>{other}</p></div><div class='content-sidebar-wrap'>"
        "<div class='post has-comments'><h1>{title}</h1>{first}<span class='promo'>{other}</span>"
        "{rest}</div><div class='sidebar'><p>{other}</p></div></div><div id='footer'>{other}</div>"
    ),
    "anonymous": (
        "<div class='c1'><ul>{links}</ul></div><div><p>{other}</p></div><div class='c2'><div>"
        "<h1>{title}</h1><div>{first}{rest}</div></div><div><ul>{links}</ul></div></div>"
        "<div><div><b>ann</b><p>{other}</p></div><div><b>bo</b><p>{other}</p></div></div>"
    ),
    "flat": "<div>{other}</div><ul>{links}</ul><h1>{title}</h1>{first}{rest}<div>{other}</div>",
    "interrupted": (
        "<div class='a'><h1>{title}</h1>{first}</div><div class='b'><p>{other}</p></div>"
        "<div class='a'>{rest}</div><div class='c'><p>{other}</p></div>"
    ),
    "inner articles": (
        "<article><h1>{title}</h1>{first}<article>{rest}</article><section>"
        "<article><p>{long}</p></article><article><p>{other}</p></article></section></article>"
    ),
    "labelled": (
        "<main><h1>{title}</h1><h4>2 comments</h4>{first}<div><span>Advertisement</span><p>{other}"
        "</div><div><h3>Related articles</h3><p>{other}</p></div><div>Advertisement</div>{rest}"
        "<h2>Reader comments (2)</h2><h3>ann</h3><p>{long}</p><h3>bo</h3><p>{other}</p></main>"
    ),
    "table": (
        "<form><table><tr><td><ul>{links}</ul><td><h1>{title}</h1>{first}{rest}"
        "<tr><td colspan=2>&copy; Somebody</table></form>"
    ),
}

# Article content with boilerplate-like names, and comment sections without them.
MISLEADING_LAYOUTS = {
    "wrapper": "<section class='legal-news'><h1>{title}</h1>{a}{b}{c}</section>",
    "named wrapper": "<section class='social-news'><h1>{title}</h1>{a}{b}{c}</section>",
    "paper": (
        "<article><h1>{title}</h1><section id='results'><h2>Results</h2>{a}</section>"
        "<section id='discussion'><h2>Discussion</h2>{b}{c}</section></article>"
    ),
    "columns": "<article><h1>{title}</h1>{a}<div class='side-by-side'>{b}</div>{c}</article>",
    "nested columns": (
        "<div><h1>{title}</h1>{a}<div class='side-by-side'><div>{b}</div><div>{b}</div></div>{c}"
        "</div>"
    ),
    "example": (
        "<article><h1>{title}</h1>{a}<div class='response-example'><pre>[200, 'OK']</pre></div>{b}"
        "</article>"
    ),
    "opening": "<article><header><h1>{title}</h1><p>By NOT</p>{a}</header>{b}{c}</article>",
    "guide": (
        "<article><h1>{title}</h1>{a}<h2>Comments</h2>{b}<h2>Loops</h2>{c}<h2 NOT>Comments</h2>"
        "<p>NOT bad, and thanks for writing all of this down.</p></article>"
    ),
    "last chapter": (
        "<article><h1>{title}</h1>{a}<h2>Comments</h2><p>A comment begins with a hash sign and is "
        "skipped.</p>{b}</article>"
    ),
    "chapters": (
        "<main><h1>{title}</h1><section id='comments'><h2>Comments</h2>{a}</section>"
        "<section id='loops'><h2>Loops</h2>{b}</section></main>"
    ),
    "thread": (
        "<main><h1>{title}</h1>{a}{b}<div id='talk_thread'><p>NOT what I expected to read.</p>"
        "<p>NOT sure that I agree with it.</p></div></main>"
    ),
    "thoughts": (
        "<article><h1>{title}</h1>{a}{b}<h2 NOT>3 thoughts on \u201c{title}\u201d</h2>"
        "<ol><li><p>NOT what I expected to read.</p></ol></article>"
    ),
    "signed": (
        "<main><h1>{title}</h1>{a}{b}<div><div><b>NOT ann</b><p>NOT what I expected to read.</p>"
        "</div><div><b>NOT bo</b><p>NOT sure that I agree with it.</p></div></div></main>"
    ),
    "late body": "<article><h1>{title}</h1>{a}<div id='more'>{b}{c}</div></article>",
}


def make_misleading_page(layout: str, num_words: int) -> tuple[str, list[str]]:
    """Build a page and its expected content blocks. Boilerplate has NOT in its tag or text."""
    rng = random.Random(num_words)
    paragraphs = {name: f"<p>{random_text(rng, num_words)}.</p>" for name in "abc"}
    article = MISLEADING_LAYOUTS[layout].format(title=random_text(rng, 5), **paragraphs)
    html = f"<nav><ul>{LINKS}</ul></nav>{article}<footer>NOT this</footer>"
    blocks = re.findall("<([^>]*)>([^<]+)", article)
    return html, [text for tag, text in blocks if "NOT" not in tag + text]


def make_synthetic_page(layout: str, seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    title, first, *rest = (
        random_text(rng, num_words) + "." for num_words in (5, 60, 2, 45, 70)
    )
    html = (
        LAYOUTS[layout]
        .format(
            links=LINKS,
            title=title,
            first=f"<p>{first}",
            rest="".join(f"<p>{paragraph}</p>" for paragraph in rest),
            other=random_text(rng, 25) + ".",
            long=random_text(rng, 400),
        )
        .replace(f"{first}<span", f"{first}</p><span")
    )
    return f"<title>{title}</title><body>{html}", " ".join([title, first, *rest])


def test_min_cut_cost_matches_brute_force_minimum():
    rng = random.Random(1)
    for _ in range(200):
        gains = [rng.randint(-9, 9) for _ in range(7)]
        pairs = rng.choices(list(combinations(range(7), 2)), k=10)
        edges = [(*pair, rng.randint(0, 6)) for pair in pairs]
        costs = {
            labels: sum(
                weight for src, dst, weight in edges if labels[src] != labels[dst]
            )
            - sum(gain for gain, label in zip(gains, labels, strict=True) if label)
            for labels in product([False, True], repeat=7)
        }
        assert costs[tuple(min_cut_labels(gains, edges))] == min(costs.values())


def test_extraction_generalizes_to_unseen_layouts(spark, table, tiny_extract):
    semantic_df = table(
        "html string",
        *((make_synthetic_page("semantic", seed)[0],) for seed in range(30)),
    )
    learned_weights = [
        learn_block_weights(pages_df, max_pages=20)
        for pages_df in (semantic_df, read_corpus_table(spark, tiny_extract, "pages"))
    ]
    assert PRIOR_WEIGHTS not in learned_weights
    for weights, layout, seed in product(
        [PRIOR_WEIGHTS, *learned_weights], LAYOUTS, range(100, 110)
    ):
        html, expected = make_synthetic_page(layout, seed)
        assert " ".join(extract_content_blocks(html, weights)) == expected, layout


@pytest.mark.parametrize("layout", MISLEADING_LAYOUTS)
def test_misleading_names_do_not_override_page_structure(layout):
    for num_words in (9, 25, 80):
        html, expected = make_misleading_page(layout, num_words)
        assert extract_content_blocks(html) == expected


@pytest.mark.parametrize("layout", ["columns", "example"])
def test_ambiguous_block_is_dropped_without_smoothness_edges(layout, monkeypatch):
    html, expected = make_misleading_page(layout, 25)
    monkeypatch.setattr(html_extraction, "_smoothness_edges", lambda blocks: [])
    assert len(extract_content_blocks(html)) == len(expected) - 1


def test_link_is_kept_between_paragraphs_but_dropped_in_link_list():
    link = '<p><a href="/x">the full report</a></p>'
    paragraph = "<p>A sentence of the story.</p>"
    assert (
        len(extract_content_blocks(f"<article>{paragraph}{link}{paragraph}</article>"))
        == 3
    )
    assert (
        len(
            extract_content_blocks(
                f"<article>{paragraph}<div>{link * 4}</div></article>"
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x1F642;&nbsp;x &amp;amp; &am",
            "a&b <i> é🙂 x &amp; &am",
        ),
        (
            "<p> un<b>bro</b>ken\n\tline<br>next<p><b>open<p>last",
            "unbroken line next open last",
        ),
        ("<p>a<script>x='</p><p>no'</script>b<!-- <p>no --><style>p{}</style>c", "abc"),
        (
            "<p>a</p><p hidden>no</p><div style='display: none'><p>no</div><button>no</button>",
            "a",
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>1<td>2</table><pre> x\n y</pre>",
            "a b 1 2 x y",
        ),
        (
            "<b><p>one</b>two</p></div></span><![odd]>three<img alt='a > b'>",
            "onetwo three",
        ),
        ("<p>a<h2 id='side-effects'>Side effects</h2><p>b", "a Side effects b"),
        (
            "<p>a<section id='related-work'><h2>Related work</h2><p>b</section>",
            "a Related work b",
        ),
        ("<p>a<section id='related-box'><h2>Elsewhere</h2><p>no</section>", "a"),
        (
            "<li>a <i class='legal'>term</i> stays. <i class='ad'>no</i>",
            "a term stays.",
        ),
    ],
)
def test_extracts_text_from_edge_case_markup(inside, text):
    assert (
        " ".join(extract_content_blocks(f"<article>{inside}</article><footer>no"))
        == text
    )


def test_extraction_does_not_raise_on_fuzzed_markup():
    rng = random.Random(2)
    tags = "p h1 li td tr article main nav header a b div form noscript svg title script".split()
    tag_templates = ["<{}>", "</{}>", "<{} class=ad>", "<{}/>"]
    fragments = [template.format(tag) for tag in tags for template in tag_templates]
    fragments += ["word. "] * 30 + [
        "<",
        "&#",
        "<!",
        "<![",
        "<!--",
        "</>",
        "<?",
        "&#99999999999;",
        "\0",
    ]
    for _ in range(2000):
        extract_content_blocks("".join(rng.choices(fragments, k=25)))
    assert extract_content_blocks("<p>a &#" + "1" * 5000 + "; b") == ["a \ufffd b"]


def test_handles_edge_case_rows(cluttered):
    nested_html = "<article>" + "<div><p>Deep down.</p>" * 5000
    pages = [
        (1, None),
        (2, ""),
        (3, "<nav>menu</nav>"),
        (4, nested_html),
        *[(None, "Just text.")] * 2,
    ]
    df = cluttered("page_id long, html string", pages).withColumnRenamed("rule", "TEXT")
    assert to_multiset(
        extract_main_text(df, learn_block_weights(df)).select("page_id", "text")
    ) == to_multiset(
        [(1, ""), (2, ""), (3, ""), (4, " ".join(["Deep down."] * 5000)), *pages[-2:]]
    )
    assert learn_block_weights(df.limit(0)) == PRIOR_WEIGHTS
    assert extract_main_text(df.limit(0)).collect() == []


def test_job_extracts_article_text_from_sample(spark, small_extract):
    rows_by_id = index_by_key(page_texts(spark, small_extract))
    for page in load_sample_rows(small_extract, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        assert [*rows_by_id[page["page_id"]].values()] == [
            page["page_id"],
            page["url"],
            text,
            len(text),
        ]
