from random import Random

import pytest

from tests.llm.corpus import prose, with_conflicting_columns
from tests.support.results import rows
from tillhouse.frames import literal_frame
from tillhouse.llm.html_blocks import text_blocks
from tillhouse.llm.html_examples import generate_example_pages
from tillhouse.llm.main_text import extract_main_text, train_block_tree

FIRST, SECOND, OTHER = (prose(Random(seed), 50) for seed in range(3))
LINKS = (
    "<ul><li><a href=/a>Home</a><li><a href=/b>About us</a><li><a href=/c>News</a></ul>"
)

# Synthetic HTML pages, each paired with its expected main text.
PAGES = {
    "named elements": (
        f"""<!DOCTYPE html><title>No</title><script>let end = "</p>";</script><header><h1>Site</h1>
        <nav>{LINKS}</nav></header><div class="cookieBar">{OTHER}</div><!-- <p>no</p> -->
        <article><header><h1>Fish &amp; chips</h1></header><p>{FIRST}<div class="ad-slot">{OTHER}
        </div><p>So.<p><b>Caf&eacute;</b>s   are
        <i>op</i>en&#33;<br>Next line<form>{OTHER}</form></article><aside>{OTHER}</aside>
        <section id=comments><article>{OTHER}</article></section><footer>{OTHER}""",
        f"Fish & chips\n{FIRST}\nSo.\nCafés are open!\nNext line",
    ),
    "class names": (
        f"""<body class="sidebar-left"><form><div class="wrap has-ads"><div id="top-menu">{LINKS}
        </div><div class="entry-content"><h1>Title</h1><p>{FIRST}</p><h2>Part</h2><ul><li>one<li>two
        </ul><p>{SECOND} <a href=x>source</a></p></div><div class="sidebar"><p>{OTHER}</div>
        <div class="comment-list"><p>{OTHER}</div><div>Small print</div></div></form>""",
        f"Title\n{FIRST}\nPart\none\ntwo\n{SECOND} source",
    ),
    "bare elements": (
        f"<div>{LINKS}</div><div><h1>Title</h1><p>{FIRST}<p>Yes.<p>{SECOND}</div>{LINKS}<p>© Site",
        f"Title\n{FIRST}\nYes.\n{SECOND}",
    ),
    "class names that say nothing": (
        f"""<div class=a1><p>{OTHER}</div><div class=b2>{LINKS}</div><div class=c3><div class=d4>
        <h1>Title</h1><div>{FIRST}</div><div>Yes.</div><div>{SECOND}</div><div>End.</div></div>
        <div class=e5><h3>Replies</h3><div><b>Kim</b><p>{OTHER}</div><div><p>{OTHER} {OTHER}</div>
        </div></div><div class=f6>{OTHER}</div>""",
        f"Title\n{FIRST}\nYes.\n{SECOND}\nEnd.",
    ),
    "sections and teasers": (
        f"""<main><article><h1>Title</h1><section><p>{FIRST}</section><section><p>{SECOND}</section>
        <article>{OTHER}</article></article><article><h2>Next</h2><p>Read on</article></main>""",
        f"Title\n{FIRST}\n{SECOND}",
    ),
    "a short article with a misleading class": (
        f"""<article class="comments-open"><h1>Title</h1><p>Short.</article><aside>{OTHER}""",
        "Title\nShort.",
    ),
    "a linked headline in a header": (
        f"""<div class=post><div class=post-header><h1><a href=/>Title</a></h1>By Kim</div>
        <div class=post-body><p>{FIRST}<p>{SECOND}</div></div>""",
        f"Title\n{FIRST}\n{SECOND}",
    ),
    "no markup": (FIRST, FIRST),
    "a short fragment": (
        "<p>One line.</p><p>And another.</p>",
        "One line.\nAnd another.",
    ),
    "an article of one word": (f"<div>{OTHER}</div><article>Word</article>", "Word"),
    "only a menu": (LINKS, ""),
    "very long": (f"<article>{f'<p>{FIRST}' * 20_000}", "\n".join([FIRST] * 20_000)),
    "empty": ("", ""),
    "null": (None, ""),
}


def make_pages(spark, page_rows):
    return literal_frame(spark, page_rows, "html string, text string")


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_example_pages(spark))


@pytest.mark.parametrize(("html", "text"), PAGES.values(), ids=PAGES)
def test_extracts_main_text_without_boilerplate(spark, tree, html, text):
    extracted_df = extract_main_text(
        with_conflicting_columns(make_pages(spark, [(html, "old")] * 2)), tree
    )
    assert rows(extracted_df, "text", "blocks") == [(text, "mine")] * 2


def test_accuracy_on_held_out_examples(spark, tree):
    held_out_df = generate_example_pages(spark, seed=1).withColumnRenamed(
        "text", "expected"
    )
    correct_df = extract_main_text(held_out_df, tree).filter("text = expected")
    assert correct_df.count() > 0.9 * held_out_df.count()


def test_tree_learns_from_training_labels(spark):
    links_only_tree = train_block_tree(
        make_pages(spark, [(f"{LINKS}<p>{FIRST}", "Home\nAbout us\nNews")])
    )
    extracted_df = extract_main_text(
        make_pages(spark, [(f"<p>{SECOND}<p><a href=/>More", None)]), links_only_tree
    )
    assert rows(extracted_df, "text") == [("More",)]


def test_handles_empty_inputs(spark, tree):
    assert (
        train_block_tree(make_pages(spark, [(None, "text"), ("<p>page", None)])) is True
    )
    assert rows(extract_main_text(make_pages(spark, []), tree)) == []


MALFORMED_PAGES = {
    "stray signs and tags": (
        "1 < 2 </b></div> a<3 &nope; &lt;p&gt;",
        ["1 < 2", "a<3 &nope; <p>"],
    ),
    "a bracket in a value": ("<P title='a > b' x=\"'\">text", ["text"]),
    "an open script": ("shown<script>if (a < b) <p>no", ["shown"]),
    "an open comment": ("shown<!-- <p>no", ["shown"]),
    "hidden parts": ("a<span hidden>b</span><svg><text>c</text></svg><svg/>d", ["ad"]),
    "a huge character number": (f"&#{'9' * 5000};&#{'0' * 5000}65;", ["�A"]),
    "deep nesting": ("<div><b>" * 50_000 + "deep" + "</i>" * 50_000, ["deep"]),
    "endless open tags": ("shown" + "<a <a" * 100_000, ["shown"]),
}


@pytest.mark.parametrize(
    ("html", "texts"), MALFORMED_PAGES.values(), ids=MALFORMED_PAGES
)
def test_text_blocks_handles_malformed_html(html, texts):
    assert [block.text for block in text_blocks(html)] == texts
