import html
import re

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import create_df_with_extra_columns, collect_sorted_rows
from tillbook.llm.html_text import extract, extract_main_text
from tillbook.llm.queries import extract_page_texts
from tillbook.llm.tables import read_table

ARTICLE_TEXT = (
    "The ferry left the harbour at dawn and reached the island before the rain set in. "
    * 4
    + "It stayed."
)


def test_extracts_article_blocks_from_pages(spark, typical_dir):
    def build_expected_row(page):
        blocks = re.split(
            "<p>|</h1>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        return page.page_id, page.url, text, len(text)

    pages = read_table(spark, typical_dir, "pages").collect()
    assert collect_sorted_rows(extract_page_texts(spark, typical_dir)) == sorted(
        map(build_expected_row, pages)
    )


def test_text_distribution_identifies_article_without_semantic_markup():
    links = "".join(
        f"<li><a href='/{n}'>Another story that readers may like, number {n}</a>"
        for n in range(20)
    )
    page = f"""<div><div>Harbour News</div><ul>{links}</ul></div>
        <div><div><h2>Ferry</h2><p>{ARTICLE_TEXT}<p>Yes.<p>No.<p>Why?<p>So.<p>{ARTICLE_TEXT}<p>The end.</div></div>
        <div><div>Buy tickets now</div></div><div><div>All rights reserved</div></div>"""
    assert extract(page).split("\n") == [
        "Ferry",
        ARTICLE_TEXT,
        "Yes.",
        "No.",
        "Why?",
        "So.",
        ARTICLE_TEXT,
        "The end.",
    ]


def test_replacing_containers_with_plain_divs_rarely_changes_extracted_text(
    typical_dir,
):
    pages = pq.read_table(f"{typical_dir}/pages.parquet")["html"].to_pylist()
    div_pages = [
        re.sub(r"<(/?)(?:article|nav|footer|div)\b[^>]*>", r"<\1div>", page)
        for page in pages
    ]
    assert sum(
        extract(page) == extract(div_page) for page, div_page in zip(pages, div_pages)
    ) >= 0.95 * len(pages)


def test_keeps_short_blocks_only_between_long_blocks():
    blocks = [
        "Buy tickets now",
        ARTICLE_TEXT,
        "Yes.",
        ARTICLE_TEXT,
        "All rights reserved",
    ]
    assert (
        extract("".join(f"<div>{block}</div>" for block in blocks)).split("\n")
        == blocks[1:-1]
    )


def test_removes_boilerplate_even_inside_article():
    page = f"""<body class="has-sidebar"><header><h1>Site</h1></header><div id="cookieNotice">{ARTICLE_TEXT}</div>
        <main><article><header><h1>Title</h1></header><p>One.</p><div class="ad-slot"><div>{ARTICLE_TEXT}</div></div>
        <script>if (a < b) document.write("</p><p>text")</script><style>p {{}}</style><!-- <p>old</p> -->
        <form><p>Sign up<input></form><p hidden>Secret</p><p>Two.</p><aside>{ARTICLE_TEXT}</aside>
        <footer>Tags</footer></article>
        <section class="comments"><article><p>{ARTICLE_TEXT}</p></article></section></main><footer>{ARTICLE_TEXT}</footer>"""
    assert extract(page) == "Title\nOne.\nTwo."


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a\n\t<b>b</b>c &amp;lt; &#233;&#xE9;&eacute;&nbsp;&lt;p&gt; </p>",
            "a bc &lt; ééé <p>",
        ),
        ("<P TITLE='a > b'>one<BR>two", "one\ntwo"),
        ("1 < 2 and 3 > 2</i></div>", "1 < 2 and 3 > 2"),
        ("<form><nav><a href=/>Home<article>kept</article></form>", "kept"),
        ("<p>cut<script>never closed", "cut"),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
        (
            "<div><div>tie one</div></div><div><div>tie two</div></div>",
            "tie one\ntie two",
        ),
        ("<nav>Only a menu</nav>", ""),
    ],
    ids=[
        "references",
        "capitals",
        "stray",
        "unclosed",
        "cut_script",
        "huge_number",
        "tie",
        "no_article",
    ],
)
def test_handles_small_and_malformed_pages(page, text):
    assert extract(page) == text


@pytest.mark.parametrize(
    "piece", ["<a ", "<div>", "</div>", "<!--", "<a b='", "<script ", "<", "<p a= "]
)
def test_parses_repeated_malformed_markup_in_linear_time(piece):
    assert extract("<article>text</article>" + piece * 200_000) == "text"


def test_handles_null_empty_long_and_duplicate_pages(spark):
    long_page = "<article>" + "<p>é line" * 100_000
    pages_df = create_df_with_extra_columns(
        spark,
        [(None, None), (1, ""), (2, long_page), (3, "x"), (3, "x")],
        "page_id bigint, html string",
    )
    texts_df = pages_df.select("page_id", extract_main_text("html"))
    assert collect_sorted_rows(texts_df) == [
        (None, ""),
        (1, ""),
        (2, "\n".join(["é line"] * 100_000)),
        (3, "x"),
        (3, "x"),
    ]
    assert pages_df.limit(0).select(extract_main_text("html")).collect() == []
