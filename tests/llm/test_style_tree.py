"""Tests that complete articles are extracted from synthetic pages, with boilerplate removed."""

import html
import re
from collections import defaultdict
from collections.abc import Callable
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedmart.llm.jobs import page_articles
from feedmart.llm.style_tree import extract_articles
from tests.llm.corpus import prose, with_clashing_columns
from tests.tables import create_df, rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
SINGLE_PAGE_CASES = {
    None: "",
    "<html><head><title>Only a title</title></head></html>": "",
    "bare  text &amp;amp; 1 < 2": "bare text &amp; 1 < 2",
    "<P>a<B>b</P><p>c\n d<br>e&#233;&copy;<p></p><ul><li>f<li>g</ul></div>": "ab\nc d eé©\nf\ng",
    """<script>"</p><p>no"</script><!-- <p>no --><p title="a > b">yes<style>p{}</style></p><!-- open""": "yes",
    "<header>no</header><nav>no</nav><main><p>yes</p><aside>no</aside><form>no</form></main><footer>no</footer>": "yes",
    "<article><header><h1>Title</h1></header><p>A <a href=x>link</a></p><footer>no</footer></article>": "Title\nA link",
    "<h1>Title</h1><article>yes</article><div id=readerComments><article>a long reply</article></div>": "Title\nyes",
    "<p>a<span class='ad'>no</span><button>no</button><p hidden>no<p class=cookie-notice>no<p>b": "a\nb",
    "<form><div class='with-sidebar'><h1>Title</h1><p>Body</p></div></form>": "Title\nBody",
    "<table><tr><td><a href=x>Home</a> <a href=y>News</a><td><p>First<p>Second</table>": "First\nSecond",
    "<div class=a><h1>Title</h1><p>Short body</div><div class=b><p>An unnamed, longer reply</div>": "Title\nShort body",
    "<div class=x>A long teaser for elsewhere</div><h1>Title</h1><div class=post-content>Body</div>": "Title\nBody",
    "<article><p>Lead<div class=content>First part</div><div class=content>Second</div>": "Lead\nFirst part\nSecond",
    "<article><div class=lead>Lead</div><div class=content>The body</div></article>": "Lead\nThe body",
    "<div><p class=first>By far the longest part</p><ul><li>item</ul></div>": "By far the longest part\nitem",
    "<div>" * 5000 + "deep" + "</span>" * 5000: "deep",
    "<p>long" * 30_000: "\n".join(["long"] * 30_000),
}


def make_non_semantic_page(page_number: int) -> str:
    """Build a page with no semantic markup and more boilerplate than article text."""
    template = f"<div><p>{prose(1, 200)}</p></div>"
    inline_boilerplate = f"<div>Issue {page_number}: {prose(2, 20)}</div>"
    heading = prose(page_number + 10, 4)
    body = prose(page_number + 50, 40)
    return f"{template}<div><h2>{heading}</h2><p>Same line.</p>{inline_boilerplate}<p>{body}</p></div>"


def extract_article_texts(spark, pages: list[tuple]) -> list[str]:
    pages_df = create_df(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    return [text for _, text in rows(extract_articles(pages_df), "page_id", "text")]


def test_page_without_url_is_extracted_using_markup(spark):
    assert extract_article_texts(
        spark, [(None, page) for page in SINGLE_PAGE_CASES]
    ) == list(SINGLE_PAGE_CASES.values())


def test_site_boilerplate_is_removed_only_from_that_site(spark):
    pages = [
        (f"{scheme}://Site.example:80/{n}", make_non_semantic_page(n))
        for n, scheme in enumerate(["http", "https"] * 3)
    ]
    *site_texts, other_site_text = extract_article_texts(
        spark, [*pages, ("https://other.example/", make_non_semantic_page(0))]
    )
    assert site_texts == [
        f"{prose(n + 10, 4)}\nSame line.\n{prose(n + 50, 40)}" for n in range(6)
    ]
    assert prose(1, 200) in other_site_text and "Issue 0" in other_site_text


def make_site_pages(
    render_page: Callable[[str, str, str], str],
) -> tuple[list[tuple], list[list[str]]]:
    """Return pages and their source texts, each with a unique title, line and one to four paragraphs."""
    texts = [[prose(10 * n + part, 12) for part in range(3 + n % 4)] for n in range(12)]
    pages = (
        render_page(title, line, "".join(f"<p>{text}</p>" for text in body))
        for title, line, *body in texts
    )
    return [
        (f"https://site.example/{n}", page_html) for n, page_html in enumerate(pages)
    ], texts


def test_unlabelled_boilerplate_with_varying_text_is_detected_by_layout(spark):
    pages, texts = make_site_pages(
        lambda title, line, body: f"<div>{line}</div><div><h1>{title}</h1>{body}</div>"
    )
    assert extract_article_texts(spark, pages) == [
        "\n".join([title, *body]) for title, _, *body in texts
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<div><h1>{}</h1><div>{}</div><div>{}</div></div>",
        "<div><h1>{}</h1><div>{}</div>{}</div>",
        "<div><h1>{}</h1><p>{}</p></div><div>{}</div>",
    ],
)
def test_lead_paragraph_in_fixed_position_is_preserved(spark, layout):
    pages, texts = make_site_pages(layout.format)
    assert extract_article_texts(spark, pages) == [
        "\n".join(page_texts) for page_texts in texts
    ]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_style_tree_alone_never_truncates_and_is_accurate_with_five_or_more_pages(
    spark, sample, size
):
    data_dir = Path(sample).with_name(size)
    non_semantic_html = F.regexp_replace(
        "html", r"<(/?)(?:article|aside|div|footer|header|main|nav)\b[^>]*>", "<$1div>"
    )
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet").withColumn(
        "html", non_semantic_html
    )
    extracted = dict(rows(extract_articles(pages_df), "page_id", "text"))
    matches_by_site = defaultdict(list)
    for page_id, url, text, _ in rows(page_articles(spark, str(data_dir))):
        assert text in extracted[page_id]
        matches_by_site[urlsplit(url).hostname].append(text == extracted[page_id])
    exact_matches = [
        is_exact
        for matches in matches_by_site.values()
        if len(matches) >= 5
        for is_exact in matches
    ]
    assert sum(exact_matches) >= 0.99 * len(exact_matches) > 100


def test_duplicate_rows_keep_article_text_and_input_columns(spark):
    page = (
        None,
        "http://copies.example/",
        "<nav>no</nav><article><p>one</p><ul><li>two</li></ul></article>",
    )
    articles_df = extract_articles(
        with_clashing_columns(create_df(spark, [page] * 40, PAGES_SCHEMA)).selectExpr(
            "*", "1 AS text"
        )
    )
    assert (
        rows(articles_df, "page_id", "page", "text")
        == [(None, "mine", "one\ntwo")] * 40
    )
    assert extract_article_texts(spark, []) == []


def test_page_articles_matches_article_element_text(spark, sample):
    expected = []
    for page in pq.read_table(f"{sample}/pages.parquet").sort_by("page_id").to_pylist():
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text_blocks = (html.unescape(re.sub("<.*?>", " ", block)) for block in blocks)
        text = "\n".join(
            " ".join(block.split()) for block in text_blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows(page_articles(spark, sample)) == expected
