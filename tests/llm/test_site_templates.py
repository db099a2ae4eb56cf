"""Tests for main text extraction from synthetic pages, with and without semantic markup."""

import html
import re

from tests.llm.support import prose, with_conflicting_columns
from tests.support.tables import assert_same_rows, read_rows
from tillhouse.llm import queries
from tillhouse.llm.site_templates import extract_main_text
from tillhouse.session import create_summary_df


def pages(spark, rows):
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    return create_summary_df(
        spark, rows_with_ids, "page_id bigint, url string, html string"
    )


def collect_main_texts(spark, rows):
    return [
        row.text
        for row in extract_main_text(pages(spark, rows)).orderBy("page_id").collect()
    ]


def make_non_semantic_page(*paragraphs):
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<div><p>Welcome</p><p>Sign up today</p></div><div>{body}</div><div>Bye</div>"
    )


def test_parses_html_like_a_browser(spark):
    cases = {
        None: "",
        "": "",
        "plain  text\n": "plain text",
        "<P>one<P>t<b>w</b>o<br>lines": "one\ntwo lines",
        "<p>&lt;p&gt; &amp;amp; &#233;&nbsp; &#x1F600; 1 < 2</p>": "<p> &amp; é 😀 1 < 2",
        f"<p>&#{'9' * 5000};</p>": "\N{REPLACEMENT CHARACTER}",
        '<script>x="</p><p>no"</script><!-- <p>no --><p title="a>b">yes<style>p{}</style>': "yes",
        "<ul><li>a<li>b</ul><table><tr><td>c<td>d</table></span></div>e": "a\nb\nc\nd\ne",
        "<header>no</header><p><a href=/>no</a></p><p>yes</p><form>no</form><p hidden>no": "yes",
        "<div>no</div><article><header><h1>a</h1></header><p>b</p></article>no": "a\nb",
        "<article><p>a<div class='ad-slot'>no</div><aside>no</aside><p><a href=/>b</a>": "a\nb",
        "<article><p>a</p><article>no</article></article><div id=comments><article>no": "a",
        "<body class=sidebar><form><div class='has-sidebar'>no<main>yes</main></form>": "yes",
        "<div>no</div><div class=a><h1>a</h1><p>story</p></div><div class=b><p>no": "a\nstory",
        "<div>" * 50_000 + "deep<script>never closed": "deep",
        f"<article>{'<p>word ' * 50_000}": "\n".join(["word"] * 50_000),
    }
    assert collect_main_texts(spark, [(None, markup) for markup in cases]) == list(
        cases.values()
    )


def test_removes_repeated_boilerplate_per_host(spark):
    url_variants = [
        "https://a.example/x",
        "http://A.EXAMPLE:8080",
        "//me@a.example?q",
        "//a.example#",
    ]
    rows = [(url_variants[n % 4], make_non_semantic_page(prose(n))) for n in range(20)]
    rows += [
        ("https://a.example/", make_non_semantic_page(prose(-n), "a quotation"))
        for n in range(1, 5)
    ]
    rows += [
        (url, make_non_semantic_page("alone"))
        for url in ("https://b.example/", "no host", None)
    ]
    expected = [
        *map(prose, range(20)),
        *(f"{prose(-n)}\na quotation" for n in range(1, 5)),
    ]
    assert (
        collect_main_texts(spark, rows)
        == expected + ["Welcome\nSign up today\nalone\nBye"] * 3
    )


def test_removes_article_blocks_only_if_on_nearly_every_page(spark):
    def make_article_blocks(n):
        return [prose(n), *["often quoted"] * (n % 2)]

    markup = "<article><p>{}</p><p>Follow us for more</p></article>"
    rows = [
        ("https://a.example", markup.format("<p>".join(make_article_blocks(n))))
        for n in range(12)
    ]
    assert collect_main_texts(spark, rows) == [
        "\n".join(make_article_blocks(n)) for n in range(12)
    ]


def test_duplicate_pages_are_not_treated_as_boilerplate(spark):
    rows = [
        (f"//a.example/{n}", f"<nav>{n}</nav><article>copied</article>")
        for n in range(50)
    ]
    assert collect_main_texts(spark, rows) == ["copied"] * 50


def test_preserves_near_duplicate_articles_and_quotes_shared_by_few_pages(spark):
    articles = [
        ("//a.example", [prose(1), prose(2), f"Edition {n}"]) for n in range(30)
    ]
    articles += [("//b.example", [prose(n), "a quotation"]) for n in range(5)]
    rows = [
        (url, f"<article><p>{'<p>'.join(blocks)}</article>") for url, blocks in articles
    ]
    assert collect_main_texts(spark, rows) == [
        "\n".join(blocks) for _, blocks in articles
    ]


def test_preserves_duplicate_rows_and_extra_columns(spark):
    page_df = with_conflicting_columns(
        pages(spark, [(None, "<p>a")]), "text", "host", "blocks", "row", "page"
    )
    first, second = extract_main_text(page_df.union(page_df)).collect()
    assert first == second and "html" not in first
    assert (first.text, first.host, first.row, first["a.b c"]) == (
        "a",
        "mine",
        "mine",
        1,
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_main_texts(spark, []) == []


def test_page_texts_match_article_contents(spark, small_dir):
    expected = read_rows(small_dir, "pages")
    for row in expected:
        article = re.search("<article>(.*)</article>", row.pop("html"), re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        row["text"] = "\n".join(filter(None, blocks))
        row["n_chars"] = len(row["text"])
    assert_same_rows(queries.page_texts(spark, small_dir), expected)
