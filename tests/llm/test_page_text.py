"""Test main text extraction from web pages. All pages defined here are synthetic."""

import html
import random
import re

import pytest

from factloom.llm import jobs
from factloom.llm.alignment import find_lcs_indices
from factloom.llm.html_lines import read_page
from factloom.llm.page_text import extract_main_text, remove_shared_lines
from tests.building import make_df
from tests.comparing import assert_same_rows, read_table_rows
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns


def extract_page_texts(spark, pages: list[tuple]):
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", pages)
    )
    return extract_main_text(pages_df).select("page_id", "text")


def wrap_in_divs(*lines: str) -> str:
    return "".join(f"<div>{line}</div>" for line in lines)


def test_job_extracts_article_from_every_page(spark, warehouse):
    expected = []
    for page in read_table_rows(warehouse, "pages"):
        article = "".join(re.findall("(?s)<article>(.*)</article>", page["html"] or ""))
        parts = (
            html.unescape(re.sub("<[^>]*>", "", part))
            for part in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(" ".join(part.split()) for part in parts if part.split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(jobs.page_texts(spark, warehouse).drop("n_shared_lines"), expected)


def test_removes_unmarked_boilerplate_per_section_of_large_host(spark):
    pages, expected = [], []
    for i in range(900):
        section = ("news", "shop", "wiki")[i % 3]
        article_lines = [f"Story {i}", f"The long text of story {i}."]
        source = wrap_in_divs(
            f"Welcome to the {section}",
            article_lines[0],
            "Follow us",
            article_lines[1],
            f"End of {section}",
        )
        pages.append(
            (
                i,
                f"https://{'Big' if i % 2 else 'big'}.example:443/{section}/{i}#top",
                source,
            )
        )
        expected.append((i, "\n\n".join(article_lines)))
    pages.append(
        (
            -1,
            "https://big.example.org/news/1",
            wrap_in_divs("Follow us", "Alone on its host"),
        )
    )
    assert_same_rows(
        extract_page_texts(spark, pages),
        [*expected, (-1, "Follow us\n\nAlone on its host")],
    )


def test_shared_quotes_and_duplicate_pages_are_not_treated_as_boilerplate(spark):
    quote = "Two pages quote this."
    pages = [
        (
            n,
            f"http://a.example/{n}",
            f"<article><h1>Title {n}</h1>{wrap_in_divs(*[quote] * (n in (3, 4)), 'Share it')}",
        )
        for n in range(7)
    ]
    pages = [(n, url, f"<title>{n}</title>{source}") for n, url, source in pages]
    expected = [(n, f"Title {n}" + f"\n\n{quote}" * (n in (3, 4))) for n in range(7)]
    pages += [
        (10, f"http://b.example/one?copy={n}", wrap_in_divs("Menu", "The first story"))
        for n in range(9)
    ]
    pages += [(11, "http://b.example/two", wrap_in_divs("Menu", "The second story"))]
    assert_same_rows(
        extract_page_texts(spark, pages),
        [*expected, *[(10, "The first story")] * 9, (11, "The second story")],
    )


def test_pages_sharing_only_title_and_longest_line_are_not_duplicates(spark):
    disclaimer = "Nothing on this site is advice, and its owners answer for none of it in any way."
    pages, expected = [], []
    for i in range(12):
        for version in range(6 if i in (0, 7) else 1):
            article_lines = [
                f"Story {i}",
                f"The long text of story {i}.",
                f"Edit {i}.{version}",
            ]
            source = "<title>Our site</title>" + wrap_in_divs(
                "Menu", *article_lines, disclaimer
            )
            pages.append((len(pages), f"http://a.example/{i}?edit={version}", source))
            expected.append((len(expected), "\n\n".join(article_lines)))
    assert_same_rows(extract_page_texts(spark, pages), expected)


def test_handles_edge_case_rows(spark):
    lines = LONG_TEXT.split("\n")
    pages = [
        (1, "http://a.example/1", None),
        (2, "http://a.example/2", ""),
        (3, "http://a.example/3", wrap_in_divs("Menu", *lines)),
        *[(4, "http://a.example/3", wrap_in_divs("Menu", "Repeated row"))] * 2,
        (None, None, wrap_in_divs("Menu", "No address")),
        (None, "not a url \n", wrap_in_divs("Menu", "Odd address")),
    ]
    expected = [(1, ""), (2, ""), (3, "\n\n".join(lines)), *[(4, "Repeated row")] * 2]
    assert_same_rows(
        extract_page_texts(spark, pages),
        [*expected, (None, "Menu\n\nNo address"), (None, "Menu\n\nOdd address")],
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<P>a<B>b</B>\n  c&nbsp;&amp;&#233;&#x20AC;&lt;p&gt;<br>d<p>1 < 2",
            "ab c &é€<p> d\n\n1 < 2",
        ),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style><!-- <p>x --><p title="a>b">kept',
            "kept",
        ),
        (
            "<header>h</header><nav><ul><li>a<li>b</nav><p>kept<aside>s</aside><form>f</form><footer>f",
            "kept",
        ),
        (
            '<div class="top cookieBanner">c</div><div id=sidebar><div>s</div>s</div><div class="has-ads read">x',
            "x",
        ),
        (
            '<main><p>kept</p><section id="comments"><article><p>First!</article></section></main>out',
            "kept",
        ),
        (
            "<div>beside it, and longer</div><article><header><h1>T</h1></header><p>a</p></article>",
            "T\n\na",
        ),
        (
            '<div class="sidebar-layout"><article><h1>T</h1><p>a<div class=ad>b</div></article>c</div>',
            "T\n\na",
        ),
        (
            "<aside><article><h1>Teaser</h1></article></aside><div>The story.</div>",
            "The story.",
        ),
        (
            "<article>More</article><div>The real story, unmarked.</div>",
            "More\n\nThe real story, unmarked.",
        ),
        (
            "<div><a href=/>Home</a> | <a href=/b>Blog</a></div><p>See <a href=/c>this</a>.",
            "See this.",
        ),
        (
            '<p hidden>a<p style="display: none">b<p><code><span class="comment"># c</span></code>',
            "# c",
        ),
        (
            "<table><tr><td>a<td>b</table></div></p>c<p>cut <a href='x",
            "a\n\nb\n\nc\n\ncut",
        ),
        pytest.param(
            "<b><i>" * 30_000 + "deep" + "</u>" * 30_000, "deep", id="deep nesting"
        ),
        pytest.param(
            "&#" + "9" * 9000 + "; " + "<!--" * 30_000, "�", id="overlong reference"
        ),
    ],
)
def test_extracts_text_from_markup(source, text):
    assert remove_shared_lines(read_page(source), [], quorum=4) == (text, 0)


def test_alignment_finds_longest_common_subsequence():
    rng = random.Random(0)
    for _ in range(500):
        left, right = (rng.choices(range(5), k=rng.randint(0, 14)) for _ in range(2))
        lcs_lengths = [0] * (len(right) + 1)
        for left_line in left:
            prev_lengths, lcs_lengths = lcs_lengths, [0]
            for j, right_line in enumerate(right):
                lcs_lengths.append(
                    prev_lengths[j] + 1
                    if left_line == right_line
                    else max(prev_lengths[j + 1], lcs_lengths[-1])
                )
        indices, right_iter = find_lcs_indices(left, right), iter(right)
        assert len(indices) == lcs_lengths[-1] and indices == sorted(set(indices))
        assert all(left[i] in right_iter for i in indices)
