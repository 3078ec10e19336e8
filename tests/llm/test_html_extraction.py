"""Tests for wrapper inference and main text extraction, using synthetic sites and pages."""

import random
import re
from collections import Counter
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from stationlake.llm import queries
from stationlake.llm.article_region import extract_article_blocks
from stationlake.llm.html_extraction import (
    align_in_groups,
    extract_main_text,
    infer_wrappers,
)
from stationlake.llm.page_structure import read_page
from stationlake.llm.wrappers import (
    MAX_NODES,
    IndexedWrapper,
    align_nodes,
    expression,
    from_json,
    to_json,
)
from tests.builders import make_df
from tests.llm.corpora import (
    count_row_occurrences,
    generate_text,
    with_conflicting_columns,
)

PAGES_DDL = "page_id long, url string, html string"


def induce_wrapper(*pages):
    return from_json(to_json(align_nodes([read_page(html).wrapper for html in pages])))


def story(number):
    return [
        f"Story {number}",
        *generate_text(number, 24 + 12 * (number % 4)).split("\n"),
    ]


def make_unlabelled_page(number):
    """Build a page with no semantic tags or class names, whose boilerplate is longer than any article."""
    title, *paragraphs = story(number)
    return (
        f"<div class=a><a href=/>Home</a> <a href=/{number}>Day {number}</a></div>"
        f"<div class=b><p>{generate_text(999, 200)}</p></div>"
        f"<div class=c><h2>{title}</h2><p>{'</p><p>'.join(paragraphs)}</p><div>Tell your friends</div></div>"
        + f"<div class=d>{number} visitors</div>" * (number % 2)
    )


def test_mismatches_generalize_to_slots_optionals_and_repeats():
    list_wrapper = induce_wrapper(
        "<h1>Books</h1><ul><li>A<li>B</ul>",
        "<h1>Books</h1><p>Sale</p><ul><li>C<li>D<li>E</ul>",
    )
    assert (
        expression(list_wrapper)
        == "<page><h1>#constant</h1>(<p>#constant</p>)?<ul>(<li>#slot</li>)+</ul></page>"
    )
    glossary_wrapper = induce_wrapper(
        "<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f<dt>g<dd>h", ""
    )
    assert (
        expression(glossary_wrapper) == "<page>(<dt>#slot</dt><dd>#slot</dd>)*</page>"
    )


def test_skewed_host_alignment_is_spread_across_tasks_without_broadcast(
    spark, many_partitions, session_settings
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pages_df = spark.range(400, numPartitions=1).selectExpr(
        "'hot.example' AS host", "'<p>Page ' || id AS html"
    )
    aligned_df = align_in_groups(
        pages_df, make_df(spark, "host string, groups long", [("hot.example", 100)])
    )
    groups_per_task = count_row_occurrences(
        aligned_df.selectExpr("spark_partition_id()")
    )
    assert max(groups_per_task.values()) < groups_per_task.total() / 4


def test_host_wrapper_finds_article_missed_by_single_page_extraction(spark):
    assert extract_article_blocks(read_page(make_unlabelled_page(1)), None) != story(1)
    train_df, held_out_df = (
        make_df(
            spark,
            PAGES_DDL,
            [
                (n, f"https://Example.org:80/{n}", make_unlabelled_page(n))
                for n in page_ids
            ],
        )
        for page_ids in (range(20), range(20, 25))
    )
    extracted_df = extract_main_text(held_out_df, infer_wrappers(train_df, fan_in=4))
    assert dict(extracted_df.select("page_id", "text").collect()) == {
        n: "\n\n".join(story(n)) for n in range(20, 25)
    }


def test_template_is_preserved_for_host_with_highly_varied_markup(spark):
    def make_varied_page(number):
        class_suffix = "".join(chr(ord("k") + int(digit)) for digit in f"{number:04d}")
        return f"{make_unlabelled_page(number)}<div class=z{class_suffix}><p>Offer {number}</p></div>"

    rows = [
        (n, f"https://varied.example/{n}", make_varied_page(n)) for n in range(1100)
    ]
    rows += [
        (n, f"https://plain.example/{n}", make_unlabelled_page(n))
        for n in range(1100, 1120)
    ]
    wrappers_df = infer_wrappers(make_df(spark, PAGES_DDL, rows[10:]))
    rows.append(rows[0])
    articles_df = extract_main_text(make_df(spark, PAGES_DDL, rows), wrappers_df)
    assert count_row_occurrences(articles_df, "page_id", "text") == Counter(
        (n, "\n\n".join(story(n))) for n, _, _ in rows
    )
    assert (
        expression(from_json(dict(wrappers_df.collect())["varied.example"])).count("</")
        > MAX_NODES
    )


def test_large_static_notice_round_trips_and_is_treated_as_boilerplate():
    notice = (
        "<div class=e>"
        + "".join(f"<p>Clause {number}" for number in range(MAX_NODES))
        + "</div>"
    )
    pages = [read_page(notice + make_unlabelled_page(number)) for number in range(5)]
    wrapper = align_nodes([from_json(to_json(page.wrapper)) for page in pages])
    assert [extract_article_blocks(page, wrapper) for page in pages] == list(
        map(story, range(5))
    )
    assert from_json(to_json(wrapper)) == wrapper


def make_cluttered_page(number, render_box, render_paragraphs):
    """Return a page without semantic markup and its article blocks. Comments may be longer than the article."""
    rng = random.Random(number)

    def random_lines(max_lines, n_words):
        return [
            " ".join(generate_text(rng.getrandbits(32), n_words).split())
            for _ in range(rng.randint(1, max_lines))
        ]

    title = f"Story {number}"
    paragraphs = random_lines(8, 40)
    boxes = [
        render_box(
            "q",
            "<ul>"
            + "".join(f"<li><a href=/>{line}</a>" for line in random_lines(8, 2))
            + "</ul>",
        ),
        render_box("r", f"<p>{generate_text(999, 90)}</p>") * rng.randrange(2),
        render_box("s", random_lines(1, 15)[0]) * rng.randrange(3),
        render_box("t", f"<h1>{title}</h1>{render_paragraphs(paragraphs)}"),
        render_box(
            "u",
            "".join(
                render_box("v", f"<h4>{random_lines(1, 2)[0]}</h4><p>{line}</p>")
                for line in random_lines(12, 40)
            ),
        ),
        render_box(
            "w",
            "".join(
                f"<h3><a href=/>{random_lines(1, 4)[0]}</a></h3><p>{line}</p>"
                for line in random_lines(4, 12)
            ),
        ),
        render_box("x", f"Made on day {number}"),
    ]
    return render_box("y", "".join(boxes)), [title, *paragraphs]


@pytest.mark.parametrize(
    "box",
    [
        "<div class={}>{}</div>",
        "<div>{1}</div>",
        "<table><tr><td>{1}</td></tr></table>",
    ],
)
@pytest.mark.parametrize(
    "paragraph, body",
    [("<p>{}", "{}"), ("<div>{}</div>", "{}"), ("{}<br> <br>", "<div>{}</div>")],
)
def test_extracts_held_out_articles_among_unlabelled_comments_teasers_and_ads(
    box, paragraph, body
):
    def render_paragraphs(paragraphs):
        return body.format("".join(map(paragraph.format, paragraphs)))

    pages, articles = zip(
        *(
            make_cluttered_page(number, box.format, render_paragraphs)
            for number in range(40)
        )
    )
    wrapper = induce_wrapper(*pages[:20])
    assert (
        tuple(extract_article_blocks(read_page(html), wrapper) for html in pages[20:])
        == articles[20:]
    )
    indexed_wrapper = IndexedWrapper(wrapper)
    held_out_pages = map(read_page, pages[20:])
    assert (
        tuple(
            extract_article_blocks(page, indexed_wrapper.as_met_by(page.wrapper))
            for page in held_out_pages
        )
        == articles[20:]
    )


def test_duplicated_article_is_not_treated_as_boilerplate():
    pages = [
        f"<div>{number}</div><article><h1>Title</h1><p>The one long story</p></article>"
        for number in range(5)
    ]
    assert extract_article_blocks(read_page(pages[0]), induce_wrapper(*pages)) == [
        "Title",
        "The one long story",
    ]


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a &amp;amp; b&nbsp;\n c<br>d<b>e</b> 1 < 2<p title='>'>f",
            ["a &amp; b c de 1 < 2", "f"],
        ),
        (
            "<title>T</title><script>'<p>x</p>'</script><!-- <p>y --><p>z<style>p{}",
            ["z"],
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header><p>x</article><p>bye",
            ["T", "x"],
        ),
        (
            "<main><p>x<span class=ad>buy <span>it</span> now</span> y<form>f</form><p hidden>h</main>",
            ["x y"],
        ),
        (
            "<article><p>x</article><div id=comments><article><p>a much longer remark</article></div>",
            ["x"],
        ),
        (
            "<form><nav>menu</nav><h1>Title</h1><p>inside one big form</form>",
            ["Title", "inside one big form"],
        ),
        (
            "<article><p>a<ul><li>b<li>c</ul><table><tr><td>d<td>e</table><p><a href=/>f</a>",
            list("abcdef"),
        ),
        ("<div>" * 5000 + "deep<p>er", ["deep", "er"]),
        ("<p>&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=lambda value: str(value)[:24],
)
def test_extracts_article_from_single_page(html, blocks):
    assert extract_article_blocks(read_page(html), induce_wrapper(html)) == blocks


def test_wrapper_size_is_bounded_and_large_page_is_not_truncated():
    large_html = "<article>" + "".join(f"<p>line {number}" for number in range(10_000))
    wrapper = induce_wrapper(large_html)
    assert to_json(wrapper).count("[") < 3 * MAX_NODES
    for learned_wrapper in (
        wrapper,
        induce_wrapper("<article><p>a<p>b", "<article><p>c"),
    ):
        assert extract_article_blocks(read_page(large_html), learned_wrapper) == [
            f"line {number}" for number in range(10_000)
        ]


@pytest.mark.parametrize(
    "item, kept",
    [("<li>c{0}<p>d{0}</p></li>", 6), ("<li><h4>c{0}</h4><p>d{0}</p></li>", 2)],
)
def test_keeps_trailing_list_and_drops_trailing_comments(item, kept):
    pages = [
        f"<article><p>a{n}<p>b{n}</p><ul>"
        + "".join(item.format(10 * n + i) for i in range(n))
        for n in (2, 3)
    ]
    page = read_page(pages[0])
    assert (
        extract_article_blocks(page, induce_wrapper(*pages))
        == ["a2", "b2", "c20", "d20", "c21", "d21"][:kept]
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from("p /p h2 ul li /ul div /div blockquote b".split()),
            max_size=25,
        ),
        min_size=1,
    )
)
def test_alignment_preserves_each_article_block_once_and_in_order(tags_per_page):
    pages = [
        "<article>" + "".join(f"<{tag}> {n}.{i}" for i, tag in enumerate(tags))
        for n, tags in enumerate(tags_per_page)
    ]
    wrapper = induce_wrapper(*pages)
    for page in map(read_page, pages):
        assert extract_article_blocks(page, wrapper) == page.blocks
        assert (
            extract_article_blocks(
                page, IndexedWrapper(wrapper).as_met_by(page.wrapper)
            )
            == page.blocks
        )


def test_skewed_host_extraction_is_spread_across_tasks_without_broadcast(
    spark, session_settings
):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    rows = [
        (number, f"https://hot.example/{number}", f"<article><p>Story {number}")
        for number in range(400)
    ]
    articles = (
        extract_main_text(make_df(spark, PAGES_DDL, rows))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert {article.page_id: article.text for article in articles} == {
        n: f"Story {n}" for n in range(400)
    }
    assert max(Counter(article.task for article in articles).values()) < len(rows) / 2


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, None, None),
        (1, "", ""),
        (2, "no host", "plain"),
        (2, "no host", "plain"),
    ]
    expected = {(None, None, ""): 1, (1, "", ""): 1, (2, "no host", "plain"): 2}
    assert (
        count_row_occurrences(
            extract_main_text(with_conflicting_columns(make_df(spark, PAGES_DDL, rows)))
        )
        == expected
    )
    assert extract_main_text(make_df(spark, PAGES_DDL, [])).isEmpty()


def test_sample_page_text_matches_article_element(spark, data_dir):
    expected = {}
    for page_id, url, html in queries.read_corpus_table(
        spark, data_dir("sf0.01"), "pages"
    ).collect():
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )
        expected[page_id, url, text, len(text)] = 1
    assert (
        count_row_occurrences(queries.page_articles(spark, data_dir("sf0.01")))
        == expected
    )
