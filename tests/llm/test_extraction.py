"""Tests for main-text extraction. The HTML pages defined here are synthetic."""

import random
import re
import subprocess
import sys
import time
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from tablewright.llm import jobs
from tablewright.llm.article import extract_articles
from tablewright.llm.extraction import extract_main_text
from tablewright.llm.page_tree import Node, pack_tree, parse_page, unpack_tree
from tablewright.llm.tree_matching import match_trees
from tests.llm.support import (
    collect_by_id,
    read_test_rows,
    get_test_data_dir,
    random_words,
    table,
)

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
BOILERPLATE_TEXT = (
    "This paragraph is the same on every page, and much longer than an article. " * 30
)

LAYOUTS = {
    "unnamed boxes": f"""<div class=a><p>{BOILERPLATE_TEXT}</p></div><div class=b><div class=c><h1>{{0}}</h1>
        <div class=d><p>{{1}}<div class=e>Tell a friend about us</div><p>{{2}}</div></div>
        <div class=f><a href=/>{{3}}</a></div></div><div class=g>{BOILERPLATE_TEXT}</div>""",
    "semantic": """<header><h1>Site</h1></header><nav>{3}</nav><main><article><header><h1>{0}</h1></header><p>{1}</p>
        <div class="inline-ad">{3}</div><p>{2}</p><footer>{3}</footer><section id=comments><p>{3}</p></section>
        </article><aside>{3}</aside></main><form><p>{3}</p></form><div class=cookieNotice>{3}</div>""",
    "table": f"""<table><tr><td><a href=/>Home</a><td><h1>{{0}}</h1><p>{{1}}<p>{{2}}<td>{BOILERPLATE_TEXT}</table>""",
    "unnamed comments": """<div id=x><div class=y><h1>{0}</h1><p>{1}</p><p>{2}</p></div>
        <div class=z><h3>Readers say</h3><div class=q><b>{0}</b><p>{3}</p></div>
        <div class=q><b>{0}</b><p>{3}</p></div><div class=q><b>{0}</b><p>{3}</p></div></div></div>""",
    "sections": """<form><div class="with-sidebar"><div class=t><h1>{0}</h1></div><div class=s><p>{1}</p></div>
        <div class=k>Advertisement</div><div class=s><p>{2}</p></div><div class=sidebar>{0}</div></div></form>""",
    "flat comments": "<div class=y><h1>{0}</h1><p>{1}<p>{2}</div><div class=z><p>{3}<p>{3} too<p>{3} as well</div>",
    "wrapped paragraphs": "<div><h1>{0}</h1><div><p>{1}</p></div><div><p>{2}</p></div></div><div><p>Imprint</p></div>",
    "numbered columns": """<div class=row><div class="col col-8"><h1>{0}</h1><p class=c1>{1}<p class=c2>Share it
        <p class=c1>{2}</div><div class="col col-4"><p>{3}</p></div></div>""",
    "captioned modules": """<div class=y><h1>{0}</h1><p>{1}<div class=k><h4>Advertisement</h4><p>{3}</div><p>{2}
        <div class=z><h3>Readers say</h3><div class=q><b>{0}</b><p>{3}</p></div></div></div>""",
    "second-level title": "<div><h1>Site</h1></div><div><div class=t><h2>{0}</h2></div><div><p>{1}<p>{2}</div></div>",
    "linked title": "<section><header><h1><a href=/>{0}</a></h1></header><div><p>{1}<p>{2}</div></section>",
    "large quotation": "<div class=y><h3>{0}</h3><div class=q><pre>{1}</pre></div><p>{2}</div><div>Imprint</div>",
    "content named after its neighbour": '<h1>{0}</h1><div class="content has-sidebar"><p>{1}<p>{2}</div>',
    "tagged article": '<h1>{0}</h1><article class="post category-social tag-cookies"><p>{1}<p>{2}</article>',
    "content named like furniture": "<h1>{0}</h1><div class=notice><p>{1}<p>{2}</div><div class=ad>{3}</div>",
    "slugs": "<article><h1>{0}</h1><h2 id=market-share>{1}</h2><section id=related-work><p>{2}</section></article>",
    "glued names": "<article><h1>{0}</h1><p>{1}<div class=adsbox>{3}</div><p>{2}<ol class=commentlist><li>{3}<li>{3}",
    "bylines": """<div class=x1><h1>{0}</h1><p>{1}<p>{2}<ol class=x2><li><cite>{0}</cite><p>{3}
        <li><div class=x3>{0}</div><p>{3}</ol></div>""",
    "qualified names": """<article><h1>{0}</h1><p>{1}<div id=gpt-ad-1>{3}</div><div id=market-share><p>{2}</div>
        <section class=user-comments><h3>What readers think</h3><p>{3}</section><ul class=more-related><li>{3}</ul>""",
    "announced comments": "<article><h1>{0}</h1><p>{1}<p>{2}<h3>2 Comments</h3><ol class=x1><li>{3}<li>{3} too</ol>",
    "only divs": """<div><div>Welcome</div><div><a href=/>{3}</a></div></div>
        <div><div>{0}</div><div>{1}</div><div>{2}</div></div><div><div>Imprint</div><div>Contact</div></div>""",
}


def blocks(seed):
    return [
        " ".join(random_words(seed * 10 + i, n)) for i, n in enumerate((4, 30, 20, 25))
    ]


def extract_from_html(*htmls):
    return extract_articles(
        [unpack_tree(pack_tree(parse_page(html))) for html in htmls]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("n_pages", [2, 12])
def test_removes_boilerplate_and_keeps_article(layout, n_pages):
    pages = [LAYOUTS[layout].format(*blocks(seed)) for seed in range(n_pages)]
    assert extract_from_html(*pages) == [
        "\n".join(blocks(seed)[:3]) for seed in range(n_pages)
    ]


def test_unlabeled_boilerplate_is_not_detected_from_a_single_page():
    (text,) = extract_from_html(LAYOUTS["unnamed boxes"].format(*blocks(1)))
    assert "same on every page" in text


def test_removes_rotating_boilerplate_but_keeps_text_shared_only_by_duplicates():
    def build_page(seed, box):
        return "<div class=y><h1>{}</h1><p>{}</p>{box}<p>{}</div>".format(
            *blocks(seed), box=box
        )

    pages = [
        build_page(seed, f"<div class=k>Offer {'abc'[seed % 3]}</div>")
        for seed in range(9)
    ]
    texts = extract_from_html(*pages, *[build_page(9, "<div class=m>Quoted</div>")] * 4)
    assert texts[:9] == ["\n".join(blocks(seed)[:3]) for seed in range(9)]
    assert all("Quoted" in text for text in texts[9:])


def test_locates_short_article_from_layout_of_other_pages():
    contents = [("T", "a", "b", blocks(0)[3]), *map(blocks, range(1, 9))]
    pages = [LAYOUTS["unnamed comments"].format(*texts) for texts in contents]
    assert extract_from_html(*pages)[0] == "T\na\nb"


@pytest.mark.parametrize("n_pages", [2, 7, 8, 40])
def test_removes_paragraphs_shared_by_all_pages_but_keeps_shared_headings(n_pages):
    def build_page(seed, line):
        return (
            "<article><h1>{}</h1><h2>Abstract</h2><p>{}<p>{line}<h3>More</h3>".format(
                *blocks(seed), line=line
            )
        )

    articles = ["{}\nAbstract\n{}".format(*blocks(seed)) for seed in range(n_pages)]
    assert (
        extract_from_html(*(build_page(seed, "Shared") for seed in range(n_pages)))
        == articles
    )
    assert all(
        "Shared" in text
        for text in extract_from_html(
            *(build_page(seed, f"Shared {seed % 4 > 0}") for seed in range(n_pages))
        )
    )


@pytest.mark.parametrize("n_pages", [1, 2, 12])
@pytest.mark.parametrize(
    "layout",
    [
        "<article><h1>{0}</h1><p>{1}<div><h2>Ingredients</h2><ul><li>{2}<li>Salt</ul></div><div><h2>Method</h2><p>{3}",
        "<h1>{0}</h1><div><h3>Ingredients</h3><p>{1}<p>{1}</div><div><h3>Method</h3><p>{2}</div>",
        "<article><h1>{0}</h1><section id=cookies><h2>{0}</h2><p>{2}</section><section id=law><h2>{0}</h2><p>{1}",
        "<div class=y><h1>{0}</h1><p>{1}<table><tr><th>Name<th class=n>Count<tr><td>{2}<td>1</table><p>{3}",
        """<article><h1>{0}</h1><div><h2>Ingredients</h2><p>{1}</div>
        <div><h2>Method</h2><div><b>Step 1</b><p>{2}</div><div><b>Step 2</b><p>{3}</div></div>""",
    ],
)
def test_preserves_sections_and_tables_with_repeated_headings(layout, n_pages):
    pages = [layout.format(*blocks(seed)) for seed in range(n_pages)]
    assert extract_from_html(*pages) == [
        "\n".join(re.findall(r">([^<\s][^<]*)", page)) for page in pages
    ]


def test_nesting_depth_does_not_affect_extracted_text():
    def build_pages(depth):
        return [
            "<div><div><a href=/>Up</a></div>" * depth
            + LAYOUTS["semantic"].format(*blocks(n))
            for n in (1, 2)
        ]

    deep_pages = build_pages(5000)
    assert (
        extract_from_html(deep_pages[0], f"{deep_pages[1]}<hr><h6>End")
        == extract_from_html(*build_pages(5))
        == ["\n".join(blocks(n)[:3]) for n in (1, 2)]
    )


def test_pickled_extraction_runs_without_importing_the_package(tmp_path):
    htmls = [
        LAYOUTS["only divs"].format(*blocks(seed)) + "<div><p>a</div>" * seed
        for seed in range(3)
    ]
    script = "import pickle, sys; read, parse, htmls = pickle.load(sys.stdin.buffer); print(read([*map(parse, htmls)]))"
    payload = cloudpickle.dumps((extract_articles, parse_page, htmls))
    result = subprocess.run(
        [sys.executable, "-I", "-c", script],
        input=payload,
        capture_output=True,
        cwd=tmp_path,
    )
    assert result.stdout.decode().strip() == repr(
        extract_from_html(*htmls)
    ), result.stderr


@pytest.mark.parametrize("layout", ["semantic", "unnamed comments"])
def test_preserves_text_of_duplicate_and_near_duplicate_pages(layout):
    title, first, second, noise = blocks(1)
    for texts in (
        [(title, first, second)] * 10,
        [(title, first, f"edit {n}") for n in range(10)],
    ):
        assert extract_from_html(
            *(LAYOUTS[layout].format(*text, noise) for text in texts)
        ) == list(map("\n".join, texts))


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p> a\n\t&amp;amp; &#x41;&nbsp; <b>b</b>c &copy", "a &amp; A bc ©"),
        (
            "<article><p><b>one<br><p>two</b> more<ul><li>x<li>y</ul></article>",
            "one\ntwo more\nx\ny",
        ),
        (
            "<title>t</title><script>var p='</p>'</script><!-- <p>c --><p>a<style>p{}</style>",
            "a",
        ),
        ("<p>a<span hidden>h</span>b", "ab"),
        (
            "<article><p>same<p>same<p><a href=/>a link</a></article>",
            "same\nsame\na link",
        ),
        ("<nav>menu</nav><footer>legal</footer>", ""),
        ("1 < 2 <![if x]> plain <a href='cut", "1 < 2 plain"),
        pytest.param("<div>" * 5000 + "deep<p>down", "deep\ndown", id="deep"),
        pytest.param(
            "<li><ul>" + "<b>" * 20_000 + "<li>a</li>" * 20_000,
            "\n".join("a" * 20_000),
            id="unclosed",
        ),
        pytest.param(f"<p>&#{'9' * 5000};", "\ufffd", id="endless reference"),
        pytest.param(f"<p>&#{'0' * 5000}65;", "A", id="padded reference"),
    ],
)
def test_markup_edge_cases(html, text):
    assert extract_from_html(html) == [text]


def test_large_tables_are_aligned_in_linear_time():
    def build_page(seed):
        row = "<tr>" + f"<td><p>{seed}<h2>b</h2>" * 20
        return f"<article><h1>{seed}</h1>" + f"<table>{row * 100}</table>" * 4

    assert [
        text.count("\n") for text in extract_from_html(build_page(1), build_page(2))
    ] == [16_000] * 2


@pytest.mark.parametrize("long_page", [0, 5, 11])
def test_long_page_does_not_misalign_cohort_template(long_page):
    pages, articles = [], []
    for seed in range(12):
        title = blocks(seed)[0]
        sections = [
            blocks(1000 * seed + n + 100)[:2]
            for n in range(70 if seed == long_page else 2 + seed)
        ]
        body = "".join("<h2>{}</h2><p>{}</p>".format(*section) for section in sections)
        pages.append(
            f"<article><h1>{title}</h1>{body}<p class=x>All rights reserved</p></article>"
        )
        articles.append("\n".join([title, *map("\n".join, sections)]))
    assert extract_from_html(*pages) == articles


def test_matches_large_heterogeneous_trees_within_one_second():
    rng = random.Random(1)

    def build_page():
        tags = ["p", "h2", "h3", "ul><li", "blockquote", "pre", "figure><p"]
        sections = (
            "".join(f"<{tag}>x</{tag.split('>')[0]}>" for tag in rng.choices(tags, k=8))
            for _ in range(400)
        )
        return parse_page("".join(f"<div>{section}</div>" for section in sections))

    pages = (build_page(), build_page())
    start = time.process_time()
    assert len(match_trees(*pages)) > 300 and time.process_time() - start < 1


def match_brute_force(left_tree, right_tree):
    prev_row = [(0, [])] * (len(right_tree.children) + 1)
    for i, left in enumerate(left_tree.children):
        current_row = [(0, [])]
        for j, right in enumerate(right_tree.children):
            candidates = [prev_row[j + 1], current_row[j]]
            if left.label == right.label:
                score, child_matches = match_brute_force(left, right)
                candidates.append(
                    (prev_row[j][0] + score, [*prev_row[j][1], (i, j, child_matches)])
                )
            current_row.append(max(candidates, key=lambda candidate: candidate[0]))
        prev_row = current_row
    return 1 + (left_tree.names == right_tree.names) + prev_row[-1][0], prev_row[-1][1]


@pytest.mark.parametrize("widths", [(200,), (50, 3), (9, 9, 3), (2, 2, 2, 2, 2)])
def test_tree_matching_equals_brute_force_on_wide_and_nested_trees(widths):
    rng = random.Random(1)

    def build_tree(widths):
        children = (
            [
                build_tree(widths[1:])
                for _ in range(rng.randint(widths[0] // 3, widths[0]))
            ]
            if widths
            else []
        )
        names = rng.choice(["", "", "", "a", f"a{rng.randrange(99)}"])
        return Node(rng.choice(["div", "div", "li"]), names, [], 0, children)

    for _ in range(25):
        left_tree = build_tree(widths)
        right_tree = build_tree(widths)
        assert (
            match_trees(left_tree, right_tree)
            == match_brute_force(left_tree, right_tree)[1]
        )


HTML_FRAGMENTS = "<p> </p> <div> </div> <article> <h1> </h1> <main> <li> <ul> <td> <a> </a> <nav> <br> <svg> <![ <!-- < & x"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS.split()), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_extraction_handles_arbitrary_markup(htmls):
    assert len(extract_from_html(*htmls)) == len(htmls)


def test_splits_hosts_into_cohorts_and_handles_edge_case_pages(spark):
    host_pages = [
        (
            n,
            f"https://User@Example.ORG:{n}/p",
            LAYOUTS["unnamed boxes"].format(*blocks(n)),
        )
        for n in range(200)
    ]
    long_html = "<article>" + "".join(
        f"<h2>{n}</h2><p>text {n}</p>" for n in range(20_000)
    )
    edge_cases = [
        (-1, None, "<p>alone"),
        (-2, "http://example.org/", None),
        (-3, "no url", ""),
        (None, None, "<p>nameless"),
    ]
    edge_cases += [
        (page_id, "http://long.example/", long_html) for page_id in (-4, -5, -5)
    ]
    texts = {
        page_id: row.text
        for page_id, row in collect_by_id(
            extract_main_text(table(spark, host_pages + edge_cases, PAGE_SCHEMA))
        ).items()
    }
    long_text = "\n".join(f"{n}\ntext {n}" for n in range(20_000))
    articles = {n: "\n".join(blocks(n)[:3]) for n in range(200)}
    assert texts == {
        -1: "alone",
        -2: "",
        -3: "",
        -4: long_text,
        -5: long_text,
        **articles,
    }
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).collect() == []


def test_detects_rotating_boilerplate_with_many_variants_at_host_level(spark):
    def build_page(n, box):
        return "<div class=y><h1>{}</h1><p>{}</p><div class=k>{box}</div><p>{}</div>".format(
            *blocks(n), box=box
        )

    pages = [
        (n, "http://large.example/", build_page(n, f"Offer {n % 50}"))
        for n in range(400)
    ]
    pages += [
        (n, "http://large.example/", build_page(400, "Quoted")) for n in range(400, 420)
    ]
    pages += [
        (n, "http://other.example/", build_page(n, f"Offer {n - 420}"))
        for n in range(420, 500)
    ]
    rows = collect_by_id(extract_main_text(table(spark, pages, PAGE_SCHEMA)))
    assert [rows[n].text for n in range(400)] == [
        "\n".join(blocks(n)[:3]) for n in range(400)
    ]
    assert all("Quoted" in rows[n].text for n in range(400, 420))
    assert all("Offer" in rows[n].text for n in range(420, 500))


def test_keeps_duplicates_headings_and_table_cells_repeated_on_a_host(spark):
    layout = """<article><h1>{}</h1><div class=d><p>{}</div><div class=s><h2 class=t>{}</h2><p>{}</div>
        <table><tr><td class=n>{}</table></article>"""
    contents = [
        (*blocks(n)[:2], f"Topic {n % 100}", blocks(n)[2], str(n % 90))
        for n in range(300)
    ] * 3
    pages = [
        (n, "http://large.example/", layout.format(*texts))
        for n, texts in enumerate(contents)
    ]
    rows = collect_by_id(extract_main_text(table(spark, pages, PAGE_SCHEMA)))
    assert [rows[n].text for n in range(900)] == list(map("\n".join, contents))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_job_returns_article_element_text(spark, scale):
    rows = collect_by_id(jobs.page_articles(spark, get_test_data_dir(scale)))
    for page in read_test_rows("pages", scale):
        fragments = re.split(
            r"<[^>]*>",
            re.search(r"<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None, (" ".join(unescape(fragment).split()) for fragment in fragments)
            )
        )
        assert rows[page["page_id"]][1:] == (page["url"], text, len(text))
