"""Extract the main text of web pages using wrappers induced from other pages on the same host."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    format_string,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    xxhash64,
)

from tablewright.llm.article import extract_articles
from tablewright.llm.batches import map_texts
from tablewright.llm.ids import join_narrow, deduplicate_by_id
from tablewright.llm.page_tree import pack_tree, parse_page, unpack_tree
from tablewright.llm.wrapper import list_boxes
from tablewright.workspace import materialize_as_table

# With nullable keys, each join would add its own null filter, and Spark would recompute the box counts for each join.
_BOX_SCHEMA = ", ".join(
    f"{name} BIGINT NOT NULL" for name in ("host", "cohort", "place", "box", "article")
)


def extract_host(url: Column) -> Column:
    """Return the lowercased host of a URL without user info or port, or null if it has no host."""
    host = regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", 1
    )
    return nullif(lower(host), lit(""))


def extract_main_text(pages: DataFrame, pages_per_cohort: int = 32) -> DataFrame:
    """Extract ``page_id, url, text`` from ``page_id, url, html``, with one article block per line of text.

    Character references are decoded and whitespace within a block is collapsed to one space; ``br`` ends a block.

    Pages of any length and depth are parsed in full before the shuffle, so only their pruned trees are shuffled. Each
    host is hash-partitioned into cohorts of about ``pages_per_cohort`` pages, which spreads a large host over many
    tasks. Each cohort induces a wrapper from all its pages. A page that is alone in its cohort, or whose URL is null or
    has no host, is extracted from its markup only. Boxes are also counted per host to detect rotating boilerplate.

    Null or empty HTML, or a page with only boilerplate, yields an empty text. Copies of a page keep their text.
    Pages are deduplicated with ``deduplicate_by_id``, other columns are ignored, and empty input returns no rows.
    """
    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id", "html")
    with_host = pages.withColumn(
        "host",
        xxhash64(coalesce(extract_host(col("url")), format_string("/%s", "page_id"))),
    )
    cohort_counts = with_host.groupBy("host").agg(
        ceil(count("*") / pages_per_cohort).alias("n_cohorts")
    )

    def parse_html_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [pack_tree(parse_page(html)) for html in htmls.to_pylist()], pa.binary()
        )

    def list_cohort_boxes(cohort: pa.Table) -> pa.Table:
        box_rows = list_boxes(
            [unpack_tree(tree) for tree in cohort["tree"].to_pylist()]
        )
        key_columns = {
            name: pa.repeat(cohort[name][0], len(box_rows))
            for name in ("host", "cohort")
        }
        fields = enumerate(("place", "box", "article"))
        return pa.table(
            key_columns
            | {
                name: pa.array([row[i] for row in box_rows], pa.int64())
                for i, name in fields
            }
        )

    def extract_cohort_text(cohort: pa.Table, rotating_boxes: pa.Table) -> pa.Table:
        cohort = cohort.sort_by("page_id")
        roots = [unpack_tree(tree) for tree in cohort["tree"].to_pylist()]
        articles = extract_articles(roots, set(rotating_boxes["box"].to_pylist()))
        return cohort.select(["page_id", "url"]).append_column(
            "text", pa.array(articles, pa.string())
        )

    trees = with_host.select(
        "host",
        "page_id",
        "url",
        map_texts("html", parse_html_batch, pa.binary()).alias("tree"),
    )
    with_counts = join_narrow(
        trees,
        materialize_as_table(cohort_counts.filter("n_cohorts > 1")),
        "host",
        "left",
    )
    with_cohort = with_counts.withColumn(
        "cohort", pmod(xxhash64("page_id"), coalesce("n_cohorts", lit(1)))
    )
    cohorts = with_cohort.groupBy("host", "cohort")
    boxes = cohorts.applyInArrow(list_cohort_boxes, _BOX_SCHEMA)
    cogrouped = cohorts.cogroup(_find_rotating_boxes(boxes).groupBy("host", "cohort"))
    return cogrouped.applyInArrow(
        extract_cohort_text, pages.withColumnRenamed("html", "text").schema
    )


def _find_rotating_boxes(boxes: DataFrame) -> DataFrame:
    """Return each cohort's boxes that recur on the host, at a position averaging at least two articles per box."""
    counts = boxes.groupBy("host", "place", "box").agg(
        count_distinct("article").alias("n_articles")
    )
    positions = (
        counts.groupBy("host", "place")
        .agg(avg("n_articles").alias("mean"))
        .filter("mean >= 2")
    )
    recurring = counts.filter("n_articles > 1").join(
        positions, ["host", "place"], "left_semi"
    )
    return boxes.select("host", "cohort", "box").join(
        recurring, ["host", "box"], "left_semi"
    )
