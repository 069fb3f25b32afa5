"""Main text extraction for web pages, using a wrapper (page template) inferred from all pages on the same host."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.kernels.articles import extract_article_text
from tastegrid.llm.kernels.markup import PageNode, read_page
from tastegrid.llm.kernels.wrappers import serialise_wrapper, generalise, load
from tastegrid.llm.tables import materialize_step
from tastegrid.llm.texts import map_texts
from tastegrid.operators.joins import join_lookup
from tastegrid.sources.workspace import materialize

HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
)


def infer_wrappers(
    pages: DataFrame, fan_in: int = 64, max_parts: int = 4000
) -> DataFrame:
    """Infer ``host, wrapper`` from all pages in ``url, html``. Use ``wrappers.expression`` to display a wrapper.

    Only the token streams are shuffled, not the page text. A tree reduction aligns about ``fan_in`` streams
    at a time until one remains per host, which spreads large hosts across many tasks. Grouping and order are
    based on content hashes, so the result is independent of partitioning and duplicates count once.
    """
    if fan_in < 2:
        raise ValueError(f"fan_in must be at least 2, not {fan_in}")
    pages = (
        pages.select(_extract_host().alias("host"), "html")
        .filter("host <> ''")
        .withColumn("site", F.xxhash64("host"))
    )

    def reduce_streams() -> DataFrame:
        page_counts = materialize(
            pages.groupBy("site").agg(F.count("*").alias("n_left"))
        )
        token_stream = map_texts(
            partial(_build_token_streams, max_parts), "string", "html"
        )
        wrappers = join_lookup(
            pages.select("site", "host", token_stream.alias("wrapper")),
            page_counts,
            "site",
        )
        finished = []
        max_remaining = page_counts.agg(F.max("n_left")).first()[0] or 1
        while max_remaining > 1 or not finished:
            wrappers = materialize(_align_in_groups(wrappers, fan_in, max_parts))
            finished.append(wrappers.filter("n_left = 1"))
            wrappers = wrappers.filter("n_left > 1")
            max_remaining = -(-max_remaining // fan_in)
        return (
            reduce(DataFrame.union, finished)
            .select("host", "wrapper")
            .hint("rebalance")
        )

    return materialize_step(pages.sparkSession, reduce_streams)


def extract_main_text(
    pages: DataFrame, wrappers: DataFrame | None = None, into: str = "text"
) -> DataFrame:
    """Add column ``into`` to ``url, html`` with each page's article text blocks, joined by single spaces.

    If ``wrappers`` is omitted, it is inferred from ``pages``. A page with no host, or no wrapper for its host,
    is used as its own wrapper. Null HTML produces empty text. All rows and other columns are preserved.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    keyed_pages = pages.select(
        F.xxhash64(_extract_host()).alias("site"), F.struct("*").alias("row")
    )
    keyed_pages = join_lookup(
        keyed_pages,
        wrappers.select(F.xxhash64("host").alias("site"), "wrapper"),
        "site",
        "left",
    )
    text = map_texts(
        _extract_main_texts, "string", "row.html", "wrapper", slice_bytes=4 << 20
    )
    return keyed_pages.select(F.col("row").withField(into, text).alias("row")).select(
        "row.*"
    )


def _align_in_groups(wrappers: DataFrame, fan_in: int, max_parts: int) -> DataFrame:
    def align(groups: list[bytes]) -> list[str]:
        return [
            serialise_wrapper(
                reduce(generalise, map(load, group.splitlines())), max_parts
            )
            for group in groups
        ]

    with_group_counts = wrappers.withColumn("n_left", F.ceil(F.col("n_left") / fan_in))
    groups = with_group_counts.groupBy(
        "site", "host", "n_left", F.pmod(F.xxhash64("wrapper"), "n_left")
    )
    members = groups.agg(
        F.array_join(F.sort_array(F.collect_set("wrapper")), "\n").alias("members")
    )
    return members.select(
        "site", "host", "n_left", map_texts(align, "string", "members").alias("wrapper")
    )


def _extract_host() -> Column:
    return F.lower(F.regexp_extract("url", HOST_PATTERN, 1))


def _parse_html(html: bytes) -> PageNode:
    return read_page(html.decode(errors="replace").removeprefix("\N{BYTE ORDER MARK}"))


def _build_token_streams(max_parts: int, pages: list[bytes]) -> list[str]:
    return [serialise_wrapper(_parse_html(html), max_parts) for html in pages]


def _extract_main_texts(pages: list[bytes], wrappers: list[str | None]) -> list[str]:
    parsed_wrappers = {wrapper: load(wrapper) for wrapper in set(wrappers) - {None}}
    return [
        extract_article_text(page, parsed_wrappers.get(wrapper, page))
        for page, wrapper in zip(map(_parse_html, pages), wrappers)
    ]
