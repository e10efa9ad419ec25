"""Extract the main text of web pages using the most common content paths of each host.

A single page can be misleading: its comments may be longer than its article. Pages on the same host
share a template, though, so each page votes for the DOM path of its best container, written as tags
and class names without numbers. Every page is then parsed again using its host's winning paths.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrangle.llm.common.tasks import sanitize_text, with_computed_columns
from quadrangle.llm.html_page import Page, path_key
from quadrangle.operators.joins import skew_aware_join
from quadrangle.sources.scratch import Scratch

_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def extract_host(url_col: str) -> Column:
    """Return a URL's lowercase host without a leading ``www.``, or null if it has none."""
    return F.nullif(F.regexp_extract(F.lower(url_col), _HOST_PATTERN, 1), F.lit(""))


def _page_digest() -> Column:
    """Hash the host and HTML, which determine the extracted text. Null if there is no host."""
    return F.unhex(
        F.sha2(F.concat(extract_host("url"), F.lit("/"), sanitize_text("html")), 256)
    )


def _compute_path_votes(sources: pa.Array) -> list[tuple]:
    def compute_vote(page: Page) -> tuple:
        path = page.best_path()
        return path, path_key(path or ""), page.path_keys()

    return list(zip(*(compute_vote(Page(source)) for source in sources.to_pylist())))


def _extract_articles(sources: pa.Array, paths: pa.Array) -> list[tuple]:
    pages = zip(map(Page, sources.to_pylist()), paths.to_pylist())
    return list(
        zip(*(page.extract([] if path is None else [path]) for page, path in pages))
    )


def get_page_votes(pages: DataFrame) -> DataFrame:
    """For each page with a ``host``, return ``digest``, best ``path``, its ``key`` and all ``keys``."""
    pages_with_host = pages.select(
        extract_host("url").alias("host"), _page_digest().alias("digest"), "html"
    )
    pages_with_host = pages_with_host.filter("host IS NOT NULL")
    schema = "path string, key long, keys array<long>"
    return with_computed_columns(
        pages_with_host, schema, _compute_path_votes, sanitize_text("html")
    ).drop("html")


def select_winning_paths(
    page_votes: DataFrame, min_votes: int = 2, min_share: float = 0.1
) -> DataFrame:
    """Return one row per ``host`` and winning ``path``, with its ``key`` and ``votes``.

    A path needs at least ``min_votes`` and at least ``min_share`` of the host's highest vote count.
    """
    votes_by_path = page_votes.filter("path IS NOT NULL").groupBy("host", "path", "key")
    vote_counts = votes_by_path.agg(F.count("*").alias("votes")).filter(
        F.col("votes") >= min_votes
    )
    vote_counts = Scratch(page_votes.sparkSession, "votes").store(vote_counts)
    max_votes = vote_counts.groupBy("host").agg(F.max("votes").alias("most"))
    with_max_votes = skew_aware_join(vote_counts, max_votes, "host", "key", "inner")
    return with_max_votes.filter(F.col("votes") >= min_share * F.col("most")).drop(
        "most"
    )


def _find_path_overrides(page_votes: DataFrame, winning_paths: DataFrame) -> DataFrame:
    """Per ``digest``, return the page's top-voted winning path if it differs from its own best."""
    join_key = F.concat_ws("/", "host", "key").alias("place")
    candidates = page_votes.select("digest", "host", F.col("path").alias("own"), "keys")
    candidates = candidates.withColumn("key", F.explode("keys")).select(
        "digest", "own", join_key
    )
    matched = skew_aware_join(
        candidates,
        winning_paths.select(join_key, "path", "votes"),
        "place",
        "digest",
        "inner",
    )
    top_path = F.min(F.struct(-F.col("votes"), "path"))["path"].alias("path")
    selected_paths = matched.groupBy("digest", "own").agg(top_path)
    return selected_paths.filter("path IS DISTINCT FROM own").drop("own")


def extract_main_text(pages: DataFrame, **voting_options: float) -> DataFrame:
    """Extract the article from each page's ``html`` as ``text``, along with its DOM ``path``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are removed.
    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. ``voting_options`` is passed to ``select_winning_paths``. Each page
    uses the top-voted winning path it contains, with ties broken lexicographically. The resulting
    path overrides are broadcast if Spark considers them small enough; otherwise the pages are
    shuffled, with heavily duplicated pages salted.

    A page whose ``url`` is null or has no host, or that contains none of its host's winning paths,
    falls back to its own best path. Null or empty HTML, or a page without prose, produces empty
    text and a null path. Every row votes and is extracted separately, regardless of its id, and
    other columns pass through.
    """
    digest_col, path_col, salt_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("digest", "path", "spread")
    )
    with Scratch(pages.sparkSession, "ballots") as scratch:
        page_votes = scratch.store(get_page_votes(pages))
        winning_paths = scratch.store(
            select_winning_paths(page_votes, **voting_options)
        )
        overrides = Scratch(pages.sparkSession, "hosts").store(
            _find_path_overrides(page_votes, winning_paths)
        )
    keyed_pages = pages.select(
        F.struct("*").alias("page"),
        _page_digest().alias(digest_col),
        F.xxhash64("url", "page_id").alias(salt_col),
    )
    with_overrides = skew_aware_join(
        keyed_pages, overrides.toDF(digest_col, path_col), digest_col, salt_col, "left"
    )
    with_overrides = with_overrides.select("page.*", path_col)
    extracted = with_computed_columns(
        with_overrides,
        "text string, path string",
        _extract_articles,
        sanitize_text("html"),
        path_col,
    )
    return extracted.drop(path_col)
