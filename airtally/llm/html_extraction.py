"""Extract the main text of web pages using per-host consensus on container paths.

Scoring a page in isolation is unreliable: a long comment can outscore a short article. Pages on
the same host share templates, so each page votes for its top-scoring containers, Spark aggregates
the votes by host and path, and each page is parsed again using the winning paths it contains.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from airtally.llm.batches import vectorize, with_batch_columns
from airtally.llm.columns import (
    column,
    extract_host,
    look_up,
    hint_shuffle_join,
    text_or_empty,
)
from airtally.llm.markup import Container, Page
from airtally.workspace import materialize, scratch_folder

VOTES_PER_PAGE = 3
# Text that is identical on this many pages is likely boilerplate, so its votes are down-weighted.
TEMPLATE_PAGES = 3
TEMPLATE_WEIGHT = 0.2


def extract_main_text(
    pages_df: DataFrame, *, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Replace the HTML column with the extracted ``text`` and a ``by_consensus`` flag.

    The text has one block per line, with character references decoded and whitespace collapsed.
    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are excluded.
    The text is empty for null HTML and for pages without an article. A page with no host, or with
    none of its host's winning paths, falls back to its own top-scoring container. Duplicate rows
    are preserved, and each one votes.
    """
    url = text_or_empty(url_column)
    html = text_or_empty(html_column)
    page_paths_df = _match_winning_paths(pages_df, url, html)
    joined_df, lookup_column = look_up(
        pages_df, _page_key(url, html), hint_shuffle_join(page_paths_df)
    )
    inputs = [F.make_valid_utf8(html), column(lookup_column)["paths"]]
    output_schema = "text string, by_consensus boolean"
    return with_batch_columns(
        joined_df,
        inputs,
        output_schema,
        vectorize(_extract_page_text),
        [html_column, lookup_column],
    )


def _page_key(url: Column, html: Column) -> Column:
    """Build a join key that identifies a page even if its URL was fetched more than once."""
    return F.struct(F.xxhash64(url).alias("address"), F.xxhash64(html).alias("digest"))


def _match_winning_paths(pages_df: DataFrame, url: Column, html: Column) -> DataFrame:
    """Return each page ``key`` with its hashed ``paths`` that won on its host, most votes first.

    Pages join only on their own paths, so row size is independent of the host's template count.
    """
    keyed_df = pages_df.select(_page_key(url, html), extract_host(url), html).toDF(
        "key", "host", "html"
    )
    parsed_df = with_batch_columns(
        keyed_df.filter("host IS NOT NULL"),
        [F.make_valid_utf8("html")],
        "ballot array<struct<path: bigint, vote: bigint, text_hash: bigint>>, paths array<bigint>",
        vectorize(_extract_votes_and_paths),
        drop=["html"],
    )
    with scratch_folder(pages_df.sparkSession) as scratch_dir:
        votes_df = materialize(parsed_df, "ballots", scratch_dir)
        host_paths_df = materialize(
            _select_winning_paths(votes_df), "host-paths", scratch_dir
        )
        # Both join sides are materialized, so Spark can split partitions skewed by a common path.
        page_paths_df = (
            votes_df.select("key", "host", F.explode("paths").alias("path"))
            .join(host_paths_df, ["host", "path"])
            .groupBy("key")
            .agg(F.sort_array(F.collect_set(_vote_sort_key()))["path"].alias("paths"))
        )
        return materialize(page_paths_df, "page-paths")


def _select_winning_paths(votes_df: DataFrame) -> DataFrame:
    """Return each winning ``path`` per ``host``, with its total ``votes``.

    The top-voted path always wins. So does any path that usually ranks highly on the pages voting
    for it, such as the article container of a second template. Votes are partially aggregated in
    each task, so a large host does not become a hot key.
    """
    is_template = (F.count("*") >= TEMPLATE_PAGES) & (
        F.min("text_hash") == F.max("text_hash")
    )
    weighted_votes = F.sum("vote") * F.when(is_template, TEMPLATE_WEIGHT).otherwise(1.0)
    totals_df = (
        votes_df.select("host", F.inline("ballot"))
        .groupBy("host", "path")
        .agg(weighted_votes.alias("votes"), F.count("*").alias("pages"))
    )
    top_path = F.min_by(F.struct("path", "votes", "pages"), _vote_sort_key())
    top_paths_df = (
        totals_df.groupBy("host").agg(top_path.alias("first")).select("host", "first.*")
    )
    meets_threshold = F.expr("votes >= 500 * pages")
    return (
        totals_df.filter(meets_threshold)
        .unionByName(top_paths_df.filter(~meets_threshold))
        .drop("pages")
    )


def _vote_sort_key() -> Column:
    return F.struct((-F.col("votes")).alias("rank"), "path")


def _extract_votes_and_paths(html: str) -> tuple[list[tuple[int, int, int]], list[int]]:
    """Return a page's votes and the paths of all its containers.

    The top container's paths get 1000 points, and other votes are scaled by relative score. All
    paths are returned because a path can win on the host without this page's vote.
    """
    page = Page(html)
    containers = page.containers()
    paths = {
        path
        for container in containers
        for path in (container.general_path, container.exact_path)
    }
    top_containers = [
        container for container in containers[:VOTES_PER_PAGE] if container.score
    ]
    votes_by_path = {}
    for container in top_containers:
        vote = round(1000 * container.score / top_containers[0].score)
        text_hash = xxh64_intdigest(page.text(container).encode()) >> 1
        for path in (container.general_path, container.exact_path):
            votes_by_path.setdefault(path, (path, vote, text_hash))
    return list(votes_by_path.values()), sorted(paths)


def _extract_page_text(html: str, winners: list[int] | None) -> tuple[str, bool]:
    page = Page(html)
    path_ranks = {path: rank for rank, path in enumerate(winners or ())}

    def rank_container(container: Container) -> tuple[int, int]:
        paths = (container.general_path, container.exact_path)
        return tuple(path_ranks.get(path, len(path_ranks)) for path in paths)

    best_container = min(page.containers(), key=rank_container)
    return page.text(best_container), min(rank_container(best_container)) < len(
        path_ranks
    )
