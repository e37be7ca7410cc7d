"""Extract the main text of web pages using per-host voting on the content path.

On a single page, a long teaser or comment thread can outscore a short article, but a site's pages
share a few templates. Each page therefore scores its containers and votes for the top-scoring path,
and a second pass extracts the text at the paths selected for its host. Only the votes are shuffled,
unless there are too many hosts to broadcast the selected paths.

Edge cases: null or empty markup yields empty text, and malformed or truncated markup is parsed on a
best-effort basis. A page with no host, or with none of its host's selected paths, falls back to its
own scores. Every row votes and is returned. Ties are broken by vote count, then by path order.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadbeat.llm.arrays import iter_chunks
from roadbeat.llm.html_blocks import Container, Page
from roadbeat.llm.rows import columns_to_ddl
from roadbeat.operators.lookup import Lookup
from roadbeat.sources.scratch import materialize

# Minimum vote count and vote share to select a path. The share caps each host at five paths.
MIN_VOTES = 2
MIN_SHARE = 0.2

# A container outscores its child only if the child contributes less than this share of its score.
_INHERITED_SHARE = 0.75
_TAG_WEIGHTS = {"article": 2.0, "main": 1.3}

# A container with at least this many blocks and this share of link text is an unlabelled menu.
_MENU_BLOCKS = 3
_MENU_LINK_SHARE = 0.9


def learn_host_paths(
    pages: DataFrame, min_votes: int = MIN_VOTES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return each `host` and its content `paths`, ordered by descending vote count.

    An example path is `body div.post-# article`.
    """
    votes = materialize(
        pages.select(_extract_host(), "html")
        .filter("host != ''")
        .mapInArrow(_vote_for_content_paths, "host string, path string")
        .filter("path IS NOT NULL")
        .groupBy("host", "path")
        .agg(F.count("*").alias("votes"))
    )
    return (
        votes.filter(F.col("votes") >= min_votes)
        .join(votes.groupBy("host").agg(F.sum("votes").alias("voters")), "host")
        .filter(F.col("votes") / F.col("voters") >= min_share)
        .groupBy("host")
        .agg(F.expr("sort_array(collect_list(struct(-votes, path))).path AS paths"))
    )


def extract_main_text(
    pages: DataFrame, host_paths: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `url`, `text` (one line per block) and its source `path` for each row.

    `host_paths` may be the output of `learn_host_paths` for an earlier crawl. By default, the paths
    are learned from `pages`.
    """
    path_lookup = Lookup(
        learn_host_paths(pages) if host_paths is None else host_paths, ["host"]
    )
    return path_lookup.join(
        pages.select("page_id", "url", "html", _extract_host()), "left"
    ).mapInArrow(
        _extract_text_batches,
        f"{columns_to_ddl(pages, 'page_id', 'url')}, text string, path string",
    )


def _extract_host() -> Column:
    pattern = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return F.regexp_extract(F.lower(F.trim("url")), pattern, 1).alias("host")


def _vote_for_content_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "html"):
        paths = []
        for markup in chunk["html"].fill_null("").to_pylist():
            scores = _score_containers(Page(markup))
            best = max(scores, key=scores.get)
            paths.append(_path(best) if scores[best] else None)
        yield pa.record_batch(
            {"host": chunk["host"], "path": pa.array(paths, pa.string())}
        )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "html"):
        texts, paths = [], []
        for row in chunk.select(["html", "paths"]).to_pylist():
            page = Page(row["html"] or "")
            candidates = list(
                filter(None, map(partial(_find_container, page), row["paths"] or ()))
            )
            best = max(candidates or page.containers, key=_score_containers(page).get)
            texts.append(_get_container_text(page, best))
            paths.append(_path(best))
        yield pa.record_batch(
            {
                "page_id": chunk["page_id"],
                "url": chunk["url"],
                "text": texts,
                "path": paths,
            }
        )


def _score_containers(page: Page) -> dict[Container, float]:
    """Score each container by its non-link text length, discounting text by nesting depth."""
    scores = dict.fromkeys(page.containers, 0.0)
    for block in page.blocks:
        scores[block.container] += len(block.text) - block.linked
    for container in reversed(page.containers[1:]):
        scores[container.parent] += _INHERITED_SHARE * scores[container]
        scores[container] *= _TAG_WEIGHTS.get(container.step.partition(".")[0], 1.0)
    return scores


def _path(container: Container | None) -> str:
    steps = []
    while container:
        steps.append(container.step)
        container = container.parent
    return " ".join(reversed(steps))


def _find_container(page: Page, path: str) -> Container | None:
    container = page.containers[0]
    for step in path.split()[1:]:
        container = container and container.children.get(step)
    return container


def _get_container_text(page: Page, root: Container) -> str:
    n_blocks = Counter()
    n_chars = Counter()
    n_link_chars = Counter()
    for block in page.blocks:
        n_blocks[block.container] += 1
        n_chars[block.container] += len(block.text)
        n_link_chars[block.container] += block.linked
    included = {root}
    for node in page.containers:
        is_menu = (
            n_blocks[node] >= _MENU_BLOCKS
            and n_link_chars[node] >= _MENU_LINK_SHARE * n_chars[node]
        )
        if node.parent in included and not is_menu:
            included.add(node)
    return "\n".join(block.text for block in page.blocks if block.container in included)
