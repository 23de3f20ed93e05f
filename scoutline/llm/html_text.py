"""Extract the main text of web pages using tag-path ratios (based on Wu, Li, Hu and Wu, 2013).

An article's paragraphs share one tag path with high text and punctuation density per node, while
menus, notices and ads have low density. Each path's ratios are smoothed with those of nearby
paths, which boosts headings and lists between paragraphs, and are then combined into one score.
Blocks on paths that score close enough to the maximum are kept as content. Anonymous containers
(no class, id or role) within an article only group its parts, so they apply no decay to ratios.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutline.llm.batches import make_text_udf
from scoutline.llm.html_blocks import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Block,
    TagPath,
    parse_blocks,
)

THRESHOLD = 0.4
PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")

# Decay factors for propagating a ratio up to a parent and down into a non-prose container.
OUTWARD_DECAY = 0.25
INTO_CONTAINER_DECAY = 0.3
PROSE_TAGS = HEADING_TAGS | frozenset(
    """blockquote caption dd dl dt figcaption figure li ol p pre table tbody td tfoot th thead tr
    ul""".split()
)

# Boost elements marked up as main content, and the element that contains the title.
MAIN_CONTENT_TAGS = frozenset({"article", "main"})
MAIN_CONTENT_WEIGHT = 4.0
TITLE_CONTAINER_WEIGHT = 2.5

# A heading alone in a container directly under one of these is a site name, not an article title.
ROOT_TAGS = frozenset({"", "html", "body"})

# Tags, and class, id and role tokens, that identify boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus foot footer gdpr masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply share sharing
    side sidebar social sponsor sponsored subscribe toolbar topbar widget""".split()
)


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Replace the ``html`` column with the extracted main ``text`` and its length, ``n_chars``.

    Pages are processed independently and without truncation, so duplicate rows give duplicate
    results. A page that is null, empty or has no content gives an empty string. Tied paths are all
    kept. Other columns are preserved, but existing ``text`` and ``n_chars`` columns are
    overwritten. Empty input gives empty output.
    """
    extracted = pages.withColumn("text", main_text(F.col("html"), threshold)).drop(
        "html"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def main_text(page: Column, threshold: float = THRESHOLD) -> Column:
    """Return content blocks in order, one per line, with entities decoded and spaces collapsed."""

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_content(page, threshold) for page in pages.to_pylist()],
            pa.string(),
        )

    return make_text_udf(extract_batch, "string")(page)


def extract_page_content(page: str, threshold: float = THRESHOLD) -> str:
    """Return the text of non-boilerplate paths scoring at least ``threshold`` times the maximum."""
    paths, blocks = parse_blocks(page)
    boilerplate_paths = _find_boilerplate_paths(paths, blocks)
    blocks = [block for block in blocks if block.path not in boilerplate_paths]
    scores = score_paths(paths, blocks)
    min_score = threshold * max(scores.values(), default=0)
    return "\n".join(
        block.text for block in blocks if 0 < min_score <= scores[block.path]
    )


def score_paths(paths: list[TagPath], blocks: list[Block]) -> dict[TagPath, float]:
    """Score each path that has text by combining its smoothed text and punctuation ratios."""
    node_counts = Counter()
    char_counts = Counter()
    link_chars = Counter()
    punct_counts = Counter()
    for block in blocks:
        node_counts[block.path] += 1
        char_counts[block.path] += len(block.text)
        link_chars[block.path] += block.link_chars
        punct_counts[block.path] += len(PUNCTUATION.findall(block.text))

    main_paths = _collect_subtrees(
        paths, (p for p in paths if MAIN_CONTENT_TAGS & {p.tag, *p.names})
    )
    title_container_paths = _collect_subtrees(
        paths, (path.parent for path in paths if path.tag == "h1")
    )
    non_link_ratio = {
        path: 1 - link_chars[path] / char_counts[path] for path in node_counts
    }

    def compute_ratios(counts: Counter) -> dict[TagPath, float]:
        # Use the geometric mean of the counts per node and per parent element. An article's
        # paragraphs share one parent, whereas teasers and comments each have their own.
        return {
            path: (counts[path] + 1)
            * non_link_ratio[path]
            * (MAIN_CONTENT_WEIGHT if path in main_paths else 1)
            * (TITLE_CONTAINER_WEIGHT if path in title_container_paths else 1)
            / math.sqrt(node_counts[path] * (path.parent or path).elements)
            for path in node_counts
        }

    article_paths = main_paths | _collect_subtrees(
        paths, _find_title_containers(list(node_counts))
    )
    wrappers = {
        p
        for p in paths
        if p.tag in CONTAINER_TAGS and not p.naming and p.parent in article_paths
    }
    text_ratio, punct_ratio = (
        _smooth_ratios(paths, compute_ratios(counts), wrappers)
        for counts in (char_counts, punct_counts)
    )
    return {
        path: math.sqrt(text_ratio[path] * punct_ratio[path])
        * (1 if path.tag in HEADING_TAGS else min(1, 2 * non_link_ratio[path]))
        for path in node_counts
    }


def _collect_subtrees(paths: list[TagPath], roots: Iterable[TagPath]) -> set[TagPath]:
    """Return ``roots`` and all their descendants."""
    subtree_paths = set(roots)
    for path in paths:
        if path.parent in subtree_paths:
            subtree_paths.add(path)
    return subtree_paths


def _find_title_containers(text_paths: list[TagPath]) -> Iterable[TagPath]:
    """Yield the containers of the highest-level headings, skipping single-child wrappers."""
    top_heading = min(
        (path.tag for path in text_paths if path.tag in HEADING_TAGS), default=None
    )
    for container in (path.parent for path in text_paths if path.tag == top_heading):
        while (
            len(container.children) == 1
            and container.parent
            and container.parent.tag not in ROOT_TAGS
        ):
            container = container.parent
        yield container


def _is_prose(path: TagPath) -> bool:
    if path.tag in ("header", "section"):
        return not path.naming or path.parent.tag == "article"
    return path.tag in PROSE_TAGS


def _smooth_ratios(
    paths: list[TagPath], ratios: dict[TagPath, float], wrappers: set[TagPath]
) -> dict[TagPath, float]:
    """Propagate ratios up and down the tree with decay, keeping the maximum for each path."""
    smoothed = {path: ratios.get(path, 0.0) for path in paths}
    for path in reversed(paths[1:]):
        is_text = path in wrappers or _is_prose(path) and path.tag != "td"
        propagated = smoothed[path] * (
            1 if is_text or not path.children else OUTWARD_DECAY
        )
        smoothed[path.parent] = max(smoothed[path.parent], propagated)
    max_ratio = max(smoothed.values())
    for path in paths[1:]:
        if path.tag == "h1":
            # The title is often just outside the element that contains the paragraphs.
            factor = 1 / OUTWARD_DECAY
        else:
            factor = 1 if path in wrappers or _is_prose(path) else INTO_CONTAINER_DECAY
        smoothed[path] = max(
            smoothed[path], min(max_ratio, smoothed[path.parent] * factor)
        )
    return smoothed


def _find_boilerplate_paths(paths: list[TagPath], blocks: list[Block]) -> set[TagPath]:
    """Return the paths marked as boilerplate and their descendants.

    A form or class (such as ``sidebar-left``) that wraps the title and most of the text is treated
    as page layout, not boilerplate. Also exempt are a form that wraps both a content-labelled
    element and most of the text, and an article's header, which contains its title.
    """
    char_counts: Counter[TagPath] = Counter()
    for block in blocks:
        char_counts[block.path] += len(block.text) - block.link_chars
    with_title = {path for path in paths if path.tag in ("h1", "main")}
    with_paragraphs = {path for path in paths if path.tag == "p"}
    with_content = {
        p for p in paths if {"content", *MAIN_CONTENT_TAGS} & {p.tag, *p.names}
    }
    for path in reversed(paths[1:]):
        char_counts[path.parent] += char_counts[path]
        for path_set in (with_title, with_paragraphs, with_content):
            if path in path_set:
                path_set.add(path.parent)

    article_paths = _collect_subtrees(
        paths, (path for path in paths if path.tag in MAIN_CONTENT_TAGS)
    )

    def is_boilerplate(path: TagPath) -> bool:
        is_main = (
            path.tag in MAIN_CONTENT_TAGS
            or 2 * char_counts[path] > char_counts[paths[0]]
        )
        wraps_article = is_main and path in with_title and path in with_paragraphs
        if path.tag == "header":
            return path not in article_paths
        if path.tag == "form":
            return not (wraps_article or is_main and path in with_content)
        if path.tag in BOILERPLATE_TAGS:
            return True
        is_page_header = "header" in path.names and path not in article_paths
        has_boilerplate_name = is_page_header or not path.names.isdisjoint(
            BOILERPLATE_NAMES
        )
        return (
            has_boilerplate_name
            and not wraps_article
            and path.tag not in ("html", "body")
        )

    return _collect_subtrees(paths, filter(is_boilerplate, paths))
