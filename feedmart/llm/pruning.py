"""Prune a page outline to its article content using the entropy statistics in the site style tree."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from feedmart.llm.html_outline import BOX, MAIN, PART, TextBlock, ContainerElement

# Weight of layout diversity, relative to text diversity, in a container's composite importance.
_PRESENTATION_WEIGHT = 0.1
# Baseline weight for text repeated site-wide, so a site of duplicate pages still yields an article.
_MIN_IMPORTANCE = 0.02
# Boost text next to the page title, which is more likely to be the article than a longer comment is.
_TITLE_BONUS = 4
_MAX_LINK_DENSITY = 0.6
_ARTICLE_SHARE = 2 / 3
# With fewer pages than this, a layout could be identical on all of them by chance.
_MIN_TEMPLATE_PAGES = 5


class NodeEntropy(NamedTuple):
    """Statistics for a style tree node: its page count, and its style and content entropies in nats."""

    pages: int = 1
    styles: float = 0.0
    content: float = 0.0


def select_article_blocks(
    containers: Sequence[ContainerElement],
    blocks: Sequence[TextBlock],
    tree: Mapping[int, NodeEntropy],
    threshold: float,
) -> list[int]:
    """Return the indices of the blocks that make up the article.

    The *core* is the container with the most direct text, weighted by importance. Containers with importance
    below `threshold` times the core's are pruned, as are fixed template slots around the titled content. The
    article is the smallest remaining region that encloses the core.
    """
    if not blocks:
        return []
    nodes = [tree.get(container.node, NodeEntropy()) for container in containers]
    content_scores, composite_scores = _compute_importance(containers, blocks, nodes)
    non_link_chars = _sum_by_container(
        containers, blocks, [block.chars - block.link_chars for block in blocks]
    )
    weighted_chars = [
        chars * (score + _MIN_IMPORTANCE)
        for chars, score in zip(non_link_chars, content_scores)
    ]
    in_article = _propagate_flags(
        containers, [container.role >= MAIN for container in containers]
    )
    title_chars = _sum_by_container(
        containers, blocks, [block.chars * block.is_title for block in blocks]
    )
    prose_scores = [
        weight * (chars > title_len)
        for weight, chars, title_len in zip(weighted_chars, non_link_chars, title_chars)
    ]

    def core_rank_key(idx: int) -> tuple:
        return (
            in_article[idx] and prose_scores[idx] > 0,
            prose_scores[idx] * (_TITLE_BONUS if title_chars[idx] else 1),
            -idx,
        )

    core = max({block.branch for block in blocks}, key=core_rank_key)

    core_path = [core]
    while core_path[-1]:
        core_path.append(containers[core_path[-1]].parent)
    min_score = threshold * min(content_scores[core], composite_scores[core])
    core_path_set = set(core_path)
    subtree_chars = _sum_subtrees(
        containers,
        _sum_by_container(containers, blocks, [block.chars for block in blocks]),
    )
    is_menu = [
        chars < (1 - _MAX_LINK_DENSITY) * total
        for chars, total in zip(
            _sum_subtrees(containers, non_link_chars), subtree_chars
        )
    ]
    is_noise = [
        score < min_score or (menu and not inside)
        for score, menu, inside in zip(composite_scores, is_menu, in_article)
    ]
    for slot in _find_template_slots(
        containers, nodes, core_path, title_chars, threshold
    ):
        is_noise[slot] |= not in_article[slot]
    is_pruned = _propagate_flags(
        containers,
        [noise and idx not in core_path_set for idx, noise in enumerate(is_noise)],
    )
    # Ancestors of the core must be retained, but their direct text can still be pruned.
    for idx in core_path[1:]:
        is_pruned[idx] = content_scores[idx] < min_score

    article_root = _find_article_root(
        containers,
        core_path,
        [0 if pruned else score for pruned, score in zip(is_pruned, prose_scores)],
        title_chars,
    )
    in_region = _propagate_flags(
        containers, [idx == article_root for idx in range(len(containers))]
    )
    candidates = [
        idx for idx, block in enumerate(blocks) if not is_pruned[block.branch]
    ]
    selected = [idx for idx in candidates if in_region[blocks[idx].branch]]
    if any(blocks[idx].is_title for idx in selected):
        return selected
    return [idx for idx in candidates if idx < selected[0] and blocks[idx].is_title][
        -1:
    ] + selected


def _compute_importance(
    containers: Sequence[ContainerElement],
    blocks: Sequence[TextBlock],
    nodes: Sequence[NodeEntropy],
) -> tuple[list[float], list[float]]:
    """Return each container's content (direct text) and composite (whole subtree) importance, from 0 to 1.

    Text scores lower the more evenly it is distributed across the site's pages. Layout scores higher the more it
    varies between pages.
    """
    max_entropy = math.log(max(nodes[0].pages, 2))
    content_scores = [max(1 - node.content / max_entropy, 0) for node in nodes]
    char_counts = _sum_by_container(
        containers, blocks, [block.chars for block in blocks]
    )
    weighted_chars = _sum_subtrees(
        containers, [count * score for count, score in zip(char_counts, content_scores)]
    )
    composite_scores = [
        (1 - _PRESENTATION_WEIGHT) * weight / max(count, 1)
        + _PRESENTATION_WEIGHT * node.styles / max_entropy
        for weight, count, node in zip(
            weighted_chars, _sum_subtrees(containers, char_counts), nodes
        )
    ]
    # Round so that results do not depend on the floating-point summation order across tasks.
    return [round(score, 9) for score in content_scores], [
        round(score, 9) for score in composite_scores
    ]


def _find_template_slots(
    containers: Sequence[ContainerElement],
    nodes: Sequence[NodeEntropy],
    core_path: list[int],
    title_chars: list[int],
    threshold: float,
) -> list[int]:
    """Find boxes with a fixed site-wide layout that are siblings of titled content with a varying layout.

    The text of a rotating advert or tagline varies like an article's, so only its layout identifies it as boilerplate.
    """
    subtree_title_chars = _sum_subtrees(containers, title_chars)
    titled_root = next((idx for idx in core_path if subtree_title_chars[idx]), 0)
    parent = containers[titled_root].parent
    min_entropy = threshold * nodes[titled_root].styles
    if not titled_root or nodes[titled_root].pages < _MIN_TEMPLATE_PAGES:
        return []

    def has_fixed_layout(idx: int) -> bool:
        return round(nodes[idx].styles - min_entropy, 9) < 0

    siblings = (
        idx
        for idx, container in enumerate(containers)
        if container.parent == parent and container.role == BOX
    )
    return list(filter(has_fixed_layout, siblings)) if has_fixed_layout(parent) else []


def _find_article_root(
    containers: Sequence[ContainerElement],
    core_path: list[int],
    prose_scores: list[float],
    title_chars: list[int],
) -> int:
    """Find the nearest standalone container enclosing the core, skipping repeated sections and insets.

    A container marked up as an article takes precedence. Otherwise it must contain the title or most of the prose.
    """
    subtree_scores = _sum_subtrees(containers, prose_scores)
    subtree_title_chars = _sum_subtrees(containers, title_chars)
    style_counts = Counter(
        (container.parent, container.look)
        for container, score in zip(containers, subtree_scores)
        if score
    )
    part_parents = {
        container.parent
        for container, score in zip(containers, subtree_scores)
        if score and container.role == PART
    }

    def is_standalone(idx: int) -> bool:
        parent = containers[idx].parent
        return (
            style_counts[parent, containers[idx].look] < 2
            and not prose_scores[parent]
            and parent not in part_parents
        )

    if (role := max(containers[idx].role for idx in core_path)) >= MAIN:
        role_matches = [idx for idx in core_path if containers[idx].role == role]
        return next(
            (
                idx
                for idx in role_matches
                if is_standalone(idx) or subtree_title_chars[idx]
            ),
            role_matches[-1],
        )
    candidates = (idx for idx in core_path[:-1] if is_standalone(idx))
    return next(
        (
            idx
            for idx in candidates
            if subtree_title_chars[idx]
            or subtree_scores[idx] >= _ARTICLE_SHARE * subtree_scores[0]
        ),
        0,
    )


def _sum_by_container(
    containers: Sequence[ContainerElement],
    blocks: Sequence[TextBlock],
    values: Sequence[int],
) -> list[int]:
    sums = [0] * len(containers)
    for block, value in zip(blocks, values):
        sums[block.branch] += value
    return sums


def _sum_subtrees(
    containers: Sequence[ContainerElement], values: Sequence[float]
) -> list[float]:
    """Sum each container's value with the values of all its descendants."""
    totals = list(values)
    for idx in range(len(containers) - 1, 0, -1):
        totals[containers[idx].parent] += totals[idx]
    return totals


def _propagate_flags(
    containers: Sequence[ContainerElement], flags: Sequence[bool]
) -> list[bool]:
    """Return whether each container, or any of its ancestors, is flagged."""
    propagated = list(flags)
    for idx in range(1, len(containers)):
        propagated[idx] = propagated[idx] or propagated[containers[idx].parent]
    return propagated
