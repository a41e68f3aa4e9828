"""Vectorized feature extraction and score decoding for the DOM nodes in a chunk of pages."""

import re
from collections.abc import Iterable

import numpy as np

from loadwright.llm.arrays import (
    changes,
    lengths_to_offsets,
    parent_indices,
    positions_in_runs,
)
from loadwright.llm.page_tree import ROOT, TEXT, parse_page, parse_attributes

# Tags, and keywords in class, id and role attributes, grouped by their typical purpose.
TAG_GROUPS = {
    "text": TEXT,
    "root": ROOT,
    "paragraph": "p blockquote pre",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl li dd dt",
    "table": "table thead tbody tfoot tr td th caption figure figcaption",
    "article": "article",
    "main": "main",
    "header": "header",
    "furniture": "nav menu aside footer address dialog",
    "form": "form fieldset",
}
WORD_GROUPS = {
    "content": "article articlebody body content entry main post prose story text",
    "layout": "col column container grid inner layout page row site wrap wrapper",
    "header": "banner head header masthead top topbar",
    "furniture": """ad ads adsense advert advertisement advertising alert aside bottom breadcrumb
        breadcrumbs complementary consent contentinfo cookie cookies copyright disclaimer foot
        footer gdpr legal login menu modal nav navbar navigation newsletter notice pager pagination
        popular popup promo rail recommended related search share sharing side sidebar signup social
        sponsor sponsored subscribe tags teaser toolbar trending widget""",
    "comments": "comment commentlist comments discussion feedback replies reply responses thread",
    "qualifier": "has no with without",
}

_TAG_GROUP = {
    tag: i for i, tags in enumerate(TAG_GROUPS.values()) for tag in tags.split()
}
_WORD_GROUP = {
    word: i for i, words in enumerate(WORD_GROUPS.values()) for word in words.split()
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_WORD_PATTERN = re.compile(r"[a-z]+")

# Non-link characters beyond this threshold in a single text block count as prose.
_SHORT_TEXT_LENGTH = 40


class Forest:
    """The DOM trees of multiple pages, flattened into arrays. Each root is its own parent."""

    def __init__(self, pages: Iterable[str | None]):
        trees = [parse_page(html or "") for html in pages]
        sizes = np.array([len(nodes) for nodes in trees])
        self.offsets = lengths_to_offsets(sizes)
        self._root = self.offsets[parent_indices(sizes)]
        columns = zip(*(node for nodes in trees for node in nodes))
        parent, depth, self._tags, self.attributes, self.texts, link_chars = columns
        self._parent = self._root + parent
        self._depth = np.array(depth)
        self._link_chars = np.array(link_chars, float)
        self.chars = np.fromiter(map(len, self.texts), float)
        by_depth = np.argsort(self._depth, kind="stable")
        self._levels = np.split(by_depth, np.cumsum(np.bincount(self._depth))[:-1])[1:]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(float)
        for level in reversed(self._levels):
            np.add.at(sums, self._parent[level], sums[level])
        return sums

    def path_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        sums = values.astype(float)
        for level in self._levels:
            sums[level] += sums[self._parent[level]]
        return sums

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """Return a mask of the most likely node set that includes all ancestors of its members.

        A high-scoring subtree can outweigh a low-scoring ancestor, and dropping a node drops all
        of its descendants.
        """
        scores = log_odds.copy()
        for level in reversed(self._levels):
            np.add.at(scores, self._parent[level], np.maximum(scores[level], 0))
        return self.path_sums(scores <= 0) == 0

    def features(self) -> np.ndarray:
        tags = np.array([_TAG_GROUP.get(tag, -1) for tag in self._tags])
        is_tag = dict(zip(TAG_GROUPS, tags == np.arange(len(TAG_GROUPS))[:, None]))
        attr_features = {
            attributes: _attribute_features(attributes)
            for attributes in set(self.attributes)
        }
        word_bitmask, *name_features = np.array(
            [attr_features[attributes] for attributes in self.attributes]
        ).T
        has_word = dict(
            zip(
                WORD_GROUPS,
                word_bitmask >> np.arange(len(WORD_GROUPS))[:, None] & 1 > 0,
            )
        )
        has_boilerplate_name = has_word["furniture"] | has_word["comments"]
        content_flags = is_tag["article"], is_tag["main"], has_word["content"]
        context_flags = (
            is_tag["furniture"],
            has_word["furniture"],
            has_word["comments"],
            *content_flags,
        )
        context_flags += is_tag["header"] | has_word["header"], is_tag["form"]
        context_counts = [self.path_sums(flags) for flags in context_flags]

        # Class and id names can mislead, so only tags exclude nodes from weights and landmarks.
        is_candidate = context_counts[0] == 0
        prose_chars = np.maximum(self.chars - self._link_chars - _SHORT_TEXT_LENGTH, 0)
        candidate_chars = is_candidate * (self.chars - self._link_chars)
        landmarks = [
            is_candidate & flags for flags in (is_tag["title"], *content_flags)
        ]
        node_features = [
            *is_tag.values(),
            *has_word.values(),
            *name_features,
            *self._densities(is_candidate & is_tag["paragraph"], prose_chars),
            *(
                self.subtree_sums(flags)
                for flags in (*landmarks, is_tag["heading"], has_boilerplate_name)
            ),
            self.subtree_sums(has_word["comments"]),
            *self._shares(candidate_chars),
        ]
        # Add features of the nearest boilerplate-named element so the model can assess that name.
        nearest = self._nearest(has_boilerplate_name)
        boilerplate_depth = self.path_sums(has_boilerplate_name)
        return np.array(
            [
                *node_features,
                *(
                    np.where(boilerplate_depth > 0, values[nearest], -1)
                    for values in node_features
                ),
                *(flags[self._parent] for flags in is_tag.values()),
                *context_counts,
                *(
                    self._beyond_least(boilerplate_depth, mask)
                    for mask in (prose_chars > 0, landmarks[0])
                ),
                self._depth,
                *(
                    ratio
                    for weights in (self.chars, prose_chars)
                    for ratio in self._shares(weights)
                ),
                *(count for flags in landmarks for count in self._landmarks(flags)),
                *self._siblings(tags, candidate_chars),
            ],
            np.float32,
        ).T.copy()

    def _nearest(self, flags: np.ndarray) -> np.ndarray:
        """Return each node's nearest flagged ancestor-or-self, falling back to its root."""
        nearest = np.arange(len(flags))
        for level in self._levels:
            nearest[level] = np.where(flags[level], level, nearest[self._parent[level]])
        return nearest

    def _beyond_least(self, values: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Subtract from each value its page's minimum over the nodes in `mask`, if any."""
        page_min = np.full(len(values), np.inf)
        np.minimum.at(page_min, self._root[mask], values[mask])
        return values - np.nan_to_num(page_min, posinf=0)[self._root]

    def _densities(
        self, is_paragraph: np.ndarray, prose_chars: np.ndarray
    ) -> list[np.ndarray]:
        """Compute subtree text, link and markup densities for each node, parent and grandparent."""
        chars = self.subtree_sums(self.chars)
        blocks = self.subtree_sums(self.chars > 0)
        ends_sentence = np.array(
            [text.endswith((".", "!", "?", "。")) for text in self.texts]
        )
        node_features = [
            chars,
            blocks,
            chars / self.subtree_sums(np.ones_like(chars)),
            self.subtree_sums(self._link_chars) / np.maximum(chars, 1),
            self.subtree_sums(prose_chars) / np.maximum(blocks, 1),
            self.subtree_sums(ends_sentence) / np.maximum(blocks, 1),
            self.subtree_sums(is_paragraph) / np.maximum(blocks, 1),
        ]
        ancestors = self._parent, self._parent[self._parent]
        return node_features + [
            values[ancestor] for ancestor in ancestors for values in node_features[1:]
        ]

    def _shares(self, weights: np.ndarray) -> list[np.ndarray]:
        """Compute each subtree's fraction of page and parent weight, and the fraction before it."""
        sums = self.subtree_sums(weights)
        prefix_sums = np.cumsum(weights) - weights
        page_total = np.maximum(sums[self._root], 1)
        page_ratio = sums / page_total
        parent_ratio = sums / np.maximum(sums[self._parent], 1)
        parent_page_ratio = page_ratio[self._parent]
        return [
            page_ratio,
            parent_ratio,
            parent_page_ratio,
            parent_page_ratio[self._parent],
            (prefix_sums - prefix_sums[self._root]) / page_total,
        ]

    def _landmarks(self, flags: np.ndarray) -> list[np.ndarray]:
        """Compute total and running landmark counts per page, and each node's distance to one."""
        subtree_counts = self.subtree_sums(flags)
        running_counts = np.cumsum(flags)
        page_counts = subtree_counts[self._root]
        is_off_path = (subtree_counts == 0) & (self.path_sums(flags) == 0)
        return [
            page_counts,
            running_counts - running_counts[self._root],
            self.path_sums(is_off_path & (page_counts > 0)),
        ]

    def _siblings(self, tags: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        """Compute position and relative weight among siblings for each node and its parent."""
        sibling_key = self._parent * 2 + (self._depth == 0)
        order = np.argsort(sibling_key, kind="stable")
        position = np.empty_like(order)
        position[order] = positions_in_runs(changes(sibling_key[order]))
        sums = self.subtree_sums(weights)
        max_weight = np.zeros(2 * len(sibling_key))
        np.maximum.at(max_weight, sibling_key, sums)
        sibling_tag_key = sibling_key * (len(TAG_GROUPS) + 1) + tags + 1
        node_features = [
            position,
            np.bincount(sibling_key)[sibling_key] - 1 - position,
            np.bincount(sibling_tag_key)[sibling_tag_key],
            sums / np.maximum(max_weight[sibling_key], 1),
        ]
        return node_features + [values[self._parent] for values in node_features]


def _attribute_features(attributes: str) -> tuple[int, int, int]:
    """Return the word-group bitmask, word count and has-class flag for the naming attributes."""
    values = parse_attributes(_CAMEL_CASE_BOUNDARY.sub("-", attributes))
    words = _WORD_PATTERN.findall(
        " ".join(values.get(name, "") for name in _NAMING_ATTRIBUTES)
    )
    bitmask = sum({1 << _WORD_GROUP[word] for word in words if word in _WORD_GROUP})
    return bitmask, len(words), "class" in values
