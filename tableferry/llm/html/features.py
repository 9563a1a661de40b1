"""DOM node features for the tree model: markup, text density, wording, position and siblings."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import chain
from operator import attrgetter

import numpy as np
import pandas as pd

from tableferry.llm.html.dom import TEXT_RUN, Node

# Keywords commonly found in class, id and role attributes, grouped by section type.
CONTENT_WORDS = "article body content entry main post prose story text".split()
BOILERPLATE_WORDS = {
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar".split(),
    "header": "banner brand header logo masthead topbar".split(),
    "footer": "colophon contentinfo copyright foot footer imprint legal".split(),
    "sidebar": "aside complementary rail side sidebar widget".split(),
    "suggestions": "more popular recent recommended related suggested teaser trending".split(),
    "notice": "alert consent cookie cookies dialog gdpr modal notice overlay paywall popup".split(),
    "advert": "ad ads adsense advert advertisement advertising promo sponsor sponsored".split(),
    "form": "form login newsletter search signup subscribe".split(),
    "sharing": "follow share sharing social tags".split(),
    "comments": "comment comments discussion feedback replies reply respond responses".split(),
}
# Common boilerplate headings (matched in full) and boilerplate phrases (matched as prefixes).
CAPTIONS = {
    "comments": [
        *(
            "comment",
            "comments",
            "reader comments",
            "leave a comment",
            "leave a reply",
            "replies",
        ),
        *("responses", "kommentare", "commentaires", "comentarios"),
    ],
    "suggestions": [
        "related",
        "related articles",
        "related posts",
        "read more",
        "most read",
    ],
    "sidebar": ["about us", "archives", "categories", "popular posts", "recent posts"],
    "advert": ["advertisement", "sponsored", "anzeige", "publicité", "publicidad"],
    "form": ["newsletter", "sign up", "subscribe"],
}
BOILERPLATE_PHRASES = {
    "footer": ["©", "copyright ©", "copyright 20", "all rights reserved", "powered by"],
    "notice": ["we use cookies", "this site uses cookies", "this website uses cookies"],
    "advert": ["advertisement:", "sponsored:", "sponsored by"],
    "form": ["sign up for our", "subscribe to our"],
}
CONTENT_TAGS = ("article", "main")
BOILERPLATE_TAGS = ("aside", "dialog", "footer", "form", "header", "menu", "nav")

_TAG_GROUPS = (
    ("p",),
    ("h1",),
    ("h2", "h3", "h4", "h5", "h6"),
    ("ul", "ol", "dl"),
    ("li", "dt", "dd"),
    ("table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"),
    ("blockquote", "pre", "figure", "figcaption"),
    ("div", "section"),
    (TEXT_RUN,),
    ("header",),
    ("form",),
)
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CAPTION = re.compile(
    rf"[\W\d]*+(?:{'|'.join(chain(*CAPTIONS.values()))})[\W\d]*+\Z", re.I
)
_BOILERPLATE_PHRASE = re.compile("|".join(chain(*BOILERPLATE_PHRASES.values())), re.I)


class Forest:
    """Columnar DOM nodes for a batch of pages, in document order. A root is its own parent."""

    def __init__(self, pages: Sequence[list[Node]]) -> None:
        self.nodes = [node for page in pages for node in page]
        sizes = np.array([len(page) for page in pages], int)
        self.bounds = np.append(0, np.cumsum(sizes))
        self.index = np.arange(len(self.nodes))
        self.root = np.repeat(self.bounds[:-1], sizes)
        self.parent = self.root + np.maximum(self.column("parent"), 0)
        self.end = self.index + self.column("size")
        self.depth = self.column("depth")
        self.chars = np.array([len(node.text) for node in self.nodes], int)
        self.tag_codes, self._tags = pd.factorize(self.column("tag", object))
        self.name_codes, names = pd.factorize(self.column("names", object))
        self._tokens = [
            set(map(str.lower, _NAME_TOKEN.findall(name))) for name in names
        ]
        by_depth = np.argsort(self.depth, kind="stable")
        self.levels = np.split(
            by_depth, np.flatnonzero(np.diff(self.depth[by_depth])) + 1
        )[1:]

    def column(self, name: str, dtype: type = int) -> np.ndarray:
        return np.fromiter(map(attrgetter(name), self.nodes), dtype, len(self.nodes))

    def subtree_sum(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[self.index]

    def sum_before(self, values: np.ndarray) -> np.ndarray:
        """For each node, sum ``values`` over the nodes that start earlier on the same page."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.index] - prefix_sums[self.root]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to its root."""
        ancestors = self.index.copy()
        for level in self.levels:
            ancestors[level] = np.where(
                mask[level], level, ancestors[self.parent[level]]
            )
        return ancestors

    def has_tag(self, tags: Sequence[str]) -> np.ndarray:
        return np.array([tag in tags for tag in self._tags], bool)[self.tag_codes]

    def opens_with(self, pattern: re.Pattern) -> np.ndarray:
        return np.array([bool(pattern.match(node.text)) for node in self.nodes], bool)

    def has_name(self, words: Sequence[str]) -> np.ndarray:
        """Flag nodes whose class, id or role tokens match any of ``words``.

        Distinctive words also match as a token prefix or suffix, as in "pagefooter".
        """
        affixes = tuple(
            word for word in words if len(word) > 5 or word in ("menu", "nav")
        )
        matches = {
            token
            for token in set().union(*self._tokens)
            if token in words or token.startswith(affixes) or token.endswith(affixes)
        }
        return np.array([bool(tokens & matches) for tokens in self._tokens], bool)[
            self.name_codes
        ]


def node_features(forest: Forest) -> np.ndarray:
    """Return a feature matrix with one row per feature and one column per node."""
    extractor = _FeatureExtractor(forest)
    groups = (
        extractor.markup(),
        extractor.density(),
        extractor.wording(),
        extractor.place(),
        extractor.siblings(),
    )
    return np.array(list(chain(*groups)), "f4")


class _FeatureExtractor:
    """Computes feature groups from shared subtree statistics."""

    def __init__(self, forest: Forest) -> None:
        self.forest = forest
        self.kinds = [forest.has_name(words) for words in BOILERPLATE_WORDS.values()]
        self.furniture = forest.has_tag(BOILERPLATE_TAGS) | np.any(self.kinds, axis=0)
        has_content_markup = forest.has_tag(CONTENT_TAGS) | forest.has_name(
            CONTENT_WORDS
        )
        self.content = has_content_markup & ~self.furniture
        # 1 if the nearest marked ancestor is content, -1 if it is boilerplate.
        self.leaning = np.sign(
            forest.nearest(self.content) - forest.nearest(self.furniture)
        )

        link_chars = forest.column("link_chars")
        self.own_prose = forest.chars - link_chars
        self.page_prose = np.maximum(forest.subtree_sum(self.own_prose)[forest.root], 1)
        self.share = forest.subtree_sum(self.own_prose) / self.page_prose
        self.chars = forest.subtree_sum(forest.chars)
        self.blocks = forest.subtree_sum(forest.chars > 0)
        self.links = forest.subtree_sum(link_chars) / self.chars
        self.is_headline = forest.has_tag(["h1"]) & (self.links < 0.5)
        self.headlines = forest.subtree_sum(self.is_headline)

    def markup(self) -> list[np.ndarray]:
        tag_masks = map(
            self.forest.has_tag, (*_TAG_GROUPS, CONTENT_TAGS, BOILERPLATE_TAGS)
        )
        return [*tag_masks, *self.kinds, self.furniture, self.content]

    def density(self) -> list[np.ndarray]:
        forest, chars = self.forest, self.chars
        text_masks = forest.has_tag(["p"]), self.leaning > 0, self.leaning < 0
        return [
            chars,
            self.blocks,
            self.share,
            self.links,
            chars / self.blocks,
            chars / forest.subtree_sum(forest.column("inline_tags") + 1),
            *(forest.subtree_sum(forest.chars * mask) / chars for mask in text_masks),
        ]

    def wording(self) -> list[np.ndarray]:
        """Return caption, phrase and form control features, which detect unmarked boilerplate."""
        forest, parent = self.forest, self.forest.parent
        is_caption = forest.opens_with(_CAPTION) & ~self.is_headline
        has_phrase = forest.opens_with(_BOILERPLATE_PHRASE)
        leaves = np.flatnonzero(forest.chars)
        first_leaf = leaves[leaves.searchsorted(forest.index)]
        control_density = forest.subtree_sum(forest.column("controls")) / self.blocks
        has_boilerplate_signal = (is_caption | has_phrase)[first_leaf] | (
            control_density >= 0.5
        )
        likely_boilerplate = has_boilerplate_signal & (self.headlines == 0)
        ancestor = forest.nearest(likely_boilerplate)
        captions_before = forest.sum_before(is_caption)
        return [
            is_caption[first_leaf],
            forest.subtree_sum(forest.chars * has_phrase) / self.chars,
            control_density,
            likely_boilerplate[ancestor],
            np.where(
                likely_boilerplate[ancestor], forest.depth - forest.depth[ancestor], -1
            ),
            captions_before - captions_before[parent],
        ]

    def place(self) -> list[np.ndarray]:
        """Return position features relative to the page, the headline and marked ancestors."""
        forest = self.forest
        root = self.forest.root
        depth = self.forest.depth
        is_article = forest.has_tag(CONTENT_TAGS)
        headline_ancestor = forest.nearest(self.headlines > 0)
        article_ancestor = forest.nearest(is_article)

        def get_ancestor_features(mask: np.ndarray) -> list[np.ndarray]:
            idx = forest.nearest(mask)
            return [
                np.where(mask[idx], values[idx], -1)
                for values in (self.share, self.headlines)
            ]

        return [
            depth,
            forest.sum_before(self.own_prose) / self.page_prose,
            self.headlines,
            self.headlines[root],
            forest.sum_before(self.is_headline),
            depth - depth[headline_ancestor],
            self.chars[headline_ancestor] / self.chars[root],
            self.leaning,
            *get_ancestor_features(self.furniture),
            *get_ancestor_features(self.content),
            np.where(article_ancestor > root, depth - depth[article_ancestor], -1),
            forest.subtree_sum(is_article),
            forest.subtree_sum(is_article)[root],
            forest.subtree_sum(self.content)[root],
        ]

    def siblings(self) -> list[np.ndarray]:
        forest = self.forest
        parent = self.forest.parent
        chars = self.chars

        def count_siblings_by(*keys: np.ndarray) -> np.ndarray:
            groups = parent
            for codes in keys:
                groups, _ = pd.factorize(groups * (codes.max(initial=0) + 1) + codes)
            return np.bincount(groups)[groups]

        n_matching_siblings = count_siblings_by(forest.tag_codes, forest.name_codes)
        non_last = np.flatnonzero(forest.end < forest.end[parent])
        prev_sibling, next_sibling = np.full((2, len(parent)), -1)
        next_sibling[non_last], prev_sibling[forest.end[non_last]] = (
            forest.end[non_last],
            non_last,
        )
        return [
            count_siblings_by(),
            count_siblings_by(forest.tag_codes),
            n_matching_siblings,
            n_matching_siblings[parent],
            chars / chars[parent],
            np.bincount(parent, chars * forest.has_tag(["p"]))[parent] / chars[parent],
            *(
                values[parent]
                for values in (self.share, self.links, self.blocks, self.headlines)
            ),
            *(
                np.where(idx >= 0, chars[idx], -1)
                for idx in (prev_sibling, next_sibling)
            ),
            *(
                np.where(idx >= 0, self.links[idx], -1)
                for idx in (prev_sibling, next_sibling)
            ),
        ]
