"""Node features for main text extraction: subtree statistics, markup cues, depth and siblings."""

import re

import numpy as np

from crowdtone.llm.pages.dom import TEXT
from crowdtone.llm.pages.forest import Forest

# Tags and class, id or role tokens, grouped by the page section they indicate.
CUES = {
    "article": "<article> <main>",
    "content": "article articlebody body content entry main post prose story text",
    "menu": "<menu> <nav> breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager "
    "pagination skip tabs toc toolbar",
    "header": "<header> banner brand head header logo masthead tagline top topbar",
    "footer": "<footer> bottom colophon contentinfo copyright foot footer imprint legal",
    "sidebar": "<aside> aside bio complementary more popular rail recommended related secondary "
    "side sidebar teaser trending widget",
    "notice": "<dialog> alert alertdialog consent cookie cookies dialog disclaimer gdpr modal "
    "notice notification overlay paywall popup privacy",
    "advert": "ad ads adsbygoogle adslot adv advert advertisement advertising adverts promo "
    "promoted promotion sponsor sponsored",
    "form": "<fieldset> <form> <search> cta form login newsletter search signup subscribe",
    "comments": "comment commentlist comments discussion disqus feedback reactions replies reply "
    "respond response responses thread",
    "meta": "author byline date meta share sharing social tags",
}
TAG_KINDS = {
    "text": TEXT,
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "dd dl dt li ol ul",
    "table": "caption table tbody td tfoot th thead tr",
    "inset": "blockquote figcaption figure pre",
}

_CUE_BIT = {
    word: 1 << bit for bit, words in enumerate(CUES.values()) for word in words.split()
}
_TAG_TO_KIND = {
    tag: kind for kind, tags in enumerate(TAG_KINDS.values()) for tag in tags.split()
}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_BOILERPLATE_CUES = slice(2, None)
_COMMENTS_CUE = list(CUES).index("comments")
# Generated names and state classes such as "has-sidebar" do not describe the element itself.
_IGNORED_NAMES_PATTERN = re.compile(
    r"\b[a-zA-Z]*+\d++[a-zA-Z]\w*+|\b(?:has|no|with|without)[-_]\S*+"
)


def node_features(forest: Forest) -> np.ndarray:
    """Return the feature matrix, with shape (features, nodes)."""
    stats = _SubtreeTextStats(forest)
    features = [
        *stats.density(),
        *stats.markup(),
        *stats.place(),
        *stats.story(),
        *stats.neighbours(),
    ]
    return np.array(features, np.float32)


class _SubtreeTextStats:
    """Text statistics per subtree. "Free" text excludes links and nodes with boilerplate cues."""

    def __init__(self, forest: Forest) -> None:
        self._forest = forest
        parent = forest.parent
        root = forest.root
        self._own = np.array([len(node.text) for node in forest.nodes], np.float64)
        self._kind = np.array(
            [_TAG_TO_KIND.get(node.tag, -1) for node in forest.nodes], np.int64
        )
        self._block_kind = np.where(forest.is_text, self._kind[parent], self._kind)
        non_link_chars = self._own - forest.column("linked")

        self._chars = forest.upward(self._own)
        subtree_non_link_chars = forest.upward(non_link_chars)
        self._link_share = 1 - _ratio(subtree_non_link_chars, self._chars)
        self._page_share = _ratio(subtree_non_link_chars, subtree_non_link_chars[root])
        self._has_headline = (
            forest.upward(non_link_chars * (self._block_kind == _TAG_TO_KIND["h1"])) > 0
        )
        self._paragraphs = forest.upward(
            self._own * (self._block_kind == _TAG_TO_KIND["p"])
        )

        self._within = self._inherited_cues()
        self._own_free = non_link_chars * ~self._within[_BOILERPLATE_CUES].any(axis=0)
        self._free = forest.upward(self._own_free)
        self._free_share = _ratio(self._free, self._free[root])
        # Single-child wrappers add no signal, so the context is the nearest ancestor with more text.
        self._context = forest.downward(
            np.where(self._chars < self._chars[parent], parent, root)
        )

    def density(self) -> list[np.ndarray]:
        upward = self._forest.upward
        is_text = self._forest.is_text
        leaf_counts = upward(is_text)
        has_copyright = ["©" in node.text for node in self._forest.nodes]
        return [
            self._chars,
            leaf_counts,
            _ratio(self._chars, leaf_counts),
            _ratio(self._chars, upward(~is_text)),
            _ratio(self._paragraphs, self._chars),
            _ratio(upward(self._own * has_copyright), self._chars),
            upward(self._own, np.maximum),
            self._link_share,
            self._page_share,
            self._free_share,
        ]

    def markup(self) -> list[np.ndarray]:
        root = self._forest.root
        content_masks = self._within[: _BOILERPLATE_CUES.start]
        content_chars = [
            self._forest.upward(self._own_free * mask) for mask in content_masks
        ]
        return [
            self._forest.is_text,
            *(self._block_kind == kind for kind in range(1, len(TAG_KINDS))),
            *self._within,
            self._within[_BOILERPLATE_CUES].any(axis=0),
            *(_ratio(chars, chars[root]) for chars in content_chars),
            *(_ratio(chars[root], self._free[root]) for chars in content_chars),
            *(
                (chars[root] > 0) & (chars == 0) & ~mask
                for chars, mask in zip(content_chars, content_masks)
            ),
        ]

    def place(self) -> list[np.ndarray]:
        forest = self._forest
        chars = self._chars
        context = self._context
        sibling_counts = np.bincount(
            forest.parent, (forest.depth > 0) & (chars > 0), len(chars)
        )[context]
        parent_kind_key = forest.parent * (len(TAG_KINDS) + 1) + self._kind + 1
        preceding_chars = np.cumsum(self._own_free) - self._own_free
        shares = (self._link_share, self._free_share, _ratio(chars, chars[forest.root]))
        return [
            forest.depth,
            sibling_counts,
            np.bincount(parent_kind_key, minlength=1)[parent_kind_key],
            _ratio(chars * sibling_counts, chars[context]),
            _ratio(
                preceding_chars - preceding_chars[forest.root], self._free[forest.root]
            ),
            *(
                values[ancestor]
                for ancestor in (context, context[context])
                for values in shares
            ),
        ]

    def story(self) -> list[np.ndarray]:
        """Return features relating nodes to likely article containers, by headline and text size."""
        forest, root = self._forest, self._forest.root
        headline_chars = self._own_free * (self._block_kind == _TAG_TO_KIND["h1"])
        subtree_headline_chars = forest.upward(headline_chars)
        has_headline_and_body = (subtree_headline_chars > 0) & (
            self._free > 2 * subtree_headline_chars
        )
        running_headline_count = np.cumsum(headline_chars > 0)
        block_chars = np.bincount(self._context, self._own_free, len(root))
        container_scores = _ratio(
            block_chars, forest.upward(block_chars, np.maximum)[root]
        )
        return [
            *(
                self._has_headline[index]
                for index in (slice(None), self._context, root)
            ),
            running_headline_count - running_headline_count[root],
            forest.downward(
                has_headline_and_body & (forest.upward(has_headline_and_body) == 1)
            ),
            forest.downward(container_scores * (forest.depth > 0)),
            container_scores[self._context],
        ]

    def neighbours(self) -> list[np.ndarray]:
        """Return features of the text nodes just before and after each subtree, or -1 if absent."""
        forest = self._forest
        node_ids = np.arange(len(self._own))
        text_ids = np.flatnonzero(forest.is_text)
        prev_ids = np.append(text_ids, -1)[text_ids.searchsorted(node_ids) - 1]
        next_ids = np.append(text_ids, -1)[
            text_ids.searchsorted(node_ids + forest.upward(node_ids >= 0))
        ]
        return [
            np.where(
                (adjacent_ids >= 0) & (forest.root[adjacent_ids] == forest.root),
                values[adjacent_ids],
                -1,
            )
            for adjacent_ids in (prev_ids, next_ids)
            for values in (self._own_free, self._link_share)
        ]

    def _inherited_cues(self) -> np.ndarray:
        """Return one mask per `CUES` group, marking matching nodes and their descendants."""
        forest, bitmask_lookup = self._forest, {}
        for tag, names in {(node.tag, node.names) for node in forest.nodes}:
            tokens = [
                f"<{tag}>",
                *map(
                    str.lower,
                    _NAME_TOKEN_PATTERN.findall(_IGNORED_NAMES_PATTERN.sub("", names)),
                ),
            ]
            bitmask_lookup[tag, names] = sum(
                {_CUE_BIT.get(token, 0) for token in tokens}
            )
        bitmasks = np.array(
            [bitmask_lookup[node.tag, node.names] for node in forest.nodes], np.int64
        )
        cues = (bitmasks >> np.arange(len(CUES))[:, None] & 1).astype(bool)

        # Ignore boilerplate cues on article wrappers, which may be a form or named "sidebar-right".
        wrapper_signals = [
            self._has_headline & (self._paragraphs > 0),
            self._page_share > 0.5,
            (forest.upward(cues[0]) > cues[0]) & ~cues[_COMMENTS_CUE],
        ]
        cues[_BOILERPLATE_CUES] &= np.sum(wrapper_signals, axis=0) < 2
        return forest.downward(cues.T).T


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
