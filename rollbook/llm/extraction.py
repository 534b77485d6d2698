"""Main content extraction for web pages, using a graphical model over the DOM tree.

A text node is content if it belongs to the article, and an element is content if any descendant text node is. The
model is trained on labelled pages. Its parent-child potentials propagate evidence through the tree, so paragraphs in
a likely sidebar or comment thread are dropped with their container, while short paragraphs among long ones are kept.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm import dom, naming
from rollbook.llm.batches import decode_utf8, map_texts
from rollbook.llm.sampling import sample_by_hash
from rollbook.llm.tree_model import Forest, TreeModel

# Elements that look like boilerplate share one node type, regardless of tag.
_BOILERPLATE_FEATURE = "furniture"
_LANDMARKS = {"article": 1, "main": 2, "h1": 4}
_ELEMENT, _PARAGRAPH, _RUN = range(3)
_MIN_FEATURE_COUNT = 2
_RESULT_TYPE = pa.struct({"text": pa.string(), "confidence": pa.float64()})


@dataclass(frozen=True)
class ContentExtractor:
    """A trained content extraction model and its mapping of feature names to indices."""

    features: dict[str, int]
    model: TreeModel

    @classmethod
    def fit(cls, labelled_df: DataFrame, sample_size: int = 1000) -> "ContentExtractor":
        """Train on at most ``sample_size`` rows of ``html`` and its ``main_text``, which has one block per line.

        Rows with a null in either column are dropped. A model trained on no pages extracts no text.
        """
        rows = sample_by_hash(
            labelled_df.select("html", "main_text").dropna(), sample_size
        ).collect()
        pages = [dom.parse(row.html) for row in rows]
        node_features = [
            names for nodes in pages for names in _extract_node_features(nodes)
        ]
        feature_counts = Counter(chain.from_iterable(node_features))
        vocabulary = sorted(
            name
            for name, count in feature_counts.items()
            if count >= _MIN_FEATURE_COUNT
        )
        feature_ids = {name: index for index, name in enumerate(vocabulary)}
        labels = [
            label
            for nodes, row in zip(pages, rows)
            for label in _label_nodes(nodes, row.main_text)
        ]
        forest = _build_forest(pages, node_features, feature_ids)
        return cls(
            feature_ids,
            TreeModel.fit(forest, np.array(labels, int), len(feature_ids), _RUN + 1),
        )

    def extract(self, pages_df: DataFrame) -> DataFrame:
        """Add or replace the main ``text`` and mean prediction ``confidence`` for each complete ``html`` document.

        The output contains the text nodes with marginal probability above 0.5, one per line in document order.
        Character references are decoded and whitespace within a node is collapsed to a single space. A page that is
        null or has no visible text returns an empty string with confidence 1. Rows are scored independently, so
        duplicate rows get identical results.
        """
        extracted_df = pages_df.withColumn(
            "text", map_texts(F.col("html"), self._main_texts, _RESULT_TYPE)
        )
        return extracted_df.withColumns(
            {name: F.col("text")[name] for name in _RESULT_TYPE.names}
        )

    def _main_texts(self, html_batch: pa.Array) -> pa.Array:
        pages = [dom.parse(page_html) for page_html in decode_utf8(html_batch)]
        forest = _build_forest(
            pages,
            chain.from_iterable(map(_extract_node_features, pages)),
            self.features,
        )
        marginals = iter(self.model.marginals(forest).tolist())
        results = []
        for nodes in pages:
            scored_texts = [
                (node.text, marginal)
                for node, marginal in zip(nodes, marginals)
                if node.text
            ]
            uncertainty = sum(
                min(marginal, 1 - marginal) for _, marginal in scored_texts
            ) / max(len(scored_texts), 1)
            results.append(
                (
                    "\n".join(
                        text for text, marginal in scored_texts if marginal > 0.5
                    ),
                    1 - uncertainty,
                )
            )
        return pa.array(results, _RESULT_TYPE)


def _build_forest(
    pages: list[list[dom.Node]],
    node_features: Iterable[list[str]],
    feature_ids: dict[str, int],
) -> Forest:
    parents, node_types = [], []
    for nodes in pages:
        offset = len(parents)
        parents += [-1, *(offset + node.parent for node in nodes[1:])]
        node_types += [
            _RUN if node.text else _PARAGRAPH if node.tag in ("p", "li") else _ELEMENT
            for node in nodes
        ]
    return Forest(
        parents,
        node_types,
        [
            [feature_ids[name] for name in names if name in feature_ids]
            for names in node_features
        ],
    )


def _label_nodes(nodes: list[dom.Node], main_text: str) -> list[bool]:
    """Label text nodes that match a line of ``main_text``, and their ancestors, as content.

    When several nodes have the same text, prefer those closest to the median position of all matches.
    """
    line_counts = Counter(" ".join(line.split()) for line in main_text.split("\n"))
    indices_by_text: dict[str, list[int]] = {}
    for index, node in enumerate(nodes):
        if node.text and node.text in line_counts:
            indices_by_text.setdefault(node.text, []).append(index)
    median_index = np.median([*chain.from_iterable(indices_by_text.values())] or [0])
    labels = [False] * len(nodes)
    for text, indices in indices_by_text.items():
        for index in sorted(indices, key=lambda i: abs(i - median_index))[
            : line_counts[text]
        ]:
            while index >= 0 and not labels[index]:
                labels[index], index = True, nodes[index].parent
    return labels


def _extract_node_features(nodes: list[dom.Node]) -> Iterator[list[str]]:
    """Yield each node's feature names, derived from its tag, attributes, content and position on the page."""
    subtree_masks = [_LANDMARKS.get(node.tag, 0) for node in nodes]
    ancestor_masks = subtree_masks.copy()
    non_link_chars = [0] * len(nodes)
    for index in range(len(nodes) - 1, 0, -1):
        node = nodes[index]
        subtree_masks[node.parent] |= subtree_masks[index]
        if node.text:
            parent = nodes[node.parent]
            non_link_chars[
                max(parent.parent, 0) if parent.chars == node.chars else node.parent
            ] += (node.chars - node.link_chars)
    headline_candidates = [
        (nodes[node.parent].chars, -index)
        for index, node in enumerate(nodes)
        if node.tag == "h1"
    ]
    headline_index = -max(headline_candidates, default=(0, 0))[1]
    densest_index = non_link_chars.index(max(non_link_chars))
    total_non_link_chars = max(nodes[0].chars - nodes[0].link_chars, 1)

    yield [dom.ROOT]
    for index, node in enumerate(nodes[1:], 1):
        parent = nodes[node.parent]
        ancestor_masks[index] |= ancestor_masks[node.parent]
        length_bin = node.chars.bit_length() // 2
        link_density_bin = -(-4 * node.link_chars // node.chars)
        if node.text and node.chars == parent.chars and node.parent:
            yield ["only run"]
            continue
        name_features = _extract_name_features(node)
        if subtree_masks[index] & _LANDMARKS["h1"]:
            # On an element containing an h1, a name such as 'has-sidebar' describes the page, not the element.
            name_features = [f"{name} around h1" for name in name_features]
        node_type = (
            _BOILERPLATE_FEATURE if _BOILERPLATE_FEATURE in name_features else node.tag
        )
        features = [
            *name_features,
            node_type,
            f"{parent.tag}>{node_type}",
            f"{node_type} length {length_bin}",
            f"{node_type} links {link_density_bin}",
        ]
        features += [
            f"links {link_density_bin}",
            f"share {8 * (node.chars - node.link_chars) // total_non_link_chars}",
        ]
        for landmark, bit in _LANDMARKS.items():
            if ancestor_masks[node.parent] & bit:
                features.append(f"{node_type} within {landmark}")
            elif subtree_masks[index] & bit:
                features.append(f"holds {landmark}")
            elif subtree_masks[node.parent] & bit:
                features += [f"beside {landmark}", f"{node_type} beside {landmark}"]
        if index < headline_index and not subtree_masks[index] & _LANDMARKS["h1"]:
            features.append("before the headline")
        if densest_index in (index, node.parent):
            features.append(
                "densest" if index == densest_index else f"{node_type} in densest"
            )
        yield features


def _extract_name_features(node: dom.Node) -> list[str]:
    flags = {
        f"bare {node.tag}": not node.attributes,
        _BOILERPLATE_FEATURE: naming.is_boilerplate(node.tag, node.attributes),
        "hidden": naming.is_hidden(node.attributes),
    }
    words = sorted(naming.extract_name_words(node.tag, node.attributes))
    return [
        *(f"named {word}" for word in words),
        *(flag for flag, is_set in flags.items() if is_set),
    ]
