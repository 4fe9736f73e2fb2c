"""Merkle tree fingerprints of documents: equal roots mean equal texts, and differing subtrees locate edits.

The root hashes a document's sections, a section its paragraphs, and a paragraph its sentences, so
that an edit can be located even in a text without line breaks. A paragraph ends at a newline. A
section ends at a blank line or at a boundary chosen by the paragraph hash (content-defined
chunking), which keeps sections short and leaves later sections unchanged after an insertion.
Every character belongs to exactly one leaf.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyrail.llm.arrays import as_list
from tallyrail.llm.tables import with_struct_fields
from tallyrail.llm.workers import apply_to_texts, ship_package

_PARAGRAPH_PATTERN = re.compile(r"[^\n]+\n*|\n+")
_SENTENCE_PATTERN = re.compile(r"[^.!?。]+[.!?。]*\s*|[.!?。]+\s*")
_PARAGRAPHS_PER_SECTION = 8
_DIGEST_BYTES = 16

_NODE_FIELDS = {"digest": pa.binary(), "size": pa.int64()}
_TREE_TYPE = pa.struct(_NODE_FIELDS)
for _level in ("paragraph", "section", "document"):
    _TREE_TYPE = pa.struct({**_NODE_FIELDS, "children": pa.list_(_TREE_TYPE)})
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
_DIFF_TYPE = pa.struct(
    {
        "fingerprint": pa.string(),
        "likeness": pa.float64(),
        "removed": _SPANS_TYPE,
        "added": _SPANS_TYPE,
    }
)

# A node is (digest, size in code points, children). Leaves omit the children.
Node = tuple


class TextDiff(NamedTuple):
    """The diff between an old and a new text.

    ``likeness`` is the fraction of both texts' characters that belong to shared subtrees.
    ``removed`` and ``added`` are the remaining spans, as code point ranges in the old and new text
    respectively. A subtree that only moved appears in neither, but still changes the ``fingerprint``.
    """

    fingerprint: str
    likeness: float
    removed: list[tuple[int, int]]
    added: list[tuple[int, int]]


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add the Merkle ``tree`` of each full ``text`` and its hex root digest as ``fingerprint``.

    Null text is treated as empty. Equal texts have equal trees regardless of other columns.
    Existing columns with the output names are overwritten.
    """

    def build_trees(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _build_merkle_tree(text, _build_paragraph_node)
                for text in as_list(texts)
            ],
            _TREE_TYPE,
        )

    trees = docs.withColumn(
        "tree", apply_to_texts(build_trees, from_arrow_type(_TREE_TYPE), F.col("text"))
    )
    return trees.withColumn("fingerprint", F.lower(F.hex("tree.digest")))


def find_changed_documents(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two snapshots produced by :func:`with_fingerprints`, without reading their texts.

    Returns the ``doc_id`` and ``change`` (added, deleted or edited) of each document whose root
    digest differs, plus the :class:`TextDiff` fields for edited documents. Rows with a null id are
    dropped, and duplicate ids are resolved by keeping the smallest root digest.
    """
    ship_package(old.sparkSession.sparkContext)

    @F.arrow_udf(from_arrow_type(_DIFF_TYPE))
    def compare(before: pa.Array, after: pa.Array) -> pa.Array:
        pairs = ((a.as_py(), b.as_py()) for a, b in zip(before, after, strict=True))
        return pa.array(
            [
                a and b and _diff_trees(_deserialize_node(a), _deserialize_node(b))
                for a, b in pairs
            ],
            _DIFF_TYPE,
        )

    before, after = (
        df.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("tree").alias(name))
        for df, name in ((old, "before"), (new, "after"))
    )
    change = F.when(F.isnull("before"), "added").when(F.isnull("after"), "deleted")
    return (
        before.join(after, "doc_id", "full")
        .where("before.digest IS DISTINCT FROM after.digest")
        .withColumns(
            {"change": change.otherwise("edited"), "found": compare("before", "after")}
        )
        .select("doc_id", "change", "found.*")
    )


def compare_versions(df: DataFrame, versions: Mapping[str, str]) -> DataFrame:
    """Diff each row's ``text`` against other text columns in the same row.

    ``versions`` maps output column names to the text columns to compare. Adds the ``fingerprint``
    of ``text`` and one :class:`TextDiff` column per entry. Null texts are treated as empty, and two
    empty texts have a ``likeness`` of 1. Existing columns with the output names are overwritten.
    """
    result_type = pa.struct(
        {"fingerprint": pa.string(), **dict.fromkeys(versions, _DIFF_TYPE)}
    )

    def compare(*columns: pa.Array) -> pa.Array:
        # Cache paragraph nodes, since versions share most of their paragraphs.
        build_paragraph = lru_cache(8_192)(_build_paragraph_node)
        results = []
        for texts in zip(*map(as_list, columns), strict=True):
            base_tree, *version_trees = (
                _build_merkle_tree(text or "", build_paragraph) for text in texts
            )
            results.append(
                (
                    base_tree[0].hex(),
                    *(_diff_trees(base_tree, tree) for tree in version_trees),
                )
            )
        return pa.array(results, result_type)

    text_cols = map(F.col, ["text", *versions.values()])
    diffs = apply_to_texts(compare, from_arrow_type(result_type), *text_cols)
    return with_struct_fields(df, diffs, "fingerprint", *versions)


def _build_merkle_tree(text: str, build_paragraph: Callable[[str], Node]) -> Node:
    sections, current_section = [], []
    for paragraph in _PARAGRAPH_PATTERN.findall(text):
        current_section.append(node := build_paragraph(paragraph))
        if paragraph.endswith("\n\n") or node[0][0] % _PARAGRAPHS_PER_SECTION == 0:
            sections.append(_build_parent_node(current_section))
            current_section = []
    return _build_parent_node(
        [*sections, _build_parent_node(current_section)]
        if current_section
        else sections
    )


def _build_paragraph_node(text: str) -> Node:
    sentences = _SENTENCE_PATTERN.findall(text)
    return _build_parent_node(
        [(_digest(b"\0" + sentence.encode()), len(sentence)) for sentence in sentences]
    )


def _build_parent_node(children: Sequence[Node]) -> Node:
    digest = _digest(b"\1" + b"".join([child[0] for child in children]))
    return digest, sum([child[1] for child in children]), children


def _digest(content: bytes) -> bytes:
    return blake2b(content, digest_size=_DIGEST_BYTES).digest()


def _deserialize_node(stored: dict) -> Node:
    children = (
        [list(map(_deserialize_node, stored["children"]))]
        if "children" in stored
        else []
    )
    return stored["digest"], stored["size"], *children


def _diff_trees(old_tree: Node, new_tree: Node) -> TextDiff:
    """Diff two trees level by level, descending only into unmatched subtrees."""
    left, right = _drop_matching_nodes([(0, old_tree)], [(0, new_tree)])
    for _ in ("sections", "paragraphs", "sentences"):
        left, right = _drop_matching_nodes(
            _expand_children(left), _expand_children(right)
        )
    changed_chars = sum(node[1] for _, node in left + right)
    total_chars = old_tree[1] + new_tree[1]
    similarity = 1 - changed_chars / total_chars if total_chars else 1.0
    return TextDiff(
        new_tree[0].hex(), similarity, _nodes_to_spans(left), _nodes_to_spans(right)
    )


def _expand_children(
    nodes_with_offsets: Iterable[tuple[int, Node]],
) -> list[tuple[int, Node]]:
    children = []
    for start, node in nodes_with_offsets:
        for child in node[2]:
            children.append((start, child))
            start += child[1]
    return children


def _drop_matching_nodes(
    *sides: list[tuple[int, Node]]
) -> Sequence[list[tuple[int, Node]]]:
    """Match the two sides' nodes one-to-one by digest and return each side's unmatched nodes."""
    left, right = ([node[0] for _, node in side] for side in sides)
    if set(left).isdisjoint(right):
        return sides
    unmatched_by_side = ([], [])
    for side, other_counts, unmatched in zip(
        sides, map(Counter, (right, left)), unmatched_by_side, strict=True
    ):
        for start, node in side:
            if other_counts.get(node[0]):
                other_counts[node[0]] -= 1
            else:
                unmatched.append((start, node))
    return unmatched_by_side


def _nodes_to_spans(
    nodes_with_offsets: Iterable[tuple[int, Node]],
) -> list[tuple[int, int]]:
    spans = []
    for start, node in nodes_with_offsets:
        span_start = spans.pop()[0] if spans and spans[-1][1] == start else start
        spans.append((span_start, start + node[1]))
    return spans
