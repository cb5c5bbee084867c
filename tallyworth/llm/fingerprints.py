"""Document Merkle trees built with native DataFrame operations. Equal root hashes mean identical texts, and
differing subtrees locate the edits.

The tree levels are document, section, paragraph and sentence. A paragraph is a line plus its trailing newlines. A
section ends at a blank line, and also after about one in eight paragraphs, selected by hash (content-defined
chunking), so an insertion does not shift other boundaries. Very long sentences are split so that texts without
punctuation can still match partially. Every character belongs to exactly one sentence.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_intersect,
    array_position,
    array_prepend,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from tallyworth.llm.documents import sortable_id, sanitize_text

# Sentence-ending punctuation in Latin, East Asian, Arabic and Indic scripts.
SENTENCE_MARKS = ".!?。！？؟।"

# A sentence is also split after this many characters without sentence-ending punctuation.
SENTENCE_CHARS = 256

_PARAGRAPH = r"[^\n]+\n*|\n+"
_SENTENCE = rf"[^{SENTENCE_MARKS}]{{1,{SENTENCE_CHARS}}}[{SENTENCE_MARKS}]*\s*|[{SENTENCE_MARKS}]+\s*"

# A leaf is this many hex digits of the sentence hash, followed by the sentence length in characters.
_LEAF_HASH_LENGTH = 32


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), func)[0]


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def _node_hash(level: str, children: Column) -> Column:
    return sha2(concat_ws(" ", lit(level), children), 256)


def _build_leaf(sentence: Column) -> Column:
    return concat(
        substring(sha2(sentence, 256), 1, _LEAF_HASH_LENGTH),
        length(sentence).cast("string"),
    )


def _build_paragraph_node(text: Column) -> Column:
    return _let(
        transform(regexp_extract_all(text, lit(_SENTENCE), 0), _build_leaf),
        lambda leaves: struct(
            _node_hash("paragraph", leaves).alias("hash"),
            length(text).cast("long").alias("chars"),
            text.endswith("\n\n").alias("before_blank"),
            leaves.alias("leaves"),
        ),
    )


def _build_section_node(paragraphs: Column) -> Column:
    return struct(
        _node_hash("section", paragraphs["hash"]).alias("hash"),
        _array_sum(paragraphs["chars"]).alias("chars"),
        paragraphs.alias("paragraphs"),
    )


def _build_sections(paragraphs: Column) -> Column:
    def get_section_end(paragraph: Column, index: Column) -> Column:
        is_hash_boundary = paragraph["hash"] < "2"
        is_last = index + 1 == size(paragraphs)
        return when(paragraph["before_blank"] | is_hash_boundary | is_last, index + 1)

    def split_at(ends: Column) -> Column:
        starts = F.slice(array_prepend(ends, 0), 1, size(ends))
        return zip_with(
            starts, ends, lambda start, end: F.slice(paragraphs, start + 1, end - start)
        )

    return transform(
        _let(array_compact(transform(paragraphs, get_section_end)), split_at),
        _build_section_node,
    )


def build_merkle_tree(text: Column) -> Column:
    """Return a struct of the ``root`` hash and ``sections``. Null is treated as empty text, which has no sections."""
    lines = regexp_extract_all(coalesce(text, lit("")), lit(_PARAGRAPH), 0)
    return _let(
        _let(transform(lines, _build_paragraph_node), _build_sections),
        lambda sections: struct(
            _node_hash("document", sections["hash"]).alias("root"),
            sections.alias("sections"),
        ),
    )


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the Jaccard similarity of two trees' distinct leaves, weighted by character count; 1 for equal roots."""

    def get_leaves(root: Column) -> Column:
        return flatten(flatten(root["sections"]["paragraphs"])["leaves"])

    def count_chars(leaves: Column) -> Column:
        return _array_sum(
            transform(
                leaves,
                lambda leaf: substr(leaf, lit(_LEAF_HASH_LENGTH + 1)).cast("long"),
            )
        )

    intersection = array_intersect(get_leaves(tree), get_leaves(other))
    union = array_union(get_leaves(tree), get_leaves(other))
    return when(tree["root"] == other["root"], 1.0).otherwise(
        count_chars(intersection) / count_chars(union)
    )


def first_difference_offset(tree: Column, other: Column) -> Column:
    """Return the character offset of the first paragraph that differs between two trees; null for equal roots."""

    def find_offset(
        nodes: Column, other_nodes: Column, descend: Callable[[Column, Column], Column]
    ) -> Column:
        is_equal = array_append(
            zip_with(nodes["hash"], other_nodes["hash"], lambda a, b: a.eqNullSafe(b)),
            False,
        )
        offset = _let(
            (array_position(is_equal, False) - 1).cast("int"),
            lambda n: _array_sum(F.slice(nodes["chars"], 1, n))
            + descend(get(nodes, n), get(other_nodes, n)),
        )
        return coalesce(offset, lit(0))

    def find_offset_in_section(section: Column, other_section: Column) -> Column:
        return find_offset(
            section["paragraphs"], other_section["paragraphs"], lambda *_: lit(0)
        )

    return when(
        tree["root"] != other["root"],
        find_offset(tree["sections"], other["sections"], find_offset_in_section),
    )


def fingerprint(docs: DataFrame) -> DataFrame:
    """Add each text's Merkle ``tree`` and its root hash as ``fingerprint``. Null and empty texts hash the same."""
    return docs.withColumn("tree", build_merkle_tree(sanitize_text())).withColumn(
        "fingerprint", col("tree.root")
    )


def diff_paragraphs(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the paragraphs that differ between two fingerprinted corpus snapshots. The texts are not required.

    The output has ``doc_id``, ``change`` ('removed' from the old snapshot or 'added' in the new one), the zero-based
    indices of the ``section`` and of the ``paragraph`` within it, and its length as ``chars``. Only subtrees whose
    hash is missing from the other snapshot for the same ID are expanded, so moved paragraphs are not reported. If
    an ID is in only one snapshot, all its paragraphs are reported. Null IDs are treated as a single ID, and
    duplicate rows are counted once.
    """

    def get_unmatched_nodes(dfs: list[DataFrame]) -> list[DataFrame]:
        keyed_dfs = [df.withColumn("hash", col("node.hash")) for df in dfs]
        return [
            df.join(other_df, ["id", "hash"], "left_anti")
            for df, other_df in (keyed_dfs, keyed_dfs[::-1])
        ]

    root = struct(col("tree.root").alias("hash"), "tree.sections").alias("node")
    dfs = get_unmatched_nodes(
        [df.select("doc_id", sortable_id(), root) for df in (old_df, new_df)]
    )
    dfs, path_cols = [df.dropDuplicates(["id", "hash"]) for df in dfs], []
    for level in ("section", "paragraph"):
        children = posexplode(f"node.{level}s").alias(level, "node")
        dfs = get_unmatched_nodes(
            [df.select("doc_id", "id", *path_cols, children) for df in dfs]
        )
        path_cols.append(level)
    removed_df, added_df = (
        df.select("doc_id", lit(change).alias("change"), *path_cols, "node.chars")
        for df, change in zip(dfs, ("removed", "added"))
    )
    return removed_df.union(added_df)
