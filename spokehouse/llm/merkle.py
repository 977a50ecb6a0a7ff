"""Fingerprint documents with Merkle trees, using only built-in DataFrame functions.

The root is the SHA-256 of the section hashes. Sections hash their paragraph hashes, and paragraphs their sentence
hashes. Every segment keeps its trailing whitespace, so two roots are equal if and only if the texts are. When roots
differ, edits are located by descending into the branches that differ.

A paragraph ends with its line breaks. A section starts at a Markdown heading or after two blank lines. To split text
without such markers, roughly one paragraph in eight also ends a section. These boundaries are chosen by hash rather
than position (content-defined chunking), so an insertion does not shift later sections.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.corpus import let, null_to_empty, runs
from spokehouse.operators.relational import anti_join

_PARAGRAPH = r"[^\n]++[\r\n]*+|[\r\n]++"
_SENTENCE = r"[^.!?。]++[.!?。]*+\s*+|[.!?。]++\s*+"
_HEADING = r"\A#{1,6} "


def merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree as a struct of `root` and `sections`. Null is treated as empty text, with no sections.

    Each section has a `hash`, the index of its `first` paragraph, and `paragraphs`. Each paragraph has a `hash` and
    the hashes of its `sentences`. Runs in time linear in the text length.
    """
    paragraphs = F.transform(
        F.regexp_extract_all(null_to_empty(text), F.lit(_PARAGRAPH), 0),
        _build_paragraph_node,
    )

    def starts_section(paragraph: Column, previous: Column) -> Column:
        return (
            paragraph["is_heading"]
            | previous["has_gap"]
            | (previous["node"]["hash"] < "2")
        )

    def build_section_node(run: Column) -> Column:
        nodes = run["items"]["node"]
        digest = _node_hash("section", nodes["hash"])
        return F.struct(
            digest.alias("hash"), run["start"].alias("first"), nodes.alias("paragraphs")
        )

    return let(
        F.transform(runs(paragraphs, starts_section), build_section_node),
        lambda sections: F.struct(
            _node_hash("root", sections["hash"]).alias("root"),
            sections.alias("sections"),
        ),
    )


def _build_paragraph_node(text: Column) -> Column:
    def build_node(leaves: Column) -> Column:
        return F.struct(
            _node_hash("paragraph", leaves).alias("hash"), leaves.alias("sentences")
        )

    hashes = F.transform(
        F.regexp_extract_all(text, F.lit(_SENTENCE), 0),
        lambda sentence: _node_hash("leaf", sentence),
    )
    return F.struct(
        let(hashes, build_node).alias("node"),
        (text.startswith("#") & text.rlike(_HEADING)).alias("is_heading"),
        (text.endswith("\n\n\n") | text.endswith("\n\r\n\r\n")).alias("has_gap"),
    )


def _node_hash(level: str, content: Column) -> Column:
    """Hash content with a level prefix (domain separation), so text made of hashes cannot collide with an inner node."""
    return F.sha2(F.concat_ws(":", F.lit(level), content), 256)


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the Dice coefficient of two trees' distinct leaves and roots: 1 only for equal texts, 0 if disjoint."""
    left_hashes = _leaves_and_root(left)
    right_hashes = _leaves_and_root(right)
    dice = (
        2
        * F.size(F.array_intersect(left_hashes, right_hashes))
        / (F.size(left_hashes) + F.size(right_hashes))
    )
    return F.when(left["root"] == right["root"], 1.0).otherwise(dice)


def _leaves_and_root(tree: Column) -> Column:
    leaves = F.flatten(F.flatten(tree["sections"]["paragraphs"])["sentences"])
    return F.array_union(leaves, F.array(tree["root"]))


def first_changed_paragraph(left: Column, right: Column) -> Column:
    """Return the zero-based index of the first paragraph that differs between two trees, or null for equal texts.

    Only the first differing section is inspected.
    """

    def first_change_in_section(index: Column) -> Column:
        left_section = F.get(left["sections"], index)
        right_section = F.get(right["sections"], index)
        offset = _first_difference(
            left_section["paragraphs"]["hash"], right_section["paragraphs"]["hash"]
        )
        return F.coalesce(left_section["first"], right_section["first"]) + F.coalesce(
            offset, F.lit(0)
        )

    section_index = _first_difference(
        left["sections"]["hash"], right["sections"]["hash"]
    )
    return F.when(
        left["root"] != right["root"], let(section_index, first_change_in_section)
    )


def _first_difference(left_hashes: Column, right_hashes: Column) -> Column:
    matches = F.zip_with(
        left_hashes, right_hashes, lambda left, right: left.eqNullSafe(right)
    )
    return (F.array_position(matches, False) - 1).cast("int")


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return the `doc_id`, `root` and `sections` of each row, including duplicate rows and null ids.

    Other columns are dropped, and empty input gives an empty result.
    """
    return documents.select("doc_id", F.inline(F.array(merkle_tree("text"))))


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Find the paragraphs that differ between two stored results of `fingerprint_documents`.

    Returns `doc_id`, `change` ('removed' or 'added'), and the `section` and `paragraph` indexes in the version that
    contains the paragraph. Only documents with different roots are expanded, and within them only differing sections.
    A modified paragraph is reported as both removed and added; one that only moved is not reported. Rows with the same
    id (including null) are treated as a single version.
    """
    old, new = _unmatched_nodes(before, after, "root")
    old, new = _unmatched_nodes(_explode_sections(old), _explode_sections(new), "hash")
    old, new = _unmatched_nodes(
        _explode_paragraphs(old), _explode_paragraphs(new), "hash"
    )
    changes = old.withColumn("change", F.lit("removed")).union(
        new.withColumn("change", F.lit("added"))
    )
    return changes.select("doc_id", "change", "section", "paragraph").distinct()


def _unmatched_nodes(
    old: DataFrame, new: DataFrame, hash_column: str
) -> tuple[DataFrame, DataFrame]:
    return anti_join(old, new.select("doc_id", hash_column)), anti_join(
        new, old.select("doc_id", hash_column)
    )


def _explode_sections(trees: DataFrame) -> DataFrame:
    nodes = trees.select("doc_id", F.posexplode("sections").alias("section", "node"))
    return nodes.select("doc_id", "section", "node.*")


def _explode_paragraphs(sections: DataFrame) -> DataFrame:
    nodes = sections.select(
        "doc_id",
        "section",
        "first",
        F.posexplode("paragraphs.hash").alias("place", "hash"),
    )
    return nodes.select(
        "doc_id",
        "section",
        (F.col("first") + F.col("place")).alias("paragraph"),
        "hash",
    )
