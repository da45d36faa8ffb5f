"""Document fingerprints as Merkle trees.

A text is a list of sections (parted by an empty line), a section a list of paragraphs (lines), and
a paragraph a list of short passages. Every node is a hash of the nodes below it, so equal roots mean
equal texts, and following the branches that differ leads to the edited paragraphs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A passage ends with its sentence, or after this many characters.
PASSAGE_CHARS = 48


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _node(children: Column) -> Column:
    return F.sha2(F.concat_ws(",", children), 256)


def merkle_tree(text: Column) -> Column:
    """Struct of ``root`` (lower-case hex) and the hashes below it in order: ``sections``, ``paragraphs``
    (a list for each section) and ``passages``. Null counts as empty."""
    passage = F.lit(rf"[^.!?]{{0,{PASSAGE_CHARS}}}[.!?]*\s*")
    passages = lambda line: F.transform(
        F.filter(F.regexp_extract_all(line, passage, F.lit(0)), lambda p: p != ""), lambda p: F.sha2(p, 256))
    leaves = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n", -1),
                         lambda section: F.transform(F.split(section, "\n", -1), passages))
    return _with(leaves, lambda leaves: _with(
        F.transform(leaves, lambda section: F.transform(section, _node)), lambda paragraphs: _with(
            F.transform(paragraphs, _node), lambda sections: F.struct(
                _node(sections).alias("root"), sections.alias("sections"), paragraphs.alias("paragraphs"),
                F.flatten(F.flatten(leaves)).alias("passages")))))


def likeness(a: Column, b: Column) -> Column:
    """How much two trees share, from 0 to 1: of the different passages of both, twice the common
    ones. Only equal roots give 1: whatever else sets two texts apart counts as one more passage."""
    x, y = F.array_distinct(a["passages"]), F.array_distinct(b["passages"])
    common = F.array_size(F.array_intersect(x, y))
    return F.when(a["root"] == b["root"], 1.0).otherwise(2.0 * common / (F.array_size(x) + F.array_size(y) + 1))


def _follow(a: Column, b: Column, below: Callable[[Column], Column],
            replaced: Callable[[Column, Column, Column], Column]) -> Column:
    """Edits between two different lists of nodes. Equal nodes at both ends are left out. If as many remain on
    either side, they are compared one by one and ``below`` looks into those that differ; if not, the
    stretch between was ``replaced`` (its place and both sizes)."""
    ahead = lambda x, y: F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False).cast("int") - 1

    def between(first: Column, last: Column) -> Column:
        own, other = F.size(a) - last - first, F.size(b) - last - first
        pairs = F.filter(F.sequence(first, first + own - 1), lambda i: F.get(a, i) != F.get(b, i))
        return F.when(own == other, F.flatten(F.transform(pairs, below))).otherwise(
            F.array(replaced(first, own, other)))

    return _with(ahead(a, b), lambda first: _with(
        F.least(ahead(F.reverse(a), F.reverse(b)), F.size(a) - first, F.size(b) - first),
        lambda last: between(first, last)))


def locate_edits(a: Column, b: Column) -> Column:
    """Where tree ``b`` departs from tree ``a``, found by opening only branches that differ: a list of
    ``section, paragraph`` (from 0, the paragraph within its section), ``removed`` and ``added`` (how many
    paragraphs of ``a`` gave way to how many of ``b``). Where sections were added or removed, ``paragraph``
    is null and whole sections are counted. Equal texts have no edits."""
    def edit(section: Column, paragraph: Column, removed: Column, added: Column) -> Column:
        return F.struct(section.alias("section"), paragraph.cast("int").alias("paragraph"),
                        removed.alias("removed"), added.alias("added"))

    one = F.lit(1)
    in_section = lambda s: _follow(
        F.get(a["paragraphs"], s), F.get(b["paragraphs"], s), lambda p: F.array(edit(s, p, one, one)),
        lambda first, own, other: edit(s, first, own, other))
    return F.when(a["root"] != b["root"], _follow(
        a["sections"], b["sections"], in_section,
        lambda first, own, other: edit(first, F.lit(None), own, other))).otherwise(F.array().cast(
            "array<struct<section:int,paragraph:int,removed:int,added:int>>"))


def compare_versions(docs: DataFrame, versions: dict[str, str], id_col: str = "doc_id",
                     text_col: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """Fingerprint ``text_col`` and other versions of it in the same row. ``versions`` maps a short
    name to a column; for each come ``<name>_fingerprint``, ``near_<name>`` (likeness, 0 to 1) and
    ``changed_<name>`` (see ``locate_edits``), beside ``fingerprint``; ``keep``
    adds further columns of ``docs``.

    Null texts count as empty, repeated rows stay, columns besides the named ones are ignored, and an
    empty table gives an empty result."""
    keep = keep or {}
    trees = docs.select(F.col(id_col).alias("id"), *[c.alias(f"k{i}") for i, c in enumerate(keep.values())], merkle_tree(F.col(text_col)).alias("own"), *[
        merkle_tree(F.col(c)).alias(f"v{i}") for i, c in enumerate(versions.values())])
    own = F.col("own")
    return trees.select(F.col("id").alias(id_col), *[F.col(f"k{i}").alias(name) for i, name in enumerate(keep)],
                        own["root"].alias("fingerprint"), *[
        c for i, name in enumerate(versions) for c in (
            F.col(f"v{i}")["root"].alias(f"{name}_fingerprint"),
            likeness(own, F.col(f"v{i}")).alias(f"near_{name}"),
            locate_edits(own, F.col(f"v{i}")).alias(f"changed_{name}"))])
