"""Merkle trees over the sections, paragraphs and sentences of a text.

A text is cut into sections at blank lines, into paragraphs at line ends, and
into sentences or parts of long ones.  Nothing is left out, so texts with equal
trees are equal.  The leaves are hashes of the smallest parts, and every branch
is hashed from those below it: two versions of a text differ only in the
branches that an edit touched.

All functions are Spark expressions and joins; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters after which a long sentence is cut, at the end of the word.
PART = 24

#: Patterns that together match every character of a text exactly once.
SECTIONS = r"(?s).+?(?:\n[ \t\r]*\n\s*|\z)"
PARAGRAPHS = r"[^\n]*+\n++|[^\n]++"
SENTENCES = r"(?s)[^.!?\n]{1,%d}+[^\s.!?]*+[.!?\s]*+|[.!?\s]++"


def _parts(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def tree(text: Column, part: int = PART) -> Column:
    """The leaf hashes of a text by section and paragraph; a null text has the tree of an empty one.

    Returns ``array<array<array<bigint>>>``.  The hash of a branch is
    :func:`branch` of it.
    """
    sentences = SENTENCES % part
    return F.transform(_parts(F.coalesce(text, F.lit("")), SECTIONS), lambda section: F.transform(
        _parts(section, PARAGRAPHS), lambda paragraph: F.transform(
            _parts(paragraph, sentences), lambda sentence: F.xxhash64(sentence))))


def branch(below: Column) -> Column:
    """The hash of a paragraph (from its leaves) or of a section (from its paragraphs)."""
    return F.xxhash64(below)


def root(grown: Column) -> Column:
    """The root of a :func:`tree`: a SHA-256 over all branches, equal for equal texts only."""
    return F.sha2(grown.cast("string"), 256)


def leaves(grown: Column) -> Column:
    """The different leaf hashes of a tree."""
    return F.array_distinct(F.flatten(F.flatten(grown)))


def fingerprint(grown: Column) -> Column:
    """The root and the different leaves of a tree as one text; of each leaf, 32 bits."""
    return F.concat_ws(" ", root(grown), F.transform(
        leaves(grown), lambda x: F.lower(F.hex(x.bitwiseAND(F.lit(0xFFFFFFFF))))))


def likeness(one: Column, other: Column) -> Column:
    """The share of leaves that two trees have in common, from their :func:`leaves`.

    It is 1 for equal texts, two empty ones included, and 0 for texts without a
    common part.
    """
    shared, total = F.size(F.array_intersect(one, other)), F.size(one) + F.size(other)
    return F.when(total == 0, F.lit(1.0)).otherwise(2 * shared / total)


def edited_paragraphs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Where texts were edited: the paragraphs of ``after`` that ``before`` does not have.

    Both need ``doc_id`` and ``text``.  Roots are compared first, then the
    sections of documents whose roots differ, then the paragraphs of sections that
    differ.  Returns ``doc_id``, ``section`` and ``paragraph`` (both from 0) and
    ``leaves``.  Documents that ``before`` lacks are new in every paragraph; rows
    without ``doc_id`` are left out.  Rows that repeat a ``doc_id`` are versions
    of one document: a paragraph counts as known if any version has it.
    """
    old, new = (df.where("doc_id is not null").select("doc_id", tree(F.col("text")).alias("tree")) for df in (before, after))
    same = old.select("doc_id", root(F.col("tree")).alias("root"))
    changed = new.withColumn("root", root(F.col("tree"))).join(same, ["doc_id", "root"], "left_anti")

    def sections(trees: DataFrame) -> DataFrame:
        found = trees.select("doc_id", F.posexplode("tree").alias("section", "below"))
        return found.withColumn("hash", branch(F.col("below")))

    def paragraphs(found: DataFrame) -> DataFrame:
        below = found.select("doc_id", "section", F.posexplode("below").alias("paragraph", "leaves"))
        return below.withColumn("hash", branch(F.col("leaves")))

    old_sections = sections(old)
    open_sections = sections(changed).join(old_sections.select("doc_id", "hash"), ["doc_id", "hash"], "left_anti")
    known = paragraphs(old_sections).select("doc_id", "hash")
    return paragraphs(open_sections).join(known, ["doc_id", "hash"], "left_anti").select(
        "doc_id", "section", "paragraph", "leaves")
