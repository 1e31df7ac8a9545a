"""Document fingerprints as hash trees, in built-in functions only.

A text's lines are its paragraphs. A paragraph's leaves are its clauses, cut after punctuation. Long clauses are cut further, after
words whose own hash says so, so that an edit leaves the rest of a stretch without punctuation as it was. A section ends after a
paragraph whose own hash says so, so an edit moves no section border but its own. Each node's hash covers its children's. Equal
roots mean equal texts; where roots differ, differing sections and then differing paragraphs lead to the edits.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Clauses end after these signs, or at a line end.
CLAUSE_END = r"(?<=[.,;:!?|])"
#: Clauses of this many characters or more also end after every word, with its space, whose hash this number divides.
LONG_CLAUSE, WORD_END = 100, 4
#: Put after such words before the cut. It stays in the leaf, so texts that hold this sign themselves get other leaves.
MARK = "\x1f"
#: They end as well between a word and its own repeat, as a few words said over and over may all have other hashes.
STRETCH_END = rf"(?<={MARK})|(?<= )(?<=(?<![^ ])([^ ]{{1,40}} ))(?=\1)"
#: A section ends after a paragraph whose hash ends in one of these digits: one in eight.
SECTION_END = "(?<=[07]) "
#: The hash of an empty clause, which says nothing about likeness.
NOTHING = hashlib.md5(b"", usedforsecurity=False).hexdigest()


def hash_tree(text: Column) -> Column:
    """struct(root, sections, paragraphs, leaves) of hashes; a null text counts as empty."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    leaves = F.transform(lines, lambda line: F.transform(F.flatten(F.transform(F.split(line, CLAUSE_END, -1), _stretches)), F.md5))
    paragraphs = F.transform(leaves, lambda own: F.md5(F.array_join(own, " ")))
    return F.struct(leaves.alias("own"), paragraphs.alias("paragraphs"))


def _stretches(clause: Column) -> Column:
    """The clause in an array, cut after picked words if it is long."""
    words = F.transform(F.split(clause, "(?<= )", -1), lambda word: F.when(F.crc32(word.cast("binary")) % WORD_END == 0, F.concat(word, F.lit(MARK))).otherwise(word))
    return F.when(F.char_length(clause) < LONG_CLAUSE, F.array(clause)).otherwise(F.split(F.array_join(words, ""), STRETCH_END, -1))


def finish_tree(tree: Column) -> Column:
    """The upper levels over what hash_tree returns; apart from it, so that Spark computes the lower ones once."""
    sections = F.transform(F.split(F.array_join(tree["paragraphs"], " "), SECTION_END, -1), F.md5)
    root = F.sha2(F.array_join(sections, " "), 256)
    return F.struct(root.alias("root"), sections.alias("sections"), tree["paragraphs"].alias("paragraphs"), F.array_remove(F.array_distinct(F.flatten(tree["own"])), NOTHING).alias("leaves"))


def likeness(a: Column, b: Column) -> Column:
    """Share of two trees' different leaves that both have, from 0 to 1; trees with equal roots are skipped over."""
    both = F.size(F.array_intersect(a["leaves"], b["leaves"]))
    return F.when(a["root"] == b["root"], 1.0).otherwise(both / F.greatest(F.size(a["leaves"]) + F.size(b["leaves"]) - both, F.lit(1)))


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Numbers, from 0, of a's paragraphs that b lacks; empty for equal roots."""
    numbered = F.transform(a["paragraphs"], lambda p, i: F.when(~F.array_contains(b["paragraphs"], p), i))
    return F.when(a["root"] == b["root"], F.array().cast("array<int>")).otherwise(F.array_compact(numbered))
