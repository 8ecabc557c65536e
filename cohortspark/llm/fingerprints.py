"""Document fingerprints: a hash tree over sections, paragraphs and clauses.

Blank lines part sections and line ends part paragraphs.  A paragraph's leaves
are its clauses, or the pieces of long ones, and its digest covers all their
characters; a section's digest covers its paragraphs, and the root all
sections.  So equal roots mean equal texts, and where roots differ, the
branches that differ tell which paragraphs were edited.  The leaves tell how
much two texts have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A clause ends at a space after one of these marks, or with its paragraph.
CLAUSE_END = r"(?<=[.,;:!?|]) "

#: Characters of a leaf.  Longer clauses are cut.
LEAF_CHARS = 40

#: A word with the space before it, or one character of a script that may have no spaces.
WORD = r" ?(?:[!-\u0dff]+|[^\n])"

#: In a long clause about one word in so many starts a piece.
PIECE_WORDS = 8


def branches(text: Column) -> Column:
    """Sections in order, each with its digest and paragraphs; a paragraph has
    a digest and the hashes of its leaves."""
    def paragraph(p: Column) -> Column:
        clauses = F.flatten(F.transform(F.split(p, CLAUSE_END),
                                        lambda c: F.when(F.length(c) > LEAF_CHARS, pieces(c)).otherwise(F.array(c))))
        return F.struct(F.sha2(p, 256).alias("digest"), F.transform(clauses, lambda c: F.xxhash64(c)).alias("leaves"))

    def section(s: Column) -> Column:
        # an array of one is the way to name a value that is used twice
        return F.transform(F.array(F.transform(F.split(s, "\n"), paragraph)), lambda ps: F.struct(
            F.sha2(F.array_join(F.transform(ps, lambda p: p["digest"]), ""), 256).alias("digest"), ps.alias("paragraphs")))[0]

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), section)


def root(tree: Column) -> Column:
    """The fingerprint of a text from its branches."""
    return F.sha2(F.array_join(F.transform(tree, lambda s: s["digest"]), ""), 256)


def pieces(clause: Column) -> Column:
    """A long clause in pieces.  Their first words are chosen by hash, so behind
    an edit the same pieces follow again.  What is still too long is cut by length."""
    words = F.regexp_extract_all(clause, F.lit(WORD), F.lit(0))
    marked = F.transform(words, lambda w: F.when(
        F.pmod(F.xxhash64(w), F.lit(PIECE_WORDS)) == 0, F.concat(F.lit("\n"), w)).otherwise(w))
    return F.regexp_extract_all(F.array_join(marked, ""), F.lit(rf"[^\n]{{1,{LEAF_CHARS}}}"), F.lit(0))


def leaves(tree: Column) -> Column:
    """The distinct leaves below all branches."""
    return F.array_distinct(F.flatten(F.transform(tree, lambda s: F.flatten(F.transform(s["paragraphs"], lambda p: p["leaves"])))))


def likeness(a: Column, b: Column) -> Column:
    """Share of two texts' leaves that both have: 1 for equal texts, 0 if none."""
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Places (section, paragraph), from 0, where the branches of two texts
    differ.  Sections with equal digests are not looked into."""
    def within(pair: Column, i: Column) -> Column:
        one, other = pair["a"], pair["b"]
        digests = [F.coalesce(F.transform(s["paragraphs"], lambda p: p["digest"]), F.array().cast("array<string>")) for s in (one, other)]
        both = F.arrays_zip(digests[0].alias("x"), digests[1].alias("y"))
        places = F.transform(both, lambda p, j: F.when(
            ~p["x"].eqNullSafe(p["y"]), F.struct(i.alias("section"), j.alias("paragraph"))))
        return F.when(one["digest"].eqNullSafe(other["digest"]), F.array().cast("array<struct<section:int,paragraph:int>>")
                      ).otherwise(F.filter(places, lambda p: p.isNotNull()))

    return F.flatten(F.transform(F.arrays_zip(a.alias("a"), b.alias("b")), within))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, n_chars, fingerprint, branches and leaves of every text.

    A null text counts as empty.  Each row stands alone; other columns are not
    read.  All work is a projection, so nothing is shuffled.
    """
    return (docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
            .select(id_col, "_text", branches(F.col("_text")).alias("branches"))
            .select(id_col, F.length("_text").cast("long").alias("n_chars"), root(F.col("branches")).alias("fingerprint"),
                    "branches", leaves(F.col("branches")).alias("leaves")))
