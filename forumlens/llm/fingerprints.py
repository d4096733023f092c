"""Document fingerprints: a Merkle tree over paragraphs and sections.

A paragraph (a line) is hashed, a section's hash covers its paragraphs'
hashes, and the root covers the sections'.  Equal roots mean equal texts;
otherwise the sections that differ, and in them the paragraphs, show where an
edit lies.  Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECTION_PARAGRAPHS = 8
# Characters of a paragraph that are compared as one when likeness is measured.
PIECE_CHARS = 32


def with_fingerprint(df: DataFrame, text_col: str = "text", prefix: str = "") -> DataFrame:
    """``df`` with columns root, sections, paragraphs and pieces (after ``prefix``).

    The first three are SHA-256 digests in hex.  ``pieces`` hold a hash of
    each short run of characters in a paragraph, so that a partly edited
    paragraph still counts in part.  Null text counts as empty, which has one
    empty paragraph.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    paragraphs, sections = f"{prefix}paragraphs", f"{prefix}sections"
    runs = F.regexp_extract_all(text, F.lit("[^\\n]{1,%d}" % PIECE_CHARS), F.lit(0))
    starts = F.sequence(F.lit(1), F.size(paragraphs), F.lit(SECTION_PARAGRAPHS))
    return (
        df.withColumns({
            paragraphs: F.transform(F.split(text, "\n", -1), lambda p: F.sha2(p, 256)),
            f"{prefix}pieces": F.transform(runs, lambda p: F.xxhash64(p)),
        })
        .withColumn(sections, F.transform(starts, lambda i: F.sha2(F.concat_ws("", F.slice(paragraphs, i, SECTION_PARAGRAPHS)), 256)))
        .withColumn(f"{prefix}root", F.sha2(F.concat_ws("", sections), 256))
    )


def likeness(left: str = "", right: str = "other_") -> Column:
    """How alike two fingerprints (by column prefix) are, from 0 to 1.

    1 for equal roots; else twice the distinct pieces in common over the
    distinct pieces of both.
    """
    a, b = F.array_distinct(f"{left}pieces"), F.array_distinct(f"{right}pieces")
    both = F.size(a) + F.size(b)
    return (
        F.when(F.col(f"{left}root") == F.col(f"{right}root"), 1.0)
        .when(both == 0, 0.0)
        .otherwise(2 * F.size(F.array_intersect(a, b)) / both)
    )


def edited_paragraphs(left: str = "", right: str = "other_") -> Column:
    """Places (from 0) of the paragraphs that differ between two fingerprints.

    Sections with equal hashes are passed over; a paragraph that only one side
    has differs.
    """
    a, b = f"{left}sections", f"{right}sections"
    sections = F.sequence(F.lit(0), F.greatest(F.size(a), F.size(b)) - 1)
    changed = F.filter(sections, lambda s: ~F.get(a, s).eqNullSafe(F.get(b, s)))
    first = F.transform(changed, lambda s: F.sequence(s * SECTION_PARAGRAPHS, (s + 1) * SECTION_PARAGRAPHS - 1))
    return F.filter(F.flatten(first), lambda p: ~F.get(f"{left}paragraphs", p).eqNullSafe(F.get(f"{right}paragraphs", p)))
