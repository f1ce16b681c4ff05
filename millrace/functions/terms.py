"""Text decoding, tokenising and the term rules of the corpus scoring chain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# The stopwords removed from corpus terms. Terms are lower-cased before this test, so the
# upper-case "I" of the original list never matches and "i" is kept.
STOPWORDS = (
    "a about an and are as at be by com de en for from how in is it la of on or "
    "that the this to was what when where who will with www"
).split()

# Line ends inside a text: CR LF, a lone CR or a lone LF.
LINE_END = "\\r\\n|\\r|\\n"
# A term candidate: a maximal run of ASCII letters, digits and underscore (Java's \w).
WORD_RUN = "[A-Za-z0-9_]+"
# A kept term after lower-casing: starts with a letter, no underscore.
KEPT_TERM = "^[a-z][a-z0-9]*$"


def decode_utf8(binary: Column) -> Column:
    """Bytes as UTF-8 text; each invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def text_lines(text: Column) -> Column:
    """The lines of a text, split at CR LF, CR or LF."""
    return F.split(text, LINE_END, -1)


def space_tokens(text: Column) -> Column:
    """Non-empty pieces between spaces (U+0020) and line ends; tabs stay inside tokens."""
    return F.filter(F.split(text, "[ \\r\\n]", -1), lambda t: t != F.lit(""))


def ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters only."""
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def kept_terms(text: Column, stopwords: list[str] | tuple[str, ...] = STOPWORDS) -> Column:
    """Array of the kept terms of a text, in order, repeats included.

    Finds maximal ASCII word runs, lower-cases them, and keeps those that start with a
    letter, hold no underscore and are not stopwords.
    """
    runs = F.regexp_extract_all(text, F.lit(WORD_RUN), 0)
    stop = F.array(*[F.lit(w) for w in stopwords]) if stopwords else F.array().cast("array<string>")
    return F.filter(
        F.transform(runs, ascii_lower),
        lambda t: t.rlike(KEPT_TERM) & ~F.array_contains(stop, t),
    )


def explode_once(arr: Column) -> Column:
    """``explode_outer`` of an array; drop the null row it gives for empty arrays.

    Plain ``explode`` makes Spark infer a ``size(array) > 0`` filter and push it below
    the projection that builds the array, which evaluates an expensive array (a regex
    split of a whole document) twice. Callers filter ``isNotNull`` on the result.
    """
    return F.explode_outer(arr)
