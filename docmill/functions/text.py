"""Text cleaning expressions (Java regular expressions, evaluated by Spark)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns used by the text steps, as Java regular expressions.
CRLF = r"\r\n?"  # CRLF or a lone CR, normalised to LF as text-mode reading does
LEADING_BOM = r"\A\x{FEFF}"  # one byte-order mark at the very start
LINE = r"[^\n]*\n|[^\n]+"  # one line with its terminator, or a last unterminated line
PIPE = r"\|"
REFLOW = r"(?<![.?!])\n"  # a newline that does not end a sentence
GLYPH_MARKER = r"\(cid:[0-9]+\)"  # unresolved-glyph marker written by PDF decoders
HAN = r"[\x{4e00}-\x{9fff}]+"  # CJK Unified Ideographs block only
CONTROL = r"\p{C}"  # Unicode general category C: Cc, Cf, Cs, Co, Cn
# Unicode white space as str.strip() sees it: the White_Space property
# (U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000) plus the separators U+001C-U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
FENCE_OPEN = "```json\n"
FENCE_CLOSE = "\n```"


def decode_utf8(content: Column) -> Column:
    """Bytes to text; NULL when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(content.cast("string"))


def normalise_text(text: Column) -> Column:
    """Drop one leading BOM and turn CRLF / lone CR into LF."""
    return F.regexp_replace(F.regexp_replace(text, LEADING_BOM, ""), CRLF, "\n")


def line_array(text: Column) -> Column:
    """The lines of a text, terminators kept; '' gives an empty array."""
    return F.regexp_extract_all(text, F.lit(LINE), 0)


def reflow(text: Column) -> Column:
    """Join wrapped lines: a newline survives only right after '.', '?' or '!'."""
    return F.regexp_replace(text, REFLOW, " ")


def strip_glyph_markers(text: Column) -> Column:
    return F.regexp_replace(text, GLYPH_MARKER, "")


def strip_han(text: Column) -> Column:
    return F.regexp_replace(text, HAN, "")


def strip_control(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, "")


def unicode_strip(text: Column) -> Column:
    """Remove leading and trailing Unicode white space (plain ``trim`` removes only spaces).

    ``btrim`` with an explicit character set is a linear scan from both ends.
    """
    return F.btrim(text, F.lit(WHITE_SPACE))


def pipe_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(PIPE))


def ordered_join(pieces: Column, sep: str = "") -> Column:
    """Join the ``piece`` field of an array of structs after sorting the structs.

    The structs must start with the ordering fields, so ``array_sort`` puts
    them in document order; ``collect_list`` order itself is never trusted.
    """
    return F.array_join(F.transform(F.array_sort(pieces), lambda x: x["piece"]), sep)
