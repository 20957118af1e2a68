"""Column expressions for cleaning text keys.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.strip() removes: U+0009-000D, U+001C-0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Runs of cased letters; a word restarts after any uncased character.
_CASED_RUN = r"([\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]+|[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]+)"

# Characters whose full lower-case mapping differs from the simple one.
_SIMPLE_LOWER_FROM = "\u03a3\u0130"
_SIMPLE_LOWER_TO = "\u03c3i"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing whitespace in the sense of Python's strip()."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def strip_or_null(c: Column | str) -> Column:
    """Strip, and return NULL when nothing is left."""
    s = strip(c)
    return F.when(s != "", s)


def is_blank(c: Column | str) -> Column:
    """True for a non-NULL value that is empty after strip."""
    return strip(c) == ""


def has_text(c: Column | str) -> Column:
    """True for a non-NULL value with visible text after strip; NULL counts as False."""
    return F.coalesce(strip(c) != "", F.lit(False))


def title_case(c: Column | str) -> Column:
    """Title-case like Python's str.title(): upper-case the first letter of every
    run of cased letters, lower-case the rest, leave everything else alone."""
    runs = F.regexp_extract_all(_col(c), F.lit(_CASED_RUN), 1)
    return F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")


def normalize_glass(c: Column | str) -> Column:
    """Stored glass name: stripped and title-cased, NULL when NULL or empty."""
    s = strip(c)
    return F.when(s != "", title_case(s))


def fold(c: Column | str) -> Column:
    """Lower-case every character with the simple (one-to-one) Unicode mapping."""
    return F.lower(F.translate(_col(c), _SIMPLE_LOWER_FROM, _SIMPLE_LOWER_TO))


def fold_key(c: Column | str) -> Column:
    """Matching key for names typed freely: stripped, folded, NULL when empty."""
    s = fold(strip(c))
    return F.when(s != "", s)


def is_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return _col(c).rlike(r"\A[0-9]+\z")


def parse_position(c: Column | str) -> Column:
    """Integer position from text: only plain ASCII digits count ('007' is 7);
    anything else, and values above the INT range, give NULL."""
    col = _col(c)
    return F.when(is_digits(col), col.try_cast("int"))


def position_overflow(c: Column | str) -> Column:
    """True when the text is all digits but too large for an INT."""
    col = _col(c)
    return F.coalesce(is_digits(col) & col.try_cast("int").isNull(), F.lit(False))
