"""Text cleaning expressions (all JVM-side, no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed, carriage
# return, space, next line, no-break space, ogham space mark, en quad through hair space
# (U+2000-U+200A), line separator, paragraph separator, narrow no-break space, medium
# mathematical space and ideographic space. Names, emails and other text lose these at both
# ends when cleaned.
UNICODE_WHITESPACE = (
    "\t\n\u000b\f\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Runs of these ASCII characters are removed from phone numbers and postcodes: tab, line
# feed, form feed, carriage return and space.
SPACE_RUN_PATTERN = r"[\t\n\f\r ]+"

BYTE_ORDER_MARK = "\ufeff"


def trim_unicode(col: Column | str) -> Column:
    """Strip Unicode white space from both ends; inner white space is kept.

    Spark's plain ``trim`` strips only the ASCII space, so this trims the full set.
    """
    return F.btrim(_col(col), F.lit(UNICODE_WHITESPACE))


def has_outer_whitespace(col: Column | str) -> Column:
    """True when a non-null text value starts or ends with Unicode white space."""
    c = _col(col)
    return c != trim_unicode(c)


def remove_space_runs(col: Column | str) -> Column:
    """Remove every run of tab, line feed, form feed, carriage return or space."""
    return F.regexp_replace(_col(col), SPACE_RUN_PATTERN, "")


def strip_bom(col: Column | str) -> Column:
    """Remove one leading byte-order mark."""
    return F.regexp_replace(_col(col), "^" + BYTE_ORDER_MARK, "")


def full_name(first: Column | str, last: Column | str) -> Column:
    """Trimmed first name, one space, trimmed last name; null when either is null."""
    return F.concat(trim_unicode(first), F.lit(" "), trim_unicode(last))


def path_stem(path: Column | str, suffix: str = ".csv") -> Column:
    """Last path segment with every occurrence of ``suffix`` removed (case-sensitive)."""
    return F.replace(F.substring_index(_col(path), "/", -1), F.lit(suffix), F.lit(""))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def record_text(names: Column, values: Column) -> Column:
    """Field names and values as one text, ``{'name': 'value', ...}``; null values are left out.

    A backslash goes before every backslash and single quote inside a name or value.
    """

    def quoted(text: Column) -> Column:
        return F.concat(F.lit("'"), F.regexp_replace(text, r"([\\'])", r"\\$1"), F.lit("'"))

    pairs = F.zip_with(names, values, lambda n, v: F.concat(quoted(n), F.lit(": "), quoted(v)))
    return F.concat(F.lit("{"), F.array_join(pairs, ", "), F.lit("}"))
