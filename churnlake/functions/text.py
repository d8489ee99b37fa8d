"""Text cleaning expressions used by the silver models.

Every function returns a ``Column`` built from Spark built-ins, so the work
stays inside whole-stage code generation and NULL in gives NULL out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The space characters that trimming removes from both ends of a value:
# U+0020 space, U+00A0 no-break space, U+1680 ogham space mark,
# U+2000 to U+200A (en quad to hair space), U+202F narrow no-break space,
# U+205F medium mathematical space and U+3000 ideographic space.
# Tabs, line feeds and carriage returns are not in the set.
SPACES = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Strip the characters of ``SPACES`` from both ends; case is kept."""
    return F.btrim(_col(c), F.lit(SPACES))


def normalize_text(c: Column | str) -> Column:
    """Trim, then lower-case. Nothing is validated or de-duplicated."""
    return F.lower(trim_text(c))


def flatten_lines(c: Column | str, sep: str = ", ") -> Column:
    """Trim, then replace every line feed by ``sep``; carriage returns stay."""
    return F.replace(trim_text(c), F.lit("\n"), F.lit(sep))


def parse_flag(c: Column | str, prefix: str = "true") -> Column:
    """True when the trimmed, lower-cased text starts with ``prefix``.

    Everything else is false, including NULL, empty text, ``yes`` and ``1``:
    the label is read as a prefix test, not as a boolean cast.
    """
    return F.coalesce(normalize_text(c).startswith(prefix), F.lit(False))


def is_padded(c: Column | str) -> Column:
    """True when trimming changes a non-NULL value."""
    col = _col(c)
    return col.isNotNull() & (trim_text(col) != col)


def is_blank(c: Column | str) -> Column:
    """True when a non-NULL value is empty after trimming."""
    col = _col(c)
    return col.isNotNull() & (F.length(trim_text(col)) == 0)
