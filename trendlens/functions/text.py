"""Text helpers as column expressions: tokens and number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(line: Column) -> Column:
    """Tokens of a line split on every U+0020, as an array.

    Trailing spaces are removed first, so trailing empty tokens disappear;
    leading and inner empty tokens stay.  An empty line has one empty token
    and a line of only spaces has none.  Other white space (tab, U+3000) is
    part of a token.
    """
    stripped = F.regexp_replace(line, r" +\z", "")
    return (F.when(line.isNull(), F.lit(None))
            .when((stripped == F.lit("")) & (line != F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def number_text(value: Column) -> Column:
    """A double as text the way the JVM prints it.

    Shortest digits that read back to the same double; a plain decimal with
    at least one fractional digit when ``0.001 <= |v| < 10^7`` ('31.0',
    '-273.2'), otherwise 'd.ddE<exp>' ('1.0E7'); 'NaN' for NaN.
    """
    return value.cast("string")
