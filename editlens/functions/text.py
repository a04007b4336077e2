"""Text expressions. Arguments are column names or SQL expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, create_map, expr, lit, try_element_at

# The characters with the Unicode White_Space property, and the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def stripped(text: str) -> Column:
    """Strip all leading and trailing whitespace; Spark's ``trim`` removes only plain spaces."""
    return btrim(expr(text), lit(WHITE_SPACE))


def is_blank(text: str) -> Column:
    """Check whether the text is empty or only whitespace; null for null input."""
    return stripped(text) == ""


def has_bot_name(username: str) -> Column:
    """Check whether the username contains ``bot`` (case-insensitive); false for null input."""
    return expr(f"coalesce({username} RLIKE '(?i)bot', false)")


def lookup_label(code: str, labels: Mapping[int, str], default: str) -> Column:
    """Map a numeric code to its label, using ``default`` for null and unknown codes."""
    lookup = create_map(*(lit(item) for pair in labels.items() for item in pair))
    return coalesce(try_element_at(lookup, expr(code)), lit(default))
