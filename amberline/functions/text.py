"""Expressions for normalizing and comparing manually entered text."""

import json
from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import btrim, from_json, lit, translate, when

# The characters with the Unicode White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` removes only U+0020."""
    return btrim(text, lit(WHITE_SPACE))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def yes_no_flag(condition: Column) -> Column:
    """Return 'Y' when `condition` is true and 'N' when it is false or null."""
    return when(condition, "Y").otherwise("N")


def constant_map(entries: Mapping[str, object], value_type: str) -> Column:
    """Build a small string-keyed lookup map that the optimizer constant-folds into one literal."""
    return from_json(lit(json.dumps(entries)), f"map<string, {value_type}>")
