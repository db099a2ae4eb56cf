"""Column expressions for comparing two versions of a row."""

import operator
import string
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, translate, trim, when


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def text_differs(left: Column | str, right: Column | str) -> Column:
    """Compare strings exactly, but treat null as '' because the source uses them interchangeably."""
    empty_string = lit("")
    return coalesce(left, empty_string) != coalesce(right, empty_string)


def any_text_differs(left: str, right: str, field_names: Iterable[str]) -> Column:
    """Check if ``text_differs`` is true for any given field of two structs or aliased DataFrames."""
    return any_of(
        text_differs(f"{left}.{name}", f"{right}.{name}") for name in field_names
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated in the given order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def trim_and_lower_ascii(column_name: str) -> Column:
    """Trim spaces and lowercase ASCII letters, leaving non-ASCII letters unchanged."""
    return translate(trim(column_name), string.ascii_uppercase, string.ascii_lowercase)
