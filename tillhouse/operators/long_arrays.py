"""Split a JSON array that is too large for one task into smaller arrays.

Spark's text reader splits a file at every ``SEPARATOR`` in parallel. A separator is an element
boundary only if it is outside any string and at depth one, which depends on all preceding text.
Both conditions are derived from running totals, first of quotes and then of unquoted brackets.
These use only each fragment's structural characters; the text is shuffled only for reassembly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    concat_ws,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from tillhouse.operators.sequences import with_running_totals
from tillhouse.session import materialize

SEPARATOR = "},"

_ORDER = ["block", "serial"]


def split_json_arrays(
    fragments: DataFrame, file_cols: Sequence[str], objects_per_chunk: int
) -> DataFrame:
    """Regroup each file's elements into JSON arrays in ``value``, numbered in order by ``chunk``.

    ``fragments`` must come directly from the reader: ``value`` is the text between two separators,
    ``file_cols`` identify the file, and ``block`` is where the task started reading it. A
    truncated or otherwise malformed file produces a malformed chunk.
    """
    fragments = materialize(
        fragments.withColumn("serial", monotonically_increasing_id())
    )
    chunked = fragments.join(
        _assign_chunks(fragments, file_cols, objects_per_chunk).hint("merge"), "serial"
    )
    sorted_values = sort_array(collect_list(struct(*_ORDER, "value")))["value"]
    json_array = concat_ws(
        "",
        when(col("chunk") > 0, "["),
        array_join(sorted_values, SEPARATOR),
        when(~bool_or("is_last"), "}]"),
    )
    return materialize(
        chunked.groupBy(*file_cols, "chunk").agg(json_array.alias("value"))
    )


def _assign_chunks(
    fragments: DataFrame, file_cols: Sequence[str], objects_per_chunk: int
) -> DataFrame:
    """Return each fragment's ``serial``, ``chunk`` and end-of-file flag ``is_last``."""
    structural_chars = regexp_replace("value", r'(?s)\\.|[^"\[\]{}\\]+', "").alias(
        "marks"
    )
    quote_count = regexp_count("marks", lit('"'))
    counts = {"place": lit(1), "quotes": quote_count}
    with_quotes = with_running_totals(
        fragments.select(*file_cols, *_ORDER, structural_chars),
        file_cols,
        _ORDER,
        counts,
    )

    open_quote = when((col("quotes") - quote_count) % 2 == 1, '"')
    brackets = regexp_replace(
        concat_ws("", open_quote, "marks", lit("}")), '"[^"]*"?', ""
    )
    open_count, close_count = (
        regexp_count(brackets, lit(pattern)) for pattern in (r"[\[{]", r"[\]}]")
    )
    with_depth = with_running_totals(
        with_quotes, file_cols, _ORDER, {"depth": open_count - close_count}
    )

    ends_element = expr("int(quotes % 2 = 0 AND depth = 1 AND place < place_overall)")
    numbered = with_running_totals(
        with_depth, file_cols, _ORDER, {"ended": ends_element}
    )
    chunk = floor((col("ended") - ends_element) / objects_per_chunk).alias("chunk")
    return numbered.select("serial", chunk, expr("place = place_overall AS is_last"))
