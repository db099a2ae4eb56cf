"""Document fingerprinting with consistent weighted sampling (weighted MinHash), in pure Spark SQL.

Implements Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010).
Two fingerprints match on a given sample with probability sum(min(weights)) / sum(max(weights)),
the generalised Jaccard similarity of the texts' weighted terms.

Terms are counted within each row and aggregated map-side to one minimum per sample, so only a
document's samples are shuffled, never its terms.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    array_prepend,
    array_remove,
    arrays_zip,
    collect_list,
    concat,
    concat_ws,
    equal_null,
    explode,
    explode_outer,
    expr,
    inline_outer,
    lit,
    log,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.frames import sanitize_text
from tillhouse.operators.frames import evaluate_once

NUM_SAMPLES = 64

# Samples are stored in 16 bits, giving a collision probability of 1 in 65,536.
_SAMPLE_DIGITS = 4
_SAMPLE_MASK = 16**_SAMPLE_DIGITS - 1
# Samples are computed in groups (lanes) to keep codegen methods small enough to be compiled.
_SAMPLES_PER_LANE = 16
_KEY_LANE = -1
# min(score) * total weight is exponentially distributed and exceeds this about 1 in 2**64 times.
_PRUNING_THRESHOLD = 45


def damped_count(count: Column) -> Column:
    """Return sublinear term frequency, the default weight, so that common words do not dominate."""
    return 1 + log(count)


def fingerprint(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    samples: int = NUM_SAMPLES,
    weight: Callable[[Column], Column] = damped_count,
    seed: int = 0,
    partitioned_by: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``keys`` and its ``fingerprint``, encoded as four hex digits per sample.

    Terms are lowercased, whitespace-delimited words. ``weight`` must be positive and non-decreasing
    in the term count. Null texts and texts with no terms share a fingerprint distinct from others.
    Returns one row per input row, even with null or duplicate keys. Other columns are dropped.

    If the input is already hash-partitioned, set ``partitioned_by`` to avoid shuffling the samples.
    """
    if samples <= 0 or samples % _SAMPLES_PER_LANE:
        raise ValueError(
            f"The number of samples must be a multiple of {_SAMPLES_PER_LANE}"
        )
    partition_columns = (
        F.col(name).alias(f"place_{n}") for n, name in enumerate(partitioned_by)
    )
    texts = docs.select(
        struct(*keys).alias("keys"),
        sanitize_text(text_column).alias("text"),
        *partition_columns,
    )
    # Use two hashes of the keys and text as the row's surrogate key.
    hash_inputs = [
        F.col("text"),
        F.col("keys"),
        *(F.col("keys")[key].isNull() for key in keys),
    ]
    texts = texts.withColumns(
        {salt: xxhash64(lit(salt), *hash_inputs) for salt in ("a", "b")}
    )
    row_keys = texts.drop("keys", "text").columns
    terms = _weighted_terms(texts, weight)

    # Shuffle each row's keys once, in a dedicated lane, rather than with every term.
    sample_lanes = sequence(lit(0), lit(samples // _SAMPLES_PER_LANE - 1))
    term_lanes = when(
        F.col("is_first"), array_prepend(sample_lanes, _KEY_LANE)
    ).otherwise(sample_lanes)
    is_key_lane = F.col("lane") == _KEY_LANE
    draws = {
        f"draw_{n}": expr(f"xxhash64(stream ^ {n})")
        for n in range(2 * _SAMPLES_PER_LANE)
    }
    lanes = (
        terms.withColumn("lane", explode_outer(term_lanes))
        .withColumn("stream", xxhash64(lit(seed), "lane", "term"))
        .withColumns(draws)
    )
    minhashes = (
        xxhash64(F.min(_weighted_minhash_score(n))).bitwiseAND(_SAMPLE_MASK)
        for n in range(_SAMPLES_PER_LANE)
    )
    hex_digits = concat(
        *(lpad(F.hex(sample), _SAMPLE_DIGITS, "0") for sample in minhashes)
    )
    lane_hashes = lanes.groupBy(
        *row_keys, "lane", when(is_key_lane, F.col("keys")).alias("keys")
    )
    lane_hashes = lane_hashes.agg(
        hex_digits.alias("digits"), F.count("*").alias("copies")
    )

    sorted_lanes = sort_array(
        collect_list(when(~is_key_lane, struct("lane", "digits")))
    )
    fingerprints = lane_hashes.groupBy(*row_keys).agg(
        lower(concat_ws("", sorted_lanes["digits"])).alias("fingerprint"),
        any_value(when(is_key_lane, struct("keys", "copies")), True).alias("rows"),
    )
    exploded = fingerprints.withColumn("copy", explode(sequence(lit(1), "rows.copies")))
    return exploded.select("rows.keys.*", "fingerprint")


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate weighted Jaccard similarity as the fraction of matching fingerprint samples."""
    left_samples, right_samples = (
        regexp_extract_all(col, lit("." * _SAMPLE_DIGITS), 0) for col in (left, right)
    )
    return size(
        array_remove(zip_with(left_samples, right_samples, equal_null), False)
    ) / size(left_samples)


def _weighted_terms(texts: DataFrame, weight: Callable[[Column], Column]) -> DataFrame:
    """Return one row per distinct ``term`` in each text, with its ``weight``.

    ``total`` is a lower bound on the sum of the text's weights.
    """
    words = array_remove(split(lower("text"), r"\s"), "")
    hashes = sort_array(transform(words, lambda word: xxhash64(word)))
    hashed = evaluate_once(texts, "hashes", hashes).drop("text")
    # After sorting, each run of equal hashes is one term. Empty text gets one placeholder term.
    run_bounds = expr("""concat(
            array(0),
            filter(sequence(0, size(hashes)), i -> get(hashes, i - 1) != get(hashes, i)),
            array(greatest(size(hashes), 1)))""")
    runs = arrays_zip(
        array_distinct("hashes").alias("term"),
        expr("slice(bounds, 1, size(bounds) - 1)").alias("start"),
        expr("slice(bounds, 2, size(bounds) - 1)").alias("stop"),
    )
    with_bounds = evaluate_once(hashed, "bounds", run_bounds)
    passthrough_columns = texts.drop("text").columns
    return with_bounds.select(
        *passthrough_columns, size("bounds").alias("n"), inline_outer(runs)
    ).select(
        *passthrough_columns,
        expr("start = 0 AS is_first"),
        expr("coalesce(term, 0) AS term"),
        weight(expr("stop - start")).cast("double").alias("weight"),
        (weight(lit(1)) * (F.col("n") - 1)).cast("double").alias("total"),
    )


def _weighted_minhash_score(sample_index: int) -> Column:
    """Compute a term's score for one sample in its lane. The minimum score is selected.

    Four uniforms, seeded by term and sample, give the gamma variates r = -ln(u1 u2) and
    c = -ln(u3 u4) and the uniform offset beta = -ln(u1) / r. The weight is quantized to step
    t = floor(ln(weight) / r + beta), and the score is c / exp(r (t - beta + 1)) = c u2 (u1 u2)^t.
    Scores are equal if and only if their terms and steps are, so the minimum serves as the sample.

    Logarithms dominate the cost. Step 0 covers weights from u1 to 1 / u2 and needs only one. Scores
    whose lower bound (from c >= 1 - u3 u4) is too high to be the minimum are pruned and need none.
    """
    u1, u2, u3, u4 = (
        f"(({uint32} + 0.5d) * {2.0**-32}d)"
        for draw in (f"draw_{2 * sample_index}", f"draw_{2 * sample_index + 1}")
        for uint32 in (f"shiftrightunsigned({draw}, 32)", f"({draw} & {2**32 - 1})")
    )
    base_score = f"-ln({u3} * {u4}) * {u2}"
    lower_bound = f"(1 - {u3} * {u4}) * {u2} * total"
    step = f"floor(ln(weight / {u1}) / -ln({u1} * {u2}))"
    return expr(f"""CASE
            WHEN weight >= {u1} AND weight * {u2} < 1
                THEN if({lower_bound} < {_PRUNING_THRESHOLD}, {base_score}, NULL)
            WHEN {lower_bound} * {u1} < {_PRUNING_THRESHOLD} * weight
                THEN {base_score} * pow({u1} * {u2}, {step})
        END""")
