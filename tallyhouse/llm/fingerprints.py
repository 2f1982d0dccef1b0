"""Document fingerprinting by consistent weighted sampling, using only built-in Spark functions.

A document is a bag of words weighted by term frequency. Two fingerprints match in any given sample
with probability sum(min(weights)) / sum(max(weights)), the generalised Jaccard similarity.
Based on Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching".

Words are counted within each row and sampled by partial aggregation, so only completed fingerprints
are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    floor,
    get,
    length,
    lit,
    log,
    lpad,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import sanitize_text
from tallyhouse.llm.words import WORD_PATTERN

NUM_SAMPLES = 32

_HEX_DIGITS_PER_SAMPLE = 8


def _hash_to_uniforms(term: Column, seed: int) -> tuple[Column, Column]:
    """Return two uniform values in (0, 1) derived deterministically from the term and seed."""
    bits = xxhash64(lit(seed), term)
    halves = shiftrightunsigned(bits, 32), bits.bitwiseAND(2**32 - 1)
    return tuple((half.cast("double") + 0.5) * 2.0**-32 for half in halves)


def _icws_sample_key(term: Column, weight: Column, sample_idx: int) -> Column:
    """Compute Ioffe's key a = c / exp(r (t - b + 1)), where t = floor(ln(weight) / r + b).

    The term with the minimum key is sampled. Here r = -ln(uv) and c are Gamma(2, 1), and
    b = ln(u) / ln(uv) is uniform and independent of r. Expressing the key in u and v means the
    common case t = 0 needs only the logarithm for c.
    """
    u, v = _hash_to_uniforms(term, 2 * sample_idx)
    x, y = _hash_to_uniforms(term, 2 * sample_idx + 1)
    t = floor(log(u / weight) / log(u * v))
    scale = when((u <= weight) & (weight * v < 1), 1.0).otherwise(F.pow(u * v, t))
    return -log(x * y) * v * scale


def weighted_fingerprints(
    terms: DataFrame, keys: Sequence[str], samples: int = NUM_SAMPLES
) -> DataFrame:
    """Aggregate rows of ``keys``, ``term`` and ``weight`` into ``keys`` and ``fingerprint``.

    Expects one input row per term. Each sample contributes eight hex digits: a hash of the minimum
    sample key, which is determined by the term and its quantised log weight t. Terms without a
    positive, finite weight are ignored.
    """
    if samples < 1:
        raise ValueError("A fingerprint needs at least one sample")
    weight = col("weight").cast("double")
    hashed = terms.select(
        *keys,
        xxhash64("term").alias("_term"),
        when((weight > 0) & (weight < float("inf")), weight).alias("_weight"),
    )
    min_keys = (
        F.min(_icws_sample_key(col("_term"), col("_weight"), i)) for i in range(samples)
    )
    sampled = hashed.groupBy(*keys).agg(array(*min_keys).alias("fingerprint"))
    hex_samples = transform(
        "fingerprint",
        lambda min_key: lpad(
            F.hex(shiftrightunsigned(xxhash64(min_key), 32)),
            _HEX_DIGITS_PER_SAMPLE,
            "0",
        ),
    )
    return sampled.withColumn("fingerprint", array_join(hex_samples, ""))


def term_frequencies(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys``, ``term`` (word hash) and ``weight`` (word count) for each distinct word.

    A document with no words yields one row with a null term and weight.
    """
    words = regexp_extract_all(sanitize_text(), lit(WORD_PATTERN), 0)
    hashes = sort_array(transform(words, lambda word: xxhash64(word)))
    terms = col("_terms")
    ends = col("_ends")
    run_idx = col("_number")
    run_ends = transform(
        terms, lambda term, i: when(~term.eqNullSafe(get(terms, i + 1)), i)
    )
    runs = (
        documents.select(*keys, hashes.alias("_terms"))
        .withColumn("_ends", array_compact(run_ends))
        .select("*", posexplode_outer(ends).alias("_number", "_end"))
    )
    count = col("_end") - coalesce(get(ends, run_idx - 1), lit(-1))
    return runs.select(
        *keys, get(terms, col("_end")).alias("term"), count.alias("weight")
    )


def fingerprint_documents(
    documents: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = NUM_SAMPLES
) -> DataFrame:
    """Return ``keys`` and a ``fingerprint`` of the full ``text`` for each document.

    Texts with identical word counts share a fingerprint, as do all texts that are null or have no
    words. Rows with equal keys (including null keys) are merged into one document using each word's
    maximum count, so duplicate rows do not affect the result. Other columns are ignored, and empty
    input produces empty output.
    """
    return weighted_fingerprints(term_frequencies(documents, keys), keys, samples)


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the similarity of two fingerprints as the fraction of matching samples."""
    positions = sequence(lit(1), length(left), lit(_HEX_DIGITS_PER_SAMPLE))
    matches = F.filter(
        positions,
        lambda pos: substring(left, pos, _HEX_DIGITS_PER_SAMPLE)
        == substring(right, pos, _HEX_DIGITS_PER_SAMPLE),
    )
    return size(matches) / size(positions)
