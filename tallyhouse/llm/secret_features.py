"""Token features for the secret tagger: token shape, neighbouring tokens and file-level context."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm import arrays
from tallyhouse.llm.words import Words, byte_flags

# Prefixes of well-known API key and token formats.
KEY_PREFIXES = (
    "AKIA ASIA AIza ghp_ gho_ ghs_ github_pat_ glpat- hf_ npm_ sk- sk_live_ sk_test_ "
    "xoxb- xoxp- eyJ"
).split()
# Identifier suffixes that indicate a secret, followed by identifiers that indicate a non-secret.
SECRET_KEYWORDS = (
    "password passwd pwd passphrase pass secret token key credentials bearer basic"
).split()
NON_SECRET_KEYWORDS = (
    "id commit sha256 md5 checksum version build order isbn etag".split()
)

_TOKEN_BYTES = byte_flags(r"""[^\x00-\x20"'`=:,;()\[\]{}<>@|\\]""")
_CHAR_CLASS_FLAGS = byte_flags(
    "[a-z]",
    "[A-Z]",
    "[0-9]",
    "[g-zG-Z]",
    r"[.]",
    "[-_+/]",
    r"[\x80-\xFF]",
    "[!#-&*?^~]",
)
_DELIMITER_FLAGS = byte_flags(
    r"[ \t]", r"[\r\n]", "=", ":", "[\"'`]", "@", r"[,;()\[\]{}<>|\\]"
)
_ALPHANUMERIC_MASK = 0b0111
_EQUALS_OR_COLON_MASK = 0b1100
_LENGTH_BUCKET_EDGES = np.array([3, 6, 8, 12, 16, 20, 24, 32, 37, 41, 64])
_KEYWORD_PATTERNS = (
    "(?i)(" + "|".join(SECRET_KEYWORDS) + ")$",
    r"(?i)(^|[-_.])(" + "|".join(NON_SECRET_KEYWORDS) + ")$",
    "^(" + "|".join(KEY_PREFIXES) + ").{12}",
    "^//",
    "^(?i:is|was)$",
    "^-----|-----$",
)
_NUM_KEYWORD_CLASSES = len(_KEYWORD_PATTERNS) + 1
_NUM_LENGTH_BUCKETS = len(_LENGTH_BUCKET_EDGES) + 1
_NUM_ALTERNATION_LEVELS = 4
_NUM_COARSE_SHAPES = 8 * 3

# Cardinality of each categorical feature, in the order returned by ``extract_features``.
_FEATURE_CARDINALITIES = np.array(
    [
        256,
        256 * _NUM_LENGTH_BUCKETS,
        _NUM_ALTERNATION_LEVELS * _NUM_LENGTH_BUCKETS * 8,
        _NUM_KEYWORD_CLASSES,
        128,
        128,
    ]
    + [
        _NUM_KEYWORD_CLASSES * 128,
        _NUM_KEYWORD_CLASSES * _NUM_COARSE_SHAPES,
        _NUM_KEYWORD_CLASSES**2 * _NUM_COARSE_SHAPES,
        _NUM_KEYWORD_CLASSES * 128,
        _NUM_COARSE_SHAPES**2,
        _NUM_COARSE_SHAPES**2,
    ]
    + [8 * _NUM_COARSE_SHAPES]
)
FEATURE_SPACE_SIZE = int(_FEATURE_CARDINALITIES.sum())


def tokenize(texts: pa.Array) -> Words:
    """Split texts on whitespace, quotes, brackets and separators such as ``=`` and ``:``."""
    return Words(texts, _TOKEN_BYTES)


def _compute_token_shapes(distinct_tokens: pa.Array) -> np.ndarray:
    """Return each token's character classes, length bucket, alternation level and keyword class."""
    tokens = tokenize(distinct_tokens)
    char_classes = np.frombuffer(tokens.data.translate(_CHAR_CLASS_FLAGS), np.uint8)
    lengths = tokens.ends - tokens.starts
    cumulative_transitions = arrays.lengths_to_offsets(
        arrays.mark_run_starts(char_classes & _ALPHANUMERIC_MASK)
    )
    transition_rates = (
        cumulative_transitions[tokens.ends] - cumulative_transitions[tokens.starts + 1]
    ) / lengths
    alternation_levels = np.searchsorted([0.15, 0.3, 0.45], transition_rates)
    keyword_classes = np.zeros(len(tokens), np.int64)
    for keyword_class, pattern in enumerate(_KEYWORD_PATTERNS, 1):
        keyword_classes[
            pc.match_substring_regex(distinct_tokens, pattern).to_numpy(
                zero_copy_only=False
            )
        ] = keyword_class
    length_buckets = np.searchsorted(_LENGTH_BUCKET_EDGES, lengths, "right")
    return np.array(
        [
            np.bitwise_or.reduceat(char_classes, tokens.starts),
            length_buckets,
            alternation_levels,
            keyword_classes,
        ],
        np.int32,
    )


def extract_features(texts: pa.Array, tokens: Words) -> np.ndarray:
    """Return a matrix of feature indices below ``FEATURE_SPACE_SIZE``, with one column per token.

    ``tokens`` must be the result of ``tokenize(texts)``.
    """
    if not len(tokens):
        return np.zeros((len(_FEATURE_CARDINALITIES), 0), np.int32)
    encoded = tokens.strings().dictionary_encode()
    char_classes, length_buckets, alternation_levels, keyword_classes = (
        _compute_token_shapes(encoded.dictionary).take(
            encoded.indices.to_numpy(), axis=1
        )
    )
    coarse_shapes = (
        (char_classes & _ALPHANUMERIC_MASK) * 3
        + (length_buckets > 1)
        + (length_buckets > 4)
    )
    text_indices = arrays.lengths_to_segment_ids(tokens.counts)
    positions = arrays.ranges(0, tokens.counts)

    def lag(values: np.ndarray, offset: int = 1) -> np.ndarray:
        return np.roll(values, offset) * (positions >= offset)

    delimiter_flags = np.frombuffer(tokens.data.translate(_DELIMITER_FLAGS), np.uint8)
    gap_ends = np.minimum(
        np.append(tokens.starts[1:], len(delimiter_flags)),
        tokens.text_starts[text_indices + 1],
    )
    gap_bounds = np.column_stack([tokens.ends, gap_ends]).ravel()
    delimiters_after = np.bitwise_or.reduceat(delimiter_flags, gap_bounds)[::2].astype(
        np.int32
    )
    delimiters_before = lag(delimiters_after)
    prev_keyword_classes = lag(keyword_classes)

    is_assignment = (delimiters_after & _EQUALS_OR_COLON_MASK) > 0
    assignment_rates = np.bincount(
        text_indices, is_assignment, len(texts)
    ) / np.maximum(tokens.counts, 1)
    has_private_key = pc.match_substring(texts, "PRIVATE KEY-----").to_numpy(
        zero_copy_only=False
    )
    file_classes = (
        np.searchsorted([0.01, 0.05, 0.2], assignment_rates) * 2 + has_private_key
    ).astype(np.int32)
    features = [
        char_classes,
        char_classes * _NUM_LENGTH_BUCKETS + length_buckets,
        (alternation_levels * _NUM_LENGTH_BUCKETS + length_buckets) * 8
        + (char_classes & _ALPHANUMERIC_MASK),
        keyword_classes,
        delimiters_before,
        delimiters_after,
        prev_keyword_classes * 128 + delimiters_before,
        prev_keyword_classes * _NUM_COARSE_SHAPES + coarse_shapes,
        (lag(keyword_classes, 2) * _NUM_KEYWORD_CLASSES + prev_keyword_classes)
        * _NUM_COARSE_SHAPES
        + coarse_shapes,
        prev_keyword_classes * 128 + delimiters_after,
        lag(coarse_shapes) * _NUM_COARSE_SHAPES + coarse_shapes,
        np.roll(coarse_shapes * (positions > 0), -1) * _NUM_COARSE_SHAPES
        + coarse_shapes,
        file_classes[text_indices] * _NUM_COARSE_SHAPES + coarse_shapes,
    ]
    return np.array(features, np.int32) + arrays.lengths_to_offsets(
        _FEATURE_CARDINALITIES
    )[:-1, None].astype(np.int32)
