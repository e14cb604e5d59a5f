"""Feature extraction for the secret tagger: token shape, neighbouring tokens and file class."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from colink.llm.arrays import from_binary
from colink.llm.words import Tokens

# Words and punctuation that indicate a nearby secret, or a benign value that resembles one.
_KEYWORDS = """
    password passwd pwd pass passphrase secret token key apikey api auth authorization bearer
    credential credentials private access client session
    ghp gho glpat xoxb xoxp sk live npm
    id uuid version user name date time order request path file http https www com org example
    = =" =' : ": " ' ", '; _ - . , / + @ :// == ( ) ;
""".split()
_KEYWORD_ARRAY = pa.array(list(dict.fromkeys(_KEYWORDS)), pa.large_string())
# Punctuation that connects the parts of a single value.
_CONNECTOR_CHARS = pa.array(list("_-./+"), pa.large_string())

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_FOREIGN = 8
_NOT_HEX = 16
_DOUBLE_CAPITAL = 32
_BYTE_FLAGS = np.array(
    [
        _LOWER * byte.islower()
        + _UPPER * byte.isupper()
        + _DIGIT * byte.isdigit()
        + _FOREIGN * (not byte.isascii())
        + _NOT_HEX * (byte not in b"0123456789abcdefABCDEF")
        for byte in (bytes([value]) for value in range(256))
    ],
    np.uint8,
)

_LENGTH_BINS = (3, 6, 8, 12, 16, 24, 32)
# Digit/letter and case transitions are frequent in random strings but rare in identifiers.
_DIGIT_CHANGE_BINS = (1, 3, 5)
_CASE_CHANGE_RATIO_BINS = (0.05, 0.3, 0.45)
_FILE_SIZE_BINS = (30, 300, 3000)
_FILE_PUNCTUATION_RATIO_BINS = (0.1, 0.2, 0.35)

_CONTEXT_OFFSETS = (-4, -3, -2, -1, 1, 2)
_VALUES_PER_TEMPLATE = 1024
_NUM_TEMPLATES = 13 + len(_CONTEXT_OFFSETS)
FEATURE_COUNT = _NUM_TEMPLATES * _VALUES_PER_TEMPLATE


def classify_files(tokens: Tokens) -> np.ndarray:
    """Classify each text by token count and punctuation ratio, which separates code from prose."""
    is_punctuation = _BYTE_FLAGS[tokens.data[tokens.starts]] == _NOT_HEX
    punctuation_counts = np.bincount(
        tokens.owners[is_punctuation], minlength=len(tokens.counts)
    )
    punctuation_bin = np.digitize(
        punctuation_counts / np.maximum(tokens.counts, 1), _FILE_PUNCTUATION_RATIO_BINS
    )
    return 4 * np.digitize(tokens.counts, _FILE_SIZE_BINS) + punctuation_bin


def extract_token_features(tokens: Tokens, file_classes: np.ndarray) -> np.ndarray:
    """Return a matrix of feature indices with one row per template and one column per token.

    ``file_classes`` holds the class of each text.
    """
    token_indices, distinct_tokens = tokens.encode()
    char_flags, shape, keyword_id, is_value_part = (
        attr.astype(np.int16).take(token_indices)
        for attr in _compute_token_attributes(distinct_tokens)
    )
    adjoins_previous = np.zeros(len(tokens), bool)
    adjoins_previous[1:] = tokens.starts[1:] == tokens.ends[:-1]
    # A value is a run of words and connectors. Its tokens all get the shape of its longest word.
    continues_value = adjoins_previous & (
        is_value_part & np.roll(is_value_part, 1) == 1
    )
    value_shape = np.maximum.reduceat(shape, np.flatnonzero(~continues_value))[
        np.cumsum(~continues_value) - 1
    ]

    def get_neighbour(values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value of the token at ``offset`` plus 1, or 0 past the text boundaries."""
        same_text = np.roll(tokens.owners, -offset) == tokens.owners
        return (np.roll(values, -offset) + np.int16(1)) * same_text

    adjoins_next = np.roll(adjoins_previous, -1)
    position_in_value = np.int16(2) * continues_value + np.roll(continues_value, -1)
    templates = [
        char_flags,
        shape,
        shape % 16 + 16 * char_flags,
        shape // 16 + 8 * char_flags,
        4 * keyword_id + np.int16(2) * adjoins_previous + adjoins_next,
        2 * get_neighbour(shape, -1) + adjoins_previous,
        2 * get_neighbour(shape, 1) + adjoins_next,
        2 * get_neighbour(char_flags, -1) + adjoins_previous,
        2 * get_neighbour(char_flags, 1) + adjoins_next,
        value_shape // 16,
        value_shape % 16,
        2 * position_in_value + is_value_part,
        np.repeat(file_classes, tokens.counts),
        *(get_neighbour(keyword_id, offset) for offset in _CONTEXT_OFFSETS),
    ]
    features = np.empty((_NUM_TEMPLATES, len(tokens)), np.int16)
    for template_idx, (row, values) in enumerate(zip(features, templates, strict=True)):
        row[:] = values + template_idx * _VALUES_PER_TEMPLATE
    return features


def _compute_token_attributes(words: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each token's character flags, shape, keyword ID and whether it can be in a value."""
    data, offsets = from_binary(words, "u1")
    byte_flags = _BYTE_FLAGS.take(data)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    transitions = byte_flags ^ np.roll(byte_flags, 1)
    transitions[starts] = 0
    digit_changes, case_changes = (
        np.add.reduceat(transitions & flag != 0, starts) for flag in (_DIGIT, _UPPER)
    )
    is_double_capital = byte_flags & np.roll(byte_flags, 1) & _UPPER != 0
    is_double_capital[starts] = False
    char_flags = np.bitwise_or.reduceat(
        byte_flags | is_double_capital * np.uint8(_DOUBLE_CAPITAL), starts
    )
    shape = (
        16 * np.digitize(lengths, _LENGTH_BINS)
        + 4 * np.digitize(digit_changes, _DIGIT_CHANGE_BINS)
        + np.digitize(case_changes / lengths, _CASE_CHANGE_RATIO_BINS)
    )
    keyword_id = (
        pc.index_in(pc.ascii_lower(words), _KEYWORD_ARRAY).fill_null(-1).to_numpy() + 1
    )
    is_connector = pc.is_in(words, _CONNECTOR_CHARS).to_numpy(zero_copy_only=False)
    return char_flags, shape, keyword_id, is_connector | (char_flags != _NOT_HEX)
