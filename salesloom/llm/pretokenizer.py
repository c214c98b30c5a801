r"""Vectorized pre-tokenizer that splits a chunk of texts into the words within which byte-level BPE applies merges.

Words are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
"""

from __future__ import annotations

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from salesloom.llm.arrays import RaggedArray, classify_characters, concat_ranges

SPACE, LETTER, NUMBER, OTHER, SPECIAL = range(5)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _classify_character(character: str) -> int:
    """Classify a character using the tokenizers library, since its Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return SPACE


def find_word_boundaries(texts: RaggedArray, special_spans: np.ndarray) -> np.ndarray:
    """Return the byte offset of each word's start, followed by the end offset of the last word.

    Each (start, end) pair in ``special_spans`` is treated as a single word.
    """
    data = texts.values
    char_classes = classify_characters(texts.values, _classify_character)
    char_classes[
        concat_ranges(special_spans[:, 0], special_spans[:, 1] - special_spans[:, 0])
    ] = SPECIAL
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[texts.bounds] = is_hard_boundary[special_spans.ravel()] = True
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word, and attach it to that word only if it is a plain space.
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == SPACE) & is_boundary[1:-1] & ~is_hard_boundary[1:-1]
    )
    is_boundary[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation_byte := data[last_whitespace] >> 6 == 0b10).any():
        last_whitespace -= is_continuation_byte
    is_boundary[last_whitespace] = True

    apostrophes = np.flatnonzero(data == ord("'"))
    apostrophes = apostrophes[
        is_boundary[apostrophes] & (char_classes[apostrophes] == OTHER)
    ]
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return np.flatnonzero(is_boundary)
