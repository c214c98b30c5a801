"""Tokenize text in any script and hash the tokens.

A word token is a run of letters, digits and combining marks. Chinese and Japanese are written without spaces, so each
of their characters is a separate token.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesloom.llm.arrays import (
    RaggedArray,
    classify_characters,
    from_binary,
    hash_words,
)

SPACE, LETTER, PUNCTUATION, UNSPACED = range(4)
# Unicode name prefixes of Chinese and Japanese characters.
UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "HALFWIDTH KATAKANA")


def normal_words(texts: pa.Array) -> RaggedArray:
    """Return the word hashes of each text, ignoring case and punctuation."""
    lowercased = from_binary(pc.utf8_lower(texts))
    return _hash_runs(
        lowercased,
        classify_characters(
            lowercased.values, lambda character: _classify_character(character, SPACE)
        ),
    )


def words_and_punctuation(texts: pa.Array) -> RaggedArray:
    """Return case-sensitive hashes of the words and punctuation runs in each text."""
    text_bytes = from_binary(texts)
    return _hash_runs(
        text_bytes, classify_characters(text_bytes.values, _classify_character)
    )


def _classify_character(character: str, punctuation: int = PUNCTUATION) -> int:
    if unicodedata.category(character)[0] in "LMN":
        return (
            UNSPACED
            if unicodedata.name(character, "").startswith(UNSPACED_SCRIPTS)
            else LETTER
        )
    return SPACE if character.isspace() else punctuation


def _hash_runs(texts: RaggedArray, char_classes: np.ndarray) -> RaggedArray:
    """Hash each run of the same character class. Unspaced characters get alternating classes so each is one token."""
    unspaced_indices = np.flatnonzero(char_classes == UNSPACED)
    is_lead_byte = texts.values[unspaced_indices] >> 6 == 0b11
    char_classes[unspaced_indices] += np.logical_xor.accumulate(is_lead_byte)
    return hash_words(texts, char_classes)
