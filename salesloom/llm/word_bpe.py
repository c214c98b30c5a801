"""BPE tokenizers that lowercase text, drop whitespace and use an end-of-word suffix.

Most of a corpus consists of plain words of cased letters, which are encoded by the merge rounds in ``bpe``. All other
non-whitespace fragments fall back to the ``tokenizers`` library, which is about ten times slower. On both paths, each
distinct fragment in a chunk is encoded only once, and the token ids match the library's.
"""

from __future__ import annotations

import json
import os
import unicodedata
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from salesloom.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    classify_characters,
    from_binary,
    from_lists,
)
from salesloom.llm.bpe import ID_TYPE, ByteBpe, byte_alphabet

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# The supported normalizer and pre-tokenizer config, under which a run of letters becomes one lowercase word.
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

SPACE, LETTER, STOP, OTHER = range(4)
SPACES, STOPS = " \t\n\v\f\r", ".,;:!?"
# End of the Latin, Greek and Cyrillic blocks, whose letters are stable across recent Unicode versions.
END_OF_CYRILLIC = 0x530
# Added to the last byte of a word to form its end-of-word symbol.
WORD_END_OFFSET = 256


@dataclass(frozen=True)
class WordBpe(ByteBpe):
    """A ``ByteBpe`` over 512 symbols: a mid-word and an end-of-word form of each byte. Word ends decode as spaces."""

    library: Tokenizer

    def encode(self, texts: pa.Array) -> RaggedArray:
        data = from_binary(texts)
        char_classes = classify_characters(data.values, _classify_character)
        before = char_classes[:-1]
        after = char_classes[1:]
        is_boundary = np.ones(len(char_classes) + 1, bool)
        is_boundary[1:-1] = ((before == SPACE) != (after == SPACE)) | (
            before == LETTER
        ) & (after == STOP)
        is_boundary[data.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        is_non_space = char_classes[boundaries[:-1]] != SPACE
        fragments = (
            RaggedArray(data.values, boundaries)
            .to_binary()
            .filter(is_non_space)
            .dictionary_encode()
        )
        ids = self._encode_distinct(fragments.dictionary.cast(pa.string())).take(
            fragments.indices.to_numpy()
        )
        return RaggedArray(
            ids.values,
            ids.bounds[np.searchsorted(boundaries[:-1][is_non_space], data.bounds)],
        )

    def _encode_distinct(self, fragments: pa.Array) -> RaggedArray:
        data = from_binary(fragments)
        is_word = (
            data.sums(classify_characters(data.values, _classify_character) != LETTER)
            == 0
        )
        words = from_binary(pc.utf8_lower(fragments.filter(is_word)))
        symbols = words.values.astype(np.int16)
        symbols[words.bounds[1:] - 1] += WORD_END_OFFSET
        word_ids = self._spell(RaggedArray(symbols, words.bounds))
        encodings = self.library.encode_batch_fast(
            fragments.filter(~is_word).to_pylist(), add_special_tokens=False
        )
        fallback_ids = from_lists(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
        )
        all_ids = RaggedArray(
            np.concatenate([word_ids.values, fallback_ids.values]).astype(ID_TYPE),
            sizes_to_bounds(np.concatenate([word_ids.sizes, fallback_ids.sizes])),
        )
        return all_ids.take(
            np.where(
                is_word, np.cumsum(is_word), len(word_ids.sizes) + np.cumsum(~is_word)
            )
            - 1
        )


def _classify_character(character: str) -> int:
    if character in SPACES:
        return SPACE
    is_cased = ord(character) < END_OF_CYRILLIC and unicodedata.category(character) in (
        "Lu",
        "Ll",
    )
    if is_cased and len(character.lower()) == 1:
        return LETTER
    return STOP if character in STOPS else OTHER


def load_word_tokenizer(path: str | None = None) -> WordBpe:
    """Load an end-of-word BPE tokenizer from a ``tokenizers`` JSON file, by default the one in ``$TOKENIZER_DIR``.

    Special token strings are encoded as their token ids. Truncation, padding and post-processing are not applied.
    Raises ``ValueError`` if the file uses unsupported normalization or pre-tokenization.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_supported(spec):
        raise ValueError(f"{path} is not a lower-case BPE tokenizer with word ends")

    vocab = spec["model"]["vocab"]
    suffix = spec["model"]["end_of_word_suffix"]
    byte_map = byte_alphabet()
    symbol_map = byte_map | {
        char + suffix: byte + WORD_END_OFFSET for char, byte in byte_map.items()
    }
    tokens = {
        n: bytes(map(byte_map.get, t.removesuffix(suffix))) + b" " * t.endswith(suffix)
        for t, n in vocab.items()
    }
    tokens |= {token["id"]: token["content"].encode() for token in spec["added_tokens"]}
    vocab_size = max(tokens) + 1
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    ]
    keys = np.array(
        [
            *(vocab[left] * vocab_size + vocab[right] for left, right in merges),
            vocab_size * vocab_size,
        ]
    )
    can_join = np.zeros((2 * WORD_END_OFFSET, 2 * WORD_END_OFFSET), bool)
    for left, right in merges:
        can_join[byte_map[left[-1]], symbol_map.get(right, byte_map[right[0]])] = True
    return WordBpe(
        tokens=pa.array([tokens.get(n, b"") for n in range(vocab_size)], pa.binary()),
        byte_ids=np.array(
            [vocab[symbol] for symbol in sorted(symbol_map, key=symbol_map.get)],
            np.int32,
        ),
        pair_keys=np.sort(keys),
        pair_ranks=np.argsort(keys).astype(np.int32),
        merged_ids=np.array([vocab[left + right] for left, right in merges], np.int32),
        can_join=can_join,
        special_ids={},
        library=Tokenizer.from_str(
            json.dumps(spec | {"truncation": None, "padding": None})
        ),
    )


def _is_supported(spec: dict) -> bool:
    model = spec["model"]
    return (
        model.get("type") == "BPE"
        and bool(model.get("end_of_word_suffix"))
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and (spec.get("normalizer") or {}).get("normalizers") == NORMALIZERS
        and (spec.get("pre_tokenizer") or {}).get("pretokenizers") == PRE_TOKENIZERS
        # Added tokens must reach the fallback tokenizer without being split.
        and all(
            set(map(_classify_character, token["content"])) - {LETTER} == {OTHER}
            for token in spec["added_tokens"]
        )
    )
