"""Vectorized byte-level BPE encoding and decoding.

Each task splits a chunk of texts into words, deduplicates them and stores their bytes in one flat array. Each merge
round looks up pair ranks by binary search over the sorted pair keys and merges the lowest-ranked pair of every word.
No shuffle is needed, and the lookup tables sent to each task scale with the vocabulary rather than the corpus.

Token ids are packed into one binary value of little-endian unsigned 32-bit integers, the layout trainers memory-map.

All operators return one row per input row, including duplicates and null ids, and read only the two columns they name.
Null text is treated as empty and produces no tokens. Long texts are never truncated.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    from_binary,
    map_column,
    map_texts,
)
from salesloom.llm.pretokenizer import find_word_boundaries

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
NO_MERGE = np.iinfo(np.int32).max
# Each distinct word is encoded once per chunk, so larger chunks benefit more from deduplication.
CHUNK_BYTES = 3 << 20


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer with its vocabulary and merges stored as arrays.

    Token pairs are keyed by ``left * len(tokens) + right``. ``can_join[a, b]`` is true if any merge joins a token
    ending in byte ``a`` to one starting with byte ``b``.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    can_join: np.ndarray
    special_ids: dict[bytes, int]

    def encode(self, texts: pa.Array) -> RaggedArray:
        data = from_binary(texts)
        specials = self._find_specials(data)
        word_bounds = find_word_boundaries(data, specials[:, :2])
        words = RaggedArray(data.values, word_bounds).to_binary().dictionary_encode()
        word_tokens = self._spell(from_binary(words.dictionary))
        # Each special token occurrence gets its own dictionary entry, appended after the distinct words.
        dict_indices = words.indices.to_numpy().copy()
        dict_indices[np.searchsorted(word_bounds, specials[:, 0])] = len(
            words.dictionary
        ) + np.arange(len(specials))
        ids = RaggedArray(
            np.concatenate([word_tokens.values, specials[:, 2]]).astype(ID_TYPE),
            sizes_to_bounds(
                np.concatenate([word_tokens.sizes, np.ones(len(specials), int)])
            ),
        ).take(dict_indices)
        return RaggedArray(
            ids.values, ids.bounds[np.searchsorted(word_bounds, data.bounds)]
        )

    def decode(self, ids: RaggedArray) -> list[str]:
        in_vocab = ids.values < len(self.tokens)
        token_bytes = from_binary(self.tokens.take(ids.values[in_vocab]))
        texts = RaggedArray(
            token_bytes.values, token_bytes.bounds[sizes_to_bounds(ids.sums(in_vocab))]
        ).to_binary()
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _find_specials(self, texts: RaggedArray) -> np.ndarray:
        """Return the start, end and id of each special token, using leftmost-longest matching."""
        data, matches = texts.values.tobytes(), []
        if present_tokens := sorted(
            (token for token in self.special_ids if token in data),
            key=len,
            reverse=True,
        ):
            pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
            for start, end in zip(texts.bounds[:-1], texts.bounds[1:], strict=True):
                matches += [
                    (*match.span(), self.special_ids[match[0]])
                    for match in pattern.finditer(data, start, end)
                ]
        return np.array(matches, np.int64).reshape(-1, 3)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * len(self.tokens) + right
        idx = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[idx] == keys, self.pair_ranks[idx], NO_MERGE)

    def _spell(self, words: RaggedArray) -> RaggedArray:
        """Encode non-empty words as token ids.

        Each distinct merge in a word costs one round, so words are first split between bytes that no merge can join.
        """
        is_boundary = np.ones(len(words.values) + 1, bool)
        is_boundary[1:-1] = ~self.can_join[words.values[:-1], words.values[1:]]
        is_boundary[words.bounds] = True
        segment_bounds = np.flatnonzero(is_boundary)
        segment_tokens = self._merge(RaggedArray(words.values, segment_bounds))
        return RaggedArray(
            segment_tokens.values,
            segment_tokens.bounds[np.searchsorted(segment_bounds, words.bounds)],
        )

    def _merge(self, words: RaggedArray) -> RaggedArray:
        """Apply BPE merges to non-empty words and return their token ids. Fully merged words skip later rounds."""
        symbols = self.byte_ids[words.values]
        word_idx = words.owners.astype(np.int32)
        ranks = np.full(len(symbols), NO_MERGE, np.int32)
        changed = np.ones(len(symbols), bool)
        done_symbols = [symbols[:0]]
        done_word_idx = [word_idx[:0]]
        while len(symbols):
            has_next = word_idx[:-1] == word_idx[1:]
            stale_idx = np.flatnonzero((changed[:-1] | changed[1:]) & has_next)
            ranks[stale_idx] = self._rank(symbols[stale_idx], symbols[stale_idx + 1])
            starts = np.concatenate([[0], np.flatnonzero(~has_next) + 1])
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(symbols))
            )
            is_active = min_ranks != NO_MERGE
            done_symbols.append(symbols[~is_active])
            done_word_idx.append(word_idx[~is_active])

            merge_idx = _drop_overlapping_merges(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            symbols[merge_idx] = self.merged_ids[ranks[merge_idx]]
            ranks[merge_idx] = NO_MERGE
            changed[:] = False
            changed[merge_idx] = True
            is_active[merge_idx + 1] = False
            keep_idx = np.flatnonzero(is_active)
            symbols = symbols[keep_idx]
            word_idx = word_idx[keep_idx]
            ranks = ranks[keep_idx]
            changed = changed[keep_idx]
        word_idx = np.concatenate(done_word_idx)
        token_ids = np.concatenate(done_symbols)[np.argsort(word_idx, kind="stable")]
        return RaggedArray(token_ids, sizes_to_bounds(np.bincount(word_idx)))


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so that ``aaa`` merges only its first two symbols."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    return positions[
        (positions - np.maximum.accumulate(positions * is_run_start)) % 2 == 0
    ]


def load_tokenizer(path: str | None = None, special_tokens: bool = True) -> ByteBpe:
    """Load a byte-level BPE tokenizer from a ``tokenizers`` JSON file, by default the one in ``$TOKENIZER_DIR``.

    Special tokens are encoded as their ids, or as ordinary text if ``special_tokens`` is false. Truncation, padding and
    post-processing are not applied. Any other setting that would change the token ids raises ``ValueError``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if unsupported := list(_find_unsupported_settings(config)):
        raise ValueError(
            f"{path} is not a plain byte-level BPE tokenizer: {', '.join(unsupported)}"
        )

    vocab = config["model"]["vocab"]
    char_to_byte = byte_alphabet()
    added_tokens = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    tokens = {
        i: bytes(map(char_to_byte.get, token))
        for token, i in vocab.items()
        if i not in added_tokens
    } | added_tokens
    vocab_size = max(tokens) + 1
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    # Append a sentinel larger than every pair key to keep binary search results in bounds.
    keys = np.array(
        [
            *(vocab[left] * vocab_size + vocab[right] for left, right in merges),
            vocab_size * vocab_size,
        ]
    )
    sort_order = np.argsort(keys).astype(np.int32)
    can_join = np.zeros((256, 256), bool)
    for left, right in merges:
        can_join[char_to_byte[left[-1]], char_to_byte[right[0]]] = True
    return ByteBpe(
        tokens=pa.array([tokens.get(i, b"") for i in range(vocab_size)], pa.binary()),
        byte_ids=np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        ),
        pair_keys=keys[sort_order],
        pair_ranks=sort_order,
        merged_ids=np.array([vocab[left + right] for left, right in merges], np.int32),
        can_join=can_join,
        special_ids=(
            {token: i for i, token in added_tokens.items()} if special_tokens else {}
        ),
    )


def _find_unsupported_settings(config: dict) -> Iterable[str]:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if model.get("type") != "BPE":
        yield "model"
    if config.get("normalizer"):
        yield "normalizer"
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
    ):
        yield "pre_tokenizer"
    yield from filter(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    for token in config["added_tokens"]:
        if (
            not token["special"]
            or token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
        ):
            yield f"added token {token['id']}"


def byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used in vocabulary files.

    Visible Latin-1 characters represent their own byte value; other bytes use code points starting at U+0100.
    """
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


def encode_documents(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Tokenize ``text`` and return ``doc_id``, ``n_tokens`` and packed ``token_ids``."""

    def encode(texts: pa.Array) -> list:
        ids = tokenizer.encode(texts)
        return [ids.sizes, ids.to_binary()]

    return map_texts(docs, encode, "n_tokens long, token_ids binary", CHUNK_BYTES)


def decode_documents(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode packed ``token_ids``, including special tokens, and return ``doc_id`` and ``text``.

    Null decodes to an empty string, unknown ids are skipped, and incomplete UTF-8 sequences become U+FFFD.
    """

    def decode(packed_ids: pa.Array) -> list:
        data = from_binary(packed_ids)
        if (data.bounds % ID_TYPE.itemsize).any():
            raise ValueError("token_ids must hold whole 32-bit integers")
        return [
            tokenizer.decode(
                RaggedArray(data.values.view(ID_TYPE), data.bounds // ID_TYPE.itemsize)
            )
        ]

    packed_df = encoded_df.select(
        "doc_id", F.coalesce("token_ids", F.lit(b"")).alias("token_ids")
    )
    return map_column(packed_df, "token_ids", decode, "text string")


def encode_and_decode(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return the ``encode_documents`` columns, the ``decoded`` text, and whether the round trip was ``lossless``."""

    def round_trip(texts: pa.Array) -> list:
        ids = tokenizer.encode(texts)
        decoded = tokenizer.decode(ids)
        return [
            ids.sizes,
            ids.to_binary(),
            decoded,
            list(map(str.__eq__, decoded, texts.to_pylist())),
        ]

    return map_texts(
        docs,
        round_trip,
        "n_tokens long, token_ids binary, decoded string, lossless boolean",
        CHUNK_BYTES,
    )


def encoded_lengths(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` without transferring token ids out of the task."""
    return map_texts(
        docs,
        lambda texts: [tokenizer.encode(texts).sizes],
        "n_tokens long",
        CHUNK_BYTES,
    )
