import math
import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, combinations, permutations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salesloom.llm import bpe, queries, word_bpe
from salesloom.llm.bins import Bin, best_fit_decreasing, improve_packing
from salesloom.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tests.llm.corpus import (
    make_documents,
    random_text,
    make_df,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_by_key

COMPOSING = "\N{COMBINING ACUTE ACCENT}\N{HANGUL CHOSEONG KIYEOK}\N{HANGUL JUNGSEONG A}"
FRAGMENTS = [*"aZéßİΣς.,!'$19中😀", *" \n\t\xa0\x85\x1c\N{EM SPACE}", *COMPOSING]
FRAGMENTS += ["'s", "'LL", "the", "<|endoftext|>", "<|EndOfText|>"]


@pytest.fixture(scope="module")
def word_tokenizer():
    return word_bpe.load_word_tokenizer()


@cache
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.DEFAULT_TOKENIZER)
    )


def library_ids(text):
    return library().encode(text or "", add_special_tokens=False).ids


def expected_pieces(doc_id, text, capacity):
    ids = [*library_ids(text), 1]
    for start in range(0, len(ids), capacity):
        piece = np.array(ids[start : start + capacity], "<u4")
        yield doc_id, start // capacity, start, len(piece), piece.tobytes()


def count_sequences(packed_df, capacity):
    """Count the packed sequences, asserting that each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in packed_df.select(
        "sequence_id", "offset", "length"
    ).collect():
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


def optimal_bin_count(lengths, capacity):
    """Return the minimum bin count by running next-fit on every permutation, since at least one is optimal."""

    def count_next_fit_bins(ordered_lengths):
        bins, remaining = 0, 0
        for length in ordered_lengths:
            bins, remaining = (
                (bins, remaining - length)
                if length <= remaining
                else (bins + 1, capacity - length)
            )
        return bins

    return min(map(count_next_fit_bins, permutations(lengths)))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_tokenizers_library(word_tokenizer, texts):
    assert word_tokenizer.encode(pa.array(texts)).to_lists().to_pylist() == list(
        map(library_ids, texts)
    )


def test_fast_path_characters_match_tokenizers_library(word_tokenizer):
    texts = [
        f"{chr(code)} a{chr(code)}. {chr(code)}{chr(code)}s" for code in range(0x600)
    ]
    assert word_tokenizer.encode(pa.array(texts)).to_lists().to_pylist() == list(
        map(library_ids, texts)
    )


def test_decodes_end_of_word_as_space_and_rejects_unsupported_vocabulary(
    word_tokenizer,
):
    assert word_tokenizer.decode(word_tokenizer.encode(pa.array(["Größe,\n12"]))) == [
        "größe , 1 2 "
    ]
    with pytest.raises(ValueError, match="word ends"):
        word_bpe.load_word_tokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER)
        )


@settings(deadline=None)
@given(st.lists(st.integers(1, 60), max_size=40), st.booleans())
def test_local_search_preserves_lengths_and_reaches_local_optimum(
    lengths, from_best_fit
):
    initial_bins = (
        best_fit_decreasing(lengths, 60)
        if from_best_fit
        else [Bin(60, [length]) for length in lengths]
    )
    bins = [bin_.lengths for bin_ in improve_packing(initial_bins, 60)]
    assert sorted(sum(bins, [])) == sorted(lengths) and all(
        0 < sum(bin_lengths) <= 60 for bin_lengths in bins
    )
    for fuller, emptier in permutations(bins, 2):
        for n_out, n_in in [(0, 1), (1, 1), (2, 1), (1, 2)] * (
            sum(fuller) > sum(emptier)
        ):
            gains = [
                sum(b) - sum(a)
                for a in combinations(fuller, n_out)
                for b in combinations(emptier, n_in)
            ]
            assert not any(0 < gain <= 60 - sum(fuller) for gain in gains)


def test_small_pools_match_brute_force():
    rng = Random(0)
    pools = [[5, 4, 4, 3, 2, 2]] + [
        [rng.randint(2, 6) for _ in range(7)] for _ in range(60)
    ]
    assert len(best_fit_decreasing(pools[0], 10)) == 3
    assert [
        len(improve_packing(best_fit_decreasing(pool, 10), 10)) for pool in pools
    ] == [optimal_bin_count(p, 10) for p in pools]


@pytest.mark.parametrize("pool_pieces", [50_000, 300])
def test_local_search_removes_most_best_fit_waste_on_triplets(pool_pieces):
    rng, lengths = Random(1), []
    for _ in range(1000):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        lengths += [first, second, 1000 - first - second]
    packed_df = pack_pieces(make_df(zip(lengths), "length int"), 1000, pool_pieces)
    assert collect_multiset(packed_df, "length") == Counter(zip(lengths))
    assert (
        len(best_fit_decreasing(lengths, 1000))
        > 1130
        > 1030
        > count_sequences(packed_df, 1000)
    )


def test_repacks_underfilled_sequences_across_pools(as_if_large):
    packed_df = pack_pieces(
        make_df([(7, 10)] * 6000, "doc_id long, length long"), 100, pool_pieces=200
    )
    assert count_sequences(packed_df, 100) == 600


def test_handles_edge_case_rows(word_tokenizer):
    ids = [0, 1, 2, 2, None, 3, 4, 5]
    texts = [None, "", "same", "same", "no id", "a " * 63, "a " * 64]
    texts.append(random_text(Random(2), 100_000))
    pieces_df = tokenize_and_split(
        with_conflicting_columns(make_documents(texts, ids)), word_tokenizer, 1, 64
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr(
            "*", "'theirs' AS piece_no", "'theirs' AS pool", "'old' AS offset"
        ),
        64,
    )
    expected = [
        piece
        for doc in zip(ids, texts, strict=True)
        for piece in expected_pieces(*doc, 64)
    ]
    assert collect_multiset(packed_df, *pieces_df.columns) == Counter(expected)
    assert set(collect_multiset(packed_df, "piece_no", "pool")) == {
        ("theirs", "theirs")
    }
    assert count_sequences(packed_df, 64) == math.ceil(
        sum(piece[3] for piece in expected) / 64
    )
    assert assemble_sequences(
        pack_pieces(tokenize_and_split(make_documents([]), word_tokenizer, 1))
    ).isEmpty()
    partially_packed_df = pack_pieces(make_df(zip([None, 0, 3, 5]), "length long"), 4)
    assert collect_by_key(partially_packed_df, "length", "offset") == {
        None: None,
        0: None,
        3: 0,
        5: None,
    }


def test_assembled_sequences_decode_to_original_documents(tokenizer):
    texts = [random_text(Random(n), n) for n in range(30)]
    sequences_df = assemble_sequences(
        pack_pieces(
            tokenize_and_split(make_documents(texts), tokenizer, 50256, 256), 256
        )
    )
    decoded = bpe.decode_documents(
        sequences_df.withColumnRenamed("doc_ids", "doc_id"), tokenizer
    ).collect()
    actual = [
        pair
        for ids, text in decoded
        for pair in zip(ids, text.split("<|endoftext|>")[:-1], strict=True)
    ]
    assert sorted(actual) == list(enumerate(texts))


def test_sample_corpus_packs_into_minimum_sequence_count(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*piece, zlib.crc32(ids))
        for doc in docs
        for *piece, ids in expected_pieces(*doc, 4096)
    ]
    packed_df = queries.packed_sequences(spark, data_dir)
    assert collect_multiset(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == Counter(expected)
    assert count_sequences(packed_df, 4096) == math.ceil(
        sum(piece[3] for piece in expected) / 4096
    )
