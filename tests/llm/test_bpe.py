import hashlib
import os
import string
import struct
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesloom.llm import queries
from salesloom.llm.bpe import (
    decode_documents,
    encode_and_decode,
    encode_documents,
    load_tokenizer,
)
from tests.llm.corpus import (
    make_documents,
    random_text,
    make_df,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_by_key

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "　",
    "\x1c",
    "\x85",
    "\0",
    "'",
    "'s",
    "'S",
    "'re",
    "'ll",
    "l",
    "e",
    "a",
]
FRAGMENTS += ["aa", "the", "1", "²", "é", "中", "😀", "!", "<|", "<|endoftext|>"]
tricky_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=16
).map("".join)


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(tricky_texts, min_size=1, max_size=8))
def test_token_ids_match_tokenizers_library(tokenizer, library_tokenizer, texts):
    ids = tokenizer.encode(pa.array(texts))
    expected = library_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [ids.row(i).tolist() for i in range(len(texts))] == [
        encoding.ids for encoding in expected
    ]
    assert tokenizer.decode(ids) == texts


@pytest.mark.parametrize(
    "alphabet", [string.ascii_letters, "ACGT", "中文字的是ぁあいéß", string.punctuation]
)
def test_long_word_token_ids_match_tokenizers_library(
    tokenizer, library_tokenizer, alphabet
):
    word = "".join(Random(0).choices(alphabet, k=100_000))
    expected = library_tokenizer.encode(word, add_special_tokens=False).ids
    assert tokenizer.encode(pa.array([word])).values.tolist() == expected


def test_round_trip_handles_edge_case_and_long_rows(tokenizer, library_tokenizer):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "a" * 200_001,
        random_text(Random(0), 500_000),
        "no id",
    ]
    ids = [0, 1, 2, 2, 3, 4, None]
    docs_df = with_conflicting_columns(make_documents(texts, ids))
    expected = [
        library_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    encoded_df = encode_documents(docs_df, tokenizer)
    assert collect_multiset(encoded_df) == Counter(
        zip(ids, map(len, expected), map(packed, expected), strict=True)
    )
    assert collect_multiset(decode_documents(encoded_df, tokenizer)) == Counter(
        zip(ids, [text or "" for text in texts], strict=True)
    )
    assert encode_and_decode(docs_df.limit(0), tokenizer).isEmpty()


def test_decode_handles_null_unknown_and_truncated_token_ids(
    tokenizer, library_tokenizer
):
    partial_char_ids = library_tokenizer.encode("😀").ids[:1]
    rows = [(0, None), (1, packed([64, 99_999, 65])), (2, packed(partial_char_ids))]
    decoded_df = decode_documents(
        make_df(rows, "doc_id long, token_ids binary"), tokenizer
    )
    assert collect_by_key(decoded_df, "doc_id", "text") == {0: "", 1: "ab", 2: "�"}


def test_special_tokens_can_be_encoded_as_plain_text(tokenizer):
    text = pa.array(["<|endoftext|>"])
    assert tokenizer.encode(text).values.tolist() == [50256]
    assert len(load_tokenizer(special_tokens=False).encode(text).values) > 1


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="end_of_word_suffix"):
        load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_sample_corpus_digests_match_tokenizers_library(
    spark, data_root, library_tokenizer
):
    data_dir = str(data_root / "sf0.01")
    expected = Counter()
    for doc_id, text in (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        decoded = library_tokenizer.decode(ids, skip_special_tokens=False).encode()
        expected[
            doc_id,
            len(ids),
            hashlib.sha256(packed(ids)).hexdigest(),
            hashlib.sha256(decoded).hexdigest(),
        ] += 1
    assert collect_multiset(queries.bpe_round_trip(spark, data_dir)) == expected
