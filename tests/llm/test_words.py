import pyarrow as pa
import pytest

from salesloom.llm.words import normal_words, words_and_punctuation


@pytest.mark.parametrize(
    ("split", "text", "words"),
    [
        (normal_words, "", []),
        (
            normal_words,
            "Où—est\xa0la “GARE”?→2×3",
            ["où", "est", "la", "gare", "2", "3"],
        ),
        (
            normal_words,
            "GPU很快，ですか？🍎𠮷𠮷",
            ["gpu", "很", "快", "で", "す", "か", "𠮷", "𠮷"],
        ),
        (normal_words, "नमस्ते दुनिया। 한국어", ["नमस्ते", "दुनिया", "한국어"]),
        (
            words_and_punctuation,
            "BUY!!　«now»★★好好",
            ["BUY", "!!", "«", "now", "»★★", "好", "好"],
        ),
    ],
)
def test_splits_text_into_words(split, text, words):
    per_word = split(pa.array(words, pa.string()))
    batch = split(pa.array([text, "", text]))
    assert batch.sizes.tolist() == [len(words), 0, len(words)]
    assert batch.values.tolist() == per_word.values.tolist() * 2
    assert len(set(per_word.values)) == len(set(words))
