import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewtally.llm.arrays import range_hashes, sliding_extreme, window_hashes
from reviewtally.llm.texts import Texts, slices
from tests.llm.support import words_of

HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.text("aZ@[É \t\r\x0b\x08\x0e\x85", max_size=8), min_size=1, max_size=5)
)
def test_words_split_on_ascii_whitespace_and_text_boundaries(texts):
    words = Texts.of(pa.array(["skipped", *texts])[1:]).lowered().words()
    vocabulary, word_indices = words.distinct()
    decoded_words = [
        word.decode() for word in vocabulary.take(word_indices).to_pylist()
    ]
    assert [
        decoded_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == list(map(words_of, texts))


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.sampled_from([b"\x00", b"a", b"a" * 7, b"ab" * 9]), max_size=12).map(
        b"".join
    ),
    st.integers(1, 40),
)
def test_hashes_match_if_and_only_if_bytes_match(text, width):
    data = np.frombuffer(text, np.uint8)
    starts = np.arange(max(len(text) - width + 1, 0))
    windows = [text[start : start + width] for start in starts]
    for hashes in (
        window_hashes(data, width),
        range_hashes(data, starts, starts + width),
    ):
        assert len(hashes) == len(windows) and len(set(hashes)) == len(
            set(windows)
        ) == len(set(zip(hashes, windows)))
    assert sliding_extreme(np.minimum, data, width).tolist() == list(map(min, windows))


def test_slices_preserve_row_boundaries():
    batch = pa.record_batch({"text": ["aa", "", "b" * 9, "c", "d"]})
    assert [chunk["text"].to_pylist() for chunk in slices([batch, batch[:0]], 4)] == [
        ["aa", "", "b" * 9],
        ["c"],
        ["d"],
    ]
