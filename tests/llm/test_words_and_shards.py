"""Tests for the array utilities shared by the operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import reference_tokenize
from tripmill.llm import documents
from tripmill.llm.arrays import distinct, lengths_to_offsets, stable_argsort
from tripmill.llm.shards import pack, unpack
from tripmill.llm.words import hash_words, tokenize_words

hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "A", "é", "\0", " ", "\n", "\x1f", "b" * 7, "c" * 50])
        ).map("".join)
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hash_words(pa.array(["skipped", *texts])[1:])
    words = [word for text in texts for word in reference_tokenize(text)]
    assert np.diff(offsets).tolist() == [
        len(reference_tokenize(text)) for text in texts
    ]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@hypothesis_settings
@given(st.lists(st.integers(0, 5) | st.integers(0, 2**64 - 1)))
def test_argsort_and_distinct_match_numpy(numbers):
    values = np.array(numbers, np.uint64)
    assert stable_argsort(values).tolist() == np.argsort(values, kind="stable").tolist()
    np.testing.assert_equal(distinct(values), np.unique(values, return_inverse=True))


def test_tokenizer_keeps_combining_marks_and_inner_joiners():
    texts = ["Héllo, HÉLLO 42 w*rld* *", "", "́ नमस्ते 😀x"]
    words = tokenize_words(texts, joiners="*")
    assert words.offsets.tolist() == [0, 3, 3, 5]
    assert [words.vocabulary.word(entry) for entry in words.entries] == [
        "héllo",
        "héllo",
        "w*rld",
        "नमस्ते",
        "x",
    ]
    assert list(zip(words.starts, words.ends)) == [
        (0, 5),
        (7, 12),
        (16, 21),
        (2, 8),
        (10, 11),
    ]
    assert len(words.vocabulary) == 4


@hypothesis_settings
@given(
    st.lists(st.lists(st.tuples(*[st.integers(0, 2**56 - 1)] * 2)).map(sorted)),
    st.booleans(),
)
def test_pack_unpack_round_trip(cells, ascending):
    rows = np.array([row for cell in cells for row in cell], np.uint64).reshape(-1, 2)
    offsets = lengths_to_offsets(np.array(list(map(len, cells)), int))
    unpacked_rows, unpacked_offsets = unpack(
        pack(rows, offsets, ascending), 2, ascending
    )
    assert (
        unpacked_rows.tolist() == rows.tolist()
        and unpacked_offsets.tolist() == offsets.tolist()
    )


def test_blocks_preserve_every_text_without_splitting(monkeypatch):
    monkeypatch.setattr(documents, "BLOCK_BYTES", 10)
    texts = ["", "abc", "x" * 100, "", "defgh", "ijklm", "nopqr", ""]
    batches = [
        pa.record_batch({"text": pa.array(batch_texts, pa.string())})
        for batch_texts in (texts, [], ["", ""])
    ]
    blocks = [
        block["text"].to_pylist() for block in documents.iter_text_blocks(batches)
    ]
    assert [text for block in blocks for text in block] == [*texts, "", ""]
    assert len(blocks) > 2 and all(blocks)
