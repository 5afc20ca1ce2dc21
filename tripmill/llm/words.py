"""Vectorized word tokenization for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tripmill.llm.arrays import (
    HASH_BITS,
    make_byte_reader,
    get_bytes_and_offsets,
    apply_in_chunks,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Words longer than this many bytes are hashed individually, which is faster because they are rare.
_LONG_WORD_THRESHOLD = 96


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return the word hashes and each text's offsets into them."""
    normalized = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    data, text_offsets = get_bytes_and_offsets(normalized)
    starts, ends = _find_true_runs((data != 0x20) & (data - 0x09 > 0x0D - 0x09))
    return _hash_runs(data, starts, ends - starts), np.searchsorted(
        starts, text_offsets
    )


@dataclass(frozen=True)
class Vocabulary:
    """Distinct lowercase words and their hashes. `letters` holds their code points, delimited by `offsets`."""

    letters: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.hashes)

    def word(self, vocab_id: int) -> str:
        return (
            self.letters[self.offsets[vocab_id] : self.offsets[vocab_id + 1]]
            .tobytes()
            .decode("utf-32-le")
        )


@dataclass(frozen=True)
class TokenizedTexts:
    """The word tokens of a batch of texts, with `offsets` delimiting the tokens of each text.

    `starts` and `ends` are code point positions within each text, and `entries` are indices into `vocabulary`.
    """

    starts: np.ndarray
    ends: np.ndarray
    entries: np.ndarray
    offsets: np.ndarray
    vocabulary: Vocabulary


def tokenize_words(texts: list[str], joiners: str = "") -> TokenizedTexts:
    """Split texts into words made of Unicode letters and their combining marks.

    A character in `joiners` is part of a word when it appears between two letters.
    """
    code_points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
    charset = np.union1d(np.arange(256), code_points[code_points > 255])

    def map_code_points(values: np.ndarray) -> np.ndarray:
        lookup = np.zeros(charset[-1] + 1, np.min_scalar_type(values.max()))
        lookup[charset] = values
        return apply_in_chunks(lookup.take, code_points)

    letter, mark, joiner = 1, 2, 3
    characters = list(map(chr, charset))
    class_by_category = {"L": letter, "M": mark}
    char_classes = [
        (
            joiner
            if char in joiners
            else class_by_category.get(unicodedata.category(char)[0], 0)
        )
        for char in characters
    ]
    char_classes = map_code_points(np.array(char_classes, int))
    in_word = char_classes == letter
    mark_starts, mark_ends = _find_true_runs(char_classes == mark)
    follows_letter = in_word[mark_starts - 1]
    in_word[
        concat_ranges(
            mark_starts[follows_letter], (mark_ends - mark_starts)[follows_letter]
        )
    ] = True
    in_word[1:-1] |= (char_classes[1:-1] == joiner) & in_word[:-2] & in_word[2:]
    starts, ends = _find_true_runs(in_word)

    # Deduplicate words in a batch-local alphabet first, since it usually needs only one byte per letter.
    alphabet, char_ids = np.unique(
        np.array([ord(char.lower()[0]) for char in characters], "<u4"),
        return_inverse=True,
    )
    encoded_chars = map_code_points(char_ids)
    encoded_words = pa.array(
        _hash_runs(encoded_chars, starts, ends - starts)
    ).dictionary_encode()
    vocab_ids = encoded_words.indices.to_numpy()
    representatives = np.zeros(len(encoded_words.dictionary), np.int64)
    representatives[vocab_ids] = np.arange(len(vocab_ids))
    lengths = ends[representatives] - starts[representatives]
    letters = alphabet.take(
        encoded_chars.take(concat_ranges(starts[representatives], lengths))
    )
    vocab_offsets = lengths_to_offsets(lengths)
    vocabulary = Vocabulary(
        letters, vocab_offsets, _hash_runs(letters, vocab_offsets[:-1], lengths)
    )

    text_offsets = lengths_to_offsets(
        np.array([len(text) + 1 for text in texts], np.int64)
    )
    offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1], np.diff(offsets))
    return TokenizedTexts(
        starts - text_starts, ends - text_starts, vocab_ids, offsets, vocabulary
    )


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each run of True values. `mask` must end with False."""
    edges = np.flatnonzero(np.diff(mask, prepend=False))
    return edges[::2].copy(), edges[1::2].copy()


def _hash_runs(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash runs of `values`, consuming eight bytes of every unfinished run per iteration."""
    data = values.view(np.uint8)
    read_bytes = make_byte_reader(data)

    def hash_chunk(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        starts = starts * values.itemsize
        lengths = lengths * values.itemsize
        hashes = mix64(
            lengths.view(np.uint64) * 0x9E3779B97F4A7C15 ^ read_bytes(starts, lengths)
        )
        pending = np.flatnonzero((lengths > 8) & (lengths <= _LONG_WORD_THRESHOLD))
        consumed = 8
        while len(pending):
            remaining = lengths[pending] - consumed
            hashes[pending] = mix64(
                hashes[pending] ^ read_bytes(starts[pending] + consumed, remaining)
            )
            pending = pending[remaining > 8]
            consumed = consumed + 8
        for run in np.flatnonzero(lengths > _LONG_WORD_THRESHOLD):
            hashes[run] = xxhash.xxh3_64_intdigest(
                data[starts[run] : starts[run] + lengths[run]]
            )
        return hashes >> 64 - HASH_BITS

    return apply_in_chunks(hash_chunk, starts, lengths)
