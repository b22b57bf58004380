"""Split a batch of texts into dictionary-encoded words, without a Python object per word."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from funnelspark.llm.arrays import (
    count_pairs,
    lengths_to_offsets,
    offsets_to_row_ids,
    slice_by_size,
)

# Separator sets. All are ASCII, so splitting on them never breaks a multi-byte character.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NON_ALPHABETIC = bytes(code for code in range(128) if not chr(code).isalpha())

# Splitting allocates several arrays as long as the input, so large batches are processed in chunks.
_SPLIT_BATCH_BYTES = 2**18

# (concatenated word bytes, byte offsets of the words, word offsets of the texts)
WordBoundaries = tuple[bytes | np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text `i` is `vocabulary[ids[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def lengths(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word id and count of each distinct (text, word) pair."""
        return count_pairs(offsets_to_row_ids(self.offsets), self.ids)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word, stable across batches."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def find(self, words: pa.Array) -> np.ndarray:
        """Return the vocabulary index of each word, or -1 if it is missing."""
        return (
            pc.index_in(words.cast(pa.large_string()), self.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts on `separators` into non-empty words. Null texts have no words."""
    return encode_words(texts, lambda chunk: find_word_boundaries(chunk, separators))


def find_word_boundaries(texts: pa.Array, separators: bytes) -> WordBoundaries:
    """Locate the words delimited by `separators`, without dictionary-encoding them."""
    data, bounds = text_bytes(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(c not in separators for c in range(256))), bool
    )
    continues_word = np.zeros(len(raw) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1
    word_bytes = raw.translate(None, separators)
    return (
        word_bytes,
        lengths_to_offsets(ends - starts),
        np.searchsorted(starts, bounds),
    )


def encode_words(
    texts: pa.Array, split_fn: Callable[[pa.Array], WordBoundaries]
) -> Words:
    """Split a non-empty batch of texts with `split_fn` and dictionary-encode the words."""
    word_chunks, lengths = [], []
    for chunk in slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), _SPLIT_BATCH_BYTES
    ):
        word_bytes, word_offsets, text_offsets = split_fn(texts[chunk])
        word_chunks.append(
            strings_from_offsets(word_bytes, word_offsets).cast(pa.string())
        )
        lengths.append(np.diff(text_offsets))
    encoded = pa.chunked_array(word_chunks).dictionary_encode().combine_chunks()
    vocabulary = encoded.dictionary.cast(pa.large_string())
    return Words(
        vocabulary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(np.concatenate(lengths)),
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets. Nulls are treated as empty."""
    filled = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, filled.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def strings_from_offsets(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from the UTF-8 bytes between consecutive offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
