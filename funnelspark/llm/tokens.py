"""Encode batches of texts as token ids using the `tokenizers` library."""

import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from funnelspark.llm.arrays import lengths_to_offsets, slice_by_size
from funnelspark.llm.words import (
    WordBoundaries,
    Words,
    encode_words,
    strings_from_offsets,
    text_bytes,
)

_SPACE = ord(" ")
# Lookup table of the bytes that can end a UTF-8 whitespace character.
_MAY_END_WHITE_SPACE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_MAY_START_WORD = (_IS_PUNCTUATION | (np.arange(256) == _SPACE)).tobytes()
_WORDS_PER_CALL = 64
_BYTES_PER_CALL = 2**16
_CACHE_BYTES = 32 * 2**20


class BatchTokenizer:
    """Produces the same ids as `Tokenizer.encode` without adding special tokens.

    Special-token strings in the input are treated as ordinary text. A plain byte-level tokenizer
    never merges a space with a preceding non-whitespace character, or punctuation with a letter.
    For such tokenizers, texts are split at these boundaries and each distinct word is encoded only
    once, which is several times faster. The first words seen, which include the frequent ones, are
    cached across batches.
    """

    def __init__(self, definition: str):
        """Load the tokenizer from `definition`, the contents of its JSON file."""
        # Avoid oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))
        tokenizer = self._tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._token_bytes = None
        if (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        ):
            vocabulary = tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Nulls are treated as empty."""
        if self._token_bytes is None:
            return self._encode_each(texts.fill_null(""))
        words = encode_words(texts, _pretokenize)
        encoded = self._encode_vocabulary(words).take(words.ids)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[words.offsets]

    def _encode_vocabulary(self, words: Words) -> pa.LargeListArray:
        cached_word_ids = words.find(self._known_words)
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[cached_word_ids[cached_word_ids >= 0]] = np.flatnonzero(
            cached_word_ids >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known_words) + np.arange(
            len(cache_misses)
        )
        new_words = words.vocabulary.take(cache_misses)
        ids, offsets = self._encode_words(new_words)
        all_words = pa.concat_arrays([self._known_words, new_words])
        all_ids = pa.concat_arrays(
            [self._known_ids, pa.LargeListArray.from_arrays(offsets, ids)]
        )
        if all_words.nbytes + all_ids.nbytes <= _CACHE_BYTES:
            self._known_words, self._known_ids = all_words, all_ids
        return all_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in concatenated chunks and recover word offsets from token byte lengths."""
        data, bounds = text_bytes(words)
        is_chunk_start = ~_is_token_boundary(data, bounds[:-1])
        is_chunk_start[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_each(
            strings_from_offsets(data, bounds[np.append(is_chunk_start, True)])
        )
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, np.uint32)], []
        for chunk in slice_by_size(np.diff(text_bytes(texts)[1]), _BYTES_PER_CALL):
            strings = texts[chunk].to_pylist()
            encoded = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encoded]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            lengths.extend(map(len, id_lists))
        return np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))


def _pretokenize(texts: pa.Array) -> WordBoundaries:
    data, bounds = text_bytes(texts)
    candidates = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(_MAY_START_WORD), bool)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = _is_token_boundary(data, candidates)
    is_boundary[bounds] = True
    word_offsets = np.flatnonzero(is_boundary)
    return data, word_offsets, np.searchsorted(word_offsets, bounds)


def _is_token_boundary(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Flag positions where the current and previous byte alone guarantee a token boundary."""
    current = data[positions]
    previous = data[positions - 1]
    is_first_space = (current == _SPACE) & ~_MAY_END_WHITE_SPACE[previous]
    return is_first_space | (_IS_PUNCTUATION[current] & _IS_LETTER[previous])
