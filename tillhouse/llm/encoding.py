"""Tokenize full texts using a vocabulary file from the `tokenizers` library."""

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Limits on each worker's cache of token ids: number of words, and bytes per word.
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 24

_CHUNK_BYTES = 2**20
_WORDS_PER_CALL = 1000


def read_vocabulary(path: str | None = None) -> str:
    """Read a tokenizer definition to send to the executors, by default from `TOKENIZER_DIR`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return file.read_text(encoding="utf-8")


class Encoder:
    """Produces the same ids as `Tokenizer.encode` without special tokens, truncation or padding.

    A byte-level BPE token never spans a word and the whitespace after it. With such a vocabulary,
    texts are encoded word by word and each distinct word is tokenized only once.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_token_id = max(self._tokenizer.get_vocab().values())
        self.id_type = np.dtype(np.uint16 if max_token_id < 2**16 else np.uint32)
        self._by_word = self._keeps_words_apart()
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each full text in a binary array, which must not contain nulls."""
        sizes = pc.binary_length(texts).to_numpy()
        chunk_starts = np.flatnonzero(
            np.diff(np.cumsum(sizes) // _CHUNK_BYTES, prepend=-1)
        )
        for start, stop in zip(chunk_starts, [*chunk_starts[1:], len(texts)]):
            data = b"".join(texts[start:stop].to_pylist())
            yield from self._encode_joined(data, np.cumsum([0, *sizes[start:stop]]))

    def _encode_joined(self, data: bytes, text_bounds: np.ndarray) -> list[np.ndarray]:
        is_boundary = (
            _word_end_mask(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_bounds] = True
        bounds = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        raw_words = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        words = raw_words.dictionary_encode()
        ids_by_word = pa.array(self._packed_ids(words.dictionary), pa.large_binary())
        _, offsets, packed = ids_by_word.take(words.indices).buffers()
        ends = np.frombuffer(offsets, np.int64)[
            np.searchsorted(bounds, text_bounds[1:])
        ]
        return np.split(
            np.frombuffer(packed, self.id_type), ends // self.id_type.itemsize
        )[:-1]

    def _packed_ids(self, distinct_words: pa.Array) -> list[bytes]:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            texts = [words[i].decode(errors="replace") for i in indices]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            for i, encoding in zip(indices, encodings):
                packed[i] = array(self.id_type.char, encoding.ids).tobytes()
                if (
                    len(words[i]) <= MAX_CACHED_WORD_BYTES
                    and len(self._known) < MAX_CACHED_WORDS
                ):
                    self._known[words[i]] = packed[i]
        return packed

    def _keeps_words_apart(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.rstrip or re.search(r"\s", token.content)
                for token in added_tokens
            )
        )


@lru_cache(maxsize=1)
def encoder_for(vocabulary: str) -> Encoder:
    """Return this worker's encoder, reusing it and its word cache across tasks."""
    # Spark already runs one worker per core, so tokenizer threads would oversubscribe the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(vocabulary)


def _word_end_mask(data: bytes) -> np.ndarray:
    """Mark the offsets where a space or line feed follows a known non-whitespace character.

    Only visible ASCII characters and two-byte characters from U+00C0 onward qualify.
    """
    padded = np.frombuffer(b"\0\0" + data + b"\0", np.uint8)
    prev2 = padded[:-2]
    prev1 = padded[1:-1]
    current = padded[2:]
    after_word = ((prev1 > 0x20) & (prev1 < 0x7F)) | ((prev2 >= 0xC3) & (prev2 <= 0xDF))
    return after_word & ((current == 0x20) | (current == 0x0A))
