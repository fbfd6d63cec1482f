"""Per-task tokenizer with a cache, so that each distinct word is encoded only once.

A byte-level tokenizer pre-tokenizes text with a fixed regex, and no token spans the resulting
boundaries. Text can therefore be split wherever that regex is guaranteed to split, and the ids of
each piece looked up in the cache. Other tokenizer types receive whole texts.
"""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, decoders
from tokenizers.pre_tokenizers import ByteLevel

from lotline.llm.arrays import iter_slices

_CACHE_BYTES = 32 * 2**20
# The tokenizers library uses about 100 bytes of memory per token in a call.
_BYTES_PER_CALL = 2**13
_PUNCTUATION = b".,;:!?"
# The character that represents a space in the byte-level alphabet.
_SPACE = "Ġ"


def is_safe_to_split(config: dict) -> bool:
    """Return whether a tokenizer is plain byte-level BPE with no special token spanning a split."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    delimiters = set(" \n" + _PUNCTUATION.decode())
    decode = decoders.ByteLevel().decode
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported))
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(
            decode([token]).isspace() for token in model["vocab"] if _SPACE in token[1:]
        )
        and not any(
            delimiters & set(token["content"]) or token["lstrip"] or token["rstrip"]
            for token in config.get("added_tokens", [])
        )
    )


class WordEncoder:
    """Task-local tokenizer that caches the token ids of previously seen words."""

    def __init__(self, tokenizer_json: str, by_word: bool, plain_text: bool):
        # Each task has a single core, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_text
        self._without_pattern = Tokenizer(self._tokenizer.model)
        self._without_pattern.pre_tokenizer = ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self._by_word = by_word
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._starts_with_space = np.array(
            [token.startswith(_SPACE) for token in tokens]
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        words, text_offsets = self._split(texts.cast(pa.large_string()))
        encoded = words.dictionary_encode()
        ids = self._ids_of(encoded.dictionary).take(encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets]

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        _, offset_buffer, data = texts.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        utf8_bytes = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
        is_boundary = np.zeros(len(utf8_bytes) + 1, bool)
        if self._by_word:
            is_boundary[2:-1] = _find_safe_boundaries(utf8_bytes)
        is_boundary[offsets - offsets[0]] = True
        boundaries = np.flatnonzero(is_boundary) + offsets[0]
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), data
        )
        return words, np.searchsorted(boundaries, offsets)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        # Look up cached words in the chunk; the reverse would hash the whole cache for every chunk.
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = (
            np.array(pc.match_substring_regex(words.take(misses), r"^ \pL+$"))
            & self._by_word
        )
        for mask, encode in (
            (is_plain, self._encode_joined),
            (~is_plain, self._encode_each),
        ):
            new_words = words.take(misses[mask])
            cache_indices[misses[mask]] = len(self._words) + np.arange(len(new_words))
            chunks = iter_slices(
                pc.binary_length(new_words).to_numpy(), _BYTES_PER_CALL
            )
            self._ids = pa.concat_arrays(
                [self._ids, *(encode(new_words[chunk]) for chunk in chunks)]
            )
            self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def _encode_each(self, words: pa.Array) -> pa.Array:
        strings = words.to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode space-prefixed alphabetic words as one string for speed. No token spans words."""
        text = "".join(words.to_numpy(zero_copy_only=False))
        ids = np.array(
            self._without_pattern.encode_batch_fast([text])[0].ids, np.uint32
        )
        starts = np.flatnonzero(self._starts_with_space[ids])
        return pa.LargeListArray.from_arrays(np.append(starts, len(ids)), ids)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))


def _find_safe_boundaries(utf8_bytes: np.ndarray) -> np.ndarray:
    """Flag each byte, from the third on, before which the pre-tokenizer is guaranteed to split.

    It splits where a space or newline follows a visible character, where punctuation follows a
    letter, and after a single newline.
    """
    before_previous = utf8_bytes[:-2]
    previous = utf8_bytes[1:-1]
    current = utf8_bytes[2:]

    def between(values: np.ndarray, low: int, high: int) -> np.ndarray:
        return values - np.uint8(low) <= high - low

    # 0xC3 to 0xDF are the lead bytes of U+00C0 to U+07FF, a range with no whitespace.
    after_visible = between(previous, 0x21, 0x7E) | between(before_previous, 0xC3, 0xDF)
    before_visible = between(current, 0x21, 0x7E) | between(current, 0xC3, 0xDF)
    is_punctuation = np.logical_or.reduce([current == mark for mark in _PUNCTUATION])
    return (
        (after_visible & ((current == 0x20) | (current == 0x0A)))
        | (between(previous | 0x20, ord("a"), ord("z")) & is_punctuation)
        | (between(before_previous, 0x21, 0x7E) & (previous == 0x0A) & before_visible)
    )
