"""Bag-of-words features for a linear classifier: lowercased words and their prefixes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotline.llm.arrays import sizes_to_offsets, concat_ranges
from lotline.llm.words import Words

# Prefixes of these lengths act as stems, so one example generalizes to a word's other forms.
_STEM_LENGTHS = range(4, 9)


@dataclass(frozen=True)
class TermCounts:
    """A sparse document-term matrix in coordinate (COO) format.

    Term ``vocabulary[terms[i]]`` occurs ``counts[i]`` times in text ``texts[i]``.
    """

    vocabulary: pa.Array
    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array | None = None) -> "TermCounts":
        """Count the terms in ``vocabulary`` (default: all terms). Prefixes appear as ``stem*``."""
        words = Words.of(texts.cast(pa.string()))
        word_ids, terms = _extract_word_terms(words.vocabulary)
        vocabulary = terms.unique() if vocabulary is None else vocabulary
        term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
        word_ids = word_ids[term_ids >= 0]
        term_ids = term_ids[term_ids >= 0]
        terms_per_word = np.bincount(word_ids, minlength=len(words.vocabulary))

        n_words = np.diff(words.bounds)
        n_terms = terms_per_word[words.codes]
        col_idx = term_ids[np.argsort(word_ids)][
            concat_ranges(sizes_to_offsets(terms_per_word)[words.codes], n_terms)
        ]
        row_idx = np.arange(len(texts)).repeat(n_words).repeat(n_terms)
        packed_coords, counts = np.unique(row_idx << 32 | col_idx, return_counts=True)
        return cls(
            vocabulary, packed_coords >> 32, packed_coords & 0xFFFFFFFF, counts, n_words
        )


def _extract_word_terms(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return parallel arrays of word indices and terms, splitting on punctuation and digits."""
    token_lists = pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pM]+")
    word_ids = token_lists.value_parent_indices().to_numpy()
    tokens = token_lists.values
    lengths = pc.utf8_length(tokens).to_numpy()
    all_word_ids = [word_ids[lengths > 0]]
    terms = [tokens.filter(lengths > 0)]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(tokens.filter(lengths >= length), 0, length)
        terms.append(pc.utf8_rpad(stems, length + 1, "*"))
        all_word_ids.append(word_ids[lengths >= length])
    return np.concatenate(all_word_ids), pa.concat_arrays(terms)
