"""MinHash band keys and exact Jaccard similarity over word n-grams, for small batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
NGRAMS_PER_PRODUCT = 2048


class EncodedWords(NamedTuple):
    """Dictionary-encoded texts as a flat array of word codes; ``starts`` holds n-gram offsets.

    Code c maps to ``vocabulary[c - 1]``. Short texts are zero-padded to one full n-gram.
    """

    codes: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    ngrams_per_text: np.ndarray


def split_words(texts: pa.Array, n: int) -> EncodedWords:
    """Lowercase texts and tokenise them on whitespace; a blank text yields one empty word."""
    tokens = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    words = pc.dictionary_encode(tokens.flatten())
    counts = tokens.value_lengths().to_numpy()
    padding = np.maximum(n - counts, 0)
    codes = np.insert(
        words.indices.to_numpy() + 1, np.repeat(np.cumsum(counts), padding), 0
    )
    n_ngrams = counts + padding - (n - 1)
    starts = np.arange(n_ngrams.sum()) + np.repeat(
        np.arange(len(texts)) * (n - 1), n_ngrams
    )
    return EncodedWords(codes, words.dictionary, starts, n_ngrams)


def band_keys(texts: pa.Array, n: int, bands: int, rows: int, seed: int) -> np.ndarray:
    """Hash each band's number and ``rows`` MinHash values into a 64-bit key per text and band."""
    words = split_words(texts, n)
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.array([0, *map(xxhash.xxh3_64_intdigest, vocab_bytes)], np.uint64)[
        words.codes
    ]
    ngram_hashes = _combine_hashes(
        hashes[i : len(hashes) - n + 1 + i] for i in range(n)
    )[words.starts]
    values = (ngram_hashes >> 32).astype(np.uint32) | 1

    # Multiplying by an odd number permutes the 32-bit values.
    factors = (
        np.random.default_rng(seed).integers(2**32, size=bands * rows, dtype=np.uint32)
        | 1
    )
    offsets = np.cumsum(words.ngrams_per_text) - words.ngrams_per_text
    permuted = values.copy()
    minhashes = [
        np.minimum.reduceat(np.multiply(values, f, out=permuted), offsets)
        for f in factors
    ]
    signature = np.array(minhashes, np.uint64).reshape(rows, bands, len(texts))
    band_numbers = np.arange(1, bands + 1, dtype=np.uint64)[:, None]
    return _combine_hashes([band_numbers, *signature]).T.astype(np.int64, order="C")


def jaccard_similarities(
    texts: pa.Array, n: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact pairwise Jaccard similarity between texts masked by ``left`` and ``right``."""
    ngram_ids, text_ids = _distinct_ngrams(split_words(texts, n), n)
    set_sizes = np.bincount(text_ids, minlength=len(texts))
    doc_freq = np.bincount(ngram_ids)
    left_freq = np.bincount(ngram_ids, left[text_ids])
    right_freq = np.bincount(ngram_ids, right[text_ids])

    # Sort by frequency: a chunk of rare n-grams covers few texts, so its matrix product is small.
    shared = np.flatnonzero(
        (doc_freq > 1)[ngram_ids] & (left_freq * right_freq > 0)[ngram_ids]
    )
    shared = shared[np.argsort(doc_freq[ngram_ids[shared]], kind="stable")]
    text_ids = text_ids[shared]
    columns = np.cumsum(np.diff(ngram_ids[shared], prepend=-1) != 0) - 1
    boundaries = np.flatnonzero(np.diff(columns // NGRAMS_PER_PRODUCT)) + 1
    intersections = np.zeros((left.sum(), right.sum()))
    for chunk_texts, chunk_columns in zip(
        np.split(text_ids, boundaries),
        np.split(columns % NGRAMS_PER_PRODUCT, boundaries),
    ):
        (left_idx, left_matrix), (right_idx, right_matrix) = (
            _build_incidence_matrix(chunk_texts, chunk_columns, mask)
            for mask in (left, right)
        )
        intersections[np.ix_(left_idx, right_idx)] += left_matrix @ right_matrix.T
    return intersections / (set_sizes[left, None] + set_sizes[right] - intersections)


def _combine_hashes(parts):
    state = np.uint64(0)
    for part in parts:
        state = (state ^ part) * GOLDEN_RATIO
        state ^= state >> 29
    return state


def _distinct_ngrams(words, n):
    """Return distinct (n-gram id, text id) pairs; dictionary encoding avoids hash collisions."""
    ngram_ids = words.codes[words.starts].astype(np.int64)
    n_texts = len(words.ngrams_per_text)
    for offset in range(1, n):
        packed = pa.array(ngram_ids << 32 | words.codes[words.starts + offset])
        ngram_ids = pc.dictionary_encode(packed).indices.to_numpy().astype(np.int64)
    pairs = np.sort(
        ngram_ids * n_texts + np.repeat(np.arange(n_texts), words.ngrams_per_text)
    )
    return np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], n_texts)


def _build_incidence_matrix(text_ids, columns, side_mask):
    """Return side-relative indices and the incidence matrix of one side's texts in ``text_ids``."""
    is_on_side = side_mask[text_ids]
    is_present = np.bincount(text_ids[is_on_side], minlength=len(side_mask)) > 0
    matrix = np.zeros((is_present.sum(), columns.max(initial=0) + 1), np.float32)
    matrix[(np.cumsum(is_present) - 1)[text_ids[is_on_side]], columns[is_on_side]] = 1
    return np.flatnonzero(is_present[side_mask]), matrix
