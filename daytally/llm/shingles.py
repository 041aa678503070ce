"""Word shingle sets, represented as sorted arrays of 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from daytally.llm.workers import to_list_array, lengths_to_offsets, run_start_mask

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the hashes of each text's distinct `width`-word shingles, after ASCII lowercasing.

    A text with fewer words yields one shingle of all its words; null or blank text yields none.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded_words = words.dictionary_encode()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded_words.dictionary.to_numpy(False)), np.uint64
    )
    offsets = lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]

    # Pad each text with zeros so that no shingle spans two texts.
    pad_indices = np.repeat(offsets[1:], width - 1)
    padded = np.insert(
        word_hashes[encoded_words.indices.to_numpy()[is_word]], pad_indices, 0
    )
    shingle_hashes = combine_hashes(
        [padded[i : len(padded) - width + 1 + i] for i in range(width)]
    )

    starts = offsets[:-1] + (width - 1) * np.arange(len(texts))
    counts = np.maximum(np.diff(offsets) - width + 1, np.diff(offsets) > 0)
    sorted_hashes = (
        np.sort(shingle_hashes[text_slice])
        for text_slice in map(slice, starts, starts + counts)
    )
    sets = [hashes[run_start_mask(hashes)] for hashes in sorted_hashes]
    return to_list_array(
        np.concatenate([shingle_hashes[:0], *sets]),
        lengths_to_offsets(list(map(len, sets))),
    )


def combine_hashes(hash_arrays: list[np.ndarray]) -> np.ndarray:
    """Combine equal-length hash arrays element-wise into one order-sensitive hash array."""
    state = hash_arrays[0].astype(np.uint64)
    for hashes in hash_arrays[1:]:
        state ^= state >> np.uint64(29)
        state *= _ODD_MULTIPLIER
        state += hashes.view(np.uint64)
    return state.view(np.int64)
