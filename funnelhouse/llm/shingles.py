"""Word shingling and prefix filtering for finding similar documents."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from funnelhouse.llm import arrays
from funnelhouse.llm.shards import Shards, FingerprintCounts, with_corpus_counts

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles as a ragged array.

    Only ASCII letters are lowercased. A text with fewer than `width` words forms a single shingle.
    """
    word_hashes, word_offsets = _hash_words(texts)
    words_left = np.repeat(word_offsets[1:], np.diff(word_offsets)) - np.arange(
        len(word_hashes)
    )
    hashes = np.zeros_like(word_hashes)
    for shift in range(width):
        hashes = hashes * _MULTIPLIER + np.roll(word_hashes, -shift) * (
            words_left > shift
        )

    sizes = np.diff(word_offsets)
    sizes = np.maximum(sizes - width + 1, sizes > 0)
    hashes = arrays.splitmix64(hashes[arrays.expand_ranges(word_offsets[:-1], sizes)])
    offsets = arrays.lengths_to_offsets(sizes)
    for start, end in zip(offsets, offsets[1:]):
        hashes[start:end].sort()
    distinct_indices = arrays.find_run_starts(
        hashes, np.repeat(np.arange(len(sizes)), sizes)
    )
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def build_document_profiles(
    shards: Shards, width: int, threshold_pct: int
) -> DataFrame:
    """Return each document's `key`, `id` and `n_shingles`, plus join columns for match candidates.

    Shingles are ordered by document frequency, rarest first. Two sets with a similarity of at least
    `threshold_pct` percent must share a shingle in their *prefixes*, which are one longer than the
    number of unmatched shingles allowed (Chaudhuri, Ganti and Kaushik, 2006). A document whose
    prefix shingles occur in no other document cannot match. The rest also get their `shingles`, a
    digest of that set as `node`, their shared prefix shingles as `probes`, and the fraction of
    shingles unique to them as `oddness`.
    """

    def get_shingle_hashes(rows: pa.Table) -> np.ndarray:
        return shingle_sets(rows["text"], width)[0]

    def profile_shard(
        rows: pa.Table, get_counts: Callable[[np.ndarray], FingerprintCounts]
    ) -> pa.Table:
        hashes, offsets = shingle_sets(rows["text"], width)
        doc_freqs = get_counts(hashes).counts
        sizes = np.diff(offsets)
        n_unique = np.diff(arrays.lengths_to_offsets(doc_freqs == 1)[offsets])
        prefix_lengths = np.minimum(sizes * (100 - threshold_pct) // 100 + 1, sizes)

        nodes, shingles, probes = ([None] * len(rows) for _ in range(3))
        for row in np.flatnonzero(n_unique < prefix_lengths):
            doc_slice = slice(offsets[row], offsets[row + 1])
            shingles[row] = hashes[doc_slice].view(np.int64)
            nodes[row] = xxhash.xxh3_128_digest(shingles[row].tobytes())
            rarest_first = np.argsort(doc_freqs[doc_slice], stable=True)
            probes[row] = shingles[row][
                rarest_first[n_unique[row] : prefix_lengths[row]]
            ]
        return pa.table(
            {
                "key": rows["key"],
                "id": rows["id"],
                "n_shingles": sizes,
                "node": pa.array(nodes, pa.binary()),
                "oddness": n_unique / np.maximum(sizes, 1),
                "shingles": pa.array(shingles, pa.list_(pa.int64())),
                "probes": pa.array(probes, pa.list_(pa.int64())),
            }
        )

    profile_fields = StructType.fromDDL(
        "n_shingles long, node binary, oddness double, shingles array<long>, probes array<long>"
    )
    schema = StructType([*shards.rows.select("key", "id").schema, *profile_fields])
    return with_corpus_counts(
        shards, get_shingle_hashes, profile_shard, schema, np.uint32
    )


def _hash_words(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.combine_chunks()))
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = np.asarray(encoded.dictionary)
    indices = encoded.indices.to_numpy()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[indices]
    return (
        hashes[indices[is_word]],
        arrays.lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )
