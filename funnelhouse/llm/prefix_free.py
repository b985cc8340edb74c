"""Count word n-grams using a prefix-free parse of the corpus.

Follows Boucher et al., "Prefix-Free Parsing for Building Big BWTs" (2019), with words in place of
characters. A window of words whose hash is a multiple of a modulus is a *trigger*. A chunk spans
from one trigger to the next and includes both, so a passage produces the same chunks wherever it
occurs and its duplicates are processed only once. The window is one word shorter than the longest
n-gram. An n-gram is assigned to the chunk in which it starts before the closing trigger, so it is
fully contained in that chunk.

A chunk is stored as lowercase words, each followed by a space, or a newline at a phrase boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from funnelhouse.llm import arrays
from funnelhouse.llm.shards import (
    Shards,
    FingerprintCounts,
    WeightedFingerprints,
    with_corpus_counts,
)

# Both sets of bytes end a word. Phrase delimiters also mark a boundary that n-grams cannot cross.
WORD_DELIMITERS = b" \t"
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

# The mean number of words from one trigger to the next.
CHUNK_WORDS = 32
# Force a split after this many words, as a text may have no triggers (e.g. one repeated word).
MAX_CHUNK_WORDS = 4_096
BATCH_BYTES = 2 << 20

_SPACE, _LINE_BREAK = b" \n"
_IN_WORD, _ENDS_WORD, _ENDS_PIECE = range(3)
_BYTE_CLASSES = np.full(256, _IN_WORD, np.uint8)
_BYTE_CLASSES[list(WORD_DELIMITERS)], _BYTE_CLASSES[list(PHRASE_DELIMITERS)] = (
    _ENDS_WORD,
    _ENDS_PIECE,
)
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

_CHUNK_KEY = ["lang", "chunk", "is_last"]


class _ShardNgrams(NamedTuple):
    """A shard's distinct n-grams: the row and byte range of one occurrence, fingerprint and weight."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    fingerprint: np.ndarray
    weight: np.ndarray


def build_chunk_dictionary(
    texts: DataFrame, window: int, chunk_words: int = CHUNK_WORDS
) -> Shards:
    """Return the distinct chunks of non-null `texts` (`lang`, `text`) with their parse `frequency`.

    `is_last` marks the final chunk of a text, which has no closing trigger.
    """

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sub_batches = (
                batch[row_slice]
                for row_slice in arrays.iter_chunk_slices(batch["text"], BATCH_BYTES)
            )
            chunks = pa.concat_tables(
                _split_into_chunks(sub_batch, window, chunk_words)
                for sub_batch in sub_batches
            )
            # Pre-aggregate so that a passage shared by many documents is emitted once per batch.
            chunk_counts = chunks.group_by(_CHUNK_KEY, use_threads=False).aggregate(
                [([], "count_all")]
            )
            yield from chunk_counts.rename_columns(
                [*_CHUNK_KEY, "frequency"]
            ).to_batches()

    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    parsed = texts.select("lang", col("text").cast("binary")).mapInArrow(
        parse_partition, "lang string, chunk binary, is_last boolean, frequency long"
    )
    shards = Shards.deal(parsed, total_bytes, *_CHUNK_KEY)
    # Identical chunks map to the same shard, so one shuffle both partitions and deduplicates them.
    grouped_chunks = shards.rows.repartition(shards.tasks, "shard").groupBy(
        "shard", *_CHUNK_KEY
    )
    return replace(
        shards, rows=grouped_chunks.agg(F.sum("frequency").alias("frequency"))
    )


def find_frequent_ngrams(
    texts: DataFrame, max_words: int, min_count: int, chunk_words: int = CHUNK_WORDS
) -> DataFrame:
    """Return `lang`, `phrase` and exact `count` for n-grams occurring at least `min_count` times.

    The empty phrase is counted once per word, so its count is the language's total word count.

    Most n-grams are rare, and their text would be several times the size of the corpus. Fingerprints
    are therefore counted first, which can only overcount, and only the n-grams that reach
    `min_count` are recounted by text.
    """

    def compute_fingerprints(chunks: pa.Table) -> WeightedFingerprints:
        ngrams = _extract_weighted_ngrams(chunks, max_words)
        return WeightedFingerprints(ngrams.fingerprint, ngrams.weight)

    def extract_candidates(
        chunks: pa.Table, lookup_counts: Callable[[np.ndarray], FingerprintCounts]
    ) -> pa.Table:
        ngrams = _extract_weighted_ngrams(chunks, max_words)
        is_candidate = lookup_counts(ngrams.fingerprint).counts >= min_count
        candidates = _ShardNgrams(*(column[is_candidate] for column in ngrams))
        phrase_bytes = arrays.unpack_ragged(chunks["chunk"])[0][
            arrays.expand_ranges(candidates.start, candidates.length)
        ]
        return pa.table(
            {
                "lang": chunks["lang"].take(candidates.row),
                "phrase": arrays.pack_ragged(
                    phrase_bytes, arrays.lengths_to_offsets(candidates.length)
                ),
                "count": candidates.weight,
            }
        )

    dictionary = build_chunk_dictionary(texts, max_words - 1, chunk_words)
    schema = "lang string, phrase binary, count long"
    # With several fingerprints per word, each uncompressed shuffle would use more disk than the corpus.
    partial_counts = with_corpus_counts(
        dictionary,
        compute_fingerprints,
        extract_candidates,
        schema,
        np.uint32,
        min_count,
        compressed=True,
    )
    phrases = partial_counts.groupBy(
        "lang", col("phrase").cast("string").alias("phrase")
    )
    return phrases.agg(F.sum("count").alias("count")).filter(col("count") >= min_count)


def _split_into_chunks(
    texts: pa.RecordBatch, window: int, chunk_words: int
) -> pa.Table:
    """Split each text into content-defined chunks, preserving order."""
    data, word_offsets, text_offsets = _normalize_and_split_words(texts["text"])
    text_idx = np.repeat(np.arange(len(texts)), np.diff(text_offsets))
    word_idx = np.arange(len(text_idx))
    text_ends = text_offsets[text_idx + 1]

    # Counts are correct for any content-based hash, so the sum of a word's bytes is sufficient.
    byte_sums = np.add.reduceat(data, word_offsets[:-1], dtype=np.uint64)
    hashes = np.zeros_like(byte_sums)
    for shift in range(window):
        hashes = arrays.splitmix64(hashes + np.roll(byte_sums, -shift))
    idx_in_text = word_idx - text_offsets[text_idx]
    is_trigger = (hashes % np.uint64(chunk_words) == 0) | (
        idx_in_text % MAX_CHUNK_WORDS == 0
    )

    first_words = np.flatnonzero(
        (idx_in_text == 0) | is_trigger & (word_idx + window <= text_ends)
    )
    next_first_words = np.append(first_words, len(text_idx))[1:]
    is_last = next_first_words == text_ends[first_words]
    starts = word_offsets[first_words]
    lengths = word_offsets[next_first_words + window * ~is_last] - starts
    chunks = arrays.pack_ragged(
        data[arrays.expand_ranges(starts, lengths)], arrays.lengths_to_offsets(lengths)
    )
    return pa.table(
        [texts["lang"].take(text_idx[first_words]), chunks, is_last], _CHUNK_KEY
    )


def _normalize_and_split_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bytes in chunk format, each word's byte offset and each text's word offset."""
    data, offsets = arrays.unpack_ragged(texts)
    data = _LOWER_CASE[np.insert(data, offsets[1:], _LINE_BREAK)]
    byte_classes = _BYTE_CLASSES[data]
    keep_mask = byte_classes == _IN_WORD
    starts, ends = np.flatnonzero(np.diff(keep_mask, prepend=False)).reshape(-1, 2).T
    ends_phrase = np.maximum.reduceat(byte_classes, starts) == _ENDS_PIECE
    data[ends], keep_mask[ends] = np.where(ends_phrase, _LINE_BREAK, _SPACE), True
    text_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    return data[keep_mask], arrays.lengths_to_offsets(ends - starts + 1), text_offsets


def _extract_weighted_ngrams(chunks: pa.Table, max_words: int) -> _ShardNgrams:
    """Extract the chunks' assigned n-grams of 0 to `max_words` words, weighted by chunk frequency."""
    data, offsets = arrays.unpack_ragged(chunks["chunk"])
    is_delimiter = (data == _SPACE) | (data == _LINE_BREAK)
    ends = np.flatnonzero(is_delimiter)
    starts = np.append(0, ends[:-1] + 1)
    word_ids, word_hashes = _dictionary_encode(
        arrays.pack_ragged(
            data[~is_delimiter], arrays.lengths_to_offsets(ends - starts)
        )
    )
    lang_ids, lang_hashes = _dictionary_encode(chunks["lang"].combine_chunks())

    first_words = np.searchsorted(starts, offsets)
    starts_per_chunk = (
        np.diff(first_words) - (max_words - 1) * ~chunks["is_last"].to_numpy()
    )
    word_idx = arrays.expand_ranges(first_words[:-1], starts_per_chunk)
    row_idx = np.repeat(np.arange(len(chunks)), starts_per_chunk)
    frequency, ngram_ids, hashes = (
        chunks["frequency"].to_numpy(),
        lang_ids[row_idx],
        lang_hashes[lang_ids[row_idx]],
    )

    ngrams_by_size = []
    for size in range(max_words + 1):
        if size > 1:
            can_extend = data[ends[word_idx + size - 2]] == _SPACE
            word_idx, row_idx, ngram_ids, hashes = (
                arr[can_extend] for arr in (word_idx, row_idx, ngram_ids, hashes)
            )
        if size > 0:
            next_word_ids = word_ids[word_idx + size - 1]
            ngram_ids = ngram_ids * len(word_hashes) + next_word_ids
            hashes = arrays.splitmix64(hashes + word_hashes[next_word_ids])
        unique_ids, ngram_ids = np.unique(ngram_ids, return_inverse=True)
        occurrence_idx = np.empty(len(unique_ids), np.int64)
        occurrence_idx[ngram_ids] = np.arange(len(ngram_ids))
        start = starts[word_idx[occurrence_idx]]
        end = ends[word_idx[occurrence_idx] + size - 1] if size else start
        weight = np.bincount(ngram_ids, frequency[row_idx]).astype(np.int64)
        ngrams_by_size.append(
            _ShardNgrams(
                row_idx[occurrence_idx],
                start,
                end - start,
                hashes[occurrence_idx],
                weight,
            )
        )
    return _ShardNgrams(*map(np.concatenate, zip(*ngrams_by_size)))


def _dictionary_encode(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's dictionary index and the hash of each dictionary entry."""
    encoded = values.cast(pa.binary()).dictionary_encode()
    unique_values = np.asarray(encoded.dictionary)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_values), np.uint64, len(unique_values)
    )
    return encoded.indices.to_numpy().astype(np.int64), hashes
