"""Turn texts into token ids inside a task, with a published vocabulary file."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from importlib import metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from funnelhouse.llm import arrays

# Callers encode this many bytes of text at a time.
BATCH_BYTES = 4 << 20
# When a worker knows more words than this, it forgets the half that it has needed least.
REMEMBERED_WORDS = 1_000_000
WORDS_PER_CALL = 256
# A rare word of one token, which is put between the words that are encoded in one call.
WORD_SEPARATOR = " ~"


@dataclass(frozen=True)
class Tokenizer:
    """A `tokenizers` (.json) or SentencePiece (.model) file, at the same path on every machine.

    Texts get no begin, end or padding tokens and are never truncated. Set `word_local` only if
    the ids of a text are the ids of its words, each with the space or line feed before it, one
    after another. That holds for word-end BPE, and for byte-level BPE that joins no white space to
    what precedes it. Each distinct word is then encoded once per worker, many times faster.
    """

    path: str
    word_local: bool = False

    @classmethod
    def named(cls, file_name: str, word_local: bool = False) -> Tokenizer:
        """The file of that name in the folder `$TOKENIZER_DIR`."""
        return cls(os.path.join(os.environ["TOKENIZER_DIR"], file_name), word_local)

    def version(self) -> str:
        """A digest that changes with the vocabulary file and with the library that reads it."""
        library = "sentencepiece" if self.path.endswith(".model") else "tokenizers"
        release = f"{library} {metadata.version(library)}\n".encode()
        return hashlib.sha256(release + Path(self.path).read_bytes()).hexdigest()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The 32-bit ids of non-null `texts` as a ragged array."""
        if not self.word_local:
            encoded = pa.array(
                _load_encoder(self.path)(_decode_utf8(texts)), pa.list_(pa.uint32())
            )
            return encoded.flatten().to_numpy(), encoded.offsets.to_numpy().astype(
                np.int64
            )
        words, first_words = _split_before_spaces(texts)
        words = words.dictionary_encode()
        encoded = (
            _get_word_cache(self.path).ids_of(words.dictionary).take(words.indices)
        )
        bounds = encoded.offsets.to_numpy()[first_words]
        return encoded.flatten().to_numpy(), bounds.astype(np.int64)


class _WordCache:
    """The ids of the words that this worker has encoded so far."""

    def __init__(self, path: str):
        self.encode = _load_encoder(path)
        self.divider = self.encode([WORD_SEPARATOR])[0]
        self.words = pa.array([], pa.binary())
        self.ids = pa.array([], pa.list_(pa.uint32()))
        self.uses = np.zeros(0, np.int32)

    def ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        if len(self.words) > REMEMBERED_WORDS:
            kept = np.argsort(self.uses)[-REMEMBERED_WORDS // 2 :]
            self.words, self.ids = self.words.take(kept), self.ids.take(kept)
            self.uses = self.uses[kept] // 2
        asked = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        places = np.full(len(distinct_words), -1)
        places[asked[asked >= 0]] = np.flatnonzero(asked >= 0)
        new_words = distinct_words.filter(places < 0)
        places[places < 0] = len(self.words) + np.arange(len(new_words))

        self.words = pa.concat_arrays([self.words, new_words])
        self.ids = pa.concat_arrays([self.ids, self._encode_words(new_words)])
        self.uses = np.pad(self.uses + (asked >= 0), (0, len(new_words)))
        return self.ids.take(places)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode many words as one text, which halves the cost, unless they cannot be told apart.

        A text's first word has no space before it, and so is always encoded alone.
        """
        data, bounds = arrays.unpack_ragged(words)
        is_plain = _is_space_or_newline(data[bounds[:-1]]) & _follows_non_whitespace(
            data, bounds[1:]
        )
        is_plain &= ~np.asarray(pc.match_substring(words, WORD_SEPARATOR.strip()))
        data, bounds = arrays.unpack_ragged(
            pc.binary_join_element_wise(
                words.filter(is_plain), b"", WORD_SEPARATOR.encode()
            )
        )
        texts = arrays.pack_ragged(
            data, np.append(bounds[:-1:WORDS_PER_CALL], bounds[-1])
        )
        ids = self._encode_each(texts).flatten().to_numpy()
        ends = np.flatnonzero(np.isin(ids, self.divider))
        if len(self.divider) != 1 or len(ends) != is_plain.sum():
            return self._encode_each(words)
        bounds = np.r_[0, ends - np.arange(len(ends))]
        together = pa.ListArray.from_arrays(bounds, np.delete(ids, ends))
        alone = self._encode_each(words.filter(~is_plain))
        return pa.concat_arrays([alone, together]).take(
            is_plain.argsort(stable=True).argsort()
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(self.encode(_decode_utf8(texts)), self.ids.type)


@lru_cache(maxsize=1)
def _get_word_cache(path: str) -> _WordCache:
    return _WordCache(path)


@lru_cache(maxsize=1)
def _load_encoder(path: str) -> Callable[[list[str]], list[list[int]]]:
    if path.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=path, num_threads=1
        ).encode
    # A task owns one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = tokenizers.Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()

    def encode(text: str) -> list[int]:
        return model.encode_batch_fast([text], add_special_tokens=False)[0].ids

    return lambda texts: list(map(encode, texts))


def _decode_utf8(texts: pa.Array) -> list[str]:
    data = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in data]


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, and the number of words before each text and after the last.

    A run of white space is never cut.
    """
    data, bounds = arrays.unpack_ragged(texts)
    gaps = np.flatnonzero(_is_space_or_newline(data))
    is_cut = np.zeros(len(data) + 1, dtype=bool)
    is_cut[gaps[_follows_non_whitespace(data, gaps)]] = is_cut[bounds] = True
    cuts = np.flatnonzero(is_cut)
    return arrays.pack_ragged(data, cuts), np.searchsorted(cuts, bounds)


def _is_space_or_newline(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


def _follows_non_whitespace(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the character before each place is certainly no white space.

    Outside ASCII, white space starts with the UTF-8 byte C2 (two bytes long) or E1 to E3 (three).
    """
    padded = np.pad(data, (3, 0))
    last, second_last, third_last = (padded[3 - back :][places] for back in (1, 2, 3))
    return (
        (last > 0x20)
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )
