from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelhouse.llm import queries, tokenizer
from funnelhouse.llm.token_counts import count_tokens
from funnelhouse.llm.tokenizer import Tokenizer
from tests.llm.support import (
    documents,
    colliding_columns_preserved,
    reference_token_ids,
    with_colliding_columns,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "́",
    "'s",
    "'",
]
EDGE_CASE_FRAGMENTS += [
    "a",
    "The",
    "12",
    "!",
    "~",
    "é",
    "ΟΣ",
    "İ",
    "漢",
    "😀",
    "<|endoftext|>",
    "<|startoftext|>",
]


@pytest.mark.parametrize(
    "name", [queries.COUNTING_VOCABULARY, queries.PACKING_VOCABULARY]
)
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, name):
    monkeypatch.setattr(tokenizer, "REMEMBERED_WORDS", 200)
    encoder = Tokenizer.named(name, word_local=True)
    reference = tokenizers.Tokenizer.from_file(encoder.path)

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join),
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_reference()


def test_counts_are_cached_per_text_and_tokenizer(spark, tmp_path):
    cache_path = str(tmp_path / "cache")
    rows = [
        (1, None),
        (2, ""),
        (None, "Hello there"),
        (None, "Hello there"),
        (3, "so on " * 50_000),
    ]
    first_encoder = Tokenizer.named(queries.COUNTING_VOCABULARY, word_local=True)
    second_encoder = Tokenizer.named("piece_bpe_32k.model")

    for encoder, input_rows, expected_entries in [
        (first_encoder, rows, 3),
        (first_encoder, [*rows, (4, "New")], 4),
        (second_encoder, rows, 7),
    ]:
        docs = with_colliding_columns(documents(spark, input_rows), "n_tokens")
        result = count_tokens(docs, encoder, cache_path).collect()
        counts = map(
            len, reference_token_ids(encoder, [text for _, text in input_rows])
        )
        assert Counter((row[:2], row.n_tokens) for row in result) == Counter(
            zip(input_rows, counts)
        )
        assert colliding_columns_preserved(result)
        assert spark.read.parquet(cache_path).count() == expected_entries


def test_cache_hit_skips_write(spark, tmp_path):
    docs = documents(spark, [(1, "Hello there")])
    encoder = Tokenizer.named(queries.COUNTING_VOCABULARY)
    assert count_tokens(docs.limit(0), encoder, str(tmp_path / "cache")).collect() == []
    count_tokens(docs, encoder, str(tmp_path / "cache"))
    files_before = sorted(tmp_path.rglob("*"))
    assert count_tokens(docs, encoder, str(tmp_path / "cache")).first().n_tokens == 2
    assert sorted(tmp_path.rglob("*")) == files_before


def test_sample_counts_match_reference_tokenizer(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    encoded = reference_token_ids(
        Tokenizer.named(queries.COUNTING_VOCABULARY), [doc.text for doc in docs]
    )
    expected = [
        (doc.doc_id, len(doc.text.encode()), len(ids), len(ids) > 1024)
        for doc, ids in zip(docs, encoded)
    ]
    assert sorted(queries.token_counts(spark, sample_dir).collect()) == sorted(expected)
