from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from funnelhouse.llm import queries, suffix_dedup
from funnelhouse.llm.prefix_doubling import PrefixLengthSchedule, find_repeated_suffixes
from funnelhouse.llm.suffix_dedup import find_repeats, remove_repeats
from tests.llm.support import (
    documents,
    apply_random_edits,
    colliding_columns_preserved,
    random_text,
    with_colliding_columns,
)


def brute_force_duplicate_spans(
    texts: list[str | None], window: int
) -> list[list[tuple[int, int]]]:
    corpus = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + window] for data in corpus for i in range(len(data) - window + 1)
    )
    spans_per_doc = []
    for data in corpus:
        spans = []
        for i in range(len(data) - window + 1):
            if counts[data[i : i + window]] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= i else i
                spans.append((start, i + window))
        spans_per_doc.append(spans)
    return spans_per_doc


def edge_case_corpus(seed: int, window: int) -> list[str | None]:
    """Build near-duplicates, overlapping excerpts, periodic texts and boundary-length repeats."""
    rng = random.Random(seed)
    base = random_text(rng, 400)
    passage = random_text(rng, 200).replace("w", "é")
    texts = [
        None,
        "",
        "x" * (window - 1),
        "y" * window,
        "z" * (window + 1),
        "ab " * window,
        base,
        base,
    ]
    texts += [apply_random_edits(rng, base, rng.randrange(1, 12)) for _ in range(25)]
    for _ in range(60):
        start = rng.randrange(len(passage) - window)
        texts.append(
            random_text(rng, 9)
            + passage[start : start + rng.randrange(2 * window)]
            + random_text(rng, 9)
        )
    for length in range(window - 2, window + 40):
        shared = random_text(rng, window)[:length]
        texts += [
            f"<{shared}>{random_text(rng, 3)}",
            rng.choice(["", "["]) + shared + rng.choice(["", "]"]),
        ]
    return [
        *texts,
        "".join(rng.choices("ab", k=3_000)),
        f"{passage[::-1]}|{passage[::-1]}",
    ]


@pytest.mark.parametrize("window, chunk_windows", [(200, 1 << 18), (77, 301), (11, 50)])
def test_duplicate_spans_match_brute_force(spark, monkeypatch, window, chunk_windows):
    monkeypatch.setattr(suffix_dedup, "CHUNK_WINDOWS", chunk_windows)
    texts = edge_case_corpus(window, window)
    rows = (
        find_repeats(documents(spark, enumerate(texts)), window)
        .sort("doc_id")
        .collect()
    )
    assert [
        [tuple(span) for span in row.repeats] for row in rows
    ] == brute_force_duplicate_spans(texts, window)


def test_prefix_doubling_finds_repeated_suffixes(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    text = "".join(random.Random(6).choices("ab", k=500)) + "a" * 300
    schedule = PrefixLengthSchedule.up_to(11, longest_seed=1)
    assert schedule.lengths == (1, 2, 3, 6, 11)
    starts = range(len(text) - 10)
    seed_rows = [
        (i, [ord(text[i + offset]) for offset in schedule.seed_offsets()])
        for i in starts
    ]
    suffixes = spark.createDataFrame(seed_rows, "position long, seeds array<long>")
    counts = Counter(text[i : i + 11] for i in starts)
    actual = sorted(
        row.position
        for row in find_repeated_suffixes(suffixes, schedule, tasks=4).collect()
    )
    assert actual == [i for i in starts if counts[text[i : i + 11]] > 1]


def test_sample_corpus_digests_match_brute_force(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    expected = {}
    for doc, spans in zip(
        docs, brute_force_duplicate_spans([doc.text for doc in docs], 200)
    ):
        remaining = bytearray(data := doc.text.encode())
        for start, end in reversed(spans):
            del remaining[start:end]
        digest = hashlib.sha256(remaining).hexdigest()
        expected[doc.doc_id] = (
            len(data),
            len(data) - len(remaining),
            len(spans),
            digest,
        )
    assert {
        row[0]: row[1:]
        for row in queries.repeated_passages(spark, sample_dir).collect()
    } == expected


def test_remove_repeats_preserves_valid_utf8_and_handles_edge_cases(spark):
    passage, duplicate_text = (random_text(random.Random(seed), 50) for seed in (7, 8))
    # The characters next to each copy of the passage share one of their two UTF-8 bytes.
    rows = [
        (1, f"aé{passage}èb"),
        (None, f"cũ{passage}êd"),
        (2, None),
        (3, ""),
        (4, "short"),
    ]
    docs = with_colliding_columns(
        documents(spark, rows + [(5, duplicate_text)] * 40), "repeats"
    )
    result = remove_repeats(docs).collect()
    assert Counter(row[:2] for row in result) == Counter(
        [(1, "ab"), (None, "cd"), *rows[2:]]
    )
    assert colliding_columns_preserved(result) and {row.repeats for row in result} == {
        "mine"
    }


def test_digest_input_includes_partial_utf8_characters(spark):
    df = spark.sql(
        "SELECT 'aébèc' AS text, array(named_struct('start', 2L, 'end', 5L)) AS repeats"
    )
    remaining = df.select(suffix_dedup.remaining_bytes(df.text, df.repeats)).first()[0]
    assert remaining == b"a\xc3\xa8c"


def test_find_repeats_handles_empty_input(spark):
    assert find_repeats(documents(spark, [])).collect() == []
