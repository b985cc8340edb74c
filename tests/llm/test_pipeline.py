from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from funnelhouse.llm import frames
from tests.llm.support import apply_random_edits, random_text, with_colliding_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, texts: list[tuple]) -> None:
    rows = [(n, text, None, f"s{(n or 0) % 3}", len(text or "")) for n, text in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(n, 1, 0) for n in range(0, 40, 2)] + [(None, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(16)
    clean_texts = {n: random_text(rng, 300, vocabulary=30) for n in range(40)}
    passage = random_text(rng, 80, vocabulary=30)
    texts = clean_texts | {
        1: f"{clean_texts[1]}<{passage}",
        3: f"{passage}>{clean_texts[3]}",
    }
    texts |= {
        50: apply_random_edits(rng, clean_texts[0], 1),
        51: clean_texts[2],
        52: "spam " * 100,
        53: None,
    }
    texts[54] = " ".join(f"{rng.randrange(30)}$$$" for _ in range(600))
    write_tables(spark, tmp_path, [*texts.items(), (4, clean_texts[4])])

    docs = with_colliding_columns(
        spark.read.parquet(f"{tmp_path}/documents.parquet"), "kept"
    )
    columns, results = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = frames.materialize(stage(spark, docs, str(tmp_path)))
        results.append(docs.collect())
    filtered, deduplicated, trimmed, mixed, packed = results

    assert sorted(row.doc_id for row in filtered) == sorted([*clean_texts, 4, 50, 51])
    assert sorted(row.doc_id for row in deduplicated) == list(clean_texts)
    assert dict(row[:2] for row in trimmed) == clean_texts | {
        1: f"{clean_texts[1]}<",
        3: f">{clean_texts[3]}",
    }
    assert all(row.n_chars == len(row.text) for row in trimmed + mixed)
    assert sum(len(row.text.split()) for row in mixed) == pytest.approx(
        1.5 * 40 * 300, abs=10
    )
    assert Counter(row.doc_id for row in packed) == Counter(row.doc_id for row in mixed)


def test_corpus_of_null_and_empty_texts_produces_no_sequences(spark, tmp_path):
    write_tables(spark, tmp_path, [(None, None), (1, "")])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.keep_good_documents, {2}),
        (corpus_pipeline.drop_near_duplicates, {None, 1, 2, 3}),
        (corpus_pipeline.cut_repeated_passages, {None, 1, 2, 3}),
        (corpus_pipeline.mix_sources, {2, 3}),
        (corpus_pipeline.pack_sequences, {None, 1, 2, 3}),
    ],
)
def test_each_stage_handles_null_empty_duplicate_and_long_texts(
    spark, tmp_path, stage, kept
):
    long_text = random_text(random.Random(17), 200_000)
    write_tables(
        spark, tmp_path, [(None, None), (1, ""), (2, long_text), *[(3, "twice")] * 2]
    )
    docs = with_colliding_columns(spark.read.parquet(f"{tmp_path}/documents.parquet"))
    assert {row.doc_id for row in stage(spark, docs, str(tmp_path)).collect()} == kept
