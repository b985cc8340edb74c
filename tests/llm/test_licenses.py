"""License scan tests. The documents are synthetic and their notices are intentionally altered."""

from __future__ import annotations

import math
import random
import re

import pytest

from funnelhouse.llm import queries
from funnelhouse.llm.license_templates import Template
from funnelhouse.llm.licenses import scan_licenses
from tests.llm.support import (
    documents,
    colliding_columns_preserved,
    with_colliding_columns,
)

LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def brute_force(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return len(words), len(matches), *start_bounds, ",".join(labels)


def test_finds_every_license_name_occurrence(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *LICENSE_PHRASES,
        "MIT",
        "License",
        "cc",
        "BY",
        "gnu general",
        "mİt",
        "licenseé",
        "é",
        "x_y",
    ]
    separators = [" ", "-", "\n", "_", "", " ", ", "]
    texts = [
        None,
        "",
        "...",
        "cc by",
        "cc cc by by cc by",
        "filler " * 100_000 + "MIT license",
    ]
    texts += [
        "".join(
            rng.choice(fragments) + rng.choice(separators)
            for _ in range(rng.randrange(12))
        )
        for _ in range(300)
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.license_scan(spark, str(tmp_path)).collect()
    assert {row.doc_id: row[1:6] for row in rows} == dict(
        enumerate(map(brute_force, texts))
    )
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert row.score == (1.0 if row.labels else 0.0)


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    notice = (
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License"
    )
    texts = [
        notice,
        notice.replace("as published", "as it was once issued"),
        notice.replace("version 3", "edition 3"),
        "GNU General Public License " + "and so on " * 20 + "version 3",
        "Redistribution and use in source and binary forms are forbidden",
    ]
    rows = scan_licenses(documents(spark, enumerate(texts))).collect()
    scores = [{match.label: match.score for match in row.matches} for row in rows]
    assert scores[0] == {"gpl": 1.0, "gpl-3.0": 1.0}
    assert 0.6 < scores[1]["gpl-3.0"] < 1.0
    assert scores[2:] == [{"gpl": 1.0}, {"gpl": 1.0}, {}]


def test_notice_gets_only_most_specific_label(spark):
    labels_by_notice = {
        "Licensed under the GNU Lesser General Public License, version 2.1": {"lgpl"},
        "under the GNU Affero General Public License version 3": {"agpl"},
        "under the GNU General Public License, version 2": {"gpl", "gpl-2.0"},
        "Creative Commons Attribution-NonCommercial": {"cc-by-nc"},
        "Creative Commons Attribution Non-Commercial Share Alike 4.0": {"cc-by-nc-sa"},
        "Creative Commons Attribution 4.0": {"cc-by"},
        "CC BY-NC-ND": {"cc-by", "cc-by-nc-nd"},
        "// SPDX-License-Identifier: BSD-3-Clause": {"bsd"},
        "# SPDX-License-Identifier: LGPL-2.1-or-later": {"lgpl"},
    }
    rows = scan_licenses(documents(spark, enumerate(labels_by_notice))).collect()
    assert {
        row.text: {match.label for match in row.matches} for row in rows
    } == labels_by_notice


def test_positions_and_scores_match_brute_force_alignment(spark):
    rng = random.Random(2)
    template_words = "a b c d e f".split()
    texts = [
        rng.choices("abcdefxy", range(1, 9), k=rng.randrange(40)) for _ in range(300)
    ]
    idf = {
        word: math.log(302 / (1 + sum(word in text for text in texts)))
        for word in template_words
    }

    def brute_force_matches(words: list[str]) -> list[tuple]:
        scored = []
        for start in (
            i - 2 for i in range(len(words)) if words[i : i + 2] == ["c", "d"]
        ):
            windows = [
                words[max(start + n - 1, 0) : start + n + 2]
                for n in range(len(template_words))
            ]
            score = sum(
                idf[word]
                for word, window in zip(template_words, windows)
                if word in window
            )
            scored.append((max(start, 0), round(score / sum(idf.values()), 6)))
        return sorted(match for match in scored if match[1] >= 0.4)

    docs = documents(spark, enumerate(map(" ".join, texts)))
    rows = sorted(
        scan_licenses(docs, [Template("t", "t", "a b [c d] e f")], 0.4, 1).collect()
    )
    actual = [[(match.start, match.score) for match in row.matches] for row in rows]
    assert actual == list(map(brute_force_matches, texts)) and any(actual)


def test_handles_edge_case_inputs_and_rejects_template_without_key_phrase(spark):
    custom_templates = [Template("house", "house", "for [internal use] only")]
    rows = [(None, "Internal use only"), (None, "Internal use only"), (1, None)]
    docs = with_colliding_columns(documents(spark, rows), "matches", "n_words")
    result = scan_licenses(docs, custom_templates, min_score=0.3).collect()
    actual = [(row.n_words, [match.start for match in row.matches]) for row in result]
    assert actual == [(3, [0]), (3, [0]), (0, [])]
    assert colliding_columns_preserved(result)
    assert scan_licenses(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(docs, [Template("vague", "vague", "no brackets here")])
