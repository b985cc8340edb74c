"""Detect licence notices in pure Spark SQL using a positional index of rare words.

1. Compute the document frequency and IDF of every template word in a single pass.
2. Index each template by its anchor, the highest-IDF word in its key phrases. Key phrases are
   required, so a document can match only where that word occurs.
3. Treat each anchor occurrence as a candidate alignment: intersect the template's postings (word,
   relative position, IDF) with the surrounding words and verify its key phrases.

The index is as small as the templates and is embedded in the query plan, so matching needs no
shuffle.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_contains,
    array_intersect,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    flatten,
    forall,
    from_json,
    greatest,
    lit,
    lower,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from funnelhouse.llm import frames
from funnelhouse.llm.license_templates import NAMES, NOTICES, Template

# Every ASCII character except digits and lowercase letters.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_INDEX_SCHEMA = """map<string, array<struct<
    name: string, label: string, lead: int, anchor_phrase: array<string>, anchor_phrase_at: int,
    key_phrases: array<string>, unless: array<string>,
    postings: array<struct<word: string, at: int, share: double>>>>>"""


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[Template] = (*NAMES, *NOTICES),
    min_score: float = 0.6,
    slop: int = 3,
    text_col: str = "text",
) -> DataFrame:
    """Add `n_words` and `matches`, an array of all template matches in each document.

    A match has `start` (zero-based word position), `template`, `label` and `score`: the
    IDF-weighted fraction of template words found within `slop` words of their expected position.
    It must reach `min_score`, contain every key phrase word for word, and contain none of the
    template's exclusion phrases. Matching ignores case and ASCII punctuation.

    Matches may overlap and are sorted by start, then template. Texts are never truncated; null or
    empty texts have no words and no matches. All rows are preserved, and empty input produces
    empty output. Output columns overwrite existing columns of the same name; all other columns
    are preserved.
    """
    words_expr = _tokenize_column(frames.text_or_empty(text_col))
    vocabulary = sorted(
        {word for template in templates for word in _tokenize_string(template.wording)}
    )
    index = _build_index(templates, _compute_idf(docs_df, words_expr, vocabulary))
    index_map = from_json(lit(json.dumps(index)), _INDEX_SCHEMA)

    words_col = frames.unused_column_name(docs_df, "words")
    words = col(words_col)
    anchor_positions = array_compact(
        transform(words, lambda word, pos: when(word.isin(*index), pos))
    )
    candidates = transform(
        anchor_positions,
        lambda pos: transform(
            index_map[words[pos]],
            lambda entry: _verify_match(words, pos, entry, min_score, slop),
        ),
    )
    tokenized_df = frames.with_non_inlined_column(docs_df, words_col, words_expr)
    tokenized_df = tokenized_df.withColumn("n_words", size(words).cast("long"))
    matches = sort_array(array_compact(flatten(candidates)))
    return frames.with_non_inlined_column(tokenized_df, "matches", matches).drop(
        words_col
    )


def _tokenize_column(text: Column) -> Column:
    # Replace the Kelvin sign, the only non-ASCII letter that lowercases to pure ASCII.
    sanitized = replace(text, lit("\N{KELVIN SIGN}"), lit("\N{REPLACEMENT CHARACTER}"))
    return frames.split_words(lower(sanitized), SEPARATOR)


def _tokenize_string(wording: str) -> list[str]:
    return [word for word in re.split(SEPARATOR, wording.lower()) if word]


def _compute_idf(
    docs_df: DataFrame, words: Column, vocabulary: list[str]
) -> dict[str, float]:
    # Append an empty-string sentinel so the same pass also yields the total document count.
    terms = array_append(
        array_intersect(words, lit(vocabulary).cast("array<string>")), ""
    )
    doc_freqs = dict(
        docs_df.select(explode(terms).alias("word")).groupBy("word").count().collect()
    )
    n_docs = doc_freqs.get("", 0)
    return {
        word: math.log((n_docs + 2) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _build_index(
    templates: Sequence[Template], idf: Mapping[str, float]
) -> dict[str, list[dict]]:
    """Index templates by anchor word, with all positions relative to the anchor."""
    index: dict[str, list[dict]] = {}
    for template in templates:
        words, phrase_spans = _parse_template(template)
        _, anchor_pos, start, end = max(
            (idf[words[pos]], pos, start, end)
            for start, end in phrase_spans
            for pos in range(start, end)
        )
        total_idf = sum(idf[word] for word in words)
        entry = {
            "name": template.name,
            "label": template.label,
            "lead": anchor_pos,
            "anchor_phrase": words[start:end],
            "anchor_phrase_at": start - anchor_pos,
            "key_phrases": [
                f" {' '.join(words[slice(*span)])} " for span in phrase_spans
            ],
            "unless": [
                f" {' '.join(_tokenize_string(phrase))} " for phrase in template.unless
            ],
            "postings": [
                {"word": word, "at": pos - anchor_pos, "share": idf[word] / total_idf}
                for pos, word in enumerate(words)
            ],
        }
        index.setdefault(words[anchor_pos], []).append(entry)
    return index


def _parse_template(template: Template) -> tuple[list[str], list[tuple[int, int]]]:
    """Return the template's words and the (start, end) span of each key phrase."""
    words, phrase_spans = [], []
    for i, segment in enumerate(
        map(_tokenize_string, re.split(r"[\[\]]", template.wording))
    ):
        if i % 2 and segment:
            phrase_spans.append((len(words), len(words) + len(segment)))
        words += segment
    if not phrase_spans:
        raise ValueError(
            f"Template {template.name!r} needs a key phrase in square brackets"
        )
    return words, phrase_spans


def _verify_match(
    words: Column, anchor_pos: Column, entry: Column, min_score: float, slop: int
) -> Column:
    """Return a match struct if the index entry matches at `anchor_pos`, otherwise null."""

    def slice_words(offset: Column, length: Column) -> Column:
        start = greatest(offset, lit(0))
        return F.slice(words, start + 1, greatest(offset + length - start, lit(0)))

    def accumulate_score(acc: Column, posting: Column) -> Column:
        nearby_words = slice_words(anchor_pos + posting["at"] - slop, lit(2 * slop + 1))
        is_found = array_contains(nearby_words, posting["word"])
        return acc + when(is_found, posting["share"]).otherwise(0.0)

    start = anchor_pos - entry["lead"]
    anchor_phrase = entry["anchor_phrase"]
    has_anchor_phrase = (
        slice_words(anchor_pos + entry["anchor_phrase_at"], size(anchor_phrase))
        == anchor_phrase
    )
    score = F.round(aggregate(entry["postings"], lit(0.0), accumulate_score), 6)
    context_words = slice_words(start - slop, size(entry["postings"]) + 2 * slop)
    context = concat(lit(" "), concat_ws(" ", context_words), lit(" "))
    has_key_phrases = forall(
        entry["key_phrases"], lambda phrase: context.contains(phrase)
    )
    is_excluded = exists(entry["unless"], lambda phrase: context.contains(phrase))
    match = struct(
        greatest(start, lit(0)).cast("long").alias("start"),
        entry["name"].alias("template"),
        entry["label"].alias("label"),
        score.alias("score"),
    )
    return when(
        has_anchor_phrase & (score >= min_score) & has_key_phrases & ~is_excluded, match
    )
