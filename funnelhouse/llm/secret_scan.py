"""Detect and redact passwords, keys and tokens in text.

Regex rules detect secrets with a known format. Any other long run of key characters is scored by
`character_models` and flagged if it is far more likely to be a random string than an identifier.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, isnotnull, make_valid_utf8, when
from pyspark.sql.pandas.types import from_arrow_type

from funnelhouse.llm import arrays, frames
from funnelhouse.llm.character_models import CharacterModels
from funnelhouse.session import add_package_to_worker_path


class SecretRule(NamedTuple):
    """A pattern whose group `value` is a secret if it has at least `min_length` characters."""

    kind: str
    pattern: re.Pattern
    min_length: int


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    score: float
    match_start: int


RULES = (
    SecretRule(
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"(?P<value>[A-Za-z0-9+/_.=-]+)",
            re.ASCII | re.IGNORECASE,
        ),
        6,
    ),
    SecretRule("access", re.compile(r"(?P<value>AKIA[A-Z0-9]+)"), 20),
    SecretRule("hex", re.compile(r"(?<![0-9a-f])(?P<value>[0-9a-f]{24,})"), 24),
)

# Candidates for the character models. Shorter strings cannot be classified reliably.
RANDOM_STRING_RULE = SecretRule(
    "random", re.compile(r"(?<![\w+/-])(?P<value>[\w+/-]{16,}={0,2})", re.ASCII), 16
)

# Minimum log-likelihood ratio, in nats, to flag a candidate as a secret.
MIN_SCORE = 16.0

BATCH_BYTES = 1 << 20

_SECRETS_ARROW_TYPE = pa.list_(
    pa.struct(
        zip(
            Secret._fields,
            (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.int64()),
        )
    )
)


def find_secrets(
    docs: DataFrame,
    models: CharacterModels,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Add `secrets`: the `kind`, `start`, `end` and `score` of each, ordered by start, then rule.

    Offsets are in code points, and `end` is exclusive. Each rule keeps its leftmost non-overlapping
    matches regardless of score. A candidate scoring at least `min_score` is added as 'random'
    unless a single rule match covers it. Spans of different kinds may overlap.

    Each secret also has `match_start`, the offset of the full match. For an assignment, where only
    the value is the secret, it points to the name. For all other kinds it equals `start`.

    Texts are scanned in full, and null or empty texts have no secrets. All rows are preserved,
    including duplicates, and empty input yields empty output. An existing `secrets` column is
    replaced; all other columns are kept.
    """

    @arrow_udf(from_arrow_type(_SECRETS_ARROW_TYPE))
    def find(texts: pa.Array) -> pa.Array:
        return pa.array(
            [secrets for _, secrets in _scan_texts(texts, models, min_score)],
            _SECRETS_ARROW_TYPE,
        )

    add_package_to_worker_path(docs.sparkSession)
    return docs.withColumn("secrets", find(make_valid_utf8(frames.text_or_empty(text))))


def redact_secrets(
    docs: DataFrame,
    models: CharacterModels,
    min_score: float = MIN_SCORE,
    placeholder: str = "<SECRET>",
    text: str = "text",
) -> DataFrame:
    """Replace the spans from `find_secrets` with `placeholder`, merging any that touch or overlap.

    All rows and all other columns are preserved, and null texts stay null.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        results = _scan_texts(texts, models, min_score)
        return pa.array(
            [_redact_text(*result, placeholder) for result in results], pa.string()
        )

    add_package_to_worker_path(docs.sparkSession)
    redacted = redact(make_valid_utf8(frames.text_or_empty(text)))
    return docs.withColumn(text, when(isnotnull(text), redacted))


def _scan_texts(
    texts: pa.Array, models: CharacterModels, min_score: float
) -> Iterator[tuple[str, list[Secret]]]:
    """Yield each text with its secrets, scoring all candidates in a batch of texts at once."""
    for batch_slice in arrays.iter_chunk_slices(texts, BATCH_BYTES):
        batch = [
            (text, _find_candidates(text)) for text in texts[batch_slice].to_pylist()
        ]
        values = [
            text[span.start : span.end] for text, spans in batch for span in spans
        ]
        scores = iter(models.scores(values).tolist())
        for text, spans in batch:
            scored = [span._replace(score=next(scores)) for span in spans]
            yield text, [
                s
                for s in scored
                if s.kind != RANDOM_STRING_RULE.kind or s.score >= min_score
            ]


def _find_candidates(text: str) -> list[Secret]:
    """Return the rule matches, plus the random-string candidates that no rule match covers."""
    matches = [
        Secret(rule.kind, *match.span("value"), score=0.0, match_start=match.start())
        for rule in (*RULES, RANDOM_STRING_RULE)
        for match in rule.pattern.finditer(text)
        if len(match["value"]) >= rule.min_length
    ]
    spans, max_end = [], 0
    for span in sorted(matches, key=lambda span: span.start):
        if span.kind != RANDOM_STRING_RULE.kind or span.end > max_end:
            spans.append(span)
        max_end = max(max_end, span.end)
    return spans


def _redact_text(text: str, secrets: Sequence[Secret], placeholder: str) -> str:
    parts, cursor = [], 0
    for secret in secrets:
        if secret.start > cursor or not parts:
            parts += [text[cursor : secret.start], placeholder]
        cursor = max(cursor, secret.end)
    return "".join([*parts, text[cursor:]])
