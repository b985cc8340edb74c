"""Character-level Markov chains that distinguish generated keys from ordinary identifiers.

There is one chain for ordinary strings, and one for each family of random strings, since a hex key
and a Base64 key have little in common. Spark counts character bigrams in labelled samples. Only
these counts, a few thousand per label regardless of sample size, are collected to the driver.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    create_map,
    date_from_unix_date,
    explode,
    get,
    initcap,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    sequence,
    size,
    substring,
    transform,
    translate,
    upper,
    xxhash64,
)

from funnelhouse.functions.columns import named
from funnelhouse.llm import arrays, frames
from funnelhouse.operators.totals import stack

ORDINARY = "ordinary"

# Characters used in keys and identifiers, grouped into classes for smoothing sparse counts.
CHARACTER_CLASSES = (
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "AEIOUY",
    "BCDFGHJKLMNPQRSTVWXZ",
    string.digits,
    "_-/",
    "+",
)
ALPHABET = "".join(CHARACTER_CLASSES)

# Interpolation weight of the class-level model in each transition probability.
CLASS_SHARE = 0.1

# Alphabets commonly used for generated keys.
KEY_ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base64": string.ascii_letters + string.digits + "+/",
    "url_base64": string.ascii_letters + string.digits + "-_",
}

# Words that are common in source code identifiers but rare in a prose corpus.
CODE_WORDS = """
    abstract access account adapter address amd64 application archive argument array async
    attribute authentication background base64 bean binary block buffer builder bundle button cache
    callback change check child class client column command component config connection container
    content context controller copy count create current custom data database debug default delete
    dependency directory display document download driver element enabled engine environment error
    event example exception execute expected export extension factory field file filter first
    format function generate get global group handler header height html http image impl import
    index initialize input instance int32 interface invalid ipv4 item java job json key layout
    length library link list loader local lookup manager map max message method min model module
    name network next node null number object offset option output package page parse password path
    pixel pointer pool print private process product project property provider proxy public python3
    query queue read remove request resource response result retry runtime search server service
    session set settings sha256 singleton size source sql start status storage stream string submit
    system table template test text thread timeout type update url user utf8 util v1 v2 value
    version view widget width window with worker write x86 xml zone
""".split()

# Scores are fixed-point integers (thousandths of a nat), so summation order does not affect them.
_UNITS_PER_NAT = 1_000
_BARRIER = -(1 << 40)

_CODES = np.full(256, len(ALPHABET), np.uint8)
_CODES[list(ALPHABET.encode())] = np.arange(len(ALPHABET))
_CLASS_OF = np.repeat(
    np.arange(len(CHARACTER_CLASSES)), list(map(len, CHARACTER_CLASSES))
)

# Bigrams found in padding and separator lines, which must not score as keys at any length.
_IS_FILLER = np.array(
    [[a == b or not (a.isalnum() or b.isalnum()) for b in ALPHABET] for a in ALPHABET]
)


@dataclass(frozen=True)
class CharacterModels:
    """Bigram log-likelihood ratios of each random string family against ordinary strings."""

    families: tuple[str, ...]
    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, samples_df: DataFrame, text_col: str = "text", label_col: str = "label"
    ) -> CharacterModels:
        """Fit the models on strings labelled `ORDINARY` or with a random string family name.

        Null texts and labels, and characters outside `ALPHABET`, are skipped. Samples are not
        deduplicated. Raises ValueError if either kind of label has no bigrams.
        """
        bigrams = regexp_extract_all(col(text_col), lit(r"(?=([\w+/-]{2}))"), 1)
        bigrams_df = samples_df.select(
            col(label_col).cast("string"), explode(bigrams)
        ).toDF("of", "pair")
        counts: dict[str, np.ndarray] = {}
        for label, bigram, count in (
            bigrams_df.dropna().groupBy("of", "pair").count().collect()
        ):
            matrix = counts.setdefault(label, np.zeros((len(ALPHABET), len(ALPHABET))))
            matrix[ALPHABET.index(bigram[0]), ALPHABET.index(bigram[1])] = count

        families = tuple(sorted(counts.keys() - {ORDINARY}))
        if ORDINARY not in counts or not families:
            raise ValueError(
                f"Samples are needed both with the label {ORDINARY!r} and another"
            )
        ordinary_probs = _estimate_transition_probs(counts[ORDINARY])
        ratios = np.log(
            [
                _estimate_transition_probs(counts[family]) / ordinary_probs
                for family in families
            ]
        )
        ratios[:, _IS_FILLER] = ratios[:, _IS_FILLER].clip(max=0)
        return cls(families, np.rint(ratios * _UNITS_PER_NAT).astype(np.int64))

    def scores(self, candidates: Sequence[str]) -> np.ndarray:
        """Return the log-likelihood ratio, in nats, of each string's highest-scoring substring.

        Scoring substrings detects a key even when it follows a long ordinary prefix.
        """
        if not candidates:
            return np.zeros(0)
        joined_bytes = f"{' '.join(candidates)}  ".encode("ascii", "replace")
        codes = _CODES[np.frombuffer(joined_bytes, np.uint8)]
        starts = arrays.lengths_to_offsets(
            [len(candidate) + 1 for candidate in candidates]
        )[:-1]
        max_scores = np.zeros(len(candidates), np.int64)
        for ratios in self.log_ratios:
            # Penalize characters outside the alphabet so the best substring never spans one.
            bigram_scores = np.pad(ratios, (0, 1), constant_values=_BARRIER)[
                codes[:-1], codes[1:]
            ]
            prefix_sums = arrays.lengths_to_offsets(bigram_scores)
            substring_scores = (prefix_sums - np.minimum.accumulate(prefix_sums))[1:]
            max_scores = np.maximum(
                max_scores, np.maximum.reduceat(substring_scores, starts)
            )
        return max_scores / _UNITS_PER_NAT


def build_labelled_samples(
    docs_df: DataFrame,
    max_documents: int = 200,
    samples_per_family: int = 2_000,
    text_col: str = "text",
) -> DataFrame:
    """Generate synthetic samples (`text`, `label`) for a corpus with no hand-labelled data.

    Each of `KEY_ALPHABETS` yields `samples_per_family` random strings. Ordinary samples are
    numbers, dates and identifiers in common naming styles, built from `CODE_WORDS` and words from
    up to `max_documents` documents, which are sampled by a hash of their text.
    """
    spark = docs_df.sparkSession
    phrases_df = stack(
        _sample_code_phrases(spark, samples_per_family),
        _sample_corpus_phrases(docs_df, max_documents, text_col),
    )
    ordinary_df = stack(
        _generate_identifiers(phrases_df), _numbers(spark, samples_per_family)
    )
    return stack(
        ordinary_df.withColumn("label", lit(ORDINARY)),
        generate_random_keys(spark, samples_per_family),
    )


def generate_random_keys(
    spark: SparkSession, samples_per_family: int, length: int = 48
) -> DataFrame:
    """Generate reproducible uniform random keys (`text`, `label`) for each of `KEY_ALPHABETS`."""
    alphabets = create_map(
        *(lit(part) for item in KEY_ALPHABETS.items() for part in item)
    )
    seeds_df = spark.range(0, samples_per_family, 1, 1).select("id", explode(alphabets))

    def sample_character(position: Column) -> Column:
        return substring(
            "value", _seeded_index(F.length("value"), "id", "key", position) + 1, 1
        )

    characters = transform(sequence(lit(1), lit(length)), sample_character)
    return seeds_df.select(*named(text=array_join(characters, ""), label="key"))


def _estimate_transition_probs(counts: np.ndarray) -> np.ndarray:
    """Estimate character transition probabilities with class-based smoothing."""
    membership = np.eye(len(CHARACTER_CLASSES))[_CLASS_OF]
    class_counts = membership.T @ counts @ membership + 1
    class_probs = (
        class_counts / class_counts.sum(axis=1, keepdims=True) / membership.sum(axis=0)
    )[_CLASS_OF]
    class_probs = class_probs[:, _CLASS_OF]
    bigram_probs = (counts + class_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    return (1 - CLASS_SHARE) * bigram_probs + CLASS_SHARE * class_probs


def _sample_code_phrases(spark: SparkSession, count: int) -> DataFrame:
    seeds_df = spark.range(0, count, 1, 1).select(
        *named(seed="id", pool=lit(CODE_WORDS))
    )
    return _sample_word_triples(seeds_df)


def _sample_corpus_phrases(
    docs_df: DataFrame, max_documents: int, text_col: str, phrases_per_doc: int = 10
) -> DataFrame:
    """Sample phrases from standalone lowercase words, which are assumed not to be secrets."""
    texts_df = docs_df.select(
        *named(text=frames.text_or_empty(text_col), order=xxhash64(text_col))
    )
    sampled_df = texts_df.filter("text != ''").orderBy("order").limit(max_documents)
    words = regexp_extract_all("text", lit(r"(?<!\S)[a-z]{3,15}(?!\S)"), 0)
    vocab_df = frames.with_non_inlined_column(
        sampled_df, "pool", array_distinct(words)
    ).filter("size(pool) > 0")
    draws_df = vocab_df.select(
        "pool", "order", explode(sequence(lit(1), lit(phrases_per_doc))).alias("n")
    )
    return _sample_word_triples(draws_df.withColumn("seed", xxhash64("order", "n")))


def _sample_word_triples(seeds_df: DataFrame) -> DataFrame:
    words = (get("pool", _seeded_index(size("pool"), "seed", lit(n))) for n in range(3))
    return seeds_df.select(array(*words).alias("words"))


def _generate_identifiers(phrases_df: DataFrame) -> DataFrame:
    pascal_case = replace(initcap(array_join("words", " ")), lit(" "))
    first = get("words", 0)
    rest = regexp_replace(pascal_case, "^.[^A-Z]*", "")
    number = _seeded_index(lit(2_100), "words").cast("string")
    styles = [
        pascal_case,
        concat(first, rest),
        concat(upper(first), rest),
        concat(first, right(number, lit(2)), rest, right(number, lit(1))),
        upper(array_join("words", "_")),
        concat_ws("_", first, rest),
        concat_ws("/", first, rest, number),
        concat_ws("-", initcap(first), number, rest),
        *(array_join("words", separator) for separator in ("", "_", "-", "/")),
    ]
    return phrases_df.select(explode(array(*styles)).alias("text"))


def _numbers(spark: SparkSession, count: int) -> DataFrame:
    digits = pmod(xxhash64("id"), lit(10**16)).cast("string")
    iso_date = date_from_unix_date(_seeded_index(lit(25_000), "id")).cast("string")
    variants = array(
        digits, iso_date, translate(iso_date, "-", "/"), translate(iso_date, "-", "_")
    )
    return spark.range(0, count, 1, 1).select(explode(variants).alias("text"))


def _seeded_index(num_choices: Column, *seed_cols: Column | str) -> Column:
    return pmod(xxhash64(*seed_cols), num_choices).cast("int")
