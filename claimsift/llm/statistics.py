"""Text features for the quality rules and quality classifier, computed with built-in Spark functions."""

import string
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.llm.expressions import (
    WORD_PATTERN,
    index_range,
    find_all,
    let,
    text_or_empty,
)

MAX_TRAINING_ROWS = 50_000

# Maps each ratio feature to its (numerator, denominator) counts.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
}
FEATURES = ("n_words", *_RATIOS)

# These characters dominate typical text but are in no counted class. Stripping them once speeds up later passes.
_NON_SYMBOL_PATTERN = f"[ {string.ascii_lowercase}]+"


def text_counts(text: Column) -> Column:
    """Return a struct of word, line and character counts for the full text. Words are split on ASCII whitespace.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by any trigram that occurs more than once.
    """

    def build_counts(words: Column, lines: Column, stripped_text: Column) -> Column:
        def count_chars(char_class: str) -> Column:
            return F.length(F.regexp_replace(stripped_text, f"[^{char_class}]+", ""))

        count_exprs = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_digits": count_chars("0-9"),
            "n_punctuation": count_chars(r"\p{P}"),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in count_exprs.items())
        )

    parsed_text = F.struct(
        find_all(text, WORD_PATTERN).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_replace(text, _NON_SYMBOL_PATTERN, "").alias("rest"),
    )
    return let(
        parsed_text,
        lambda parsed: build_counts(parsed["words"], parsed["lines"], parsed["rest"]),
    )


def features(counts: Column) -> dict[str, Column]:
    """Compute the :data:`FEATURES` from a text's counts. All features are 0 if the text has no words."""
    ratios = {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }
    return {"n_words": counts["n_words"].cast("double"), **ratios}


def feature_vector() -> Column:
    return let(
        text_counts(text_or_empty()), lambda counts: F.array(*features(counts).values())
    )


def build_training_matrix(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the feature matrix and labels of a labelled sample, with one row per ID, sorted by ID."""
    features_df = sample.select("doc_id", "label", feature_vector().alias("vector"))
    sorted_rows = sorted(
        features_df.groupBy("doc_id", "label")
        .agg(F.min("vector").alias("vector"))
        .collect()
    )
    feature_matrix = np.array([row.vector for row in sorted_rows]).reshape(
        -1, len(FEATURES)
    )
    return feature_matrix, np.array([row.label == 1 for row in sorted_rows], bool)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Trigrams are first sorted by numeric hash, and only those with a duplicate hash are compared as strings.
    """

    def pack_hash_and_start(start: Column) -> Column:
        return (
            F.shiftleft(
                F.hash(words[start], words[start + 1], words[start + 2]).cast("long"),
                32,
            )
            + start
        )

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(words, start + 1, 3)).alias("phrase"),
            start.alias("start"),
        )

    candidates = _filter_to_duplicates(
        F.transform(index_range(F.size(words) - 2), pack_hash_and_start),
        lambda packed: F.shiftright(packed, 32),
    )
    duplicates = _filter_to_duplicates(
        F.transform(candidates, unpack_trigram), lambda trigram: trigram["phrase"]
    )
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(duplicates["start"], lambda i: F.array(i, i + 1, i + 2))
            )
        )
    )


def _filter_to_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose ``key`` occurs more than once. Sorting the values must make equal keys adjacent."""

    def find_adjacent_duplicates(sorted_values: Column) -> Column:
        pair_starts = F.filter(
            index_range(F.size(sorted_values) - 1),
            lambda i: key(sorted_values[i]) == key(sorted_values[i + 1]),
        )
        duplicate_indices = F.array_distinct(
            F.flatten(F.transform(pair_starts, lambda i: F.array(i, i + 1)))
        )
        return F.transform(duplicate_indices, lambda i: sorted_values[i])

    return let(F.sort_array(values), find_adjacent_duplicates)
