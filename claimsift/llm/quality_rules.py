"""Document quality filtering with two fixed rules and a learned, interpretable decision list.

Statistics and rules are Spark expressions evaluated in a single pass without a shuffle. Null text has no
words, so it fails the fixed rules. If there are no usable labels, the list is empty and only the fixed rules
apply. Rows are evaluated independently, so duplicate rows and null IDs need no special handling.
Texts are never truncated. Empty input produces empty output, and other columns are preserved
unless their names collide with an output column.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.llm.decision_list import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from claimsift.llm.expressions import let, text_or_empty
from claimsift.llm.frames import sample_labelled_documents, with_struct_fields
from claimsift.llm.statistics import (
    FEATURES,
    MAX_TRAINING_ROWS,
    features,
    text_counts,
    build_training_matrix,
)

TOO_SHORT = Rule((Condition("n_words", False, 49),))
TOO_REPETITIVE = Rule((Condition("repeat_word_share", True, 0.5),))
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> list[Rule]:
    """Learn rules to reject documents labelled 0 that pass the fixed rules, from up to ``max_training_rows`` labels."""
    feature_matrix, is_good = build_training_matrix(
        sample_labelled_documents(docs, labels, label_col, max_training_rows)
    )
    passes_fixed_rules = ~_fails_fixed_rules(dict(zip(FEATURES, feature_matrix.T)))
    return learn_rules(
        dict(zip(FEATURES, feature_matrix[passes_fixed_rules].T)),
        ~is_good[passes_fixed_rules],
    )


def with_quality_result(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the :data:`REPORTED_COUNTS`, ``base_failed``, ``kept`` and ``rejected_by`` (the first matching rule)."""
    return with_struct_fields(docs, _evaluate_rules(rules))


def drop_rejected(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Filter out documents that match any fixed or learned rule."""
    return docs.filter(F.coalesce(_evaluate_rules(rules)["kept"], F.lit(False)))


def _evaluate_rules(rules: Sequence[Rule]) -> Column:
    def build_result(counts: Column) -> Column:
        rejected_by = first_matching_rule(
            [TOO_SHORT, TOO_REPETITIVE, *rules], features(counts)
        )
        return F.struct(
            *(counts[name].alias(name) for name in REPORTED_COUNTS),
            _fails_fixed_rules(features(counts)).alias("base_failed"),
            rejected_by.isNull().alias("kept"),
            rejected_by.alias("rejected_by"),
        )

    return let(text_counts(text_or_empty()), build_result)


def _fails_fixed_rules(feature_values: Mapping):
    return TOO_SHORT.fires(feature_values) | TOO_REPETITIVE.fires(feature_values)
