"""Text quality scoring with an interpretable additive model built from lookup tables.

Scores depend only on the text, so duplicate texts get the same score and IDs may be null or duplicated.
Null text is scored as an empty string. If there are no usable labels, every score is 0.5.
Texts are never truncated. Empty input produces empty output, and other columns are preserved
unless their names collide with an output column.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.llm.additive_model import AdditiveModel, Term
from claimsift.llm.frames import (
    sample_labelled_documents,
    temp_column_name,
    with_struct_fields,
)
from claimsift.llm.learning import sigmoid
from claimsift.llm.statistics import (
    FEATURES,
    MAX_TRAINING_ROWS,
    feature_vector,
    build_training_matrix,
)
from claimsift.session import create_small_dataframe
from claimsift.sources.files import read_json, write_json

NUM_INTERACTION_PAIRS = 6


class QualityClassifier(NamedTuple):
    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        num_pairs: int = NUM_INTERACTION_PAIRS,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> "QualityClassifier":
        """Train on the full text of at most ``max_training_rows`` documents whose ``label_col`` is 0 or 1."""
        return cls(
            AdditiveModel.fit(
                *build_training_matrix(
                    sample_labelled_documents(
                        docs, labels, label_col, max_training_rows
                    )
                ),
                num_pairs
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, in one pass without a shuffle."""
        model = self.model

        @F.arrow_udf("double")
        def predict_probability(vectors: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    model.log_odds(
                        vectors.flatten().to_numpy().reshape(-1, len(FEATURES))
                    )
                )
            )

        features_col = temp_column_name()
        return (
            with_struct_fields(docs, F.struct(feature_vector().alias(features_col)))
            .withColumn("score", predict_probability(features_col))
            .drop(features_col)
        )

    def lookup_tables(self, spark: SparkSession) -> DataFrame:
        """Return one row per lookup table entry with its features, bin upper bounds and log-odds contribution."""
        entries = [
            (
                [FEATURES[feature] for feature in term.features],
                [
                    [*edges, math.inf][index]
                    for edges, index in zip(term.edges, bin_indices)
                ],
                log_odds,
            )
            for term in self.model.terms
            for bin_indices, log_odds in np.ndenumerate(term.table)
        ]
        return create_small_dataframe(
            spark,
            entries,
            "features array<string>, up_to array<double>, log_odds double",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        terms = [
            [
                term.features,
                [edges.tolist() for edges in term.edges],
                term.table.tolist(),
            ]
            for term in self.model.terms
        ]
        write_json(spark, path, {"intercept": self.model.intercept, "terms": terms})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        model_data = read_json(spark, path)
        terms = [
            Term(tuple(feature_indices), tuple(map(np.array, edges)), np.array(table))
            for feature_indices, edges, table in model_data["terms"]
        ]
        return cls(AdditiveModel(model_data["intercept"], terms))
