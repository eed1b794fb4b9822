"""Combine the base models using stacked generalisation (Wolpert, 1992)."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.models.boosting import (
    PRESETS,
    Boosters,
    Overrides,
    fit_booster,
    settings_for,
    with_probabilities,
)
from claimsift.models.forest import Forest
from claimsift.models.training_set import TrainingSet
from claimsift.preparation.splitting import class_sizes
from claimsift.schema import ID, LABEL
from claimsift.session import run_concurrently, create_small_dataframe
from claimsift.sources import files
from claimsift.sources.scratch import materialize, release_shuffles, scratch_scope

MAX_ITERATIONS = 1000
TOLERANCE = 1e-14
INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class MetaLearner:
    """A logistic regression on the raw probabilities of the base models."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, score_cols: Mapping[str, Column | str]
    ) -> "MetaLearner | None":
        """Minimise the summed log loss plus half the squared weights. Return ``None`` if either class is missing.

        ``score_cols`` maps each model name to its score column.
        """
        with scratch_scope(df.sparkSession):
            examples = materialize(
                df.select(LABEL, F.array(*score_cols.values()).alias("scores")),
                "scores",
            )
            class_counts = class_sizes(examples)
            if not all(class_counts.values()):
                return None
            # Spark averages the loss over the rows, so divide the L2 penalty by the row count too.
            reg_param = 1 / sum(class_counts.values())
            estimator = LogisticRegression(
                labelCol=LABEL,
                regParam=reg_param,
                standardization=False,
                maxIter=MAX_ITERATIONS,
                tol=TOLERANCE,
            )
            model = estimator.fit(
                examples.select(LABEL, array_to_vector("scores").alias("features"))
            )
        return cls(
            model.intercept,
            dict(zip(score_cols, model.coefficients.toArray().tolist())),
        )

    @classmethod
    def fit_logged(cls, scored: DataFrame) -> "MetaLearner | None":
        """Fit on ``(model_name, claim_id, score, is_fraud)`` rows, using only claims scored by every model."""
        scored = materialize(scored, "scores")
        model_names = sorted(
            row.model_name for row in scored.select("model_name").distinct().collect()
        )
        if not model_names:
            return None
        scores = F.array(
            *(
                F.max(F.when(F.col("model_name") == name, F.col("score")))
                for name in model_names
            )
        )
        fully_scored = (
            scored.groupBy(ID, LABEL)
            .agg(scores.alias("scores"))
            .filter(F.forall("scores", F.isnotnull))
        )
        return cls.fit(
            fully_scored,
            {name: F.col("scores")[index] for index, name in enumerate(model_names)},
        )

    def probability(self, score_cols: Mapping[str, str]) -> Column:
        """Return the ensemble probability, given each model's score column."""
        log_odds = sum(
            (weight * F.col(score_cols[name]) for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-log_odds))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        files.write_json(spark, f"{model_dir}/meta_learner.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "MetaLearner":
        return cls(**files.read_json(spark, f"{model_dir}/meta_learner.json"))


def coefficient_table(spark: SparkSession, learner: MetaLearner | None) -> DataFrame:
    terms = (
        []
        if learner is None
        else [*learner.weights.items(), (INTERCEPT, learner.intercept)]
    )
    return create_small_dataframe(spark, terms, "term string, coefficient double")


def fit_boosters(
    data: TrainingSet,
    holdout_folds: Sequence[int],
    model_names: Sequence[str] = tuple(PRESETS),
    settings: Overrides | None = None,
    pretrained: Mapping[str, Mapping[int, Forest]] | None = None,
) -> dict[int, Boosters]:
    """Fit each model once per holdout fold, concurrently. Models with the same oversampling share training data.

    ``pretrained`` holds models, keyed by name and fold, with the same settings except for more trees.
    Trees never depend on later ones, so these models are truncated instead of refitted.
    """
    configs = {name: settings_for(name, settings) for name in model_names}
    variants = list(
        product(holdout_folds, {config.oversampling for config in configs.values()})
    )
    examples = dict(
        zip(
            variants,
            run_concurrently(
                data.spark, [partial(data.examples, *args) for args in variants]
            ),
        )
    )

    def fit(fold: int, name: str) -> Forest:
        if pretrained and fold in pretrained.get(name, {}):
            return pretrained[name][fold].first(configs[name].trees)
        train_df, class_counts = examples[fold, configs[name].oversampling]
        return fit_booster(train_df, configs[name], class_counts)

    jobs = list(product(holdout_folds, model_names))
    # Fitting on all claims caches them and uses every executor, so run those fits sequentially.
    max_workers = (
        len(jobs) if all(config.max_fit_claims for config in configs.values()) else 1
    )
    models = dict(
        zip(
            jobs,
            run_concurrently(
                data.spark, [partial(fit, *args) for args in jobs], max_workers
            ),
        )
    )
    release_shuffles(data.spark)
    return {
        fold: {name: models[fold, name] for name in model_names}
        for fold in holdout_folds
    }


def score_out_of_fold(
    data: TrainingSet, models_by_fold: Mapping[int, Boosters]
) -> DataFrame:
    """Return every training claim with its fold and each model's out-of-fold probability."""
    scored = (
        with_probabilities(data.validation(fold), models_by_fold[fold]).drop("vector")
        for fold in data.folds
    )
    return reduce(DataFrame.union, scored)
