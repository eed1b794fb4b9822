"""Queries that train, compare and apply the fraud models.

``settings`` overrides the preset hyperparameters, including the default of 500 trees. Models, reports and trials
are saved under ``output``; if it is omitted, they go to the scratch directory and last until the application ends.
"""

from pyspark.sql import DataFrame, SparkSession

from claimsift.functions.risk import is_flagged
from claimsift.models import experiments
from claimsift.models.boosting import Overrides
from claimsift.models.curves import CURVE_COLUMNS, Curve
from claimsift.models.ensemble import FraudModels
from claimsift.models.explanations import explain
from claimsift.models.stacking import (
    MetaLearner,
    coefficient_table,
    fit_boosters,
    score_out_of_fold,
)
from claimsift.models.training_set import TrainingSet
from claimsift.models.tuning import MAX_SECONDS, MAX_TRIALS, TREE_RANGE, Search
from claimsift.plans.retrain import retrain
from claimsift.plans.score import score
from claimsift.plans.train import train, tune, tune_and_train
from claimsift.preparation.splitting import FOLDS
from claimsift.queries.tables import (
    history,
    read_labelled_scores,
    read_new_batch,
    output_path,
    table_path,
)
from claimsift.schema import ID
from claimsift.session import create_small_dataframe
from claimsift.sources.scratch import materialize, scratch_scope

Settings = Overrides | None
Folder = str | None


def _training_set(
    spark: SparkSession, data_dir: str, folds: int = FOLDS
) -> TrainingSet:
    return TrainingSet.holding_out(history(spark, data_dir), folds)


def _train_stack(
    spark: SparkSession, data_dir: str, settings: Settings, folds: int
) -> FraudModels:
    return FraudModels.train_stack(_training_set(spark, data_dir, folds), settings)


def _save_models(
    spark: SparkSession, data_dir: str, models: FraudModels, output: Folder
) -> str:
    model_dir = output_path(spark, output, "models")
    models.scoring_against(spark, table_path(data_dir, "claims")).save(spark, model_dir)
    return model_dir


def train_and_save_stack(
    spark: SparkSession, data_dir: str, settings: Settings, folds: int, output: Folder
) -> str:
    """Train the stacked ensemble on the history, save it and return its directory. Training tables are cleaned up."""
    model_dir = output_path(spark, output, "models")
    with scratch_scope(spark):
        models = _train_stack(spark, data_dir, settings, folds)
        models.scoring_against(spark, table_path(data_dir, "claims")).save(
            spark, model_dir
        )
    return model_dir


def _train_boosted(
    spark: SparkSession,
    data_dir: str,
    model_name: str,
    settings: Settings,
    output: Folder,
) -> DataFrame:
    dataset = _training_set(spark, data_dir)
    models = FraudModels.train(dataset, [model_name], settings)
    _save_models(spark, data_dir, models, output)
    return models.score(dataset.held_out()).withColumnRenamed(
        "score", "fraud_probability"
    )


def train_boosted_sampled(
    spark: SparkSession, data_dir: str, settings: Settings = None, output: Folder = None
) -> DataFrame:
    """Train boosted trees with row and column subsampling and an upweighted fraud class, then score the holdout set."""
    return _train_boosted(spark, data_dir, "sampled", settings, output)


def train_boosted_deep(
    spark: SparkSession, data_dir: str, settings: Settings = None, output: Folder = None
) -> DataFrame:
    """Train deeper boosted trees with column subsampling and balanced classes, then score the holdout set."""
    return _train_boosted(spark, data_dir, "deep", settings, output)


def train_boosted_balanced(
    spark: SparkSession, data_dir: str, settings: Settings = None, output: Folder = None
) -> DataFrame:
    """Train boosted trees with balanced classes and no subsampling, then score the holdout set."""
    return _train_boosted(spark, data_dir, "balanced", settings, output)


def out_of_fold_scores(
    spark: SparkSession, data_dir: str, settings: Settings = None, folds: int = FOLDS
) -> DataFrame:
    """Compute out-of-fold probabilities from the three base models for every labelled claim."""
    dataset = TrainingSet.build(history(spark, data_dir), folds=folds)
    return score_out_of_fold(
        dataset, fit_boosters(dataset, dataset.folds, settings=settings)
    )


def fit_meta_learner(
    spark: SparkSession, data_dir: str, output: Folder = None
) -> DataFrame:
    """Fit a logistic regression meta-learner on the logged models' scores, save it and return its coefficients."""
    learner = MetaLearner.fit_logged(read_labelled_scores(spark, data_dir))
    if learner:
        learner.save(spark, output_path(spark, output, "models"))
    return coefficient_table(spark, learner)


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = None,
    folds: int = FOLDS,
    output: Folder = None,
) -> DataFrame:
    """Train and save the stacked ensemble, write its evaluation report and return its holdout predictions."""
    output_dirs = output_path(spark, output, "models"), output_path(
        spark, output, "report"
    )
    return train(spark, table_path(data_dir, "claims"), *output_dirs, settings, folds)


def score_new_claims(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = None,
    folds: int = FOLDS,
    output: Folder = None,
) -> DataFrame:
    """Train, save and reload the stacked ensemble, then return predictions and risk bands for the new batch."""
    paths = table_path(data_dir, "new_claims"), output_path(
        spark, output, "predictions.parquet"
    )
    return score(
        spark, *paths, train_and_save_stack(spark, data_dir, settings, folds, output)
    )


def model_save_reload(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = None,
    folds: int = FOLDS,
    output: Folder = None,
) -> DataFrame:
    """Score the new batch with each model before and after a save/load round trip that includes preprocessing."""
    trained = _train_stack(spark, data_dir, settings, folds)
    loaded = FraudModels.load(spark, _save_models(spark, data_dir, trained, output))

    def score_new_batch(models: FraudModels, output_column: str) -> DataFrame:
        features = models.recipe.apply(
            read_new_batch(spark, data_dir), history(spark, data_dir)
        )
        return materialize(
            models.score_all(features.select(ID, "vector")).withColumnRenamed(
                "score", output_column
            ),
            "scores",
        )

    scores_before = score_new_batch(trained, "probability_before")
    scores_after = score_new_batch(loaded, "probability_after")
    return scores_before.join(scores_after, [ID, "model_name"])


def score_explanations(
    spark: SparkSession, data_dir: str, settings: Settings = None, folds: int = FOLDS
) -> DataFrame:
    """Compute each feature's contribution to the stacked ensemble's log-odds for every new claim."""
    models = FraudModels.load(
        spark, train_and_save_stack(spark, data_dir, settings, folds, None)
    )
    return explain(
        models,
        models.recipe.apply(read_new_batch(spark, data_dir), history(spark, data_dir)),
    )


def feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = None
) -> DataFrame:
    """Return the 20 most important features of each base model."""
    return FraudModels.train(
        _training_set(spark, data_dir), settings=settings
    ).importances(spark)


def compare_models(
    spark: SparkSession, data_dir: str, settings: Settings = None, folds: int = FOLDS
) -> DataFrame:
    """Evaluate the three base models and their stacked ensemble on the same holdout set."""
    dataset = _training_set(spark, data_dir, folds)
    return experiments.model_comparison(
        FraudModels.train_stack(dataset, settings), dataset.held_out()
    )


def compare_rebalancing(
    spark: SparkSession, data_dir: str, settings: Settings = None
) -> DataFrame:
    """Evaluate the effect of class weighting and oversampling on the latest 20% of labelled claims."""
    dataset = TrainingSet.holding_out(history(spark, data_dir), split="temporal")
    return experiments.rebalancing_comparison(dataset, settings=settings)


def temporal_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = None, folds: int = FOLDS
) -> DataFrame:
    """Score the latest 20% of labelled claims with a stacked ensemble trained only on the earlier claims."""
    scored = experiments.backtest(history(spark, data_dir), settings, folds)
    return scored.withColumn("fraud_prediction", is_flagged("score")).withColumnRenamed(
        "score", "fraud_probability"
    )


def validation_curve(
    spark: SparkSession, data_dir: str, settings: Settings = None
) -> DataFrame:
    """Compute the ``sampled`` model's holdout average precision after each tree, to guide early stopping."""
    dataset = _training_set(spark, data_dir)
    booster = FraudModels.train(dataset, ["sampled"], settings).boosters["sampled"]
    return create_small_dataframe(
        spark, Curve.measure(booster, dataset.held_out()).rows(), CURVE_COLUMNS
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = None,
    folds: int = FOLDS,
    output: Folder = None,
) -> DataFrame:
    """Compare the current ensemble with one retrained with the feed's corrections and labels; report which is kept."""
    output_dirs = output_path(spark, output, "models"), output_path(
        spark, output, "report"
    )
    return retrain(
        spark,
        table_path(data_dir, "claims"),
        table_path(data_dir, "claim_feed"),
        *output_dirs,
        settings,
        folds
    )


def tune_hyperparameters(
    spark: SparkSession,
    data_dir: str,
    search: Search = Search(),
    max_trials: int = MAX_TRIALS,
    max_seconds: float = MAX_SECONDS,
    folds: int = FOLDS,
    output: Folder = None,
) -> DataFrame:
    """Run a random search for one base model, scored by cross-validated average precision. Takes up to an hour."""
    search_dir = output_path(spark, output, "search")
    trials = tune(
        spark,
        table_path(data_dir, "claims"),
        search_dir,
        search,
        max_trials,
        max_seconds,
        folds,
    )
    return (
        trials if search.with_leaf_limits else trials.drop("min_leaf_size", "min_gain")
    )


def tune_in_three_trials(
    spark: SparkSession, data_dir: str, output: Folder = None
) -> DataFrame:
    """Run the first three trials of :func:`tune_hyperparameters`, which can resume from the same ``output``."""
    return tune_hyperparameters(spark, data_dir, max_trials=3, output=output)


def tune_and_train_stack(
    spark: SparkSession,
    data_dir: str,
    tree_range: tuple[int, int] = TREE_RANGE,
    max_trials: int = MAX_TRIALS,
    max_seconds: float = MAX_SECONDS,
    folds: int = FOLDS,
    output: Folder = None,
) -> DataFrame:
    """Return each base model's best hyperparameters and the tuned ensemble's metrics. Takes up to an hour per model."""
    paths = table_path(data_dir, "claims"), output_path(spark, output, "tuned")
    return tune_and_train(
        spark, *paths, max_trials, max_seconds, folds, tree_range=tree_range
    )


def tune_in_two_trials_and_train_stack(
    spark: SparkSession, data_dir: str, output: Folder = None
) -> DataFrame:
    """Run :func:`tune_and_train_stack` with two trials per model. Tuning can resume from the same ``output``."""
    return tune_and_train_stack(spark, data_dir, max_trials=2, output=output)
