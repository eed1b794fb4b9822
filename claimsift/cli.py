"""Fraud analytics for insurance claims on Apache Spark."""

import argparse
import json
import logging
import tomllib
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from claimsift.evaluation.predictions import get_labelled_scores
from claimsift.features.matrix import build_feature_matrix
from claimsift.features.temporal import PROVIDER_WINDOWS
from claimsift.functions.randomness import DEFAULT_SEED
from claimsift.functions.risk import DEFAULT_THRESHOLD
from claimsift.models.boosting import PRESETS
from claimsift.models.tuning import MAX_SECONDS, MAX_TRIALS, TREE_RANGE, Search
from claimsift.plans import explore, ingest, prepare, report, retrain, score, train
from claimsift.preparation.fitted import PreparationSettings
from claimsift.preparation.splitting import FOLDS, SPLIT_STRATEGIES, TEST_SHARE
from claimsift.schema import CLAIM_FEED_SCHEMA, CLAIMS_SCHEMA, SCORE_LOG_SCHEMA
from claimsift.session import get_session
from claimsift.sources import files
from claimsift.sources.claims import load_claims, read_claims
from claimsift.sources.csv_deliveries import read_lines
from claimsift.sources.sinks import write_table
from claimsift.streaming.alerts import ClaimAlerts
from claimsift.streaming.corrections import PatientFeatures, ProviderProfiles
from claimsift.streaming.job import read_stream
from claimsift.streaming.monitoring import DailyScoreSummary
from claimsift.streaming.scoring import ClaimScoring
from claimsift.streaming.velocity import ProviderVelocity

logger = logging.getLogger(__name__)

# Maps each streaming job name to its class, input schema and required options.
STREAMING_JOBS = {
    "alerts": (ClaimAlerts, CLAIM_FEED_SCHEMA, ["history"]),
    "scoring": (ClaimScoring, CLAIM_FEED_SCHEMA, ["model_folder", "history"]),
    "provider-profiles": (ProviderProfiles, CLAIM_FEED_SCHEMA, []),
    "patient-features": (PatientFeatures, CLAIM_FEED_SCHEMA, []),
    "provider-velocity": (ProviderVelocity, CLAIMS_SCHEMA, []),
    "score-summary": (DailyScoreSummary, SCORE_LOG_SCHEMA, []),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimsift").setLevel(
        logging.DEBUG if options.verbose else logging.INFO
    )
    try:
        if options.input.rstrip("/") == options.output.rstrip("/"):
            raise ValueError("The output would replace the input")
        options.run(get_session(), options)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        logger.error("%s: %s", type(error).__name__, error, exc_info=options.verbose)
        return 1
    return 0


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Parse a folder of delivered CSV files into typed claims and refused lines."""
    ingest.ingest_deliveries(read_lines(spark, options.input), options.output)


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Upsert a delivery of feed messages into a stored table of current claims."""
    history = read_claims(spark, options.history) if options.history else None
    current_claims = ingest.merge_feed(
        load_claims(spark, options.input), options.output, history
    )
    if options.export:
        write_table(current_claims.drop("message_id", "change_type"), options.export)


def _explore(spark: SparkSession, options: Namespace) -> None:
    """Write the profile tables of a claims history."""
    logger.info(
        "Headline figures: %s",
        explore.explore(spark, options.input, options.output).first().asDict(),
    )


def _drift(spark: SparkSession, options: Namespace) -> None:
    """Report how far a batch has moved from the history in each input column."""
    explore.report_drift(spark, options.history, options.input, options.output)


def _prepare(spark: SparkSession, options: Namespace) -> None:
    """Write filled and encoded training and test tables."""
    _, preparation = _read_settings(spark, options.settings)
    prepare.prepare(
        spark,
        options.input,
        options.output,
        options.test_share,
        options.split,
        preparation,
    )


def _features(spark: SparkSession, options: Namespace) -> None:
    """Write the claims with all engineered features."""
    write_table(
        build_feature_matrix(load_claims(spark, options.input), options.windows),
        options.output,
    )


def _train(spark: SparkSession, options: Namespace) -> None:
    """Train the stack, save it to the output folder, and report on held-out claims."""
    settings, preparation = _read_settings(spark, options.settings, options.trees)
    train.train(
        spark,
        options.input,
        options.output,
        options.report,
        settings,
        options.folds,
        options.seed,
        preparation=preparation,
        split=options.split,
        test_share=options.test_share,
        validation_path=options.validation,
    )


def _retrain(spark: SparkSession, options: Namespace) -> None:
    """Retrain on the history and a feed, and put the new stack into use in the output folder if it does better."""
    settings, preparation = _read_settings(spark, options.settings, options.trees)
    paths = options.history, options.input, options.output, options.report
    for metrics_row in retrain.retrain(
        spark, *paths, settings, options.folds, preparation
    ).collect():
        logger.info("%s", metrics_row.asDict())


def _tune_and_train(spark: SparkSession, options: Namespace) -> None:
    """Tune all base models, and train, save and test their stack in the output folder."""
    tuning_args = options.trials, options.seconds, options.folds
    kwargs = {
        "validation_path": options.validation,
        "tree_range": tuple(options.tree_range),
        "seed": options.seed,
    }
    train.tune_and_train(spark, options.input, options.output, *tuning_args, **kwargs)


def _tune(spark: SparkSession, options: Namespace) -> None:
    """Search for the best settings of a base model, or resume the search in the output folder."""
    search = Search(
        options.model_name, tuple(options.tree_range), options.seed, options.leaf_limits
    )
    train.tune(
        spark,
        options.input,
        options.output,
        search,
        options.trials,
        options.seconds,
        options.folds,
    )


def _score(spark: SparkSession, options: Namespace) -> None:
    """Score a batch of claims with saved models, and write it from the riskiest down."""
    score.score(
        spark,
        options.input,
        options.output,
        options.model_folder,
        history_path=options.history,
        threshold=options.threshold,
        model_name=options.model_name,
        top=options.top,
        include_features=options.include_features,
        explanations_path=options.explanations,
    )


def _evaluate(spark: SparkSession, options: Namespace) -> None:
    """Write the evaluation report of every model in a score log."""
    scored = get_labelled_scores(
        spark.read.parquet(options.input), read_claims(spark, options.history)
    )
    report.write_report(
        scored, options.output, not options.no_curves, options.threshold
    )


def _export(spark: SparkSession, options: Namespace) -> None:
    """Write a score log as flagged, banded and ranked predictions."""
    score.export(
        spark.read.parquet(options.input), options.output, threshold=options.threshold
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Follow a folder of Parquet files, and keep a table in the output folder current."""
    job_class, schema, required_options = STREAMING_JOBS[options.job]
    job_kwargs = {name: getattr(options, name) for name in required_options}
    if None in job_kwargs.values():
        raise ValueError(f"The {options.job} job needs: {', '.join(required_options)}")
    if "history" in job_kwargs:
        job_kwargs["history"] = read_claims(spark, job_kwargs["history"])
    stream = read_stream(spark, options.input, schema)
    job_class(spark, options.output, **job_kwargs).start(
        stream, options.every
    ).awaitTermination()


def _read_settings(
    spark: SparkSession, path: str | None, trees: int | None = None
) -> tuple[dict, PreparationSettings]:
    """Read the model settings and the ``preparation`` section from a JSON or TOML file."""
    text = files.read_text(spark, path) if path else "{}"
    settings = (
        tomllib.loads(text) if path and path.endswith(".toml") else json.loads(text)
    )
    preparation = settings.pop("preparation", {})
    if unknown_keys := set(preparation) - {
        field.name for field in fields(PreparationSettings)
    }:
        raise ValueError(f"Unknown preparation settings: {sorted(unknown_keys)}")
    if trees:
        settings |= {
            name: settings.get(name, {}) | {"trees": trees} for name in PRESETS
        }
    return settings, PreparationSettings(**preparation)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimsift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("input")
        subparser.add_argument("output")
        subparser.add_argument(
            "--verbose", action="store_true", help="show where an error comes from"
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    threshold_kwargs = {
        "type": float,
        "default": DEFAULT_THRESHOLD,
        "help": "the lowest score that flags a claim",
    }

    add_command("ingest", _ingest)
    add_command("explore", _explore)

    add_arg = add_command("merge", _merge)
    add_arg("--history", help="the claims that start the table, needed the first time")
    add_arg("--export", help="also write the current claims to this path, for training")

    add_arg = add_command("drift", _drift)
    add_arg("--history", required=True)

    add_arg = add_command("prepare", _prepare)
    add_arg("--settings", help="a .json or .toml file with a preparation section")
    add_arg("--split", choices=SPLIT_STRATEGIES, default="temporal")
    add_arg("--test-share", type=float, default=TEST_SHARE)

    add_arg = add_command("features", _features)
    add_arg(
        "--windows",
        type=int,
        nargs="+",
        default=PROVIDER_WINDOWS,
        help="lengths of the providers' windows",
    )

    add_train_arg = add_command("train", _train)
    add_retrain_arg = add_command("retrain", _retrain)
    add_tune_arg = add_command("tune", _tune)
    add_tune_and_train_arg = add_command("tune-and-train", _tune_and_train)
    for add_arg in (add_train_arg, add_retrain_arg):
        add_arg("--report", required=True, help="the folder for the report")
        add_arg(
            "--settings",
            help="a .json or .toml file of model and preparation settings, such as the result of tune",
        )
        add_arg(
            "--trees",
            type=int,
            help="the number of trees of every model, whatever the settings say",
        )
    for add_arg in (add_tune_arg, add_tune_and_train_arg):
        add_arg("--tree-range", type=int, nargs=2, default=TREE_RANGE)
        add_arg("--trials", type=int, default=MAX_TRIALS)
        add_arg("--seconds", type=float, default=MAX_SECONDS)
    for add_arg in (
        add_train_arg,
        add_retrain_arg,
        add_tune_arg,
        add_tune_and_train_arg,
    ):
        add_arg("--folds", type=int, default=FOLDS)
    for add_arg in (add_train_arg, add_tune_arg, add_tune_and_train_arg):
        add_arg("--seed", type=int, default=DEFAULT_SEED)
    for add_arg in (add_train_arg, add_tune_and_train_arg):
        add_arg(
            "--validation", help="labelled claims that decide how many trees are kept"
        )
    add_train_arg("--split", choices=SPLIT_STRATEGIES, default="stratified")
    add_train_arg("--test-share", type=float, default=TEST_SHARE)
    add_retrain_arg(
        "--history", required=True, help="the settled claims that the feed corrects"
    )
    add_tune_arg("--model-name", choices=PRESETS, default="sampled")
    add_tune_arg(
        "--leaf-limits",
        action="store_true",
        help="also search the smallest leaf and the smallest gain",
    )

    add_arg = add_command("score", _score)
    add_arg("--model-folder", required=True)
    add_arg(
        "--history",
        help="the claims that features also span; by default, those that trained the models",
    )
    add_arg("--model-name", help="a base model to use in place of the stack")
    add_arg("--threshold", **threshold_kwargs)
    add_arg("--top", type=int, help="write only this many of the riskiest claims")
    add_arg("--include-features", action="store_true")
    add_arg(
        "--explanations",
        help="also write each feature's contribution to each score to this path",
    )

    add_arg = add_command("evaluate", _evaluate)
    add_arg("--history", required=True, help="the claims with the labels")
    add_arg("--threshold", **threshold_kwargs)
    add_arg("--no-curves", action="store_true")

    add_arg = add_command("export", _export)
    add_arg("--threshold", **threshold_kwargs)

    add_arg = add_command("stream", _stream)
    add_arg("--job", choices=STREAMING_JOBS, required=True)
    add_arg("--history")
    add_arg("--model-folder")
    add_arg(
        "--every",
        help='keep running at an interval such as "1 minute"; by default, stop once caught up',
    )
    return parser
