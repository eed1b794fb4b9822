"""Build a training mix from raw documents: ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.

The data directory contains ``documents``, ``labels`` and ``benchmark``. Each stage reads the previous stage's
full output and is materialized in shared scratch storage, so executor loss recomputes only part of one stage.

The first stage drops null and empty texts, and the second drops duplicate rows. Rows with a null id skip
deduplication but go through all other stages. Other null values and extra columns are preserved, and
empty input produces empty output.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.llm.decontamination import drop_contaminated
from claimsift.llm.frames import stored_step
from claimsift.llm.mixing import mix_corpus, plan_mix
from claimsift.llm.near_dedup import drop_near_duplicates
from claimsift.llm.quality_rules import drop_rejected, learn_quality_rules
from claimsift.llm.queries import MIX_BUDGET, MIX_MAX_REPEATS, MIX_WEIGHTS, documents
from claimsift.llm.sanitisation import sanitise
from claimsift.queries.tables import table
from claimsift.session import get_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a fixed quality rule or one learned from the labels."""
    return drop_rejected(
        docs, learn_quality_rules(docs, table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact personal identifiers and the terms that reveal them, then recompute ``n_chars``."""
    return sanitise(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. ``epoch`` indexes the repeats of a document."""
    return mix_corpus(
        docs, plan_mix(docs, MIX_WEIGHTS, [MIX_BUDGET], MIX_MAX_REPEATS), MIX_BUDGET
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", remove_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = _stage_output(docs, stage, sf_dir)
    return docs


@stored_step
def _stage_output(
    docs: DataFrame, stage: Callable[..., DataFrame], sf_dir: str
) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument("data_folder")
    parser.add_argument("output_folder", help="must not exist yet")
    args = parser.parse_args()
    run(get_session("corpus-pipeline"), args.data_folder).write.parquet(
        args.output_folder
    )


if __name__ == "__main__":
    main()
