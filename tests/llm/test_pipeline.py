import pytest

import corpus_pipeline
from claimsift.session import create_small_dataframe
from claimsift.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_DOCS,
    create_documents_df,
    assert_extra_columns_preserved,
    generate_text,
)

# Synthetic cases covering each stage: low-quality text, exact and near duplicates, a benchmark item and an email address.
INJECTED_DOCS = {
    200: generate_text(200, 80).replace(" ", " ## "),
    201: generate_text(50, 90),
    202: generate_text(51, 88),
    203: f"{generate_text(203, 60)} {generate_text('item', 12)}",
    204: f"{generate_text(204, 60)} someone@example.org",
}


@pytest.fixture
def folder(spark, tmp_path):
    low_quality_rows = [
        (doc_id, f"{generate_text(doc_id, 45)} ".replace(" ", " ## "))
        for doc_id in range(15)
    ]
    high_quality_rows = [
        (doc_id, generate_text(doc_id, 90)) for doc_id in range(15, 120)
    ]
    docs_df = create_documents_df(
        spark,
        [
            *low_quality_rows,
            *high_quality_rows,
            *INJECTED_DOCS.items(),
            *EDGE_CASE_DOCS,
        ],
    )
    docs_df = docs_df.selectExpr(
        "*",
        "nullif(string(doc_id % 3), '2') AS source",
        "bigint(length(text)) AS n_chars",
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(doc_id, int(doc_id >= 15)) for doc_id in [*range(100), 906]]
    create_small_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_items = [(1, generate_text("item", 20))]
    create_small_dataframe(
        spark, benchmark_items, "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_affects_only_expected_documents(spark, folder):
    docs_df = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    affected_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, materialize(stage(spark, docs_df, folder), name)
        affected_ids[name] = sorted(
            row.doc_id for row in previous_df.exceptAll(docs_df).collect()
        )
        assert docs_df.dtypes == input_df.dtypes
    assert affected_ids == {
        "quality_rules": [*range(15), 200, 900, 901, 902, 903, 907],
        "near_duplicates": [201, 202, 904, 905],
        "decontamination": [203],
        "personal_data": [204],
    }
    redacted_text = f"{generate_text(204, 60)} [EMAIL]"
    assert docs_df.where("doc_id = 204").select("text", "n_chars").collect() == [
        (redacted_text, len(redacted_text))
    ]


def test_full_pipeline_outputs_mix_of_cleaned_documents(spark, folder):
    mixed_df = corpus_pipeline.run(spark, folder)
    mixed_pdf = mixed_df.toPandas()
    assert set(mixed_pdf.epoch) == {0, 1} and not set(mixed_pdf.doc_id) & {
        0,
        200,
        201,
        202,
        203,
    }
    assert not mixed_pdf.text.str.contains("@").any()
    assert_extra_columns_preserved(mixed_df)


def test_every_stage_handles_empty_input(spark, folder):
    empty_df = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 0")
    assert all(
        stage(spark, empty_df, folder).isEmpty() for _, stage in corpus_pipeline.STAGES
    )
