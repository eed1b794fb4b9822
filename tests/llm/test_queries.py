"""Tests for the predefined corpus queries, run against the sample tables."""

import html
import re
import zlib

import duckdb
import pandas as pd
import pytest

from claimsift.llm import queries
from tests.llm.test_sanitisation import find_reference_pii_spans
from tests.llm.test_token_counts import get_tokenizer_path, load_reference_encoder
from tests.support import assert_same_rows, roc_auc


@pytest.fixture(scope="module")
def tables(data_dir):
    names = "documents", "benchmark", "labels", "pages", "conversations"
    return {name: pd.read_parquet(f"{data_dir}/{name}.parquet") for name in names}


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(
            queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL, id="overlap"
        ),
        pytest.param(
            queries.repeated_passages, queries.REPEATED_PASSAGES_SQL, id="passages"
        ),
    ],
)
def test_query_matches_reference_sql(spark, data_dir, tables, query, sql):
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        assert_same_rows(query(spark, data_dir), connection.sql(sql).to_arrow_table())


def test_quality_scores_rank_held_out_documents_without_label_leakage(
    spark, data_dir, tables, tmp_path
):
    labels_pdf = tables["labels"]
    is_held_out = labels_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    labels_pdf.assign(
        quality=labels_pdf.quality.mask(is_held_out, 1 - labels_pdf.quality)
    ).to_parquet(tmp_path / "labels.parquet")
    tables["documents"].to_parquet(tmp_path / "documents.parquet")
    scores_df = queries.quality_scores(spark, data_dir)
    assert_same_rows(scores_df, queries.quality_scores(spark, str(tmp_path)))
    held_out_pdf = scores_df.where("held_out").toPandas().merge(labels_pdf)
    assert (
        len(held_out_pdf) == is_held_out.sum()
        and roc_auc(held_out_pdf.quality, held_out_pdf.score) > 0.9
    )


def test_quality_rule_results_match_labels_for_documents_passing_base_rules(
    spark, data_dir, tables
):
    result_pdf = (
        queries.quality_rule_results(spark, data_dir)
        .where("NOT base_failed")
        .toPandas()
        .merge(tables["labels"])
    )
    assert (
        result_pdf.kept[result_pdf.quality == 1].all()
        and not result_pdf.kept[result_pdf.quality == 0].any()
    )


def test_source_mix_is_within_half_a_document_of_each_target(spark, data_dir):
    by_source = queries.source_mix(spark, data_dir).toPandas().groupby("source")
    assert by_source.target.first().sum() == pytest.approx(
        1.5 * by_source["size"].sum().sum()
    )
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()


def test_personal_data_lists_every_identifier(spark, data_dir, tables):
    for row in (
        queries.personal_data(spark, data_dir)
        .toPandas()
        .merge(tables["documents"])
        .itertuples()
    ):
        expected = [
            f"{kind}:{start}:{end}"
            for start, end, kind in find_reference_pii_spans(row.text)
        ]
        assert re.findall(r"(?:email|ip|card|phone):\d+:\d+", row.spans) == expected
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected)


def test_token_counts_match_reference_tokenizer(spark, data_dir, tables):
    counts_pdf = (
        queries.token_counts(spark, data_dir).toPandas().merge(tables["documents"])
    )
    encode = load_reference_encoder(get_tokenizer_path(queries.TOKENIZER_FILE))
    assert list(counts_pdf.n_tokens) == [len(encode(text)) for text in counts_pdf.text]
    assert list(counts_pdf.n_bytes) == [len(text.encode()) for text in counts_pdf.text]


def test_each_non_system_turn_contributes_to_loss_exactly_once(spark, data_dir, tables):
    turn_texts = tables["conversations"].query("role != 'system'").text
    examples_pdf = queries.chat_perspectives(spark, data_dir).toPandas()
    assert (
        examples_pdf.n_loss_chars.sum()
        == (turn_texts.str.len() + len("<|im_end|>")).sum()
    )


def test_page_texts_match_article_content(spark, data_dir, tables):
    for row in (
        queries.page_texts(spark, data_dir)
        .toPandas()
        .merge(tables["pages"])
        .itertuples()
    ):
        blocks = re.split(
            "</?p>|</?h1>", re.search("(?s)<article>(.*)</article>", row.html)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        assert row.text == "\n\n".join(filter(None, texts)) and row.n_chars == len(
            row.text
        )


def test_near_duplicates_clusters_identical_texts_and_keeps_lowest_doc_id(
    spark, data_dir, tables
):
    clusters_pdf = (
        queries.near_duplicates(spark, data_dir).toPandas().merge(tables["documents"])
    )
    assert clusters_pdf.groupby("text").class_id.nunique().max() == 1 and len(
        clusters_pdf
    ) == len(tables["documents"])
    assert sorted(clusters_pdf.doc_id[clusters_pdf.kept]) == sorted(
        clusters_pdf.groupby("class_id").doc_id.min()
    )
