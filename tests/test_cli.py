"""End-to-end tests that run the jobs through the CLI."""

import logging
from pathlib import Path

import pandas as pd
import pytest

from claimsift.cli import main
from claimsift.sources.sinks import write_table

pytestmark = pytest.mark.usefixtures("spark")


def read_csv_folder(folder):
    return pd.concat(
        map(pd.read_csv, sorted(Path(folder).glob("part-*"))), ignore_index=True
    )


@pytest.mark.parametrize(
    "command, written",
    [
        (
            "merge {data}/claim_feed.parquet {out}/table --history {data}/claims.parquet --export {out}/now",
            "now",
        ),
        (
            "evaluate {data}/model_scores.parquet {out} --history {data}/claims.parquet --no-curves",
            "report.md",
        ),
        (
            "drift {data}/new_claims.parquet {out} --history {data}/claims.parquet",
            "drift.parquet",
        ),
        ("export {data}/model_scores.parquet {out}/ranked.parquet", "ranked.parquet"),
        (
            "stream {data}/claim_feed.parquet {out} --job alerts --history {data}/claims.parquet",
            "alerts",
        ),
    ],
)
def test_commands_write_their_output(data_dir, tmp_path, command, written):
    assert main(command.format(data=data_dir, out=tmp_path).split()) == 0
    assert (tmp_path / written).exists()
