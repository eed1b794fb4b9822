import time
from pathlib import Path

from claimsift.sources.scratch import materialize, release_shuffles


def test_releases_shuffle_files_of_last_materialized_table(spark):
    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*")
        }

    existing_files = list_shuffle_files()
    materialize(spark.range(1000).repartition(2, "id"))
    release_shuffles(spark)
    deadline = time.monotonic() + 30
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not list_shuffle_files() - existing_files
