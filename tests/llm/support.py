"""Synthetic test documents. All names, addresses and numbers are fictitious."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.session import create_small_dataframe
from tests.support import get_physical_plan

# Extra columns whose names collide with the operators' intermediate columns.
COLLIDING_COLUMNS = "words start length hash phrase document digest bucket shard draw term entity key goal name vector".split()


def generate_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_small_dataframe(spark, rows, schema).withColumns(
        dict.fromkeys([*COLLIDING_COLUMNS, "dotted.name"], F.lit("own"))
    )


def assert_extra_columns_preserved(result: DataFrame) -> None:
    extras = result.select(*COLLIDING_COLUMNS, "`dotted.name`")
    assert set(extras.first()) == {"own"} and not [
        name for name in result.columns if name.startswith("_")
    ]


def assert_no_python_udfs(result: DataFrame) -> None:
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(result))


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


EDGE_CASE_DOCS = [
    (900, None),
    (901, ""),
    (902, " \n\t "),
    (903, "one"),
    (None, generate_text("no id", 70)),
    (904, generate_text("twice", 70)),
    (904, generate_text("twice", 70)),
    (905, generate_text("same id", 60)),
    (905, generate_text("other text", 60)),
    (906, generate_text("long", 30_000)),
    (907, "\N{GRINNING FACE} Ünï\N{NO-BREAK SPACE}code\x0bİ ß\r\n" * 20),
]
