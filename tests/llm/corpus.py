"""Small test corpora. All texts, labels, URLs and corrupted bytes are synthetic."""

from __future__ import annotations

import re
from collections.abc import Sequence
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Output and intermediate column names used by the operators, for testing name collisions.
CLASHING_COLUMNS = """
    row row_key _row_key _fields _spans spans found failures n_words n_tokens digest owner host path token rule verdict
    model rate draw example ids start ratings toxicity language matches a.b
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def random_words(
    seed: object, n_words: int, alphabet: str = "abdeiklmnorstu"
) -> list[str]:
    rng = Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)]


def text(seed: object, n_words: int, alphabet: str = "abdeiklmnorstu") -> str:
    return " ".join(random_words(seed, n_words, alphabet))


def replace_words(
    words: Sequence[str], *positions: int, mark: object = ""
) -> list[str]:
    return [
        f"edit{mark}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "Ünï cöde İ 𝒳 字\x00 <|endoftext|> J̌.\n\nab\nab \nab\r\nab\n#*$%&|<>"),
    (904, text("long", 60_000)),
    (905, "z" * 100_000),
    (906, text("twice", 60)),
    (906, text("twice", 60)),
    (907, text("same id", 55)),
    (907, text("other text", 55)),
    (None, text("no id", 70)),
    (None, None),
    (-(2**63), "one"),
    (2**63 - 1, "ONE"),
]


def make_dataframe(
    spark: SparkSession, rows: Sequence[tuple], columns: str = "doc_id text"
) -> DataFrame:
    """Build a DataFrame with an integer column followed by string columns, coalesced to three partitions.

    CLASHING_COLUMNS are added to expose column name collisions.
    """
    schema = pa.schema(
        [
            (name, pa.string() if i else pa.int64())
            for i, name in enumerate(columns.split())
        ]
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.coalesce(3).withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS}
    )


def assert_only_text_changed(input_df: DataFrame, output_df: DataFrame) -> None:
    assert output_df.columns == input_df.columns
    assert {row[name] for row in output_df.collect() for name in CLASHING_COLUMNS} <= {
        "extra"
    }
