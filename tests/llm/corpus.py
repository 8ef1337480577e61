"""Small test corpora built entirely from synthetic words and sentences."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ne su ra ti vo be da ön ré ña zu fe gi".split()
# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "digest verdict salt key lines fingerprint label role block shard slot row measured failures kept n_words "
    "score ids start end first last signature source owner size item_id count"
).split() + ["odd.name with `ticks`"]


def generate_words(n_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: int) -> str:
    return " ".join(generate_words(n_words, seed))


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, unusual characters, a very long text and word, and duplicate rows and ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "One"),
        (
            9005,
            "Ünï\u00a0cödé İß 漢字 😀 e\u0301 \x00 \x1c \u2028 ▁ \ufffd\r\n\n  end. ",
        ),
        (9006, "\n".join(generate_text(50, 70_000 + line) for line in range(3200))),
        (9007, "x" * 5000),
        (9008, generate_text(70, 9008)),
        (9008, generate_text(70, 9008)),
        (9009, generate_text(60, 9009)),
        (9009, generate_text(65, 9010)),
        (None, generate_text(80, 9011)),
        (None, None),
        (-(2**63), generate_text(55, 9012)),
        (2**63 - 1, generate_text(55, 9013)),
    ]


def table(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame of `doc_id` and `text`, plus extra columns (some null) that collide with internal names."""
    columns = {"doc_id": pa.array([row[0] for row in rows], pa.int64())}
    docs = spark.createDataFrame(
        pa.table(columns | {"text": pa.array([row[1] for row in rows], pa.string())})
    )
    extra_cols = (
        lit(name if i % 2 else None).cast("string").alias(name)
        for i, name in enumerate(COLLIDING_COLUMN_NAMES)
    )
    return docs.repartition(partitions).select("*", *extra_cols)


def count_rows_by_value(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def check_filtered_rows(filtered_df: DataFrame, docs: DataFrame) -> Counter:
    """Assert that a filter preserved the schema and extra columns, then return its `(doc_id, text)` counts."""
    assert filtered_df.dtypes == docs.dtypes
    rows = filtered_df.collect()
    assert {row[2:] for row in rows} <= {
        tuple(name if i % 2 else None for i, name in enumerate(COLLIDING_COLUMN_NAMES))
    }
    return Counter(row[:2] for row in rows)
