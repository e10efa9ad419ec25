"""Small synthetic corpora and DataFrame helpers for the tests."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Output and intermediate column names used by the operators.
CLASHING_NAMES = """a b before block bucket c0 cell closest component_id content copy copy_id count
    decoded digest fingerprint home host id kept language log_ratio n n_bytes N_TOKENS n_words name
    order page path paths position positions removed root Score shard size taken target tokens
    toxic _salt"""


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add a column for each name in CLASHING_NAMES, plus one with a dot in its name."""
    return rows.select(
        "*", *(F.lit("extra").alias(n) for n in [*CLASHING_NAMES.split(), "x.y"])
    )


def by_id(rows: DataFrame, *columns: str, key: str = "doc_id") -> dict:
    """Collect one column, or a tuple of several, into a dict by key. Assert that keys are unique."""
    collected = rows.select(key, *columns).collect()
    result = {
        row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in collected
    }
    assert len(result) == len(collected)
    return result


def sha256(content: bytes | str) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def generate_text(
    random: Random, n_words: int, syllables: str = "ba ke lo mi nu pra sté to vi zo"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(random.choices(parts, k=random.randint(1, 4))) for _ in range(n_words)
    )


def generate_repetitive_corpus(seed: int, size: int = 80) -> dict[int, str | None]:
    """Generate texts with shared substrings at any offset, repeating patterns and exact duplicates."""
    random = Random(seed)
    texts = [
        None,
        "",
        " \n",
        "a" * 700,
        "ab " * 300,
        "é" * 49,
        "é" * 50,
        "é" * 50,
        "to " * 13,
    ]
    boilerplate = generate_text(random, 30)
    while len(texts) < size:
        parts = []
        for _ in range(random.randint(1, 6)):
            source = random.choice(texts[3:])
            start = random.randrange(len(source))
            substring = source[
                start : start + random.choice([40, 98, 99, 100, 101, 180, 600])
            ]
            noise = "".join(random.choices("ab ", k=150))
            parts.append(
                random.choice(
                    [
                        substring,
                        substring,
                        boilerplate,
                        noise,
                        generate_text(random, 40),
                    ]
                )
            )
        text = random.choice(["", " ", "\n\t"]).join(parts)
        texts += [text] * random.choice([1, 1, 1, 3])
    return dict(zip(random.sample(range(-1000, 1000), len(texts)), texts))
