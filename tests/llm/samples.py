"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their own columns, and one that needs quoting.
CLASHING_COLUMNS = """key row group position fingerprint component_id kept reason measures shard content host path rule
    verdict token_ids decoded start score window best secrets n_words a.b""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS ",
    "nul\x00inside\x1c and\u00a0other \u2003 spaces \u0085 \u3000x",
    "İstanbul ẞ ÉCOLE école 😀😀 漢字かな e\u0301",
    "it's we'll I'M  1234567 3.14\r\n\r\n  end<|endoftext|>  ",
]


def random_text(seed: int, n_words: int) -> str:
    """Generate lowercase words from random syllables to avoid repeated phrases."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def table(
    spark: SparkSession, rows: list[tuple], names: tuple[str, ...] = ("doc_id", "text")
) -> DataFrame:
    """Build a multi-partition DataFrame from (id, *strings) rows, with extra columns to test name collisions."""
    schema = pa.schema(
        [(names[0], pa.int64()), *((name, pa.string()) for name in names[1:])]
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(names, row, strict=True)) for row in rows], schema
        )
    )
    return df.repartition(3).withColumns(
        {name: lit("extra") for name in CLASHING_COLUMNS if name not in names}
    )


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Number the texts from 0, then append edge-case texts, a duplicate row, and duplicate, negative and null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    duplicate_row = (10**12, random_text(9001, 60))
    same_id_row = (10**12, random_text(9002, 60))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        same_id_row,
        (-7, random_text(9003, 60)),
        (None, random_text(9004, 60)),
        (None, None),
    ]


def sorted_rows(rows) -> list[tuple]:
    """Return rows as tuples in an arbitrary but deterministic order for comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
