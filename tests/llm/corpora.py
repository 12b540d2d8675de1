"""Helpers for building small test corpora. All texts, insults and pages are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.llm.tables import SCHEMAS
from martwright.sources.literals import values

# Disable automatic broadcasts so that joins are planned as they would be for large tables.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï \N{NO-BREAK SPACE}cödé İstanbul ΟΔΟΣ \N{KELVIN SIGN} e\N{COMBINING ACUTE ACCENT} 日本語。 😀😀 ½²",
    "a\x00b \x1c c\x85d\N{LINE SEPARATOR}e\N{IDEOGRAPHIC SPACE} f",
    "it's we'll !'s 'r 'rex ''ve 'L 'LL 12345",
    "x\n\n<|endoftext|>  <|startoftext|>y <|ENDOFTEXT|>\n\n\nz  ",
    "same line\nsame line\n\n\nsame line\r\n#*$%&|<>",
    "la " * 40,
]
# Column names that the operators use internally.
CLASHING_COLUMNS = "_salt copies input_0 is_first node origin position row_key score size word words".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()


def generate_text(rng: random.Random, num_words: int, syllables: int = 3) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, syllables)))
        for _ in range(num_words)
    )


def create_documents_df(
    spark: SparkSession, rows: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame of document IDs and texts, with extra columns to expose name collisions."""
    docs_df = values(
        spark,
        rows.items() if isinstance(rows, Mapping) else rows,
        "doc_id bigint, text string",
    )
    return with_clashing_columns(docs_df)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"own {name}") for name in CLASHING_COLUMNS})


def write_corpus(output_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write all corpus tables as Parquet and return their directory. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
