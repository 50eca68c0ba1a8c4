"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger.llm.tables import SCHEMAS

SYLLABLES = {
    "north": "ka ki ko ta ti to sk st rn lv yr øy".split(),
    "south": "la le lo ma mi na ño ri sa ue ca ia".split(),
    "east": "ва во да ни ко ли ст пр ер ок ый ая".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "one",
    "Two WORDS",
    "12 34",
    "\x00",
    "é́ İ ΣΑΣ 漢字 🙂",
    "x" * 70_000,
]


def words(rng: Random, n_words: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]


def random_text(rng: Random, n_words: int, language: str = "north") -> str:
    return " ".join(words(rng, n_words, language))


def make_arrow_table(schema_ddl: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema_ddl, rows), StructType.fromDDL(schema_ddl)
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_df(spark, "doc_id bigint, text string", list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add a column with the literal value ``mine`` for each space-separated name."""
    return df.withColumns({name: F.lit("mine") for name in column_names.split()})


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list[dict]:
    """Collect all rows as dicts, sorted by ID with nulls first."""
    return sorted(
        df.toArrow().to_pylist(),
        key=lambda row: (row[id_column] is not None, row[id_column]),
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def write_corpus(folder, **tables: list[tuple]) -> str:
    """Write every corpus table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema_ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema_ddl, tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_document_rows(texts: list[str | None]) -> list[tuple]:
    """Build rows for the ``documents`` table."""
    return [
        (doc_id, text, "north", None, None if text is None else len(text))
        for doc_id, text in enumerate(texts)
    ]


def reference_components(n_nodes: int, edges) -> list[int]:
    """Label each node in ``range(n_nodes)`` with the smallest node ID in its connected component."""
    labels = list(range(n_nodes))
    while pending_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in pending_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
