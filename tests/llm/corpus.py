"""Small corpora and brute-force helpers. All texts, addresses and numbers in these tests are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for intermediate columns, lambda variables and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "node",
    "parent",
    "root",
    "cell",
    "fingerprint",
    "component_id",
    "score",
    "found",
    "spans",
    "span",
    "value",
    "digits",
    "f",
    "x",
    "i",
    "place",
    "source",
    "position",
    "index",
    "ids",
    "host",
    "path",
    "rule",
    "block",
    "part",
    "digest",
    "n_links",
    "scan",
    "item_id",
    "_lookup_doc_id",
    "a.b",
)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lu",
        "mé",
        "ro",
        "zen",
        "tü",
        "ba",
        "fi",
        "qua",
        "nes",
        "do",
        "ve",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ],
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string")
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return list(zip(*[table[column].to_pylist() for column in columns], strict=True))


def run_duckdb_query(query: str, **tables: DataFrame) -> list[dict]:
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(query).to_arrow_table().to_pylist()


def write_corpus_tables(data_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def find_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node, indexed by node."""
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def min_non_null_id(ids: Iterable[int | None]) -> int | None:
    return min((row_id for row_id in ids if row_id is not None), default=None)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
