"""Builders for small test corpora. All texts are synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokehouse.sources.catalog import raw_path

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pé ra se ti vö wu".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "address count distance dropped fingerprint first hash ids kept key label level order place position root row "
    "score slice spans text_hash threshold toxic words"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words grouped into sentences and paragraphs."""
    rng = Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1], k=num_words)
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + sep
        for sep in separators
    ).strip()


def table(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from `rows` and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text[, lang])` tuples, with conflicting columns added."""
    return with_conflicting_columns(
        table(spark, rows, "doc_id bigint, text string, lang string")
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents with null, empty, blank and very long texts, null and duplicate IDs, and a duplicate row."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "İ ẞ 漢字 😀 \x00 One"),
        (5, generate_text(100, 60_000)),
        (6, generate_text(101, 40)),
        (6, generate_text(101, 40)),
        (6, generate_text(102, 40)),
        (None, generate_text(103, 40)),
        (None, generate_text(104, 40)),
        (-(2**63), "x" * 50_000),
    ]


def read_input_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read `columns` from a raw table in `data_dir` as a list of tuples."""
    return list(
        zip(
            *pq.read_table(raw_path(data_dir, table_name), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_nulls_last(rows) -> list[tuple]:
    """Return `rows` sorted with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
