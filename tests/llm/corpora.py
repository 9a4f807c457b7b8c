"""Builders for small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "row doc_key kept text_sha256 size start block count node score n_words word _hash _bits _salt a.b".split()


def extract_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def generate_text(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    """Generate text from short synthetic words with a Zipf-like frequency distribution."""
    syllables = "ba ce di fo gu ha je ki lo mu na pe ri so tu ve".split()
    ranks = random.Random(seed).choices(
        range(vocabulary), [1 / (rank + 3) for rank in range(vocabulary)], k=num_words
    )
    return " ".join(
        "".join(syllables[int(digit, 16)] for digit in f"{rank:x}") for rank in ranks
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def make_documents(texts: Iterable[str | None]) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_documents() -> list[dict]:
    """Build documents covering nulls in every column, blank and very long texts, extreme IDs, and duplicate IDs and rows."""
    duplicate_doc = make_document(7, generate_text(7, 60))
    return [
        make_document(1, None),
        make_document(2, ""),
        make_document(3, " \t\n\x0b\x0c\r "),
        make_document(4, generate_text(4, 40_000), source="books"),
        make_document(5, generate_text(5, 80), lang=None, source=None),
        make_document(6, "x" * 30_000),
        duplicate_doc,
        duplicate_doc,
        make_document(8, generate_text(80, 50)),
        make_document(8, generate_text(81, 50)),
        make_document(None, generate_text(9, 70)),
        make_document(None, generate_text(5, 80)),
        make_document(None, None, lang=None, source=None),
        make_document(
            -(2**62),
            "Ünïcödé\u00a0ÀB\u2003 字字 😀 \x00 \x1f </s> <|endoftext|>\r\n" * 3,
            source="é",
        ),
        make_document(2**62, generate_text(7, 60).replace(" ", "\n ")),
    ]


def read_document_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_documents_df(
    spark: SparkSession, rows: Sequence[dict], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra columns to expose column name collisions."""
    docs = spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).repartition(
        num_partitions
    )
    return docs.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in `columns`."""
    return Counter(map(tuple, df.select(*columns).collect()))
