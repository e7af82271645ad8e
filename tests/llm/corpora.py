"""Helpers for building small test corpora. All texts are synthetic."""

import random
import zlib
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cambista.catalog import get_reference_sql
from cambista.sources.tables import table_path
from tests.builders import make_df

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
SYLLABLES = {
    "ka": ["ka", "ki", "ku", "ta", "ti", "na"],
    "ol": ["ol", "or", "els", "bé", "ven", "dro"],
    "ру": ["ру", "жа", "по", "сти", "ло", "ви"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE one Óne İ ß",
    "tab\tand no-break space\x1c\x85\x00end",
    "日本語のテキスト 🙂🙂 é",
    "1234 5678 !!!",
    "x" * 30_000,
    "again and " * 20_000,
]


def generate_text(rng: random.Random, n_words: int, lang: str = "ka") -> str:
    """Generate random words of one to four syllables in a synthetic language."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def make_document_rows(
    texts: Iterable[str | None],
    langs: Sequence[str | None] = ("ka",),
    sources: Sequence[str | None] = ("web",),
) -> list[tuple]:
    """Build document rows with sequential ids from 0, cycling through `langs` and `sources`."""
    return [
        (
            doc_id,
            text,
            langs[doc_id % len(langs)],
            sources[doc_id % len(sources)],
            len(text or ""),
        )
        for doc_id, text in enumerate(texts)
    ]


def documents(spark: SparkSession, texts: Iterable[str | None], **kwargs) -> DataFrame:
    return make_df(spark, DOCUMENTS, make_document_rows(texts, **kwargs))


def run_corpus_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB against the documents table in `data_dir`."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        return connection.sql(get_reference_sql(name)).to_arrow_table()
