"""Shared fixtures for the corpus operator tests."""

import importlib
import io
import pickle
import random
from collections.abc import Iterator
from pathlib import Path
from types import ModuleType

import pyarrow.parquet as pq
import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista import settings
from cambista.sources.tables import table_path
from tests.builders import INF, NAN, make_arrow_table, make_df
from tests.llm.corpora import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    make_document_rows,
    generate_text,
)

TABLES = {
    "documents": DOCUMENTS,
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}
CLASHING_NAMES = (
    "score lang_pred token_ids spans row size runs epoch class_id node count key lane edit a.b"
).split()


@pytest.fixture(autouse=True)
def few_partitions(spark: SparkSession) -> Iterator[None]:
    """Reduce the partition count, since task overhead dominates runtime on small tables."""
    original_partitions = spark.conf.get(settings.SHUFFLE_PARTITIONS)
    spark.conf.set(settings.SHUFFLE_PARTITIONS, "3")
    with settings.session_defaults(
        spark, {"spark.sql.leafNodeDefaultParallelism": "2"}
    ):
        yield
    spark.conf.set(settings.SHUFFLE_PARTITIONS, original_partitions)


@pytest.fixture(autouse=True)
def executors_without_the_package(monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail if unpickling a task would require cambista to be installed on the executors."""
    original_dumps = CloudPickleSerializer.dumps

    def guarded_import(module: str) -> ModuleType:
        assert not module.startswith("cambista"), f"a task would import {module}"
        return importlib.import_module(module)

    class RestrictedUnpickler(pickle.Unpickler):
        def find_class(self, module: str, name: str) -> object:
            guarded_import(module)
            return (
                guarded_import
                if name == "subimport"
                else super().find_class(module, name)
            )

    def checked_dumps(serializer: CloudPickleSerializer, task: object) -> bytes:
        pickled = original_dumps(serializer, task)
        # A large task is pickled twice: first directly, then as the Broadcast that wraps it.
        if not isinstance(task, Broadcast):
            RestrictedUnpickler(io.BytesIO(pickled)).load()
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)


def write_corpus(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, ())),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    rng = random.Random(0)
    texts = [
        *(generate_text(rng, rng.randint(1, 60)) for _ in range(17)),
        *EDGE_CASE_TEXTS,
    ] * 3
    vectors = [
        [1.0, 2.0],
        None,
        [],
        [0.0, 0.0],
        [NAN, 1.0],
        [INF, 1.0],
        [None, 1.0],
        [2.0, 1.0],
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=make_document_rows(
            texts, ("ka", None, "ol"), ("web", None, "", "é", "Z")
        ),
        labels=[(n, None, (0, 1, None)[n % 3]) for n in range(0, 100, 2)],
        embeddings=[(n * 25, vector, None) for n, vector in enumerate(vectors * 2)],
    )


@pytest.fixture
def untidy_documents(spark: SparkSession) -> DataFrame:
    """Build documents with null and duplicate ids, null fields and output column name clashes."""
    text = "kaki tana kuti naka kita tiku"
    rows = [
        (1, text, "ka", "web", 29),
        (1, text, "ka", "web", 29),
        (2, "aaa", "ka", "web", 3),
        (2, "kuku nana", "ka", "web", 9),
        (3, None, None, None, None),
        (None, "tati", "ka", "web", 4),
    ]
    extra_columns = (F.lit("extra").alias(name) for name in CLASHING_NAMES)
    return make_df(spark, DOCUMENTS, rows).select(
        "*", *extra_columns, F.expr("map(1, 2) AS tags")
    )
