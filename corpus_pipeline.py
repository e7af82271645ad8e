"""Corpus pipeline: language ID, deduplication, PII redaction, source mixing and tokenization.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage
except the last preserves its input columns, including any extra ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista.llm.bpe import Tokenizer, encode_documents, read_ranks
from cambista.llm.corpus import stored, row_struct
from cambista.llm.language import fit_language_model, identify_languages
from cambista.llm.mixing import document_sizes, mix_sources, mixed_documents
from cambista.llm.near_duplicates import drop_near_duplicates
from cambista.llm.queries import read_corpus_table, upsampled_targets
from cambista.llm.sanitise import sanitise

# Minimum fraction of a document's words that must be in its dominant language.
MIN_LANGUAGE_SHARE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a dominant language and set ``lang`` to that language.

    Drops documents whose text is null or has no letters. If no document has a ``lang`` label to
    train on, all are dropped.
    """
    packed_docs = docs.select(
        "text", row_struct().withField("text", F.lit("")).alias("row")
    )
    predictions = identify_languages(
        packed_docs, fit_language_model(docs), keep=["text", "row"]
    )
    identified = predictions.where(F.col("score") >= MIN_LANGUAGE_SHARE)
    updated_row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("lang", F.col("lang_pred"))
    )
    return identified.select(updated_row.alias("row")).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster and drop null IDs."""
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact personal identifiers and terms that reveal them, returning one row per document ID."""
    return _recompute_char_counts(sanitise(docs).select("row.*"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their targets, duplicating, keeping, truncating or dropping documents."""
    sizes = document_sizes(docs)
    return _recompute_char_counts(
        mixed_documents(docs, mix_sources(sizes, upsampled_targets(sizes)))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids`` and ``n_tokens`` per row, keeping duplicates. Null text has no tokens."""
    encoded = encode_documents(
        docs, Tokenizer(read_ranks()), keep=["doc_id", "lang", "source"]
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_one_of_each),
    ("pii", remove_personal_data),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result for the next stage."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name, is_bulky=True)
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))
