"""Queries that run the corpus operators over the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista.llm.bm25 import build_index, search
from cambista.llm.bpe import Tokenizer, decode_documents, encode_documents, read_ranks
from cambista.llm.corpus import broadcast_if_small
from cambista.llm.identifiers import KINDS
from cambista.llm.language import fit_language_model, identify_languages
from cambista.llm.mixing import (
    assign_cyclic_weights,
    document_sizes,
    mix_sources,
    source_targets,
)
from cambista.llm.near_duplicates import cluster_near_duplicates
from cambista.llm.neighbours import build_vector_index, nearest_neighbours
from cambista.llm.sanitise import sanitise
from cambista.llm.suffix_tree import fit_suffix_tree, score_documents
from cambista.llm.toxicity import fit_toxicity_model, score_toxicity
from cambista.operators.lookup import lookup_join
from cambista.sources.tables import parquet_scan, table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from the data directory."""
    return parquet_scan(spark, table_path(data_dir, name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo `n_folds`, equals `fold`."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds == fold).alias("held_out")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = Tokenizer(read_ranks())
    encoded = encode_documents(read_corpus_table(spark, data_dir), tokenizer)
    token_ids = F.col("token_ids")
    return decode_documents(encoded, tokenizer, keep=encoded.columns).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on a labelled two-thirds split."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(1, 3)
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .where(~held_out)
    )
    labelled = docs.select("doc_id", "text", "lang").join(
        broadcast_if_small(labels), "doc_id"
    )
    scored = score_toxicity(docs, fit_toxicity_model(labelled))
    return scored.select("doc_id", held_out, "score", "predicted", "threshold_lang")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language segment count, training on an 80% split."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(0, 5)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    n_segments = F.size("segments").cast("long").alias("n_segments")
    return predictions.select("doc_id", held_out, "lang_pred", "score", n_segments)


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained on an 80% split."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(1, 5)
    tree = fit_suffix_tree(docs.where(~held_out))
    train_tokens = F.lit(tree.n_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, tree).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, their span digest and all redacted spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(items, ",")

    return sanitise(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def upsampled_targets(sizes: DataFrame) -> DataFrame:
    """Return source targets for 1.5x the corpus word count, weighted 3, 1, 2, up to two epochs."""
    return source_targets(
        sizes, assign_cyclic_weights(sizes, (3, 1, 2)), scale=1.5, max_epochs=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document to meet `upsampled_targets`."""
    sizes = document_sizes(read_corpus_table(spark, data_dir))
    targets = upsampled_targets(sizes)
    sampled = (
        mix_sources(sizes, targets)
        .groupBy("doc_id")
        .agg(F.sum("n_words").alias("taken"))
    )
    mixed = lookup_join(sizes, targets, ["source"]).join(
        sampled.hint("merge"), "doc_id", "left"
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    ).fillna(0)


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by the cluster's smallest id."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches for every 20th document, using its full text as the query."""
    docs = read_corpus_table(spark, data_dir)
    queries = docs.where(F.col("doc_id") % 20 == 0).selectExpr(
        "doc_id AS query_id", "text"
    )
    return search(build_index(docs), queries, k=10)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5 nearest neighbours by cosine for every 50th vector, excluding itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % 50 == 0)
    return nearest_neighbours(
        build_vector_index(vectors), queries, k=5, skip_own_id=True
    )
