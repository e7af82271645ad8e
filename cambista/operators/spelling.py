"""Fuzzy matching of texts to words within edit distance 1, using a symmetric delete equi-join.

An edit inserts, deletes or substitutes one character. Deleting that character from whichever side
has it makes the text and the word equal, so both sides generate their single-character deletion
variants as join keys. Words that share a variant are aggregated before the join, which avoids
join fan-out however similar the words are.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambista import settings

# Match type codes. A substitution is encoded as the 1-based position of the character instead.
_EQUAL = 0
_TEXT_IS_LONGER = -1
_WORD_IS_LONGER = -2
_MAX_UNHASHED_VARIANT_LENGTH = 63


def find_nearest_words(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Find the nearest words within one edit of each `text`. Both inputs must be deduplicated.

    Return one row per matched `text`, with the minimum edit `distance` (0 or 1), the number of
    words at that distance (`n_words`) and the first of them in sort order (`word`).
    """
    candidate_texts = _filter_by_length(texts, "text", words.select(F.length("word")))
    candidate_words = _filter_by_length(words, "word", texts.select(F.length("text")))
    words_by_variant = (
        _generate_deletion_keys(
            candidate_words, "word", longer=_WORD_IS_LONGER, shorter=_TEXT_IS_LONGER
        )
        .groupBy("edit", "remainder")
        .agg(F.count("*").alias("n_words"), F.min("word").alias("word"))
    )
    has_exact_match = F.bool_or(F.col("edit") == _EQUAL)
    return (
        _generate_deletion_keys(
            candidate_texts, "text", longer=_TEXT_IS_LONGER, shorter=_WORD_IS_LONGER
        )
        .join(words_by_variant.hint("merge"), ["edit", "remainder"])
        .groupBy("text")
        .agg(
            F.when(has_exact_match, 0).otherwise(1).alias("distance"),
            F.when(has_exact_match, 1).otherwise(F.sum("n_words")).alias("n_words"),
            F.when(has_exact_match, F.col("text"))
            .otherwise(F.min("word"))
            .alias("word"),
        )
    )


def _filter_by_length(
    df: DataFrame, string_col: str, other_lengths: DataFrame
) -> DataFrame:
    """Drop strings whose length rules out a match, since variant generation is quadratic in length."""
    # Safe to collect: n distinct lengths require about n * n / 2 characters of input.
    lengths = [length for (length,) in other_lengths.distinct().collect()]
    candidate_lengths = sorted(
        {length + delta for length in lengths for delta in (-1, 0, 1)}
    )
    return df.where(F.length(string_col).isin(candidate_lengths))


def _generate_deletion_keys(
    df: DataFrame, string_col: str, longer: int, shorter: int
) -> DataFrame:
    """Generate join keys such that two strings at edit distance 1 share exactly one key."""
    original = F.col(string_col)
    pos = F.col("at")
    one = F.lit(1)
    # Deleting any character in a run of repeats gives the same variant, so count only the last.
    is_run_end = F.substr(original, pos, one) != F.substr(original, pos + 1, one)
    edit_codes = (
        F.when(pos == 0, F.array(F.lit(_EQUAL), F.lit(shorter)))
        .when(is_run_end, F.array(pos, F.lit(longer)))
        .otherwise(F.array(pos))
    )
    variant = F.col("left")
    is_short = F.length(variant) <= _MAX_UNHASHED_VARIANT_LENGTH
    variant_key = F.when(is_short, variant).otherwise(F.sha2(variant, 256))
    # Repartition first: Spark doesn't account for the per-character explode when sizing tasks.
    return (
        df.repartition(settings.get_shuffle_partitions(df.sparkSession), string_col)
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.length(original))))
        .withColumn(
            "left",
            F.when(pos == 0, original).otherwise(
                F.overlay(original, F.lit(""), pos, 1)
            ),
        )
        .select(
            string_col,
            variant_key.alias("remainder"),
            F.explode(edit_codes).alias("edit"),
        )
    )
