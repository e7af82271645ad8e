"""Redact personal data (PII) and the terms that could be used to re-identify it.

Each identifier in the corpus is a protected entity c, with information content ``-log p(c)``. A
term t in the same document discloses ``log(p(c, t) / (p(c) p(t)))`` of that, their pointwise mutual
information (PMI). Each probability is the document frequency over distinct texts, divided by the
total document count. A term that reaches the disclosure threshold is generalised to its prefix, or
removed if the prefix also reaches it. Documents without an identifier are left unchanged.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cambista.llm.arrays import to_list_array
from cambista.llm.corpus import (
    Columns,
    broadcast_if_small,
    map_chunks,
    deduplicate_by_id,
    stored,
    row_struct,
    text_or_empty,
)
from cambista.llm.identifiers import PREFILTER_PATTERN, Identifier, find_identifiers
from cambista.llm.words import TERM_CHARACTERS, Words, hash_strings, split_terms

GENERALISED, REMOVED = "generalised", "removed"
SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

_TERM = regex.compile(f"[{TERM_CHARACTERS}]+")
_STEM_LETTERS, _STEM_MARK = 3, "*"
_MENTIONS_SCHEMA = (
    "doc_id long, entities array<long>, terms array<struct<term: long, stem: long>>"
)
_CHUNK_BYTES = 6 << 20


@dataclass(frozen=True)
class DisclosureThresholds:
    """Thresholds for deciding whether a term reveals an entity."""

    max_share: float = 0.8
    """A term is revealing if it discloses at least this share of an entity's information content."""
    single_weight: float = 0.5
    """Weight of a single co-occurrence. It may be due to chance, so the term must be rarer."""


def sanitise(
    docs: DataFrame, thresholds: DisclosureThresholds = DisclosureThresholds()
) -> DataFrame:
    """Return each document's ``doc_id``, redacted ``spans`` and input ``row`` with sanitised text.

    Spans are code point offsets into the original text, ordered by start. Their kind is an
    identifier kind, `GENERALISED` or `REMOVED`. Every occurrence of a revealing term is redacted in
    documents that contain the entity. Null and empty texts have no spans and are left unchanged.
    Ids are handled as in `deduplicate_by_id`. Texts that fail the identifier prefilter are shuffled
    only if the set of exact-duplicate ids is too large to broadcast.
    """
    deduplicated = deduplicate_by_id(docs, text_or_empty(), row_struct())
    is_candidate = _may_contain_identifier()
    revealing = revealing_terms(deduplicated.select("doc_id", "text"), thresholds)
    # Each set holds at most one entry per distinct term in the document.
    terms_to_redact = revealing.groupBy("doc_id").agg(
        F.collect_set("term").alias("revealing"),
        F.collect_set(F.when(F.col("stem_reveals"), F.col("term"))).alias("removed"),
    )
    terms_to_redact = broadcast_if_small(stored(terms_to_redact, "revealing-terms"))
    redact_udf = F.arrow_udf(
        _redact_texts, StructType.fromDDL(f"spans {SPANS_TYPE}, text string")
    )
    redacted = deduplicated.where(is_candidate).join(terms_to_redact, "doc_id", "left")
    redacted = redacted.withColumn(
        "edit", redact_udf("text", "revealing", "removed")
    ).select(
        "doc_id",
        "edit.spans",
        F.col("row").withField("text", F.col("edit.text")).alias("row"),
    )
    return redacted.union(
        deduplicated.where(~is_candidate).select(
            "doc_id", F.array().cast(SPANS_TYPE), "row"
        )
    )


def revealing_terms(texts: DataFrame, thresholds: DisclosureThresholds) -> DataFrame:
    """Return, per ``doc_id``, the hashes of terms that reveal an entity in the same document.

    ``stem_reveals`` indicates whether the generalised term also reveals it. All counts are exact.
    """
    mentions = stored(
        map_chunks(
            texts.where(_may_contain_identifier()), _extract_mentions, _MENTIONS_SCHEMA
        ),
        "mentions",
    )
    duplicate_ids = _duplicate_doc_ids(texts)
    unique_mentions = mentions.join(duplicate_ids, "doc_id", "anti")
    doc_entities = _explode_entities(mentions).join(
        _distinct_entities(unique_mentions), "entity"
    )
    doc_entities = broadcast_if_small(stored(doc_entities, "occurrences"))
    forms = F.explode(F.array_union("terms.term", "terms.stem")).alias("form")
    pairs = unique_mentions.select("doc_id", forms).join(doc_entities, "doc_id")
    cooccurrences = pairs.groupBy("entity", "n_entity", "form").agg(_count("n_both"))
    unique_texts = texts.join(duplicate_ids, "doc_id", "anti").select("text")
    frequencies = map_chunks(
        unique_texts, _count_forms, "form long, n long", _CHUNK_BYTES
    )
    frequencies = frequencies.groupBy("form").agg(F.sum("n").alias("n_form"))
    frequencies = stored(frequencies, "forms")

    information_content = F.log(float(texts.count()) / F.col("n_entity"))
    n_both = F.when(F.col("n_both") == 1, thresholds.single_weight).otherwise(
        F.col("n_both")
    )
    pmi = information_content + F.log(n_both / F.col("n_form"))
    revealing_forms = cooccurrences.join(frequencies, "form")
    revealing_forms = revealing_forms.where(
        (pmi > 0) & (pmi >= thresholds.max_share * information_content)
    )
    revealing_forms = broadcast_if_small(
        stored(revealing_forms.select("entity", "form"), "disclosures")
    )
    revealing_stems = revealing_forms.select(
        "entity", F.col("form").alias("stem"), F.lit(True).alias("found")
    )
    return (
        mentions.select("doc_id", F.inline("terms"))
        .join(doc_entities, "doc_id")
        .join(
            revealing_forms.withColumnRenamed("form", "term"),
            ["entity", "term"],
            "semi",
        )
        .join(revealing_stems, ["entity", "stem"], "left")
        .select("doc_id", "term", F.col("found").isNotNull().alias("stem_reveals"))
    )


def _duplicate_doc_ids(texts: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of each exact duplicate of a document with a smaller id."""
    digests = stored(
        texts.select("doc_id", F.sha2("text", 256).alias("digest")), "digests"
    )
    duplicate_digests = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), _count("n")
    )
    duplicate_digests = broadcast_if_small(
        stored(duplicate_digests.where("n > 1"), "repeated-texts")
    )
    duplicates = digests.join(duplicate_digests, "digest").where("doc_id > original")
    return broadcast_if_small(stored(duplicates.select("doc_id"), "copies"))


def _explode_entities(mentions: DataFrame) -> DataFrame:
    return mentions.select("doc_id", F.explode("entities").alias("entity"))


def _distinct_entities(mentions: DataFrame) -> DataFrame:
    """Keep one ``entity`` per group that occurs in exactly the same ``n_entity`` documents.

    The same terms reveal the whole group, so a long address list is joined to its terms only once.
    """
    doc_set_hash = F.bit_xor(F.xxhash64("doc_id")).alias("places")
    entities = (
        _explode_entities(mentions)
        .groupBy("entity")
        .agg(_count("n_entity"), doc_set_hash)
    )
    entities = entities.groupBy("n_entity", "places").agg(
        F.min("entity").alias("entity")
    )
    return stored(entities.drop("places"), "entities")


def _may_contain_identifier() -> Column:
    # The first check is implied by the second, but is much faster.
    return F.col("text").rlike("[@0-9]") & F.col("text").rlike(PREFILTER_PATTERN)


def _count(name: str) -> Column:
    return F.count("*").alias(name)


def _stems(terms: pa.Array) -> pa.Array:
    return pc.utf8_replace_slice(terms, _STEM_LETTERS, 2**31, _STEM_MARK)


def _signed_hashes(strings: pa.Array) -> np.ndarray:
    return hash_strings(strings).view(np.int64)


def _count_forms(chunk: pa.RecordBatch) -> Columns:
    """Compute the document frequency of each term and each stem within a chunk."""
    terms = split_terms(chunk["text"])
    encoded = _stems(terms.vocabulary).dictionary_encode()
    stems = Words(
        encoded.dictionary, encoded.indices.to_numpy()[terms.codes], terms.offsets
    )
    forms = np.append(
        _signed_hashes(terms.vocabulary), _signed_hashes(stems.vocabulary)
    )
    return [forms, np.append(terms.text_counts(), stems.text_counts())]


def _non_identifier_terms(
    text: str, identifiers: list[Identifier]
) -> tuple[np.ndarray, pa.Array]:
    """Return the spans and lowercase forms of terms that do not overlap an identifier."""
    is_covered = np.zeros(len(text) + 1, np.int32)
    for identifier in identifiers:
        is_covered[identifier.start + 1 : identifier.end + 1] = 1
    spans = np.array(
        [match.span() for match in _TERM.finditer(text)], np.int64
    ).reshape(-1, 2)
    n_covered = np.cumsum(is_covered)[spans]
    spans = spans[n_covered[:, 0] == n_covered[:, 1]]
    terms = pa.array([text[start:end] for start, end in spans.tolist()], pa.string())
    return spans, pc.utf8_lower(terms)


def _extract_mentions(chunk: pa.RecordBatch) -> Columns:
    """Return one row of distinct entities and terms per document that contains an identifier."""
    entity_sets = [
        {identifier.value for identifier in find_identifiers(text)}
        for text in chunk["text"].to_pylist()
    ]
    chunk = chunk.filter(pa.array([bool(values) for values in entity_sets], pa.bool_()))
    entities = pa.array(
        [sorted(values) for values in entity_sets if values], pa.list_(pa.string())
    )
    terms = split_terms(chunk["text"])
    text_indices, codes, _ = terms.counts()
    hashes = [
        _signed_hashes(terms.vocabulary)[codes],
        _signed_hashes(_stems(terms.vocabulary))[codes],
    ]
    forms = pa.StructArray.from_arrays(hashes, ["term", "stem"])
    return [
        chunk["doc_id"],
        to_list_array(_signed_hashes(entities.flatten()), entities.offsets.to_numpy()),
        to_list_array(forms, np.searchsorted(text_indices, np.arange(len(chunk) + 1))),
    ]


def _redact_texts(texts: pa.Array, revealing: pa.Array, removed: pa.Array) -> pa.Array:
    redactions = [
        _redact_text(
            text.as_py(), revealing_hashes.as_py() or [], removed_hashes.as_py() or []
        )
        for text, revealing_hashes, removed_hashes in zip(texts, revealing, removed)
    ]
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    )
    return pa.array(
        redactions, pa.struct([("spans", pa.list_(span_type)), ("text", pa.string())])
    )


def _redact_text(
    text: str, revealing: list[int], removed: list[int]
) -> tuple[list[tuple], str]:
    """Return the spans and the redacted text. Overlapping spans share one placeholder."""
    identifiers = find_identifiers(text)
    spans = [
        (identifier.kind, identifier.start, identifier.end)
        for identifier in identifiers
    ]
    if revealing:
        term_spans, terms = _non_identifier_terms(text, identifiers)
        hashes = _signed_hashes(terms)
        kinds = np.where(np.isin(hashes, removed), REMOVED, GENERALISED)
        is_revealing = np.isin(hashes, revealing)
        spans += zip(kinds[is_revealing].tolist(), *term_spans[is_revealing].T.tolist())
        spans.sort(key=lambda span: span[1])
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            stem = text[start : min(start + _STEM_LETTERS, end)] + _STEM_MARK
            parts += [
                text[cursor:start],
                stem if kind == GENERALISED else f"[{kind.upper()}]",
            ]
        cursor = max(cursor, end)
    return spans, "".join([*parts, text[cursor:]])
