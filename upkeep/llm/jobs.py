"""Jobs that run the text operators with default parameters on the `documents` table of an input directory.

Where an operator's output is large, the job reports checksums so that runs or systems can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.llm.documents import document_id, read_documents, read_labels
from upkeep.llm.exact_duplicates import exact_duplicates
from upkeep.llm.languages import identify_languages, train_language_model
from upkeep.llm.licenses import scan_licenses
from upkeep.llm.packing import pack_documents
from upkeep.llm.personal_data import REQUIRED_KINDS, find_personal_data
from upkeep.llm.quality import evaluate_quality
from upkeep.llm.segmentation import encode_n_best
from upkeep.llm.simhash import near_duplicates
from upkeep.llm.token_counts import count_tokens, length_histogram
from upkeep.llm.token_files import read_token_files, write_token_files
from upkeep.llm.tokenizing import vocabulary_file
from upkeep.sources.workspace import new_temp_path, tidy

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
FOLDS = 5


@tidy
def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences and their strictest category, to determine eligibility for training."""
    return scan_licenses(read_documents(spark, data_dir))


@tidy
def n_best_segmentations(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's four best segmentations and check that each decodes back to the original text."""
    return encode_n_best(
        read_documents(spark, data_dir), vocabulary_file(PIECE_MODEL, tokenizer_dir)
    )


@tidy
def token_length_histogram(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count documents by token length, with totals, quantiles and the tokens left if truncated to that length."""
    counts_df = count_tokens(
        read_documents(spark, data_dir), vocabulary_file(BYTE_VOCABULARY, tokenizer_dir)
    )
    return length_histogram(counts_df)


def piece_records(pieces_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the boundary records of packed pieces, with a checksum of their token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


@tidy
def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens and report the position of each document piece."""
    tokenizer_file = vocabulary_file(WORD_VOCABULARY, tokenizer_dir)
    return piece_records(
        pack_documents(read_documents(spark, data_dir), tokenizer_file)
    )


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


@tidy
def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as kind:start:end, with counts and a SHA-256 digest for `REQUIRED_KINDS`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in REQUIRED_KINDS
        ),
        F.sha2(_format_spans(filter_spans(*REQUIRED_KINDS)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
        F.col("spans.score").alias("scores"),
    )


@tidy
def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and a keep/drop decision for each document, calibrated on the `labels` table."""
    quality_df = evaluate_quality(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score", "threshold"
    )


@tidy
def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate component."""
    components_df = near_duplicates(read_documents(spark, data_dir)).drop("text_key")
    return components_df.withColumn(
        "fingerprint", F.format_string("%016x", "fingerprint")
    )


@tidy
def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on four of five folds, predict on all documents, and flag the held-out fold.

    A document with a null id belongs to no fold, so it is neither used for training nor held out.
    """
    docs_df = read_documents(spark, data_dir)
    fold = F.crc32(document_id().cast("string")) % FOLDS
    predictions_df = identify_languages(
        docs_df, train_language_model(docs_df.filter(fold != 0))
    )
    return predictions_df.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score", "family"
    )


@tidy
def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to compressed token files, then read them back and summarise their contents."""
    token_dir = output_dir or new_temp_path(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        vocabulary_file(BYTE_VOCABULARY, tokenizer_dir),
        token_dir,
    )
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


@tidy
def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, report which row of its exact-duplicate group is retained by deduplication."""
    groups_df = exact_duplicates(read_documents(spark, data_dir)).drop("text_key")
    return groups_df.withColumn("text_sha256", F.lower(F.hex("text_sha256")))


JOBS = {
    job.__name__: job
    for job in (
        license_scan,
        n_best_segmentations,
        token_length_histogram,
        packed_pieces,
        personal_data_report,
        quality_verdicts,
        near_duplicate_components,
        language_predictions,
        token_file_contents,
        exact_duplicate_groups,
    )
}
