"""Turn raw documents into packed training sequences: quality filter, exact and near deduplication, PII masking, packing.

Each stage takes the session, the previous stage's output and the input directory. All stages but the last
preserve the input schema. Null texts are treated as empty and fail the quality rules, null ids are passed
through, duplicate rows are reduced to one, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from upkeep.cli import main
from upkeep.llm.documents import read_documents, read_labels
from upkeep.llm.exact_duplicates import drop_exact_duplicates
from upkeep.llm.jobs import WORD_VOCABULARY, piece_records
from upkeep.llm.packing import pack_documents
from upkeep.llm.personal_data import mask_personal_data
from upkeep.llm.quality import drop_low_quality
from upkeep.llm.simhash import drop_near_duplicates
from upkeep.llm.tokenizing import vocabulary_file
from upkeep.sources.outputs import OutputFolder
from upkeep.sources.workspace import tidy


@tidy
def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or the calibrated isolation forest."""
    return drop_low_quality(docs, read_labels(spark, sf_dir))


@tidy
def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the document with the smallest id."""
    return drop_exact_duplicates(docs)


@tidy
def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance <= 2), keeping the smallest id per connected component."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as [EMAIL]. No documents are dropped."""
    return mask_personal_data(docs)


@tidy
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning one row per piece with its position and token ids."""
    return piece_records(pack_documents(docs, vocabulary_file(WORD_VOCABULARY)), "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("pii", remove_personal_data),
    ("packing", pack_sequences),
]


@tidy
def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`. Each output is written as Parquet under the stage name and read by the next."""
    output = OutputFolder(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = output.write_table(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs={"run": run}, program="corpus_pipeline.py")
