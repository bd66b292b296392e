"""Read and write a corpus as token id files, compressing each document separately with a shared dictionary.

The dictionary lets short documents compress well, so random access adds little storage overhead. A corpus
folder contains `dictionary`, the `shards` (see `token_shards`) and a Parquet `manifest` that lists them. Each task
attempt writes uniquely named shards and the manifest is written last, so orphaned files from a lost executor
are never read. Tasks access the folder through Arrow's filesystem API.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from zstandard import ZstdError, train_dictionary

from upkeep.functions.draws import uniform
from upkeep.llm.documents import to_binary_column, select_ids_and_texts, split_batches
from upkeep.llm.token_shards import (
    COMPRESSION_LEVEL,
    ShardReader,
    ShardWriter,
    create_file,
    open_file,
)
from upkeep.llm.tokenizing import END_ID, ID_TYPE, TextEncoder, broadcast_encoder
from upkeep.operators.ordering import running_totals
from upkeep.session import get_shuffle_partitions
from upkeep.sources.outputs import exists
from upkeep.sources.workspace import persist_as_parquet

DICTIONARY_BYTES = 110 * 2**10
SAMPLE_DOCUMENTS = 4096
SHORT_TEXT_BYTES = 8 * 2**10
SHARD_BYTES = 128 * 2**20
DOCUMENTS_PER_TASK = 100_000

_SHARDS_SCHEMA = "task int, part int, file string, documents bigint, tokens bigint, first_id bigint, last_id bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_TASK_BLOCK_BITS = 10
_TOKENS_PER_READ = 2**21


def _resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve `path` to a fully qualified URI using Spark's Hadoop configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
    )


def _train_dictionary(
    texts: DataFrame,
    num_rows: int,
    encoder: Callable[[], TextEncoder],
    end_id: int,
    id_bytes: int,
    sample_size: int,
) -> bytes:
    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            token_ids, offsets = encoder().encode(batch["text"], end_id)
            yield pa.record_batch(
                {
                    "slot": batch["slot"],
                    "ids": to_binary_column(token_ids.astype(f"<u{id_bytes}"), offsets),
                }
            )

    # Hash about two rows into each bucket and take one per bucket, so duplicate rows are sampled at most once.
    draw = uniform("dictionary", "doc_id", "text")
    bucketed_df = texts.select(
        F.floor(draw * max(num_rows / 2, sample_size)).alias("slot"),
        draw.alias("draw"),
        "text",
    )
    candidates_df = bucketed_df.filter(
        (F.col("slot") < sample_size) & (F.octet_length("text") <= SHORT_TEXT_BYTES)
    )
    sample_df = candidates_df.groupBy("slot").agg(
        F.min_by("text", "draw").alias("text")
    )
    samples = (
        sample_df.mapInArrow(serialize, "slot bigint, ids binary")
        .toArrow()
        .sort_by("slot")["ids"]
        .to_pylist()
    )
    try:
        return train_dictionary(
            DICTIONARY_BYTES, samples, k=200, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except ZstdError:
        # Too few samples to train on: fall back to using them as a raw content dictionary.
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _write_shards(
    uri: str,
    encoder: Callable[[], TextEncoder],
    end_id: int,
    new_writer: Callable[[pa.NativeFile], ShardWriter],
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    batch_iter = split_batches(batches)
    for part, first_batch in enumerate(batch_iter):
        shard_path = f"shards/{partition_id:06d}-{part:03d}-{uuid.uuid4().hex}.tokens"
        with create_file(f"{uri}/{shard_path}") as file:
            writer = new_writer(file)
            for batch in chain([first_batch], batch_iter):
                writer.add(batch["doc_id"], *encoder().encode(batch["text"], end_id))
                if file.tell() >= shard_bytes:
                    break
            index = writer.finish()
        doc_ids = index["doc_id"][index["has_id"]].tolist() or [None]
        yield pa.record_batch(
            {
                "task": pa.array([partition_id], pa.int32()),
                "part": pa.array([part], pa.int32()),
                "file": [shard_path],
                "documents": [len(index)],
                "tokens": [int(index["n_tokens"].sum())],
                "first_id": pa.array(doc_ids[:1], pa.int64()),
                "last_id": pa.array(doc_ids[-1:], pa.int64()),
            }
        )


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str,
    end_id: int = END_ID,
    sample_size: int = SAMPLE_DOCUMENTS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write each document's token ids, followed by `end_id`, to a new corpus folder and return its manifest.

    Documents are sorted by `doc_id` ascending, nulls last, with ties broken by a hash of the text. Duplicate rows
    are preserved, and null or empty text is encoded as just `end_id`. An empty input produces a corpus with no
    shards. The dictionary is trained on at most `sample_size` short documents sampled from the whole table; the
    sample affects only file size, never the decoded content.
    """
    spark = docs.sparkSession
    texts = select_ids_and_texts(docs)
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} holds a corpus already")
    uri = _resolve_uri(spark, folder)
    num_rows = texts.count()
    encoder = broadcast_encoder(spark, tokenizer_file)
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_file(tokenizer_file).get_vocab().values())
        < 2**16
        else 4
    )
    dictionary = _train_dictionary(
        texts, num_rows, encoder, end_id, id_bytes, sample_size
    )
    with create_file(f"{uri}/dictionary") as file:
        file.write(dictionary)

    # Use the input partition id as the last sort key to spread heavily duplicated rows across tasks.
    keyed_df = texts.withColumns(
        {"text_key": F.xxhash64("text"), "source": F.spark_partition_id()}
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "text_key", "source"]
    num_partitions = max(
        get_shuffle_partitions(spark), -(-num_rows // DOCUMENTS_PER_TASK)
    )
    sorted_df = (
        keyed_df.repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    new_writer = partial(ShardWriter, dictionary=dictionary, id_bytes=id_bytes)
    write_partition = partial(
        _write_shards, uri, encoder, end_id, new_writer, shard_bytes
    )
    shards = persist_as_parquet(
        sorted_df.mapInArrow(write_partition, _SHARDS_SCHEMA), "shards"
    )

    block = F.shiftright("task", _TASK_BLOCK_BITS)
    cumulative_df = running_totals(
        shards, [], ["task", "part"], {"through": F.col("tokens")}, block=block
    )
    manifest = cumulative_df.select(
        "file",
        "first_id",
        "last_id",
        "documents",
        "tokens",
        (F.col("through") - F.col("tokens")).alias("start"),
        F.lit(hashlib.sha256(dictionary).hexdigest()).alias("dictionary_sha256"),
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _read_shards(
    uri: str, wanted: Sequence[int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with open_file(f"{uri}/dictionary") as file:
        dictionary = file.read()
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{uri}/{shard['file']}") as file:
            reader = ShardReader(file, dictionary)
            index, token_offsets = reader.index, np.cumsum(
                [0, *reader.index["n_tokens"].tolist()]
            )
            if wanted is None:
                range_starts = np.unique(
                    token_offsets[:-1] // _TOKENS_PER_READ, return_index=True
                )[1]
                ranges = pairwise([*range_starts, len(index)])
            else:
                ranges = (
                    (row, row + 1)
                    for row in np.flatnonzero(
                        np.isin(index["doc_id"], wanted) & index["has_id"]
                    )
                )
            for start, stop in ranges:
                token_ids, batch_offsets = reader.read(start, stop)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            index["doc_id"][start:stop].copy(),
                            mask=~index["has_id"][start:stop],
                        ),
                        "start": shard["start"]
                        + token_offsets[start]
                        + batch_offsets[:-1],
                        "n_tokens": np.diff(batch_offsets),
                        "ids": to_binary_column(
                            token_ids.astype(ID_TYPE), batch_offsets
                        ),
                    }
                )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read a corpus as one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    If `doc_ids` is given, shards are pruned by id range and only the matching frames are read. A corrupt frame
    or a mismatched dictionary raises an error.
    """
    shards = spark.read.parquet(f"{folder}/manifest")
    if doc_ids is not None:
        requested_ids = F.lit(list(doc_ids)).cast("array<bigint>")
        shards = shards.filter(
            F.exists(
                requested_ids,
                lambda id_: id_.between(F.col("first_id"), F.col("last_id")),
            )
        )
    partitioned_df = shards.select("file", "start").repartitionByRange(
        max(shards.count(), 1), "start"
    )
    return partitioned_df.mapInArrow(
        partial(_read_shards, _resolve_uri(spark, folder), doc_ids), _DOCUMENTS_SCHEMA
    )
