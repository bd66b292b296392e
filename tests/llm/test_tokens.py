"""Test token encoding, counting, packing and storage against full-text tokenization."""

import json
import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer
from zstandard import ZstdCompressor

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    id_order,
    sort_rows,
    generate_prose,
    read_stored_rows,
    collect_sorted_tuples,
)
from upkeep.llm import jobs
from upkeep.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY
from upkeep.llm.packing import assemble_sequences, pack_documents
from upkeep.llm.token_counts import length_quantiles, truncated_totals
from upkeep.llm.token_files import read_token_files, write_token_files
from upkeep.llm.tokenizing import TextEncoder, vocabulary_file
from upkeep.session import session_setting


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["left out", *texts])[1:])
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr("upkeep.llm.words.MEMO_BYTES", 50_000)
    # Synthetic fragments that exercise edge cases in split patterns and normalisers.
    fragments = [
        *" \t\n\r\x0b\x1c\x85\xa0\0'.,!<|>=7éßİΣ漢🙂",
        *map(chr, (0x301, 0x338, 0x1680, 0x2003, 0x2028, 0x3000)),
    ]
    fragments += [
        " ",
        "  ",
        "s",
        "re",
        "Ab",
        "<|endoftext|>",
        "<|startoftext|>",
        "endoftext",
    ]
    rng = random.Random(1)
    encoder = TextEncoder(Path(vocabulary_file(name)).read_bytes())
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(500)
        ]
        assert encode_texts(encoder, texts) == [
            brute_force.token_ids(name, text) for text in texts
        ]
    assert encode_texts(encoder, [""]) == [[]] and encode_texts(encoder, ["a "]) == [
        brute_force.token_ids(name, "a ")
    ]


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
def test_split_boundaries_do_not_change_character_encoding(name):
    characters = (chr(code) for code in range(0x10000) if not 0xD800 <= code < 0xE000)
    texts = [f"{char}。{char}  \n7{char}'s 漢{char}" for char in characters]
    expected = Tokenizer.from_file(vocabulary_file(name)).encode_batch_fast(
        texts, add_special_tokens=False
    )
    assert encode_texts(
        TextEncoder(Path(vocabulary_file(name)).read_bytes()), texts
    ) == [enc.ids for enc in expected]


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
@pytest.mark.parametrize(
    "alphabet",
    ["0123456789,.'", "漢字文書、。，！？：；", "かなカナー、。", "ქართული "],
)
def test_long_non_latin_text_is_tokenized_in_short_chunks(name, alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=20_000))
    encoder = TextEncoder(Path(vocabulary_file(name)).read_bytes())
    assert encode_texts(encoder, [text]) == [brute_force.token_ids(name, text)]
    assert max(map(len, encoder.memo.words.to_pylist())) < 200


def test_added_tokens_are_not_split():
    tokenizer = Tokenizer.from_file(vocabulary_file(BYTE_VOCABULARY))
    tokenizer.add_special_tokens(["終。", "<7>"])
    text = "文終。字，<7>7>"
    assert encode_texts(TextEncoder(tokenizer.to_str().encode()), [text]) == [
        tokenizer.encode(text).ids
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(vocabulary_file(BYTE_VOCABULARY)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "first,second.\nthird 1,2 漢。字"
    expected = Tokenizer.from_str(json.dumps(config)).encode(text).ids
    assert encode_texts(TextEncoder(json.dumps(config).encode()), [text]) == [expected]


def test_length_histogram_gives_exact_totals_quantiles_and_truncation_counts(
    spark, corpus_dir
):
    lengths = sorted(
        len(brute_force.token_ids(BYTE_VOCABULARY, text))
        for _, text in read_stored_rows(corpus_dir)
    )
    histogram_df = jobs.token_length_histogram(spark, corpus_dir)
    rows = histogram_df.collect()
    assert {row.n_tokens: row.documents for row in rows} == Counter(lengths)
    for row in rows:
        tail_lengths = [length for length in lengths if length >= row.n_tokens]
        assert row[2:6] == (
            len(tail_lengths),
            sum(tail_lengths),
            len(lengths),
            sum(lengths),
        )
        assert row.quantile == sum(length <= row.n_tokens for length in lengths) / len(
            lengths
        )
        assert row.truncated_tokens == sum(
            min(length, row.n_tokens) for length in lengths
        )
        assert row.shorter_length == max(
            (length for length in lengths if length < row.n_tokens), default=None
        )

    probs = [0.0, 0.07, 0.5, 0.55, 1.0]
    limits = [0, 1, 100, 4096, lengths[-1], 10**12]
    ranks = [max(math.ceil(Fraction(str(p)) * len(lengths)), 1) for p in probs]
    assert sorted(length_quantiles(histogram_df, probs).collect()) == [
        (p, lengths[r - 1]) for p, r in zip(probs, ranks)
    ]
    for limit, truncated_docs, retained_tokens, dropped_tokens in truncated_totals(
        histogram_df, limits
    ).collect():
        assert (truncated_docs, retained_tokens) == (
            sum(n > limit for n in lengths),
            sum(min(n, limit) for n in lengths),
        )
        assert retained_tokens + dropped_tokens == sum(lengths)


def test_packing_includes_each_token_once_and_fills_sequences(spark, corpus_dir):
    pieces = (
        jobs.packed_pieces(spark, corpus_dir).orderBy("sequence_id", "offset").collect()
    )
    starts = accumulate((piece.length for piece in pieces), initial=0)
    assert all(
        (piece.sequence_id, piece.offset) == divmod(start, 4096)
        for piece, start in zip(pieces, starts)
    )
    assert all(0 < piece.length <= 4096 - piece.offset for piece in pieces)

    unmatched = [
        (doc_id, [*brute_force.token_ids(WORD_VOCABULARY, text), 2])
        for doc_id, text in read_stored_rows(corpus_dir)
    ]
    doc_starts = [index for index, piece in enumerate(pieces) if piece.start == 0]
    for doc_pieces in (
        pieces[start:end] for start, end in pairwise([*doc_starts, len(pieces)])
    ):
        assert [p.start for p in doc_pieces] + [doc_pieces[0].doc_tokens] == [
            0,
            *accumulate(p.length for p in doc_pieces),
        ]
        unmatched.remove(
            next(
                (doc_id, ids)
                for doc_id, ids in unmatched
                if (doc_id, len(ids))
                == (doc_pieces[0].doc_id, doc_pieces[0].doc_tokens)
                and all(
                    brute_force.checksum(ids[p.start : p.start + p.length])
                    == p.ids_crc32
                    for p in doc_pieces
                )
            )
        )
    assert not unmatched


@pytest.mark.parametrize(("words", "last_length"), [(15, 8), (17, 2), (18, 8)])
def test_pads_only_last_sequence_unless_its_length_is_power_of_two(
    spark, words, last_length
):
    text = "word " * words
    pieces_df = pack_documents(
        documents(spark, [(5, text)]), vocabulary_file(WORD_VOCABULARY), window=8
    )
    sequences = (
        assemble_sequences(pieces_df, window=8, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    ids = [*brute_force.token_ids(WORD_VOCABULARY, text), 2]
    padding = [9] * (last_length - sequences[-1].n_tokens)
    assert b"".join(row.ids for row in sequences) == brute_force.pack_ids(ids + padding)
    assert sequences[1].boundaries == [(0, 8, 5, 8)]


def test_token_files_round_trip_documents_in_id_order(spark, corpus_dir):
    actual = jobs.token_file_contents(spark, corpus_dir).orderBy("start").collect()
    expected = [
        (doc_id, [*brute_force.token_ids(BYTE_VOCABULARY, text), 2])
        for doc_id, text in read_stored_rows(corpus_dir)
    ]
    assert sort_rows(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in actual
    ) == sort_rows(
        (doc_id, len(ids), brute_force.checksum(ids)) for doc_id, ids in expected
    )
    assert [row.doc_id for row in actual] == sorted(
        (doc_id for doc_id, _ in expected), key=id_order
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_dictionary_compression_shrinks_short_documents_and_allows_random_access(
    spark, tmp_path
):
    rows = [(doc_id, generate_prose(doc_id, 40)) for doc_id in range(1500)]
    output_dir = tmp_path / "a corpus"
    manifest = write_token_files(
        documents(spark, rows), vocabulary_file(BYTE_VOCABULARY), str(output_dir)
    ).collect()
    ids = [[*brute_force.token_ids(BYTE_VOCABULARY, text), 2] for _, text in rows]
    baseline_bytes = sum(
        len(ZstdCompressor().compress(pa.array(tokens, pa.uint16()).buffers()[1]))
        for tokens in ids
    )
    assert (
        sum((output_dir / shard.file).stat().st_size for shard in manifest)
        < 0.9 * baseline_bytes
    )

    (output_dir / "shards" / "left-by-a-lost-executor.tokens").write_bytes(
        b"half a shard"
    )
    expected = [
        (n, sum(map(len, ids[:n])), len(ids[n]), brute_force.pack_ids(ids[n]))
        for n in (0, 700, 1499)
    ]
    assert (
        sorted(read_token_files(spark, str(output_dir), [1499, 0, 700, 5000]).collect())
        == expected
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, rows), vocabulary_file(BYTE_VOCABULARY), str(output_dir)
        )

    # Deliberately corrupt the dictionary by truncating it.
    (output_dir / "dictionary").write_bytes(
        (output_dir / "dictionary").read_bytes()[:-1]
    )
    with pytest.raises(PythonException, match="another dictionary"):
        read_token_files(spark, str(output_dir), [0]).collect()


def test_duplicate_rows_span_shards_and_32_bit_ids_are_preserved(spark, tmp_path):
    docs_df = documents(
        spark, [(6, "again and again")] * 600 + EDGE_CASE_ROWS[:8], partitions=8
    )
    manifest = write_token_files(
        docs_df, vocabulary_file(BYTE_VOCABULARY), str(tmp_path), end_id=2**32 - 1
    ).collect()
    assert max(shard.documents for shard in manifest) < 250
    actual = collect_sorted_tuples(read_token_files(spark, str(tmp_path)), "ids")
    assert len(actual) == 608 and all(ids.endswith(b"\xff" * 4) for (ids,) in actual)


def test_writer_rolls_over_to_new_shard_at_size_limit(spark, tmp_path):
    docs_df = documents(spark, [(doc_id, "one two") for doc_id in range(400)])
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "20"):
        manifest_df = write_token_files(
            docs_df, vocabulary_file(BYTE_VOCABULARY), str(tmp_path), shard_bytes=1
        )
    assert max(shard.documents for shard in manifest_df.collect()) <= 20
    actual_df = read_token_files(spark, str(tmp_path)).select("doc_id", "start")
    assert sorted(actual_df.collect()) == [
        (doc_id, 3 * doc_id) for doc_id in range(400)
    ]
