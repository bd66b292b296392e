"""Test N-best segmentation against a brute-force reference and SentencePiece's lattice search."""

import random
import tracemalloc
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_prose,
    read_stored_rows,
    collect_sorted_tuples,
)
from upkeep.llm import jobs
from upkeep.llm.piece_lattice import PieceModel
from upkeep.llm.segmentation import decode_piece_ids, encode_n_best
from upkeep.llm.tokenizing import vocabulary_file


@pytest.fixture(scope="module")
def model_file():
    return vocabulary_file(jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel(Path(model_file).read_bytes())


def best_scores(model, text, count):
    """Return the top `count` segmentation scores using dynamic programming over text prefixes."""
    processor = model.processor
    normalized = processor.normalize(text)
    best = [[0.0]]
    for end in range(1, len(normalized) + 1):
        piece_ids = {
            start: processor.piece_to_id(normalized[start:end]) for start in range(end)
        }
        edges = {end - 1: model.unknown_score} | {
            s: processor.get_score(id_) for s, id_ in piece_ids.items() if id_
        }
        best.append(
            sorted(
                (total + score for s, score in edges.items() for total in best[s]),
                reverse=True,
            )[:count]
        )
    return best[-1]


@pytest.mark.parametrize("slack", [0, 256])
@pytest.mark.parametrize("count", [1, 2, 4, 25])
def test_n_best_scores_match_brute_force(model, count, slack, monkeypatch):
    monkeypatch.setattr("upkeep.llm.piece_lattice.AGENDA_SLACK", slack)
    rng = random.Random(count)
    fragments = [
        "the",
        " ",
        "  ",
        "ing",
        "a",
        "\n",
        "é",
        "漢",
        "🦩",
        "tion",
        "aaaa",
        ". ",
    ]
    texts = ["", " ", "a", "the the the the the the", generate_prose(1, 25)]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(150)]
    for text, segmentations in zip(texts, model.segment(texts, count), strict=True):
        assert [score for score, _ in segmentations] == best_scores(model, text, count)
        assert len({ids.tobytes() for _, ids in segmentations}) == len(segmentations)
        assert {model.processor.decode(ids.tolist()) for _, ids in segmentations} == {
            text
        }


def test_n_best_search_matches_sentencepiece(model, model_file):
    # The appended bytes set the model type to unigram, which supports N-best search. Pieces and scores are unchanged.
    processor = SentencePieceProcessor(
        model_proto=Path(model_file).read_bytes() + b"\x12\x02\x18\x01"
    )
    texts = ["internationalization", "the weather station", "unbelievable maintenance"]
    for text, actual in zip(texts, model.segment(texts, 5), strict=True):
        assert [ids.tolist() for _, ids in actual] == processor.nbest_encode(
            text, nbest_size=5
        )
        assert [score for score, _ in actual] == [
            sum(map(processor.get_score, ids.tolist())) for _, ids in actual
        ]


def test_segmenting_long_word_stays_within_memory_limit(model):
    word = "".join(random.Random(0).choices("acgt", k=30_000))
    tracemalloc.start()
    try:
        (segmentations,) = model.segment([word], 4)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [model.processor.decode(ids.tolist()) for _, ids in segmentations] == [
        word
    ] * 4
    assert peak_bytes < 200 * len(word)


def test_segmentations_decode_to_original_text(spark, corpus_dir, model_file):
    decoded_df = jobs.n_best_segmentations(spark, corpus_dir).withColumn(
        "text", decode_piece_ids(spark, F.col("ids"), model_file)
    )
    rows = decoded_df.drop("ids").collect()
    scores = defaultdict(dict)
    assert sort_rows(
        (row.doc_id, row.text) for row in rows if row.rank == 1
    ) == sort_rows(
        (doc_id, text or "") for doc_id, text in read_stored_rows(corpus_dir)
    )
    for row in rows:
        assert row.round_trip
        scores[row.text][row.rank] = row.score
    for text, scores_by_rank in scores.items():
        assert list(scores_by_rank.values()) == sorted(
            scores_by_rank.values(), reverse=True
        )
        assert len(scores_by_rank) == 4 or len(text) < 5


def test_lossy_encoding_is_flagged_and_null_ids_decode_to_empty_string(
    spark, model_file
):
    assert collect_sorted_tuples(
        encode_n_best(documents(spark, [(1, "a▁b")]), model_file, 1), "round_trip"
    ) == [(False,)]
    ids_df = spark.sql(
        "SELECT explode(array(null, array(), array(1, 272, null, 2))) AS ids"
    )
    assert collect_sorted_tuples(
        ids_df.select(decode_piece_ids(spark, F.col("ids"), model_file).alias("text"))
    ) == [("",), ("",), ("the",)]
