"""Two-stage language identification: predict the language family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed character n-grams. An SVM for two
related languages is trained on only those two, so its weights focus on the features that distinguish them.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from upkeep.functions.arrays import (
    to_matrix,
    to_matrix_column,
    to_ragged_column,
    vector,
)
from upkeep.functions.draws import SEED, uniform
from upkeep.llm.documents import (
    MAX_MODEL_BYTES,
    document_id,
    select_ids_and_texts,
    broadcast_with_worker_cache,
    split_batches,
    sanitized_text,
)
from upkeep.operators.ordering import top_per_group
from upkeep.sources.tables import create_literal_df

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 1000

# ISO 639-1 codes of related languages. Any other label is treated as its own family.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "ku", "mr", "ne", "pa", "ps", "ur"),
    "semitic": ("am", "ar", "he", "mt"),
    "austronesian": ("id", "jv", "ms", "su", "tl"),
}

SLOT_BITS = 13
COST = 10.0
TOLERANCE = 1e-3
MAX_EPOCHS = 1000
# A class that wins all its pairwise SVMs by a margin of at least 1 scores 0.95 or more at that stage.
MARGIN_SLOPE = 3.0

_MAX_SVMS = MAX_MODEL_BYTES // (4 << SLOT_BITS) - 1
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARACTERS_PER_BATCH = 2**18
_TEXTS_PER_BATCH = 128


def ngram_features(texts: Sequence[str]) -> np.ndarray:
    """Return square-rooted relative frequencies of hashed character 1- to 3-grams; zeros for texts with no letters."""
    lower_texts = [text.lower() for text in texts]
    code_points = np.frombuffer(f" {' '.join(lower_texts)} ".encode("utf-32-le"), "<u4")
    row_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << SLOT_BITS,
        [len(text) + 1 for text in lower_texts],
    )
    counts = np.zeros(len(texts) << SLOT_BITS, np.int64)
    for start in range(0, len(row_offsets), _CHARACTERS_PER_BATCH):
        chunk = code_points[start : start + _CHARACTERS_PER_BATCH + 2]
        is_letter = np.strings.isalpha(chunk.view("<U1"))
        chunk = np.where(is_letter, chunk, ord(" "))
        letter_indices = np.flatnonzero(is_letter[1:-1])
        chunk_row_offsets = row_offsets[start:].take(letter_indices)
        hashes = np.uint32(0)
        for shifted_chunk in (chunk[1:], chunk[2:], chunk):
            hashes = (
                hashes ^ (hashes >> 15) ^ shifted_chunk.take(letter_indices)
            ) * _HASH_MULTIPLIER
            counts += np.bincount(
                chunk_row_offsets | (hashes >> (32 - SLOT_BITS)), minlength=len(counts)
            )
    count_matrix = counts.reshape(len(texts), 1 << SLOT_BITS).astype(np.float32)
    return np.sqrt(
        count_matrix / np.maximum(count_matrix.sum(axis=1, keepdims=True), 1)
    )


def _featurize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in split_batches(batches, _CHARACTERS_PER_BATCH, _TEXTS_PER_BATCH):
        yield batch.drop_columns("text"), ngram_features(batch["text"].to_pylist())


def _to_sparse_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, features in _featurize_batches(batches):
        mask = features > 0
        indices, values = (
            to_ragged_column(array, mask.sum(axis=1))
            for array in (np.nonzero(mask)[1], features[mask])
        )
        yield batch.append_column("slots", indices).append_column("values", values)


def _fit_linear_svm(examples: pa.Table) -> pa.Table:
    """Fit a linear SVM with squared hinge loss using dual coordinate descent (Hsieh et al. 2008)."""
    examples = examples.sort_by([("lang", "ascending"), ("place", "ascending")])
    rows = [
        (vector(indices.values), sign * vector(values.values).astype(np.float64))
        for indices, values, sign in zip(
            examples["slots"], examples["values"], examples["sign"].to_pylist()
        )
    ]
    weights = np.zeros(1 << SLOT_BITS)
    duals = [0.0] * len(rows)
    ridge = 1 / (2 * COST)
    rng = np.random.default_rng(SEED)
    for _ in range(MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(rows)):
            indices, values = rows[i]
            if step := max(
                (1 - weights[indices] @ values - ridge * duals[i]) / (1 + ridge),
                -duals[i],
            ):
                duals[i] += step
                weights[indices] += step * values
                max_step = max(max_step, abs(step))
        if max_step < TOLERANCE:
            break
    return pa.table(
        {
            "machine": examples["machine"][:1],
            "weights": to_matrix_column(weights[None].astype(np.float32)),
        }
    )


def _one_vs_one_pairs(
    families: Mapping[str, Sequence[str]],
) -> list[tuple[Sequence[str], Sequence[str]]]:
    """List each SVM's positive and negative languages: all family pairs, then the pairs within each family."""
    language_pairs = [
        ([a], [b])
        for languages in families.values()
        for a, b in combinations(languages, 2)
    ]
    return [*combinations(families.values(), 2), *language_pairs]


def _predict_one_vs_one(
    features: np.ndarray, weights: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Predict each row's class by voting. A class's minimum margin breaks ties and determines its confidence."""
    margins = np.full((len(features), num_classes, num_classes), np.inf)
    positive, negative = np.triu_indices(num_classes, 1)
    margins[:, positive, negative] = features.astype(np.float64) @ weights.T
    margins[:, negative, positive] = -margins[:, positive, negative]
    confidence = (1 + np.tanh(MARGIN_SLOPE * margins.min(axis=2) / 2)) / 2
    predictions = np.argmax((margins > 0).sum(axis=2) + confidence / 2, axis=1)
    return predictions, confidence[np.arange(len(features)), predictions]


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier: its languages by family, and one weight row per pair in `_one_vs_one_pairs`."""

    families: dict[str, list[str]]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted family, language and confidence score for each row."""
        family, language = np.full((2, len(features)), UNDETERMINED, object)
        score = np.zeros(len(features))
        nonzero_rows = np.flatnonzero(features.any(axis=1))
        if self.families:
            sizes = np.array([len(self.families), *map(len, self.families.values())])
            family_weights, *language_weights = np.split(
                self.weights, np.cumsum(sizes * (sizes - 1) // 2)[:-1]
            )
            family_ids, score[nonzero_rows] = _predict_one_vs_one(
                features[nonzero_rows], family_weights, len(self.families)
            )
            for family_id, (name, languages) in enumerate(self.families.items()):
                rows = nonzero_rows[family_ids == family_id]
                language_ids, confidence = _predict_one_vs_one(
                    features[rows], language_weights[family_id], len(languages)
                )
                family[rows], language[rows] = (
                    name,
                    np.array(languages, object)[language_ids],
                )
                score[rows] *= confidence
        return family, language, score.round(6)


def _sample_training_examples(
    docs_df: DataFrame, rows_per_language: int
) -> tuple[list[str], DataFrame]:
    """Return the labels and the features of a stratified random sample, with each row's per-label rank in `place`.

    A log-scale histogram of the random sort keys gives the cutoff at which each label has enough rows. Only the few
    texts up to that cutoff are shuffled, regardless of how many rows a label has.
    """
    labelled_df = docs_df.filter(
        F.col("lang").isNotNull() & sanitized_text().rlike(r"\p{L}")
    )
    random_key = uniform("languages", document_id(), "text").alias("draw")
    keyed_df = labelled_df.select(
        F.col("lang").cast("string"), random_key, sanitized_text().alias("text")
    )
    bucket = F.ceil(4 * F.log2(F.col("draw") + 2.0**-53))
    preceding_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy("level")
    ) - F.col("count")
    histogram_df = (
        keyed_df.groupBy("lang", bucket.alias("level"))
        .count()
        .withColumn("earlier", preceding_count)
    )
    cutoffs_df = (
        histogram_df.filter(F.col("earlier") < rows_per_language)
        .groupBy("lang")
        .agg(F.max("level"))
    )
    cutoffs = cutoffs_df.orderBy("lang").take(_MAX_SVMS + 2)
    cutoff_lookup_df = F.broadcast(
        create_literal_df(docs_df.sparkSession, cutoffs, "lang string, last bigint")
    )

    candidates_df = (
        keyed_df.join(cutoff_lookup_df, "lang")
        .filter(bucket <= F.col("last"))
        .distinct()
    )
    sample_df = top_per_group(
        candidates_df, ["lang"], [F.col("draw")], rows_per_language
    )
    schema = "lang string, place int, slots array<bigint>, values array<float>"
    return [row.lang for row in cutoffs], sample_df.select(
        "lang", "place", "text"
    ).mapInArrow(_to_sparse_examples, schema)


def train_language_model(
    docs_df: DataFrame,
    rows_per_language: int = ROWS_PER_LANGUAGE,
    family_members: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train the SVMs in parallel on rows with a non-null `lang` and at least one letter in `text`.

    Uses at most `rows_per_language` distinct rows per language, sampled by hash from the whole table. Family-level
    SVMs use the same number per family, split evenly across its languages. Raises ValueError if there are so many
    labels that the model would be too large to broadcast.
    """
    languages, examples_df = _sample_training_examples(docs_df, rows_per_language)
    family_by_language = {
        language: family
        for family, members in family_members.items()
        for language in members
    }
    families: dict[str, list[str]] = {}
    for language in languages:
        families.setdefault(family_by_language.get(language, language), []).append(
            language
        )
    sizes = [len(families), *map(len, families.values())]
    if sum(size * (size - 1) // 2 for size in sizes) > _MAX_SVMS:
        raise ValueError(
            "There are too many labels for one model; group more of them into families"
        )

    assignments = [
        (svm_id, language, sign, -(-rows_per_language // len(class_languages)))
        for svm_id, pair in enumerate(_one_vs_one_pairs(families))
        for sign, class_languages in zip((1, -1), pair)
        for language in class_languages
    ]
    assignments_df = F.broadcast(
        create_literal_df(
            docs_df.sparkSession,
            assignments,
            "machine int, lang string, sign int, places int",
        )
    )
    train_df = examples_df.join(assignments_df, "lang").filter(
        F.col("place") <= F.col("places")
    )
    svms = (
        train_df.groupBy("machine")
        .applyInArrow(_fit_linear_svm, "machine int, weights array<float>")
        .toArrow()
    )
    return LanguageModel(
        families,
        to_matrix(svms.sort_by("machine")["weights"]).reshape(-1, 1 << SLOT_BITS),
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` (0 to 1) and `family` for each document, based only on its full text.

    Null texts and texts without letters get `und` with a score of 0, as does every text if the model is empty.
    Exact ties are broken alphabetically by language.
    """
    model_bytes = pickle.dumps((model.families, model.weights))
    get_model = broadcast_with_worker_cache(
        docs_df.sparkSession,
        lambda payload: LanguageModel(*pickle.loads(payload)),
        model_bytes,
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, features in _featurize_batches(batches):
            family, language, score = get_model().decide(features)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": language,
                    "score": score,
                    "family": family,
                }
            )

    return select_ids_and_texts(docs_df).mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double, family string"
    )
