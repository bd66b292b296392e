"""Small document tables for tests. All texts, addresses and numbers are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from upkeep.sources.tables import create_literal_df

# Output and intermediate column names used by the operators.
CLASHING_NAMES = (
    *(
        "kept",
        "keep_id",
        "group_size",
        "group",
        "row",
        "text_key",
        "identity",
        "document",
        "one_stays",
        "address",
    ),
    *(
        "fingerprint",
        "component_id",
        "spans",
        "score",
        "rank",
        "ids",
        "start",
        "partition",
        "n_words",
        "draw",
        "_salt",
    ),
)


def generate_prose(seed, n_words=120):
    """Generate sentences of random pseudo-words mixed with common stop words."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfghklmnprstv" for vowel in "aeiou"
    ]

    def generate_word():
        is_stop_word = rng.random() < 0.3
        word = (
            rng.choice(["the", "of", "and", "to", "in"])
            if is_stop_word
            else "".join(rng.choices(syllables, k=3))
        )
        return word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]

    return "".join(generate_word() for _ in range(n_words)).strip()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (5, "One\x0bTWO"),
    (6, generate_prose(6)),
    (6, generate_prose(6)),
    (6, generate_prose(6).replace(" ", "\t ")),
    (6, generate_prose(60)),
    (7, generate_prose(6)),
    (None, generate_prose(6)),
    (None, generate_prose(8)),
    (None, generate_prose(8)),
    (None, None),
    (
        -(2**63),
        "Ünïcödé \N{NO-BREAK SPACE} 漢字かな 🙂🙂 e\N{COMBINING ACUTE ACCENT} İstanbul ΟΔΟΣ\0 it's  \r\n end ",
    ),
    (2**63 - 1, "a <|endoftext|> b<|endoftext|>"),
    (9, generate_prose(9, 30_000)),
    (10, "x" * 20_000),
    (11, "la " * 5000),
    (12, "same line\n\nsame line\n same line\nsame line\n#|<>"),
]


def documents(spark, rows, partitions=3):
    """Build a partitioned DataFrame from (id, text) rows, with standard columns and extras to test name collisions."""
    df = create_literal_df(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )
    standard_columns = {
        "lang": F.lit(None).cast("string"),
        "source": F.lit("test"),
        "n_chars": F.length("text").cast("bigint"),
    }
    return df.withColumns(
        standard_columns | dict.fromkeys(CLASHING_NAMES, F.lit("extra"))
    )


def read_stored_rows(data_dir, *columns, table="documents"):
    arrow_table = pq.read_table(Path(data_dir) / f"{table}.parquet")
    return list(
        zip(*(arrow_table[name].to_pylist() for name in columns or ("doc_id", "text")))
    )


def collect_sorted_tuples(df, *columns):
    """Collect rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.select(*columns or df.columns).collect()))


def sort_rows(rows):
    return sorted(rows, key=repr)


def id_order(doc_id):
    return doc_id is None, doc_id
