"""Test operators that spread large groups across tasks, with thresholds lowered so that small inputs exceed them."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, to_sorted_pandas
from upkeep.operators import components, quantiles, splitting
from upkeep.operators.correlation import centred_ranks
from upkeep.operators.joins import salted_join
from upkeep.operators.ordering import running_totals, with_range_blocks, with_row_index
from upkeep.streaming.deduplication import deduplicate_batch


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(0)
    return {
        "crowded": np.append(1e9 + rng.random(3000) * 1e-3, 1e9 + 1e5),
        "tied": np.where(rng.random(3000) < 0.6, 5.0, rng.normal(5, 1e-3, 3000)),
        "vast": rng.choice([-1, 0, 1], 500) * 10 ** rng.uniform(-300, 300, 500),
        "single": np.array([-2.5]),
    }


@pytest.mark.parametrize("probability", [0.0, 0.37, 0.98, 1.0])
def test_overall_quantile_is_exact(spark, groups, probability):
    for values in groups.values():
        actual = quantiles.overall_quantile(
            spark.createDataFrame(pa.table({"x": values})), "x", probability
        )
        assert actual == pytest.approx(
            np.quantile(values, probability), rel=1e-14, abs=0
        )


def test_multi_pass_quantiles_are_exact(spark, groups, monkeypatch, no_broadcasts):
    monkeypatch.setattr(quantiles, "RESOLVABLE_VALUES", 20)
    table = pa.concat_tables(
        pa.table({"g": [name] * len(values), "x": values})
        for name, values in groups.items()
    )
    probs = {"least": 0.0, "p05": 0.05, "median": 0.5, "p98": 0.98, "most": 1.0}
    actual_df = quantiles.quantiles(spark.createDataFrame(table), ["g"], "x", probs)
    expected = [
        {"g": g, **{name: np.quantile(x, p) for name, p in probs.items()}}
        for g, x in groups.items()
    ]
    assert_same_rows(actual_df, expected, tolerance=1e-14)


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame where half the rows share one key and most of those also share one step."""
    return spark.range(6000, numPartitions=5).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 97) AS key",
        "if(id % 3 > 0, 7, hash(id) % 50) AS step",
        "id % 11 AS amount",
    )


def test_running_totals_accumulate_across_blocks(lopsided):
    totals_df = running_totals(
        lopsided,
        ["key"],
        ["step", "id"],
        {"sum": F.col("amount")},
        look_ahead=["amount"],
    )
    actual = to_sorted_pandas(totals_df, "key", "step", "id")
    amounts = actual.groupby("key").amount
    assert len(actual) == 6000
    assert actual["sum"].equals(amounts.cumsum())
    assert actual.total_sum.equals(amounts.transform("sum"))
    assert actual.next_amount.equals(amounts.shift(-1))


def test_range_blocks_split_hot_key_with_skewed_sort_column(lopsided):
    sizes = to_sorted_pandas(
        with_range_blocks(lopsided, ["key"], ["step", "id"], "block")
        .groupBy("key", "block")
        .count()
    )
    assert sizes["count"].max() < 6000 / 20


def test_row_index_is_contiguous(lopsided):
    actual = to_sorted_pandas(
        with_row_index(lopsided, ["step", "id"], "position"), "step", "id"
    )
    assert actual.position.tolist() == list(range(6000))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, lopsided, how):
    lookup_df = spark.range(0, 60).selectExpr("id % 50 AS key", "id AS extra")
    assert_same_rows(
        salted_join(lopsided, lookup_df, ["key"], how),
        lopsided.join(lookup_df, "key", how),
    )


def test_deduplication_emits_each_key_once_across_skewed_batches(spark, output):
    df = spark.range(90_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 0, id) AS key",
        "'text' AS payload",
        "timestamp_ntz'2024-03-10 02:30:00.5' AS received_at",
    )
    first = to_sorted_pandas(
        deduplicate_batch(df.where("key < 30000"), 0, output, ["key"])
    )
    second = to_sorted_pandas(deduplicate_batch(df, 1, output, ["key"]))
    assert (len(first), len(second)) == (20_001, 40_000) and pd.concat(
        [first, second]
    ).key.is_unique


def test_centred_ranks_match_pandas_with_salted_joins(lopsided, no_broadcasts):
    df = lopsided.selectExpr("double(key) AS key", "double(step) AS step")
    expected = to_sorted_pandas(df).rank() - (6000 + 1) / 2
    assert_same_rows(centred_ranks(df), expected.to_dict("records"), tolerance=0)


def test_splits_are_independent_of_partitioning_and_pass_count(lopsided, monkeypatch):
    df = lopsided.withColumn("label", (F.col("amount") < 2).cast("int"))
    baseline = to_sorted_pandas(splitting.with_split(df, ["id"], 0.3, by="label"), "id")
    monkeypatch.setattr(splitting, "SORTABLE_ROWS", 1)
    assert to_sorted_pandas(
        splitting.with_split(df.repartition(17), ["id"], 0.3, by="label"), "id"
    ).equals(baseline)
    assert not to_sorted_pandas(
        splitting.with_split(df, ["id"], 0.3, by="label", seed=1), "id"
    ).equals(baseline)
    test_fraction_by_decile = (
        (baseline.split == "test").groupby(baseline.id // 600).mean()
    )
    assert (baseline.split == "test").sum() == 1800 and test_fraction_by_decile.between(
        0.24, 0.36
    ).all()


@pytest.mark.parametrize(
    ("sizes", "tests"),
    [
        ((5, 5), (2, 1)),
        ((9, 1), (3, 0)),
        ((1, 0), (1, 0)),
        ((13, 4), (5, 1)),
        ((0, 0), (0, 0)),
    ],
)
def test_splits_and_folds_are_stratified_by_class(spark, sizes, tests):
    df = spark.range(sum(sizes)).withColumn(
        "label", (F.col("id") >= sizes[0]).cast("int")
    )
    actual = to_sorted_pandas(
        splitting.with_folds(
            splitting.with_split(df, ["id"], 0.3, by="label"), ["id"], "label"
        )
    )
    assert (
        tuple(np.bincount(actual.label[actual.split == "test"], minlength=2)) == tests
    )
    for subset in (actual, actual[actual.label == 0], actual[actual.label == 1]):
        assert np.ptp(np.bincount(subset.fold, minlength=5)) <= 1


def test_connected_components_of_chain_star_and_pairs(spark, monkeypatch):
    monkeypatch.setattr(components, "SMALL_GRAPH_EDGES", 150)
    nodes = np.random.default_rng(1).permutation(700) - 300
    chain = nodes[:400]
    star = nodes[400:600]
    pairs = nodes[600:].reshape(-1, 2)
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star), *pairs]
    actual_df = components.connected_components(
        spark.createDataFrame(pd.DataFrame(edges, columns=["a", "b"]))
    )
    assert sorted(actual_df.collect()) == sorted(
        (node, component.min())
        for component in (chain, star, *pairs)
        for node in component
    )
