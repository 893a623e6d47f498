"""The physical plans have the shape the design relies on."""

import pytest
from pyspark.sql import functions as F
from encore.operators.popularity import item_statistics, top_lists_by_beta
from encore.operators.quality import copy_counts
from encore.plans.data import ListenData
from encore.sources.listens import read_listens_validated


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def data(spark, sf0001):
    return ListenData(spark, sf0001)


def test_split_ranges_instead_of_per_listener_window(spark, data, capsys):
    from encore.operators.positions import _WEIGHT
    triples = copy_counts(data.train_log).withColumn(_WEIGHT, F.col("n_copies"))
    staged = triples.repartitionByRange("user_id", "timestamp", "recording_msid")
    text = plan_of(staged, capsys)
    assert "rangepartitioning(user_id" in text
    # Copies are folded map-side before any shuffle.
    assert text.index("HashAggregate") < text.rindex("Exchange")


def test_a_part_of_the_log_is_split_and_ordered_by_one_shuffle(data, capsys):
    from encore.operators.split import train_rows
    from encore.plans.prepare import _part_in_order
    text = plan_of(_part_in_order(data, train_rows), capsys)
    assert text.count("rangepartitioning(user_id") == 1
    assert "hashpartitioning" not in text and "Join" not in text


def test_beta_lists_cut_each_partition_before_the_shuffle(data, capsys):
    lists = top_lists_by_beta(item_statistics(data.train_counts), (2, 16), 100)
    assert "WindowGroupLimit" in plan_of(lists, capsys)


def test_validated_read_pushes_null_filters(spark, sf0001, capsys):
    paths = {"train": f"{sf0001}/interactions_train.parquet"}
    clean, _ = read_listens_validated(spark, paths)
    text = plan_of(clean, capsys)
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(recording_msid), IsNotNull(timestamp)]" in text


def test_key_numbering_never_sorts_all_keys_in_one_task(data, capsys):
    text = plan_of(data.item_map, capsys)
    # The global order comes from range partitions numbered in parallel; the
    # only single-partition step is the edge table of two rows per partition.
    assert text.count("SinglePartition") <= 1
    assert "BroadcastHashJoin" in text


def test_ranked_truth_cuts_each_partition_before_the_shuffle(data, capsys):
    from encore.operators.feedback import top_items_per_user
    ranked = top_items_per_user(data.split_counts("validation"), k=100, keep_ties=True)
    assert "WindowGroupLimit" in plan_of(ranked, capsys)
