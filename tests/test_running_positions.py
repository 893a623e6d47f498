"""Running positions against a plain computation, and their streaming over batches."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from encore.operators import positions


@pytest.mark.parametrize("merge", ["true", "false"])
def test_matches_plain_running_sums(spark, merge):
    rng = random.Random(5)
    groups = [None, 0, 0, 0, 0, 0, 1, 2]
    rows = [(rng.choice(groups), i, rng.randrange(4)) for i in range(3000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merge)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        df = spark.createDataFrame(rows, "g int, o int, w int").repartition(5)
        got = {r["o"]: (r["b"], r["t"]) for r in positions.running_positions(
            df, ["g"], ["o"], weight="w", before="b", total="t", num_partitions=11).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    sums, want = {}, {}
    for g, o, w in sorted(rows, key=lambda r: r[1]):
        want[o] = (g, sums.get(g, 0))
        sums[g] = sums.get(g, 0) + w
    assert got == {o: (b, sums[g]) for o, (g, b) in want.items()}


def test_global_group_and_empty_table(spark):
    df = spark.range(1000).select((F.lit(999) - F.col("id")).alias("k"))
    rows = positions.running_positions(df, [], ["k"], total="t", num_partitions=7).collect()
    assert all(r["k"] == r["n_before"] and r["t"] == 1000 for r in rows)
    assert positions.running_positions(df.limit(0), [], ["k"]).count() == 0


def test_rows_leave_before_the_partition_is_read(monkeypatch):
    import pyspark

    class Context:
        @staticmethod
        def get():
            return Context()

        @staticmethod
        def partitionId():
            return 3

    monkeypatch.setattr(pyspark, "TaskContext", Context)
    taken = []

    def batches():
        for i in range(4):
            taken.append(i)
            yield pa.RecordBatch.from_pydict(
                {"g": ["a", "a"], positions._WEIGHT: [1, 1]})

    out = positions._local_running(["g"], batches())
    first = next(out)
    assert taken == [0] and first.column(positions._LOCAL_BEFORE).to_pylist() == [0, 1]
    assert next(out).column(positions._LOCAL_BEFORE).to_pylist() == [2, 3]
    assert taken == [0, 1]


def test_totals_and_copies_need_no_shuffle_of_their_own(spark, capsys):
    # Made-up listens: some equal rows, one group over several partitions.
    rows = [(i % 3 if i % 2 else None, i % 40) for i in range(600)]
    df = spark.createDataFrame(rows, "g int, o int")
    result = positions.running_positions(df, ["g"], ["o"], total="t", copies="c",
                                         num_partitions=6)
    got = {(r.g, r.o): (r.n_before, r.t, r.c) for r in result.collect()}
    want = {(g, o): (sum(a == g and b < o for a, b in rows), sum(a == g for a, _ in rows),
                     rows.count((g, o))) for g, o in rows}
    assert got == want
    capsys.readouterr()
    result.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
