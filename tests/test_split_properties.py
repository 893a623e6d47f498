"""Properties of the time split and the id map on generated logs, including
NULL users, NULL keys, NULL times, exact repeats and tied times."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore.operators.encoding import build_item_map
from encore.operators.split import sequence_listens, sequence_rows

from tests.fixtures import at, frame

events = st.lists(
    st.tuples(st.sampled_from([1, 2, 3, None, 3_000_000_000]),
              st.sampled_from(["a", "B", "b ", "c", None]),
              st.one_of(st.none(), st.integers(0, 6))),
    min_size=0, max_size=40)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(events)
def test_split_laws(spark, log):
    rows = sequence_rows(sequence_listens(frame(spark, log), num_partitions=3)).collect()
    # Train and validation together are the input as a bag.
    assert Counter((r.user_id, r.recording_msid, r.timestamp) for r in rows) == Counter(
        (u, k, at(m)) for u, k, m in log)
    per_user = {}
    for r in rows:
        per_user.setdefault(r.user_id, []).append(r)
    for user_rows in per_user.values():
        n = len(user_rows)
        assert sorted(r.position for r in user_rows) == list(range(1, n + 1))
        assert sum(r.is_train for r in user_rows) == (7 * n) // 10
        train = [r for r in user_rows if r.is_train]
        rest = [r for r in user_rows if not r.is_train]
        if train and rest:
            key = lambda r: ((r.timestamp is not None, r.timestamp),
                             (r.recording_msid is not None, (r.recording_msid or "").encode()))
            assert max(map(key, train)) <= min(map(key, rest))


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(events)
def test_long_histories_are_split_like_short_ones(spark, log):
    short = sequence_listens(frame(spark, log))
    mixed = sequence_listens(frame(spark, log), num_partitions=3, long_history=5)
    assert Counter(map(tuple, mixed.collect())) == Counter(map(tuple, short.collect()))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(events, events)
def test_item_map_laws(spark, train, test):
    ids = build_item_map(frame(spark, train), frame(spark, test)).collect()
    keys = sorted({k for _, k, _ in train + test if k is not None}, key=lambda k: k.encode())
    assert [(r.recording_msid, r.recording_id) for r in sorted(ids, key=lambda r: r.recording_id)] \
        == list(zip(keys, range(len(keys))))
