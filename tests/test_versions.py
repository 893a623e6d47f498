"""Versioned tables: deliveries that are applied once, lists that change as a whole."""

import pytest

from encore.plans import deliveries, serving
from encore.plans.deliveries import apply_delivery
from encore.sources import versions
from encore.sources.versions import current_version, publish

from tests.fixtures import TEST_LOG, TRAIN_LOG, frame, write_logs


def state_rows(spark, target):
    state = current_version(spark, target)
    return (dict(state.read(spark, "recordings").collect()),
            {(r.user_id, r.recording_id): r.n_events for r in state.read(spark, "counts").collect()})


def test_deliveries_keep_ids_and_add_up(spark, tmp_path):
    target = str(tmp_path / "state")
    more = [*TEST_LOG, (None, "aa", 30), (7, None, 30), (1, "Z", 31)]
    apply_delivery(spark, target, frame(spark, TRAIN_LOG), "first")
    ids, _ = state_rows(spark, target)
    assert ids == {"a": 0, "b": 1, "c": 2, "d": 3, "e": 4}
    apply_delivery(spark, target, frame(spark, more), "second")
    apply_delivery(spark, target, frame(spark, more), "second")
    ids, counts = state_rows(spark, target)
    assert ids == {"a": 0, "b": 1, "c": 2, "d": 3, "e": 4, "Z": 5, "aa": 6, "f": 7}
    assert (counts[1, 1], counts[2, 0], counts[1, 5], counts[6, 0]) == (3, 2, 1, 1)
    assert sum(counts.values()) == len(TRAIN_LOG) + len(more) - 2
    apply_delivery(spark, target, frame(spark, []), "empty")
    assert state_rows(spark, target) == (ids, counts)


@pytest.mark.parametrize("stop_at", ["write", "record"])
def test_stopped_delivery_is_completed_by_the_next_run(spark, tmp_path, monkeypatch, stop_at):
    folder = write_logs(spark, str(tmp_path / "logs"))
    target = str(tmp_path / "state")
    apply_delivery(spark, target, frame(spark, TRAIN_LOG), "train")
    before = state_rows(spark, target)

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        if stop_at == "record":
            patch.setattr(versions, "_put_in_place", stop)
        else:
            patch.setattr(deliveries, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            apply_delivery(spark, target, frame(spark, TEST_LOG), "test")
    assert state_rows(spark, target) == before

    # The training log is not needed any more.
    monkeypatch.setattr(deliveries, "read_log", lambda spark, _, log: {
        "train": None, "test": frame(spark, TEST_LOG)}[log])
    again = deliveries.apply_log_delivery(spark, folder, target).collect()
    monkeypatch.undo()
    whole = deliveries.apply_log_delivery(spark, folder).collect()
    assert sorted(again) == sorted(whole) and len(whole) > 10


def test_readers_keep_the_version_they_began_with(spark, tmp_path):
    target = str(tmp_path / "lists")
    assert current_version(spark, target) is None
    publish(spark, target, {"lists": spark.range(3), "other": spark.range(1)})
    began = current_version(spark, target).read(spark, "lists")
    publish(spark, target, {"lists": spark.range(100, 105)}, grown={"other": spark.range(1, 2)})
    now = current_version(spark, target)
    assert sorted(r.id for r in began.collect()) == [0, 1, 2]
    assert sorted(r.id for r in now.read(spark, "lists").collect()) == [100, 101, 102, 103, 104]
    assert sorted(r.id for r in now.read(spark, "other").collect()) == [0, 1]
    with pytest.raises(RuntimeError):
        versions._put_in_place(spark, f"{target}/_versions", "2", "{}")


def test_published_lists(spark, odd):
    lists = serving.publish_recommendations(spark, odd).toPandas()
    train = spark.read.parquet(f"{odd}/interactions_train.parquet").toPandas()
    test = spark.read.parquet(f"{odd}/interactions_test.parquet").toPandas()
    played = train.dropna(subset=["user_id", "recording_msid"])
    assert not set(zip(lists.user_id, lists.recording_msid)) & set(zip(played.user_id, played.recording_msid))
    assert not lists.duplicated(["user_id", "recording_msid"]).any()
    assert set(lists.user_id) == {*train.user_id.dropna(), *test.user_id.dropna()}
    assert (lists.groupby("user_id").position.agg(["min", "max", "count"]) == [1, 100, 100]).all().all()
    assert set(lists[lists.source == "als"].user_id) == set(played.user_id)

    per_key = played.groupby("recording_msid").user_id.agg(["size", "nunique"])
    score = (per_key["size"] / (per_key["nunique"] + 16)).rename("score").reset_index()
    order = score.sort_values(["score", "recording_msid"], ascending=[False, True]).recording_msid.tolist()
    popular = lists[lists.source == "popularity"].sort_values(["user_id", "position"])
    assert (popular.groupby("user_id").recording_msid.agg(list).map(lambda x: x == order[:100])).all()

    # Lists are as good as the most popular recordings that a listener has not played.
    truth = test.dropna(subset=["user_id", "recording_msid"]).groupby("user_id").recording_msid.agg(set)
    owned = played.groupby("user_id").recording_msid.agg(set)
    best = lists[(lists.source == "als") & (lists.position <= 10)].groupby("user_id").recording_msid.agg(set)
    users = [u for u in best.index if u in truth.index]
    model = sum(len(best[u] & truth[u]) for u in users)
    plain = sum(len(set([k for k in order if k not in owned[u]][:10]) & truth[u]) for u in users)
    assert model >= 0.9 * plain > 0
