"""Estimation jobs checked against exact answers and their stated bounds."""

import duckdb

from encore.plans import sketches


def exact(sql, path):
    return duckdb.sql(sql.replace("LOG", f"'{path}'")).fetchall()


def test_log_profile_within_two_percent(spark, sf001):
    got = {r.log: r for r in sketches.approx_log_profile(spark, sf001).collect()}
    for log, table in (("train", "interactions_train"), ("test", "interactions_test"),
                       ("train_small", "interactions_train_small")):
        path = f"{sf001}/{table}.parquet"
        n, users, items, pairs = exact(
            "SELECT COUNT(*), COUNT(DISTINCT user_id), COUNT(DISTINCT recording_msid), "
            "(SELECT COUNT(*) FROM (SELECT DISTINCT user_id, recording_msid FROM LOG "
            "WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL)) FROM LOG", path)[0]
        assert got[log].n_rows == n
        for est, true in ((got[log].est_users, users), (got[log].est_items, items),
                          (got[log].est_pairs, pairs)):
            assert abs(est - true) <= max(0.02 * true, 1 if true < 50 else 0)


def test_activity_quantiles_rank_error(spark, sf001):
    path = f"{sf001}/interactions_train.parquet"
    counts = sorted(c for (c,) in exact(
        "SELECT COUNT(*) FROM LOG WHERE user_id IS NOT NULL GROUP BY user_id", path))
    n = len(counts)
    rows = {r.q: r for r in sketches.approx_user_activity_quantiles(spark, sf001).collect()}
    for q in (0.5, 0.9, 0.99, 0.999):
        est = rows[q].est_rows
        lo = sum(1 for c in counts if c < est)
        hi = sum(1 for c in counts if c <= est)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
    assert rows[1.0].est_rows == counts[-1]
    top_user = exact("SELECT user_id FROM LOG WHERE user_id IS NOT NULL GROUP BY user_id "
                     f"HAVING COUNT(*) = {counts[-1]}", path)
    assert (rows[1.0].max_user,) in top_user


def test_popularity_top100_exact(spark, sf001):
    path = f"{sf001}/interactions_train.parquet"
    want = exact("SELECT recording_msid, COUNT(*) / (COUNT(DISTINCT user_id) + 16.0) AS s "
                 "FROM LOG WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL "
                 "GROUP BY 1 ORDER BY s DESC, recording_msid LIMIT 100", path)
    got = sketches.approx_popularity_top100(spark, sf001).orderBy("position").collect()
    assert [r.recording_msid for r in got] == [k for k, _ in want]
    assert all(abs(r.est_score - s) < 1e-9 for r, (_, s) in zip(got, want))


def test_listener_sample_share_and_completeness(spark, sf001):
    from encore.plans.audit import sample_train_small
    path = f"{sf001}/interactions_train.parquet"
    users = [u for (u,) in exact("SELECT DISTINCT user_id FROM LOG WHERE user_id IS NOT NULL",
                                 path)]
    sample = sample_train_small(spark, sf001)
    kept = {r.user_id for r in sample.select("user_id").distinct().collect()}
    share = len(kept) / len(users)
    assert abs(share - 0.1) <= 4 * (0.09 / len(users)) ** 0.5
    per_user = dict(exact("SELECT user_id, COUNT(*) FROM LOG WHERE user_id IS NOT NULL "
                          "GROUP BY user_id", path))
    got = {r.user_id: r["count"] for r in sample.groupBy("user_id").count().collect()}
    assert got == {u: per_user[u] for u in kept}
    again = {r.user_id for r in sample_train_small(spark, sf001).select("user_id")
             .distinct().collect()}
    assert again == kept
