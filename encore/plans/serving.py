"""Lists to serve: for every listener known to any log, and for new ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.als import fit_als, fold_in_users, recommend_top_k
from encore.operators.encoding import ITEM_ID, build_item_map
from encore.operators.evaluation import mean_metrics, per_user_metrics
from encore.operators.feedback import count_pairs
from encore.operators.popularity import popularity_scores, recommend_popular, top_popular
from encore.operators.split import sequence_listens, split_pair_counts
from encore.operators.topk import catalogue_top_k
from encore.session import apply_job_conf, ensure_checkpoint_dir, materialize
from encore.sources.listens import KEY, USER, read_log
from encore.sources.versions import publish

TOP_K = 100


def serving_lists(counts: DataFrame, listeners: DataFrame, k: int = TOP_K) -> DataFrame:
    """``(user_id, position, recording_id, source)`` for all ``listeners``.

    Those with ``counts`` (``user_id, recording_id, n_events``) get the ``k`` best
    recordings under ALS that they have not played; the others get the most popular.
    """
    model = fit_als(counts)
    personal = recommend_top_k(model, k, exclude=counts).select(
        USER, "position", ITEM_ID, F.lit("als").alias("source"))
    unknown = listeners.where(F.col(USER).isNotNull()).join(counts, USER, "left_anti")
    popular = recommend_popular(unknown, top_popular(popularity_scores(counts), k))
    return personal.unionByName(popular.withColumn("source", F.lit("popularity")))


def publish_recommendations(spark: SparkSession, data_dir: str,
                            output_dir: str | None = None) -> DataFrame:
    """Publish 100 recordings for every listener of both logs, from a model of the
    whole training log, and return them as ``user_id, position, recording_msid,
    source``.

    The lists are the table ``lists`` of the versioned target ``output_dir`` (by
    default a new folder below the checkpoint folder): readers that open its current
    version see all of the earlier lists or all of the new ones.
    """
    apply_job_conf(spark)
    train, test = (read_log(spark, data_dir, log) for log in ("train", "test"))
    item_map = materialize(build_item_map(train))
    counts = materialize(count_pairs(train).join(item_map, KEY).select(USER, ITEM_ID, "n_events"))
    lists = serving_lists(counts, train.select(USER).unionByName(test.select(USER)))
    target = output_dir or f"{ensure_checkpoint_dir(spark).rstrip('/')}/recommendations-{uuid.uuid4().hex}"
    named = lists.join(item_map, ITEM_ID).select(USER, "position", KEY, "source")
    return publish(spark, target, {"lists": named}).read(spark, "lists")


def als_fold_in_new_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well listeners who first appear in the test period are served from their
    own first plays, against the popularity list, as ``model, n_users, map, ndcg``.

    The first 70% of a new listener's listens are its history.  Its factors are solved
    from those with the recording factors of the fitted model unchanged, and its 100
    best recordings are held against what it plays later.
    """
    apply_job_conf(spark)
    train, test = (read_log(spark, data_dir, log) for log in ("train", "test"))
    item_map = materialize(build_item_map(train, test))
    counts = materialize(count_pairs(train).join(item_map, KEY).select(USER, ITEM_ID, "n_events"))
    newcomers = test.where(F.col(USER).isNotNull()).join(counts, USER, "left_anti")
    parts = materialize(split_pair_counts(sequence_listens(newcomers)).join(item_map, KEY))
    truth = parts.where("n_validation > 0").select(USER, ITEM_ID)
    history = parts.where("n_train > 0").select(USER, ITEM_ID, F.col("n_train").alias("n_events"))

    model = fit_als(counts)
    factors = fold_in_users(model, history)
    personal = catalogue_top_k(factors, model.item_factors(), TOP_K, USER, ITEM_ID)
    popular = top_popular(popularity_scores(counts), TOP_K).select("position", ITEM_ID)
    rows = [mean_metrics(per_user_metrics(lists, truth, precision_k=None))
            .select(F.lit(name).alias("model"), "n_users", "map", "ndcg")
            for name, lists in (("als", personal.select(USER, "position", ITEM_ID)), ("popularity", popular))]
    return rows[0].unionByName(rows[1])
