"""Helpers for creating a Spark session and sharing it between concurrent jobs.

Jobs never modify the config of the session they receive. Spark reads some settings both when planning and when executing
a write, so a change in between can break another thread's job. A job that needs overrides uses a separate session.
"""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.conf import RuntimeConfig

# With artifact isolation enabled, each session gets its own Python workers and generated code on every executor.
_SHARED_WORKER_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}

# By default, Spark lists each directory in a separate task, so task startup far outweighs the listing itself.
LISTING_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "32"}

# Results do not depend on these settings; the library also runs in externally created sessions.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # AQE would coalesce a shuffle under 1 MB into one task, but text compresses so well that it is worth parallelizing.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Let a task with few partition keys keep a writer open for each instead of sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # By default, Spark evaluates a limit on a single partition first.
    "spark.sql.limit.initialNumPartitions": "32",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **LISTING_SETTINGS,
    **_SHARED_WORKER_SETTINGS,
}

MAX_CONCURRENT_ACTIONS = 12


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session without modifying any active one. ``master`` defaults to the one passed to ``spark-submit``."""
    settings = {**DEFAULT_SETTINGS, **(settings or {})}
    if active := SparkSession.getActiveSession():
        return session_with_settings(
            active,
            {
                key: value
                for key, value in settings.items()
                if active.conf.isModifiable(key)
            },
        )
    builder = SparkSession.builder.appName("plumbline").config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


def session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Return a session on the same SparkContext with ``settings`` applied over the current config of ``spark``.

    Returns ``spark`` itself if it already has these settings. ``spark`` is never modified.
    """
    if all(spark.conf.get(key, None) == value for key, value in settings.items()):
        return spark
    jsession = spark._jsparkSession.newSession()
    conf = {**spark.conf.getAll, **_SHARED_WORKER_SETTINGS, **settings}
    return SparkSession(
        spark.sparkContext,
        jsession,
        dict(conf.items() - RuntimeConfig(jsession.conf()).getAll.items()),
    )


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to ``spark``, so that it and all DataFrames derived from it run with that session's config."""
    if df.sparkSession is spark:
        return df
    plan = df._jdf.queryExecution().analyzed()
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, plan
        ),
        spark,
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle.

    Returns their results in input order. If an action fails, its error is raised after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
