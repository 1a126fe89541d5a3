"""Spark session setup with recommended settings for these jobs.

The settings only affect performance; results are the same in any session.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

from tallyhouse.parallelism import SHUFFLE_PARTITIONS_KEY

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep streaming state, which can hold a key per distinct word, off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "tallyhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``settings`` and cluster config override the recommended values."""
    conf = SparkConf().setAppName(app_name).setAll(list((settings or {}).items()))
    if master:
        conf.setMaster(master)
    sc = SparkContext.getOrCreate(conf)
    defaults = dict(RECOMMENDED_SETTINGS)
    if is_local(sc):
        defaults[SHUFFLE_PARTITIONS_KEY] = str(sc.defaultParallelism)
    resolved = {key: sc.getConf().get(key, value) for key, value in defaults.items()}
    return SparkSession.builder.config(
        map={**resolved, **(settings or {})}
    ).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override session settings within a ``with`` block, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def is_local(sc: SparkContext) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return sc.master.partition("[")[0] == "local"
