"""Helpers for reading Spark execution metrics."""

from pyspark.sql import SparkSession


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the application's cumulative shuffle write bytes."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    executors = jvm_context.statusStore().executorList(False)
    return sum(executors.apply(i).totalShuffleWrite() for i in range(executors.size()))
