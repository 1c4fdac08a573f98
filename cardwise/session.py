"""Session settings the jobs are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans at run time: it coalesces small shuffle partitions, splits skewed
# partitions of joins (a hot account or merchant), and turns shuffle joins with a small side into
# broadcast joins. Lookups are broadcast by Catalyst only under the threshold below.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession, overrides: dict[str, str] | None = None) -> SparkSession:
    """Apply the recommended SQL settings to a running session (runtime settings only)."""
    for k, v in {**RECOMMENDED_CONF, **(overrides or {})}.items():
        spark.conf.set(k, v)
    return spark


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 * 1024**2, floor: int = 200) -> int:
    """Initial shuffle partition count so that each partition starts near ``target_bytes``.

    Adaptive execution coalesces small partitions afterwards, so starting high is cheap; starting
    low makes skew splitting and spilling the only defence. About 400k for 100 TB of input.
    """
    return max(floor, -(-input_bytes // target_bytes))


def build_session(app_name: str = "cardwise", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the recommended settings; the cluster's own settings (master, checkpoint
    folder) apply unless given here. Pass ``shuffle_partitions`` from
    :func:`shuffle_partitions_for` for large inputs."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()
