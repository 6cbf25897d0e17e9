"""Session settings sized from the input, for running the jobs at scale.

The jobs set no configuration themselves; a caller applies these (or its own) before running
them. Shuffle partitions are sized so that each post-shuffle partition holds about
`target_partition_bytes` of input, adaptive execution coalesces small partitions and splits
skewed ones at run time, and scans split files at the same target size.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1024 * 1024


def recommended_settings(input_bytes: int, cores: int, target_partition_bytes: int = 128 * MB) -> dict[str, str]:
    """Settings for an input of `input_bytes` on a cluster with `cores` task slots."""
    partitions = max(cores, math.ceil(input_bytes / target_partition_bytes))
    # Round up to a multiple of the slot count so the last wave is full.
    partitions = math.ceil(partitions / cores) * cores
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        # Streaming state (one entry per department and date, holding its grains) lives in
        # RocksDB on local disk rather than on the heap, and checkpoints only its changes.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set the given SQL settings on the session."""
    for k, v in settings.items():
        spark.conf.set(k, v)
