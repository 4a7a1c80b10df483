"""Session settings sized for the register's volume.

Shuffle partitions and file splits are sized so that one task handles about
``target_partition_bytes`` of input; AQE then coalesces small shuffle partitions and
splits skewed ones (a hot application number, agent or NULL registration year) at run
time. Apply the settings when building the session.
"""

from __future__ import annotations

import math

MIB = 1024 * 1024


def cluster_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 * MIB) -> dict[str, str]:
    """Spark settings for reading ``input_bytes`` of Parquet on ``total_cores`` executor cores."""
    partitions = max(total_cores * 2, math.ceil(input_bytes / target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.python.worker.reuse": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
