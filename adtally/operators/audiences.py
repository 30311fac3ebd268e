"""Publisher audience overlap and reach planning. An audience is the devices with an impression.

Both jobs start from one row per device with the set of its publishers. The set is partially
aggregated before the shuffle and is bounded by the number of publishers, regardless of event count.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import is_impression
from adtally.functions.numbers import ratio
from adtally.operators.joins import join_group_columns
from adtally.scratch import stage, workspace


def _publishers_per_device(events: DataFrame, *keys: str) -> DataFrame:
    by_device = events.filter(is_impression()).groupBy(*keys, "device_id")
    return by_device.agg(F.collect_set("publisher_id").alias("publishers")).drop(
        "device_id"
    )


def publisher_overlap(events: DataFrame, block_devices: int = 250_000) -> DataFrame:
    """Compute shared devices and Jaccard similarity for each publisher pair that shares a device.

    The shared counts are the Gram matrix of the sparse device-by-publisher matrix. Each task
    multiplies its own blocks of ``block_devices`` rows and emits one partial count per block and
    publisher pair, instead of one row per device and pair.
    """
    partial = _block_products(_publishers_per_device(events), block_devices)
    counts = stage(
        partial.groupBy("publisher_a", "publisher_b").agg(
            F.sum("devices").alias("shared_devices")
        )
    )
    is_diagonal = F.col("publisher_a") == F.col("publisher_b")
    audience_sizes = counts.filter(is_diagonal).select("publisher_a", "shared_devices")
    union_size = F.col("devices_a") + F.col("devices_b") - F.col("shared_devices")
    return (
        counts.filter(~is_diagonal)
        .join(audience_sizes.toDF("publisher_a", "devices_a"), "publisher_a")
        .join(audience_sizes.toDF("publisher_b", "devices_b"), "publisher_b")
        .select(
            "publisher_a", "publisher_b", "devices_a", "devices_b", "shared_devices"
        )
        .withColumn("overlap", ratio(F.col("shared_devices"), union_size))
    )


def _block_products(devices: DataFrame, block_devices: int) -> DataFrame:
    """Compute the upper triangle, including the diagonal, of each block's Gram matrix."""

    # Both functions are nested so they are pickled by value and executors don't need this package.
    def multiply_block(block: pa.ListArray) -> Iterator[pa.RecordBatch]:
        entries = block.flatten()
        names = pc.unique(entries).sort()
        col_indices = pc.index_in(entries, names).to_numpy()
        lengths = block.value_lengths().to_numpy()
        row_end = np.repeat(np.cumsum(lengths), lengths)
        col_indices = col_indices[np.lexsort((col_indices, row_end))]
        columns = np.split(
            np.argsort(col_indices), np.cumsum(np.bincount(col_indices))[:-1]
        )
        for name, starts in zip(names, columns):
            sizes = row_end[starts] - starts
            offsets = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(
                sizes.sum()
            )
            paired_indices, shared_counts = np.unique(
                col_indices[offsets], return_counts=True
            )
            yield pa.record_batch(
                [
                    pa.repeat(name, len(paired_indices)),
                    names.take(paired_indices),
                    shared_counts,
                ],
                names=["publisher_a", "publisher_b", "devices"],
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch["publishers"])
            if sum(map(len, buffer)) >= block_devices:
                yield from multiply_block(pa.concat_arrays(buffer))
                buffer = []
        if buffer:
            yield from multiply_block(pa.concat_arrays(buffer))

    schema = "publisher_a string, publisher_b string, devices long"
    return devices.mapInArrow(process_partition, schema)


def plan_publishers(events: DataFrame, steps: int = 5) -> DataFrame:
    """Select up to ``steps`` publishers per advertiser, each adding the most incremental reach.

    This is greedy maximum coverage, run for all advertisers at once, with ties broken by lowest
    publisher id. Devices with the same publishers are first aggregated into a cohort, so each step
    only scans the cohorts and stages its selections.
    """
    cohorts = (
        _publishers_per_device(events, "advertiser_id")
        .groupBy("advertiser_id", F.sort_array("publishers").alias("publishers"))
        .agg(F.count("*").alias("devices"))
    )
    with workspace(events.sparkSession) as folder:
        cohorts = stage(cohorts, folder)
        initial_plans = cohorts.groupBy("advertiser_id").agg(
            F.sum("devices").alias("total_devices"),
            F.lit(0).alias("covered_devices"),
            F.array().cast("array<string>").alias("chosen"),
        )
        plans = [stage(initial_plans, folder)]
        for _step in range(steps):
            plans.append(stage(_extend_plans(plans[-1], cohorts)))
    return reduce(lambda acc, df: acc.union(df), plans[1:]).select(
        "advertiser_id",
        F.size("chosen").alias("step"),
        F.element_at("chosen", -1).alias("publisher_id"),
        "added_devices",
        "covered_devices",
        "total_devices",
    )


def _extend_plans(plans: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Add the publisher with the highest gain to each plan, dropping plans that cannot improve."""
    gains = (
        join_group_columns(cohorts, plans, "advertiser_id")
        .filter(~F.arrays_overlap("publishers", "chosen"))
        .withColumn("publisher_id", F.explode("publishers"))
        .groupBy("advertiser_id", "publisher_id")
        .agg(F.sum("devices").alias("gain"))
    )
    best_publishers = gains.groupBy("advertiser_id").agg(
        F.min_by("publisher_id", F.struct(-F.col("gain"), "publisher_id")).alias(
            "choice"
        ),
        F.max("gain").alias("gain"),
    )
    return plans.join(best_publishers, "advertiser_id").select(
        "advertiser_id",
        "total_devices",
        F.col("gain").alias("added_devices"),
        (F.col("covered_devices") + F.col("gain")).alias("covered_devices"),
        F.array_append("chosen", F.col("choice")).alias("chosen"),
    )
