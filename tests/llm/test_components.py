"""Tests that connected components and the salted join match their reference implementations."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.corpus import row_multiset, reference_connected_components
from wearline.llm.components import connected_components
from wearline.llm.runtime import salted_join


def test_labels_path_star_and_random_graphs_with_min_node_id(spark):
    rng = random.Random(1)
    path_edges = [(node, node + 1) for node in range(-20, 40)]
    star_edges = [(1500, node) for node in range(1000, 2000)]
    random_edges = [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)
    ]
    edges = [
        *path_edges,
        *star_edges,
        *random_edges,
        *random_edges[:5],
        (2**62, -(2**62)),
    ]
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges)), ["node", "other"])
    ).repartition(5)

    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    labels = connected_components(edges_df).collect()
    assert len(labels) == len(dict(labels))
    assert {node: node for node in expected} | dict(labels) == expected


def test_salted_join_matches_plain_join_and_spreads_hot_key_across_partitions(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") < 2000, 0).otherwise(F.col("id") % 500)
    )
    lookup_df = spark.range(400).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("fact")
    )

    joined_df = salted_join(skewed_df, lookup_df, "key", "id")
    assert row_multiset(joined_df) == row_multiset(skewed_df.join(lookup_df, "key"))
    assert (
        len(
            {
                row.task
                for row in joined_df.withColumn(
                    "task", F.spark_partition_id()
                ).collect()
                if row.key == 0
            }
        )
        > 1
    )
