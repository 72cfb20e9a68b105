"""Connected components of a graph that is too large for one machine, and of the small graphs within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges (a long, b long); component is the smallest node it reaches.

    In each round every node joins its neighbour of least hashed id, if less than its own, and edges then run between
    the joined nodes. Hashing keeps the rounds few whatever the ids' order; the minima are partly taken before the
    shuffle, so a node with very many edges is no burden.
    """
    hashed = saved(edges.where("a is not null and b is not null and a <> b")
                   .select(F.xxhash64("a").alias("u"), F.xxhash64("b").alias("v"), "a", "b"), "edges")
    nodes = hashed.select(F.col("u").alias("node"), F.col("a").alias("id")).union(hashed.select("v", "b")).distinct()
    left = hashed.select("u", "v")
    steps: list[DataFrame] = []
    while not left.isEmpty():
        both = left.union(left.select("v", "u"))
        step = saved(both.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("to")), "joined")
        steps.append(step)
        ends = step.withColumnRenamed("u", "v").withColumnRenamed("to", "v_to")
        left = saved(left.join(step, "u").join(ends, "v").where("to <> v_to")
                     .select(F.least("to", "v_to").alias("u"), F.greatest("to", "v_to").alias("v")).distinct(), "edges")
    found = nodes.withColumn("to", F.col("node"))
    for step in steps:
        found = (found.join(step.select(F.col("u").alias("to"), F.col("to").alias("next")), "to", "left")
                 .select("id", F.coalesce("next", "to").alias("to")))
    found = saved(found, "found") if steps else found
    least = found.groupBy("to").agg(F.min("id").alias("component"))
    return found.join(least, "to").select(F.col("id").alias("node"), "component")


def local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of `size` nodes the least node it reaches over the edges left[k] - right[k]."""
    labels = np.arange(size)
    while True:
        low = np.minimum(labels[left], labels[right])
        new = labels.copy()
        np.minimum.at(new, labels[left], low)
        np.minimum.at(new, labels[right], low)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new
