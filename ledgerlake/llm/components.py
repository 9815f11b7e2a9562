"""Connected components of links between rows, inside one task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import RoundTable


def component_labels(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest place reachable from each of ``count`` places over links left-right."""
    label = np.arange(count)
    while len(left):
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        while True:
            shorter = label[label]
            if np.array_equal(shorter, label):
                break
            label = shorter
        differ = label[left] != label[right]
        left, right = left[differ], right[differ]
    return label


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each id reaches, from ``links`` with two id columns.

    Returns id and component for every linked id other than the component's smallest. Each
    round hangs all neighbours of an id on the smallest of them, first the larger ones, then
    the smaller, until every component is a star; the number of rounds grows with the
    logarithm of a component's size. A round's state is written to the checkpoint folder, and
    only its checksum reaches Spark's driver. No id's neighbours are gathered in one row.
    """
    a, b = links.columns
    table = RoundTable("stars")
    stars = table.keep(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("id"), F.least(a, b).alias("root"))
        .distinct()
    )

    def checksum(state: DataFrame):
        return state.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "root"))).first()

    before = checksum(stars)
    while True:
        both = stars.union(stars.select("root", "id"))
        lowest = both.groupBy("id").agg(F.min("root").alias("low"))
        lowest = lowest.select("id", F.least("id", "low").alias("low"))
        larger = both.where("root > id").join(lowest, "id").select(F.col("root").alias("id"), F.col("low").alias("root"))
        larger = larger.distinct()
        lowest = larger.groupBy("id").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "id").where("root <> low").select("root", "low")
        stars = table.keep(lowest.union(smaller).toDF("id", "root").distinct())
        after = checksum(stars)
        if after == before:
            return stars.withColumnRenamed("root", "component")
        before = after
