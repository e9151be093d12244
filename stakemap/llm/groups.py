"""Group near duplicates into connected components without storing every edge."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from stakemap.operators.components import connected_components
from stakemap.operators.joins import null_safe_join
from stakemap.sources.scratch import materialize


class SpanningForest:
    """Union-find over a task's rows, mapping each row to the root of its component.

    A component of n rows may have O(n^2) edges, but n - 1 are enough to connect it.
    """

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each pair of rows."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in each node's connected component.

    ``edges`` holds pairs of ``node`` values in columns ``a`` and ``b``.
    """
    ids = nodes.select("node", "first_id")
    components = materialize(connected_components(edges).join(ids, "node"))
    min_ids = components.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labels = null_safe_join(components, min_ids, ["component"]).select(
        "node", "component_id"
    )
    labelled = nodes.join(labels, "node", "left")
    return labelled.withColumn("component_id", coalesce("component_id", "first_id"))
