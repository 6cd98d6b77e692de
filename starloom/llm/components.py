"""Connected components of the document link graph."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.operators.linking import component_roots
from starloom.scratch import materialize


def connected_components(
    links: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each non-root `doc_id` to its `component_id`, the minimum ID in its component.

    `links` is an edge list with two ID columns. Like a map-side combiner, each task first contracts
    its links to star graphs, `links_per_task` at a time, which avoids most distributed iterations.
    """
    links = materialize(links.toDF("node", "parent"))

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield _contract_to_stars(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(pa.concat_batches(buffer))

    partitioned = links.repartition(math.ceil(links.count() / links_per_task) or 1)
    return component_roots(
        partitioned.mapInArrow(contract_partition, links.schema)
    ).toDF("doc_id", "component_id")


def _contract_to_stars(links: pa.RecordBatch) -> pa.RecordBatch:
    """Link every non-root node directly to its component's minimum ID, preserving connectivity."""
    nodes, edges = np.unique(
        [column.to_numpy() for column in links.columns], return_inverse=True
    )
    parent = np.arange(len(nodes))
    while ((roots := parent[edges])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    non_root = parent != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[non_root], "parent": nodes[parent[non_root]]})
