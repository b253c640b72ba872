"""Connected components of a table of links, as a few joins per round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoicelake.llm.storage import Scratch

#: Links that one task handles: fewer links take fewer tasks than a shuffle has partitions.
LINKS_PER_TASK = 1 << 17


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links(a, b)``; component = smallest node reached.

    Each round gives a node the smallest component among its neighbours and
    then follows that component's own component, so long chains shrink by
    more than half.  A node with very many links only adds rows to
    aggregates that combine before the shuffle.  Rounds end when none
    changes anything.  Links with a NULL end are ignored.  ``links`` is
    computed once.
    """
    scratch = Scratch()
    directions = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = scratch.save(links.filter("a <> b").select(F.inline(directions)).distinct(), "links")
    tasks = both.count() // LINKS_PER_TASK + 1
    labels = scratch.save(
        both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")).coalesce(tasks), "labels"
    )
    kept = labels
    while True:
        near = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("near_node"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, labels.node == near.near_node).select(
            "node", F.least("component", "near").alias("component"), F.col("component").alias("old")
        )
        roots = labels.select(F.col("node").alias("root"), F.col("component").alias("root_component"))
        stepped = scratch.save(
            lower.join(roots, lower.component == roots.root).select(
                "node", F.least("component", "root_component").alias("component"), "old"
            ).coalesce(tasks),
            "labels",
        )
        changed = stepped.filter("component <> old").limit(1).count()
        scratch.remove(kept)
        kept, labels = stepped, stepped.select("node", "component")
        if not changed:
            scratch.remove(both)
            return labels
