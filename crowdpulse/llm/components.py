"""Connected components of a large set of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdpulse.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to one node of its component.

    ``links`` has two columns ``a`` and ``b`` of comparable nodes. In each round every
    node moves to the smallest node in its neighbourhood and the links move along;
    links within one node vanish. With nodes that are hashes, the number of nodes
    shrinks by a constant factor each round. Nothing is gathered on the driver but
    whether links are left.

    Returns ``node, root``, each node once; ``root`` is the component's smallest node.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    moves: DataFrame | None = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        step = stored(
            both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
            .select("node", F.least("node", "least").alias("root")),
            "moves",
        )
        to = lambda end: step.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root"))
        links = stored(
            links.join(to("a"), "a").join(to("b"), "b")
            .select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).where("a <> b").distinct(),
            "links",
        )
        if moves is None:
            moves = step
        else:
            further = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            moves = stored(
                moves.join(further, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "moves"
            )
    return moves if moves is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
