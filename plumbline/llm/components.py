"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from plumbline.llm.frames import in_corpus_session, store


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges between numeric IDs ``a`` and ``b``, map each ``node`` to its ``root``, the component's minimum ID.

    Roots have no output row. The number of iterations is logarithmic in the longest path, and the edge count never
    grows. A node's neighbours are only ever aggregated to their minimum, which is materialized so that Spark can split
    joins skewed by high-degree nodes.
    """
    # An Observation only receives metrics in the session that created it.
    input_edges = in_corpus_session(input_edges)
    edges = store(
        input_edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while True:
        adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
        degrees = adjacency.groupBy("node").agg(
            F.min("other").alias("lowest"), F.count("*").alias("degree")
        )
        # Converged once every component is a star: any node with a smaller neighbour has degree 1.
        observation = Observation()
        min_neighbours = store(
            degrees.observe(
                observation,
                F.expr("count_if(lowest < node AND degree > 1) AS unsettled"),
            )
        )
        if not observation.get["unsettled"]:
            return edges.toDF("node", "root")

        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        edges_with_min = edges.join(
            min_neighbours.withColumnRenamed("node", "low"), "low"
        )
        edges = store(
            edges_with_min.select("high", F.least("low", "lowest").alias("low"))
        )

        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        edges_with_min = edges.join(
            store(edges.groupBy("high").agg(F.min("low").alias("lowest"))), "high"
        )
        edges = store(
            edges_with_min.selectExpr(
                "if(low = lowest, high, low) AS high", "lowest AS low"
            ).distinct()
        )
