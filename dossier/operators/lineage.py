"""Lineage: direct edges from parent maps, transitive ancestry and change impact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.functions import json as J
from dossier.session import materialize

EDGE_COLUMNS = ("datasource", "child_unique_id", "parent_unique_id")


def mart_lineage_edges(parents: DataFrame) -> DataFrame:
    """One edge per element of each parent list; repeats kept, nothing checked."""
    lists = parents.select("datasource", "child_id", J.elements(J.parse("parents")).alias("ps"))
    return lists.select(
        "datasource", F.col("child_id").alias("child_unique_id"), F.explode("ps").alias("p")
    ).select("datasource", "child_unique_id", J.text(F.col("p")).alias("parent_unique_id"))


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("parent_unique_id").isNotNull())
        .select(
            "datasource",
            F.col("child_unique_id").alias("node"),
            F.col("parent_unique_id").alias("parent"),
        )
        .distinct()
    )


def upstream_closure(edges: DataFrame) -> DataFrame:
    """Every ancestor of every node within its datasource, with the shortest distance.

    With all pairs up to some distance known, joining those at exactly that
    distance to all known ones gives every pair up to twice as far, so a chain
    of any length takes about as many rounds as its length has binary digits.
    Each round is written to the session's checkpoint folder, which cuts the
    growing lineage and lets a lost executor recompute one round, not all.
    """
    pair = ["datasource", "unique_id", "ancestor_id"]
    known = materialize(
        _distinct_edges(edges).select(
            "datasource", F.col("node").alias("unique_id"), F.col("parent").alias("ancestor_id"), F.lit(1).alias("depth")
        ),
        "lineage-depth-1",
    )
    reach = 1
    while not (farthest := known.where(F.col("depth") == reach)).isEmpty():
        onward = known.select(
            "datasource", F.col("unique_id").alias("middle"), F.col("ancestor_id").alias("end"), F.col("depth").alias("more")
        )
        longer = farthest.withColumnRenamed("ancestor_id", "middle").join(onward, ["datasource", "middle"]).select(
            "datasource", "unique_id", F.col("end").alias("ancestor_id"), (F.col("depth") + F.col("more")).alias("depth")
        )
        reach *= 2
        known = materialize(
            known.unionByName(longer).groupBy(*pair).agg(F.min("depth").alias("depth")), f"lineage-depth-{reach}"
        )
    return known.select(*pair, F.col("depth").cast("int"))


def downstream_impact(edges: DataFrame, closure: DataFrame) -> DataFrame:
    """For each id on an edge: distinct direct children, descendants and the deepest descendant."""
    real = edges.where(F.col("parent_unique_id").isNotNull())
    ids = (
        edges.select("datasource", F.col("child_unique_id").alias("unique_id"))
        .unionByName(real.select("datasource", F.col("parent_unique_id").alias("unique_id")))
        .distinct()
    )
    children = real.groupBy("datasource", F.col("parent_unique_id").alias("unique_id")).agg(
        F.countDistinct("child_unique_id").alias("direct_children")
    )
    below = (
        closure.where(F.col("unique_id") != F.col("ancestor_id"))
        .groupBy("datasource", F.col("ancestor_id").alias("unique_id"))
        .agg(F.countDistinct("unique_id").alias("descendants"), F.max("depth").alias("max_depth"))
    )
    return (
        ids.join(children, ["datasource", "unique_id"], "left")
        .join(below, ["datasource", "unique_id"], "left")
        .select(
            "datasource",
            "unique_id",
            F.coalesce("direct_children", F.lit(0)).cast("bigint").alias("direct_children"),
            F.coalesce("descendants", F.lit(0)).cast("bigint").alias("descendants"),
            F.coalesce("max_depth", F.lit(0)).cast("int").alias("max_depth"),
        )
    )


def dangling_lineage_parents(edges: DataFrame, nodes: DataFrame, sources: DataFrame) -> DataFrame:
    """Distinct edges whose parent is neither a node nor a source of the child's datasource."""
    known = nodes.select("datasource", F.col("unique_id").alias("parent_unique_id")).unionByName(
        sources.select("datasource", F.col("unique_id").alias("parent_unique_id"))
    )
    return (
        edges.select(*EDGE_COLUMNS)
        .distinct()
        .join(known, ["datasource", "parent_unique_id"], "left_anti")
        .select(*EDGE_COLUMNS)
    )


# DuckDB statements over the raw tables, used to test the Spark plans.
MART_LINEAGE_EDGES_SQL = r"""
SELECT p.datasource, p.child_id AS child_unique_id, json_extract_string(e.value, '$') AS parent_unique_id
FROM manifest_parents p, json_each(p.parents) e
WHERE p.datasource IN (SELECT name FROM registry) AND json_type(p.parents) = 'ARRAY'
"""

_EDGES_CTE = r"""
edges AS (
    SELECT DISTINCT p.datasource, p.child_id AS node, json_extract_string(e.value, '$') AS parent
    FROM manifest_parents p, json_each(p.parents) e
    WHERE p.datasource IN (SELECT name FROM registry) AND json_type(p.parents) = 'ARRAY'
      AND json_extract_string(e.value, '$') IS NOT NULL
),
bound AS (
    SELECT datasource, count(DISTINCT node) AS max_depth FROM edges GROUP BY datasource
),
walk(datasource, unique_id, ancestor_id, depth) AS (
    SELECT datasource, node, parent, 1 FROM edges
    UNION
    SELECT w.datasource, w.unique_id, e.parent, w.depth + 1
    FROM walk w
    JOIN edges e ON e.datasource = w.datasource AND e.node = w.ancestor_id
    JOIN bound b ON b.datasource = w.datasource
    WHERE w.depth < b.max_depth
),
closure AS (
    SELECT datasource, unique_id, ancestor_id, CAST(min(depth) AS INTEGER) AS depth
    FROM walk GROUP BY datasource, unique_id, ancestor_id
)
"""

UPSTREAM_CLOSURE_SQL = "WITH RECURSIVE" + _EDGES_CTE + "SELECT * FROM closure"

DOWNSTREAM_IMPACT_SQL = (
    "WITH RECURSIVE"
    + _EDGES_CTE
    + r""",
all_edges AS (
    SELECT p.datasource, p.child_id AS child, json_extract_string(e.value, '$') AS parent
    FROM manifest_parents p, json_each(p.parents) e
    WHERE p.datasource IN (SELECT name FROM registry) AND json_type(p.parents) = 'ARRAY'
),
ids AS (
    SELECT datasource, child AS unique_id FROM all_edges
    UNION
    SELECT datasource, parent FROM all_edges WHERE parent IS NOT NULL
)
SELECT
    i.datasource,
    i.unique_id,
    (SELECT count(DISTINCT a.child) FROM all_edges a
     WHERE a.datasource = i.datasource AND a.parent = i.unique_id) AS direct_children,
    (SELECT count(DISTINCT c.unique_id) FROM closure c
     WHERE c.datasource = i.datasource AND c.ancestor_id = i.unique_id AND c.unique_id <> i.unique_id)
        AS descendants,
    CAST(coalesce((SELECT max(c.depth) FROM closure c
     WHERE c.datasource = i.datasource AND c.ancestor_id = i.unique_id AND c.unique_id <> i.unique_id), 0)
        AS INTEGER) AS max_depth
FROM ids i
"""
)

DANGLING_LINEAGE_PARENTS_SQL = r"""
SELECT DISTINCT p.datasource, p.child_id AS child_unique_id, json_extract_string(e.value, '$') AS parent_unique_id
FROM manifest_parents p, json_each(p.parents) e
WHERE p.datasource IN (SELECT name FROM registry) AND json_type(p.parents) = 'ARRAY'
  AND NOT EXISTS (SELECT 1 FROM manifest_nodes n
                  WHERE n.datasource = p.datasource AND n.unique_id = json_extract_string(e.value, '$'))
  AND NOT EXISTS (SELECT 1 FROM manifest_sources s
                  WHERE s.datasource = p.datasource AND s.unique_id = json_extract_string(e.value, '$'))
"""


def source_usage(sources: DataFrame, edges: DataFrame, closure: DataFrame, keys: DataFrame) -> DataFrame:
    """Per declared source: nodes reading it directly, all nodes downstream of it, and the models among them."""
    source_ids = sources.select("datasource", "unique_id", "source_name", "name")
    direct = (
        edges.groupBy("datasource", F.col("parent_unique_id").alias("unique_id"))
        .agg(F.countDistinct("child_unique_id").alias("direct_dependents"))
    )
    models = keys.where(F.col("resource_type") == "model").select(
        "datasource", F.col("unique_id").alias("dependent_id"), F.lit(True).alias("is_model")
    )
    downstream = (
        closure.where(F.col("unique_id") != F.col("ancestor_id"))
        .select("datasource", F.col("ancestor_id").alias("unique_id"), F.col("unique_id").alias("dependent_id"))
        .distinct()
        .join(models, ["datasource", "dependent_id"], "left")
        .groupBy("datasource", "unique_id")
        .agg(
            F.count(F.lit(1)).alias("all_dependents"),
            F.count(F.when(F.col("is_model"), F.lit(1))).alias("dependent_models"),
        )
    )
    counts = ["direct_dependents", "all_dependents", "dependent_models"]
    return (
        source_ids.join(direct, ["datasource", "unique_id"], "left")
        .join(downstream, ["datasource", "unique_id"], "left")
        .select(
            "datasource",
            "unique_id",
            "source_name",
            "name",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        )
    )


def lineage_depth_profile(closure: DataFrame) -> DataFrame:
    """Per (datasource, depth): ancestor pairs at that shortest distance, and nodes whose deepest ancestor is there.

    A node's chain length is the greatest shortest distance to any of its
    ancestors; long chains show slow, fragile builds.
    """
    pairs = closure.groupBy("datasource", "depth").agg(F.count(F.lit(1)).alias("pairs"))
    chains = (
        closure.groupBy("datasource", "unique_id")
        .agg(F.max("depth").alias("depth"))
        .groupBy("datasource", "depth")
        .agg(F.count(F.lit(1)).alias("nodes"))
    )
    return pairs.join(chains, ["datasource", "depth"], "left").select(
        "datasource",
        F.col("depth").cast("int"),
        F.col("pairs").cast("bigint"),
        F.coalesce(F.col("nodes"), F.lit(0)).cast("bigint").alias("nodes"),
    )


# DuckDB statement of lineage_depth_profile over the raw tables, used to test the Spark plan.
LINEAGE_DEPTH_PROFILE_SQL = (
    "WITH RECURSIVE"
    + _EDGES_CTE
    + r""",
chains AS (
    SELECT datasource, max(depth) AS depth FROM closure GROUP BY datasource, unique_id
)
SELECT c.datasource, c.depth, count(*) AS pairs,
       (SELECT count(*) FROM chains x WHERE x.datasource = c.datasource AND x.depth = c.depth) AS nodes
FROM closure c
GROUP BY c.datasource, c.depth
"""
)


# DuckDB statement of source_usage over the raw tables, used to test the Spark plan.
SOURCE_USAGE_SQL = (
    "WITH RECURSIVE"
    + _EDGES_CTE
    + r""",
all_edges AS (
    SELECT p.datasource, p.child_id AS child, json_extract_string(e.value, '$') AS parent
    FROM manifest_parents p, json_each(p.parents) e
    WHERE p.datasource IN (SELECT name FROM registry) AND json_type(p.parents) = 'ARRAY'
),
models AS (
    SELECT datasource, unique_id FROM manifest_nodes
    WHERE datasource IN (SELECT name FROM registry) AND json_extract_string(node, '$.resource_type') = 'model'
)
SELECT
    s.datasource,
    s.unique_id,
    json_extract_string(s.source, '$.source_name') AS source_name,
    json_extract_string(s.source, '$.name') AS name,
    (SELECT count(DISTINCT a.child) FROM all_edges a
     WHERE a.datasource = s.datasource AND a.parent = s.unique_id) AS direct_dependents,
    (SELECT count(DISTINCT c.unique_id) FROM closure c
     WHERE c.datasource = s.datasource AND c.ancestor_id = s.unique_id AND c.unique_id <> s.unique_id)
        AS all_dependents,
    (SELECT count(DISTINCT c.unique_id) FROM closure c
     JOIN models m ON m.datasource = c.datasource AND m.unique_id = c.unique_id
     WHERE c.datasource = s.datasource AND c.ancestor_id = s.unique_id AND c.unique_id <> s.unique_id)
        AS dependent_models
FROM manifest_sources s
WHERE s.datasource IN (SELECT name FROM registry)
"""
)
