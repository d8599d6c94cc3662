"""Semantic manifests: what each metric is built on, and how they drift from the manifests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dossier.functions import json as J
from dossier.operators.lineage import upstream_closure
from dossier.session import materialize

# Member kinds of a semantic model and the arrays that list them.
MEMBER_SECTIONS = {"entity": "entities", "dimension": "dimensions", "measure": "measures"}


def _names(v: Column, *keys: str) -> Column:
    """Names of the elements of a JSON array; an empty array for any other value."""
    return F.coalesce(F.transform(J.elements(v, *keys), lambda e: J.text(e, "name")), F.array().cast("array<string>"))


def metric_references(semantic_manifest: DataFrame) -> DataFrame:
    """(datasource, metric_name, kind, ref): the measures and metrics that each metric names itself."""
    v = F.col("v")
    params = ("type_params",)
    metrics = semantic_manifest.where("section = 'metrics'").select("datasource", "name", J.parse("element").alias("v"))

    def marked(kind: str, names: Column) -> Column:
        return F.transform(names, lambda n: F.struct(F.lit(kind).alias("kind"), n.alias("ref")))

    own = F.concat(
        marked("measure", F.array(J.text(v, *params, "measure", "name"))),
        marked("metric", F.array(J.text(v, *params, "numerator", "name"), J.text(v, *params, "denominator", "name"))),
        marked("metric", _names(v, *params, "metrics")),
    )
    return (
        metrics.select("datasource", F.col("name").alias("metric_name"), F.explode(own).alias("r"))
        .select("datasource", "metric_name", "r.kind", "r.ref")
        .where(F.col("ref").isNotNull())
        .distinct()
    )


def metric_lineage(semantic_manifest: DataFrame) -> DataFrame:
    """The leaves every metric rests on, with the fewest references down to each.

    A leaf is a measure, or a metric that is referred to but missing.
    ``semantic_models`` counts the semantic models that define the measure: 0 is
    a broken reference, more than 1 an ambiguous one.  Metrics may refer to each
    other in circles.
    """
    refs = materialize(metric_references(semantic_manifest), "metric-references")
    known = semantic_manifest.where("section = 'metrics'").select("datasource", F.col("name").alias("reached")).distinct()
    between = refs.where("kind = 'metric'").select(
        "datasource", F.col("metric_name").alias("child_unique_id"), F.col("ref").alias("parent_unique_id")
    )
    reached = upstream_closure(between).select(
        "datasource", F.col("unique_id").alias("metric_name"), F.col("ancestor_id").alias("reached"), "depth"
    )
    measures = refs.where("kind = 'measure'").select("datasource", F.col("metric_name").alias("reached"), F.col("ref").alias("leaf_name"))
    itself = measures.select(
        "datasource", F.col("reached").alias("metric_name"), F.lit("measure").alias("leaf_kind"), "leaf_name", F.lit(1).alias("depth")
    )
    below = reached.join(measures, ["datasource", "reached"]).select(
        "datasource", "metric_name", F.lit("measure").alias("leaf_kind"), "leaf_name", (F.col("depth") + 1).alias("depth")
    )
    missing = reached.join(known, ["datasource", "reached"], "left_anti").select(
        "datasource", "metric_name", F.lit("missing_metric").alias("leaf_kind"), F.col("reached").alias("leaf_name"), "depth"
    )
    leaves = (
        itself.unionByName(below).unionByName(missing)
        .groupBy("datasource", "metric_name", "leaf_kind", "leaf_name")
        .agg(F.min("depth").alias("depth"))
    )
    defined = (
        semantic_manifest.where("section = 'semantic_models'")
        .select("datasource", F.explode(F.array_distinct(_names(J.parse("element"), "measures"))).alias("leaf_name"))
        .groupBy("datasource", "leaf_name")
        .agg(F.count(F.lit(1)).alias("semantic_models"))
        .withColumn("leaf_kind", F.lit("measure"))
    )
    return leaves.join(defined, ["datasource", "leaf_kind", "leaf_name"], "left").select(
        "datasource", "metric_name", "leaf_kind", "leaf_name", F.col("depth").cast("int").alias("depth"),
        F.coalesce("semantic_models", F.lit(0)).cast("bigint").alias("semantic_models"),
    )


def _model_members(name: Column, v: Column) -> Column:
    """The model itself and each named element of its member arrays, as (role, member_name)."""

    def members(role: str, names: Column) -> Column:
        return F.transform(names, lambda n: F.struct(F.lit(role).alias("role"), n.alias("member_name")))

    listed = [members(role, _names(v, section)) for role, section in MEMBER_SECTIONS.items()]
    return F.explode(F.concat(members("model", F.array(name)), *listed))


def semantic_manifest_drift(models: DataFrame, semantic_manifest: DataFrame) -> DataFrame:
    """Semantic models and members that only one of the two files has, for datasources that have both kinds of file.

    Both sides are stacked and one aggregation tells which of them has each
    member, so a model that one side lacks gives a row for each of its members.
    """
    v = F.col("v")
    uploaded = semantic_manifest.select("datasource").distinct()
    from_manifest = models.join(uploaded, "datasource", "left_semi").select("datasource", J.parse("semantic_model").alias("v")).select(
        "datasource", J.text(v, "name").alias("model_name"), "v", F.lit("manifest").alias("side")
    )
    from_upload = semantic_manifest.where("section = 'semantic_models'").select(
        "datasource", F.col("name").alias("model_name"), J.parse("element").alias("v"), F.lit("semantic_manifest").alias("side")
    )
    members = (
        from_manifest.unionByName(from_upload)
        .select("datasource", "model_name", "side", _model_members(F.col("model_name"), v).alias("m"))
        .where("m.member_name IS NOT NULL")
    )
    sides = members.groupBy("datasource", "model_name", "m.role", "m.member_name").agg(
        F.min("side").alias("first"), F.max("side").alias("last")
    )
    return sides.where("first = last").select(
        "datasource", "model_name", "role", "member_name",
        F.when(F.col("first") == "manifest", F.lit("semantic_manifest")).otherwise(F.lit("manifest")).alias("missing_from"),
    )


# DuckDB statements over the raw tables, used to test the Spark plans.
METRIC_LINEAGE_SQL = r"""
WITH RECURSIVE metrics AS (
    SELECT datasource, name, element AS v FROM semantic_manifest
    WHERE section = 'metrics' AND datasource IN (SELECT name FROM registry)
),
refs AS (
    SELECT datasource, name, 'measure' AS kind, json_extract_string(v, '$.type_params.measure.name') AS ref FROM metrics
    UNION SELECT datasource, name, 'metric', json_extract_string(v, '$.type_params.numerator.name') FROM metrics
    UNION SELECT datasource, name, 'metric', json_extract_string(v, '$.type_params.denominator.name') FROM metrics
    UNION SELECT datasource, name, 'metric', json_extract_string(e.value, '$.name')
        FROM metrics, json_each(json_extract(v, '$.type_params.metrics')) e
        WHERE json_type(json_extract(v, '$.type_params.metrics')) = 'ARRAY'
),
walk(datasource, metric_name, kind, ref, depth) AS (
    SELECT datasource, name, kind, ref, 1 FROM refs WHERE ref IS NOT NULL
    UNION
    SELECT w.datasource, w.metric_name, r.kind, r.ref, w.depth + 1
    FROM walk w JOIN refs r ON r.datasource = w.datasource AND r.name = w.ref AND w.kind = 'metric'
    WHERE r.ref IS NOT NULL AND w.depth < 30
),
leaves AS (
    SELECT datasource, metric_name, CASE kind WHEN 'measure' THEN kind ELSE 'missing_metric' END AS leaf_kind,
           ref AS leaf_name, CAST(min(depth) AS INTEGER) AS depth
    FROM walk w
    WHERE kind = 'measure' OR NOT EXISTS (SELECT 1 FROM metrics m WHERE m.datasource = w.datasource AND m.name = w.ref)
    GROUP BY ALL
)
SELECT l.*, CASE leaf_kind WHEN 'measure' THEN (
        SELECT count(*) FROM semantic_manifest s
        WHERE s.section = 'semantic_models' AND s.datasource = l.datasource
          AND list_contains(CAST(json_extract_string(s.element, '$.measures[*].name') AS VARCHAR[]), l.leaf_name)
    ) ELSE 0 END AS semantic_models
FROM leaves l
"""

SEMANTIC_MANIFEST_DRIFT_SQL = r"""
WITH files AS (
    SELECT DISTINCT datasource FROM semantic_manifest WHERE datasource IN (SELECT name FROM registry)
),
models AS (
    SELECT 'manifest' AS side, datasource, json_extract_string(semantic_model, '$.name') AS model_name, semantic_model AS v
    FROM manifest_semantic_models WHERE datasource IN (FROM files)
    UNION ALL
    SELECT 'semantic_manifest', datasource, name, element FROM semantic_manifest
    WHERE section = 'semantic_models' AND datasource IN (FROM files)
),
members AS (
    SELECT side, datasource, model_name, 'model' AS role, model_name AS member_name FROM models
    UNION
    SELECT side, datasource, model_name, s.role, json_extract_string(e.value, '$.name')
    FROM models, (VALUES ('entity', 'entities'), ('dimension', 'dimensions'), ('measure', 'measures')) s(role, field),
         json_each(json_extract(v, '$.' || s.field)) e
    WHERE json_type(json_extract(v, '$.' || s.field)) = 'ARRAY'
)
SELECT datasource, model_name, role, member_name,
       CASE min(side) WHEN 'manifest' THEN 'semantic_manifest' ELSE 'manifest' END AS missing_from
FROM members WHERE member_name IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT side) = 1
"""
