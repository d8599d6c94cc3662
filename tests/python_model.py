"""A plain-Python statement of the catalog rules, run over the raw tables without Spark.

It reads the Parquet tables with pyarrow and computes expected rows one
record at a time, so the tests can compare the distributed jobs against it.
"""

from __future__ import annotations

import json
import tomllib
from collections import Counter, defaultdict
from functools import cached_property

import pyarrow.parquet as pq
import regex

DEFAULT_PUBLIC_URL = "https://default.example.org"
_EDGE_ZS = regex.compile(r"\A\p{Zs}+|\p{Zs}+\Z")
_IDENT = regex.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def text(value):
    """A JSON value as text: strings as they are, other scalars as JSON, NULL for null."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def dump(value, present=True):
    """A subtree as JSON text; None when absent."""
    if not present:
        return None
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def get(obj, *keys):
    """(present, value) of a nested field."""
    for key in keys:
        if not isinstance(obj, dict) or key not in obj:
            return False, None
        obj = obj[key]
    return True, obj


def field(obj, *keys):
    return get(obj, *keys)[1]


def subtree(obj, *keys):
    present, value = get(obj, *keys)
    return dump(value, present)


class Model:
    def __init__(self, folder: str, target: str = "local", default_public_url: str = DEFAULT_PUBLIC_URL):
        self.folder = folder
        self.target = target
        self.default_public_url = default_public_url

    def table(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    @cached_property
    def registered(self):
        return {r["name"] for r in self.table("registry")}

    def rows(self, name):
        return [r for r in self.table(name) if r["datasource"] in self.registered]

    # configs and metas

    @cached_property
    def configs(self):
        return {r["datasource"]: tomllib.loads(r["content"]) for r in self.rows("dataset_configs") if r["content"] != ""}

    @cached_property
    def metas(self):
        out = {}
        for ds, doc in self.configs.items():
            meta = doc.get("meta", {})
            rec = {"datasource": ds}
            for f in ("title", "description", "cover", "repository_url", "schedule", "license", "license_url", "source_url"):
                rec[f] = text(meta.get(f)) if meta.get(f) is not None else ""
            rec["tags_json"] = dump(meta.get("tags", []))
            rec["schemas_json"] = dump(meta.get("schemas", {}))
            url = field(doc, "targets", self.target, "public_url")
            rec["ducklake_url"] = f"{text(url) if url is not None else self.default_public_url}/{ds}/ducklake.duckdb"
            out[ds] = rec
        return out

    def normalize_metas(self):
        cols = ["datasource", "title", "description", "cover", "tags_json", "repository_url", "schedule", "license",
                "license_url", "source_url", "ducklake_url", "schemas_json"]
        return [tuple(m[c] for c in cols) for m in self.metas.values()]

    def mart_datasets(self):
        run = {r["datasource"]: json.loads(r["metadata"]) if r["metadata"] is not None else None for r in self.rows("manifests")}
        out = []
        for ds, m in self.metas.items():
            md = run.get(ds)
            out.append((ds, m["title"], m["description"], m["cover"], m["ducklake_url"], m["repository_url"], m["schedule"],
                        m["tags_json"], m["license"], m["license_url"], m["source_url"], m["schemas_json"],
                        text(field(md, "dbt_version")), text(field(md, "generated_at")), text(field(md, "invocation_id")), None))
        return out

    def mart_schemas(self):
        out = []
        for ds, m in self.metas.items():
            schemas = json.loads(m["schemas_json"])
            if isinstance(schemas, dict):
                for name, entry in schemas.items():
                    out.append((ds, name, text(field(entry, "title"))))
        return out

    # nodes

    @cached_property
    def nodes(self):
        out = []
        for r in self.rows("manifest_nodes"):
            v = json.loads(r["node"])
            published = field(v, "meta", "published")
            if published in (True, "true"):
                flag = True
            elif published in (False, "false", None):
                flag = False
            else:
                raise ValueError(published)
            code = text(field(v, "compiled_code"))
            code = _EDGE_ZS.sub("", code) if code is not None else None
            meta = field(v, "meta")
            out.append({
                "datasource": r["datasource"], "unique_id": r["unique_id"],
                "resource_type": text(field(v, "resource_type")), "name": text(field(v, "name")),
                "schema_name": text(field(v, "schema")), "database": text(field(v, "database")),
                "alias": text(field(v, "alias")), "description": text(field(v, "description")),
                "access": text(field(v, "access")), "materialized": text(field(v, "config", "materialized")),
                "file_path": text(field(v, "original_file_path")),
                "title": text(field(v, "meta", "title")) if field(v, "meta", "title") is not None else "",
                "is_published": flag, "tags_json": subtree(v, "meta", "tags"), "meta_json": subtree(v, "meta"),
                "config_json": subtree(v, "config"), "depends_on_json": subtree(v, "depends_on"),
                "refs_json": subtree(v, "refs"), "sources_json": subtree(v, "sources"), "fqn_json": subtree(v, "fqn"),
                "compiled_code": code or None, "meta": meta, "v": v,
            })
        self._resolve(out)
        return out

    def _resolve(self, nodes):
        for n in nodes:
            m = self.metas.get(n["datasource"])
            schemas = json.loads(m["schemas_json"]) if m else {}
            entry = schemas.get(n["schema_name"]) if isinstance(schemas, dict) and n["schema_name"] is not None else None
            for f in ("license", "license_url", "source_url"):
                own = text(field(n["v"], "meta", f))
                if own not in (None, ""):
                    value, level = own, "node"
                elif isinstance(entry, dict) and entry.get(f) is not None:
                    value, level = text(entry[f]), "schema"
                elif m is not None:
                    value, level = m[f], "dataset"
                else:
                    value, level = None, None
                n[f] = value
                if f == "license":
                    n["license_level"] = level
        by_ds = defaultdict(list)
        for n in nodes:
            by_ds[n["datasource"]].append(n)
        for group in by_ds.values():
            group.sort(key=lambda n: (n["schema_name"] is None, n["schema_name"] or "", n["name"] is None, n["name"] or "", n["unique_id"]))
            for i, n in enumerate(group, start=1):
                n["node_index"] = i

    MART_NODE_COLUMNS = ("datasource", "unique_id", "resource_type", "name", "schema_name", "database", "alias",
                         "description", "materialized", "access", "file_path", "title", "is_published", "license",
                         "license_url", "source_url", "tags_json", "meta_json", "config_json", "depends_on_json",
                         "refs_json", "sources_json", "fqn_json", "compiled_code", "node_index")

    def mart_nodes(self):
        return [tuple(n[c] for c in self.MART_NODE_COLUMNS) for n in self.nodes]

    def inherit_licenses(self):
        return [(n["datasource"], n["unique_id"], n["license"], n["license_url"], n["source_url"]) for n in self.nodes]

    def license_provenance(self):
        return [(n["datasource"], n["unique_id"], n["license"], n["license_level"]) for n in self.nodes]

    def published(self):
        return [n for n in self.nodes if n["resource_type"] == "model" and n["is_published"]]

    def published_models(self):
        cols = ("datasource", "unique_id", "name", "schema_name", "title", "description", "license", "license_url",
                "source_url", "tags_json", "node_index")
        return [tuple(n[c] for c in cols) for n in self.published()]

    @staticmethod
    def tag_text(n):
        tags = field(n["v"], "meta", "tags")
        if not isinstance(tags, list):
            return None
        parts = [text(t) for t in tags if t is not None]
        return " ".join(parts) if parts else None

    def tags_text(self):
        return [(n["datasource"], n["unique_id"], self.tag_text(n)) for n in self.published() if self.tag_text(n) is not None]

    @staticmethod
    def href(ds, schema, name):
        return None if None in (ds, schema, name) else f"/datasets/{ds}/{schema}/{name}"

    def table_search_entries(self):
        out = []
        for n in self.published():
            parts = [(n["name"] or "").replace("_", " "), n["title"] or "", n["description"] or "", self.tag_text(n) or ""]
            out.append(("table", n["datasource"], n["schema_name"], n["name"], n["title"], None, n["description"],
                        " ".join(parts), self.href(n["datasource"], n["schema_name"], n["name"])))
        return out

    # columns

    def mart_columns(self):
        return [tuple(row.values()) for row in self.columns]

    @cached_property
    def columns(self):
        physical = {}
        for r in self.rows("physical_catalog"):
            cols = field(json.loads(r["entry"]), "columns")
            if isinstance(cols, dict):
                for k, c in cols.items():
                    idx = field(c, "index")
                    physical[(r["datasource"], r["unique_id"], k)] = (text(field(c, "type")), int(idx) if idx is not None else None)
        out = []
        for n in self.nodes:
            cols = field(n["v"], "columns")
            if not isinstance(cols, dict):
                continue
            for rank, k in enumerate(sorted(cols), start=1):
                c = cols[k]
                ptype, pidx = physical.get((n["datasource"], n["unique_id"], k), (None, None))
                declared = text(field(c, "data_type"))
                out.append({
                    "datasource": n["datasource"], "unique_id": n["unique_id"], "table_name": n["name"],
                    "column_name": k, "column_index": pidx if pidx is not None else rank,
                    "title": text(field(c, "meta", "title")) if field(c, "meta", "title") is not None else "",
                    "description": text(field(c, "description")),
                    "data_type": ptype if ptype is not None else (declared if declared is not None else ""),
                    "meta_json": subtree(c, "meta"), "constraints_json": subtree(c, "constraints"), "nullable": True,
                })
        return out

    def column_search_entries(self):
        models = {(n["datasource"], n["unique_id"]): n for n in self.published()}
        out = []
        for c in self.columns:
            n = models.get((c["datasource"], c["unique_id"]))
            if n is None:
                continue
            parts = [c["column_name"].replace("_", " "), c["title"] or "", c["description"] or "", (n["name"] or "").replace("_", " ")]
            out.append(("column", c["datasource"], n["schema_name"], n["name"], n["title"], c["column_name"], c["description"],
                        " ".join(parts), self.href(c["datasource"], n["schema_name"], n["name"])))
        return out

    def mart_search_entries(self):
        return self.table_search_entries() + self.column_search_entries()

    # serving

    @staticmethod
    def tags(tags_json):
        if tags_json is None or json.loads(tags_json) is None:
            return None
        return tags_json

    def serving_datasets(self):
        return [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], self.tags(r[7]), r[12], r[13]) for r in self.mart_datasets()]

    def serving_schemas(self):
        return [(f"{ds}/{s}", ds, s, t if t is not None else "") for ds, s, t in self.mart_schemas()]

    def serving_nodes(self):
        return [(n["unique_id"], n["datasource"], n["resource_type"], n["name"], n["schema_name"], n["database"],
                 n["description"] or "", n["materialized"], n["title"] or "", n["license"], n["license_url"],
                 n["source_url"], 1 if n["is_published"] else 0, self.tags(n["tags_json"]), n["compiled_code"],
                 n["file_path"], n["node_index"] or 0)
                for n in self.nodes if n["resource_type"] == "model"]

    def serving_columns(self):
        models = {(n["datasource"], n["unique_id"]) for n in self.nodes if n["resource_type"] == "model"}
        return [(f"{c['unique_id']}/{c['column_name']}", c["datasource"], c["unique_id"], c["table_name"], c["column_name"],
                 c["title"], c["description"] or "", c["data_type"], c["column_index"] or 0)
                for c in self.columns if (c["datasource"], c["unique_id"]) in models]

    @staticmethod
    def last_per_key(rows, key, order):
        kept = {}
        for row in sorted(rows, key=order):
            kept[key(row)] = row
        return list(kept.values())

    def replace_datasets_by_key(self):
        return self.last_per_key(self.serving_datasets(), lambda r: r[0], lambda r: (r[0],))

    def replace_schemas_by_key(self):
        return self.last_per_key(self.serving_schemas(), lambda r: r[0], lambda r: (r[1], r[2]))

    def replace_nodes_by_key(self):
        return self.last_per_key(self.serving_nodes(), lambda r: r[0], lambda r: (r[1], r[16]))

    def replace_columns_by_key(self):
        return self.last_per_key(self.serving_columns(), lambda r: r[0], lambda r: (r[1], r[8], r[0]))

    # reports

    def unconfigured_schemas(self):
        counts = Counter((n["datasource"], n["schema_name"]) for n in self.nodes if n["schema_name"] is not None)
        out = []
        for (ds, s), c in counts.items():
            m = self.metas.get(ds)
            if m is None:
                continue
            schemas = json.loads(m["schemas_json"])
            if not (isinstance(schemas, dict) and s in schemas):
                out.append((ds, s, c))
        return out

    def schema_overview(self):
        stats = defaultdict(lambda: [0, 0, 0, 0])
        for n in self.nodes:
            if n["schema_name"] is None:
                continue
            row = stats[(n["datasource"], n["schema_name"])]
            row[0] += 1
            row[1] += n["resource_type"] == "model"
            row[2] += n["resource_type"] == "model" and n["is_published"]
        nodes = {(n["datasource"], n["unique_id"]): n for n in self.nodes}
        for c in self.columns:
            schema = nodes[(c["datasource"], c["unique_id"])]["schema_name"]
            if schema is not None:
                stats[(c["datasource"], schema)][3] += 1
        declared = {(ds, s) for ds, s, _ in self.mart_schemas()}
        for key in declared:
            stats[key]
        return [(ds, s, a, b, c, d, (ds, s) in declared) for (ds, s), (a, b, c, d) in stats.items()]

    def colliding_node_ids(self):
        by_id = defaultdict(set)
        for n in self.nodes:
            if n["resource_type"] == "model":
                by_id[n["unique_id"]].add(n["datasource"])
        return [(uid, len(d), max(d)) for uid, d in by_id.items() if len(d) >= 2]

    def license_inventory(self):
        return [(ds, lic, c) for (ds, lic), c in Counter((n["datasource"], n["license"]) for n in self.published()).items()]

    def dataset_overview(self):
        def count(rows):
            return Counter(r["datasource"] for r in rows)

        nodes = count(self.nodes)
        models = count(n for n in self.nodes if n["resource_type"] == "model")
        published = count(self.published())
        columns = count(self.columns)
        sources = count(self.rows("manifest_sources"))
        semantic = count(self.rows("manifest_semantic_models"))
        edges = Counter()
        for r in self.rows("manifest_parents"):
            ps = json.loads(r["parents"]) if r["parents"] is not None else None
            if isinstance(ps, list):
                edges[r["datasource"]] += len(ps)
        return [(ds, m["title"], nodes[ds], models[ds], published[ds], columns[ds], sources[ds], semantic[ds], edges[ds])
                for ds, m in self.metas.items()]

    # the dry-run sync script

    SERVING_COLUMNS = {
        "catalog_datasets": ("datasource", "title", "description", "cover", "ducklake_url", "repository_url",
                             "schedule", "tags", "dbt_version", "dbt_generated_at"),
        "catalog_schemas": ("id", "datasource", "schema_name", "title"),
        "catalog_nodes": ("unique_id", "datasource", "resource_type", "name", "schema_name", "database",
                          "description", "materialized", "title", "license", "license_url", "source_url",
                          "is_published", "tags", "compiled_code", "file_path", "node_index"),
        "catalog_columns": ("id", "datasource", "unique_id", "table_name", "column_name", "title", "description",
                            "data_type", "column_index"),
    }

    @staticmethod
    def literal(value):
        if value is None:
            return "NULL"
        if isinstance(value, int):
            return str(value)
        return "'" + value.replace("'", "''") + "'"

    def export_statements_without_semantics(self):
        tables = {
            "catalog_datasets": self.serving_datasets(),
            "catalog_schemas": self.serving_schemas(),
            "catalog_nodes": self.serving_nodes(),
            "catalog_columns": self.serving_columns(),
        }
        out = [(t, "delete", f"DELETE FROM {t};") for t in
               ("catalog_datasets", "catalog_schemas", "catalog_nodes", "catalog_columns", "catalog_column_semantics")]
        for table, rows in tables.items():
            names = ", ".join(self.SERVING_COLUMNS[table])
            for row in rows:
                values = ", ".join(self.literal(v) for v in row)
                out.append((table, "insert", f"INSERT OR REPLACE INTO {table} ({names}) VALUES ({values});"))
        return out
