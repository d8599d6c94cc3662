"""The build's critical path and the ranked search, each against a plain statement of its rules."""

from __future__ import annotations

import json
import math
from functools import cache

import pytest

from dossier.operators.ranking import search_catalog
from dossier.plans import jobs
from dossier.plans.catalog import CatalogPlan
from tests.conftest import data_dir
from tests.fixtures import write_tables


def test_critical_path_of_forks_circles_and_odd_times(spark, tmp_path):
    parents = {
        "a": ["src", "src", None], "b": ["a"], "c": ["a", "src"], "d": ["b", "c"], "e": None,
        "ring1": ["a", "ring2"], "ring2": ["ring1"], "below": ["ring2", "d"], "self": ["self"],
    }
    seconds = {"a": 0.1, "b": 0.2, "c": 3, "d": 0.3, "e": "7", "ring1": 1, "below": True, "self": 1, "alone": 2.5, "minus": -4, "none": None}
    base = write_tables(str(tmp_path), {
        "registry": [("x", None)],
        "manifest_parents": [("x", k, v) for k, v in parents.items()] + [("y", "e", ["a"])],
        "run_results": [("x", k, {"execution_time": s}) for k, s in seconds.items()] + [("x", "bare", {}), ("x", "e", {}), ("y", "a", {})],
    })
    found = sorted(tuple(r)[1:] for r in jobs.build_critical_path(spark, base).collect())
    # "a" leads into a circle, so no chain through it is the longest.
    assert found == sorted([
        ("a", 0.1, 0.1, None), ("b", 0.2, 0.3, 0.6), ("c", 3.0, 3.1, 3.4), ("d", 0.3, 3.4, 3.4),
        ("e", 0.0, 0.0, 0.0), ("e", 0.0, 0.0, 0.0), ("ring1", 1.0, None, None), ("below", 0.0, None, None), ("self", 1.0, None, None),
        ("alone", 2.5, 2.5, 2.5), ("minus", 0.0, 0.0, 0.0), ("none", 0.0, 0.0, 0.0), ("bare", 0.0, 0.0, 0.0),
    ])


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_critical_path_equals_a_walk_over_all_edges(spark, name):
    plan = CatalogPlan.load(spark, data_dir(name))
    above, below = {}, {}
    for d, child, parent in plan.mart_lineage_edges.collect():
        if parent is not None:
            above.setdefault((d, child), set()).add((d, parent))
            below.setdefault((d, parent), set()).add((d, child))
    results = [((r.datasource, r.unique_id), json.loads(r.result).get("execution_time")) for r in plan.inputs.run_results.collect()]
    times = {k: s if isinstance(s, (int, float)) and s > 0 else 0 for k, s in results}
    rings = {(r[0], r[1]) for r in plan.upstream_closure.where("unique_id = ancestor_id").collect()}

    def longest(onward):
        @cache
        def walk(key):
            sums = [0 if key not in rings else None, *map(walk, onward.get(key, ()) if key not in rings else ())]
            return None if None in sums else times.get(key, 0) + max(sums)
        return walk

    before, after = longest(above), longest(below)
    found = plan.build_critical_path.collect()
    assert len(found) == len(results) > 0
    for r in found:
        key = (r.datasource, r.unique_id)
        early, late = before(key), after(key)
        assert r.earliest_finish == (None if early is None else pytest.approx(early))
        assert r.longest_chain == (None if None in (early, late) else pytest.approx(early + late - times[key]))


def expected_search(phrases, entries, best=20):
    def lower(text):
        return "".join(c.lower() if c.isascii() else c for c in text)

    mean = sum(len(e["search_text"]) for e in entries) / max(1, len(entries))
    found = []
    for phrase in phrases:
        hits = [(lower(e["search_text"]).count(lower(phrase)), e) for e in entries]
        hits = [h for h in hits if h[0]]
        weight = 2.2 * math.log(1 + (len(entries) - len(hits) + 0.5) / (len(hits) + 0.5))
        scores = [(round(weight * t / (t + 0.3 + 0.9 * len(e["search_text"]) / mean), 9), e) for t, e in hits]
        order = sorted((s for s, _ in scores), reverse=True)
        found += [
            (phrase, order.index(s) + 1, s, *(e[c] for c in ("entry_type", "datasource", "schema_name", "table_name", "column_name", "href")))
            for s, e in scores if order.index(s) < best
        ]
    return sorted(found, key=repr)


def searched(df):
    return sorted(((r[0], r[1], round(r[2], 9), *r[3:]) for r in df.collect()), key=repr)


def test_search_of_odd_phrases_equals_brute_force(spark):
    texts = ["Aa aaa AAAA", "river river", "River\nflow", "Überfluss über", "", "x.y (z) $1", "😀 emoji 😀😀", "river " * 30, *["tie river"] * 25]
    columns = "entry_type string, datasource string, schema_name string, table_name string, column_name string, search_text string, href string"
    entries = spark.createDataFrame([("table", "d", None, f"t{i}", None, t, None) for i, t in enumerate(texts)], columns)
    phrases = ["aa", "AA", "RIVER", "r\nf", "river\nflow", "Über", "über", "x.y (", "$1", "(z)", "😀", "😀😀", " ", "none such", "tie river"]
    asked = spark.createDataFrame([(p,) for p in phrases], "phrase string")
    expected = expected_search(phrases, [r.asDict() for r in entries.collect()])
    assert searched(search_catalog(asked, entries)) == expected
    assert sum(r[0] == "tie river" for r in expected) == 25
    assert searched(search_catalog(asked, entries.limit(0))) == searched(search_catalog(asked.limit(0), entries)) == []


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_search_by_tags_equals_brute_force(spark, name):
    plan = CatalogPlan.load(spark, data_dir(name))
    tags = [json.loads(r[0]) for r in plan.published_models.select("tags_json").collect() if r[0]]
    phrases = {t if isinstance(t, str) else json.dumps(t) for found in tags if isinstance(found, list) for t in found if t is not None}
    expected = expected_search({p for p in phrases if p.strip()}, [r.asDict() for r in plan.mart_search_entries.collect()])
    assert expected and searched(jobs.search_catalog(spark, data_dir(name))) == expected
