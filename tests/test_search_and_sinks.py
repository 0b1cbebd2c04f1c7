"""Search against a brute-force scorer, the JSON export, publication and stream replays."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from collections import Counter

import pytest
from catalog_rows import RECORDS, small_catalog

from vercat.functions.stem import STOP_WORDS, stem
from vercat.operators import term_sets
from vercat.plans import search
from vercat.schemas import DATASET_RECORD
from vercat.sinks.publish import current_generation, new_generation, publish, read_published, write_table
from vercat.streaming import ingest

WEIGHTS = {"A": 10, "B": 4, "C": 2, "D": 1}


def brute_terms(text):
    import re
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {stem(w) if w.isalpha() else w for w in words if w not in STOP_WORDS}


def test_search_matches_brute_force(spark):
    # Made-up postings: lexeme, identifier, weight, tf.
    postings = [("water", "d1", "A", 2), ("water", "d2", "C", 1), ("qualiti", "d1", "C", 1),
                ("qualiti", "d2", "A", 1), ("river", "d3", "D", 4), ("water", "d3", "D", 1),
                ("2020", "d2", "A", 1)]
    requests = [(1, "  Water QUALITY "), (2, "the and"), (3, None), (4, "rivers, water"), (5, "water"),
                (6, "water 2020 quality"), (7, "   "), (8, "unknownword")]
    pdf = spark.createDataFrame(postings, "lexeme string, identifier string, weight string, tf long")
    rdf = spark.createDataFrame(requests, "request_id long, query string")
    got = sorted(tuple(r) for r in search.search_datasets(rdf, pdf, k=2).collect())

    expected = []
    for rid, query in requests:
        terms = brute_terms(query)
        if not terms:
            continue
        scores = {}
        for ident in {p[1] for p in postings}:
            mine = [p for p in postings if p[1] == ident]
            if terms <= {p[0] for p in mine}:
                scores[ident] = sum(p[3] * WEIGHTS[p[2]] for p in mine if p[0] in terms)
        ranked = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:2]
        expected += [(rid, i + 1, ident, score) for i, (ident, score) in enumerate(ranked)]
    assert got == sorted(expected)


def test_matches_of_common_terms_are_not_listed(spark, monkeypatch):
    """Forty sets of terms that nearly all of 400 documents hold, matched in several cells, against plain counting."""
    monkeypatch.setattr(term_sets, "CELL_SCORES", 700)
    monkeypatch.setattr(term_sets, "CELL_SETS", 15)
    # Made-up documents and queries of numbered words, and themes.
    docs = {f"d{i:03}": {f"w{j}": 1 + i * j % 7 for j in range(8) if (i + j) % (j + 3) or i % 50 == j} for i in range(400)}
    themes = {d: [t for n, t in enumerate(("air", "sea", "soil")) if i % (n + 2) == 0] for i, d in enumerate(docs)}
    queries = {i: " ".join(f"w{j}" for j in range(8) if (i * 7 + 3) >> j & 1) for i in range(40)}
    pdf = spark.createDataFrame([(w, d, "D", n) for d, ws in docs.items() for w, n in ws.items()],
                                "lexeme string, identifier string, weight string, tf long")
    rdf = spark.createDataFrame(list(queries.items()), "request_id long, query string")
    links = spark.createDataFrame([(d, t) for d, ts in themes.items() for t in ts], "identifier string, theme string")

    best, counts = [], Counter()
    for rid, query in queries.items():
        terms = query.split()
        found = {d: sum(ws[t] for t in terms) for d, ws in docs.items() if terms and ws.keys() >= set(terms)}
        best += [(rid, n + 1, d, s) for n, (d, s) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0]))[:5])]
        counts.update((rid, t) for d in found for t in themes[d])
    assert sorted(tuple(r) for r in search.search_datasets(rdf, pdf, k=5).collect()) == sorted(best)
    assert {(r[0], r[1]): r[2] for r in search.search_with_facets(rdf, pdf, links).collect()} == dict(counts)

    held = search.scored_documents(search.query_terms(rdf).select("terms").distinct(), pdf)
    sets = search.query_terms(rdf).select("terms").distinct()
    leaving = term_sets.best_matches(held.localCheckpoint(), sets.localCheckpoint(), 5).count()
    assert leaving <= 5 * len(set(queries.values())) * (1 + sum(map(len, docs.values())) // 700)


def test_vectors_weight_parts_and_null_description(spark):
    texts = spark.createDataFrame(
        [("d1", "Running Rivers", "flood,Rivers", "Water", "The river is running."),
         ("d2", "Only title", "", "", None)],
        "identifier string, title string, keywords string, themes string, description string")
    entries = {(r["identifier"], r["lexeme"], r["pos"], r["weight"]) for r in search.lexeme_entries(texts).collect()}
    assert entries == {("d1", "run", 1, "A"), ("d1", "river", 2, "A"), ("d1", "flood", 3, "A"),
                       ("d1", "river", 4, "A"), ("d1", "water", 5, "D"), ("d1", "river", 7, "C"),
                       ("d1", "run", 9, "C")}


def test_words_get_their_lexemes_without_a_shuffle(spark):
    texts = spark.createDataFrame([(str(i), "Rivers", "", "", t) for i, t in enumerate(["3 boats", "İ 2nd ² running", "", None])],
                                  "identifier string, title string, keywords string, themes string, description string").coalesce(1)
    found = search.document_vectors(texts)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in search.lexeme_entries(texts)._jdf.queryExecution().executedPlan().toString()
    vectors = {r["identifier"]: r["vector"] and [(v["lexeme"], v["pos"]) for v in r["vector"]] for r in found.collect()}
    assert vectors["0"] == [("river", 1), ("3", 2), ("boat", 3)]
    assert [x for x in vectors["1"] if x[0] in ("2nd", "²", "run")] == [("2nd", 3), ("²", 4), ("run", 5)]
    assert vectors["2"] == [("river", 1)] and vectors["3"] is None


def test_search_vectors_over_small_catalog(spark):
    vectors = search.search_vectors(small_catalog(spark))
    by_doc = {(r["portal"], r["identifier"]): r["vector"] for r in vectors.collect()}
    assert by_doc[("Metro Portal", "A3")] is None
    assert all(v is not None for k, v in by_doc.items() if k[1] != "A3")


def test_publication_switches_only_on_marker(spark, tmp_path):
    root = str(tmp_path / "catalog")
    assert current_generation(spark, root, "t") is None
    first = new_generation(spark)
    write_table(spark.range(3), root, "t", first)
    assert current_generation(spark, root, "t") is None
    publish(spark, root, "t", first)
    second = new_generation(spark)
    write_table(spark.range(5), root, "t", second)
    assert read_published(spark, root, "t").count() == 3
    publish(spark, root, "t", second)
    assert read_published(spark, root, "t").count() == 5


def test_bootstrap_publishes_nothing_when_a_url_is_ambiguous(spark, tmp_path):
    from vercat.plans import seeding
    seed = tmp_path / "seed"
    (seed / "locations").mkdir(parents=True)
    (seed / "platforms.csv").write_text('name,url\n"Plat, ""One""",https://p.example.org/\n')
    (seed / "portals.csv").write_text(
        "portal_id,name,url,description,platform,location_name,location\n"
        '1,A,https://same.example.org/,"two\nlines",,,\n'
        "2,B,https://same.example.org/,,,,\n")
    (seed / "portal_apis.csv").write_text("api_url,api_key,portal_url\nhttps://api/,k,https://same.example.org/\n")
    (seed / "locations" / "Town.geojson").write_text('{"type":"FeatureCollection","features":[]}')
    out = str(tmp_path / "out")
    with pytest.raises(Exception):
        seeding.bootstrap_catalog(spark, str(seed), out)
    assert current_generation(spark, out, "catalog") is None


def test_stream_batch_replay_adds_nothing(spark):
    records = spark.createDataFrame(RECORDS, DATASET_RECORD)
    portal_ids = spark.createDataFrame([(10,), (20,), (30,)], "portal_id long")
    out = tempfile.mkdtemp(prefix="vercat-stream-test-")
    first = records.where("seq <= 2")
    second = records.where("seq > 2")
    ingest.ingest_dataset_batch(first, portal_ids, out, 0)
    ingest.ingest_dataset_batch(second, portal_ids, out, 1)
    once = sorted(tuple(r) for r in ingest.read_dataset_versions(spark, out).collect())
    ingest.ingest_dataset_batch(second, portal_ids, out, 1)
    twice = sorted(tuple(r) for r in ingest.read_dataset_versions(spark, out).collect())
    assert once == twice
    batch = small_catalog(spark).dataset
    assert once == sorted(tuple(r) for r in batch.collect())
