"""The corpus jobs over small rows made up here, with nulls, repeated rows and clashing column names."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopledger.llm import (
    decontamination, html_text, mixing, near_duplicates, neighbours, quality, secrets, sharding, urls,
)
from shopledger.llm.components import connected_components
from shopledger.llm.similar_sets import Rule

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, component string"


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(n))


def edited(rng, text, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = "changed" + str(rng.randrange(1000))
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [prose(rng, 120) for _ in range(12)]
    copies = [edited(rng, base[0], k) for k in (1, 2, 3, 5, 8, 12) for _ in range(5)] + [base[1], base[1].upper()]
    return [*base, *copies, "", None, " \n", "one", "One", "two words", prose(rng, 30_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, f"s{i % 3}" if i % 7 else None, None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = [shingles(t, 5) for t in texts]
    smallest = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs.union(docs.limit(3)), Rule(block=8)).collect()}
    assert [found[i].component_id for i in range(len(texts))] == smallest
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_one_row_of_each_group_stays_and_texts_of_one_id_are_judged_apart(spark):
    rng = random.Random(9)
    a, b, c = (prose(rng, 60) for _ in range(3))
    rows = [(1, a), (1, a), (2, a), (3, a), (3, b), (4, c), (4, c), (5, None), (5, None), (None, a), (None, a)]
    found = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(1, a), (3, b), (4, c), (5, None), (None, a), (None, a)], key=str)


def test_components_over_several_blocks_of_links(spark, monkeypatch):
    monkeypatch.setattr("shopledger.llm.components.BLOCK", 60)
    links = [(i, i + 2) for i in range(0, 150)] + [(-7, 40), (500, 500), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, found)) == sorted(
        [(-7, -7), *((i, -7) for i in range(0, 152, 2)), *((i, 1) for i in range(1, 152, 2))])


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(21)} | {k: 100 for k in range(100, 130)}


def test_contaminated_words_match_a_search(spark, docs, texts):
    words = texts[2].split()
    items = [(7, "! ".join(words[20:45])), (70, " ".join(words[40:52])), (8, texts[3].split()[5] + " " + texts[3].split()[6]),
             (9, "never seen before at all"), (10, None), (11, "..."), (7, "! ".join(words[20:45]))]
    found = {r.doc_id: r for r in decontamination.contaminated_words(
        docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    assert len(found) == len(texts)
    assert (found[2].n_hit, found[2].n_items) == (32, 2)
    assert found[2].items_sha256 == hashlib.sha256(b"7,70").hexdigest()
    assert found[3].n_hit == 2 and found[3].contaminated
    assert found[4].n_hit == 0 and found[4].items_sha256 == hashlib.sha256(b"").hexdigest()
    assert [found[i].n_words for i in range(len(texts))] == [len((t or "").split()) for t in texts]


def test_mixture_follows_its_weights(spark):
    rng = random.Random(2)
    sizes = {"a": 700, "b": 200, "c": 60, None: 60}
    rows = [(n, prose(rng, 30), s) for s in sizes for n in range(sizes[s])]
    mixed = mixing.mixed(spark.createDataFrame(rows, "doc_id bigint, text string, source string"),
                         mixing.Mix(max_repeats=3.0)).toPandas()
    shares = mixed.groupby("source", dropna=False).n_tokens.sum() / mixed.n_tokens.sum()
    weights = mixed.groupby("source", dropna=False).weight.first()
    assert np.allclose(shares, weights, atol=0.01) and abs(weights.sum() - 1) < 1e-9
    seen = mixed.groupby(["source", "doc_id"], dropna=False).size()
    assert len(seen) == len(rows) and seen["a"].max() == 1 and set(seen["c"]) == {3}
    early = mixed[mixed.position < 0.5]
    assert np.allclose(early.groupby("source", dropna=False).n_tokens.sum() / early.n_tokens.sum(), weights, atol=0.08)


def test_shards_are_even_and_keep_equal_texts_together(docs, texts):
    found = sharding.sharded(docs, 3).toPandas()
    assert len(found) == len(texts) and found.groupby(found.text.fillna("")).shard.nunique().max() == 1
    for _, shard in found.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert found["size"].sum() == sum(len((t or "").encode()) + 16 for t in texts)


def test_repeats_of_a_document_lie_apart(spark):
    rows = [(i, f"text {i}") for i in range(900) for _ in range(3 if i < 100 else 1)]
    found = sharding.sharded(spark.createDataFrame(rows, "doc_id bigint, text string"), 1, spread_repeats=True).toPandas()
    assert sorted(found.slot) == list(range(len(rows)))
    repeated = found[found.doc_id < 100].sort_values("slot")
    assert repeated.groupby("doc_id").slot.diff().min() > 0.2 * len(rows)
    assert abs(repeated.slot.mean() - found.slot.mean()) < 50


def test_nearest_match_all_distances(spark):
    rng = np.random.default_rng(4)
    points = np.round(rng.standard_normal((400, 6)), 1)
    points[200:300] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 6), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [float("nan")] * 6), (904, [1.0]), (3, rows[3][1])]
    found = neighbours.nearest(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>"),
                               F.col("vec_id") % 50 == 0, 10, neighbours.Search(block=64, query_block=4)).toPandas()
    for query in range(0, 400, 50):
        far = np.sqrt(((points - points[query]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(400), far)) if i != query][:10]
        mine = found[found.query_id == query].sort_values("rank")
        assert mine.vec_id.tolist() == order and np.allclose(mine.score, far[order])


def test_quality_of_held_out_documents(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, 40) if i % 3 else " ".join(w + "%%%" for w in prose(rng, 40).split())) for i in range(300)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(1000, None)], "doc_id bigint, quality int")
    score = quality.quality_score(spark, quality.fit_quality(docs, labels))
    found = docs.select("doc_id", quality.held_out("doc_id").alias("held"), score.alias("score")).toPandas()
    held = found[found.held & (found.doc_id < 300)]
    assert len(held) > 30 and ((held.score >= 0.5) == (held.doc_id % 3 > 0)).all()
    assert found.score.between(0, 1).all()


def test_url_verdicts(spark):
    places = ["https://a.com/x", "http://EXAMPLE.com/en/1", "http://www.example.com/en/1?x", "https://b.net/es/", "no url", None,
              "https://casino.example.org/1", "http://net?x=/es/", *(f"https://site{i}.example.org/de/{i}" for i in range(30))]
    found = urls.judged(spark.createDataFrame(list(enumerate(places)), "page_id bigint, url string")).toPandas().set_index("page_id")
    assert found.rule.where(found.rule.notna(), None).tolist()[:8] == [
        "com/", "example.com/en/", "www.example.com/en/", "net/es/", None, None, None, None]
    assert found.verdict.tolist()[:4] == ["allow", "block", "allow", "block"]
    assert found.host[1] == "example.com" and found.path[7] == "" and found.host[5] == ""
    assert set(found.verdict) == {"allow", "block"} and (found.verdict[8:] == "allow").all()


@pytest.mark.parametrize("job", [
    near_duplicates.near_duplicates, secrets.secret_spans, mixing.mixed, sharding.sharded,
    lambda d: decontamination.contaminated_words(d, d.selectExpr("doc_id as item_id", "text")),
    lambda d: neighbours.nearest(d.selectExpr("doc_id as vec_id", "array(1D) as embedding"), F.col("vec_id") > 0),
    lambda d: html_text.page_texts(d.selectExpr("doc_id as page_id", "text as url", "text as html")),
    lambda d: urls.judged(d.selectExpr("doc_id as page_id", "text as url")),
    lambda d: quality.of_good_quality(d, d, d.selectExpr("doc_id", "1 as quality")),
])
def test_empty_tables_give_empty_results(docs, job):
    assert job(docs.limit(0)).count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    found = corpus_pipeline.run(spark, small_root)
    assert set(docs.columns) < set(found.columns)
    assert 0.5 * docs.count() < found.select("doc_id").distinct().count() <= docs.count()
