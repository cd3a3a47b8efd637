"""Manifest, exact top-k and ranked search against plain brute force."""

import collections
import hashlib
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchcredit.llm import lexical, manifest, pivots


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_tree(groups):
    """Leaf -> (subroot, root, nodes beside it from the leaf up) by the rule itself."""

    def climb(nodes):
        beside, at = [[] for _ in nodes], list(range(len(nodes)))
        while len(nodes) > 1:
            runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
            for leaf, place in enumerate(at):
                run = runs[place // 16]
                beside[leaf] += run[: place % 16] + run[place % 16 + 1 :]
            nodes, at = [sha("".join(run)) for run in runs], [place // 16 for place in at]
        return nodes[0], beside

    subroots = [climb(leaves) for leaves in groups]
    root, above = climb([s for s, _ in subroots])
    return [(leaf, s, root, sha("".join(b + above[i]))) for i, (s, beside) in enumerate(subroots) for leaf, b in zip(groups[i], beside, strict=True)]


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_equals_plain_tree(spark, levels):
    sizes = {None: 1, "": 17, "a": 16, "z": 257, "zz": 2, "é": 300}
    rows = [(i, s, f"text {i}" if i % 7 else None, "taken") for s, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows[::-1], "doc_id long, source string, text string, place string")

    def leaf(row):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))

    found = manifest.manifest(table, ["doc_id", "source", "text"], "source", "doc_id", {"text": F.when(F.col("doc_id") == 5, "other").otherwise(F.col("text"))}, levels)
    got = found.select("doc_id", "leaf", "subroot", "root", manifest.witness_hash(F.col("witness")), manifest.folded(F.col("received_leaf"), F.col("witness"))).collect()
    groups = [[leaf(r) for r in rows if r[1] == s] for s in sizes]
    assert sorted(tuple(r)[1:5] for r in got) == sorted(expected_tree(groups))
    assert all((r[5] == r.root) == (r.doc_id != 5) for r in got)


def test_manifest_of_odd_rows(spark, odd_documents):
    def proofs(table):
        found = manifest.manifest(table, ["doc_id", "text"], "source", "doc_id")
        return sorted(map(str, found.select("doc_id", "leaf", "root", manifest.folded(F.col("leaf"), F.col("witness")).alias("folded")).collect()))

    got = proofs(odd_documents)
    assert len(got) == odd_documents.count() and got == proofs(odd_documents.orderBy(F.desc("doc_id")))
    assert manifest.manifest(odd_documents.limit(0), ["doc_id", "text"], "source", "doc_id").count() == 0


@pytest.mark.parametrize("clusters", [1, 12])
def test_exact_top_equals_brute_force(spark, clusters):
    random = np.random.default_rng(clusters)
    centres = random.normal(size=(clusters, 8)) * (0 if clusters == 1 else 3)
    vectors = [(centres[i % clusters] + random.normal(size=8) * random.choice([0.2, 1])).round(2).tolist() for i in range(600)]
    vectors[100:130] = [vectors[100]] * 30
    odd = [(1000, None), (1050, [float("nan")] * 8), (1100, [1.0, None]), (1150, [float("inf")]), (None, vectors[0]), (1200, [0.0] * 8), (1250, [0.5]), (7, vectors[7])]
    rows = [*enumerate(vectors), *odd]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, distance string")
    got = collections.defaultdict(list)
    for r in pivots.top(table, F.col("vec_id") % 50 == 0, 5, pivots=6, ring=64, queries=5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    usable = [(i, np.array([math.floor(256 * float(np.float32(x))) for x in v] + [0] * (8 - len(v)))) for i, v in rows
              if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    for query, own in usable:
        if query % 50 == 0:
            best = sorted((-int(own @ v), i) for i, v in usable if i != query)[:5]
            assert got.pop(query) == [(i, -s) for s, i in best]
    assert not got and pivots.top(table.limit(0), F.lit(True)).count() == 0
    assert pivots.top(table.where("vec_id < 3"), F.lit(True)).count() == 6


def expected_ranking(documents, items, k):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = [(i, collections.Counter(words(t))) for i, t in documents]
    counts = [(i, c) for i, c in counts if c]
    total, having = sum(c.total() for _, c in counts), collections.Counter(w for _, c in counts for w in c)
    found = set()
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 25 + 75 * c.total() * len(counts) // total
            scores.append((-sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * having[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                                for w in words(text) if c[w]), doc is None, doc))
        found |= {(item, rank, doc, -s) for rank, (s, _, doc) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:k], 1) if s < 0}
    return found


@pytest.mark.parametrize("item_bytes", [500, 4_000_000])
def test_ranking_equals_brute_force(spark, odd_documents, documents, data_dir, item_bytes):
    texts = documents.select("doc_id", "text").union(odd_documents.select("doc_id", "text"))
    items = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").select("item_id", "text").collect()]
    # More than 64 different words, repeated words, and items that nothing matches.
    items += [(901, " ".join(t for _, t in items[:8])), (902, "one ONE one two words"), (903, "nowhere"), (904, None), (905, " .")]
    table = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = lexical.ranked(texts.withColumn("words", F.lit("other")).repartition(3), table, 10, item_bytes).collect()
    assert {tuple(r) for r in got} == expected_ranking([tuple(r) for r in texts.collect()], items, 10) and len(got) == len({(r.item_id, r.rank) for r in got})


def test_ranking_of_nothing(spark, odd_documents):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert lexical.ranked(odd_documents.limit(0), items).count() == 0 == lexical.ranked(odd_documents, items.limit(0)).count()
