"""Operators over the whole corpus against brute force, exact sums or held-out labels."""

import collections
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchcredit.llm import licenses, line_dedup, mixing, neighbours, ngram_join, queries, toxicity, weak_labels
from touchcredit.llm.stored import stored


def expected_components(rows, n, percent):
    sets, parent, having = [], list(range(len(rows))), collections.defaultdict(list)
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, own in enumerate(sets):
        common = collections.Counter(j for gram in own for j in having[gram])
        for gram in own:
            having[gram].append(i)
        for j, k in common.items():
            if 100 * k >= percent * (len(own) + len(sets[j]) - k):
                parent[top(i)] = top(j)
    ids = collections.defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        ids[top(i)].append(doc_id)
    lowest = {k: min((d for d in v if d is not None), default=None) for k, v in ids.items()}
    return sorted(((d, len(sets[i]), lowest[top(i)] if sets[i] else d) for i, (d, _) in enumerate(rows)), key=repr)


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_near_duplicates(spark, odd_documents, documents, n, percent):
    base = " ".join(f"w{i}" for i in range(60))
    # Made-up near copies of one text, each with an edit of its own, and one that differs too much.
    copies = [(1000 + i, base.replace(f"w{i * 7} ", f"edit{i} ")) for i in range(8)] + [(999, base), (1100, re.sub(r"w\d*[05] ", "gone ", base))]
    texts = odd_documents.select("doc_id", "text").union(documents.select("doc_id", "text")).union(spark.createDataFrame(copies, "doc_id long, text string"))
    got = sorted((tuple(r) for r in ngram_join.components(texts, n, percent).collect()), key=repr)
    assert got == expected_components([tuple(r) for r in texts.collect()], n, percent)


def test_many_sets_under_a_key_lose_no_link(spark, documents, monkeypatch):
    monkeypatch.setattr(ngram_join, "FEW_SETS", 2)
    base = " ".join(f"w{i}" for i in range(60))
    # Made-up texts around one that none is close to; some are close to each other.
    cut = [re.sub(rf"w\d*[{k}] ", f"gone{k} ", base) for k in range(6)]
    copies = [(1000 + i, base) for i in range(2)] + [(2000 + 10 * k + i, f"{text} end{i}") for k, text in enumerate(cut) for i in range(3)]
    texts = documents.select("doc_id", "text").union(spark.createDataFrame(copies, "doc_id long, text string"))
    got = sorted((tuple(r) for r in ngram_join.components(texts, 3, 90).collect()), key=repr)
    assert got == expected_components([tuple(r) for r in texts.collect()], 3, 90)


def test_few_unlike_texts_with_a_common_passage_store_no_differences(spark, monkeypatch):
    written, random = [], np.random.default_rng(2)
    monkeypatch.setattr(ngram_join, "stored", lambda df, name: written.append((name, stored(df, name))) or written[-1][1])
    # Made-up texts: six share a passage of their own, the rest is made of passages that many have.
    common = [" ".join(f"common{i}x{k}" for k in range(20)) for i in range(30)]
    rows = [(i, " ".join([*random.choice(common, 5, replace=False), *(f"shared{i // 6}x{k}" for k in range(40))])) for i in range(120)]
    found = ngram_join.components(spark.createDataFrame(rows, "doc_id long, text string"), 3, 80)
    assert found.where("doc_id != component_id").count() == 0
    assert dict(written)["shared-keys"].count() and not sum(table.count() for name, table in written if name == "differences")


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_similar_sets_differ_alike_from_an_unlike_centre(percent):
    random, pairs = np.random.default_rng(percent), 0
    for _ in range(4000):
        centre = np.unique(random.integers(0, 200, random.integers(5, 80)).astype(np.uint64))
        one = np.setxor1d(centre, np.unique(random.integers(0, 200, random.integers(1, 40)).astype(np.uint64)))
        two = np.setxor1d(one, np.unique(random.integers(0, 200, random.integers(1, 12)).astype(np.uint64)))
        if not len(one) or not len(two) or 100 * len(np.intersect1d(one, two)) < percent * len(np.union1d(one, two)) or np.array_equal(two, centre):
            continue
        (grams, first, linked), (others, other_first, other_linked) = (ngram_join.telling_differences(centre, s, percent) for s in (one, two))
        if linked and other_linked:
            continue
        pairs += 1
        assert np.isin(grams if other_linked else grams[:first], others if linked else others[:other_first]).any()
    assert pairs > 100


def test_repeated_passage_goes_and_first_copy_stays(spark, odd_documents):
    passage = " ".join(f"Sentence {i} of the shared passage has words." for i in range(20))
    own = " ".join(f"Text {i} stands only here, in one document." for i in range(20))
    rows = spark.createDataFrame([(1, passage), (2, f"{own} {passage} {own[::-1]}"), (3, own.upper()), (4, passage), (4, passage), (5, None), (6, "")], "doc_id long, text string")
    left = {r.doc_id: r for r in line_dedup.remove_repeated(rows).collect()}
    assert left[1].text == passage and left[3].text == own.upper() and left[5].text is None and left[6].text == ""
    assert left[4].text == "" and left[2].text.startswith(own[:300]) and len(left[2].text) < len(own) * 2 + len(passage) / 2
    assert line_dedup.remove_repeated(odd_documents).count() == odd_documents.count()
    assert line_dedup.without_repeated(rows).count() == 5


def test_short_text_beside_a_repeated_passage_stays(spark):
    passage = "".join(f"Sentence {i} of the shared passage has words.\n" for i in range(20))
    rows = spark.createDataFrame([(1, passage), (2, f"Own title\n{passage}12 May")], "doc_id long, text string")
    left = {r.doc_id: r.text for r in line_dedup.without_repeated(rows).collect()}
    assert left[1] == passage and left[2].startswith("Own title\n") and left[2].endswith("12 May")


def test_a_text_that_repeats_itself_takes_few_rows(spark):
    """A run that one text has at hundreds of places is laid over it from one row. The texts are made up for the test."""
    intro, again = " ".join(f"w{i}" for i in range(60)), " ".join(["la", "li", "lu"] * 400)
    rows = spark.createDataFrame([(1, f"{intro} {again}"), (2, f"other words {again} end")], "doc_id long, text string")
    found = line_dedup.matches(rows.withColumn("chunk_text", F.col("doc_id")))
    assert found.count() < 20
    assert found.agg(F.sum(F.size("chunk_shifts"))).first()[0] > 100
    left = {r.doc_id: r.text for r in line_dedup.remove_repeated(rows).collect()}
    assert left[1].startswith(f"{intro} la li lu") and len(left[1].split()) < 200
    assert left[2].split() == ["other", "words", "end"]


def test_line_dedup_keeps_columns_with_names_of_its_own(spark):
    passage = " ".join(f"Sentence {i} of the shared passage has words." for i in range(20))
    names = ["chunk_text", "chunk_key", "chunk_spans", "chunk_shift"]
    rows = spark.createDataFrame([(1, passage), (2, f"Own. {passage}")], "doc_id long, text string").select("*", *[F.lit(n).alias(n) for n in names])
    left = line_dedup.remove_repeated(rows)
    assert left.columns == [*rows.columns, "chunk_count"]
    assert sorted(tuple(r) for r in left.collect()) == [(1, passage, *names, 0), (2, "Own. ", *names, 1)]
    assert line_dedup.remove_repeated(rows.limit(0)).count() == 0


def test_every_passage_of_fifty_words_goes_up_to_its_borders(spark):
    random, rows, expected = np.random.default_rng(5), [], {}
    for i in range(80):
        # Made-up words; every second passage is a single sentence.
        words = [f"{'été' if k % 9 == 4 else 'w'}{random.integers(10**6)}{'.' * (i % 2 and k % 14 == 13)}" for k in range(50 + i % 40)]
        own = [" ".join(f"own{random.integers(10**9)}" for _ in range(random.integers(1, 60))) for _ in range(4)]
        passage = " ".join(words)
        rows += [(i, f"{own[0]} {passage} {own[1]}"), (1000 + i, f"{own[2]} {passage} {own[3]}")]
        expected |= {i: rows[-2][1], 1000 + i: f"{own[2]} {own[3]}"}
    left = line_dedup.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in left} == expected


def test_mix_meets_targets(odd_documents, documents):
    texts = documents.select("doc_id", "text", "source").union(odd_documents.select("doc_id", "text", "source").where("doc_id != 8"))
    rows = mixing.mix(texts, mixing.word_count(F.col("text")), range_rows=7).join(texts.select("doc_id", F.xxhash64("text").alias("text_hash"), "source").distinct(), ["doc_id", "text_hash"]).collect()
    sizes, taken, target = collections.Counter(), collections.Counter(), {}
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r["size"]
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight, want, left = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, {}, 1.5 * sum(sizes.values())
    while True:
        free = [s for s in names if s not in want]
        level = left / sum(weight[s] for s in free) if free else 0
        full = [s for s in free if level * weight[s] > 2 * sizes[s]]
        if not full:
            want |= {s: level * weight[s] for s in free}
            break
        for s in full:
            want[s] = 2.0 * sizes[s]
            left -= want[s]
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 1 for s in names)


def test_nearest_equals_brute_force(spark):
    random = np.random.default_rng(3)
    vectors = [random.normal(size=8).round(1).tolist() for _ in range(300)]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(400, None), (420, [0.0] * 8), (440, [float("nan")] * 8), (460, [None] * 8), (7, vectors[7])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = collections.defaultdict(list)
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, 5, candidates=64, queries=4).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, round(r.score, 9)))
    used = [(i, np.array(v, np.float32).astype(float)) for i, v in rows if i < 300]
    for query in range(0, 300, 20):
        own = np.array(vectors[query], np.float32).astype(float)
        best = sorted(((-float((v * own).sum()), i) for i, v in used if i != query))[:5]
        assert got[query] == [(i, round(-s, 9)) for s, i in best]
    assert len(got) == 15


def test_toxicity_on_held_out_labels(spark, data_dir):
    rows = queries.toxic_documents(spark, f"{data_dir}/sf0.1").where("held_out").join(queries.table(spark, f"{data_dir}/sf0.1", "labels"), "doc_id").collect()
    right = sum(r.predicted and r.toxic for r in rows)
    assert right >= 0.85 * sum(r.toxic for r in rows) and right >= 0.8 * sum(r.predicted for r in rows)


def test_toxicity_learns_from_few_labels(spark, data_dir):
    rows = queries.toxic_documents(spark, f"{data_dir}/sf0.01").where("held_out").join(queries.table(spark, f"{data_dir}/sf0.01", "labels"), "doc_id").collect()
    right = sum(r.predicted and r.toxic for r in rows)
    assert right >= 0.6 * sum(r.toxic for r in rows) and right >= 0.5 * sum(r.predicted for r in rows)


def test_similar_license_notices_are_told_apart(spark):
    # Made-up long license; the others are common notices.
    whole = " ".join(f"clause{i} grants right{i}" for i in range(150))
    texts = {
        "Licensed under CC BY 4.0": "cc-by", "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc",
        "Licensed under a Creative Commons Attribution 4.0 International License": "",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
        "Licensed under the GNU General Public License version 2": "gpl", "Licensed under the GNU General Public License, version 3": "gpl,gpl-3.0",
        f"{'word ' * 100}{whole}": "whole",
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licenses.scan(rows, notices=licenses.NOTICES | {"whole": whole}).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_weak_labels_agree_with_labels(spark, data_dir):
    rows = queries.weakly_labelled_quality(spark, f"{data_dir}/sf0.1").join(queries.table(spark, f"{data_dir}/sf0.1", "labels"), "doc_id").collect()
    good, bad = [r.kept for r in rows if r.quality == 1], [r.kept for r in rows if r.quality == 0]
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.4 * len(bad)


def test_maximal_segments_by_brute_force():
    random = np.random.default_rng(1)
    for _ in range(200):
        places = np.flatnonzero(random.random(12) < 0.5).tolist()
        gains = random.integers(1, 6, len(places)).astype(float) / 10 + 0.01
        score = np.full(12, -toxicity.DRIFT)
        score[places] += gains
        best = max((score[i : j + 1].sum() for i in range(12) for j in range(i, 12)), default=0)
        found = toxicity.maximal_segments(places, gains.tolist())
        assert not places or max(s for _, _, s in found) == pytest.approx(best)


def test_scores_of_odd_texts(spark, odd_documents, data_dir):
    labels = spark.createDataFrame([(1, 1, 0), (7, 0, 1)], "doc_id long, quality int, toxic int")
    assert all(0 <= r.score <= 1 for r in toxicity.held_out(odd_documents, labels).collect())
    assert all(0 <= r.score <= 1 for r in weak_labels.score(odd_documents).collect())
    assert weak_labels.score(odd_documents.limit(0)).count() == 0
