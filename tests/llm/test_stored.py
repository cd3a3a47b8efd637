"""Intermediate tables take disk only as long as something reads them."""

import os

from touchcredit.llm import line_dedup, ngram_join
from touchcredit.llm.stored import shared_folder, stored, stored_alone


def _tables(spark):
    return set(os.listdir(shared_folder(spark).removeprefix("file:")))


def test_only_the_result_of_a_stage_stays(spark, odd_documents):
    before = _tables(spark)
    kept = stored_alone(spark, lambda: ngram_join.representatives(odd_documents), "distinct")
    (left,) = _tables(spark) - before
    assert left.startswith("distinct-") and kept.count() == ngram_join.representatives(odd_documents).count()


def test_an_inner_result_goes_with_the_stage_around_it(spark):
    before = _tables(spark)
    own = stored(spark.range(3), "own")

    def build():
        inner = stored_alone(spark, lambda: stored(spark.range(5), "first").where("id > 1"), "inner")
        return inner.join(own, "id")

    found = stored_alone(spark, build, "outer")
    assert [r.id for r in found.collect()] == [2] and own.count() == 3
    assert sorted(name.split("-")[0] for name in _tables(spark) - before) == ["outer", "own"]


def test_line_dedup_leaves_only_what_its_result_reads(spark, odd_documents):
    before = _tables(spark)
    found = line_dedup.remove_repeated(odd_documents)
    assert sorted(name.rsplit("-", 1)[0] for name in _tables(spark) - before) == ["passage-matches", "passage-spans"]
    assert found.count() == odd_documents.count()
