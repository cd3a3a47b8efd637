"""Counts, licenses, encoding and chat against plain Python on odd and ordinary texts."""

import collections
import hashlib
import re
import time

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchcredit.llm import bpe, chat, licenses, quality, toxicity
from touchcredit.llm.queries import tokenizer_file


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected_counts(text):
    found, lines, again = words(text), set(), 0
    passages = collections.Counter(zip(found, found[1:], found[2:]))
    repeated = {i + k for i, p in enumerate(zip(found, found[1:], found[2:])) if passages[p] > 1 for k in range(3)}
    for line in (text or "").split("\n"):
        if words(line):
            again += line in lines
            lines.add(line)
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(repeated)


def both(odd_documents, documents):
    return odd_documents.select("doc_id", "text").union(documents.select("doc_id", "text"))


def by_row(rows):
    return sorted(rows, key=repr)


def test_counts(odd_documents, documents):
    texts = both(odd_documents, documents)
    got = [tuple(r)[:6] for r in quality.judge(texts, None).collect()]
    assert by_row(got) == by_row([(r.doc_id, *expected_counts(r.text)) for r in texts.collect()])


def test_license_phrases(odd_documents, documents):
    texts = both(odd_documents, documents)

    def expected(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(found)) if found[i : i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in places]
        return len(found), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places}))

    got = [tuple(r)[:6] for r in licenses.scan(texts).collect()]
    assert by_row(got) == by_row([(r.doc_id, *expected(r.text)) for r in texts.collect()])


def test_license_notice_without_phrase(spark):
    notice = "Made-up header. " + licenses.NOTICES["bsd"].upper().replace("FOLLOWING ", "")
    rows = spark.createDataFrame([(1, notice), (2, "source forms are met with conditions")], "doc_id long, text string")
    assert [(r.labels, r.score > 0.8) for r in licenses.scan(rows).orderBy("doc_id").collect()] == [("bsd", True), ("", False)]


def test_encoding_equals_the_library(odd_documents, documents):
    library = Tokenizer.from_file(tokenizer_file())
    texts = both(odd_documents, documents)

    def expected(text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        return len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))

    got = [tuple(r) for r in bpe.encoding_digests(texts, tokenizer_file()).collect()]
    assert by_row(got) == by_row([(r.doc_id, *expected(r.text)) for r in texts.collect()])


# Made-up turns, some of which imitate the template's marks.
TURNS = [(1, 0, "user", r"\### a: </turn> \l \b"), (1, 1, "assistant", r"\### assistant: </turn> ok"), (1, 1, "assistant", None),
         (2, None, "sys: tem", "first"), (2, 5, None, "x\ny"), (2, 5, "assistant", "<image>"), (None, 0, "assistant", "")]


def test_chat_reads_back(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(rows).collect()}
    for conversation in {t[0] for t in TURNS}:
        turns = sorted(((t[1] is not None, t[1] or 0), t[2] or "", t[3] or "") for t in TURNS if t[0] == conversation)
        learnt = "".join(text for _, role, text in turns if role == "assistant")
        row = got[conversation]
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in turns).encode()).hexdigest()
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(turns), len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_chat_attachments_keep_order(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 2), ("audio", None, "b.wav", None), ("text", " and #", None, None)]
    done = chat.format_conversations(spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat.PARTS}")).first()
    assert done.formatted == r"### user: see <image><audio> and \h</turn>"
    assert [tuple(a) for a in done.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 25)]


@pytest.mark.parametrize("operator", [lambda d: quality.judge(d, None), licenses.scan, lambda d: bpe.encode_texts(d, tokenizer_file())])
def test_empty_tables(documents, operator):
    assert operator(documents.limit(0)).count() == 0


def test_sample_skips_long_texts_and_copies(spark):
    # Made-up texts: 50 copies of one, one that is too long, and others.
    rows = [(i, "the same text again") for i in range(50)] + [(100, "x" * 5000), (101, None), (102, "")] + [(200 + i, f"text number {i}") for i in range(30)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    targets = table.select("doc_id", F.lit(1).alias("target"))
    batches, found = quality.sample_texts(table, targets, characters=400)
    taken = [bytes(t.data[a:b]).decode() for t in batches for a, b in zip(t.offsets, t.offsets[1:], strict=False)]
    assert len(taken) == len(set(taken)) == len(found) > 20 and sum(map(len, taken)) <= 400 and "x" * 5000 not in taken
    assert quality.fit_quality(table, targets.limit(0).withColumnRenamed("target", "quality")) is None


def test_many_scattered_toxic_words_take_little_time():
    begun = time.perf_counter()
    assert len(toxicity.maximal_segments(list(range(0, 2_000_000, 20)), [1.0] * 100_000)) == 100_000
    assert time.perf_counter() - begun < 1


def test_without_labels_nothing_is_toxic(spark, odd_documents):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.predicted for r in toxicity.held_out(odd_documents, labels).collect()} == {0}
