"""Repeated passages in hard cases, contamination of odd rows, and the pipeline's five stages."""

from __future__ import annotations

import random

import corpus_pipeline
from bourse.llm import decontamination, passages
from bourse.session import fresh_folder


def invented_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(n)]


def test_scattered_fragments_are_no_repeat(spark):
    rng = random.Random(21)
    texts = []
    for _ in range(30):
        parts = [invented_words(rng, 40) for _ in range(3)]
        gaps = [invented_words(rng, 90) for _ in range(4)]
        texts.append(" ".join(gaps[0] + parts[2] + gaps[1] + parts[0] + gaps[2] + parts[1] + gaps[3]))
        texts.append(" ".join(invented_words(rng, 60) + parts[0] + parts[1] + parts[2] + invented_words(rng, 60)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert passages.repeated_passages(docs).count() == 0


def test_nearly_all_near_copies_are_found(spark):
    rng = random.Random(22)
    rows = []
    for i in range(600):
        passage = invented_words(rng, 50)
        copy = list(passage)
        copy[rng.randrange(50)] = "changed"
        for part in (passage, copy):
            rows.append((len(rows), " ".join(invented_words(rng, 60) + part + invented_words(rng, 60))))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    found = {(r.doc_id, r.first_doc_id) for r in passages.repeated_passages(docs).collect()}
    assert all(a == b + 1 and a % 2 == 1 for a, b in found)
    assert len(found) >= 0.96 * 600


def test_passages_of_rows_that_share_an_id(spark):
    words = [f"w{i}" for i in range(120)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words)), (2, "short text"), (None, "x")],
                                 "doc_id long, text string")
    left = passages.remove_passages(docs, passages.repeated_passages(docs)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, "x"), (1, " ".join(words)), (2, ""), (2, "short text")]


def test_contamination_of_greek_words_and_of_rows_without_id(spark):
    item = "Ένας ΔΡΟΜΟΣ two three four five six seven eight nine"
    texts = ["x " + item.replace("ΔΡΟΜΟΣ two", "ΔΡΟΜΟΣ.two"), item, item, "nothing"]
    docs = spark.createDataFrame([(1, texts[0]), (None, texts[1]), (None, texts[3]), (2, texts[3]), (2, texts[2])],
                                 "doc_id long, text string")
    items = spark.createDataFrame([("a", item)], "item_id string, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in decontamination.contamination_report(docs, items).collect())
    assert got == [(0, 1, 0), (0, 10, 10), (1, 11, 10), (2, 1, 0), (2, 10, 10)]


def test_all_stages_on_odd_rows(spark):
    rng = random.Random(23)
    # Made-up languages: each has letters of its own.
    def text(letters, n):
        return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))

    plain = [text("abcdefgh" if i % 2 else "mnopqrst", 120) for i in range(40)]
    passage, question = text("abcdefgh", 70), text("abcdefgh", 10)
    rows = [(i, t, "l1" if i % 2 else "l2", "src0") for i, t in enumerate(plain)]
    rows += [
        (None, plain[1], "l1", "src0"),  # an exact copy without id
        (3, plain[3], "l1", "src0"),  # a repeated row
        (5, "12 34 !", "l1", "src0"), (None, None, None, None), (None, "", "l1", None),  # no letters
        (60, text("abcdefgh", 60) + " " + passage, None, "src1"), (60, text("abcdefgh", 50) + " " + passage, "l1", "src1"),
        (None, text("abcdefgh", 60) + " " + question, "l1", "src1"),
    ]
    folder = fresh_folder(spark, "pipeline-test")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name.replace(" ", "-"))
        left.append([(r.text, r.lang) for r in docs.collect()])
    languages, copies, cut, clean, mix = left
    assert len(languages) == len(rows) - 3 and {lang for _, lang in languages} == {"l1", "l2"}
    assert len(copies) == len(languages) - 2 and len({t for t, _ in copies}) == len(copies)
    assert len(cut) == len(copies) and sum(passage in t for t, _ in cut) == 1
    assert len(clean) == len(cut) - 1 and not any(question in t for t, _ in clean)
    assert {t for t, _ in mix} <= {t for t, _ in clean} and docs.columns[:4] == ["doc_id", "text", "lang", "source"]
    assert corpus_pipeline.run(spark, folder).count() == len(mix)
