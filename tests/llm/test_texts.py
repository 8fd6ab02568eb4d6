"""Text operators against plain Python on made-up documents."""

from __future__ import annotations

import collections
import hashlib
import os
import pathlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bourse.llm import chat, decontamination, languages, licenses, near_copies, passages, token_counts, url_rules
from bourse.llm.license_texts import LICENSE_DIGESTS, LICENSE_TEXTS, known_digests, known_licenses
from bourse.session import read_table

DOCS = "doc_id long, text string, digest string, component string"


def invented_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(n)]


def documents(spark, texts: list[str | None]):
    """Rows with columns whose names the operators use themselves."""
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def copied_texts() -> list[str | None]:
    """Made-up texts: originals, exact and edited copies, shared passages, odd rows."""
    rng = random.Random(3)
    base = [invented_words(rng, n) for n in (3, 30, 80, 200, 400)]
    out: list[str | None] = [None, "", " \n\t ", "one", "One", "one two three four"]
    for words in base:
        for edits in (0, 0, 1, 3, 8, 20):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "changed"
            out.append(" ".join(copy))
    shared = " ".join(base[2])
    out += [" ".join(invented_words(rng, 60)) + "\n" + shared + " " + " ".join(invented_words(rng, 50))
            for _ in range(4)]
    return out


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_near_copy_classes_equal_all_pairs(spark, copied_texts):
    sets = []
    for text in copied_texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
        grams = {tuple(words[i : i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set())
        sets.append(grams)
    head = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(head[i], head[j]), min(head[i], head[j])
                head = [new if h == old else h for h in head]
    found = near_copies.near_copy_classes(documents(spark, copied_texts), 0.8, 4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), head[i], head[i] == i) for i, s in enumerate(sets)}


def test_near_copies_do_not_depend_on_tiles(spark, copied_texts, monkeypatch):
    docs = documents(spark, copied_texts)
    whole = near_copies.near_copy_classes(docs).collect()
    monkeypatch.setattr(near_copies, "TILE_SHINGLES", 100)
    assert sorted(near_copies.near_copy_classes(docs).collect()) == sorted(whole)


def test_short_texts_one_word_apart_are_near_copies(spark):
    rng = random.Random(4)
    texts = [invented_words(rng, 8) + [str(i)] for i in range(40)]
    pairs = [" ".join(words[first:]) for words in texts for first in (0, 1)]
    found = near_copies.near_copy_classes(documents(spark, pairs)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(len(pairs))}


def test_near_copies_of_odd_tables(spark):
    assert near_copies.near_copy_classes(documents(spark, [])).count() == 0
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, "c")], "doc_id long, text string")
    assert sorted(map(str, near_copies.near_copy_classes(rows).select("component_id", "kept").collect())) == [
        "Row(component_id=1, kept=False)", "Row(component_id=1, kept=True)", "Row(component_id=1, kept=True)",
        "Row(component_id=None, kept=True)"]


def test_repeated_passages_are_found_and_cut(spark):
    rng = random.Random(5)
    passage = invented_words(rng, 70)
    edited = passage[:30] + ["changed"] + passage[31:]
    own = [invented_words(rng, n) for n in (90, 5, 300, 200)]
    texts = [
        " ".join(own[0] + passage), " ".join(own[1] + passage + own[2]), " ".join(own[3] + edited), None, "",
        " ".join(own[0][:49]), " ".join(invented_words(rng, 100) * 2),
    ]
    docs = documents(spark, texts)
    found = passages.repeated_passages(docs)
    spans = {r.doc_id: (r.first_doc_id, r.first_word, r.end_word) for r in found.collect()}
    assert spans == {1: (0, 5, 75), 2: (0, 200, 270)}
    left = {r.doc_id: r.text for r in passages.remove_passages(docs, found).collect()}
    assert left[1].split() == own[1] + own[2] and left[2].split() == own[3]
    assert [left[i] for i in (0, 3, 4, 5, 6)] == [texts[i] for i in (0, 3, 4, 5, 6)]
    assert passages.repeated_passages(documents(spark, [])).count() == 0


def test_passages_are_found_beside_an_earlier_looser_variant(spark):
    rng = random.Random(6)
    texts, expected = [], set()
    for _ in range(40):
        passage = invented_words(rng, 50)
        variant = ["changed" if i in (16, 33) else word for i, word in enumerate(passage)]
        for part in (variant, passage[:30], passage[20:], passage, passage):
            texts.append(" ".join(invented_words(rng, 60) + part + invented_words(rng, 60)))
        expected.add((len(texts) - 1, len(texts) - 2))
    found = passages.repeated_passages(documents(spark, texts)).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == expected
    assert all(r.first_word <= 60 and r.end_word >= 110 for r in found)


def contamination(texts, items, size=10):
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(t or ""))
    windows = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(len(words) - size + 1, 1) if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(item))
    for text in texts:
        words, hit, ids = words_of(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if found := windows.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    ids |= found
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        yield len(words), len(hit), len(ids), digest, bool(hit)


def test_contamination_equals_direct_search(spark):
    rng = random.Random(7)
    item = invented_words(rng, 30)
    items = [(1, " ".join(item)), (2, " ".join(item[:12])), (10, "Deux mots"), (3, None), (4, "- -"), (2, " ".join(item[:12]))]
    filler = invented_words(rng, 300)
    texts = [
        " ".join(filler), "x " + ", ".join(item).upper(), " ".join(filler[:20] + item[5:16] + filler[:9] + item[:10]),
        "deux, MOTS deux mots", "Deux. autre mots", None, "", " ".join(item[:9]), " ".join(item + item),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contamination_report(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == list(contamination(texts, items))
    none = benchmark.where("false")
    assert not decontamination.contamination_report(documents(spark, texts), none).where("contaminated").count()


def test_repeated_document_rows_are_contaminated_too(spark):
    item = "one two three four five six seven eight nine ten"
    docs = documents(spark, ["a " + item, "b"])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontamination.contamination_report(docs.union(docs), benchmark).collect()
    assert sorted((r.doc_id, r.n_hit, r.contaminated) for r in found) == [(0, 10, True)] * 2 + [(1, 0, False)] * 2


def test_proximity_matches_allow_a_gap(spark):
    docs = documents(spark, ["alpha x x beta", "alpha beta", "alpha x x x x x x x x beta", "beta"])
    items = spark.createDataFrame([(1, "alpha beta")], "item_id long, text string")
    near = decontamination.proximity_matches(docs, items, slack=3).select("doc_id").distinct().collect()
    assert sorted(r.doc_id for r in near) == [0, 1]


def test_licences_match_in_other_spelling_only_as_a_whole(spark):
    mit = LICENSE_TEXTS["MIT"]
    texts = [
        "MIT", mit, "Copyright (c) 2020 A. Writer\n\n" + mit.upper(), "/* " + mit.replace("\n", "\n * ") + " */",
        mit + " More.", None, "", "...", "© 2001 B\nAll rights reserved.\n" + LICENSE_TEXTS["ISC"],
    ]
    found = licenses.scan_licenses(documents(spark, texts), known_licenses(spark)).orderBy("doc_id").collect()
    assert [r.license_id for r in found] == [None, "MIT", "MIT", "MIT", None, None, None, None, "ISC"]
    assert len({r.digest for r in licenses.license_digests(known_licenses(spark)).collect()}) == len(LICENSE_TEXTS)


#: Where Debian and its relatives keep whole licence texts.
SYSTEM_LICENSES = pathlib.Path("/usr/share/common-licenses")


@pytest.mark.skipif(not (SYSTEM_LICENSES / "MPL-2.0").exists(), reason="no licence texts on this machine")
def test_long_licences_are_known_by_digest(spark):
    files = {"Apache-2.0": "Apache-2.0", "GPL-2.0": "GPL-2", "GPL-3.0": "GPL-3", "LGPL-2.1": "LGPL-2.1", "MPL-2.0": "MPL-2.0"}
    assert set(files) <= set(LICENSE_DIGESTS)
    whole = [(SYSTEM_LICENSES / name).read_text("utf-8") for name in files.values()]
    texts = [*("Copyright (c) 2020 A. Writer\n" + t.upper() for t in whole), *(t + " more" for t in whole)]
    found = licenses.scan_licenses(documents(spark, texts), known_licenses(spark), known_digests(spark))
    assert [r.license_id for r in found.orderBy("doc_id").collect()] == [*files, *[None] * len(files)]


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame(
        [("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/y", "allow"), ("com", "/q+/", "block")],
        "host string, path string, verdict string")
    urls = {
        "http://A.org/x/1": "a.org/x/", "http://b.a.org/x/yz?u": "a.org/x/y", "http://ba.org/x/1": "org/",
        "https://c.org": None, "http://d.com/q+/": "com/q+/", "http://d.com/qq/": None, "nothing": None, None: None,
        "http://org/": "org/", "s://h.org#/x": None, "": None,
    }
    pages = spark.createDataFrame(
        [(i, u, "z") for i, u in enumerate(urls)] + [(0, "http://A.org/x/1", "z")], "page_id long, url string, rule string")
    found = url_rules.apply_rules(pages, rules, otherwise="ask").collect()
    assert len(found) == len(urls) + 1
    assert {r.page_id: r.rule for r in found} == dict(enumerate(urls.values()))
    assert {r.verdict for r in found if r.rule is None} == {"ask"}
    assert url_rules.apply_rules(pages, rules.where("false")).where("rule is null").count() == len(found)


def test_chat_format_reads_back(spark):
    # Made-up turns, some with the template's own control strings.
    turns = [
        (1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok"), (1, 1, "assistant", r"<\|x <\\| <<||>"),
        (2, 1, "assistant", "é\n"), (2, 0, "system", None), (3, 0, None, "a"), (3, 0, None, "a"),
    ]
    rows = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, turns int")
    out = chat.format_conversations(rows)
    read = {r.conv_id: [tuple(t) for t in r.t] for r in out.select("conv_id", chat.read_turns(F.col("formatted")).alias("t")).collect()}
    assert read == {1: [t[2:] for t in turns[:2]], 2: [("system", ""), ("assistant", "é\n")], 3: [("", "a")] * 2}
    digests = {r.conv_id: r for r in chat.conversation_digests(out).collect()}
    assert digests[1].loss_sha256 == hashlib.sha256(turns[1][3].encode()).hexdigest()
    assert (digests[2].loss_chars, digests[3].loss_chars) == (2, 0)
    assert {k: r.valid_order for k, r in digests.items()} == {1: True, 2: False, 3: False}
    assert chat.format_conversations(rows.where("false")).count() == 0


def test_token_counts_equal_the_tokenizer():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        machine = token_counts.CountingMachine(file.read())
    rng = random.Random(9)
    texts = [None, "", " ", "  ", "a", " a", "a ", "a  b   c ", "a▁b", "▁", "x ▁ y", "<s> </s>", "日本 語", "\n\t a\n b"]
    texts += ["".join(rng.choices(["a", "é", " ", "  ", "\n", "the", "tion", "▁", "🙂"], k=40)) for _ in range(300)]
    texts.append(" ".join(invented_words(rng, 200_000)))
    plain = SentencePieceProcessor(model_file=path)
    expected = [len(plain.encode(t or "")) for t in texts]
    assert machine.count(pa.array(texts)).tolist() == expected
    assert machine.count(pa.array(texts).slice(3, 9)).tolist() == expected[3:12]


def test_token_counts_of_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = token_counts.count_tokens(documents(spark, [None, "é b"]), path).collect()
    assert [(r.n_bytes, r.n_tokens > 0) for r in sorted(found)] == [(0, False), (4, True)]


def test_languages_of_held_out_documents(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    held_out = F.col("doc_id") % 3 == 1
    found = languages.identify_languages(docs.where(held_out), languages.language_profiles(docs.where(~held_out)))
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_only_texts_in_a_labelled_language_are_kept(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents").where("lang is not null").select("doc_id", "text", "lang")
    rng = random.Random(8)
    # Made-up letter noise, and a sentence in a language without labelled documents.
    odd = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=300)),
           "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw."]
    added = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(odd)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs.union(added), medium_dir)
    with_letters = docs.where(F.col("text").rlike(r"\p{L}"))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in with_letters.collect())


def test_languages_of_odd_texts(spark):
    docs = documents(spark, [None, "", "12 + !", "abc", "ABC"])
    taught = docs.where("doc_id = 3").withColumn("lang", F.lit("xx"))
    found = languages.identify_languages(docs, languages.language_profiles(taught)).orderBy("doc_id").collect()
    assert [(r.lang_pred, r.score) for r in found] == [("und", 0.0)] * 3 + [("xx", 1.0)] * 2
    none = languages.language_profiles(taught.where("false"))
    assert {r.lang_pred for r in languages.identify_languages(docs, none).collect()} == {"und"}


def ranked_grams(texts):
    """The 300 most frequent n-grams of some texts in order, as tuples of code points; 0 stands for a blank."""
    counts = collections.Counter()
    for text in texts:
        code = [0, *(ord(c) if c.isalpha() else 0 for c in text.lower()), 0]
        for left, one, right in zip(code, code[1:], code[2:]):
            if one:
                counts.update([(one,), (one, right), (left, one, right)] + [(0, one)] * (left == 0))
    # Of equally frequent ones the longer comes first, then the smaller code points.
    order = {g: i for i, g in enumerate(sorted(counts, key=lambda g: (-counts[g], [0x1FFFFF] * (3 - len(g)) + list(g))))}
    return {g: i for g, i in order.items() if i < 300}


def test_languages_equal_the_plain_distance(spark):
    rng = random.Random(21)
    alphabets = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "aeioußé"}
    taught = [(lang, " ".join("".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(300)))
              for lang, letters in alphabets.items() for _ in range(3)]
    profiles = {lang: ranked_grams([t for own, t in taught if own == lang]) for lang in alphabets}
    texts = ["".join(rng.choices("abcdefghijkl aeioußé,1", k=rng.randint(1, 400))) for _ in range(60)] + ["E", "zzz", "a" * 90_000]
    learned = languages.language_profiles(spark.createDataFrame(taught, "lang string, text string"))
    found = languages.identify_languages(documents(spark, texts), learned).orderBy("doc_id").collect()
    for text, row in zip(texts, found):
        own = ranked_grams([text])
        away = {lang: sum(abs(p[g] - i) if g in p else 300 for g, i in own.items()) for lang, p in profiles.items()}
        best = min(sorted(away), key=away.get) if own else "und"
        assert row.lang_pred == best
        assert row.score == pytest.approx(1 - away[best] / (300 * len(own)) if own else 0)
