"""Repetition, vector codes and secrets against plain Python on made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from bourse.llm import credentials, periodic_runs, vector_codes
from bourse.llm.formats import learn_automaton


# --- repetition -------------------------------------------------------------------

def plain_runs(words, least, times):
    """Every maximal stretch with a smallest period, found by trying all periods."""
    found = {}
    for q in range(1, len(words) // times + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end + q - i
            if length >= max(least, times * q):
                found.setdefault((i, length), q)
            i = end
    return sorted((start, q, length) for (start, length), q in found.items())


@pytest.mark.parametrize("seed", range(6))
def test_runs_equal_trying_all_periods(seed):
    rng = random.Random(seed)
    for _ in range(60):
        words = []
        while len(words) < rng.randrange(1, 120):
            piece = rng.choices("ab" if rng.random() < 0.5 else "abcdefgh", k=rng.randint(1, 9))
            words += piece * rng.choice([1, 1, 2, 4, 7]) + piece[: rng.randrange(len(piece))]
        for least, times in ((24, 3), (6, 2), (1, 2)):
            assert periodic_runs.runs_of(words, least, times) == plain_runs(words, least, times)


def test_periodic_runs_of_documents(spark):
    rng = random.Random(5)
    filler = [f"w{i}" for i in range(500)]
    texts = [None, "", " \n ", "one", "ab " * 30, "a\tb  c\n" * 9 + "end", " ".join(filler)]
    for _ in range(30):
        piece = rng.sample(filler, rng.randint(1, 60))
        texts.append("  ".join(rng.sample(filler, 40) + piece * rng.randint(1, 9) + rng.sample(filler, 40)))
    texts += [" ".join(filler + ["x"] + filler), texts[-1], "é\xa0é " * 40000]
    rows = [(i if i else None, t, "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert len(got) == len(texts)
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = plain_runs(words, 24, 3) if len(words) < 5000 else [(0, 1, 40000)]
        assert [tuple(r) for r in got[doc_id].runs] == want
        gone = {i for s, q, n in want for i in range(s + q, s + n)}
        assert got[doc_id].collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.run_report(periodic_runs.periodic_runs(docs.limit(0))).count() == 0
    top = {r.doc_id: r for r in periodic_runs.run_report(periodic_runs.periodic_runs(docs)).collect()}
    assert (top[4].n_runs, top[4].start, top[4].length, top[4].period, top[4].exponent_milli) == (1, 0, 30, 1, 30000)
    assert top[3].start is None and top[3].exponent_milli is None and top[3].runs_sha256 == top[1].runs_sha256


# --- vector codes -----------------------------------------------------------------

def plain_codes(rows, parts, entries, rounds):
    """Lloyd's rounds as written down, comparing every part with every entry."""
    whole = {i: [int(np.floor(1024 * float(x))) for x in v] for i, v in rows}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for v in cut.values():
                groups.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for k, group in groups.items():
                book[k] = tuple(sum(c) // len(group) for c in zip(*group))
    return {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}


@pytest.mark.parametrize("scale", [1, 1e4])
def test_codes_equal_plain_rounds(spark, scale):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.integers(-3, 4, 8) / 4 * scale).tolist(), i % 3 or None, "x") for i in range(300)]
    odd = [(900, None, 1, "x"), (901, [1.0, None] * 4, 1, "x"), (902, [float("nan")] * 8, 1, "x"),
           (903, [float("inf")] * 8, 1, "x"), (904, [], 1, "x"), (905, [1.0] * 4, 1, "x")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, codes string")
    want = plain_codes([r[:2] for r in rows], 4, 20, 4)
    found = vector_codes.compress_vectors(vectors.repartition(5), entries=20)
    got = {r.vec_id: list(zip(r.errors, r.codes)) for r in found.collect()}
    assert got == want
    report = vector_codes.code_report(found).collect()
    assert len(report) == len(rows)
    labels = {i: label for i, _, label, _ in rows}
    for r in report:
        assert r.code == "".join(f"{k:02x}" for _, k in want[r.vec_id])
        assert r.error == sum(e for e, _ in want[r.vec_id])
        assert r.label_error == sum(e for i, v in want.items() if labels[i] == labels[r.vec_id] for e, _ in v)


def test_codes_of_no_and_of_repeated_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert vector_codes.code_report(vector_codes.compress_vectors(spark.createDataFrame([], schema))).count() == 0
    same = spark.createDataFrame([(1, [0.5] * 4, None)] * 3 + [(None, [0.25] * 4, None)], schema)
    assert {(r.vec_id, r.code, r.error) for r in vector_codes.code_report(vector_codes.compress_vectors(same)).collect()} \
        == {(1, "00000000", 0), (None, "03030303", 0)}


# --- secrets ----------------------------------------------------------------------

def invented_secret(rng):
    """A made-up key of small letters and digits."""
    return "".join(rng.choices("abcdef0123456789", k=rng.randint(18, 40)))


def invented_word(rng):
    return "".join(rng.choices(["schaft", "keit", "tion", "ver", "er", "con", "in"], k=rng.randint(4, 7)))


def test_learned_formats_tell_held_out_secrets_from_words(spark):
    rng = random.Random(1)
    examples = [("assign", invented_secret(rng)) for _ in range(300)]
    examples += [(credentials.ORDINARY, invented_word(rng)) for _ in range(300)] + [("assign", None)]
    formats = credentials.learn_formats(spark.createDataFrame(examples, "kind string, example string"))
    secrets, words = [invented_secret(rng) for _ in range(500)], [invented_word(rng) for _ in range(500)]
    texts = [f"see {w} for {s}." for w, s in zip(words, secrets)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end) for s in r.spans if s.kind != "hex"]
             for r in credentials.find_secrets(docs, formats).collect()}
    short = [i for i, s in enumerate(secrets) if len(s) < 24]
    caught = sum(any(texts[i][a:b].rstrip(".") == secrets[i] for a, b in found[i]) for i in short)
    assert caught >= 0.95 * len(short)
    assert not any(texts[i][a:b] == words[i] for i in found for a, b in found[i])


def test_pattern_spans_keep_to_their_rules(spark):
    # Made-up text: none of these is a real credential.
    text = ('é Password: "abc123" token=short secret: token="abcdefg" tokeN = x.y/z+1 ſecret=abcdef AKIA' + "B" * 16
            + " AKIA123 " + "0f" * 12 + " " + "0f" * 11 + " API_KEY='" + "a1" * 13 + "' xAKIAAKIA" + "C" * 12)
    want = []
    for kind, pattern, group, least in (
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24),
    ):
        want += [(m.start(), ["assign", "access", "hex"].index(kind), m.end(), kind)
                 for m in re.finditer(pattern, text, re.ASCII) if len(m[group]) >= least]
    docs = spark.createDataFrame([(1, text, 0), (1, text, 0), (None, None, 0), (3, "", 0)],
                                 "doc_id long, text string, spans int")
    formats = credentials.learn_formats(credentials.credential_examples(docs))
    report = credentials.secret_report(credentials.find_secrets(docs, formats)).collect()
    assert len(report) == 4
    assert [s for s in report[0].spans.split(",") if not s.startswith("format")] \
        == [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(want)]
    assert (report[0].n_assign, report[0].n_access, report[0].n_hex) == (4, 2, 2)
    assert report[2].spans == "" and report[3].n_hex == 0
    assert credentials.find_secrets(docs.limit(0), {}).count() == 0


def test_an_automaton_learns_repetition_and_order():
    learned = learn_automaton(["ab" * k for k in range(1, 9)] * 20)
    assert learned.likelihood("ab" * 12) > learned.likelihood("ba" * 12) + 10
    assert learn_automaton([]).likelihood("ab") < learned.likelihood("ab")
