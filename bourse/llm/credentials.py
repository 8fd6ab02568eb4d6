"""Find passwords, keys and other secrets in texts.

Plain patterns find secrets that are named or have a known beginning. Other secrets
show in their format: a stretch of characters that looks like the known credentials
and unlike ordinary words. So the secrets that the patterns find in a corpus serve as
labelled examples, from which an automaton per kind is learned. Another one is learned
from ordinary long words. What is far likelier under a credential format is marked too.

Automata see letters and digits by their class: all digits count as one symbol, small
letters as another. That is enough to tell formats apart, and few examples teach it.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.llm.formats import Automaton, learn_automaton

#: Per kind, its pattern, the group that holds the secret, and the least length of it.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 0, 24),
}
#: Spans marked for their format alone.
LEARNED = "format"
#: Examples of words that are no secrets.
ORDINARY = "ordinary"
KINDS = [*PATTERNS, LEARNED]
#: What could be a secret: unbroken characters of the kind that keys are made of.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
#: Longer strings are marked, but don't serve as examples of a format.
LONGEST_EXAMPLE = 200
_CLASSES = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "A" * 26 + "a" * 26 + "0" * 10)


def pattern_spans(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and secret of all matches, by start and then kind."""
    found = [(m.start(), m.end(), kind, m[group])
             for kind, (pattern, group, least) in PATTERNS.items()
             for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _other_words(text: str, spans: list[tuple[int, int, str, str]]) -> Iterator[re.Match]:
    """Candidates that share no character with ``spans``."""
    reach, at = 0, 0
    for m in CANDIDATE.finditer(text):
        while at < len(spans) and spans[at][0] < m.end():
            reach = max(reach, spans[at][1])
            at += 1
        if reach <= m.start():
            yield m


def credential_examples(documents: DataFrame, most: int = 500) -> DataFrame:
    """Labelled strings from ``documents`` (text): kind and example.

    The kinds are those of the patterns, and ``ordinary`` for long words that no pattern
    finds. All documents are searched. Of each kind, ``most`` different examples are
    returned, drawn by their checksum, so the result doesn't depend on the order of rows.
    """

    def least(examples: set[str]) -> set[str]:
        return set(sorted(examples, key=lambda e: (zlib.crc32(e.encode()), e))[:most])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[str, set[str]] = defaultdict(set)
        for batch in batches:
            for text in batch.column("text"):
                text = text.as_py() or ""
                spans = pattern_spans(text)
                for *_, kind, secret in spans:
                    kept[kind].add(secret)
                kept[ORDINARY].update(m[0] for m in _other_words(text, spans))
                for kind, examples in kept.items():
                    if len(examples) > 20 * most:
                        kept[kind] = least(examples)
        rows = [(kind, e) for kind, examples in kept.items()
                for e in least({e for e in examples if len(e) <= LONGEST_EXAMPLE})]
        kinds, examples = zip(*rows, strict=True) if rows else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(examples, pa.string())],
                                         ["kind", "example"])

    drawn = Window.partitionBy("kind").orderBy(F.crc32("example"), "example")
    # Each task sends at most ``most`` rows per kind, and Spark cuts them again before they meet.
    return (
        documents.select("text").mapInArrow(find, "kind string, example string").distinct()
        .withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= most).drop("place")
    )


def learn_formats(examples: DataFrame) -> dict[str, Automaton]:
    """An automaton per kind of ``examples`` (kind, example).

    Null examples are skipped. The examples travel to Spark's driver, so bound their
    number, as :func:`credential_examples` does.
    """
    by_kind: dict[str, list[str]] = defaultdict(list)
    for row in examples.where("example is not null").collect():
        by_kind[row["kind"]].append(row["example"].translate(_CLASSES))
    return {kind: learn_automaton(texts) for kind, texts in by_kind.items()}


def format_odds(formats: dict[str, Automaton], classes: str) -> float:
    """How much likelier, in natural logarithms, a credential format is than an ordinary word."""
    if ORDINARY not in formats or len(formats) < 2:
        return float("-inf")
    best = max(f.likelihood(classes) for kind, f in formats.items() if kind != ORDINARY)
    return best - formats[ORDINARY].likelihood(classes)


def find_secrets(documents: DataFrame, formats: dict[str, Automaton], least_odds: float = 10.0) -> DataFrame:
    """Where the secrets of ``documents`` (doc_id, text) are: doc_id and ``spans``.

    Spans have start, end (excluded) and kind; they count characters from 0 and come by
    start, then kind. ``formats`` comes from :func:`learn_formats`. A candidate that no
    pattern finds is marked as ``format`` if :func:`format_odds` are ``least_odds`` or more; without
    examples of both credentials and ordinary words, none is. Each row gives a row, in any case with
    a list; null and empty texts have no spans. Rows may share an id or lack one.
    Other columns are not read.
    """
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odds = functools.lru_cache(100_000)(functools.partial(format_odds, formats))
        for batch in batches:
            out = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                spans = pattern_spans(text)
                more = [(m.start(), m.end(), LEARNED, "") for m in _other_words(text, spans)
                        if odds(m[0].translate(_CLASSES)) >= least_odds]
                # Learned spans share no character with the others, so starts alone order them.
                out.append([{"start": s, "end": e, "kind": k}
                            for s, e, k, _ in (sorted(spans + more, key=lambda x: x[0]) if more else spans)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(out, span_type)], ["doc_id", "spans"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        find, f"doc_id {id_type}, spans array<struct<start: int, end: int, kind: string>>")


def secret_report(found: DataFrame) -> DataFrame:
    """Counts per pattern, a digest of their spans, and all spans as text, for :func:`find_secrets` rows."""

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != LEARNED)
    return found.select("doc_id", *[count(kind) for kind in PATTERNS],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))
