"""Find stretches of text that repeat the same words over and over.

A run is a stretch of consecutive words that repeats with some period, several
times, and can't be made longer. Runs come from a suffix automaton of the words.
Its suffix links form a tree whose branch above each prefix holds all suffixes of
that prefix. Each branch remembers where its suffixes ended last. Appending a word
walks up its branch, as a link-cut tree's access does, and recolours it with the new
end. Every segment of one old colour tells how long a suffix came before, and how far
back. A suffix longer than the distance back overlaps its earlier copy, which makes a
repetition with that distance as its period.

Only words inside repeated groups of neighbouring words can be part of a run, so the
automaton is built for those stretches alone. The test for them is exact.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.wordhash import byte_values, mix, shingles, span_hashes, text_groups, words


def suffix_automaton(sequence: Sequence[Hashable]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest length of every state, and the state of each prefix."""
    link, length, steps, prefixes = [-1], [0], [{}], []
    last = 0
    for end, word in enumerate(sequence, 1):
        state = len(length)
        length.append(end)
        steps.append({})
        link.append(0)
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = state
            at = link[at]
        if at >= 0:
            target = steps[at][word]
            if length[target] != length[at] + 1:
                # The target stands for longer strings too; a copy takes the short ones.
                copy = len(length)
                length.append(length[at] + 1)
                steps.append(steps[target].copy())
                link.append(link[target])
                link[target] = copy
                while at >= 0 and steps[at].get(word) == target:
                    steps[at][word] = copy
                    at = link[at]
                target = copy
            link[state] = target
        last = state
        prefixes.append(state)
    return link, length, prefixes


def _heavy_paths(link: list[int], length: list[int]) -> list[int]:
    """The top state of each state's path: every parent's largest subtree stays on its path."""
    deepest_first = np.argsort(-np.array(length), kind="stable").tolist()[:-1]
    size = [1] * len(link)
    for state in deepest_first:
        size[link[state]] += size[state]
    heavy, most = [0] * len(link), [0] * len(link)
    for state in deepest_first:
        above = link[state]
        if size[state] > most[above]:
            most[above], heavy[above] = size[state], state
    top = list(range(len(link)))
    for state in reversed(deepest_first):
        above = link[state]
        if heavy[above] == state:
            top[state] = top[above]
    return top


def runs_of(sequence: Sequence[Hashable], least: int = 24, times: int = 3) -> list[tuple[int, int, int]]:
    """All runs as (start, smallest period, length), in that order.

    A run has ``least`` items or more and repeats its period at least ``times`` times.
    """
    link, length, prefixes = suffix_automaton(sequence)
    top = _heavy_paths(link, length)
    # Per path, segments from its deep end to its top: (longest suffix, where it ended last).
    segments: dict[int, list[tuple[int, int]]] = {}
    ends: dict[tuple[int, int], int] = {}
    for end, state in enumerate(prefixes):
        below = -1
        while state > 0:
            path = top[state]
            reach = length[state]
            held = segments.setdefault(path, [])
            shallow = -1
            while held:
                size, before = held[-1]
                if shallow < 0:
                    shallow = before
                back = end - before
                # A colour that goes on below was met there with its longest suffix.
                if before != below:
                    common = min(size, reach)
                    if common >= (times - 1) * back and common + back >= least:
                        ends[end - common - back + 1, back] = end
                if size > reach:
                    break
                held.pop()
                if size == reach:
                    break
            held.append((reach, end))
            if shallow >= 0:
                below = shallow
            state = link[path]
    return sorted((start, period, end - start + 1) for (start, period), end in ends.items())


def _repeated_stretches(hashes: np.ndarray, row: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Stretches of words whose every ``size`` neighbours occur twice in them."""
    groups, at = shingles(hashes, row, size)
    if len(at) == 0:
        return
    own = mix(groups ^ mix(row[at].astype(np.uint64)))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    twice = np.zeros(len(own), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(covered, at[twice], 1)
    np.add.at(covered, at[twice] + size, -1)
    inside = np.concatenate([[False], np.cumsum(covered[:-1]) > 0, [False]])
    new_row = np.concatenate([[False], row[1:] != row[:-1], [False]])
    opens = np.flatnonzero(inside[1:] & (~inside[:-1] | new_row))
    closes = np.flatnonzero(inside[:-1] & (~inside[1:] | new_row))
    for start, end in zip(opens.tolist(), closes.tolist(), strict=True):
        some = own[np.searchsorted(at, start) : np.searchsorted(at, end - size, "right")]
        if len(np.unique(some)) < len(some):
            yield start, end


def periodic_runs(documents: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """The runs of words in ``documents`` (doc_id, text), and the texts without the repetition.

    A word is what stands between ASCII white space; case counts. Returns one row per
    row: doc_id, ``runs`` (start, period and length in words, counted from 0 and in that
    order) and ``collapsed``, all words that no run holds after its first period,
    joined by single spaces. Null and empty texts have no run and collapse to an
    empty text. Rows may share an id or lack one; other columns are not read. Memory
    grows with the longest repetitive stretch, by about half a kilobyte a word.
    """
    # A run of period q repeats this many neighbours or more at distance q.
    size = min(max(least - q, (times - 1) * q) for q in range(1, least + 1))
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("period", pa.int64()), ("length", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = byte_values(lower=False)
        for batch in batches:
            ids = batch.column("doc_id")
            for first, data, offsets in text_groups(batch.column("text")):
                start, end, row = words(data, offsets)
                hashes = span_hashes(data, start, end, values)
                rows = len(offsets) - 1
                edge = np.searchsorted(row, np.arange(rows + 1))
                runs: list[list[tuple[int, int, int]]] = [[] for _ in range(rows)]
                for a, b in _repeated_stretches(hashes, row, size):
                    at = int(a - edge[row[a]])
                    runs[row[a]] += [(s + at, q, n) for s, q, n in runs_of(hashes[a:b].tolist(), least, times)]
                collapsed = []
                for i in range(rows):
                    text = data[offsets[i] : offsets[i + 1]].tobytes().split()
                    if runs[i]:
                        keep = np.ones(len(text), bool)
                        for s, q, n in runs[i]:
                            keep[s + q : s + n] = False
                        text = [text[k] for k in np.flatnonzero(keep)]
                    collapsed.append(b" ".join(text).decode())
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, rows),
                     pa.array([[dict(start=s, period=q, length=n) for s, q, n in r] for r in runs], run_type),
                     pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"])

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, " \
             "runs array<struct<start: long, period: long, length: long>>, collapsed string"
    return documents.select("doc_id", "text").mapInArrow(find, schema)


def run_report(found: DataFrame) -> DataFrame:
    """The most repetitive run of each row of :func:`periodic_runs`, and digests of all.

    That run has the greatest length for its period; ties go to the smaller start,
    then period. ``exponent_milli`` is that ratio in thousandths, rounded down.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("ratio"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    start, period, length = -F.col("best.start"), -F.col("best.period"), F.col("best.length")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(text, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
