"""Count tokens with a machine compiled from a subword tokenizer.

The tokenizer's pieces hold white space only at their beginning, so no merge
crosses from a word into the spaces after it. Tokenizing is therefore a
deterministic transducer with two states, at the start of a text and inside it:
each unit (a run of spaces and the word after it) is one transition, annotated
with the number of tokens it emits. The annotations come from the tokenizer
itself, once per distinct unit. Summing them over a chunk gives its state map,
and a prefix sum over the maps gives the count of every text at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.wordhash import byte_values, span_hashes, text_groups

#: Annotated transitions that a task remembers before it starts afresh.
REMEMBERED = 2_000_000
#: The piece that stands for a space, as it would look inside a text.
SPACE_PIECE = "▁"


class CountingMachine:
    """Counts the tokens of many texts by annotated transitions."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self._tokenizer = SentencePieceProcessor(model_proto=model)
        pieces = (self._tokenizer.id_to_piece(i) for i in range(self._tokenizer.vocab_size()))
        if any(SPACE_PIECE in p.lstrip(SPACE_PIECE) for p in pieces):
            raise ValueError("the tokenizer has pieces that hold a space after other characters")
        self._values = byte_values(lower=False)
        self._forget()

    def _forget(self) -> None:
        self._keys, self._counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def _annotate(self, units: list[str]) -> np.ndarray:
        return np.array([len(ids) for ids in self._tokenizer.encode(units, num_threads=1)], np.int64)

    def _emitted(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        keys, first, back = np.unique(
            span_hashes(data, start, end, self._values), return_index=True, return_inverse=True)
        if len(self._keys) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self._keys, keys)
        known = at < len(self._keys)
        known[known] = self._keys[at[known]] == keys[known]
        new = first[~known]
        raw = data.tobytes()
        counts = self._annotate([raw[s:e].decode() for s, e in zip(start[new], end[new], strict=True)])
        self._keys = np.insert(self._keys, at[~known], keys[~known])
        self._counts = np.insert(self._counts, at[~known], counts)
        return self._counts[np.searchsorted(self._keys, keys)][back]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; none for null."""
        out = np.zeros(len(texts), np.int64)
        for row, data, offsets in text_groups(texts):
            space = data == 32
            begins = np.zeros(len(data) + 1, bool)
            begins[1:-1] = space[1:] & ~space[:-1]
            heads = offsets[:-1][offsets[:-1] < offsets[1:]]
            begins[heads] = True
            start = np.flatnonzero(begins)
            end = np.append(start[1:], len(data))
            # The tokenizer puts a space before a text: inside one, the unit's own first space is that one.
            inside = ~np.isin(start, heads)
            start = start + inside
            emitted = np.ones(len(start), np.int64)
            filled = start < end
            if filled.any():
                emitted[filled] = self._emitted(data, start[filled], end[filled])
            upto = np.concatenate([[0], np.cumsum(emitted)])
            unit = np.searchsorted(start - inside, offsets)
            out[row : row + len(offsets) - 1] = upto[unit[1:]] - upto[unit[:-1]]
        # A space piece written out in a text reads as a space, which the units do not know.
        marks = np.flatnonzero(pc.match_substring(texts, SPACE_PIECE).fill_null(False).to_numpy(
            zero_copy_only=False))
        if len(marks):
            out[marks] = self._annotate([texts[int(i)].as_py() for i in marks])
        return out


def count_tokens(documents: DataFrame, model_path: str) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, n_bytes and n_tokens.

    ``model_path`` is a sentencepiece model with byte fallback, readable where
    the job is submitted; Spark hands it to the executors. Null and empty
    texts have no bytes and no tokens. Special strings in a text are ordinary
    text. Other columns are not read.
    """
    with open(model_path, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = CountingMachine(model.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(machine.count(batch.column("text")))],
                ["doc_id", "n_bytes", "n_tokens"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return documents.select("doc_id", n_bytes, "text").mapInArrow(
        count, f"doc_id {doc_id}, n_bytes long, n_tokens long")
