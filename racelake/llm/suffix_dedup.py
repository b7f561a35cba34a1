"""Removal of byte strings that occur more than once in a corpus.

Texts are parsed into phrases at content-defined triggers, places where a
rolling hash is the smallest within one string length, so equal strings are
cut alike wherever they stand. Two suffixes of the corpus agree on their first
n bytes exactly if they agree on the rest of their phrase and on the phrases
after it; these classes of equal suffixes are what a suffix order puts side by
side. They are found by grouping phrases (the dictionary) with the text that
follows them, without sorting the corpus. Triggers that occur once begin no
repeat; a sketch of all triggers keeps nearly all of these out of the exchanges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from racelake.llm.anchor_sketch import repeated_anchor_sketch
from racelake.llm.repeats import change_by_spans, covered, keyed_texts, repeated_spans
from racelake.llm.sequences import byte_symbols

#: Length of what is hashed for a trigger. Short ones also meet in common phrases
#: that are no repeats, and every such meeting is searched byte by byte.
TRIGGER_BYTES = 128


def remove_repeated_strings(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte that lies in a string of the given length in bytes
    that starts at another place too, in the same text or another.

    Returns one row for each input row: the id column, n_bytes, n_removed,
    n_spans (maximal removed runs) and kept, the remaining bytes. Every copy
    goes, the first as well; strings are judged on the input and never cross
    texts. A NULL text is empty. What is kept can cut a character in two, so
    it is binary. Rows with NULL or repeated ids count as texts of their own.
    Other columns are ignored.
    """
    texts = keyed_texts(docs, id_column, text_column)
    trigger = min(TRIGGER_BYTES, length)
    spans = repeated_spans(texts, byte_symbols, length, trigger, repeated_anchor_sketch(texts, byte_symbols, length, trigger))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, sizes, removed, runs, kept = batch.column("spans"), [], [], [], []
            for row, text in enumerate(batch.column("text")):
                data = np.frombuffer(text.as_py(), np.uint8)
                gone = covered(spans, row, len(data))
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                runs.append(int((np.diff(gone.view(np.int8), prepend=0) == 1).sum()))
                kept.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id"), *(pa.array(c, pa.int64()) for c in (sizes, removed, runs)), pa.array(kept, pa.binary())],
                names=["row_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    id_type = texts.schema["row_id"].dataType.simpleString()
    changed = change_by_spans(texts, spans, remove, f"row_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
    return changed.withColumnRenamed("row_id", id_column)
