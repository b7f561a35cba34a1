"""Removal of passages of words that occur more than once in a corpus.

A count-min sketch goes first: the partitions' sketches of the anchors of their
windows are merged, and estimates from them can only be too high, so no repeated
window is lost. The second pass groups exactly, and only runs of windows whose
anchor may repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelake.llm.anchor_sketch import repeated_anchor_sketch
from racelake.llm.repeats import change_by_spans, covered, keyed_texts, repeated_spans
from racelake.llm.sequences import word_symbols

GRAM_WORDS = 8
#: About how long a word is with the space after it; only sizes the sketch.
WORD_BYTES = 6


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text", sketch_bits: int | None = None
) -> DataFrame:
    """Remove every word that lies in a window of words found elsewhere too.

    Words are what white space separates, unchanged. A window is repeated if
    the same words start at any other place, in the same text or another;
    every copy goes, the first as well. Windows are judged on the input.

    Returns one row for each input row: the id column, n_words, n_removed and
    kept_text, the kept words joined by one space. Texts that are NULL, empty
    or shorter than a window keep all they have. Rows with NULL or repeated
    ids count as texts of their own. Other columns are ignored. sketch_bits sets
    the size of the sketch, which otherwise follows from that of the texts.
    """
    texts = keyed_texts(docs, id_column, text_column)
    gram = min(GRAM_WORDS, window)
    spans = repeated_spans(texts, word_symbols, window, gram, repeated_anchor_sketch(texts, word_symbols, window, gram, WORD_BYTES, sketch_bits))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, words, removed, kept = batch.column("spans"), [], [], []
            for row, text in enumerate(batch.column("text")):
                own = text.as_py().split()
                gone = covered(spans, row, len(own))
                words.append(len(own))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(w for w, drop in zip(own, gone.tolist(), strict=True) if not drop))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id"), pa.array(words, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                names=["row_id", "n_words", "n_removed", "kept"],
            )

    id_type = texts.schema["row_id"].dataType.simpleString()
    changed = change_by_spans(texts, spans, remove, f"row_id {id_type}, n_words long, n_removed long, kept binary")
    return changed.select(F.col("row_id").alias(id_column), "n_words", "n_removed", F.col("kept").cast("string").alias("kept_text"))
