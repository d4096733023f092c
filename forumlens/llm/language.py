"""The language of each document, from the language of each of its words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm.crf import ChainModel, fit_chain_model, text_words
from forumlens.llm.textbytes import text_chunks

# Documents of each language that the model is fitted on, at most.
TRAINING_DOCUMENTS = 300
UNKNOWN = "und"


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  max_documents: int = TRAINING_DOCUMENTS) -> ChainModel:
    """Fit to the texts and languages of ``docs``.

    Of each language, the ``max_documents`` texts with the smallest hashes come
    to the driver.  Null texts and languages are left out.
    """
    chosen = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text"))
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    rows = known.withColumn("_at", chosen).where(F.col("_at") <= max_documents).select("text", "lang").toArrow()
    langs = rows["lang"].to_pylist()
    names = sorted(set(langs))
    _, _, data, offsets = next(text_chunks(rows["text"].combine_chunks(), 1 << 62), (0, 0, np.zeros(0, np.uint8), np.zeros(1, np.int64)))
    return fit_chain_model(text_words(data, offsets), np.array([names.index(x) for x in langs], np.int64), names)


def predict_languages(docs: DataFrame, model: ChainModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, shares) for every row of ``docs``.

    ``shares`` has each language's share of the words; ``lang_pred`` has the
    largest, its ``score``.  Texts that are null or have no letter are ``und``
    with score 0, as are all texts if the model has learned no language.
    """
    count = len(model.labels)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros((0, count))]
            for _, _, data, offsets in text_chunks(batch.column(1)):
                words = text_words(data, offsets)
                sums = np.concatenate([np.zeros((1, count)), np.cumsum(model.label_words(words), axis=0)])
                parts.append((sums[words.first[1:]] - sums[words.first[:-1]]) / np.maximum(np.diff(words.first), 1)[:, None])
            shares = np.clip(np.concatenate(parts), 0, 1)
            ends = np.arange(0, shares.size + 1, count, dtype=np.int32) if count else np.zeros(batch.num_rows + 1, np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.ListArray.from_arrays(ends, shares.ravel())],
                                             names=[id_col, "_letter", "_shares"])

    kind = docs.schema[id_col].dataType.simpleString()
    has_letter = F.coalesce(F.col(text_col).rlike("\\p{L}"), F.lit(False)) & F.lit(count > 0)
    found = docs.select(id_col, text_col, has_letter).mapInArrow(predict, f"`{id_col}` {kind}, _letter boolean, _shares array<double>")
    names = F.array(*map(F.lit, model.labels)).cast("array<string>")
    best = F.array_max("_shares")
    return found.select(
        id_col,
        F.when(F.col("_letter"), F.get(names, F.array_position("_shares", best).cast("int") - 1)).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("_letter"), best).otherwise(0.0).alias("score"),
        F.map_from_arrays(names, "_shares").alias("shares"))
