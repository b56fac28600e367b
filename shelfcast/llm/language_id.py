"""Identify document languages with a byte-level convolutional network (``byte_cnn``) trained on labelled documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_distinct,
    greatest,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from shelfcast.llm.arrays import from_binary, apply_in_slices
from shelfcast.llm.byte_cnn import ByteCnn, train
from shelfcast.llm.documents import text_or_empty

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and the trained network that predicts them; both are unset if there was no labelled text."""

    languages: tuple[str, ...] = ()
    network: ByteCnn | None = None

    def predict(self, texts: pa.Array) -> pa.Array:
        data, bounds = from_binary(texts)
        # An empty text has no windows, so its probabilities are all zero and argmax picks column 0 (UNDETERMINED).
        probs = np.zeros((len(texts), 1 + len(self.languages)))
        if self.network:
            probs[:, 1:] = self.network.probabilities(data, bounds)
        labels = pa.array([UNDETERMINED, *self.languages]).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, pa.array(probs.max(axis=1).round(4))], ["lang", "score"]
        )


def has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def fit_language_model(
    docs: DataFrame,
    sample_rows: int = 4_000,
    sample_chars: int = 1_000,
    filters_per_width: int = 16,
    steps: int = 400,
    seed: int = 42,
) -> LanguageModel:
    """Train a classifier on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Training uses a stratified sample of at most ``sample_rows`` distinct texts, roughly balanced across languages, and
    an excerpt of at most ``sample_chars`` characters from each. Both are selected by text hash, so the model does not
    depend on ids or partitioning. Increase all size parameters for more than a dozen languages.
    """
    labelled = docs.filter(col("lang").isNotNull() & has_letter())
    sample_hash = xxhash64("text", lit(seed)).alias("chance")
    labelled = labelled.select(col("lang").cast("string"), text_or_empty(), sample_hash)
    counts = (
        labelled.groupBy("lang")
        .agg(count_distinct("chance").alias("count"))
        .limit(sample_rows + 1)
        .toArrow()
    )
    if not len(counts):
        return LanguageModel()
    if len(counts) > sample_rows:
        raise ValueError(
            f"there are more languages than the {sample_rows} rows of the sample"
        )
    # Approximate rank within each language: about one text ranks below 1, two below 2, and so on.
    approx_rank = (col("chance") / 2.0**64 + 0.5) * col("count")
    start = (
        pmod("chance", greatest(length("text") - sample_chars + 1, lit(1))).cast("int")
        + 1
    )
    sample = (
        labelled.join(broadcast(docs.sparkSession.createDataFrame(counts)), "lang")
        .filter(approx_rank <= sample_rows)
        .select(
            approx_rank.alias("turn"),
            "lang",
            substring("text", start, sample_chars).alias("text"),
        )
        .distinct()
        .orderBy("turn", "lang", "text")
        .limit(sample_rows)
        .toArrow()
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    return LanguageModel(
        tuple(languages),
        train(*from_binary(sample["text"]), labels, filters_per_width, steps, seed),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, output: str = "language"
) -> DataFrame:
    """Add the most likely ``lang`` of each full text and its ``score``, the mean probability over the text's windows.

    Predictions depend only on the text, not on ids or duplicates; ties go to the language that sorts first. A text that
    is null or has no letters gets ``und`` with a score of 0, as does every text if the model has no languages.
    """

    @arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return apply_in_slices(model.predict, texts)

    return docs.withColumn(
        output, predict(when(has_letter(), text_or_empty()).otherwise(""))
    )
