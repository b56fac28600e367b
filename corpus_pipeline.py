"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the input columns, regardless of their
names. Null ids, duplicate rows and empty tables are handled as documented by each stage's operator in
``shelfcast.llm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from shelfcast.llm.decontamination import decontaminate
from shelfcast.llm.documents import read_benchmark, read_documents
from shelfcast.llm.jaccard_join import drop_near_duplicates
from shelfcast.llm.language_id import fit_language_model, has_letter, identify_language
from shelfcast.llm.line_dedup import remove_template_lines
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.queries import (
    PACKING_END_ID,
    PACKING_TOKENIZER,
    resolve_tokenizer_file,
)
from shelfcast.llm.tables import stored, unique_column_name

# Low enough to keep a document that is split evenly between two languages.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on the labelled languages and drop texts that are null, have no letters or clearly match none of them.

    Labels are left unchanged, including nulls. If no row is labelled, training is skipped and every text that contains
    a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter())
    lang_col = unique_column_name(docs, "language")
    return (
        identify_language(docs, model, lang_col)
        .filter(col(lang_col)["score"] >= MIN_LANGUAGE_SCORE)
        .drop(lang_col)
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring template lines, update ``n_chars`` and drop documents that contained only boilerplate.

    Texts that were already null or blank are kept unchanged.
    """
    lines_col = unique_column_name(docs, "lines")
    cleaned_df = remove_template_lines(docs, output=lines_col)
    text = col(lines_col)["text"]
    is_changed = size(col(lines_col)["removed"]) > 0
    updates = {"text": text}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(is_changed, length(text)).otherwise(col("n_chars"))
    return (
        cleaned_df.filter(~is_changed | text.rlike(r"\S"))
        .withColumns(updates)
        .drop(lines_col)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id per near-duplicate cluster (80% Jaccard similarity on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop entire documents that quote a benchmark item, since answers tend to appear near their questions."""
    contamination_col = unique_column_name(docs, "contamination")
    annotated_df = decontaminate(
        docs, read_benchmark(spark, sf_dir), output=contamination_col
    )
    return annotated_df.filter(col(contamination_col)["n_hit"] == 0).drop(
        contamination_col
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence of up to 2,048 tokens."""
    return pack_documents(
        docs, resolve_tokenizer_file(PACKING_TOKENIZER), PACKING_END_ID
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("ngram_jaccard_join", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
