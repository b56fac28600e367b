"""Reports that run each operator with its production settings on all documents in a source directory.

They return counts and digests instead of texts and ids, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from shelfcast.llm.decontamination import decontaminate
from shelfcast.llm.documents import read_benchmark, read_documents
from shelfcast.llm.exact_dedup import exact_duplicates
from shelfcast.llm.jaccard_join import similarity_clusters
from shelfcast.llm.language_id import fit_language_model, identify_language
from shelfcast.llm.license_scan import scan_licenses
from shelfcast.llm.line_dedup import remove_template_lines
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.secret_scan import BASE_RULES, scan_secrets
from shelfcast.llm.substring_dedup import remove_repeated_passages
from shelfcast.llm.token_store import TokenStore
from shelfcast.session import new_scratch_path

STORE_TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 0


def resolve_tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_sql_query(name: str) -> str:
    """Load the DuckDB reference query that defines the expected output of the named report."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's cluster and link count, linking documents at 90% Jaccard similarity of 3-word shingles."""
    clusters = similarity_clusters(
        read_documents(spark, source), shingle_words=3, percent=90
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def stored_token_ids(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store in ``output``, and report each document as read back from the files."""
    store = TokenStore(spark, output or new_scratch_path(spark))
    store.write(
        read_documents(spark, source),
        resolve_tokenizer_file(STORE_TOKENIZER, tokenizers),
        STORE_END_ID,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, or by a shorter item matched in full."""
    docs = decontaminate(
        read_documents(spark, source), read_benchmark(spark, source), min_words=10
    )
    return docs.select("doc_id", "contamination.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passage_removal(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's word counts and digest after removing 35-word windows that repeat in the corpus."""
    docs = remove_repeated_passages(read_documents(spark, source), window=35).select(
        "doc_id", "repeats.*"
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return docs.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def secret_findings(
    spark: SparkSession, source: str, ledger: str | None = None
) -> DataFrame:
    """Report the spans of the secrets in each document, plus counts and a digest of the base rule findings."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return array_join(spans, ",")

    return scan_secrets(read_documents(spark, source), ledger).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def template_line_removal(spark: SparkSession, source: str) -> DataFrame:
    """Report each document after removing lines whose template occurs in at least five documents."""
    docs = remove_template_lines(read_documents(spark, source)).select(
        "doc_id", "lines.*"
    )
    return docs.select(
        "doc_id", "n_lines", size("removed").cast("long").alias("n_removed"), "text"
    )


def predicted_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from model training."""
    docs = read_documents(spark, source)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")
    docs = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return docs.select(
        "doc_id", held_out, col("language.lang").alias("lang_pred"), "language.score"
    )


def recognised_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's licences, their strictest terms, and the matched sentences and spans."""
    docs = scan_licenses(read_documents(spark, source)).select("doc_id", "licensing.*")
    spans = transform(
        "notices",
        lambda notice: concat_ws(
            ":", notice["license"], notice["start"], notice["end"]
        ),
    )
    arrays = {
        "licenses": col("licenses"),
        "sentences": col("sentences"),
        "spans": spans,
    }
    return docs.select(
        "doc_id",
        "terms",
        *(array_join(values, ",").alias(name) for name, values in arrays.items()),
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Report the position of each document piece after packing into 2,048-token sequences."""
    tokenizer_file = resolve_tokenizer_file(PACKING_TOKENIZER, tokenizers)
    return pack_documents(
        read_documents(spark, source), tokenizer_file, PACKING_END_ID
    ).drop("ids")


def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the largest id among the documents with identical text."""
    return exact_duplicates(read_documents(spark, source), keep_largest=True)
