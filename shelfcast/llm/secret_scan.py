"""Incrementally scan all file versions for credentials, scanning each distinct text only once per rule.

Each text is a content-addressed blob keyed by its SHA-256. A ledger records the rule versions each blob has been
scanned with, along with their findings. A run scans only the (blob, rule) pairs missing from the ledger, appends the
results, and joins the ledger back to all rows containing those blobs. Every step runs in Spark SQL.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shelfcast.llm.documents import (
    content_hash,
    row_key,
    text_or_empty,
    join_content_results,
)
from shelfcast.llm.tables import HotKeySalts, stored
from shelfcast.session import new_scratch_path
from shelfcast.sources.files import Folder


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regex, which must not match the empty string.

    A match is reported only if its capture ``group`` is at least ``min_length`` characters long.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule's fields, so that editing a rule triggers a rescan of all blobs with it."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Credentials with a publicly documented format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]+-----)?",
    ),
    SecretRule(
        "service_token",
        r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)
RULES = BASE_RULES + FORMAT_RULES

_LEDGER_SCHEMA = "blob string, versions array<string>, findings array<struct<version: string, start: long, end: long>>"
_FINDINGS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


def scan_secrets(
    docs: DataFrame,
    ledger_path: str | None = None,
    rules: Sequence[SecretRule] = RULES,
    output: str = "secrets",
) -> DataFrame:
    """Add a column of findings (``kind``, ``start``, ``end``) for each text, sorted by start and then by rule order.

    Each rule's matches are leftmost and non-overlapping; matches of different rules may overlap. Offsets are zero-based
    code point positions with an exclusive end. Null or empty text has no findings, and rows with identical text,
    including duplicate rows, get identical findings. Other columns, such as a path or commit, are preserved. The ledger
    at ``ledger_path`` persists results across runs; it stores hashes and offsets, never the secrets. Each ledger row is
    self-contained, so an interrupted run loses only the results it had not yet written.
    """
    spark = docs.sparkSession
    ledger_path = ledger_path or new_scratch_path(spark)
    rules = list(dict.fromkeys(rules))
    doc_hashes = docs.select(content_hash().alias("blob"), row_key().alias("key"))
    blobs = stored(
        doc_hashes.groupBy("blob").agg(
            F.min("key").alias("key"), count("*").alias("copies")
        )
    )
    unscanned = stored(
        _find_unscanned_blobs(blobs, read_ledger(spark, ledger_path), rules)
    )
    if not unscanned.isEmpty():
        texts = docs.select(row_key().alias("key"), text_or_empty())
        _scan_blobs(texts.join(unscanned, "key"), rules).write.mode("append").parquet(
            ledger_path
        )
    findings = _current_findings(read_ledger(spark, ledger_path), rules)
    docs = join_content_results(
        docs, findings, HotKeySalts(blobs.select("blob", "copies")), output
    )
    return docs.withColumn(output, coalesce(output, array().cast(_FINDINGS_SCHEMA)))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the ledger: one row per blob and scan run, with the rule ``versions`` applied and their ``findings``."""
    return spark.read.schema(_LEDGER_SCHEMA).parquet(
        *([path] if Folder(spark, path).names() else [])
    )


def _versions(rules: Sequence[SecretRule]) -> Column:
    return lit([rule.version for rule in rules]).cast("array<string>")


def _find_unscanned_blobs(
    blobs: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return the blobs with rule ``versions`` missing from the ledger, each with a representative row's ``key``."""
    scanned = ledger.groupBy("blob").agg(flatten(collect_set("versions")).alias("seen"))
    missing_versions = array_except(_versions(rules), coalesce("seen", array())).alias(
        "versions"
    )
    return (
        blobs.join(scanned, "blob", "left")
        .select("key", "blob", missing_versions)
        .filter(size("versions") > 0)
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan the blobs and return new ledger rows.

    Spark SQL does not return an offset for each match, so offsets are a running sum of match and gap lengths.
    """
    matches = blobs.select(
        "blob", "versions", concat(*map(_rule_matches, rules)).alias("matches")
    )
    matches = matches.dropDuplicates(["blob"]).select(
        "blob", "versions", inline_outer("matches")
    )
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("blob", "version").orderBy("number")
    )
    finding = struct("version", (col("end") - col("length")).alias("start"), "end")
    findings = collect_list(when(col("counts"), finding)).alias("findings")
    return matches.withColumn("end", end).groupBy("blob", "versions").agg(findings)


def _rule_matches(rule: SecretRule) -> Column:
    def to_match_struct(part: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("version"),
            index.alias("number"),
            length(part["gap"]).alias("gap"),
            length(part["match"]).alias("length"),
            (length(part["value"]) >= rule.min_length).alias("counts"),
        )

    parts = arrays_zip(
        split("text", rule.pattern).alias("gap"),
        regexp_extract_all("text", lit(rule.pattern), 0).alias("match"),
        regexp_extract_all("text", lit(rule.pattern), rule.group).alias("value"),
    )
    should_scan = array_contains("versions", rule.version) & col("text").rlike(
        rule.pattern
    )
    return when(should_scan, transform(parts, to_match_struct)).otherwise(array())


def _current_findings(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return each blob's sorted findings for the current rule versions, omitting blobs that have none."""
    kinds = lit([rule.kind for rule in rules]).cast("array<string>")
    hits = ledger.select("blob", inline("findings"))
    hits = hits.withColumn(
        "rule", array_position(_versions(rules), col("version")).cast("int")
    ).filter("rule > 0")

    def resolve_kind(finding: Column) -> Column:
        return struct(
            element_at(kinds, finding["rule"]), finding["start"], finding["end"]
        )

    sorted_findings = sort_array(collect_set(struct("start", "rule", "end")))
    return hits.groupBy("blob").agg(
        transform(sorted_findings, resolve_kind).cast(_FINDINGS_SCHEMA)
    )
