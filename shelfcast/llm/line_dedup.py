"""Remove boilerplate lines by template mining, based on fixed-depth tree log parsing (He et al., 2017).

1. Obviously variable tokens (numbers, addresses) are masked with wildcards. The masked line is its *shape*.
2. The tree assigns each shape to a *leaf* by token count and then by leading tokens.
3. Within a leaf, tokens that are much less frequent at their position than the rest of the shape are also masked,
   producing the *template*. Unlike in an online parser, the result does not depend on line order.
4. Lines whose template recurs across documents are removed.

The tree is a grouping key rather than an in-memory structure, and every step runs in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    get,
    greatest,
    inline,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfcast.llm.documents import hint_shuffle_hash, row_key, join_row_results
from shelfcast.llm.tables import HotKeySalts, stored

_WILDCARD = "<*>"
# A token containing one of these characters is treated as a number, date, email address, URL or path.
_VARIABLE_MARKS = "0-9@/"
_VARIABLE_TOKEN = rf"(?<!\S)[^\s{_VARIABLE_MARKS}]*+[{_VARIABLE_MARKS}]\S*+"


def remove_template_lines(
    docs: DataFrame,
    min_documents: int = 5,
    depth: int = 3,
    similarity: float = 0.75,
    keep_first: bool = True,
    output: str = "lines",
) -> DataFrame:
    """Remove lines whose template occurs in at least ``min_documents`` documents.

    The tree groups on the first ``depth`` tokens, and ``similarity`` is the minimum fraction of a shape's tokens that
    a template must retain. With ``keep_first``, a template's lines are kept in the document with the smallest id, so
    that heavily duplicated text is not removed from the corpus entirely.

    ``output`` contains ``n_lines``, the zero-based numbers of the ``removed`` lines, and the remaining ``text``. Lines
    are split on line feeds, and blank lines are always kept. Null or empty text has no lines and is left unchanged.
    Rows with the same id and text count as one document and get the same result.
    """
    texts = docs.select(row_key().alias("key"), col("text").cast("string"))
    lines = stored(_parse_lines(texts, depth))
    line_id = struct("key", "number")
    shapes = stored(
        lines.groupBy("leaf", "shape").agg(
            count("*").alias("lines"), F.min(line_id).alias("example")
        )
    )
    templates = _extract_templates(
        _template_candidates(texts, shapes, min_documents), similarity
    )
    lines = HotKeySalts(shapes.select("shape", "lines")).join(
        lines, templates, "shape", by=line_id, how="left"
    )
    lines = stored(
        lines.select("key", "number", coalesce("template", "shape").alias("template"))
    )

    recurring = stored(
        lines.groupBy("template", "key")
        .count()
        .groupBy("template")
        .agg(
            count("*").alias("documents"),
            F.sum("count").alias("lines"),
            F.min("key").alias("first"),
        )
        .filter(col("documents") >= min_documents)
    )
    lines_to_drop = HotKeySalts(recurring.select("template", "lines")).join(
        lines, recurring, "template", by=line_id
    )
    lines_to_drop = (
        lines_to_drop.filter("key != first") if keep_first else lines_to_drop
    )
    removed_by_doc = stored(
        lines_to_drop.groupBy("key").agg(
            sort_array(collect_set("number")).alias("removed")
        )
    )
    return join_row_results(docs, removed_by_doc, output).withColumn(
        output, _remove_lines(col(output))
    )


def _tokens(line: Column) -> Column:
    """Tokenize a line and mask its variable tokens. An all-variable line, such as a row of numbers, is not masked."""
    masked = regexp_replace(line, _VARIABLE_TOKEN, _WILDCARD)
    shape = when(
        line.rlike(f"[{_VARIABLE_MARKS}]") & masked.rlike(r"\p{L}"), masked
    ).otherwise(line)
    return array_remove(split(shape, r"\s+"), "")


def _parse_lines(texts: DataFrame, depth: int) -> DataFrame:
    lines = texts.select("key", posexplode(split("text", "\n")).alias("number", "line"))
    lines = lines.filter(col("line").rlike(r"\S")).withColumn(
        "tokens", _tokens(col("line"))
    )
    leaf = xxhash64(size("tokens"), F.slice("tokens", 1, depth))
    return lines.select(
        "key", "number", leaf.alias("leaf"), xxhash64("tokens").alias("shape")
    )


def _template_candidates(
    texts: DataFrame, shapes: DataFrame, min_documents: int
) -> DataFrame:
    """Return the ``tokens`` of each shape whose leaf has multiple shapes and at least ``min_documents`` lines."""
    leaves = shapes.groupBy("leaf").agg(
        count("*").alias("shapes"), F.sum("lines").alias("lines")
    )
    leaves = stored(
        leaves.filter((col("shapes") > 1) & (col("lines") >= min_documents)).drop(
            "lines"
        )
    )
    shapes_by_doc = (
        HotKeySalts(leaves)
        .join(shapes, leaves, "leaf", by="shape")
        .groupBy("example.key")
        .agg(collect_list(struct("example.number", "leaf", "shape")).alias("wanted"))
    )

    def get_examples(lines: Column) -> Column:
        return transform(
            "wanted", lambda shape: shape.withField("line", get(lines, shape["number"]))
        )

    examples = texts.join(hint_shuffle_hash(stored(shapes_by_doc)), "key").select(
        inline(_apply_to_lines(get_examples))
    )
    return stored(
        examples.select(
            "leaf", "shape", _tokens(col("line")).alias("tokens")
        ).dropDuplicates(["shape"])
    )


def _extract_templates(candidates: DataFrame, similarity: float) -> DataFrame:
    """Return the ``template`` of each ``shape`` that shares enough fields (position-token pairs) with other shapes."""
    min_fields = greatest(ceil(size("tokens") * similarity).cast("int"), lit(1)).alias(
        "needed"
    )
    fields = candidates.select("leaf", "shape", min_fields, "tokens")
    fields = fields.select(
        "leaf", "shape", "needed", posexplode("tokens").alias("position", "token")
    )
    fields = fields.select(
        "shape", "needed", xxhash64("leaf", "position", "token").alias("field")
    )
    shared_fields = stored(
        fields.groupBy("field").agg(count("*").alias("support")).filter("support > 1")
    )
    shapes = (
        HotKeySalts(shared_fields)
        .join(fields, shared_fields, "field", by="shape")
        .groupBy("shape", "needed")
        .agg(
            sort_array(collect_list(struct("support", "field")), asc=False).alias(
                "fields"
            )
        )
        .filter(size("fields") >= col("needed"))
    )
    baseline_support = element_at("fields", col("needed"))["support"]
    constant_fields = F.filter(
        "fields", lambda field: 2 * field["support"] > baseline_support
    )
    return stored(
        shapes.select("shape", xxhash64(constant_fields["field"]).alias("template"))
    )


def _apply_to_lines(func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the array of lines in ``text``, splitting only once however often ``func`` references it."""
    return transform(array(split("text", "\n")), func)[0]


def _remove_lines(removed_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_numbers = array_except(
            sequence(lit(0), size(lines) - 1), removed_numbers
        )
        return array_join(
            transform(remaining_numbers, lambda number: get(lines, number)), "\n"
        )

    newline_count = octet_length("text") - octet_length(replace("text", lit("\n")))
    return struct(
        when(col("text") != "", newline_count + 1)
        .otherwise(0)
        .cast("long")
        .alias("n_lines"),
        coalesce(removed_numbers, array()).alias("removed"),
        when(removed_numbers.isNull(), col("text"))
        .otherwise(_apply_to_lines(join_remaining))
        .alias("text"),
    )
