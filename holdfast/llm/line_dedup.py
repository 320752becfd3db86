"""Boilerplate line detection using log-template mining.

As in Drain (He et al., 2017), each line is routed by its token count and leading tokens to a leaf
of a fixed-depth tree. Similar lines in a leaf share a template, with wildcards where their tokens
differ. Here the tree is implemented as a grouping key and templates are derived from frequency
counts, so results are independent of line order and no leaf is collected into a single task. No
Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.documents import skew_safe_left_join, pack_documents, unpack_documents
from holdfast.llm.spans import remove_at_positions
from holdfast.runtime.scratch import materialize

WILDCARD = "<*>"

_LINE_KEY = ["text_key", "line_no"]
_TOKEN_WITH_DIGIT = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
_IRREGULAR_WHITESPACE = r"[\t-\r]\s*+| \s++"


@dataclass(frozen=True)
class TemplateTree:
    """Settings for template mining and the boilerplate frequency threshold.

    Tokens containing a digit are always wildcards. The first ``depth`` tokens select the leaf.
    Lines in a leaf share a template if they share a signature (the ``core`` column): a
    ``similarity`` fraction of their remaining tokens, matched by position. A signature found in at
    least ``min_documents`` distinct texts marks boilerplate, regardless of its share of the leaf.
    A leaf may contain any number of signatures.
    """

    depth: int = 2
    similarity: float = 0.5
    min_documents: int = 10


def find_boilerplate_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Find the boilerplate lines in each distinct text.

    Returns ``text_key``, ``line_no`` (zero-based), ``template`` and ``n_documents``, the number of
    distinct texts that contain the template's signature.
    """
    lines = _find_candidate_lines(docs, tree)
    boilerplate = materialize(
        lines.join(_match_frequent_signatures(lines, tree), _LINE_KEY)
    )
    with_templates = skew_safe_left_join(
        boilerplate, _build_templates(boilerplate), ["core"], "text_key"
    )
    return with_templates.select(*_LINE_KEY, "template", "n_documents")


def drop_boilerplate_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add ``n_lines_dropped``, keeping every row.

    Lines are split on line feeds. Blank lines and null or empty texts are preserved; a text that is
    entirely boilerplate becomes empty. Identical texts, including duplicate rows, count as one
    document, so a widely copied article is left to document deduplication instead of being emptied.
    IDs may be null or duplicated. Empty input returns no rows.
    """
    boilerplate = _match_frequent_signatures(_find_candidate_lines(docs, tree), tree)
    lines_to_drop = boilerplate.groupBy("text_key").agg(
        F.collect_list("line_no").alias("dropped")
    )
    keyed_docs = pack_documents(docs, doc_id=F.col("doc_id"), text_key=_text_key())
    text = F.col("doc.text")
    dropped = F.col("dropped")
    cleaned_text = F.array_join(remove_at_positions(F.split(text, "\n"), dropped), "\n")
    return unpack_documents(
        skew_safe_left_join(keyed_docs, lines_to_drop, ["text_key"], "doc_id"),
        {
            "text": F.when(dropped.isNotNull(), cleaned_text).otherwise(text),
            "n_lines_dropped": F.coalesce(F.array_size(dropped), F.lit(0)).cast("long"),
        },
    )


def _text_key() -> Column:
    return F.unhex(F.md5("text"))


def _parse_lines(docs: DataFrame, depth: int) -> DataFrame:
    """Return non-blank lines with normalized whitespace, masked numbers and a ``leaf`` key."""
    line = F.col("line")
    normalized = F.regexp_replace(line, _IRREGULAR_WHITESPACE, " ")
    masked = F.regexp_replace(normalized, _TOKEN_WITH_DIGIT, WILDCARD)
    # Fast path: most lines need neither replacement, and checking is much cheaper than replacing.
    is_normalized = ~line.rlike(r"[0-9\t-\r]") & ~line.contains("  ")
    n_tokens = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1
    leaf = F.xxhash64(n_tokens, F.substring_index(line, " ", depth))
    return (
        docs.select("doc_id", _text_key().alias("text_key"), "text")
        .select(
            "doc_id",
            "text_key",
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        .withColumn("line", F.trim(F.when(is_normalized, line).otherwise(masked)))
        # Generator output is evaluated once; a plain column would be re-evaluated for each filter.
        .withColumn("leaf", F.explode(F.when(line != "", F.array(leaf))))
    )


def _find_candidate_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each distinct text's lines whose leaf is large enough for a frequent template."""
    lines = _parse_lines(docs, tree.depth)
    leaf_sizes = lines.groupBy("leaf").agg(
        F.count_distinct(*_LINE_KEY).alias("leaf_size")
    )
    large_leaves = leaf_sizes.filter(F.col("leaf_size") >= tree.min_documents)
    candidates = skew_safe_left_join(lines, large_leaves, ["leaf"], "doc_id").filter(
        F.col("leaf_size").isNotNull()
    )
    return materialize(candidates.drop("doc_id", "leaf_size").distinct())


def _match_frequent_signatures(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the most frequent ``core`` and its ``n_documents`` for lines meeting the threshold."""
    signatures = materialize(
        _generate_candidate_signatures(_find_frequent_tokens(lines, tree))
    )
    doc_counts = signatures.groupBy("core").agg(
        F.count_distinct("text_key").alias("n_documents")
    )
    frequent_signatures = doc_counts.filter(F.col("n_documents") >= tree.min_documents)
    return (
        skew_safe_left_join(signatures, frequent_signatures, ["core"], "text_key")
        .filter(F.col("n_documents").isNotNull())
        .groupBy(*_LINE_KEY)
        .agg(F.max(F.struct("n_documents", "core")).alias("best"))
        .select(*_LINE_KEY, "best.*")
    )


def _find_frequent_tokens(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Collect each line's non-leading tokens frequent enough for a signature into ``common``.

    Tokens are hashed with their leaf and position. Lines with too few for a signature are dropped.
    """
    tokens = F.split("line", " ")
    hashed_tokens = (
        lines.withColumn("later", F.slice(tokens, tree.depth + 1, F.size(tokens)))
        .withColumn("core_size", F.ceil(F.size("later") * tree.similarity).cast("int"))
        .select(
            *_LINE_KEY,
            "leaf",
            "core_size",
            F.posexplode_outer("later").alias("at", "token")
        )
        .withColumn("token", F.xxhash64("leaf", "at", "token"))
    )
    frequent_tokens = (
        hashed_tokens.groupBy("token")
        .count()
        .filter(F.col("count") >= tree.min_documents)
    )
    return (
        skew_safe_left_join(hashed_tokens, frequent_tokens, ["token"], "text_key")
        .filter(F.col("count").isNotNull() | (F.col("core_size") == 0))
        .groupBy(*_LINE_KEY, "leaf", "core_size")
        .agg(F.collect_list(F.struct("count", "at", "token")).alias("common"))
        .filter(F.size("common") >= F.col("core_size"))
    )


def _generate_candidate_signatures(lines: DataFrame) -> DataFrame:
    """Generate ``core`` hashes from circular sliding windows over each line's frequent tokens.

    Enumerating all subsets would be exponential, so only two orderings are used. Ordering by
    position skips rare values anywhere, plus one contiguous run of frequent values. Ordering by
    count separates a template's fixed tokens from values at any number of positions, provided those
    values are less or more frequent than the fixed tokens.
    """
    ring, size = F.col("ring"), F.col("core_size")
    by_position = F.sort_array(
        F.transform("common", lambda token: token.dropFields("count"))
    )
    rings = F.array_distinct(
        F.array(by_position["token"], F.sort_array("common")["token"])
    )
    # Rolling XOR hash: each step removes one token and adds another, which keeps long lines cheap.
    initial_hash = F.aggregate(
        F.slice(ring, 1, size), F.col("leaf"), lambda acc, x: acc.bitwiseXOR(x)
    )
    deltas = F.transform(
        ring, lambda token, i: token.bitwiseXOR(ring[(i + size) % F.size(ring)])
    )
    window = Window.partitionBy(*_LINE_KEY, "leaf", "core_size", "ring_no").orderBy(
        "step_no"
    )
    running_xor = F.bit_xor("step").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        lines.select("*", F.posexplode(rings).alias("ring_no", "ring"))
        .withColumn("first", initial_hash)
        .select("*", F.posexplode(deltas).alias("step_no", "step"))
        .select(*_LINE_KEY, F.col("first").bitwiseXOR(running_xor).alias("core"))
    )


def _build_templates(lines: DataFrame) -> DataFrame:
    """Build a template for each signature, with wildcards where its lines differ."""
    template_token = F.when(F.min("token") == F.max("token"), F.min("token")).otherwise(
        WILDCARD
    )
    ordered_tokens = F.sort_array(F.collect_list(F.struct("at", "token")))["token"]
    return (
        lines.select("core", F.posexplode(F.split("line", " ")).alias("at", "token"))
        .groupBy("core", "at")
        .agg(template_token.alias("token"))
        .groupBy("core")
        .agg(F.array_join(ordered_tokens, " ").alias("template"))
    )
