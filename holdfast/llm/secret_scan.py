"""Scan a corpus for credentials and classify them by repository and owner counts.

A key that appears under many owners is assumed to come from a tutorial; one unique to its owner is
likely to be live. Candidates are hashed on extraction, so no plaintext secret is shuffled or
written. No Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.documents import (
    document_key,
    skew_safe_left_join,
    unpack_documents,
    text_or_empty,
    join_findings,
)
from holdfast.llm.spans import let, redact_spans
from holdfast.operators.frames import named_struct
from holdfast.runtime.scratch import materialize

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


@dataclass(frozen=True)
class SecretPattern:
    """A detection rule. The span covers the full match; capture group ``group`` is the secret.

    Matches whose secret is shorter than ``min_length`` are dropped. ``base`` is copied to the spans
    to distinguish generic rules from provider- or protocol-specific ones.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    base: bool = True


# Provider tokens with a documented prefix, and JSON Web Tokens.
_PROVIDER_TOKEN_PATTERNS = (
    r"gh[pousr]_[A-Za-z0-9]{36,}",
    r"github_pat_\w{40,}",
    r"glpat-[\w-]{20,}",
    r"xox[abprs]-[A-Za-z0-9-]{10,}",
    r"[rs]k_live_[A-Za-z0-9]{16,}",
    r"AIza[\w-]{35}",
    r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}",
)

SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
    SecretPattern(
        "issued", rf"(?<![\w-])(?:{'|'.join(_PROVIDER_TOKEN_PATTERNS)})", base=False
    ),
    SecretPattern(
        "url", r"://[^\s:/@]++:([^\s/@]++)@", group=1, min_length=6, base=False
    ),
)

# Common placeholders: a known keyword, a variable reference or a single repeated character.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|changeme|placeholder|dummy|redacted|your[_-]|xxxx|^[$<{]|^(.)\1*+$"
)
_IDENTIFIER_PATTERN = r"^[a-z_.-]+$|^[A-Z_.-]+$"


@dataclass(frozen=True)
class OwnershipConfig:
    """Repository and owner column names, and thresholds for classifying a secret as an example."""

    repository: str = "repository"
    owner: str = "owner"
    example_repositories: int = 3
    example_owners: int = 3


def find_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    rules: tuple[SecretPattern, ...] = SECRET_PATTERNS,
) -> DataFrame:
    """Find and classify candidate secrets, using each rule's leftmost non-overlapping matches.

    Returns one row per input row with ``doc_id``, ``doc_key`` and ``spans``. Spans are sorted by
    start, then by rule. Each has ``kind``, ``start`` and ``end`` (in code points), ``base``,
    ``secret_sha256``, ``n_repositories``, ``n_owners`` and a ``verdict``: `EXAMPLE` if it meets the
    ``ownership`` thresholds, `PLACEHOLDER` if it does not look generated, otherwise `LIVE`.

    Identical texts count once, under one repository and owner, because copying a leak does not make
    it harmless. Null or empty texts have no spans. All null owners count as one, as do an owner's
    null repositories. Duplicate rows get the same spans and do not inflate the counts. Empty input
    returns no rows.
    """
    matches = F.concat(
        *[_extract_matches(text_or_empty(), rule, i) for i, rule in enumerate(rules)]
    )
    scanned = materialize(
        docs.select(
            "doc_id",
            document_key().alias("doc_key"),
            F.monotonically_increasing_id().alias("row_no"),
            F.xxhash64("text").alias("text_key"),
            F.xxhash64(ownership.owner).alias("owner"),
            F.xxhash64(ownership.repository).alias("repository"),
            matches.alias("matches"),
        )
    )
    match_window = Window.partitionBy("row_no", "shape_no").orderBy("match_no")
    candidates = scanned.select("*", F.inline("matches")).drop("matches")
    with_offsets = candidates.withColumn(
        "end", F.sum("advance").over(match_window).cast("int")
    )
    with_counts = skew_safe_left_join(
        with_offsets, _count_repos_and_owners(candidates), ["secret_sha256"], "row_no"
    )

    matched_docs = with_counts.groupBy("row_no", "doc_id", "doc_key").agg(
        _collect_spans(ownership).alias("spans")
    )
    unmatched_docs = scanned.filter(F.size("matches") == 0).select(
        "doc_id", "doc_key", F.array()
    )
    return matched_docs.drop("row_no").union(unmatched_docs)


def redact_secrets(
    docs: DataFrame, findings: DataFrame, replacement: str = "[SECRET]"
) -> DataFrame:
    """Redact the spans in ``text`` that `find_secrets` classified as `LIVE`, keeping every row."""
    live_spans = F.filter("spans", lambda span: span["verdict"] == LIVE).alias("spans")
    leaks = findings.select("doc_key", live_spans).filter(F.size("spans") > 0)
    joined = join_findings(docs, leaks.distinct())
    return unpack_documents(
        joined, {"text": redact_spans(F.col("doc.text"), F.col("spans"), replacement)}
    )


def _extract_matches(text: Column, rule: SecretPattern, rule_index: int) -> Column:
    """Extract a rule's matches. ``advance`` is the end offset relative to the prior match's end."""

    def build_match_struct(match: Column, match_index: Column, gap: Column) -> Column:
        secret = (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return named_struct(
            shape_no=rule_index,
            kind=rule.kind,
            base=rule.base,
            match_no=match_index,
            advance=F.length(gap) + F.length(match),
            length=F.length(match),
            secret_sha256=F.when(
                F.length(secret) >= rule.min_length, F.sha2(secret, 256)
            ),
            placeholder=secret.rlike(_PLACEHOLDER_PATTERN)
            | secret.rlike(_IDENTIFIER_PATTERN),
        )

    def annotate_matches(matches: Column) -> Column:
        return let(
            F.when(F.size(matches) > 0, F.split(text, rule.pattern)),
            lambda gaps: F.transform(
                matches, lambda match, i: build_match_struct(match, i, gaps[i])
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), annotate_matches)


def _count_repos_and_owners(candidates: DataFrame) -> DataFrame:
    """Count the distinct repositories and owners per secret using multi-stage aggregation.

    A text with several owners is attributed to the one with the most texts containing that secret.
    """
    owner_keys = ["secret_sha256", "owner"]
    secrets = candidates.filter(F.col("secret_sha256").isNotNull())
    owner_texts = secrets.groupBy(*owner_keys, "text_key").agg(
        F.max("repository").alias("repository")
    )
    text_counts = owner_texts.groupBy(*owner_keys).agg(F.count("*").alias("n_texts"))
    return (
        skew_safe_left_join(owner_texts, text_counts, owner_keys, "text_key")
        .groupBy("secret_sha256", "text_key")
        .agg(F.max(F.struct("n_texts", "owner", "repository")).alias("origin"))
        .select("secret_sha256", "origin.owner", "origin.repository")
        .distinct()
        .groupBy("secret_sha256", "owner")
        .count()
        .groupBy("secret_sha256")
        .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
    )


def _collect_spans(ownership: OwnershipConfig) -> Column:
    is_example = (F.col("n_repositories") >= ownership.example_repositories) & (
        F.col("n_owners") >= ownership.example_owners
    )
    verdict = (
        F.when(is_example, EXAMPLE)
        .when(F.col("placeholder"), PLACEHOLDER)
        .otherwise(LIVE)
    )
    start = (F.col("end") - F.col("length")).alias("start")
    detail_columns = [
        "secret_sha256",
        "n_repositories",
        "n_owners",
        verdict.alias("verdict"),
    ]
    span = F.struct("kind", start, "end", "base", *detail_columns).alias("span")
    has_secret = F.col("secret_sha256").isNotNull()
    return F.sort_array(
        F.collect_list(F.when(has_secret, F.struct(start, "shape_no", span)))
    )["span"]
