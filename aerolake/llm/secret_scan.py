"""Secret scanning based on corpus-wide owner frequency, using only DataFrame functions.

Regex patterns detect candidates, which are then classified by their number of distinct owners. A
value shared by many owners was copied from documentation, while a random-looking value with a
single owner is likely a live credential. Only hashes of the values are shuffled or stored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.frames import let, row_key, settle, with_annotations
from aerolake.operators.joins import join_lookup

# kind -> (regex, minimum value length). The only capture group is the value and ends the match.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
    "opaque": (r"(?<![\w+/-])([\w+/-]{24,}={0,2})", 24),
}
# These kinds are reported regardless of verdict. Opaque strings are reported only if live.
BASE_KINDS = ("assign", "access", "hex")

# Common placeholders used in place of a real secret.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|123456|(.)\1{5}"
)


@dataclass(frozen=True)
class OwnershipConfig:
    """Document ownership columns and the thresholds for classifying a value as an example."""

    owner: str = "source"
    # Without a repository column, each distinct text of an owner counts as a repository.
    repository: str | None = None
    example_owners: int = 3
    # A value in at least this many repositories is also an example if it has two or more owners.
    example_repositories: int = 10


def find_secrets(
    documents: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return one row per candidate secret, given ``doc_id``, ``text`` and the ownership columns.

    Output columns: ``doc_id``, ``kind``, the full match's ``start`` and ``end`` (code points, end
    exclusive), the value's ``secret_sha256``, its corpus-wide ``n_repositories`` and ``n_owners``,
    and a ``verdict``: ``example`` if widely copied, else ``live`` if it looks random, else
    ``inert``. Duplicate rows are reported once. See ``redact_secrets`` for other edge cases.
    """
    candidates = _classify_candidates(documents, ownership).select("key.doc_id", "*")
    return candidates.drop("key", "rank", "byte_start", "byte_end")


def redact_secrets(
    documents: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    mask: str = "[SECRET]",
) -> DataFrame:
    """Mask the secrets in ``text`` and list them in a ``secrets`` column.

    Secrets are all candidates in ``BASE_KINDS``, plus live opaque candidates not covered by another
    secret. Each is a struct of ``kind``, ``start``, ``end`` and ``verdict``, with offsets into the
    original text, sorted by start and then by ``SECRET_PATTERNS`` order. An assignment starts at
    its keyword, but only its value is masked. Overlapping values share one mask.

    Returns one row per input row, including duplicates and rows with a null id; empty input gives
    empty output. Null text stays null and has no secrets, and long texts are not truncated. A null
    owner or repository counts as one distinct value. In texts with secrets, invalid UTF-8 bytes
    become U+FFFD. Other columns pass through, except an existing ``secrets`` column.
    """
    is_base_kind = F.col("kind").isin(*BASE_KINDS)
    offset_window = Window.partitionBy("key").orderBy("byte_start", "rank")
    covered_end = F.max("byte_end").over(
        offset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct("byte_start", "rank", "start", "end", "kind", "verdict", "covered")
    secret_spans = (
        _classify_candidates(documents, ownership)
        .filter(is_base_kind | (F.col("verdict") == "live"))
        .withColumn("covered", F.coalesce(covered_end, F.lit(0)))
        .filter(is_base_kind | (F.col("byte_end") > F.col("covered")))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(span)).alias("spans"),
            F.max("byte_end").alias("last_end"),
        )
    )

    def project(spans: Column, *names: str) -> Column:
        return F.transform(
            spans, lambda x: F.struct(*[x[name].alias(name) for name in names])
        )

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        sorted_spans = F.sort_array(
            project(annotation["spans"], "start", "rank", "end", "kind", "verdict")
        )
        return {
            "text": F.when(annotation.isNull(), F.col("text")).otherwise(
                _mask_spans(annotation, mask)
            ),
            "secrets": F.coalesce(
                project(sorted_spans, "kind", "start", "end", "verdict"), F.array()
            ),
        }

    return with_annotations(
        documents, row_key("text"), secret_spans, build_output_columns
    )


def _mask_spans(annotation: Column, mask: str) -> Column:
    """Mask the spans in ``text``. Slices by byte, since indexing by code point requires a scan."""

    def rebuild_text(text_bytes: Column) -> Column:
        def concat_gap_and_mask(span: Column) -> Column:
            gap_size = span["byte_start"] - span["covered"]
            gap = F.substr(text_bytes, span["covered"] + 1, gap_size).cast("string")
            return F.when(gap_size >= 0, F.concat(gap, F.lit(mask)))

        masked = F.array_join(F.transform(annotation["spans"], concat_gap_and_mask), "")
        return F.concat(
            masked, F.substr(text_bytes, annotation["last_end"] + 1).cast("string")
        )

    return let(F.make_valid_utf8("text").cast("binary"), rebuild_text)


def _find_matches(kind: str) -> Column:
    """Return the matches for ``kind``, with code point and byte offsets from the previous match."""
    pattern, min_length = SECRET_PATTERNS[kind]

    def build_match_struct(pair: Column, index: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.lit(list(SECRET_PATTERNS).index(kind)).alias("rank"),
            F.lit(min_length).alias("least"),
            index.alias("serial"),
            F.length(pair["match"]).alias("match_length"),
            (F.length(pair["gap"]) + F.length(pair["match"])).alias("advance"),
            (F.octet_length(pair["gap"]) + F.octet_length(pair["match"])).alias(
                "byte_advance"
            ),
            F.regexp_extract(pair["match"], pattern, 1).alias("value"),
        )

    def zip_with_gaps(matches: Column) -> Column:
        parts = F.split(F.make_valid_utf8("text"), pattern)
        gaps = F.when(F.size(matches) > 0, F.slice(parts, 1, F.size(matches)))
        return F.zip_with(
            gaps, matches, lambda a, b: F.struct(a.alias("gap"), b.alias("match"))
        )

    pairs = let(F.regexp_extract_all("text", F.lit(pattern), 0), zip_with_gaps)
    return F.coalesce(F.transform(pairs, build_match_struct), F.array())


def _is_likely_live(value: Column) -> Column:
    """Check for letter/digit transitions, enough distinct characters and no placeholder text."""
    n_transitions = F.regexp_count(value, F.lit("[A-Za-z][0-9]|[0-9][A-Za-z]"))
    n_distinct_chars = F.size(F.array_distinct(F.split(value, "")))
    return (
        (n_transitions >= 3)
        & (n_distinct_chars >= 8)
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )


def _classify_candidates(documents: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    matches = documents.select(
        row_key("text").alias("key"),
        F.xxhash64(ownership.owner).alias("owner"),
        F.xxhash64(ownership.repository or "text").alias("repository"),
        F.concat(*map(_find_matches, SECRET_PATTERNS)).alias("matches"),
    ).select("key", "owner", "repository", F.inline_outer("matches"))
    value = F.col("value")
    value_features = {
        "secret_sha256": F.sha2(value, 256),
        "length": F.length(value),
        "looks_live": _is_likely_live(value),
    }
    # A non-outer generator would make Spark scan each text twice, first to check for any match.
    matches = settle(
        matches.filter(value.isNotNull()).withColumns(value_features).drop("value")
    )
    meets_min_length = F.col("length") >= F.col("least")

    ownership_counts = (
        matches.filter(meets_min_length)
        .groupBy("secret_sha256", "owner")
        .agg(F.count_distinct("repository").alias("repositories"))
        .groupBy("secret_sha256")
        .agg(
            F.sum("repositories").alias("n_repositories"),
            F.count("*").alias("n_owners"),
        )
    )
    cumulative_window = Window.partitionBy("key", "kind").orderBy("serial")
    end_offsets = {
        "end": F.sum("advance").over(cumulative_window).cast("int"),
        "byte_end": F.sum("byte_advance").over(cumulative_window).cast("int"),
    }
    with_offsets = (
        matches.drop("owner", "repository").distinct().withColumns(end_offsets)
    )
    n_owners = F.col("n_owners")
    is_example = (n_owners >= ownership.example_owners) | (
        (n_owners > 1) & (F.col("n_repositories") >= ownership.example_repositories)
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("inert")
    )
    return join_lookup(
        with_offsets.filter(meets_min_length),
        ownership_counts,
        "secret_sha256",
        "inner",
    ).select(
        "key",
        "rank",
        "kind",
        (F.col("end") - F.col("match_length")).alias("start"),
        "end",
        # Only the value is masked. It is ASCII, so its byte length equals its character length.
        (F.col("byte_end") - F.col("length")).alias("byte_start"),
        "byte_end",
        "secret_sha256",
        "n_repositories",
        "n_owners",
        verdict.alias("verdict"),
    )
