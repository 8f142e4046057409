"""Detect and redact PII using bootstrapped contextual extraction.

Strict rules find the seeds: email addresses, IP addresses, card numbers and phone numbers. The
words around seeds and other identifier-like candidates become context patterns. Patterns and
distinct values form a corpus-wide bipartite graph that is scored iteratively (based on Agichtein
and Gravano, 2000): a pattern's confidence reflects the share of its values known to be of one PII
type, and a value takes the confidence of its best trusted pattern. For example, if "call me on" is
mostly followed by international numbers, it also identifies a local number, which is then detected
throughout the corpus.

Only built-in Spark functions are used. Texts are scanned once, and only matches are shuffled.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.frames import (
    broadcast_if_small,
    let,
    sanitize_text,
    materialize,
    select_texts,
)
from starloom.operators.joins import lookup

# Seed regex for each PII type. Possessive quantifiers and leading assertions do not change the
# matches; they ensure linear time and constant stack depth on long runs of letters or digits.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PII_TYPES = tuple(SEED_PATTERNS)

# Candidate identifiers: groups of digits, or a token containing a digit, @ or _.
_WORD = r"[\p{L}\p{N}_@]"
CANDIDATE_PATTERN = (
    rf"(?<!{_WORD})(?<!{_WORD}[.+/-])(?:\(?[0-9]++(?:[ ().-]{{1,2}}+[0-9]++)++{_WORD}*+"
    rf"|(?=[\p{{L}}.+/-]{{0,64}}+[\p{{N}}_@]){_WORD}++(?:[.+/-]{_WORD}++)*+)"
)
MIN_CANDIDATE_CHARS = 6
CONTEXT_CHARS = 48
# Smoothing pseudocount of unknown values per pattern, which lowers the confidence of rare patterns.
ASSUMED_MISSES = 2

_CANDIDATE = "candidate"


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (position % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda total, value: total + value) % 10 == 0


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (
        F.when(
            kind == "ip",
            F.forall(F.split(value, r"\."), lambda part: part.rlike(f"^{octet}$")),
        )
        .when(kind == "card", F.length(digits).between(13, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(kind == _CANDIDATE, F.length(value) >= MIN_CANDIDATE_CHARS)
        .otherwise(True)
    )


def _extract_matches(kind: str, pattern: str) -> Column:
    """Extract each match in ``text`` with its context and end offset relative to the previous one."""

    def build_match_structs(values: Column, gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, index: F.struct(
                F.lit(kind).alias("kind"),
                index.alias("index"),
                value.alias("value"),
                (F.length(gaps[index]) + F.length(value)).alias("advance"),
                F.right(gaps[index], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def add_context(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split("text", pattern))
        return let(gaps, lambda bound_gaps: build_match_structs(values, bound_gaps))

    return let(F.regexp_extract_all("text", F.lit(pattern), 0), add_context)


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return seeds and candidates that overlap no seed, with their offsets and context patterns."""
    patterns = {**SEED_PATTERNS, _CANDIDATE: CANDIDATE_PATTERN}
    matches = (
        texts.where(F.col("text").rlike(r"[\p{N}_@]"))
        .select(
            "doc_id",
            F.inline(F.concat(*(_extract_matches(*item) for item in patterns.items()))),
        )
        .repartition("doc_id")
        .distinct()
    )
    valid_spans = (
        matches.withColumn(
            "end",
            F.sum("advance").over(
                Window.partitionBy("doc_id", "kind").orderBy("index")
            ),
        )
        .withColumn("start", F.col("end") - F.length("value"))
        .where(_is_valid(F.col("kind"), F.col("value")))
        .withColumn("kind", F.nullif("kind", F.lit(_CANDIDATE)))
    )
    is_seed = F.col("kind").isNotNull()
    doc_window = Window.partitionBy("doc_id")
    max_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = (max_seed_end > F.col("start")) | (next_seed_start < F.col("end"))

    def extract_words(column: str, pattern: str) -> Column:
        context = F.trim(F.regexp_replace(F.lower(column), r"\s+", " "))
        return F.nullif(F.regexp_extract(context, pattern, 0), F.lit(""))

    last_word = extract_words("before", r"\p{L}++\P{L}*+$")
    # Ordered from most to least specific.
    contexts = F.array(
        F.concat(
            extract_words("before", r"\p{L}++\P{L}++\p{L}++\P{L}*+$"), F.lit(" _")
        ),
        F.concat(last_word, F.lit(" _ "), extract_words("after", r"^\P{L}*+\p{L}++")),
        F.concat(last_word, F.lit(" _")),
    )
    return (
        valid_spans.withColumn("overlaps", F.coalesce(overlaps, F.lit(False)))
        .where(is_seed | ~F.col("overlaps"))
        .select(
            "doc_id",
            "kind",
            "start",
            "end",
            # The graph only compares values for equality, so store them as hashes.
            F.xxhash64("value").alias("value"),
            F.array_compact(contexts).alias("patterns"),
        )
    )


def _build_value_pattern_edges(mentions: DataFrame, min_support: int) -> DataFrame:
    """Return (value, pattern, degree) edges for patterns with more than ``min_support`` values.

    Each mention uses only its most specific qualifying pattern. Otherwise the evidence for "call
    me on" would also make "on" alone trusted, flagging every date after "shipped on".
    """

    def filter_by_degree(edges: DataFrame) -> DataFrame:
        degrees = edges.groupBy("pattern").agg(
            F.count_distinct("value").alias("degree")
        )
        return lookup(
            edges, degrees.where(F.col("degree") > min_support), "pattern", "inner"
        )

    ranked_patterns = F.posexplode("patterns").alias("rank", "pattern")
    candidate_edges = mentions.select("value", "patterns", ranked_patterns)
    best_edges = filter_by_degree(candidate_edges).groupBy("value", "patterns")
    best_edges = (
        best_edges.agg(F.min_by("pattern", "rank").alias("pattern"))
        .drop("patterns")
        .distinct()
    )
    return filter_by_degree(materialize(best_edges))


def _bootstrap(
    mentions: DataFrame, iterations: int, min_confidence: float, min_support: int
) -> DataFrame:
    """Return (value, kind, confidence) for non-seed values discovered through trusted patterns."""
    edges = materialize(_build_value_pattern_edges(mentions, min_support))
    seeds = mentions.where("kind IS NOT NULL").select("value", "kind").distinct()
    seeds = seeds.withColumn("confidence", F.lit(1.0))
    discovered, count = seeds.limit(0), 0
    for _ in range(iterations):
        confidence = F.sum("confidence") / (F.col("degree") + ASSUMED_MISSES)
        trusted_patterns = (
            edges.join(seeds.union(discovered), "value")
            .groupBy("pattern", "degree", "kind")
            .agg(
                F.round(confidence, 6).alias("confidence"),
                F.count("*").alias("support"),
            )
            .where(
                (F.col("confidence") >= min_confidence)
                & (F.col("support") >= min_support)
            )
        )
        discovered = materialize(
            edges.join(trusted_patterns, "pattern")
            .groupBy("value")
            .agg(F.max(F.struct("confidence", "kind")).alias("best"))
            .join(seeds, "value", "left_anti")
            .select("value", "best.kind", "best.confidence")
        )
        count, previous_count = discovered.count(), count
        if count == previous_count:
            break
    return discovered


def find_personal_data(
    documents: DataFrame,
    iterations: int = 4,
    min_confidence: float = 0.6,
    min_support: int = 4,
) -> DataFrame:
    """Return one row per PII span: doc_id, kind, start, end, is_seed and confidence.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Seeds are the leftmost
    matches of ``SEED_PATTERNS`` that pass validation: IP octets are at most 255, card numbers have
    13 to 19 digits and a valid Luhn checksum, and phone numbers have 9 to 15 digits. Seeds of
    different types may overlap; discovered spans never overlap another span.

    A pattern is trusted once at least ``min_support`` distinct values of one type give it a score
    of at least ``min_confidence``. Ties between types go to the last in sort order. Scoring stops
    when no new values are found, or after ``iterations`` rounds to limit semantic drift. Null and
    empty texts produce no spans, and duplicate rows count once.
    """
    mentions = materialize(_extract_mentions(select_texts(documents)))
    discovered = _bootstrap(mentions, iterations, min_confidence, min_support)
    span_columns = ("doc_id", "kind", "start", "end")
    seeds = mentions.where("kind IS NOT NULL")
    discovered_spans = (
        mentions.where("kind IS NULL").drop("kind").join(discovered, "value")
    )
    return seeds.selectExpr(*span_columns, "true AS is_seed", "1D AS confidence").union(
        discovered_spans.selectExpr(*span_columns, "false", "confidence")
    )


def redact(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span in ``text`` with a placeholder such as [EMAIL], preserving other columns.

    Overlapping spans are merged and take the first span's type. Texts without spans, including
    nulls, are unchanged. In redacted texts, invalid UTF-8 bytes become replacement characters, as
    they do during span detection.
    """
    span_window = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "kind")
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    redaction = F.when(
        F.col("start") >= F.col("kept_from"), F.struct("kept_from", "start", "kind")
    )
    edits = materialize(
        spans.select("doc_id", "kind", "start", "end")
        .withColumn("kept_from", F.coalesce(max_previous_end, F.lit(0)))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(redaction)).alias("cuts"),
            F.max("end").alias("rest"),
        )
    )
    num_redactions = edits.agg(F.sum(F.size("cuts"))).first()[0] or 0
    text = documents["text"]

    # UTF-32 uses four bytes per code point, so slicing does not scan from the start of the text.
    def apply_redactions(utf32_text: Column) -> Column:
        def render_segment(edit: Column) -> Column:
            start = 4 * edit["kept_from"]
            end = 4 * edit["start"]
            prefix = F.substring(utf32_text, start + 1, end - start)
            # The decoder strips one byte-order mark, so prepend one to preserve any in the text.
            prefix = F.decode(F.concat(F.lit(BOM_UTF32_BE), prefix), "UTF-32")
            return F.concat(prefix, F.lit("["), F.upper(edit["kind"]), F.lit("]"))

        return F.array_join(F.transform(edits["cuts"], render_segment), "")

    sanitized = sanitize_text(text)
    redacted = F.concat(
        let(F.encode(sanitized, "UTF-32"), apply_redactions),
        F.substr(sanitized, edits["rest"] + 1),
    )
    return (
        documents.where(documents["doc_id"].isNotNull())
        .join(
            broadcast_if_small(edits, num_redactions),
            documents["doc_id"] == edits["doc_id"],
            "left",
        )
        .withColumn("text", F.when(edits["cuts"].isNull(), text).otherwise(redacted))
        .drop(*(edits[name] for name in edits.columns))
    )
