"""PII detection using regex rules and bootstrapped context patterns.

Well-formed email addresses, IP addresses, card numbers and phone numbers are the seeds. Seeds and
other identifier-like strings are instances, and the words around their mentions are patterns.
Confidence propagates over this bipartite graph: a pattern is scored by the fraction of its
instances that are trusted, and an instance by its best pattern. For example, if ``call me on``
precedes many valid phone numbers, it also identifies a local number that no rule matches.

Uses only built-in Spark expressions. Positions are zero-based code point offsets with exclusive
ends. Null text is treated as empty, long text is not truncated, and duplicate rows and values count
once as evidence. Columns other than ``doc_id`` and ``text`` are ignored, and empty input returns
no rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.llm.corpus import (
    document_key,
    select_key_and_text,
    materialize,
    sanitize_text,
)
from botsieve.operators.keyed import salted_join
from botsieve.storage.folders import checkpoint

# Seed regexes. Possessive quantifiers and lookbehinds keep matching linear in time and constant
# in stack depth without changing the matches.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PII_KINDS = tuple(PII_PATTERNS)
MIN_CONFIDENCE = 0.7
MAX_ROUNDS = 5

# Added to each pattern's instance count so that a few chance matches cannot give high confidence.
_CONFIDENCE_SMOOTHING = 2
_AT = r"@|[\[(]at[\])]"
# Matches digit groups, or an alphanumeric sequence containing a digit or an at sign.
_IDENTIFIER = (
    r"(?<![A-Za-z0-9])(?:\(?[0-9]++(?:(?:\) ?| \(|[ ./-])[0-9]++)++"
    rf"|(?=[A-Za-z._:/+-]{{0,64}}+(?:[0-9]|{_AT}))"
    rf"[A-Za-z0-9]++(?:(?:::|[._:/+-]|{_AT})[A-Za-z0-9]++)*+)"
)
_IDENTIFIER_LENGTHS = (6, 254)
_CONTEXT_WORD = r"\p{L}+[^\p{L}\p{N}]{0,4}"
_CONTEXT_CHARACTERS = 64


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = MIN_CONFIDENCE,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Return one row per PII span: document ``key``, ``kind``, ``start``, ``end``, ``confidence``.

    ``is_base`` flags spans matched by a seed regex; these may overlap if their kinds differ.
    Bootstrapped spans never overlap another span. ``byte_start`` and ``byte_end`` are UTF-8
    offsets. ``seeds`` optionally supplies additional known identifiers by ``value``, of any ``kind``.
    """
    mentions = materialize(_find_mentions(docs))
    base = mentions.filter("is_base")
    candidates = mentions.filter("not is_base").drop("kind")
    all_seeds = base.select("value", "kind")
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select("value", "kind").dropna())
    edges = mentions.select("value", F.explode("patterns").alias("pattern")).distinct()
    trusted = _bootstrap(checkpoint(edges), all_seeds, min_confidence, max_rounds)
    discovered = salted_join(
        candidates, trusted, ["value"], spread_by="key", how="inner"
    )
    spans = base.withColumn("confidence", F.lit(1.0)).unionByName(discovered)
    return spans.drop("value", "patterns")


def personal_spans(docs: DataFrame, **options) -> DataFrame:
    """Return each input row's ``doc_id`` and ``spans`` array, sorted by start and then kind."""
    keys = docs.select(document_key(docs).alias("key"))
    doc_spans = _group_spans_by_document(find_personal_data(docs, **options))
    return keys.join(doc_spans, "key", "left").select(
        "key.doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def redact(docs: DataFrame, **options) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are fully redacted. Texts without PII, including nulls, are unchanged, and
    those without a digit or an at sign skip the shuffle.
    """
    span_window = Window.partitionBy("key").orderBy(*_span_order())
    max_prev_end = F.max("byte_end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = find_personal_data(docs, **options).withColumn(
        "reached", F.zeroifnull(max_prev_end)
    )
    doc_spans = _group_spans_by_document(
        spans.filter(F.col("byte_end") > F.col("reached"))
    )

    candidate_docs = docs.filter(_may_contain_identifier(docs["text"]))
    joined = candidate_docs.select(
        document_key(candidate_docs).alias("key"), F.struct("*").alias("row")
    ).join(doc_spans, "key", "left")
    # Seeking to a byte offset is constant time, whereas a code point offset requires a scan.
    with_bytes = joined.withColumn("bytes", sanitize_text("row.text").cast("binary"))

    def slice_bytes(start: Column, end: Column) -> Column:
        return F.substring("bytes", start + 1, end - start).cast("string")

    def redact_segment(span: Column) -> Column:
        placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.concat(slice_bytes(span["reached"], span["byte_start"]), placeholder)

    suffix = slice_bytes(
        F.try_element_at("spans", F.lit(-1))["byte_end"], F.length("bytes")
    )
    text = F.concat(F.array_join(F.transform("spans", redact_segment), ""), suffix)
    row = F.col("row").withField("text", F.coalesce(text, "row.text"))
    redacted_docs = with_bytes.select(F.inline(F.array(row)))
    return docs.filter(~_may_contain_identifier(docs["text"])).union(redacted_docs)


def _may_contain_identifier(text: Column) -> Column:
    has_digit_or_at = text.rlike("[0-9@]") | text.contains("[at") | text.contains("(at")
    return F.coalesce(has_digit_or_at, F.lit(False))


def _span_order() -> list[Column]:
    return [
        F.col("start"),
        F.array_position(F.lit(list(PII_KINDS)), F.col("kind")).alias("kind_no"),
    ]


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect sorted ``spans`` per ``key``, materialized so that Spark can split a skewed join."""
    fields = [name for name in spans.columns if name not in ("key", "start")]
    sorted_spans = F.sort_array(F.collect_list(F.struct(*_span_order(), *fields)))
    return materialize(spans.groupBy("key").agg(sorted_spans.alias("spans")))


def _find_mentions(docs: DataFrame) -> DataFrame:
    """Return valid seed regex matches and the candidate identifiers that do not overlap them."""
    is_base = F.col("kind").isNotNull()
    value = F.col("value")
    is_valid = F.when(is_base, _is_valid()).otherwise(
        F.length(value).between(*_IDENTIFIER_LENGTHS)
    )
    forward_window = Window.partitionBy("key").orderBy("start")
    backward_window = Window.partitionBy("key").orderBy(F.desc("start"))
    overlaps_prev = F.max(F.when(is_base, F.col("end"))).over(forward_window) > F.col(
        "start"
    )
    overlaps_next = F.min(F.when(is_base, F.col("start"))).over(
        backward_window
    ) < F.col("end")
    return (
        _find_matches(docs.filter(_may_contain_identifier(docs["text"])))
        .filter(is_valid)
        .withColumns({"is_base": is_base, "overlaps": overlaps_prev | overlaps_next})
        .filter(is_base | ~F.coalesce("overlaps", F.lit(False)))
        .withColumn(
            "patterns", _context_patterns(F.col("before"), value, F.col("after"))
        )
        .drop("overlaps", "before", "after")
    )


def _find_matches(docs: DataFrame) -> DataFrame:
    """Return every regex match with its offsets and its ``before`` and ``after`` context.

    Splitting on a regex yields the gaps between matches, so a running sum of lengths gives the
    offsets. Generic identifiers have a null ``kind``.
    """
    text = F.col("text")

    def extract_matches(kind: str | None, regex: str) -> Column:
        values = F.regexp_extract_all(text, F.lit(regex), 0).alias("value")
        matches = F.when(
            text.rlike(regex), F.arrays_zip(F.split(text, regex).alias("gap"), values)
        )
        return F.struct(
            F.lit(kind).cast("string").alias("kind"), matches.alias("pieces")
        )

    match_cols = [
        extract_matches(kind, regex)
        for kind, regex in {**PII_PATTERNS, None: _IDENTIFIER}.items()
    ]
    gap = F.col("piece.gap")
    value = F.col("piece.value")
    segments = (
        select_key_and_text(docs)
        .select("key", F.inline_outer(F.array(*match_cols)))
        .select("key", "kind", F.posexplode("pieces").alias("place", "piece"))
        .select(
            "key",
            "kind",
            "place",
            value,
            (F.length(gap) + F.length(value)).alias("characters"),
            (F.octet_length(gap) + F.octet_length(value)).alias("bytes"),
            F.right(gap, F.lit(_CONTEXT_CHARACTERS)).alias("before"),
            F.left(gap, F.lit(_CONTEXT_CHARACTERS)).alias("gap_start"),
        )
        .distinct()
        .repartition("key")
    )
    match_window = Window.partitionBy("key", "kind").orderBy("place")
    end, byte_end = (
        F.sum(size).over(match_window).cast("int") for size in ("characters", "bytes")
    )
    return segments.select(
        "key",
        "kind",
        "value",
        (end - F.length("value")).alias("start"),
        end.alias("end"),
        (byte_end - F.octet_length("value")).alias("byte_start"),
        byte_end.alias("byte_end"),
        "before",
        F.lead("gap_start").over(match_window).alias("after"),
    ).filter(F.col("value").isNotNull())


def _is_valid() -> Column:
    """Check whether a match passes the validation rule for its PII kind."""
    kind = F.col("kind")
    digits = F.regexp_replace("value", "[^0-9]", "")
    octets = F.split("value", r"\.")
    return (
        F.when(
            kind == "ip", F.forall(octets, lambda octet: octet.try_cast("int") <= 255)
        )
        .when(kind == "card", F.length(digits).between(12, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    """Validate the Luhn checksum.

    Digits are paired from the right; the first of each pair is doubled and its digits are summed.
    """

    def add_pair(acc: Column, pair: Column) -> Column:
        doubled = F.translate(F.left(pair, F.lit(1)), "0123456789", "0246813579")
        return acc + doubled.cast("int") + F.right(pair, F.lit(1)).cast("int")

    pairs = F.regexp_extract_all(F.lpad(digits, 20, "0"), F.lit(".."), 0)
    return F.aggregate(pairs, F.lit(0), add_pair) % 10 == 0


def _context_patterns(before: Column, value: Column, after: Column) -> Column:
    """Combine the value's shape with the previous word, previous two, and one word on each side."""
    before, after = (
        F.regexp_replace(F.lower(side), r"\s+", " ") for side in (before, after)
    )
    shape = (
        F.when(value.rlike(_AT), "<address>")
        .when(value.rlike("[A-Za-z]"), "<code>")
        .otherwise("<number>")
    )

    def extract(context: Column, pattern: str) -> Column:
        return F.regexp_substr(context, F.lit(pattern))

    prev_word = extract(before, rf"(?<!\p{{L}}){_CONTEXT_WORD}$")
    patterns = F.array(
        F.concat(prev_word, shape),
        F.concat(
            extract(
                before, rf"(?<!\p{{L}})\p{{L}}++[^\p{{L}}\p{{N}}]+{_CONTEXT_WORD}$"
            ),
            shape,
        ),
        F.concat(prev_word, shape, extract(after, r"^[^\p{L}\p{N}]{0,4}\p{L}+")),
    )
    return F.array_compact(patterns)


def _bootstrap(
    edges: DataFrame, seeds: DataFrame, min_confidence: float, max_rounds: int
) -> DataFrame:
    """Expand the seeds into trusted instances, each with ``value``, ``kind`` and ``confidence``.

    Both patterns and values can be hot keys, so both joins are salted.
    """
    trusted = checkpoint(
        _best_kind(seeds.withColumn("confidence", F.lit(1.0)), "value")
    )
    n_trusted = trusted.count()
    for _ in range(max_rounds):
        n_instances = F.sum("instances").over(Window.partitionBy("pattern"))
        patterns = (
            salted_join(edges, trusted, ["value"], spread_by="pattern")
            .groupBy("pattern", "kind")
            .agg(F.sum("confidence").alias("support"), F.count("*").alias("instances"))
            .withColumn(
                "confidence",
                F.round(F.col("support") / (n_instances + _CONFIDENCE_SMOOTHING), 9),
            )
            .filter(F.col("confidence") >= min_confidence)
        )
        reliable_patterns = checkpoint(_best_kind(patterns, "pattern"))
        if not reliable_patterns.count():
            break
        matched = salted_join(
            edges, reliable_patterns, ["pattern"], spread_by="value", how="inner"
        )
        trusted = checkpoint(
            _best_kind(trusted.unionByName(matched.drop("pattern")), "value")
        )
        prev_n_trusted = n_trusted
        n_trusted = trusted.count()
        if n_trusted == prev_n_trusted:
            break
    return trusted


def _best_kind(scored: DataFrame, group_col: str) -> DataFrame:
    """Select the ``kind`` with the highest ``confidence`` per group, breaking ties alphabetically."""
    best = F.min_by("kind", F.struct(-F.col("confidence"), "kind")).alias("kind")
    return scored.groupBy(group_col).agg(best, F.max("confidence").alias("confidence"))
