"""Personal data (PII) detection by bootstrapped contextual extraction, using only DataFrame functions.

Strict formats match the seeds: email addresses, IP addresses, card numbers and international phone numbers. Their
context words, such as "reach me at", become patterns. Patterns and the candidate identifiers they match form a
bipartite graph, which is scored iteratively as in DIPRE and Snowball: a pattern is scored from the candidates it
matches, and a candidate takes the score of its best pattern. Trusted patterns can then detect identifiers in formats
that no rule covers.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    forall,
    inline,
    isnull,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from aislewise.llm.corpus import DOC_ID, ROW_KEY, TEXT, with_row_key
from aislewise.operators.skew import LookupTable
from aislewise.workspace import materialize

DISCOVERED_KIND = "identifier"

_MIN_IDENTIFIER_CHARS = 6
_CONTEXT_CHARS = 80
_NOT_LETTERS = r"\P{L}+"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(position: Column) -> Column:
        weighted = substring(digits, -position, lit(1)).cast("int") * (2 - position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    positions = sequence(lit(1), length(digits))
    return (
        aggregate(positions, lit(0), lambda acc, position: acc + weight_digit(position))
        % 10
        == 0
    )


@dataclass(frozen=True)
class _IdentifierFormat:
    """A regex, a validator for its matches, and a cheap prefilter regex (`hint`) that rules out most texts."""

    pattern: str
    is_valid: Callable[[Column], Column]
    hint: str


# The regexes use possessive quantifiers and only match from the start of a run. On long runs of letters or digits this
# keeps matching linear and avoids stack overflows, without changing what matches.
_SEED_FORMATS = {
    "email": _IdentifierFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        "@",
    ),
    "ip": _IdentifierFormat(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: forall(
            split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
        ),
        "[0-9]",
    ),
    "card": _IdentifierFormat(
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: when(
            length(_extract_digits(value)).between(16, 19),
            _passes_luhn(_extract_digits(value)),
        ),
        "[0-9]",
    ),
    "phone": _IdentifierFormat(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
        r"\+",
    ),
}
# Candidate identifiers: seven or more digits in groups, or a token containing a digit, "@" or "_".
_IDENTIFIER_LIKE = _IdentifierFormat(
    r"(?<![\p{L}0-9_])(?<![\p{L}0-9_][.@%+/#-])"
    r"(?:[+(]?[0-9](?:[ ().-]{0,2}+[0-9]){6,}+|(?:\p{L}++[.%+/#-]?+)*+[0-9_@])(?:[.@%+/#-]?+[\p{L}0-9_])*+",
    lambda value: length(value) >= _MIN_IDENTIFIER_CHARS,
    "[0-9_@]",
)
SEED_KINDS = tuple(_SEED_FORMATS)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a pattern, and stopping criteria for bootstrapping.

    A pattern must match at least `min_support` distinct known identifiers. Its confidence is the mean trust score of
    all the distinct candidates it matches, smoothed by adding one untrusted candidate. At least a `min_specificity`
    fraction of its occurrences in the corpus must be adjacent to a candidate, which excludes stop words such as "the".

    Scoring repeats until no new identifier is found and no trust score changes by more than `tolerance`. Scores never
    decrease and stay below 1, so convergence is guaranteed. Set `iterations` to stop earlier; 0 finds only the seeds.
    """

    iterations: int | None = None
    min_support: int = 3
    min_confidence: float = 0.5
    min_specificity: float = 0.25
    tolerance: float = 1e-6


def find_personal_data(
    documents: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return one row per document with `doc_id` and `spans` (`start`, `end`, `kind`, `confidence`), sorted by start.

    Offsets are zero-based, end-exclusive and measured in code points. Seeds have one of the `SEED_KINDS` and
    confidence 1; each kind is matched independently, leftmost first, and matches that fail validation are dropped.
    Discovered spans have the kind `identifier` and never overlap a seed. A discovered identifier is marked wherever
    it occurs in the corpus.

    Null or empty texts have no spans, and long texts are not truncated. Duplicate rows and null ids each produce an
    output row, but duplicates do not add to a pattern's support. Extra columns are ignored, and empty input returns
    an empty result.
    """
    texts = with_row_key(documents).drop("row")
    mentions = materialize(_extract_mentions(texts))
    candidates = mentions.filter(col("kind") == DISCOVERED_KIND)
    identifier_lookup = _discover_identifiers(
        candidates, _build_pattern_graph(candidates, texts, config), config
    )
    discovered = identifier_lookup.attach_to(candidates.filter("NOT on_seed"), "inner")
    seeds = mentions.filter(col("kind") != DISCOVERED_KIND).withColumn(
        "trust", lit(1.0)
    )
    span = struct("start", "end", "kind", col("trust").alias("confidence"))
    spans = (
        seeds.unionByName(discovered)
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_list(span)).alias("spans"))
    )
    return (
        LookupTable(spans, ROW_KEY)
        .attach_to(texts.drop(TEXT))
        .selectExpr(DOC_ID, "ifnull(spans, array()) AS spans")
    )


def _match_format(kind: str, identifier_format: _IdentifierFormat) -> Column:
    """Return a format's matches in order, each with the length of the preceding gap and its surrounding context."""
    context_chars = lit(_CONTEXT_CHARS if kind == DISCOVERED_KIND else 0)

    def build_match_structs(gaps: Column) -> Column:
        return transform(
            regexp_extract_all(TEXT, lit(identifier_format.pattern), 0),
            lambda value, index: struct(
                lit(kind).alias("kind"),
                index.alias("place"),
                value.alias("value"),
                identifier_format.is_valid(value).alias("valid"),
                length(gaps[index]).alias("gap"),
                right(gaps[index], context_chars).alias("before"),
                left(gaps[index + 1], context_chars).alias("after"),
            ),
        )

    # Bind the gaps to a lambda argument so that the text is split once rather than once per match.
    matches = transform(
        array(split(TEXT, identifier_format.pattern)), build_match_structs
    )[0]
    return when(col("signs").rlike(identifier_format.hint), matches).otherwise(array())


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return the valid matches of all formats, with `start` and `end` offsets and a flag for overlapping a seed."""
    formats = {**_SEED_FORMATS, DISCOVERED_KIND: _IDENTIFIER_LIKE}
    with_hints = texts.withColumn("signs", regexp_replace(TEXT, "[^0-9_@+]+", ""))
    matches = with_hints.select(
        *ROW_KEY,
        inline(concat(*[_match_format(kind, fmt) for kind, fmt in formats.items()]))
    )
    # Aggregate duplicate rows before the shuffle.
    matches = (
        matches.groupBy(matches.columns)
        .agg(F.count("*").alias("copies"))
        .repartition(*ROW_KEY)
    )
    kind_window = Window.partitionBy(*ROW_KEY, "kind").orderBy("place")
    mentions = matches.withColumn(
        "end", F.sum(col("gap") + length("value")).over(kind_window)
    ).filter("valid")
    mentions = mentions.withColumn("start", col("end") - length("value"))

    is_seed = col("kind") != DISCOVERED_KIND
    document_window = Window.partitionBy(*ROW_KEY)
    max_seed_end = F.max(when(is_seed, col("end"))).over(
        document_window.orderBy("start")
    )
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        document_window.orderBy(desc("start"))
    )
    overlaps_seed = coalesce(
        (max_seed_end > col("start")) | (next_seed_start < col("end")), lit(False)
    )
    return mentions.withColumn("on_seed", overlaps_seed).drop("place", "gap", "valid")


def _split_words(column: str) -> Column:
    return array_remove(split(lower(column), _NOT_LETTERS), "")


def _build_pattern_graph(
    candidates: DataFrame, texts: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the edges (`side`, `phrase`, `value`) of patterns with enough specificity and distinct candidates.

    A pattern is the one or two words on one side of a candidate, lowercased and stripped of punctuation.
    """
    contexts = candidates.select(
        "value",
        "copies",
        reverse(_split_words("before")).alias("b"),
        _split_words("after").alias("a"),
    )
    pattern_matches = contexts.selectExpr(
        "value",
        "copies",
        "stack(4, 'before', get(b, 0), 'before', concat(get(b, 1), ' ', get(b, 0)),"
        " 'after', get(a, 0), 'after', concat(get(a, 0), ' ', get(a, 1))) AS (side, phrase)",
    ).filter("phrase IS NOT NULL")
    edges = materialize(
        pattern_matches.groupBy("side", "phrase", "value").agg(
            F.sum("copies").alias("fills")
        )
    )
    patterns = edges.groupBy("side", "phrase").agg(
        F.count("*").alias("fillers"), F.sum("fills").alias("fills")
    )
    patterns = patterns.filter(col("fillers") >= config.min_support)
    pattern_counts = patterns.join(
        _count_phrase_occurrences(texts, patterns.select("phrase").distinct()), "phrase"
    )
    specific_patterns = pattern_counts.filter(
        col("fills") >= config.min_specificity * col("occurrences")
    )
    return (
        LookupTable(specific_patterns.select("side", "phrase"), ["side", "phrase"])
        .attach_to(edges, "left_semi")
        .drop("fills")
    )


def _count_phrase_occurrences(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count the occurrences of each given unigram or bigram across the corpus."""
    phrase_lookup = LookupTable(phrases, ["phrase"])
    words = texts.select(_split_words(TEXT).alias("words"))
    word_pairs = words.selectExpr(
        "inline(arrays_zip(words, slice(words, 2, array_size(words)))) AS (word, next)"
    )
    ngrams = word_pairs.selectExpr(
        "explode(array(word, concat(word, ' ', next))) AS phrase"
    )
    if phrase_lookup.is_small:
        return (
            phrase_lookup.attach_to(ngrams, "left_semi")
            .groupBy("phrase")
            .agg(F.count("*").alias("occurrences"))
        )
    return (
        ngrams.groupBy("phrase")
        .agg(F.count("*").alias("occurrences"))
        .join(phrase_lookup.table, "phrase", "left_semi")
    )


def _discover_identifiers(
    candidates: DataFrame, graph: DataFrame, config: BootstrapConfig
) -> LookupTable:
    """Return each `value` matched by a trusted pattern, with its highest pattern confidence as `trust`."""
    seeds = (
        candidates.filter("on_seed")
        .select("value", lit(1.0).alias("seed_trust"))
        .distinct()
    )
    graph = materialize(
        LookupTable(
            seeds.join(graph.select("value").distinct(), "value"), ["value"]
        ).attach_to(graph)
    )
    identifiers = LookupTable(
        graph.selectExpr("value", "seed_trust AS trust").limit(0), ["value"]
    )
    for _ in islice(count(), config.iterations):
        trust = coalesce("seed_trust", "trust")
        score_aggs = [
            F.count(trust).alias("support"),
            (F.sum(trust) / (F.count("*") + 1)).alias("confidence"),
        ]
        patterns = (
            identifiers.attach_to(graph).groupBy("side", "phrase").agg(*score_aggs)
        )
        trusted_patterns = patterns.filter(
            (col("support") >= config.min_support)
            & (col("confidence") >= config.min_confidence)
        )
        trusted_edges = LookupTable(trusted_patterns, ["side", "phrase"]).attach_to(
            graph, "inner"
        )
        previous_scores = identifiers.table.withColumnRenamed("trust", "earlier_trust")
        identifiers = LookupTable(
            trusted_edges.groupBy("value").agg(F.max("confidence").alias("trust")),
            ["value"],
        )
        has_changed = isnull("earlier_trust") | (
            col("trust") - col("earlier_trust") > config.tolerance
        )
        if (
            identifiers.table.join(previous_scores, "value", "left")
            .filter(has_changed)
            .isEmpty()
        ):
            break
    return identifiers
