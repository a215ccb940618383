"""Redact personal data, and terms that could re-identify it, using only DataFrame functions.

Redacting an address is not enough if a unique surname appears next to it. Following Sánchez
and Batet (2016), an entity carries ``-log2 p(entity)`` bits of information, of which a term
discloses ``log2 p(entity | term) / p(entity)``. A term that discloses too large a fraction is
generalised to a safe prefix, or removed if there is none. This applies to every document, including
those that do not mention the entity.

Probabilities are estimated over the whole corpus. A term *co-occurs* with an entity if it is within
a few words of it, which keeps the cost linear even for a list of a million contacts. Duplicate
passages count once, so a frequently copied page does not inflate the disclosure risk of its terms.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    isnull,
    left,
    lit,
    log2,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    reverse,
    sha2,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from cuadre.llm.expressions import let, valid_utf8_text
from cuadre.llm.personal_data import (
    DETECTORS,
    WORD_CHARACTER,
    Detector,
    locate_matches,
    drop_nested_spans,
    rewrite,
    span,
)
from cuadre.operators.skew import KeySet, join_dimension
from cuadre.sources.staging import stage

TERM = "term"
REMOVED = "[REMOVED]"
WILDCARD = "*"
# Maximum number of risky terms to broadcast. Each row is a hash and a short replacement.
MAX_BROADCAST_TERMS = 1_000_000

_WORD = f"{WORD_CHARACTER}+"


@dataclass(frozen=True)
class Policy:
    """The entity detectors and disclosure thresholds used for sanitisation."""

    detectors: Sequence[Detector] = DETECTORS
    # Redact terms that disclose at least this fraction of an entity's information.
    max_disclosure: float = 0.9
    # Minimum distinct passages in which a term and an entity co-occur. One may be a coincidence.
    min_passages: int = 2
    # Context window: a passage is a mention plus up to this many words on each side, stopping at
    # the adjacent mention of the same kind.
    reach: int = 8
    # Candidate prefix lengths. A term is generalised to the longest safe prefix.
    prefix_lengths: Sequence[int] = (4, 2)

    def __post_init__(self) -> None:
        if not self.detectors or not 0 < self.max_disclosure <= 1:
            raise ValueError(
                "a policy needs a detector, and a max_disclosure above 0 and up to 1"
            )
        if min(self.min_passages, self.reach, *self.prefix_lengths) < 1:
            raise ValueError(
                "min_passages, reach and prefix_lengths must be at least 1"
            )


def compute_disclosures(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Compute how much information each term discloses about each entity.

    Returns ``(kind, entity, term, passages, entity_bits, revealed_bits)`` for pairs that co-occur
    in at least ``policy.min_passages`` distinct passages. Terms are lower-cased words, and their
    prefixes followed by ``*``.
    """
    texts = docs.select(valid_utf8_text())
    contexts = concat(
        *[_mention_contexts(detector, policy.reach) for detector in policy.detectors]
    )
    indexed = texts.withColumn("row", monotonically_increasing_id())
    passages = stage(indexed.select("row", inline(contexts))).withColumn(
        "wording", xxhash64("words")
    )

    def count_occurrences(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy("kind", "entity", *keys).agg(
            count_distinct("wording").alias("passages"),
            count_distinct("row").alias("rows"),
        )

    def estimate_prob(doc_count: Column | int) -> Column:
        other_doc_count = greatest(doc_count - col("rows"), lit(0))
        return col("passages") / (col("passages") + other_doc_count)

    priors = count_occurrences(passages).select(
        "kind", "entity", estimate_prob(docs.count()).alias("prior")
    )
    terms = passages.withColumn("term", explode(_with_prefixes(col("words"), policy)))
    pairs = stage(
        count_occurrences(terms, "term").filter(col("passages") >= policy.min_passages)
    )
    keyed = pairs.withColumn("key", xxhash64("term"))
    with_freqs = join_dimension(
        keyed, _document_frequencies(texts, keyed, policy), "key", "left"
    )
    return join_dimension(
        with_freqs, priors, ["kind", "entity"], sample_from=pairs
    ).select(
        "kind",
        "entity",
        "term",
        "passages",
        (-log2("prior")).alias("entity_bits"),
        (log2(estimate_prob(col("documents"))) - log2("prior")).alias("revealed_bits"),
    )


def find_risky_terms(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return ``(term, disclosure, replacement)`` for words that reach the disclosure threshold.

    An entity mentioned in every document carries no information, so no term can disclose it.
    """
    disclosure = try_divide("revealed_bits", "entity_bits")
    risky_terms = stage(
        compute_disclosures(docs, policy)
        .filter(disclosure >= policy.max_disclosure)
        .groupBy("term")
        .agg(F.max(disclosure).alias("disclosure"))
    )
    term, option = col("term"), col("option")
    options = array_compact(array(*_prefixes(term, policy), lit(REMOVED)))
    candidates = risky_terms.filter(~term.endswith(WILDCARD)).select(
        "*", posexplode(options).alias("loss", "option")
    )
    return (
        join_dimension(
            candidates, risky_terms.select(term.alias("option")), "option", "left_anti"
        )
        .groupBy("term", "disclosure")
        .agg(min_by(option, "loss").alias("replacement"))
    )


def sanitise(
    docs: DataFrame, policy: Policy = Policy(), *, terms: DataFrame | None = None
) -> DataFrame:
    """Redact entities and risky terms, returning ``(doc_id, spans, sanitised)`` per input row.

    ``spans`` contains ``(kind, start, end, replacement)`` structs: each detector's matches in
    order, followed by the risky words outside them, with kind ``term``. Spans of different kinds
    may overlap, in which case the outermost are applied. ``terms`` defaults to the result of
    ``find_risky_terms`` on ``docs``; pass it to use the terms of a larger corpus.

    Rows with duplicate or null ids are preserved. Null text is treated as empty and has no spans.
    Texts are never truncated, and empty input returns no rows.
    """
    text = col("text")
    texts = docs.select("doc_id", valid_utf8_text()).withColumn(
        "digest", unhex(sha2(text, 256))
    )
    hits = stage(
        _find_term_hits(
            texts, find_risky_terms(docs, policy) if terms is None else terms
        )
    )
    term_spans = F.filter("outermost", lambda x: x["kind"] == TERM)
    return (
        _join_term_hits(texts, hits)
        .withColumn("named", concat(*map(_entity_spans, policy.detectors)))
        .withColumn("outermost", drop_nested_spans(concat("named", _term_spans())))
        .select(
            "doc_id",
            concat("named", term_spans).alias("spans"),
            rewrite(text, col("outermost")).alias("sanitised"),
        )
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def _prefixes(term: Column, policy: Policy) -> list[Column]:
    """Return a term's wildcard prefixes, longest first; null where the term is too short."""
    return [
        when(F.length(term) > length, concat(left(term, lit(length)), lit(WILDCARD)))
        for length in sorted(policy.prefix_lengths, reverse=True)
    ]


def _with_prefixes(words: Column, policy: Policy) -> Column:
    """Return the distinct lower-cased words and their wildcard prefixes."""
    lowercased = transform(array_distinct(words), lambda word: lower(word))
    variants = transform(lowercased, lambda term: array(term, *_prefixes(term, policy)))
    return array_except(flatten(variants), array(lit(None).cast("string")))


def _mention_contexts(detector: Detector, context_words: int) -> Column:
    def build_passage(match: Column) -> Column:
        before = F.slice(reverse(_words(match["before"])), 1, context_words)
        after = F.slice(_words(match["after"]), 1, context_words)
        return struct(
            lit(detector.kind).alias("kind"),
            detector.normal_form(match["value"]).alias("entity"),
            concat(before, _words(match["value"]), after).alias("words"),
        )

    return detector.mentions(col("text"), build_passage)


def _document_frequencies(
    texts: DataFrame, target_keys: DataFrame, policy: Policy
) -> DataFrame:
    """Return ``(key, documents)``: the document frequency of each term hash in ``target_keys``."""
    keys = KeySet(target_keys.select("key").distinct())
    terms = texts.select(
        explode(_with_prefixes(_words(col("text")), policy)).alias("term")
    )
    terms = terms.select(xxhash64("term").alias("key"))

    def count_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy("key").agg(count("*").alias("documents"))

    if keys.is_broadcast:
        return stage(count_by_key(keys.mark(terms, "wanted").filter("wanted")))
    return stage(
        count_by_key(terms).join(
            target_keys.select("key").distinct(), "key", "left_semi"
        )
    )


def _find_term_hits(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return ``(digest, hits)``: word positions and replacements, deduplicated by text digest."""
    replacements = stage(terms.select(xxhash64("term").alias("key"), "replacement"))
    words = texts.select("digest", posexplode(_words(col("text"))).alias("nth", "word"))
    keyed = words.select("digest", "nth", xxhash64(lower("word")).alias("key"))
    if replacements.count() <= MAX_BROADCAST_TERMS:
        hits = keyed.join(broadcast(replacements), "key")
    else:
        hits = join_dimension(keyed, replacements, "key")
    return hits.groupBy("digest").agg(
        collect_set(struct("nth", "replacement")).alias("hits")
    )


def _join_term_hits(texts: DataFrame, hits: DataFrame) -> DataFrame:
    """Left join hits to texts, shuffling only matched texts if the join keys can be broadcast."""
    hit_keys = KeySet(hits.select("digest"))
    if not hit_keys.is_broadcast:
        return join_dimension(texts, hits, "digest", "left")
    marked = hit_keys.mark(texts, "affected")
    joined = join_dimension(
        marked.filter("affected"), hits, "digest", sample_from=texts
    )
    return joined.unionByName(
        marked.filter(isnull("affected")), allowMissingColumns=True
    )


def _entity_spans(detector: Detector) -> Column:
    label = lit(f"[{detector.kind.upper()}]")
    return detector.mentions(
        col("text"), lambda match: span(detector.kind, match, label)
    )


def _term_spans() -> Column:
    def build_spans(words: Column) -> Column:
        return transform(
            "hits", lambda hit: span(TERM, words[hit["nth"]], hit["replacement"])
        )

    spans = let(locate_matches(col("text"), _WORD), build_spans)
    return when(isnotnull("hits"), spans).otherwise(array())
