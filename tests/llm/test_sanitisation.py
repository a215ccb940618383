"""All names, addresses and numbers in this module are synthetic test data."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import regex

from cuadre.llm.personal_data import phrases
from cuadre.llm.queries import sanitised_documents
from cuadre.llm.sanitisation import (
    Policy,
    compute_disclosures,
    find_risky_terms,
    sanitise,
)
from cuadre.operators import skew
from cuadre.operators.rows import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_corpus,
    collect_ids,
    generate_text,
)
from tests.support.compare import collect_tuples
from tests.support.plans import get_formatted_plan, plans_written
from tests.support.session import NO_BROADCAST_CONF, configured

# Reference versions of the PII patterns, with unrestricted backtracking.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 13 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text):
    matches = [
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def extract_words(text):
    return regex.findall(r"[\p{L}\p{Nd}\p{M}]+", text)


def extract_terms(words):
    lowercased = {word.lower() for word in words}
    return lowercased | {
        word[:n] + "*" for word in lowercased for n in (4, 2) if len(word) > n
    }


def reference_disclosures(texts):
    """Compute the bits each term discloses about each email address, using in-memory sets."""
    contexts = defaultdict(set)
    doc_ids = defaultdict(set)
    for doc_id, text in enumerate(texts):
        segments = re.split(PATTERNS["email"], text)[::2]
        for n, match in enumerate(re.finditer(PATTERNS["email"], text)):
            words = (
                *extract_words(segments[n])[-8:],
                *extract_words(match[0]),
                *extract_words(segments[n + 1])[:8],
            )
            for term in (None, *extract_terms(words)):
                contexts[match[0].lower(), term].add(words)
                doc_ids[match[0].lower(), term].add(doc_id)
    doc_freq = Counter(
        term for text in texts for term in (None, *extract_terms(extract_words(text)))
    )
    probabilities = {
        key: len(term_contexts)
        / (len(term_contexts) + doc_freq[key[1]] - len(doc_ids[key]))
        for key, term_contexts in contexts.items()
    }
    return {
        (entity, term): math.log2(
            probabilities[entity, term] / probabilities[entity, None]
        )
        for entity, term in probabilities
        if term and len(contexts[entity, term]) >= 2
    }


@pytest.fixture
def no_terms(spark):
    return create_local_df(spark, [], "term string, replacement string")


def test_pii_spans_match_reference_patterns(spark, no_terms):
    fragments = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "0",
        "1.2",
        "255",
        "256",
        "0007",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4222222222222",
        "+56 9 8765 4321",
        "10.0.0.1",
        "🙂",
        "é\n",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(3000)]
    texts += ["1.2.3." + "0" * 30 + "4", "1.2.3." + "9" * 30]
    results = collect_by_id(
        sanitise(make_corpus(spark, list(enumerate(texts))), terms=no_terms)
    )
    for n, text in enumerate(texts):
        assert [span[:3] for span in results[n].spans] == reference_spans(text), text
        redacted_offsets = {
            i for _, start, end in reference_spans(text) for i in range(start, end)
        }
        remaining_text = "".join(
            char for i, char in enumerate(text) if i not in redacted_offsets
        )
        assert re.sub(r"\[[A-Z]+\]", "", results[n].sanitised) == remaining_text


def test_scans_long_runs_and_many_matches_without_truncation(spark, no_terms):
    texts = [
        "a" * 500_000 + " @",
        "1 " * 200_000,
        "a@b" + ".c" * 200_000,
        "+1" + "(" * 200_000,
        "\ufeffñ x@y.cl " * 20_000,
    ]
    results = collect_by_id(
        sanitise(make_corpus(spark, list(enumerate(texts))), terms=no_terms)
    )
    assert [len(results[n].spans) for n in range(5)] == [0, 0, 1, 0, 20_000]
    assert results[4].sanitised == "\ufeffñ [EMAIL] " * 20_000


COMMON_TEXT = "Write to us, or ask about the thorn and the mail at x dot cl."
CLEAN_TEXTS = [f"{COMMON_TEXT} {generate_text(20, seed)}" for seed in range(60)]
DISCLOSING_TEXTS = [
    "Write to Thornbury Zyx at qq7@x.cl",
    "Ask ZYX about the mail: QQ7@x.cl (Thornbury)",
    "Thornbury, or zyx, or qq7@x.cl",
    "Mail qq7@x.cl and ask Thornbury",
    "Ask 🙂 Thornbury about us",
]


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_risky_terms_are_generalised_or_redacted_even_without_entity_mention(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast_limit)
    monkeypatch.setattr("cuadre.llm.sanitisation.MAX_BROADCAST_TERMS", broadcast_limit)
    rows = [*enumerate([*DISCLOSING_TEXTS, *CLEAN_TEXTS]), *EDGE_CASE_ROWS]
    with plans_written() as write_plans:
        sanitised_df = sanitise(make_corpus(spark, rows))
    assert not re.search(
        "Python|Arrow|Pandas", "".join([*write_plans, get_formatted_plan(sanitised_df)])
    )
    results = sanitised_df.collect()
    assert collect_ids(results) == collect_ids(rows)
    redacted_rows = {row.doc_id: row for row in results if row.spans}
    assert {n: row.sanitised for n, row in redacted_rows.items()} == {
        0: "Write to thor* [REMOVED] at [EMAIL]",
        1: "Ask [REMOVED] about the mail: [EMAIL] (thor*)",
        2: "thor*, or [REMOVED], or [EMAIL]",
        3: "Mail [EMAIL] and ask thor*",
        4: "Ask 🙂 thor* about us",
    }
    assert [span[:3] for span in redacted_rows[0].spans] == [
        ("email", 26, 34),
        ("term", 9, 18),
        ("term", 19, 22),
    ]
    assert all(
        row.sanitised == (dict(rows)[row.doc_id] or "")
        for row in results
        if not row.spans
    )


def test_duplicate_passages_do_not_produce_risky_terms(spark):
    assert find_risky_terms(
        make_corpus(spark, list(enumerate(DISCLOSING_TEXTS[:1] * 30 + CLEAN_TEXTS)))
    ).isEmpty()


def test_disclosures_match_brute_force_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
    rng = random.Random(1)
    texts = [
        " ".join(
            f"{generate_text(12, rng.random())} U{rng.randint(1, 9)}@x.cl"
            for _ in range(n % 4)
        )
        for n in range(80)
    ]
    texts += texts[:7]
    with configured(spark, NO_BROADCAST_CONF):
        results = compute_disclosures(
            make_corpus(spark, list(enumerate(texts)))
        ).collect()
    expected = reference_disclosures(texts)
    assert len(expected) > 100
    assert {
        (row.entity, row.term): row.revealed_bits for row in results
    } == pytest.approx(expected)


def test_redacts_custom_phrases_and_terms_at_disclosure_threshold(spark):
    texts = [
        "the Blue Fever and azurol",
        "azurol or blue fever",
        "blue feverish fever",
        *CLEAN_TEXTS,
    ]
    policy = Policy(
        [phrases("illness", ["blue fever"])], max_disclosure=1, prefix_lengths=()
    )
    results = collect_by_id(
        sanitise(make_corpus(spark, list(enumerate(texts))), policy)
    )
    assert [results[n].sanitised for n in range(3)] == [
        "the [ILLNESS] and [REMOVED]",
        "[REMOVED] or [ILLNESS]",
        texts[2],
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(sanitise(make_corpus(spark, []))) == []


def test_redacts_pii_in_sample_corpus_with_few_false_positives(spark, sample_data):
    table = pq.read_table(f"{sample_data}/documents.parquet").to_pydict()
    results = collect_by_id(sanitised_documents(spark, sample_data))
    modified_counts = Counter()
    for doc_id, text in zip(table["doc_id"], table["text"]):
        spans, row = reference_spans(text), results[doc_id]
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        modified_counts[bool(spans)] += row.sanitised != text
    assert modified_counts[True] > 20 and modified_counts[False] <= len(results) / 100
