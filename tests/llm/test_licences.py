import random
import re
import textwrap
from collections import Counter
from itertools import groupby, pairwise
from operator import itemgetter

import pytest

from cuadre.llm.licence_templates import TEMPLATES
from cuadre.llm.licences import scan_licences
from tests.llm.support import EDGE_CASE_ROWS, collect_by_id, make_corpus, generate_text
from tests.support.plans import get_formatted_plan

MIT = max((text for licence, text in TEMPLATES if licence == "MIT"), key=len)


def get_template_text(licence):
    return next(text for name, text in TEMPLATES if name == licence)


def format_as_comment(text, prefix):
    return textwrap.fill(text, 72, initial_indent=prefix, subsequent_indent=prefix)


def count_bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return Counter(zip(words, words[1:]))


def has_required_bigrams(template_text, bigrams):
    return set(
        count_bigrams("".join(re.findall(r"\[\[(.*?)]]", template_text)))
    ) <= set(bigrams)


def brute_force_window_matches(text, min_dice):
    words = re.findall(r"[^\W_]+", text.lower())
    bigrams, best_by_pos = list(pairwise(words)), {}
    for licence, template_text in TEMPLATES:
        template_counts = count_bigrams(template_text)
        size = template_counts.total()
        overlaps = [
            (template_counts & Counter(bigrams[start : start + size])).total()
            for start in range(len(bigrams) - size + 1)
        ]
        runs = [
            (0, 0),
            *(next(run) for _, run in groupby(enumerate(overlaps), itemgetter(1))),
        ]
        for (_, prev_overlap), (start, overlap), (_, next_overlap) in zip(
            runs, runs[1:], [*runs[2:], (0, 0)]
        ):
            if (
                prev_overlap < overlap > next_overlap
                and overlap / size >= min_dice
                and has_required_bigrams(template_text, bigrams)
            ):
                window = (-overlap / size, licence, start, size)
                for pos in range(start, start + size):
                    best_by_pos[pos] = min(window, best_by_pos.get(pos, window))
    return [
        window[:2]
        for window, num_positions in Counter(best_by_pos.values()).items()
        if 2 * num_positions > window[3]
    ]


def brute_force_template_match(text, min_dice):
    separators = (r"\n\s*\n", r"\n", r"[.!?]\s|\n")
    passages = [
        count_bigrams(p)
        for p in {text, *(p for sep in separators for p in re.split(sep, text))}
    ]
    templates = [
        (licence, template_text, count_bigrams(template_text))
        for licence, template_text in TEMPLATES
    ]
    best_matches = [
        min(
            (-2 * (p & t).total() / (p.total() + t.total()), licence)
            for licence, template_text, t in templates
            if has_required_bigrams(template_text, p)
        )
        for p in passages
    ]
    matches = [
        match for match in best_matches if -match[0] >= min_dice
    ] + brute_force_window_matches(text, min_dice)
    neg_dice, licence = min(matches, default=(0.0, None))
    return licence, -neg_dice, sorted({licence for _, licence in matches})


@pytest.mark.parametrize("min_dice", [0.8, 0.5])
def test_pruning_preserves_all_matches(spark, min_dice):
    rng, rows = random.Random(5), []
    for n, (_, template_text) in enumerate(
        [*TEMPLATES[:12] * 3, *rng.sample(TEMPLATES, 40)]
    ):
        words = [word for word in template_text.split() if rng.random() > 0.06]
        rows.append(
            (
                n,
                f"{generate_text(n % 30, n)}\n{' '.join(words)} {generate_text(rng.randrange(5), n)}",
            )
        )
    actual = collect_by_id(scan_licences(make_corpus(spark, rows), min_dice=min_dice))
    for doc_id, text in rows:
        assert actual[doc_id][1:] == brute_force_template_match(text, min_dice)


def test_detects_licences_at_file_paragraph_line_and_sentence_level(spark):
    multi_paragraph_text = MIT.replace("THE SOFTWARE IS", "\n\nTHE SOFTWARE IS")
    comment_block = textwrap.fill(
        MIT, 60, initial_indent=" * ", subsequent_indent=" * "
    )
    texts = [
        # The copyright holder is fictional.
        f"Copyright (c) 2020 A. Nobody\n\n{multi_paragraph_text}",
        f"{generate_text(500, 1)}\n\n{comment_block}\n\n{generate_text(500, 2)}",
        f"{generate_text(30_000, 3)}\nReleased under the GNU General Public License, version 3.",
        f"{generate_text(50, 4)} LICENSED UNDER CC BY-NC 4.0. {generate_text(50, 5)} All rights reserved.",
        "The fishing license was released under the door.",
    ]
    licences_df = scan_licences(make_corpus(spark, list(enumerate(texts))))
    assert [row.licences for row in sorted(licences_df.collect())] == [
        ["MIT"],
        ["MIT"],
        ["GPL-3.0"],
        ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"],
        [],
    ]
    assert "Python" not in get_formatted_plan(licences_df)


def test_detects_licences_spanning_paragraphs_or_comment_lines_in_long_texts(spark):
    bsd_2, bsd_3 = (
        re.sub(
            r"\s(\d\.|THIS SOFTWARE IS)",
            r"\n\n\1",
            get_template_text(f"BSD-{n}-Clause"),
        )
        for n in (2, 3)
    )
    edited_bsd_3 = bsd_3.replace("COPYRIGHT HOLDERS AND CONTRIBUTORS", "AUTHOR")
    cases = [
        (bsd_2, ["BSD-2-Clause"]),
        (bsd_3, ["BSD-3-Clause"]),
        (f"{bsd_3}\n\n{bsd_2}\n\n{bsd_3}", ["BSD-2-Clause", "BSD-3-Clause"]),
        (
            f"All rights reserved {edited_bsd_3}",
            ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"],
        ),
        (
            format_as_comment(
                f"{generate_text(20, 1)} {get_template_text('GPL-2.0')} {generate_text(40, 2)}",
                "# ",
            ),
            ["GPL-2.0"],
        ),
        (
            format_as_comment(
                f"{generate_text(20, 3)} {get_template_text('GPL-3.0')} {generate_text(40, 4)}",
                " * ",
            ),
            ["GPL-3.0"],
        ),
    ]
    padded_cases = [
        (
            f"{generate_text(words_before, 5)}\n{text}\n{generate_text(words_after, 6)}",
            licences,
        )
        for text, licences in cases
        for words_before, words_after in ((150, 150), (0, 200), (200, 0))
    ]
    actual = collect_by_id(
        scan_licences(
            make_corpus(spark, [(n, text) for n, (text, _) in enumerate(padded_cases)])
        )
    )
    for n, (text, licences) in enumerate(padded_cases):
        assert actual[n].licences == licences
        assert actual[n][1:] == brute_force_template_match(text, 0.8)


def test_distinguishes_headers_and_legal_codes_of_related_licences(spark):
    gpl_header = get_template_text("GPL-3.0")
    cc_by_template = """By exercising the Licensed Rights (defined below), You accept and agree
    to be bound by the terms and conditions of this Creative Commons
    Attribution{} 4.0 International Public License ("Public License")."""
    cc0_text = """1. Copyright and Related Rights. A Work made available under CC0 may be
    protected by copyright and related or neighboring rights ("Copyright and
    Related Rights")."""
    lgpl_text = """This version of the GNU Lesser General Public License incorporates
    the terms and conditions of version 3 of the GNU General Public
    License, supplemented by the additional permissions listed below."""
    cases = [
        ("AGPL-3.0", format_as_comment(gpl_header.replace("GNU", "GNU Affero"), "# ")),
        ("LGPL-3.0", format_as_comment(gpl_header.replace("GNU", "GNU Lesser"), "# ")),
        ("LGPL-3.0", lgpl_text),
        ("CC0-1.0", cc0_text),
        ("CC-BY-4.0", cc_by_template.format("")),
        ("CC-BY-NC-4.0", cc_by_template.format("-NonCommercial")),
        ("CC-BY-NC-SA-4.0", cc_by_template.format("-NonCommercial-ShareAlike")),
        ("CC-BY-ND-4.0", cc_by_template.format("-NoDerivatives")),
        ("CC-BY-SA-4.0", cc_by_template.format("-ShareAlike")),
    ]
    rows = [
        (n, f"{generate_text(60, 1)} {text} {generate_text(60, 2)}")
        for n, (_, text) in enumerate(cases)
    ]
    actual = sorted(scan_licences(make_corpus(spark, rows)).collect())
    assert [row[1:] for row in actual] == [
        (licence, 1.0, [licence]) for licence, _ in cases
    ]


def test_notice_matches_only_the_named_licence(spark):
    # The proprietary agreement is fictional.
    cases = {
        "Distributed under the terms of the\nAcme Proprietary Agreement": [],
        "This project is licensed under the\nMIT License": ["MIT"],
        "This work is licensed under CC BY-NC-ND 4.0": ["CC-BY-NC-ND-4.0"],
        "SPDX-License-Identifier: Zlib": [],
    }
    actual = sorted(scan_licences(make_corpus(spark, list(enumerate(cases)))).collect())
    assert [row.licences for row in actual] == list(cases.values())


def test_licence_ties_resolve_alphabetically(spark):
    templates = [("B", "do as you please"), ("A", "Do as you please!"), ("C", "word")]
    (actual,) = scan_licences(
        make_corpus(spark, [(1, "do as you please")]), templates
    ).collect()
    assert actual == (1, "A", 1.0, ["A"])


def test_edge_case_rows_and_empty_tables_have_no_licence(spark):
    actual = scan_licences(make_corpus(spark, EDGE_CASE_ROWS)).collect()
    assert [row[1:] for row in actual] == [(None, 0.0, [])] * len(dict(EDGE_CASE_ROWS))
    assert scan_licences(make_corpus(spark, [])).collect() == []
