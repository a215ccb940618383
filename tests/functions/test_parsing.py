"""Tests for fee and date parsing. The malformed values are synthetic."""

from datetime import date

from cuadre.functions.parsing import parse_day_first, parse_pesos


def test_valid_fees_are_rounded(assert_maps):
    cases = {
        " 250 ": 250,
        "007": 7,
        "2.5": 3,
        "-0.5": -1,
        "1.4" + "9" * 60: 1,
        "999999999999.5": 10**12,
    }
    assert_maps(parse_pesos, "string", cases)


def test_invalid_fees_parse_to_null(assert_maps):
    malformed = [
        None,
        "",
        " ",
        "5.",
        ".5",
        "+5",
        "- 5",
        "1e3",
        "1,5",
        "1.2.3",
        "$5",
        "5\n",
        "\t5",
        "٣",
    ]
    assert_maps(parse_pesos, "string", dict.fromkeys([*malformed, "1234567890123"]))


def test_date_parsing_ignores_separators(assert_maps):
    date_strings = [
        "03/02/2025",
        "03-02-2025",
        "03022025",
        "03/022025",
        " 03.02.2025\n",
        "0x30ñ22025",
    ]
    cases = dict.fromkeys(date_strings, date(2025, 2, 3))
    boundary_cases = {
        "01011900": date(1900, 1, 1),
        "29022000": date(2000, 2, 29),
        "31129999": date.max,
    }
    assert_maps(parse_day_first, "string", cases | boundary_cases)


def test_invalid_dates_parse_to_null(assert_maps):
    out_of_range = [
        "29/02/1900",
        "31/04/2025",
        "00/01/2025",
        "01/13/2025",
        "31/12/1899",
    ]
    malformed = [
        None,
        "",
        "pronto",
        "2025",
        "2025-02-03",
        "3/2/2025",
        "03/02/25",
        "03/02/20255",
    ]
    assert_maps(parse_day_first, "string", dict.fromkeys(out_of_range + malformed))
