from datetime import date

from cuadre.functions.dates import Period, is_open_after, whole_years

TODAY = date(2025, 7, 15)


def test_period_handles_year_boundaries():
    assert Period.month(2024, 12) == Period(date(2024, 12, 1), date(2025, 1, 1))
    assert Period.months_back(date(2025, 1, 31), 13) == Period.month(2023, 12)


def test_period_contains_first_and_last_day(assert_maps):
    cases = {
        date(2024, 1, 31): False,
        date(2024, 2, 1): True,
        date(2024, 2, 29): True,
        date(2024, 3, 1): False,
        None: None,
    }
    assert_maps(Period.month(2024, 2).contains, "date", cases)


def test_whole_years_increments_on_anniversary(assert_maps):
    cases = {
        date(2015, 7, 15): 10,
        date(2015, 7, 16): 9,
        date(2026, 7, 14): 0,
        date(2026, 7, 15): -1,
        None: None,
    }
    assert_maps(lambda start_date: whole_years(start_date, TODAY), "date", cases)


def test_leap_day_anniversary_is_last_day_of_february(assert_maps):
    assert_maps(
        lambda birth_date: whole_years(birth_date, date(2025, 2, 28)),
        "date",
        {date(2024, 2, 29): 1},
    )


def test_period_ending_today_is_not_open(assert_maps):
    cases = {TODAY: False, date(2025, 7, 16): True, None: True}
    assert_maps(lambda end_date: is_open_after(end_date, TODAY), "date", cases)
