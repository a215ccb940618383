"""Models are judged on rows they have not learned from, and must cope with poor input."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from cuadre.models.fee_forecast import sector_fee_forecast
from cuadre.models.late_returns import (
    late_return_risk,
    score_loans,
    build_student_history,
    train_risk_model,
)
from cuadre.models.rent import rent_estimate
from cuadre.models.segments import (
    assign_segments,
    build_customer_features,
    customer_segments,
)
from cuadre.operators.rows import create_local_df
from cuadre.sources.inputs import Inputs
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import bag, connect_duckdb, collect_tuples
from tests.support.tables import write_tables

NEW_YEAR = date(2025, 1, 1)


def test_rent_estimates_beat_the_mean_rent(spark, sample_data):
    [(mean_rent,)] = (
        connect_duckdb(sample_data)
        .sql("SELECT avg(valor_arriendo) FROM propiedad")
        .fetchall()
    )
    rents = rent_estimate(spark, sample_data).toPandas()
    error = (rents.estimated_rent - rents.asking_rent).abs().mean()
    assert error < 0.4 * (mean_rent - rents.asking_rent).abs().mean()


def test_asking_rents_do_not_sway_their_estimates(spark, tmp_path):
    def estimates(name, properties):
        data_dir = write_tables(tmp_path / name, propiedad=properties)
        return dict(rent_estimate(spark, data_dir).drop("asking_rent").collect())

    given = generate_edge_case_tables(seed=1)["propiedad"]
    changed = [
        row if row["fecini_arriendo"] else {**row, "valor_arriendo": 77}
        for row in given
    ]
    first = estimates("given", given)
    assert set(first) == {
        row["nro_propiedad"] for row in given if not row["fecini_arriendo"]
    }
    assert all(0 < estimate < np.inf for estimate in first.values())
    assert estimates("changed", changed) == pytest.approx(first)


@pytest.mark.parametrize(
    "start, estimate", [(None, None), (NEW_YEAR, pytest.approx(500))]
)
def test_rents_from_one_example_or_none(spark, tmp_path, start, estimate):
    flat = {"superficie": Decimal(40), "valor_arriendo": 500, "id_tipo_propiedad": 1}
    flats = [
        {**flat, "nro_propiedad": 1, "fecini_arriendo": start},
        {**flat, "nro_propiedad": 2},
    ]
    result = rent_estimate(spark, write_tables(tmp_path, propiedad=flats))
    assert collect_tuples(result.where("nro_propiedad = 2")) == [(2, 500, estimate)]


def test_late_loans_outscore_punctual_ones(spark, sample_data):
    outcomes = connect_duckdb(sample_data).sql("""
        SELECT prestamoid, max(fecha_entrega > fecha_termino) AS late
        FROM prestamo GROUP BY 1 HAVING late IS NOT NULL
    """)
    scored = late_return_risk(spark, sample_data).toPandas().merge(outcomes.df())
    late = scored.late.sum()
    punctual = (~scored.late).sum()
    wins = scored.late_probability.rank()[scored.late].sum() - late * (late + 1) / 2
    assert wins / (late * punctual) > 0.66


def test_this_years_returns_do_not_sway_the_scores(spark, tmp_path):
    tables = generate_edge_case_tables(seed=1)

    def scores(name, loans):
        data_dir = write_tables(
            tmp_path / name, prestamo=loans, persona=tables["persona"]
        )
        return dict(late_return_risk(spark, data_dir).collect())

    def this_year(day):
        return day is not None and day >= NEW_YEAR

    given = tables["prestamo"]
    hidden = [
        {**r, "fecha_entrega": None} if this_year(r["fecha_entrega"]) else r
        for r in given
    ]
    first = scores("given", given)
    assert set(first) == {
        row["prestamoid"] for row in given if this_year(row["fecha_inicio"])
    }
    assert all(0 <= score <= 1 for score in first.values())
    assert scores("hidden", hidden) == pytest.approx(first)


def test_without_history_a_loan_is_as_likely_late_as_not(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, prestamo=[{"prestamoid": 1, "fecha_inicio": NEW_YEAR}]
    )
    assert collect_tuples(late_return_risk(spark, data_dir)) == [
        (1, pytest.approx(0.5))
    ]


def test_segments_explain_most_of_the_spread_and_can_be_reused(
    spark, sample_data, warehouse
):
    segments = customer_segments(spark, sample_data, output_dir=warehouse.root)
    points = connect_duckdb(sample_data).sql("""
        SELECT numrun, ln(renta), ln(credito), least(greatest(saldo / credito, 0), 1)
        FROM persona WHERE renta > 0 AND credito > 0 AND saldo IS NOT NULL
    """)
    points = points.df().set_index("numrun")
    scaled = (points - points.mean()) / points.std()
    labels = segments.toPandas().set_index("numrun").segment
    within = scaled - scaled.groupby(labels).transform("mean")
    assert sorted(labels.index) == sorted(points.index)
    assert set(labels) == {0, 1, 2, 3, 4}
    assert np.square(within.values).sum() < 0.38 * np.square(scaled.values).sum()

    model = warehouse.table("segment_model").read()
    again = assign_segments(
        build_customer_features(Inputs(spark, sample_data).people), model
    )
    assert bag(again) == bag(segments)


@pytest.mark.parametrize("customers", [0, 1, 30])
def test_equal_customers_share_a_segment(spark, tmp_path, customers):
    people = [
        {"numrun": n, "renta": 7, "credito": 3, "saldo": 3 + n}
        for n in range(customers)
    ]
    data_dir = write_tables(
        tmp_path, persona=[*people, {"numrun": -1, "renta": 7, "credito": 0}]
    )
    assert sorted(collect_tuples(customer_segments(spark, data_dir))) == [
        (n, 0) for n in range(customers)
    ]


@pytest.mark.parametrize(
    "tables, tolerance", [("sample_data", 0.15), ("large_data", 0.05)]
)
def test_forecasts_come_close_to_the_real_fees(spark, request, tables, tolerance):
    data_dir = request.getfixturevalue(tables)
    real = connect_duckdb(data_dir).sql("""
        SELECT (cod_sector, date_trunc('month', inicio_asesoria)::DATE), sum(honorario)
        FROM asesoria JOIN empresa USING (cod_empresa)
        WHERE inicio_asesoria BETWEEN '2025-01-01' AND '2025-06-30' GROUP BY 1
    """)
    real = dict(real.fetchall())
    forecasts = sector_fee_forecast(spark, data_dir).collect()
    errors = [
        abs(fees - real.get((sector, month), 0)) for sector, month, fees in forecasts
    ]
    assert {row[:2] for row in forecasts} >= set(real)
    assert sum(errors) < tolerance * sum(real.values())


def test_a_forecast_from_one_month_repeats_it_and_ignores_the_future(spark, tmp_path):
    fees = [
        (1, date(2024, 12, 31), 100),
        (1, NEW_YEAR, 9_999),
        (2, date(2024, 12, 1), -5),
    ]
    data_dir = write_tables(
        tmp_path,
        empresa=[{"cod_empresa": n, "cod_sector": n} for n in (1, 2, 3)],
        asesoria=[
            dict(zip(("cod_empresa", "inicio_asesoria", "honorario"), row))
            for row in fees
        ],
    )
    forecasts = sector_fee_forecast(spark, data_dir, months=1)
    assert sorted(collect_tuples(forecasts)) == [
        (1, NEW_YEAR, pytest.approx(100)),
        (2, NEW_YEAR, 0),
    ]


def test_a_stray_old_date_does_not_sink_a_forecast_but_a_lapse_does(spark, tmp_path):
    starts = {
        1: [date(1924, 1, 1), *[date(2024, month, 1) for month in range(1, 13)]],
        2: [date(2023, month, 1) for month in range(1, 13)],
    }
    engagements = [
        {"cod_empresa": company, "inicio_asesoria": day, "honorario": 100}
        for company, days in starts.items()
        for day in days
    ]
    companies = [{"cod_empresa": n, "cod_sector": n} for n in starts]
    data_dir = write_tables(tmp_path, empresa=companies, asesoria=engagements)
    forecasts = sector_fee_forecast(spark, data_dir, months=1)
    assert sorted(collect_tuples(forecasts)) == [
        (1, NEW_YEAR, pytest.approx(100)),
        (2, NEW_YEAR, 0),
    ]


@pytest.mark.parametrize("job", [customer_segments, late_return_risk])
def test_a_fit_that_has_not_converged_is_an_error(spark, sample_data, monkeypatch, job):
    for module in (job.__module__, "cuadre.models.convergence"):
        monkeypatch.setattr(f"{module}.SAFETY_LIMIT", 3)
    with pytest.raises(RuntimeError, match="did not converge"):
        job(spark, sample_data)


def test_the_risk_model_fits_billions_of_long_loans_by_their_length(spark):
    late_percent = {100: 40, 200: 10}
    counts = [
        (
            None,
            float(np.log1p(days)),
            label,
            (percent if label else 100 - percent) * 10**9,
        )
        for days, percent in late_percent.items()
        for label in (0, 1)
    ]
    outcomes = create_local_df(
        spark, counts, "alumnoid long, log_days double, label int, weight long"
    )
    people = create_local_df(spark, [], "numrun bigint, carreraid int")
    history = build_student_history(outcomes)
    model = train_risk_model(outcomes, people, history)

    loans = create_local_df(
        spark,
        [(days, None, NEW_YEAR, NEW_YEAR + timedelta(days)) for days in late_percent],
        "prestamoid bigint, alumnoid bigint, fecha_inicio date, fecha_termino date",
    )
    scores = dict(score_loans(loans, people, history, model).collect())
    assert scores == pytest.approx({100: 0.4, 200: 0.1}, abs=0.01)
