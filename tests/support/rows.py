"""Factories for minimal input rows. All names and numbers are synthetic."""

from datetime import date


def code(table, code_id, name="", **overrides):
    return {"tabla": table, "codigo": code_id, "nombre": name, **overrides}


def make_worker(worker_id, **overrides):
    defaults = {"dvrut": "K", "nombre": "ANA", "appaterno": "soto", "apmaterno": "DÍAZ"}
    return {"numrut": worker_id, "id_profesional": worker_id, **defaults, **overrides}


def make_company(company_id, **overrides):
    return {
        "cod_empresa": company_id,
        "rut_empresa": company_id,
        "nombre_empresa": "Firma",
        **overrides,
    }


def make_engagement(professional_id, company_id, fee, end, start=date(2024, 1, 1)):
    ids = {"id_profesional": professional_id, "cod_empresa": company_id}
    return {**ids, "honorario": fee, "inicio_asesoria": start, "fin_asesoria": end}
