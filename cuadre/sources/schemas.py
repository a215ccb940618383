"""Input table schemas. Monetary amounts are in whole pesos unless noted otherwise."""

INPUT_SCHEMAS = {
    # Lookup codes and rate bands. porcentaje is a percentage; desde and hasta are inclusive bounds.
    "catalogo": """
        tabla string, codigo int, nombre string, porcentaje decimal(5,2),
        desde bigint, hasta bigint, monto bigint, vig_desde date, vig_hasta date
    """,
    # Customers, tenants, cardholders, students and employees' dependants.
    "persona": """
        numrun bigint, dvrun string, pnombre string, snombre string, appaterno string,
        apmaterno string, direccion string, codcomuna int, telefono bigint, celular bigint,
        mail string, estado string, credito int, saldo int, renta int, fecha_nacimiento date,
        fecha_inscripcion date, cod_prof_ofic int, cod_tipo_cliente int, carreraid int,
        numrut_t bigint
    """,
    # Employees across all businesses. comision is a fraction: 0.05 is 5%.
    "trabajador": """
        numrut bigint, dvrut string, id_profesional bigint, nombre string, appaterno string,
        apmaterno string, direccion string, fecnac date, fecing date, sueldo int,
        comision decimal(6,2), id_ciudad int, id_sucursal int, id_categoria int,
        id_escolaridad int, cod_afp int, cod_isapre int, cod_profesion int, cod_tpcontrato int,
        numrut_sup bigint
    """,
    # Employee marital status history. A null end date means the period is still open.
    "est_civil": "numrut_t bigint, id_estcivil int, fecini_estcivil date, fecter_estcivil date",
    # Client companies of the consultancy.
    "empresa": """
        cod_empresa bigint, rut_empresa bigint, dv_empresa string, nombre_empresa string,
        iva_declarado decimal(18,2), fecha_iniciacion_actividades date, cod_sector int,
        cod_comuna int
    """,
    # Retail products and library books. valorcompradolar is in dollars; ejemplares lists copy IDs.
    "producto": """
        codproducto bigint, descripcion string, codcategoria string, vunitario int,
        valorcompradolar decimal(8,2), totalstock int, procedencia string, codproducto_rel bigint,
        ejemplares array<int>
    """,
    # Rental properties, each with its latest lease.
    "propiedad": """
        nro_propiedad bigint, direccion_propiedad string, superficie decimal(5,2),
        nro_dormitorios int, nro_banos int, valor_arriendo int, valor_gasto_comun int,
        id_tipo_propiedad int, id_comuna int, numrut_emp bigint, numrun_cli bigint,
        fecini_arriendo date, fecter_arriendo date
    """,
    # Store cards, with credit limits and available credit for purchases and cash advances.
    "tarjeta": """
        nro_tarjeta bigint, numrun bigint, fecha_solic_tarjeta date, dia_pago_mensual int,
        cupo_compra bigint, cupo_super_avance bigint, cupo_disp_compra bigint,
        cupo_disp_sp_avance bigint
    """,
    # Card purchases and cash advances. monto_total_transaccion includes interest.
    "transaccion": """
        nro_tarjeta bigint, nro_transaccion bigint, fecha_transaccion date,
        monto_transaccion bigint, total_cuotas_transaccion int, monto_total_transaccion bigint,
        cod_tptran_tarjeta int, id_sucursal int
    """,
    # The monthly instalments of each transaction.
    "cuota": """
        nro_tarjeta bigint, nro_transaccion bigint, nro_cuota int, fecha_venc_cuota date,
        valor_cuota bigint
    """,
    # Instalment payments. A negative amount is a reversal.
    "pago": """
        nro_pago bigint, nro_tarjeta bigint, nro_transaccion bigint, nro_cuota int,
        fecha_pago date, monto_pagado bigint
    """,
    # Rate bands for the cash advance levy. Bounds are inclusive; the rate is an integer percentage.
    "tramo_aporte": "tramo_inf_av_sav bigint, tramo_sup_av_sav bigint, porc_aporte int",
    # Sales documents: invoices and concert tickets, distinguished by tipo.
    "comprobante": """
        folio bigint, tipo string, fecha date, f_vencimiento date, numrun_cli bigint,
        dvrun_cli string, numrut_t bigint, neto int, iva int, total int, codpago int,
        estado string, valor_comision int
    """,
    # Library loans. A loan can have multiple records, in different states.
    "prestamo": """
        prestamoid bigint, libroid bigint, ejemplarid int, empleadoid int, alumnoid bigint,
        fecha_inicio date, fecha_termino date, fecha_entrega date
    """,
    # Consulting engagements.
    "asesoria": """
        id_profesional bigint, cod_empresa bigint, honorario bigint, inicio_asesoria date,
        fin_asesoria date
    """,
    # Raw, manually entered engagement records, received in weekly batches (lote).
    "asesoria_carga": """
        linea bigint, lote int, recibido timestamp_ntz, id_profesional bigint, cod_empresa bigint,
        honorario string, inicio_asesoria string, fin_asesoria string
    """,
    # Wholesale invoice headers and line items, in floating-point currency units.
    "orders": "o_orderkey bigint, o_totalprice double",
    "lineitem": "l_orderkey bigint, l_extendedprice double, l_discount double, l_tax double",
}

# Natural key of an engagement. Uniqueness is not enforced in the input.
ENGAGEMENT_KEY = ("id_profesional", "cod_empresa", "inicio_asesoria")
# Natural keys of a card transaction and an instalment. Uniqueness is not enforced for these either.
TRANSACTION_KEY = ("nro_tarjeta", "nro_transaccion")
INSTALMENT_KEY = (*TRANSACTION_KEY, "nro_cuota")
