"""Load card transactions, instalments and payments in foreign key dependency order."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from cuadre.functions.columns import fill_null
from cuadre.functions.money import total
from cuadre.loading.constrained import LoadedTable, load_table
from cuadre.operators.constraints import (
    REASON,
    Check,
    Constraint,
    ForeignKey,
    InCodeList,
    KeyNotExists,
    Unique,
    find_conflicting_keys,
)
from cuadre.operators.rows import union_all
from cuadre.rules import CASH_ADVANCE, PURCHASE, SUPER_ADVANCE
from cuadre.sources.inputs import Inputs
from cuadre.sources.schemas import INSTALMENT_KEY, TRANSACTION_KEY
from cuadre.sources.warehouse import Warehouse


def _build_dedup_constraints(df: DataFrame, key: Sequence[str]) -> list[Constraint]:
    """Build constraints that keep one row per key, or none if a conflict makes them unreliable."""
    return [
        KeyNotExists("key_conflict", find_conflicting_keys(df, key)),
        Unique("copy", key, prefer=[]),
    ]


def _summarise_load_outcomes(table: LoadedTable) -> DataFrame:
    return (
        table.rows.unionByName(table.refused, allowMissingColumns=True)
        .groupBy(
            lit(table.name).alias("table_name"),
            fill_null(REASON, "loaded").alias("outcome"),
        )
        .agg(count("*").alias("row_count"), total(table.control_column).alias("amount"))
    )


def load_card_ledger(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the ledger tables, enforcing primary and foreign keys; return totals by outcome."""
    inputs = Inputs(spark, data_dir)
    load = partial(load_table, Warehouse(spark, output_dir).schema("card_ledger"))

    transaction_constraints = [
        *_build_dedup_constraints(inputs.transactions, TRANSACTION_KEY),
        ForeignKey("no_parent", "nro_tarjeta", inputs.cards.select("nro_tarjeta")),
        Check(
            "bad_code",
            col("cod_tptran_tarjeta").isin(PURCHASE, CASH_ADVANCE, SUPER_ADVANCE),
        ),
        InCodeList("bad_code", inputs.codes.lookup("sucursal", "id_sucursal")),
    ]
    transactions = load(
        "transaccion",
        inputs.transactions,
        transaction_constraints,
        "monto_total_transaccion",
    )
    instalment_constraints = [
        *_build_dedup_constraints(inputs.instalments, INSTALMENT_KEY),
        ForeignKey(
            "no_parent", TRANSACTION_KEY, transactions.rows.select(*TRANSACTION_KEY)
        ),
    ]
    instalments = load(
        "cuota", inputs.instalments, instalment_constraints, "valor_cuota"
    )
    payment_constraints = [
        *_build_dedup_constraints(inputs.payments, ["nro_pago"]),
        ForeignKey(
            "no_parent", INSTALMENT_KEY, instalments.rows.select(*INSTALMENT_KEY)
        ),
    ]
    payments = load("pago", inputs.payments, payment_constraints, "monto_pagado")
    return union_all(
        map(_summarise_load_outcomes, [transactions, instalments, payments])
    )
