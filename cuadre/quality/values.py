"""Shuffle-free row-level checks for required values, business rules and column size limits."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    struct,
    translate,
    when,
)
from pyspark.sql.types import StringType

from cuadre import rules
from cuadre.functions.columns import any_of
from cuadre.functions.text import empty_as_null
from cuadre.operators.constraints import Check
from cuadre.operators.rows import union_all
from cuadre.quality.integrity import format_key
from cuadre.sources.inputs import Inputs
from cuadre.sources.schemas import ENGAGEMENT_KEY

REQUIRED_CARD_HOLDER_COLUMNS = (
    "dvrun",
    "pnombre",
    "appaterno",
    "fecha_nacimiento",
    "fecha_inscripcion",
    "direccion",
    "codcomuna",
    "cod_prof_ofic",
    "cod_tipo_cliente",
)

# Declared column sizes, keyed by (table, ID column): bytes for strings, digits for numbers.
COLUMN_SIZE_LIMITS = {
    ("trabajador", "numrut"): {
        "nombre": 25,
        "appaterno": 20,
        "apmaterno": 20,
        "direccion": 35,
        "sueldo": 7,
    },
    ("producto", "codproducto"): {"descripcion": 40, "vunitario": 8, "totalstock": 5},
    ("empresa", "cod_empresa"): {"nombre_empresa": 40},
    ("comprobante", "folio"): {"neto": 7, "iva": 7, "total": 7},
}


def _is_string_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)


def find_missing_values(
    df: DataFrame, id_column: str, required_columns: Sequence[str]
) -> DataFrame:
    """Return rows with null or empty required values, listing the affected columns."""

    def is_missing(name: str) -> Column:
        return isnull(empty_as_null(name) if _is_string_column(df, name) else name)

    missing_flags = {name: is_missing(name) for name in required_columns}
    missing_names = [when(condition, name) for name, condition in missing_flags.items()]
    return df.filter(any_of(missing_flags.values())).select(
        id_column,
        concat_ws(",", *missing_names).alias("missing_columns"),
        sum(condition.cast("int") for condition in missing_flags.values()).alias(
            "missing_count"
        ),
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people with missing values in the required card holder columns."""
    return find_missing_values(
        Inputs(spark, data_dir).people, "numrun", REQUIRED_CARD_HOLDER_COLUMNS
    )


def _explode_findings(
    df: DataFrame, findings: Sequence[tuple[Column, Column]]
) -> DataFrame:
    """Emit a row of struct fields for each matching (condition, struct) pair, in a single scan."""
    findings_array = array(
        *[when(condition, finding) for condition, finding in findings]
    )
    return (
        df.filter(any_of(condition for condition, _ in findings))
        .select(explode(findings_array).alias("finding"))
        .filter(isnotnull("finding"))
        .select("finding.*")
    )


def find_rule_violations(
    df: DataFrame, key_columns: Sequence[str], **column_rules: Check
) -> DataFrame:
    """Return one row per input row and violated rule, with the value of the rule's column."""

    def build_finding(column: str, rule: Check) -> tuple[Column, Column]:
        return ~rule.holds, struct(
            lit(rule.name).alias("rule_name"),
            format_key(key_columns).alias("row_key"),
            col(column).cast("string").alias("bad_value"),
        )

    return _explode_findings(
        df, [build_finding(column, rule) for column, rule in column_rules.items()]
    )


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with an invalid status, a fee above the limit or out-of-order dates."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        [
            find_rule_violations(
                inputs.people, ["numrun"], estado=rules.customer_status()
            ),
            find_rule_violations(
                inputs.sales, ["folio"], estado=rules.document_status()
            ),
            find_rule_violations(
                inputs.staff, ["numrut"], fecing=rules.hired_after_birth()
            ),
            find_rule_violations(
                inputs.engagements,
                ENGAGEMENT_KEY,
                honorario=rules.within_fee_limit(),
                fin_asesoria=rules.end_after_start(),
            ),
        ]
    )


def find_oversized_values(
    df: DataFrame, id_column: str, limits: Mapping[str, int]
) -> DataFrame:
    """Find values whose UTF-8 byte length or digit count exceeds their column's limit."""

    def build_finding(column: str, limit: int) -> tuple[Column, Column]:
        if _is_string_column(df, column):
            size = octet_length(column)
            exceeds_limit = size > limit
        else:
            size = length(translate(col(column).cast("string"), "-", ""))
            exceeds_limit = ~col(column).between(1 - 10**limit, 10**limit - 1)
        return exceeds_limit, struct(
            lit(column).alias("column_name"),
            col(id_column).alias("row_id"),
            size.alias("actual_size"),
            lit(limit).alias("declared_size"),
        )

    return _explode_findings(
        df, [build_finding(column, limit) for column, limit in limits.items()]
    )


def check_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that a database would reject for exceeding the declared column sizes."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        find_oversized_values(inputs.table(table), id_column, limits).select(
            lit(table).alias("table_name"), "*"
        )
        for (table, id_column), limits in COLUMN_SIZE_LIMITS.items()
    )
