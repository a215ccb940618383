"""Row-level business rules. Loads enforce them, and audits report violations."""

from pyspark.sql.functions import col

from cuadre.functions.columns import all_of, all_not_null
from cuadre.functions.text import empty_as_null
from cuadre.operators.constraints import Check

# Allowed statuses: active or blocked for customers; issued, paid or credit note for documents.
CUSTOMER_STATUSES = ("A", "B")
DOCUMENT_STATUSES = ("EM", "PA", "NC")
# Maximum fee allowed for an engagement.
FEE_LIMIT = 1_000_000
# Card transaction type codes.
PURCHASE = 101
CASH_ADVANCE = 102
SUPER_ADVANCE = 103


def required(*columns: str) -> Check:
    return Check("required", all_not_null(*columns))


def within_digits(max_digits: int, *columns: str) -> Check:
    """Check that integer columns have at most ``max_digits`` digits, excluding the sign."""
    max_value = 10**max_digits - 1
    return Check(
        "digits", all_of(col(name).between(-max_value, max_value) for name in columns)
    )


def customer_status() -> Check:
    return Check("customer_status", empty_as_null("estado").isin(*CUSTOMER_STATUSES))


def document_status() -> Check:
    return Check("document_status", empty_as_null("estado").isin(*DOCUMENT_STATUSES))


def within_fee_limit(fee_column: str = "honorario") -> Check:
    return Check("fee_limit", col(fee_column) <= FEE_LIMIT)


def end_after_start() -> Check:
    return Check("end_after_start", col("fin_asesoria") >= col("inicio_asesoria"))


def hired_after_birth() -> Check:
    return Check("hired_after_birth", col("fecing") >= col("fecnac"))
