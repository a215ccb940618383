"""Lookups for the code lists and rate bands stored in the ``catalogo`` table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, row_number

from cuadre.sources.sizing import estimated_bytes

# Code lists do not grow with data volume. Broadcast them up to this size, because shuffling a
# large table on a low-cardinality code would limit parallelism to a few tasks.
MAX_BROADCAST_BYTES = 4 * 1024 * 1024


class CodeLookups:
    """Lookup tables with one row per code. Method arguments name the output columns."""

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows
        self._small = estimated_bytes(rows) <= MAX_BROADCAST_BYTES

    def lookup(
        self,
        list_name: str,
        code_col: str,
        *,
        name: str | None = None,
        percent: str | None = None
    ) -> DataFrame:
        """Return a code list as a lookup table with ``code_col`` as its join key."""
        column_mapping = {"codigo": code_col, "nombre": name, "porcentaje": percent}
        aliases = {column: alias for column, alias in column_mapping.items() if alias}
        return self._for_join(list_name).select(*aliases).toDF(*aliases.values())

    def bands(self, list_name: str) -> DataFrame:
        """Return bands with their inclusive bounds, rate or flat amount, and validity dates."""
        return (
            self._for_join(list_name)
            .select("desde", "hasta", "porcentaje", "monto", "vig_desde", "vig_hasta")
            .toDF(
                "low", "high", "band_percent", "band_amount", "valid_from", "valid_to"
            )
        )

    def lines(self, list_name: str, code_col: str, name: str) -> DataFrame:
        """Return a code list as report lines, with a 1-based ``line_no`` ordered by code."""
        line_no = row_number().over(Window.partitionBy("tabla").orderBy("codigo"))
        numbered = self._entries(list_name).select(
            line_no.cast("bigint"), "codigo", "nombre"
        )
        return numbered.toDF("line_no", code_col, name)

    def _entries(self, list_name: str) -> DataFrame:
        return self._rows.filter(col("tabla") == list_name)

    def _for_join(self, list_name: str) -> DataFrame:
        entries = self._entries(list_name)
        return broadcast(entries) if self._small else entries
