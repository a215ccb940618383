"""Read and validate the input tables of a data directory, exposed under English names."""

from collections.abc import Iterable
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64
from pyspark.sql.types import StructType

from cuadre.execution import run_concurrently
from cuadre.sources.code_lists import CodeLookups
from cuadre.sources.folders import Folder
from cuadre.sources.schemas import INPUT_SCHEMAS
from cuadre.sources.tables import list_data_folders


class SchemaError(ValueError):
    """An input table is missing or does not match its declared schema."""


class DataFolder(str):
    """A data directory path, with optional overrides that map input tables to stored job outputs.

    Pass it to any job as ``data_dir``: ``DataFolder("/data/in", trabajador="/data/out/staff")``.
    """

    stored: dict[str, str]

    def __new__(cls, path: str, /, **overrides: str) -> "DataFolder":
        if unknown := sorted(set(overrides) - set(INPUT_SCHEMAS)):
            raise SchemaError(
                f"unknown input tables {unknown}; choose from {sorted(INPUT_SCHEMAS)}"
            )
        folder = super().__new__(cls, path)
        folder.stored = (
            path.stored if isinstance(path, DataFolder) else {}
        ) | overrides
        return folder


class Inputs:
    """Lazy access to ``<data_dir>/<table>.parquet``, which may be a single file or a directory."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = DataFolder(data_dir)

    def is_bound(self, name: str) -> bool:
        """Return whether this input is overridden by a stored table."""
        return name in self.data_dir.stored

    def path(self, name: str) -> str:
        return self.data_dir.stored.get(name, f"{self.data_dir}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read a table's declared columns. Overridden inputs keep the stored table's data types."""
        locations = self._locations(name)
        if self.is_bound(name) and locations:
            columns = StructType.fromDDL(INPUT_SCHEMAS[name]).names
            return self.spark.read.parquet(*locations).select(columns)
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(*locations)

    def files(self, name: str) -> DataFrame:
        """List each file's ``path``, ``length`` and ``modificationTime`` without opening it."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(self._locations(name)).drop("content")

    def revision(self, name: str) -> str:
        """Return a table fingerprint that changes when a file is added, removed or rewritten."""
        digest = self.files(name).agg(bit_xor(xxhash64("*"))).first()[0] or 0
        return f"of-{digest % 2**64:016x}"

    def _locations(self, name: str) -> list[str]:
        path = self.path(name)
        return list_data_folders(self.spark, path) if self.is_bound(name) else [path]

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in names}

    def column(self, qualified_name: str, alias: str) -> DataFrame:
        """Read a single column, specified as ``table.column``."""
        table, column = qualified_name.split(".")
        return self.table(table).select(col(column).alias(alias))

    def verify(self, names: Iterable[str] | None = None) -> None:
        """Validate schemas, raising one ``SchemaError`` that lists all missing or mistyped columns.

        Without validation, a missing column is silently read as null. If ``names`` is omitted, all
        input tables available in the data directory are checked.
        """
        if names is None:
            entries = Folder(self.spark, str(self.data_dir)).names()
            names = [
                n
                for n in INPUT_SCHEMAS
                if f"{n}.parquet" in entries or self.is_bound(n)
            ]
        results = run_concurrently(
            self.spark, [partial(self._mismatches, name) for name in names]
        )
        errors = [error for table_errors in results for error in table_errors]
        if errors:
            raise SchemaError("; ".join(errors))

    def _mismatches(self, name: str) -> list[str]:
        try:
            actual_types = dict(self.spark.read.parquet(*self._locations(name)).dtypes)
        except AnalysisException as error:
            return [f"{name} cannot be read ({error.getCondition()})"]
        except FileNotFoundError as error:
            return [f"{name} cannot be read ({error})"]
        widened_types = {"int": "bigint"} if self.is_bound(name) else {}
        schema = StructType.fromDDL(INPUT_SCHEMAS[name])
        return [
            f"{name}.{column} should be {expected} but is {actual_types.get(column, 'missing')}"
            for column, expected in (
                (f.name, f.dataType.simpleString()) for f in schema
            )
            if actual_types.get(column)
            not in (expected, widened_types.get(expected, expected))
        ]

    @property
    def codes(self) -> CodeLookups:
        return CodeLookups(self.table("catalogo"))

    @property
    def people(self) -> DataFrame:
        return self.table("persona")

    @property
    def staff(self) -> DataFrame:
        return self.table("trabajador")

    @property
    def marital_history(self) -> DataFrame:
        return self.table("est_civil")

    @property
    def companies(self) -> DataFrame:
        return self.table("empresa")

    @property
    def products(self) -> DataFrame:
        return self.table("producto")

    @property
    def properties(self) -> DataFrame:
        return self.table("propiedad")

    @property
    def cards(self) -> DataFrame:
        return self.table("tarjeta")

    @property
    def transactions(self) -> DataFrame:
        return self.table("transaccion")

    @property
    def instalments(self) -> DataFrame:
        return self.table("cuota")

    @property
    def payments(self) -> DataFrame:
        return self.table("pago")

    @property
    def sales(self) -> DataFrame:
        return self.table("comprobante")

    @property
    def invoices(self) -> DataFrame:
        return filter_invoices(self.sales)

    @property
    def tickets(self) -> DataFrame:
        return filter_tickets(self.sales)

    @property
    def loans(self) -> DataFrame:
        return self.table("prestamo")

    @property
    def engagements(self) -> DataFrame:
        return self.table("asesoria")

    @property
    def engagement_lines(self) -> DataFrame:
        return self.table("asesoria_carga")


def filter_invoices(sales: DataFrame) -> DataFrame:
    return sales.filter(col("tipo") == "FACTURA")


def filter_tickets(sales: DataFrame) -> DataFrame:
    return sales.filter(col("tipo") == "TICKET")
