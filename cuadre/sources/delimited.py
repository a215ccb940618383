"""Semicolon-delimited UTF-8 CSV with decimal commas, as exported by Spanish-locale spreadsheets.

Fields containing a delimiter, quote or line break are quoted, with embedded quotes doubled. Empty
fields are null. Records end with a line feed. Spaces and backslashes are treated literally.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    format_string,
    lit,
    spark_partition_id,
    translate,
)
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from cuadre.sources.versions import create_writer

# Multiline CSV files are not splittable, so each must be small enough for a single task.
ROWS_PER_FILE = 1_000_000

_FILE_COLUMN = "file"
_CSV_OPTIONS = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_delimited(
    df: DataFrame,
    path: str,
    *,
    header: Sequence[str] = (),
    line_number: str | None = None,
) -> None:
    """Write CSV files to a new folder, each starting with the ``header`` row if one is given.

    If ``df`` is sorted by the ``line_number`` column, the file paths sort in the same order. Each
    file gets its own zero-padded partition folder, because Spark's part numbers can overflow their
    padding.
    """
    exprs = [
        translate(f.name, ".", ",") if _is_decimal(f) else df[f.name] for f in df.schema
    ]
    fields = [
        expr.alias(label)
        for expr, label in zip(exprs, header or df.columns, strict=True)
    ]
    if line_number:
        chunk_index = call_function("div", col(line_number), lit(ROWS_PER_FILE))
        with_file_id = df.withColumn(
            _FILE_COLUMN,
            format_string("%013d-%010d", chunk_index, spark_partition_id()),
        )
        sorted_df = with_file_id.sortWithinPartitions(_FILE_COLUMN, line_number)
        writer = create_writer(sorted_df.select(*fields, _FILE_COLUMN)).partitionBy(
            _FILE_COLUMN
        )
    else:
        writer = create_writer(df.select(*fields)).option(
            "maxRecordsPerFile", ROWS_PER_FILE
        )
    writer.options(**_CSV_OPTIONS, emptyValue="").csv(path, header=bool(header))


def read_delimited(
    spark: SparkSession, path: str, schema_ddl: str, *, header: Sequence[str] = ()
) -> DataFrame:
    """Read CSV files, mapping fields by position to the columns of ``schema_ddl``.

    The read fails on a malformed record or, if ``header`` is given, on a header mismatch.
    """
    schema = StructType.fromDDL(schema_ddl)
    csv_schema = StructType(
        [
            StructField(label, StringType() if _is_decimal(field) else field.dataType)
            for label, field in zip(header or schema.names, schema, strict=True)
        ]
    )
    raw_df = spark.read.options(**_CSV_OPTIONS, recursiveFileLookup=True).csv(
        path,
        csv_schema,
        header=bool(header),
        enforceSchema=False,
        multiLine=True,
        mode="FAILFAST",
    )
    decimal_fields = filter(_is_decimal, schema)
    decimal_casts = {
        f.name: translate(f.name, ",", ".").cast(f.dataType) for f in decimal_fields
    }
    return raw_df.toDF(*schema.names).withColumns(decimal_casts)


def _is_decimal(field: StructField) -> bool:
    return isinstance(field.dataType, DecimalType)
