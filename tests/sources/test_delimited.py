"""Test delimited file I/O. All product records, including the malformed ones, are synthetic."""

from collections import Counter
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from cuadre.loading.product_files import load_product_files
from cuadre.operators.rows import create_local_df
from cuadre.sources.delimited import read_delimited, write_delimited
from tests.support.compare import bag

EDGE_CASE_TEXTS = [
    *[
        " ",
        " edges ",
        "\t",
        "a;b",
        '"',
        '""',
        '"a"',
        'a"b',
        ' "a" ',
        "\\",
        'a\\"',
        r"a\;b",
        "\\N",
    ],
    *["\n", "\r", "a\rb", "a\r\nb\n", "a\r", "#a", "null", "ñ😀 ", "﻿a", "a\0b"],
    "x;\n" * 400_000,
]


def test_round_trip_preserves_edge_case_text(spark, output_dir):
    schema = "id int, text string, cost decimal(8,2), last string"
    rows = [
        (n, text, Decimal("-1234.50"), text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    write_delimited(
        create_local_df(spark, [*rows, (-1, "", None, None)], schema), output_dir
    )
    result_df = read_delimited(spark, output_dir, schema)
    assert bag(result_df) == Counter([*rows, (-1, None, None, None)])


def test_write_delimited_output_format(spark, tmp_path):
    df = create_local_df(
        spark,
        [('3" tacón; rojo', Decimal("5.50"), None, "a\rb")],
        "a string, b decimal(8,2), d int, e string",
    )
    write_delimited(df, str(tmp_path / "out"), header=["a", "b.c", "d", "e"])
    (file,) = (tmp_path / "out").glob("*.csv")
    assert file.read_bytes().decode() == 'a;b.c;d;e\n"3"" tacón; rojo";5,50;;"a\rb"\n'


def test_rejects_mismatched_header(spark, output_dir):
    write_delimited(spark.range(1), output_dir, header=["N°"])
    with pytest.raises(Py4JJavaError, match="header"):
        read_delimited(spark, output_dir, "id bigint", header=["Total"]).collect()


def test_product_files_map_columns_by_position(spark, tmp_path, output_dir):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.txt").write_text(
        '1;"bota\n""alta""";9990;12,5;;I\n2;;;7;0;\n', encoding="utf-8"
    )
    assert bag(
        load_product_files(spark, str(input_dir), output_dir=output_dir)
    ) == Counter(
        [
            (1, 'bota\n"alta"', 9990, Decimal("12.5"), None, "I"),
            (2, None, None, 7, 0, None),
        ]
    )


def test_malformed_record_aborts_load(spark, tmp_path, warehouse):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.txt").write_text("1;bota;9990;1;2;I\n2;bota;mucho;1;2;I\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        load_product_files(spark, str(input_dir), output_dir=warehouse.root)
    assert not warehouse.table("product_list").exists()
