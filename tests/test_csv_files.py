"""CSV loads: values survive, and files that don't fit fail by name."""

import tempfile

import pytest
from pyspark.sql import types as T

from loanlens.sources import csv_files
from loanlens.sources.csv_files import control_totals, read_csv_table

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("amount", T.DoubleType()), T.StructField("note", T.StringType())])


def folder(**files):
    path = tempfile.mkdtemp(dir="/tmp")
    for name, data in files.items():
        with open(f"{path}/{name}.csv", "wb") as out:
            out.write(data)
    return path


def test_encodings_quotes_and_missing_values(spark):
    path = folder(
        plain=b"id,amount,note\n1,0.1,abc\n2,NA, x \n,,NULL\n3,-1e-7,\"\"\n",
        lines='id,amount,note\n4,365243.0,"two\nlines, ""quoted"""\n5,1,"a\rb"\n'.encode(),
        utf8="id,amount,note\n6,.5,né 中\n".encode(), latin="id,amount,note\n7,2,né\n".encode("latin-1"),
        wide="id,amount,note\n8,3,né 中\n".encode("utf-16"), crlf=b"id,amount,note\r\n9,4,end\r\n")
    rows = {r.id: (r.amount, r.note) for r in read_csv_table(spark, path, SCHEMA).collect()}
    assert rows == {1: (0.1, "abc"), 2: (None, " x "), None: (None, None), 3: (-1e-7, None), 4: (365243.0, 'two\nlines, "quoted"'),
                    5: (1.0, "a\rb"), 6: (0.5, "né 中"), 7: (2.0, "né"), 8: (3.0, "né 中"), 9: (4.0, "end")}


@pytest.mark.parametrize("bad", [b"id,amount,note\n1,2\n", b"id,amount,note\n1,2,3,4\n", b"id,amount,note\n1.5,2,a\n", b"id,amount,note\n1,two,a\n",
                                 b"id,note,amount\n1,a,2\n"])
def test_misfits_name_the_file(spark, bad):
    path = folder(good=b"id,amount,note\n1,2,a\n", broken=bad)
    with pytest.raises(Exception, match="broken.csv"):
        read_csv_table(spark, path, SCHEMA).collect()


def test_missing_file_is_named(spark):
    with pytest.raises(Exception, match="application_train.csv"):
        csv_files.ingest_csv(spark, folder())


def test_control_totals(spark):
    rows = [(1, 0.5, "né"), (1, -0.0, None), (2, 0.0, "abc"), (None, 0.5, "né")]
    found = {r.column_name: tuple(r)[2:] for r in control_totals(spark.createDataFrame(rows, SCHEMA), "t").collect()}
    assert found == {"id": ("bigint", 4, 3, 2, 4.0), "amount": ("double", 4, 4, 2, 1.0), "note": ("string", 4, 3, 2, 7.0)}
    assert {r.n_rows for r in control_totals(spark.createDataFrame([], SCHEMA), "t").collect()} == {0}


def test_control_totals_count_numbers_as_numbers(spark, capsys):
    rows = [(2**53, 0.0, "é"), (2**53 + 1, -0.0, ""), (None, 0.5, None), (2**53, None, "é")]
    totals = control_totals(spark.createDataFrame(rows, "a bigint, b double, c string"), "made_up")
    found = {r["column_name"]: tuple(r)[3:] for r in totals.collect()}
    assert found == {"a": (4, 3, 2, 3.0 * 2**53), "b": (4, 3, 2, 0.5), "c": (4, 3, 2, 2.0)}
    capsys.readouterr()
    totals.explain()
    assert "as string" not in capsys.readouterr().out
