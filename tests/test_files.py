"""Export files and price CSV files read from disk.  All files and prices here are made up for the tests."""

import datetime as dt

import pytest

from trendcast.plans import files, indicators
from trendcast.sources.files import scan_price_files

HEADER = '﻿"Data","Fech.","Abert.","Max.","Min.","Vol.","Var.%"'
DAY = '"{:02d}.03.2024","1.2{:02d},50","1","1","1","3,5M","0,1%"'


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def export(folder, name, text):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def test_exports_are_read_whatever_their_line_ends_and_cuts(spark, tmp_path):
    days = [DAY.format(i, i) for i in range(1, 10)]
    export(tmp_path / "whole", "2024/ab 3_hist.csv", "\r\n".join([HEADER, *days, "", "Source: made up"]))
    export(tmp_path / "cut", "AB 3_1.csv", "\r".join([*days[:4], HEADER]))
    export(tmp_path / "cut", "x/symbol= ab 3/part-0.txt", "\n".join(days[4:]) + "\n")
    whole = files.ingest_export_files(spark, str(tmp_path / "whole"), str(tmp_path / "clean"))
    assert rows(whole) == [("AB 3", dt.date(2024, 3, i), 1200.5 + i, 3.5e6) for i in range(1, 10)]
    assert rows(files.ingest_export_files(spark, str(tmp_path / "cut"))) == rows(whole)


def test_a_file_delivered_twice_counts_twice(spark, tmp_path):
    for name in ("AAA_1.csv", "AAA_2.csv"):
        export(tmp_path, name, f"{HEADER}\n{DAY.format(1, 1)}\n")
    assert files.ingest_export_files(spark, str(tmp_path)).count() == 2


def test_price_files_may_order_their_columns_as_they_like(spark, tmp_path):
    folder = tmp_path / "files"
    export(folder, "007 b+%.csv", "data,fechamento,volume\n2024-01-02,1.5,\n2024-01-02,1.5,\n")
    export(folder, "x/Low.csv", '﻿Volume,note,"Close",Date\r\n1E7,n,2.25,2024-01-03\r\n,n,,2024-01-04\r\n')
    export(folder, "many.csv", "symbol,date,close\n ab,2024-01-05,3\n")
    loaded = files.load_price_files(spark, str(folder), str(tmp_path / "tables"))
    assert rows(loaded) == rows(
        spark.createDataFrame(
            [
                ("007 b+%", dt.date(2024, 1, 2), 1.5, None),
                ("007 b+%", dt.date(2024, 1, 2), 1.5, None),
                ("Low", dt.date(2024, 1, 3), 2.25, 1e7),
                ("Low", dt.date(2024, 1, 4), None, None),
                (" ab", dt.date(2024, 1, 5), 3.0, None),
            ],
            loaded.schema,
        )
    )
    assert indicators.simple_returns(spark, str(tmp_path / "tables")).count() == 4


@pytest.mark.parametrize(
    "text, message",
    [
        ("data,fechamento\n2024-02-30,1\n", "invalid date '2024-02-30'"),
        ("data,fechamento\n02/01/2024,1\n", "invalid date '02/01/2024'"),
        ("2024-01-02,1\n", "no header"),
        ("data,fechamento\n2024-01-02,1\nfechamento,data\n", "different columns"),
    ],
)
def test_bad_price_files_stop_the_job(spark, tmp_path, text, message):
    export(tmp_path, "bad.csv", text)
    with pytest.raises(Exception, match=message):
        scan_price_files(spark, str(tmp_path)).count()
