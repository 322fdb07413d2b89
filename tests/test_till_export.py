"""The raw till export: quoting, nulls and each broken rule, on made-up records."""

from __future__ import annotations

import datetime as dt

from tillwise.plans.till_export import load_till_files, till_export_load


def test_records_are_typed_or_name_their_first_broken_rule(spark, tmp_path):
    good = '"C12",85123A,"RED, ""BIG""\nHEART",-6,1/4/2011 9:05,2.55,12006.0,NA'
    records = ["Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country", good, "12,A,,1,01/12/2010 08:26,3,,UK"]
    broken = {
        "12,A,D": "fields", "": "fields", "6O1,A,D,x,01/12/2010 08:26,1,,UK": "invoice", "1,A,D,1,31/02/2011 10:15,1,,UK": "date",
        "1,A,D,six,01/12/2010 08:26,1,,UK": "quantity", "1,A,D,1,01/12/2010 08:26,£2,,UK": "price", "1,A,D,1,01/12/2010 08:26,2,x1,UK": "customer",
    }
    # Separators of other systems, long fields and line breaks at the end belong to the text.
    odd = "a\u0085b\u2028c\x0cd" + "z" * 200_000
    broken |= {
        '1\n,A,D,1,01/12/2010 08:26,1,,UK': "invoice", "1,A,D,1,01/12/2010 08:26\n,1,,UK": "date", "1,A,D,5\n,01/12/2010 08:26,1,,UK": "quantity",
        "1,A,D,1,01/12/2010 08:26,1,7\n,UK": "customer", "1,A,D,1,01/12/2010 08:26,1,,UK,x": "fields",
    }
    rows = list(enumerate([*records, *broken, f"1,A,{odd},1,1/2/2010 8:5,1,,UK"]))
    spark.createDataFrame(rows, "record_id long, record string").write.parquet(str(tmp_path / "till_export.parquet"))
    got = [tuple(r) for r in till_export_load(spark, str(tmp_path)).orderBy("record_id").collect()]
    assert got[0] == (1, "C12", "85123A", 'RED, "BIG"\nHEART', -6, dt.datetime(2011, 4, 1, 9, 5), 2.55, 12006, None, None)
    assert got[1] == (2, "12", "A", None, 1, dt.datetime(2010, 12, 1, 8, 26), 3.0, None, "UK", None)
    assert [r[-1] for r in got[2:-1]] == list(broken.values())
    assert all(set(r[1:-1]) == {None} for r in got[2:-1])
    assert got[-1][3] == odd and got[-1][5] == dt.datetime(2010, 2, 1, 8, 5)


def test_a_folder_of_files_loads_around_its_bad_records(spark, tmp_path):
    header = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
    files = {
        "a": [header, '1,A,"RED, ""BIG""\n\nHEART",2,01/12/2010 08:26,1.5,,UK', "", "1,A,B", "2,A,,-3,02/12/2010 08:26,2,7.0,UK", "x,A,,1,02/12/2010 08:26,2,,UK"],
        "b": [header],
        "c": ["9,A,,999999999999999999,02/12/2010 08:26,99999999,,UK"],
    }
    for name, lines in files.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    report = {r["file"][-5]: tuple(r)[1:] for r in load_till_files(spark, str(tmp_path)).collect()}
    first, second = dt.datetime(2010, 12, 1, 8, 26), dt.datetime(2010, 12, 2, 8, 26)
    assert report["a"] == (4, 2, 2, 2, first, second, 9.0)
    assert report["b"] == (0, 0, 0, 0, None, None, None)
    assert report["c"][:4] == (1, 1, 0, 1)
