"""Dump-line, JSON and CSV readers on hand-made files, including broken lines."""

import csv
import datetime
import json
import os
from pathlib import Path


def test_lines_of_dump_files(spark, tmp_path):
    from ludex.sources.dump_files import read_dump_lines

    # Made-up bytes: 0x85 is a letter in MacRoman, not a line end.
    files = {"a.txt": b"one\r\ntwo\x85\xff\n\n\rlast", "b.txt": b"".join(b"line %d\n" % i for i in range(5_000))}
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")  # cuts the second file into pieces
    try:
        got = sorted(tuple(r) for r in read_dump_lines(spark, str(tmp_path)).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    first = [("a.txt", i, line) for i, line in enumerate([b"one", b"two\x85\xff", b"", b"", b"last"], 1)]
    assert got == first + [("b.txt", i + 1, b"line %d" % i) for i in range(5_000)]


def test_numbers_end_where_the_text_ends(spark):
    from pyspark.sql import functions as F

    from ludex.functions.parsing import digits_to_bigint, iso_date_year, plain_decimal

    row = spark.createDataFrame([("12\n", "1.5\n", "2015-01-02\n")], "a string, b string, c string")
    assert tuple(row.select(digits_to_bigint(F.col("a")), plain_decimal(F.col("b")), iso_date_year(F.col("c"))).first()) == (None, None, None)
