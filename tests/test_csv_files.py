"""CSV exchange: texts and numbers come back as they were, and bad files fail."""

import pytest
from compare import diff

from patronage.plans import jobs
from patronage.sources.csv_files import read_csv, write_csv
from patronage.sources.schemas import FEATURES_SCHEMA
from patronage.sources.store import store_for

# Made up to hold everything that CSV files tend to lose.
TEXTS = [None, "", " ", " a ", "\t", "a,b", '"', '""', 'a "quoted" b', '"a"', "\\", "a\\", '\\"', "a\nb", "\n", "a\r\nb",
         "\r", "CAFÉ Łódź", "null", "NULL", "#x", "'", "-", "a;b", '","', "\\N", '"\n"', "x" * 5000, "﻿a", " "]


def test_texts_and_numbers_come_back_unchanged(spark, tmp_path):
    schema = "n long, a string, d double, t timestamp_ntz, b boolean, `odd, name` string, z string"
    rows = [(i, t, [0.1 + 0.2, -0.0, 1e-300, 12345678.9, None][i % 5], None, i % 2 == 0, TEXTS[-i], t)
            for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, schema).selectExpr(
        "n", "a", "d", "timestamp_ntz'2023-01-02 03:04:05.000006' + make_dt_interval(n) as t", "b", "`odd, name`", "z")
    write_csv(df, str(tmp_path / "t"), rows_per_file=7)
    got = read_csv(spark, str(tmp_path / "t"), df.schema)
    assert got.schema == df.schema and got.count() == len(TEXTS)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, df.collect()))
    one = df.select("a").filter("a is not null")
    write_csv(one, str(tmp_path / "one"))
    assert sorted(read_csv(spark, str(tmp_path / "one"), one.schema).collect()) == sorted(one.collect())


@pytest.mark.parametrize("text", ["a,n\nx,1,2\n", "a,n\nx\n", "a,n\nx,one\n", "a,n\nx,1.5\n", "a\nx\n"])
def test_bad_files_fail(spark, tmp_path, text):
    (tmp_path / "f.csv").write_text(text)
    with pytest.raises(Exception):
        read_csv(spark, str(tmp_path / "f.csv"), spark.createDataFrame([], "n long, a string").schema).collect()


def test_refresh_on_csv_equals_the_refresh_on_tables(spark, sf0001, fresh_store):
    got = jobs.csv_refresh(spark, sf0001)
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in FEATURES_SCHEMA]
    assert sorted(got.collect()) == sorted(jobs.customer_features(spark, sf0001).collect())
    store = store_for(spark, sf0001)
    for name, job in (("segment_profile", jobs.segment_profile), ("retention_playbook", jobs.retention_playbook)):
        wanted = job(spark, sf0001)
        assert diff(read_csv(spark, store.current_path(f"csv/{name}"), wanted.schema).collect(), wanted.collect()) == []
    lines = spark.read.parquet(f"{sf0001}/invoice_lines.parquet")
    delivery = read_csv(spark, store.current_path("csv/invoice_lines"), lines.schema)
    assert delivery.exceptAll(lines).count() == 0 and delivery.count() == lines.count()
