"""Table store versions, declared-schema reads, header names and strict parsing."""

import pytest

from patronage.plans import jobs
from patronage.sources import invoices
from patronage.sources.schemas import FEATURES_SCHEMA
from patronage.sources.store import SchemaMismatch, TableStore


def test_versions_replace_whole_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    assert store.current_path("t") is None
    store.write("t", spark.range(3))
    store.write("t", spark.range(5))
    assert store.read("t").count() == 5
    # A version without its commit marker is never read.
    (tmp_path / "store" / "t" / "v99999999999999999999-partial").mkdir()
    assert store.read("t").count() == 5


def test_schema_mismatch_fails(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.write("customer_features", spark.range(3).withColumnRenamed("id", "customer_id"))
    with pytest.raises(SchemaMismatch):
        store.read("customer_features", FEATURES_SCHEMA)


def test_header_normalisation_and_aliases(spark):
    df = spark.createDataFrame([("1", "A")], "` InvoiceNo` string, `Stock-Code` string")
    assert invoices.normalize_columns(df).columns == ["invoice_no", "stock_code"]
    clash = spark.createDataFrame([("1", "2")], "Price string, UnitPrice string")
    with pytest.raises(ValueError):
        invoices.normalize_columns(clash)


def _legacy(spark, **overrides):
    row = {"InvoiceNo": "500000", "StockCode": "22944", "Description": "X", "Quantity": "6",
           "InvoiceDate": "2021-12-01 11:35:00", "UnitPrice": "0.5", "CustomerID": "12194.0",
           "Country": "Albion"}
    row.update(overrides)
    return spark.createDataFrame([tuple(row.values())], ", ".join(f"{k} string" for k in row))


def test_legacy_text_parses(spark):
    r = invoices.typed_lines(_legacy(spark), "legacy").collect()[0]
    assert r["customer_id"] == 12194 and r["quantity"] == 6 and r["unit_price"] == 0.5
    assert r["invoice_date"].isoformat() == "2021-12-01T11:35:00" and r["loaded_at"] is None
    nulls = invoices.typed_lines(_legacy(spark, CustomerID=None), "legacy").collect()[0]
    assert nulls["customer_id"] is None


@pytest.mark.parametrize("field,value", [("Quantity", "six"), ("CustomerID", "12194.5"),
                                         ("InvoiceDate", "2021-13-01 11:35:00"), ("UnitPrice", "1,5")])
def test_unparseable_values_fail_the_job(spark, field, value):
    with pytest.raises(Exception):
        invoices.typed_lines(_legacy(spark, **{field: value}), "legacy").collect()


def test_full_refresh_is_repeatable(spark, sf0001, fresh_store):
    first = {r["table_name"]: r["row_count"] for r in jobs.full_refresh(spark, sf0001).collect()}
    feats1 = sorted(jobs.profile_from_stored_features(spark, sf0001).collect())
    second = {r["table_name"]: r["row_count"] for r in jobs.full_refresh(spark, sf0001).collect()}
    feats2 = sorted(jobs.profile_from_stored_features(spark, sf0001).collect())
    assert first == second and feats1 == feats2
    assert first["retention_playbook"] == 9
