"""Declared schemas of the tables the jobs store and read back."""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)


def _schema(*cols) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in cols])


FEATURES_SCHEMA = _schema(
    ("customer_id", LongType()), ("recency", LongType()), ("frequency", LongType()),
    ("monetary", DoubleType()), ("avg_order_val", DoubleType()), ("n_items", LongType()),
    ("tenure_days", LongType()), ("return_rate", DoubleType()),
    ("satisfaction_flag", IntegerType()), ("dependency_score", DoubleType()),
    ("promo_orders", LongType()), ("n_orders", LongType()), ("value_tier", StringType()),
    ("loyal_defa", IntegerType()), ("loyal_defb", IntegerType()), ("r_score", IntegerType()),
    ("f_score", IntegerType()), ("m_score", IntegerType()), ("rfm_score", StringType()),
    ("rfm_total", IntegerType()), ("segment", StringType()),
)

PROFILE_SCHEMA = _schema(
    ("segment", StringType()), ("customers", LongType()), ("avg_recency", DoubleType()),
    ("avg_frequency", DoubleType()), ("avg_monetary", DoubleType()),
    ("total_revenue", DoubleType()), ("avg_dependency", DoubleType()),
    ("pct_satisfied", DoubleType()), ("loyal_defa_pct", DoubleType()),
    ("loyal_defb_pct", DoubleType()), ("revenue_share_pct", DoubleType()),
)

# Columns of the SQL view over the features used by the business queries.
V_RFM_COLUMNS = ("customer_id", "recency", "frequency", "monetary", "avg_order_val",
                 "tenure_days", "return_rate", "satisfaction_flag", "dependency_score",
                 "value_tier", "loyal_defa", "loyal_defb", "r_score", "f_score", "m_score",
                 "rfm_total", "segment")
