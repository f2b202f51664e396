"""Title features of the catalogue and how products spread over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import WS
from ..functions.titles import BRANDS, OTHER_BRAND, SERIES, UNKNOWN_SERIES, title_feature_columns
from ..sources.tables import Tables


def title_features(products: DataFrame) -> DataFrame:
    return (products.select("product_id", "product_name")
            .withColumns(title_feature_columns(F.col("product_name")))
            .select("product_id", "brand", "series", "is_ti", "vram_gb"))


def _brand_case_sql(name: str) -> str:
    whens = " ".join(f"WHEN contains(lower({name}), '{b.lower()}') THEN '{b}'" for b in BRANDS)
    return f"CASE {whens} ELSE '{OTHER_BRAND}' END"


_SQL_WS = WS
TITLE_FEATURES_SQL = f"""
SELECT product_id,
  {_brand_case_sql('product_name')} AS brand,
  coalesce(nullif(regexp_extract(product_name, '{'|'.join(SERIES)}'), ''), '{UNKNOWN_SERIES}') AS series,
  CAST(coalesce(regexp_matches(lower(product_name), '(^|{_SQL_WS})ti({_SQL_WS}|$)'), false) AS INTEGER) AS is_ti,
  coalesce(TRY_CAST(nullif(regexp_extract(product_name, '([0-9]+){_SQL_WS}*ГБ', 1), '') AS INTEGER), 8) AS vram_gb
FROM products
"""


def run_title_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_features(Tables(spark, tables_dir).products)


def feature_coverage(products: DataFrame) -> DataFrame:
    """Products per value of each title feature, values written as text."""
    f = title_features(products)
    long = f.select(F.explode(F.array(
        F.struct(F.lit("brand").alias("feature"), F.col("brand").alias("value")),
        F.struct(F.lit("series").alias("feature"), F.col("series").alias("value")),
        F.struct(F.lit("is_ti").alias("feature"), F.col("is_ti").cast("string").alias("value")),
        F.struct(F.lit("vram_gb").alias("feature"), F.col("vram_gb").cast("string").alias("value")),
    )).alias("fv")).select("fv.feature", "fv.value")
    return long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("products"))


FEATURE_COVERAGE_SQL = f"""
WITH f AS ({TITLE_FEATURES_SQL})
SELECT 'brand' AS feature, brand AS value, count(*) AS products FROM f GROUP BY 2
UNION ALL SELECT 'series', series, count(*) FROM f GROUP BY 2
UNION ALL SELECT 'is_ti', CAST(is_ti AS VARCHAR), count(*) FROM f GROUP BY 2
UNION ALL SELECT 'vram_gb', CAST(vram_gb AS VARCHAR), count(*) FROM f GROUP BY 2
"""


def run_feature_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_coverage(Tables(spark, tables_dir).products)
