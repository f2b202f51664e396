"""Search requests answered as they stream in.

The offers are read once when the job starts and written to the shared
folder, so every micro-batch ranks against the same materialised table.
Requests delivered twice are dropped by id in the state store; answers and
quarantined requests are written per micro-batch id, so a replayed batch
overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.search import answer_requests, search_offers, validate_requests
from ..sources.storage import write_quarantine
from ..sources.tables import Tables
from ..session import store_folder
from .common import run_available, table_stream


def start_request_answers(requests: DataFrame, offers: DataFrame, out_root: str,
                          checkpoint: str, k: int = 3, available_now: bool = True):
    """Answer each micro-batch of requests with its k cheapest matching offers."""
    spark = requests.sparkSession
    offers_path = f"{out_root}/offers"
    offers.select("product_id", "product_name", "price", "link").write.mode("overwrite") \
        .parquet(offers_path)
    fixed_offers = spark.read.parquet(offers_path)
    unique = requests.dropDuplicates(["request_id"])

    def answer(batch: DataFrame, batch_id: int) -> None:
        checked = validate_requests(batch).persist()
        try:
            write_quarantine(checked.where(~F.col("valid")), f"{out_root}/quarantine", str(batch_id))
            rows = answer_requests(checked, fixed_offers, k)
            (rows.withColumn("batch_id", F.lit(str(batch_id))).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
             .parquet(f"{out_root}/answers"))
        finally:
            checked.unpersist()

    writer = (unique.writeStream.foreachBatch(answer)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


ANSWERS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("rank", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", T.LongType()),
    T.StructField("link", T.StringType()),
    T.StructField("price_label", T.StringType()),
])


def read_answers(spark: SparkSession, out_root: str) -> DataFrame:
    """All answers written so far; empty when no request found an offer."""
    return spark.read.schema(ANSWERS).parquet(f"{out_root}/answers").drop("batch_id")


def run_stream_request_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    root = store_folder(spark, "stream_request_answers", tables_dir)
    run_available(start_request_answers(table_stream(spark, tables_dir, "search_requests"),
                                        search_offers(t.products, t.price_history), root,
                                        f"{root}/checkpoint"))
    return read_answers(spark, root)
