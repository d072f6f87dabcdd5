"""Stream API page responses into landed user records, each exactly once.

A response id seen before is dropped by streaming deduplication state; each
micro-batch writes its records and its quarantine into folders named by batch id,
overwriting on replay, so a restart after a failure neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.payloads import is_json

RESPONSES_SCHEMA = (
    "response_id bigint, run_id string, endpoint string, params string, page int, attempt int, "
    "status int, content_type string, body string, fetched_at timestamp_ntz")

USER_RECORDS = "array<struct<id:bigint,name:string,email:string>>"


def landed_records(batch: DataFrame):
    users = batch.where((F.col("status") == 200) & F.col("endpoint").endswith("/v1/users"))
    good = users.where(F.coalesce(is_json(F.col("body")), F.lit(False)))
    bad = users.where(~F.coalesce(is_json(F.col("body")), F.lit(False))).select(
        "response_id", F.lit("unparseable body").alias("reason"))
    data = F.from_json(F.get_json_object("body", "$.data"), USER_RECORDS)
    records = (good.select("response_id", F.posexplode(data).alias("position", "r"))
               .select("response_id", F.col("position").cast("int"), "r.id", "r.name", "r.email"))
    return records, bad


def stream_api_landing(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int = 1) -> None:
    stream = (spark.readStream.schema(RESPONSES_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
              .dropDuplicates(["response_id"]))

    def apply(batch: DataFrame, batch_id: int) -> None:
        records, bad = landed_records(batch)
        records.write.mode("overwrite").parquet(f"{out_dir}/records/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")

    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def landed_users(spark: SparkSession, out_dir: str) -> DataFrame:
    return (spark.read.parquet(f"{out_dir}/records")
            .select("response_id", "position", "id", "name", "email"))
