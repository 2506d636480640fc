"""Decode JSON order messages from a topic stream, keeping malformed ones apart.

Works on any stream with ``partition``, ``offset`` and a text ``value`` column: a Kafka source
(``value`` cast to string) or landed topic files. One streaming query reads the topic once and
splits every micro-batch into decoded messages and a quarantine of malformed ones. Each batch is
written into its own ``batch=<id>`` folder in overwrite mode, so a batch replayed after a failure
replaces its own earlier attempt, and the checkpoint makes a restart skip finished batches: no
message is ever written twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The declared layout of a landed topic file.
TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
])
# The declared layout of an order message.
ORDER_MESSAGE_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("symbol", T.StringType()),
    T.StructField("timestamp", T.StringType()), T.StructField("order_type", T.StringType()),
    T.StructField("side", T.StringType()), T.StructField("quantity", T.LongType()),
    T.StructField("order_price", T.DoubleType()), T.StructField("status", T.StringType()),
    T.StructField("trader_id", T.StringType()), T.StructField("note", T.StringType()),
])
_ANY_OBJECT = T.MapType(T.StringType(), T.StringType())
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
DECODED_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("order_id", T.StringType()), T.StructField("symbol", T.StringType()),
])


def is_json_object(text: Column) -> Column:
    """Whether a text is one JSON object and nothing else.

    The parser stops at the end of a value and accepts whatever follows. So the text is parsed inside an array and
    inside an object: no remainder can be valid in both.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(_ANY_OBJECT), _STRICT)
    named = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), T.MapType(T.StringType(), _ANY_OBJECT), _STRICT)
    return F.coalesce((F.size(listed) == 1) & F.get(listed, F.lit(0)).isNotNull() & (F.size(named) == 1), F.lit(False))


def decode(messages: DataFrame, schema: T.StructType = ORDER_MESSAGE_SCHEMA) -> DataFrame:
    """Add ``is_valid`` (the value is a JSON object) and the decoded ``order`` struct."""
    text = F.col("value").cast("string")
    return messages.select("*", is_json_object(text).alias("is_valid"), F.from_json(text, schema).alias("order"))


def decode_stream(spark: SparkSession, source_dir: str, out_path: str, quarantine_path: str,
                  checkpoint: str, file_glob: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Run the decoder over what is available now; return the decoded rows
    (partition, offset, order_id, symbol)."""
    reader = spark.readStream.format(fmt).schema(TOPIC_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    decoded = decode(reader.load(source_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            (kept.where("is_valid")
             .select("partition", "offset", F.col("order.order_id").alias("order_id"),
                     F.col("order.symbol").alias("symbol"))
             .write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}"))
            (kept.where(~F.col("is_valid"))
             .select("topic", "partition", "offset", "key", "value")
             .write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}"))
        finally:
            kept.unpersist()

    query = (decoded.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    try:
        return spark.read.parquet(out_path).drop("batch")
    except AnalysisException:
        return spark.createDataFrame([], DECODED_SCHEMA)
