"""Topic transports: where feed messages come from and go to.

Two transports deliver the same envelope columns (key, value, topic,
partition, offset, timestamp, timestampType):

* ``KafkaTransport`` reads and writes real topics through Spark's Kafka
  source and sink (the connector jar must be on the cluster's classpath);
* ``FileTransport`` keeps envelopes as Parquet files in a folder, the offline
  stand-in used for replays, backfills and tests. New files in the folder are
  new messages to a streaming reader.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from . import fs

ENVELOPE_SCHEMA = StructType([
    StructField("key", BinaryType(), True),
    StructField("value", BinaryType(), True),
    StructField("topic", StringType(), True),
    StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True),
    StructField("timestamp", TimestampType(), True),
    StructField("timestampType", IntegerType(), True),
])


@dataclass(frozen=True)
class KafkaTransport:
    """Topics on a Kafka cluster.

    ``options`` are passed to reader and writer (security settings and the
    like, with their ``kafka.`` prefix). ``max_offsets_per_trigger`` limits the
    messages of one micro-batch, so that a first run does not take a whole
    topic at once.
    """

    bootstrap_servers: str
    options: dict = field(default_factory=dict)
    max_offsets_per_trigger: int | None = None

    def _opts(self) -> dict:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}

    def read_stream(self, spark: SparkSession, topics, starting: str = "earliest") -> DataFrame:
        reader = (spark.readStream.format("kafka").options(**self._opts())
                  .option("subscribe", ",".join(topics)).option("startingOffsets", starting))
        if self.max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(self.max_offsets_per_trigger))
        return reader.load()

    def read(self, spark: SparkSession, topics) -> DataFrame:
        return (spark.read.format("kafka").options(**self._opts())
                .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest").load())

    def publish(self, messages: DataFrame) -> None:
        """Write (topic, key, value) rows to their topics; at-least-once."""
        (messages.select("topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
         .write.format("kafka").options(**self._opts()).save())


@dataclass(frozen=True)
class FileTransport:
    """Envelope files in a folder, or a single envelope file, always read from
    the first. ``glob`` narrows which files of the folder are read."""

    path: str
    glob: str | None = None
    max_files_per_trigger: int | None = None
    partitions: int = 6

    def _open(self, spark: SparkSession, reader) -> DataFrame:
        # A file stream needs a folder, so a single file is picked by its name.
        folder, name = fs.split_file(spark, self.path)
        glob = name or self.glob
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        return reader.schema(ENVELOPE_SCHEMA).parquet(folder)

    def read_stream(self, spark: SparkSession, topics) -> DataFrame:
        reader = spark.readStream
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return self._open(spark, reader).where(F.col("topic").isin(*topics))

    def read(self, spark: SparkSession, topics) -> DataFrame:
        return self._open(spark, spark.read).where(F.col("topic").isin(*topics))

    def publish(self, messages: DataFrame) -> None:
        """Append (topic, key, value) rows as envelope files.

        The partition is a hash of the key, as a keyed producer would choose
        it; offsets are assigned only by a broker and stay NULL here.
        """
        key = F.col("key").cast("binary")
        (messages.select(
            key.alias("key"), F.col("value").cast("binary").alias("value"), "topic",
            F.when(key.isNotNull(), F.pmod(F.xxhash64(key), F.lit(self.partitions))).cast("int").alias("partition"),
            F.lit(None).cast("bigint").alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"))
         .write.mode("append").parquet(self.path))
