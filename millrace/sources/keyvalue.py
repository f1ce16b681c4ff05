"""Binary key/value files (Hadoop SequenceFiles) of text keys and double or text values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sinks.runs import last_run, next_run

SNAPPY = "org.apache.hadoop.io.compress.SnappyCodec"
DEFLATE = "org.apache.hadoop.io.compress.DefaultCodec"
KEY_SEP = "\t"


def write_sequence_file(
    df: DataFrame, path: str, key_cols: list[str], value_col: str, codec: str | None = SNAPPY
) -> None:
    """Write ``key_cols`` joined by a tab as a Text key and ``value_col`` as the value.

    Each DataFrame partition becomes one file. Doubles become DoubleWritable values,
    strings Text values. A rerun replaces what readers get from ``path`` (see ``sinks.runs``).
    """
    key = F.concat_ws(KEY_SEP, *[F.col(c).cast("string") for c in key_cols])
    pairs = df.select(key.alias("k"), F.col(value_col).alias("v")).rdd.map(tuple)
    # The classes are named, since Spark would look them up in the first record, which an empty table lacks.
    kind = "DoubleWritable" if dict(df.dtypes)[value_col] == "double" else "Text"
    pairs.saveAsHadoopFile(
        next_run(df.sparkSession, path),
        "org.apache.hadoop.mapred.SequenceFileOutputFormat",
        keyClass="org.apache.hadoop.io.Text",
        valueClass=f"org.apache.hadoop.io.{kind}",
        compressionCodecClass=codec,
    )


def read_sequence_file(
    spark: SparkSession, path: str, key_cols: list[str], value_col: str, value_type: str = "double"
) -> DataFrame:
    """Read the last files written by ``write_sequence_file`` back into typed columns."""
    rdd = spark.sparkContext.sequenceFile(last_run(spark, path))
    df = spark.createDataFrame(rdd, f"k string, v {value_type}")
    parts = F.split(F.col("k"), KEY_SEP, len(key_cols))
    return df.select(
        *[parts.getItem(i).alias(c) for i, c in enumerate(key_cols)], F.col("v").alias(value_col)
    )
