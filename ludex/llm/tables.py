"""Reading input tables and storing steps between stages in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludex.session import new_output_dir
from ludex.tables import read_raw

#: Rows that Spark hands to Python at once; texts can be long, and Spark's own 10,000 of
#: them take much memory on both sides.
ROWS_AT_ONCE = 1_000


def small_batches(spark: SparkSession) -> None:
    """Sets the session to hand ``ROWS_AT_ONCE`` rows to Python at once."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_AT_ONCE))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet``."""
    small_batches(spark)
    return read_raw(spark, root, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back.

    Cuts lineage in a way that survives lost executors, and gives Spark the table's real
    size, by which it chooses between broadcast and shuffle joins.
    """
    spark = df.sparkSession
    small_batches(spark)
    folder = new_output_dir(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
