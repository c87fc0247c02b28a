"""The operational store over JDBC: partitioned parallel reads and appends.

Reads split the id range into ``partitions`` slices, each read by its own
connection; appends write each DataFrame partition through its own connection
in batches. Credentials come from the caller's connection properties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.tables import SCHEMAS

# tables of the operational store and the column their reads are split on
PARTITION_COLUMNS = {"op_profiles": "id", "keyword_table": "id",
                     "op_profile_details": "id", "profile_keyword_links": "profile_id"}


def read_store_table(spark: SparkSession, url: str, table: str, properties: dict,
                     partitions: int = 16) -> DataFrame:
    """Read one operational table with ``partitions`` parallel connections."""
    column = PARTITION_COLUMNS[table]
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi "
                                   f"FROM {table}) b", properties=properties).first())
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], SCHEMAS[table])
    df = spark.read.jdbc(url, table, column=column, lowerBound=int(bounds["lo"]),
                         upperBound=int(bounds["hi"]) + 1, numPartitions=partitions,
                         properties=properties)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[table].fields])


def append_store_rows(rows: DataFrame, url: str, table: str, properties: dict,
                      connections: int = 8, batch_size: int = 1000) -> None:
    """Append rows to an operational table with ``connections`` parallel writers."""
    (rows.repartition(connections).write.mode("append")
     .option("batchsize", batch_size).jdbc(url, table, properties=properties))
