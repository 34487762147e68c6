"""Written tables whose rows are dealt into buckets by a key.

Windows, groups and joins on the key find all rows of a key value in one bucket,
so Spark plans them without moving the rows again.  All tables dealt by one
session have as many buckets as it has shuffle partitions, which lets them be
joined, and put under one another, bucket by bucket.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from staffmetrics.sources.sinks import new_table_path

#: A task sorts so many lines in some hundred MB.
LINES_PER_PARTITION = 250_000
#: The key's name in the files.  A column that is read under another name keeps its buckets through a union as well.
STORED_KEY = "dealt_by"


def make_room(table: DataFrame, lines: int = LINES_PER_PARTITION) -> None:
    """Give the session enough shuffle partitions for ``lines`` rows of the table in each; never fewer than it has.

    Otherwise the memory that a task needs would grow with the table.  Of a
    Parquet table that is read as it is, only the footers are needed.
    """
    conf = table.sparkSession.conf
    wanted = -(-table.count() // lines)
    if wanted > int(conf.get("spark.sql.shuffle.partitions")):
        conf.set("spark.sql.shuffle.partitions", wanted)


def deal(df: DataFrame, key: str) -> DataFrame:
    """Write ``df`` once, dealt by ``key``, and return the written table with its columns in the same order.

    The files lie in the session's shared checkpoint folder.  Only this session's
    catalog knows the buckets; to others they are plain Parquet files.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"dealt_{uuid.uuid4().hex}"
    # With rows and buckets dealt alike each task writes one file.
    df.withColumnRenamed(key, STORED_KEY).repartition(buckets, STORED_KEY).write.format("parquet").bucketBy(
        buckets, STORED_KEY).option("path", new_table_path(spark)).saveAsTable(table)
    return spark.table(table).withColumnRenamed(STORED_KEY, key).select(*df.columns)
