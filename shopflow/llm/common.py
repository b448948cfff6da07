"""What the corpus operators share: reading tables, Python tasks and stored steps."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.session import checkpoint_dir, ship_package, work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ready(df: DataFrame) -> SparkSession:
    """The frame's session, set up for Python tasks and for stored steps."""
    spark = df.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    return spark


def unused_name(df: DataFrame, name: str) -> str:
    """The name, lengthened until no column of the frame has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame) -> DataFrame:
    """The rows written once to the shared work folder and read from there.

    Later steps then neither repeat the work nor lose it with an executor, and
    joins see a plain scan, which Spark can broadcast or split by its real size.
    """
    spark = df.sparkSession
    path = work_dir(spark, "corpus", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def parts_for(docs: DataFrame, part_bytes: int, text: str = "text") -> int:
    """Into how many parts the texts go so that each has about so many bytes, two per shuffle partition at least."""
    size = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    return max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // part_bytes)


def slices(texts: list[str | None], most_chars: int) -> Iterator[list[str | None]]:
    """The texts in order, in lists that end once they hold so many characters."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= most_chars:
            yield part
            part, size = [], 0
    if part:
        yield part
