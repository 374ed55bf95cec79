"""Running numpy code over the rows of a frame, and keeping intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.session import run_folder


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def annotate(df: DataFrame, text: str, carry: Iterable[str], found: str,
             function: Callable[[Iterator[pa.Array]], Iterator[list[pa.Array]]]) -> DataFrame:
    """The rows of ``df`` with columns that ``function`` finds in their texts.

    The columns named in ``carry`` come back untouched inside the struct
    ``doc``, so no input column can clash with a found one. ``found`` is the
    schema of the new columns as DDL. ``function`` gets the text column batch
    by batch and gives the found columns of each batch.
    """
    rows = df.select(F.struct(*[F.col(quoted(c)) for c in carry]).alias("doc"), F.col(quoted(text)).cast("string").alias("text"))
    schema = T.StructType([rows.schema["doc"], *T.StructType.fromDDL(found).fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Array] = []

        def texts() -> Iterator[pa.Array]:
            for batch in batches:
                held.append(batch.column(0))
                yield batch.column(1)

        for columns in function(texts()):
            yield pa.RecordBatch.from_arrays([held.pop(0), *columns], names=names)

    return rows.mapInArrow(run, schema)


def keep_table(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    What follows starts from the files, so a lost executor repeats none of the
    work before them.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, job)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
