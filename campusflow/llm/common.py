"""Helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import campusflow
from campusflow.session import work_path

NO_ID = -(2**63)
_ARCHIVE = "campusflow.zip"
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ship_package(spark: SparkSession) -> None:
    """Send this package's code to the executors, once for each session."""
    sc = spark.sparkContext
    if _ARCHIVE not in sc._python_includes:
        package = Path(campusflow.__file__).parent
        archive = Path(tempfile.mkdtemp(prefix="campusflow-code-")) / _ARCHIVE
        with zipfile.ZipFile(archive, "w") as out:
            for file in package.rglob("*.py"):
                out.write(file, file.relative_to(package.parent))
        sc.addPyFile(str(archive))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor repeats no earlier
    work and several steps share one computation. Shuffle files of the write are
    freed when it ends.
    """
    path, conf = work_path(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(_FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(docs: DataFrame, text_col: str, keep: dict[str, str] | list[str], returns: str,
              function: Callable[..., list], also: str | None = None) -> DataFrame:
    """Add columns computed from whole texts, in Arrow batches.

    ``function`` takes the UTF-8 texts of a piece of a batch and gives one list or
    array for each column of ``returns`` (a DDL string). ``keep`` names the columns
    passed through untouched, as a list or as {name in docs: new name}; columns
    in neither place are left behind at the scan. With ``also``, the function takes
    the values of that column as well.
    """
    ship_package(docs.sparkSession)
    names = keep if isinstance(keep, dict) else {c: c for c in keep}
    new = StructType.fromDDL(returns)
    sent = list(names).index(text_col) if text_col in names else None  # a text that is kept travels once
    rows = docs.select(*[docs[f"`{c}`"].alias(f"keep{i}") for i, c in enumerate(names)],
                       *([docs[f"`{also}`"].alias("also")] if also else []),
                       *([docs[f"`{text_col}`"].cast("binary").alias("text")] if sent is None else []))
    kept = len(names)
    out = StructType([*rows.schema.fields[:kept], *new.fields])
    types = [f.type for f in to_arrow_schema(new)]
    labels = [f.name for f in out.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sent is not None:
            batches = (b.append_column("text", b.column(sent).cast(pa.binary())) for b in batches)
        for batch in blocks(batches):
            made = function(*[batch.column(name).to_pylist() for name in ("text", "also")[:1 + bool(also)]])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:kept], *[pa.array(x, t) for x, t in zip(made, types)]], labels)

    return rows.mapInArrow(run, out).toDF(*names.values(), *[f.name for f in new.fields])


def id_key(column: Column) -> Column:
    """The id as a join key, with one key for all rows that have none."""
    return F.coalesce(column.cast("long"), F.lit(NO_ID))


def blocks(batches: Iterable[pa.RecordBatch], max_bytes: int = 4_000_000, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts or bytes in ``column`` of each piece stay small.

    A single longer one forms a piece of its own.
    """
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start = size = 0
        for i, n in enumerate(sizes):
            if size and size + n > max_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if start < len(sizes):
            yield batch.slice(start)


def number_rows(docs: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``docs`` stored with a key of its own for each row, and the name of the key's column."""
    key = "_row"
    while key in docs.columns:
        key += "_"
    return staged(docs.withColumn(key, F.monotonically_increasing_id()), name), key


def keep_rows(numbered: DataFrame, key: str, kept: DataFrame) -> DataFrame:
    """The rows of ``numbered`` whose key is in ``kept`` (column ``row``), without the key."""
    return numbered.join(kept.select(F.col("row").alias(key)), key, "left_semi").drop(key)
