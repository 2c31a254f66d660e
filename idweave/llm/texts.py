"""Shared steps of the text operators: whole texts in Arrow batches, new columns out."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Texts are worked on in groups of about this many bytes, so that arrays with
# several numbers per byte stay small.  A longer text forms a group alone.
GROUP_BYTES = 1 << 20
BATCH_TEXTS = 1000  # rows that Spark and Python exchange at once

# Work on one group: UTF-8 texts (None for null) in, one sequence per new column out.
GroupWork = Callable[[list[bytes | None]], Sequence[Sequence]]


def limit_batches(docs: DataFrame) -> None:
    """Have this session exchange at most BATCH_TEXTS rows at once with Python.

    The usual 10,000 rows suit short values.  With whole texts, such a batch is
    held several times over by both sides of every running task.
    """
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= BATCH_TEXTS:
        conf.set(name, str(BATCH_TEXTS))


def add_text_columns(docs: DataFrame, ddl: str, start: Callable[[], GroupWork], text: str = "text") -> DataFrame:
    """``docs`` with the columns named in ``ddl``, derived from each whole text.

    ``start`` runs once per task and returns the function for a group of texts.
    All other columns pass through; one that has a new column's name is replaced.
    """
    limit_batches(docs)
    schema = StructType.fromDDL(ddl)
    types = to_arrow_schema(schema)

    @F.arrow_udf(returnType=schema)
    def derive(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = start()
        for batch in batches:
            groups = [pa.StructArray.from_arrays(
                [arrow_values(values, field.type) for values, field in zip(work(group), types, strict=True)],
                fields=list(types)) for group in grouped(batch.cast(pa.binary()).to_pylist())]
            yield pa.concat_arrays(groups) if groups else pa.array([], pa.struct(list(types)))

    derived = free_name(docs.columns, "derived")
    kept = [column(c) for c in docs.columns if c not in schema.names]
    return (docs.withColumn(derived, derive(column(text)))
            .select(*kept, *[F.col(derived)[name].alias(name) for name in schema.names]))


def arrow_values(values: Sequence, kind: pa.DataType) -> pa.Array:
    """An Arrow array of these values; bytes given as a string pass unchanged, also where they are not valid UTF-8."""
    return pa.array(values, pa.binary()).view(kind) if pa.types.is_string(kind) else pa.array(values, kind)


def grouped(texts: list[bytes | None]) -> Iterator[list[bytes | None]]:
    """Consecutive texts in groups of about GROUP_BYTES."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or b"") + 1
        if size >= GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def column(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(taken: Sequence[str], wish: str) -> str:
    """``wish``, lengthened until no column has that name in any letter case."""
    lower = {name.lower() for name in taken}
    while wish.lower() in lower:
        wish += "_"
    return wish


def word_numbers(words: list[bytes]) -> np.ndarray:
    """A 32-bit number for each word, the same on every machine."""
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words))


def fold_of(doc_id: Column, folds: int = 4) -> Column:
    """The document's fold, from a checksum of its id written as text; null ids belong to fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def even_sample(rows: DataFrame, by: str, values: Sequence, key: str, most: int) -> DataFrame:
    """At most ``most`` rows for each given value of ``by``: those whose hashed key is smallest, so reruns agree.

    Each task passes on no more than ``most`` rows per value.
    """
    parts = [rows.where(column(by) == value).orderBy(F.xxhash64(column(key)), column(key)).limit(most) for value in values]
    return reduce(DataFrame.unionByName, parts)
