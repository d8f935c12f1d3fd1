"""Operators that run caller-supplied logic.

Callers pass Spark ``Column`` functions wherever they can (they stay in the
JVM); the pandas forms below exist for logic a column expression cannot
state and move data to Python in Arrow batches, never row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def window_apply(df: DataFrame, time_col: str, size: str, keys: list[str], fields: list[str],
                 fn: Callable[[Column], list[Column]]) -> DataFrame:
    """Call ``fn`` with each tumbling window's rows as an array of structs.

    ``fn`` returns output columns built from the array; the window bounds are
    ``window_start`` and ``window_end``.
    """
    grouped = df.groupBy(*keys, F.window(F.col(time_col), size).alias("_w")).agg(
        F.collect_list(F.struct(*fields)).alias("_rows"))
    return grouped.select(*keys, F.col("_w.start").alias("window_start"),
                          F.col("_w.end").alias("window_end"), *fn(F.col("_rows")))


# ------------------------------------------------------------- scalar maps

def map_column(df: DataFrame, fn, out: str, return_type: str | None = None,
               inputs: list[str] | None = None) -> DataFrame:
    """Add ``out`` computed by a caller function of one row's columns.

    ``fn`` is either a function of Columns returning a Column (stays in the
    JVM), or, with ``return_type``, a pandas function of Series returning a
    Series, run as an Arrow-batched ``pandas_udf``.
    """
    inputs = inputs or []
    if return_type is None:
        return df.withColumn(out, fn(*[F.col(c) for c in inputs]))
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(out, udf(*[F.col(c) for c in inputs]))


def filter_by(df: DataFrame, predicate, inputs: list[str] | None = None,
              vectorized: bool = False) -> DataFrame:
    """Keep rows for which a caller predicate is true (Column or pandas form)."""
    inputs = inputs or []
    if not vectorized:
        return df.filter(predicate(*[F.col(c) for c in inputs]))
    udf = F.pandas_udf(predicate, "boolean")
    return df.filter(udf(*[F.col(c) for c in inputs]))


def key_by(df: DataFrame, extractor, inputs: list[str], out: str = "key",
           return_type: str | None = None) -> DataFrame:
    """Tag rows with a key computed by a caller function, ready for ``groupBy``."""
    return map_column(df, extractor, out, return_type, inputs)


# ------------------------------------------------------------- flat maps

def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Turn each row into zero or more rows with a pandas function.

    ``fn`` receives an Arrow batch of rows as a pandas DataFrame and returns
    the output rows for the batch; it must not depend on how rows are
    batched.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def map_with_setup(df: DataFrame, setup: Callable[[], object],
                   fn: Callable[[pd.DataFrame, object], pd.DataFrame], schema: str) -> DataFrame:
    """A batch map whose ``setup`` runs once per task, before its first batch.

    Typical setup loads a small lookup file from shared storage; its result
    is passed to ``fn`` with every batch of the task.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = None
        for batch in batches:
            if resource is None:
                resource = setup()
            yield fn(batch, resource)

    return df.mapInPandas(run, schema)


# ------------------------------------------------------------- reduce / aggregate

#: Accumulators that a task holds before it passes them on.
HELD_ACCUMULATORS = 200_000

_NULLABLE = {pa.int8(): pd.Int8Dtype(), pa.int16(): pd.Int16Dtype(), pa.int32(): pd.Int32Dtype(),
             pa.int64(): pd.Int64Dtype(), pa.bool_(): pd.BooleanDtype()}


def reduce_values(df: DataFrame, keys: list[str], value: str,
                  fn: Callable[[pd.Series, pd.Series], pd.Series], out: str = "reduced") -> DataFrame:
    """Combine each key's values with a caller function of two values.

    ``fn`` gets two Series and combines them element by element; it must be
    associative and commutative.  Null values are skipped; a key with only
    nulls has no row.  The result has the type of ``value``.
    """
    rows = df.filter(F.col(value).isNotNull()).select(*keys, F.col(value).alias(out))

    def merge(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({out: fn(a[out], b[out])})

    return _merged_by_key(rows, keys, merge)


def aggregate_values(df: DataFrame, keys: list[str], inputs: list[str], accumulator: str,
                     create: Callable[[pd.Index], pd.DataFrame],
                     add: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
                     merge: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
                     result: Callable[..., Column], out: str = "result") -> DataFrame:
    """Aggregate with caller create, add, merge and result steps.

    ``create(index)`` makes an empty accumulator for each entry of the index,
    with the columns of the schema ``accumulator``.  ``add`` puts one row of
    ``inputs`` into each accumulator, and ``merge`` joins two accumulators; both
    work on whole frames, row by row, and ``merge`` must be associative and
    commutative.  ``result`` turns the accumulator's Columns into one Column.
    """
    fields = df.sparkSession.createDataFrame([], accumulator).schema
    rows = df.select(*keys, *[F.col(c).alias(f"_in_{c}") for c in inputs])
    schema = StructType([*df.select(*keys).schema, *fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas(types_mapper=_NULLABLE.get)
            values = frame[[f"_in_{c}" for c in inputs]].set_axis(inputs, axis=1)
            added = add(create(frame.index), values)
            yield pa.RecordBatch.from_pandas(pd.concat([frame[keys], added], axis=1), arrow, preserve_index=False)

    merged = _merged_by_key(rows.mapInArrow(run, schema), keys, merge)
    return merged.select(*keys, result(*[F.col(c) for c in fields.names]).alias(out))


def _merged_by_key(rows: DataFrame, keys: list[str], merge: Callable) -> DataFrame:
    """One row per key, whose other columns are merged.

    Each task first merges its own rows, batch by batch, so that little more than
    a row per key and task is shuffled, however many rows a key has.  The rows of a
    key then arrive one after the other and are merged as they come; a task
    never holds all rows of a key.
    """
    schema = to_arrow_schema(rows.schema)
    columns = [c for c in rows.columns if c not in keys]

    def fold(frame: pd.DataFrame) -> pd.DataFrame:
        """Merge neighbours of the same key until one row of each key is left."""
        number = frame.groupby(keys, dropna=False, sort=False).ngroup().to_numpy()
        order = np.argsort(number, kind="stable")
        number, frame = number[order], frame.iloc[order].reset_index(drop=True)
        while len(number) and (number[1:] == number[:-1]).any():
            first = np.concatenate(([True], number[1:] != number[:-1]))
            place = np.arange(len(number)) - np.maximum.accumulate(np.where(first, np.arange(len(number)), 0))
            second = np.flatnonzero(place % 2 == 1)
            both = merge(frame.loc[second - 1, columns].reset_index(drop=True),
                         frame.loc[second, columns].reset_index(drop=True))
            alone = np.setdiff1d(np.flatnonzero(place % 2 == 0), second - 1)
            merged = pd.concat([frame.loc[second - 1, keys].reset_index(drop=True), both[columns]], axis=1)
            at = np.concatenate((second - 1, alone))
            order = np.argsort(at, kind="stable")
            frame = pd.concat([merged, frame.loc[alone]], ignore_index=True).iloc[order].reset_index(drop=True)
            number = number[at[order]]
        return frame

    def merged(batches: Iterator[pa.RecordBatch], hold: int) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            frame = batch.to_pandas(types_mapper=_NULLABLE.get)
            held = fold(frame if held is None else pd.concat([held, frame], ignore_index=True))
            if len(held) > hold:  # the last key may go on in the next batch
                yield pa.RecordBatch.from_pandas(held.iloc[:-1], schema, preserve_index=False)
                held = held.iloc[-1:]
        if held is not None and len(held):
            yield pa.RecordBatch.from_pandas(held, schema, preserve_index=False)

    partial = rows.mapInArrow(lambda batches: merged(batches, HELD_ACCUMULATORS), rows.schema)
    together = partial.repartition(*keys).sortWithinPartitions(*keys)
    return together.mapInArrow(lambda batches: merged(batches, 1), rows.schema)


# ------------------------------------------------------------- keyed process

def keyed_process(df: DataFrame, keys: list[str], order: list[str],
                  process: Callable, output_schema: str) -> DataFrame:
    """Run caller per-key logic over each key's rows in order, with state.

    ``process(key, rows, state)`` is called with consecutive chunks of one
    key's rows (a pandas DataFrame in ``order``) and the state returned by
    the previous call for that key (``None`` first); it returns
    ``(output rows, new state)``.  Rows are hash partitioned by key and
    sorted inside each partition, and the function sees them as a stream of
    Arrow batches, so memory holds one batch and the state, never a whole
    key.  The streaming form of the same interface is ``applyInPandasWithState``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            if batch.empty:
                continue
            # Each key column is compared on its own, which keeps 64-bit keys exact.
            changed = np.ones(len(batch), dtype=bool)
            changed[1:] = False
            for k in keys:
                column = batch[k].to_numpy()
                changed[1:] |= column[1:] != column[:-1]
            boundaries = changed.nonzero()[0]
            starts = list(boundaries) + [len(batch)]
            for a, b in zip(starts[:-1], starts[1:]):
                chunk = batch.iloc[a:b]
                key = tuple(chunk[k].iloc[0] for k in keys)
                if key != current:
                    current, state = key, None
                out, state = process(key, chunk.reset_index(drop=True), state)
                if out is not None and len(out):
                    yield out

    ordered = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return ordered.mapInPandas(run, output_schema)


# ------------------------------------------------------------- custom sink

def deliver_batches(sink: Callable[[DataFrame, int], None], ledger: str):
    """Wrap a caller sink for ``foreachBatch`` so each batch is delivered once.

    After ``sink(batch, batch_id)`` succeeds, an empty marker file
    ``<ledger>/batch_id=<id>`` records it; a batch replayed after a restart
    finds its marker and is skipped.  The sink itself should still be
    idempotent per ``batch_id`` for a failure between its write and the
    marker.
    """

    def deliver(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marker = f"{ledger}/batch_id={batch_id}"
        path = spark._jvm.org.apache.hadoop.fs.Path(marker)
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.exists(path):
            return
        sink(batch, batch_id)
        fs.create(path, False).close()

    return deliver
