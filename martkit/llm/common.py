"""Pieces the text operators share: functions over text columns, lineage cuts and tokenizer files."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from martkit.session import checkpoint_dir

# Texts handed to one call inside a task: few enough that temporary objects stay small.
SLICE_ROWS = 256
SLICE_CHARS = 1 << 20


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    """The texts (null as empty) in short lists; a text above the limit comes alone."""
    part: list[str] = []
    chars = 0
    for value in texts:
        text = value.as_py() or ""
        if part and (len(part) >= SLICE_ROWS or chars + len(text) > SLICE_CHARS):
            yield part
            part, chars = [], 0
        part.append(text)
        chars += len(text)
    if part:
        yield part


def text_function(start: Callable[[], Callable[[list[str]], list | dict]], result: str | DataType):
    """A Spark function of one text column that is computed list by list inside the tasks.

    ``start`` runs once per task and returns the function that maps a list of
    texts to a list of values, or to a dict of lists for a struct. Null texts
    are passed as empty ones, so the function gives a value for every row.
    """
    kind = result if isinstance(result, DataType) else DataType.fromDDL(result)
    arrow = to_arrow_type(kind)

    def to_array(values: list | dict) -> pa.Array:
        if isinstance(kind, StructType):
            columns = [pa.array(values[f.name], type=f.type) for f in arrow]
            return pa.StructArray.from_arrays(columns, fields=list(arrow))
        return pa.array(values, type=arrow)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _IN_USE.clear()
        compute = start()
        for name in _OF_WORKER.keys() - _IN_USE:  # left by earlier jobs
            del _OF_WORKER[name]
        for texts in batches:
            yield pa.concat_arrays([to_array([] if not isinstance(kind, StructType) else {f.name: [] for f in arrow})]
                                   + [to_array(compute(part)) for part in _slices(texts)])

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, returnType=kind)


_OF_WORKER: dict[str, tuple] = {}
_IN_USE: set[str] = set()


def kept_in_worker(name: str, key: object, make: Callable[[], object]) -> object:
    """The object made for ``key``, kept for the worker's next tasks; one object per ``name`` at a time.

    It is dropped when the worker starts on a text function that doesn't ask for it.
    """
    _IN_USE.add(name)
    if name not in _OF_WORKER or _OF_WORKER[name][0] != key:
        _OF_WORKER.pop(name, None)
        _OF_WORKER[name] = (key, make())
    return _OF_WORKER[name][1]


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage, survives lost executors, and gives Spark the true size
    of the table, so that it broadcasts small ones and shuffles large ones.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(labels: DataFrame, limit: int, id_column: str = "doc_id") -> DataFrame:
    """At most ``limit`` different rows of ``labels``, chosen by a hash of their id, small enough to send to every task.

    Rows without id or with a null label are left out.
    """
    chosen = labels.dropna().distinct().orderBy(F.xxhash64(id_column), *labels.columns).limit(limit)
    return F.broadcast(stored(chosen))


def read_documents(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder`` (default: the folder TOKENIZER_DIR names).

    The content, a few megabytes, is sent to the tasks, so only the driver needs the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
