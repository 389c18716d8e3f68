"""Stored tables: Parquet files and a short list of those that count.

Every write goes to a new folder, ``<table>/segment=<id>/<column>=<value>/``,
which readers ignore until a new version of the list, ``<table>/_live/<n>``,
names its parts.  Appending, replacing, expiring and merging files therefore
each take effect in one step, and a stop before it changes nothing.  Each
table has a single writer at a time.

Replaced files stay until :func:`reclaim` removes those that this run wrote.
Files of other runs are never removed; :func:`superseded` lists them for
whoever owns the storage.
"""

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Segments written by this process in this run; only these may be removed.
_WRITTEN = set()


@dataclass(frozen=True)
class Part:
    """The rows that one write gave one value of the partition column.
    ``place`` is its folder within the segment, such as event_date=2026-02-05,
    empty for an unpartitioned table."""

    segment: str
    place: str
    batch: str
    files: int
    size: int

    @property
    def value(self) -> str:
        return self.place.partition("=")[2]

    @property
    def folder(self) -> str:
        return f"segment={self.segment}" + (f"/{self.place}" if self.place else "")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path``."""
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def read_folder(spark: SparkSession, path: str, schema) -> DataFrame:
    """A plain folder of Parquet files with its declared schema; empty when
    absent."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def touched_values(rows: DataFrame, col: str) -> list:
    """Distinct values of a low-cardinality column (such as a date) of a
    batch; only this short list reaches the driver."""
    return [r[0] for r in rows.select(col).where(F.col(col).isNotNull()).distinct().collect()]


# -------------------------------------------------------------- the live list

def _versions(spark: SparkSession, path: str) -> list:
    fs, folder = _fs(spark, f"{path}/_live")
    if not fs.exists(folder):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    return sorted(int(n) for n in names if n.isdigit())


def _live(spark: SparkSession, path: str) -> tuple:
    """Newest version number, live parts and the table's notes."""
    versions = _versions(spark, path)
    if not versions:
        return 0, [], {}
    fs, file = _fs(spark, f"{path}/_live/{versions[-1]}")
    stream = fs.open(file)
    content = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    stream.close()
    return versions[-1], [Part(**p) for p in content["parts"]], content["notes"]


def live_parts(spark: SparkSession, path: str) -> list:
    """The parts that make up the table now."""
    return _live(spark, path)[1]


def notes(spark: SparkSession, path: str) -> dict:
    """Small facts stored with the table, such as how far it has expired."""
    return _live(spark, path)[2]


def commit(spark: SparkSession, path: str, keep: Callable[[Part], bool] = lambda part: True,
           added: Iterable[Part] = (), **new_notes) -> None:
    """Switch the table, in one step, to the live parts that ``keep`` accepts
    and the ``added`` ones."""
    version, parts, old_notes = _live(spark, path)
    parts = [p for p in parts if keep(p)] + list(added)
    content = json.dumps({"parts": [asdict(p) for p in parts], "notes": old_notes | new_notes})
    fs, unfinished = _fs(spark, f"{path}/_live/.{uuid.uuid4().hex}")
    stream = fs.create(unfinished)
    stream.write(bytearray(content.encode()))
    stream.close()
    if not fs.rename(unfinished, _fs(spark, f"{path}/_live/{version + 1}")[1]):
        raise RuntimeError(f"another writer changed {path}")


# -------------------------------------------------------------------- reading

def read_table(spark: SparkSession, path: str, schema, values: list = None) -> DataFrame:
    """The table at ``path`` with its declared schema; empty when absent.
    With ``values``, only their parts are listed and read."""
    names = None if values is None else {str(v) for v in values}
    return read_parts(spark, path, schema, [p for p in live_parts(spark, path) if names is None or p.value in names])


def read_parts(spark: SparkSession, path: str, schema, parts: list) -> DataFrame:
    """Some parts of the table at ``path``."""
    folders = [f"{path}/{p.folder}" for p in parts]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.fieldNames())


# -------------------------------------------------------------------- writing

def _clustered(rows: DataFrame, column: str, sort_cols: list, partitions: int = None) -> DataFrame:
    """Range-partition rows on (date, sort columns) and sort each task's
    rows: a busy date is split over many tasks, and each file holds a
    sorted range, so min/max statistics prune symbol and time filters."""
    if not sort_cols:
        return rows
    keys = [column, *sort_cols]
    # Without a count, adaptive execution sizes the partitions from the data.
    placed = rows.repartitionByRange(partitions, *keys) if partitions else rows.repartitionByRange(*keys)
    return placed.sortWithinPartitions(*keys)


def write_parts(spark: SparkSession, rows: DataFrame, path: str, schema, column: str = None,
                sort_cols: list = (), batch: str = "", partitions: int = None) -> list:
    """Write rows to a new segment, which no reader sees before :func:`commit`;
    returns its parts."""
    segment = uuid.uuid4().hex[:16]
    folder = f"{path}/segment={segment}"
    _WRITTEN.add(folder)
    out = _clustered(rows.select(*schema.fieldNames()), column, list(sort_cols), partitions).write
    (out.partitionBy(column) if column else out).parquet(folder)
    fs, root = _fs(spark, folder)
    parts = []
    for status in fs.listStatus(root) if column else [fs.getFileStatus(root)]:
        if status.isDirectory():
            place = status.getPath().getName() if column else ""
            files = [f.getLen() for f in fs.listStatus(status.getPath()) if f.getPath().getName().startswith("part-")]
            if files:
                parts.append(Part(segment, place, batch, len(files), sum(files)))
    return parts


def append_new_keys(spark: SparkSession, rows: DataFrame, path: str, schema, key: list,
                    column: str, sort_cols: list = ()) -> list:
    """Append the rows whose ``key`` the table lacks; returns their parts.
    Only the dates of the batch are read, and the batch must hold one row per
    key.  Null key values never match, so rows must have non-null keys (the
    table checks guarantee it)."""
    dates = touched_values(rows, column)
    if not dates:
        return []
    stored = read_table(spark, path, schema, dates).select(*key)
    # Keys of this batch that are already stored: the stored side is only
    # scanned, and the batch's keys are broadcast when their measured size
    # allows, so a small batch never shuffles a whole day of stored keys.
    known = stored.join(rows.select(*key).distinct(), key, "left_semi")
    fresh = rows.join(known, key, "left_anti")
    parts = write_parts(spark, fresh, path, schema, column, sort_cols)
    commit(spark, path, added=parts)
    return parts


def replace_values(spark: SparkSession, rows: DataFrame, path: str, schema, column: str, values: list,
                   sort_cols: list = ()) -> None:
    """Let ``rows`` take the place of all rows whose ``column`` is one of
    ``values``."""
    names = {str(v) for v in values}
    parts = write_parts(spark, rows, path, schema, column, sort_cols)
    commit(spark, path, lambda p: p.value not in names, parts)


def replace_batch(spark: SparkSession, rows: DataFrame, path: str, schema, column: str, batch: str,
                  settles: Callable[[Part], bool] = None) -> list:
    """Let ``rows`` take the place of what an earlier try of ``batch`` wrote,
    and of the parts that ``settles`` names; returns their parts."""
    parts = write_parts(spark, rows, path, schema, column, batch=batch)
    commit(spark, path, lambda p: p.batch != batch and not (settles and settles(p)), parts)
    return parts


def replace_table(spark: SparkSession, rows: DataFrame, path: str, schema, **new_notes) -> None:
    """Let ``rows`` be the whole of an unpartitioned table."""
    commit(spark, path, lambda p: False, write_parts(spark, rows, path, schema), **new_notes)


# --------------------------------------------------------------------- upkeep

def compact(spark: SparkSession, path: str, schema, column: str, sort_cols: list,
            file_bytes: int = 128 << 20) -> list:
    """Merge the files of every date that has more than its size calls for,
    in one pass over such dates.  Returns ``(value, files before, files
    after)`` for each date.  A date that would not end with fewer files keeps
    them."""
    def totals(parts: list) -> dict:
        found = {}
        for p in parts:
            files, size = found.get(p.value, (0, 0))
            found[p.value] = files + p.files, size + p.size
        return found

    before = totals(live_parts(spark, path))
    wanted = {v: max(1, -(-size // file_bytes)) for v, (_, size) in before.items()}
    crowded = [v for v, (files, _) in before.items() if files > wanted[v]]
    if crowded:
        rows = read_table(spark, path, schema, crowded)
        parts = write_parts(spark, rows, path, schema, column, sort_cols, partitions=sum(wanted[v] for v in crowded))
        better = {v for v, (files, _) in totals(parts).items() if files < before[v][0]}
        commit(spark, path, lambda p: p.value not in better, [p for p in parts if p.value in better])
    after = totals(live_parts(spark, path))
    return [(v, files, after[v][0]) for v, (files, _) in sorted(before.items())]


def superseded(spark: SparkSession, path: str) -> list:
    """Folders of the table that no reader needs any more."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    live, found = {p.folder for p in live_parts(spark, path)}, []
    needed = {folder.partition("/")[0] for folder in live}
    for segment in (s.getPath().getName() for s in fs.listStatus(root)):
        if segment.startswith("segment=") and segment not in needed:
            found.append(f"{path}/{segment}")
        elif segment in needed and segment not in live:
            places = [s.getPath().getName() for s in fs.listStatus(_fs(spark, f"{path}/{segment}")[1]) if s.isDirectory()]
            found += [f"{path}/{segment}/{place}" for place in places if f"{segment}/{place}" not in live]
    return found


def reclaim(spark: SparkSession, path: str) -> list:
    """Remove the superseded folders that this run wrote, once no DataFrame
    made before the last change is needed.  Returns those left to the owner of
    the storage, which other runs wrote."""
    left = []
    for folder in superseded(spark, path):
        if any(folder == made or folder.startswith(made + "/") for made in _WRITTEN):
            fs, hpath = _fs(spark, folder)
            fs.delete(hpath, True)
        else:
            left.append(folder)
    return left
