"""Line dedup with a suffix array over the lines of the whole corpus.

Every document is a sequence of line ids. Its suffixes are sorted by distributed
prefix doubling: ranks by the first line, then by two lines, four and so on, each
round made of pairs of ranks from the round before. Suffixes of equal rank form an
interval of the array with that longest common prefix: a repeated run of lines.
Lines that occur once drop out before the first round, and doubling stops at the
longest run that must be told apart.

A run counts when it has at least ``MIN_WORDS`` words. The copy in the smallest
``doc_id``, or the first within a document, stays; the lines of all later copies go.
Only the shortest such runs that start at a line, and the shortest that end at one,
are looked up. Overlapping runs join: the first kind covers a maximal run but for its
last few words, the second kind covers these, so maximal runs go as a whole.

Defined results:

- Lines end at a newline; space at their ends does not tell them apart. Blank lines
  belong to no run and stay.
- A null text stays null and has no lines.
- Rows without an id count as one document after all others; so do rows that repeat
  an id and a text, which are cleaned alike.
- Other columns of the documents are kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citypulse.llm.tables import Steps, read_corpus

MIN_WORDS = 8
LAST_ID = (1 << 63) - 1
POSITION = "id long, version long, pos int"


def _lines(text: str | None) -> tuple[list[str], list[int]]:
    """All lines of a text and the places of those that are not blank."""
    lines = [] if text is None else text.split("\n")
    return lines, [i for i, line in enumerate(lines) if not line.isspace() and line]


def _positions(min_words: int):
    """A row for each line that is not blank, with the number of lines a run from
    here must have (``need``), and has at most if it is the shortest one to its end
    (``most``). Both are 0 where too few words are left."""

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(7)]
            for id_, version, text in zip(*map(_values, batch.columns), strict=True):
                lines, filled = _lines(text)
                if not filled:
                    continue
                ends = np.cumsum([len(lines[i].split()) for i in filled])
                starts = np.concatenate([[0], ends[:-1]])
                last = np.searchsorted(ends, starts + min_words)
                digest = b"".join(hashlib.blake2b(lines[i].strip().encode(), digest_size=16).digest() for i in filled)
                ids = np.frombuffer(digest, dtype=np.int64).reshape(-1, 2)
                here = np.arange(len(ends))
                need = np.where(last < len(ends), last - here + 1, 0)
                # longer runs are the shortest to their ends while the lines after this one have too few words
                most = np.where(need > 0, np.maximum(need, np.searchsorted(ends, ends + min_words) - here), 0)
                n = len(filled)
                rows = ([id_] * n, [version] * n, range(n), need.tolist(), most.tolist(), ids[:, 0].tolist(), ids[:, 1].tolist())
                for column, values in zip(columns, rows, strict=True):
                    column.extend(values)
                if len(columns[0]) > 100_000:
                    yield _line_batch(columns)
                    columns = [[] for _ in range(7)]
            yield _line_batch(columns)

    return positions


def _values(column: pa.Array) -> Iterator:
    return (x.as_py() for x in column)


def _line_batch(columns: list[list]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["id", "version", "pos", "need", "most", "h1", "h2"]
    )


def _ranked(rows: DataFrame, keys: list[str], steps: Steps) -> DataFrame:
    """Replace ``keys`` by ``rank``, their place in sorted order, keeping rows whose
    keys occur at several positions. ``first`` is the first of these positions."""
    place = F.struct("id", "version", "pos")
    known = rows.groupBy(*keys).agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    known = steps.store(known.drop("last").orderBy(*keys).withColumn("rank", F.monotonically_increasing_id()))
    return rows.join(known, keys).select("id", "version", "pos", "need", "most", "rank", "first")


def _at(offset: int):
    """Rank of the suffix ``offset`` lines further on in the same document."""
    here = Window.partitionBy("id", "version").orderBy("pos").rangeBetween(offset, offset)
    return F.max("rank").over(here)


def later_copies(docs: DataFrame, min_words: int, steps: Steps) -> DataFrame:
    """Runs to delete: ``id``, ``version``, ``pos`` and ``size``, the lines from there."""
    lines = steps.store(docs.select("id", "version", "text").mapInArrow(_positions(min_words), f"{POSITION}, need int, most int, h1 long, h2 long"))
    suffixes = steps.store(_ranked(lines, ["h1", "h2"], steps))
    later = F.struct("id", "version", "pos") > F.col("first")
    found = suffixes.where("need = 1").where(later).select("id", "version", "pos", F.lit(1).alias("size"))
    length = 1
    while length < min_words:
        # runs of up to twice the length: two overlapping prefixes cover them
        for size in range(length + 1, min(2 * length, min_words) + 1):
            runs = suffixes.withColumn("next", _at(size - length)).where(F.lit(size).between(F.col("need"), F.col("most")) & F.col("next").isNotNull())
            place = F.struct("id", "version", "pos")
            first = runs.groupBy("rank", "next").agg(F.min(place).alias("start"), F.max(place).alias("last")).where("start < last")
            runs = runs.join(first.drop("last"), ["rank", "next"]).where(place > F.col("start"))
            found = found.unionByName(runs.select("id", "version", "pos", F.lit(size).alias("size")))
        length *= 2
        if length >= min_words or not suffixes.where(F.col("most") > length).limit(1).count():
            break
        pairs = suffixes.withColumn("next", _at(length // 2)).where("next is not null").withColumnRenamed("rank", "this")
        suffixes = steps.store(_ranked(pairs.drop("first"), ["this", "next"], steps))
    return found


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the runs out of the texts."""
    for batch in batches:
        texts, lines_of, removed_of = [], [], []
        for text, runs in zip(_values(batch.column("text")), _values(batch.column("runs")), strict=True):
            lines, filled = _lines(text)
            gone = np.zeros(len(filled) + 1, dtype=np.int64)
            for run in runs or ():
                gone[run["pos"]] += 1
                gone[run["pos"] + run["size"]] -= 1
            drop = {filled[i] for i in np.flatnonzero(np.cumsum(gone)[:-1])}
            texts.append("\n".join(line for i, line in enumerate(lines) if i not in drop) if drop else text)
            lines_of.append(len(lines))
            removed_of.append(len(drop))
        kept = batch.drop_columns(["text", "runs"])
        yield pa.RecordBatch.from_arrays(
            [*kept.columns, pa.array(texts, pa.string()), pa.array(lines_of, pa.int32()), pa.array(removed_of, pa.int32())],
            [*kept.schema.names, "text", "n_lines", "n_removed"],
        )


def dedup_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut out of ``text``, and with
    ``n_lines`` and ``n_removed``."""
    steps = Steps(docs.sparkSession, "lines")
    docs = docs.drop("n_lines", "n_removed")
    identity = {"id": F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)), "version": F.xxhash64("text")}
    runs = later_copies(docs.select("doc_id", "text").withColumns(identity), min_words, steps).distinct()
    runs = runs.groupBy("id", "version").agg(F.collect_list(F.struct("pos", "size")).alias("runs"))
    runs = runs.select(F.col("id").alias("run_id"), F.col("version").alias("run_version"), "runs")
    # the caller's other columns travel in one, so that none meets a name used here
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    carried = docs.select(others, "text", identity["id"].alias("id"), identity["version"].alias("version"))
    joined = carried.join(runs, (F.col("id") == F.col("run_id")) & (F.col("version") == F.col("run_version")), "left").select("row", "text", "runs")
    result = joined.select("row", "text", F.lit(None).cast("int").alias("n_lines"), F.lit(None).cast("int").alias("n_removed"))
    cut = joined.mapInArrow(_without, result.schema).select("row.*", "text", "n_lines", "n_removed")
    return cut.select(*docs.columns, "n_lines", "n_removed")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the line runs that an earlier one has."""
    return dedup_lines(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
