"""Periodic runs: stretches of text that repeat the same few words over and over.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are equal) that holds at least four periods and six words, and that no
neighbouring word extends. Generated junk, broken tables and stuck crawlers
leave such runs; collapsing one keeps its first period.

Runs are found by seed and extend, for all texts of a batch at once. In a run of
period ``q`` each word equals the one ``q`` further on for at least three periods.
Lags are searched in octaves from ``low`` to ``2 * low - 1``: any such stretch
holds a gram of ``2 * low`` words that starts at a multiple of ``low``, so grams
are indexed there only. A gram is paired with its next occurrence in the same
text alone. By the periodicity lemma that one lies a whole period on, as the gram
is no shorter than the period. Work per octave is therefore in proportion to the
text, also where one gram fills it. Each pair is a point on the diagonal of its
lag and is extended both ways; a table holds how far each lag is covered, so the
other seeds of a stretch are not extended again.

Defined results:

- A null, empty or blank text has no words and no runs; its collapsed text is empty.
- Every row is looked at by itself: rows that repeat an id or a text, and rows
  without an id, give a result each.
- An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.words import hash_words, mix, slices, utf8_bytes

LEAST_WORDS = 6
LEAST_PERIODS = 4
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _seeds(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and lags of grams that occur again, one octave of lags at a time.

    Of neighbouring seeds with the same lag, which lie on one stretch, only the
    first is returned.
    """
    grams, size, low = words, 1, 1
    while low * LEAST_PERIODS <= longest:
        while size < max(4, 2 * low) and len(grams) > size:
            grams = mix(grams[:-size] * _ODD + grams[size:])
            size *= 2
        count = len(grams) // low - 1
        if size < max(4, 2 * low) or count < 1:
            return
        # the windows searched from neighbouring seeds lie side by side
        again = grams[low : low + count * low].reshape(count, low) == grams[: count * low : low, None]
        hit = np.flatnonzero(again.any(1))
        lag = again[hit].argmax(1) + low
        first = np.ones(len(hit), dtype=bool)
        first[1:] = (np.diff(hit) > 1) | (np.diff(lag) != 0)
        yield hit[first] * low, lag[first]
        low *= 2


def _equal_words(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on, going by ``step``, equal the one ``lag`` further on."""
    found, size = 0, 16
    while True:
        low = at + found if step > 0 else max(at - found - size + 1, 0)
        high = min(at + found + size, len(words) - lag) if step > 0 else at - found + 1
        if low >= high:
            return found
        differ = np.flatnonzero(words[low:high] != words[low + lag : high + lag])
        if len(differ):
            return found + int(differ[0] if step > 0 else high - low - 1 - differ[-1])
        found += high - low
        size *= 2


def _has_shorter_period(words: np.ndarray, start: int, period: int) -> bool:
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            part = period // factor
            if (words[start : start + period] == words[start + part : start + part + period]).all():
                return True
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return False


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs among word hashes, by start and period.

    ``longest`` is the length of the longest text among them.
    """
    runs, covered = [], {}
    for positions, lags in _seeds(words, longest):
        for at, lag in zip(positions.tolist(), lags.tolist(), strict=True):
            if at < covered.get(lag, 0):
                continue
            start = at - _equal_words(words, at - 1, lag, -1)
            end = at + _equal_words(words, at, lag, 1)
            covered[lag] = end
            length = end - start + lag
            if length >= max(LEAST_WORDS, LEAST_PERIODS * lag) and not _has_shorter_period(words, start, lag):
                runs.append((start, length, lag))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            hashes, begins = hash_words(batch.column("text"))
            counts = np.diff(begins)
            rows = np.arange(len(counts))
            # a mark of its own after each text keeps stretches from crossing over
            words = np.empty(len(hashes) + len(counts), dtype=np.uint64)
            first = begins[:-1] + rows
            marks = begins[1:] + rows
            inside = np.ones(len(words), dtype=bool)
            inside[marks] = False
            words[inside], words[marks] = hashes, mix(rows.astype(np.uint64) + _ODD)
            runs: list[list[dict]] = [[] for _ in rows]
            change = np.zeros(len(words) + 1, dtype=np.int64)
            for start, length, period in find_runs(words, int(counts.max(initial=0))):
                row = int(np.searchsorted(first, start, side="right")) - 1
                runs[row].append({"start": start - int(first[row]), "length": length, "period": period})
                change[start + period] += 1
                change[start + length] -= 1
            kept = np.cumsum(change) == 0
            raw, offsets = utf8_bytes(batch.column("text"))
            data, texts = raw.tobytes(), []
            for row in rows:
                own = data[offsets[row] : offsets[row + 1]].split()
                if runs[row]:
                    own = [own[k] for k in np.flatnonzero(kept[first[row] : marks[row]])]
                texts.append(b" ".join(own).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(runs, pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")]))), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "runs", "text"],
            )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``): ``doc_id``, its number
    of words, its ``runs`` by start and period (positions count words from 0), and
    the ``text`` without the repetitions, its words joined by one space. A word goes
    if any run contains it after the run's first period. Other columns are not carried."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    return rows.mapInArrow(_collapse, f"doc_id long, n_words long, runs {RUNS}, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """The strongest run of each document, with digests of all its runs and of its
    collapsed text, to compare corpora without their texts.

    The strongest run holds the most periods; of equals the first one counts, then
    the one with the shorter period. Documents without a run have nulls there.
    """
    stronger = lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a)
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    best = F.aggregate("runs", F.try_element_at("runs", F.lit(1)), stronger)
    found = collapse_runs(docs).withColumn("best", best)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform("runs", lambda r: F.concat(line(r), F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
