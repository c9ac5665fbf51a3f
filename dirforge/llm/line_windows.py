"""Line deduplication over overlapping windows of up to three consecutive lines.

A passage that recurs is seen as a run of windows that recur. Windows have three
lines, or one or two that hold ``LONG_WORDS`` words or more. Each window's hash
is compared across the whole corpus; its first place (smallest document id, then
smallest line number) stays, and every later place marks its lines. Overlapping
marks merge, so a repeated passage of three lines or more, or of fewer but long
ones, goes as a whole, and short lines that merely look alike stay.

Only hashes and positions are shuffled until the marked lines of a document are
known. Two independent 64-bit hashes stand for a window, so that no two of a very
large corpus are mistaken for each other. The first place of a window is a partial aggregate, so a window that
stands in a third of all documents is reduced before the shuffle.

Defined results: null and empty texts and rows without an id are returned as
they are. Words are what whitespace separates. Windows of nothing but blank
lines never count. Rows with the same id are one document: the same place isn't
a repeat of itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3
#: Fewer lines than ``WINDOW`` count as a passage from this many words on.
LONG_WORDS = 50


def _window_hashes(lines: Column, words: Column, size: int) -> Column:
    """Hash of the window of ``size`` lines from every line on; null for those
    that don't count or pass the end of the text."""
    def window(line: Column, at: Column) -> Column:
        total = sum((F.get(words, at + i) for i in range(1, size)), F.get(words, at))
        own = [F.get(lines, at + i) for i in range(size)]
        both = F.struct(F.xxhash64(*own).alias("a"), F.xxhash64(F.lit("second"), *own).alias("b"))
        return F.when(total >= (1 if size == WINDOW else LONG_WORDS), both)

    return F.transform(lines, window)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the sorted ``line_numbers`` (from 0) that repeat an
    earlier passage, for documents that have any."""
    lines = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.split("text", "\n").alias("lines"))
    # Pieces between words, one more than there are words.
    words = F.transform("lines", lambda line: F.size(F.split(line, r"\S+")) - 1)
    sizes = range(1, WINDOW + 1)
    hashes = F.arrays_zip(*(_window_hashes(F.col("lines"), F.col("words"), n).alias(f"h{n}") for n in sizes))
    # The outer form, since for the other Spark adds a filter that counts all words again for each line.
    windows = (lines.select("doc_id", "lines", words.alias("words"))
               .select("doc_id", F.posexplode_outer(hashes).alias("line", "hashes"))
               .select("doc_id", "line", F.posexplode(F.array(*(F.col(f"hashes.h{n}") for n in sizes))).alias("more", "window"))
               .where(F.col("window").isNotNull()))
    place = F.struct("doc_id", "line")
    firsts = (windows.groupBy("window")
              .agg(F.min(place).alias("first"), F.max(place).alias("last"))
              .where(F.col("first") < F.col("last")).select("window", "first"))
    later = windows.join(firsts, "window").where(place > F.col("first"))
    covered = F.flatten(F.collect_list(F.sequence("line", F.col("line") + F.col("more"))))
    return later.groupBy("doc_id").agg(F.array_sort(F.array_distinct(covered)).alias("line_numbers"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` with repeated passages cut from ``text``, and
    ``__lines`` and ``__removed``: how many lines there were and went."""
    marks = repeated_lines(docs).select(F.col("doc_id").alias("__id"), F.col("line_numbers").alias("__marked"))
    lines, marked = F.split("text", "\n"), F.col("__marked").isNotNull()
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__marked"))
    text = F.when(marked, F.array_join(F.transform(kept, lambda at: F.get(lines, at)), "\n")).otherwise(F.col("text"))
    return (docs.join(marks, F.col("doc_id") == F.col("__id"), "left")
            .withColumns({"__lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)),
                          "__removed": F.when(marked, F.size("__marked")).otherwise(0), "text": text})
            .drop("__id", "__marked"))
