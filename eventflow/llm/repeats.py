"""Steps that all removal of repeated passages shares: find texts that may repeat, and put results together."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.shared import saved
from eventflow.llm.words import Texts, chunks

#: Stands for a null id, before all others.
NO_ID = -(2**63)
#: Bytes of text whose anchors are found at once; the numbers held meanwhile take about a hundred times as much.
TEXTS = 1 << 18


class Anchors(NamedTuple):
    """Runs of windows that share an anchor: row, first window, number of windows, and the anchor's name.

    Equal windows must have anchors with equal names, wherever they are.
    """

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    name: np.ndarray


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def suspects(texts: DataFrame, anchors: Callable[[Texts], Anchors], fields: tuple[str, ...] = ("start", "count")) -> DataFrame:
    """Texts with windows whose anchor also occurs elsewhere: id, text, places (an array of ``fields``).

    All other windows are unique. Only names and places are shuffled to find them.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for part in chunks(batch.column(1), TEXTS):
                found = anchors(part)
                columns = [found.name.view(np.int64), ids[part.first + found.row], found.start.astype(np.int32), found.count.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["name", "id", "start", "count"])

    places = texts.mapInArrow(find, "name bigint, id bigint, start int, count int")
    again = places.groupBy("name").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("name")
    # The list is no longer than its text, which is one row already.
    listed = places.join(again, "name").groupBy("id").agg(F.collect_list(F.struct(*fields)).alias("places"))
    return saved(texts.join(listed, "id"), "repeat-suspects")


def expanded(places: pa.StructArray, windows: int) -> np.ndarray:
    """The windows in a list of places, in order, each once and below ``windows``."""
    marks = np.zeros(windows + 1, np.int64)
    start, count = places.field("start").to_numpy(), places.field("count").to_numpy()
    np.add.at(marks, np.minimum(start, windows), 1)
    np.add.at(marks, np.minimum(start + count, windows), -1)
    return np.flatnonzero(np.cumsum(marks[:-1]) > 0)


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` units lie in a window of ``width`` that begins at one of ``starts``."""
    marks = np.zeros(size + 1, np.int64)
    np.add.at(marks, starts, 1)
    np.add.at(marks, starts + width, -1)
    return np.cumsum(marks[:-1]) > 0
