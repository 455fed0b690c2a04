"""Removal of lines that many documents share, such as licence and navigation lines."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.config import fresh_dir
from fleetlog.llm.documents import identified, packed


def _key(line: bytes, shortest: int) -> bytes | None:
    """Hash of the normalised line, or None if it is too short to count."""
    line = line.strip().lower()  # of bytes: ASCII white space and A-Z only
    if len(line) < shortest or not line.isascii() and len(line.decode("utf-8", "replace")) < shortest:
        return None
    return xxhash.xxh3_128_digest(line)


def drop_common_lines(docs: DataFrame, documents: int = 3, shortest: int = 20) -> DataFrame:
    """Drop lines found in ``documents`` documents or more, except in the one with the largest id.

    Lines are compared without ASCII white space at their ends and with A-Z in lower case;
    lines shorter than ``shortest`` characters then always stay.  Texts are exploded to 128-bit
    hashes of their lines, the distinct documents of each hash are counted, and what stays is put
    together again in its old order.  A line that many documents share makes one row per batch,
    which lists them, not one per document.  The common lines alone are written to the shared
    folder, so Spark knows how many there are: few are sent to every task, and many are
    joined.  Each text moves once, to meet the hashes that it loses.

    Returns ``row`` (the input row), ``text`` (lines that stay), ``n_lines`` (before dropping)
    and ``n_dropped`` for each row.  A null or empty text is one empty line.  Rows that share
    a ``doc_id`` are one document.  Rows without one are told apart by their texts and count as
    larger than all others.  An empty table gives an empty result.
    """

    def exploded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            holders = defaultdict(list)
            for i, text in enumerate(batch.column("text")):
                for line in {_key(line, shortest) for line in text.as_buffer().to_pybytes().split(b"\n")} - {None}:
                    holders[line].append(i)
            ends = pa.array(np.cumsum([0, *map(len, holders.values())]), pa.int32())
            at = pa.array(chain.from_iterable(holders.values()), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(list(holders), pa.binary()),
                    pa.ListArray.from_arrays(ends, batch.column("doc").take(at)),
                    pa.ListArray.from_arrays(ends, batch.column("version").take(at)),
                ],
                ["line", "docs", "versions"],
            )

    texts = identified(docs).select("doc", "version", "text")
    lines = texts.mapInArrow(exploded, "line binary, docs array<long>, versions array<int>")
    # any few documents of a batch tell whether a line has enough of them
    few = F.slice(F.array_distinct("docs"), 1, documents)
    holders = lines.select("line", few.alias("few"), F.array_max("docs").alias("last")).groupBy("line").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("few")))).alias("holders"), F.max("last").alias("last")
    )
    path = fresh_dir(docs.sparkSession, "common-lines")
    holders.where(F.col("holders") >= documents).select("line", "last").write.parquet(path)
    lost = (
        lines.join(docs.sparkSession.read.parquet(path), "line")
        .select("line", "last", F.inline(F.arrays_zip(F.col("docs").alias("doc"), F.col("versions").alias("version"))))
        .where("doc <> last")
        .groupBy("doc", "version")
        .agg(F.collect_set("line").alias("lost"))
    )

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def rest(texts: pd.Series, lost: pd.Series) -> pd.DataFrame:
        out = []
        for text, gone in zip(texts, lost):
            text = text or ""
            if gone is None:
                out.append((text, text.count("\n") + 1, 0))
                continue
            gone = {bytes(x) for x in gone}
            old = text.split("\n")
            new = [line for line in old if _key(line.encode(), shortest) not in gone]
            out.append(("\n".join(new), len(old), len(old) - len(new)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    joined = packed(docs).join(lost, ["doc", "version"], "left")
    return joined.select("row", rest("row.text", "lost").alias("rest")).select("row", "rest.*")
