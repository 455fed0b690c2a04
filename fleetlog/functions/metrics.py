"""The text exposition format of scraped metrics: ``name{k="v",...} value [timestamp_ms]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NAME = r"[a-zA-Z_:][a-zA-Z0-9_:]*"
_LABEL = r'[a-zA-Z_][a-zA-Z0-9_]*="(?:[^"\\]++|\\.)*+"'
_LABELS = r"\{(?:" + _LABEL + r"(?:," + _LABEL + r")*,?)?\}"
_VALUE = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|[+-]Inf"
_BLANKS = r"[ \t]+"

# name, optional label block, blanks, value, optional blanks and integer milliseconds.
SAMPLE_RE = (
    r"^(" + _NAME + r")(" + _LABELS + r")?" + _BLANKS + r"(" + _VALUE + r")(?:" + _BLANKS + r"(-?[0-9]+))?\z"
)
LABEL_PAIR_RE = r'([a-zA-Z_][a-zA-Z0-9_]*)="((?:[^"\\]++|\\.)*+)"'


def is_skipped(line: Column) -> Column:
    """Empty lines and comments (``# HELP``, ``# TYPE``) carry no sample."""
    return (line == "") | line.startswith("#")


def is_sample(line: Column) -> Column:
    return line.rlike(SAMPLE_RE)


def is_instant(millis: Column) -> Column:
    """Whether the optional millisecond text is absent or an instant before the year 10000."""
    value = millis.try_cast("long")
    return F.coalesce(millis == "", F.lit(True)) | F.coalesce(F.abs(value) < 253_402_300_800_000, F.lit(False))


def _unescape(text: Column) -> Column:
    """Undo the exposition escapes ``\\"``, ``\\\\`` and ``\\n`` in one left-to-right pass."""
    pieces = F.regexp_extract_all(text, F.lit(r"(?s)\\.|[^\\]+|\\"), 0)
    return F.array_join(
        F.transform(
            pieces,
            lambda p: F.when(p == F.lit("\\n"), F.lit("\n"))
            .when(p.startswith("\\") & (F.length(p) == 2), F.substring(p, 2, 1))
            .otherwise(p),
        ),
        "",
    )


def _labels(keys: Column, values: Column) -> Column:
    """A map of the labels; of a repeated key the last value counts."""
    pairs = F.arrays_zip(keys.alias("key"), values.alias("value"))
    later = lambda i: F.slice(keys, i + 2, F.size(keys))
    return F.map_from_entries(F.filter(pairs, lambda p, i: ~F.array_contains(later(i), p["key"])))


def sample_parts(name: Column, keys: Column, raw_values: Column, value_text: Column, millis: Column,
                 scraped_at: Column, instance: Column) -> dict[str, Column]:
    """ts, hostname, metric, labels and value from the already extracted parts of a sample line."""
    value = (
        F.when(value_text == "NaN", F.lit(float("nan")))
        .when(value_text == "+Inf", F.lit(float("inf")))
        .when(value_text == "-Inf", F.lit(float("-inf")))
        .otherwise(value_text.cast("double"))
    )
    return {
        "ts": F.when(F.coalesce(millis, F.lit("")) != "", F.timestamp_millis(millis.try_cast("long"))).otherwise(scraped_at),
        "hostname": F.when(F.instr(instance, ":") > 0, F.regexp_extract(instance, r"^(.*):[^:]*$", 1)).otherwise(instance),
        "metric": name,
        "labels": _labels(keys, F.transform(raw_values, _unescape)),
        "value": value,
    }


def render_labels(labels: Column) -> Column:
    """Labels as text: keys sorted ascending, each ``k="v"``, joined by commas."""
    entries = F.array_sort(F.map_entries(labels))
    return F.coalesce(
        F.array_join(
            F.transform(entries, lambda e: F.concat(e["key"], F.lit('="'), e["value"], F.lit('"'))),
            ",",
        ),
        F.lit(""),
    )


def is_finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
