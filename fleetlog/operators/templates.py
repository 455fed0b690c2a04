"""Message templates whose varying words are learned from the messages themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.operators.incidents import masked_message

ANY = "<*>"


def _mark(word: Column, place: Column, seed: int) -> Column:
    """A number for a word at its place; zero for ``<*>``, so that masking a word takes its number away."""
    return F.when(word == ANY, F.lit(0).cast("long")).otherwise(F.xxhash64(word, place, F.lit(seed)))


def _print(words: Column, seed: int) -> Column:
    """The numbers of all words, combined so that single ones can be taken out again."""
    marks = F.transform(words, lambda w, i: _mark(w, i, seed))
    return F.aggregate(marks, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def _with_prints(df: DataFrame) -> DataFrame:
    kind = F.struct("log_type", "program", F.size("words").alias("size"))
    return df.select("words", kind.alias("kind"), F.struct(_print(F.col("words"), 1).alias("a"), _print(F.col("words"), 2).alias("b")).alias("id"))


def _without(word: Column, place: Column) -> Column:
    take = lambda part, seed: F.col("id")[part].bitwiseXOR(_mark(word, place, seed)).alias(part)
    return F.struct(take("a", 1), take("b", 2))


def learn_templates(patterns: DataFrame, spread: int = 5) -> DataFrame:
    """Templates for distinct ``log_type``, ``program`` and ``words`` (an array).

    Whenever more than ``spread`` templates are equal except at one place, that place becomes
    ``<*>``.  A template that could change at several places changes where most others differ.  This
    repeats until no place is left, each time on the templates found before.
    """
    now = _with_prints(patterns).checkpoint()
    while True:
        places = now.select("kind", "id", F.posexplode("words").alias("place", "word")).select(
            "kind", "id", "place", _without(F.col("word"), F.col("place")).alias("rest")
        )
        crowded = places.groupBy("kind", "place", "rest").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > spread)
        change = (
            places.join(crowded, ["kind", "place", "rest"]).groupBy("kind", "id")
            .agg(F.max(F.struct("n", (-F.col("place")).alias("back"))).alias("most"))
            .select("kind", "id", (-F.col("most.back")).alias("at"))
        ).checkpoint()
        if change.isEmpty():
            return now.select("kind", "id", "words")
        changed = F.transform("words", lambda w, i: F.when(i == F.col("at"), F.lit(ANY)).otherwise(w))
        words = F.when(F.col("at").isNull(), F.col("words")).otherwise(changed)
        merged = now.join(change, ["kind", "id"], "left").select("kind.log_type", "kind.program", words.alias("words"))
        now = _with_prints(merged.distinct()).checkpoint()


def fitting_templates(patterns: DataFrame, templates: DataFrame) -> DataFrame:
    """The template of each pattern: of those that fit it, the one with the fewest ``<*>``, then the first.

    Templates of one kind have few different sets of masked places.  Masking a pattern in each of these
    ways finds every template that fits it by equality.
    """
    masked = F.filter(F.transform("words", lambda w, i: F.when(w == ANY, i)), lambda i: i.isNotNull())
    known = templates.select("kind", "id", masked.alias("masked"), F.array_join("words", " ").alias("template"))
    prints = _with_prints(patterns)

    def take(part: str, seed: int) -> Column:
        marks = F.transform("masked", lambda i: _mark(F.get("words", i), i, seed))
        return F.aggregate(marks, F.col("id")[part], lambda a, b: a.bitwiseXOR(b)).alias(part)

    tried = prints.join(known.select("kind", "masked").distinct(), "kind").select(
        "kind", "words", "masked", F.struct(take("a", 1), take("b", 2)).alias("id")
    )
    return (
        tried.join(known, ["kind", "masked", "id"]).groupBy("kind", "words")
        .agg(F.min(F.struct(F.size("masked").alias("n"), "template"))["template"].alias("template"))
        .select(F.struct("kind.log_type", "kind.program", F.array_join("words", " ").alias("pattern")).alias("key"), "template")
    )


def learn_message_templates(logs: DataFrame, spread: int = 5) -> DataFrame:
    """Log messages condensed into learned templates: how many rows, on how many hosts, since when.

    Words with a digit always vary; other words vary where more than ``spread`` different ones occur
    in otherwise equal messages.  Every row counts in exactly one template.  A null message has no words.
    """
    key = F.struct("log_type", "program", masked_message(F.col("message")).alias("pattern"))
    per_host = logs.groupBy(key.alias("key"), "hostname").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last")
    ).checkpoint()
    words = F.when(F.col("key.pattern") == "", F.array().cast("array<string>")).otherwise(F.split("key.pattern", " "))
    patterns = per_host.select("key").distinct().select("key.log_type", "key.program", words.alias("words"))
    found = fitting_templates(patterns, learn_templates(patterns, spread))
    return (
        per_host.join(found, "key").groupBy("key.log_type", "key.program", "template", "hostname")
        .agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("log_type", "program", "template")
        .agg(F.sum("n").alias("records"), F.count("hostname").alias("hosts"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
    )
