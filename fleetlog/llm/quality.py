"""Quality rules whose limits follow each language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.llm.documents import sortable_id

# What each adaptive rule measures.  One or two symbols or repeated lines say nothing in a short
# text, so only those beyond two count.
RULES = {
    "symbols_per_word": "greatest(n_symbols - 2, 0) / greatest(n_words, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "repeated_lines": "greatest(n_dup_lines - 2, 0) / n_lines",
}


def quality_counts(docs: DataFrame, text: str | Column = "text") -> DataFrame:
    """``docs`` with the counts that the rules read, each over the whole text.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, characters of ``#*$%&|<>``;
    ``n_lines``; ``n_dup_lines``, lines with a word that equal an earlier line; and
    ``n_repeat_words``, words in sequences of eight words found twice or more in the text.
    Words are what ASCII white space separates; a null text has none.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\t-\r ]"))
    split = docs.select(
        "*",
        F.array_remove(F.split(text, r"[\t-\r ]+"), "").alias("words"),
        lines.alias("lines"),
        F.size(F.split(text, "\n")).alias("n_lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    counted = split.select(
        *[c for c in split.columns if c not in ("words", "lines")],
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    eight = ", ".join(f"hashes[i + {k}]" for k in range(8))
    grams = counted.withColumn(
        "grams",
        F.expr(f"CASE WHEN size(hashes) < 8 THEN array() ELSE transform(sequence(0, size(hashes) - 8), i -> xxhash64({eight})) END"),
    ).drop("hashes")
    # the starts of sequences that occur again, found by sorting; most texts have none
    ordered = grams.withColumn(
        "ordered",
        F.expr("CASE WHEN size(array_distinct(grams)) < size(grams) THEN sort_array(transform(grams, (g, i) -> struct(g, i))) END"),
    ).drop("grams")
    starts = ordered.withColumn(
        "starts",
        F.expr(
            "sort_array(transform(filter(ordered, (x, k) -> coalesce(get(ordered, k - 1).g = x.g, false)"
            " OR coalesce(get(ordered, k + 1).g = x.g, false)), x -> x.i))"
        ),
    ).drop("ordered")
    gaps = "aggregate(transform(starts, (s, k) -> least(8, coalesce(get(starts, k + 1) - s, 8))), 0, (a, b) -> a + b)"
    return starts.withColumn("n_repeat_words", F.expr(f"coalesce(cast({gaps} AS bigint), 0L)")).drop("starts")


def judge_quality(docs: DataFrame) -> DataFrame:
    """Decide which documents to keep, by fixed rules and by limits per language and source.

    A document with under 20 words, or with over 30 % of its words in repeated sequences,
    fails outright.  Of the others, each (``lang``, ``source``) group's KLL quantile sketches give
    the quantiles of every measure in ``RULES``, and a document goes if it exceeds the median by
    more than a tenth of it plus eight times the distance to the upper quartile plus the corpus's usual excess: how
    far documents lie above their group's median, on average over all groups.  That leaves room
    in groups without variation.  It is read off quantiles up to 95 %, so a few extreme texts
    do not widen it.
    The sketches are of fixed size and merge before the shuffle, and the limits are joined
    back, so a group of any size is no bottleneck.  Everything runs as Spark SQL expressions.

    Returns ``doc_id``, ``doc``, ``version``, the counts, ``base_failed`` and ``kept`` for each row.
    Null languages and sources form groups of their own.  Null and empty texts fail outright;
    repeated rows are judged alike.
    """
    rows = docs.select(
        "doc_id",
        sortable_id().alias("doc"),
        F.hash("text").alias("version"),
        F.struct("lang", "source").alias("origin"),
        "text",
    )
    counts = quality_counts(rows).drop("text").withColumn(
        "base_failed", F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    )
    measured = counts.select("*", *[F.expr(f"double({e})").alias(name) for name, e in RULES.items()]).checkpoint()
    ranks = ", ".join(f"{k / 20}D" for k in range(10, 20))
    groups = (
        measured.where("not base_failed").groupBy("origin")
        .agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(name).alias(name) for name in RULES])
        .select("origin", "n", *[F.expr(f"kll_sketch_get_quantile_double({name}, array({ranks}))").alias(name) for name in RULES])
        .checkpoint()
    )
    above = "aggregate({0}, 0D, (sum, x) -> sum + x - {0}[0]) / 20"
    usual = groups.agg(*[F.expr(f"sum(n * {above.format(name)}) / sum(n)").alias(f"usual_{name}") for name in RULES])
    limits = groups.crossJoin(F.broadcast(usual)).select(
        "origin", *[F.expr(f"1.1D * {name}[0] + 8 * ({name}[5] - {name}[0]) + usual_{name}").alias(f"most_{name}") for name in RULES]
    )
    within = " AND ".join(f"{name} <= most_{name}" for name in RULES)
    return (
        measured.join(limits, "origin", "left")
        .withColumn("kept", F.expr(f"NOT base_failed AND {within}"))
        .select(
            "doc_id", "doc", "version", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept",
        )
    )
