"""Quality rules with thresholds that adapt to each language and source.

A text fails fixed base rules, or when one of its measures lies far outside what
is usual for its language and source. Usual values come from mergeable quantile
sketches (``percentile_approx``), so nothing is sorted and a source that holds
most documents is summed up where its rows are read. Everything is built-in
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.llm.tables import brought_back, set_aside, stored
from liftledger.operators.joins import lookup_join

SPACES = r"[\x20\x09-\x0D]+"
MEASURED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Each measure and the least deviation from its usual value that can count as unusual.
LEAST_DEVIATION = {
    "symbol_share": 0.03,     # symbols of markup and tables per character
    "upper_share": 0.30,      # capital letters per character
    "mark_share": 0.08,       # exclamation and question marks per character
    "dup_line_share": 0.50,   # lines that repeat an earlier one, per word
    "repeat_share": 0.30,     # words in repeated three-word phrases, per word
    "word_length": 6.0,       # characters per word, above the usual
}
# Deviations beyond so many interquartile ranges are unusual.
REACH = 8.0
# Groups with fewer texts take the thresholds of their language, or of all texts.
LEAST_GROUP = 200


def _repeat_words(words: Column) -> Column:
    """Words in three-word windows that occur twice or more; ``words`` must be a stored column."""
    windows = F.slice(F.transform(words, lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))),
        F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    return F.sort_array(windows)


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts the rules use, as long columns; a null text has no words."""
    own = [F.col(c) for c in docs.columns if c not in MEASURED]
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    step = docs.select(*own).withColumns({"_words": F.array_remove(F.split(text, SPACES), ""), "_lines": lines})
    step = step.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_upper": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "_marks": F.regexp_count(text, F.lit(r"[!?]")),
        "_windows": _repeat_words(F.col("_words")),
    }).drop("_words", "_lines")
    # In hash order, a window that recurs stands beside its like.
    windows = F.col("_windows")
    again = F.filter(windows, lambda x, i: x["h"].eqNullSafe(F.get(windows, i - 1)["h"])
                     | x["h"].eqNullSafe(F.get(windows, i + 1)["h"]))
    step = step.withColumn("_at", F.sort_array(F.transform(again, lambda x: x["i"]))).drop("_windows")
    # Each window adds the words up to the start of the next one, three at most.
    at = F.col("_at")
    added = F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3))))
    return step.withColumn("n_repeat_words", F.aggregate(added, F.lit(0).cast("long"), lambda s, x: s + x)).drop("_at")


def base_failed() -> Column:
    """Too short, or mostly repeated phrases."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _shares() -> dict[str, Column]:
    chars, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return {"symbol_share": F.col("n_symbols") / chars, "upper_share": F.col("_upper") / chars,
            "mark_share": F.col("_marks") / chars, "dup_line_share": F.col("n_dup_lines") / words,
            "repeat_share": F.col("n_repeat_words") / words, "word_length": F.col("word_chars") / words}


def _group(lang: Column, source: Column) -> Column:
    """One key for a language and source; null is a value of its own."""
    return F.to_json(F.struct(lang.alias("l"), source.alias("s")))


def thresholds(measured: DataFrame) -> DataFrame:
    """The highest usual value of each measure, per language and source.

    ``measured`` has the measures and base verdicts. Texts that fail the base
    rules don't shape what is usual.
    """
    usual = measured.where(~F.col("base_failed"))
    levels = usual.rollup("lang", "source").agg(
        F.grouping_id().alias("level"), F.count(F.lit(1)).alias("n"),
        *[F.percentile_approx(m, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(1000)).alias(m)
          for m in LEAST_DEVIATION])
    limits = F.struct(*[
        (F.col(m)[1] + F.greatest(F.lit(least), F.lit(REACH) * (F.col(m)[2] - F.col(m)[0]))).alias(m)
        for m, least in LEAST_DEVIATION.items()])
    levels = levels.select("lang", "source", "level", "n", limits.alias("limits"))
    enough = F.col("n") >= LEAST_GROUP
    by_source = levels.where("level = 0").select("lang", "source", F.when(enough, F.col("limits")).alias("own"))
    by_lang = levels.where((F.col("level") == 1) & enough).select(F.col("lang").alias("_l"), F.col("limits").alias("of_lang"))
    of_all = levels.where("level = 3").select(F.col("limits").alias("of_all"))
    # One row per language and source, so these joins are small.
    return (by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("_l")), "left")
            .join(of_all, F.lit(True), "left")
            .select(_group(F.col("lang"), F.col("source")).alias("_group"),
                    F.coalesce("own", "of_lang", "of_all").alias("_limits")))


def judge(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``docs`` with its measures, ``base_failed`` and ``kept``.

    Needs columns text, lang and source. ``columns`` names those of ``docs`` to
    return (all by default). Null and empty texts fail. Languages and sources may
    be null. Repeated rows get equal verdicts. Columns of the added names are
    replaced.
    """
    added = [*MEASURED, "base_failed", "kept"]
    columns = [c for c in columns or docs.columns if c not in added]
    measured = with_measures(docs.drop("base_failed", "kept")).withColumn("base_failed", base_failed())
    keep = list(dict.fromkeys([*columns, "lang", "source"]))
    measured = stored(measured.withColumns(_shares()).select(*keep, *MEASURED, "base_failed", *LEAST_DEVIATION),
                      "quality-measures")
    limits = stored(thresholds(measured), "quality-thresholds")
    rows = lookup_join(measured.withColumn("_group", _group(F.col("lang"), F.col("source"))), limits, "_group")
    usual = F.lit(True)
    for m in LEAST_DEVIATION:
        usual = usual & F.coalesce(F.col(m) <= F.col("_limits")[m], F.lit(True))
    return rows.select(*columns, *MEASURED, "base_failed", (~F.col("base_failed") & usual).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, columns as given."""
    used = "text", "lang", "source"
    return brought_back(judge(set_aside(docs, *used)).where("kept"), docs, *used)
