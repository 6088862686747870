"""Personal data in texts: fixed patterns, and identifiers found through their context.

Valid matches of the fixed patterns are seeds. The one or two words beside a seed
are lexical patterns, kept apart only for strings with and without an at sign.
Patterns and the strings they surround form a graph: a pattern is trusted by the
share of its strings that are trusted, a string by its best pattern. After a few
rounds, strings that trusted patterns surround are reported too, although no fixed
pattern fits them. Short numbers, such as years and amounts, are seeds of a kind
that is never reported: patterns that surround them lose trust. Everything is
built-in DataFrame functions.

Spans are counted in code points, the end is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from liftledger.llm.tables import brought_back, set_aside, stored
from liftledger.operators.joins import lookup_join

# Possessive quantifiers and the look-behind keep matching linear on very long
# runs. A match starts where its run of characters does, or where the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
# Any other word with a digit or an at sign may be an identifier, as may numbers in several groups.
_GROUP = r"\(?+[0-9]++\)?+(?:[/-][0-9]++)*+"
CANDIDATE = (rf"(?<![^\x20\x09-\x0D])(?:{_GROUP}(?:\x20{_GROUP}(?=[^\x20\x09-\x0D\p{{L}}\p{{N}}]*+(?:[\x20\x09-\x0D]|\z)))++"
             r"|[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+)")
# Where an identifier starts within a candidate: at an area code in brackets, or at a letter, digit or plus sign.
_AREA = r"\([0-9]++\)[\x20-]?+[0-9]"
# Numbers with fewer digits are no identifiers.
LEAST_DIGITS = 5
NO_KIND = "none"
# What a text must contain for a pattern to be tried.
HINTS = {"email": "@", "phone": "+"}
CONTEXT_CHARS = 40
ROUNDS = 3
# A pattern counts from so many different strings on, and is trusted from this share on.
LEAST_STRINGS = 5
TRUSTED = 0.8


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Each match with the length of the gap before it and the text on both sides."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern), lambda g: F.struct(
        F.length(g).alias("n"), F.substring(g, -CONTEXT_CHARS, CONTEXT_CHARS).alias("tail"),
        F.substring(g, 1, CONTEXT_CHARS).alias("head")))
    rows = F.transform(F.arrays_zip(found.alias("m"), gaps.alias("g"), F.slice(gaps, 2, 1 << 30).alias("next")), lambda x: F.struct(
        F.lit(kind).alias("kind"), x["m"].alias("string"), x["g"]["n"].alias("gap"),
        x["g"]["tail"].alias("tail"), x["next"]["head"].alias("head")))
    rows = F.filter(rows, lambda x: x["string"].isNotNull())
    hint = text.contains(HINTS[kind]) if kind in HINTS else text.rlike("[0-9@]")
    return F.when(hint & text.rlike(pattern), rows)


def _luhn(digits: Column) -> Column:
    """Whether the last digit checks the others: every second digit from the right counts double."""
    def value(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + value(i)) % 10 == 0


def _valid(kind: Column, string: Column) -> Column:
    digits = F.regexp_replace(string, "[^0-9]", "")
    part = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
    return (F.when(kind == "ip", string.rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when(kind == "card", F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False))
            .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(True))


def _located(scanned: DataFrame) -> DataFrame:
    """One row per valid match and per candidate that no match overlaps, with its span."""
    rows = scanned.select("row_id", F.posexplode("found").alias("i", "x")).select("row_id", "i", "x.*")
    so_far = W.partitionBy("row_id", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.length("string")).over(so_far)
    rows = rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("string"))
    rows = rows.where(_valid(F.col("kind"), F.col("string")))
    # Punctuation around a candidate isn't part of it.
    other = F.col("kind") == "other"
    lead = F.length(F.regexp_extract("string", rf"^(?:(?!{_AREA})[^\p{{L}}\p{{N}}+])*+", 0))
    core = F.regexp_extract("string", rf"(?:{_AREA}|[\p{{L}}\p{{N}}+])(?:.*[\p{{L}}\p{{N}}])?", 0)
    rows = rows.withColumn("start", F.when(other, F.col("start") + lead).otherwise(F.col("start"))) \
        .withColumn("string", F.when(other, core).otherwise(F.col("string"))) \
        .withColumn("end", F.col("start") + F.length("string"))
    seed = F.when(~other, F.col("end"))
    before = F.max(seed).over(W.partitionBy("row_id").orderBy("start").rangeBetween(W.unboundedPreceding, 0))
    after = F.min(F.when(~other, F.col("start"))).over(
        W.partitionBy("row_id").orderBy("start").rangeBetween(0, W.unboundedFollowing))
    rows = rows.withColumns({"_before": before, "_after": after})
    free = (F.coalesce("_before", F.lit(0)) <= F.col("start")) & (F.coalesce("_after", F.col("end")) >= F.col("end"))
    return rows.where(~other | (free & (F.length("string") > 0))).drop("_before", "_after", "gap", "i")


def _edges(located: DataFrame) -> DataFrame:
    """Which pattern surrounds which string; ``seed`` is the string's kind if a fixed pattern found it or it is a short number."""
    at = F.col("string").contains("@")
    words = lambda text: F.regexp_extract_all(F.lower(text), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    # The nearest word comes first on both sides.
    sides = {"after": F.reverse(words("tail")), "before": words("head")}
    patterns = F.array(*[F.concat_ws(" ", F.lit(side), F.when(at, "@").otherwise("9"), F.array_join(F.slice(near, 1, n), " "))
                         for side, near in sides.items() for n in (1, 2)])
    short = ~at & (F.length(F.regexp_replace("string", "[^0-9]", "")) < LEAST_DIGITS)
    seed = F.when(F.col("kind") != "other", F.col("kind")).when(short, NO_KIND)
    return located.select(F.explode(F.array_distinct(patterns)).alias("pattern"), "string", seed.alias("seed")) \
        .groupBy("pattern", "string").agg(F.min("seed").alias("seed"))


def trusted_strings(edges: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(string, kind) for the strings that trusted patterns surround, seeds not included."""
    sizes = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_STRINGS)
    trust = edges.where("seed is not null").select("string", F.col("seed").alias("kind"), F.lit(1.0).alias("trust")).distinct()
    seeds = trust
    for _ in range(rounds):
        patterns = (edges.join(trust, "string").groupBy("pattern", "kind").agg(F.sum("trust").alias("sum"))
                    .join(sizes, "pattern").select("pattern", "kind", (F.col("sum") / (F.col("n") + 1)).alias("trust"))
                    .where(F.col("trust") >= TRUSTED))
        found = (edges.where("seed is null").join(patterns, "pattern").groupBy("string", "kind")
                 .agg(F.max("trust").alias("trust")))
        trust = stored(seeds.unionByName(found), "personal-trust")
    # A string belongs to its most trusted kind.
    best = trust.join(seeds.select("string").distinct(), "string", "left_anti")
    return best.groupBy("string").agg(F.max(F.struct("trust", "kind"))["kind"].alias("kind"))


def _scan(docs: DataFrame, columns: list[str]) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    found = [_matches(text, k, p) for k, p in [*PATTERNS.items(), ("other", CANDIDATE)]]
    none = F.array().cast("array<struct<kind:string,string:string,gap:int,tail:string,head:string>>")
    every = F.concat(*[F.coalesce(f, none) for f in found])
    return stored(docs.select(F.monotonically_increasing_id().alias("row_id"), *columns, every.alias("found")), "personal-scan")


def _spans(scanned: DataFrame) -> DataFrame:
    """Per text with personal data its spans (rank of the kind, start, end, whether a fixed pattern found it), in order."""
    located = stored(_located(scanned.select("row_id", "found").where(F.size("found") > 0)), "personal-located")
    edges = stored(_edges(located), "personal-edges")
    more = lookup_join(located.where("kind = 'other'").drop("kind"), trusted_strings(edges).where(F.col("kind") != NO_KIND), "string", "inner")
    rows = located.where("kind <> 'other'").select("row_id", "kind", "start", "end", F.lit(True).alias("fixed")) \
        .unionByName(more.select("row_id", "kind", "start", "end", F.lit(False).alias("fixed")))
    rank = F.array_position(F.lit(KINDS), F.col("kind")).cast("int")
    span = F.struct(rank.alias("rank"), "start", "end", "fixed")
    return rows.groupBy("row_id").agg(F.sort_array(F.collect_list(span)).alias("spans"))


def find_personal_data(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` with ``spans``, an array of (rank in KINDS from 1, start, end, fixed).

    Needs a column text; a null text is empty. Repeated rows stay and get equal spans.
    """
    scanned = _scan(docs, columns)
    spans = stored(_spans(scanned), "personal-spans")
    none = F.array().cast(spans.schema["spans"].dataType)
    return lookup_join(scanned.drop("found"), spans, "row_id").select(*columns, F.coalesce("spans", none).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.lit(KINDS), s["rank"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data replaced by its kind in brackets, like ``[email]``; other columns stay."""
    rows = find_personal_data(set_aside(docs, "text"), ["others", "text"])
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["rank"].alias("rank"))))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))
    text = F.col("text")
    # Of overlapping spans, the first names the replacement and all are removed.
    step = lambda done, s: F.when(s["start"] < done["at"], F.struct(
        F.greatest(done["at"], s["end"]).alias("at"), done["text"].alias("text"))).otherwise(F.struct(
            s["end"].alias("at"), F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")),
                                           F.lit("["), F.element_at(F.lit(KINDS), s["rank"]), F.lit("]")).alias("text")))
    clean = F.aggregate(ordered, start, step, lambda done: F.concat(
        done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
    return brought_back(rows.withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(text)), docs, "text")
