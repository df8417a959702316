"""Personal data in texts: fixed patterns, and identifiers found by bootstrapped contexts.

Four kinds are found by pattern and check: e-mail addresses, IP addresses,
payment cards and phone numbers.  Those are the seeds.  The two words before a
seed are a lexical pattern; what else may be an identifier is a word or a run of
digit groups, such as a phone number without its country code.  Spark scores the graph of patterns and the
instances that follow them in turn: a pattern is as good as the share of its
distinct instances that are known, an instance as good as its best pattern.
After a few passes, whatever follows a high-confidence pattern is an
identifier too, though it fits none of the fixed patterns.

Only DataFrame functions are used.  Offsets count code points, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.llm.common import read_columns, stored

#: Kinds in reporting order.  Possessive repeats and look-behinds keep the search linear in long texts;
#: each finds what the plain pattern finds from left to right.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without this has no span of the kind, so the search is left out.
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){13}", "phone": r"\+[0-9]"}
#: A word's part of digits and the marks of phone numbers, with no letter or digit after it; not an IP address.
GROUP = r"(?![0-9]++\.[0-9]++\.[0-9]++\.[0-9])[0-9][0-9()./-]*+(?![^\s\pL0-9@]*+[\pL0-9@])"
#: Digit groups with spaces between them, or else a word with a digit or an at sign.
IDENTIFIER = rf"(?<!\S)(?:[^\s\pL0-9@]*+{GROUP}(?:\x20++\(?+{GROUP})*+|[^\s0-9@]*+[0-9@]\S*+)"
#: The two words before the end of a text, where another word or part of one may follow them.
TWO_WORDS = r"(?<!\S)(\S++\s++\S++)\s++\S*+$"
#: Characters before a match that mostly hold two whole words; where they don't, all text back to earlier matches is kept.
NEAR = 60
#: Marks before an identifier that do not belong to it; an area code keeps its brackets.
LEAD = r"^(?:(?!\([0-9]+\))[^\pL\pN+])+"
#: Least score of a pattern whose instances all count as identifiers: a clear majority of them is known.
CONFIDENT = 2 / 3
#: Added to a pattern's number of instances, so that a few seeds alone do not make it confident.
PRIOR = 2
#: Passes over the graph of patterns and instances.
PASSES = 2
#: Elements summed at a time for offsets.
BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)


def sums_before(lengths: Column) -> Column:
    """For each element the sum of those before it, by blocks, so that long arrays stay cheap."""
    block = lambda i: F.floor(i / BLOCK).cast("int")
    sums = F.transform(F.sequence(F.lit(0), block(F.size(lengths))),
                       lambda b: total(F.slice(lengths, b * BLOCK + 1, BLOCK)))
    return let(sums, lambda s: F.transform(lengths, lambda _, i: total(F.slice(s, 1, block(i)))
                                           + total(F.slice(lengths, block(i) * BLOCK + 1, i % BLOCK))))


def context(lead: Column) -> Column:
    """The end of ``lead``, with its last two words whole."""
    return let(F.right(lead, F.lit(NEAR)), lambda end: F.when(end.rlike(r"\s\S+\s+\S+\s+\S*$"), end).otherwise(lead))


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right: value, start, end, and text before each that ends with two whole words.

    That text reaches back over up to two earlier matches, however long the words are.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(found)), found,
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def placed(pairs: Column) -> Column:
        lengths = F.transform(pairs, lambda p: F.char_length(p["gap"]) + F.char_length(p["value"]))
        part = lambda i, name: F.coalesce(F.get(pairs, i)[name], F.lit(""))

        def place(before: Column, i: Column) -> Column:
            start = before + F.char_length(part(i, "gap"))
            lead = F.concat(part(i - 2, "value"), part(i - 1, "gap"), part(i - 1, "value"), part(i, "gap"))
            return F.struct(part(i, "value").alias("value"), start.alias("start"),
                            (start + F.char_length(part(i, "value"))).alias("end"), context(lead).alias("before"))

        return let(lengths, lambda n: F.transform(sums_before(n), place))

    return let(pairs, placed)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The check of payment card numbers: every second digit from the right counts double, less 9 if over 9."""
    def worth(i: Column) -> Column:
        d = F.substring(number, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))

    return total(F.transform(F.sequence(F.lit(1), F.char_length(number)), worth)) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("decimal(38,0)") <= 255, F.lit(False)))
    if kind == "card":
        return let(digits(value), lambda d: F.when(F.char_length(d).between(14, 19), passes_luhn(d)).otherwise(False))
    if kind == "phone":
        return F.char_length(digits(value)).between(10, 15)
    return F.lit(True)


def span(start: Column, kind: Column, end: Column) -> Column:
    """Spans sort by start, then by kind in reporting order."""
    return F.struct(start.alias("start"), kind.cast("int").alias("kind"), end.alias("end"))


def no_spans() -> Column:
    return F.array().cast("array<struct<start: int, kind: int, end: int>>")


def instance(match: Column, kind: Column) -> Column:
    """A match with its kind; instances sort as their spans do."""
    return F.struct(match["start"].alias("start"), kind.cast("int").alias("kind"), match["end"].alias("end"),
                    match["value"].alias("value"), match["before"].alias("before"))


def seeds_of(text: Column, position: int, kind: str) -> Column:
    """Instances of one kind that pass its check."""
    passed = F.filter(matches(text, PATTERNS[kind]), lambda m: valid(kind, m["value"]))
    none = F.array().cast("array<struct<start: int, kind: int, end: int, value: string, before: string>>")
    return F.when(text.rlike(NEEDS[kind]), F.transform(passed, lambda m: instance(m, F.lit(position)))).otherwise(none)


def seeds(text: Column) -> Column:
    """Instances of the four kinds that pass their checks, sorted."""
    return F.array_sort(F.concat(*(seeds_of(text, k, kind) for k, kind in enumerate(PATTERNS))))


def describe(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, PATTERNS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def instances(texts: DataFrame) -> DataFrame:
    """Seeds and other identifier-like parts of texts with their pattern: the two words before, with digits as 0.

    ``texts`` has key, text and seeds; kind is null for all but the seeds.
    """
    def trimmed(m: Column) -> Column:
        value = F.regexp_replace(F.regexp_replace(m["value"], LEAD, ""), r"[^\pL\pN]+$", "")
        start = m["start"] + F.char_length(F.regexp_extract(m["value"], LEAD, 0))
        return F.struct(value.alias("value"), start.alias("start"), (start + F.char_length(value)).alias("end"),
                        m["before"].alias("before"))

    unseen = F.filter(F.transform(matches(F.col("text"), IDENTIFIER), trimmed), lambda m: ~F.exists(
        "seeds", lambda s: (s["start"] < m["end"]) & (s["end"] > m["start"])))
    found = texts.filter(F.col("text").rlike("[0-9@]")).select("key", F.explode(F.concat(
        "seeds", F.transform(unseen, lambda m: instance(m, F.lit(None))))).alias("m"))
    found = found.select(
        "key", F.regexp_replace(F.lower(F.regexp_extract("m.before", TWO_WORDS, 1)), "[0-9]", "0").alias("pattern"),
        F.col("m.value").alias("instance"), "m.start", "m.end", "m.kind")
    return found.filter((F.col("pattern") != "") & ((F.char_length(digits(F.col("instance"))) >= 4)
                                                    | F.contains("instance", F.lit("@"))))


def discovered(found: DataFrame) -> DataFrame:
    """Instances outside the seeds that follow a confident pattern: key, start, kind, end."""
    pairs = (found.groupBy("pattern", "instance").agg(F.max("kind").alias("kind"))
             .withColumn("score", F.col("kind").isNotNull().cast("double")))
    for _ in range(PASSES):
        patterns = stored(pairs.groupBy("pattern").agg(
            (F.sum("score") / (F.count("*") + PRIOR)).alias("trust"), F.mode("kind").alias("guess"))
            .filter((F.col("trust") >= CONFIDENT) & F.col("guess").isNotNull()), "patterns")
        # An instance is known wherever it stands once it follows a confident pattern anywhere.
        newly = stored(pairs.filter("kind IS NULL").join(patterns, "pattern").groupBy("instance")
                       .agg(F.max("trust").alias("found"), F.max("guess").alias("found_kind")), "instances")
        pairs = pairs.join(newly, "instance", "left").select(
            "pattern", "instance", F.coalesce("kind", "found_kind").alias("kind"),
            F.greatest("score", F.coalesce("found", F.lit(0.0))).alias("score"))
    return found.filter("kind IS NULL").join(patterns, "pattern").select("key", "start", F.col("guess").alias("kind"), "end")


def find(texts: DataFrame, base: str = "base", spans: str = "spans") -> DataFrame:
    """``texts`` with its base spans and all spans.

    Adds ``base`` and ``spans``, sorted arrays of (start, kind, end), kind being a
    position in ``PATTERNS``; existing columns of these names are replaced.  A
    null text has none.  Rows with the same doc_id and text get the same spans.
    """
    texts = texts.drop(base, spans)
    text = F.coalesce("text", F.lit(""))
    keyed = texts.select("*", F.xxhash64("doc_id", text).alias("_key"), seeds(text).alias("_seeds"))
    found = instances(keyed.select(F.col("_key").alias("key"), "text", F.col("_seeds").alias("seeds")))
    keyed = keyed.withColumn(base, F.transform("_seeds", lambda s: span(s["start"], s["kind"], s["end"])))
    extra = discovered(stored(found, "identifiers")).groupBy(F.col("key").alias("_key")).agg(
        F.collect_set(span(F.col("start"), F.col("kind"), F.col("end"))).alias("_extra"))
    return keyed.join(stored(extra, "discovered"), "_key", "left").select(
        *texts.columns, base, F.array_sort(F.concat(base, F.coalesce("_extra", no_spans()))).alias(spans))


def mask(texts: DataFrame) -> DataFrame:
    """``texts`` with every span of text replaced by its kind in brackets, such as [EMAIL]; a null text stays null."""
    names = F.array(*(F.lit(f"[{kind.upper()}]") for kind in PATTERNS))

    def put(done: Column, span: Column) -> Column:
        before = F.substring("text", done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        return F.when(span["end"] <= done["at"], done).otherwise(F.struct(
            span["end"].alias("at"), F.concat(done["out"], before, F.get(names, span["kind"])).alias("out")))

    masked = F.aggregate("_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), put,
                         lambda done: F.concat(done["out"], F.substring("text", done["at"] + 1, F.char_length("text"))))
    found = find(texts, "_base", "_spans")
    return found.withColumn("text", F.when(F.size("_spans") > 0, masked).otherwise(F.col("text"))).select(texts.columns)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the four kinds, a digest of their spans, and all spans found, for every document."""
    found = find(read_columns(spark, data_dir, "documents", "doc_id", "text"))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{kind}") for k, kind in enumerate(PATTERNS)),
                        F.sha2(describe(F.col("base")), 256).alias("base_sha256"), describe(F.col("spans")).alias("spans"))
