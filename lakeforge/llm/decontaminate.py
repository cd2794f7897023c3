"""Search for benchmark items in documents, even with other numbers, names or units.

Texts become templates: numbers, units after numbers and names within a
sentence turn into typed placeholders, other words are folded to lower case
and punctuation goes.  Windows of template words are joined by hash.  Where a window has placeholders,
the values that fill them must map one to one between item and document.
Capitals tell names, so a copy in other letter case has another template; its
windows are also joined as plain words and numbers in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.session import materialize, run_dir, table

WINDOW_WORDS = 8
#: An item, or a template's literal words, must have this many words to be told from chance.
LEAST_WORDS = 5
#: Windows that must match, if the item has as many.
LEAST_WINDOWS = 3
BROADCAST_WINDOWS = 2_000_000

NAME, NUMBER, UNIT = "\x01", "\x02", "\x03"
UNITS = ("mm cm m km in ft yd mi mg g kg lb oz t ml l gal s sec min h hr hrs hours days weeks months years "
         "mph kmh usd eur gbp dollars euros pounds percent kb mb gb tb hz khz mhz ghz v w kw kwh").replace(" ", "|")
NAMES = r"\p{Lu}(?<=[\p{Ll}\p{N},;:]\x20\p{Lu})\p{L}*"
NUMBERS = r"\p{N}+(?:[.,]\p{N}+)*"
SLOTS = f"{NAMES}|{NUMBERS}|(?i)(?<=\\p{{N}}\\x20?)(?:{UNITS})(?![\\p{{L}}\\p{{N}}])"
GAPS = f"[^a-z\\p{{L}}{NAME}-{UNIT}]+"
#: The one capital whose lower case has a second character, which would part a word.
DOTTED = "\u0130"


def template(text: Column) -> Column:
    """A text's words with typed placeholders; an empty first or last entry may stand for its edges."""
    plain = F.translate(text, DOTTED + NAME + NUMBER + UNIT, "I   ")
    named = F.regexp_replace(plain, NAMES, f" {NAME} ")
    measured = F.when(named.rlike(r"\p{N}"), F.regexp_replace(
        F.regexp_replace(named, f"(?i)({NUMBERS}\\x20?)(?:{UNITS})(?![\\p{{L}}\\p{{N}}])", f"$1 {UNIT} "),
        NUMBERS, f" {NUMBER} ")).otherwise(named)
    return F.split(F.lower(measured), GAPS)


def plain_words(text: Column) -> Column:
    """A text's words and numbers in lower case, one for each word of its template."""
    return F.regexp_extract_all(F.lower(F.translate(text, DOTTED, "I")), F.lit(f"\\p{{L}}+|{NUMBERS}"), F.lit(0))


def windows(words: Column, length: int) -> Column:
    """The hash of every run of ``length`` words."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1)))
    return F.when(F.size(words) >= length, F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, length))))


def _placeholders(words: Column) -> Column:
    return F.size(F.filter(words, lambda w: w.isin(NAME, NUMBER, UNIT)))


def slots(text: Column, words: Column, start: Column, length: Column) -> Column:
    """The values behind the placeholders of the window at ``start``."""
    before = _placeholders(F.slice(words, F.lit(1), start - 1))
    within = _placeholders(F.slice(words, start, length))
    return F.when(within > 0, F.transform(F.slice(F.regexp_extract_all(text, F.lit(SLOTS), F.lit(0)), before + 1, within), F.lower))


def item_windows(items: DataFrame) -> DataFrame:
    """Windows of benchmark items; a shorter item is one window.

    A window with placeholders is looked for by its plain words and numbers
    and, if it holds enough literal words, by its template (``alike``) too.
    """
    words = items.where("item_id is not null").select(
        "item_id", "text", F.filter(template(F.col("text")), lambda w: w != "").alias("words"), plain_words(F.col("text")).alias("plain")) \
        .withColumn("length", F.least(F.size("words"), F.lit(WINDOW_WORDS))).where(F.col("length") >= LEAST_WORDS)
    runs = words.select("item_id", "text", "words", "plain", "length", F.explode(
        F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("item_at"))
    run, plain = (F.slice(c, F.col("item_at"), F.col("length")) for c in ("words", "plain"))
    forms = runs.select(
        (F.col("length") - _placeholders(run)).alias("literal"), "item_id", "length", "item_at", F.xxhash64(run).alias("template"), F.xxhash64(plain).alias("plain"),
        slots(F.col("text"), F.col("words"), F.col("item_at"), F.col("length")).alias("item_slots"))
    columns = ["item_id", "length", "item_at"]
    return forms.where(F.col("literal") >= LEAST_WORDS).select(*columns, F.col("template").alias("window"), "item_slots", F.lit(True).alias("alike")).unionByName(
        forms.where("item_slots is not null").select(
            *columns, F.col("plain").alias("window"), F.lit(None).cast("array<string>").alias("item_slots"), F.lit(False).alias("alike")))


def _same_slots(hits: DataFrame, texts: DataFrame) -> DataFrame:
    """``hits`` whose placeholders stand for values that map one to one between item and document."""
    texts = texts.dropDuplicates(["text_key"]).withColumn("words", template(F.col("text")))
    filled = hits.join(texts, "text_key").withColumn("doc_slots", slots(F.col("text"), F.col("words"), F.col("at") + 1, F.col("length")))
    pairs = F.size(F.array_distinct(F.arrays_zip("item_slots", "doc_slots")))
    return filled.where((pairs == F.size(F.array_distinct("item_slots"))) & (pairs == F.size(F.array_distinct("doc_slots"))))


def benchmark_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark items found in documents, one row per document and item.

    Returns ``doc_id``, ``text_key`` (a hash of id and text), ``item_id``,
    ``n_windows`` (different windows of the item found) and ``share`` of the
    item's windows.  Null, empty and very short texts hold and leak nothing;
    repeated rows give one result row.
    """
    spark = documents.sparkSession
    wanted = materialize(item_windows(items), f"{run_dir(spark, 'benchmark')}/windows")
    lengths = [r["length"] for r in wanted.select("length").distinct().collect()]
    small = wanted.count() <= BROADCAST_WINDOWS
    key = F.xxhash64("doc_id", "text").alias("text_key")
    hits = None
    for length in lengths or [WINDOW_WORDS]:
        side = wanted.where(F.col("length") == length)
        # Narrow rows: every window is a row until the join.
        words = documents.select("doc_id", key, template(F.col("text")).alias("words"), plain_words(F.col("text")).alias("plain"))
        forms = words.select("doc_id", "text_key", windows(F.col("words"), length).alias("alike"), windows(F.col("plain"), length).alias("plain"))
        # Plain windows come last, so templates keep their places; most are templates too.
        both = F.coalesce(F.concat("alike", F.array_except("plain", "alike")), "alike")
        runs = forms.select("doc_id", "text_key", F.posexplode(both).alias("at", "window"))
        found = runs.join(F.broadcast(side) if small else side, "window")
        hits = found if hits is None else hits.unionByName(found)
    columns = ["doc_id", "text_key", "item_id", "item_at", "alike"]
    matches = hits.where("item_slots is null").select(columns)
    if wanted.where("item_slots is not null").limit(1).count():
        matches = matches.unionByName(_same_slots(hits.where("item_slots is not null"), documents.select(key, "text")).select(columns))
    # Other values show in templates alone, so these also count apart from the windows that have none.
    templates = F.countDistinct(F.when(F.col("alike"), F.col("item_at")))
    total = wanted.groupBy("item_id").agg(F.countDistinct("item_at").alias("total"), templates.alias("templates"))
    enough = (F.col("n_windows") >= F.least(F.lit(LEAST_WINDOWS), "total")) | (
        (F.col("n_templates") > 0) & (F.col("n_templates") >= F.least(F.lit(LEAST_WINDOWS), "templates")))
    return (matches.groupBy("doc_id", "text_key", "item_id").agg(F.countDistinct("item_at").alias("n_windows"), templates.alias("n_templates"))
            .join(total, "item_id").where(enough)
            .select("doc_id", "text_key", "item_id", "n_windows", (F.col("n_windows") / F.col("total")).alias("share")))


def without_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item."""
    leaks = benchmark_leaks(documents, items).select(F.col("text_key").alias("leaked_key")).distinct()
    return documents.join(leaks, F.xxhash64("doc_id", "text") == F.col("leaked_key"), "left_anti")


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return benchmark_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")).drop("text_key")
