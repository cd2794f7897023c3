"""Secret scans over every version of a document, each distinct text scanned once.

Texts are addressed by their SHA-256.  A ledger keeps, per text, the rules it
was scanned with and what they found; a rule's version is a hash of the rule.
A scan covers only pairs of text and rule version that the ledger lacks, and
findings are joined back to every document that holds the text.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.session import path_exists, run_dir, table


class Rule(NamedTuple):
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` has ``least`` characters.

    Texts without one of the lower-case ``hints``, if any are given, cannot match.
    """

    kind: str
    pattern: str
    group: int
    least: int
    hints: tuple[str, ...] = ()

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12,
         ("password", "passwd", "secret", "token", "apikey", "api_key")),
    Rule("access", "AKIA[A-Z0-9]+", 0, 18, ("akia",)),
    # Runs of hexadecimal digits are maximal, so the least length may stand in the pattern.
    Rule("hex", "[0-9a-f]{16,}", 0, 16),
)
#: What parts the lines of a key: white space, also escaped, and the marks of quotes, lists and patches.
_PARTED = r"""(?:\\[rn]|[\s"'>|,#*]|[-+\\](?=[\sA-Za-z0-9+/]))++"""
#: A private key up to its last line or, without one, to the end of its Base64 lines, of which the last may be short.
#: Possessive runs keep long keys off the stack.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    r"[^-]*+(?:-(?!----)[^-]*+)*+-{5,}+END [A-Z ]*PRIVATE KEY-----|"
    rf"(?:{_PARTED}(?:Proc-Type|DEK-Info):\x20?[^\s\\]*+)*+(?:{_PARTED}[A-Za-z0-9+/=]{{16,}}+)++"
    rf"(?:(?<!=)(?!\s*?\n\s*?\n){_PARTED}[A-Za-z0-9+/=]++)?+)?+")
RULES = (
    *BASE_RULES,
    Rule("private_key", PRIVATE_KEY, 0, 1, ("private key-----",)),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 1, ("eyj",)),
    Rule("repository_token", "gh[pousr]_[A-Za-z0-9]{36,}", 0, 1, ("ghp_", "gho_", "ghu_", "ghs_", "ghr_")),
)

SPANS = "array<struct<start:int,rank:int,end:int,kind:string,version:string>>"


def find(rule: Rule, rank: int, text: Column, lowered: Column) -> Column:
    """Spans of a rule's matches in code points, the end exclusive.

    The text between matches and the matches themselves alternate, so their
    lengths add up to positions.
    """
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
                           F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
                           F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("secret"))

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + match["size"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"))
        return F.struct(end.alias("at"), F.when(match["secret"] >= rule.least, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(SPANS)
    found = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    possible = reduce(Column.__or__, (lowered.contains(h) for h in rule.hints)) if rule.hints else text.rlike(rule.pattern)
    return F.when(possible, found).otherwise(none)


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of ``rules`` in each row of ``versions``, scanning only what ``ledger`` lacks.

    ``versions`` has ``text`` and any other columns, one row per document
    version; null texts are empty.  ``ledger`` is a folder, made on the first
    scan and added to by later ones.  Returns the other columns, ``blob`` (the
    text's SHA-256) and ``spans`` by start, then by the order of the rules.
    """
    spark = versions.sparkSession
    text = F.coalesce("text", F.lit(""))
    blobs = versions.select(F.sha2(text, 256).alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    if path_exists(spark, ledger):
        seen = spark.read.parquet(ledger).groupBy("blob").agg(F.flatten(F.collect_list("versions")).alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
    else:
        blobs = blobs.withColumn("seen", F.array().cast("array<string>"))
    wanted = F.array(*(F.lit(r.version) for r in rules))
    unseen = blobs.withColumn("versions", F.array_except(wanted, "seen")).where(F.size("versions") > 0) \
        .withColumn("lowered", F.lower("text"))
    spans = [F.when(F.array_contains("versions", r.version), find(r, i, F.col("text"), F.col("lowered")))
             .otherwise(F.array().cast(SPANS)) for i, r in enumerate(rules)]
    unseen.select("blob", "versions", F.concat(*spans).alias("spans")).write.mode("append").parquet(ledger)

    current = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (r.version, i)))
    found = (spark.read.parquet(ledger).where(F.size("spans") > 0).select("blob", F.explode("spans").alias("s"))
             .where(F.col("s.version").isin([r.version for r in rules]))
             .withColumn("s", F.col("s").withField("rank", current[F.col("s.version")]))
             .groupBy("blob").agg(F.array_sort(F.collect_set("s")).alias("spans")))
    rows = versions.withColumn("blob", F.sha2(text, 256)).drop("spans", "text")
    return rows.join(found, "blob", "left").withColumn("spans", F.coalesce("spans", F.array().cast(SPANS)))


def redact(documents: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with every found span replaced by ``[SECRET]`` and ``n_chars`` brought up to date."""
    found = scan_versions(documents.select("text"), ledger, rules).where(F.size("spans") > 0) \
        .select("blob", F.col("spans").alias("secret_spans")).dropDuplicates(["blob"])
    text = F.col("text")

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], kept, F.lit("[SECRET]"))).otherwise(state["out"]).alias("out"))

    cleaned = F.aggregate("secret_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                          lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    hit = F.col("secret_spans").isNotNull()
    joined = documents.withColumn("secret_blob", F.sha2("text", 256)).join(
        found.withColumnRenamed("blob", "secret_blob"), "secret_blob", "left").withColumn(
        "text", F.when(hit, cleaned).otherwise(text))
    if "n_chars" in documents.columns:
        joined = joined.withColumn("n_chars", F.when(hit, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return joined.select(documents.columns)


def digest(found: DataFrame) -> DataFrame:
    """Counts and span lists of ``scan_versions`` in short: the base kinds counted and hashed, all spans listed."""
    base = [r.kind for r in BASE_RULES]
    listed = lambda spans: F.concat_ws(",", F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == F.lit(kind))
    return found.select(
        "doc_id", *(F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in base),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents, found with a fresh ledger."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return digest(scan_versions(documents, f"{run_dir(spark, 'secrets')}/ledger"))
