"""Document quality rules: a table of thresholds compiled into one projection.

Every rule bounds one ratio of a text.  The ratios come from Spark's own
string and array functions, so documents are measured where they are scanned,
without a shuffle.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Frequent short words of English, French, German and Spanish prose.
STOP_WORDS = (
    "the of and to in a is that for it as was with be by on not he his but at are this have from "
    "or had an they which you were all their one we can has there been if more when will would "
    "le la les de des du et un une en est que qui dans pour pas sur au aux par avec ce se il elle "
    "der die das und den von zu mit sich dem nicht ein eine als auch es an auf für im ist bei "
    "el los las del y por con una su para lo no al como más o pero sus").split()
SPACE = "[ \\t-\\r]+"
SYMBOLS = "[^#*$%&|<>]+"
WINDOW = 3


class Rule(NamedTuple):
    """A text passes when ``low <= part / whole <= high``."""

    name: str
    part: str
    whole: str
    low: float
    high: float


#: Part and whole are fields of the measures.
RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols", "n_symbols", "n_words", 0.0, 0.1),
    Rule("stop_words", "n_stop_words", "n_words", 0.05, 1.0),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.0, 0.6),
    Rule("list_lines", "n_list_lines", "n_lines", 0.0, 0.9),
)
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _repeated_places(hashes: Column) -> tuple[Column, Column]:
    """Windows as (hash, place) in hash order; places of those found twice.

    Arrays are only shifted and zipped: a lambda that looked into a whole array
    could have that array computed anew for every element.
    """
    longer = lambda array: F.greatest(F.size(array) - 1, F.lit(0))
    shifted = lambda array: F.slice(array, F.lit(2), longer(array))
    pairs = F.zip_with(hashes, shifted(hashes), lambda a, b: F.xxhash64(a, b))
    windows = F.zip_with(pairs, shifted(shifted(hashes)), lambda a, b: F.xxhash64(a, b))
    windows = F.slice(windows, F.lit(1), F.greatest(F.size(hashes) - WINDOW + 1, F.lit(0)))
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ahead = F.col("__windows")
    same = F.filter(F.zip_with(ahead, shifted(ahead), lambda a, b: F.when(
        a["h"] == b["h"], F.struct(a["i"].alias("a"), b["i"].alias("b")))), lambda x: x.isNotNull())
    return ordered, same


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """One struct column ``measures`` beside the given columns.

    Words are what white space parts.  A null text has none, and its counts
    are 0.  ``n_repeat_words`` counts the words that lie in a window of three
    words found at least twice in the text; windows are compared by 64-bit
    hash.
    """
    raw = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(raw, "\n"), lambda x: F.length(F.regexp_replace(x, SPACE, "")) > 0)
    words = F.filter(F.split(raw, SPACE), lambda w: w != "")
    own = [F.col(f"`{c}`") for c in docs.columns]
    ordered, same = _repeated_places(F.col("__hashes"))
    step = docs.select(F.struct(*own).alias("__row"), raw.alias("__text"),
                       words.alias("__words"), lines.alias("__lines"))
    step = (step.withColumn("__hashes", F.transform("__words", lambda w: F.xxhash64(w)))
            .withColumn("__windows", ordered).withColumn("__same", same))
    covered = reduce(F.array_union, [F.transform(F.col("__same")[end], lambda i: i + k)
                                     for k in range(WINDOW) for end in "ab"])
    count = lambda x: F.coalesce(F.size(x), F.lit(0)).cast("long")
    measures = F.struct(
        count(F.col("__words")).alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("__text", SYMBOLS, "")).cast("long").alias("n_symbols"),
        count(F.col("__lines")).alias("n_lines"),
        (count(F.col("__lines")) - count(F.array_distinct("__lines"))).alias("n_dup_lines"),
        count(F.filter("__lines", lambda x: F.ltrim(x).rlike("^[-*•]"))).alias("n_list_lines"),
        F.size(covered).cast("long").alias("n_repeat_words"),
        count(F.filter("__words", lambda w: F.lower(w).isin(*dict.fromkeys(STOP_WORDS))))
        .alias("n_stop_words"))
    return step.select("__row.*", measures.alias("measures"))


def verdict(rules: tuple[Rule, ...] = RULES) -> tuple[Column, Column]:
    """(base_failed, kept) over the fields of ``measures``."""
    base_failed = F.expr(f"n_words < {MIN_WORDS} OR "
                         f"100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words")
    passed = [F.coalesce(F.try_divide(r.part, r.whole).between(r.low, r.high), F.lit(False)) for r in rules]
    return base_failed, ~base_failed & reduce(Column.__and__, passed)


def keep_good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows that pass every rule, with their own columns only."""
    measured = measure(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                                   F.col("text").alias("text")))
    _, kept = verdict(rules)
    # A filter would be pushed below the measures and compute them once for each rule.
    return (measured.select("row", "measures.*")
            .select(F.explode(F.when(kept, F.array("row"))).alias("row")).select("row.*"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    base_failed, kept = verdict()
    return (measure(docs).select("doc_id", "measures.*")
            .withColumn("base_failed", base_failed).withColumn("kept", kept)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "n_stop_words", "n_lines", "n_list_lines",
                    "base_failed", "kept"))
