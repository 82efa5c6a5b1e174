"""Quality rules for documents, with a verdict on the hosts that they come from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.common import SPACES, read_table, word_array, written

WINDOW = 8             # words in a row that count as a repetition when found twice
MIN_WORDS = 20
MAX_REPEATED = 0.30    # share of words in repeated windows
MAX_SYMBOLS = 0.10     # markup and table symbols per word
MAX_DUP_LINES = 0.30   # share of lines that repeat an earlier line
FEW_DUP_LINES = 2      # so many repeated lines alone are a slight failure
CLEAR_ODDS = 2         # a host stands out if its odds of failure differ from the mean's by this factor
CLEAR_ERRORS = 2       # and its rate by so many standard errors


def _window_hashes() -> Column:
    """A hash for every ``WINDOW`` words in a row."""
    starts = F.sequence(F.lit(0), F.size("words") - WINDOW)
    window = F.transform(starts, lambda k: F.xxhash64(*(F.get("words", k + j) for j in range(WINDOW))))
    return F.when(F.size("words") >= WINDOW, window).otherwise(F.array().cast("array<bigint>"))


def _neighbours(column: str, pair) -> Column:
    """``pair`` of each element of an array column and the next one."""
    n = F.size(column) - 1
    return F.zip_with(F.slice(column, 1, n), F.slice(column, 2, n), pair)


def _repeated_words(df: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words in windows that occur twice or more in the text."""
    nothing = F.array().cast("array<int>")
    df = df.withColumn("windows", _window_hashes())
    df = df.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda hash_, k: F.struct(hash_.alias("hash"), k.alias("at"))))))
    df = df.withColumn("starts", F.when(F.col("ordered").isNotNull(), F.sort_array(F.array_distinct(F.flatten(_neighbours(
        "ordered", lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])).otherwise(nothing)))))))
    covered = F.aggregate(_neighbours("starts", lambda a, b: F.least(b - a, F.lit(WINDOW))),
                          F.lit(WINDOW).cast("bigint"), lambda total, x: total + x)
    return df.withColumn("n_repeat_words", F.when(F.col("starts").isNotNull(), covered).otherwise(F.lit(0).cast("bigint")))


def measure(docs: DataFrame) -> DataFrame:
    """Measures of each text, and whether the document fails the base rules, any host rule, or one only slightly."""
    df = docs.select("doc_id", F.col("source").alias("host"), F.coalesce("text", F.lit("")).alias("text"))
    df = df.withColumn("words", word_array(F.col("text")))
    df = df.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: F.ltrim(line, F.lit(SPACES)) != ""))
    df = _repeated_words(df).select(
        "doc_id", "host",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        "n_repeat_words")
    return df.withColumn("base_failed", F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {round(100 * MAX_REPEATED)} * n_words")).withColumn(
        "host_failed", F.expr(f"n_symbols > {MAX_SYMBOLS} * n_words OR n_dup_lines > {MAX_DUP_LINES} * n_lines")).withColumn(
        "slight", F.expr(f"host_failed AND n_symbols <= {MAX_SYMBOLS} * n_words AND n_dup_lines <= {FEW_DUP_LINES}"))


def host_rates(measures: DataFrame) -> DataFrame:
    """Rate of host-rule failures of each host, shrunk towards the mean of all hosts, and whether it stands out.

    The hosts' own rates fit a beta distribution by their mean and by what their variance exceeds that
    of equal hosts. It acts as documents seen before: a host with few documents stays near the mean, one
    with many near its own rate. ``better`` and ``worse`` hosts are clearly off the mean.
    """
    hosts = measures.groupBy("host").agg(F.count("*").alias("n"), F.count_if("host_failed").alias("k"))
    mean, variance, chance = hosts.agg(F.avg(F.col("k") / F.col("n")), F.var_samp(F.col("k") / F.col("n")), F.avg(1 / F.col("n"))).first()
    mean = min(max(mean or 0.0, 1e-6), 1 - 1e-6)
    spread = (variance / (mean * (1 - mean)) - chance) / (1 - chance) if variance and chance < 1 else 0.0
    strength = max(1 / max(spread, 1e-12) - 1, 1.0)
    rates = hosts.select("host", "n", ((F.col("k") + mean * strength) / (F.col("n") + strength)).alias("failure_rate"))
    rate, odds = F.col("failure_rate"), F.col("failure_rate") * (1 - mean) / (mean * (1 - F.col("failure_rate")))
    clear = F.abs(rate - mean) > CLEAR_ERRORS * F.sqrt(rate * (1 - rate) / (F.col("n") + strength + 1))
    return rates.select("host", "failure_rate", (clear & (odds <= 1 / CLEAR_ODDS)).alias("better"), (clear & (odds >= CLEAR_ODDS)).alias("worse"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Measures and verdict for every document.

    ``docs`` needs doc_id, text and source (the host); other columns are ignored. A document that
    fails the base rules (too short, or made of repetitions) is never kept. One that fails only a
    host rule (symbols, repeated lines) is kept if clearly fewer of its host's documents fail these
    than on the mean of all hosts; one with just a line or two repeated, unless clearly more do. One
    without failures is always kept. A null text counts as empty. Null hosts form one host. Repeated
    rows each count and each get their verdict.
    """
    measures = written(measure(docs), "quality")
    rates = host_rates(measures)
    joined = measures.join(rates, measures["host"].eqNullSafe(rates["host"]), "left").drop(rates["host"])
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.expr("NOT base_failed AND (NOT host_failed OR better OR slight AND NOT worse)").alias("kept"), "failure_rate")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of each of the corpus' documents."""
    return quality_verdicts(read_table(spark, folder, "documents"))
