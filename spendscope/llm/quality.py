"""Quality rules whose cutoffs are proven to reject few good documents.

Every document gets a severity from 0 to 5: how many of a rule's limits it exceeds, for the
rule it does worst on.  How strict to be is decided for each stratum, such as a language,
from documents that people labelled as good.  The strictest severity is chosen for which an
exact binomial bound shows, at the given confidence over all strata and severities together,
that no more than the tolerated share of good documents is rejected.  Strata with too few
labels to prove anything are judged together, as one pool with a cutoff of its own, which holds
for those of them whose own labels don't speak against it.  The others, and strata without
labels, keep all that pass the fixed base rules.

Everything is built from Spark SQL functions, so no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.session import materialise

SPACE = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = "#*$%&|<>"

#: Words of a window that counts as repeated text.
WINDOW = 8

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Share of good documents that may be rejected, and the chance that this fails anywhere.
TOLERANCE = 0.01
RISK = 0.05

#: Limits of each rule, from those that hardly any good text exceeds to the strictest.
LIMITS = {
    "symbol_share": (0.30, 0.20, 0.10, 0.05, 0.02),
    "capital_share": (0.90, 0.70, 0.50, 0.40, 0.30),
    "dup_line_share": (0.90, 0.80, 0.70, 0.60, 0.50),
    "word_length": (20.0, 16.0, 13.0, 11.0, 10.0),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also where ``body`` uses it for every element."""
    return F.transform(F.array(value), body)[0]


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """Words within windows that occur twice or more in the text, the first occurrence included."""
    windows = F.transform(
        F.when(F.size(words) >= WINDOW, F.sequence(F.lit(1), F.size(words) - WINDOW + 1)).otherwise(F.array().cast("array<int>")),
        lambda at: F.xxhash64(F.slice(words, at, WINDOW)),
    )

    def repeated_positions(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        same = lambda pairs, x, i: F.coalesce(F.get(pairs, i)["h"] == x["h"], F.lit(False))
        return _let(ordered, lambda pairs: F.array_sort(F.transform(
            F.filter(pairs, lambda x, i: same(pairs, x, i - 1) | same(pairs, x, i + 1)), lambda x: x["at"]
        )))

    def covered(positions: Column) -> Column:
        steps = F.transform(positions, lambda x, i: F.least(F.coalesce(F.get(positions, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    return _let(windows, lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
        _let(repeated_positions(hashes), covered)
    ))


def _duplicate_lines(lines: Column) -> Column:
    return F.size(lines) - F.size(F.array_distinct(lines))


def measure(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The measures of every whole text, with the columns to keep as the struct ``row``.

    A null text counts as an empty one.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    with_words = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    measured = docs.select(
        F.struct(*keep).alias("row"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("stratum"),
        _let(words, lambda w: F.struct(F.size(w).alias("n_words"), _repeated_words(w).alias("n_repeat_words"))).alias("of_words"),
        _let(with_words, lambda x: F.struct(F.size(x).alias("n_lines"), _duplicate_lines(x).alias("n_dup_lines"))).alias("of_lines"),
        F.length(F.translate(text, SPACE, "")).cast("long").alias("word_chars"),
        _count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
        _count_of(text, CAPITALS).cast("long").alias("n_capitals"),
    )
    return measured.select(
        "row", "stratum", "word_chars", "n_symbols", "n_capitals",
        *(F.col(f"of_words.{x}").cast("long").alias(x) for x in ("n_words", "n_repeat_words")),
        *(F.col(f"of_lines.{x}").cast("long").alias(x) for x in ("n_lines", "n_dup_lines")),
    )


def _judged(measured: DataFrame) -> DataFrame:
    """Adds ``base_failed`` and ``severity``."""
    values = {
        "symbol_share": F.try_divide("n_symbols", "word_chars"),
        "capital_share": F.try_divide("n_capitals", "word_chars"),
        "dup_line_share": F.try_divide("n_dup_lines", "n_lines"),
        "word_length": F.try_divide("word_chars", "n_words"),
    }
    exceeded = [
        sum((F.when(values[rule] > limit, 1).otherwise(0) for limit in limits), F.lit(0)) for rule, limits in LIMITS.items()
    ]
    return measured.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        "severity": F.greatest(*exceeded),
    })


def _log_factorial(x: str) -> str:
    series = f"{x} * ln({x}) - {x} + ln(2 * pi() * {x}) / 2 + 1 / (12D * {x}) - 1 / (360D * pow({x}, 3))"
    return f"IF({x} <= 20, ln(factorial(CAST({x} AS INT))), {series})"


def binomial_tail(successes: str, trials: str, chance: float) -> Column:
    """The probability of at most so many successes, for column names and a fixed chance.

    At or above the expected number the result is 1; it is only compared with small risks.
    Terms fall off quickly below it, so the sum stops where they no longer count.
    """
    terms = f"CAST(least({successes}, ceil(12 * sqrt({trials} * {chance}D)) + 50) AS BIGINT)"
    log_term = (
        f"{_log_factorial(trials)} - {_log_factorial('i')} - {_log_factorial(f'({trials} - i)')}"
        f" + i * ln({chance}D) + ({trials} - i) * ln(1 - {chance}D)"
    )
    return F.expr(f"""
        IF({successes} >= {trials} * {chance}D, 1D,
           aggregate(sequence({successes} - {terms}, {successes}), 0D, (total, i) -> total + exp({log_term})))
    """)


def chance_of_more(successes: str, trials: str, chance: float) -> Column:
    """The probability of at least so many successes in a few hundred trials."""
    log_term = (
        f"{_log_factorial(trials)} - {_log_factorial('i')} - {_log_factorial(f'({trials} - i)')}"
        f" + i * ln({chance}D) + ({trials} - i) * ln(1 - {chance}D)"
    )
    fewer = f"aggregate(sequence(0L, {successes} - 1), 0D, (total, i) -> total + exp({log_term}))"
    return F.expr(f"IF({successes} = 0, 1D, 1 - {fewer})")


def _pooled(counted: DataFrame, tolerance: float, risk: float) -> DataFrame:
    """``counted`` with its ``stratum`` again as ``pool``, or null for those whose labels are too few to prove a cutoff alone.

    From the one with the most labels on, a stratum stands alone while spotless labels would prove
    its cutoff beside the ones before it and the pool.  Only numbers of labels decide this, never
    severities, so the proofs hold for the pool too.
    """
    spotless = lambda n: F.pow(F.lit(1 - tolerance), n)
    large = counted.where(2 * spotless(F.col("n")) <= risk).agg(
        F.sort_array(F.collect_list(F.struct("n", "stratum")), asc=False).alias("large")
    )
    alone = large.select(F.filter("large", lambda x, at: (at + 2) * spotless(x["n"]) <= risk)["stratum"].alias("alone"))
    return counted.crossJoin(F.broadcast(alone)).withColumn("pool", F.when(F.array_contains("alone", F.col("stratum")), F.col("stratum")))


def certified_cutoffs(judged: DataFrame, labels: DataFrame, tolerance: float = TOLERANCE, risk: float = RISK) -> DataFrame:
    """The smallest severity that may be rejected in each stratum with labels, null if none: ``stratum, cutoff``.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good.  Severities are tested from the highest
    down until one fails, each at the full risk of its stratum.  The risk is divided by the number of strata; the share of
    those proven at every severity goes to the others (Holm).  A stratum has the pool's cutoff
    unless this rejects more of its own good documents than the tolerance explains, at the same risk.
    """
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select(F.col("doc_id").alias("good_id")).distinct()
    holdout = judged.where("NOT base_failed").select("stratum", "severity", F.col("row.doc_id").alias("good_id")).join(good, "good_id")
    severities = range(1, len(next(iter(LIMITS.values()))) + 1)
    counted = holdout.groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"), *(F.count_if(F.col("severity") >= s).alias(f"k{s}") for s in severities)
    )
    members = _pooled(counted, tolerance, risk)
    summed = members.groupBy("pool").agg(*(F.sum(x).alias(x) for x in ("n", *(f"k{s}" for s in severities))))
    # the chance falls as severity rises, so the first severity within the risk is where the tests stop
    chances = summed.select("pool", F.array(*(binomial_tail(f"k{s}", "n", tolerance) for s in severities)).alias("chances"))
    ordered = chances.agg(F.array_sort(F.collect_list(F.col("chances")[0])).alias("ordered"))
    unproven = ordered.select(F.size("ordered").alias("strata"), F.array_position(
        F.transform("ordered", lambda chance, at: chance * (F.size("ordered") - at) > risk), True
    ).alias("first")).select(F.when(F.col("first") == 0, 1).otherwise(F.col("strata") - F.col("first") + 1).alias("unproven"))
    cutoffs = chances.crossJoin(F.broadcast(unproven)).select(F.col("pool").alias("of"), F.array_min(F.filter(
        F.transform("chances", lambda chance, at: F.when(chance * F.col("unproven") <= risk, at + 1)), lambda s: s.isNotNull()
    )).alias("cutoff"))
    rejected = members.join(F.broadcast(cutoffs), F.col("pool").eqNullSafe(F.col("of"))).withColumn(
        "k", F.coalesce(F.get(F.array(*(f"k{s}" for s in severities)), F.col("cutoff") - 1), F.lit(0))
    )
    allowed = F.col("pool").isNotNull() | (chance_of_more("k", "n", tolerance) >= risk)
    return rejected.select("stratum", F.when(allowed, F.col("cutoff")).alias("cutoff"))


def quality_verdicts(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per document its measures, ``base_failed`` and ``kept``, and in ``row`` the columns to keep.

    ``docs`` has ``doc_id, text, lang``; ``keep`` defaults to all columns, and must hold
    ``doc_id``.  Texts are measured once and written to the shared working folder, as the
    cutoffs depend on all of them.  Documents with null or empty text fail the base rules; those
    with a null ``doc_id`` are judged like others.  Repeated rows give a row each.
    """
    judged = materialise(_judged(measure(docs, keep or docs.columns)), "quality-measures")
    cutoffs = materialise(certified_cutoffs(judged, labels), "quality-cutoffs")
    return judged.join(F.broadcast(cutoffs), "stratum", "left").withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("severity") < F.col("cutoff"), F.lit(True))
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the quality rules reject."""
    return quality_verdicts(docs, labels).where("kept").select("row.*")
