"""Rule-based text quality, as column expressions only.

``THRESHOLDS`` names each ratio with the least and the greatest value that a good text has.
``judge`` compiles the table into one projection over the measures of a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = ("the be to of and that with is it for on are was this by from as at in "
              "le la les de des du et un une en que qui est pour dans sur pas avec au "
              "der die das und ist nicht ein eine zu mit von den auf für im sich dem auch es "
              "el los las y por para con se su del al lo como más una no").split()

# Ratio: least and greatest value of a good text.
THRESHOLDS: dict[str, tuple[float, float]] = {
    "mean_word_length": (2.0, 15.0),
    "symbols_per_word": (0.0, 0.25),
    "stop_word_share": (0.04, 1.0),
    "repeated_line_share": (0.0, 0.5),
}


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with its ``MEASURES`` and ``n_lines`` and ``n_stop_words``, all counts.

    Words are stretches without ASCII white space. ``word_chars`` counts their characters,
    ``n_symbols`` those of ``SYMBOLS``, ``n_dup_lines`` the lines with a word that equal an
    earlier line, ``n_repeat_words`` the words inside three-word windows that stand in the
    text more than once. A null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.withColumns({
        "_words": F.filter(F.split(text, SPACE), lambda word: word != ""),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")),
    })
    n = F.size("_words")
    window = F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.struct(
        F.concat_ws(" ", *(F.element_at("_words", i + step) for step in range(3))).alias("words"), i.alias("at")))
    sorted_ = split.withColumn("_windows", F.array_sort(F.when(n > 2, window)))
    # Of the sorted windows, those equal to a neighbour repeat. Each adds the words up to the next one's start.
    same = F.filter(F.col("_windows"), lambda w, i: (w["words"] == F.get("_windows", i - 1)["words"]) |
                    (w["words"] == F.get("_windows", i + 1)["words"]))
    found = sorted_.withColumn("_at", F.sort_array(F.transform(F.coalesce(same, F.expr("array()")), lambda w: w["at"])))
    covers = F.aggregate("_at", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda sofar, at: F.struct(
        (sofar["n"] + F.least(F.lit(3), at - sofar["last"])).alias("n"), at.alias("last")), lambda sofar: sofar["n"])
    counts = {
        "n_words": n,
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": covers,
        "n_lines": F.size("_lines"),
        "n_stop_words": F.size(F.filter("_words", lambda word: F.lower(word).isin(STOP_WORDS))),
    }
    return found.withColumns({name: count.cast("bigint") for name, count in counts.items()}).drop("_words", "_lines", "_windows", "_at")


def judge(thresholds: dict[str, tuple[float, float]] = THRESHOLDS) -> Column:
    """Whether every ratio of the table lies within its bounds."""
    ratios = {
        "mean_word_length": F.try_divide("word_chars", "n_words"),
        "symbols_per_word": F.try_divide("n_symbols", "n_words"),
        "stop_word_share": F.try_divide("n_stop_words", "n_words"),
        "repeated_line_share": F.try_divide("n_dup_lines", "n_lines"),
    }
    good = F.lit(True)
    for name, (least, greatest) in thresholds.items():
        good = good & ratios[name].between(least, greatest)
    return F.coalesce(good, F.lit(False))


def apply_quality_rules(docs: DataFrame, thresholds: dict[str, tuple[float, float]] = THRESHOLDS) -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to each row of ``docs``.

    ``base_failed`` marks texts of under 50 words or with more than half of their words in
    repeated windows; they are not kept, nor is a text with a ratio outside ``thresholds``.
    Earlier columns of these names are replaced.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measure(docs).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & judge(thresholds))
