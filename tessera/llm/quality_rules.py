"""Quality rules whose cutoffs provably reject few good documents.

Fixed base rules reject texts that are too short or repeat themselves. Further rules
compare a measure with a cutoff that is learned from labelled documents. For each
length class and rule, cutoffs are tested from the loosest to the strictest: a cutoff
passes if an exact binomial test refutes that it rejects a share of ``risk`` or more
of all good documents. The first failure ends the sequence, so only the number of
sequences needs a correction for multiple tests (Bonferroni). Where too few labels
exist to prove anything, no document is rejected.

Everything runs as DataFrame expressions over whole texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = r"[ \t\n\x0B\f\r]"
SYMBOLS = r"[^#*$%&|<>]+"
MIN_WORDS = 50

# Measures, each a share or a rate per word, with cutoffs from loose to strict.
CUTOFFS = {
    "symbol_rate": [1.5, 1.0, 0.7, 0.5, 0.35, 0.25, 0.15, 0.1, 0.07, 0.05],
    "capital_share": [0.8, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1],
    "repeat_share": [0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1],
    "duplicate_share": [0.8, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1],
}
# Length classes by number of words: below each bound, and the rest.
LENGTH_BOUNDS = [200, 1000]


def measure(documents: DataFrame) -> DataFrame:
    """Add the counts that the rules need, taken from every whole ``text``.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (with a word), ``n_dup_lines``,
    ``n_repeat_words`` (words in a run of three that occurs again in the text) and
    ``n_capitals`` (A-Z). A null text has none. Existing columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, BLANKS + "+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    found = documents.withColumns({"__words": words, "__lines": lines})
    runs = F.transform(F.slice("__words", 1, F.greatest(F.size("__words") - 2, F.lit(0))), lambda w, i: F.xxhash64(
        w, F.get("__words", i + 1), F.get("__words", i + 2)))
    found = found.withColumn("__runs", runs)
    # Only texts with a repeated run need the places of their runs, sorted by hash.
    repeated = F.size(F.array_distinct("__runs")) < F.size("__runs")
    placed = F.sort_array(F.transform("__runs", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    found = found.withColumn("__placed", F.when(repeated, placed))
    again = F.filter("__placed", lambda run, i: (
        F.coalesce(run.hash == F.get("__placed", i + 1).hash, F.lit(False))
        | F.coalesce((i > 0) & (run.hash == F.get("__placed", F.greatest(i - 1, F.lit(0))).hash), F.lit(False))))
    found = found.withColumn("__again", F.sort_array(F.transform(again, lambda run: run["at"])))
    # Runs overlap: each adds the words between the one before and its own end, three at most.
    covered = F.aggregate("__again", F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")), lambda state, at: F.struct(
        (state.words + F.least(F.lit(3), at - state["last"])).alias("words"), at.alias("last")), lambda state: state.words)
    counts = {
        "n_words": F.size("__words"), "word_chars": F.length(F.array_join("__words", "")),
        "n_symbols": F.length(F.regexp_replace(text, SYMBOLS, "")), "n_lines": F.size("__lines"),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_capitals": F.length(F.regexp_replace(text, "[^A-Z]+", "")),
    }
    # A generator keeps later filters on the counts from being pushed below, where every
    # step above would be copied into them.
    row = F.struct(*[count.cast("bigint").alias(name) for name, count in counts.items()])
    return found.select(*[c for c in documents.columns if c not in counts], F.inline(F.array(row)))


def base_failed() -> Column:
    """Whether the fixed rules reject a measured document."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def shares() -> dict[str, Column]:
    """The measures that cutoffs apply to, from the counts of :func:`measure`."""
    def per(count: str, whole: str) -> Column:
        return F.col(count) / F.greatest(F.col(whole), F.lit(1))
    return {"symbol_rate": per("n_symbols", "n_words"), "capital_share": per("n_capitals", "word_chars"),
            "repeat_share": per("n_repeat_words", "n_words"), "duplicate_share": per("n_dup_lines", "n_lines")}


def length_class() -> Column:
    return reduce(lambda rest, k: F.when(F.col("n_words") < LENGTH_BOUNDS[k], k).otherwise(rest),
                  reversed(range(len(LENGTH_BOUNDS))), F.lit(len(LENGTH_BOUNDS)))


def binomial_tail(count: Column, trials: Column, share: float) -> Column:
    """The exact chance of at most ``count`` hits in ``trials`` when each has chance ``share``.

    Terms are added from zero hits on, in logarithms; 1 where ``count`` is no less than expected.
    """
    first = F.struct((trials * F.log(F.lit(1 - share))).alias("term"),
                     F.exp(trials * F.log(F.lit(1 - share))).alias("sum"))

    def add(state: Column, i: Column) -> Column:
        term = state.term + F.log((trials - i + 1) / i * (share / (1 - share)))
        return F.struct(term.alias("term"), (state["sum"] + F.exp(term)).alias("sum"))

    steps = F.filter(F.sequence(F.lit(0), count.cast("int")), lambda i: i > 0)
    return F.when(count >= trials * share, 1.0).otherwise(F.aggregate(steps, first, add, lambda s: s["sum"]))


def learn_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = 0.02, doubt: float = 0.1) -> list:
    """The strictest proven cutoff per length class and measure: rows ``stratum``, ``rule``, ``cutoff``.

    Every labelled document among the ``measured`` ones counts. With a chance of
    ``1 - doubt``, every cutoff rejects less than ``risk`` of the good documents of
    its class. Null labels are left out. The result has at most one row per class and rule.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    measured = (measured.where(~base_failed())
                .select("doc_id", length_class().alias("stratum"), *[value.alias(rule) for rule, value in shares().items()])
                .join(good, "doc_id"))
    tests = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("cutoff"), (F.col(rule) > c).alias("over"))
                      for rule, row in CUTOFFS.items() for c in row])
    counts = (measured.select("stratum", F.inline(tests)).groupBy("stratum", "rule", "cutoff")
              .agg(F.count("*").alias("good"), F.count_if("over").alias("rejected")))
    sequences = len(CUTOFFS) * (len(LENGTH_BOUNDS) + 1)
    passed = binomial_tail(F.col("rejected"), F.col("good"), risk) <= doubt / sequences
    from_loosest = Window.partitionBy("stratum", "rule").orderBy(F.desc("cutoff"))
    return (counts.withColumn("passed", passed).withColumn("passed", F.min("passed").over(from_loosest)).where("passed")
            .groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff")).collect())


def judge(measured: DataFrame, cutoffs: list) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents."""
    values = shares()
    over = [(length_class() == row.stratum) & (values[row.rule] > row.cutoff) for row in cutoffs]
    rejected = reduce(lambda one, other: one | other, over, F.lit(False))
    return measured.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~rejected)
