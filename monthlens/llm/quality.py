"""Quality rules kept as a ledger: measurements and one failure bit per rule.

Every rule is evaluated once per document. Policies are versioned sets of rules
applied to the stored bits, so a changed policy, or the effect of leaving a rule
out, costs no second look at the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Rules in the order of their bits: name and the condition under which a document fails.
RULES: list[tuple[str, Callable[[], Column]]] = [
    ("too_few_words", lambda: F.col("n_words") < 50),
    ("repeated_words", lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    ("symbols", lambda: 10 * F.col("n_symbols") > F.col("n_words")),
    ("word_length", lambda: (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words"))),
    ("repeated_lines", lambda: 10 * F.col("n_dup_lines") > 3 * F.col("n_lines")),
    ("shouting", lambda: 2 * F.col("n_capitals") > F.col("word_chars")),
]
BITS = {name: 1 << i for i, (name, _) in enumerate(RULES)}
BASE = ("too_few_words", "repeated_words")
#: Rules that reject a document, by policy version.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE,
    "v1": (*BASE, "symbols", "word_length", "repeated_lines", "shouting"),
}


def policy_bits(rules: tuple[str, ...]) -> int:
    return sum(BITS[r] for r in rules)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column, size: int = 3) -> Column:
    """How many words stand in a window of ``size`` words found twice or more."""
    def covered(at: Column) -> Column:
        # a window adds the words that the repeated window before it hasn't covered
        added = F.zip_with(at, F.slice(at, 2, F.greatest(F.size(at) - 1, F.lit(0))), lambda a, b: F.least(F.coalesce(b - a, F.lit(size)), F.lit(size)))
        return F.aggregate(added, F.lit(0), lambda total, n: total + n)

    def positions(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        marked = let(ordered, lambda o: F.filter(
            F.transform(o, lambda w, i: F.when(
                (w["h"] == F.get(o, i - 1)["h"]) | (w["h"] == F.get(o, i + 1)["h"]), w["i"])),
            lambda p: p.isNotNull()))
        return let(F.array_sort(marked), covered)

    def counted(w: Column) -> Column:
        n = F.greatest(F.size(w) - (size - 1), F.lit(0))
        parts = F.arrays_zip(*(F.slice(w, 1 + i, n).alias(str(i)) for i in range(size)))
        windows = F.transform(parts, lambda p: F.xxhash64(p))
        return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(positions(h)))

    return let(words, counted)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add every measurement that the rules use. A null text has no words."""
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(body, WORD_GAP), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\x0c\r"))) > 0)
    without = lambda pattern: F.length(F.regexp_replace(body, pattern, ""))
    return docs.withColumns({
        "_w": F.struct(
            let(words, lambda w: F.struct(F.size(w).alias("n"), repeated_window_words(w).alias("repeats"))).alias("words"),
            let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dups"))).alias("lines"),
        ),
        "word_chars": without(WORD_GAP).cast("long"),
        "n_symbols": (F.length(body) - without(SYMBOLS)).cast("long"),
        "n_capitals": (F.length(body) - without(r"\p{Lu}")).cast("long"),
    }).withColumns({
        "n_words": F.col("_w.words.n").cast("long"),
        "n_repeat_words": F.col("_w.words.repeats").cast("long"),
        "n_lines": F.col("_w.lines.n").cast("long"),
        "n_dup_lines": F.col("_w.lines.dups").cast("long"),
    }).drop("_w")


def ledger(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, measurements and ``failed``, a bit per failed rule.

    Repeated rows are kept; other columns of ``docs`` are ignored.
    """
    measured = measure(docs.select(F.col(key).alias(key), F.col(text).alias("text")), "text").drop("text")
    bits = [F.when(fails(), F.lit(BITS[name])).otherwise(F.lit(0)) for name, fails in RULES]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def passes(policy: str, failed: str = "failed") -> Column:
    """Whether a ledger row passes a policy version."""
    return F.col(failed).bitwiseAND(F.lit(policy_bits(POLICIES[policy]))) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents it fails, and those that only it rejects."""
    bits = policy_bits(POLICIES[policy])
    masks = rows.groupBy(F.col("failed").bitwiseAND(F.lit(bits)).alias("mask")).count()  # one row per set of failed rules
    named = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(BITS[r]).alias("bit")) for r in POLICIES[policy])))
    return (
        masks.withColumn("r", named)
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("mask").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("mask") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only_this_rule"),
        )
    )
