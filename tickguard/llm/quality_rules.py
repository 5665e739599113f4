"""Quality rules: a table of thresholds compiled into one Spark projection.

The measures are counted once per text with built-in functions, and every rule is
a bound on a ratio of two of them, so a rule set of any length adds no scan and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickguard.llm.text import let, text_or_empty, words

SYMBOLS = "#*$%&|<>"

#: Very common words of English, French, German and Spanish.
STOP_WORDS = (
    "the a an and of to in is that it for on with as was be by are this from or at"
    " le la les de des du et un une est que qui dans pour par sur au avec pas en"
    " der die das den dem des und ist von zu mit ein eine auf für nicht im als auch sich"
    " el la los las de del y que en un una es por con para se su al lo no"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep a text while ``low <= numerator / denominator <= high``; a zero denominator passes."""

    name: str
    numerator: str
    denominator: str
    low: float = 0.0
    high: float = float("inf")


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 14.0),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("stop_words", "n_stop_words", "n_words", low=0.02),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", high=0.5),
    Rule("repeated_words", "n_repeat_words", "n_words", high=0.3),
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")


def _repeat_words(w: Column) -> Column:
    """Words inside three-word windows that occur twice or more.

    Windows are compared by 64-bit hash: sorted with their positions, equal ones
    are neighbours, and the sorted positions of the repeated ones add up to the words they cover.
    """

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            same = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
            return F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1))

        starts = F.sort_array(F.transform(let(ordered, repeated), lambda x: x["i"]))
        widths = let(starts, lambda p: F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3)))))
        return F.aggregate(widths, F.lit(0), lambda total, x: total + x)

    windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    some = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
    return F.when(F.size(w) < 3, F.lit(0)).otherwise(some)


def measures(text: Column) -> Column:
    """A struct of ``MEASURES``, all long."""
    text = text_or_empty(text)
    stop = sorted({*STOP_WORDS, *map(str.capitalize, STOP_WORDS)})
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))

    def counted(w: Column) -> Column:
        joined = F.array_join(w, "")
        return F.struct(
            F.size(w).alias("n_words"),
            F.char_length(joined).alias("word_chars"),
            F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).alias("n_symbols"),
            _repeat_words(w).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: x.isin(stop))).alias("n_stop_words"),
        )

    by_line = let(lines, lambda a: F.struct(F.size(a).alias("n_lines"), (F.size(a) - F.size(F.array_distinct(a))).alias("n_dup_lines")))
    return F.struct(let(words(text), counted).alias("w"), by_line.alias("l"))


def quality_rules(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES, min_words: int = 50
) -> DataFrame:
    """One row per row of ``docs``: id, the measures, ``base_failed``, ``failed_rules`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or over half of them in
    repeated three-word windows. ``failed_rules`` names every other rule broken.
    A null text counts as empty and fails; other columns are not read.
    """
    counted = docs.select(F.col(id_col).alias("id"), measures(F.col(text_col)).alias("m"))
    part = {c: "l" if c in ("n_lines", "n_dup_lines") else "w" for c in MEASURES}
    counted = counted.select("id", *[F.col("m")[part[c]][c].cast("long").alias(c) for c in MEASURES])
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))

    def broken(rule: Rule) -> Column:
        ratio = F.col(rule.numerator) / F.when(F.col(rule.denominator) > 0, F.col(rule.denominator))
        return F.coalesce((ratio < rule.low) | (ratio > rule.high), F.lit(False))

    failed = F.filter(F.array(*[F.when(broken(r), F.lit(r.name)) for r in rules]), lambda x: x.isNotNull())
    any_broken = reduce(lambda a, b: a | b, map(broken, rules), F.lit(False))
    return counted.select(F.col("id").alias(id_col), *MEASURES, base.alias("base_failed"), failed.alias("failed_rules"), (~base & ~any_broken).alias("kept"))
