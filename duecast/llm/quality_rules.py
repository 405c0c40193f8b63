"""Quality rules learnt as a decision list and applied as one Spark conditional.

Statistics of a text (`text_statistics`) are compared with thresholds. Sequential
covering learns one rule at a time from labelled documents: a conjunction grows by
the condition with the best information gain, is pruned on held-back documents, and
the documents it covers are set aside before the next rule. Every count is an
aggregate over all labelled documents; only tables of counts reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecast.llm.source_mix import SPACES, WORD
from duecast.session import materialize

SYMBOLS = "#*$%&|<>"
THRESHOLDS = 24
MAX_RULES = 8
MAX_CONDITIONS = 4
MIN_PRECISION = 0.6


def repeated_words(words: Column) -> Column:
    """Words inside runs of three that the same array holds twice or more."""
    at = F.sequence(F.lit(0), F.size(words) - 3)
    codes = F.transform(at, lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("code"), i.alias("at")))

    def starts(runs: Column) -> Column:
        # Equal runs are neighbours after sorting.
        near = lambda run, k: (F.get(runs, k - 1)["code"] == run["code"]) | (F.get(runs, k + 1)["code"] == run["code"])
        return F.array_sort(F.transform(F.filter(runs, lambda run, k: F.coalesce(near(run, k), F.lit(False))), lambda run: run["at"]))

    def covered(start: Column) -> Column:
        gap = lambda k: F.coalesce(F.least(F.lit(3), F.get(start, k + 1) - F.get(start, k)), F.lit(3))
        return F.aggregate(F.transform(start, lambda _, k: gap(k)), F.lit(0), lambda total, n: total + n)

    return F.when(F.size(words) > 3, _let(_let(F.sort_array(codes), starts), covered)).otherwise(0)


def _let(value: Column, use) -> Column:
    """Compute `value` once per row and use it by name, also inside lambda functions."""
    return F.transform(F.array(value), use)[0]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of one text; a null text counts as empty.

    n_words; word_chars: code points in words; n_symbols: characters of SYMBOLS;
    n_dup_lines: lines with a word that equal an earlier line; n_repeat_words: words in runs of
    three that occur twice or more; n_upper and n_marks: capital letters A-Z and exclamation marks.
    """
    text = F.coalesce(text, F.lit(""))
    without = lambda value, letters: F.length(F.translate(value, letters, ""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: without(line, SPACES) > 0)
    return {
        "n_words": F.regexp_count(text, F.lit(WORD)),
        "word_chars": without(text, SPACES),
        "n_symbols": F.length(text) - without(text, SYMBOLS),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), repeated_words),
        "n_upper": F.length(text) - without(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "n_marks": F.length(text) - without(text, "!"),
    }


def measures() -> dict[str, Column]:
    """What rules compare with thresholds, from the statistics of a document."""
    per = lambda a, b: F.coalesce(F.col(a) / F.nullif(F.col(b), F.lit(0)), F.lit(0.0))
    return {
        "words": F.col("n_words").cast("double"),
        "word_length": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "repeated_share": per("n_repeat_words", "n_words"),
        "repeated_lines_per_word": per("n_dup_lines", "n_words"),
        "capitals_share": per("n_upper", "word_chars"),
        "marks_per_word": per("n_marks", "n_words"),
    }


@dataclass
class DecisionList:
    """Rules in order; each is a list of (measure, is_above, threshold), and a document that meets one is rejected."""

    rules: list[list[tuple[str, bool, float]]] = field(default_factory=list)

    def keep(self) -> Column:
        """The list as one conditional over the columns of text statistics."""
        if not self.rules:
            return F.lit(True)
        known = measures()
        first, *more = [reduce(lambda a, b: a & b, [_holds(known[m], above, t) for m, above, t in rule]) for rule in self.rules]
        return reduce(lambda chain, rule: chain.when(rule, False), more, F.when(first, False)).otherwise(True)


def _holds(measure: Column, above: bool, threshold: float) -> Column:
    return measure > threshold if above else measure <= threshold


def learn(labelled: DataFrame, max_rules: int = MAX_RULES) -> DecisionList:
    """Learn what to reject from documents with statistics, doc_id and quality (1 good, 0 bad).

    A rule stays while at least MIN_PRECISION of the held-back documents it covers are bad.
    Without bad or without good documents there is no rule, and everything is kept.
    """
    known = measures()
    frame = labelled.where("quality is not null").select(
        (F.col("quality") == 0).alias("bad"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held_back"),
        *[column.alias(name) for name, column in known.items()],
    )
    steps = [k / THRESHOLDS for k in range(1, THRESHOLDS)]
    cuts = frame.agg(*[F.percentile_approx(name, steps, 10_000).alias(name) for name in known]).first()
    cuts = {name: sorted(set(cuts[name] or [])) for name in known}
    # The number of thresholds below a value; counts by it give every condition's counts.
    place = lambda name: reduce(lambda a, b: a + b, [(F.col(name) > t).cast("int") for t in cuts[name]], F.lit(0))
    binned = frame.select("bad", "held_back", *[place(name).cast("tinyint").alias(name) for name in known])
    binned = binned.groupBy("bad", "held_back", *known).agg(F.count("*").alias("n"))
    left = materialize(binned, "labelled-statistics")
    holds = lambda rule: reduce(lambda a, b: a & b, [F.col(m) > k if above else F.col(m) <= k for m, above, k in rule], F.lit(True))
    rules = []
    while len(rules) < max_rules:
        rule = _prune(_grow(left.where("not held_back"), cuts, holds), left.where("held_back"), holds)
        if not rule:
            break
        rules.append(rule)
        left = left.where(~holds(rule))
    return DecisionList([[(m, above, cuts[m][k]) for m, above, k in rule] for rule in rules])


def _grow(rows: DataFrame, cuts: dict[str, list[float]], holds) -> list[tuple[str, bool, int]]:
    """Add the condition with the best gain until the rule covers no good document."""
    rule: list[tuple[str, bool, int]] = []
    while len(rule) < MAX_CONDITIONS:
        each = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("place")) for m in cuts]))
        counts: dict[str, dict[int, tuple[int, int]]] = {m: {} for m in cuts}
        total = F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)), F.sum(F.when(F.col("bad"), 0).otherwise(F.col("n")))
        for r in rows.where(holds(rule)).select("bad", "n", each.alias("c")).groupBy("c.measure", "c.place").agg(total[0].alias("bad"), total[1].alias("good")).collect():
            counts[r["measure"]][r["place"]] = (r["bad"], r["good"])
        bad, good = (sum(c[k] for c in next(iter(counts.values())).values()) for k in (0, 1))
        if not bad or not good:
            break
        best, gain = None, 1e-9
        for m in cuts:
            below = [0, 0]
            for k in range(len(cuts[m])):
                below = [x + y for x, y in zip(below, counts[m].get(k, (0, 0)))]
                for above, (p, n) in ((False, below), (True, (bad - below[0], good - below[1]))):
                    g = p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good))) if p else 0
                    if g > gain:
                        best, gain = (m, above, k), g
        if best is None:
            break
        # A place counts the thresholds below a value, so place <= k means value <= cuts[k].
        rule.append(best)
    return rule


def _prune(rule: list[tuple[str, bool, int]], held_back: DataFrame, holds) -> list[tuple[str, bool, int]]:
    """The beginning of the rule that separates held-back documents best, or none if it is not precise enough."""
    if not rule:
        return []
    sums = [F.sum(F.when(holds(rule[:k]) & (F.col("bad") == is_bad), F.col("n")).otherwise(0)) for k in range(1, len(rule) + 1) for is_bad in (True, False)]
    row = [v or 0 for v in held_back.agg(*sums).first()]
    pairs = list(zip(row[::2], row[1::2]))
    worth = [(p - n) / (p + n) if p + n else -1 for p, n in pairs]
    k = max(range(len(rule)), key=lambda i: (worth[i], -i))
    p, n = pairs[k]
    return rule[: k + 1] if p and p >= MIN_PRECISION * (p + n) else []
