"""Quality rules: a decision list learned from labelled documents.

Sequential covering: a rule starts empty and gains the threshold condition that
best parts bad from good documents among those it still covers, then loses
conditions that do not help on documents held back for pruning. Documents that a
finished rule covers are set aside and the next rule is learned from the rest.
The list becomes one conditional Column expression.

Column expressions, aggregates and joins only: no Python runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.llm.samples import labelled_sample, sampled_documents
from probelake.llm.storage import stored
from probelake.llm.words import GAP_CHARACTERS, word_array

SYMBOLS = r"[#*$%&|<>]+"
FEATURES = ("words", "word_length", "symbols", "capitals", "calls", "repeated", "repeated_lines", "distinct")
_ALL = 1 << 30


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self, values: Column) -> Column:
        value = values[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column) -> Column:
    """How many words stand in a three-word window that occurs at least twice in ``words``.

    Windows are hashed; the low bits of a hash give way to the window's position,
    so that one sort brings equal windows together with their positions. The whole
    hashes are then compared, so that long texts have no more false repeats than short ones.
    """

    def count(hashes: Column) -> Column:
        n = F.size(hashes)
        low = F.pow(F.lit(2.0), F.ceil(F.log2(n + F.lit(2)))).cast("long") - 1
        pairs = F.zip_with(hashes, F.slice(hashes, 2, _ALL), lambda a, b: F.xxhash64(a, b))
        all_windows = F.slice(F.zip_with(pairs, F.slice(hashes, 3, _ALL), lambda a, b: F.xxhash64(a, b)), F.lit(1), F.greatest(n - 2, F.lit(0)))

        def repeated(windows: Column, low: Column) -> Column:
            high = F.bitwise_not(low)
            marked = F.transform(windows, lambda h, i: h.bitwiseAND(high).bitwiseOR(i.cast("long")))
            return let(F.sort_array(marked), lambda codes: covered(windows, codes, low, high))

        return let(all_windows, lambda windows: let(low, lambda low: repeated(windows, low)))

    def covered(windows: Column, codes: Column, low: Column, high: Column) -> Column:
        def twins_at(a: Column, b: Column) -> Column:
            same = F.get(windows, a.cast("int")) == F.get(windows, b.cast("int"))
            return F.when(same, F.array(a, b))

        twins = F.zip_with(
            codes,
            F.slice(codes, 2, _ALL),
            lambda a, b: F.when(a.bitwiseAND(high) == b.bitwiseAND(high), twins_at(a.bitwiseAND(low), b.bitwiseAND(low))),
        )
        starts = F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda t: t.isNotNull()))))

        def total(starts: Column) -> Column:
            steps = F.zip_with(starts, F.slice(starts, 2, _ALL), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda sum_, step: sum_ + step)

        return let(starts, total)

    return let(F.transform(words, lambda w: F.xxhash64(w)), count)


def text_counts(text: Column) -> Column:
    """Counts of a whole text as a struct of longs; all 0 for a missing or empty one.

    n_words; word_chars, the characters in words; n_symbols, characters of
    ``#*$%&|<>``; n_dup_lines, lines with a word that equal an earlier line;
    n_repeat_words (see :func:`repeated_window_words`); n_distinct words;
    n_lines with a word; n_capitals, upper-case letters; n_calls, exclamation
    and question marks.
    """
    text = F.coalesce(text, F.lit(""))

    def without(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(GAP_CHARACTERS)) != "")
    counts = let(
        word_array(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.size(F.array_distinct(words)).cast("long").alias("n_distinct"),
            repeated_window_words(words).alias("n_repeat_words"),
        ),
    )
    of_lines = let(
        lines,
        lambda found: F.struct(
            F.size(found).cast("long").alias("n_lines"), (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines")
        ),
    )
    return F.struct(
        counts.alias("words"),
        of_lines.alias("lines"),
        without(SYMBOLS).cast("long").alias("n_symbols"),
        without(r"\p{Lu}+").cast("long").alias("n_capitals"),
        without("[!?]+").cast("long").alias("n_calls"),
    )


def rule_features(counts: Column) -> Column:
    """The measures that rules set thresholds on: shares of a text, and its length in words."""
    words = F.greatest(counts["words"]["n_words"], F.lit(1))
    return F.struct(
        counts["words"]["n_words"].cast("double").alias("words"),
        (counts["words"]["word_chars"] / words).alias("word_length"),
        (counts["n_symbols"] / words).alias("symbols"),
        (counts["n_capitals"] / F.greatest(counts["words"]["word_chars"], F.lit(1))).alias("capitals"),
        (counts["n_calls"] / words).alias("calls"),
        (counts["words"]["n_repeat_words"] / words).alias("repeated"),
        (counts["lines"]["n_dup_lines"] / F.greatest(counts["lines"]["n_lines"], F.lit(1))).alias("repeated_lines"),
        (counts["words"]["n_distinct"] / words).alias("distinct"),
    )


def _passed(value: Column, thresholds: list[float]) -> Column:
    """How many thresholds lie below ``value``."""
    return F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda t: t < value))


def _matches(rule: Rule, values: Column) -> Column:
    found = F.lit(True)
    for condition in rule:
        found = found & condition.column(values)
    return found


def _gain(bad: float, good: float, bad_before: float, good_before: float) -> float:
    """What a condition adds: the bad documents that stay, times how much likelier being bad has become."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def learn_rules(
    examples: DataFrame, cuts: int = 24, purity: float = 0.9, least: int = 5, most_rules: int = 12, most_conditions: int = 3
) -> list[Rule]:
    """A list of rules for bad documents. ``examples`` has ``features`` (see :func:`rule_features`) and ``label`` (0: bad, 1: good).

    Thresholds are among ``cuts`` quantiles per feature. A rule is kept if, on the
    third of the documents that prunes it, it covers ``least`` documents or more
    and is right on a share of ``purity``. Every step reads one table of counts
    per feature and cut from Spark. Without bad or good examples there are no rules.
    """
    flat = examples.select("label", "prune", *[F.col(f"features.{f}").alias(f) for f in FEATURES])
    # Cuts among the values above zero part texts that have much of a trait from those that have a little.
    some = flat.select(*[F.when(F.col(f) > 0, F.col(f)).alias(f) for f in FEATURES])
    ranks = [(i + 0.5) / cuts for i in range(cuts)]
    quantiles = [df.approxQuantile(list(FEATURES), ranks, 0.001) for df in (flat, some)]
    thresholds = {f: sorted({0.0, *a, *b}) for f, a, b in zip(FEATURES, *quantiles)}
    values = F.struct(*FEATURES)
    rules: list[Rule] = []
    left = flat
    while len(rules) < most_rules:
        rule: Rule = ()
        while len(rule) < most_conditions:
            covered = left.where(~F.col("prune") & _matches(rule, values))
            bins = [F.struct(F.lit(f).alias("feature"), _passed(F.col(f), thresholds[f]).alias("bin")) for f in FEATURES]
            counts = (
                covered.select("label", F.explode(F.array(*bins)).alias("at"))
                .groupBy("at.feature", "at.bin")
                .agg(F.count_if(F.col("label") == 0).alias("bad"), F.count_if(F.col("label") != 0).alias("good"))
                .collect()
            )
            best, gain, pure = _best_condition(counts, thresholds, least)
            if not best or gain <= 0:
                break
            rule += (best,)
            if pure:
                break
        if not rule:
            break
        tried = [rule[:k] for k in range(1, len(rule) + 1)]
        held = left.where("prune").agg(
            *[F.count_if(_matches(r, values) & (F.col("label") == 0)).alias(f"bad{k}") for k, r in enumerate(tried)],
            *[F.count_if(_matches(r, values) & (F.col("label") != 0)).alias(f"good{k}") for k, r in enumerate(tried)],
        ).first()
        score, k = max(((held[f"bad{k}"] - held[f"good{k}"]) / max(1, held[f"bad{k}"] + held[f"good{k}"]), -k) for k in range(len(tried)))
        bad, good = held[f"bad{-k}"], held[f"good{-k}"]
        if bad + good < least or (bad + 1) / (bad + good + 2) < min(purity, (least + 1) / (least + 2)) or bad < purity * (bad + good):
            break
        rules.append(tried[-k])
        left = left.where(~_matches(tried[-k], values))
    return rules


def _best_condition(counts, thresholds, least) -> tuple[Condition | None, float, bool]:
    """The condition with the largest gain, that gain, and whether only bad documents are left under it."""
    best, most, pure, since = None, 0.0, False, 0.0
    for feature, cuts in thresholds.items():
        rows = {r["bin"]: (r["bad"], r["good"]) for r in counts if r["feature"] == feature}
        bad_all, good_all = (sum(r[i] for r in rows.values()) for i in (0, 1))
        if not bad_all or not good_all:
            continue
        for above in (False, True):
            bad = good = 0
            for k, cut in enumerate(cuts):  # bin k holds what lies above k thresholds: up to the cut of that number
                bad, good = bad + rows.get(k, (0, 0))[0], good + rows.get(k, (0, 0))[1]
                b, g = (bad_all - bad, good_all - good) if above else (bad, good)
                gain = _gain(b, g, bad_all, good_all)
                if b + g >= least and gain > most:
                    best, most, pure, since = Condition(feature, above, cut), gain, g == 0, cut
                elif best and gain == most and (best.feature, best.above) == (feature, above):
                    best = Condition(feature, above, (since + cut) / 2)  # cuts that part the same documents: their middle
    return best, most, pure


def verdict(rules: list[Rule], features: Column) -> Column:
    """Whether a document is kept: the first rule that matches rejects it; what no rule matches is kept."""
    if not rules:
        return F.lit(True)
    chain = F.when(_matches(rules[0], features), False)
    for rule in rules[1:]:
        chain = chain.when(_matches(rule, features), False)
    return chain.otherwise(True)


def fit_quality_rules(docs: DataFrame, labels: DataFrame, examples: int = 20_000) -> list[Rule]:
    """Learn rules from at most about ``examples`` labelled documents (``labels``: doc_id, label)."""
    rows = sampled_documents(docs, labelled_sample(labels, examples)).select(
        "label",
        (F.pmod(F.xxhash64(F.lit(3), F.col("doc_id").cast("string")), F.lit(3)) == 0).alias("prune"),
        rule_features(text_counts(F.col("text"))).alias("features"),
    )
    return learn_rules(stored(rows, "rule-examples"))


def base_failed(counts: Column) -> Column:
    """Fewer than 50 words, or more than half of them in repeated three-word windows."""
    words = counts["words"]
    return (words["n_words"] < 50) | (100 * words["n_repeat_words"] > 50 * words["n_words"])


def judge(docs: DataFrame, rules: list[Rule], name: str = "_quality") -> DataFrame:
    """Add a struct ``name`` to every row of ``docs``: counts, base_failed and kept (see :func:`verdict`).

    Missing and empty texts fail the base rules. Nothing is dropped or reordered.
    """
    counted = docs.withColumn(name, text_counts(F.col("text")))
    judged = F.struct(
        F.col(name).alias("counts"),
        base_failed(F.col(name)).alias("base_failed"),
        (~base_failed(F.col(name)) & verdict(rules, rule_features(F.col(name)))).alias("kept"),
    )
    return counted.withColumn(name, judged)
