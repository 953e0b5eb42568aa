"""URL filter: explicit host and path rules, then a ratio of two character models.

URLs that a rule decides teach two variable-order Markov models, one of accepted
and one of rejected URLs.  A URL without a rule is judged by the mean difference of its
log-likelihoods under the two, against a threshold calibrated on rule-decided URLs
that the models have not seen.  Every rule-decided URL counts, four in five for the models and
the others for the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.llm.ordering import total_before

#: (host and path, verdict)
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

#: Longest context in characters, and how often a context must occur to be used.
ORDER = 5
LEAST_SEEN = 8
#: A context must also make up this share of all characters of its verdict.  What is left fits into
#: memory however many URLs there are; rarer contexts pass on to shorter ones.
LEAST_SHARE = 1 / 200_000

_ALPHABET = 256


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty for NULL or a text without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    plain = F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(plain, upper, upper.lower()), F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 2)


def matching_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both NULL if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


class CharacterModels:
    """Log-likelihood difference of two models from counts of (verdict, context, next character).

    Every longer context is smoothed by its shorter one in proportion to how many
    different characters follow it (Witten-Bell).
    """

    def __init__(self, counts: Iterable[tuple[str, str, str, int]], order: int = ORDER, least: int = LEAST_SEEN):
        seen: dict[str, dict[str, dict[str, int]]] = {"allow": {}, "block": {}}
        for verdict, context, after, n in counts:
            seen[verdict].setdefault(context, {})[after] = n
        self.order, self.models = order, {}
        for verdict, contexts in seen.items():
            model: dict[str, tuple[dict[str, float], float]] = {}
            for context in sorted(contexts, key=len):
                follows, total = contexts[context], sum(contexts[context].values())
                if total < least and context:
                    continue
                rest = len(follows) / (total + len(follows))
                shorter = lambda c: self._chance(model, context[1:], c) if context else 1 / _ALPHABET
                model[context] = ({c: n / (total + len(follows)) + rest * shorter(c) for c, n in follows.items()}, rest)
            self.models[verdict] = model

    @staticmethod
    def _chance(model: dict, context: str, after: str) -> float:
        """Probability of ``after``; contexts that were too rare pass on to shorter ones."""
        scale = 1.0
        while True:
            if context in model:
                known, rest = model[context]
                if after in known:
                    return scale * known[after]
                scale *= rest
            if not context:
                return scale / _ALPHABET
            context = context[1:]

    def score(self, text: str) -> float:
        """Mean log ratio of accepted over rejected by character; 0 for an empty text."""
        padded, total = " " * self.order + text, 0.0
        for at in range(self.order, len(padded)):
            context, after = padded[at - self.order:at], padded[at]
            total += math.log(self._chance(self.models["allow"], context, after)
                              / self._chance(self.models["block"], context, after))
        return total / max(1, len(text))


def _context_counts(urls: DataFrame, order: int) -> DataFrame:
    """``(verdict, context, after, n)`` over the characters of column ``seen``, for every order up to ``order``."""
    padded = F.concat(F.lit(" " * order), F.col("seen"))
    at = F.explode(F.sequence(F.lit(order + 1), F.length("padded")))
    size = F.explode(F.sequence(F.lit(0), F.lit(order)))
    return urls.where(F.length("seen") > 0).withColumn("padded", padded).withColumn("at", at).withColumn("size", size) \
        .groupBy("verdict", F.substring("padded", F.col("at") - F.col("size"), F.col("size")).alias("context"),
                 F.substring("padded", F.col("at"), F.lit(1)).alias("after")).agg(F.count(F.lit(1)).alias("n"))


def _frequent(counts: DataFrame, least: int = LEAST_SEEN, share: float = LEAST_SHARE) -> DataFrame:
    """``counts`` of the contexts that occur often enough to be used, and of the empty one."""
    totals = counts.groupBy("verdict", "context").agg(F.sum("n").alias("total"))
    characters = totals.where("context = ''").select("verdict", F.col("total").alias("all"))
    used = totals.join(characters, "verdict").where((F.col("context") == "") | (F.col("total") >= F.greatest(F.lit(least), F.col("all") * share)))
    return counts.join(used.select("verdict", "context"), ["verdict", "context"])


def _threshold(scores: DataFrame) -> float:
    """The cut between two neighbouring values of ``score`` with the best balanced accuracy; 0 if a class is missing."""
    good, bad = F.count_if(F.col("verdict") == "allow"), F.count_if(F.col("verdict") == "block")
    found = scores.groupBy("score").agg(good.alias("good"), bad.alias("bad")).checkpoint()
    all_good, all_bad = found.agg(F.sum("good"), F.sum("bad")).first()
    if not all_good or not all_bad:
        return 0.0
    gains = found.select("score", (F.col("bad") * F.lit(float(all_good)) - F.col("good") * F.lit(float(all_bad))).alias("gain"))
    best = total_before(gains, [F.col("score")], "gain", "before") \
        .agg(F.max(F.struct((F.col("before") + F.col("gain")).alias("gain"), (-F.col("score")).alias("least")))).first()[0]
    after = found.where(F.col("score") > -best["least"]).agg(F.min("score")).first()[0]
    return -best["least"] if after is None else (after - best["least"]) / 2


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]] = RULES, key: str = "page_id", url: str = "url") -> DataFrame:
    """``(key, host, path, rule, verdict, score)`` for every row of ``pages``.

    ``rule`` is the longest one that fits, or NULL; then the models decide, and a score
    at the threshold is allowed.  The models read host and path with every digit as 0.
    """
    host, path = host_and_path(F.col(url))
    split = pages.select(F.col(key).alias(key), host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), list(rules))
    judged = split.withColumn("rule", rule).withColumn("verdict", verdict) \
        .withColumn("seen", F.regexp_replace(F.concat("host", "path"), "[0-9]", "0"))
    known = judged.where(F.col("verdict").isNotNull()).select("verdict", "seen", F.pmod(F.xxhash64("host", "path"), F.lit(5)).alias("fold"))
    counts = _context_counts(known.where("fold > 0"), ORDER).checkpoint()
    models = CharacterModels(map(tuple, _frequent(counts).toLocalIterator()))
    shared = pages.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map({text: shared.value.score(text) for text in texts.unique()})

    threshold = _threshold(known.where("fold = 0").select("verdict", score("seen").alias("score")))
    return judged.withColumn("score", score("seen")).select(
        key, "host", "path", "rule",
        F.coalesce("verdict", F.when(F.col("score") >= threshold, "allow").otherwise("block")).alias("verdict"), "score")
