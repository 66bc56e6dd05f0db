"""Rule-based URL filtering, falling back to two character n-gram models trained on the rule-labelled URLs.

Uses only built-in Spark functions.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtally.folders import Steps, written
from reviewtally.operators.lookups import Lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_BEFORE, _AFTER = "\x02", "\x03"
_CALIBRATION_FOLDS = 5


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], order: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Classify each `url` as allowed or blocked by the longest matching rule, falling back to the models.

    One Markov model is trained on the distinct URLs that the rules allow, and another on those they block. Each
    interpolates contexts of up to `order` characters with Witten-Bell smoothing. `log_ratio` is the per-character
    log-likelihood ratio, positive when the block model fits better. A fifth of the labelled URLs is held out to
    calibrate it into `block_probability`, and the models block a URL when that exceeds `threshold`.

    Returns one row per input row, with those two columns plus `page_id`, `host`, `path`, `rule` and `verdict`. A null
    URL is treated as empty, and a URL without `://` has an empty host and path. Among rules of equal length, the
    first takes precedence. The probability is 0.5 unless both verdicts have examples. Other input columns are
    ignored, and empty input produces empty output.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    parsed = pages.select(
        "page_id", url.alias("url"), host.alias("host"), path.alias("path")
    )
    with_rules = parsed.withColumn("fit", _longest_matching_rule(rules)).select(
        *parsed.columns, "fit.*"
    )

    with Steps(pages.sparkSession) as steps:
        is_holdout = F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_FOLDS)) == 0
        distinct_urls = with_rules.select("url", "verdict").distinct()
        urls = steps.save(
            distinct_urls.withColumns(
                {"id": F.monotonically_increasing_id(), "calibrates": is_holdout}
            )
        )
        scored = written(urls.join(_log_ratios(urls, order, steps), "id"))

    probability = _calibrated_block_probability(scored)
    model_verdict = F.when(probability > threshold, BLOCK).otherwise(ALLOW)
    return with_rules.join(scored.select("url", "log_ratio"), "url").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", model_verdict).alias("verdict"),
        "log_ratio",
        probability.alias("block_probability"),
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    matches = []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {rule.verdict!r}")
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        matches.append(
            F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)
        )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _log_ratios(urls: DataFrame, order: int, steps: Steps) -> DataFrame:
    """Compute each URL's `log_ratio`, scoring each distinct n-gram (a character and its full context) only once."""
    characters = F.split(F.concat(F.lit(_BEFORE * order), "url", F.lit(_AFTER)), "")
    padded = urls.select(
        "id",
        F.when(~F.col("calibrates"), F.col("verdict")).alias("trains"),
        characters.alias("chars"),
    )
    indexed = padded.withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.size("chars") - order))
    )
    ngrams = indexed.select(
        "id",
        "trains",
        F.array_join(F.slice("chars", F.col("at"), order + 1), "").alias("gram"),
    )
    count_exprs = (
        F.count_if(F.col("trains") == model).alias(model) for model in (ALLOW, BLOCK)
    )
    ngram_counts = steps.save(ngrams.groupBy("gram").agg(*count_exprs))

    suffixes = ngram_counts.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.lit(order)))
    )
    suffixes = suffixes.withColumn("end", F.right("gram", F.col("depth") + 1))
    levels = Lookup(_smoothed_probabilities(suffixes), ["end"], steps.save).join_to(
        suffixes.select("gram", "depth", "end")
    )
    level = F.struct("depth", *levels.drop("gram", "depth", "end").columns)
    ngram_levels = levels.groupBy("gram").agg(
        F.array_sort(F.collect_list(level)).alias("levels")
    )

    def likelihood(model: str) -> Column:
        def interpolate(lower_order_prob: Column, level: Column) -> Column:
            return level[f"{model}_own"] + level[f"{model}_escape"] * lower_order_prob

        return F.aggregate("levels", 1 / F.col("levels")[0]["alphabet"], interpolate)

    ratios = ngram_levels.select(
        "gram", F.log(likelihood(BLOCK) / likelihood(ALLOW)).alias("ratio")
    )
    return (
        Lookup(ratios, ["gram"], steps.save)
        .join_to(ngrams)
        .groupBy("id")
        .agg(F.avg("ratio").alias("log_ratio"))
    )


def _smoothed_probabilities(suffixes: DataFrame) -> DataFrame:
    """Compute, per model, a character's discounted probability in context (`own`) and the backoff weight (`escape`)."""
    counts = suffixes.groupBy("end").agg(
        *(F.sum(model).alias(model) for model in (ALLOW, BLOCK))
    )
    counts = counts.withColumn("context", F.left("end", F.length("end") - 1))
    totals = [F.count("*").alias("alphabet")]
    probabilities = []
    for model in (ALLOW, BLOCK):
        n_distinct = F.count_if(F.col(model) > 0)
        denominator = F.col(f"{model}_weight")
        totals += [
            n_distinct.alias(f"{model}_kinds"),
            (F.sum(model) + n_distinct).alias(f"{model}_weight"),
        ]
        probabilities += [
            F.coalesce(F.try_divide(model, denominator), F.lit(0.0)).alias(
                f"{model}_own"
            ),
            F.coalesce(F.try_divide(f"{model}_kinds", denominator), F.lit(1.0)).alias(
                f"{model}_escape"
            ),
        ]
    return counts.join(counts.groupBy("context").agg(*totals), "context").select(
        "end", "alphabet", *probabilities
    )


def _calibrated_block_probability(scored: DataFrame) -> Column:
    """Estimate P(block | `log_ratio`), modelling the ratio as one Gaussian per verdict with a pooled variance."""
    ratio = F.col("log_ratio")
    grouped = scored.filter("verdict IS NOT NULL").groupBy("calibrates", "verdict")
    stats = {
        row[:2]: row[2:]
        for row in grouped.agg(F.count("*"), F.avg(ratio), F.var_pop(ratio)).collect()
    }
    # Fall back to the training examples for a verdict too rare to appear in the calibration fold.
    allowed, blocked = (
        stats.get((True, verdict)) or stats.get((False, verdict))
        for verdict in (ALLOW, BLOCK)
    )
    if not (allowed and blocked):
        return F.lit(0.5)
    (n_allow, mean_allow, var_allow), (n_block, mean_block, var_block) = (
        allowed,
        blocked,
    )
    variance = (n_allow * var_allow + n_block * var_block) / (n_allow + n_block) + 1e-6
    log_odds = (ratio - (mean_allow + mean_block) / 2) * (
        max(mean_block - mean_allow, 0) / variance
    ) + math.log(n_block / n_allow)
    return 1 / (1 + F.exp(-log_odds))
