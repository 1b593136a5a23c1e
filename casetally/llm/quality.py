"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Uses Learn then Test (Angelopoulos et al., 2021). Labelled documents are split into two sets:

1. The *tuning* set is used to build a chain of cutoffs, most useful first. Level k applies the
   first k cutoffs, so each level rejects a superset of what the previous level rejects.
2. The *holdout* set is used to run an exact binomial test for each level in each stratum.
   Fixed-sequence testing of the levels uses no extra error budget. Holm's correction splits the
   budget across strata, reallocating the share of any stratum whose levels all pass. Each stratum
   uses the level with the fewest errors among those certified on its own holdout data.

All processing uses DataFrame operations. Only fixed-size histograms are collected to the driver.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.llm.frames import passthrough_columns, column, stored
from casetally.operators.joins import broadcast_if_small, lookup

BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Measures derived from the text signals. Higher values indicate lower quality.
RULES = {
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "repeated_word_share": "try_divide(n_repeat_words, n_words)",
    "repeated_lines_per_word": "try_divide(n_dup_lines, n_words)",
    "capital_share": "try_divide(n_capitals, word_chars)",
    "characters_per_word": "try_divide(word_chars, n_words)",
    "words_per_character": "try_divide(n_words, word_chars)",
}

_STEPS_PER_DOUBLING = 8
_LAST_STEP = 12 * _STEPS_PER_DOUBLING
# Bad documents a cutoff must reject per good document rejected, from conservative to aggressive.
_TRADE_OFFS = (64, 8, 1)


class Cutoff(NamedTuple):
    """A threshold that rejects documents whose ``measure`` is at least ``limit``."""

    rule: str
    measure: str
    limit: float

    def rejects(self) -> Column:
        return F.coalesce(F.expr(self.measure) >= self.limit, F.lit(False))


@dataclass(frozen=True)
class QualityPolicy:
    """A chain of cutoffs and the number of them to apply in each stratum.

    ``strata`` has ``stratum``, ``level`` and the test statistics ``n_good``, ``good_rejected`` and
    ``p_value``. Strata with too few labels to pass any test are omitted and get no cutoffs.
    """

    cutoffs: Sequence[Cutoff]
    stratum: str | None
    strata: DataFrame
    n_strata: int


def calibrate(
    signals: DataFrame,
    labels: DataFrame,
    stratum: str | None = "source",
    key: str = "doc_id",
    max_false_rejection: float = 0.05,
    risk: float = 0.05,
    rules: Mapping[str, str] = RULES,
) -> QualityPolicy:
    """Calibrate cutoffs on all rows of ``labels`` (``key``, and ``quality``: 1 good, 0 bad).

    With probability ``1 - risk``, no stratum's false rejection rate exceeds ``max_false_rejection``
    among documents that pass the base rule, provided the labelled documents are a random sample.
    Strata with too few labels have no certified level and use only the base rule. If labels are
    scarce, pass ``stratum=None`` to pool them for a corpus-wide guarantee.

    Null labels and keys are ignored, rows are deduplicated, and conflicting labels resolve to good.
    Null stratum values form their own stratum. Empty inputs produce a policy with no cutoffs.
    """
    doc_labels = labels.filter("quality IN (0, 1)").groupBy(column(key).alias(key))
    doc_labels = doc_labels.agg((F.max("quality") == 1).alias("_good"))
    measures = [F.expr(measure).alias(rule) for rule, measure in rules.items()]
    passing = signals.filter(f"NOT ({BASE_FAILED})")
    features = passing.select(
        column(key), _stratum_column(stratum).alias("_stratum"), *measures
    ).distinct()
    labelled = stored(features.join(doc_labels, key), "labelled-signals")

    is_tuning = F.pmod(F.xxhash64(column(key)), F.lit(3)) == 0
    chain = _build_cutoff_chain(labelled.filter(is_tuning), list(rules))
    counts = _count_holdout_errors(labelled.filter(~is_tuning), chain)

    # Below this sample size the test fails even with no false rejections, so allocate no budget.
    testable = counts.filter(
        F.col("n_good") >= math.log(risk) / math.log1p(-max_false_rejection)
    )
    p_value = binomial_tail(
        F.col("good_rejected"), F.col("n_good"), max_false_rejection
    )
    test_results = testable.withColumn(
        "p_value", F.when(F.col("level") == 0, 0.0).otherwise(p_value)
    )
    test_results = stored(test_results, "holdout-tests")
    strictest_results = test_results.filter(F.col("level") == len(chain))
    n_strata = strictest_results.count()
    strata = _select_best_certified_level(
        test_results, _holm_bound(strictest_results, n_strata, risk)
    )
    cutoffs = [cutoff._replace(measure=rules[cutoff.rule]) for cutoff in chain]
    return QualityPolicy(cutoffs, stratum, strata, n_strata)


def apply_quality_policy(signals: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Add four columns to every row of ``signals``, replacing any with the same names:

    ``base_failed`` (under 50 words or over half of them repeated, including null and empty texts),
    ``kept``, ``rejected_by`` (``base``, a rule name or null), and ``own_guarantee`` (whether the
    row's stratum had enough labels to be tested).
    """
    join_key = F.xxhash64("stratum").alias("_stratum")
    levels = policy.strata.select(join_key, F.col("level").alias("_level"))
    on = {"_stratum": F.xxhash64(_stratum_column(policy.stratum))}
    joined = lookup(
        signals.drop("_level"), broadcast_if_small(levels, policy.n_strata), on
    )

    level = F.coalesce("_level", F.lit(0))
    reason = F.when(F.expr(BASE_FAILED), "base")
    for cutoff_level, cutoff in enumerate(policy.cutoffs, 1):
        reason = reason.when((level >= cutoff_level) & cutoff.rejects(), cutoff.rule)
    result_exprs = {
        "base_failed": F.expr(BASE_FAILED),
        "kept": reason.isNull(),
        "rejected_by": reason,
        "own_guarantee": F.col("_level").isNotNull(),
    }
    result_cols = (value.alias(name) for name, value in result_exprs.items())
    return joined.select(
        *passthrough_columns(signals.columns, [*result_exprs, "_level"]), *result_cols
    )


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Compute the exact probability of at most ``k`` successes in ``n`` trials, summing in log space."""
    log_odds = math.log(p) - math.log1p(-p)
    log_p_zero = n * math.log1p(-p)

    def add_term(acc: Column, i: Column) -> Column:
        term = acc.term + F.log((n - i + 1) / i) + log_odds
        total = F.greatest(acc.total, term) + F.log1p(F.exp(-F.abs(acc.total - term)))
        return F.struct(term.alias("term"), total.alias("total"))

    initial = F.struct(log_p_zero.alias("term"), log_p_zero.alias("total"))
    log_cdf = F.aggregate(F.sequence(F.lit(1), k), initial, add_term).total
    return F.exp(F.when(k == 0, log_p_zero).otherwise(log_cdf))


def _stratum_column(name: str | None) -> Column:
    return column(name) if name else F.lit("all")


def _build_cutoff_chain(tuning: DataFrame, rules: Sequence[str]) -> list[Cutoff]:
    """Build the chain by greedily adding the best cutoff for the documents not yet rejected."""
    chain = []
    while len(chain) < len(rules) * len(_TRADE_OFFS):
        steps = F.posexplode(F.array(*map(_quantize_measure, rules))).alias(
            "rule", "step"
        )
        histogram = tuning.select("_good", steps).groupBy("rule", "step")
        bins = sorted(
            histogram.agg(F.count_if("_good"), F.count_if(~F.col("_good"))).collect()
        )
        candidates = (
            _find_best_cutoff(bins, rules, trade_off) for trade_off in _TRADE_OFFS
        )
        if not (cutoff := next(filter(None, candidates), None)):
            break
        chain.append(cutoff)
        tuning = tuning.filter(~cutoff.rejects())
    return chain


def _quantize_measure(rule: str) -> Column:
    step = F.floor(F.log2(column(rule)) * _STEPS_PER_DOUBLING)
    return F.least(F.greatest(step, F.lit(-_LAST_STEP)), F.lit(_LAST_STEP))


def _find_best_cutoff(
    bins: list[tuple], rules: Sequence[str], trade_off: int
) -> Cutoff | None:
    """Return the highest-gain cutoff, placed midway between adjacent non-empty bins."""
    best, best_gain = None, 0
    for rule_idx, rule in enumerate(rules):
        descending = [row[1:] for row in reversed(bins) if row[0] == rule_idx]
        gain = 0
        for (step, n_good, n_bad), (step_below, _, _) in zip(
            descending, descending[1:]
        ):
            gain += n_bad - trade_off * n_good
            if gain > best_gain:
                edges = (
                    2 ** (edge / _STEPS_PER_DOUBLING) for edge in (step, step_below + 1)
                )
                best = Cutoff(rule, f"`{rule}`", sum(edges) / 2)
                best_gain = gain
    return best


def _count_holdout_errors(holdout: DataFrame, chain: Sequence[Cutoff]) -> DataFrame:
    """Count false rejections and false acceptances per ``stratum`` and ``level``."""
    rejecting_levels = (
        F.when(cutoff.rejects(), level) for level, cutoff in enumerate(chain, 1)
    )
    first_rejection = F.coalesce(*rejecting_levels, F.lit(len(chain) + 1)).alias(
        "first"
    )
    counts = holdout.groupBy(
        F.col("_stratum").alias("stratum"), "_good", first_rejection
    ).count()
    levels = counts.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(len(chain))))
    )
    return levels.groupBy("stratum", "level").agg(
        F.expr("sum(IF(_good, count, 0)) AS n_good"),
        F.expr("sum(IF(_good AND first <= level, count, 0)) AS good_rejected"),
        F.expr("sum(IF(NOT _good AND first > level, count, 0)) AS bad_kept"),
    )


def _holm_bound(strictest_results: DataFrame, n_strata: int, risk: float) -> float:
    """Return the Holm p-value threshold, reallocating budget from strata whose last level passes."""
    n_passed = 0
    while True:
        threshold = risk / max(n_strata - n_passed, 1)
        if (
            n_passing := strictest_results.filter(F.col("p_value") <= threshold).count()
        ) == n_passed:
            return threshold
        n_passed = n_passing


def _select_best_certified_level(
    test_results: DataFrame, threshold: float
) -> DataFrame:
    """Select the certified level with the fewest errors in each stratum.

    P-values increase with the level, so filtering by ``threshold`` matches fixed-sequence testing.
    """
    sort_key = "struct(good_rejected + bad_kept AS errors, level, n_good, good_rejected, p_value)"
    certified = test_results.filter(F.col("p_value") <= threshold).groupBy("stratum")
    return certified.agg(F.expr(f"min({sort_key}) AS best")).select("stratum", "best.*")
