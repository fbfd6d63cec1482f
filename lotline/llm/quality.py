"""Quality filters with a bounded false rejection rate, using only DataFrame functions.

Labelled documents are split into a training set and a holdout set. The training set selects a
cutoff for each rule. The holdout set evaluates increasing multiples of those cutoffs per stratum,
using an exact binomial test of whether the combined rules reject too many good documents. The
smallest multiplier that passes is used. The thresholds are nested, so testing them in sequence
needs no multiple-testing correction; across strata, a Bonferroni correction is applied
(Angelopoulos et al. 2021, "Learn then Test").
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exp,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lotline.functions.columns import quoted
from lotline.llm.frames import PassthroughColumns, document_id
from lotline.llm.text_measures import TEXT_METRICS
from lotline.operators.lookup import Lookup
from lotline.workspace import checkpoint, stage

# Always reject documents that are very short or consist mostly of repeated text.
BASE_RULE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Ratios in [0, 1] that are higher in low-quality text than in prose.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "short_words": "n_words / greatest(word_chars, 1)",
    "long_words": "least(word_chars / greatest(n_words, 1) / 50, 1)",
}

# Multipliers of the proposed cutoffs to evaluate on the holdout set.
THRESHOLD_MULTIPLIERS = (1.0, 1.1, 1.25, 1.5, 2.0, 3.0, 5.0, 10.0)

# Cost of rejecting a good document relative to keeping a bad one, used when proposing cutoffs.
_FALSE_REJECTION_COST = 2
_CUTOFF_STEPS = 200
_TERM_BATCH_SIZE = 4096


@dataclass(frozen=True)
class QualityRules:
    """Calibrated rules: a cutoff per selected rule and a cutoff multiplier per stratum.

    ``strata.table`` holds the calibration results: ``stratum``, ``leniency``, ``n_good``,
    ``n_rejected`` and ``p_value``. Strata with too few labels to reach significance are omitted.
    """

    cutoffs: Mapping[str, float]
    strata: Lookup
    stratum: str

    @classmethod
    def calibrate(
        cls,
        metrics: DataFrame,
        labels: DataFrame,
        stratum_col: str = "lang",
        max_false_rejection: float = 0.05,
        confidence: float = 0.95,
    ) -> "QualityRules":
        """Fit the rules to ``with_text_metrics`` output and ``labels`` (``doc_id``, ``quality``).

        With the given ``confidence``, simultaneously across all strata, the rules reject at most
        ``max_false_rejection`` of the good documents (quality 1) that pass ``BASE_RULE``. Null is
        treated as a separate stratum. Labels with a null quality or id are ignored, duplicate rows
        count once, and a document with conflicting labels is treated as good.
        """
        labelled = stage(_join_labels(metrics, labels, stratum_col), "quality_labels")
        is_train = pmod(xxhash64("doc_id"), lit(3)) == 0
        cutoffs = _propose_cutoffs(labelled.filter(is_train))
        holdout = labelled.filter(~is_train & col("is_good"))
        thresholds = _calibrate_thresholds(
            holdout, _severity(cutoffs), max_false_rejection, 1 - confidence
        )
        return cls(
            cutoffs, Lookup(thresholds, ["stratum"], match_nulls=True), stratum_col
        )

    def judge(self, metrics: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``kept``, ``severity`` and ``leniency`` columns to ``metrics``.

        ``severity`` is the largest ratio of a rule's value to its cutoff. A row is kept unless it
        fails ``BASE_RULE`` or its severity is strictly greater than its stratum's ``leniency``.
        For uncalibrated strata, ``leniency`` is null and only ``BASE_RULE`` applies.
        """
        passthrough = PassthroughColumns(
            metrics,
            stratum=col(quoted(self.stratum)).cast("string"),
            base_failed=expr(BASE_RULE),
            severity=_severity(self.cutoffs),
        )
        passes_rules = expr("NOT base_failed AND coalesce(severity <= leniency, true)")
        evaluated = self.strata.attach(passthrough.rows).withColumn(
            "kept", passes_rules
        )
        return passthrough.restore(
            evaluated, "base_failed", "kept", "severity", "leniency"
        )


def binomial_cdf(successes: Column, trials: Column, prob: float) -> Column:
    """Compute the exact binomial CDF at ``successes``, summing the terms in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = acc["term"] + log((trials - k + 1) / k * (prob / (1 - prob)))
        log_cdf = greatest(log_pmf, acc["total"]) + log1p(
            exp(-F.abs(log_pmf - acc["total"]))
        )
        return struct(log_pmf.alias("term"), log_cdf.alias("total"))

    def add_batch(acc: Column, batch_start: Column) -> Column:
        batch_end = least(batch_start + (_TERM_BATCH_SIZE - 1), successes)
        return aggregate(sequence(batch_start, batch_end), acc, add_term)

    log_p0 = trials * log1p(lit(-prob))
    batch_starts = sequence(lit(1), successes, lit(_TERM_BATCH_SIZE))
    summed = aggregate(
        batch_starts, struct(log_p0.alias("term"), log_p0.alias("total")), add_batch
    )
    return exp(when(successes > 0, summed["total"]).otherwise(log_p0))


def _join_labels(metrics: DataFrame, labels: DataFrame, stratum_col: str) -> DataFrame:
    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy(document_id().alias("doc_id"))
        .agg(bool_or(col("quality").cast("int") == 1).alias("is_good"))
    )
    candidates = metrics.filter(f"NOT ({BASE_RULE})").select(
        document_id().alias("doc_id"),
        col(quoted(stratum_col)).cast("string").alias("stratum"),
        *TEXT_METRICS,
    )
    return candidates.distinct().join(doc_labels, "doc_id")


def _propose_cutoffs(labelled: DataFrame) -> dict[str, float]:
    """Greedily select the best rule for the remaining documents until none has positive gain.

    This leaves out redundant rules, which would only add false rejections.
    """
    cutoffs: dict[str, float] = {}
    while best := _find_best_cutoff(
        labelled.filter(_severity(cutoffs) <= 1), list(cutoffs)
    ):
        cutoffs[best.rule] = best.cutoff / _CUTOFF_STEPS
    return cutoffs


def _find_best_cutoff(labelled: DataFrame, selected_rules: list[str]) -> Row | None:
    """Return the rule and cutoff step with the highest gain, using the median step on ties."""
    ratios = labelled.select(
        "is_good", *(expr(RULES[rule]).alias(rule) for rule in RULES)
    )
    histogram = (
        ratios.unpivot("is_good", list(RULES), "rule", "share")
        .groupBy("rule", ceil(col("share") * _CUTOFF_STEPS).alias("step"))
        .agg(
            F.sum(when(col("is_good"), -_FALSE_REJECTION_COST).otherwise(1)).alias(
                "gain"
            )
        )
    )
    gains = (
        histogram.filter((col("step") > 1) & ~col("rule").isin(selected_rules))
        .selectExpr("rule", "gain", "explode(sequence(1, step - 1)) AS cutoff")
        .groupBy("rule", "cutoff")
        .agg(F.sum("gain").alias("gain"))
    )
    steps = sort_array(collect_list("cutoff")).alias("steps")
    cutoffs_by_gain = gains.filter("gain > 0").groupBy("rule", "gain").agg(steps)
    ranked = cutoffs_by_gain.orderBy(desc("gain"), "rule")
    return ranked.selectExpr("rule", "steps[size(steps) div 2] AS cutoff").first()


def _severity(cutoffs: Mapping[str, float]) -> Column:
    ratios = (expr(RULES[rule]) / cutoff for rule, cutoff in cutoffs.items())
    return array_max(array(lit(0.0), *ratios))


def _calibrate_thresholds(
    good_docs: DataFrame, severity: Column, max_rate: float, alpha: float
) -> DataFrame:
    """Find each stratum's lowest multiplier whose rejection rate is significantly below ``max_rate``."""
    rejection_counts = (
        struct(
            lit(multiplier).alias("leniency"),
            count_if(severity > multiplier).alias("n_rejected"),
        )
        for multiplier in THRESHOLD_MULTIPLIERS
    )
    stratum_counts = checkpoint(
        good_docs.groupBy("stratum").agg(
            count("*").alias("n_good"), array(*rejection_counts).alias("rungs")
        )
    )
    p_value = binomial_cdf(col("n_rejected"), col("n_good"), max_rate)
    return (
        stratum_counts.select("stratum", "n_good", inline("rungs"))
        .withColumn("p_value", p_value)
        .filter(col("p_value") * stratum_counts.count() <= alpha)
        .groupBy("stratum")
        .agg(
            F.min(struct("leniency", "n_good", "n_rejected", "p_value")).alias(
                "strictest"
            )
        )
        .select("stratum", "strictest.*")
    )
