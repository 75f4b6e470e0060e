"""Document quality scoring with hierarchical empirical Bayes, combining text evidence with a site prior.

Each host's rate of good documents follows a beta distribution centered on the corpus rate, and each path's rate
follows one centered on its host's rate. Prior strengths are estimated from the corpus by the method of moments.
Small sites therefore shrink toward the parent rate, while large sites are dominated by their own data. A document's
prior is its path's posterior rate, which is updated with the text classifier's evidence using Bayes' rule.
Leave-one-out estimates avoid double counting: a path is excluded from its host's posterior, and a document from
its path's posterior.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    regexp_extract,
    struct,
    try_divide,
    try_parse_url,
    zeroifnull,
)

from tallyhouse.llm.columns import unwrap
from tallyhouse.llm.grouping import look_up
from tallyhouse.operators.skew import HotKeys, salted_join
from tallyhouse.scratch import materialize

# Prior strength as a pseudo-count of documents. The upper bound applies when sites do not differ at all.
_PRIOR_STRENGTH_BOUNDS = (1.0, 1e6)
_MIN_RATE = 1e-4
# A site with this many documents gets half the maximum weight when estimating prior strength.
_HALF_WEIGHT_DOCUMENTS = 20


def parse_url_site(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's lowercased host and first path segment, or nulls if it cannot be parsed."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return F.lower(host), regexp_extract(path, "^/([^/]*)/", 1)


@dataclass(frozen=True)
class SitePriors:
    """Fitted site priors. ``paths`` holds the ``documents`` and ``good`` counts and ``parent_rate`` per ``site``."""

    base_log_odds: float
    global_rate: float
    host_strength: float
    path_strength: float
    paths: DataFrame
    hot_sites: HotKeys

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        host: Column,
        path: Column,
        evidence: Column,
        base_log_odds: float,
    ) -> SitePriors:
        """Fit the priors on all rows with non-null evidence. A null host or path is treated as a regular key.

        ``evidence`` is a log-likelihood ratio, and ``base_log_odds`` is the log-odds of a good document in the
        classifier's training data. Together they give the probability that each row contributes to the ``good``
        count. Only per-site aggregates are shuffled.
        """
        probs_df = df.select(
            _site_key(host, path), _sigmoid(evidence + base_log_odds).alias("chance")
        )
        probs_df = materialize(probs_df, "chances")
        prob = col("chance")
        aggregates = (
            count(prob).alias("documents"),
            F.sum(prob).alias("good"),
            F.sum(prob**2).alias("squares"),
        )
        paths = probs_df.where(prob.isNotNull()).groupBy("site").agg(*aggregates)
        paths = materialize(paths.withColumn("host", struct("site.host")), "paths")

        mean = paths.agg(F.sum("good") / F.sum("documents")).first()[0]
        global_rate = 1 / (1 + math.exp(-base_log_odds)) if mean is None else mean
        hosts = paths.groupBy("host").agg(
            *(F.sum(name).alias(name) for name in ("documents", "good", "squares"))
        )
        hosts = materialize(hosts, "hosts")
        host_strength = _estimate_prior_strength(hosts, lit(global_rate))

        host_totals = hosts.select(
            "host",
            col("documents").alias("host_documents"),
            col("good").alias("host_good"),
        )
        leave_one_out = col("host_good") - col("good"), col("host_documents") - col(
            "documents"
        )
        parent_rate = _posterior_mean(
            lit(global_rate), host_strength, *leave_one_out
        ).alias("parent_rate")
        paths = look_up(paths, host_totals, "host").select(
            "site", "documents", "good", "squares", parent_rate
        )
        paths = materialize(paths.hint("rebalance"), "paths")
        path_strength = _estimate_prior_strength(paths, col("parent_rate"))
        return cls(
            base_log_odds,
            global_rate,
            host_strength,
            path_strength,
            paths,
            HotKeys(probs_df, "site"),
        )

    def judge(
        self,
        df: DataFrame,
        host: Column,
        path: Column,
        evidence: Column,
        threshold: float = 0.5,
    ) -> DataFrame:
        """Add or replace ``text_score``, ``site_prior``, ``quality_score`` and ``keep`` on the rows used in ``fit``.

        ``text_score`` and ``site_prior`` are the probabilities that a document is good given only its text and only
        its site. ``quality_score`` combines them, and ``keep`` is true if it is at least ``threshold``. Rows without
        evidence, such as null or blank texts, score 0. Duplicate rows are counted and scored separately.
        """
        wrapped = df.select(
            struct("*").alias("row"), _site_key(host, path), evidence.alias("evidence")
        )
        prob = _sigmoid(col("evidence") + self.base_log_odds)
        leave_one_out = col("good") - zeroifnull(prob), col(
            "documents"
        ) - prob.isNotNull().cast("int")
        path_rate = _posterior_mean(
            col("parent_rate"), self.path_strength, *leave_one_out
        )
        prior = _clip(
            coalesce(path_rate, lit(self.global_rate)), _MIN_RATE, 1 - _MIN_RATE
        )
        score = zeroifnull(_sigmoid(col("evidence") + log(prior / (1 - prior))))
        output_columns = {
            "text_score": prob,
            "site_prior": prior,
            "quality_score": score,
            "keep": score >= threshold,
        }
        return unwrap(
            salted_join(wrapped, self.paths, self.hot_sites, "left"),
            "row",
            output_columns,
        )


def _estimate_prior_strength(groups: DataFrame, rate: Column) -> float:
    """Estimate the prior's pseudo-count from the intraclass correlation of deviations from the parent ``rate``."""
    n_docs, n_good = col("documents"), col("good")
    squared_deviations = col("squares") - 2 * rate * n_good + n_docs * rate**2
    cross_products = (n_good - n_docs * rate) ** 2 - squared_deviations
    pair_weight = 1 / (n_docs * (n_docs + float(_HALF_WEIGHT_DOCUMENTS)))
    pair_variances = pair_weight * n_docs * (n_docs - 1) * rate * (1 - rate)
    correlation_expr = try_divide(
        F.sum(pair_weight * cross_products), F.sum(pair_variances)
    )
    correlation = groups.agg(correlation_expr).first()[0] or 0
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    return (
        min(max(1 / correlation - 1, min_strength), max_strength)
        if correlation > 0
        else max_strength
    )


def _posterior_mean(
    prior_rate: Column, strength: float, n_good: Column, n_docs: Column
) -> Column:
    return (prior_rate * strength + n_good) / (n_docs + strength)


def _site_key(host: Column, path: Column) -> Column:
    return struct(host.alias("host"), path.alias("path")).alias("site")


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _clip(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))
