"""Filter URLs by host reputation, using only built-in DataFrame functions.

A host's bad page rate is estimated by empirical Bayes with hierarchical beta priors: each host is
shrunk towards its registered domain, each domain towards its suffix, and each suffix towards the
global rate. The prior strength at each level is estimated from the overdispersion of its groups
(Kleinman, 1973). As a result, a few bad pages are not enough to block a host, and a new host
inherits its domain's estimate.

Pages are pre-aggregated per host before any shuffle, and later steps use only those counts. A null
URL maps to the empty host, which is scored like any other. Null labels are ignored, and duplicate
rows are all counted. Long pages are read in full, extra columns are ignored regardless of their
names, and empty input produces empty output.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotmart.llm import urls
from depotmart.llm.corpus import stage
from depotmart.llm.urls import ALLOW, BLOCK, Rule
from depotmart.operators.skew import join_null_safe
from depotmart.sources.scratch import ScratchSpace

LEVELS = ("suffix", "domain", "site")

# Bounds on prior strength, in pseudo-counts. The minimum applies when a level has too little data.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 200.0

_INVISIBLE_MARKUP_PATTERN = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)"
)
_HTML_ENTITY_PATTERN = r"&#?\w+;"
# Symbols that are rare in prose but common in spam and link lists.
_SYMBOLS = "!#$%&*=@^|~"


@dataclass(frozen=True)
class ReputationSettings:
    """A host is blocked if its bad page rate exceeds ``max_bad_share`` at the given ``confidence``."""

    max_bad_share: float = 0.3
    confidence: float = 0.95
    long_suffixes: Collection[str] = urls.MULTI_LABEL_SUFFIXES


def is_junk_page(html: Column, max_symbol_ratio: float = 0.05) -> Column:
    """Return whether the visible text exceeds ``max_symbol_ratio``, as a label for unlabelled pages.

    The result is null if the page is null or has no visible text.
    """
    visible_text = F.regexp_replace(
        F.regexp_replace(html, _INVISIBLE_MARKUP_PATTERN, ""), _HTML_ENTITY_PATTERN, " "
    )

    def symbol_ratio(text: Column) -> Column:
        without_symbols = F.regexp_replace(text, rf"[\Q{_SYMBOLS}\E]+", "")
        return 1 - F.try_divide(F.length(without_symbols), F.length(text))

    return F.transform(F.array(visible_text), symbol_ratio)[0] > max_symbol_ratio


def compute_host_reputation(
    labels: DataFrame, settings: ReputationSettings = ReputationSettings()
) -> DataFrame:
    """Aggregate rows of ``url`` and a boolean ``bad`` label into one reputation row per ``site``.

    Each row has the site's ``suffix``, ``domain``, ``labelled`` and ``bad`` page counts, posterior
    mean (``bad_share``) and lower bound (``bad_share_low``). Include unlabelled URLs in the input so
    that their hosts inherit the estimate for their domain.
    """
    site = urls.normalize_host(urls.host(F.col("url"))).alias("site")
    suffix, domain = urls.suffix_and_domain(F.col("site"), settings.long_suffixes)
    count_aggs = F.count("bad").alias("labelled"), F.count_if("bad").alias("bad")
    sum_aggs = [F.sum(name).alias(name) for name in ("labelled", "bad")]
    with ScratchSpace(labels.sparkSession) as scratch:
        sites = labels.select(site, "bad").groupBy("site").agg(*count_aggs)
        sites = stage(sites.withColumns({"suffix": suffix, "domain": domain}), scratch)
        n_labelled, n_bad = sites.agg(*sum_aggs).first()
        global_rate = F.lit(((n_bad or 0) + 1) / ((n_labelled or 0) + 2))
        posteriors = _apply_shrinkage(
            sites.groupBy(LEVELS[0]).agg(*sum_aggs).withColumn("prior", global_rate),
            scratch,
        )
        for depth in range(1, len(LEVELS)):
            parent_keys, level_key = LEVELS[:depth], LEVELS[depth]
            priors = posteriors.select(*parent_keys, F.col("bad_share").alias("prior"))
            group_counts = sites.groupBy(*parent_keys, level_key).agg(*sum_aggs)
            posteriors = _apply_shrinkage(
                join_null_safe(group_counts, priors, parent_keys), scratch
            )
        lower_bound = _lower_bound(
            F.col("bad_share"), F.col("weight"), settings.confidence
        )
        posteriors = posteriors.withColumn("bad_share_low", lower_bound)
        return stage(
            posteriors.select(*LEVELS, "labelled", "bad", "bad_share", "bad_share_low")
        )


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[Rule] = (),
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host estimates.

    The longest matching rule takes precedence over host reputation. Pages with neither are allowed.
    """
    url = F.col("url")
    parsed = pages.select(
        "page_id", urls.host(url).alias("host"), urls.path(url).alias("path")
    )
    rule = urls.longest_matching_rule(F.col("host"), F.col("path"), rules)
    parsed = parsed.withColumns(
        {"rule": rule, "site": urls.normalize_host(F.col("host"))}
    )
    estimate_cols = ["bad_share", "bad_share_low"]
    reputation_verdict = F.when(
        F.col("bad_share_low") > settings.max_bad_share, BLOCK
    ).otherwise(ALLOW)
    return join_null_safe(
        parsed, reputation.select("site", *estimate_cols), ["site"]
    ).select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", reputation_verdict).alias("verdict"),
        *estimate_cols,
    )


def _apply_shrinkage(group_counts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add each group's posterior mean (``bad_share``) and effective sample size (``weight``)."""
    group_counts = stage(group_counts, scratch)
    prior_strength = _estimate_prior_strength(group_counts.filter("labelled > 0"))
    weight = F.col("labelled") + prior_strength
    mean = (F.col("bad") + prior_strength * F.col("prior")) / weight
    return group_counts.withColumns({"bad_share": mean, "weight": weight})


def _estimate_prior_strength(group_counts: DataFrame) -> float:
    """Estimate the beta prior's concentration (a + b) from the groups' extra-binomial variance."""
    n_pages, prior = F.col("labelled"), F.col("prior")
    chi_square = (F.col("bad") - n_pages * prior) ** 2 / (n_pages * prior * (1 - prior))
    excess_dispersion, within_group_dof = group_counts.agg(
        F.sum(chi_square - 1), F.sum(n_pages - 1)
    ).first()
    if not within_group_dof:
        return _WEAKEST_PRIOR
    correlation = max(excess_dispersion / within_group_dof, 1 / (_STRONGEST_PRIOR + 1))
    return max(1 / correlation - 1, _WEAKEST_PRIOR)


def _lower_bound(mean: Column, concentration: Column, confidence: float) -> Column:
    """Return the one-sided lower bound of a beta distribution, using the normal approximation."""
    stddev = F.sqrt(mean * (1 - mean) / (concentration + 1))
    return F.greatest(mean - NormalDist().inv_cdf(confidence) * stddev, F.lit(0.0))
