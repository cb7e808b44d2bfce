"""URL filtering with a curated allow/block list and association rules mined from labelled URLs.

The list covers only manually reviewed sites. FP-growth finds the sets of URL tokens associated with a verdict, and
those rules classify the remaining URLs. URLs are deduplicated for mining and classification, so a page counts once
however often it was crawled.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.functions.columns import named_exprs
from muster.operators.joins import (
    skew_safe_join,
    broadcast_if_small,
    materialize_join_side,
)
from muster.operators.pinning import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_RULES_SCHEMA = (
    "tokens array<string>, verdict string, support double, confidence double"
)
# Tokens per chunk. A basket holds one chunk for each token allowed in a rule.
_CHUNK_TOKENS = 3


@dataclass(frozen=True)
class MiningConfig:
    """Support and confidence thresholds for mining rules of up to ``rule_tokens`` tokens.

    Support is a fraction of the labelled URLs. A rule also needs at least ``min_urls`` supporting URLs.
    """

    min_support: float = 0.005
    min_urls: int = 3
    min_confidence: float = 0.95
    rule_tokens: int = 3

    def __post_init__(self) -> None:
        if not (
            0 < self.min_support <= 1
            and 0 < self.min_confidence <= 1
            and self.rule_tokens > 0
        ):
            raise ValueError(
                "support and confidence must be above 0 and at most 1, and rule_tokens positive"
            )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``. Empty if null or no ``://``."""
    return F.translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _part(url, 2)


def url_tokens(url: Column) -> Column:
    """Extract distinct host, path and query tokens, such as ``host:news``. Numbers outside the host normalize to 0."""

    def tokenize(prefix: str, text: Column) -> Column:
        words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    path, query = (
        F.regexp_replace(_part(url, group), "[0-9]+", "0") for group in (2, 3)
    )
    return F.array_distinct(
        F.concat(
            tokenize("host", _part(url, 1)),
            tokenize("path", path),
            tokenize("query", query),
        )
    )


def match_url_list(urls: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``(url, rule, verdict)`` for each distinct ``url`` that matches an entry ``(host, path, verdict)``.

    An entry matches URLs on its host and all subdomains by path prefix. ``rule`` is the concatenated host and path.
    The longest rule takes precedence, with ties going to ``block``. Entries containing a null are ignored.
    """
    entries = entries.select("host", "path", "verdict").dropna().distinct()
    entries, metrics = materialize_with_metrics(
        entries, count="count(*)", labels="coalesce(max(size(split(host, '[.]'))), 1)"
    )
    host = url_host(F.col("url"))
    domains = F.array_distinct(
        F.array(
            *(F.substring_index(host, ".", -n - 1) for n in range(metrics["labels"]))
        )
    )
    return (
        urls.select("url", F.explode(domains).alias("host"))
        .join(broadcast_if_small(entries, metrics["count"]), "host")
        .filter(url_path(F.col("url")).startswith(F.col("path")))
        .groupBy("url")
        .agg(
            *named_exprs(
                best="max(struct(length(host || path), verdict, host || path AS rule))"
            )
        )
        .select("url", "best.rule", "best.verdict")
    )


def mine_rules(labelled: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Mine rules ``(tokens, verdict, support, confidence)`` from all tokens of the distinct ``(url, verdict)`` rows.

    FP-growth generates candidate itemsets, which are matched against the URLs for exact counts. A rule is pruned if
    its confidence is no higher than that of a rule with one token removed. Tokens that occur in exactly the same URLs
    are deduplicated to the lexicographically first. A rule's tokens are sorted by ascending frequency.

    Rows whose verdict is neither ``allow`` nor ``block`` are ignored. The result is empty if there are too few rows.
    """
    examples = (
        labelled.select("url", "verdict")
        .filter(F.col("verdict").isin(ALLOW, BLOCK))
        .distinct()
    )
    examples, total = materialize_with_count(examples)
    min_count = max(config.min_support * total, config.min_urls, 1)
    postings = examples.select(
        "url", "verdict", F.explode(url_tokens(F.col("url"))).alias("token")
    )
    frequent_tokens = materialize_join_side(_frequent_tokens(postings, min_count))
    baskets, n_baskets = materialize_with_count(
        _build_baskets(
            skew_safe_join(postings, frequent_tokens, "token", how="inner"),
            config.rule_tokens,
        )
    )
    if n_baskets < min_count:
        return labelled.sparkSession.createDataFrame([], _RULES_SCHEMA)

    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / n_baskets).fit(baskets).freqItemsets
    )
    candidates = _build_candidate_rules(
        itemsets.filter(F.size("items") <= config.rule_tokens + 1), frequent_tokens
    )
    rules = (
        _join_matching_rules(examples.withColumnRenamed("verdict", "label"), candidates)
        .groupBy("tokens", "verdict")
        .agg(*named_exprs(agreeing="count_if(label = verdict)", holders="count(*)"))
        .filter(F.col("agreeing") >= min_count)
        .select(
            "tokens",
            "verdict",
            *named_exprs(
                support=f"agreeing / {total}", confidence="agreeing / holders"
            ),
        )
    )
    return materialize(
        _drop_redundant_rules(
            materialize(rules.filter(F.col("confidence") >= config.min_confidence))
        )
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(url, tokens, verdict, confidence)`` of the best rule for each distinct ``url`` that matches one.

    A match requires all of the rule's tokens. Rules rank by confidence, then support, with ties going to ``block``.
    """
    best = named_exprs(best="max(struct(confidence, support, verdict, tokens))")
    matched = _join_matching_rules(urls.select("url"), rules).groupBy("url").agg(*best)
    return matched.select("url", "best.tokens", "best.verdict", "best.confidence")


def classify_urls(
    pages: DataFrame, entries: DataFrame, rules: DataFrame | None = None
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, mined_rule, confidence)`` for every row, including duplicates.

    A matching list ``rule`` takes precedence over the best ``mined_rule``. URLs that match neither, including nulls,
    are allowed. If ``rules`` is omitted, rules are mined from the URLs that the list labels. Only ``page_id`` and
    ``url`` are read.
    """
    pages = pages.select("page_id", "url")
    list_matches = materialize(match_url_list(pages, entries))
    rule_matches = match_rules(
        pages, mine_rules(list_matches) if rules is None else rules
    )
    rule_matches = rule_matches.selectExpr(
        "url", "tokens AS mined_rule", "verdict AS mined_verdict", "confidence"
    )
    return skew_safe_join(
        skew_safe_join(pages, list_matches, "url"), rule_matches, "url"
    ).select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce("verdict", "mined_verdict", F.lit(ALLOW)).alias("verdict"),
        *(
            F.when(F.isnull("rule"), F.col(name)).alias(name)
            for name in ("mined_rule", "confidence")
        ),
    )


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _frequent_tokens(postings: DataFrame, min_count: float) -> DataFrame:
    """Return frequent ``(token, urls)``, keeping one token per distinct URL set so a site's template counts once."""
    token_counts = postings.groupBy("token").agg(
        *named_exprs(urls="count(*)", holders="bit_xor(xxhash64(url, verdict))")
    )
    by_url_set = token_counts.filter(F.col("urls") >= min_count).groupBy(
        "urls", "holders"
    )
    return by_url_set.agg(*named_exprs(token="min(token)")).select("token", "urls")


def _build_baskets(postings: DataFrame, max_tokens: int) -> DataFrame:
    """Build short ``items`` baskets such that any ``max_tokens`` tokens of a URL share a basket with its verdict.

    FP-growth enumerates every subset of a frequent basket, which is exponential in its length. Tokens are therefore
    chunked, with one basket per combination of ``max_tokens`` chunks. A URL with at most that many yields one basket.
    """
    baskets = (
        postings.groupBy("url", "verdict")
        .agg(*named_exprs(tokens="sort_array(collect_list(token))"))
        .drop("url")
    )
    baskets = baskets.select(
        "*",
        *named_exprs(
            chunks=f"greatest(ceil(size(tokens) / {_CHUNK_TOKENS}), {max_tokens})"
        ),
    )
    baskets = baskets.select(
        "tokens", "chunks", *named_exprs(chunk="-1L", items="array(verdict)")
    )
    for remaining in range(max_tokens, 0, -1):
        baskets = baskets.withColumn(
            "chunk", F.explode(F.expr(f"sequence(chunk + 1, chunks - {remaining})"))
        )
        chunk = F.slice(
            "tokens", (F.col("chunk") * _CHUNK_TOKENS + 1).cast("int"), _CHUNK_TOKENS
        )
        baskets = baskets.withColumn("items", F.concat("items", chunk))
    return baskets.select("items")


def _build_candidate_rules(
    itemsets: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Return ``(tokens, verdict)`` for itemsets that contain both, with tokens sorted by ascending frequency."""
    verdicts = F.lit([ALLOW, BLOCK])
    with_verdict = itemsets.select(
        "items", F.explode(F.array_intersect("items", verdicts)).alias("verdict")
    )
    by_token = skew_safe_join(
        with_verdict.withColumn("token", F.explode("items")),
        frequent_tokens,
        "token",
        how="inner",
    )
    sorted_tokens = named_exprs(
        tokens="sort_array(collect_list(struct(urls, token))).token"
    )
    return by_token.groupBy("items", "verdict").agg(*sorted_tokens).drop("items")


def _join_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``tokens`` all occur in its ``url``.

    Each rule's least frequent token is the join key, which limits the candidate rules checked per URL.
    """
    inverted_index = materialize_join_side(
        rules.withColumn("token", F.col("tokens")[0])
    )
    postings = urls.withColumn("held", url_tokens(F.col("url"))).withColumn(
        "token", F.explode("held")
    )
    return postings.join(inverted_index, "token").filter(
        "forall(tokens, token -> array_contains(held, token))"
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    subrules = rules.selectExpr(
        "tokens AS others", "verdict", "confidence AS without_token"
    )
    by_token = rules.withColumn("token", F.explode("tokens")).selectExpr(
        "*", "array_remove(tokens, token) AS others"
    )
    by_rule = skew_safe_join(by_token, subrules, "others", "verdict").groupBy(
        *rules.columns
    )
    return (
        by_rule.agg(*named_exprs(rival="max(without_token)"))
        .filter("rival IS NULL OR confidence > rival")
        .drop("rival")
    )
