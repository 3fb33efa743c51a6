"""Allow or block URLs using manual rules, with mined association rules as the fallback.

Association rules have the form "a URL containing all of these tokens is blocked". FP-growth finds the itemsets that
are frequent among blocked examples, which are then filtered by confidence over all examples. URLs with too many
itemsets to enumerate are mined with a level-wise search instead. Only built-in Spark functions are used.
"""

import math
from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    explode_outer,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    translate,
    try_divide,
    when,
)

from loadloom.llm.tables import broadcast_if_small, store

ALLOW, BLOCK = "allow", "block"
# Capture groups: host, path and query.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_url(url: Column) -> tuple[Column, Column, Column]:
    """Split a URL into ASCII-lowercased host, path and query. All are empty if the URL is null or lacks `://`."""
    host, path, query = (
        regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return translate(host, _UPPER_CASE, _UPPER_CASE.lower()), path, query


def tokenize_url(url: Column) -> Column:
    """Return the distinct tokens of a URL, each prefixed with its URL component, such as `host:casino`."""

    def tokenize_part(prefix: str, part: Column) -> Column:
        words = regexp_extract_all(lower(part), lit(r"[\p{L}\p{N}]+"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(*map(tokenize_part, ("host", "path", "query"), split_url(url)))
    )


def apply_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, and the longest matching `rule` and its `verdict` (null if no match).

    A rule such as `example.com/en/` matches that host and its subdomains if the path starts with the rule's path.
    Among rules of equal length, a blocking rule takes precedence.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    host, path, _ = split_url(col("url"))
    match_exprs = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    ):
        domain, slash, prefix = rule.partition("/")
        matches = concat(lit("."), "host").endswith(f".{domain.lower()}") & col(
            "path"
        ).startswith(slash + prefix)
        match_exprs.append(
            when(
                matches,
                struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict")),
            )
        )
    best_match = coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    return parsed.withColumn("winner", best_match).select(*parsed.columns, "winner.*")


def _match_baskets_to_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each basket to the rules whose `items` are a subset of its `tokens`.

    The inverted index keys each rule on its first item only, which mining guarantees is its rarest. Each basket
    is therefore compared with few rules, and with each at most once.
    """
    index = broadcast_if_small(rules.withColumn("entry", col("items")[0]))
    has_all_items = size(array_except("items", "tokens")) == 0
    exploded = baskets.withColumn("token", explode_outer("tokens"))
    return exploded.join(index, (col("token") == col("entry")) & has_all_items)


def _count_candidate_support(baskets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count, per candidate, the URLs containing its `items` (`urls`) and how many of them are blocked (`hits`)."""
    matched = _match_baskets_to_rules(baskets, candidates).groupBy(*candidates.columns)
    return matched.agg(F.sum("hits").alias("hits"), F.sum("urls").alias("urls"))


def _mine_levelwise(
    long_baskets: DataFrame,
    baskets: DataFrame,
    frontier: DataFrame,
    min_hits: int,
    is_confident: Column,
) -> Iterator[DataFrame]:
    """Yield the minimal rules in `long_baskets`, extending a `frontier` of single-token itemsets one token at a time.

    An itemset is extended only if it is frequent, is not yet a rule, and each of its tokens excludes some allowed URL.
    This pruning is lossless: dropping a token that excludes none gives a shorter rule that is at least as confident.
    """
    n_allowed = col("urls") - col("hits")
    tokens = col("tokens")
    suffix = F.slice(
        tokens,
        array_position(tokens, element_at("items", -1)).cast("int") + 1,
        size(tokens),
    )
    while not (long_baskets.isEmpty() or frontier.isEmpty()):
        extensions = _match_baskets_to_rules(
            long_baskets, frontier.select("items")
        ).select("items", explode(suffix).alias("next"))
        candidates = extensions.select(
            array_append("items", col("next")).alias("items")
        ).distinct()
        subsets = transform("items", lambda item: array_remove("items", item))
        parents = frontier.select(
            col("items").alias("subset"), n_allowed.alias("allowed")
        )
        subset_stats = (
            candidates.withColumn("subset", explode(subsets))
            .join(parents, "subset")
            .groupBy("items")
        )
        subset_stats = subset_stats.agg(
            count("*").alias("subsets"), F.min("allowed").alias("fewest")
        )
        counted = _count_candidate_support(
            baskets, subset_stats.where(col("subsets") == size("items"))
        )
        is_viable = (col("hits") >= min_hits) & (n_allowed < col("fewest"))
        counted = store(counted.where(is_viable).select("items", "hits", "urls"))
        yield counted.where(is_confident)
        frontier = counted.where(~is_confident)


def mine_rules(
    examples: DataFrame,
    min_support: float = 0.01,
    min_confidence: float = 0.95,
    min_urls: int = 5,
    max_items: int = 8,
) -> DataFrame:
    """Mine blocking rules (`items`, `support`, `confidence`) from examples with `url` and boolean `blocked`.

    Support is the fraction of blocked URLs that contain all of a rule's items. Confidence is the fraction of URLs
    containing them that are blocked. Both are computed over all tokens of all examples. Supersets of other rules are
    dropped. Examples are deduplicated, those with a null are ignored, and empty input yields no rules.

    Args:
        min_urls: Minimum number of blocked URLs that must support a rule, regardless of the number of examples.
        max_items: FP-growth enumerates every frequent itemset, so it only handles URLs with at most this many frequent
            tokens. The rest use a level-wise search over all their tokens. Does not affect the result.
    """
    deduplicated = (
        examples.select("url", col("blocked").cast("boolean").cast("long"))
        .dropna()
        .distinct()
    )
    labelled = store(deduplicated.withColumn("tokens", tokenize_url(col("url"))))
    n_blocked = labelled.where("blocked = 1").count()
    min_hits = max(min_urls, math.ceil(min_support * n_blocked), 1)
    if n_blocked < min_hits:
        return labelled.limit(0).selectExpr(
            "tokens AS items", "0d AS support", "0d AS confidence"
        )

    url_tokens = labelled.select("url", "blocked", explode("tokens").alias("token"))
    frequent = url_tokens.groupBy("token").agg(
        F.sum("blocked").alias("hits"), count("*").alias("urls")
    )
    frequent = store(frequent.where(col("hits") >= min_hits))
    singletons = frequent.select(array("token").alias("items"), "hits", "urls")
    confidence = col("hits") / col("urls")
    is_confident = confidence >= min_confidence

    # A token that is a rule by itself cannot be part of any other minimal rule.
    url_tokens = url_tokens.join(
        broadcast_if_small(frequent.where(~is_confident)), "token"
    )
    rarest_first = sort_array(collect_list(struct("urls", "token")))["token"]
    url_baskets = store(
        url_tokens.groupBy("url", "blocked")
        .agg(rarest_first.alias("tokens"))
        .drop("url")
    )
    baskets = store(
        url_baskets.groupBy("tokens").agg(
            F.sum("blocked").alias("hits"), count("*").alias("urls")
        )
    )

    # A rule is either contained in some long blocked basket or gets all of its support from the short ones.
    is_long = size("tokens") > max_items
    long_baskets = baskets.where(is_long & (col("hits") > 0))
    candidates = [
        singletons,
        *_mine_levelwise(
            long_baskets,
            baskets,
            singletons.where(~is_confident),
            min_hits,
            is_confident,
        ),
    ]
    short_baskets = url_baskets.where(~is_long & (col("blocked") == 1)).select(
        col("tokens").alias("items")
    )
    fp_growth = FPGrowth(
        minSupport=(min_hits - 0.5) / max(short_baskets.count(), min_hits)
    )
    candidates.append(
        _count_candidate_support(
            baskets, fp_growth.fit(short_baskets).freqItemsets.select("items")
        )
    )

    rules = reduce(DataFrame.unionByName, candidates).where(
        is_confident & (col("hits") >= min_hits)
    )
    rules = rules.withColumn("key", sort_array("items")).dropDuplicates(["key"])
    support = col("hits") / n_blocked
    scored = store(
        rules.select("items", support.alias("support"), confidence.alias("confidence"))
    )
    subset_pairs = _match_baskets_to_rules(
        scored.withColumnRenamed("items", "tokens"), scored.select("items")
    )
    minimal = (
        subset_pairs.groupBy(col("tokens").alias("items"), "support", "confidence")
        .count()
        .where("count = 1")
    )
    return minimal.drop("count")


def mine_validated_rules(
    examples: DataFrame, min_confidence: float = 0.95, min_urls: int = 5, **kwargs
) -> DataFrame:
    """Return the rules from `mine_rules` that still meet the thresholds with their top supporting site held out.

    Otherwise, one large site could get its language or top-level domain blocked everywhere. A site is the last two
    labels of a host, so hosts under a suffix like `co.uk` count as one site, which errs on the side of allowing.
    """
    rules = store(
        mine_rules(examples, min_confidence=min_confidence, min_urls=min_urls, **kwargs)
    )
    labelled = (
        examples.select("url", col("blocked").cast("boolean")).dropna().distinct()
    )
    site = substring_index(substring_index(split_url(col("url"))[0], ":", 1), ".", -2)
    matched = _match_baskets_to_rules(
        labelled.withColumns({"site": site, "tokens": tokenize_url(col("url"))}), rules
    )
    site_counts = matched.groupBy(*rules.columns, "site").agg(
        count_if("blocked").alias("hits"), count("*").alias("urls")
    )
    hits, urls = (
        F.sum(name) - F.max(struct("hits", "site", "urls"))[name]
        for name in ("hits", "urls")
    )
    is_valid = (hits >= min_urls) & (try_divide(hits, urls) >= min_confidence)
    return (
        site_counts.groupBy(*rules.columns)
        .agg(is_valid.alias("holds"))
        .where("holds")
        .drop("holds")
    )


def filter_urls(
    pages: DataFrame, rules: Mapping[str, str], mined_rules: DataFrame | None = None
) -> DataFrame:
    """Assign a verdict to every `page_id` and `url`, using the manual `rules` first and then `mined_rules`.

    If `mined_rules` is omitted, `mine_validated_rules` learns them from the pages labelled by the manual rules. The
    result has the columns of `apply_rules` with a non-null `verdict`, plus the `mined_rule` that blocked the URL and
    its `confidence`. If several match, the highest confidence wins, then the highest support, then the last by name.

    URLs that match no rule are allowed, as are null or malformed ones. Each input row produces one output row, even
    if its id is null or duplicated. Other input columns are ignored, regardless of their names.
    """
    labelled = apply_rules(pages, rules)
    if mined_rules is None:
        mined_rules = mine_validated_rules(
            labelled.select("url", (col("verdict") == BLOCK).alias("blocked"))
        )
    baskets = labelled.select(
        "url", when(col("rule").isNull(), tokenize_url(col("url"))).alias("tokens")
    )
    rank_key = struct("confidence", "support", sort_array("items").alias("items"))
    blocked = broadcast_if_small(
        _match_baskets_to_rules(baskets, mined_rules)
        .groupBy("url")
        .agg(F.max(rank_key).alias("best"))
    )
    joined = labelled.join(blocked, "url", "left")
    mined_verdict = when(col("best.items").isNull(), ALLOW).otherwise(BLOCK)
    return joined.withColumn("verdict", coalesce("verdict", mined_verdict)).select(
        *labelled.columns, col("best.items").alias("mined_rule"), "best.confidence"
    )
