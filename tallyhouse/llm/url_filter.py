"""Classify URLs with a curated allow/block list, falling back to mined association rules.

Each URL is represented as a set of tokens, such as ``host:casino`` and ``path:win``. FP-growth finds
frequent itemsets of tokens and verdicts in labelled examples, and those with high confidence become
rules. The highest-confidence matching rule determines the verdict (Liu, Hsu and Ma, 1998). All
processing runs in the JVM.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_remove,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tallyhouse.llm.tables import digest, stored
from tallyhouse.operators.frames import project, aggregate_by
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.latest import first_per_key

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_WORD_PATTERN = r"\p{L}[\p{L}\p{N}]*"
_TOKENS_PER_CHUNK = 3


@dataclass(frozen=True)
class ListRule:
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule's display name, such as ``example.org/news/``."""
        return self.host + self.path


def apply_list_rules(pages: DataFrame, list_rules: Sequence[ListRule]) -> DataFrame:
    """Return each ``page_id`` and ``url`` with its ``host``, ``path`` and longest matching ``rule``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``.
    Both are empty if the URL is null or lacks ``://``. Ties in rule length are broken by list
    order. ``rule`` and ``verdict`` are null if no rule matches.
    """
    host, path = col("host"), col("path")
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(list_rules, key=lambda rule: -len(rule.name))
    ]
    longest_match = coalesce(
        *matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
    parsed = project(
        pages, "page_id", "url", host=_extract_host(), path=_extract_url_part(2)
    )
    return parsed.withColumns(
        {"rule": longest_match["rule"], "verdict": longest_match["verdict"]}
    )


def mine_rules(
    examples: DataFrame,
    min_support: float = 0.005,
    min_examples: int = 5,
    min_confidence: float = 0.8,
    max_rule_tokens: int = 3,
) -> DataFrame:
    """Mine all rules of up to ``max_rule_tokens`` tokens from labelled URLs of any length.

    ``examples`` has ``url`` and ``verdict`` columns. Rows are deduplicated, and those with a null
    or no tokens are dropped. A rule must be supported by a ``min_support`` fraction of the examples
    and by at least ``min_examples``, and have higher confidence than with any one token removed.

    Returns ``tokens``, ``verdict``, ``confidence``, ``support`` and the rarest token as
    ``index_token``. Tokens that occur in exactly the same examples would produce redundant rules,
    so the first is used as the canonical token, and ``aliases`` maps it to its equivalents.
    """
    labelled = (
        examples.filter(col("verdict").isin(ALLOW, BLOCK))
        .select("url", "verdict")
        .distinct()
    )
    labelled = project(
        labelled, address=digest("url"), label="verdict", held=_tokenize_url()
    )
    labelled = stored(labelled).filter("size(held) > 0")
    n_examples = max(labelled.count(), 1)
    min_count = max(math.ceil(min_support * n_examples), min_examples, 1)

    url_tokens = labelled.select("address", "label", explode("held").alias("token"))
    frequent_tokens = stored(_find_frequent_tokens(url_tokens, min_count))
    basket_items = lookup(url_tokens, frequent_tokens.select("token"), ["token"])
    baskets = aggregate_by(
        basket_items, ["address", "label"], held=sort_array(collect_list("token"))
    )
    baskets = stored(baskets.drop("address"))

    def with_token_aggregates(rules: DataFrame, **aggregations: Column) -> DataFrame:
        rule_tokens = lookup(
            rules.withColumn("token", explode("tokens")), frequent_tokens, ["token"]
        )
        return stored(aggregate_by(rule_tokens, rules.columns, **aggregations))

    rarest_token = F.min(struct("uses", "token"))["token"]
    rules = with_token_aggregates(
        _generate_candidate_rules(baskets, min_count, max_rule_tokens),
        index_token=rarest_token,
    )
    matches = _match_rules(
        aggregate_by(baskets, ["label", "held"], examples=count("*")), rules
    )
    n_correct = expr("sum(IF(label = verdict, examples, 0))")
    scored_rules = aggregate_by(
        matches,
        rules.columns,
        confidence=n_correct / F.sum("examples"),
        support=n_correct / n_examples,
    )
    meets_thresholds = (col("confidence") >= min_confidence) & (
        col("support") >= min_count / n_examples
    )
    aliases = sort_array(collect_list(struct("token", "stands_for")))
    return with_token_aggregates(
        _prune_redundant_rules(stored(scored_rules.filter(meets_thresholds))),
        aliases=aliases,
    )


def classify_urls(
    pages: DataFrame, list_rules: Sequence[ListRule], mined_rules: DataFrame
) -> DataFrame:
    """Assign each page a ``verdict``, returning the :func:`apply_list_rules` columns except ``url``.

    ``list_rules`` take precedence, followed by the best of the ``mined_rules`` whose tokens (or
    their aliases) all occur in the URL. The default is ``allow``. Mined rules are ranked by
    confidence, support and then token order; the best is reported as ``evidence`` and
    ``confidence``. A URL is only compared with rules indexed under one of its tokens.

    Each input row produces one output row based only on its URL, so null or duplicate IDs have no
    effect. Other columns are ignored, and any input may be empty.
    """
    urls = project(
        pages.select("url").distinct(), address=digest("url"), held=_tokenize_url()
    )
    url_tokens = urls.select("address", explode("held").alias("alias"))
    aliases = project(
        mined_rules.select(inline("aliases")), "token", alias=explode("stands_for")
    )
    canonical_tokens = lookup(url_tokens, aliases.distinct(), ["alias"])
    urls = aggregate_by(canonical_tokens, ["address"], held=collect_set("token"))

    order = [desc("confidence"), desc("support"), col("tokens"), col("verdict")]
    best_matches = first_per_key(_match_rules(urls, mined_rules), ["address"], order)
    best_matches = project(
        best_matches, "address", "confidence", evidence="tokens", learned="verdict"
    )

    list_results = apply_list_rules(pages, list_rules).withColumn(
        "address", digest("url")
    )
    verdict = coalesce("verdict", "learned", lit(ALLOW)).alias("verdict")
    classified = lookup(list_results, best_matches, ["address"], "left")
    return classified.select(
        "page_id", "host", "path", "rule", verdict, "evidence", "confidence"
    )


def _find_frequent_tokens(url_tokens: DataFrame, min_count: int) -> DataFrame:
    """Group frequent tokens that occur in the same examples under one canonical ``token``.

    ``uses`` is the occurrence count and ``stands_for`` lists every token in the group.
    """
    fingerprints = (bit_xor(xxhash64(lit(seed), "address", "label")) for seed in (1, 2))
    token_counts = aggregate_by(
        url_tokens, ["token"], uses=count("*"), examples=array(*fingerprints)
    )
    token_groups = aggregate_by(
        token_counts.filter(col("uses") >= min_count),
        ["examples", "uses"],
        stands_for=sort_array(collect_list("token")),
    )
    return project(token_groups, "uses", "stands_for", token=get("stands_for", 0))


def _generate_candidate_rules(
    baskets: DataFrame, min_count: int, max_rule_tokens: int
) -> DataFrame:
    """Return a superset of the (``tokens``, ``verdict``) pairs in at least ``min_count`` baskets.

    FP-growth enumerates every frequent subset, which is exponential in basket size. Long baskets
    are therefore split into chunks, and each combination of ``max_rule_tokens`` chunks becomes its
    own basket. Every rule falls within at least one combination, so support is never undercounted.
    """
    sub_baskets = project(baskets, items=array("label"), rest="held")
    for remaining_chunks in reversed(range(max_rule_tokens)):
        last_start = greatest(
            size("rest") - remaining_chunks * _TOKENS_PER_CHUNK, lit(1)
        )
        starts = explode(sequence(lit(1), last_start, lit(_TOKENS_PER_CHUNK)))
        sub_baskets = project(
            sub_baskets.withColumn("start", starts),
            items=concat("items", F.slice("rest", "start", _TOKENS_PER_CHUNK)),
            rest=F.slice("rest", col("start") + _TOKENS_PER_CHUNK, size("rest")),
        )
    sub_baskets = stored(sub_baskets.select("items"))
    model = FPGrowth(
        minSupport=(min_count - 0.5) / max(sub_baskets.count(), min_count)
    ).fit(sub_baskets)
    verdicts = lit([ALLOW, BLOCK])
    candidates = project(
        model.freqItemsets,
        tokens=sort_array(array_except("items", verdicts)),
        verdict=get(array_intersect("items", verdicts), 0),
    )
    return candidates.filter(
        isnotnull("verdict") & size("tokens").between(1, max_rule_tokens)
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each URL to the rules whose ``tokens`` are a subset of its ``held`` tokens."""
    candidates = lookup(
        urls.withColumn("index_token", explode("held")), rules, ["index_token"]
    )
    return candidates.filter("size(array_except(tokens, held)) = 0")


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    parent_tokens = explode(
        transform("tokens", lambda token: array_remove("tokens", token))
    )
    parent_rules = project(rules, "verdict", shorter="tokens", to_beat="confidence")
    pairs = lookup(
        rules.withColumn("shorter", parent_tokens),
        parent_rules,
        ["shorter", "verdict"],
        "left",
    )
    with_parent_confidence = aggregate_by(
        pairs, rules.columns, to_beat=F.max("to_beat")
    )
    return with_parent_confidence.filter("confidence > nvl(to_beat, 0)").drop("to_beat")


def _extract_url_part(group_idx: int) -> Column:
    return coalesce(regexp_extract("url", _URL_PARTS_PATTERN, group_idx), lit(""))


def _extract_host() -> Column:
    return translate(
        _extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )


def _tokenize_url() -> Column:
    """Return the distinct words in a URL's host, path and query, prefixed with their part name."""

    def tokenize_part(prefix: str, part: Column) -> Column:
        words = regexp_extract_all(lower(part), lit(_WORD_PATTERN), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    parts = {
        "host": _extract_url_part(1),
        "path": _extract_url_part(2),
        "query": _extract_url_part(3),
    }
    return array_distinct(
        concat(*(tokenize_part(prefix, part) for prefix, part in parts.items()))
    )
