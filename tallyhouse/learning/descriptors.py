"""Resolve raw bank descriptors to merchants across all budgets.

Banks add a prefix to the merchant name, truncate the name, and append a branch number and a
town: ``POS MARLOW HARDW #12 EASTWICK``. Users assign these descriptors to payees with free-form
names. Entity resolution uses each as evidence for the other:

1. Text that precedes the payee name for several merchants is a bank *prefix* (``lead_in``), and
   text that follows the branch number for several merchants is a *town* suffix.
2. Stripping the prefix, branch number and town from a descriptor gives its *stem*.
3. Each payee maps to the longest stem that is a prefix of its name, which links differently
   truncated stems and variants of the payee name. That stem identifies the *merchant*.
4. Each stem maps to the merchant that most budgets assign it to. If all have renamed the payee,
   it falls back to its unique longer completion, or else becomes a separate merchant.

No word list is hard-coded. All matching uses equi-joins on prefixes and suffixes, which avoids
pairwise comparison of descriptors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    initcap,
    isnotnull,
    left,
    lit,
    lower,
    min_by,
    negative,
    position,
    regexp_extract,
    regexp_replace,
    replace,
    right,
    struct,
    substring_index,
    trim,
    when,
    zeroifnull,
)

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.functions.parsing import null_if_empty
from tallyhouse.operators.frames import project, aggregate_by
from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import materialize, materialize_with_metrics

# Minimum number of distinct merchants needed to accept a bank prefix or town suffix.
MIN_MERCHANTS = 3

# Confidence assigned to a match based only on spelling.
NAME_MATCH_CONFIDENCE = 0.5

# Matches a branch number, such as "#12", "0417" or a truncated "#", and any trailing text.
_BRANCH_SUFFIX_PATTERN = r" (?:#(?: \d+)?|\d{3,})( .*)?$"


def resolve(transactions: DataFrame, payees: DataFrame) -> DataFrame:
    """Return one row per raw ``descriptor`` with its merchant and match confidence.

    ``merchant_key`` is shared by all descriptors of a merchant, and ``merchant`` is its most
    common payee name. ``matched_by`` is ``payees``, ``spelling`` or ``none``.
    """
    payee_counts = materialize(_count_descriptor_payees(transactions, payees))
    stemmed = materialize(lookup(payee_counts, _extract_stems(payee_counts), ["text"]))
    votes = materialize(_get_merchant_votes(stemmed))

    descriptors = aggregate_by(
        stemmed,
        ["descriptor", "stem"],
        transaction_count=F.sum("transactions"),
        budget_count=count_distinct("budget_id"),
    )
    merchant_names = _select_by_plurality(votes, "merchant_key", "payee_name").drop(
        "confidence"
    )
    payee_matches = _select_by_plurality(votes, "stem", "merchant_key")
    matches = payee_matches.join(_find_unique_completions(stemmed), "stem", "full")
    resolved = lookup(descriptors, matches, ["stem"], "left").withColumns(
        {
            "matched_by": when(isnotnull("merchant_key"), "payees")
            .when(isnotnull("completion"), "spelling")
            .otherwise("none"),
            "confidence": coalesce(
                "confidence",
                when(isnotnull("completion"), NAME_MATCH_CONFIDENCE),
                lit(0.0),
            ),
            "merchant_key": coalesce("merchant_key", "completion", "stem"),
        }
    )
    return project(
        lookup(resolved, merchant_names, ["merchant_key"], "left"),
        "descriptor",
        "merchant_key",
        merchant=coalesce("payee_name", initcap("merchant_key")),
        matched_by="matched_by",
        confidence="confidence",
        transaction_count="transaction_count",
        budget_count="budget_count",
    )


def _normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the text and reduce it to words and ``#`` signs separated by single spaces."""
    spaced = replace(lower(text), lit("#"), lit(" # "))
    return trim(regexp_replace(spaced, r"[^\p{L}\p{M}\p{N}#]+", " "))


def _count_descriptor_payees(transactions: DataFrame, payees: DataFrame) -> DataFrame:
    """Count transactions per budget, payee and descriptor."""
    payee_keys = ["budget_id", "payee_id"]
    imported = project(
        transactions, *payee_keys, descriptor="import_payee_name_original"
    )
    counts = aggregate_by(
        imported.dropna(subset="descriptor"),
        [*payee_keys, "descriptor"],
        transactions=count("*"),
    )
    return project(
        lookup(counts, payees, payee_keys, "left"),
        "budget_id",
        "descriptor",
        "transactions",
        payee_name=trim("payee_name"),
        text=coalesce(null_if_empty(_normalize_text("descriptor")), "descriptor"),
        name=null_if_empty(_normalize_text("payee_name")),
    )


def _learn_affixes(payee_counts: DataFrame) -> DataFrame:
    """Return learned prefixes and towns as ``side`` and ``words``, keeping the separating space."""
    space = lit(" ")
    first_word = substring_index("name", " ", 1)
    name_position = position(concat(space, first_word), concat(space, "text"))
    affixes = project(
        payee_counts,
        first_word=first_word,
        lead_in=left("text", name_position - 1),
        town=regexp_extract("text", _BRANCH_SUFFIX_PATTERN, 1),
    ).unpivot("first_word", ["lead_in", "town"], "side", "words")
    counts = aggregate_by(
        affixes.filter("words <> ''"),
        ["side", "words"],
        merchants=count_distinct("first_word"),
    )
    return counts.filter(col("merchants") >= MIN_MERCHANTS)


def _materialize_with_lengths(
    df: DataFrame, column: str
) -> tuple[DataFrame, list[int]]:
    """Materialize ``df`` and list the distinct lengths in ``column``; only those can match."""
    df, metrics = materialize_with_metrics(df, lengths=collect_set(F.length(column)))
    return df, sorted(metrics["lengths"])


def _explode_lengths(texts: DataFrame, column: str, lengths: list[int]) -> DataFrame:
    """Explode each text by 0 and each of ``lengths`` up to its own length, as ``letters``."""
    valid_lengths = F.filter(
        lit([0, *lengths]), lambda length: length <= F.length(column)
    )
    return project(texts, column, letters=explode(valid_lengths))


def _explode_prefixes(texts: DataFrame, column: str, lengths: list[int]) -> DataFrame:
    """Explode each text into its non-empty prefixes of the given lengths, as ``stem``."""
    prefix_lengths = _explode_lengths(texts, column, lengths).filter("letters > 0")
    return project(prefix_lengths, column, stem=left(column, "letters"))


def _extract_stems(payee_counts: DataFrame) -> DataFrame:
    """Map each distinct ``text`` to its ``stem``, stripping the longest known prefix and town."""
    affixes, lengths = _materialize_with_lengths(_learn_affixes(payee_counts), "words")
    candidates = project(
        _explode_lengths(payee_counts.select("text").distinct(), "text", lengths),
        "text",
        lead_in=left("text", "letters"),
        town=right("text", "letters"),
    ).unpivot("text", ["lead_in", "town"], "side", "words")

    def max_affix_length(side: str) -> Column:
        is_known = (col("side") == side) & isnotnull("merchants")
        return zeroifnull(F.max(when(is_known, F.length("words"))))

    affix_lengths = aggregate_by(
        lookup(candidates, affixes, ["side", "words"], "left"),
        ["text"],
        front=max_affix_length("lead_in"),
        back=max_affix_length("town"),
    )
    middle = expr("substr(text, front + 1, length(text) - front - back)")
    # Keep the suffix if stripping it leaves an empty stem, as for a merchant named like a town.
    stripped = coalesce(null_if_empty(middle), expr("substr(text, front + 1)"))
    return project(
        affix_lengths, "text", stem=regexp_replace(stripped, _BRANCH_SUFFIX_PATTERN, "")
    )


def _get_merchant_votes(stemmed: DataFrame) -> DataFrame:
    """Return the rows whose payee name matches their stem, with the payee's ``merchant_key``.

    If a stem extends the payee name, such as with an unrecognized town, the name is used instead.
    """
    stem, name = col("stem"), col("name")
    extends_name = stem.startswith(concat(name, lit(" ")))
    matched = stemmed.filter(name.startswith(stem) | extends_name)
    known_stems, lengths = _materialize_with_lengths(
        project(matched, stem=when(extends_name, name).otherwise(stem)).distinct(),
        "stem",
    )
    prefixes = _explode_prefixes(matched.select("name").distinct(), "name", lengths)
    merchants = aggregate_by(
        lookup(prefixes, known_stems, ["stem"]), ["name"], merchant_key=F.max("stem")
    )
    votes = lookup(matched, merchants, ["name"])
    return votes.select("stem", "merchant_key", "payee_name", "budget_id").distinct()


def _select_by_plurality(votes: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the value with the most votes per key, with its vote share as ``confidence``."""
    vote_counts = aggregate_by(votes, [key_col, value_col], backers=count("*"))
    return aggregate_by(
        vote_counts,
        [key_col],
        **{value_col: min_by(value_col, struct(negative("backers"), value_col))},
        confidence=F.max("backers") / F.sum("backers"),
    )


def _find_unique_completions(stemmed: DataFrame) -> DataFrame:
    """Map each ``stem`` that is a proper prefix of exactly one full stem to that ``completion``.

    A full stem is one that is not itself a prefix of another stem.
    """
    stems, lengths = _materialize_with_lengths(
        project(stemmed, completion="stem").distinct(), "completion"
    )
    prefixes = _explode_prefixes(stems, "completion", lengths).filter(
        "stem <> completion"
    )
    truncated_stems = project(prefixes, completion="stem").distinct()
    completions = aggregate_by(
        lookup(prefixes, truncated_stems, ["completion"], "left_anti"),
        ["stem"],
        completion=F.min("completion"),
        candidates=count("*"),
    )
    return completions.filter("candidates = 1").drop("candidates")
