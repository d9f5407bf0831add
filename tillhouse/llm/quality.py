"""Document quality rules, with results stored in a ledger of metrics and failure bits.

Metrics are computed once per text, and each failed rule sets one bit. A policy is a named bitmask,
so changing it or running rule ablations only reads the small ledger, not the corpus.
"""

import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bitwise_not,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.columns import (
    WORD_PATTERN,
    let,
    text_or_empty,
    pack_row,
    tokenize_words,
)

WINDOW_WORDS = 5

# The low 31 bits of a long, enough to hold any array index.
_POSITION_MASK = 2**31 - 1

# Common English insults, in lowercase.
INSULTS = """
    asshole bastard bitch clown cretin disgusting dumbass idiot idiots imbecile jerk loser losers
    moron morons pathetic scum scumbag stupid trash worthless
""".split()

# Failure predicates over a document's metrics. A rule's position determines its bit in stored
# ledgers, so append new rules at the end and use a new name when changing a threshold.
RULES: Mapping[str, Callable[[Column], Column]] = {
    "too_few_words": lambda m: m.n_words < 10,
    "repeated_windows": lambda m: 100 * m.n_repeat_words > 20 * m.n_words,
    "many_symbols": lambda m: 100 * m.n_symbols > 10 * m.n_words,
    "repeated_lines": lambda m: (m.n_dup_lines > 1)
    & (100 * m.n_dup_lines > 30 * m.n_lines),
    "odd_word_length": lambda m: ~m.word_chars.between(3 * m.n_words, 12 * m.n_words),
    "few_letters": lambda m: 100 * m.n_letter_words < 60 * m.n_words,
    "shouting": lambda m: 100 * m.n_capitals > 50 * m.word_chars,
    "abusive": lambda m: (m.n_insults > 1) & (200 * m.n_insults > m.n_words),
}
RULE_BITS = {name: 1 << i for i, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules used to reject documents."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        return sum(RULE_BITS[name] for name in set(self.rules))

    def failures(self) -> Column:
        """Return a ledger row's `failure_bits`, masked to this policy's rules."""
        return col("failure_bits").bitwiseAND(self.mask)


BASE_POLICY = Policy("v1", ("too_few_words", "repeated_windows"))
WELL_FORMED_POLICY = Policy(
    "v2",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "shouting",
    ),
)
CURRENT_POLICY = Policy("v3", (*WELL_FORMED_POLICY.rules, "abusive"))


def build_ledger(docs: DataFrame, insults: Collection[str] = INSULTS) -> DataFrame:
    """Return each row's `doc_id`, quality metrics for its full text, and `failure_bits`.

    A null or blank text has all-zero metrics and fails `too_few_words`. Rows are evaluated
    independently, so null ids and duplicate rows are preserved. The default `insults` are English;
    to detect abuse in other languages, pass their words as well.
    """
    return docs.select("doc_id", _ledger_entry(insults))


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the `kept` flag, `failed_rules` names and `policy` version to the ledger."""
    failed_rules = [
        when(policy.failures().bitwiseAND(RULE_BITS[rule]) != 0, rule) for rule in RULES
    ]
    return ledger.withColumns(
        {
            "kept": policy.failures() == 0,
            "failed_rules": concat_ws(",", *failed_rules),
            "policy": lit(policy.version),
        }
    )


def filter_by_policy(
    docs: DataFrame, policy: Policy = CURRENT_POLICY, insults: Collection[str] = INSULTS
) -> DataFrame:
    """Return the rows that pass the policy, unchanged and without a shuffle."""
    with_metrics = docs.select(pack_row(), _ledger_entry(insults))
    return with_metrics.filter(policy.failures() == 0).select("row.*")


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Summarize the impact of each `rule`: one row per rule, or none for an empty ledger.

    `docs_failing` counts the documents that fail the rule. `docs_decided` counts those that fail
    no other rule in the policy, and `words_decided` their words. These would be recovered by
    removing the rule if it is `in_policy`, or dropped by adding it if it is not.
    """
    counts_by_bits = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = [
        struct(lit(name).alias("rule"), lit(RULE_BITS[name]).alias("bit"))
        for name in RULES
    ]
    bit = col("bit")
    fails_rule = col("failure_bits").bitwiseAND(bit) != 0
    is_only_failure = fails_rule & (policy.failures().bitwiseAND(bitwise_not(bit)) == 0)
    return (
        counts_by_bits.select("*", inline(array(*rules)))
        .groupBy("rule", (bit.bitwiseAND(policy.mask) != 0).alias("in_policy"))
        .agg(
            F.sum(when(fails_rule, col("docs")).otherwise(0)).alias("docs_failing"),
            F.sum(when(is_only_failure, col("docs")).otherwise(0)).alias(
                "docs_decided"
            ),
            F.sum(when(is_only_failure, col("words")).otherwise(0)).alias(
                "words_decided"
            ),
        )
    )


def _ledger_entry(insults: Collection[str]) -> Column:
    def add_failure_bits(metrics: Column) -> Column:
        bits = (
            when(fails(metrics), RULE_BITS[name]).otherwise(0)
            for name, fails in RULES.items()
        )
        return metrics.withField(
            "failure_bits", reduce(Column.bitwiseOR, bits).cast("long")
        )

    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = struct(tokenize_words(text).alias("words"), lines.alias("lines"))
    metrics = let(
        tokenized, lambda doc: _compute_metrics(text, doc.words, doc.lines, insults)
    )
    # The generator blocks predicate pushdown, so downstream filters do not recompute the metrics.
    return inline(transform(array(metrics), add_failure_bits))


def _compute_metrics(
    text: Column, words: Column, lines: Column, insults: Collection[str]
) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(r"[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeats(words),
        "n_lines": size(lines),
        "n_letter_words": size(words) - _count_letterless_words(words),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_insults": regexp_count(text, lit(_build_word_pattern(insults))),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _build_word_pattern(terms: Collection[str]) -> str:
    """Build a case-insensitive regex that matches any of `terms` as a whole word."""
    words = sorted(set(terms) - {""})
    if not words:
        return "(?!)"
    flags = "i" if all(map(str.isascii, words)) else "iu"
    # A lookahead on the first letter skips the full alternation at most positions.
    initials = re.escape("".join(sorted({word[0] for word in words})))
    alternation = "|".join(
        f"{re.escape(initial)}(?:{'|'.join(re.escape(word[1:]) for word in group)})"
        for initial, group in groupby(words, lambda word: word[0])
    )
    return rf"(?{flags})(?=[{initials}])(?<!\p{{L}})(?:{alternation})(?!\p{{L}})"


def _count_letterless_words(words: Column) -> Column:
    joined_words = concat_ws(" ", lit(""), words)
    return regexp_count(joined_words, lit(r" [^ \p{L}]++(?![^ ])"))


def _count_words_in_repeats(words: Column) -> Column:
    """Count the words in repeated windows. Hashes only select candidates for exact comparison."""

    def build_window(start: Column) -> Column:
        window = array_join(F.slice(words, start + 1, WINDOW_WORDS), " ")
        return struct(window.alias("window"), start.alias("start"))

    def count_from_hashes(hashes: Column) -> Column:
        repeats = _filter_duplicate_entries(
            transform(_candidate_starts(hashes), build_window),
            lambda entry: entry.window,
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            let(sort_array(repeats.start), _count_covered_words)
        )

    return let(
        let(transform(words, lambda word: xxhash64(word)), _window_hashes),
        count_from_hashes,
    )


def _window_hashes(word_hashes: Column) -> Column:
    """Hash each sliding window of `WINDOW_WORDS` words by combining its word hashes."""
    n_windows = greatest(size(word_hashes) - WINDOW_WORDS + 1, lit(0))
    combined, *rest = (
        F.slice(word_hashes, offset + 1, n_windows) for offset in range(WINDOW_WORDS)
    )
    for hashes in rest:
        combined = zip_with(
            combined, hashes, lambda acc, x: shiftleft(acc, 1).bitwiseXOR(x)
        )
    return combined


def _candidate_starts(hashes: Column) -> Column:
    """Return the indices of possibly duplicate hashes.

    Each index is packed into the low bits of its hash so that it is preserved through the sort.
    """
    keys = transform(
        hashes, lambda value, i: value.bitwiseAND(~_POSITION_MASK).bitwiseOR(i)
    )
    candidates = _filter_duplicate_entries(
        keys, lambda key: key.bitwiseAND(~_POSITION_MASK)
    )
    return transform(candidates, lambda key: key.bitwiseAND(_POSITION_MASK).cast("int"))


def _filter_duplicate_entries(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return all entries with a duplicate key. `key_fn` must return an entry's leading sort key."""

    def keep_duplicates(ordered: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return key_fn(entry).isin(
                key_fn(get(ordered, i - 1)), key_fn(get(ordered, i + 1))
            )

        return F.filter(ordered, is_duplicate)

    return let(sort_array(entries), keep_duplicates)


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS))
    )
    return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)
