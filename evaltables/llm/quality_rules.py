"""Keep or reject documents by a table of thresholds on simple counts of their text.

A row of the table compares two counts, such as symbols and words. All rows are compiled into one
projection of Spark expressions over the text, so a corpus is judged in a single scan without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import bound, text_of

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5  # words that must recur in a row to count as repeated

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is it that for with as on by was are this be at or "
    "der die das und ist von zu mit für auf nicht ein eine den des sich "
    "le la les de et un une est que pour dans pas sur du qui en "
    "el los las y del por con para se no una su al lo como"
).split()


class Rule(NamedTuple):
    """``part`` must be at least ``least`` and at most ``most`` hundredths of ``whole``."""

    name: str
    part: str
    whole: str
    least: int | None
    most: int | None


# Documents that fail one of these are never kept.
BASE_RULES = (
    Rule("too few words", "n_words", "one", 1000, None),
    Rule("repeated passages", "n_repeat_words", "n_words", None, 20),
)
RULES = (
    Rule("word length", "word_chars", "n_words", 200, 1500),
    Rule("symbols", "n_symbols", "n_words", None, 10),
    Rule("stop words", "n_stop_words", "n_words_past_40", 2, None),  # a short text may have none
    Rule("repeated lines", "n_dup_lines", "n_lines", None, 50),
)


def _repeated_words(words: Column) -> Column:
    """How many words lie in a run of ``WINDOW`` words that the text holds twice or more.

    Runs are compared by 64-bit hashes. Only texts in which one recurs are sorted by hash, which puts
    equal runs side by side; the words that these cover are then counted in text order.
    """
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(1), F.size(words) - WINDOW + 1))
    runs = F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def recurring(by_hash: Column) -> Column:
        same = lambda k, other: F.get(by_hash, k)["hash"] == F.get(by_hash, other)["hash"]
        found = F.filter(by_hash, lambda r, k: F.coalesce(same(k, k - 1), F.lit(False)) | F.coalesce(same(k, k + 1), F.lit(False)))
        return F.array_sort(F.transform(found, lambda r: r["start"]))

    def covered(starts: Column) -> Column:
        """Each run adds its words up to the start of the next one."""
        return F.aggregate(
            F.transform(starts, lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n,
        )

    def count(hashes: Column) -> Column:
        by_hash = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        repeated = bound(bound(by_hash, recurring), covered)
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), repeated).otherwise(0)

    return bound(runs, count)


def _counts(text: Column, stop_words) -> dict[str, Column]:
    """The counts that rules may refer to, by name."""
    has_word = lambda line: F.length(F.translate(line, SPACE, "")) > 0
    lines = F.filter(F.split(text, "\n"), has_word)
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    by_words = bound(words, lambda w: F.struct(
        F.size(w).alias("n_words"), F.greatest(F.size(w) - 40, F.lit(0)).alias("n_words_past_40"), _repeated_words(w).alias("n_repeat_words"),
        F.size(F.filter(w, lambda x: F.lower(x).isin(*stop_words))).alias("n_stop_words"),
    ))
    by_lines = bound(lines, lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")
    ))
    return {
        "by_words": by_words, "by_lines": by_lines,
        "word_chars": F.length(F.translate(text, SPACE, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "one": F.lit(1),
    }


def _broken(rule: Rule) -> Column:
    part, whole = 100 * F.col(rule.part).cast("bigint"), F.col(rule.whole).cast("bigint")
    low = part < rule.least * whole if rule.least is not None else F.lit(False)
    high = part > rule.most * whole if rule.most is not None else F.lit(False)
    return low | high


def judge(docs: DataFrame, rules=RULES, base_rules=BASE_RULES, stop_words=STOP_WORDS) -> DataFrame:
    """Per row of ``docs``, the counts of its text and whether it keeps all rules.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``kept`` and ``broken`` (names of the broken rules, in the order of the tables).
    Null and empty texts have no words and break the rule on their number. An empty table gives no rows;
    rows repeated in full are returned each. ``stop_words`` should suit the languages of the corpus.
    """
    counts = _counts(F.col("text"), list(stop_words))
    # The generator keeps the counts from being computed again for every rule that uses them.
    measured = docs.select(F.col("doc_id").cast("bigint"), text_of().alias("text")).select(
        "doc_id", F.explode(F.array(F.struct(*(c.alias(n) for n, c in counts.items())))).alias("c")
    ).select("doc_id", "c.by_words.*", "c.by_lines.*", "c.word_chars", "c.n_symbols", "c.one")
    failed = F.filter(
        F.array(*(F.when(_broken(r), F.lit(r.name)) for r in (*base_rules, *rules))), lambda name: name.isNotNull()
    )
    base_failed = F.lit(False)
    for rule in base_rules:
        base_failed = base_failed | _broken(rule)
    return measured.select(
        "doc_id", *(F.col(c).cast("bigint").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        base_failed.alias("base_failed"), (F.size(failed) == 0).alias("kept"), failed.alias("broken"),
    )
