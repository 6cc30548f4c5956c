"""Quality rules whose cutoffs carry a statistical guarantee, with built-in functions only.

The rules tighten together along a fixed ladder of levels. For each stratum and level, documents
that people labelled as good test the hypothesis that the level rejects too many good documents,
with an exact binomial tail. A stratum climbs the ladder until a test fails (fixed-sequence
testing), and the error probability is divided among the strata (Bonferroni). This is the Learn
then Test procedure of Angelopoulos et al. (2021). The ladder never sees the labels.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_size,
    col,
    concat_ws,
    count_if,
    exp,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from latentframe.llm.expressions import (
    WORD_PATTERN,
    bind_once,
    text_or_empty,
    split_words,
)
from latentframe.llm.tables import checkpoint_and_release_shuffles
from latentframe.operators.joins import lookup_join

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


@dataclass(frozen=True)
class QualityRule:
    """Rejects a text if `count` over `total`, two of its signals, is above a cutoff.

    The cutoff falls geometrically from `lenient` at level 0 to `strict` at the highest level.
    """

    name: str
    count: str
    total: str
    lenient: float
    strict: float


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 3.0, 0.1),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.9, 0.4),
    QualityRule("stuttering", "n_stutters", "n_words", 0.8, 0.2),
    QualityRule("capitals", "n_capitals", "word_chars", 0.9, 0.25),
    QualityRule("non_letters", "n_non_letters", "word_chars", 0.8, 0.3),
    QualityRule("long_words", "word_chars", "n_words", 40.0, 12.0),
    QualityRule("short_words", "n_words", "word_chars", 0.9, 0.4),
)


@dataclass(frozen=True)
class RiskControl:
    """With probability `confidence`, no stratum's rules reject over `risk` of its good documents.

    The guarantee concerns documents that pass the base checks, and needs the labelled ones to be
    a random sample of their stratum.
    """

    risk: float = 0.05
    confidence: float = 0.95
    rules: Sequence[QualityRule] = RULES
    top_level: int = 20

    def __post_init__(self):
        if not (
            0 < self.risk < 1 and 0.5 <= self.confidence < 1 and self.top_level > 0
        ):
            raise ValueError(
                "risk lies in (0, 1), confidence in [0.5, 1) and top_level above 0"
            )

    def cutoff(self, rule: QualityRule, level: Column) -> Column:
        """The cutoff of a rule at a level. Below level 0 there is none."""
        cutoff = rule.lenient * F.pow(
            rule.strict / rule.lenient, level / self.top_level
        )
        return when(level >= 0, cutoff)

    def broken_rules(self, signals: Column, level: Column) -> Column:
        """The names of the rules that reject a text at a level."""

        def if_broken(rule: QualityRule) -> Column:
            value = try_divide(signals[rule.count], signals[rule.total])
            return when(value > self.cutoff(rule, level), rule.name)

        return array_compact(array(*map(if_broken, self.rules)))


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add or replace `signals`, a struct of counts over the whole `text`. A null text is empty.

    `n_dup_lines` counts lines with a word that equal an earlier line, `n_repeat_words` the words
    in 8-word windows that occur twice or more, and `n_stutters` words equal to the one before.
    """
    text = text_or_empty()

    def count(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        unusual = parts["unusual"]

        def n_characters(pattern: str) -> Column:
            return length(unusual) - length(regexp_replace(unusual, f"{pattern}+", ""))

        counts = {
            "n_words": array_size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": n_characters("[#*$%&|<>]"),
            "n_dup_lines": array_size(lines) - array_size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": array_size(lines),
            "n_stutters": array_size(
                F.filter(words, lambda w, at: w == get(words, at - 1))
            ),
            "n_capitals": n_characters(r"\p{Lu}"),
            "n_non_letters": n_characters(r"[^\p{L}\p{M}]"),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    parts = struct(
        split_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "").alias("unusual"),
    )
    return docs.withColumn("signals", bind_once(parts, count))


def fails_base_checks(signals: Column) -> Column:
    """Whether a text is too short or too repetitive to keep under any calibration."""
    is_repetitive = (
        100 * signals["n_repeat_words"] > MAX_REPEATED_PERCENT * signals["n_words"]
    )
    return (signals["n_words"] < MIN_WORDS) | is_repetitive


def calibrate(
    good: DataFrame, stratum: str, control: RiskControl = RiskControl()
) -> DataFrame:
    """The strictest certified `level` of each `stratum`, from measured documents labelled good.

    Also returns `n_good`, how many of them that level rejects, its `p_value` and its `cutoffs`.
    Null is a stratum of its own. One whose labels certify no level has no row.
    """
    signals, level = col("signals"), col("level")
    ladder = explode(sequence(lit(0), lit(control.top_level))).alias("level")
    trials = good.filter(~fails_base_checks(signals))
    trials = trials.select(col(stratum).alias("stratum"), signals, ladder)
    n_rejected = count_if(array_size(control.broken_rules(signals, level)) > 0)
    tests = trials.groupBy("stratum", "level")
    tests = checkpoint_and_release_shuffles(
        tests.agg(F.count("*").alias("n_good"), n_rejected.alias("n_rejected"))
    )

    n_strata = max(tests.filter(level == 0).count(), 1)
    is_promising = col("n_rejected") < col("n_good") * control.risk
    tail = binomial_tail(col("n_rejected"), col("n_good"), control.risk)
    tests = tests.withColumn("p_value", when(is_promising, tail).otherwise(1.0))
    worst_so_far = F.max("p_value").over(Window.partitionBy("stratum").orderBy("level"))
    passed = tests.withColumn("worst", worst_so_far)
    passed = passed.filter(col("worst") <= (1 - control.confidence) / n_strata)
    strictest = F.max(struct("level", "n_good", "n_rejected", "p_value")).alias("best")
    cutoffs = struct(
        *[control.cutoff(rule, level).alias(rule.name) for rule in control.rules]
    )
    chosen = passed.groupBy("stratum").agg(strictest).select("stratum", "best.*")
    return checkpoint_and_release_shuffles(chosen.withColumn("cutoffs", cutoffs))


def apply_quality_rules(
    measured: DataFrame,
    levels: DataFrame,
    stratum: str,
    control: RiskControl = RiskControl(),
) -> DataFrame:
    """Add or replace `base_failed`, `broken_rules` and `kept`, by the levels from `calibrate`.

    In a stratum without a certified level only the base checks apply. Every row is judged by
    itself, so repeated rows get equal verdicts and an empty table stays empty.
    """
    key = to_json(array(col("stratum").cast("string"))).alias("key")
    rows = measured.select(struct("*").alias("row"), col(stratum).alias("stratum"))
    rows = lookup_join(rows.select("row", key), levels.select(key, "level"), ["key"])
    signals = col("row.signals")
    base_failed = fails_base_checks(signals)
    broken = control.broken_rules(signals, col("level"))
    row = (
        col("row")
        .withField("base_failed", base_failed)
        .withField("broken_rules", broken)
    )
    row = row.withField("kept", ~base_failed & (array_size(broken) == 0))
    return rows.select(row.alias("row")).select("row.*")


def binomial_tail(successes: Column, trials: Column, chance: float) -> Column:
    """The exact probability of at most `successes`, summed in logarithms so that none vanishes."""
    log_odds = log(lit(chance / (1 - chance)))

    def state(term: Column, total: Column) -> Column:
        return struct(term.alias("term"), total.alias("total"))

    def add_next(so_far: Column, k: Column) -> Column:
        term = so_far["term"] + log((trials - k + 1) / k) + log_odds
        total = so_far["total"]
        return state(term, greatest(total, term) + log1p(exp(-F.abs(total - term))))

    first = trials * log1p(lit(-chance))
    later = when(successes > 0, sequence(lit(1), successes)).otherwise(array())
    return exp(aggregate(later, state(first, first), add_next)["total"])


def _count_repeated_words(words: Column) -> Column:
    """Hashes find the windows that may repeat, and only those are compared word by word."""

    def window(at: Column) -> Column:
        return concat_ws(" ", *[get(words, at + step) for step in range(REPEAT_WINDOW)])

    def count(hashes: Column) -> Column:
        suspects = _find_duplicate_positions(
            sequence(lit(0), n_windows - 1), lambda at: hashes[at]
        )
        has_twins = array_size(array_distinct(hashes)) < n_windows
        return when(
            has_twins,
            bind_once(
                _find_duplicate_positions(suspects, window), _count_covered_words
            ),
        ).otherwise(0)

    n_windows = array_size(words) - REPEAT_WINDOW + 1
    hashes = F.slice(_window_hashes(words, REPEAT_WINDOW), 1, n_windows)
    return when(n_windows > 1, bind_once(hashes, count)).otherwise(0)


def _window_hashes(words: Column, width: int) -> Column:
    """A hash of the window at every word, made from those of two windows of half the width."""
    if width == 1:
        return words

    def join(halves: Column) -> Column:
        later = F.slice(halves, width // 2 + 1, array_size(halves))
        return zip_with(halves, later, lambda first, second: xxhash64(first, second))

    return bind_once(_window_hashes(words, width - width // 2), join)


def _find_duplicate_positions(
    places: Column, key: Callable[[Column], Column]
) -> Column:
    """The places whose key another place also has, in ascending order."""

    def select(ordered: Column) -> Column:
        def has_twin(own: Column, at: Column) -> Column:
            return own["key"].isin(
                get(ordered, at - 1)["key"], get(ordered, at + 1)["key"]
            )

        return sort_array(F.filter(ordered, has_twin)["place"])

    keyed = transform(
        places, lambda at: struct(key(at).alias("key"), at.alias("place"))
    )
    return bind_once(sort_array(keyed), select)


def _count_covered_words(starts: Column) -> Column:
    """Each window covers the words up to the next one's start, and at most its own length."""
    own = transform(
        starts, lambda start, at: least(get(starts, at + 1) - start, lit(REPEAT_WINDOW))
    )
    return aggregate(own, lit(0), lambda total, n_words: total + n_words)
