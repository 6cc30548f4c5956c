"""Finding and masking personal data, with built-in functions only.

A regular expression proposes spans, a validator such as a checksum confirms them, and words nearby
raise or lower their score. All patterns and array steps take close to linear time, even in a text
that consists of nothing but matches.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_prepend,
    array_size,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    forall,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from latentframe.llm.expressions import bind_once, prefix_scan, text_or_empty

CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.35
SPANS_SCHEMA = "array<struct<start int, rank int, end int, kind string, score double, is_base boolean>>"

# Words that announce each kind of data, in English, German, French and Spanish.
POSITIVE_CONTEXT_PATTERNS = {
    "email": "e-?mail|mail|contact|kontakt|courriel|correo",
    "ip": "ip|ipv4|ipv6|host|server|client|serveur|servidor",
    "card": "card|credit|debit|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|telefon|handy|téléphone|teléfono|móvil",
    "iban": "iban|account|bank|konto|compte|banque|cuenta|banco",
    "ssn": "ssn|social security",
}
# Words that announce numbers which are not personal.
NEGATIVE_CONTEXT_PATTERN = (
    "version|release|build|isbn|order|invoice|serial|tracking|part|sku"
)


@dataclass(frozen=True)
class Recognizer:
    """Proposes leftmost, non-overlapping matches of `pattern`, and drops those that are not valid.

    A valid match of a base recognizer is always reported. Any other needs a high enough score.
    Every match must hold a digit or an at sign.
    """

    kind: str
    pattern: str
    score: float
    is_valid: Callable[[Column], Column] = isnotnull
    is_base: bool = False


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a right Luhn check digit."""

    def term(digit: Column, place: Column) -> Column:
        value = digit.cast("int") * (1 + place % 2)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(digits), ""), term)
    return aggregate(terms, lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether an international bank account number without spaces has right check digits."""

    def append(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(account, lit(5)), left(account, lit(4)))
    return aggregate(split(rotated, ""), lit(0), append) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _make_card_validator(fewest_digits: int) -> Callable[[Column], Column]:
    def check(digits: Column) -> Column:
        return when(length(digits).between(fewest_digits, 19), passes_luhn(digits))

    return lambda match: bind_once(_extract_digits(match), check)


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(10, 15)


def _is_ipv4(match: Column) -> Column:
    return forall(split(match, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_ipv6(match: Column) -> Column:
    n_groups, n_gaps = (regexp_count(match, lit(each)) for each in ("[^:]+", ":(?=:)"))
    return when(n_gaps == 0, n_groups == 8).otherwise(
        (n_gaps == 1) & n_groups.between(3, 7)
    )


def _is_iban(match: Column) -> Column:
    return bind_once(
        replace(match, lit(" ")),
        lambda account: length(account).between(15, 34) & passes_mod_97(account),
    )


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|^....00|0000$")


def _with_word_boundaries(pattern: str) -> str:
    return rf"(?<![A-Za-z0-9])(?:{pattern})(?![A-Za-z0-9])"


# The look-behinds and possessive repeats of the base patterns change no match. They keep the
# search from starting over inside a long run, and from recursing once per repeat.
EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IPV4_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"

# Fixed layouts, which also match where other digits stand next to the number.
GROUPED_CARD_PATTERN = r"[2-6][0-9]{12,18}|[2-6][0-9]{3}(?:[ -][0-9]{4}){3}|3[0-9]{3}[ -][0-9]{6}[ -][0-9]{5}"
BRACKETED_PHONE_PATTERN = r"(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}"
NATIONAL_PHONE_PATTERN = (
    r"[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}|0[1-9](?:[ ./-]?[0-9]){8,10}"
)
IPV6_PATTERN = r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,}+"
IBAN_PATTERN = r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
SSN = r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}"

RECOGNIZERS = (
    Recognizer("email", EMAIL_PATTERN, 0.9, is_base=True),
    Recognizer("ip", IPV4_PATTERN, 0.6, _is_ipv4, is_base=True),
    Recognizer("ip", _with_word_boundaries(IPV6_PATTERN), 0.6, _is_ipv6),
    Recognizer("card", CARD_PATTERN, 0.8, _make_card_validator(14), is_base=True),
    Recognizer(
        "card",
        _with_word_boundaries(GROUPED_CARD_PATTERN),
        0.6,
        _make_card_validator(13),
    ),
    Recognizer("phone", PHONE_PATTERN, 0.7, _is_phone, is_base=True),
    Recognizer("phone", _with_word_boundaries(BRACKETED_PHONE_PATTERN), 0.6),
    Recognizer("phone", _with_word_boundaries(NATIONAL_PHONE_PATTERN), 0.3, _is_phone),
    Recognizer("iban", _with_word_boundaries(IBAN_PATTERN), 0.9, _is_iban),
    Recognizer("ssn", _with_word_boundaries(SSN), 0.3, _is_ssn),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    name: str = "personal_data",
) -> DataFrame:
    """Add the spans found in the whole `text` of every row, replacing a column of that name.

    A span has `kind`, `start`, `end` (in code points, end exclusive), `score` and `is_base`. Spans
    are ordered by start, then as their recognizers are listed. They may overlap, but one that is
    not a base span is dropped if it lies within a span before it. A null text has no spans.
    """
    return docs.withColumn(name, _detect_spans(text_or_empty(), recognizers, min_score))


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace the spans in `text` by their kind, as in `[EMAIL]`. Overlapping spans become one.

    Null texts, texts without spans and all other columns stay as they are.
    """

    def mask(spans: Column) -> Column:
        masked = bind_once(
            split("text", ""), lambda characters: _mask_spans(characters, spans)
        )
        return when(array_size(spans) > 0, masked).otherwise(col("text"))

    return docs.withColumn(
        "text", bind_once(_detect_spans(text_or_empty(), recognizers, min_score), mask)
    )


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    proposed = concat(
        *[
            _find_candidate_spans(text, each, rank)
            for rank, each in enumerate(recognizers)
        ]
    )
    proposed = when(text.rlike("[0-9@]"), proposed).otherwise(
        array().cast(SPANS_SCHEMA)
    )
    accepted = F.filter(
        proposed, lambda span: span["is_base"] | (span["score"] >= min_score)
    )
    return transform(
        bind_once(sort_array(accepted), _drop_contained_spans),
        lambda span: span.dropFields("rank"),
    )


def _find_candidate_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """The valid matches of one recognizer, placed by summing the matches and the gaps between."""

    def place(matches: Column, gaps: Column) -> Column:
        def span(end: Column, at: Column) -> Column:
            found = struct(
                (end - length(matches[at])).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                _score_match(recognizer, gaps[at], gaps[at + 1]).alias("score"),
                lit(recognizer.is_base).alias("is_base"),
            )
            return when(recognizer.is_valid(matches[at]), found)

        strides = transform(matches, lambda match, at: length(gaps[at]) + length(match))
        return array_compact(transform(prefix_scan(strides, lambda a, b: a + b), span))

    def place_if_any(matches: Column) -> Column:
        placed = bind_once(
            split(text, recognizer.pattern), lambda gaps: place(matches, gaps)
        )
        return when(array_size(matches) > 0, placed).otherwise(
            array().cast(SPANS_SCHEMA)
        )

    return bind_once(regexp_extract_all(text, lit(recognizer.pattern), 0), place_if_any)


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    reach = lit(CONTEXT_CHARACTERS)
    nearby = concat_ws(" ", right(before, reach), left(after, reach))

    def mentions(words: str) -> Column:
        return nearby.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast("int")

    support = mentions(POSITIVE_CONTEXT_PATTERNS.get(recognizer.kind, recognizer.kind))
    score = recognizer.score + CONTEXT_WEIGHT * (
        support - mentions(NEGATIVE_CONTEXT_PATTERN)
    )
    return greatest(least(score, lit(1.0)), lit(0.0))


def _running_max_end(spans: Column) -> Column:
    """For each span in order, and once more at the end, the furthest end of those before it."""
    return prefix_scan(array_prepend(spans["end"], 0), greatest)


def _drop_contained_spans(spans: Column) -> Column:
    def drop(covered: Column) -> Column:
        return F.filter(
            spans, lambda span, at: span["is_base"] | (span["end"] > covered[at])
        )

    return bind_once(_running_max_end(spans), drop)


def _mask_spans(characters: Column, spans: Column) -> Column:
    def between(start: Column, end: Column) -> Column:
        places = when(start < end, sequence(start, end - 1))
        return concat_ws("", transform(places, lambda place: characters[place]))

    def mask(covered: Column) -> Column:
        def piece(span: Column, at: Column) -> Column:
            label = concat(lit("["), upper(span["kind"]), lit("]"))
            is_new = span["start"] >= covered[at]
            return when(is_new, concat(between(covered[at], span["start"]), label))

        rest = between(element_at(covered, -1), array_size(characters))
        return concat_ws("", transform(spans, piece), rest)

    return bind_once(_running_max_end(spans), mask)
