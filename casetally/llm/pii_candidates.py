"""Regex rules that match PII or generate candidates, and the features used to score candidates.

Quantifiers are possessive or bounded and match starts are anchored, so every pattern runs in linear
time and constant stack space regardless of text length.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from casetally.llm.spans import find_matches
from casetally.operators.columns import let

KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn checksum of a digit string modulo 10, where 0 means valid."""

    def luhn_term(digit: Column, i: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + i % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10


def extract_digits(value: Column) -> Column:
    """Remove all characters except the digits 0-9."""
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.rlike(rf"^{_OCTET}$"))


def _is_card_number(value: Column) -> Column:
    return let(
        extract_digits(value),
        lambda d: F.length(d).between(16, 19) & (luhn_remainder(d) == 0),
    )


class SpanRule(NamedTuple):
    """A regex for one PII kind, run only on texts that pass the cheap ``trigger`` prefilter."""

    kind: str
    trigger: str
    pattern: str
    check: Callable[[Column], Column] = lambda value: F.lit(True)


_TRIGGERS = {
    "digit": lambda text: text.rlike("[0-9]"),
    "at_sign": lambda text: text.contains("@"),
    "colon": lambda text: text.contains(":"),
    "domain": lambda text: text.rlike(r"\.[A-Za-z]") | text.rlike("(?i)dot[ )}\\]]"),
}

# Matches that pass their check are always treated as PII, regardless of the model.
BASE_RULES = (
    SpanRule(
        "email",
        "at_sign",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
    ),
    SpanRule(
        "ip", "digit", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    SpanRule("card", "digit", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    SpanRule(
        "phone",
        "digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(extract_digits(value)).between(8, 15),
    ),
)

# These rules favour recall and may overlap; the model filters out false positives.
CANDIDATE_RULES = (
    SpanRule(
        "email",
        "domain",
        rf"(?i)(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++(?: ?[\[({{]at[\])}}] ?| at | @ ){_DOMAIN_LABEL}"
        rf"(?:(?: ?[\[({{]dot[\])}}] ?| dot |\.){_DOMAIN_LABEL})++",
    ),
    SpanRule(
        "ip", "colon", r"(?<![\w:])\p{XDigit}{0,4}(?::\p{XDigit}{0,4}){2,7}+(?![\w:])"
    ),
    SpanRule("ip", "digit", r"(?<!\d)\d{1,3}(?:(?:\[\.\]|\.)\d{1,3}){3}(?!\d)"),
    SpanRule("card", "digit", r"(?<!\d)\d{13,19}+(?!\d)"),
    SpanRule("card", "digit", r"(?<!\d)\d{4}([ .-])\d{4,6}\1\d{4,5}(?:\1\d{4})?(?!\d)"),
    SpanRule(
        "phone",
        "digit",
        r"(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3,4}[ .-]\d{4}(?!\d)",
    ),
    SpanRule(
        "phone", "digit", r"(?<!\d)(?:\d{9,12}+|\d{2,5}+(?:[ ./-]\d{2,8}+){1,4}+)(?!\d)"
    ),
)

# Context keywords that precede each PII kind, and those that precede non-PII numbers.
_CUES = {
    "email": "mail|contact|write|reach|correo|courriel",
    "ip": r"\bip|host|server|client|address|login",
    "card": "card|visa|amex|payment|charged|karte|carte|tarjeta",
    "phone": r"phone|\bt[eé]l|call|mobile|cell|fax|dial|contact|reach|móvil",
}
_NEGATIVE_CUES = (
    r"order|invoice|isbn|serial|version|build|ticket|tracking|total|sku|\bid\b|\bref\b"
)
_DATE = r"^(?:(?:19|20)\d\d[ ./-](?:\d\d[ ./-]|19|20)\d\d|\d\d[ ./-]\d\d[ ./-](?:19|20)?\d\d$)"


def find_base_spans(text: Column) -> Column:
    """Return the spans matched by the base rules."""
    return _extract_spans(text, BASE_RULES, lambda match: [])


def find_candidate_spans(text: Column) -> Column:
    """Return the spans matched by the candidate rules, each with a ``features`` array."""

    def with_features(span: Column) -> Column:
        features = let(
            extract_digits(span.match.value), lambda digits: _features(span, digits)
        )
        return span.dropFields("match").withField("features", features)

    candidates = _extract_spans(
        text, CANDIDATE_RULES, lambda match: [match.alias("match")]
    )
    return F.transform(candidates, with_features)


def _extract_spans(
    text: Column,
    rules: tuple[SpanRule, ...],
    extra_fields: Callable[[Column], list[Column]],
) -> Column:
    def apply_rule(rule: SpanRule, trigger_flags: Column) -> Column:
        def to_span(match: Column) -> Column:
            bounds = (match[name].alias(name) for name in ("start", "end"))
            return F.struct(
                F.lit(rule.kind).alias("kind"), *bounds, *extra_fields(match)
            )

        matches = F.filter(
            find_matches(text, rule.pattern), lambda m: rule.check(m.value)
        )
        return F.when(
            trigger_flags[rule.trigger], F.transform(matches, to_span)
        ).otherwise(F.array())

    trigger_names = sorted({rule.trigger for rule in rules})
    triggers = F.struct(*(_TRIGGERS[name](text).alias(name) for name in trigger_names))
    return let(
        triggers, lambda flags: F.concat(*(apply_rule(rule, flags) for rule in rules))
    )


def _features(span: Column, digits: Column) -> Column:
    value = span.match.value
    before = span.match.before
    after = span.match.after
    has_kind_cue = F.lit(False)
    for kind, cue in _CUES.items():
        has_kind_cue |= (span.kind == kind) & before.rlike(f"(?i){cue}")
    format_features = [
        *(span.kind == kind for kind in KINDS),
        F.length(value),
        F.length(digits),
        F.ascii(digits),
        F.length(digits).between(13, 19) & (luhn_remainder(digits) == 0),
        _is_ip_address(F.translate(value, "[]", "")),
        *(
            F.regexp_count(value, F.lit(pattern))
            for pattern in (r"\w+", r"\.", "-", " ", ":", "[(\\[{]")
        ),
        *(
            value.rlike(pattern)
            for pattern in (_DATE, r"^\+", r"\w::\w", "(?i)dot", r"\d{3}\D\d{4}$")
        ),
        value.rlike(r"(?i)\b(?:com|org|net|edu|gov|io|de|fr|es|uk)$"),
    ]
    context_features = [
        has_kind_cue,
        before.rlike(f"(?i){_NEGATIVE_CUES}"),
        before.rlike(r"(?:[\w#$€£]|\w[./-])\z"),
        after.rlike(r"^(?:\w|[.,/:-]\d)"),
        after.rlike(r"(?i)^ ?(?:[%€]|(?:usd|eur|kg|km|ms|bytes|people|units)\b)"),
    ]
    return F.array(
        *(feature.cast("int") for feature in format_features + context_features)
    )
