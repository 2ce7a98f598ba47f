"""PII candidate span extraction, labeling functions and classifier features.

Candidate generation favours recall. Each labeling function is a heuristic that votes positive (1),
negative (-1), or abstains (0). Individual votes can be noisy; the label model weights them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from fieldlake.llm.pii_patterns import Span, extract_digits, is_ip, passes_luhn

FOR, AGAINST, ABSTAIN = 1, -1, 0


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# Gazetteers.
_GIVEN_NAMES = _word_set(
    "ahmed alice anna antonio barbara carlos carmen charles claire daniel david elizabeth emily "
    "emma fatima hans james jane javier jean jennifer john jose juan julia karen klaus laura linda "
    "maria marie mary michael mohammed olivia patricia paul peter pierre priya richard robert "
    "sarah sophie stefan susan thomas wei william"
)
_PLACE_AND_ORG_WORDS = _word_set(
    "airport avenue bank city college company county foundation general inc institute license ltd "
    "new north public republic river road school south states street the united university"
)
_STREET_WORDS = _word_set(
    "ave avenue blvd boulevard court drive lane place rd road st street way"
)
_EMAIL_TLDS = _word_set("com de edu es fr gov io net org uk")
_KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
_CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")

# Context keywords that indicate each PII type, and keywords that indicate a non-PII value.
_PII_CUES = {
    "email": _word_set("contact email mail reach write"),
    "ip": _word_set("address client host ip login server"),
    "card": _word_set("amex card credit debit mastercard visa"),
    "phone": _word_set("call cell fax mobile phone tel telephone"),
    "national_id": _word_set("insurance passport security social ssn taxpayer"),
    "secret": _word_set("apikey bearer key passwd password pwd secret token"),
    "name": _word_set(
        "dear dr frau herr madame monsieur mr mrs ms name named prof signed"
    ),
    "address": _word_set("address deliver live lives resides ship"),
}
_NON_PII_CUES = _word_set(
    "build chapter checksum commit digest figure hash invoice isbn order page part release "
    "revision section serial sha version"
)

# A pattern's capture group, if any, is the candidate. Quantifiers are bounded or cannot overlap.
_CANDIDATE_PATTERNS = (
    ("email", r"(?<![\w.%+-])[\w.%+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63}){1,6}"),
    (
        "email",
        r"(?<![\w.])[\w.]{1,64} ?[\[(]at[\])] ?\w++(?:(?: ?[\[(]dot[\])] ?|\.)\w++)+",
    ),
    ("ip", r"\d(?<![\w.]\d)\d{0,2}(?:\.\d{1,3}){3}(?!\.?\d)"),
    (
        "card",
        r"\d(?<![\w.-]\d)(?:\d{12,18}|\d{3}(?:[ -]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{5})(?!\w)",
    ),
    (
        "phone",
        r"(?<![\w.+-])(?:\+\d{1,3} ?)?(?:\(\d{2,4}\) ?|\d{3}[.-])\d{3,4}[ .-]\d{4}(?!-?\w)",
    ),
    ("national_id", r"\d(?<![\w-]\d)\d\d-\d\d-\d{4}(?!-?\w)"),
    (
        "secret",
        r"(?<![\w-])(?=[\w-]{0,99}\d)(?=[\w-]{0,99}[A-Za-z])[\w-]{20,}+(?![@.]\w)",
    ),
    ("secret", r"(?i:password|passwd|pwd|secret|token) ?[=:] ?[\"']?([^\s\"']{6,}+)"),
    ("name", r"\b(?:Mrs?|Ms|Dr|Prof)\.? ([A-Z][a-z]{1,20}(?: [A-Z][a-z]{1,20})?)\b"),
    ("name", r"\b(?=([A-Z][a-z]{1,20} [A-Z][a-z]{1,20})\b)"),
    ("address", r"\d(?<![\w.-]\d)\d{0,4}(?: [A-Z][a-z]{1,20}){2,4}\b"),
)
# Prefilters that a line must match before the full patterns for a PII type are run on it.
_PREFILTERS = {
    "email": r"@|[\[(]at[\])]",
    "secret": r"[0-9=:]",
    "name": r"[A-Z][a-z]+ [A-Z][a-z]|(?:Mrs?|Ms|Dr|Prof)\. [A-Z]",
}
_DIGIT = r"[0-9]"
PREFILTER_PATTERN = "|".join([_DIGIT, *_PREFILTERS.values()])
_COMPILED_PATTERNS = [
    (kind, re.compile(_PREFILTERS.get(kind, _DIGIT)), re.compile(pattern, re.ASCII))
    for kind, pattern in _CANDIDATE_PATTERNS
]

_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 3
_WORD = re.compile(r"[^\W\d_]+")
_SHAPE_RUNS = re.compile(r"(?P<A>[A-Z]+)|(?P<a>[a-z]+)|(?P<d>[0-9]+)")
_HEXADECIMAL = re.compile(r"[0-9a-f-]+")
_UNISSUED_ID = re.compile(r"000|666|9|...-00|.*-0000")


class Candidate(NamedTuple):
    span: Span
    value: str
    # Lowercased context words immediately preceding the span.
    before: tuple[str, ...]

    @property
    def kind(self) -> str:
        return self.span.kind

    @property
    def words(self) -> list[str]:
        return _WORD.findall(self.value.lower()) or [""]


def find_candidates(line: str) -> Iterator[Candidate]:
    """Yield the distinct candidate PII spans in a line."""
    spans = {
        Span(kind, *match.span(pattern.groups))
        for kind, prefilter, pattern in _COMPILED_PATTERNS
        if prefilter.search(line)
        for match in pattern.finditer(line)
    }
    for span in sorted(spans):
        context = _WORD.findall(
            line[max(0, span.start - _CONTEXT_CHARS) : span.start].lower()
        )
        yield Candidate(
            span, line[span.start : span.end], tuple(context[-_CONTEXT_WORDS:])
        )


def _to_vote(is_pii: object) -> int:
    return FOR if is_pii else AGAINST


def well_formed(c: Candidate) -> int:
    """Pattern labeler: vote on whether the value has a valid format for its PII type."""
    match c.kind:
        case "email" | "phone":
            return FOR
        case "ip":
            return _to_vote(is_ip(c.value))
        case "card":
            return _to_vote(passes_luhn(extract_digits(c.value)))
        case "national_id":
            return _to_vote(not _UNISSUED_ID.match(c.value))
    return ABSTAIN


def looks_random(c: Candidate) -> int:
    """Pattern labeler: vote on whether a secret looks random. Abstain on hex (may be a digest)."""
    if c.kind != "secret" or _HEXADECIMAL.fullmatch(c.value):
        return ABSTAIN
    return _to_vote(
        extract_digits(c.value) and c.value.count("-") + c.value.count("_") < 3
    )


def placeholder(c: Candidate) -> int:
    """Pattern labeler: vote against placeholders made of one repeated character or word."""
    parts = (
        c.words if c.kind == "name" else [char for char in c.value if char.isalnum()]
    )
    return AGAINST if len(parts) > 1 and len(set(parts)) == 1 else ABSTAIN


def known_prefix(c: Candidate) -> int:
    """Gazetteer labeler: check for a known access key prefix, card prefix or email TLD."""
    match c.kind:
        case "secret" if c.value.startswith(_KEY_PREFIXES):
            return FOR
        case "email" if c.words[-1] in _EMAIL_TLDS:
            return FOR
        case "card" if passes_luhn(extract_digits(c.value)):
            return _to_vote(c.value.startswith(_CARD_PREFIXES))
    return ABSTAIN


def known_words(c: Candidate) -> int:
    """Gazetteer labeler: check names for a leading given name and addresses for a street suffix."""
    if c.kind == "address":
        return _to_vote(_STREET_WORDS.intersection(c.words))
    if c.kind == "name" and c.words[0] in _GIVEN_NAMES:
        return FOR
    return AGAINST if c.kind == "name" and announced(c) == ABSTAIN else ABSTAIN


def place_or_firm(c: Candidate) -> int:
    """Gazetteer labeler: vote against names that contain a place or organisation keyword."""
    return (
        AGAINST
        if c.kind == "name" and _PLACE_AND_ORG_WORDS.intersection(c.words)
        else ABSTAIN
    )


def announced(c: Candidate) -> int:
    """Context labeler: vote for values preceded by a PII cue such as "call" or "password"."""
    context = c.before[-1:] if c.kind == "name" else c.before
    return FOR if _PII_CUES[c.kind].intersection(context) else ABSTAIN


def announced_as_other(c: Candidate) -> int:
    """Context labeler: vote against values preceded by a cue such as "version" or "invoice"."""
    return (
        AGAINST
        if c.kind != "name" and _NON_PII_CUES.intersection(c.before[-2:])
        else ABSTAIN
    )


LABELERS = (
    well_formed,
    looks_random,
    placeholder,
    known_prefix,
    known_words,
    place_or_firm,
    announced,
    announced_as_other,
)


def features(c: Candidate) -> list[str]:
    """Extract format and context features for the span classifier.

    Using raw context words lets it learn new cues and score candidates where all labelers abstain.
    """
    shape = _SHAPE_RUNS.sub(lambda match: match.lastgroup, c.value[:_CONTEXT_CHARS])
    feature_names = [
        "any",
        f"shape={''.join(sorted(set(shape))) if c.kind == 'secret' else shape}",
        f"size={len(c.value).bit_length()}",
        f"form={well_formed(c)},{placeholder(c)}",
        f"listed={c.words[0] in _GIVEN_NAMES},{c.words[-1] in _STREET_WORDS},{known_prefix(c)}",
        *(f"near={word}" for word in sorted(set(c.before))),
        *(f"after={word}" for word in c.before[-1:]),
        *(f"has={word}" for word in c.words if c.kind in ("name", "address")),
    ]
    return [f"{c.kind}:{name}" for name in feature_names]
