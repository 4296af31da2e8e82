"""Detection of personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass over each text finds anchors: at signs, digits, URL schemes and keywords that precede
an identifier. The corresponding rule then expands each anchor to the boundaries of the value and validates the
match. Text without anchors is never rescanned, and rule patterns are matched at a fixed offset, not searched for.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from chronomart.llm.texts import map_texts, named

Span = tuple[str, int, int]

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_STREET_SUFFIXES = ("Street", "Avenue", "Road", "Boulevard", "Lane", "Drive")
# Separators allowed between a keyword and its value, as in `Account no.: 1234` or `"password" = "..."`.
_LABEL_PATTERN = r"(?i:\ (?:number|no\b\.?+|id))?+[\ :#=]{1,4}+"
_ASSIGNMENT_PATTERN = r"""["']?+\ ?+[:=]\ ?+["']?+"""


@dataclass(frozen=True)
class PiiRule:
    """A rule for matching one type of PII around its anchors.

    The scanner moves left from the anchor over any characters in `before`, then matches the regex `shape` once
    at that offset. The span is the regex's `value` group if it has one. If `cues` is set, the anchors are
    keywords: they must start a word, and they match in lower, upper and title case.
    """

    name: str
    anchors: Iterable[str]
    shape: str
    before: str = ""
    is_valid: Callable[[str], object] = bool
    cues: bool = False
    find_start: Callable[[str, int, int], int] | None = None


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return len(_extract_digits(value)) >= 3


def _is_iban(value: str) -> bool:
    iban = value.replace(" ", "")
    return (
        len(iban) >= 15
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def _is_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _find_house_number_start(text: str, anchor: int, floor: int) -> int:
    """Scan left past the capitalised words of a street name and return the start offset of the preceding word."""
    start = anchor
    for word in reversed(re.split(r"[^\w']", text[max(floor, anchor - 80) : anchor])):
        start -= len(word) + 1
        if not word[:1].isupper():
            break
    return start + 1


BASE_PII_RULES = (
    PiiRule(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+",
        _EMAIL_LOCAL_CHARS,
    ),
    PiiRule(
        "ip",
        [f"{digit}." for digit in string.digits],
        r"[0-9]++(?:\.[0-9]++){3}",
        string.digits,
        _is_ipv4,
    ),
    PiiRule("card", string.digits, r"[0-9](?:[ -]?[0-9])+", is_valid=_is_card),
    PiiRule(
        "phone",
        [f"+{digit}" for digit in string.digits],
        r"\+[0-9][ ().0-9-]+[0-9]",
        is_valid=_is_phone,
    ),
)

EXTENDED_PII_RULES = (
    PiiRule(
        "spelled_email",
        ["[at]", "(at)", " [at]", " (at)"],
        r"[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]+)+",
        _EMAIL_LOCAL_CHARS,
    ),
    PiiRule("login", ["://"], r"://(?P<value>[\w.%+-]++:[^\s/@]++)@[\w-]"),
    PiiRule(
        "ipv6",
        ":",
        r"(?<![\w:])[0-9A-Fa-f:]{3,39}+(?![\w:])",
        string.hexdigits,
        _is_ipv6,
    ),
    PiiRule(
        "street_address",
        [f" {suffix}" for suffix in _STREET_SUFFIXES],
        rf"[0-9]{{1,5}}[A-Za-z]?(?: [A-Z][\w']*+){{1,4}}? (?:{'|'.join(_STREET_SUFFIXES)})\b",
        find_start=_find_house_number_start,
    ),
    PiiRule(
        "local_phone",
        ["tel", "phone", "mobile", "fax", "sms"],
        rf"(?i:tel(?:ephone|\.)?|phone|mobile|fax|sms){_LABEL_PATTERN}(?P<value>[(0-9][ ().0-9-]+[0-9])",
        is_valid=_is_phone,
        cues=True,
    ),
    PiiRule(
        "iban",
        ["iban"],
        rf"(?i:iban){_LABEL_PATTERN}(?P<value>[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?)\b",
        is_valid=_is_iban,
        cues=True,
    ),
    PiiRule(
        "ssn",
        ["ssn", "social security"],
        rf"(?i:ssn|social security){_LABEL_PATTERN}(?P<value>[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}})\b",
        is_valid=_is_ssn,
        cues=True,
    ),
    PiiRule(
        "account",
        ["account", "acct", "passport"],
        rf"(?i:account|acct\.?|passport){_LABEL_PATTERN}(?P<value>[A-Z0-9]++(?:-[A-Z0-9]+)*)\b",
        is_valid=lambda value: 6 <= len(_extract_digits(value)) <= 20,
        cues=True,
    ),
    PiiRule(
        "secret",
        ["password", "passwd", "secret", "token", "api_key", "apikey"],
        rf"""(?i:passw(?:or)?d|secret|token|api_?key){_ASSIGNMENT_PATTERN}(?P<value>[^\s"',;&]++)""",
        is_valid=lambda value: len(value) >= 8 and not value.rstrip(".!?").isalpha(),
        cues=True,
    ),
    PiiRule("access_key", ["AKIA", "ASIA"], r"\b[A-Z0-9]{20}\b"),
)

PII_RULES = BASE_PII_RULES + EXTENDED_PII_RULES


class PiiScanner:
    """Scans text for PII using an Aho-Corasick automaton over the rules' anchors and one regex per rule."""

    def __init__(self, rules: Sequence[PiiRule] = PII_RULES):
        self._kinds = rules
        self._shapes = [re.compile(rule.shape) for rule in rules]
        rule_ids_by_anchor = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for anchor in rule.anchors:
                for variant in (
                    {anchor, anchor.upper(), anchor.title(), anchor.capitalize()}
                    if rule.cues
                    else [anchor]
                ):
                    rule_ids_by_anchor[variant].append(rule_id)
        self._automaton = ahocorasick.Automaton()
        for anchor, rule_ids in rule_ids_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), rule_ids))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return valid spans sorted by rule, then start. A rule never rescans text it has matched, valid or not."""
        valid_spans = []
        match_ends = [0] * len(self._kinds)
        for last_index, (length, rule_ids) in self._automaton.iter(text):
            anchor = last_index + 1 - length
            for rule_id in rule_ids:
                if anchor >= match_ends[rule_id] and (
                    match := self._expand(rule_id, text, anchor, match_ends[rule_id])
                ):
                    match_ends[rule_id] = match.end()
                    start, end = match.span(match.lastgroup or 0)
                    if self._kinds[rule_id].is_valid(text[start:end]):
                        valid_spans.append((rule_id, start, end))
        return [
            (self._kinds[rule_id].name, start, end)
            for rule_id, start, end in sorted(valid_spans)
        ]

    def redacted(self, text: str) -> str:
        parts, cursor = [], 0
        for kind, start, end in sorted(
            self.spans(text), key=lambda span: (span[1], -span[2])
        ):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    def _expand(
        self, rule_id: int, text: str, anchor: int, floor: int
    ) -> re.Match | None:
        rule = self._kinds[rule_id]
        if rule.cues and anchor and text[anchor - 1].isalnum():
            return None
        start = rule.find_start(text, anchor, floor) if rule.find_start else anchor
        while start > floor and text[start - 1] in rule.before:
            start -= 1
        return self._shapes[rule_id].match(text, start)


def find_personal_data(
    docs: DataFrame,
    rules: Sequence[PiiRule] = PII_RULES,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and the PII `spans` in the text of each row, including duplicate rows.

    Each span has a `kind`, a `start` and an exclusive `end`, in code points. Spans are sorted by kind, in the
    order of `rules`, and then by start. Spans of the same kind never overlap; spans of different kinds may. Null
    and empty texts have no spans, and ids may be null. No shuffle is required.
    """
    scanner = PiiScanner(rules)

    def scan(texts: pa.Array) -> list[list]:
        return [[scanner.spans(text) for text in texts.to_pylist()]]

    return map_texts(
        docs, scan, "spans array<struct<kind: string, start: long, end: long>>", keep
    )


def redact(docs: DataFrame, rules: Sequence[PiiRule] = PII_RULES) -> DataFrame:
    """Replace each PII span in every row's text with `[KIND]`. Overlapping spans are merged under the first kind."""
    scanner = PiiScanner(rules)
    redacted = map_texts(
        docs,
        lambda texts: [map(scanner.redacted, texts.to_pylist())],
        "text string",
        docs.columns,
    )
    return redacted.select(*map(named, docs.columns))
