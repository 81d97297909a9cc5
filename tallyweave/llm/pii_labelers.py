"""PII candidate span extraction, and three weak labelers that vote on each candidate.

The *regex* labeler validates a span's format and check digits, the *gazetteer* labeler checks it against lookup lists,
and the *context* labeler checks the preceding words. Each votes 1 (PII), -1 (not PII) or 0 (abstain).
"""

import re
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import regex

Spans = Iterable[tuple[int, int]]

LABELERS = ("regex", "gazetteer", "context")

# Common given names in English, German, French and Spanish.
_GIVEN_NAMES = frozenset(
    """Alejandro Alice Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elena Elizabeth
    Emily Emma François Hans Isabel Isabelle Jacques James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia
    Jürgen Karen Klaus Laura Linda Lucía Luis Manuel Maria María Marie Mary Michael Michel Monika Nathalie Nicolas
    Olivia Patricia Paul Peter Petra Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula
    William Wolfgang""".split()
)
# Words indicating that a capitalized phrase is a place, organization or title rather than a person.
_NAME_STOPWORDS = frozenset(
    """Apache Avenue City College Commons Company Creative East Foundation General Group Institute International
    License National New North Public Road Saint San School Software South States Street The United University
    West""".split()
)
_STREET_TYPES = frozenset(
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way".split()
)
_TOP_LEVEL_DOMAINS = frozenset(
    "at au be ca ch co com de edu es eu fr gov info io it mx net nl org uk us".split()
)
_CALLING_CODES = (
    "1",
    "31",
    "32",
    "33",
    "34",
    "39",
    "41",
    "43",
    "44",
    "49",
    "52",
    "54",
    "61",
    "81",
    "82",
    "86",
    "91",
)
_CARD_ISSUERS = ("34", "36", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
_IBAN_COUNTRIES = (
    "AT",
    "BE",
    "CH",
    "DE",
    "DK",
    "ES",
    "FI",
    "FR",
    "GB",
    "IE",
    "IT",
    "LU",
    "NL",
    "NO",
    "PL",
    "PT",
    "SE",
)
# API key prefixes of well-known services.
_KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "gho_",
    "ghp_",
    "glpat-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
_NON_PERSONAL_IP_PREFIXES = ("0.", "127.", "255.")
_PLACEHOLDERS = frozenset(
    "changeme example password redacted required secret xxxxxx xxxxxxxx".split()
)
# Context words indicating that the following number or code is not PII.
_NEGATIVE_CUES = frozenset(
    """build checksum commit doi hash invoice isbn md5 order part release revision serial sha sku tracking
    version""".split()
)
_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
_EMAIL_CUES = "contact correo courriel email mail mailto write"
_CARD_CUES = "account amex card carte credit karte mastercard tarjeta visa"

_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 60, 3
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NOT_DIGITS = re.compile("[^0-9]+")
_WORDS = re.compile(r"[^\W_]+")
_CAPITALIZED = r"\p{Lu}\p{Ll}+"
_TITLE = r"(?:Dr|Frau|Herr|Mme|Mr|Mrs|Ms|Prof|Sr|Sra)\.? "
_SECRET_ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
)
_SPELLED_AT = r" ?[\[(]at[\])] ?"
_SPELLED_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"

# Candidate patterns for each kind. Lookbehinds come after the first character so the regex engine can skip ahead.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){15,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OBFUSCATED_EMAIL = re.compile(
    rf"(?<![\w.+-])[\w.+-]++{_SPELLED_AT}[\w-]++(?:{_SPELLED_DOT}[\w-]++)++"
)
_ACCOUNT = re.compile(
    r"[0-9](?<!\w.)(?:[0-9]{12,18}|[0-9]{3}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5}))\b"
)
# National phone number formats for North America, France and Germany.
_TELEPHONE = re.compile(
    r"(?=[+(0-9])(?<![\w.-])"
    r"(?:(?:\+1 )?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
    r"|0[1-9](?:[ .][0-9]{2}){4}"
    r"|0[1-9][0-9]{1,3}[ /-][0-9]{6,8})\b"
)
_SSN = re.compile(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])")
_IBAN = re.compile(
    r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
)
_SECRET = regex.compile(
    rf"""{_SECRET_ASSIGNMENT}\K[^\s"',;]{{6,}}|\b(?:{"|".join(_KEY_PREFIXES)})[\w-]{{16,}}"""
)
_ADDRESS = regex.compile(rf"(?<!\S)[0-9]{{1,5}}(?: {_CAPITALIZED}){{2,3}}\b")
_NAME = regex.compile(
    rf"\b(?:{_TITLE}\K|(?!Dear ){_CAPITALIZED} (?!{_TITLE})){_CAPITALIZED}(?: {_CAPITALIZED})?\b"
)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``trigger`` is an RE2 prefilter: texts that don't match it can't contain a candidate. A candidate of a ``base``
    kind with a positive vote from the regex labeler is always treated as PII, regardless of the other votes.
    """

    name: str
    trigger: str
    candidates: Callable[[str], Spans]
    by_form: Callable[[str], int]
    by_lists: Callable[[str], int]
    cues: str
    base: bool = False

    def votes(self, text: str, start: int, end: int) -> tuple[int, int, int]:
        """Return the votes for a candidate span, in ``LABELERS`` order."""
        context = _WORDS.findall(
            text[max(0, start - _CONTEXT_CHARACTERS) : start].lower()
        )[-_CONTEXT_WORDS:]
        cues = self.cues.split()
        nearest_cue = next(
            (
                word
                for word in reversed(context)
                if word in cues or word in _NEGATIVE_CUES
            ),
            None,
        )
        context_vote = 0 if nearest_cue is None else _vote(nearest_cue in cues)
        return (
            int(self.by_form(text[start:end])),
            int(self.by_lists(text[start:end])),
            context_vote,
        )


def _vote(condition: bool) -> int:
    return 1 if condition else -1


def _extract_digits(span: str) -> str:
    return _NOT_DIGITS.sub("", span)


def _make_span_finder(pattern: re.Pattern | regex.Pattern) -> Callable[[str], Spans]:
    return lambda text: (match.span() for match in pattern.finditer(text))


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans from left to right. Scanning outward from the @ keeps the search linear on very long words."""
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _has_valid_octets(span: str) -> int:
    octets = (octet.lstrip("0") for octet in span.split("."))
    return _vote(all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets))


def _passes_luhn(span: str, min_digits: int) -> int:
    digits = _extract_digits(span)[::-1]
    if not min_digits <= len(digits) <= 19:
        return -1
    return _vote(
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits)
        )
        % 10
        == 0
    )


def _passes_mod_97(span: str) -> int:
    iban = span.replace(" ", "")
    return _vote(
        int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def _has_known_issuer(span: str) -> int:
    return _vote(span.startswith(_CARD_ISSUERS))


def _has_known_domain(span: str) -> int:
    return any(word.lower() in _TOP_LEVEL_DOMAINS for word in _WORDS.findall(span)[-1:])


def _is_invalid_ssn(span: str) -> bool:
    area, group, serial = span.split("-")
    return area in ("000", "666") or area >= "900" or group == "00" or serial == "0000"


def _looks_random(span: str) -> int:
    is_plain_word = span.isalpha() and span[1:].islower()
    return (
        -1
        if is_plain_word
        else any(map(str.isdigit, span)) and any(map(str.isalpha, span))
    )


def _is_listed_name(span: str) -> int:
    words = span.split()
    return -1 if _NAME_STOPWORDS.intersection(words) else words[0] in _GIVEN_NAMES


KINDS = (
    PiiKind(
        "email",
        trigger="@",
        candidates=_find_email_spans,
        by_form=lambda span: 1,
        by_lists=_has_known_domain,
        cues=_EMAIL_CUES,
        base=True,
    ),
    PiiKind(
        "ip",
        trigger="[0-9]",
        candidates=_make_span_finder(_IP),
        by_form=_has_valid_octets,
        by_lists=lambda span: -span.startswith(_NON_PERSONAL_IP_PREFIXES),
        cues="address client host ip server",
        base=True,
    ),
    PiiKind(
        "card",
        trigger="[0-9]",
        candidates=_make_span_finder(_CARD),
        by_form=lambda span: _passes_luhn(span, 16),
        by_lists=_has_known_issuer,
        cues=_CARD_CUES,
        base=True,
    ),
    PiiKind(
        "phone",
        trigger="[0-9]",
        candidates=_make_span_finder(_PHONE),
        by_form=lambda span: _vote(8 <= len(_extract_digits(span)) <= 15),
        by_lists=lambda span: span.startswith(_CALLING_CODES, 1),
        cues=_PHONE_CUES,
        base=True,
    ),
    PiiKind(
        "mailbox",
        trigger=_SPELLED_AT,
        candidates=_make_span_finder(_OBFUSCATED_EMAIL),
        by_form=lambda span: 1,
        by_lists=_has_known_domain,
        cues=_EMAIL_CUES,
    ),
    PiiKind(
        "account",
        trigger="[0-9]",
        candidates=_make_span_finder(_ACCOUNT),
        by_form=lambda span: _passes_luhn(span, 13),
        by_lists=_has_known_issuer,
        cues=_CARD_CUES,
    ),
    PiiKind(
        "telephone",
        trigger="[0-9]",
        candidates=_make_span_finder(_TELEPHONE),
        by_form=lambda span: not span.replace(" ", "").isdigit(),
        by_lists=lambda span: span.startswith("+1"),
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "ssn",
        trigger="[0-9]",
        candidates=_make_span_finder(_SSN),
        by_form=lambda span: not _is_invalid_ssn(span),
        by_lists=lambda span: -_is_invalid_ssn(span),
        cues="security social ssn",
    ),
    PiiKind(
        "iban",
        trigger="[0-9]",
        candidates=_make_span_finder(_IBAN),
        by_form=_passes_mod_97,
        by_lists=lambda span: _vote(span.startswith(_IBAN_COUNTRIES)),
        cues="account compte cuenta iban konto transfer",
    ),
    PiiKind(
        "secret",
        trigger="|".join([_SECRET_ASSIGNMENT, *_KEY_PREFIXES]),
        candidates=_make_span_finder(_SECRET),
        by_form=_looks_random,
        by_lists=lambda span: (
            -1 if span.lower() in _PLACEHOLDERS else span.startswith(_KEY_PREFIXES)
        ),
        cues="apikey key passwd password secret token",
    ),
    PiiKind(
        "address",
        trigger=rf"[0-9] {_CAPITALIZED} \p{{Lu}}",
        candidates=_make_span_finder(_ADDRESS),
        by_form=lambda span: 0,
        by_lists=lambda span: _vote(bool(_STREET_TYPES.intersection(span.split()[2:]))),
        cues="address adresse dirección lives resides",
    ),
    PiiKind(
        "name",
        trigger=rf"(?:{_CAPITALIZED} |{_TITLE}){_CAPITALIZED}",
        candidates=_make_span_finder(_NAME),
        by_form=lambda span: -(len(set(span.split())) < len(span.split())),
        by_lists=_is_listed_name,
        cues="dear dr frau herr mme mr mrs ms name patient prof signed sr sra",
    ),
)
