"""Regex definitions of structured PII types, and the alphabets used to generate surrogates."""

from dataclasses import dataclass

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_LABEL = r"[\p{L}\p{N}-]{1,63}"
_DOMAIN = rf"@(?:{_LABEL}\.){{1,8}}\p{{L}}{{2,24}}"
_SECRET_NAME = (
    "password|passwd|passphrase|secret|token|(?:api|access|secret|private)[_-]?key"
)
_SECRET_PREFIX = rf"""(?i:(?:[a-z]{{1,20}}+_){{0,3}}(?:{_SECRET_NAME}))["']?"""
_ASSIGNMENT = r"""(?: {0,3}= {0,3}["']?|: {0,3}["']|: {0,3}(?=\S{0,64}\d))"""
_HEXTET = r"\p{XDigit}{1,4}"
# Well-known API token prefixes of public services.
_TOKEN_PREFIX = r"(?:gh[oprsu]_|glpat-|xox[abprs]-|[rs]k_(?:live|test)_|AIza)"
_BEARER_PREFIX = r"(?:[Bb]earer|Authorization: Basic) "
_URL_USER = r"[a-z][a-z\d+]{1,15}+://[^\s:/@]{0,64}+:"
_URL_HOST = r"@[\w.-]{0,253}[^\W_]"
_PEM_BEGIN, _PEM_END = (
    rf"-----{marker} [A-Z ]{{0,20}}PRIVATE KEY-----" for marker in ("BEGIN", "END")
)
_CARD = r"\d{4}(?:\d{11,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})(?<![.,]\d{15,19})"
# A long number that follows one of these keywords is rarely a card number.
_REFERENCE = (
    r"(?i:order|invoice|tracking|ticket|serial|ref|id|timestamp)(?:[ .:=#]{1,3}+)"
)

# No PII pattern starts like this, so the search can skip them for most of a text.
PLAIN_WORD = r"(?![Bb]earer)\p{L}\p{Ll}*+[,.]?\s\p{L}"

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT",
    28: "CY|HU|PL",
    29: "UA",
    31: "MT",
}
_IBAN = "|".join(
    rf"(?:{countries})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)


@dataclass(frozen=True)
class PiiKind:
    """A PII type detected by ``pattern``, with prefix and suffix regexes ``lead`` and ``tail``.

    Two mentions are the same entity if they are equal once the prefix and suffix are stripped.
    ``identity`` sets the comparison: 'compact' ignores separators, 'lower' ignores case, and
    'exact' compares verbatim. If ``needs_luhn`` is set, a match must have a valid Luhn check digit.
    """

    name: str
    pattern: str
    identity: str
    lead: str = ""
    tail: str = ""
    needs_luhn: bool = False


PII_KINDS = (
    PiiKind(
        "secret",
        rf"{_URL_USER}[^\s/@]{{1,256}}+{_URL_HOST}",
        "exact",
        _URL_USER,
        _URL_HOST,
    ),
    PiiKind(
        "email",
        r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,63}+" + _DOMAIN,
        "lower",
        tail=_DOMAIN,
    ),
    PiiKind(
        "ip_address", rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)", "exact"
    ),
    PiiKind(
        "ipv6_address",
        rf"{_HEXTET}:(?:(?:{_HEXTET}:){{6}}{_HEXTET}|(?:{_HEXTET}:){{1,5}}(?::{_HEXTET}){{1,5}})"
        rf"|(?i:f[cde]\d\p{{XDigit}}):(?::{_HEXTET}){{1,6}}",
        "lower",
        lead="(?i:fe80)",
    ),
    PiiKind("mac_address", r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}", "lower"),
    PiiKind("iban", rf"(?=[A-Z]{{2}}\d)(?:{_IBAN})", "compact"),
    PiiKind("card", _CARD, "compact"),
    PiiKind("card", _REFERENCE + _CARD, "compact", lead=_REFERENCE, needs_luhn=True),
    PiiKind("national_id", r"\d{3}-\d{2}-\d{4}", "compact"),
    PiiKind(
        "phone",
        r"(?=[+(\d])(?:(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ -]?\(\d{1,4}\))?(?:[ -]?\d){7,12}(?!\.\d)"
        r"|(?<!\d[ .,])(?:(?:\(0[1-9]\d{0,3}\) ?|0[1-9]\d{1,3}[ /-])\d{3,4}[ -]?\d{3,4}"
        r"|0[1-9](?:[ .]\d\d){4}))",
        "compact",
        lead=r"\+(?:[17]|\d\d?)|1(?=[ .(-])|\(?0",
    ),
    PiiKind(
        "private_key",
        rf"{_PEM_BEGIN}(?:(?s:.{{16,16384}}?){_PEM_END}"
        r"|(?:\s{1,9}[A-Za-z\d+/]{16,}+){1,256})",
        "exact",
        _PEM_BEGIN,
        _PEM_END,
    ),
    PiiKind(
        "bearer_token", r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+", "exact", lead="eyJ"
    ),
    PiiKind(
        "bearer_token",
        rf"{_BEARER_PREFIX}(?!eyJ)(?=\S{{1,64}}[A-Z\d])[\w.~+/-]{{15,}}[A-Za-z\d]",
        "exact",
        lead=_BEARER_PREFIX,
    ),
    PiiKind("access_key", r"A[KS]IA[A-Z0-9]{16}", "exact", lead="A[KS]IA"),
    PiiKind(
        "service_token",
        rf"{_TOKEN_PREFIX}[\w-]{{19,254}}[A-Za-z\d]",
        "exact",
        lead=_TOKEN_PREFIX,
    ),
    PiiKind(
        "secret",
        rf"""{_SECRET_PREFIX}{_ASSIGNMENT}[^\s"']{{5,}}[\p{{L}}\p{{N}}]""",
        "exact",
        lead=_SECRET_PREFIX + _ASSIGNMENT,
    ),
)
DOMAIN = "domain"
GIVEN_NAME = "given_name"
SURNAME = "surname"

# Pairs of a lower-case character class and its replacement alphabet. The first match wins.
ALPHABETS = (
    (r"\p{N}", "0123456789"),
    ("[aeiouà-æè-ïò-öù-ü]", "aeiou"),
    (r"\p{IsLatin}", "bcdfghjklmnprstvwz"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфхчш"),
    ("[αάεέηήιίοόυύωώ]", "αεηιου"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{IsHebrew}", "".join(map(chr, range(0x05D0, 0x05EB)))),
    (r"\p{IsArabic}", "".join(map(chr, range(0x0627, 0x063B)))),
    (r"\p{IsDevanagari}", "".join(map(chr, range(0x0915, 0x0929)))),
    (r"\p{IsHiragana}", "".join(map(chr, range(0x304B, 0x3063)))),
    (r"\p{IsKatakana}", "".join(map(chr, range(0x30AB, 0x30C3)))),
    (r"\p{IsHan}", "".join(map(chr, range(0x4E00, 0x4E80)))),
    (r"\p{IsHangul}", "".join(map(chr, range(0xAC00, 0xD7A4, 588)))),
    (r"\p{L}", "abcdefghijklmnopqrstuvwxyz"),
)
