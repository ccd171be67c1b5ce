"""Format-preserving pseudonymization of personally identifiable information (PII).

A value that matches a PII format and passes its validation is replaced by another valid value of
the same format. The mapping is a keyed permutation of all such values, built from a Feistel
network with cycle walking (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002). It
is therefore deterministic across documents and collision-free, and needs no lookup table or
shuffle. Anyone with the key can reverse it.

Like any random permutation, it maps about one value per format to itself. The design follows the
FF1 standard but does not implement it. Names and postal addresses are not supported.
"""

import hashlib
import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanlake.llm.corpus import sanitize_text
from loanlake.llm.workers import map_batches, iter_text_slices

_FEISTEL_ROUNDS = 10
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_MONTHS = (
    *("January", "February", "March", "April", "May", "June"),
    *("July", "August", "September", "October", "November", "December"),
)
_ALPHABETS = (string.ascii_lowercase, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ", string.digits)
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}


@dataclass(frozen=True)
class Cipher:
    """Keyed permutations of finite sets, one per ``tweak``. Set ``reverse`` for the inverse."""

    key: bytes
    tweak: str
    reverse: bool = False

    def number(self, value: int, domain_size: int) -> int:
        """Permute an integer within the range 0 to ``domain_size - 1``."""
        half_bits = ((domain_size - 1).bit_length() + 1) // 2
        keyed_hash = hashlib.shake_256(hashlib.sha256(self.key).digest())
        while True:
            left, right = divmod(value, 1 << half_bits)
            for round_index in sorted(range(_FEISTEL_ROUNDS), reverse=self.reverse):
                round_hash = keyed_hash.copy()
                round_hash.update(
                    f"{self.tweak} {domain_size:x} {round_index} {right:x}".encode()
                )
                mask = int.from_bytes(round_hash.digest(half_bits // 8 + 1), "big") % (
                    1 << half_bits
                )
                left, right = right, left ^ mask
            if (value := right << half_bits | left) < domain_size:
                return value

    def choices(self, values: Sequence, domains: Sequence[Sequence]) -> list:
        """Permute a sequence within the Cartesian product of its per-position domains."""
        rank = 0
        for value, domain in zip(values, domains):
            rank = rank * len(domain) + domain.index(value)
        rank = self.number(rank, prod(map(len, domains)))
        permuted = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            permuted.insert(0, domain[index])
        return permuted

    def characters(self, text: str, alphabets: Sequence[str] = (string.digits,)) -> str:
        """Permute characters within their alphabets, preserving case and all other characters."""
        domains = [
            next((a for a in alphabets if c in a + a.upper()), [c.lower()])
            for c in text
        ]
        permuted = self.choices([character.lower() for character in text], domains)
        return "".join(
            old if new == old.lower() else new.upper() if old.isupper() else new
            for old, new in zip(text, permuted)
        )

    def digits_alike(self, text: str, predicate: Callable[[str], bool]) -> str:
        """Permute the digits, cycle walking until ``predicate`` gives its original result."""
        permuted = self.characters(text)
        while predicate(_extract_digits(permuted)) != predicate(_extract_digits(text)):
            permuted = self.characters(permuted)
        return permuted


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _compute_luhn_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2)
        for index, digit in enumerate(_extract_digits(payload)[::-1])
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def _pseudonymize_card(value: str, cipher: Cipher) -> str | None:
    """Pseudonymize a card number, keeping the first digit (issuer type) and Luhn validity."""
    if value[-1] != _compute_luhn_digit(value[:-1]):
        return None
    payload = value[0] + cipher.characters(value[1:-1])
    return payload + _compute_luhn_digit(payload)


def _build_iban(country: str, account: str) -> str:
    number = "".join(
        str(int(character, 36)) for character in account.replace(" ", "") + country
    )
    return f"{country}{98 - int(number) * 100 % 97:02d}{account}"


def _pseudonymize_iban(value: str, cipher: Cipher) -> str | None:
    """Pseudonymize an IBAN, keeping its country code and letters and recomputing check digits."""
    if value != _build_iban(value[:2], value[4:]):
        return None
    return _build_iban(value[:2], cipher.characters(value[4:]))


def _is_ssn(digits: str) -> bool:
    return bool(re.fullmatch(r"(?!000|666|9)\d{3}(?!00)\d{2}(?!0000)\d{4}", digits))


def _pseudonymize_ssn(value: str, cipher: Cipher) -> str | None:
    return (
        cipher.digits_alike(value, _is_ssn) if _is_ssn(_extract_digits(value)) else None
    )


def _is_north_american(digits: str) -> bool:
    return bool(re.fullmatch(r"[2-9]\d{2}[2-9]\d{6}", digits))


def _pseudonymize_phone(value: str, cipher: Cipher) -> str | None:
    """Pseudonymize an international or North American number, keeping up to two country code digits."""
    country_code, number = re.fullmatch(r"(\+?1|\+7|\+\d\d|)(.*)", value).groups()
    is_international = value[0] == "+" and 8 <= len(_extract_digits(value)) <= 15
    if not (is_international or _is_north_american(_extract_digits(number))):
        return None
    return country_code + cipher.digits_alike(number, _is_north_american)


def _pseudonymize_ip_address(value: str, cipher: Cipher) -> str | None:
    """Pseudonymize an IPv4 address, keeping the number of digits in each octet."""
    parts = value.split(".")
    octets = [int(part) for part in parts]
    domains = [_OCTETS_BY_WIDTH[len(part)] for part in parts]
    if not all(octet in domain for octet, domain in zip(octets, domains)):
        return None
    return ".".join(map(str, cipher.choices(octets, domains)))


_MONTH_NAME_PATTERN = "|".join(_MONTHS)
_DATE_PATTERNS = (
    r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)",
    r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})",
    r"(?P<day>\d\d?)\.(?P<month>\d\d?)\.(?P<year>\d{4})",
    rf"(?P<month>{_MONTH_NAME_PATTERN}) (?P<day>\d\d?), (?P<year>\d{{4}})",
    rf"(?P<day>\d\d?) (?P<month>{_MONTH_NAME_PATTERN}) (?P<year>\d{{4}})",
)


def _pseudonymize_date(value: str, cipher: Cipher) -> str | None:
    """Permute dates in 1900-2099 consistently across formats, zero-padding to the original widths."""
    match = next(
        filter(None, (re.fullmatch(pattern, value) for pattern in _DATE_PATTERNS))
    )
    raw_parts = match.groupdict()
    parts = {
        name: int(v) if v.isdigit() else _MONTHS.index(v) + 1
        for name, v in raw_parts.items()
    }
    try:
        new_date = date.fromordinal(
            *cipher.choices([date(**parts).toordinal()], [_DATE_ORDINALS])
        )
    except ValueError:
        return None
    for name in sorted(raw_parts, key=match.start, reverse=True):
        old = raw_parts[name]
        number = getattr(new_date, name)
        new = str(number).zfill(len(old)) if old.isdigit() else _MONTHS[number - 1]
        value = value[: match.start(name)] + new + value[match.end(name) :]
    return value


def _pseudonymize_email(value: str, cipher: Cipher) -> str:
    """Pseudonymize an email address, keeping the top-level domain."""
    address, dot, tld = value.rpartition(".")
    return cipher.characters(address, _ALPHABETS) + dot + tld


_CREDENTIAL_PREFIX_PATTERN = (
    r"(?i:password|passwd|secret|token|api[_-]?key)[\"']? ?[=:] ?[\"']?"
)


def _pseudonymize_credential(value: str, cipher: Cipher) -> str | None:
    """Pseudonymize a secret, keeping its prefix and any hex format. Non-AWS secrets need a digit."""
    prefix, secret = re.fullmatch(
        f"(AKIA|{_CREDENTIAL_PREFIX_PATTERN})(.*)", value
    ).groups()
    if prefix != "AKIA" and not _extract_digits(secret):
        return None
    return prefix + cipher.characters(
        secret, (string.digits, "abcdef", string.ascii_lowercase[6:])
    )


def _with_number_boundaries(pattern: str) -> str:
    """Wrap a pattern so that it does not match inside a longer number."""
    return rf"(?<!\d[.-])(?:{pattern})(?![.-]\d)"


# Digits and Latin letters, with or without accents.
_ALPHANUMERIC_CHARS = "0-9A-Za-zÀ-ÖØ-öø-ɏ"

# Maps each PII kind to its regex and a function returning the pseudonym (None for invalid values).
PII_FORMATS: dict[str, tuple[str, Callable[[str, Cipher], str | None]]] = {
    "email": (
        rf"[{_ALPHANUMERIC_CHARS}][{_ALPHANUMERIC_CHARS}_.%+-]{{0,63}}@(?:[{_ALPHANUMERIC_CHARS}-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}",
        _pseudonymize_email,
    ),
    "credential": (
        rf"AKIA[A-Z\d]{{16}}|{_CREDENTIAL_PREFIX_PATTERN}[\w+/-]{{8,256}}",
        _pseudonymize_credential,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4})(?: ?\d{4}){1,6}(?: ?\d{1,3})?",
        _pseudonymize_iban,
    ),
    "card": (
        _with_number_boundaries(
            r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
        ),
        _pseudonymize_card,
    ),
    "ssn": (_with_number_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    "ip_address": (
        _with_number_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _pseudonymize_ip_address,
    ),
    "date": (
        _with_number_boundaries(re.sub(r"\?P<\w+>", "?:", "|".join(_DATE_PATTERNS))),
        _pseudonymize_date,
    ),
    "phone": (
        _with_number_boundaries(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
            r"|\+1\d{10}|\+(?:7|[2-9]\d)(?:[ -]?\d){6,13}"
        ),
        _pseudonymize_phone,
    ),
}

# Every PII format contains one of these, so lines without a match are skipped.
_PII_PREFILTER_PATTERN = re.compile("[0-9@]|AKIA")
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "spans": pa.list_(_SPAN_TYPE)}
)


class Pseudonymizer:
    """Replaces the selected kinds of PII in a text with pseudonyms."""

    def __init__(
        self,
        key: bytes,
        kinds: Sequence[str] = tuple(PII_FORMATS),
        reverse: bool = False,
    ):
        if not key:
            raise ValueError("the key is empty")
        pattern = (
            "|".join(f"(?P<{kind}>{PII_FORMATS[kind][0]})" for kind in kinds) or "(?!)"
        )
        self._form = re.compile(
            rf"(?<![A-Za-z\d])(?:{pattern})(?![A-Za-z\d])", re.ASCII
        )
        self._ciphers = {kind: Cipher(key, kind, reverse) for kind in kinds}

    def _findings(self, text: str) -> Iterator[tuple[re.Match, str]]:
        position = 0
        while prefilter_match := _PII_PREFILTER_PATTERN.search(text, position):
            position = max(
                position, text.rfind("\n", position, prefilter_match.start())
            )
            line_end = text.find("\n", prefilter_match.start()) % (len(text) + 1)
            while match := self._form.search(text, position, line_end):
                kind = match.lastgroup
                if pseudonym := PII_FORMATS[kind][1](match[0], self._ciphers[kind]):
                    yield match, pseudonym
                position = match.end() if pseudonym else match.start() + 1
            position = line_end

    def __call__(self, text: str) -> tuple[str, list[tuple[str, int, int]]]:
        """Return the new text and the (kind, start, end) character span of each pseudonym in it."""
        parts, spans, prev_end, offset = [], [], 0, 0
        for match, pseudonym in self._findings(text):
            parts += [text[prev_end : match.start()], pseudonym]
            start = match.start() + offset
            spans.append((match.lastgroup, start, start + len(pseudonym)))
            prev_end = match.end()
            offset = offset + len(pseudonym) - len(match[0])
        return "".join([*parts, text[prev_end:]]), spans


def pseudonymize(
    docs: DataFrame,
    key: bytes,
    kinds: Sequence[str] = tuple(PII_FORMATS),
    reverse: bool = False,
) -> DataFrame:
    """Return each document's ``doc_id``, pseudonymized ``text`` and pseudonym ``spans``.

    A span holds the ``kind`` and the zero-based ``start`` and ``end`` character offsets in the new
    text. All other text is unchanged, and null text stays null. With ``reverse``, the same key
    restores the original values, though a date's day or month may gain a leading zero.

    Long texts are scanned in full. When matches overlap, the leftmost takes precedence. Rows are
    processed independently, including duplicates and null ids. Empty input gives empty output.
    Other columns are ignored.
    """
    pseudonymizer = Pseudonymizer(key, kinds, reverse)

    def pseudonymize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                doc_ids, texts, null_flags = (
                    column[row_slice].to_pylist() for column in batch.columns
                )
                results = (
                    (None, []) if is_null else pseudonymizer(t)
                    for t, is_null in zip(texts, null_flags)
                )
                yield pa.record_batch([doc_ids, *zip(*results)], schema=_RESULT_SCHEMA)

    texts_df = docs.select(
        F.col("doc_id").cast("bigint"),
        sanitize_text().alias("text"),
        F.isnull("text").alias("null"),
    )
    return map_batches(
        texts_df, pseudonymize_batches, from_arrow_schema(_RESULT_SCHEMA)
    )
