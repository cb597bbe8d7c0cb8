"""PII tokenization, detection and redaction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._+-]"


def _with_word_boundaries(pattern: str) -> str:
    return f"(?<![A-Za-z0-9]){pattern}(?![A-Za-z0-9])"


# Regex for each PII type, in redaction order.
# An email can only start at the beginning of a run of local-part characters or at the end of the
# previous match. Anchoring it there keeps the search linear on long runs without an @.
PATTERNS = {
    "EMAIL": rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "CARD": _with_word_boundaries(r"[0-9]{4}(?:[ -]?[0-9]{4}){3}"),
    "CPF": _with_word_boundaries(r"[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}"),
    "PPS": _with_word_boundaries(r"[0-9]{7}[A-Z]{1,2}"),
    "PHONE": _with_word_boundaries(r"\+[0-9]{8,15}"),
}

# A character present in every match of a PII type. Prefiltering on it is far cheaper than the regex.
_REQUIRED_CHARS = {"EMAIL": "@", "CPF": ".", "PHONE": "+"}


def token(value: Column, salt: str) -> Column:
    """Return the salted SHA-256 hex digest of a value, or null if the value is null or empty.

    Tokens are deterministic, so tokenized tables can still be joined.
    """
    return F.when(value != "", F.sha2(F.concat(F.lit(salt), value), 256))


def passes_luhn(card: Column) -> Column:
    """Check whether a card number has a valid Luhn check digit, ignoring separators."""
    reversed_digits = F.split(F.reverse(F.translate(card, " -", "")), "")
    # Double every second digit and sum the digits of the result.
    weighted_digits = F.transform(
        reversed_digits,
        lambda digit, index: F.when(index % 2 == 0, digit)
        .otherwise(F.translate(digit, "0123456789", "0246813579"))
        .cast("int"),
    )
    return F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def count_matches(text: Column, pii_type: str) -> Column:
    """Count the matches of one PII type in a text. Card numbers must pass the Luhn check."""
    matches = F.regexp_extract_all(text, F.lit(PATTERNS[pii_type]), 0)
    count = F.array_size(
        F.filter(matches, passes_luhn) if pii_type == "CARD" else matches
    )
    return F.when(~text.contains(_REQUIRED_CHARS.get(pii_type, "")), 0).otherwise(count)


def redact(text: Column) -> Column:
    """Replace each PII match with a placeholder for its type, such as ``[EMAIL]``.

    Check digits are not validated: redacting a false positive is safer than leaking a mistyped card.
    """
    for pii_type, pattern in PATTERNS.items():
        text = F.regexp_replace(text, pattern, f"[{pii_type}]")
    return text


def count_redactions(text: Column, redacted: Column) -> Column:
    """Count the replacements made by :func:`redact`. Each adds exactly one ``[`` and removes none."""

    def count_brackets(value: Column) -> Column:
        return F.octet_length(value) - F.octet_length(F.replace(value, F.lit("[")))

    return count_brackets(redacted) - count_brackets(text)
