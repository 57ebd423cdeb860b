"""Feature extraction for candidate spans: PII type, format and context."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wastelens.llm.pii.candidates import PII_TYPES, is_card, is_ip

# Keywords that indicate each PII type, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|contact|write|reach|kontakt|courriel|correo",
    "ip": "ip|ipv6|host|client|address|adresse|from",
    "card": "card|visa|mastercard|amex|kreditkarte|karte|carte|tarjeta",
    "phone": "tel|telephone|phone|call|mobile|cell|fax|whatsapp|telefon|handy|téléphone|tél|teléfono|móvil",
    "ssn": "ssn|social security",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "secret": "password|passwd|pwd|secret|token|key|apikey|bearer|passwort|mot de passe|contraseña",
    "birthdate": "born|birth|birthday|dob|geboren|geburtsdatum|née?|naissance|nacid[oa]|nacimiento",
}
# Keywords that indicate a non-personal number or identifier.
NON_PII_KEYWORDS = (
    "order|invoice|isbn|sku|part|serial|tracking|version|build|commit|sha|md5|checksum|hash|ref|total|pages?|"
    "model|article|bestellung|rechnung|commande|facture|pedido|factura"
)
UNITS = r"[%$€£]|usd|eur|dollars|euros|bytes|km|kg|people|items"

_COUNTED_CHAR_CLASSES = ("0-9", "a-z", "A-Z", " ", "-", ".", ":", "/", "_")
_FORMAT_PATTERNS = (
    r"^\+",
    r"^0",
    r"^(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$",
    r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
    r"^(?:(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2})\b",
    r"^[0-9a-fA-F]++$",
    r"^(?:A[KS]IA[0-9A-Z]{16}$|gh[pousr]_|[sr]k[-_](?:live|test|proj)|xox[abp]-|AIza|eyJ)",
    r"(?i)[\[({]at|\bdot\b|@",
    r"::",
    r"[(<{$\[]",
)


def extract_features(candidate: Column) -> Column:
    """Return the features of a ``find_candidates`` struct as an array of integers."""
    pii_type, value, before, after = (
        candidate[field] for field in ("kind", "value", "before", "after")
    )
    keyword_hits = F.array(
        *(
            (pii_type == name) & _ends_with_keyword(before, keywords)
            for name, keywords in CONTEXT_KEYWORDS.items()
        )
    )
    features = [
        *(pii_type == name for name in PII_TYPES),
        F.length(value),
        *(
            F.length(F.regexp_replace(value, f"[^{char_class}]", ""))
            for char_class in _COUNTED_CHAR_CLASSES
        ),
        *(value.rlike(pattern) for pattern in _FORMAT_PATTERNS),
        is_card(value),
        is_ip(value),
        (pii_type == "iban") & _has_iban_checksum(value),
        F.array_contains(keyword_hits, True),
        _ends_with_keyword(before, NON_PII_KEYWORDS),
        before.rlike(r"""[:=] ?["']?\z"""),
        after.rlike(rf"(?i)^ ?(?:{UNITS})(?![\w%$])"),
    ]
    return F.array(*(feature.cast("int") for feature in features))


def _ends_with_keyword(before: Column, keywords: str) -> Column:
    """Check whether a keyword precedes the span with at most two words in between."""
    return before.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})(?:[^\p{{L}}0-9]++\p{{L}}++){{0,2}}[^\p{{L}}]{{0,6}}\z"
    )


def _has_iban_checksum(value: Column) -> Column:
    """Validate the IBAN checksum: move the first four characters to the end, map letters to 10-35, expect 1 mod 97."""
    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    numbers = F.transform(
        F.split(rotated, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )
