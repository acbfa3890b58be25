"""PII kind definitions: the candidate pattern and labeling rules for each kind.

All patterns run in linear time and constant stack space: quantifiers are possessive, and matching is
attempted only at the start of a run of characters.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII. Patterns use Java regex syntax. A labeler abstains if its rule is unset."""

    name: str
    pattern: str
    """Regex whose leftmost, non-overlapping matches are the candidate spans."""
    needs_digit: bool = True
    needs_any: tuple[str, ...] = ()
    """Prefilter: every match contains one of these strings. Texts with none, or no required digit, are skipped."""
    is_base: bool = False
    """Whether a candidate that passes ``check`` counts as PII regardless of the classifier score."""
    check: Callable[[Column], Column] | None = None
    """Checksum or range validator. Candidates that fail it are never reported."""
    usual_form: str | None = None
    gazetteer: str | None = None
    cues: str | None = None
    """Regex for context keywords that typically precede this kind of span."""


def _build_keyword_pattern(keywords: str) -> str:
    return rf"(?iu:(?<!\p{{L}})(?:{'|'.join(keywords.split())})(?!\p{{L}}))"


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _passes_luhn(span: Column, min_digits: int, max_digits: int) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = F.transform(F.split(F.reverse(_extract_digits(span)), ""), weight_digit)
    total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(
        F.length(_extract_digits(span)).between(min_digits, max_digits), total % 10 == 0
    ).otherwise(False)


def _has_valid_octets(span: Column) -> Column:
    return F.forall(
        F.split(span, r"\."),
        lambda octet: octet.rlike(r"^0*+(?:1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$"),
    )


def _passes_mod_97(span: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    chars = F.split(
        F.regexp_replace(F.replace(span, F.lit(" ")), "^(.{4})(.*)", "$2$1"), ""
    )
    return F.aggregate(chars, F.lit(0), update_remainder) == 1


# Gazetteers and context keywords in English, German, French and Spanish.
_GIVEN_NAMES = """
    Alejandro Alice Amélie Andreas Andrew Antonio Barbara Camille Carlos Carmen Charles Christopher Claire
    Daniel David Diego Elizabeth Emily Emma Francisco François Hans Heinrich Ingrid Isabel Jacques James Jane
    Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karl Katharina Klaus Laura Linda Louis
    Lucía Lukas Manuel Margaret Maria María Marie Mary Matthew Michael Michel Miguel Monika Nathalie Nicolas
    Olivia Pablo Patricia Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas
    Ursula William Wolfgang
"""
_TITLES = (
    "Mr Mrs Ms Miss Dr Prof Dear Herr Frau Monsieur Madame Mme Señor Señora Sr Sra"
)
_NO_TITLE_LOOKBEHIND = f"(?<!{'|'.join(_TITLES.split())})"
_STREET_SUFFIXES = "Street St Avenue Ave Road Rd Boulevard Blvd Lane Drive Court Way"
_EMAIL_PROVIDERS = "gmail outlook hotmail yahoo icloud proton gmx orange mail"
_API_KEY_PREFIXES = "AKIA|ASIA|ghp_|gho_|github_pat_|xox[abp]-|sk_live_|AIza"
_CARD_ISSUER_PATTERN = "^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"
_IBAN_COUNTRY_PATTERN = "^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|LU|NL|PT)"
_EMAIL_CUES = _build_keyword_pattern(
    "email e-mail mail contact write courriel correo kontakt"
)
_PHONE_CUES = _build_keyword_pattern(
    "phone tel telephone call mobile cell fax telefon téléphone teléfono"
)
_CARD_CUES = _build_keyword_pattern(
    "card visa mastercard amex credit debit kreditkarte carte tarjeta"
)

NON_PII_PREFIX_PATTERN = (
    _build_keyword_pattern(
        "version release build order invoice isbn sku serial part commit sha1 sha256 md5 checksum"
    )
    + r"(?:\W{1,3}(?i:no|number|id))?\W{0,3}$"
)
NON_PII_SUFFIX_PATTERN = r"^\W{0,2}" + _build_keyword_pattern(
    "license licence inc ltd gmbh university institute foundation company"
)

PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs_digit=False,
        needs_any=("@",),
        is_base=True,
        usual_form=r"[^@]{1,64}@.{1,230}\.[A-Za-z]{2,24}",
        gazetteer=_build_keyword_pattern(_EMAIL_PROVIDERS),
        cues=_EMAIL_CUES,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        is_base=True,
        check=_has_valid_octets,
        usual_form=r"[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}",
        cues=_build_keyword_pattern("ip host server client login address adresse"),
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        is_base=True,
        check=lambda span: _passes_luhn(span, 16, 19),
        usual_form=r"[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?:\1[0-9]{1,3})?",
        cues=_CARD_CUES,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        is_base=True,
        check=lambda span: F.length(_extract_digits(span)).between(8, 15),
        usual_form=r"\+[1-9][0-9]{0,14}(?:[ .-]?\([0-9]{1,4}\))?(?:[ .-][0-9]{1,10}){0,6}",
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "local_phone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{3}[.-]|0[0-9]{1,4}[ /.-])[0-9]{2,8}+"
        r"(?:[.-][0-9]{2,4}+|\x20[0-9]{2,4}+(?![.][0-9])){0,3}+(?!\w)",
        usual_form=r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}|\(?0[1-9](?:\D{0,2}[0-9]){8,9}",
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "payment_number",
        r"(?<![0-9])(?:[0-9]{4}(?:[ -]?[0-9]{4}){3}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})(?![0-9])",
        check=lambda span: _passes_luhn(span, 15, 16),
        gazetteer=_CARD_ISSUER_PATTERN,
        cues=_CARD_CUES,
    ),
    PiiKind(
        "bank_account",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[0-9]{1,3})?(?!\w)",
        check=_passes_mod_97,
        gazetteer=_IBAN_COUNTRY_PATTERN,
        cues=_build_keyword_pattern("iban account konto compte cuenta"),
    ),
    PiiKind(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        usual_form=r"(?!000|666|9)...-(?!00)..-(?!0000)....",
        cues=_build_keyword_pattern("ssn security taxpayer"),
    ),
    PiiKind(
        "birth_date",
        r"(?<![\w.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![\w-])",
        cues=_build_keyword_pattern(
            "born birth birthday dob geboren naissance nacimiento"
        ),
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        gazetteer=f"^(?:{_API_KEY_PREFIXES})",
        cues=_build_keyword_pattern(
            "token key apikey secret password passwd bearer passwort contraseña"
        )
        + r"\W{1,5}$",
    ),
    PiiKind(
        "street_address",
        rf"(?<!\w)[0-9]{{1,5}} (?:\p{{Lu}}\p{{Ll}}++ ){{1,3}}(?:{'|'.join(_STREET_SUFFIXES.split())})(?!\p{{L}})",
        gazetteer=_build_keyword_pattern("Street Avenue Road Boulevard Lane"),
        cues=_build_keyword_pattern(
            "address lives live ship deliver adresse dirección"
        ),
    ),
    PiiKind(
        "spelled_email",
        r"(?<![\w.-])[\w.-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        needs_digit=False,
        needs_any=("[at]", "(at)"),
        usual_form=r".{1,250}[^A-Za-z][A-Za-z]{2,24}",
        gazetteer=_build_keyword_pattern(_EMAIL_PROVIDERS),
        cues=_EMAIL_CUES,
    ),
    PiiKind(
        "person",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}}){_NO_TITLE_LOOKBEHIND}(?: \p{{Lu}}\p{{Ll}}++{_NO_TITLE_LOOKBEHIND}){{1,2}}+",
        needs_digit=False,
        gazetteer=_build_keyword_pattern(_GIVEN_NAMES),
        cues=_build_keyword_pattern(f"{_TITLES} name signed") + r"(?: is)?\W{1,3}$",
    ),
)

BASE_PII_KINDS = tuple(kind.name for kind in PII_KINDS if kind.is_base)
