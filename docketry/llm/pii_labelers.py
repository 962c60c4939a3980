"""PII candidate patterns, validation rules, and the labelers that vote on each candidate.

A candidate is a row of ``kind``, ``value``, ``valid``, and the lowercased context ``before`` and ``after`` the match.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketry.llm.decontamination import COMMON_SENTENCE_STARTERS

# Each base kind is searched for separately. Possessive quantifiers and lookbehinds keep matching linear and prevent
# stack overflows on long runs, without changing what the patterns match.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Words that introduce a name. Like common sentence starters, they are excluded from the name itself.
_SALUTATIONS = "mr mrs ms miss dr prof dear hi hello contact call ask thanks herr frau monsieur madame señor".split()
_NON_NAME_PATTERN = "|".join(
    map(str.capitalize, _SALUTATIONS + COMMON_SENTENCE_STARTERS)
)

_STREET_WORDS = "Street St Avenue Ave Road Rd Boulevard Blvd Lane Ln Drive Court Place Square Way Terrace".split()
_PROPER_NOUN_PATTERN = r"\p{Lu}\p{Ll}++"

# Access key prefixes of well-known services.
_KEY_PREFIXES = "AKIA|AIza|gh[pos]_|[sp]k_(?:live|test)_|xox[abp]-"
_LETTERS_AND_DIGITS_LOOKAHEAD = "(?=[A-Za-z_-]{0,64}+[0-9])(?=[0-9_-]{0,64}+[A-Za-z])"

# Extended kinds only produce candidates for the classifier. They share one regex; the first matching alternative wins.
EXTENDED_PATTERNS = {
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "localphone": r"(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}",
    "birthdate": r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}",
    "address": rf"[0-9]{{1,5}}(?:\x20{_PROPER_NOUN_PATTERN}){{2,4}}",
    "secret": rf"(?:(?={_KEY_PREFIXES})|{_LETTERS_AND_DIGITS_LOOKAHEAD})[A-Za-z0-9][A-Za-z0-9_-]{{7,}}+",
    "name": rf"(?={_PROPER_NOUN_PATTERN}\x20\p{{Lu}})(?!(?:{_NON_NAME_PATTERN})\b){_PROPER_NOUN_PATTERN}(?:\x20{_PROPER_NOUN_PATTERN}){{1,2}}",
}
COMBINED_EXTENDED_PATTERN = (
    rf"(?<![\p{{L}}0-9_-])(?:{'|'.join(EXTENDED_PATTERNS.values())})(?![\p{{L}}0-9])"
)

PII_KINDS = [*BASE_PATTERNS, *EXTENDED_PATTERNS]

# Common given and family names in English, German, French and Spanish.
GIVEN_NAMES = """
    alice ana andrea andrew anna anne barbara carlos carmen charles claire daniel david elizabeth emily emma hans helen
    james jane javier jean jennifer john josé joseph juan julia karen klaus laura linda lisa lucía luis maria maría
    marie mark mary michael miguel paul peter petra pierre richard robert sarah sophie stefan susan thomas william
""".split()
FAMILY_NAMES = """
    anderson becker bernard brown clark davis dubois durand fernández fischer garcia garcía gonzález hoffmann jackson
    johnson jones lee lefebvre lópez martin martínez meyer miller moore moreau müller petit pérez rodríguez sánchez
    schmidt schneider smith taylor thompson wagner walker weber white williams wilson
""".split()

# Capitalised words that name an institution, a work or a place rather than a person.
NON_PII_WORDS = """
    act airport association bank city college commons company corporation county foundation general group hospital inc
    institute lake licence license ltd museum national new north public river school software south states the united
    university
""".split()

# Context keywords that indicate a candidate's kind when they appear shortly before it.
_PII_CUES = {
    "email": "e-?mail|contact|write to|reach",
    "ip": "ip|client|host|logged in from",
    "card": "card|visa|mastercard|amex|payment",
    "phone": "phone|tel|call|mobile|cell|fax",
    "ssn": "ssn|social security",
    "localphone": "phone|tel|call|mobile|cell|fax",
    "birthdate": "born|dob|birthday|date of birth|geboren|née? le|nacid[oa]",
    "address": "address|lives? at|ship to|resides? at",
    "secret": "password|passwd|pwd|token|secret|api[ _-]?key|access[ _-]?key|bearer",
    "name": "|".join(
        [*_SALUTATIONS, "name", "signed", "regards", "sincerely", "patient"]
    ),
}
_NON_PII_CUES = "version|release|build|commit|checksum|sha|md5|isbn|order|invoice|part|serial|sku|model|published"


def _is_luhn_valid(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), weight_digit
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def is_valid_match(kind: Column, value: Column) -> Column:
    """Return whether a base pattern match passes validation for its kind, or null for extended kinds."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    valid_octets = F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", valid_octets)
        .when(
            kind == "card",
            F.when(F.length(digits).between(13, 19), _is_luhn_valid(digits)).otherwise(
                False
            ),
        )
        .when(kind == "phone", F.length(digits).between(9, 15))
    )


def _vote(personal: Column | bool = False, impersonal: Column | bool = False) -> Column:
    return F.when(F.lit(impersonal), -1).when(F.lit(personal), 1).otherwise(0)


def _ends_with_cue(cues: str) -> Column:
    return F.col("before").rlike(
        rf"(?<!\p{{L}})(?:{cues})(?:\P{{L}}++\p{{L}}{{1,6}}+){{0,2}}\P{{L}}*+$"
    )


def build_labelers() -> dict[str, Column]:
    """Build each labeler's vote expression: 1 for PII, -1 for non-PII, 0 to abstain."""
    kind, value = F.col("kind"), F.col("value")
    words = F.split(F.lower(value), " ")
    is_name = kind == "name"
    is_secret = kind == "secret"
    has_cue = F.coalesce(
        *(
            F.when(kind == name, _ends_with_cue(cues))
            for name, cues in _PII_CUES.items()
        )
    )
    invalid_patterns = {"ssn": "^(?:000|666|9)|-00-|0000$", "localphone": r"^\(?[01]"}
    malformed = F.coalesce(
        *(
            F.when(kind == name, value.rlike(pattern))
            for name, pattern in invalid_patterns.items()
        )
    )
    looks_random = F.regexp_count(value, F.lit("[A-Za-z][0-9]")) >= 3
    return {
        "regex_check": _vote(F.col("valid") | ~malformed, ~F.col("valid") | malformed),
        "regex_key_prefix": _vote(
            is_secret & value.rlike(f"^(?:{_KEY_PREFIXES}).{{12}}")
        ),
        "regex_random_looking": _vote(
            is_secret & looks_random & (F.length(value) >= 16)
        ),
        "regex_placeholder": _vote(
            impersonal=value.rlike("(?i)x{4}|0{6}|1234567|123-45-|your_|changeme|lorem")
        ),
        "gazetteer_given_name": _vote(is_name & F.get(words, 0).isin(GIVEN_NAMES)),
        "gazetteer_family_name": _vote(
            is_name & F.element_at(words, -1).isin(FAMILY_NAMES)
        ),
        "gazetteer_impersonal": _vote(
            impersonal=F.arrays_overlap(words, F.lit(NON_PII_WORDS))
        ),
        "gazetteer_street": _vote(
            (kind == "address")
            & F.arrays_overlap(F.split(value, " "), F.lit(_STREET_WORDS))
        ),
        "context_cue": _vote(has_cue),
        "context_impersonal_cue": _vote(impersonal=_ends_with_cue(_NON_PII_CUES)),
        "context_speech": _vote(
            is_name
            & F.col("after").rlike(
                r"^,? (?:said|says|wrote|told|asked|was born|aged)\b"
            )
        ),
    }


def build_shape_features() -> dict[str, Column]:
    """Build shape features that the classifier can learn from but that no labeler votes on."""
    return {
        "long": F.length("value") >= 20,
        "quoted": F.col("before").rlike("[\"']$"),
        "assigned": F.col("before").rlike("[:=] ?[\"']?$"),
        "opens_sentence": F.col("before").rlike(r"(?:^|[.!?] |\n)\z"),
    }
