"""PII candidate patterns and the labelers that vote on each match.

Every pattern runs in linear time and constant stack space, so a megabyte of digits or letters is
safe. There are three families of labelers, each with one positive and one negative labeler:

* regex: the match has the strict format of its kind, or is a placeholder or malformed.
* gazetteer: the match contains a known PII indicator, such as a given name, or a known benign value.
* context: the preceding words are a cue for PII, or for something else.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import let

CONTEXT_CHARS = 32

# Labeler name to polarity (True votes for PII). A labeler's position is its bit in the evidence mask.
LABELERS = {
    "strict_form": True,
    "false_form": False,
    "listed_telltale": True,
    "listed_harmless": False,
    "announced": True,
    "explained_away": False,
}
# Features with no polarity. The classifier learns their weights; their bits follow the vote bits.
SPAN_FEATURES = (
    "has_digit",
    "has_capital",
    "is_long",
    "starts_sentence",
    "follows_sign",
)

# Common given names in English, French, German and Spanish.
GIVEN_NAMES = (
    "Alice Ana Andreas Anna Anne Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David "
    "Elena Elizabeth Emily Emma François Hans Isabel James Jane Javier Jean Jennifer Jessica John "
    "José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Luis Manuel Maria María Marie Mary "
    "Matthew Michael Michel Monika Nathalie Nicolas Patricia Paul Pedro Peter Philippe Pierre "
    "Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"
)
# Capitalised words indicating that a word pair names a place, an organisation or a licence.
NON_PERSON_NAME_WORDS = (
    "Airport Avenue Bank City College Company Corporation County Foundation General Hospital "
    "Institute License Museum National New Park Public Road School Software Street The United "
    "University"
)
# Cue words indicating that the following number or code is not PII.
NON_PII_CUES = (
    "build checksum commit digest hash invoice isbn md5 order release sha sku version"
)


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _ends_with_cue(left_context: Column, cues: str) -> Column:
    """Check whether ``left_context`` ends with a cue word, allowing up to three filler words after it."""
    fillers = _regex_alternation("address at is me no number on to us")
    return left_context.rlike(
        rf"(?iu)(?<!\p{{L}}){_regex_alternation(cues)}(?:\W+{fillers}){{0,3}}\W*\z"
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}\z")


def _is_card(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def weight_digit(digit: Column, i: Column) -> Column:
            doubled = F.translate(digit, "0123456789", "0246813579")
            return F.when(i % 2 == 1, doubled).otherwise(digit).cast("int")

        terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
        has_valid_checksum = (
            F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
        )
        return F.when(F.length(digits).between(16, 19), has_valid_checksum).otherwise(
            False
        )

    return let(_extract_digits(value), passes_luhn)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1


def _make_pattern_validator(pattern: str) -> Callable[[Column], Column]:
    """Build a validator that returns true if ``pattern`` matches and null (abstain) otherwise."""
    return lambda value: F.when(value.rlike(pattern), True)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one PII format.

    ``is_valid`` returns true, false, or null to abstain. A valid match of a ``certain`` kind is PII
    regardless of the votes. ``needs`` is a cheap prefilter regex; only texts that match it are searched.
    """

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    cues: str
    telltale: str | None = None
    harmless: str | None = None
    certain: bool = False
    needs: str = "[0-9]"

    def evidence(self, value: Column, is_valid: Column, left_context: Column) -> Column:
        """Encode a match's labeler votes and features as a bitmask."""
        no_vote = F.lit(False)
        conditions = {
            "strict_form": is_valid,
            "false_form": ~is_valid
            | value.rlike(r"(?i)(\w)\1{5}|1234567|changeme|\*{3}|\$\{"),
            "listed_telltale": value.rlike(self.telltale) if self.telltale else no_vote,
            "listed_harmless": value.rlike(self.harmless) if self.harmless else no_vote,
            "announced": _ends_with_cue(left_context, self.cues),
            "explained_away": _ends_with_cue(left_context, NON_PII_CUES),
            "has_digit": value.rlike("[0-9]"),
            "has_capital": value.rlike(r"\p{Lu}"),
            "is_long": F.length(value) >= 16,
            "starts_sentence": left_context.rlike(r"(?:^|[.!?\n]) *\z"),
            "follows_sign": left_context.rlike("[:=][ \"']*\\z"),
        }
        names = [*LABELERS, *SPAN_FEATURES]
        bits = [
            F.when(conditions[name], 1 << bit).otherwise(0)
            for bit, name in enumerate(names)
        ]
        return sum(bits[1:], bits[0])


_PHONE_CUES = (
    "call cell fax mobile phone reach tel telefon teléfono telephone téléphone"
)
_MAIL_CUES = "contact correo courriel email mail reach write"
_SECRET_CUES = "apikey bearer contraseña key passwd password passwort pwd secret token"
_TITLES = "dear dr frau herr mme mr mrs ms prof sr sra"
_STREET_SUFFIX_PATTERN = _regex_alternation(
    "Avenue Ave Boulevard Blvd Drive Lane Road Rd Street St"
)
_PROPER_NOUN_PATTERN = r"\p{Lu}\p{Ll}{1,24}+"

PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        _MAIL_CUES,
        telltale="(?i)@"
        + _regex_alternation("aol gmail gmx hotmail icloud mail outlook proton yahoo"),
        harmless="(?i)^"
        + _regex_alternation("admin info no-reply noreply postmaster sales support")
        + "@",
        certain=True,
        needs="@",
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ip,
        "client from host ip login server",
        harmless=r"^(?:0\.0\.0\.0|127\.|255\.255\.)",
        certain=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        _is_card,
        "amex card carte credit debit karte mastercard tarjeta visa",
        telltale="^(?:3[47]|4|5[1-5]|6011|65)",
        certain=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
        _PHONE_CUES,
        telltale=r"^\+" + _regex_alternation("1 33 34 39 44 49 52 55 61 81 86 91"),
        certain=True,
    ),
    PiiKind(
        "phone",
        r"[(0-9](?<![\w.+-].)(?:[0-9]{3}\) ?|[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        _make_pattern_validator(
            r"^(?:\([2-9]..\) ?[2-9]..[ -]|[2-9]..([.-])[2-9]..\1)"
        ),
        _PHONE_CUES,
        harmless=r"^\(?8(?:00|33|44|55|66|77|88)",
    ),
    PiiKind(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?\[at\] ?[\w-]++(?:(?: ?\[dot\] ?|\.)[\w-]++)++",
        lambda value: F.lit(True),
        _MAIL_CUES,
        needs=r"\[at\]",
    ),
    PiiKind(
        "national_id",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda value: ~value.rlike(r"^(?:000|666|9)|-00-|-0000"),
        "id security ssn taxpayer",
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        _is_iban,
        "account compte cuenta iban konto",
        telltale="^" + _regex_alternation("AT BE CH DE ES FR GB IE IT NL PL PT"),
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[A-Z]{16}|[A-Za-z_-]*+[0-9])[\w-]{16,}+",
        _make_pattern_validator(
            r"^(?=.*[0-9])(?=.*[a-z])(?:[0-9a-f]{32,}+\z|(?=.+[A-Z]).{24})"
        ),
        _SECRET_CUES,
        telltale=r"^(?:A[KS]IA[A-Z0-9]{16}\z|AIza|gh[ops]_|glpat-|[ps]k_live_|sk-|xox[abp]-)",
        needs="[0-9A-Z](?:(?<=[0-9])|[A-Z]{15})",
    ),
    PiiKind(
        "password",
        r"""(?<=(?:[Pp]assword|PASSWORD)[=:][ "']{0,2})[^\s"']{6,}+""",
        _make_pattern_validator(r"^(?=.*[0-9])(?=.*\p{L})"),
        _SECRET_CUES,
        harmless="(?i)^"
        + _regex_alternation(
            "example hidden optional password redacted required string"
        ),
        needs="[=:](?<=assword.|ASSWORD.)",
    ),
    PiiKind(
        "address",
        rf"[0-9](?<!\w.)[0-9]{{0,4}} (?:{_PROPER_NOUN_PATTERN} ){{1,3}}{_STREET_SUFFIX_PATTERN}(?!\p{{L}})",
        _make_pattern_validator("^[1-9]"),
        "address adresse dirección lives resides ship",
        telltale=_regex_alternation("Avenue Boulevard Road Street"),
    ),
    PiiKind(
        "name",
        rf"{_PROPER_NOUN_PATTERN}(?<!\b(?i:{_regex_alternation(_TITLES)})) (?:\p{{Lu}}\. )?{_PROPER_NOUN_PATTERN}(?!\p{{L}}| \p{{Lu}})",
        lambda value: F.when(value.rlike(r"^(\S+) \1\z"), False),
        f"{_TITLES} name named nom nombre patient regards signed sincerely",
        telltale=f"^{_regex_alternation(GIVEN_NAMES)} ",
        harmless=rf"\b{_regex_alternation(NON_PERSON_NAME_WORDS)}\b",
        needs=r"\p{Lu}",
    ),
)
