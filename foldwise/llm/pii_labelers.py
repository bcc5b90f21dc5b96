"""Patterns for candidate PII spans, and the regex, gazetteer and context labelers that vote on them."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

LABELERS = ("validity", "layout", "gazetteer", "context", "previous_word", "variety")
# Number of characters before a span that are used as its context.
CONTEXT_CHARACTERS = 40

# Common given names in English, German, French and Spanish.
_GIVEN_NAMES = (
    "Alice Ana Andrew Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emily "
    "Emma Hans James Jane Javier Jean Jennifer John José Juan Julia Klaus Laura Linda Lucas Luis Maria Marie Mary "
    "Michael Nicolas Olivia Patricia Paul Pedro Peter Pierre Richard Robert Sarah Sophie Stefan Susan Thomas William"
).split()
_TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra"
_PHONE_CUES = "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"
_EMAIL_CUES = "e-?mail|contact|write|reach|correo|courriel"
_PAYMENT_CUES = (
    "card|visa|mastercard|amex|account|iban|pay|paid|karte|konto|carte|tarjeta"
)
# Context words indicating that the following number or name is not PII.
_NON_PII_CUES = re.compile(
    r"\b(?:version|release|build|isbn|order|invoice|serial|commit|checksum|sha|md5)\b",
    re.I,
)
# Issuer prefixes of the major card networks.
_CARD_ISSUER_PREFIXES = "4|5[1-5]|2[2-7]|3[47]|6011|65"


def _extract_digits(span: str) -> str:
    return re.sub("[^0-9]", "", span)


def _is_valid_card_number(span: str) -> bool:
    digits = _extract_digits(span)[::-1]
    return (
        16 <= len(digits) <= 19
        and sum(sum(divmod(int(d) << i % 2, 10)) for i, d in enumerate(digits)) % 10
        == 0
    )


def _is_valid_ipv4(span: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in span.split(".")
    )


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one type of PII.

    `gate` is a fast RE2 prefilter, and `pattern` finds candidate spans in the texts that match it. Spans that pass
    the optional `valid` check are certain; types without one rely on the labelers' votes. `layout` is the expected
    format of a full span, `known` is a gazetteer of prefixes, and `cues` lists context keywords that precede a span.
    The search skips positions that follow a character matching `run`, where it would only fail again, which keeps
    it linear on long words.
    """

    name: str
    gate: str
    pattern: str
    layout: str
    known: str
    cues: str
    valid: Callable[[str], bool] | None = None
    run: str = "(?!)"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the (start, end) offsets of the leftmost non-overlapping matches of `pattern`."""
        match_regex = re.compile(self.pattern)
        search_regex = re.compile(f"(?<!{self.run})(?:{self.pattern})")
        position = 0
        while match := match_regex.match(text, position) or search_regex.search(
            text, position
        ):
            yield match.span()
            position = match.end()

    def _cued(self, context: str) -> int:
        return bool(re.search(rf"\b(?:{self.cues})\b", context, re.I)) - bool(
            _NON_PII_CUES.search(context)
        )

    def votes(self, span: str, context: str) -> tuple[int, ...]:
        """Return one vote per labeler in `LABELERS`: 1 for PII, -1 for not PII, 0 to abstain."""
        alnum_chars = "".join(filter(str.isalnum, span))
        return (
            0 if self.valid is None else 1 if self.valid(span) else -1,
            1 if len(span) < 256 and re.fullmatch(self.layout, span) else -1,
            1 if re.match(self.known, span) else 0,
            self._cued(context),
            self._cued("".join(re.findall(r"\w+", context)[-1:])),
            -1 if alnum_chars in (alnum_chars * 2)[1:-1] else 0,
        )


_NANP_PHONE_PATTERN = r"(?:\+1 )?(?:\([0-9]{3}\) |\b[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b"
_CAPITALISED_WORD_PATTERN = "[A-ZÀ-Þ][a-zß-ÿ]{1,20}"

PII_TYPES = (
    PiiType(
        "email",
        gate="@",
        pattern=r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        layout=r"\w[^@]*@.+\.[A-Za-z]{2,}",
        known=r"[^@]+@.+\.(?:com|org|net|edu|gov|io|de|fr|es|uk)$",
        cues=_EMAIL_CUES,
        valid=bool,
        run="[A-Za-z0-9._%+-]",
    ),
    PiiType(
        "ip",
        gate=r"\.[0-9]+\.[0-9]",
        pattern=r"[0-9]++(?:\.[0-9]++){3}",
        layout=r"[1-9][0-9]{0,2}(?:\.[0-9]{1,3}){3}",
        known=r"10\.|172\.|192\.168\.",
        cues="ip|host|server|client|address|login",
        valid=_is_valid_ipv4,
        run="[0-9]",
    ),
    PiiType(
        "card",
        gate="[0-9](?:[ -]?[0-9]){15}",
        pattern="[0-9](?:[ -]?[0-9]){15,}",
        layout="[0-9]{4}([ -]?)[0-9]{4}(?:\\1[0-9]{4}){2}",
        known=_CARD_ISSUER_PREFIXES,
        cues=_PAYMENT_CUES,
        valid=_is_valid_card_number,
    ),
    PiiType(
        "phone",
        gate=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        layout=r"\+[1-9][0-9]*+(?: ?\([0-9]+\))?(?:[ .-]?[0-9]++)*",
        known=r"\+(?:1|7|33|34|39|44|49|52|55|61|81|86|91)",
        cues=_PHONE_CUES,
        valid=lambda span: 8 <= len(_extract_digits(span)) <= 15,
    ),
    PiiType(
        "account",
        gate="[0-9](?:[ -]?[0-9]){11}",
        pattern=r"\b(?<![0-9][.-])(?:[0-9]{12,19}|(?:[A-Z]{2}[0-9]{2} ?(?:[A-Z]{4} ?)?)?[0-9](?:[ -]?[0-9]){11,29})\b",
        layout=r"[A-Z]{2}.+|[0-9]{4}([ -]?)(?:[0-9]{4}(?:\1[0-9]{4}){2}|[0-9]{6}\1[0-9]{5})",
        known=f"{_CARD_ISSUER_PREFIXES}|DE|FR|ES|GB|IT|NL|CH|AT|BE",
        cues=_PAYMENT_CUES,
    ),
    PiiType(
        "ssn",
        gate="-[0-9]{2}-[0-9]{4}",
        pattern=r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        layout="(?!000|666|9)...-(?!00)..-(?!0000)....",
        known="(?!)",
        cues="ssn|social security|tax",
    ),
    PiiType(
        "telephone",
        gate=r"[0-9]{2}\)?[ ./-][0-9]{2,4}[ .-]?[0-9]{2}",
        pattern=_NANP_PHONE_PATTERN
        + r"|(?:\([0-9]{2,5}\)|\b[0-9]{2,5})[ ./-][0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}\b",
        layout=_NANP_PHONE_PATTERN + "|0[1-9](?:[ /-]?[0-9]){8,9}",
        known="[(+]",
        cues=_PHONE_CUES,
    ),
    PiiType(
        "mailbox",
        gate=r"[\[(]at[\])]",
        pattern=r"\b[\w.-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]{1,63}){1,4}",
        layout=r".+\W[A-Za-z]{2,}",
        known=r".+\W(?:com|org|net|edu|gov|io|de|fr|es|uk)$",
        cues=_EMAIL_CUES,
    ),
    PiiType(
        "secret",
        gate=r"[0-9][\w-]{9}|[\w-]{10}[0-9]|AKIA",
        pattern=r"(?<![\w-])(?=[A-Za-z_-]*+[0-9]|AKIA)(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+",
        layout=r"[0-9a-f]{32,}|[A-Z0-9]{20}|(?=.*[a-z])(?=.*[A-Z])(?:[a-z]{2,4}[_-]){0,2}[A-Za-z0-9]{20,}",
        known="AKIA|AIza|gh[pousr]_|sk[_-]|xox[abp]-",
        cues="token|key|api_key|apikey|secret|password|passwd|bearer",
    ),
    PiiType(
        "name",
        gate=rf"(?:(?:{_TITLES})\.|[A-ZÀ-Þ][a-zß-ÿ]+) [A-ZÀ-Þ][a-zß-ÿ]",
        pattern=rf"\b(?:(?:{_TITLES})\.? {_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN})?"
        rf"|{_CAPITALISED_WORD_PATTERN} (?!(?:{_TITLES}|{'|'.join(_GIVEN_NAMES)})\.? [A-ZÀ-Þ]){_CAPITALISED_WORD_PATTERN})\b",
        layout=rf"(?:{_TITLES}|{'|'.join(_GIVEN_NAMES)})\.? .+",
        known=rf"(?:\S+ )?(?:{'|'.join(_GIVEN_NAMES)})\b",
        cues="name|named|dear|signed|patient|customer|heiße|appelle|llamo",
    ),
)
