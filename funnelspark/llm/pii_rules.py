"""Candidate patterns and labelling rules for each kind of PII.

Patterns use possessive quantifiers and match only from the start of a character run, so matching
takes linear time and constant stack space on any text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers, written as regex alternations.
GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Andrea|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Claire|Daniel|David|Elena|"
    "Elizabeth|Emily|Emma|Fatima|François|Hans|Isabel|James|Jane|Javier|Jean|Jennifer|Jessica|John|"
    "José|Juan|Julia|Jürgen|Karen|Klaus|Laura|Linda|Lisa|Lucía|Luis|Manuel|Maria|María|Marie|Mary|"
    "Michael|Michel|Mohammed|Monika|Nathalie|Olga|Patricia|Paul|Peter|Petra|Philippe|Pierre|Priya|"
    "Richard|Robert|Sabine|Sarah|Sophie|Stefan|Susan|Thomas|Ursula|Wei|William|Wolfgang|Yuki"
)
TITLES = "Mr|Mrs|Ms|Mx|Dr|Prof|Herr|Frau|Mme|Sr|Sra"
GREETINGS = "Ask|Call|Contact|Dear|Hello|Hi|Meet|Thanks"
INSTITUTIONS = (
    "Bank|Company|Corp|Foundation|GmbH|Inc|Institute|License|Ltd|Public|University"
)
STREET_TYPES = "Avenue|Boulevard|Court|Drive|Lane|Place|Road|Square|Street"
MAIL_PROVIDERS = "gmail|gmx|hotmail|icloud|orange|outlook|proton|web|yahoo"
ROLE_MAILBOXES = "admin|contact|info|no-?reply|sales|support|webmaster"
KEY_PREFIXES = "AKIA|AIza|gh[pousr]_|glpat-|[ps]k[-_]|xox[abp]-"
SERIAL_CUES = "build|invoice|isbn|order|part|ref|serial|sku|tracking|version"
PHONE_CUES = "call|fax|mobile|phone|tel|telefon|teléfono|téléphone"
UNITS = "bytes|dollars|eur|euros|items|kg|km|units|usd"


@dataclass(frozen=True)
class Labeller:
    """A regex labelling function: negative if `against` matches, else positive if `favours` does."""

    favours: str | None = None
    against: str | None = None

    def vote(self, text: Column) -> Column:
        """Return 1 (positive), -1 (negative) or 0 (abstain)."""
        vote = text.rlike(self.favours).cast("int") if self.favours else F.lit(0)
        return (
            F.when(text.rlike(self.against), -1).otherwise(vote)
            if self.against
            else vote
        )


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Candidates are matches of `pattern` in texts that match the `needs` prefilter. A candidate that
    passes the `check` validator is a base span, which counts as PII regardless of the votes. If set,
    `check` also serves as the format labeller. `before` and `after` vote on the surrounding context.
    """

    name: str
    pattern: str
    needs: str = "[0-9]"
    check: Callable[[Column], Column] | None = None
    format: Labeller = Labeller()
    gazetteer: Labeller = Labeller()
    before: Labeller = Labeller()
    after: Labeller = Labeller(against=rf"(?iu)^ ?({UNITS})\b")

    def votes(self, text: Column, before: Column, after: Column) -> Column:
        """Return the labellers' votes on a candidate, in `LABELLER_ACCURACIES` order."""
        format_vote = (
            self.check(text).cast("int") * 2 - 1
            if self.check
            else self.format.vote(text)
        )
        context_votes = self.before.vote(before), self.after.vote(after)
        return F.array(format_vote, self.gazetteer.vote(text), *context_votes)


# Prior accuracy of each labeller, before re-estimation from the corpus.
LABELLER_ACCURACIES = {"format": 0.9, "gazetteer": 0.75, "before": 0.8, "after": 0.7}


def _cue_labeller(positive_cues: str, negative_cues: str = SERIAL_CUES) -> Labeller:
    """Build a labeller that looks for a cue in the three words preceding the candidate."""
    return Labeller(
        *(
            rf"(?iu)(?<!\pL)({cues})([^\pL\n.]+\pL+){{0,2}}[^\pL\pN\n]*$"
            for cues in (positive_cues, negative_cues)
        )
    )


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _is_ip_address(text: Column) -> Column:
    octets = F.split(text, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card_number(text: Column) -> Column:
    """Check for 12 to 19 digits with a valid Luhn sum (every second digit from the right doubled)."""
    luhn_digits = F.transform(
        F.split(F.reverse(_extract_digits(text)), ""),
        lambda digit, i: F.when(i % 2 == 0, digit)
        .otherwise(F.translate(digit, "0123456789", "0246813579"))
        .cast("int"),
    )
    passes_luhn = (
        F.aggregate(luhn_digits, F.lit(0), lambda acc, digit: acc + digit) % 10 == 0
    )
    return F.length(_extract_digits(text)).between(12, 19) & passes_luhn


# Base kinds come first. Spans with the same start offset are sorted in this order.
PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        check=lambda text: F.lit(True),
        gazetteer=Labeller(rf"(?i)@({MAIL_PROVIDERS})\.", rf"(?i)^({ROLE_MAILBOXES})@"),
        before=_cue_labeller("contact|correo|courriel|e-?mail|mail|write"),
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        check=_is_ip_address,
        gazetteer=Labeller(against=r"^(0|10|127|192\.168|255)\."),
        before=_cue_labeller("address|client|host|ip|login|server"),
    ),
    PiiKind(
        "card",
        # Shorter digit runs would fail validation, and excluding them affects no other match.
        r"[0-9](?:[ -]?[0-9]){11,}+",
        check=_is_card_number,
        gazetteer=Labeller(
            r"^(4\d|5[1-5]|6[05])\d\d([ -]?\d{4}){3}$|^3[47]([ -]?\d){13}$"
        ),
        before=_cue_labeller("amex|card|carte|karte|mastercard|tarjeta|visa"),
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        check=lambda text: F.length(_extract_digits(text)).between(9, 15),
        gazetteer=Labeller(r"^\+(1|33|34|44|49|52|81|86|91)[ (.-]"),
        before=_cue_labeller(PHONE_CUES),
    ),
    PiiKind(
        "local_phone",
        r"[(0-9](?<![\w.+(-].)(?:(?<=\()\d{2,5}\) ?|\d{2,4}[ ./-])"
        r"\d{3,4}[ .-]\d{4}(?![\w-]|[ .]\d)",
        format=Labeller(r"^\(\d{3}\) \d{3}-\d{4}$"),
        gazetteer=Labeller(against=r"^\(?0?(800|888)\D"),
        before=_cue_labeller(PHONE_CUES),
    ),
    PiiKind(
        "national_id",
        r"\d(?<![\w-].)\d\d-\d\d-\d{4}(?![\w-])",
        format=Labeller(".", r"^(000|666|9)|-00-|-0000$"),
        before=_cue_labeller("id|passport|security|ssn|taxpayer"),
    ),
    PiiKind(
        "birth_date",
        r"\d(?<![\w./-].)(?:\d{3}-\d\d-\d\d|\d?[./]\d\d?[./]\d{4})(?!\w)",
        before=_cue_labeller(
            "birth|birthday|born|dob|geboren|nacid[ao]|née?", "due|published|updated"
        ),
    ),
    PiiKind(
        "address",
        r"\d(?<![\w.-].)\d{0,4}+(?: \p{Lu}\p{Ll}++){2,3}",
        gazetteer=Labeller(rf" ({STREET_TYPES})\b"),
        before=_cue_labeller("address|lives|living|resides|ship"),
        after=Labeller(r"^,? (Apt|Flat|Suite)\b|^, \p{Lu}\p{Ll}+,? (\p{Lu}{2} )?\d{5}"),
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[a-zA-Z_-]*+\d)(?=[\d_-]*+[a-zA-Z])[\w-]++",
        format=Labeller(against=r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$"),
        gazetteer=Labeller(f"^({KEY_PREFIXES})"),
        before=_cue_labeller(
            "apikey|bearer|key|passwd|password|secret|token", "checksum|commit|hash|sha"
        ),
    ),
    PiiKind(
        "name",
        # Two capitalised words with an optional title or initial, excluding a leading greeting.
        rf"\p{{Lu}}(?<!\pL.)\p{{Ll}}++(?=\.? \p{{Lu}})(?<!{GREETINGS})"
        rf"(?:(?<={TITLES})\.?(?: \p{{Lu}}\p{{Ll}}++)?| \p{{Lu}}\.)? \p{{Lu}}\p{{Ll}}++",
        needs=" ",
        format=Labeller(rf"^({TITLES})\.? | \p{{Lu}}\. ", r"^(\pL++) \1$"),
        gazetteer=Labeller(
            rf"(^| )({GIVEN_NAMES}) ", rf"\b({INSTITUTIONS}|{STREET_TYPES})\b"
        ),
        # A single-space context indicates an adjacent candidate, as in a title-case heading.
        before=Labeller(
            rf"(?iu)\b({GREETINGS}|name is|name:|signed by)\s+$", r"\bthe $|^ $"
        ),
        after=Labeller(
            r"^,? (lives|said|says|was born|wrote)\b", rf"^ ({INSTITUTIONS})\b|^ $"
        ),
    ),
)
