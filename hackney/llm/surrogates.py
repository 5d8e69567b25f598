"""Replace personal data by surrogates of the same type and format.

E-mail addresses, phone numbers, card, account and identity numbers, IP addresses,
access tokens, passwords and personal names are found in whole texts.  A name is found by its
listed given name or by the title in front of it, and then wherever it comes again in
that text.  A secret key decides each surrogate, and the same entity gets the same one
everywhere, so references stay intact across documents and spellings.

Surrogates come from keyed permutations: each character is replaced within its own
class (digit, vowel, consonant, script), and given names within their gender and
script.  A permutation never gives two entities one surrogate and leaves none as it
is, at any corpus size and without a shared table.  Every document's replacements are still checked, and
collisions are reported.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.common import read_documents
from hackney.llm.given_names import GIVEN_NAMES

ROUNDS = 6
DIGITS = "0123456789"
HEX_CLASSES = defaultdict(str, {c: group for group in (DIGITS, "abcdef") for c in group})
# Letters that replace each other: vowels and consonants of each script.
LETTERS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "äöü", "áéíóú", "àèùâêîôû", "ñçćčđłńřśšźżž",
           "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ"]


class CharacterClasses(dict):
    """The characters that may replace each one; empty for all but letters and digits.

    Letters outside ``LETTERS`` form classes with those of the same kind (small letters
    with a capital, those without, and letters without case) in their 128 code points,
    which belong to one script.
    """

    def __missing__(self, character: str) -> str:
        first = ord(character) & ~127
        kind = letter_kind(character)
        members = kind and "".join(
            c for c in map(chr, range(first, first + 128)) if letter_kind(c) == kind and c not in LISTED
        )
        self |= dict.fromkeys(members or character, members)
        return members


def letter_kind(character: str) -> str:
    if not character.isalpha():
        return ""
    if not character.islower():
        return "caseless"
    capital = character.upper()
    return "paired" if len(capital) == 1 and capital != character and capital.lower() == character else "small"


LISTED = {letter: letters for letters in [DIGITS, *LETTERS] for letter in letters}
CLASS_OF = CharacterClasses(LISTED)

NAMES = {name for names in GIVEN_NAMES.values() for name in names.split()}

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+")
IP = rf"{OCTET}(?:\.{OCTET}){{3}}(?!\d|\.\d)"
# What may stand between two digits of a phone number.
BREAK = r"(?:\)?(?: ?[-–./] ?|[ \xa0])\(?|[()])?"
PHONES = [
    # International: 11 digits for codes 1 and 7, otherwise 8 to 15.
    rf"(?:\+|(?<!\w)00)[17](?:{BREAK}\d){{10}}(?!\d)",
    rf"(?:\+|(?<!\w)00)[2-689](?:{BREAK}(?!(?<!\d){IP})\d){{7,14}}(?!\d)",
    # National with a leading zero, 9 to 12 digits; dates are none.
    rf"(?<!\w)(?<!\d[-./,:])(?!\d\d(?:-\d\d-|\.\d\d\.|/\d\d/)\d{{4}})\(?0[1-9](?:{BREAK}\d){{7,10}}(?!\d)",
    # Ten digits in a row, as in North America, and nine in pairs, as in Spain.
    r"(?<!\w)(?<!\d[-./,:])1?[2-9]\d\d[2-9]\d{6}(?!\w|[.,]\d)",
    r"(?<!\w)(?<!\d[-./,:])[6-9]\d\d(?:[ .-]\d\d){3}(?![ .-]?\d)",
    r"(?:(?:\+\d{1,3}|(?<![\w.,-])1)[ .-]?)?(?:\(\d{2,4}\) ?|(?<!\d)\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?!\d)",
]
NUMBER = re.compile(
    rf"(?P<ip>(?<![\d.]){IP})"
    r"|(?P<card>(?<!\d)(?!00\d{0,13}(?!\d))(?:\d{13,19}|\d{4}([ -])\d{4}\3\d{4}\3\d{1,7})(?!\d))"
    r"|(?P<identity>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))"
    rf"|(?P<phone>{'|'.join(PHONES)})"
)
IBAN = re.compile(r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?!\w)")
# Checked further by whether it parses.
IPV6 = re.compile(r"(?<![\w:.])(?:[\da-fA-F]{1,4})?(?::{1,2}[\da-fA-F]{1,4}){2,7}(?![\w:])")
NUMBER_START = re.compile(r"[+(\d]")
# Country codes of one and two digits; all others have three.
COUNTRY = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")

ASSIGNMENT = re.compile(r"[=:]")
# After a sure name any value is secret; after another one, only what looks like a token.
SECRET_NAME = re.compile(
    r"(?i)(?:(?P<sure>passw(?:or[dt])?|passwd|passcode|passphrase|pwd|kennwort|mot de passe|contraseña|пароль"
    r"|(?:api|access|auth|client|private|secret)[ _-]?(?:key|token|secret))|token|secret|key)[\"']?\s*$"
)
SECRET = re.compile(r"""[=>]?(\s*)(?:"([^"\n]+)"|'([^'\n]+)'|["']?(\S*[^\s.,;)\]}"'<>]))""")
SYMBOLS = "!#$%&*+-/=?@^_~"

CAPITAL = "".join(c for c in map(chr, range(0x530)) if c.isupper())
NAME_WORD = rf"[{CAPITAL}]\w+(?:['’][{CAPITAL}]\w+|-\w+)*|[{CAPITAL}]['’][{CAPITAL}]\w+"
CAPITALIZED = re.compile(rf"(?<!\w)(?:{NAME_WORD})")
GAP = r"(?>(?=\s)[^\S\n]*\n?[^\S\n]*)"
PARTICLES = "al|bin|da|de|del|della|den|der|di|do|dos|du|el|ibn|la|le|ten|ter|van|von|zu|zur"
NEXT_NAME = re.compile(
    rf"{GAP}(?:[{CAPITAL}]\.{GAP}){{0,3}}(?:(?i:{PARTICLES}){GAP}|[dl]['’]){{0,3}}({NAME_WORD})"
)
TITLES = {
    form + dot
    for title in ("mr mrs ms miss mister sir madam dr doctor prof professor herr herrn frau doktor monsieur madame "
                  "mademoiselle mme mlle docteur señor señora señorita sr sra srta don doña doctora signor signora "
                  "господин госпожа").split()
    for form in (title, title.capitalize(), title.upper()) for dot in ("", ".")
} | {"M."}
# Words that are capitalised at the start of a sentence or in a heading, but are no names.
COMMON_WORDS = {
    form
    for word in ("a all also an and are as at be but by can did do does for from had has have he her his how i if in is "
                 "it its my no not of on or our she so that the their then they this to was we were what when where who "
                 "why will with would you your aber als am auf aus bei das dem den der des die ein eine er es für hat "
                 "ich im ist mit nach nicht oder sie sind und von war was wenn wie wir zu au aux avec ce dans de du elle "
                 "en est et il je la le les mais nous ou par pas pour que qui sur un une vous al como con del el los las "
                 "no para pero por se su una y в и из как на не но он она они от по с что это я").split()
    for form in (word.capitalize(), word.upper())
}


class SurrogateMaker:
    """Keyed permutations of entities; equal keys give equal surrogates."""

    def __init__(self, key: bytes):
        self._key = hashlib.blake2b(key, digest_size=32).digest()
        self._next_names: dict[str, str] = {}
        for names in GIVEN_NAMES.values():
            order = sorted(names.split(), key=lambda name: hashlib.blake2b(name.encode(), key=self._key).digest())
            self._next_names |= dict(zip(order, [*order[1:], order[0]]))

    def permute(self, kind: str, values: list[int], sizes: list[int]) -> list[int]:
        """A keyed permutation of all lists with ``values[i] < sizes[i]`` that moves each one.

        A list is shuffled, replaced by the one that follows it in counting order, and the
        shuffle is undone, so no list can stay in place.
        """
        if all(size == 1 for size in sizes):
            return list(values)
        shuffled = self._shuffle(kind, values, sizes, 1)
        for place, size in enumerate(sizes):
            shuffled[place] = (shuffled[place] + 1) % size
            if shuffled[place]:
                break
        return self._shuffle(kind, shuffled, sizes, -1)

    def _shuffle(self, kind: str, values: list[int], sizes: list[int], direction: int) -> list[int]:
        """Even and odd places take turns: one half is shifted by amounts that depend
        on the other half only, so each round can be undone."""
        values = list(values)
        context = f"{kind}:{sizes}".encode()
        for turn in range(ROUNDS)[::direction]:
            fixed = bytes(b for value in values[turn % 2:: 2] for b in value.to_bytes(2, "little"))
            moved = range(1 - turn % 2, len(values), 2)
            stream = hashlib.shake_256(self._key + bytes([turn]) + context + b":" + fixed).digest(2 * len(moved))
            for at, place in enumerate(moved):
                shift = int.from_bytes(stream[2 * at: 2 * at + 2], "little")
                values[place] = (values[place] + direction * shift) % sizes[place]
        return values

    def characters(self, kind: str, text: str, classes: dict[str, str] = CLASS_OF) -> str:
        """Replace each letter and digit within its class; keep case and all else."""
        lower = [c.lower() if len(c.lower()) == 1 else c for c in text]
        places = [i for i, c in enumerate(lower) if len(c) == 1 and classes[c]]
        groups = [classes[lower[i]] for i in places]
        frame = "".join("." if len(c) == 1 and classes[c] else c for c in lower)
        moved = self.permute(
            f"{kind}:{frame}:{groups}", [g.index(lower[i]) for i, g in zip(places, groups)], [len(g) for g in groups]
        )
        out = list(text)
        for i, group, value in zip(places, groups, moved):
            out[i] = group[value].upper() if text[i].isupper() else group[value]
        return "".join(out)

    def email(self, text: str) -> str:
        address, _, ending = text.rpartition(".")
        return f"{self.characters('email', address)}.{ending}"

    def number(self, kind: str, text: str, kept: Callable[[str], object] = bool) -> str:
        """Replace all digits of a number, or those of a phone number after its country code.

        Separators stay, so one number in two notations gets one surrogate.  The
        permutation is repeated until ``kept`` agrees with the original.
        """
        start = phone_prefix(text) if kind == "phone" else 0
        wanted, moved = kept(text), text
        while True:
            digits = re.sub(r"\D", "", moved)
            following = iter(digits[:start] + self.characters(kind, digits[start:]))
            moved = re.sub(r"\d", lambda _: next(following), text)
            if kept(moved) == wanted:
                return moved

    def ip(self, text: str) -> str:
        octets = text.split(".")
        lowest = [(0, 10, 100)[len(o) - 1] for o in octets]
        sizes = [(10, 90, 156)[len(o) - 1] for o in octets]
        moved = self.permute("ip", [int(o) - low for o, low in zip(octets, lowest)], sizes)
        return ".".join(str(value + low) for value, low in zip(moved, lowest))

    def ipv6(self, text: str) -> str:
        return self.characters("ipv6", text, HEX_CLASSES)

    def account(self, text: str) -> str:
        """Another account number of the same country, with check digits that are right."""
        compact = text.replace(" ", "")
        moved = self.characters("account", compact[4:])
        check = f"{98 - account_remainder(f'{compact[:2]}00{moved}'):02d}"
        following = iter(compact[:2] + check + moved)
        return "".join(c if c == " " else next(following) for c in text)

    def secret(self, text: str) -> str:
        if is_hex(text):
            return self.characters("hex", text, HEX_CLASSES)
        if not any(c.isalnum() for c in text):
            return self.characters("symbols", text, defaultdict(str, dict.fromkeys(SYMBOLS, SYMBOLS)))
        text = self.characters("secret", text)
        while is_hex(text):
            text = self.characters("secret", text)
        return text

    def given_name(self, name: str) -> str:
        """Another name of the same group for each listed part of a name such as Anna-Maria."""
        return "-".join(self._given_part(part) for part in name.split("-"))

    def _given_part(self, name: str) -> str:
        listed = listed_name(name)
        if listed is None:
            name = self.surname(name)
            while listed_name(name):
                name = self.surname(name)
            return name
        other = self._next_names[listed]
        return other.upper() if name.isupper() else other

    def surname(self, name: str) -> str:
        return self.characters("surname", name)


def listed_name(word: str) -> str | None:
    """The listed given name that a word spells, also in capitals."""
    if word in NAMES:
        return word
    return word.capitalize() if word.isupper() and word.capitalize() in NAMES else None


def is_hex(text: str) -> bool:
    return re.fullmatch(r"(?i)[0-9a-f]+", text) is not None


def phone_prefix(text: str) -> int:
    """How many digits of a phone number are country code and leading zero."""
    digits = re.sub(r"\D", "", text)
    start = 0
    if text.startswith("+") or digits.startswith("00"):
        start = 0 if text.startswith("+") else 2
        start += len(COUNTRY.match(digits, start)[0])
    elif len(digits) == 11 and digits[0] == "1":
        start = 1
    return start + digits.startswith("0", start)


def passes_luhn(number: str) -> bool:
    """Whether the last digit is the check digit that payment cards carry."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(re.sub(r"\D", "", number)))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def account_remainder(account: str) -> int:
    """The remainder by 97 of an account number with its head moved to the end; 1 if valid."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def is_ipv6(text: str) -> bool:
    try:
        return ipaddress.IPv6Address(text) is not None
    except ValueError:
        return False


def find_secrets(text: str) -> Iterator[tuple[int, int]]:
    """Where values of passwords, tokens and keys stand."""
    for sign in ASSIGNMENT.finditer(text):
        name = SECRET_NAME.search(text, max(0, sign.start() - 30), sign.start())
        value = SECRET.match(text, sign.end()) if name else None
        if value:
            secret = value[value.lastindex]
            token = not re.search(r"\s", secret) and (
                len(secret) >= 16 or len(secret) >= 6 and any(c.isdigit() for c in secret)
            )
            if token or name["sure"] and "\n" not in value[1]:
                yield value.span(value.lastindex)


def find_names(text: str) -> list[tuple[int, int, str]]:
    """Given names and surnames, each also where it comes again alone."""
    found, again, end = [], {}, 0
    for first in CAPITALIZED.finditer(text):
        start = first.start()
        if start < end:
            continue
        before = text[max(0, start - 14): start].split()
        titled = bool(before) and text[start - 1].isspace() and before[-1] in TITLES
        given = listed_name(first[0].split("-")[0])
        if not (given or titled) or first[0] in TITLES or titled and first[0] in COMMON_WORDS:
            continue
        words, at = [first.span()], first.end()
        while len(words) < 4 and (word := NEXT_NAME.match(text, at)) and word[1] not in COMMON_WORDS:
            words.append(word.span(1))
            at = word.end()
        if len(words) == 1 and not titled:
            continue
        end = at
        for place, (left, right) in enumerate(words):
            name = text[left:right]
            is_given = place < len(words) - 1 and listed_name(name.split("-")[0])
            kind = "given_name" if is_given else "surname"
            found.append((left, right, kind))
            # A word on the next line may belong to something else.
            if "\n" not in text[start:right] and name not in COMMON_WORDS:
                again.setdefault(name, kind)
                again.setdefault(name.upper(), kind)
    if again:
        words = "|".join(re.escape(name) for name in sorted(again, key=len, reverse=True))
        known = {(left, right) for left, right, _ in found}
        for match in re.finditer(rf"(?<!\w)(?:{words})(?!\w)", text):
            if match.span() not in known:
                found.append((*match.span(), again[match[0]]))
    return found


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the entities in a text, in order and without overlaps."""
    found = []
    if "@" in text:
        found += [(m.start(), m.end(), "email") for m in EMAIL.finditer(text)]
    at = 0
    while first := NUMBER_START.search(text, at):
        if match := NUMBER.match(text, first.start()):
            found.append((match.start(), match.end(), match.lastgroup))
            at = match.end()
        else:
            # The rest of a run of digits cannot start an entity.
            at = first.end()
            while at < len(text) and text[at].isdigit() and text[at - 1].isdigit():
                at += 1
    found += [
        (*m.span(), "account") for m in IBAN.finditer(text) if account_remainder(m[0].replace(" ", "")) == 1
    ]
    if ":" in text:
        found += [(*m.span(), "ipv6") for m in IPV6.finditer(text) if is_ipv6(m[0])]
    found += [(*span, "secret") for span in find_secrets(text)]
    found += find_names(text)
    kept, end = [], 0
    for entity in sorted(found, key=lambda e: (e[0], -e[1])):
        if entity[0] >= end:
            kept.append(entity)
            end = entity[1]
    return kept


def replace_entities(text: str, maker: SurrogateMaker) -> tuple[str, list[dict], int]:
    """The text with surrogates, their places in it, and the number of collisions."""
    makers = {
        "email": maker.email,
        "ip": maker.ip,
        "ipv6": maker.ipv6,
        "account": maker.account,
        "secret": maker.secret,
        "given_name": maker.given_name,
        "surname": maker.surname,
        "card": lambda x: maker.number("card", x, passes_luhn),
        "identity": lambda x: maker.number("identity", x),
        "phone": lambda x: maker.number("phone", x, phone_prefix),
    }
    parts, places, end, length = [], [], 0, 0
    originals: dict[tuple[str, str], str] = {}
    for start, stop, kind in find_entities(text):
        original = text[start:stop]
        surrogate = originals.setdefault((kind, original), makers[kind](original))
        if surrogate == original:
            continue
        parts += [text[end:start], surrogate]
        length += start - end + len(surrogate)
        places.append({"kind": kind, "start": length - len(surrogate), "length": len(surrogate)})
        end = stop
    collisions = len(originals) - len({(kind, new) for (kind, _), new in originals.items()})
    return "".join([*parts, text[end:]]), places, collisions


OUTPUT = pa.schema([
    ("doc_id", pa.int64()), ("text", pa.string()),
    ("entities", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))),
    ("collisions", pa.int32()),
])


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """Documents (``doc_id``, ``text``) with their personal data replaced.

    Returns ``doc_id``, ``text``, ``entities`` (kind, start and length of each surrogate in
    the new text) and ``collisions`` (distinct entities that got one surrogate,
    always 0).  Null and empty texts stay as they are.  Repeated rows are each
    returned.  Extra columns are dropped; an empty table gives no rows.
    """

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maker = SurrogateMaker(key.encode())
        for batch in batches:
            texts = (text.as_py() for text in batch.column(1))
            rows = [(None, [], 0) if text is None else replace_entities(text, maker) for text in texts]
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, kind) for c, kind in zip(columns, OUTPUT.types[1:])]], schema=OUTPUT
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        replace,
        "doc_id long, text string, entities array<struct<kind: string, start: int, length: int>>, collisions int",
    )


def surrogate_documents_job(spark: SparkSession, tables_dir: str, key: str = "change this key") -> DataFrame:
    """All documents with surrogates; pass a secret ``key`` for data that is real."""
    return with_surrogates(read_documents(spark, tables_dir), key)
