"""Replace personal data and secrets by invented values of the same form.

A value is read as a row of symbols, each from a small alphabet: digits, letters
of one script, bytes of an address, given names of one gender.  A keyed cipher
permutes all rows over the same alphabets.  Equal values therefore get equal
surrogates in all documents, and different values never share one.
"""

from __future__ import annotations

import os
import re
import secrets
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from ipaddress import IPv6Address

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tideline.llm.jobs import lean, prepare_texts
from tideline.session import table

#: Given names that are exchanged for another of the same gender and script.  Each is in one row only.
GIVEN_NAMES = tuple(tuple(names.split()) for names in (
    "James John Robert Michael William David Thomas Daniel Paul Mark Peter Hans Karl Jean Pierre Louis Juan Carlos Luis "
    "Richard Joseph Charles Christopher Matthew Anthony Steven Andrew Kenneth George Joshua Kevin Brian Edward Ronald "
    "Timothy Jason Jeffrey Ryan Jacob Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon Benjamin Samuel Gregory "
    "Alexander Patrick Henry Walter Adam Nathan Philip Simon Martin Stefan Andreas Jürgen Klaus Wolfgang Dieter Uwe Günter "
    "Helmut Heinrich Friedrich Matthias Tobias Sebastian Florian Lukas Felix Jacques François Michel Philippe Nicolas "
    "Julien Antoine Laurent Olivier Étienne José Antonio Manuel Francisco Javier Miguel Pedro Alejandro Fernando Sergio "
    "Pablo Jorge Diego Rafael Mohammed Ahmed Ali Omar Marco Giovanni Giuseppe Luca",
    "Mary Anna Maria Laura Sarah Emma Julia Linda Susan Karen Helen Claire Marie Sophie Carmen Lucia Elena Petra Ursula "
    "Patricia Jennifer Elizabeth Barbara Jessica Margaret Lisa Nancy Betty Sandra Ashley Emily Kimberly Donna Michelle "
    "Carol Amanda Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Brenda Pamela Nicole Samantha "
    "Katherine Christine Catherine Rachel Janet Heather Diane Olivia Alice Jane Anne Ann Monika Sabine Renate Brigitte "
    "Claudia Andrea Birgit Heike Katharina Johanna Hannah Lena Greta Nathalie Isabelle Sylvie Françoise Camille Chloé "
    "Amélie Juliette Hélène Céline María Ana Isabel Cristina Marta Teresa Beatriz Pilar Lucía Sofía Fatima Aisha Giulia "
    "Francesca Chiara",
    "Иван Алексей Дмитрий Сергей Николай Павел Михаил Андрей Борис Виктор Александр Владимир Евгений Юрий Олег Игорь",
    "Анна Мария Елена Ольга Татьяна Наталья Ирина Светлана Вера Людмила Екатерина Юлия Галина Нина Марина Ксения",
))
#: Letters that stand in for each other in names; case is kept.
_NAME_LETTERS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóú", "àâèêëîïôùû", "äöü", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ",
                 "αεηιουω", "βγδζθκλμνξπρστφχψ")
_LETTERS = "abcdefghijklmnopqrstuvwxyz"

_TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Señor|Señora|Господин|Госпожа"
#: Given names that are also ordinary words: alone, they are read as such unless the document has them in a name.
_WORDS_TOO = {"Mark", "Вера"}
#: Capitalised words that end a name, as in headings and after a title.
_NO_NAMES = "|".join("""
    The An And Or But Nor So In On At Of For From To With By As If Is Was Are Were Be Has Had Have Will Would Can Could Did
    Does Do Not He She It We They You His Her Its Our Your My Their This That These Those Who What When Where Why How Then
    There Here After Before While Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February July September
    October November December President Speaker Chairman Minister Director Secretary Professor Doktor Inc Ltd Corp GmbH
    University Street Avenue Road World Universe America Der Das Ein Eine Und Im Am Ist Hat War Er Sie Wir Les Une Et Est Il
    Elle El Los Las Un Una Y Es И В На Он Она Не Но""".split())
_CAPITAL = "[" + "".join(c for c in map(chr, range(0x2000)) if c.isupper()) + "]"
#: A letter, or an accent that is a character of its own.
_LETTER = r"(?:[^\W\d_]|[\u0300-\u036f])"
_GAP = r"[^\S\r\n]{1,2}"
_WORD = (rf"(?!(?:{_NO_NAMES})\b){_CAPITAL}(?:{_LETTER}+|(?=['’]{_CAPITAL}))(?:['’]{_CAPITAL}{_LETTER}+)*"
         rf"(?:[-‐‑]{_CAPITAL}{_LETTER}+)*")
_INITIALS = rf"(?:{_CAPITAL}\.-?)+|(?![AI]){_CAPITAL}(?={_GAP}{_CAPITAL})"
_PARTICLES = rf"(?:(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|ten|ter|zu|zum|zur|bin|ibn|al|el|y){_GAP}){{0,3}}"
_REST = rf"(?:{_GAP}{_PARTICLES}(?:{_WORD}|{_INITIALS}))"
_GIVEN = "|".join(sorted((n for pool in GIVEN_NAMES for n in pool if n not in _WORDS_TOO), key=len, reverse=True))
_FIRST = "".join(sorted({n[0] for n in (*_TITLES.split("|"), *_GIVEN.split("|"), *_WORDS_TOO)}))
_NAME = (rf"(?=[{_FIRST}])(?<!\w)(?:"
         rf"(?:(?:{_TITLES})(?:\.?{_GAP}|\.\r?\n?))+(?P<titled>{_PARTICLES}(?:{_WORD}|{_INITIALS}|{_CAPITAL}(?!\w)){_REST}*)"
         rf"|(?<!\bSt )(?<!\bSt\. )(?<!\bSaint )(?<!\bSan )(?<!\bSanta )"
         rf"(?P<name>(?:(?:{_GIVEN})(?!{_LETTER}|\d)(?:[-‐‑]{_CAPITAL}{_LETTER}+)*{_REST}*"
         rf"|(?:{'|'.join(sorted(_WORDS_TOO))}){_REST}+)))")
#: What is exchanged in a name: words and initials, but neither particles nor the O of O'Neill.
_PART = re.compile(rf"(?<![^\W\d_])(?!{_CAPITAL}['’]){_CAPITAL}{_LETTER}*")
_HEX = "[0-9A-Fa-f]{1,4}"
#: All eight groups, or a short form with a digit that begins as addresses in use do, unlike ``x[1::2]`` and ``a::b``.
_ADDRESS_6 = (rf"(?={_HEX}:)(?<![\w:.])(?:(?:{_HEX}:){{7}}{_HEX}"
              rf"|(?=[A-Fa-f:]*\d)(?:[23][0-9A-Fa-f]|[Ff][C-Fc-f])[0-9A-Fa-f]{{2}}(?::{_HEX}){{0,6}}::(?:{_HEX}(?::{_HEX}){{0,5}})?)(?!\w)")
_PHONE = "|".join((
    r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)",
    # Any other international number, of 8 to 15 digits when compact.
    r"\+\d{8,15}(?!\d)",
    r"\+\d(?:[ ()./-]{0,2}\d){7,12}(?!\d)",
    # National numbers of nine digits or more with groups of two, but no longer rows of such groups.
    r"(?<!\b\d\d[ .-])(?=\d(?:[ .-]?\d){8})(?:0[1-9]\d{0,2}|[6-9]\d\d(?=(?P<pair>[ .-])\d\d(?P=pair)\d\d(?P=pair)))"
    r"(?P<gap>[ .-])\d{2,3}(?:(?P=gap)\d\d){2,3}(?!\d|(?P=gap)\d\d\b)",
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}\b"))
_FOUND = re.compile(
    r"(?P<email>[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
    r"|(?P<key>\b(?:AKIA[0-9A-Z]{16}|gh[oprsu]_[A-Za-z0-9]{36,})\b)"
    r"|\b[Bb]earer\s(?P<bearer>[A-Za-z0-9._~+/-]{16,}=*)"
    r"|\b(?i:password|passwd|pwd|secret|token|api[_-]?key)\s?[=:]\s?(?P<secret>[^\s,;]+)"
    r"|(?P<address>\b(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}\b(?!\.\d)|"
    rf"{_ADDRESS_6})"
    r"|(?=\d)(?P<social>(?<![\w-])\d{3}(?P<dash>[ -])\d\d(?P=dash)\d{4}(?![\w-]))"
    r"|(?P<card>\b\d(?:[ -]?\d){12,18}\b)"
    rf"|(?=[+(\d])(?P<phone>(?<![\w.])(?:{_PHONE}))"
    rf"|{_NAME}")
_NAME_FOUND = re.compile(_NAME)
_COUNTRY_1 = re.compile(r"\+1[ .-]?(?=(?:\D*\d){10}$)")
#: Texts without any of these hold nothing but names, which are found much faster alone.
_MAY_HOLD = re.compile(r"[0-9@=:]|AKIA|gh[oprsu]_|[Bb]earer\s")


def permute(key: bytes, kind: str, values: list[int], sizes: list[int]) -> list[int]:
    """A keyed one-to-one mapping of rows of numbers, each below its size."""
    out = list(values)
    form = f"{kind}:{sizes}".encode()
    for turn in range(4):
        state = blake2b(form + bytes([turn]), key=key, digest_size=16).digest()
        for at in range(len(out)) if turn % 2 == 0 else reversed(range(len(out))):
            out[at] = (out[at] + int.from_bytes(state[:8])) % sizes[at]
            state = blake2b(state + out[at].to_bytes(4), digest_size=16).digest()
    return out


def replace(key: bytes, kind: str, values: list[int], sizes: list[int]) -> list[int]:
    """As ``permute``, but no row stays as it is: all rows lie on one keyed circle, and each gets the next."""
    out = permute(key, kind, values, sizes)
    for at, size in enumerate(sizes):
        out[at] = (out[at] + 1) % size
        if out[at]:
            break
    form = f"{kind}:{sizes}".encode()
    for turn in reversed(range(4)):
        state = blake2b(form + bytes([turn]), key=key, digest_size=16).digest()
        for at in range(len(out)) if turn % 2 == 0 else reversed(range(len(out))):
            mixed = out[at]
            out[at] = (mixed - int.from_bytes(state[:8])) % sizes[at]
            state = blake2b(state + mixed.to_bytes(4), digest_size=16).digest()
    return out


def _exchange(key: bytes, kind: str, text: str, alphabets: tuple[str, ...]) -> str:
    """Replace the characters of ``text`` that are in an alphabet; keep the rest and all case."""
    places, values, sizes = [], [], []
    for at, char in enumerate(text):
        for alphabet in alphabets:
            if (value := alphabet.find(char.lower())) >= 0:
                places.append(at)
                values.append(value)
                sizes.append(len(alphabet))
                break
    used = [next(a for a in alphabets if text[at].lower() in a) for at in places]
    out = list(text)
    for at, value, alphabet in zip(places, replace(key, kind, values, sizes), used, strict=True):
        out[at] = alphabet[value].upper() if text[at].isupper() else alphabet[value]
    return "".join(out)


def _luhn(digits: str) -> int:
    """The check digit that a card number's other digits ask for."""
    doubled = (int(d) * (2 - k % 2) for k, d in enumerate(reversed(digits)))
    return -sum(x - 9 * (x > 9) for x in doubled) % 10


def surrogate(key: bytes, kind: str, value: str) -> str:
    """The value that stands for ``value`` wherever it occurs."""
    plain = ("0123456789", _LETTERS)
    if kind == "email":
        rest, dot, top = value.rpartition(".")
        return _exchange(key, kind + top.lower(), rest, plain) + dot + top
    if kind == "key":
        return value[:4] + _exchange(key, kind, value[4:], plain)
    if kind == "address" and ":" in value:
        try:
            groups = [int(x, 16) for x in IPv6Address(value).exploded.split(":")]
        except ValueError:  # too many groups
            return _exchange(key, kind, value, plain)
        # All spellings of an address have one surrogate; groups of zeros stay.
        new = iter(permute(key, kind, [x - 1 for x in groups if x], [65535] * (8 - groups.count(0))))
        return str(IPv6Address(b"".join((next(new) + 1 if x else 0).to_bytes(2) for x in groups)))
    if kind == "address":
        return ".".join(map(str, permute(key, kind, [int(x) for x in value.split(".")], [256] * 4)))
    if kind == "card":
        digits = re.sub(r"\D", "", value)
        # The issuer's digit stays, and a valid number stays valid.
        body = digits[0] + _exchange(key, kind + digits[0], digits[1:-1], plain)
        new = iter(body + str((_luhn(body) + int(digits[-1]) - _luhn(digits[:-1])) % 10))
        return "".join(next(new) if c.isdigit() else c for c in value)
    if kind == "phone" and (country := _COUNTRY_1.match(value)):
        # With or without its country code, a number has one surrogate.
        return country[0] + _exchange(key, kind, value[country.end():], plain)
    if kind == "name":
        return _PART.sub(lambda part: _name(key, part[0]), value)
    return _exchange(key, kind, value, plain)


@lru_cache(maxsize=1 << 14)
def _name(key: bytes, name: str) -> str:
    """The surrogate of one word of a name, or of an initial."""
    shown = name.capitalize()
    for pool in GIVEN_NAMES:
        if shown in pool:
            new = pool[replace(key, "given", [pool.index(shown)], [len(pool)])[0]]
            return new.upper() if name.isupper() else new
    if len(name) == 1:
        return _exchange(key, "initial", name, _NAME_LETTERS)
    # The last letter often tells the gender, so it stays.
    kind, new = f"name{name[-1].lower()}", name
    while True:
        new = _exchange(key, kind, new[:-1], _NAME_LETTERS) + name[-1]
        # Given names stand for given names only, so the circle is followed past them.
        if not any(new.capitalize() in pool for pool in GIVEN_NAMES):
            return new


def _card_within(value: str) -> tuple[int, int] | None:
    """Where the longest card number lies in a row of digit groups: 13 digits or more with a valid check digit.

    Book numbers, years and ranges mostly hold none.
    """
    groups = [m.span() for m in re.finditer(r"\d+", value)]
    spans = sorted(((a, b) for k, (a, _) in enumerate(groups) for _, b in groups[k:]), key=lambda x: x[0] - x[1])
    for start, stop in spans:
        digits = re.sub(r"\D", "", value[start:stop])
        if len(digits) >= 13 and _luhn(digits[:-1]) == int(digits[-1]):
            return start, stop
    return None


def _mentions(text: str, start: int, stop: int, parts: set[str]) -> Iterator[tuple[int, int, str]]:
    """Where words of known names stand between two places, also with an s added as in "the Millers"."""
    for match in _PART.finditer(text, start, stop):
        word = match[0].lower()
        if word in parts:
            yield *match.span(), "name"
        elif word[-1] == "s" and word[:-1] in parts:
            yield match.start(), match.end() - 1, "name"


def _places(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and kind of all that is replaced, in order."""
    found = []
    for match in (_FOUND if _MAY_HOLD.search(text) else _NAME_FOUND).finditer(text):
        kind = match.lastgroup
        if kind == "card":
            if card := _card_within(match[0]):
                found.append((match.start() + card[0], match.start() + card[1], kind))
            continue
        found.append((*match.span(kind), "name" if kind == "titled" else kind))
    parts = {part.lower() for start, stop, kind in found if kind == "name"
             for part in _PART.findall(text[start:stop]) if len(part) > 1}
    done = 0
    for start, stop, kind in found:
        if parts:
            yield from _mentions(text, done, start, parts)
        yield start, stop, kind
        done = stop
    if parts:
        yield from _mentions(text, done, len(text), parts)


def replace_personal(text: str, key: bytes) -> tuple[str, list[tuple[str, str]]]:
    """The text with surrogates, and the kind and surrogate of each place."""
    out, done, found = [], 0, []
    for start, stop, kind in _places(text):
        new = surrogate(key, kind, text[start:stop])
        out += [text[done:start], new]
        done = stop
        found.append((kind, new))
    return "".join([*out, text[done:]]), found


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``surrogates``, an array of kind and value.

    E-mail and network addresses, phone, card and social security numbers, access
    keys, passwords and names are replaced.  A name is found after a title or by a given name of
    ``GIVEN_NAMES``, and ends with its line; then each of its words is replaced
    in the whole document.  Whoever has ``key`` can turn surrogates back into
    the values they stand for, so it must be kept secret.  Null and empty texts stay as they are.
    A column ``surrogates`` of ``docs`` is replaced.
    """
    rest = docs.drop("surrogates")
    names = rest.columns
    kind = pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = [], []
            for text in batch.column("text").to_pylist():
                own: list = []
                if text:
                    text, own = replace_personal(text, key)
                texts.append(text)
                found.append([{"kind": k, "value": v} for k, v in own])
            columns = [pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, kind)], names=[*names, "surrogates"])

    pair = StructType([StructField("kind", StringType()), StructField("value", StringType())])
    return rest.mapInArrow(lean(run), StructType([*rest.schema, StructField("surrogates", ArrayType(pair))]))


def secret_key() -> bytes:
    """``$SURROGATE_KEY``; where it is unset, a new random key, so that each run has surrogates of its own."""
    return os.environ.get("SURROGATE_KEY", "").encode() or secrets.token_bytes(32)


def pseudonymize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table without personal data, under :func:`secret_key`."""
    prepare_texts(spark)
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymize(docs, secret_key()).withColumn("n_replaced", F.size("surrogates"))
