"""Personal data in texts: patterns propose, checksums confirm, nearby words adjust the score.

Everything is built from Spark SQL functions, so it runs inside the JVM next to the scan.
Patterns use possessive quantifiers: they read a text once, however long a run of digits
or letters in it may be.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPAN = "struct<start:int,rank:int,end:int,kind:string,score:double>"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``probe`` is a cheap pattern that every text with a match contains.
    ``score`` is what a confirmed match is worth alone; a context word within ``REACH``
    characters adds ``BOOST``.  ``always`` keeps matches whatever their score.  If ``head`` is
    set, a match takes up only that many characters and its first group is the value, so a
    value may begin inside a candidate that fails.
    """

    name: str
    probe: str
    pattern: str
    score: float
    context: str
    always: bool = True
    head: int = 0


#: Characters of an account number, without spaces, by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{'|'.join(lands.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, lands in IBAN_LENGTHS.items())


#: In the order in which spans with the same start are listed.
KINDS = (
    Kind("email", r"@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, "mail|contact|write|send"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.6, "ip|address|host|server|login"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){11}", r"[0-9](?:[\x20-]?[0-9])++", 0.8, "card|credit|debit|visa|payment|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, "phone|tel|call|mobile|fax|whatsapp"),
    Kind("iban", r"[A-Z]{2}[0-9]{2}", rf"(?<![A-Za-z0-9])(?=({_IBAN})(?![A-Za-z0-9]))[A-Z]{{2}}[0-9]{{2}}", 0.9, "iban|bank|account|konto|compte|cuenta", head=4),
    Kind("ssn", r"[0-9]-[0-9]{2}-[0-9]", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, "ssn|social|security|tax|passport", always=False),
)
REACH, BOOST, LEAST = 40, 0.3, 0.5
#: Characters of the parts that a text is cut into, so that a span is reached without reading from the start.
CHUNK = 4096
#: Matches placed together before their groups are joined.
GROUP = 256


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    n = F.length(digits)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, n - place + 1, F.lit(1)).cast("int") * (F.lit(2) - place % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add) % 10 == 0


def mod97(value: Column) -> Column:
    """Whether an account number passes the ISO 7064 mod 97-10 checksum."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest: Column, place: Column) -> Column:
        code = F.ascii(F.substring(turned, place, F.lit(1)))
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda x: F.length(F.regexp_replace(x, "^0+", "")).between(0, 3) & (F.coalesce(F.try_to_number(F.right(x, F.lit(3)), F.lit("999")), F.lit(0)) <= 255))
    if kind == "card":
        return F.when(F.length(_digits(value)).between(12, 19), luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    if kind == "iban":
        return mod97(value)
    return F.lit(True)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out a single time, though nested functions refer to it."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, rank: int, kind: Kind) -> Column:
    """All confirmed matches of one kind, from the pieces between them and their own lengths.

    Matches are placed in groups, each from its own start, and the groups then one after the
    other.  The context of a match comes from the pieces beside it.  So the time for a text grows
    little faster than its length, however many matches it holds.
    """
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(1 if kind.head else 0))
    gaps = F.split(text, kind.pattern, -1)
    none = F.expr(f"cast(array() as array<{_SPAN}>)")
    start = F.struct(F.lit(0).alias("end"), none.alias("spans"))

    def add(state: Column, match: Column) -> Column:
        begin = state.end + F.length(match.gap)
        end = begin + F.length(match.value)
        near = F.concat(F.right(match.gap, F.lit(REACH)), match.value, F.left(match.after, F.lit(REACH)))
        known = F.when(near.rlike(rf"(?i)(?<![a-z])(?:{kind.context})"), BOOST).otherwise(0.0)
        score = F.least(F.lit(1.0), F.lit(kind.score) + known)
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"), score.alias("score"))
        fits = _valid(kind.name, match.value) & (F.lit(kind.always) | (score >= LEAST))
        if kind.head:
            end = begin + kind.head
        return F.struct(end.alias("end"), F.when(fits, F.concat(state.spans, F.array(span))).otherwise(state.spans).alias("spans"))

    def shift(by: Column):
        return lambda x: F.struct((x.start + by).alias("start"), x.rank.alias("rank"), (x.end + by).alias("end"), x.kind.alias("kind"), x.score.alias("score"))

    def append(state: Column, group: Column) -> Column:
        return F.struct((state.end + group.end).alias("end"), F.concat(state.groups, F.array(F.transform(group.spans, shift(state.end)))).alias("groups"))

    after = F.slice(gaps, 2, F.size(values))
    pairs = F.zip_with(F.arrays_zip(F.slice(gaps, 1, F.size(values)).alias("gap"), after.alias("after")), values, lambda g, v: F.struct(g["gap"].alias("gap"), g["after"].alias("after"), v.alias("value")))
    groups = _once(
        pairs,
        lambda p: F.transform(F.sequence(F.lit(0), F.floor(F.size(p) / GROUP).cast("int")), lambda n: F.aggregate(F.slice(p, n * GROUP + 1, F.lit(GROUP)), start, add)),
    )
    first = F.struct(F.lit(0).alias("end"), F.expr(f"cast(array() as array<array<{_SPAN}>>)").alias("groups"))
    found = F.flatten(F.aggregate(groups, first, append, lambda state: state.groups))
    if kind.head:  # a value may begin inside one that counts
        found = F.aggregate(found, none, lambda kept, x: F.when(x.start >= F.coalesce(F.try_element_at(kept, F.lit(-1)).end, F.lit(0)), F.concat(kept, F.array(x))).otherwise(kept))
    return F.when(text.rlike(kind.probe), found).otherwise(none)


def find_personal_data(docs: DataFrame, text_col: str = "text", into: str = "personal_data") -> DataFrame:
    """Every row with a column ``into``: an array of (start, rank, end, kind, score).

    Positions count characters, ends are exclusive, and spans are sorted by start, then in the
    order of ``KINDS``.  Matches of one kind never overlap; those of different kinds may.  Null
    and empty texts have no spans.  A column that has the name ``into`` is replaced.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    found = [_spans(text, rank, kind) for rank, kind in enumerate(KINDS)]
    return docs.withColumn(into, F.array_sort(F.concat(*found)))


def _merged(spans: Column) -> Column:
    """Sorted spans, with each run of overlapping ones as one that has the first one's kind.

    Spans are taken in groups; the last one of a group stays open for the next.
    """

    def add(done: Column, x: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last.start.alias("start"), last.rank.alias("rank"), F.greatest(last.end, x.end).alias("end"), last.kind.alias("kind"), last.score.alias("score"))
        return F.when(last.end > x.start, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(x)))

    def group(state: Column, n: Column) -> Column:
        joined = F.aggregate(F.slice(spans, n * GROUP + 1, F.lit(GROUP)), state.open, add)
        return _once(joined, lambda x: F.struct(F.slice(x, -1, 1).alias("open"), F.concat(state.done, F.array(F.slice(x, 1, F.greatest(F.size(x) - 1, F.lit(0))))).alias("done")))

    first = F.struct(F.slice(spans, 1, 1).alias("open"), F.expr(f"cast(array() as array<array<{_SPAN}>>)").alias("done"))
    groups = F.sequence(F.lit(0), F.floor(F.size(spans) / GROUP).cast("int"))
    return F.aggregate(groups, first, group, lambda state: F.flatten(F.concat(state.done, F.array(state.open))))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with every span replaced by its kind in brackets, such as ``[EMAIL]``.

    Of overlapping spans the first names the replacement, which covers them all.  Null texts
    stay null.
    """
    spans = "__personal_data"
    found = find_personal_data(docs, text_col, spans)
    merged = _merged(F.col(spans))
    clean = found.withColumn(spans, merged)
    text, found_spans = F.col(f"`{text_col}`"), F.col(spans)
    chunks = F.transform(F.sequence(F.lit(0), F.floor(F.length(text) / CHUNK).cast("int")), lambda n: F.substring(text, n * CHUNK + 1, F.lit(CHUNK)))

    def pieces(cut: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / CHUNK).cast("int")
            near = F.array_join(F.slice(cut, first + 1, F.floor(end / CHUNK).cast("int") - first + 1), "")
            return F.substring(near, start - first * CHUNK + 1, end - start)

        def piece(x: Column, i: Column) -> Column:
            before = F.when(i > 0, F.try_element_at(found_spans, F.greatest(i, F.lit(1))).end).otherwise(0)
            return F.concat(between(before, x.start), F.lit("["), F.upper(x.kind), F.lit("]"))

        rest = between(F.try_element_at(found_spans, F.lit(-1)).end, F.length(text))
        return F.concat(F.array_join(F.transform(found_spans, piece), ""), rest)

    return clean.withColumn(text_col, F.when(F.size(spans) == 0, text).otherwise(_once(chunks, pieces))).drop(spans)
