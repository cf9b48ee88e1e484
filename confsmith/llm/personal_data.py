"""Personal data: patterns propose spans, checksums confirm them, nearby words weigh in.

Everything is a column expression, so texts are searched where they are read.

Repeated groups in Java patterns recurse once per repetition and overflow the
stack on long texts.  Separators that may occur inside a match are therefore
first replaced, one character for one, by a joint character that cannot occur
otherwise; the patterns then repeat plain character classes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban")
JOINT = ""
#: How far before a number the words are read that say what it is.
CONTEXT = 40
PHONE_WORDS = r"(?i)(?<![a-z])(tel|telephone|phone|call|mobile|fax|telefon|telefono|téléphone|handy)(?![a-z])"
CARD_WORDS = r"(?i)(?<![a-z])(card|visa|mastercard|amex|karte|carte|tarjeta)(?![a-z])"
OTHER_NUMBER_WORDS = r"(?i)(?<![a-z])(isbn|order|invoice|version|part|serial|tracking)(?![a-z])"
SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it for each element of an array."""
    return F.transform(F.array(value), use)[0]


def _joined(text: Column, before: str, separator: str, after: str) -> Column:
    """``text`` with single separators between the given classes replaced by the joint character."""
    return F.regexp_replace(F.translate(text, JOINT, ""), f"(?<={before}){separator}(?={after})", JOINT)


def find(text: Column, pattern: str, searched: Column | None = None) -> Column:
    """Leftmost non-overlapping matches as (start, end, match) in characters.

    The pieces between matches have the lengths that the positions need.
    ``searched`` may stand in for ``text`` if it has the same length.
    """
    searched = text if searched is None else searched
    matches = F.regexp_extract_all(searched, F.lit(pattern), 0)
    gaps = F.split(searched, pattern, -1)
    sized = F.zip_with(matches, gaps, lambda m, g: F.struct(m.alias("match"), F.length(g).alias("gap")))
    sized = F.filter(sized, lambda s: s["match"].isNotNull())
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,match:string>>").alias("found"))

    def step(state: Column, s: Column) -> Column:
        start = state["at"] + s["gap"]
        end = start + F.length(s["match"])
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(
            F.struct(start.alias("start"), end.alias("end"), s["match"].alias("match")))).alias("found"))

    return F.aggregate(sized, empty, step, lambda s: s["found"])


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether the digits pass the Luhn check: every second one from the right counts double."""
    figures = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""), lambda c, i: c.cast("int") * (1 + i % 2))
    return F.aggregate(figures, F.lit(0), lambda total, n: total + n - F.when(n > 9, 9).otherwise(0)) % 10 == 0


def iban_valid(iban: Column) -> Column:
    """Whether an account number leaves 1 modulo 97, letters counting from 10 and the head moved to the end."""
    turned = F.concat(F.substring(iban, 5, 40), F.substring(iban, 1, 4))
    value = F.transform(F.filter(F.split(turned, ""), lambda c: c != ""), lambda c: F.ascii(c) - F.when(c < "A", 48).otherwise(55))
    return F.aggregate(value, F.lit(0), lambda rest, n: (rest * F.when(n > 9, 100).otherwise(10) + n) % 97) == 1


def base_spans(text: Column) -> dict[str, Column]:
    """E-mail and IP addresses, card numbers and international phone numbers."""
    name, label = r"A-Za-z0-9._%+\-" + JOINT, r"A-Za-z0-9\-"
    mail = _joined(text, f"[{label}]", r"\.", f"[{label}]")
    # A run of name characters either reaches an @ from its first character on or not at all.
    email = find(text, rf"(?:\G|(?<![{name}]))[{name}]++@[{label}]++{JOINT}[{label}{JOINT}]++", mail)
    ip = F.filter(find(text, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
                  lambda s: s["match"].rlike(r"^(0*+(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|)(\.|$)){4}"))
    numbers = _joined(text, "[0-9]", "[ -]", "[0-9]")
    card = F.filter(find(text, rf"(?<![0-9{JOINT}])(?:[0-9]{JOINT}?+){{11,18}}[0-9](?![0-9{JOINT}])", numbers),
                    lambda s: luhn_valid(_digits(s["match"])))
    phone = F.filter(find(text, r"\+[0-9][ ().0-9\-]+[0-9]"), lambda s: F.length(_digits(s["match"])).between(9, 15))
    return {"email": email, "ip": ip, "card": card, "phone": phone}


def scored_spans(text: Column, least: float = 0.6) -> dict[str, Column]:
    """Numbers whose pattern, checksum and surrounding words together reach ``least``.

    A card number inside a longer row of numbers starts at 0.6 once its
    checksum holds, a national phone number at 0.3, an account number at 1.
    """
    def scored(found: Column, score: float, helped: str) -> Column:
        def enough(s: Column) -> Column:
            begin = F.greatest(s["start"] - CONTEXT, F.lit(0))
            before = F.substring(text, begin + 1, s["start"] - begin)
            return (score + F.when(before.rlike(helped), 0.4).otherwise(0.0)
                    - F.when(before.rlike(OTHER_NUMBER_WORDS), 0.4).otherwise(0.0)) >= least
        return F.filter(found, enough)

    card = F.filter(find(text, r"(?<![0-9])(?:[0-9]{16}|[0-9]{4}([ \-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])"),
                    lambda s: luhn_valid(_digits(s["match"])))
    phone = F.filter(find(text, r"(?<![0-9A-Za-z+.\-])\(?0[0-9][ ()/0-9\-]{5,16}[0-9](?![0-9])"),
                     lambda s: F.length(_digits(s["match"])).between(8, 13))
    iban = F.filter(find(text, r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])"),
                    lambda s: iban_valid(F.replace(s["match"], F.lit(" "), F.lit(""))))
    return {"card": scored(card, 0.6, CARD_WORDS), "phone": scored(phone, 0.3, PHONE_WORDS), "iban": scored(iban, 1.0, CARD_WORDS)}


def _labelled(spans: dict[str, Column]) -> Column:
    """All spans in the order of their starts, then of ``KINDS``."""
    def of_kind(kind: str):
        return lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                                  F.lit(kind).alias("kind"), s["end"].alias("end"))

    return F.array_sort(F.concat(*[F.transform(found, of_kind(kind)) for kind, found in spans.items()])).cast(SPAN)


def span_text(spans: Column) -> Column:
    """``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans``, arrays of (start, rank, kind, end).

    ``base_spans`` are the matches of the plain patterns; ``spans`` adds those
    that checksums and nearby words confirm and no plain match covers.  Positions
    count characters, the end is exclusive.  A null or empty text has none.
    Columns of ``docs`` with these names are replaced.
    """
    source = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    # Texts without a digit or an @ need no search.
    searched = F.when(source.rlike("[0-9@]"), source).otherwise("")
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("base_spans", "spans", "_found")])

    def both(found: Column) -> Column:
        apart = F.filter(found["more"], lambda a: ~F.exists(found["base"], lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"])))
        return F.struct(found["base"].alias("base"), F.array_sort(F.concat(found["base"], apart)).alias("spans"))

    found = _once(searched, lambda t: _once(F.struct(_labelled(base_spans(t)).alias("base"), _labelled(scored_spans(t)).alias("more")),
                                            both))
    return (docs.withColumn("_found", found).withColumn("base_spans", F.col("_found.base"))
            .withColumn("spans", F.col("_found.spans")).drop("_found"))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets.

    Of overlapping spans the first is replaced and the others go with it.  All
    other columns stay; a null text stays null.
    """
    found = find_personal_data(docs, text)
    whole = F.col(f"`{text}`")

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(whole, state["at"] + 1, s["start"] - state["at"])
        return F.when(s["start"] < state["at"], F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["parts"].alias("parts"))) \
            .otherwise(F.struct(s["end"].alias("at"), F.concat(state["parts"], F.array(
                gap, F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">")))).alias("parts")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate("spans", start, step, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(whole, s["at"] + 1, F.length(whole))))
    return found.withColumn(text, F.when(F.size("spans") > 0, masked).otherwise(whole)).select(*[F.col(f"`{c}`") for c in docs.columns])
