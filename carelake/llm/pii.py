"""Personal data in texts: proposed by patterns, confirmed by checks and context.

For every kind of personal data a regular expression proposes spans.  Checks
such as the Luhn and mod-97 sums confirm them, and words nearby raise or lower
the score.  Kinds marked ``always`` are reported whenever their check holds;
the others need a score of ``LEAST_SCORE``.

Positions come from the pieces between matches, so even a very long text with
very many matches takes little more than linear time.  The patterns match like
their plain forms (in the comments) but never look at a run of characters more
than a few times, and never go back into it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SCORE = 0.6
CONFIRMED, NEARBY = 0.3, 0.3
CONTEXT_CHARS = 48


@dataclass(frozen=True)
class Kind:
    """One way to find one kind of personal data."""
    name: str
    pattern: str
    check: Callable[[Column], Column]
    score: float
    always: bool = False
    # A character that every match holds; texts without it are passed over.
    needs: str = ""
    # Words that make the kind likelier or less likely, as patterns.
    support: str = ""
    doubt: str = ""


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = F.transform(F.split(F.reverse(number), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def mod97(code: Column) -> Column:
    """Whether an account number in capitals and digits passes the mod-97 check."""
    moved = F.concat(F.substr(code, F.lit(5)), F.left(code, F.lit(4)))
    place = lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1
    return F.aggregate(F.transform(F.split(moved, ""), place), F.lit(0), lambda rest, n: (
        rest * F.when(n > 9, 100).otherwise(10) + n) % 97) == 1


def _card(value: Column) -> Column:
    number = digits(value)
    return F.when(F.length(number).between(14, 19), luhn(number)).otherwise(False)


def _account(value: Column) -> Column:
    code = F.replace(value, F.lit(" "), F.lit(""))
    return F.when(F.length(code).between(15, 34), mod97(code)).otherwise(False)


BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CARD_WORDS, ORDER_WORDS = "card|visa|karte|carte|tarjeta", "order|invoice|isbn"
PHONE_WORDS = r"phone|mobile|\btel\b|\bcall\b|\bfax\b|telefon|handy|téléphone|portable|teléfono|móvil"

# In the order in which spans with the same start are listed.  A pattern begins
# with the one character that most places lack, and looks back only from there.
KINDS = [
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), 0.9, always=True, needs="@"),
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    Kind("ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), 0.6, always=True,
         support=r"\bip\b|address|host|server", doubt="version|release"),
    # [0-9]([ -]?[0-9])+
    Kind("card", r"[0-9](?:[ -]?[0-9])++", _card, 0.4, always=True, support=CARD_WORDS, doubt=ORDER_WORDS),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: F.length(digits(v)).between(10, 15), 0.6,
         always=True, needs="+", support=PHONE_WORDS),
    # A card beside other numbers, with which it would form one long number.
    Kind("card", r"[0-9](?<![0-9]{2})(?:[0-9]{13,18}|[0-9]{3}(?:[ -][0-9]{4}){3})(?![0-9])",
         _card, 0.3, support=CARD_WORDS, doubt=ORDER_WORDS),
    # Three, three and four digits, the first three perhaps in brackets.
    Kind("phone", r"[0-9](?<![0-9+.-][(]?[0-9])[0-9]{2}[)]?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
         lambda v: F.lit(True), 0.1, support=PHONE_WORDS),
    Kind("iban", r"[A-Z](?<![A-Za-z0-9][A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         _account, 0.5, support=r"iban|account|konto|compte|cuenta"),
    Kind("ssn", r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda v: ~v.rlike("^(?:000|666|9)|-00-|-0000$"), 0.1, support=r"social security|\bssn\b"),
]


def running_sum(numbers: Column) -> Column:
    """Each number of an array plus all before it, in about n log n steps."""
    powers = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda p: p < F.size(numbers))
    return F.aggregate(powers, numbers, lambda done, p: F.zip_with(
        done, F.concat(F.array_repeat(F.lit(0), p), F.slice(done, F.lit(1), F.size(done) - p)),
        lambda a, b: a + b))


def _score(kind: Kind, context: Column) -> Column:
    score = F.lit(kind.score + CONFIRMED)
    for words, change in ((kind.support, NEARBY), (kind.doubt, -NEARBY)):
        if words:
            score = score + F.when(context.rlike(f"(?i){words}"), change).otherwise(0.0)
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), score))


def _found(kind: Kind, rank: int) -> Column:
    """The spans of one kind, from the text's ``pieces`` and ``matches``."""
    ends = running_sum(F.transform("matches", lambda m, i: F.length(m) + F.length(F.get("pieces", i))))

    def span(end: Column, i: Column) -> Column:
        value = F.get("matches", i)
        # Close neighbours of the same kind share the words before them.
        near = [F.right(F.coalesce(F.get("pieces", j), F.lit("")), F.lit(CONTEXT_CHARS)) for j in (i - 1, i)]
        context = F.concat_ws(" ", F.right(F.concat_ws(" ", *near), F.lit(CONTEXT_CHARS)),
                              F.left(F.get("pieces", i + 1), F.lit(CONTEXT_CHARS)))
        return F.when(kind.check(value), F.struct(
            (end - F.length(value)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
            F.lit(kind.name).alias("kind"), F.round(_score(kind, context), 2).alias("score"),
            F.lit(kind.always).alias("base")))

    spans = F.filter(F.transform(ends, span), lambda s: s.isNotNull())
    return spans if kind.always else F.filter(spans, lambda s: s.score >= LEAST_SCORE)


SPAN = "struct<start:int,rank:int,end:int,kind:string,score:double,base:boolean>"


def find(docs: DataFrame, text: str = "text", output: str = "spans", kinds: list[Kind] = KINDS) -> DataFrame:
    """The documents with their personal data as an array, ``output``.

    A span has ``start`` and ``end`` (code points, the end exclusive), ``kind``,
    ``score`` from 0 to 1, and ``base``: whether an ``always`` kind found it.
    Spans are ordered by start, then kind.  One found in two ways is listed
    once; others may overlap.  Null and empty texts have none.  Every row is
    kept, repeated ones too, and other columns stay as they are, except that
    one named like ``output`` is replaced.
    """
    names = list(dict.fromkeys(kind.name for kind in kinds))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("whole"))
    for i, kind in enumerate(kinds):
        past = [f"found{j}" for j in range(i)]
        pieces = F.split("whole", kind.pattern, -1)
        if kind.needs:
            pieces = F.when(F.contains("whole", F.lit(kind.needs)), pieces).otherwise(F.array("whole"))
        rows = rows.select("row", "whole", *past, pieces.alias("pieces"))
        rows = rows.select("row", "whole", *past, "pieces", F.when(
            F.size("pieces") > 1, F.regexp_extract_all("whole", F.lit(kind.pattern), F.lit(0))).alias("matches"))
        rows = rows.select("row", "whole", *past, F.when(F.col("matches").isNotNull(), _found(
            kind, names.index(kind.name))).otherwise(F.array().cast(f"array<{SPAN}>")).alias(f"found{i}"))
    # Base spans come before equal ones that were found otherwise.
    place = lambda s: F.struct(s.start, s.rank, s.end, (~s.base).alias("added"), s.kind, s.score, s.base)
    rows = rows.select("row", F.sort_array(F.transform(F.flatten(F.array(*[
        f"found{i}" for i in range(len(kinds))])), place)).alias("found"))
    again = lambda s, i: (i > 0) & F.coalesce(
        (F.get("found", i - 1)["start"] == s.start) & (F.get("found", i - 1)["rank"] == s["rank"])
        & (F.get("found", i - 1)["end"] == s.end), F.lit(False))
    spans = F.transform(F.filter("found", lambda s, i: ~again(s, i)),
                        lambda s: F.struct(s.start, s.end, s.kind, s.score, s.base))
    return rows.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != output], spans.alias(output))


def listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
