"""Places of pattern matches in texts, with built-in functions only.

Spark returns the matches of a regular expression but not where they stand.
Splitting the text at the same matches gives the gaps between them, and the
lengths of gaps and matches add up to the places, counted in code points.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,match:string>>"


@dataclass(frozen=True)
class Rule:
    """One kind of match.  ``keep`` judges a match after it is found; a match
    that fails is dropped and its characters are not searched again.  ``hint``
    is a string that every match contains; texts without it are not searched.
    ``part`` cuts a match to the characters at its start that count.  ``version``
    goes up whenever ``keep`` or ``part`` change what is found."""

    kind: str
    pattern: str
    keep: Callable[[Column], Column] = lambda match: F.lit(True)
    hint: str = ""
    part: Callable[[Column], Column] = lambda match: match
    version: int = 1


def matches(text: Column, rule: Rule) -> Column:
    """All matches, leftmost first and without overlap, kept or not."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    return F.when(F.contains(text, F.lit(rule.hint)), found) if rule.hint else found


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def running(values: Column, add: Callable[[Column, Column], Column], block: int = 64) -> Column:
    """Running totals of an array by ``add`` (a sum, a maximum).

    Appending to an array copies it, so totals are first taken within short blocks
    and then carried from block to block: long arrays take time in proportion.
    """

    def totals(part: Column) -> Column:
        start = F.slice(part, F.lit(1), F.lit(1))
        return F.aggregate(F.slice(part, F.lit(2), F.lit(block)), start, lambda done, x: F.concat(
            done, F.array(add(F.element_at(done, -1), x))))

    def carried(blocks: Column) -> Column:
        ends = F.transform(blocks, lambda b: F.element_at(b, -1))
        start = F.slice(ends, F.lit(1), F.lit(1))
        before = F.aggregate(F.slice(ends, F.lit(2), F.size(ends)), start, lambda done, x: F.concat(done, F.array(add(F.element_at(done, -1), x))))
        return bind(before, lambda before: F.flatten(F.transform(blocks, lambda b, i: F.when(i == 0, b).otherwise(
            F.transform(b, lambda x: add(F.get(before, i - 1), x))))))

    def whole(v: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(v) - 1) / block).cast("int"))
        blocks = F.transform(numbers, lambda i: totals(F.slice(v, i * block + 1, F.lit(block))))
        return F.when(F.size(v) > block, bind(blocks, carried)).when(F.size(v) > 0, totals(v)).otherwise(v)

    return bind(values, whole)


def chunks(text: Column) -> Column:
    """The text in parts of 1,024 characters, from which :func:`piece` cuts.  To cut from
    the text itself would count its characters from the start each time."""
    return F.regexp_extract_all(text, F.lit("(?s).{1,1024}"), F.lit(0))


def piece(parts: Column, start: Column, end: Column) -> Column:
    """The characters ``start`` to ``end`` of the text that ``parts`` are the chunks of."""
    first = F.shiftright(start, 10)
    return F.substring(F.array_join(F.slice(parts, first + 1, F.shiftright(end, 10) - first + 1), ""),
                       start.bitwiseAND(1023) + 1, end - start)


def apart(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``, in the same order."""
    far = F.lit(2**31 - 1)

    def kept(spans: Column, marks: Column) -> Column:
        ends = running(F.transform(marks, lambda m: F.when(m["i"] < 0, m["end"]).otherwise(0)), F.greatest)
        starts = F.reverse(running(F.reverse(F.transform(marks, lambda m: F.when(m["i"] < 0, m["start"]).otherwise(far))), F.least))
        clear = F.zip_with(marks, F.arrays_zip(ends.alias("end"), starts.alias("start")), lambda m, o: F.when(
            (m["i"] >= 0) & (o["end"] <= m["start"]) & (o["start"] >= m["end"]), m["i"]))
        return F.transform(F.array_sort(F.filter(clear, lambda i: i.isNotNull())), lambda i: F.get(spans, i))

    def mark(s: Column, i: Column) -> Column:
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), i.alias("i"))

    def both(spans: Column) -> Column:
        return F.array_sort(F.concat(F.transform(others, lambda o: mark(o, F.lit(-1))), F.transform(spans, mark)))

    return F.when((F.size(spans) > 0) & (F.size(others) > 0), bind(spans, lambda s: bind(both(s), lambda m: kept(s, m)))).otherwise(spans)


def spans(text: Column, found: Column, rule: Rule) -> Column:
    """The kept ones of ``found`` (from ``matches``) as an array of spans."""
    # Each match ends where all gaps and matches up to it do.
    sizes = F.zip_with(F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found)), found, lambda gap, match: F.length(gap) + F.length(match))

    def span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        return bind(rule.part(match), lambda part: F.struct(
            F.lit(rule.kind).alias("kind"), start.alias("start"), (start + F.length(part)).alias("end"), part.alias("match")))

    placed = F.zip_with(found, running(sizes, lambda a, b: a + b), span)
    return (F.when(F.size(found) > 0, F.filter(placed, lambda s: rule.keep(s["match"])))
            .otherwise(F.array()).cast(SPANS))


def find_spans(rows: DataFrame, text_col: str, rules: tuple[Rule, ...],
               due: Callable[[Rule], Column] = lambda rule: F.lit(True)) -> DataFrame:
    """Add one array of spans per rule, named by its kind.  Null texts have none,
    nor have rows for which the rule is not ``due``."""
    found = rows.withColumns({f"_{r.kind}": F.when(due(r), matches(F.col(text_col), r)) for r in rules})
    return (found.withColumns({r.kind: spans(F.col(text_col), F.col(f"_{r.kind}"), r) for r in rules})
            .drop(*[f"_{r.kind}" for r in rules]))


def digest(found: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
