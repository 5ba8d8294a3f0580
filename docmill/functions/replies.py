"""Parsing chat-model replies into ordered key/value objects.

A reply is expected to hold comma-separated JSON objects, possibly inside a
```json fence.  It is trimmed, unfenced, trimmed again and wrapped in
brackets, then parsed as strict JSON (no single quotes, no NaN, no trailing
comma).  ``from_json`` into ``array<map<string,string>>`` keeps keys in order
and keeps duplicate keys, turns non-string values into their JSON text and
JSON null into NULL.  A NULL array element (a JSON ``null`` object) or an
element that is not an object makes the whole reply unparseable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from docmill.functions.text import FENCE_CLOSE, FENCE_OPEN, unicode_strip

OBJECTS = "array<map<string,string>>"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def unfence(reply: Column) -> Column:
    """Trim, drop one opening ```json fence and one closing fence, trim again."""
    s = unicode_strip(reply)
    opened = F.when(s.startswith(FENCE_OPEN), F.substr(s, F.lit(len(FENCE_OPEN) + 1))).otherwise(s)
    closed = F.when(
        opened.endswith(FENCE_CLOSE), F.substr(opened, F.lit(1), F.char_length(opened) - len(FENCE_CLOSE))
    ).otherwise(opened)
    return unicode_strip(closed)


def whole_array(body: Column, kind: str) -> Column:
    """The body wrapped in brackets and read as ``kind`` (NULL if not strict JSON to its end).

    The JSON reader ignores what follows a complete value.  A second field after the
    array is only reached if the body's brackets close where the body ends.
    """
    text = F.concat(F.lit('{"items":['), body, F.lit('],"closed":1}'))
    # A body can close the array itself and go on with a field of its own.
    more = body.rlike(r'\]\s*,\s*"') & (F.size(F.json_object_keys(text)) != 2)
    read = F.from_json(text, f"items {kind}, closed int", STRICT_JSON)
    # The lambda's argument is read once, however often it is used.
    return F.transform(F.array(read), lambda r: F.when((r["closed"] == 1) & ~more, r["items"]))[0]


def parse_json_array(body: Column) -> Column:
    """The body's objects as ``array<map<string,string>>``; see ``whole_array``."""
    return whole_array(body, OBJECTS)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def accept_objects(body: Column, parsed: Column) -> Column:
    """``parsed`` if the body is shaped like objects and no element is JSON null, else NULL."""
    shaped = (body == "") | (body.startswith("{") & body.endswith("}"))
    return F.when(~shaped | F.exists(parsed, lambda m: m.isNull()), F.lit(None)).otherwise(parsed)


def parse_body(body: Column) -> Column:
    """Parse an unfenced reply body; see ``parse_objects``."""
    return _once(body, lambda b: _once(parse_json_array(b), lambda parsed: accept_objects(b, parsed)))


def body_texts(body: Column) -> Column:
    """Each object of an unfenced body as JSON text, aligned with ``parse_body``."""
    return whole_array(body, "array<string>")


def parse_objects(reply: Column) -> Column:
    """``array<map<string,string>>`` of the reply's objects, or NULL if unparseable.

    The JSON reader stops after the closing bracket, so text after it would be
    ignored; requiring the unfenced reply to be empty or to start with '{' and
    end with '}' rejects such tails.
    """
    return parse_body(unfence(reply))


def ordered_entries(obj: Column) -> Column:
    """Distinct keys in first-appearance order, each with the last value given for it."""
    return _once(F.map_entries(obj), dedupe_entries)


def fuzzy_pair(obj: Column) -> Column:
    """Question and answer of one object by the fuzzy key rule."""
    return _once(ordered_entries(obj), lambda entries: F.struct(fuzzy_question(entries).alias("question"), fuzzy_answer(entries).alias("answer")))


def dedupe_entries(raw: Column) -> Column:
    """``ordered_entries`` of an already extracted ``map_entries`` array.

    Pass a column reference so the lambdas read the stored array instead of
    re-evaluating the expression for every key.
    """
    keys = F.array_distinct(F.transform(raw, lambda e: e["key"]))
    return F.transform(
        keys,
        lambda k: F.struct(
            k.alias("key"),
            F.try_element_at(F.filter(raw, lambda e: e["key"] == k), F.lit(-1))["value"].alias("value"),
        ),
    )


def entry_keys(entries: Column) -> Column:
    return F.transform(entries, lambda e: e["key"])


def value_of(entries: Column, key: str) -> Column:
    """Value of an exact key in deduplicated entries (NULL if absent)."""
    return F.try_element_at(F.filter(entries, lambda e: e["key"] == F.lit(key)), F.lit(1))["value"]


def has_key(entries: Column, key: str) -> Column:
    return F.exists(entries, lambda e: e["key"] == F.lit(key))


def fuzzy_question(entries: Column) -> Column:
    """Last value whose key contains 'q' in any case; '' when there is none."""
    hits = F.filter(entries, lambda e: F.lower(e["key"]).contains("q"))
    return F.when(F.size(hits) > 0, F.try_element_at(hits, F.lit(-1))["value"]).otherwise(F.lit(""))


def fuzzy_answer(entries: Column) -> Column:
    """Last value whose key has no 'q' but contains 'a' in any case; '' when none."""
    hits = F.filter(
        entries, lambda e: ~F.lower(e["key"]).contains("q") & F.lower(e["key"]).contains("a")
    )
    return F.when(F.size(hits) > 0, F.try_element_at(hits, F.lit(-1))["value"]).otherwise(F.lit(""))


def strict_layout_ok(entries: Column) -> Column:
    """The hosted flow's key rule: question+answer, else QUESTION+ANSWER (exact case)."""
    return F.when(has_key(entries, "question"), has_key(entries, "answer")).otherwise(
        has_key(entries, "QUESTION") & has_key(entries, "ANSWER")
    )


def strict_instruction(entries: Column) -> Column:
    return F.when(has_key(entries, "question"), value_of(entries, "question")).otherwise(
        value_of(entries, "QUESTION")
    )


def strict_output(entries: Column) -> Column:
    return F.when(has_key(entries, "question"), value_of(entries, "answer")).otherwise(
        value_of(entries, "ANSWER")
    )
