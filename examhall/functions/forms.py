"""Parsing of posted form values: answer payloads, numbers, options."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from examhall.functions.times import parse_form_time

# Posted answer form: a JSON array of {"QUESTION_ID": "<id as text>", "GIVEN_ANSWER": "<text>"}.
ANSWER_PAYLOAD = "array<struct<QUESTION_ID:string,GIVEN_ANSWER:string>>"


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once per row, however often ``use`` names it.

    Inside a lambda a plain expression is computed anew for every item, so a form would be parsed once per answer.
    """
    return F.transform(F.array(value), use)[0]


def parse_answers(payload: Column) -> Column:
    """The payload as an array of (QUESTION_ID, GIVEN_ANSWER) text pairs; NULL when it is not valid.

    Valid means a JSON array whose every element is an object; '[]' is valid.
    Ids are declared as text and converted afterwards, because a quoted number
    read straight into a number type silently becomes NULL.
    """
    whole = F.from_json(payload, ANSWER_PAYLOAD, {"allowSingleQuotes": "false"})
    # As the first of two items the payload must end where its array does: text after it is not JSON.
    alone = F.json_array_length(F.concat(F.lit("["), payload, F.lit(",0]"))) == 2
    array = F.json_array_length(payload).isNotNull() & F.coalesce(alone, F.lit(False))
    return computed_once(whole, lambda parsed: F.when(
        array & parsed.isNotNull() & F.forall(parsed, lambda x: x.isNotNull()), parsed))


def whole_number(text: Column) -> Column:
    """Trimmed text read as a whole number; NULL when it is not one."""
    return F.trim(text).try_cast("bigint")


def answer_items(parsed: Column) -> Column:
    """Array of (position, question_text, question_id, given_answer), position 1-based."""
    return F.transform(parsed, lambda x, i: F.struct(
        (i + 1).cast("int").alias("position"),
        x["QUESTION_ID"].alias("question_text"),
        whole_number(x["QUESTION_ID"]).alias("question_id"),
        x["GIVEN_ANSWER"].alias("given_answer"),
    ))


def first_per_question(items: Column) -> Column:
    """Items with a readable id, keeping the first item of each repeated question id.

    Works inside the row (payloads are short), so no shuffle is needed.
    """
    first = lambda form, ids: F.filter(form, lambda x, i: F.array_position(ids, x["question_id"]) == i + 1)
    return computed_once(items, lambda form: computed_once(
        F.transform(form, lambda x: x["question_id"]), lambda ids: first(form, ids)))


def empty_to_null(text: Column) -> Column:
    """Form text with '' read as NULL."""
    return F.when(text != "", text)


def form_number(text: Column, to: str) -> Column:
    """Form text as a number of type ``to``; '' and unreadable text give NULL."""
    return F.trim(empty_to_null(text)).try_cast(to)


def spread_options(type_name: Column, options: Column) -> list[Column]:
    """Four option columns by type: FIB keeps none, MCQ the first four, any other type the first two."""
    keep = F.when(type_name == "FIB", 0).when(type_name == "MCQ", 4).otherwise(2)
    return [F.when(F.lit(i) <= keep, F.get(options, i - 1)).alias(f"option_{i}") for i in range(1, 5)]


# Posted paper selection: {"questionSetName": "...", "selectedQuestions": [{"questionId": "..", "mark": ".."}]}.
PAPER_SELECTION = "struct<questionSetName:string,selectedQuestions:array<struct<questionId:string,mark:string>>>"


def parse_paper_selection(payload: Column) -> Column:
    """A posted paper as struct(name, members array<struct<question_id bigint, mark decimal(12,2)>>).

    Ids and marks are posted as text; unreadable ones become NULL members that callers drop.
    """
    parsed = F.from_json(payload, PAPER_SELECTION)
    members = F.transform(parsed["selectedQuestions"], lambda x: F.struct(
        whole_number(x["questionId"]).alias("question_id"),
        form_number(x["mark"], "decimal(12,2)").alias("mark_of_question")))
    valid = F.json_object_keys(payload).isNotNull()
    return F.when(valid, F.struct(parsed["questionSetName"].alias("name"), members.alias("members")))


def coerce_form(df, types: dict[str, str]):
    """Convert posted text columns to ``types``; returns (converted rows, rejects).

    Numbers are read as they stand, ``timestamp_ntz`` as a posted time to the minute. '' is NULL. A row is
    rejected when a non-empty value does not convert; its ``bad_fields`` lists the fields that failed.
    """
    converted = {c: parse_form_time(F.col(c)) if t == "timestamp_ntz" else form_number(F.col(c), t) for c, t in types.items()}
    failed = F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull() & (F.col(c) != "") & converted[c].isNull(), F.lit(c)) for c in types]))
    tagged = df.withColumn("bad_fields", failed)
    ok = tagged.where(F.size("bad_fields") == 0).select(
        *[converted[c].alias(c) if c in types else F.col(c) for c in df.columns])
    return ok, tagged.where(F.size("bad_fields") > 0)
