"""The result payload: ``{"win_model": s, "eval": [{model_name, avg, min, max, std, task_duration_sec}]}``.

Staged rows carry it as JSON text. It is parsed once per row with ``try_parse_json``: text that is
null or not valid JSON (a trailing comma, for instance) gives a null variant, which marks the row's
payload as bad. The variant is then cast to a typed struct, so pretty-printed and compact text give
the same value and a number written as ``4`` equals ``4.0``. Missing or mistyped fields are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENTRY_DDL = (
    "struct<model_name:string,avg:double,min:double,max:double,std:double,task_duration_sec:int>"
)
EVAL_DDL = f"array<{ENTRY_DDL}>"
PAYLOAD_DDL = f"struct<win_model:string,eval:{EVAL_DDL}>"
ENTRY_FIELDS = ("model_name", "avg", "min", "max", "std", "task_duration_sec")


def parse_variant(text: Column | str, strict: bool = False) -> Column:
    """JSON text to a variant value.

    Lenient (default): null when the text is null or not one valid JSON document. Strict: invalid
    text fails the job, for loads that must stop on a malformed delivery rather than load it as bad.

    The parser stops at the end of a document and ignores what follows, so the text is read inside a
    list and inside an object. Text after the document can close or continue one of them, never both.
    """
    col = F.col(text) if isinstance(text, str) else text
    in_list = F.try_parse_json(F.concat(F.lit("["), col, F.lit("]")))
    in_object = F.json_object_keys(F.concat(F.lit('{"document":'), col, F.lit("}")))
    variant = F.when(in_object.isNotNull(), F.try_variant_get(in_list, "$[0]", "variant"))
    if strict:
        malformed = F.when(col.isNotNull(), F.raise_error(F.concat(F.lit("malformed JSON: "), F.substring(col, 1, 200))))
        return F.coalesce(variant, malformed)
    return variant


def typed_payload(variant: Column | str) -> Column:
    """The payload struct read out of a parsed variant."""
    return F.try_variant_get(F.col(variant) if isinstance(variant, str) else variant, "$", PAYLOAD_DDL)


# Name of the field that receives text the typed JSON reader could not read.
UNREADABLE_FIELD = "unreadable_text"
_READER_DDL = f"struct<document:struct<win_model:string,eval:{EVAL_DDL}>,{UNREADABLE_FIELD}:string>"
_READER_OPTIONS = {
    "columnNameOfCorruptRecord": UNREADABLE_FIELD, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
}


def parse_payload(df: DataFrame, text: str = "eval_json", keep_variant: bool = False, strict: bool = False) -> DataFrame:
    """Adds ``payload_ok`` (the text parses as JSON) and ``payload`` (typed struct, null if not).

    The typed JSON reader parses and types the text in one pass. Text it cannot read as the
    payload shape (malformed JSON, or valid JSON of another shape) is checked again with the
    variant parser, so ``payload_ok`` means exactly "parses as JSON" and such rows get whatever
    fields the variant cast can type; for ordinary rows the text is parsed once.

    Both values are produced by generators (``explode_outer`` over a one-element array), which
    materialises them once per row: later filters and projections that use the payload read the
    column instead of re-parsing, since Spark neither pushes filters below a generator nor inlines
    its output.

    With ``strict``, malformed text fails the job instead of giving ``payload_ok`` false. A column that
    already holds variants, as in a stored results table, is typed without parsing.
    """
    if df.schema[text].dataType.typeName() == "variant":
        out = df.withColumn("payload_ok", F.col(text).isNotNull()).withColumn("payload", typed_payload(text))
        return out.withColumn("payload_variant", F.col(text)) if keep_variant else out
    if strict or keep_variant:
        out = df.withColumn("payload_variant", parse_variant(text, strict))
        out = out.withColumn("payload_ok", F.col("payload_variant").isNotNull()).withColumn(
            "payload", typed_payload("payload_variant")
        )
        return out if keep_variant else out.drop("payload_variant")
    # Read as a field of an outer object and counted as an element of a list: see parse_variant.
    whole = F.concat(F.lit('{"document":'), F.col(text), F.lit("}"))
    alone = F.json_array_length(F.concat(F.lit("["), F.col(text), F.lit("]"))) == 1
    raw = F.from_json(whole, _READER_DDL, _READER_OPTIONS)
    out = df.select("*", F.explode_outer(F.array(raw)).alias("payload_read"))
    unread = F.col(f"payload_read.{UNREADABLE_FIELD}").isNotNull() | ~F.coalesce(alone, F.lit(False))
    ok = F.col(text).isNotNull() & (~unread | parse_variant(text).isNotNull())
    typed = F.when(~unread, F.struct(F.col("payload_read.document.win_model").alias("win_model"),
                                      F.col("payload_read.document.eval").alias("eval")))
    typed = typed.otherwise(typed_payload(parse_variant(text)))
    checked = F.struct(ok.alias("ok"), F.when(ok, typed).cast(PAYLOAD_DDL).alias("payload"))
    out = out.select("*", F.explode_outer(F.array(checked)).alias("payload_checked")).drop("payload_read")
    return out.select(
        *[c for c in out.columns if c != "payload_checked"],
        F.col("payload_checked.ok").alias("payload_ok"), F.col("payload_checked.payload").alias("payload"),
    )


def entries(payload: str = "payload") -> Column:
    return F.col(payload)["eval"]


def stored_winner(payload: str = "payload") -> Column:
    return F.col(payload)["win_model"]


def first_entry(payload: str = "payload") -> Column:
    """First entry of the list; null when the list is absent or empty (no out-of-range error)."""
    return F.get(entries(payload), 0)


def build_payload(win_model: Column, eval_list: Column) -> Column:
    """Serializes a payload struct back to the staged JSON text shape."""
    return F.to_json(F.struct(win_model.alias("win_model"), eval_list.alias("eval")))
