"""Mine templates from free-text error messages to surface new failure types."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.secrets import redact
from callsift.functions.text import fingerprint
from callsift.operators.columns import with_pushdown_barrier
from callsift.operators.copies import deduplicate_log_lines
from callsift.operators.crashes import crash_cause
from callsift.operators.log_lines import with_record
from callsift.operators.lookup import with_key_totals
from callsift.sources.scratch import checkpointed
from callsift.sources.tables import load

WILDCARD = "<*>"
ERROR_LEVELS = ("error", "fatal", "panic")

# Always treated as variables: quoted text and tokens containing a digit (numbers, IDs, addresses).
_VARIABLE_VALUE_PATTERN = r'"[^"]*+"|(?<![\w.-])(?=[\w.-]*?[0-9])[\w.-]*\w'


def mask_values(message: Column) -> Column:
    """Replace obvious variable values in a message with wildcards and normalize whitespace."""
    masked = F.regexp_replace(message, _VARIABLE_VALUE_PATTERN, WILDCARD)
    return F.trim(F.regexp_replace(masked, r"\s+", " "))


def with_template(wordings: DataFrame, min_variants: int = 3) -> DataFrame:
    """Add ``template`` to distinct rows of ``source`` and ``wording`` (the masked message).

    Wordings with the same source and token count are compared by position. A constant token appears
    at the same position in every variant of a template, while a variable token appears in few, so a
    token becomes a wildcard if its support is at most ``1 / min_variants`` of the wording's median.
    Templates covering fewer than ``min_variants`` wordings are rejected; those wordings are used
    unchanged as their own templates, so they remain visible.
    """
    wordings = wordings.withColumn(
        "id", fingerprint(F.concat_ws(" ", "source", "wording"))
    )
    count_agg = (F.sum, F.lit(1))
    token_array = F.split("wording", " ")
    tokens = wordings.withColumn("length", F.size(token_array)).select(
        "id", "source", "length", F.posexplode(token_array).alias("place", "word")
    )
    median_support = F.get(
        F.sort_array("words.support"), (F.size("words") / 2).cast("int")
    )

    def mask_rare_token(token: Column) -> Column:
        is_rare = token["support"] * min_variants <= F.col("median")
        return F.when(is_rare, WILDCARD).otherwise(token["word"])

    template_text = F.array_join(F.transform("words", mask_rare_token), " ")
    candidate_templates = checkpointed(
        with_key_totals(
            tokens, ["source", "length", "place", "word"], ["id"], support=count_agg
        )
        .groupBy("id", "source")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "word", "support"))).alias(
                "words"
            )
        )
        .withColumn("median", with_pushdown_barrier(median_support))
        .select("id", "source", template_text.alias("text"))
    )
    accepted_templates = (
        with_key_totals(
            candidate_templates, ["source", "text"], ["id"], variants=count_agg
        )
        .filter(F.col("variants") >= min_variants)
        .select("id", F.col("text").alias("template"))
    )
    return (
        wordings.join(accepted_templates, "id", "left")
        .withColumn("template", F.coalesce("template", "wording"))
        .drop("id")
    )


def error_message_templates(
    spark: SparkSession, data_dir: str, new_within: timedelta = timedelta(days=1)
) -> DataFrame:
    """Return one row per template for error records (``source`` record) and crash causes (crash).

    Each row counts the distinct lines, wordings and functions, and includes the earliest message as
    ``example``, with secrets redacted. ``is_new`` flags templates first seen within ``new_within``
    of the latest error. Mining runs on distinct wordings, so duplicates do not add to its cost.
    """
    is_error_record = F.col("level").isin(*ERROR_LEVELS)
    errors = (
        with_record(load(spark, data_dir, "log_lines"))
        .withColumn(
            "message",
            F.when(is_error_record, F.col("message")).otherwise(crash_cause()),
        )
        .filter(F.col("message").isNotNull())
    )
    messages = deduplicate_log_lines(
        errors,
        "ts",
        "function_name",
        F.when(is_error_record, "record").otherwise("crash").alias("source"),
        redact(F.col("message")).alias("message"),
    )
    wordings = checkpointed(
        messages.groupBy("source", mask_values(F.col("message")).alias("wording")).agg(
            F.count("*").alias("messages"),
            F.collect_set("function_name").alias("functions"),
            F.min(F.struct("ts", "message")).alias("first"),
            F.max("ts").alias("last_ts"),
        )
    )
    is_first_function = F.col("position") == 0
    templates = (
        with_template(wordings)
        .select("*", F.posexplode("functions").alias("position", "function_name"))
        .groupBy("source", "template")
        .agg(
            F.sum(F.when(is_first_function, F.col("messages"))).alias("messages"),
            F.count_if(is_first_function).alias("wordings"),
            F.count_distinct("function_name").alias("function_count"),
            F.min("first").alias("first"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    latest_ts = wordings.agg(F.max("last_ts")).scalar()
    digest = F.sha2(F.concat_ws(" ", "source", "template"), 256)
    return templates.select(
        F.substring(digest, 1, 16).alias("template_id"),
        "source",
        "template",
        "messages",
        "wordings",
        "function_count",
        F.col("first.ts").alias("first_ts"),
        "last_ts",
        (F.col("first.ts") > latest_ts - F.lit(new_within)).alias("is_new"),
        F.col("first.message").alias("example"),
    )
