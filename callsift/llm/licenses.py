"""Detect licenses by the digest of their canonical text, using only built-in Spark functions.

The canonical form follows the SPDX matching guidelines: it ignores case, punctuation, whitespace,
list markers, copyright lines, holder names and spelling variants, regardless of line wrapping.
Digests require an exact match, so "not licensed under the MIT License" does not match. Each
document is looked up as a whole, then by paragraph and by line to find embedded notices.

A full license inside a longer document spans many paragraphs. Checking every span would be
quadratic, so the catalogue also stores the suffix and length of each full text. When a paragraph
ends with a known suffix, the span of that length ending there is also hashed and looked up.
"""

from __future__ import annotations

import json
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.llm.corpus import DOC_KEY, select_keyed_texts
from callsift.llm.license_texts import ALL_RIGHTS_RESERVED, UNKNOWN, known_texts
from callsift.llm.long_licenses import known_digests
from callsift.operators.columns import with_pushdown_barrier
from callsift.operators.lookup import skew_aware_join, null_safe_join
from callsift.sources.scratch import stored

# Spelling variants, matched as word prefixes, mapped to their canonical form.
EQUIVALENTS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licenc": "licens",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "offence": "offense",
    "organis": "organiz",
    "per cent": "percent",
    "programme": "program",
    "recognis": "recogniz",
    "sub licens": "sublicens",
    "sublicenc": "sublicens",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Require a symbol, year or placeholder, so lines that merely start with "copyright" do not match.
_COPYRIGHT_LINE = r"(?:copyright[\s:]*+(?:\(c\)|©|\d{4}|[\[<{])|©|c\)\s*+\d{4})[^\n]*+"
# "v." followed by a number is a version, not a list marker.
_LIST_MARKER = r"(?!v\.\W++\d)(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=\s\D|\s?\z)"
_LINE_START = rf"\n[^\p{{L}}\p{{N}}©\n]*+(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})"
# Wrapping can move a list marker mid-line, or a section reference to the start of a line. Strip
# both inline as well: in parentheses, after punctuation, or after one of these words.
_CROSS_REFERENCE_PREFIXES = (
    "and",
    "article",
    "clause",
    "exhibit",
    "or",
    "paragraph",
    "section",
    "through",
)
_INLINE_LIST_MARKER = (
    rf" (?=\(?+{_LIST_MARKER})"
    rf"(?:\(|(?<=(?:[^v]\.|[,;: ]|{'|'.join(_CROSS_REFERENCE_PREFIXES)}) ))\w++"
)
# Any run of characters other than letters, digits and line breaks, except for a single space.
_SEPARATOR = r"(?:[^a-z \n\p{L}\p{N}]| [^a-z\n\p{L}\p{N}])[^a-z\n\p{L}\p{N}]*+"
_RIGHTS_RESERVED_PHRASE = "all rights reserved"
# A line break inside "all rights reserved" or a multi-word spelling variant.
_BREAK_IN_PHRASE = r"\n(?:%s)" % "|".join(
    rf"(?<= {before}\n)(?= {after})"
    for phrase in (*EQUIVALENTS, _RIGHTS_RESERVED_PHRASE)
    for before, after in pairwise(phrase.split())
)
# Phrases that surround the copyright holder's name in BSD, MIT and similar licenses.
_HOLDER_NAME_DELIMITERS = (
    ("neither the name", "may be used to endorse"),
    ("software is provided by", "as is and any"),
    ("in no event shall", "be liable"),
)
# Phrases that indicate a license grant, whether or not the license is in the catalogue.
_GRANT_PHRASES = (
    "hereby grant",
    "permission is granted",
    "permission to use copy",
    "redistribution and use",
)

# Minimum canonical size of a full license or header, and the length of its suffix in characters.
FULL_TEXT_BYTES = 150
SUFFIX_LENGTH = 32
# Number of hash buckets in the suffix prefilter, which bounds its size for any catalogue.
_PREFILTER_SIZE = 2**20
_CATALOGUE_SCHEMA = (
    "license_id string, text string, digest string, size bigint, ending string"
)


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue: ``license_id`` with ``text`` or ``fingerprint_catalogue`` columns.

    Add your own texts with ``unionByName(..., allowMissingColumns=True)``.
    """
    entries = [
        {"license_id": license_id, "text": text} for license_id, text in known_texts()
    ]
    parsed = F.from_json(
        F.lit(json.dumps(entries + known_digests())),
        f"array<struct<{_CATALOGUE_SCHEMA}>>",
    )
    return spark.range(1).select(F.inline(parsed))


def fingerprint_catalogue(catalogue: DataFrame) -> DataFrame:
    """Return each ``license_id`` with the ``digest``, ``size`` and ``ending`` of its canonical text.

    Precomputed fingerprints are preserved. Null IDs and texts with no words are dropped.
    """
    lines_df = _with_canonical_lines(catalogue.select("license_id", "text").dropna())
    whole_text = F.col("whole")
    entries = lines_df.withColumn("whole", _join_lines(F.col("lines"))).select(
        "license_id",
        _digest(whole_text).alias("digest"),
        F.octet_length(whole_text).cast("long").alias("size"),
        _suffix(whole_text).alias("ending"),
    )
    if set(entries.dtypes) <= set(catalogue.dtypes):
        entries = entries.union(
            catalogue.filter(F.col("text").isNull()).select(entries.columns)
        )
    return entries.dropna()


def license_digests(catalogue: DataFrame) -> DataFrame:
    """Return each ``digest`` with its ``size``, ``ending`` and sorted ``license_ids``."""
    license_ids = F.sort_array(F.collect_set("license_id")).alias("license_ids")
    return (
        fingerprint_catalogue(catalogue)
        .groupBy("digest", "size", "ending")
        .agg(license_ids)
    )


def scan_licenses(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the ``doc_id``, canonical text ``digest`` and detected licenses for each row.

    ``licenses`` holds the sorted IDs that match the whole text, a paragraph or a line, plus those
    of full licenses that start anywhere and end at a paragraph boundary. ``whole_text_license`` is
    the first ID that matches the whole text. "All rights reserved" is ignored alongside a full
    license, and is reported as an unknown license if it is the only match in a text granting rights.

    Texts that are null or have no words get no digest and no licenses. Duplicate rows are
    preserved, and empty input returns no rows.
    """
    digests = stored(license_digests(catalogue), "license-digests")
    suffixes = (
        digests.filter(F.col("size") >= FULL_TEXT_BYTES)
        .select("ending", "size")
        .distinct()
    )
    digests = digests.drop("ending")
    is_whole_text = F.col("place") == 0
    unit_matches = stored(
        skew_aware_join(
            _digest_text_units(docs, suffixes),
            digests,
            "digest",
            [*DOC_KEY, "place"],
            "left",
        ).filter(is_whole_text | F.col("license_ids").isNotNull()),
        "license-matches",
    )
    span_digests = _digest_candidate_spans(
        unit_matches.dropna(subset="paragraphs"), suffixes
    )
    doc_matches = (
        skew_aware_join(span_digests, digests, "digest", DOC_KEY)
        .unionByName(unit_matches, allowMissingColumns=True)
        .select(*DOC_KEY, "size", F.explode("license_ids").alias("license_id"))
        .groupBy(*DOC_KEY)
        .agg(
            F.sort_array(F.collect_set("license_id")).alias("found"),
            F.max("size").alias("most"),
        )
    )
    licenses = (
        F.when(
            F.col("most") >= FULL_TEXT_BYTES,
            F.array_remove("found", ALL_RIGHTS_RESERVED),
        )
        .when(
            F.col("grants") & (F.col("found") == F.lit([ALL_RIGHTS_RESERVED])),
            F.lit([UNKNOWN]),
        )
        .otherwise(F.coalesce("found", F.array()))
    )
    return null_safe_join(
        unit_matches.filter(is_whole_text), doc_matches, DOC_KEY
    ).select(
        "doc_id",
        "digest",
        F.get("license_ids", 0).alias("whole_text_license"),
        licenses.alias("licenses"),
    )


def _digest_text_units(docs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Compute the ``digest`` of each whole text (``place`` 0) and of its paragraphs and lines.

    The whole-text row also flags whether the text ``grants`` rights, and includes its
    ``paragraphs`` if any of them may end a full license.
    """

    def hash_bucket(suffix: Column) -> Column:
        return F.pmod(F.hash(suffix), F.lit(_PREFILTER_SIZE))

    def build_unit(
        text: Column,
        has_grant: Column | None = None,
        unit_paragraphs: Column | None = None,
    ) -> Column:
        extra_fields = F.lit(has_grant).alias("grants"), F.lit(unit_paragraphs).alias(
            "paragraphs"
        )
        return F.struct(_digest(text).alias("digest"), *extra_fields)

    lines = F.col("lines")
    whole_text = F.col("read.whole")
    paragraphs = F.col("read.paragraphs")
    blocks = F.split(F.btrim(F.array_join(lines, "\n"), F.lit("\n")), "\n{2,}")
    unwrapped = F.transform(blocks, lambda block: _join_lines(F.split(block, "\n")))
    parsed = F.struct(
        _join_lines(lines).alias("whole"),
        F.array_remove(F.array_remove(unwrapped, ""), _RIGHTS_RESERVED_PHRASE).alias(
            "paragraphs"
        ),
    )
    prefilter = suffixes.agg(F.collect_set(hash_bucket(F.col("ending")))).scalar()
    is_candidate = F.arrays_overlap(
        F.transform(_paragraph_suffixes(paragraphs), hash_bucket), prefilter
    )
    has_grant = F.array_contains(lines, _RIGHTS_RESERVED_PHRASE) & whole_text.rlike(
        "|".join(_GRANT_PHRASES)
    )
    parts = F.array_remove(F.array_remove(F.concat(paragraphs, lines), ""), whole_text)
    whole_text_unit = build_unit(
        whole_text, has_grant, F.when(is_candidate, paragraphs)
    )
    units = F.concat(
        F.array(whole_text_unit), F.transform(parts, lambda text: build_unit(text))
    )
    return (
        _with_canonical_lines(select_keyed_texts(docs))
        .withColumn("read", with_pushdown_barrier(parsed))
        .select(*DOC_KEY, F.posexplode(units).alias("place", "unit"))
        .select(*DOC_KEY, "place", "unit.*")
    )


def _digest_candidate_spans(candidates: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Compute the ``digest`` of each text span with the same suffix and size as a full license."""
    texts = candidates.select(*DOC_KEY, "paragraphs").distinct()
    with_suffixes = F.arrays_zip(
        "paragraphs", _paragraph_suffixes(F.col("paragraphs")).alias("ending")
    )
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("place")
    end_offset = F.sum(F.octet_length("one.paragraphs") + 1).over(doc_window)
    paragraph_ends = texts.select(
        *DOC_KEY, F.posexplode(with_suffixes).alias("place", "one")
    )
    paragraph_ends = paragraph_ends.select(
        *DOC_KEY, "one.ending", end_offset.alias("end")
    )
    spans = (
        skew_aware_join(paragraph_ends, suffixes, "ending", DOC_KEY)
        .filter(F.col("size") < F.col("end"))
        .groupBy(*DOC_KEY)
        .agg(F.collect_list(F.struct("end", "size")).alias("spans"))
    )

    def digest_span(span: Column) -> Column:
        # Include the preceding byte, which is trimmed only if the span starts at a word boundary.
        span_bytes = F.substr(
            F.col("running"), span["end"] - span["size"], span["size"] + 1
        )
        return _digest(F.ltrim(span_bytes.cast("string")))

    text_bytes = F.concat(F.lit(" "), F.array_join("paragraphs", " ")).cast("binary")
    return (
        null_safe_join(texts, spans, DOC_KEY, "inner")
        .withColumn("running", with_pushdown_barrier(text_bytes))
        .select(*DOC_KEY, F.explode(F.transform("spans", digest_span)).alias("digest"))
    )


def _with_canonical_lines(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with an array of canonical ``lines``, with words separated by single spaces."""
    text = F.lower(F.concat(F.lit("\n"), F.coalesce("text", F.lit(""))))
    text = F.replace(
        F.regexp_replace(text, _LINE_START, "\n"), F.lit(" & "), F.lit(" and ")
    )
    text = F.replace(
        F.regexp_replace(text, _INLINE_LIST_MARKER, " "), F.lit("\n"), F.lit("\n ")
    )
    text = F.replace(F.regexp_replace(text, _SEPARATOR, " "), F.lit(" \n"), F.lit("\n"))
    text = F.regexp_replace(text, _BREAK_IN_PHRASE, "")
    for variant, canonical in EQUIVALENTS.items():
        text = F.replace(text, F.lit(f" {variant}"), F.lit(f" {canonical}"))
    for before, after in _HOLDER_NAME_DELIMITERS:
        holder_pattern = rf"(?s){before}.{{1,200}}? {after}".replace(" ", r"\s++")
        text = F.regexp_replace(text, holder_pattern, f"{before} holder {after}")
    lines = F.transform(F.split(text, "\n"), lambda line: F.trim(line))
    return texts.withColumn("lines", with_pushdown_barrier(lines)).drop("text")


def _join_lines(lines: Column) -> Column:
    """Join lines with spaces, dropping "all rights reserved" unless it is the only content."""
    joined = F.concat_ws(" ", F.lit(""), F.array_remove(lines, ""))
    has_other_text = F.exists(
        lines, lambda line: ~line.isin("", _RIGHTS_RESERVED_PHRASE)
    )
    stripped = F.ltrim(F.replace(joined, F.lit(f" {_RIGHTS_RESERVED_PHRASE}")))
    return F.when(has_other_text, stripped).otherwise(F.array_max(lines))


def _suffix(canonical: Column) -> Column:
    return F.right(canonical, F.lit(SUFFIX_LENGTH))


def _paragraph_suffixes(paragraphs: Column) -> Column:
    """Return the suffix at each paragraph end, extending into earlier paragraphs for short ones."""

    def suffix_at(text: Column, index: Column) -> Column:
        lookback = F.least(index, F.lit(SUFFIX_LENGTH // 2))
        joined = F.array_join(
            F.slice(paragraphs, index - lookback + 1, lookback + 1), " "
        )
        return _suffix(F.when(F.length(text) < SUFFIX_LENGTH, joined).otherwise(text))

    return F.transform(paragraphs, suffix_at)


def _digest(canonical: Column) -> Column:
    return F.when(canonical != "", F.sha2(canonical, 256))
