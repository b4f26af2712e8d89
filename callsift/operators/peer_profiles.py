"""Build behavioural features for each peer IP address. Duplicate requests are counted once."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.times import time_bucket_micros
from callsift.operators.bearer import claim, is_expired, subject_claim
from callsift.operators.copies import deduplicate_requests
from callsift.operators.router import OUTCOMES, has_outcome, process_requests
from callsift.operators.token_flaws import with_token_flaw

_TRAIT_FEATURES = ("no_token", "bad_token", "unsigned", "expired", "cross_origin")
_CARDINALITY_FEATURES = ("paths", "functions", "tokens", "subjects", "roles", "minutes")

FEATURES = (
    *OUTCOMES,
    *_TRAIT_FEATURES,
    *_CARDINALITY_FEATURES,
    "volume",
    "peak_minute",
)


def compute_outcome_shares(requests: DataFrame) -> DataFrame:
    """Return the ``requests`` count per ``peer_ip``, and a share column named for each outcome."""
    processed = process_requests(requests.dropna(subset=["peer_ip"]))
    return (
        deduplicate_requests(processed, "peer_ip", "outcome")
        .groupBy("peer_ip")
        .agg(
            F.count("*").alias("requests"),
            *[
                (F.count_if(has_outcome(name)) / F.count("*")).alias(name)
                for name in OUTCOMES
            ],
        )
    )


def build_peer_features(requests: DataFrame) -> DataFrame:
    """Return the ``requests`` count and the ``FEATURES`` for each ``peer_ip``.

    The features are the share of requests with each outcome and token trait, and the logarithms of
    the request count, the peak requests per minute and the distinct counts of paths, tokens, etc.
    """
    processed = process_requests(requests.dropna(subset=["peer_ip"]), every_token=True)
    token = F.col("token")
    token_accepted = F.col("token_accepted")
    flags = {name: has_outcome(name) for name in OUTCOMES} | {
        "no_token": token.isNull(),
        "bad_token": token.isNotNull() & ~token_accepted,
        "unsigned": token_accepted & F.col("flaw").isNotNull(),
        "expired": is_expired(claim("exp", "bigint")),
        "cross_origin": F.col("cors_kind") != "none",
    }
    cardinality_cols = {
        "paths": F.col("path"),
        "functions": F.col("function_name"),
        "tokens": token,
        "subjects": subject_claim(),
        "roles": claim("role"),
        "minutes": time_bucket_micros(F.col("ts"), timedelta(minutes=1)),
    }
    # Unpivot each request to (facet, value) pairs: a hash per cardinality column, 0 per true flag.
    facets = {
        name: F.when(flag, F.lit(0).cast("bigint")) for name, flag in flags.items()
    }
    facets |= {name: F.xxhash64(value) for name, value in cardinality_cols.items()}

    def facet_hits(facet: str) -> Column:
        return F.when(F.col("facet") == list(facets).index(facet), F.col("hits"))

    request_count = F.sum(facet_hits("minutes"))
    facet_values = F.array(*facets.values()).alias("values")
    return (
        deduplicate_requests(with_token_flaw(processed), "peer_ip", facet_values)
        .select("peer_ip", F.posexplode_outer("values").alias("facet", "value"))
        .filter(F.col("value").isNotNull())
        .groupBy("peer_ip", "facet", "value")
        .agg(F.count("*").alias("hits"))
        .groupBy("peer_ip")
        .agg(
            request_count.alias("requests"),
            *[
                (F.zeroifnull(F.sum(facet_hits(name))) / request_count).alias(name)
                for name in flags
            ],
            *[
                F.log(F.count(facet_hits(name))).alias(name)
                for name in cardinality_cols
            ],
            F.log(request_count).alias("volume"),
            F.log(F.max(facet_hits("minutes"))).alias("peak_minute"),
        )
    )
