"""Search keyword normalization and autocomplete suggestions."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.ranking import top_k
from shoptrail.operators.skew import HotKeys, skew_join
from shoptrail.runtime import materialize
from shoptrail.sources.actions import is_action_kind, filter_has_session

MAX_SUGGESTIONS = 5
MIN_SESSIONS = 2


def with_normalized_phrases(searches: DataFrame) -> DataFrame:
    """Replace ``search_keyword`` with a lowercase, NFC-normalized, single-spaced ``phrase``.

    Spark has no built-in Unicode normalization. ASCII text does not need it, so only distinct
    non-ASCII keywords are sent to the Python UDF.
    """

    def to_lowercase_nfc(texts: pa.Array) -> pa.Array:
        lowercased = (
            unicodedata.normalize("NFC", text).lower() for text in texts.to_pylist()
        )
        return pa.array(
            [unicodedata.normalize("NFC", text) for text in lowercased], texts.type
        )

    keyword = F.col("search_keyword")
    cleaned_keyword = F.trim(F.regexp_replace(keyword, r"\p{IsWhite_Space}+", " "))
    is_ascii = keyword.rlike(r"\A\p{ASCII}*+\z")
    non_ascii_searches = materialize(searches.filter(~is_ascii))
    normalized_keyword = F.arrow_udf(to_lowercase_nfc, "string")(cleaned_keyword)
    phrase_lookup = materialize(
        non_ascii_searches.select(keyword)
        .distinct()
        .withColumn("phrase", normalized_keyword)
    )
    non_ascii_phrases = skew_join(
        non_ascii_searches, phrase_lookup, HotKeys(non_ascii_searches, "search_keyword")
    )
    ascii_phrases = searches.filter(is_ascii).withColumn(
        "phrase", F.lower(cleaned_keyword)
    )
    return ascii_phrases.unionByName(non_ascii_phrases).drop("search_keyword")


def autocomplete_suggestions(
    actions: DataFrame, k: int = MAX_SUGGESTIONS, min_sessions: int = MIN_SESSIONS
) -> DataFrame:
    """Return the top ``k`` phrases for each prefix (``typed_text``) by distinct session count."""
    searches = filter_has_session(actions).filter(is_action_kind("search"))
    popular_phrases = (
        with_normalized_phrases(searches.select("session_id", "search_keyword"))
        .groupBy(F.col("phrase").alias("suggestion"))
        .agg(F.count_distinct("session_id").alias("sessions"))
        .filter(F.col("sessions") >= min_sessions)
    )
    prefix_lengths = F.when(
        F.col("suggestion") != "", F.sequence(F.lit(1), F.length("suggestion"))
    )
    prefixes = popular_phrases.withColumn(
        "length", F.explode(prefix_lengths)
    ).withColumn("typed_text", F.left("suggestion", "length"))
    ranked = top_k(prefixes, k, [F.desc("sessions"), "suggestion"], by=["typed_text"])
    return ranked.select("typed_text", "rank", "suggestion", "sessions")
