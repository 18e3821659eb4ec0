"""Text helpers: missing-value tokens, whitespace, previews, URLs and page fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values a CSV reader treats as missing, in addition to the empty string.
MISSING_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Characters stripped as whitespace: U+0009-000D, 001C-001F, 0020, 0085, 00A0,
# 1680, 2000-200A, 2028, 2029, 202F, 205F and 3000 (as a Java regex class body).
WHITESPACE = (
    r"\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{0085}\x{00A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

PREVIEW_WIDTH = 70
ELLIPSIS = "…"

TIKTOK_PROFILE_PREFIX = "https://www.tiktok.com/@"
YOUTUBE_WATCH_PREFIX = "https://www.youtube.com/watch?v="

# Defaults for request fields that a stored video page does not carry.
DEFAULT_AID = "1988"


def is_missing(c: Column) -> Column:
    """True for null, the empty string and the missing-value tokens (exact match)."""
    return c.isNull() | (c == F.lit("")) | c.isin(MISSING_TOKENS)


def null_if_missing(c: Column) -> Column:
    return F.when(is_missing(c), F.lit(None).cast("string")).otherwise(c)


def strip_whitespace(c: Column) -> Column:
    return F.regexp_replace(c, rf"\A[{WHITESPACE}]+|[{WHITESPACE}]+\z", "")


def is_blank(c: Column) -> Column:
    """Null, empty or made only of whitespace characters."""
    return c.isNull() | c.rlike(rf"\A[{WHITESPACE}]*\z")


def one_line(c: Column) -> Column:
    """Every LF and CR becomes a space, then surrounding whitespace is stripped."""
    return strip_whitespace(F.translate(c, "\n\r", "  "))


def preview(c: Column, width: int = PREVIEW_WIDTH) -> Column:
    """LF becomes a space; text longer than ``width`` code points is cut with an ellipsis."""
    flat = F.translate(c, "\n", " ")
    return F.when(
        F.length(c) > width, F.concat(F.substring(flat, 1, width), F.lit(ELLIPSIS))
    ).otherwise(flat)


def tiktok_profile_url(username: Column) -> Column:
    return F.concat(F.lit(TIKTOK_PROFILE_PREFIX), username)


def tiktok_video_url(username: Column, video_id: Column) -> Column:
    return F.concat(F.lit(TIKTOK_PROFILE_PREFIX), username, F.lit("/video/"), video_id)


def youtube_watch_url(video_id: Column) -> Column:
    return F.concat(F.lit(YOUTUBE_WATCH_PREFIX), video_id)


def video_id_from_url(url: Column) -> Column:
    """ASCII digits right after the first ``/video/`` that is followed by a digit."""
    return F.nullif(F.regexp_extract(url, r"/video/([0-9]+)", 1), F.lit(""))


def first_match(text: Column, pattern: str) -> Column:
    """Group 1 of the first match of ``pattern``, or null when it does not match."""
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))


# Request fields read from a stored video page: aid as an unquoted number,
# msToken and region as quoted strings.
AID_PATTERN = r'"aid":([0-9]+)'
MS_TOKEN_PATTERN = r'"msToken":"([^"]+)"'
REGION_PATTERN = r'"region":"([^"]+)"'


def strict_json(text: Column) -> Column:
    """``text`` as a VARIANT, or null unless it is exactly one JSON value.

    The parser stops after the first value, so the text is parsed as the only field of
    an object: trailing text then breaks the object, or adds a field to it.
    """
    wrapped = F.try_parse_json(F.concat(F.lit('{"a":'), text, F.lit("}")))
    alone = F.size(F.try_variant_get(wrapped, "$", "map<string,variant>")) == 1
    return F.when(alone, F.variant_get(wrapped, "$.a", "variant"))
