"""URL parts by plain string rules (no parsing, no decoding), so odd URLs behave predictably."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def url_host(url: Column | str) -> Column:
    """Drop 'android-app://', 'http://', 'https://' anywhere; text before the first '/', then before '?'.

    The port and case are kept.
    """
    s = _col(url)
    for scheme in ("android-app://", "http://", "https://"):
        s = F.replace(s, F.lit(scheme), F.lit(""))
    return F.split_part(F.split_part(s, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(url: Column | str) -> Column:
    """Text after the first '/' up to the first '?', without the scheme; a '#fragment' stays.

    With no '/' but a '?', ''. With neither, the whole remaining text (the host).
    """
    s = F.replace(F.replace(_col(url), F.lit("http://"), F.lit("")), F.lit("https://"), F.lit(""))
    slash = F.instr(s, "/")
    after_slash = F.substring(s, slash + 1, F.length(s))
    return (
        F.when(slash > 0, F.split_part(after_slash, F.lit("?"), F.lit(1)))
        .when(F.instr(s, "?") > 0, F.lit(""))
        .otherwise(s)
    )


def url_parameter(url: Column | str, name: str) -> Column:
    """Value after the first '<name>=' anywhere in the URL, up to '&'; NULL when absent or empty.

    The name matches as a substring ('id' also hits 'uid='), and nothing is decoded.
    """
    s = _col(url)
    key = f"{name}="
    at = F.instr(s, key)
    value = F.split_part(F.substring(s, at + len(key), F.length(s)), F.lit("&"), F.lit(1))
    return F.when(at > 0, F.nullif(value, F.lit("")))
