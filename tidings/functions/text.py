"""Column functions for parsing file names and article URLs."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, replace, translate, url_decode


def extract_period(file_name: Column | str) -> Column:
    """Extract the leading digits of a file name (yyyy or yyyyMM), or '' if there are none."""
    return regexp_extract(file_name, r"\A[0-9]*", 0)


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host of an HTTP(S) URL without the 'www.' prefix, or '' for any other string."""
    host = regexp_extract(url, r"\A(?i:https?://(?:www\.)?)([^/:?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def percent_decode(text: Column | str) -> Column:
    """Decode a percent-encoded file URI, treating '+' as a literal rather than a space."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
