"""Extract the access token from a token endpoint response."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The endpoint's token format, and the number of leading response characters to search.
TOKEN_PATTERN = '"access_token":"([^"]+)"'
TOKEN_SEARCH_LENGTH = 4000


def extract_token(body: Column | str) -> Column:
    """Return the first token in a response, or null. Matches on raw text, so the body need not be valid JSON."""
    token = F.regexp_extract(
        F.substring(body, 1, TOKEN_SEARCH_LENGTH), TOKEN_PATTERN, 1
    )
    return F.nullif(token, F.lit(""))
