"""DuckDB equivalents of the column functions, used in the reference SQL that tests compare results against."""


def number(text: str) -> str:
    return rf"""(CASE WHEN regexp_full_match({text}, ' *[+-]?(0+\.?0*|\.0+)[eE][+-]?\d+ *') THEN 0
        WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(trim({text}) AS DECIMAL(38, 10)) END)"""


def to_bigint(text: str) -> str:
    return f"(CASE WHEN {number(text)} = trunc({number(text)}) THEN try_cast({number(text)} AS BIGINT) END)"


def day(text: str) -> str:
    return rf"""(CASE WHEN regexp_full_match({text}, '\d\d\d\d-\d\d?-\d\d?') AND {text} NOT LIKE '0000%'
        THEN try_cast({text} AS DATE) END)"""


def to_timestamp(text: str) -> str:
    return rf"""(CASE WHEN regexp_full_match({text}, '\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
        THEN make_timestamp(epoch_us(try_cast({text} AS TIMESTAMPTZ))) END)"""


def token(body: str) -> str:
    return f"""nullif(regexp_extract(substr({body}, 1, 4000), '"access_token":"([^"]+)"', 1), '')"""


def parse_json_lossless(body: str) -> str:
    """Parse a body as JSON, null if malformed. Decimals become marker-prefixed strings to avoid DuckDB's doubles."""
    quoted = rf"""regexp_replace({body}, '("(?:[^"\\]|\\.)*")|(-?\d+\.\d+(?:[eE][+-]?\d+)?)', '\1"§\2"', 'g')"""
    return f"""(CASE WHEN json_valid({body}) THEN replace({quoted}, '"§"', '')::JSON END)"""


def json_kind(value: str) -> str:
    return f"""(CASE WHEN json_type({value}) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type({value}))
        WHEN json_type({value}) = 'VARCHAR' AND ({value} ->> '$') NOT LIKE '§%' THEN 'string'
        WHEN {value} IS NOT NULL THEN 'number' END)"""


def field_text(value: str) -> str:
    text = f"({value} ->> '$')"
    return f"""(CASE WHEN json_type({value}) IN ('OBJECT', 'ARRAY') THEN NULL
        WHEN {text} LIKE '§%' THEN rtrim(rtrim(substr({text}, 2), '0'), '.')
        WHEN length({text}) BETWEEN 1 AND 500 THEN {text} END)"""


def elements(value: str) -> str:
    return f"""(CASE WHEN json_type({value}) = 'ARRAY' THEN json_extract({value}, '$[*]')
        WHEN {value} IS NOT NULL THEN [{value}] END)"""


def unwrap_singleton_array(value: str) -> str:
    return f"(CASE WHEN json_array_length({value}) = 1 THEN json_extract({value}, '$[0]') ELSE {value} END)"


def join_tags(value: str) -> str:
    return f"nullif(array_to_string([{field_text('element')} FOR element IN {elements(value)}], ','), '')"
