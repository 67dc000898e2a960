"""Parse the text fields of station files. Unparseable values become null."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cityclimate.schemas import WIND_DIRECTIONS

# Field formats. Digits are ASCII-only, whitespace is Unicode-aware, and year 0 is rejected.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
DATE_PATTERN = rf"(?:0000-\d\d-\d\d|(\d\d\d\d-\d\d-\d\d)){WHITESPACE_PATTERN}+([^\n]+)"
NUMBER_PATTERN = rf"\A{WHITESPACE_PATTERN}*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?){WHITESPACE_PATTERN}*+\z"
WIND_PATTERN = r"\A([东南西北]++)风(\d++)级"
AQI_PATTERN = r"\d+"
CONDITION_SEPARATOR_PATTERN = (
    rf"(?:(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++)?[~转]{WHITESPACE_PATTERN}*+"
)

# Folder name suffixes that are normalised to 市.
CITY_SUFFIXES = ("县", "地区", "县市", "地区市")


def _sql_list(values: Iterable[str]) -> str:
    return ", ".join(f"'{text}'" for text in values)


# Fast path: these cover nearly all values, and a set lookup is much cheaper than a regex match.
_COMMON_WEEKDAYS = _sql_list(f" 周{day}" for day in "一二三四五六日")
_COMMON_TEMPERATURES = _sql_list(f"{degrees}°" for degrees in range(-35, 46))
_COMMON_WINDS = _sql_list(
    f"{direction}风{force}级"
    for direction in WIND_DIRECTIONS.values()
    for force in range(1, 7)
)


def _trim_sql(text: str) -> str:
    return rf"regexp_replace({text}, r'\A{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z', '')"


def _extract_group_sql(text: str, pattern: str, index: int) -> str:
    return f"nullif(regexp_extract({text}, r'{pattern}', {index}), '')"


def _finite_number_sql(text: str) -> str:
    value = f"try_cast(regexp_extract({text}, r'{NUMBER_PATTERN}', 1) AS double)"
    return f"CASE WHEN abs({value}) < double('inf') THEN {value} END"


def strip(text: str) -> Column:
    """Trim leading and trailing whitespace, including tabs and full-width spaces."""
    return expr(_trim_sql(text))


def number(text: str) -> Column:
    """Parse a finite decimal number with optional sign, fraction, exponent and surrounding whitespace."""
    return expr(_finite_number_sql(text))


def city_name(folder: str) -> Column:
    """Normalise a folder name to a city name: 甲, 甲市, 甲县, 甲地区 and 甲县市 all become 甲市."""
    branches = " ".join(
        f"WHEN endswith({folder}, '{suffix}') THEN left({folder}, length({folder}) - {len(suffix)}) || '市'"
        for suffix in CITY_SUFFIXES
    )
    return expr(
        f"CASE {branches} WHEN endswith({folder}, '市') THEN {folder} ELSE {folder} || '市' END"
    )


def _is_standard_date_sql(text: str) -> str:
    return rf"substring({text}, 11) IN ({_COMMON_WEEKDAYS}) AND left({text}, 10) RLIKE r'\A[12]\d\d\d-\d\d-\d\d'"


def observation_date(text: str) -> Column:
    """Parse the date from a value like ``2024-05-01 周三``. Return null if no weekday follows it."""
    return expr(
        f"try_cast(if({_is_standard_date_sql(text)}, left({text}, 10), {_extract_group_sql(text, DATE_PATTERN, 1)}) AS date)"
    )


def weekday(text: str) -> Column:
    """Extract the weekday verbatim from a value like ``2024-05-01 周三``, even for an invalid calendar date."""
    return expr(
        f"if({_is_standard_date_sql(text)}, substring({text}, 12), {_extract_group_sql(text, DATE_PATTERN, 2)})"
    )


def temperature(text: str) -> Column:
    """Parse a temperature like ``26°``. Values in other units, such as ``64°F``, become null."""
    return expr(
        f"""CASE WHEN {text} IN ({_COMMON_TEMPERATURES}) THEN double(int(substring_index({text}, '°', 1)))
                 ELSE {_finite_number_sql(f"replace({text}, '°')")} END"""
    )


def wind_direction(text: str) -> Column:
    """Extract the wind direction, e.g. 东北 from ``东北风3级``."""
    return expr(
        f"""CASE WHEN {text} IN ({_COMMON_WINDS}) THEN substring_index({text}, '风', 1)
                 ELSE {_extract_group_sql(text, WIND_PATTERN, 1)} END"""
    )


def wind_force(text: str) -> Column:
    """Extract the wind force, e.g. 3 from ``东北风3级``."""
    return expr(
        f"""CASE WHEN {text} IN ({_COMMON_WINDS}) THEN int(substring({text}, -2, 1))
                 ELSE try_cast({_extract_group_sql(text, WIND_PATTERN, 2)} AS int) END"""
    )


def air_quality(text: str) -> Column:
    """Parse the first sequence of digits as the air quality index, e.g. 52 from ``52 良``."""
    return expr(f"double({_extract_group_sql(text, AQI_PATTERN, 0)})")


def sky_conditions(text: str) -> Column:
    """Split a value like ``多云~小雨`` or ``晴转阴`` into an array of distinct conditions, preserving order."""
    return expr(
        f"array_remove(array_distinct(split({_trim_sql(text)}, r'{CONDITION_SEPARATOR_PATTERN}')), '')"
    )


def canonical_code(code: str) -> Column:
    """Strip leading zeros from an administrative code if it contains only digits."""
    return expr(rf"regexp_replace({code}, r'\A(?=\d++\z)0+(?=\d)', '')")
