"""Table schemas and the Chinese column headers used in files."""

# The eight compass directions, keyed by column name suffix.
WIND_DIRECTIONS = {
    "e": "东",
    "s": "南",
    "w": "西",
    "n": "北",
    "ne": "东北",
    "se": "东南",
    "sw": "西南",
    "nw": "西北",
}

# CSV headers of an observation file, keyed by column name.
RAW_HEADERS = {
    "date_raw": "日期",
    "high_raw": "最高温",
    "low_raw": "最低温",
    "weather": "天气",
    "wind_raw": "风力风向",
    "aqi_raw": "空气质量指数",
}

# CSV headers of the coordinate sheet, keyed by column name.
COORDINATE_HEADERS = {"city_raw": "城市（地区）", "lon": "经度", "lat": "纬度"}


class TableSchema:
    """Schema of a published table, with each column given as (name, Spark type, CSV header)."""

    def __init__(self, *columns: tuple[str, str, str]) -> None:
        self.names = [name for name, _, _ in columns]
        self.types = {name: dtype for name, dtype, _ in columns}
        self.headers = [header for _, _, header in columns]
        self.ddl = ", ".join(f"{name} {dtype}" for name, dtype, _ in columns)


def _measure_columns(period: str) -> list[tuple[str, str, str]]:
    """Return the measure columns shared by the monthly (月) and yearly (年) tables."""
    columns = [
        ("lon", "double", "经度"),
        ("lat", "double", "纬度"),
        ("comfort_days", "bigint", "舒适天数"),
        ("aqi", "double", "空气质量指数"),
        ("temp_max", "double", f"{period}最高温"),
        ("temp_min", "double", f"{period}最低温"),
        ("temp_mean", "double", f"{period}平均温"),
    ]
    for suffix, direction in WIND_DIRECTIONS.items():
        columns.append((f"wind_freq_{suffix}", "double", f"{direction}风频率"))
        columns.append((f"wind_force_{suffix}", "double", f"{direction}风均速"))
    return columns


MEASURES = [name for name, _, _ in _measure_columns("")]

DAILY = TableSchema(
    ("id", "bigint", "id"),
    ("city", "string", "城市"),
    ("province", "string", "省份"),
    ("date", "date", "日期"),
    ("weekday", "string", "星期"),
    ("temp_high", "double", "最高温"),
    ("temp_low", "double", "最低温"),
    ("weather", "string", "天气"),
    ("wind_force", "int", "风力"),
    ("wind_dir", "string", "风向"),
    ("aqi_raw", "string", "空气质量指数"),
    ("lon", "double", "经度"),
    ("lat", "double", "纬度"),
    ("comfort", "string", "舒适度"),
)

MONTHLY = TableSchema(
    ("id", "bigint", "id"),
    ("city", "string", "城市"),
    ("province", "string", "省份"),
    ("year_month", "string", "年月"),
    *_measure_columns("月"),
)

YEARLY = TableSchema(
    ("id", "bigint", "id"),
    ("city", "string", "城市"),
    ("province", "string", "省份"),
    ("year", "int", "年份"),
    *_measure_columns("年"),
)

PROVINCE_MONTH = TableSchema(
    ("id", "bigint", "id"),
    ("province", "string", "省份"),
    ("year_month", "string", "年月"),
    ("city_count", "bigint", "城市数量"),
    ("avg_comfort_days", "double", "平均舒适天数"),
)

# Schemas of the batch output tables, keyed by table name.
TABLES = {
    "daily": DAILY,
    "monthly": MONTHLY,
    "yearly": YEARLY,
    "province": PROVINCE_MONTH,
}
