"""Synthetic test rows covering edge cases of the input formats."""

import random
from datetime import date, datetime, timedelta

from tests.support import make_observation

FOLDERS = [
    "甲",
    "甲市",
    "甲县",
    "甲地区市",
    "乙县县",
    "",
    " 丙 ",
    '丁,"戊"',
    "己\n庚",
    "辛\\'",
    "#壬",
    "\U00020000",
    "～",
]

TEMPERATURES = [
    *(
        "18°",
        "25°",
        "25.125°",
        "17.875",
        "+2e1°",
        ".5°",
        "36.°",
        "°1°9°",
        "\u3000 22° \u00a0",
        "-0°",
        "37°",
        "41°",
    ),
    *(
        None,
        "",
        " ",
        "°",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        "18d",
        "１８°",
        "1 8°",
        "18\x01",
        "64°F",
        "1_0",
    ),
]
WINDS = [
    "东北风3级",
    "北风12级转小",
    "东北东风2级",
    "西风99999999999级",
    "南风007级",
    "东风3-4级",
    " 东风3级",
    "微风",
    "",
    None,
]
AQI_VALUES = [
    "52 良",
    "151 中度",
    "150",
    "300.9",
    "AQI:301 PM2.5",
    "-7",
    "٣",
    "0",
    "123456789012",
    "良",
    "",
    None,
]
WEATHER_CONDITIONS = [
    "晴",
    "晴转晴",
    " 多云\u3000~ 小雨 ",
    "~转~",
    '备注, "引号" \\ 换\n行\r\n尾\r ',
    "",
    None,
]

EDGE_CASE_DATES = [
    *(
        "2024-02-30 周五",
        "2024-13-01 周一",
        "0000-01-01 周六 2024-01-01 周一",
        "2024-5-1 x 周三",
        "2024-05-01",
        "2024-05-01 ",
    ),
    *(
        "2024-05-01  ",
        "于12024-05-02\u2003周四\r尾\n次行",
        "2024-05-03\n周五",
        "2024-05-04\x1c周六",
        "２０２４-05-05 周日",
        "",
        None,
    ),
]

COORDINATES = [
    *[("0", "0")] * 7,
    *[
        ("179.9999", "10"),
        ("-179.9999", "10"),
        ("180", "10.5"),
        ("12", "90"),
        ("-77", "89.999"),
        ("5", "-90"),
    ],
    *[
        ("1e2", "+30."),
        ("100.000001", "30"),
        ("100.000002", "30"),
        ("181", "0"),
        ("39.9", "116.4"),
        ("n/a", "1"),
    ],
]


def _generate_observations(rng: random.Random) -> list[dict]:
    arrival_times = [
        datetime(2024, 6, 30, 23, 59, 59, 999999),
        datetime(2024, 7, 1),
        datetime(2025, 1, 1),
    ]
    rows = [
        make_observation(
            folder,
            str(start_date + timedelta(days=rng.randrange(70))),
            rng.choice(TEMPERATURES),
            high_raw=rng.choice(TEMPERATURES),
            wind_raw=rng.choice(WINDS),
            aqi_raw=rng.choice(AQI_VALUES),
            weather=rng.choice(WEATHER_CONDITIONS),
            received_at=rng.choice(arrival_times),
        )
        for folder in FOLDERS
        for start_date in (date(2023, 11, 10), date(2024, 8, 1), date(2024, 11, 10))
        for _ in range(60)
    ]
    rows += [
        make_observation(folder, None, date_raw=raw_date)
        for folder in ("甲", "无日")
        for raw_date in EDGE_CASE_DATES
    ]
    rows += [
        make_observation("古", "0001-01-01"),
        make_observation("历", "1582-10-10"),
        make_observation("远", "9999-12-31"),
    ]
    rows += [
        make_observation("恒", str(date(2024, 4, 1) + timedelta(days=day)), "18.3°")
        for day in range(40)
        if day != 20
    ]
    rows += [
        make_observation("恒", "2024-04-21", "99°"),
        make_observation("空", "2024-05-01", None, high_raw=None, aqi_raw=None),
    ]
    return rows


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Return edge-case rows to append to an archive's loaded tables, keyed by table name."""
    cities = [
        ("甲市", "7"),
        ("甲市", "0090"),
        ("乙县市", "A1"),
        ("市", "00"),
        (" 丙 市", "91"),
        ('丁,"戊"市', "91"),
    ]
    cities += [
        ("己\n庚市", "92"),
        ("辛\\'市", "90"),
        ("#壬市", "0A1"),
        ("\U00020000市", "90"),
        ("～市", "90"),
    ]
    cities += [
        ("古市", "90"),
        ("历市", "90"),
        ("远市", "90"),
        ("恒市", "91"),
        ("空市", "92"),
        ("无日市", "90"),
    ]
    cities += [("无日市", None), (None, "90")]
    provinces = [
        ("90", "旧省"),
        ("090", "all"),
        ("A1", "字母省"),
        ("0", ""),
        ("91", '逗,号"省'),
        ("92", " 省"),
        (None, "无省"),
    ]
    city_coords = [
        ("甲", "116.005", "39.995"),
        ("\t甲\u3000", "0.025", "0.075"),
        ("甲县", "-0.001", "0.005"),
        ("", "1", "1"),
    ]
    city_coords += [
        ("恒", "116.0", "40"),
        ("恒", "116.0", "40"),
        ("#壬", "116.1", "40"),
        (None, "2", "2"),
        ("空", "1e20", "5"),
    ]
    city_coords += [
        (f"点{index}", lon, lat) for index, (lon, lat) in enumerate(COORDINATES)
    ] + [("无日", "0", "0")]
    return {
        "weather_rows": _generate_observations(random.Random(7)),
        "city_codes": [
            {"city_name": name, "province_code": code} for name, code in cities
        ],
        "province_codes": [
            {"province_code": code, "province_name": name} for code, name in provinces
        ],
        "city_coords": [
            {"city_raw": name, "lon": lon, "lat": lat} for name, lon, lat in city_coords
        ],
        "map_regions": [
            {"region_no": 900, "province": "all"},
            {"region_no": -4, "province": "字母"},
        ],
    }
