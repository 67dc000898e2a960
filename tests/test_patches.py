"""Test daily table patches: the data they read and write, and their equivalence to a full rebuild."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from cityclimate.cleaning.lookups import Lookups
from cityclimate.plans.patches import find_changed_cities
from cityclimate.storage.layout import CityLayout
from tests.support import make_df, to_sorted_tuples

LAYOUT = CityLayout(8, {"甲市": 6})
COORDINATE_ROWS = [
    ("甲", 1.0, 2.0),
    ("c1", 5.0, 6.0),
    ("c1", 7.0, 8.0),
    ("c2", 9.0, 9.0),
]
PROVINCES = {"甲市": "子省", "c2市": "丑省"}


def lookups(spark, coordinate_rows=COORDINATE_ROWS, provinces=PROVINCES) -> Lookups:
    numbered_rows = [
        (row_number, *row) for row_number, row in enumerate(coordinate_rows)
    ]
    return Lookups(
        make_df(
            spark,
            numbered_rows,
            "sheet_row bigint, city_raw string, lon double, lat double",
        ),
        make_df(spark, provinces.items(), "city string, province string"),
    )


@pytest.fixture(scope="module")
def raw(spark):
    """Return synthetic observations: one city has a third of the rows, and 40 others have 50 rows each."""
    return spark.range(3000, numPartitions=2).selectExpr(
        "id AS row_id",
        "if(id % 3 = 0, '甲', 'c' || id % 40) AS city_raw",
        "if(id % 11 = 0, '', format_string('2024-05-%02d 周一', id % 27 + 1)) AS date_raw",
        "id % 31 || '°' AS low_raw",
        *(
            f"string(NULL) AS {column}"
            for column in ("high_raw", "weather", "wind_raw", "aqi_raw")
        ),
    )


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the given files so that any attempt to read them fails."""
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path, data in original_contents.items():
        path.write_bytes(bytes(len(data)))
    yield
    for path, data in original_contents.items():
        path.write_bytes(data)


def test_only_lookup_changes_that_affect_output_mark_a_city_as_changed(spark):
    def get_changed_cities(coordinate_rows, provinces) -> set[str]:
        return {
            row.city
            for row in find_changed_cities(
                lookups(spark), lookups(spark, coordinate_rows, provinces)
            ).collect()
        }

    assert (
        get_changed_cities(
            [(None, 0.0, 0.0), COORDINATE_ROWS[3], *COORDINATE_ROWS[:3]],
            PROVINCES | {"c9市": None},
        )
        == set()
    )
    assert get_changed_cities(
        [*reversed(COORDINATE_ROWS), COORDINATE_ROWS[0]],
        {"甲市": "子省", "c3市": "子省"},
    ) == {"甲市", "c1市", "c2市", "c3市"}
