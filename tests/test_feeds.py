"""Raw feed jobs against reference SQL, and the routing rules on made-up lines."""

from __future__ import annotations

import pytest

from spindle.plans import feeds as f
from tests.reference import assert_same_rows

CASES = [
    (f.feed_lines_without_headers, f.FEED_LINES_WITHOUT_HEADERS_SQL),
    (f.split_feed_ratings, f.SPLIT_FEED_RATINGS_SQL),
    (f.split_feed_films, f.SPLIT_FEED_FILMS_SQL),
    (f.station_year_temperature, f.STATION_YEAR_TEMPERATURE_SQL),
    (f.temperature_moments_per_year, f.TEMPERATURE_MOMENTS_PER_YEAR_SQL),
    (f.roster_by_tag, f.ROSTER_BY_TAG_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "tiny_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, reference_db, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    got = job(spark, data_dir).collect()
    assert_same_rows(got, reference_db.rows(data_dir, sql))


def test_routing_rules(spark):
    # Made-up feed lines, one per routing rule.
    lines = [
        "1233,5,4,20160103",       # rating
        "1,a,b,",                  # film: trailing comma stripped
        "100,Toy Story,Animation",  # film
        "userid,movieid,rating,timestamp",  # header: quarantine
        "movieid,title,genre",      # header: quarantine
        '7,"Big, Film",Drama',      # quoted comma: four fields, not a rating
        "1,2,x,20160101",           # non-numeric rating
        "1,2,3,4,5,6",              # six fields
        "",                         # empty
        ",,,",                      # only commas
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    routed = f.route_mixed_feed(df)
    assert [tuple(r) for r in routed["ratings"].collect()] == [(1233, "5", 4, 20160103)]
    assert sorted(tuple(r) for r in routed["films"].collect()) == [(1, "a", "b"), (100, "Toy Story", "Animation")]
    assert routed["quarantine"].count() == len(lines) - 3


def test_station_year_without_records_gives_zero_row(spark, small_dir):
    row = f.station_year_temperature(spark, small_dir, year="1850").first()
    assert (row.n_records, row.max_temp, row.mean_temp) == (0, None, None)
