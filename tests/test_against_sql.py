"""Steps and reports over the stored tables compared with their SQL statements, run in DuckDB."""

import duckdb
import pytest

from cellwise.plans import reports, steps
from cellwise.plans import sql as stated
from tests.helpers import multiset

CASES = {
    "geohash_points": (steps.geohash_points, stated.GEOHASH_POINTS),
    "geohash_hotels": (steps.geohash_hotels, stated.HOTEL_CELLS),
    "geohash_weather": (steps.geohash_weather, stated.GEOHASH_WEATHER),
    "geohash_sql": (steps.geohash_sql, stated.GEOHASH_SQL_FUNCTION),
    "geohash_precision": (steps.geohash_precision, stated.GEOHASH_PRECISIONS),
    "dedupe_cell_day": (steps.dedupe_cell_day, stated.DEDUPED_READINGS),
    "missing_coordinates": (steps.missing_coordinates, stated.MISSING_FLAGS),
    "parse_coordinates": (steps.parse_coordinates, stated.PARSED_COORDINATES),
    "place_query": (steps.place_query, stated.PLACE_QUERIES),
    "geocode_places": (steps.geocode_places, stated.RESOLVED_PLACES),
    "fill_coordinates": (steps.fill_coordinates, stated.FILLED_HOTELS),
    "gazetteer_first_candidate": (steps.gazetteer_first_candidate, stated.FIRST_CANDIDATES),
    "gazetteer_rank_ties": (steps.gazetteer_rank_ties, stated.RANK_TIES),
    "hotels_enrich": (steps.hotels_enrich, stated.ENRICHED_HOTELS),
    "cell_join_inner": (steps.cell_join_inner, stated.PAIRS_WITHOUT_REPAIR),
    "cell_join_left": (steps.cell_join_left, stated.PAIRS_WITHOUT_REPAIR_LEFT),
    "readings_without_hotels": (reports.readings_without_hotels, stated.READINGS_WITHOUT_HOTELS),
    "hotels_without_weather": (reports.hotels_without_weather, stated.HOTELS_WITHOUT_WEATHER),
    "hotel_weather_days": (reports.hotel_weather_days, stated.HOTEL_WEATHER_DAYS),
    "cell_hotel_counts": (reports.cell_hotel_counts, stated.CELL_HOTEL_COUNTS),
    "output_days": (reports.output_days, stated.OUTPUT_DAYS),
    "cell_readings_top": (reports.cell_readings_top, stated.TOP_CELLS),
    "cell_day_duplicates": (reports.cell_day_duplicates, stated.CELL_DAY_DUPLICATES),
    "hotel_duplicate_ids": (reports.hotel_duplicate_ids, stated.DUPLICATE_HOTEL_IDS),
    "weather_invalid_points": (reports.weather_invalid_points, stated.INVALID_READINGS),
    "hotels_unusable": (reports.hotels_unusable, stated.UNUSABLE_HOTELS),
    "coordinate_text_profile": (reports.coordinate_text_profile, stated.COORDINATE_PROFILE),
    "geocode_coverage": (reports.geocode_coverage, stated.GEOCODE_COVERAGE),
    "unresolved_places": (reports.unresolved_places, stated.UNRESOLVED_PLACES),
    "hotel_lines_quarantine": (reports.hotel_lines_quarantine, stated.BAD_FIELD_COUNTS),
    "geocode_agreement": (reports.geocode_agreement, stated.GEOCODE_AGREEMENT),
    "hotels_misplaced": (reports.hotels_misplaced, stated.MISPLACED_HOTELS),
    "country_day_weather": (reports.country_day_weather, stated.COUNTRY_DAY_WEATHER),
    "hotel_nearest_weather": (steps.hotel_nearest_weather, stated.NEAREST_WEATHER),
    "weather_as_known": (steps.weather_as_known, stated.READING_HISTORY),
    "weather_gap_fill": (steps.weather_gap_fill, stated.GAPS_FILLED),
    "weather_spells": (steps.weather_spells, stated.SPELLS),
    "hotel_weather_fallback": (steps.hotel_weather_fallback, stated.FALLBACK_WEATHER),
    "weather_region_scan": (steps.weather_region_scan, stated.REGION_READINGS),
    "hotel_same_place": (steps.hotel_same_place, stated.SAME_PLACE_HOTELS),
    "hotel_latest_weather": (reports.hotel_latest_weather, stated.LATEST_WEATHER),
}


def duck(tables_dir, text):
    con = duckdb.connect()
    for t in ("hotels", "weather", "gazetteer", "hotel_lines", "weather_feed"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(text)
    return [d[0] for d in cur.description], cur.fetchall()


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, tables_dir, name):
    run, text = CASES[name]
    got = run(spark, tables_dir)
    columns, rows = duck(tables_dir, text)
    assert got.columns == columns
    assert multiset(got.collect()) == multiset(rows)


def test_approximate_counts_within_bound(spark, tables_dir):
    exact = dict(duck(tables_dir, f"SELECT wthr_date, COUNT(DISTINCT geohash) FROM ({stated.GEOHASH_WEATHER}) g WHERE geohash IS NOT NULL GROUP BY 1")[1])
    got = {r.wthr_date: r.approx_cells for r in reports.cells_per_day_approx(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    exact = dict(duck(tables_dir, f"SELECT wthr_date, COUNT(DISTINCT Id) FROM ({stated.HOTEL_WEATHER_PAIRS}) p GROUP BY 1")[1])
    got = {r.wthr_date: r.approx_hotels for r in reports.matched_hotels_approx(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
