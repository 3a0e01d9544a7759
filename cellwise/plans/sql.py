"""What the steps and reports return, stated as DuckDB SQL over the stored tables.

Each constant is one query over views named ``hotels``, ``weather``,
``gazetteer`` and ``hotel_lines``. The SQL shares no arithmetic with the Spark
code: cells are found by repeated halving of each axis (a recursive CTE) rather
than by grid arithmetic, and text rules are written as regular expressions of
DuckDB's own engine. Tests run both and compare the results as multisets.
"""

from __future__ import annotations

from cellwise.functions.geohash import GEOHASH_ALPHABET


def _bits_to_key(bits: str, chars: int) -> str:
    out = []
    for c in range(chars):
        terms = " + ".join(
            f"(CASE WHEN substr({bits}, {5 * c + j + 1}, 1) = '1' THEN {1 << (4 - j)} ELSE 0 END)" for j in range(5)
        )
        out.append(f"substr('{GEOHASH_ALPHABET}', 1 + {terms}, 1)")
    return " || ".join(out)


def _cells_cte(points: str, steps: int = 20, prefix: str = "") -> str:
    """CTEs ``{prefix}pts`` (distinct valid points of ``points``) and ``{prefix}halving`` (bit strings)."""
    return f"""{prefix}pts AS (
    SELECT DISTINCT lat + 0.0 AS lat, lng + 0.0 AS lng FROM ({points}) p
    WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND isfinite(lat) AND isfinite(lng)
),
{prefix}halving(lat, lng, step, lat_lo, lat_hi, lng_lo, lng_hi, bits) AS (
    SELECT lat, lng, 0, CAST(-90 AS DOUBLE), CAST(90 AS DOUBLE), CAST(-180 AS DOUBLE), CAST(180 AS DOUBLE), ''
    FROM {prefix}pts
    UNION ALL
    SELECT lat, lng, step + 1,
        CASE WHEN step % 2 = 1 AND lat >= (lat_lo + lat_hi) / 2 THEN (lat_lo + lat_hi) / 2 ELSE lat_lo END,
        CASE WHEN step % 2 = 1 AND lat < (lat_lo + lat_hi) / 2 THEN (lat_lo + lat_hi) / 2 ELSE lat_hi END,
        CASE WHEN step % 2 = 0 AND lng >= (lng_lo + lng_hi) / 2 THEN (lng_lo + lng_hi) / 2 ELSE lng_lo END,
        CASE WHEN step % 2 = 0 AND lng < (lng_lo + lng_hi) / 2 THEN (lng_lo + lng_hi) / 2 ELSE lng_hi END,
        bits || CASE WHEN step % 2 = 0
                     THEN CASE WHEN lng >= (lng_lo + lng_hi) / 2 THEN '1' ELSE '0' END
                     ELSE CASE WHEN lat >= (lat_lo + lat_hi) / 2 THEN '1' ELSE '0' END END
    FROM {prefix}halving WHERE step < {steps}
)"""


def _with_cells(points: str, name: str = "cells") -> str:
    """CTE list ending in ``name(lat, lng, geohash)`` of the 4-character keys of ``points``."""
    return f"""{_cells_cte(points, prefix=name + "_")},
{name} AS (SELECT lat, lng, {_bits_to_key("bits", 4)} AS geohash FROM {name}_halving WHERE step = 20)"""


# Java's Character.isWhitespace set: separators except no-break ones, and ASCII controls
_BLANK = r"[\t\n\x0b\f\r\x1c-\x1f \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]*"


def _missing(text: str) -> str:
    return f"({text} IS NULL OR {text} = 'NA' OR regexp_full_match({text}, '{_BLANK}'))"


def _parse(text: str) -> str:
    t = f"regexp_replace({text}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    return f"""(CASE
        WHEN regexp_full_match({t}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?[fFdD]?')
            THEN TRY_CAST(regexp_replace({t}, '[fFdD]$', '') AS DOUBLE)
        WHEN regexp_full_match({t}, '[+-]?NaN') THEN CAST('NaN' AS DOUBLE)
        WHEN regexp_full_match({t}, '-Infinity') THEN CAST('-Infinity' AS DOUBLE)
        WHEN regexp_full_match({t}, '[+]?Infinity') THEN CAST('Infinity' AS DOUBLE)
    END)"""


def _valid(lat: str, lng: str) -> str:
    return f"({lat} BETWEEN -90 AND 90 AND {lng} BETWEEN -180 AND 180 AND isfinite({lat}) AND isfinite({lng}))"


_PLACE = "COALESCE(Name, 'null') || ', ' || COALESCE(Address, 'null') || ', ' || COALESCE(City, 'null') || ', ' || COALESCE(Country, 'null')"

_HOTEL = "Id, Name, Country, City, Address, Latitude, Longitude"
_WEATHER = "avg_tmpr_c, avg_tmpr_f, lat, lng, wthr_date, year, month, day"
_W_WEATHER = "w.avg_tmpr_c, w.avg_tmpr_f, w.lat, w.lng, w.wthr_date, w.year, w.month, w.day"
_PAIR = f"{_WEATHER}, geohash, Id, Name, Country, City, Address"

# first usable answer per stored text
_ANSWERS = """answers AS (
    SELECT place_query, lat, lng FROM (
        SELECT place_query, lat, lng,
               row_number() OVER (PARTITION BY place_query ORDER BY candidate_rank, lat, lng) AS rn
        FROM gazetteer WHERE lat IS NOT NULL AND lng IS NOT NULL) a
    WHERE rn = 1
)"""

# hotels with both coordinates replaced by the answer when a coordinate is missing
_FILLED = f"""filled AS (
    SELECT h.Id, h.Name, h.Country, h.City, h.Address,
        CASE WHEN m AND a.lat IS NOT NULL THEN CAST(a.lat AS VARCHAR) ELSE h.Latitude END AS Latitude,
        CASE WHEN m AND a.lat IS NOT NULL THEN CAST(a.lng AS VARCHAR) ELSE h.Longitude END AS Longitude,
        m AS was_missing, (m AND a.lat IS NOT NULL) AS was_filled
    FROM (SELECT *, {_missing('Latitude')} OR {_missing('Longitude')} AS m, {_PLACE} AS pq FROM hotels) h
    LEFT JOIN answers a ON h.m AND a.place_query = h.pq
)"""

_READINGS = f"""weather_cells AS (
    SELECT {_W_WEATHER}, c.geohash FROM weather w JOIN cells c ON w.lat + 0.0 = c.lat AND w.lng + 0.0 = c.lng
    WHERE {_valid('w.lat', 'w.lng')}
),
kept AS (
    SELECT {_WEATHER}, geohash FROM (
        SELECT *, row_number() OVER (PARTITION BY year, month, day, geohash
            ORDER BY lat NULLS FIRST, lng NULLS FIRST, avg_tmpr_c NULLS FIRST, avg_tmpr_f NULLS FIRST,
                     wthr_date NULLS FIRST) AS rn
        FROM weather_cells) r
    WHERE rn = 1
)"""


def _hotel_cells(source: str, name: str) -> str:
    """CTEs keying the rows of ``source`` (hotel columns) by their parsed point: ``name``."""
    return f"""{name}_parsed AS (
    SELECT *, {_parse('Latitude')} AS plat, {_parse('Longitude')} AS plng FROM {source}
),
{_with_cells(f"SELECT plat AS lat, plng AS lng FROM {name}_parsed", name + "_keys")},
{name} AS (
    SELECT h.*, k.geohash FROM {name}_parsed h
    LEFT JOIN {name}_keys k ON {_valid('h.plat', 'h.plng')} AND h.plat + 0.0 = k.lat AND h.plng + 0.0 = k.lng
)"""


_WEATHER_POINTS = "SELECT lat, lng FROM weather"

GEOHASH_WEATHER = f"""WITH RECURSIVE {_with_cells(_WEATHER_POINTS)}
SELECT {_W_WEATHER}, c.geohash FROM weather w
LEFT JOIN cells c ON {_valid('w.lat', 'w.lng')} AND w.lat + 0.0 = c.lat AND w.lng + 0.0 = c.lng"""

GEOHASH_POINTS = f"""WITH RECURSIVE {_with_cells("SELECT lat, lng FROM gazetteer")}
SELECT g.place_query, g.candidate_rank, g.lat, g.lng, c.geohash FROM gazetteer g
LEFT JOIN cells c ON {_valid('g.lat', 'g.lng')} AND g.lat + 0.0 = c.lat AND g.lng + 0.0 = c.lng"""

GEOHASH_SQL_FUNCTION = f"""WITH RECURSIVE {_with_cells(_WEATHER_POINTS)}
SELECT w.lat, w.lng, c.geohash FROM weather w
LEFT JOIN cells c ON {_valid('w.lat', 'w.lng')} AND w.lat + 0.0 = c.lat AND w.lng + 0.0 = c.lng"""

GEOHASH_PRECISIONS = f"""WITH RECURSIVE {_cells_cte(_WEATHER_POINTS, steps=60)}
SELECT lat, lng, CAST(p.precision AS INTEGER) AS precision,
       {_bits_to_key("substr(bits, 1, 5 * p.precision)", 12)} AS geohash_full
FROM halving, range(1, 13) AS p(precision) WHERE step = 60"""
# the 12-character spelling of the first 5p bits pads with zero bits; keep p characters
GEOHASH_PRECISIONS = f"""SELECT lat, lng, precision, substr(geohash_full, 1, precision) AS geohash
FROM ({GEOHASH_PRECISIONS}) g"""

DEDUPED_READINGS = f"""WITH RECURSIVE {_with_cells(_WEATHER_POINTS)},
{_READINGS}
SELECT {_WEATHER}, geohash FROM kept"""

MISSING_FLAGS = f"""SELECT {_HOTEL}, {_missing('Latitude')} OR {_missing('Longitude')} AS missing FROM hotels"""

PARSED_COORDINATES = f"""SELECT Id, Latitude, Longitude, {_parse('Latitude')} AS lat, {_parse('Longitude')} AS lng
FROM hotels"""

PLACE_QUERIES = f"SELECT Id, {_PLACE} AS place_query FROM hotels"

HOTEL_CELLS = f"""WITH RECURSIVE {_hotel_cells('hotels', 'hk')}
SELECT {_HOTEL}, geohash FROM hk"""

RESOLVED_PLACES = f"""WITH {_ANSWERS},
wanted AS (
    SELECT DISTINCT {_PLACE} AS place_query FROM hotels
    WHERE {_missing('Latitude')} OR {_missing('Longitude')}
)
SELECT w.place_query, a.lat, a.lng, a.lat IS NOT NULL AS resolved
FROM wanted w LEFT JOIN answers a ON a.place_query = w.place_query"""

FILLED_HOTELS = f"""WITH {_ANSWERS},
{_FILLED}
SELECT {_HOTEL} FROM filled"""

FIRST_CANDIDATES = f"""WITH {_ANSWERS},
counts AS (
    SELECT place_query, COUNT(*) AS candidates FROM (
        SELECT DISTINCT place_query, candidate_rank, lat, lng FROM gazetteer
        WHERE lat IS NOT NULL AND lng IS NOT NULL) d
    GROUP BY place_query
)
SELECT a.place_query, a.lat, a.lng, c.candidates FROM answers a JOIN counts c USING (place_query)"""

RANK_TIES = """WITH usable AS (
    SELECT DISTINCT place_query, candidate_rank, lat, lng FROM gazetteer WHERE lat IS NOT NULL AND lng IS NOT NULL
),
lowest AS (SELECT place_query, MIN(candidate_rank) AS candidate_rank FROM usable GROUP BY place_query)
SELECT u.place_query, u.candidate_rank, COUNT(*) AS candidates
FROM usable u JOIN lowest l ON u.place_query = l.place_query AND u.candidate_rank = l.candidate_rank
GROUP BY u.place_query, u.candidate_rank HAVING COUNT(*) > 1"""

ENRICHED_HOTELS = f"""WITH RECURSIVE {_ANSWERS},
{_FILLED},
{_hotel_cells('filled', 'fk')}
SELECT {_HOTEL}, geohash FROM fk"""


def _pairs_sql(hotel_source: str, how: str) -> str:
    join = "JOIN" if how == "inner" else "LEFT JOIN"
    return f"""SELECT r.avg_tmpr_c, r.avg_tmpr_f, r.lat, r.lng, r.wthr_date, r.year, r.month, r.day, r.geohash,
       h.Id, h.Name, h.Country, h.City, h.Address
FROM kept r {join} {hotel_source} h ON h.geohash = r.geohash"""


_RAW_HOTEL_KEYS = _hotel_cells("hotels", "hk")
_FILLED_HOTEL_KEYS = f"""{_ANSWERS},
{_FILLED},
{_hotel_cells('filled', 'fk')}"""

PAIRS_WITHOUT_REPAIR = f"""WITH RECURSIVE {_with_cells(_WEATHER_POINTS)},
{_READINGS},
{_RAW_HOTEL_KEYS}
{_pairs_sql('hk', 'inner')}"""

PAIRS_WITHOUT_REPAIR_LEFT = f"""WITH RECURSIVE {_with_cells(_WEATHER_POINTS)},
{_READINGS},
{_RAW_HOTEL_KEYS}
{_pairs_sql('hk', 'left')}"""

_JOB_CTES = f"""WITH RECURSIVE {_with_cells(_WEATHER_POINTS)},
{_READINGS},
{_FILLED_HOTEL_KEYS}"""

HOTEL_WEATHER_PAIRS = f"""{_JOB_CTES}
{_pairs_sql('fk', 'inner')}"""

HOTEL_WEATHER_PAIRS_LEFT = f"""{_JOB_CTES}
{_pairs_sql('fk', 'left')}"""

ONE_DAY_PAIRS = f"""SELECT * FROM ({HOTEL_WEATHER_PAIRS}) p WHERE year = '2016' AND month = '10' AND day = '1'"""

READINGS_WITHOUT_HOTELS = f"""{_JOB_CTES}
SELECT {_WEATHER}, geohash FROM kept r
WHERE NOT EXISTS (SELECT 1 FROM fk WHERE fk.geohash = r.geohash)"""

HOTELS_WITHOUT_WEATHER = f"""{_JOB_CTES}
SELECT Id, bool_or(geohash IS NOT NULL) AS has_cell FROM fk
GROUP BY Id
HAVING NOT bool_or(COALESCE(geohash IN (SELECT geohash FROM kept), false))"""

HOTEL_WEATHER_DAYS = f"""SELECT Id, COUNT(DISTINCT wthr_date) AS days, MIN(wthr_date) AS first_date,
       MAX(wthr_date) AS last_date, COUNT(DISTINCT geohash) AS cells
FROM ({HOTEL_WEATHER_PAIRS}) p GROUP BY Id"""

CELL_HOTEL_COUNTS = f"""{_JOB_CTES},
per_cell AS (
    SELECT geohash, COUNT(*) AS hotel_rows, COUNT(DISTINCT Id) AS hotel_ids FROM fk
    WHERE geohash IS NOT NULL GROUP BY geohash
),
days AS (SELECT geohash, COUNT(DISTINCT (year, month, day)) AS reading_days FROM kept GROUP BY geohash)
SELECT p.geohash, p.hotel_rows, p.hotel_ids, COALESCE(d.reading_days, 0) AS reading_days,
       p.hotel_rows * COALESCE(d.reading_days, 0) AS pairs
FROM per_cell p LEFT JOIN days d USING (geohash)"""

OUTPUT_DAYS = f"""SELECT year, month, day, COUNT(*) AS pairs, COUNT(DISTINCT geohash) AS cells,
       COUNT(DISTINCT Id) AS hotels
FROM ({HOTEL_WEATHER_PAIRS}) p GROUP BY year, month, day"""

TOP_CELLS = f"""WITH RECURSIVE {_with_cells(_WEATHER_POINTS)},
counts AS (
    SELECT c.geohash, COUNT(*) AS readings FROM weather w
    JOIN cells c ON w.lat + 0.0 = c.lat AND w.lng + 0.0 = c.lng
    WHERE {_valid('w.lat', 'w.lng')} GROUP BY c.geohash
)
SELECT geohash, readings, CAST(position AS INTEGER) AS position FROM (
    SELECT *, row_number() OVER (ORDER BY readings DESC, geohash) AS position FROM counts) t
WHERE position <= 20"""

CELL_DAY_DUPLICATES = f"""WITH RECURSIVE {_with_cells(_WEATHER_POINTS)},
{_READINGS}
SELECT year, month, day, geohash, COUNT(*) AS readings,
       COUNT(DISTINCT ({_WEATHER})) AS distinct_readings
FROM weather_cells GROUP BY year, month, day, geohash HAVING COUNT(*) > 1"""

DUPLICATE_HOTEL_IDS = f"""SELECT Id, COUNT(*) AS row_count, COUNT(DISTINCT ({_HOTEL})) AS variants
FROM hotels GROUP BY Id HAVING COUNT(*) > 1"""

INVALID_READINGS = f"""SELECT {_WEATHER},
    CASE WHEN lat IS NULL OR lng IS NULL THEN 'missing'
         WHEN NOT isfinite(lat) OR NOT isfinite(lng) THEN 'not_finite'
         ELSE 'out_of_range' END AS reason
FROM weather WHERE NOT COALESCE({_valid('lat', 'lng')}, false)"""

UNUSABLE_HOTELS = f"""WITH RECURSIVE {_FILLED_HOTEL_KEYS}
SELECT {_HOTEL},
    CASE WHEN was_missing AND NOT was_filled THEN 'unresolved'
         WHEN plat IS NULL OR plng IS NULL THEN 'unparseable'
         ELSE 'out_of_range' END AS reason
FROM fk WHERE geohash IS NULL"""


def _kind(text: str, limit: int) -> str:
    value = _parse(text)
    return f"""CASE WHEN {_missing(text)} THEN 'missing'
        WHEN {value} IS NULL THEN 'unparseable'
        WHEN NOT isfinite({value}) OR {value} NOT BETWEEN -{limit} AND {limit} THEN 'out_of_range'
        ELSE 'usable' END"""


COORDINATE_PROFILE = f"""WITH kinds AS (
    SELECT 'Latitude' AS coordinate, {_kind('Latitude', 90)} AS kind FROM hotels
    UNION ALL
    SELECT 'Longitude', {_kind('Longitude', 180)} FROM hotels
),
grid AS (
    SELECT c.coordinate, k.kind FROM (VALUES ('Latitude'), ('Longitude')) c(coordinate),
        (VALUES ('missing'), ('unparseable'), ('out_of_range'), ('usable')) k(kind)
)
SELECT g.coordinate, g.kind, COUNT(k.kind) AS row_count
FROM grid g LEFT JOIN kinds k ON k.coordinate = g.coordinate AND k.kind = g.kind
GROUP BY g.coordinate, g.kind"""

GEOCODE_COVERAGE = f"""WITH {_ANSWERS}
SELECT h.Country, COUNT(*) AS missing_rows, COUNT(a.place_query) AS resolved_rows,
       COUNT(*) - COUNT(a.place_query) AS unresolved_rows
FROM (SELECT *, {_PLACE} AS pq FROM hotels WHERE {_missing('Latitude')} OR {_missing('Longitude')}) h
LEFT JOIN answers a ON a.place_query = h.pq
GROUP BY h.Country"""

_NORMALIZED = "trim(regexp_replace(lower({0}), '[\\s\\x0b\\x1c-\\x1f\\x{{1680}}\\x{{2000}}-\\x{{2006}}\\x{{2008}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{205f}}\\x{{3000}}]+', ' ', 'g'))"

UNRESOLVED_PLACES = f"""WITH {_ANSWERS},
missing AS (
    SELECT Id, {_PLACE} AS place_query FROM hotels WHERE {_missing('Latitude')} OR {_missing('Longitude')}
),
stored AS (
    SELECT DISTINCT {_NORMALIZED.format('place_query')} AS norm FROM gazetteer
    WHERE lat IS NOT NULL AND lng IS NOT NULL
)
SELECT m.place_query, COUNT(*) AS hotel_rows, COUNT(DISTINCT m.Id) AS hotel_ids,
       {_NORMALIZED.format('m.place_query')} IN (SELECT norm FROM stored) AS near_miss
FROM missing m
WHERE m.place_query NOT IN (SELECT place_query FROM answers)
GROUP BY m.place_query"""

BAD_FIELD_COUNTS = """WITH lines AS (
    SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS text FROM hotel_lines WHERE line_no <> 1
),
counted AS (
    SELECT *, CAST(length(regexp_replace(regexp_replace(text, '"([^"]|"")*("|$)', '', 'g'), '[^,]', '', 'g')) + 1
                   AS INTEGER) AS fields
    FROM lines WHERE length(text) > 0
)
SELECT file_name, line_no, fields, line FROM counted WHERE fields <> 7"""

STORED_READINGS = f"SELECT {_WEATHER} FROM weather"

OCTOBER_READINGS = f"SELECT {_WEATHER} FROM weather WHERE month = '10'"

GEOCODE_AGREEMENT = f"""WITH RECURSIVE {_ANSWERS},
own AS (
    SELECT Country, {_PLACE} AS pq, {_parse('Latitude')} AS lat, {_parse('Longitude')} AS lng FROM hotels
    WHERE NOT ({_missing('Latitude')} OR {_missing('Longitude')})
),
valid_own AS (SELECT * FROM own WHERE {_valid('lat', 'lng')}),
{_with_cells("SELECT lat, lng FROM valid_own", "own_cells")},
{_with_cells("SELECT lat, lng FROM answers", "answer_cells")},
checked AS (
    SELECT o.Country, o.lat, o.lng, a.lat AS a_lat, a.lng AS a_lng, oc.geohash AS own_cell, ac.geohash AS answer_cell
    FROM valid_own o
    JOIN answers a ON a.place_query = o.pq
    JOIN own_cells oc ON oc.lat = o.lat + 0.0 AND oc.lng = o.lng + 0.0
    LEFT JOIN answer_cells ac ON {_valid('a.lat', 'a.lng')} AND ac.lat = a.lat + 0.0 AND ac.lng = a.lng + 0.0
)
SELECT Country, COUNT(*) AS checked_rows, COUNT(*) FILTER (WHERE answer_cell = own_cell) AS same_cell_rows,
    AVG(2 * 6371.0088 * asin(sqrt(pow(sin((radians(a_lat) - radians(lat)) / 2), 2)
        + cos(radians(lat)) * cos(radians(a_lat)) * pow(sin((radians(a_lng) - radians(lng)) / 2), 2)))) AS mean_km
FROM checked GROUP BY Country"""

FAILED_REQUESTS = f"""WITH waiting AS (
    SELECT {_PLACE} AS place_query, COUNT(*) AS hotel_rows FROM hotels
    WHERE {_missing('Latitude')} OR {_missing('Longitude')} GROUP BY 1
)
SELECT place_query, status, hotel_rows
FROM waiting LEFT JOIN (SELECT DISTINCT place_query, status FROM geocoder_replies) r USING (place_query)
WHERE status IS DISTINCT FROM 200"""

MISPLACED_HOTELS = f"""WITH placed AS (
    SELECT Id, Country, City, {_parse('Latitude')} AS lat, {_parse('Longitude')} AS lng
    FROM ({ENRICHED_HOTELS}) e WHERE geohash IS NOT NULL
),
centred AS (
    SELECT *, median(lat) OVER city AS mid_lat, median(lng) OVER city AS mid_lng
    FROM placed WINDOW city AS (PARTITION BY Country, City)
)
SELECT Id, Country, City, lat, lng, distance_km FROM (
    SELECT *, 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(mid_lat) - radians(lat)) / 2), 2)
        + cos(radians(lat)) * cos(radians(mid_lat)) * pow(sin((radians(mid_lng) - radians(lng)) / 2), 2)))) AS distance_km
    FROM centred) d
WHERE distance_km > 100"""

COUNTRY_DAY_WEATHER = f"""SELECT Country, wthr_date, COUNT(DISTINCT Id) AS hotels, COUNT(*) AS pairs,
       AVG(TRY_CAST(avg_tmpr_c AS DOUBLE)) AS mean_tmpr_c
FROM ({HOTEL_WEATHER_PAIRS}) p GROUP BY Country, wthr_date"""

LATEST_WEATHER = f"""SELECT Id, wthr_date, geohash, avg_tmpr_c, avg_tmpr_f FROM (
    SELECT *, row_number() OVER (PARTITION BY Id
        ORDER BY wthr_date DESC, geohash NULLS FIRST, avg_tmpr_c NULLS FIRST, avg_tmpr_f NULLS FIRST) AS rn
    FROM ({HOTEL_WEATHER_PAIRS}) p) t
WHERE rn = 1"""

NEAREST_WEATHER = f"""WITH RECURSIVE {_FILLED_HOTEL_KEYS},
measured AS (
    SELECT h.n, h.Id, w.*, CAST(round(2 * 6371000 * asin(least(1.0, sqrt(pow(sin((radians(w.lat) - radians(plat)) / 2), 2)
        + cos(radians(plat)) * cos(radians(w.lat)) * pow(sin((radians(w.lng) - radians(plng)) / 2), 2))))) AS BIGINT) AS distance_m
    FROM (SELECT *, row_number() OVER () AS n FROM fk WHERE geohash IS NOT NULL) h
    JOIN (SELECT DISTINCT * FROM weather WHERE {_valid('lat', 'lng')}) w ON abs(w.lat - plat) < 0.2
)
SELECT Id, distance_m, {_WEATHER} FROM (
    SELECT *, row_number() OVER (PARTITION BY n, year, month, day ORDER BY distance_m, lat, lng,
        avg_tmpr_c NULLS FIRST, avg_tmpr_f NULLS FIRST, wthr_date NULLS FIRST) AS place
    FROM measured WHERE distance_m <= 20000) m
WHERE place = 1"""

READING_HISTORY = f"""WITH RECURSIVE {_with_cells("SELECT lat, lng FROM weather_feed")},
ranked AS (
    SELECT w.*, c.geohash, dense_rank() OVER (PARTITION BY year, month, day, geohash ORDER BY w.lat, w.lng,
        avg_tmpr_c NULLS FIRST, avg_tmpr_f NULLS FIRST, wthr_date NULLS FIRST) AS place
    FROM weather_feed w JOIN cells c ON w.lat + 0.0 = c.lat AND w.lng + 0.0 = c.lng
    WHERE {_valid('w.lat', 'w.lng')}
),
chosen AS (
    SELECT DISTINCT {_WEATHER}, geohash, received_date, place FROM ranked r
    WHERE NOT EXISTS (
        SELECT 1 FROM ranked o
        WHERE o.geohash = r.geohash AND o.year = r.year AND o.month = r.month AND o.day = r.day
          AND ((o.received_date < r.received_date AND o.place <= r.place) OR (o.received_date = r.received_date AND o.place < r.place)))
)
SELECT {_WEATHER}, geohash, received_date AS known_from,
    lead(received_date) OVER (PARTITION BY year, month, day, geohash ORDER BY received_date) AS known_until
FROM chosen"""

_DAILY = f"""daily AS (
    SELECT geohash, CAST(wthr_date AS DATE) AS date, {_parse('avg_tmpr_c')} AS tmpr_c FROM ({DEDUPED_READINGS}) d
    WHERE isfinite({_parse('avg_tmpr_c')})
)"""

GAPS_FILLED = f"""WITH {_DAILY},
calendar AS (
    SELECT geohash, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM daily GROUP BY geohash
)
SELECT c.geohash, CAST(c.date AS VARCHAR) AS wthr_date,
    CASE WHEN a.date = c.date THEN a.tmpr_c
         ELSE a.tmpr_c + (b.tmpr_c - a.tmpr_c) * (c.date - a.date) / (b.date - a.date) END AS tmpr_c,
    a.date <> c.date AS filled
FROM calendar c
ASOF JOIN daily a ON a.geohash = c.geohash AND a.date <= c.date
ASOF JOIN daily b ON b.geohash = c.geohash AND b.date >= c.date"""

SPELLS = f"""WITH {_DAILY},
kinds AS (
    SELECT *, CASE WHEN tmpr_c >= 25 THEN 'hot' WHEN tmpr_c <= 5 THEN 'cold' END AS kind FROM daily
),
starts AS (
    SELECT *, sum(CASE WHEN date - before = 1 THEN 0 ELSE 1 END) OVER (PARTITION BY geohash, kind ORDER BY date) AS run
    FROM (SELECT *, lag(date) OVER (PARTITION BY geohash, kind ORDER BY date) AS before FROM kinds WHERE kind IS NOT NULL) k
)
SELECT geohash, kind, CAST(min(date) AS VARCHAR) AS first_date, CAST(max(date) AS VARCHAR) AS last_date,
    CAST(count(*) AS INTEGER) AS days, CASE kind WHEN 'hot' THEN max(tmpr_c) ELSE min(tmpr_c) END AS peak_c
FROM starts GROUP BY geohash, kind, run HAVING count(*) >= 3"""

FALLBACK_WEATHER = f"""WITH {_DAILY},
means AS (
    SELECT substr(geohash, 1, p) AS area, date, count(*) AS readings, avg(tmpr_c) AS tmpr_c
    FROM daily, range(1, 5) sizes(p) GROUP BY ALL
),
listed AS (SELECT row_number() OVER () AS n, Id, geohash FROM ({ENRICHED_HOTELS}) h WHERE geohash IS NOT NULL)
SELECT Id, CAST(date AS VARCHAR) AS wthr_date, CAST(length(area) AS INTEGER) AS precision, readings, tmpr_c
FROM listed JOIN means ON area IN (substr(geohash, 1, 1), substr(geohash, 1, 2), substr(geohash, 1, 3), geohash)
QUALIFY row_number() OVER (PARTITION BY n, date ORDER BY length(area) DESC) = 1"""

REGION_READINGS = f"SELECT {_WEATHER} FROM weather WHERE lat BETWEEN 46 AND 49 AND lng BETWEEN 5 AND 12"

# every Id looks for the smallest one that links lead to
SAME_PLACE_HOTELS = f"""WITH RECURSIVE {_FILLED_HOTEL_KEYS},
listed AS (SELECT DISTINCT Id, {_NORMALIZED.format("Name")} AS name, plat, plng FROM fk WHERE geohash IS NOT NULL),
links AS (
    SELECT DISTINCT a.Id, b.Id AS other FROM listed a JOIN listed b ON a.name = b.name AND a.Id <> b.Id
    WHERE round(2 * 6371000 * asin(least(1.0, sqrt(pow(sin((radians(a.plat) - radians(b.plat)) / 2), 2)
        + cos(radians(a.plat)) * cos(radians(b.plat)) * pow(sin((radians(a.plng) - radians(b.plng)) / 2), 2))))) <= 200
),
reached AS (
    SELECT Id, Id AS other FROM (SELECT DISTINCT Id FROM links) l
    UNION
    SELECT r.Id, l.other FROM reached r JOIN links l ON r.other = l.Id
)
SELECT Id, min(other) AS group_id, COUNT(*) AS group_size FROM reached GROUP BY Id"""

# query name -> SQL stating its result
BY_NAME = {
    "geohash_weather": GEOHASH_WEATHER,
    "geohash_points": GEOHASH_POINTS,
    "geohash_sql": GEOHASH_SQL_FUNCTION,
    "geohash_precision": GEOHASH_PRECISIONS,
    "geohash_hotels": HOTEL_CELLS,
    "dedupe_cell_day": DEDUPED_READINGS,
    "missing_coordinates": MISSING_FLAGS,
    "parse_coordinates": PARSED_COORDINATES,
    "place_query": PLACE_QUERIES,
    "geocode_places": RESOLVED_PLACES,
    "fill_coordinates": FILLED_HOTELS,
    "gazetteer_first_candidate": FIRST_CANDIDATES,
    "gazetteer_rank_ties": RANK_TIES,
    "hotels_enrich": ENRICHED_HOTELS,
    "cell_join_inner": PAIRS_WITHOUT_REPAIR,
    "cell_join_left": PAIRS_WITHOUT_REPAIR_LEFT,
    "readings_without_hotels": READINGS_WITHOUT_HOTELS,
    "hotels_without_weather": HOTELS_WITHOUT_WEATHER,
    "hotel_weather_days": HOTEL_WEATHER_DAYS,
    "cell_hotel_counts": CELL_HOTEL_COUNTS,
    "output_days": OUTPUT_DAYS,
    "cell_readings_top": TOP_CELLS,
    "cell_day_duplicates": CELL_DAY_DUPLICATES,
    "hotel_duplicate_ids": DUPLICATE_HOTEL_IDS,
    "weather_invalid_points": INVALID_READINGS,
    "hotels_unusable": UNUSABLE_HOTELS,
    "coordinate_text_profile": COORDINATE_PROFILE,
    "geocode_coverage": GEOCODE_COVERAGE,
    "unresolved_places": UNRESOLVED_PLACES,
    "hotel_lines_quarantine": BAD_FIELD_COUNTS,
    "parquet_scan": STORED_READINGS,
    "geocode_agreement": GEOCODE_AGREEMENT,
    "geocode_failures": FAILED_REQUESTS,
    "hotels_misplaced": MISPLACED_HOTELS,
    "country_day_weather": COUNTRY_DAY_WEATHER,
    "hotel_latest_weather": LATEST_WEATHER,
    "hotel_nearest_weather": NEAREST_WEATHER,
    "weather_as_known": READING_HISTORY,
    "weather_gap_fill": GAPS_FILLED,
    "weather_spells": SPELLS,
    "hotel_weather_fallback": FALLBACK_WEATHER,
    "weather_region_scan": REGION_READINGS,
    "hotel_same_place": SAME_PLACE_HOTELS,
}
