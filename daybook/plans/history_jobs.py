"""History jobs: change points, rebuilt days, as-of lookups, numbering,
observation ranges and gaps, attribute versions and per-station moves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions import month_start
from daybook.functions.dates import month_spine
from daybook.functions.parse import WHITESPACE
from daybook.operators import history as H
from daybook.operators.dedup import ascending_nulls_last, first_row_per_key
from daybook.operators.joins import bounded_broadcast
from daybook.plans import inputs
from daybook.plans.fuel import MEASURES, PRICES_COLUMNS, STATION_ATTRIBUTES, STATION_COLUMNS
from daybook.plans.sql_common import CORE_WITH, MEASURE_LIST, WS
from daybook.session import cut_lineage

KEY = ["station_id"]


def price_changes(prices: DataFrame, first_flag: str | None = None, last_date: str | None = None) -> DataFrame:
    """Change points of each station's daily price vector (lossless)."""
    return H.change_points(prices, KEY, "date", MEASURES, first_flag=first_flag, last_date=last_date)


def price_change_points(spark: SparkSession, base: str) -> DataFrame:
    """Compress daily prices to the days each station's price vector changed."""
    return price_changes(inputs.prices(spark, base)).select(*PRICES_COLUMNS)


def _daily_from(prices: DataFrame) -> DataFrame:
    cps = price_changes(prices, last_date="__last")
    return H.forward_fill_daily(cps, KEY, "date", "__last").select(*PRICES_COLUMNS)


def daily_prices_from_changes(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild one price row per station and day from the change points,
    filling days without a report with the vector then in force."""
    return _daily_from(inputs.prices(spark, base))


SNAPSHOT_DAY = dt.date(2024, 6, 15)


def day_snapshot_rebuild(spark: SparkSession, base: str) -> DataFrame:
    """The full station price list of one past day from the compressed
    history, including stations that sent nothing that day. Only the change
    points in force that day are selected; no history is expanded."""
    cps = price_changes(inputs.prices(spark, base), last_date="__last")
    live = H.in_force_on(cps, KEY, "date", "__last", SNAPSHOT_DAY)
    return live.withColumn("date", F.lit(SNAPSHOT_DAY)).select(*PRICES_COLUMNS)


AS_OF_DAYS = [
    dt.date(2023, 1, 1),
    dt.date(2023, 7, 1),
    dt.date(2024, 1, 1),
    dt.date(2024, 7, 1),
    dt.date(2024, 12, 31),
    dt.date(2025, 1, 15),
]


def prices_as_of_date(spark: SparkSession, base: str) -> DataFrame:
    """The price vector in force at every station on a list of days."""
    # The change points are read three times below (stations, events and
    # values); they are a fraction of the daily rows, so they are
    # materialized once in the shared folder instead of recomputed.
    changes = cut_lineage(price_changes(inputs.prices(spark, base)))
    days = F.array(*[F.lit(d) for d in AS_OF_DAYS])
    # Every station of the price table has a first change point, so the
    # change points list the same stations without another pass.
    probes = changes.select("station_id").distinct().select("station_id", F.explode(days).alias("day"))
    return H.as_of(probes, changes, KEY, "day", "date", MEASURES).select("station_id", "day", *MEASURES)


def change_points_roundtrip_check(spark: SparkSession, base: str) -> DataFrame:
    """Compress and expand again; count observed, rebuilt, gap-filled and
    mismatched rows (a mismatch is an observed row not rebuilt exactly)."""
    observed = inputs.prices(spark, base)
    rebuilt = _daily_from(observed)
    on_key = [observed[k].eqNullSafe(rebuilt[k]) for k in ["station_id", "date"]]
    obs_keys = observed.select("station_id", "date").distinct()
    filled = rebuilt.join(
        obs_keys, [rebuilt[k].eqNullSafe(obs_keys[k]) for k in ["station_id", "date"]], "left_anti"
    )
    mismatched = observed.join(rebuilt, on_key + [observed[m].eqNullSafe(rebuilt[m]) for m in MEASURES], "left_anti")
    counts = [
        observed.agg(F.count(F.lit(1)).alias("observed")),
        rebuilt.agg(F.count(F.lit(1)).alias("rebuilt")),
        filled.agg(F.count(F.lit(1)).alias("filled")),
        mismatched.agg(F.count(F.lit(1)).alias("mismatched")),
    ]
    # Four one-row aggregates side by side, joined on a constant key.
    out = counts[0].withColumn("__k", F.lit(1))
    for c in counts[1:]:
        out = out.join(c.withColumn("__k", F.lit(1)), "__k")
    return out.drop("__k")


def global_price_row_number(spark: SparkSession, base: str) -> DataFrame:
    """Number all daily price rows in one global order of date, station and
    price vector (ascending, NULLs last), without a one-task window."""
    order = [F.col("date").asc(), *ascending_nulls_last(["station_id", *MEASURES])]
    return H.global_row_number(inputs.prices(spark, base), order).select(*PRICES_COLUMNS, "row_number")


def price_occurrence_number(spark: SparkSession, base: str) -> DataFrame:
    """Number the days each station showed each exact price vector."""
    return H.occurrence_number(inputs.prices(spark, base), [*KEY, *MEASURES], "date").select(
        *PRICES_COLUMNS, "occurrence"
    )


def station_observed_range(spark: SparkSession, base: str) -> DataFrame:
    """Each station's first and last report, days reported and days missed."""
    return (
        inputs.prices(spark, base)
        .groupBy("station_id")
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
             F.countDistinct("date").alias("days_observed"))
        .withColumn(
            "days_missing",
            (F.datediff("last_date", "first_date") + 1 - F.col("days_observed")).cast("bigint"),
        )
    )


def station_observation_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Runs of consecutive days a station did not report between two reports."""
    return H.observation_gaps(inputs.prices(spark, base), KEY, "date")


STALE_DAYS = 30


def stale_price_stations(spark: SparkSession, base: str) -> DataFrame:
    """Stations reporting on the latest day whose prices have not changed for
    at least 30 days. One pass over the prices gives each station's last change and last
    report; the latest day is the last report of any station."""
    changes = price_changes(inputs.prices(spark, base), last_date="last_report")
    stations = cut_lineage(changes.groupBy("station_id").agg(
        F.max("date").alias("last_change"), F.max("last_report").alias("last_report")
    ))
    latest = stations.agg(F.max("last_report")).first()[0]
    return (
        stations.where(F.col("station_id").isNotNull() & (F.col("last_report") == F.lit(latest)))
        .withColumn("days_unchanged", F.datediff("last_report", "last_change").cast("int"))
        .where(F.col("days_unchanged") >= STALE_DAYS)
        .select("station_id", "last_change", "days_unchanged")
    )


def station_attribute_versions(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each station's attributes with its validity interval."""
    staged = inputs.staged_prices(spark, base)
    tie = [c for c in STATION_COLUMNS if c != "station_id"]
    per_day = first_row_per_key(
        staged.select("date", *STATION_COLUMNS), ["station_id", "date"], ascending_nulls_last(tie)
    )
    return H.attribute_versions(per_day, KEY, "date", STATION_ATTRIBUTES).select(
        "station_id", "valid_from", "valid_to", *STATION_ATTRIBUTES
    )


# Spanish weekday letters, Monday to Sunday.
WEEKDAYS = "LMXJVSD"
_TIME = "(([01][0-9]|2[0-3]):[0-5][0-9]|24:00)"
_PART = f"[{WEEKDAYS}](-[{WEEKDAYS}])?:(24H|{_TIME}-{_TIME})"
SCHEDULE_FORM = f"^{_PART}(;{_PART})*$"


def opening_hours(schedule: str) -> Column:
    """The distinct ``weekday, opens, closes`` of an opening-hours text such as
    ``L-V: 06:00-22:00; S: 24H`` (weekday 1 is Monday; 24H is 00:00 to 24:00).

    A range of days may run past Sunday. Case and white space do not matter. NULL
    when the text is NULL, blank or not wholly of this form.
    """
    text = F.translate(F.translate(schedule, WHITESPACE, ""), "lmxjvsdh", "LMXJVSDH")

    def hours(part: Column) -> Column:
        days = F.substring_index(part, ":", 1)
        first, last = (F.position(letter, F.lit(WEEKDAYS)) for letter in (F.left(part, F.lit(1)), F.right(days, F.lit(1))))
        always = F.endswith(part, F.lit("24H"))
        opens = F.when(always, "00:00").otherwise(F.substr(part, F.length(days) + 2, F.lit(5)))
        closes = F.when(always, "24:00").otherwise(F.right(part, F.lit(5)))
        return F.transform(
            F.sequence(F.lit(0), F.pmod(last - first, F.lit(7))),
            lambda n: F.struct(
                (F.pmod(first - 1 + n, F.lit(7)) + 1).cast("int").alias("weekday"), opens.alias("opens"), closes.alias("closes")
            ),
        )

    return F.when(text.rlike(SCHEDULE_FORM), F.array_distinct(F.flatten(F.transform(F.split(text, ";"), hours))))


def station_timetable(spark: SparkSession, base: str) -> DataFrame:
    """Each station's current opening hours per weekday; a station whose text cannot be
    read has one row without hours."""
    staged = inputs.staged_prices(spark, base).select("date", *STATION_COLUMNS)
    tie = [c for c in STATION_COLUMNS if c != "station_id"]
    latest = first_row_per_key(staged, ["station_id"], [F.col("date").desc(), *ascending_nulls_last(tie)])
    return latest.select("station_id", F.explode_outer(opening_hours("schedule")).alias("h")).select("station_id", "h.*")


def price_change_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Days observed and price changes per station and month."""
    prices = inputs.prices(spark, base)
    observed = prices.groupBy("station_id", month_start("date").alias("month")).agg(
        F.countDistinct("date").alias("days_observed")
    )
    changes = (
        price_changes(prices, first_flag="__first")
        .where(~F.col("__first"))
        .groupBy("station_id", month_start("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("changes"))
    )
    return (
        observed.join(changes, [observed.station_id.eqNullSafe(changes.station_id), observed.month == changes.month], "left")
        .select(observed.station_id, observed.month, "days_observed",
                F.coalesce(changes.changes, F.lit(0)).cast("bigint").alias("changes"))
    )


CLOSED_AFTER_DAYS = 30


def station_openings_closings(spark: SparkSession, base: str) -> DataFrame:
    """Stations that started, stopped and were active in each month."""
    every = inputs.prices(spark, base)
    first_day, latest = every.agg(F.min("date"), F.max("date")).first()
    if first_day is None:
        return spark.createDataFrame([], "month date, opened bigint, closed bigint, active bigint")
    prices = every.where(F.col("station_id").isNotNull())
    months = month_spine(spark, dt.date(first_day.year, first_day.month, 1), latest, "month")
    span = prices.groupBy("station_id").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    opened = span.groupBy(month_start("first_date").alias("month")).agg(F.count(F.lit(1)).alias("opened"))
    closed = (
        span.where(F.datediff(F.lit(latest), F.col("last_date")) >= CLOSED_AFTER_DAYS)
        .groupBy(month_start("last_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("closed"))
    )
    active = (
        prices.select("station_id", month_start("date").alias("month")).distinct()
        .groupBy("month").agg(F.count(F.lit(1)).alias("active"))
    )
    out = months.join(opened, "month", "left").join(closed, "month", "left").join(active, "month", "left")
    return out.select(
        "month",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["opened", "closed", "active"]],
    )


def daily_snapshot_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Per loaded day: stations reporting, raw rows, and how many stations
    appeared or disappeared since the previous loaded day."""
    staged = inputs.staged_prices(spark, base).select("date", "station_id")
    per_day = staged.groupBy("date").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.countDistinct("station_id").alias("stations")
    )
    # One row per loaded day: small enough for an ordered window and a
    # broadcast, and bounded by the calendar, not by the data volume.
    days = per_day.select("date").withColumn("previous_date", F.lag("date").over(Window.orderBy("date")))
    days = bounded_broadcast(days, 1_000_000)
    pairs = staged.where(F.col("station_id").isNotNull()).distinct()
    cur = pairs.join(days, "date")
    prev_pairs = pairs.select(F.col("date").alias("previous_date"), "station_id", F.lit(True).alias("__seen"))
    appeared = (
        cur.join(prev_pairs, ["previous_date", "station_id"], "left_anti")
        .groupBy("date").agg(F.count(F.lit(1)).alias("appeared"))
    )
    nxt = days.where(F.col("previous_date").isNotNull()).select(
        F.col("previous_date").alias("__prev"), F.col("date").alias("__next")
    )
    left_pairs = pairs.join(F.broadcast(nxt), pairs.date == nxt["__prev"])
    next_pairs = pairs.select(F.col("date").alias("__next"), "station_id")
    disappeared = (
        left_pairs.join(next_pairs, ["__next", "station_id"], "left_anti")
        .groupBy(F.col("__next").alias("date")).agg(F.count(F.lit(1)).alias("disappeared"))
    )
    return (
        per_day.join(days, "date")
        .join(appeared, "date", "left")
        .join(disappeared, "date", "left")
        .select(
            "date",
            "stations",
            "raw_rows",
            "previous_date",
            F.coalesce("appeared", F.lit(0)).cast("bigint").alias("appeared"),
            F.coalesce("disappeared", F.lit(0)).cast("bigint").alias("disappeared"),
        )
    )


JUMP_FUELS = ["diesel_A", "gasoline_95E5"]
JUMP_THRESHOLD = "0.100"


def price_jump_events(spark: SparkSession, base: str) -> DataFrame:
    """Moves of at least 0.100 in diesel or petrol price between a station's
    consecutive reports."""
    seq = H.previous_row(inputs.prices(spark, base), KEY, "date", MEASURES, JUMP_FUELS)
    # Both fuels from one pass over the ordered rows.
    moves = F.array(*[
        F.struct(F.lit(f).alias("fuel"), F.col(f"prev_{f}").alias("previous_value"), F.col(f).alias("value"))
        for f in JUMP_FUELS
    ])
    change = (F.col("m.value") - F.col("m.previous_value")).cast("decimal(38,9)")
    return (
        seq.select("station_id", "date", F.col("prev_date").alias("previous_date"), F.explode(moves).alias("m"))
        .where(F.col("m.value").isNotNull() & F.col("m.previous_value").isNotNull())
        .where(F.abs(change) >= F.lit(JUMP_THRESHOLD).cast("decimal(38,9)"))
        .select("station_id", "date", F.col("m.fuel").alias("fuel"), "previous_date",
                F.col("m.previous_value").alias("previous_value"), F.col("m.value").alias("value"), change.alias("change"))
    )


def price_volatility_per_station(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample deviation and largest size of each station's
    consecutive diesel price moves (stations with at least two moves)."""
    seq = H.previous_row(inputs.prices(spark, base), KEY, "date", MEASURES, ["diesel_A"])
    move = (F.col("diesel_A") - F.col("prev_diesel_A")).cast("double")
    return (
        seq.where(F.col("diesel_A").isNotNull() & F.col("prev_diesel_A").isNotNull())
        .select("station_id", move.alias("move"))
        .groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("moves"),
            F.avg("move").alias("mean_move"),
            F.stddev_samp("move").alias("stddev_move"),
            F.max(F.abs("move")).alias("max_abs_move"),
        )
        .where(F.col("moves") >= 2)
    )


_W = f"PARTITION BY station_id ORDER BY date, {', '.join(m + ' NULLS LAST' for m in MEASURES)}"
_VEC = f"ROW({MEASURE_LIST})"
CHANGES_WITH = CORE_WITH + f""", seq AS (
  SELECT *, row_number() OVER (w) AS rn, {_VEC} IS NOT DISTINCT FROM lag({_VEC}) OVER (w) AS same,
         max(date) OVER (PARTITION BY station_id) AS last_date,
         lag(date) OVER (w) AS prev_date, lag(diesel_A) OVER (w) AS prev_diesel_A,
         lag(gasoline_95E5) OVER (w) AS prev_gasoline_95E5
  FROM prices WINDOW w AS ({_W})),
cp AS (SELECT * FROM seq WHERE rn = 1 OR NOT same),
iv AS (SELECT cp.*, coalesce((SELECT min(c2.date) FROM cp c2 WHERE c2.station_id IS NOT DISTINCT FROM cp.station_id
                               AND c2.date > cp.date) - 1, cp.last_date) AS valid_to FROM cp),
daily AS (SELECT CAST(unnest(generate_series(CAST(date AS TIMESTAMP), CAST(valid_to AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d,
                 station_id, {MEASURE_LIST} FROM iv),
daily_prices AS (SELECT d AS date, station_id, {MEASURE_LIST} FROM daily)
"""
_P = ", ".join(PRICES_COLUMNS)

PRICE_CHANGE_POINTS_SQL = CHANGES_WITH + f"SELECT {_P} FROM cp"
DAILY_PRICES_FROM_CHANGES_SQL = CHANGES_WITH + "SELECT * FROM daily_prices"
DAY_SNAPSHOT_REBUILD_SQL = CHANGES_WITH + "SELECT * FROM daily_prices WHERE date = DATE '2024-06-15'"
PRICES_AS_OF_DATE_SQL = CHANGES_WITH + f""", probes AS (
  SELECT s.station_id, d.day FROM (SELECT DISTINCT station_id FROM prices) s,
  (SELECT unnest([DATE '2023-01-01', DATE '2023-07-01', DATE '2024-01-01', DATE '2024-07-01', DATE '2024-12-31', DATE '2025-01-15']) AS day) d),
ranked AS (
  SELECT p.station_id, p.day, c.*, row_number() OVER (PARTITION BY p.station_id, p.day ORDER BY c.date DESC,
    {', '.join('c.' + m + ' DESC NULLS FIRST' for m in MEASURES)}) AS k
  FROM probes p LEFT JOIN cp c ON c.station_id IS NOT DISTINCT FROM p.station_id AND c.date <= p.day)
SELECT station_id, day, {MEASURE_LIST} FROM ranked WHERE k = 1"""
CHANGE_POINTS_ROUNDTRIP_CHECK_SQL = CHANGES_WITH + f"""SELECT
  (SELECT count(*) FROM prices) AS observed,
  (SELECT count(*) FROM daily_prices) AS rebuilt,
  (SELECT count(*) FROM daily_prices r WHERE NOT EXISTS (SELECT 1 FROM prices o WHERE o.station_id IS NOT DISTINCT FROM r.station_id AND o.date = r.date)) AS filled,
  (SELECT count(*) FROM prices o WHERE NOT EXISTS (SELECT 1 FROM daily_prices r WHERE o.station_id IS NOT DISTINCT FROM r.station_id AND o.date = r.date
     AND {' AND '.join(f'o.{m} IS NOT DISTINCT FROM r.{m}' for m in MEASURES)})) AS mismatched"""
GLOBAL_PRICE_ROW_NUMBER_SQL = CORE_WITH + f"""SELECT *, row_number() OVER (ORDER BY date, station_id NULLS LAST,
  {', '.join(m + ' NULLS LAST' for m in MEASURES)}) AS row_number FROM prices"""
PRICE_OCCURRENCE_NUMBER_SQL = CORE_WITH + f"SELECT *, row_number() OVER (PARTITION BY station_id, {MEASURE_LIST} ORDER BY date) AS occurrence FROM prices"
STATION_OBSERVED_RANGE_SQL = CORE_WITH + """SELECT station_id, min(date) AS first_date, max(date) AS last_date,
  count(DISTINCT date) AS days_observed, (max(date) - min(date)) + 1 - count(DISTINCT date) AS days_missing
FROM prices GROUP BY station_id"""
STATION_OBSERVATION_GAPS_SQL = CORE_WITH + """, pairs AS (SELECT DISTINCT station_id, date FROM prices),
nx AS (SELECT station_id, date, lead(date) OVER (PARTITION BY station_id ORDER BY date) AS nd FROM pairs)
SELECT station_id, date + 1 AS gap_start, nd - 1 AS gap_end, CAST(nd - date - 1 AS INTEGER) AS days FROM nx WHERE nd - date > 1"""
STALE_PRICE_STATIONS_SQL = CHANGES_WITH + """, l AS (SELECT max(date) AS l FROM prices),
lc AS (SELECT station_id, max(date) AS c FROM cp GROUP BY station_id)
SELECT lc.station_id, lc.c AS last_change, CAST(l.l - lc.c AS INTEGER) AS days_unchanged FROM lc, l
WHERE lc.station_id IN (SELECT station_id FROM prices WHERE date = l.l) AND l.l - lc.c >= 30"""
_ATTR = ", ".join(STATION_ATTRIBUTES)
_TIE = ", ".join(f"{c} NULLS LAST" for c in STATION_COLUMNS if c != "station_id")
STATION_ATTRIBUTE_VERSIONS_SQL = CORE_WITH + f""", per_day AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id, date ORDER BY {_TIE}) AS k FROM stg) WHERE k = 1),
v AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY date) AS rn,
        ROW({_ATTR}) IS NOT DISTINCT FROM lag(ROW({_ATTR})) OVER (PARTITION BY station_id ORDER BY date) AS same FROM per_day),
starts AS (SELECT * FROM v WHERE rn = 1 OR NOT same)
SELECT station_id, date AS valid_from, lead(date) OVER (PARTITION BY station_id ORDER BY date) - 1 AS valid_to, {_ATTR} FROM starts"""
PRICE_CHANGE_FREQUENCY_SQL = CHANGES_WITH + """, obs AS (SELECT station_id, date_trunc('month', date)::DATE AS month, count(DISTINCT date) AS days_observed FROM prices GROUP BY ALL),
ch AS (SELECT station_id, date_trunc('month', date)::DATE AS month, count(*) AS changes FROM cp WHERE rn > 1 GROUP BY ALL)
SELECT o.station_id, o.month, o.days_observed, coalesce(ch.changes, 0) AS changes
FROM obs o LEFT JOIN ch ON ch.station_id IS NOT DISTINCT FROM o.station_id AND ch.month = o.month"""
STATION_OPENINGS_CLOSINGS_SQL = CORE_WITH + """, p AS (SELECT * FROM prices WHERE station_id IS NOT NULL),
span AS (SELECT station_id, min(date) AS f, max(date) AS l FROM p GROUP BY station_id),
lim AS (SELECT min(date) AS lo, max(date) AS hi FROM p),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS DATE) AS month FROM lim)
SELECT m.month,
  (SELECT count(*) FROM span WHERE date_trunc('month', f) = m.month) AS opened,
  (SELECT count(*) FROM span, lim WHERE date_trunc('month', l) = m.month AND lim.hi - l >= 30) AS closed,
  (SELECT count(DISTINCT station_id) FROM p WHERE date_trunc('month', date) = m.month) AS active
FROM months m"""
DAILY_SNAPSHOT_COMPLETENESS_SQL = CORE_WITH + """, per_day AS (SELECT date, count(DISTINCT station_id) AS stations, count(*) AS raw_rows FROM stg GROUP BY date),
d AS (SELECT *, lag(date) OVER (ORDER BY date) AS previous_date FROM per_day),
pairs AS (SELECT DISTINCT date, station_id FROM stg WHERE station_id IS NOT NULL)
SELECT d.date, d.stations, d.raw_rows, d.previous_date,
  (SELECT count(*) FROM pairs a WHERE a.date = d.date AND NOT EXISTS (SELECT 1 FROM pairs b WHERE b.date = d.previous_date AND b.station_id = a.station_id)) AS appeared,
  (SELECT count(*) FROM pairs b WHERE b.date = d.previous_date AND NOT EXISTS (SELECT 1 FROM pairs a WHERE a.date = d.date AND a.station_id = b.station_id)) AS disappeared
FROM d"""
PRICE_JUMP_EVENTS_SQL = CHANGES_WITH + """SELECT station_id, date, 'diesel_A' AS fuel, prev_date AS previous_date, prev_diesel_A AS previous_value,
  diesel_A AS value, CAST(diesel_A - prev_diesel_A AS DECIMAL(38,9)) AS change FROM seq
WHERE diesel_A IS NOT NULL AND prev_diesel_A IS NOT NULL AND abs(diesel_A - prev_diesel_A) >= 0.1
UNION ALL
SELECT station_id, date, 'gasoline_95E5', prev_date, prev_gasoline_95E5, gasoline_95E5,
  CAST(gasoline_95E5 - prev_gasoline_95E5 AS DECIMAL(38,9)) FROM seq
WHERE gasoline_95E5 IS NOT NULL AND prev_gasoline_95E5 IS NOT NULL AND abs(gasoline_95E5 - prev_gasoline_95E5) >= 0.1"""
PRICE_VOLATILITY_PER_STATION_SQL = CHANGES_WITH + """SELECT station_id, count(*) AS moves, avg(m) AS mean_move, stddev_samp(m) AS stddev_move, max(abs(m)) AS max_abs_move
FROM (SELECT station_id, CAST(diesel_A - prev_diesel_A AS DOUBLE) AS m FROM seq WHERE diesel_A IS NOT NULL AND prev_diesel_A IS NOT NULL)
GROUP BY station_id HAVING count(*) >= 2"""


def station_rebrand_events(spark: SparkSession, base: str) -> DataFrame:
    """Days a station's brand sign changed: the first day each new sign
    appears, with the sign it replaced (per-day rows in first-seen order)."""
    staged = inputs.staged_prices(spark, base)
    tie = [c for c in STATION_COLUMNS if c != "station_id"]
    per_day = first_row_per_key(
        staged.select("date", *STATION_COLUMNS), ["station_id", "date"], ascending_nulls_last(tie)
    )
    signs = H.change_points(per_day.select("station_id", "date", "name"), KEY, "date", ["name"], first_flag="__first")
    w = Window.partitionBy("station_id").orderBy("date")
    return (
        signs.withColumn("previous_name", F.lag("name").over(w))
        .where(~F.col("__first"))
        .select("station_id", F.col("date").alias("changed_on"), "previous_name", "name")
    )


STATION_REBRAND_EVENTS_SQL = CORE_WITH + f""", per_day AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id, date ORDER BY {_TIE}) AS k FROM stg) WHERE k = 1),
v AS (SELECT station_id, date, name, row_number() OVER (PARTITION BY station_id ORDER BY date) AS rn,
        name IS NOT DISTINCT FROM lag(name) OVER (PARTITION BY station_id ORDER BY date) AS same FROM per_day),
s AS (SELECT * FROM v WHERE rn = 1 OR NOT same),
e AS (SELECT station_id, date, lag(name) OVER (PARTITION BY station_id ORDER BY date) AS previous_name, name, rn FROM s)
SELECT station_id, date AS changed_on, previous_name, name FROM e WHERE rn > 1"""
STATION_TIMETABLE_SQL = CORE_WITH + f""", latest AS (
  SELECT station_id, translate(upper(regexp_replace(schedule, '[' || {WS} || ']', '', 'g')), ' ', '') AS t FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY date DESC, {_TIE}) AS k FROM stg) WHERE k = 1),
good AS (SELECT station_id, unnest(string_split(t, ';')) AS p FROM latest WHERE regexp_matches(t, '{SCHEDULE_FORM}')),
parts AS (SELECT station_id, p, strpos('{WEEKDAYS}', p[1]) AS a, strpos('{WEEKDAYS}', split_part(p, ':', 1)[-1]) AS b FROM good)
SELECT DISTINCT station_id, CAST(d AS INTEGER) AS weekday, CASE WHEN p LIKE '%24H' THEN '00:00' ELSE split_part(p, '-', -2)[-5:] END AS opens,
  CASE WHEN p LIKE '%24H' THEN '24:00' ELSE p[-5:] END AS closes
FROM parts, range(1, 8) AS days(d) WHERE (d - a + 7) % 7 <= (b - a + 7) % 7
UNION ALL SELECT station_id, NULL, NULL, NULL FROM latest WHERE NOT coalesce(regexp_matches(t, '{SCHEDULE_FORM}'), false)"""
