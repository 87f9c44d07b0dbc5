"""Reports for planning and monitoring: supply per zone, shifts, event effects and input coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonemart import config
from zonemart.functions.time import calendar_columns, hour_bucket, in_range, ntz
from zonemart.operators import aggregates as agg
from zonemart.operators.filters import filter_valid_trips
from zonemart.plans import features, mart_jobs, marts, score_jobs
from zonemart.session import new_run_dir
from zonemart.sources import scans, sinks

EVENTS = ("is_friday_night", "is_holiday", "is_nye", "is_halloween", "is_payday_window", "is_rain", "is_snow")
# Averages of equal values can differ in the last digits, so the weather threshold is this much lower.
THRESHOLD_SLACK = 1e-9


ZONE_SUPPLY_BALANCE_SQL = f"""WITH {mart_jobs.VALID_TRIPS_CTE}, sides AS (
  SELECT date_trunc('hour', tpep_pickup_datetime) AS hour, PULocationID AS zone_id, 1 AS p, 0 AS d FROM valid_trips
  UNION ALL SELECT date_trunc('hour', tpep_dropoff_datetime), DOLocationID, 0, 1 FROM valid_trips
), hourly AS (
  SELECT hour, zone_id, CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(d) AS BIGINT) AS dropoffs FROM sides
  WHERE zone_id IS NOT NULL AND hour >= TIMESTAMP '2023-10-01' AND hour < TIMESTAMP '2024-01-01' GROUP BY ALL
)
SELECT hour, zone_id, Borough AS borough, pickups, dropoffs, dropoffs - pickups AS net_arrivals,
  CAST(sum(dropoffs - pickups) OVER (PARTITION BY zone_id, CAST(hour AS DATE) ORDER BY hour) AS BIGINT) AS balance_since_midnight
FROM hourly LEFT JOIN zone_lookup ON zone_id = LocationID"""


def supply_balance(trips: DataFrame, zones: DataFrame, start: str = config.MART_START, end: str = config.MART_END) -> DataFrame:
    """Pickups, drop-offs and their running balance of the day for each zone and hour of [start, end).

    One scan deals every valid trip into a pickup and a drop-off, each in its own hour and zone;
    a side without a zone is left out and the other still counts. The counts are reduced to
    zone-hours before anything is sorted.
    """
    sides = F.array(
        F.struct(hour_bucket("tpep_pickup_datetime").alias("hour"), F.col("PULocationID").alias("zone_id"), F.lit(1).alias("pickups")),
        F.struct(hour_bucket("tpep_dropoff_datetime").alias("hour"), F.col("DOLocationID").alias("zone_id"), F.lit(0).alias("pickups")),
    )
    hourly = (
        filter_valid_trips(trips)
        .select(F.inline(sides))
        .where(in_range("hour", start, end) & F.col("zone_id").isNotNull())
        .groupBy("hour", "zone_id")
        .agg(F.sum("pickups").alias("pickups"), (F.count("*") - F.sum("pickups")).alias("dropoffs"))
        .withColumn("net_arrivals", F.col("dropoffs") - F.col("pickups"))
    )
    today = Window.partitionBy("zone_id", F.to_date("hour")).orderBy("hour")
    names = zones.select(F.col("zone_id").alias("lookup_id"), "borough")
    return (
        hourly.withColumn("balance_since_midnight", F.sum("net_arrivals").over(today))
        .join(names, F.col("zone_id") == F.col("lookup_id"), "left")
        .select("hour", "zone_id", "borough", "pickups", "dropoffs", "net_arrivals", "balance_since_midnight")
    )


def zone_supply_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where free taxis gather and where they run short, hour by hour."""
    inputs = marts.load_inputs(spark, data_dir)
    return supply_balance(inputs.trips, inputs.zones)


INPUT_COVERAGE_BY_DAY_SQL = f"""WITH {mart_jobs.VALID_TRIPS_CTE}, {mart_jobs.THEMED_CTE}, days AS (
  SELECT CAST(unnest(generate_series(DATE '2023-10-01', DATE '2023-12-31', INTERVAL 1 DAY)) AS DATE) AS day
), t AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS day, count(*) AS n, count(DISTINCT hour(tpep_pickup_datetime)) AS h FROM valid_trips GROUP BY 1
), c AS (
  SELECT CAST(ts AS DATE) AS day, count(*) AS n, count(DISTINCT hour(ts)) AS h
  FROM (SELECT CAST(created_date AS TIMESTAMP) AS ts FROM themed) GROUP BY 1
), w AS (
  SELECT CAST(time AS DATE) AS day, count(*) AS h FROM (
    SELECT time FROM weather_obs WHERE time = date_trunc('hour', time)
    GROUP BY time HAVING count(temperature_2m) > 0 AND count(precipitation) > 0 AND count(snowfall) > 0) GROUP BY 1
)
SELECT day, COALESCE(t.n, 0) AS trips, COALESCE(t.h, 0) AS trip_hours, COALESCE(c.n, 0) AS complaints,
  COALESCE(c.h, 0) AS complaint_hours, COALESCE(w.h, 0) AS weather_hours,
  COALESCE(t.n, 0) > 0 AND COALESCE(c.n, 0) > 0 AND COALESCE(w.h, 0) = 24 AS complete
FROM days LEFT JOIN t USING (day) LEFT JOIN c USING (day) LEFT JOIN w USING (day)"""


def input_coverage(inputs: marts.MartInputs, start: str = config.MART_START, end: str = config.MART_END) -> DataFrame:
    """One row for every date of [start, end) with what each input has for it.

    Hours are counted from hourly sums, so no distinct values of raw rows are kept.
    """

    def by_day(rows: DataFrame, time: str, name: tuple[str, str]) -> DataFrame:
        hourly = rows.where(in_range(time, start, end)).groupBy(hour_bucket(time).alias("hour")).agg(F.count("*").alias("n"))
        day = F.to_date("hour").alias("day")
        return hourly.groupBy(day).agg(F.sum("n").alias(name[0]), F.count("*").alias(name[1]))

    trips = by_day(filter_valid_trips(inputs.trips), "tpep_pickup_datetime", ("trips", "trip_hours"))
    complaints = by_day(marts.themed_complaints(inputs.complaints), "created_date", ("complaints", "complaint_hours"))
    known = reduce(lambda a, b: a & b, [F.count(name) > 0 for name in ("temp_c", "precip_mm", "snow_mm")])
    full_hours = in_range("weather_hour", start, end) & (F.col("weather_hour") == hour_bucket("weather_hour"))
    weather = (
        inputs.weather.where(full_hours)
        .groupBy("weather_hour")
        .agg(known.alias("known"))
        .groupBy(F.to_date("weather_hour").alias("day"))
        .agg(F.count_if("known").alias("weather_hours"))
    )
    days = features.hour_spine(inputs.trips.sparkSession, start, end).select(F.to_date("hour").alias("day")).distinct()
    joined = reduce(lambda left, right: left.join(right, "day", "left"), [trips, complaints, weather], days).fillna(0)
    complete = (F.col("trips") > 0) & (F.col("complaints") > 0) & (F.col("weather_hours") == 24)
    return joined.select("day", "trips", "trip_hours", "complaints", "complaint_hours", "weather_hours", complete.alias("complete"))


def input_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of late 2023 on which trips, complaints or weather are missing."""
    return input_coverage(marts.load_inputs(spark, data_dir))


def event_effects(hours: DataFrame, events: tuple[str, ...] = EVENTS) -> DataFrame:
    """Trips and complaints while an event lasts, against the borough's mean at that hour of day without it.

    hours has one row per borough and hour: borough, hour_of_day, trips, complaints and a 0/1
    column per event. Every row is read once for all events: sums with and without the event per
    hour of day give totals and expectations. An hour of day that never lacks the event expects 0.
    """
    dealt = F.explode(F.array(*[F.struct(F.lit(name).alias("condition"), F.col(name).alias("holds")) for name in events]))
    dealt_hours = hours.select("borough", "hour_of_day", "trips", "complaints", dealt.alias("event"))
    during, without = F.col("event.holds") == 1, F.col("event.holds") == 0
    sums = dealt_hours.groupBy("borough", "event.condition", "hour_of_day").agg(
        F.count_if(during).alias("hours"),
        *[F.coalesce(F.sum(F.when(during, F.col(name))), F.lit(0)).alias(name) for name in ("trips", "complaints")],
        *[F.avg(F.when(without, F.col(name))).alias(f"mean_{name}") for name in ("trips", "complaints")],
    )
    expected = lambda name: F.sum(F.col("hours") * F.coalesce(f"mean_{name}", F.lit(0.0)))
    total = sums.groupBy("borough", "condition").agg(
        F.sum("hours").alias("all_hours"),
        *[F.sum(name).alias(f"all_{name}") for name in ("trips", "complaints")],
        *[expected(name).alias(f"expected_{name}") for name in ("trips", "complaints")],
    )
    columns = [F.col("borough"), F.col("condition"), F.col("all_hours").alias("hours")]
    for name in ("trips", "complaints"):
        ratio = F.when(F.col(f"expected_{name}") > 0, F.col(f"all_{name}") / F.col(f"expected_{name}"))
        columns += [F.col(f"all_{name}").alias(name), F.col(f"expected_{name}"), ratio.alias(f"{name}_ratio")]
    return total.where("all_hours > 0").select(*columns)


def borough_hours(gold: DataFrame, inputs: marts.MartInputs, start: str = config.MART_START, end: str = config.MART_END) -> DataFrame:
    """Every hour of [start, end) for every borough of the mart, with its trips, complaints and events."""
    spark = gold.sparkSession
    trips = gold.where("borough is not null").groupBy(F.upper("borough").alias("b"), F.col("hour").alias("h")).agg(F.sum("trips").alias("trips"))
    themed = marts.themed_complaints(inputs.complaints).where(in_range("created_date", start, end))
    complaints = agg.complaints_by_hour_and_borough_key(themed).withColumnsRenamed({"hour": "c_hour"})
    threshold = config.WEATHER_THRESHOLD - THRESHOLD_SLACK
    weather = features.weather_features(spark, agg.weather_hourly(inputs.weather), start, end, threshold)
    n_hours = features.hour_spine(spark, start, end).count()
    hours = (
        trips.select(F.col("b").alias("borough"))
        .distinct()
        .select("borough", F.explode(F.sequence(F.lit(0), F.lit(n_hours - 1))).alias("i"))
        .select("borough", F.timestamp_add("HOUR", F.col("i"), ntz(start)).alias("hour"))
        .join(weather.select("hour", "is_rain", "is_snow"), "hour")
    )
    return (
        hours.join(trips, (F.col("borough") == F.col("b")) & (F.col("hour") == F.col("h")), "left")
        .join(complaints, (F.col("borough") == F.col("borough_key")) & (F.col("hour") == F.col("c_hour")), "left")
        .fillna(0, ["trips", "complaints"])
        .select("borough", "trips", "complaints", "is_rain", "is_snow", *calendar_columns("hour"))
    )


def event_weather_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far events, rain and snow move each borough's trips and complaints away from normal hours."""
    out = new_run_dir(spark, "event_weather_effects")
    gold = sinks.materialize_table(mart_jobs.gold_extended_table(spark, data_dir), f"{out}/gold")
    return event_effects(borough_hours(gold, marts.load_inputs(spark, data_dir)))


def shift_ranking(scored: DataFrame, start: str = config.MART_START, end: str = config.MART_END) -> DataFrame:
    """Rank the zones of every weekday and hour of day by risk-adjusted revenue per calendar date.

    scored holds scored zone-hours of [start, end); rows without an adjusted revenue are left
    out. Sums are divided by the number of such weekdays in the range, so that a date on which
    a zone had no trips counts as 0. Equal revenues share a rank.
    """
    spark = scored.sparkSession
    slot = ["day_of_week", "hour_of_day"]
    dates = features.hour_spine(spark, start, end).select(F.to_date("hour").alias("date")).distinct()
    weekdays = dates.groupBy(F.weekday("date").alias("weekday")).agg(F.count("*").cast("int").alias("n_dates"))
    measures = {"trips": "trips_per_hour", "revenue": "revenue_per_hour", "risk_adjusted_revenue": "adjusted_revenue_per_hour"}
    sums = (
        scored.where("risk_adjusted_revenue is not null")
        .groupBy(F.weekday("hour").alias("day_of_week"), F.hour("hour").alias("hour_of_day"), "zone_id")
        .agg(F.first("borough").alias("borough"), F.first("zone_name").alias("zone_name"), *[F.sum(name).alias(name) for name in measures])
    )
    shares = sums.join(weekdays, F.col("day_of_week") == F.col("weekday")).select(
        *slot, "zone_id", "borough", "zone_name", "n_dates", *[(F.col(name) / F.col("n_dates")).alias(out) for name, out in measures.items()]
    )
    best_first = Window.partitionBy(*slot).orderBy(F.desc("adjusted_revenue_per_hour"))
    return shares.withColumn("slot_rank", F.rank().over(best_first).cast("bigint"))


def zone_shift_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zones where a driver can expect most in each hour of the week."""
    return shift_ranking(score_jobs.scored_stand_in(spark, data_dir, "zone_shift_ranking"))


ZONE_PAIR_RIDES_SQL = f"""WITH {mart_jobs.VALID_TRIPS_CTE}, rides AS (
  SELECT *, date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60e6 AS minutes,
    CASE WHEN hour(tpep_pickup_datetime) BETWEEN 6 AND 19 THEN 0 ELSE 1 END AS is_night
  FROM valid_trips WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime
)
SELECT PULocationID AS pickup_zone_id, DOLocationID AS dropoff_zone_id, is_night, count(*) AS trips,
  quantile_cont(minutes, 0.5) AS median_minutes, quantile_cont(minutes, 0.9) AS p90_minutes,
  quantile_cont(trip_distance, 0.5) AS median_miles, quantile_cont(total_amount, 0.5) AS median_amount
FROM rides GROUP BY ALL"""


def pair_rides(trips: DataFrame) -> DataFrame:
    """Median duration, distance and amount of valid rides between every two zones, by day and by night.

    Percentiles are exact. Tasks first count equal values, so a busy pair sends one entry for each
    different value.
    """
    minutes = F.timestamp_diff("MICROSECOND", "tpep_pickup_datetime", "tpep_dropoff_datetime") / 60e6
    hour = F.hour("tpep_pickup_datetime")
    rides = filter_valid_trips(trips).where("PULocationID is not null and DOLocationID is not null and tpep_dropoff_datetime > tpep_pickup_datetime")
    return (
        rides.withColumns({"minutes": minutes, "is_night": F.when((hour >= 20) | (hour < 6), 1).otherwise(0)})
        .groupBy(F.col("PULocationID").alias("pickup_zone_id"), F.col("DOLocationID").alias("dropoff_zone_id"), "is_night")
        .agg(
            F.count("*").alias("trips"),
            F.percentile("minutes", 0.5).alias("median_minutes"),
            F.percentile("minutes", 0.9).alias("p90_minutes"),
            F.percentile("trip_distance", 0.5).alias("median_miles"),
            F.percentile("total_amount", 0.5).alias("median_amount"),
        )
    )


def zone_pair_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a ride between two zones usually takes and costs."""
    return pair_rides(marts.load_inputs(spark, data_dir, extended=False).trips)


DEMAND_SPIKES_SQL = f"""WITH {mart_jobs.VALID_TRIPS_CTE}, counted AS (
  SELECT PULocationID AS zone_id, date_trunc('hour', tpep_pickup_datetime) AS hour, count(*) AS n FROM valid_trips
  WHERE PULocationID IS NOT NULL AND tpep_pickup_datetime >= TIMESTAMP '2023-10-01' AND tpep_pickup_datetime < TIMESTAMP '2024-01-01'
  GROUP BY ALL
), panel AS (
  SELECT z.zone_id, h.hour, COALESCE(n, 0) AS trips
  FROM (SELECT DISTINCT zone_id FROM counted) z
  CROSS JOIN (SELECT unnest(generate_series(TIMESTAMP '2023-10-01', TIMESTAMP '2023-12-31 23:00:00', INTERVAL 1 HOUR)) AS hour) h
  LEFT JOIN counted c ON c.zone_id = z.zone_id AND c.hour = h.hour
), usual AS (
  SELECT *, median(trips) OVER (PARTITION BY zone_id, isodow(hour), hour(hour)) AS usual FROM panel
), spread AS (
  SELECT *, greatest(1, median(abs(trips - usual)) OVER (PARTITION BY zone_id, isodow(hour), hour(hour))) AS spread FROM usual
), spikes AS (
  SELECT *, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY zone_id ORDER BY hour) AS stretch
  FROM spread WHERE trips > usual + 5 * spread
)
SELECT zone_id, any_value(Borough) AS borough, any_value(Zone) AS zone_name, min(hour) AS start_hour, max(hour) AS end_hour,
  count(*) AS hours, CAST(sum(trips) AS BIGINT) AS trips, sum(usual) AS usual_trips
FROM spikes LEFT JOIN zone_lookup ON LocationID = zone_id GROUP BY zone_id, stretch"""


def spikes(panel: DataFrame, zones: DataFrame, factor: float = 5) -> DataFrame:
    """Stretches of hours in which a zone has far more trips than usual for the weekday and hour.

    panel has (zone_id, hour, trips) without gaps. Usual is the median of the same zone, weekday
    and hour of day; an hour is a spike when it exceeds that by more than `factor` times the
    median deviation, taken as 1 at least. Spike hours without a gap between them are one row.
    """
    alike = Window.partitionBy("zone_id", F.weekday("hour"), F.hour("hour"))
    marked = (
        panel.select("zone_id", "hour", "trips")
        .withColumn("usual", F.percentile("trips", 0.5).over(alike))
        .withColumn("spread", F.greatest(F.lit(1.0), F.percentile(F.abs(F.col("trips") - F.col("usual")), 0.5).over(alike)))
        .where(F.col("trips") > F.col("usual") + factor * F.col("spread"))
    )
    place = F.row_number().over(Window.partitionBy("zone_id").orderBy("hour"))
    stretches = (
        marked.withColumn("stretch", F.timestamp_add("HOUR", -place, "hour"))
        .groupBy("zone_id", "stretch")
        .agg(
            F.min("hour").alias("start_hour"), F.max("hour").alias("end_hour"), F.count("*").alias("hours"),
            F.sum("trips").alias("trips"), F.sum("usual").alias("usual_trips"),
        )
    )
    names = zones.select(F.col("zone_id").alias("lookup_id"), "borough", "zone_name")
    return stretches.join(names, F.col("zone_id") == F.col("lookup_id"), "left").select(
        "zone_id", "borough", "zone_name", "start_hour", "end_hour", "hours", "trips", "usual_trips"
    )


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusual demand per zone, such as events that no calendar lists."""
    panel = mart_jobs.gap_filled_zone_panel(spark, data_dir)
    return spikes(panel, scans.scan_zone_lookup(spark, scans.table_path(data_dir, "zone_lookup")))
