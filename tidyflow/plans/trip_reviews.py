"""Reviews of the trip table: misspelt zones, unusual fares, and the most trips under way at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyflow.functions.numbers import UNICODE_SPACE_CLASS
from tidyflow.functions.spelling import plain_form
from tidyflow.plans.trip_queries import TRIP_COLUMNS
from tidyflow.session import scratch_path
from tidyflow.sources.tables import read_table

ZONE_COLUMNS = ["pickup_zone", "dropoff_zone"]


def _listed_zones(codes: DataFrame) -> Column:
    """The zone list as one constant array of (pos, value, plain), fetched once by the query itself."""
    zone = F.struct("pos", "value", plain_form(F.col("value")).alias("plain"))
    return codes.filter(F.col("list_name") == "zones").agg(F.collect_set(zone)).scalar()


def _nearest_zone(zone: Column, zones: Column) -> Column:
    """The listed zone that takes the fewest changed characters, at most a third of its length; else the zone itself."""
    plain = plain_form(zone)
    steps = F.transform(
        zones, lambda z: F.struct(F.levenshtein(plain, z["plain"]).alias("steps"), z["pos"], z["value"], F.length(z["plain"]).alias("size"))
    )
    near = F.array_min(F.filter(steps, lambda z: z["steps"] * 3 <= z["size"]))
    listed = F.exists(zones, lambda z: z["value"] == zone)
    return F.when(zone.isNull() | listed, zone).otherwise(F.coalesce(near["value"], zone))


def repair_zones(trips: DataFrame, codes: DataFrame) -> DataFrame:
    """Every trip, its misspelt zones replaced by the nearest listed one.

    Spellings are compared without regard to ASCII case and surplus white
    space; of zones equally near, the first in the list is taken.  Repairing
    the result again changes nothing.  No row moves: each task compares its
    own misspelt values with the list.
    """
    listed = trips.withColumn("__zones", _listed_zones(codes))
    return listed.withColumns({c: _nearest_zone(F.col(c), F.col("__zones")) for c in ZONE_COLUMNS}).drop("__zones")


def zone_replacements(trips: DataFrame, codes: DataFrame) -> DataFrame:
    """Per column and spelling that is not listed: its ``replacement``, null if it is unknown and stays, and its trips."""
    spelt = trips.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in ZONE_COLUMNS])).alias("z"))
    counted = spelt.groupBy("z.column_name", "z.spelling").agg(F.count(F.lit(1)).alias("trips")).filter("spelling IS NOT NULL")
    zones = F.col("zones")
    found = counted.withColumn("zones", _listed_zones(codes)).filter(~F.exists(zones, lambda z: z["value"] == F.col("spelling")))
    nearest = _nearest_zone(F.col("spelling"), zones)
    return found.select("column_name", "spelling", F.nullif(nearest, F.col("spelling")).alias("replacement"), "trips")


def zone_spelling_repair_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the repaired trip table to a new folder and read it."""
    path = path or scratch_path(spark, "trips-repaired")
    trips = read_table(spark, tables_dir, "trips").select(*TRIP_COLUMNS)
    repair_zones(trips, read_table(spark, tables_dir, "code_lists")).write.parquet(path)
    return spark.read.parquet(path)


def zone_replacements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spellings that the repair replaces, and those it leaves as unknown."""
    return zone_replacements(read_table(spark, tables_dir, "trips"), read_table(spark, tables_dir, "code_lists"))


def _plain_sql(text: str) -> str:
    spaced = f"regexp_replace(regexp_replace({text}, '^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$', '', 'g'), '{UNICODE_SPACE_CLASS}+', ' ', 'g')"
    return f"translate({spaced}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


_REPAIRS_SQL = f"""
WITH zones AS (SELECT DISTINCT pos, value, {_plain_sql("value")} AS plain FROM code_lists WHERE list_name = 'zones'),
spelt AS (SELECT pickup_zone AS zone FROM trips UNION SELECT dropoff_zone FROM trips),
repairs AS (
  SELECT zone, value FROM spelt, zones
  WHERE zone NOT IN (SELECT value FROM zones) AND levenshtein({_plain_sql("zone")}, plain) * 3 <= length(plain)
  QUALIFY row_number() OVER (PARTITION BY zone ORDER BY levenshtein({_plain_sql("zone")}, plain), pos) = 1
)
"""

ZONE_SPELLING_REPAIR_SQL = _REPAIRS_SQL + """
SELECT trips.* REPLACE (coalesce(p.value, pickup_zone) AS pickup_zone, coalesce(d.value, dropoff_zone) AS dropoff_zone)
FROM trips LEFT JOIN repairs p ON p.zone = pickup_zone LEFT JOIN repairs d ON d.zone = dropoff_zone
"""

ZONE_REPLACEMENTS_SQL = _REPAIRS_SQL + """
SELECT column_name, spelling, repairs.value AS replacement, COUNT(*) AS trips FROM (
  SELECT 'pickup_zone' AS column_name, pickup_zone AS spelling FROM trips
  UNION ALL SELECT 'dropoff_zone', dropoff_zone FROM trips
) LEFT JOIN repairs ON zone = spelling
WHERE spelling NOT IN (SELECT value FROM zones) GROUP BY ALL
"""


def median_of_counts(counts: DataFrame, keys: list[str], value: str, times: str) -> DataFrame:
    """The exact ``median`` per key of values that occur ``times`` times each.

    For an even number of values it is the mean of the two middle ones.  A
    key's values are put in order once each, however often they occur.
    """
    total = F.sum(times).over(Window.partitionBy(*keys))
    upto = F.sum(times).over(Window.partitionBy(*keys).orderBy(value))
    placed = counts.select(*keys, value, times, upto.alias("upto"), total.alias("total"))
    holds = lambda extra: F.max(F.when(F.floor((F.col("total") + extra) / 2).between(F.col("upto") - F.col(times) + 1, F.col("upto")), F.col(value)))
    return placed.groupBy(*keys).agg(((holds(1) + holds(2)) * F.lit(0.5).cast("decimal(2,1)")).alias("median"))


def zone_pair_anomalies(trips: DataFrame, k: int = 5) -> DataFrame:
    """Trips whose fare is more than ``k`` times the usual gap away from the usual fare of their zone pair.

    The usual fare is the pair's median, the usual gap the median distance
    from it; both are exact.  Trips with a null zone or fare take no part.
    The medians come from one row per pair and fare, so a busy pair costs no
    more than a quiet one; the table of pairs is written, so that Spark knows
    its size and sends it to the trips if it is small.
    """
    priced = trips.select("trip_id", *ZONE_COLUMNS, "fare_amount").dropna(subset=[*ZONE_COLUMNS, "fare_amount"])
    fares = priced.groupBy(*ZONE_COLUMNS, "fare_amount").agg(F.count(F.lit(1)).alias("times"))
    usual = median_of_counts(fares, ZONE_COLUMNS, "fare_amount", "times").withColumn("usual_fare", F.col("median").cast("decimal(11,3)")).drop("median")
    apart = F.abs(F.col("fare_amount") - F.col("usual_fare"))
    gaps = fares.join(usual, ZONE_COLUMNS).groupBy(*ZONE_COLUMNS, "usual_fare", apart.alias("gap")).agg(F.sum("times").alias("times"))
    spread = median_of_counts(gaps, [*ZONE_COLUMNS, "usual_fare"], "gap", "times")
    path = scratch_path(trips.sparkSession, "usual-fares")
    spread.select(*ZONE_COLUMNS, "usual_fare", F.col("median").cast("decimal(13,4)").alias("usual_gap")).write.parquet(path)
    return (
        priced.join(trips.sparkSession.read.parquet(path), ZONE_COLUMNS)
        .filter(apart > F.col("usual_gap") * k)
        .select("trip_id", *ZONE_COLUMNS, "fare_amount", "usual_fare", "usual_gap")
    )


def zone_pair_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_pair_anomalies(read_table(spark, tables_dir, "trips"))


ZONE_PAIR_ANOMALIES_SQL = """
WITH priced AS (
  SELECT trip_id, pickup_zone, dropoff_zone, fare_amount FROM trips
  WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL AND fare_amount IS NOT NULL
), fares AS (
  SELECT *, row_number() OVER (pair ORDER BY fare_amount) AS place, COUNT(*) OVER pair AS n
  FROM priced WINDOW pair AS (PARTITION BY pickup_zone, dropoff_zone)
), usual AS (
  SELECT pickup_zone, dropoff_zone, CAST(SUM(fare_amount) * 1.0 / COUNT(*) AS DECIMAL(11,3)) AS usual_fare
  FROM fares WHERE place IN ((n + 1) // 2, (n + 2) // 2) GROUP BY ALL
), gaps AS (
  SELECT *, abs(fare_amount - usual_fare) AS gap,
         row_number() OVER (PARTITION BY pickup_zone, dropoff_zone ORDER BY abs(fare_amount - usual_fare)) AS gap_place
  FROM fares JOIN usual USING (pickup_zone, dropoff_zone)
), spread AS (
  SELECT pickup_zone, dropoff_zone, CAST(SUM(gap) * 1.0 / COUNT(*) AS DECIMAL(13,4)) AS usual_gap
  FROM gaps WHERE gap_place IN ((n + 1) // 2, (n + 2) // 2) GROUP BY ALL
)
SELECT trip_id, pickup_zone, dropoff_zone, fare_amount, usual_fare, usual_gap
FROM gaps JOIN spread USING (pickup_zone, dropoff_zone) WHERE gap > 5 * usual_gap
"""


def trips_under_way(trips: DataFrame) -> DataFrame:
    """Per pickup zone, the most trips under way at one moment, and from when until when.

    A trip is under way from its pickup up to its dropoff; trips without both
    times in that order take no part.  Starts and ends are added up per
    moment, then swept in time order, one hour of one zone at a time: the
    hours' totals say how many trips each hour takes over from those before.
    So the busiest zone is spread over as many tasks as it has hours.
    """
    valid = trips.filter("dropoff_datetime > pickup_datetime")
    steps = F.array(
        F.struct(F.col("pickup_datetime").alias("moment"), F.lit(1).alias("step")),
        F.struct(F.col("dropoff_datetime").alias("moment"), F.lit(-1).alias("step")),
    )
    moments = (
        valid.select(F.col("pickup_zone").alias("zone"), F.inline(steps))
        .groupBy("zone", "moment")
        .agg(F.sum("step").alias("step"))
        .filter("step <> 0")
        .withColumn("hour", F.struct(F.to_date("moment").alias("day"), F.hour("moment").alias("hour")))
    )
    by_hour = Window.partitionBy("zone").orderBy("hour")
    hours = moments.groupBy("zone", "hour").agg(F.sum("step").alias("step"), F.min("moment").alias("first")).select(
        F.col("zone").alias("in_zone"),
        F.col("hour").alias("in_hour"),
        (F.sum("step").over(by_hour) - F.col("step")).alias("taken_over"),
        F.lead("first").over(by_hour).alias("next_hour"),
    )
    within = Window.partitionBy("zone", "hour").orderBy("moment")
    level = F.col("taken_over") + F.sum("step").over(within)
    until = F.coalesce(F.lead("moment").over(within), F.col("next_hour"))
    levels = moments.join(hours, F.col("zone").eqNullSafe(F.col("in_zone")) & (F.col("hour") == F.col("in_hour"))).select(
        "zone", F.struct((-level).alias("level"), F.col("moment"), until.alias("until")).alias("at")
    )
    counts = valid.groupBy("pickup_zone").agg(F.count(F.lit(1)).alias("trips"))
    peaks = levels.groupBy("zone").agg(F.min("at").alias("at"))
    return counts.join(peaks, F.col("pickup_zone").eqNullSafe(F.col("zone"))).select(
        "pickup_zone", "trips", (-F.col("at.level")).alias("peak"), F.col("at.moment").alias("peak_from"), F.col("at.until").alias("peak_until")
    )


def trips_under_way_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips_under_way(read_table(spark, tables_dir, "trips"))


TRIPS_UNDER_WAY_SQL = """
WITH valid AS (SELECT * FROM trips WHERE dropoff_datetime > pickup_datetime),
moments AS (
  SELECT zone, moment, SUM(step) AS step FROM (
    SELECT pickup_zone AS zone, pickup_datetime AS moment, 1 AS step FROM valid
    UNION ALL SELECT pickup_zone, dropoff_datetime, -1 FROM valid
  ) GROUP BY ALL HAVING SUM(step) <> 0
), levels AS (
  SELECT zone, moment, SUM(step) OVER w AS peak, lead(moment) OVER w AS next FROM moments
  WINDOW w AS (PARTITION BY zone ORDER BY moment)
), peaks AS (SELECT * FROM levels QUALIFY row_number() OVER (PARTITION BY zone ORDER BY peak DESC, moment) = 1)
SELECT pickup_zone, trips, CAST(peak AS BIGINT) AS peak, moment AS peak_from, next AS peak_until
FROM (SELECT pickup_zone, COUNT(*) AS trips FROM valid GROUP BY ALL)
JOIN peaks ON zone IS NOT DISTINCT FROM pickup_zone
"""
