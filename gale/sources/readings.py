"""Plant readings as landed in monthly files: selection, repeat removal, value parsing and hourly rollup.

Raw readings are the large input. They are shuffled once, by local hour, so a hot area or plant
never lands in a single task: repeats are resolved per ``(ceg, din_instante)`` and hours are added up
where they lie. The batch merge is a hash aggregation with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.functions.text import canon, decimal_comma_as_point
from gale.functions.timecols import READINGS_OFFSET, local_text_to_utc
from gale.session import limit_scan_size
from gale.sources.tables import load

# Plant type text of wind plants, with a precomposed É (a decomposed accent does not match).
WIND_TYPE = "EOLIELÉTRICA"
SOLAR_TYPE = "FOTOVOLTAICA"

READING_COLUMNS = ["din_instante", "nom_estado", "nom_tipousina", "ceg", "val_geracao", "arquivo_mes", "dat_carga"]

# Readings that a task resolves at most, about; each takes some 300 bytes of its memory, many times its size in a shuffle.
TASK_READINGS = 1 << 18
# Bytes of files that a task reads at most. A reading takes some 7 bytes there, and 120 while it waits to be shuffled.
SCAN_BYTES = 32 << 20


def landing_order() -> F.Column:
    """One 64-bit key ordering copies of a reading: its monthly file first, then its landing second."""
    month = F.replace("arquivo_mes", F.lit("-"), F.lit("")).try_cast("long")
    return month * F.lit(1 << 32) + F.unix_seconds("dat_carga")


def area_id(c: str = "area_code") -> F.Column:
    """A 64-bit id of an area code, so repeat resolution carries only fixed-width values."""
    return F.xxhash64(F.col(c))


def of_types(readings: DataFrame, plant_types: tuple[str, ...]) -> DataFrame:
    """Readings of the plant types; only labels that are not spelled exactly so are cleaned before they are compared."""
    label = F.col("nom_tipousina")
    return readings.where(label.isin(*plant_types) | canon(label).isin(*plant_types))


def in_areas(readings: DataFrame, areas: DataFrame) -> DataFrame:
    """Readings whose state is one of ``areas``, with its id as ``_aid``.

    Nearly all labels are spelled like the area's own clean one, so they are matched as they are, and only the rest
    is cleaned first: that costs more than reading the row.
    """
    dim = areas.select(canon("nom_estado").alias("_estado"), area_id().alias("_aid"))
    exact = readings.join(dim.select(F.col("_estado").alias("nom_estado"), F.col("_aid").alias("_exact")), "nom_estado", "left")
    rest = exact.withColumn("_estado", F.when(F.col("_exact").isNull(), canon("nom_estado"))).join(dim, "_estado", "left")
    return rest.withColumn("_aid", F.coalesce("_exact", "_aid")).where(F.col("_aid").isNotNull())


def _tasks(readings: DataFrame) -> int:
    """Number of tasks that resolve copies without spilling, however many readings there are."""
    return max(readings.sparkSession.sparkContext.defaultParallelism, -(-readings.count() // TASK_READINGS))


def first_copies(readings: DataFrame, areas: DataFrame, plant_types: tuple[str, ...]) -> DataFrame:
    """One reading per plant and local hour (and type, given several), with its parsed ``value`` and area id.

    Rows are brought together by hour, as landed, before copies are resolved. Few plant-hours have copies, so a partial
    aggregate ahead of the shuffle would hold nearly every row of its file in memory and spill; and with whole hours in
    one place, their sums need no second pass over the readings. The number of tasks follows the number of readings:
    left to adaptive execution, which goes by compressed size, a task would get more than its memory holds. Scans are
    kept small for the same reason.
    """
    limit_scan_size(readings.sparkSession, SCAN_BYTES)
    several = [canon("nom_tipousina").alias("plant_type")] if len(plant_types) > 1 else []
    keys = ["din_instante", "ceg", *(["plant_type"] if several else [])]
    rows = (in_areas(of_types(readings, plant_types), areas)
            .select("din_instante", "ceg", *several, "val_geracao", "dat_carga", "_aid", landing_order().alias("_order"))
            .repartition(_tasks(readings), "din_instante"))
    parsed = rows.withColumn("value", decimal_comma_as_point("val_geracao"))
    return parsed.groupBy(*keys).agg(*[F.min_by(c, "_order").alias(n) for c, n in (("value", "value"), ("dat_carga", "landed"), ("_aid", "_aid"))])


def named(rows: DataFrame, areas: DataFrame, offset: str = READINGS_OFFSET) -> DataFrame:
    """``rows`` with ``area_code`` in place of the area's id, and the UTC hour ``ts``."""
    names = areas.select(area_id().alias("_aid"), "area_code")
    return rows.join(names, "_aid").drop("_aid").withColumn("ts", local_text_to_utc("din_instante", offset))


def wind_readings(readings: DataFrame, areas: DataFrame, plant_types: tuple[str, ...] = (WIND_TYPE,),
                  offset: str = READINGS_OFFSET) -> DataFrame:
    """Kept wind readings: one per plant and local hour, with ``area_code``, UTC ``ts``, parsed ``value`` and
    the time ``landed``. Given several plant types, one per type, plant and hour, with its ``plant_type``.

    Of the copies of a plant-hour the earliest file wins, then the earliest landing (rows of
    one file, plant and hour are copies). ``min_by`` over fixed-width values (exact decimal,
    64-bit area id, 64-bit order) keeps the resolution a hash aggregate without a sort of the raw rows.
    """
    several = ["plant_type"] if len(plant_types) > 1 else []
    return named(first_copies(readings, areas, plant_types), areas, offset).select(
        "area_code", "ceg", "din_instante", *several, "ts", "value", "landed")


def complete_rollup(kept: DataFrame, keys: tuple[str, ...] = ("area_code",)) -> DataFrame:
    """Sum plants per series and hour, dropping every hour in which a kept reading lacks a value.

    One aggregate counts rows and values together; an hour survives only when they agree.
    An absent plant row goes unnoticed, as in the landed files.
    """
    return _complete(kept.select(*keys, "ts", "value", F.lit(1).alias("plants"), F.col("value").isNotNull().cast("int").alias("_valued")), keys)


def _complete(parts: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Add up partial sums and counts per series and hour, and keep hours with as many values as readings."""
    return (parts.groupBy(*keys, "ts")
            .agg(F.sum("value").cast("double").alias("wind_generation_mw"), F.sum("plants").alias("plants"), F.sum("_valued").alias("_valued"))
            .where(F.col("plants") == F.col("_valued"))
            .select(*keys, "ts", "wind_generation_mw", "plants"))


def rollup_readings(readings: DataFrame, areas: DataFrame, plant_types: tuple[str, ...] = (WIND_TYPE,)) -> DataFrame:
    """:func:`complete_rollup` of :func:`wind_readings`, by area (and type, given several).

    Hours are added up under the local text and area id that readings carry; only the sums get names and UTC hours.
    """
    several = ("plant_type",) if len(plant_types) > 1 else ()
    hours = first_copies(readings, areas, plant_types).groupBy("_aid", "din_instante", *several).agg(
        F.sum("value").alias("value"), F.count(F.lit(1)).alias("plants"), F.count("value").alias("_valued"))
    return _complete(named(hours, areas), ("area_code", *several))


def load_readings(spark: SparkSession, root: str, since_local: str | None = None,
                  until_local: str | None = None) -> DataFrame:
    """Readings with local hour in ``[since_local, until_local)`` (``'YYYY-MM-DD HH:MM:SS'`` text).

    The text sorts like the clock, so the bounds are plain string comparisons that reach the
    Parquet scan and skip row groups outside the range.
    """
    df = load(spark, root, "plant_readings", READING_COLUMNS)
    if since_local:
        df = df.where(F.col("din_instante") >= since_local)
    if until_local:
        df = df.where(F.col("din_instante") < until_local)
    return df


def hourly_rollup(spark: SparkSession, root: str, since_local: str | None = None,
                  until_local: str | None = None) -> DataFrame:
    """Hourly wind generation per area from raw plant readings (optionally one local range)."""
    readings = load_readings(spark, root, since_local, until_local)
    areas = load(spark, root, "areas", ["area_code", "nom_estado"])
    return rollup_readings(readings, areas)


def incomplete_hour_report(spark: SparkSession, root: str) -> DataFrame:
    """Per area and local month: kept readings, readings without a value, and hours dropped or kept."""
    readings = load(spark, root, "plant_readings", READING_COLUMNS)
    areas = load(spark, root, "areas", ["area_code", "nom_estado"])
    kept = wind_readings(readings, areas).withColumn("month", F.substring("din_instante", 1, 7))
    per_hour = (kept.groupBy("area_code", "month", "ts")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("value").isNull()).alias("missing")))
    return (per_hour.groupBy("area_code", "month")
            .agg(F.sum("n").alias("readings"),
                 F.sum("missing").alias("missing_values"),
                 F.count_if(F.col("missing") > 0).alias("dropped_hours"),
                 F.count_if(F.col("missing") == 0).alias("kept_hours")))


def merge_batches(readings: DataFrame) -> DataFrame:
    """One row per plant and local hour across all monthly files, first file winning.

    ``copies`` counts the rows of that plant-hour; ``revised`` is true when another row carries a
    different value text (NULL equal to NULL). ``min``/``max`` and counts replace a distinct
    aggregate, so the whole merge is one partial-aggregated shuffle.
    """
    keys = ("ceg", "din_instante")
    agg = readings.groupBy(*keys).agg(
        F.min(F.struct("arquivo_mes", "dat_carga", "val_geracao")).alias("_w"),
        F.count(F.lit(1)).alias("copies"),
        F.count("val_geracao").alias("_valued"),
        F.min("val_geracao").alias("_lo"),
        F.max("val_geracao").alias("_hi"),
    )
    revised = (F.col("_lo") != F.col("_hi")) | ((F.col("_valued") > 0) & (F.col("_valued") < F.col("copies")))
    return agg.select(
        "ceg", "din_instante", F.col("_w.arquivo_mes").alias("arquivo_mes"),
        F.col("_w.val_geracao").alias("val_geracao"), F.col("_w.dat_carga").alias("dat_carga"),
        "copies", F.coalesce(revised, F.lit(False)).alias("revised"),
    )


def readings_batch_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merged readings of every plant type and area."""
    return merge_batches(load(spark, root, "plant_readings", ["ceg", "din_instante", "arquivo_mes",
                                                               "val_geracao", "dat_carga"]))


def write_merged_readings(merged: DataFrame, path: str) -> None:
    """Write merged readings partitioned by local month; a rerun replaces exactly the months it
    writes (dynamic partition overwrite), so rerunning over the same files gives the same table."""
    spark = merged.sparkSession
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (merged.withColumn("month", F.substring("din_instante", 1, 7))
         .repartition("month", "ceg")
         .sortWithinPartitions("ceg", "din_instante")
         .write.mode("overwrite").partitionBy("month").parquet(path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


# DuckDB statement of the same results, over the landed tables registered as views.
WIND_READINGS_SQL = r"""
SELECT area_code, ceg, din_instante,
       strptime(din_instante, '%Y-%m-%d %H:%M:%S') + INTERVAL 3 HOUR AS ts,
       CASE WHEN regexp_full_match(replace(regexp_replace(val_geracao, '^\s+|\s+$', '', 'g'), ',', '.'),
                                   '-?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(replace(regexp_replace(val_geracao, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(38, 9))
       END AS value
FROM (
  SELECT p.*, a.area_code,
         row_number() OVER (PARTITION BY p.ceg, p.din_instante ORDER BY p.arquivo_mes, p.dat_carga) AS rn
  FROM plant_readings p
  JOIN areas a ON upper(regexp_replace(p.nom_estado, '^\s+|\s+$', '', 'g'))
                = upper(regexp_replace(a.nom_estado, '^\s+|\s+$', '', 'g'))
  WHERE upper(regexp_replace(p.nom_tipousina, '^\s+|\s+$', '', 'g')) = 'EOLIELÉTRICA'
) WHERE rn = 1
"""

HOURLY_ROLLUP_SQL = f"""
SELECT area_code, ts, CAST(sum(value) AS DOUBLE) AS wind_generation_mw, count(*) AS plants
FROM ({WIND_READINGS_SQL}) GROUP BY area_code, ts HAVING count(*) = count(value)
"""

INCOMPLETE_HOUR_REPORT_SQL = f"""
SELECT area_code, month, sum(n) AS readings, sum(missing) AS missing_values,
       count(*) FILTER (WHERE missing > 0) AS dropped_hours, count(*) FILTER (WHERE missing = 0) AS kept_hours
FROM (SELECT area_code, substr(din_instante, 1, 7) AS month, ts, count(*) AS n,
             count(*) FILTER (WHERE value IS NULL) AS missing
      FROM ({WIND_READINGS_SQL}) GROUP BY ALL)
GROUP BY area_code, month
"""

READINGS_BATCH_MERGE_SQL = """
WITH g AS (
  SELECT ceg, din_instante, count(*) AS copies,
         count(DISTINCT coalesce(val_geracao, chr(0))) > 1 AS revised
  FROM plant_readings GROUP BY ceg, din_instante
), f AS (
  SELECT * FROM (
    SELECT ceg, din_instante, arquivo_mes, val_geracao, dat_carga,
           row_number() OVER (PARTITION BY ceg, din_instante ORDER BY arquivo_mes, dat_carga) AS rn
    FROM plant_readings) WHERE rn = 1
)
SELECT f.ceg, f.din_instante, f.arquivo_mes, f.val_geracao, timezone('UTC', f.dat_carga) AS dat_carga,
       g.copies, g.revised
FROM f JOIN g USING (ceg, din_instante)
"""
