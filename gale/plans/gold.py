"""The gold table: hourly weather joined to generation and to capacity known at the time, with
target capacity factor and nine causal features; and the ingestion jobs that audit and write it.

Plan shape: the readings rollup and the weather choice are both hash aggregates on
``(area_code, ts)``, so their inner join reuses that partitioning; checkpoints are a small
broadcast side; the only other exchange is the per-area window of the rolling mean, whose
input is already one row per area-hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.functions.features import GOLD_COLUMNS, capacity_factor, cyclic, wind_temp_ratio
from gale.operators.asof import asof_join
from gale.operators.windows import rolling_mean
from gale.session import cut_lineage
from gale.sources import capacity, readings, weather
from gale.sources.tables import load


def add_features(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Ratio, cyclic time and the 3-hour causal rolling mean of wind speed over the rows given."""
    keys = keys or ["area_code"]
    cyc = cyclic("ts")
    return df.select(
        "*",
        wind_temp_ratio().alias("wind_temp_ratio"),
        *[c.alias(n) for n, c in cyc.items()],
        rolling_mean("wind_speed_100m", keys).alias("wind_speed_roll_mean_3h"),
    )


def attach_capacity(df: DataFrame, intervals: DataFrame) -> DataFrame:
    """Capacity known at each hour (see :func:`gale.operators.asof.asof_join`)."""
    return asof_join(df, intervals)


def build_gold(weather_hourly: DataFrame, hourly: DataFrame, checkpoints: DataFrame, areas: DataFrame,
               keep_ts: F.Column | None = None) -> DataFrame:
    """Gold rows from validated weather, complete hourly generation and checkpoints.

    Areas whose checkpoints break a rule are left out; rows before an area's first
    availability are dropped; ``keep_ts`` optionally restricts the hours before the rolling
    mean is taken, so a restricted run starts cold.
    """
    ok_states = capacity.valid_states(checkpoints, areas).withColumnRenamed("state", "area_code")
    joined = weather_hourly.join(hourly.select("area_code", "ts", "wind_generation_mw"), ["area_code", "ts"])
    joined = joined.join(ok_states, "area_code", "left_semi")
    if keep_ts is not None:
        joined = joined.where(keep_ts)
    cap = attach_capacity(joined, capacity.capacity_intervals(checkpoints)).where(F.col("covered"))
    with_target = cap.withColumn("target_fc", capacity_factor())
    return add_features(with_target).select(*GOLD_COLUMNS)


def gold_inputs(spark: SparkSession, root: str, months: list[str] | None = None
                ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(validated weather, hourly generation, checkpoints, areas) from the landed tables.

    With ``months`` (consecutive local ``YYYY-MM``), both large inputs are read only for that
    span, with bounds the Parquet scan can use.
    """
    if months:
        import datetime as dt
        y, m = map(int, months[0].split("-"))
        ly, lm = map(int, months[-1].split("-"))
        ly, lm = (ly + 1, 1) if lm == 12 else (ly, lm + 1)
        first, last = dt.datetime(y, m, 1), dt.datetime(ly, lm, 1)
        epoch = lambda t: int((t + dt.timedelta(hours=3) - dt.datetime(1970, 1, 1)).total_seconds())
        w = weather.weather_landing(spark, root, epoch(first), epoch(last))
        h = readings.hourly_rollup(spark, root, first.strftime("%Y-%m-%d %H:%M:%S"), last.strftime("%Y-%m-%d %H:%M:%S"))
        return w, h, capacity.load_checkpoints(spark, root), load(spark, root, "areas")
    w = weather.weather_landing(spark, root)
    h = readings.hourly_rollup(spark, root)
    return w, h, capacity.load_checkpoints(spark, root), load(spark, root, "areas")


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The gold table over the whole landed history."""
    return build_gold(*gold_inputs(spark, root))


def capacity_asof(spark: SparkSession, root: str) -> DataFrame:
    """Capacity publicly known at every hourly-generation row."""
    h = readings.hourly_rollup(spark, root).select("area_code", "ts")
    out = attach_capacity(h, capacity.capacity_intervals(capacity.load_checkpoints(spark, root)))
    return out.select("area_code", "ts", "capacity_mw", "available_from", "edition", "covered")


# DuckDB statements of the same results, over the landed tables registered as views.
CAPACITY_ASOF_SQL = f"""
SELECT h.area_code, h.ts, iv.capacity_mw, iv.available_from, iv.edition, iv.state IS NOT NULL AS covered
FROM ({readings.HOURLY_ROLLUP_SQL}) h
LEFT JOIN ({capacity.CAPACITY_INTERVALS_SQL}) iv
  ON h.area_code = iv.state AND h.ts >= iv.valid_from AND (iv.valid_to IS NULL OR h.ts < iv.valid_to)
"""


def gold_sql(weather_sql: str, hourly_sql: str, ts_filter: str = "TRUE") -> str:
    """DuckDB statement of :func:`build_gold` over given weather and hourly statements."""
    return f"""
WITH ok AS (SELECT state FROM ({capacity.CHECKPOINT_VALIDATE_SQL}) GROUP BY state HAVING sum(violations) = 0),
j AS (SELECT w.area_code, w.ts, w.temperature_2m, w.wind_speed_100m, w.wind_direction_100m, h.wind_generation_mw
      FROM ({weather_sql}) w JOIN ({hourly_sql}) h USING (area_code, ts)
      WHERE w.area_code IN (SELECT state FROM ok) AND ({ts_filter})),
c AS (SELECT j.*, iv.capacity_mw FROM j JOIN ({capacity.CAPACITY_INTERVALS_SQL}) iv
      ON j.area_code = iv.state AND j.ts >= iv.valid_from AND (iv.valid_to IS NULL OR j.ts < iv.valid_to))
SELECT area_code, ts, temperature_2m, wind_speed_100m, wind_direction_100m, wind_generation_mw, capacity_mw,
  CASE WHEN capacity_mw = 0 OR wind_generation_mw IS NULL THEN NULL
       ELSE least(greatest(wind_generation_mw / capacity_mw, 0), 1) END AS target_fc,
  CASE WHEN temperature_2m + 0.1 = 0 THEN NULL ELSE wind_speed_100m / (temperature_2m + 0.1) END AS wind_temp_ratio,
  sin(2 * pi() * hour(ts) / 24.0) AS hour_sin, cos(2 * pi() * hour(ts) / 24.0) AS hour_cos,
  sin(2 * pi() * month(ts) / 12.0) AS month_sin, cos(2 * pi() * month(ts) / 12.0) AS month_cos,
  avg(wind_speed_100m) OVER (PARTITION BY area_code ORDER BY epoch_us(ts)
                             RANGE BETWEEN 10799999999 PRECEDING AND CURRENT ROW) AS wind_speed_roll_mean_3h
FROM c
"""


FEATURE_TABLE_SQL = gold_sql(weather.WEATHER_LANDING_SQL, readings.HOURLY_ROLLUP_SQL)


# --- ingestion jobs ---------------------------------------------------------------------

def _reason(df: DataFrame, reason: str) -> DataFrame:
    """``area_code, month, reason``; the month is NULL where the reason concerns the whole range."""
    month = F.col("month") if "month" in df.columns else F.lit(None).cast("string").alias("month")
    return df.select("area_code", month).distinct().withColumn("reason", F.lit(reason))


def _month_range(first: str, last: str) -> list[str]:
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def gold_for_months(spark: SparkSession, root: str, months: list[str], cold_start: bool,
                    reject_uncovered: bool) -> tuple[DataFrame, DataFrame]:
    """Gold rows of the given local months and the areas rejected, with months and reasons.

    An area is rejected when a month is not closed, a month's weather-generation join is empty,
    its checkpoints break a rule, (optionally) a row is not covered by a checkpoint, or the
    audit fails. ``cold_start`` restricts rows to the months before the rolling mean. Otherwise the hourly tables span
    the whole history, and since every check reads them, they are written once.
    """
    from gale.operators.audit import audit_gold
    from gale.operators.periods import month_closure
    from gale.functions.timecols import local_month

    w, h, cps, areas = gold_inputs(spark, root, months if cold_start else None)
    if not cold_start:
        w, h = cut_lineage(w), cut_lineage(h)
    month_col = local_month("ts")
    closure = month_closure(h, ["area_code"]).where(F.col("month").isin(*months))
    wanted = areas.select("area_code", F.explode(F.array(*[F.lit(m) for m in months])).alias("month"))
    not_closed = wanted.join(closure.where("closed"), ["area_code", "month"], "left_anti")
    joined = w.join(h.select("area_code", "ts"), ["area_code", "ts"]).where(month_col.isin(*months))
    empty_join = wanted.join(joined.select("area_code", month_col.alias("month")).distinct(), ["area_code", "month"], "left_anti")
    bad_cp = areas.select("area_code").join(
        capacity.valid_states(cps, areas).withColumnRenamed("state", "area_code"), "area_code", "left_anti")
    rejected = (_reason(not_closed, "MONTH_NOT_CLOSED")
                .unionByName(_reason(empty_join, "EMPTY_JOIN")).unionByName(_reason(bad_cp, "CHECKPOINTS_INVALID")))
    if reject_uncovered:
        iv = capacity.capacity_intervals(cps)
        unc = asof_join(joined.select("area_code", "ts"), iv, values=()).where(~F.col("covered"))
        rejected = rejected.unionByName(_reason(unc, "UNCOVERED_ROWS"))
    keep = month_col.isin(*months) if cold_start else None
    gold = build_gold(w, h, cps, areas, keep_ts=keep)
    if not cold_start:
        gold = gold.where(month_col.isin(*months))
    gold = gold.join(rejected.select("area_code").distinct(), "area_code", "left_anti")
    audit = audit_gold(gold, cps)
    rejected = rejected.unionByName(_reason(audit.where(~F.col("passed")), "AUDIT_FAILED"))
    gold = gold.join(audit.where(F.col("passed")).select("area_code"), "area_code", "left_semi")
    return gold, rejected.distinct()


def ingest_month_rows(spark: SparkSession, root: str, year: int = 2026, month: int = 9) -> tuple[DataFrame, DataFrame]:
    """Gold rows of one closed local month, built cold, and the rejected areas."""
    return gold_for_months(spark, root, [f"{year:04d}-{month:02d}"], cold_start=True, reject_uncovered=True)


def ingest_month(spark: SparkSession, root: str, year: int = 2026, month: int = 9) -> DataFrame:
    """Monthly ingestion of every area whose month is closed, covered and audited."""
    return ingest_month_rows(spark, root, year, month)[0]


def landed_months(spark: SparkSession, root: str) -> list[str]:
    """Local months present in the readings (a small distinct list)."""
    r = load(spark, root, "plant_readings", ["din_instante"])
    return sorted(x[0] for x in r.select(F.substring("din_instante", 1, 7)).distinct().collect())


def backfill_rows(spark: SparkSession, root: str, first_month: str | None = None,
                  last_month: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Gold rows from ``first_month`` to ``last_month`` (default: the first landed month through the
    month before the latest, which is still landing), rolling once over the range."""
    if first_month is None or last_month is None:
        present = landed_months(spark, root)
        first_month = first_month or present[0]
        last_month = last_month or (present[-2] if len(present) > 1 else present[-1])
    months = _month_range(first_month, last_month)
    return gold_for_months(spark, root, months, cold_start=False, reject_uncovered=False)


def historical_backfill(spark: SparkSession, root: str, first_month: str | None = None,
                        last_month: str | None = None) -> DataFrame:
    """The audited gold snapshot of the whole landed history."""
    return backfill_rows(spark, root, first_month, last_month)[0]


def write_gold(rows: DataFrame, path: str, replace_months: bool = True) -> None:
    """Write gold rows partitioned by local month, sorted by area and hour within each file.

    With ``replace_months`` only the months present in ``rows`` are replaced (dynamic partition
    overwrite), so rerunning a month never duplicates it; otherwise the folder must be new.
    """
    from gale.functions.timecols import local_month
    spark = rows.sparkSession
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic" if replace_months else "static")
    try:
        (rows.withColumn("month", local_month("ts")).repartition("month", "area_code").sortWithinPartitions("area_code", "ts")
         .write.mode("overwrite" if replace_months else "errorifexists").partitionBy("month").parquet(path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def replace_month(rows: DataFrame, path: str, month: str) -> None:
    """Replace one local month of a gold table by ``rows``, also when no row is left for it."""
    (rows.repartition("area_code").sortWithinPartitions("area_code", "ts")
     .write.mode("overwrite").parquet(f"{path}/month={month}"))


def ingest_month_job(spark: SparkSession, root: str, gold_path: str, year: int, month: int) -> dict:
    """Build, audit and write one month of gold; return the rejected areas with their reasons."""
    rows, rejected = ingest_month_rows(spark, root, year, month)
    replace_month(rows, gold_path, f"{year:04d}-{month:02d}")
    return {"month": f"{year:04d}-{month:02d}", "rejected": [r.asDict() for r in rejected.collect()]}


def backfill_job(spark: SparkSession, root: str, out: str, name: str, first_month: str | None = None,
                 last_month: str | None = None) -> dict:
    """Write one named snapshot, partitioned by month; Spark's commit marks it complete only at the end."""
    rows, rejected = backfill_rows(spark, root, first_month, last_month)
    write_gold(rows, f"{out}/{name}", replace_months=False)
    return {"snapshot": f"{out}/{name}", "rejected": [r.asDict() for r in rejected.collect()]}


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read one named snapshot; refuses a folder without the completion marker, or an empty one."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker):
        raise ValueError(f"{path} is not a complete snapshot")
    df = spark.read.parquet(path)
    if df.limit(1).count() == 0:
        raise ValueError(f"{path} is empty")
    return df.drop("month") if "month" in df.columns else df


def _ingest_sql(year: int = 2026, month: int = 9) -> str:
    from gale.operators.audit import audit_sql
    from gale.operators.periods import MONTH_CLOSED_CHECK_SQL
    label = f"{year:04d}-{month:02d}"
    span = f"strftime(ts - INTERVAL 3 HOUR, '%Y-%m') = '{label}'"
    g = gold_sql(weather.WEATHER_LANDING_SQL, readings.HOURLY_ROLLUP_SQL, span)
    return f"""WITH g AS ({g}), a AS ({audit_sql(g)}),
closed AS (SELECT area_code FROM ({MONTH_CLOSED_CHECK_SQL}) WHERE month = '{label}' AND closed),
j AS (SELECT w.area_code, w.ts FROM ({weather.WEATHER_LANDING_SQL}) w JOIN ({readings.HOURLY_ROLLUP_SQL}) h
      USING (area_code, ts) WHERE {span.replace("ts -", "w.ts -")}),
unc AS (SELECT j.area_code FROM j LEFT JOIN ({capacity.CAPACITY_INTERVALS_SQL}) iv
        ON j.area_code = iv.state AND j.ts >= iv.valid_from AND (iv.valid_to IS NULL OR j.ts < iv.valid_to)
        WHERE iv.state IS NULL)
SELECT g.* FROM g WHERE area_code IN (SELECT area_code FROM closed)
  AND area_code NOT IN (SELECT area_code FROM unc) AND area_code IN (SELECT area_code FROM a WHERE passed)"""


INGEST_MONTH_SQL = _ingest_sql()


def _backfill_sql() -> str:
    from gale.operators.audit import audit_sql
    from gale.operators.periods import MONTH_CLOSED_CHECK_SQL
    mons = "SELECT DISTINCT substr(din_instante, 1, 7) AS m FROM plant_readings"
    rng = f"""SELECT min(m) AS lo, (SELECT max(m) FROM ({mons}) WHERE m < (SELECT max(m) FROM ({mons}))) AS hi
              FROM ({mons})"""
    local = "strftime(ts - INTERVAL 3 HOUR, '%Y-%m')"
    nmon = "(SELECT datediff('month', strptime(lo || '-01', '%Y-%m-%d'), strptime(hi || '-01', '%Y-%m-%d')) + 1 FROM r)"
    g = f"""SELECT f.* FROM ({FEATURE_TABLE_SQL}) f, ({rng}) r WHERE strftime(f.ts - INTERVAL 3 HOUR, '%Y-%m')
            BETWEEN r.lo AND r.hi"""
    return f"""WITH r AS ({rng}), g AS ({g}), a AS ({audit_sql(g)}),
closed AS (SELECT area_code FROM ({MONTH_CLOSED_CHECK_SQL}) c, r WHERE c.month BETWEEN r.lo AND r.hi AND closed
           GROUP BY area_code HAVING count(*) = {nmon}),
j AS (SELECT w.area_code, count(DISTINCT strftime(w.ts - INTERVAL 3 HOUR, '%Y-%m')) AS n
      FROM ({weather.WEATHER_LANDING_SQL}) w JOIN ({readings.HOURLY_ROLLUP_SQL}) h USING (area_code, ts), r
      WHERE strftime(w.ts - INTERVAL 3 HOUR, '%Y-%m') BETWEEN r.lo AND r.hi GROUP BY w.area_code)
SELECT g.* FROM g WHERE area_code IN (SELECT area_code FROM closed)
  AND area_code IN (SELECT area_code FROM j WHERE n = {nmon}) AND area_code IN (SELECT area_code FROM a WHERE passed)"""


HISTORICAL_BACKFILL_SQL = _backfill_sql()


def ensure_features(df: DataFrame, checkpoints: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keep stored features when all nine and capacity are present (their rolling context survives);
    otherwise attach capacity and build the features from the weather columns given."""
    from gale.functions.features import FEATURES
    keys = keys or ["area_code"]
    if all(c in df.columns for c in [*FEATURES, "capacity_mw"]):
        return df
    base = df.drop(*[c for c in [*FEATURES[3:], "capacity_mw", "target_fc"] if c in df.columns])
    cap = attach_capacity(base, capacity.capacity_intervals(checkpoints)).drop("available_from", "edition", "covered")
    if "wind_generation_mw" not in cap.columns:
        cap = cap.withColumn("wind_generation_mw", F.lit(None).cast("double"))
    return add_features(cap.withColumn("target_fc", capacity_factor()), keys).select(*GOLD_COLUMNS)
