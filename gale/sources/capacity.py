"""Installed capacity: published checkpoints (a step function per area) and registry unit events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gale.functions.text import strip, thousands_point_decimal_comma
from gale.functions.timecols import date_start_utc
from gale.operators.contracts import count_violations, passing
from gale.sources.tables import load

CHECKPOINT_COLUMNS = ["edition", "publication_date", "reference_date", "available_from", "capacity_mw", "state",
                      "source", "reported_reference_period", "date_basis", "source_url", "notes"]
# Allowed values of the checkpoint's date basis.
DATE_BASES = ("explicit_source_reference", "publication_date_proxy")


def clean_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Checkpoints with exact repeated rows removed."""
    return checkpoints.select(*CHECKPOINT_COLUMNS).dropDuplicates()


def checkpoint_violations(checkpoints: DataFrame, areas: DataFrame) -> DataFrame:
    """Rule-by-rule violation counts per state (see :func:`checkpoint_validate`)."""
    cp = clean_checkpoints(checkpoints)
    known = areas.select(F.col("area_code").alias("_known")).distinct()
    cp = cp.join(known, cp.state == known._known, "left")
    required = [c for c in CHECKPOINT_COLUMNS if c != "notes"]
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    rules = {
        "not_null": any_null,
        "edition_positive": F.col("edition") < 1,
    }
    unique = {"edition_unique": "edition", "reference_date_unique": "reference_date",
              "available_from_unique": "available_from"}
    rules_after = {
        "capacity_positive": ~(F.col("capacity_mw") > 0),
        "state_known": F.col("_known").isNull(),
        "date_basis_enum": ~F.col("date_basis").isin(*DATE_BASES),
        "period_format": ~F.col("reported_reference_period").rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$"),
        "url_https": ~F.col("source_url").startswith("https://"),
        "reference_not_after_available": ~(F.col("reference_date") <= F.col("available_from")),
        "available_is_publication": ~(F.col("available_from") == F.col("publication_date")),
    }
    v = count_violations(cp, ["state"], {**rules, **rules_after}, unique)
    return v


def checkpoint_validate(spark: SparkSession, root: str) -> DataFrame:
    """Per state and rule, how many checkpoint rows break it."""
    return checkpoint_violations(load(spark, root, "capacity_checkpoints"), load(spark, root, "areas"))


def valid_states(checkpoints: DataFrame, areas: DataFrame) -> DataFrame:
    """States whose checkpoints break no rule."""
    return passing(checkpoint_violations(checkpoints, areas), ["state"])


def capacity_intervals(checkpoints: DataFrame) -> DataFrame:
    """The step function as half-open intervals ``[valid_from, valid_to)`` per state.

    ``available_from`` counts from 00:00 UTC of its date; of several checkpoints with one
    availability the highest edition wins. The last interval is open (``valid_to`` NULL).
    """
    cp = clean_checkpoints(checkpoints)
    best = (cp.groupBy("state", "available_from")
            .agg(F.max(F.struct("edition", "capacity_mw")).alias("_b"))
            .select("state", "available_from", "_b.edition", "_b.capacity_mw"))
    w = Window.partitionBy("state").orderBy("available_from")
    return best.select(
        "state", "available_from", "edition", "capacity_mw",
        date_start_utc("available_from").alias("valid_from"),
        F.lead(date_start_utc("available_from")).over(w).alias("valid_to"))


def first_availability(intervals: DataFrame) -> DataFrame:
    """Earliest ``valid_from`` per state."""
    return intervals.groupBy("state").agg(F.min("valid_from").alias("first_valid_from"),
                                          F.min("available_from").alias("first_capacity_date"))


def load_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "capacity_checkpoints")


# --- registry pages -----------------------------------------------------------------------

RECORD_FIELDS = ["_id", "CodCEG", "NumUgUsina", "SigTipoGeracao", "SigUFUsina",
                 "MdaPotenciaLiberadaComercial", "DatLiberOpComerRealizado"]


def kept_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Successful pages, and the request states rejected because a failed page was never retried."""
    per_page = (pages.groupBy("request_state", "page_number")
                .agg(F.count_if(F.col("success")).alias("ok"), F.count(F.lit(1)).alias("calls")))
    rejected = (per_page.where(F.col("ok") == 0).groupBy("request_state")
                .agg(F.count(F.lit(1)).alias("unrecovered_pages")))
    good = pages.where(F.col("success")).join(rejected, "request_state", "left_anti")
    return good, rejected


def day_first_date(c) -> F.Column:
    """``d/M/yyyy`` with one- or two-digit day and month; anything else, or an impossible day, is NULL."""
    t = strip(c)
    return F.when(t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(t, "d/M/yyyy"))


def capacity_events(pages: DataFrame, generation_type: str = "EOL") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return ``(events, dropped_counts, rejected_states)`` from raw registry pages."""
    good, rejected = kept_pages(pages)
    recs = good.select(F.inline(F.col("result.records")))
    # Repeats of one record id (a record repeated at a page boundary) are the same record.
    recs = recs.groupBy("_id").agg(*[F.first(c).alias(c) for c in RECORD_FIELDS[1:]])
    typed = recs.select(
        F.col("_id").alias("record_id"),
        day_first_date("DatLiberOpComerRealizado").alias("effective_date"),
        strip("CodCEG").alias("plant_id"),
        strip("NumUgUsina").alias("generation_unit"),
        F.upper(strip("SigUFUsina")).alias("state"),
        F.upper(strip("SigTipoGeracao")).alias("generation_type"),
        (thousands_point_decimal_comma("MdaPotenciaLiberadaComercial") / 1000.0).alias("capacity_added_mw"),
    ).where(F.col("generation_type") == generation_type)
    reason = (F.when(F.col("effective_date").isNull(), "null_date")
              .when(F.col("plant_id").isNull() | (F.col("plant_id") == ""), "null_plant")
              .when(F.col("generation_unit").isNull() | (F.col("generation_unit") == ""), "null_unit")
              .when(F.col("capacity_added_mw").isNull(), "null_capacity")
              .when(F.col("capacity_added_mw") <= 0, "capacity_not_positive"))
    tagged = typed.withColumn("drop_reason", reason)
    events = tagged.where(F.col("drop_reason").isNull()).drop("drop_reason")
    dropped = tagged.where(F.col("drop_reason").isNotNull()).groupBy("drop_reason").agg(
        F.count(F.lit(1)).alias("records"))
    return events, dropped, rejected


def capacity_events_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Clean wind capacity events, one per generating-unit record."""
    return capacity_events(load(spark, root, "capacity_pages"))[0]


def capacity_event_totals(spark: SparkSession, root: str) -> DataFrame:
    """Valid wind events and megawatts added per state."""
    ev = capacity_events_ingest(spark, root)
    return ev.groupBy("state").agg(
        F.count(F.lit(1)).alias("events"), F.sum("capacity_added_mw").alias("total_mw"),
        F.min("effective_date").alias("first_date"), F.max("effective_date").alias("last_date"))


def write_capacity_events(spark: SparkSession, root: str, out: str) -> dict:
    """Write the events table with its drop and rejection reports; return the reports."""
    events, dropped, rejected = capacity_events(load(spark, root, "capacity_pages"))
    events.write.mode("errorifexists").parquet(f"{out}/capacity_events")
    return {"dropped": {r.drop_reason: r.records for r in dropped.collect()},
            "rejected_states": [r.request_state for r in rejected.collect()]}


# DuckDB statements over the landed tables registered as views.
CHECKPOINT_VALIDATE_SQL = """
WITH cp AS (SELECT DISTINCT * FROM capacity_checkpoints),
k AS (SELECT cp.*, a.area_code AS known FROM cp LEFT JOIN (SELECT DISTINCT area_code FROM areas) a
      ON cp.state = a.area_code),
w AS (
  SELECT state,
    count(*) FILTER (WHERE edition IS NULL OR publication_date IS NULL OR reference_date IS NULL
      OR available_from IS NULL OR capacity_mw IS NULL OR state IS NULL OR source IS NULL
      OR reported_reference_period IS NULL OR date_basis IS NULL OR source_url IS NULL) AS not_null,
    count(*) FILTER (WHERE edition < 1) AS edition_positive,
    count(*) - count(DISTINCT edition) AS edition_unique,
    count(*) - count(DISTINCT reference_date) AS reference_date_unique,
    count(*) - count(DISTINCT available_from) AS available_from_unique,
    count(*) FILTER (WHERE NOT coalesce(capacity_mw > 0, false)) AS capacity_positive,
    count(*) FILTER (WHERE known IS NULL) AS state_known,
    count(*) FILTER (WHERE NOT coalesce(date_basis IN ('explicit_source_reference', 'publication_date_proxy'), false))
      AS date_basis_enum,
    count(*) FILTER (WHERE NOT coalesce(regexp_full_match(reported_reference_period, '[0-9]{4}-(0[1-9]|1[0-2])'), false))
      AS period_format,
    count(*) FILTER (WHERE NOT coalesce(starts_with(source_url, 'https://'), false)) AS url_https,
    count(*) FILTER (WHERE NOT coalesce(reference_date <= available_from, false)) AS reference_not_after_available,
    count(*) FILTER (WHERE NOT coalesce(available_from = publication_date, false)) AS available_is_publication
  FROM k GROUP BY state)
SELECT state, rule, violations FROM w UNPIVOT (violations FOR rule IN (not_null, edition_positive, edition_unique, reference_date_unique,
  available_from_unique, capacity_positive, state_known, date_basis_enum, period_format, url_https,
  reference_not_after_available, available_is_publication))
"""

CAPACITY_INTERVALS_SQL = """
SELECT state, available_from, edition, capacity_mw, available_from::TIMESTAMP AS valid_from,
       lead(available_from::TIMESTAMP) OVER (PARTITION BY state ORDER BY available_from) AS valid_to
FROM (SELECT *, row_number() OVER (PARTITION BY state, available_from ORDER BY edition DESC) AS rn
      FROM (SELECT DISTINCT * FROM capacity_checkpoints)) WHERE rn = 1
"""

CAPACITY_EVENTS_SQL = r"""
WITH pages AS (
  SELECT * FROM capacity_pages WHERE success AND request_state NOT IN (
    SELECT request_state FROM capacity_pages GROUP BY request_state, page_number
    HAVING count(*) FILTER (WHERE success) = 0)
), recs AS (
  SELECT DISTINCT ON (_id) * FROM (SELECT unnest(result.records, recursive := true) FROM pages)
), typed AS (
  SELECT _id AS record_id,
    CASE WHEN regexp_full_match(regexp_replace(DatLiberOpComerRealizado, '^\s+|\s+$', '', 'g'),
                                '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN try_strptime(regexp_replace(DatLiberOpComerRealizado, '^\s+|\s+$', '', 'g'), '%d/%m/%Y')::DATE
    END AS effective_date,
    regexp_replace(CodCEG, '^\s+|\s+$', '', 'g') AS plant_id,
    regexp_replace(NumUgUsina, '^\s+|\s+$', '', 'g') AS generation_unit,
    upper(regexp_replace(SigUFUsina, '^\s+|\s+$', '', 'g')) AS state,
    upper(regexp_replace(SigTipoGeracao, '^\s+|\s+$', '', 'g')) AS generation_type,
    regexp_replace(MdaPotenciaLiberadaComercial, '^\s+|\s+$', '', 'g') AS p
  FROM recs
), num AS (
  SELECT *, CASE WHEN contains(p, ',') THEN replace(replace(p, '.', ''), ',', '.') ELSE p END AS q FROM typed
)
SELECT record_id, effective_date, plant_id, generation_unit, state, generation_type,
       CASE WHEN regexp_full_match(q, '-?[0-9]+(\.[0-9]+)?') THEN CAST(q AS DOUBLE) / 1000.0 END AS capacity_added_mw
FROM num
WHERE generation_type = 'EOL' AND effective_date IS NOT NULL AND plant_id IS NOT NULL AND plant_id <> ''
  AND generation_unit IS NOT NULL AND generation_unit <> ''
  AND regexp_full_match(q, '-?[0-9]+(\.[0-9]+)?') AND CAST(q AS DOUBLE) > 0
"""

CAPACITY_EVENT_TOTALS_SQL = f"""
SELECT state, count(*) AS events, sum(capacity_added_mw) AS total_mw,
       min(effective_date) AS first_date, max(effective_date) AS last_date
FROM ({CAPACITY_EVENTS_SQL}) GROUP BY state
"""
