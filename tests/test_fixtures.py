"""Hand-computed cases of single operators on small tables built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gale.functions.features import capacity_factor, clip01, cyclic, wind_temp_ratio
from gale.operators import periods
from gale.operators.asof import asof_join
from gale.operators.metrics import forecast_metrics
from gale.operators.registry import LinearModel
from gale.operators.windows import rolling_mean
from gale.plans import monitoring
from gale.plans.training import gate_decision
from gale.sources.capacity import capacity_events, capacity_intervals
from gale.sources.readings import complete_rollup, wind_readings
from gale.sources.weather import land_weather

T = dt.datetime

AREAS = [("BA", "BAHIA")]


def readings(spark, rows):
    schema = ("din_instante string, nom_estado string, nom_tipousina string, ceg string, val_geracao string, "
              "arquivo_mes string, dat_carga timestamp")
    return spark.createDataFrame([(d, e, t, c, v, "2024-01", T(2024, 2, 1)) for d, e, t, c, v in rows], schema)


def rollup(spark, rows):
    areas = spark.createDataFrame(AREAS, "area_code string, nom_estado string")
    return {r.ts: r for r in complete_rollup(wind_readings(readings(spark, rows), areas)).collect()}


def test_rollup_sums_dialects_and_shifts_to_utc(spark):
    got = rollup(spark, [("2024-01-01 00:00:00", " bahia", "EOLIELÉTRICA", "A", "100,5"),
                         ("2024-01-01 00:00:00", "BAHIA ", "eolielétrica", "B", "200.0"),
                         ("2024-01-01 01:00:00", "Bahia", "EOLIELÉTRICA ", "A", "150.0"),
                         ("2024-01-01 01:00:00", "BAHIA", "EOLIELÉTRICA", "B", "50.0")])
    assert got[T(2024, 1, 1, 3)].wind_generation_mw == pytest.approx(300.5)
    assert got[T(2024, 1, 1, 4)].wind_generation_mw == pytest.approx(200.0)


def test_rollup_drops_an_hour_with_a_missing_value(spark):
    got = rollup(spark, [("2024-01-01 00:00:00", "BAHIA", "EOLIELÉTRICA", "A", "100.0"),
                         ("2024-01-01 00:00:00", "BAHIA", "EOLIELÉTRICA", "B", ""),
                         ("2024-01-01 01:00:00", "BAHIA", "EOLIELÉTRICA", "A", "200.0"),
                         ("2024-01-01 01:00:00", "BAHIA", "EOLIELÉTRICA", "B", "50.0"),
                         # a decomposed accent is another plant type; solar is left out
                         ("2024-01-01 01:00:00", "BAHIA", "EOLIELÉTRICA", "C", "7.0"),
                         ("2024-01-01 01:00:00", "BAHIA", "FOTOVOLTAICA", "D", "9.0")])
    assert list(got) == [T(2024, 1, 1, 4)]
    assert got[T(2024, 1, 1, 4)].wind_generation_mw == pytest.approx(250.0)
    assert got[T(2024, 1, 1, 4)].plants == 2


def test_junk_values_are_missing(spark):
    got = rollup(spark, [(f"2024-01-01 0{i}:00:00", "BAHIA", "EOLIELÉTRICA", "A", v)
                         for i, v in enumerate(["1.234,5", "NaN", "12..5", "-", " 3,5 ", "-0,2"])])
    assert sorted(got) == [T(2024, 1, 1, 7), T(2024, 1, 1, 8)]
    assert got[T(2024, 1, 1, 8)].wind_generation_mw == pytest.approx(-0.2)


def hourly(spark, values, gaps=()):
    rows, t = [], T(2024, 1, 1)
    for i, v in enumerate(values):
        t = t + dt.timedelta(hours=1 + (gaps[i] if i < len(gaps) else 0)) if i else t
        rows.append(("BA", t, float(v)))
    return spark.createDataFrame(rows, "area_code string, ts timestamp, wind_speed_100m double")


def test_rolling_mean_is_open_on_the_left(spark):
    df = hourly(spark, [10, 20, 30, 40]).withColumn("m", rolling_mean("wind_speed_100m", ["area_code"]))
    assert [r.m for r in df.orderBy("ts").collect()] == [10, 15, 20, 30]


def test_rolling_mean_does_not_cross_a_long_gap(spark):
    df = hourly(spark, [10, 20, 40], gaps=(0, 0, 24)).withColumn("m", rolling_mean("wind_speed_100m", ["area_code"]))
    assert [r.m for r in df.orderBy("ts").collect()] == [10, 15, 40]


def checkpoints(spark, rows):
    schema = ("edition long, publication_date date, reference_date date, available_from date, capacity_mw double, "
              "state string, source string, reported_reference_period string, date_basis string, source_url string, "
              "notes string")
    return spark.createDataFrame([(e, d, d, d, c, "BA", "S", d.strftime("%Y-%m"), "publication_date_proxy",
                                   "https://x", None) for e, d, c in rows], schema)


def test_asof_steps_and_uncovered_rows(spark):
    iv = capacity_intervals(checkpoints(spark, [(1, dt.date(2025, 1, 1), 10000.0), (2, dt.date(2025, 3, 1), 11000.0)]))
    left = spark.createDataFrame([("BA", t) for t in [T(2024, 12, 31, 23), T(2025, 1, 1), T(2025, 2, 15),
                                                      T(2025, 2, 28, 23), T(2025, 3, 1)]], "area_code string, ts timestamp")
    got = {r.ts: r for r in asof_join(left, iv).collect()}
    assert not got[T(2024, 12, 31, 23)].covered and got[T(2024, 12, 31, 23)].capacity_mw is None
    assert [got[t].capacity_mw for t in [T(2025, 1, 1), T(2025, 2, 15), T(2025, 2, 28, 23), T(2025, 3, 1)]] == \
        [10000, 10000, 10000, 11000]


def test_capacity_factor_and_features(spark):
    df = spark.createDataFrame([(999999.0, 100.0, 10.0, 24.9, T(2024, 1, 1, 0)), (None, 100.0, 10.0, -0.1, T(2024, 1, 1, 6)),
                                (-5.0, 100.0, 1.0, 0.0, T(2024, 1, 1, 6))],
                               "wind_generation_mw double, capacity_mw double, wind_speed_100m double, "
                               "temperature_2m double, ts timestamp")
    c = cyclic("ts")
    rows = df.select(capacity_factor().alias("fc"), wind_temp_ratio().alias("r"), c["hour_sin"].alias("s"),
                     c["hour_cos"].alias("c")).collect()
    assert rows[0].fc == 1.0 and rows[0].r == pytest.approx(0.4)
    assert rows[0].s == pytest.approx(0.0) and rows[0].c == pytest.approx(1.0)
    assert rows[1].fc is None and rows[1].r is None
    assert rows[1].s == pytest.approx(1.0) and rows[1].c == pytest.approx(0.0, abs=1e-12)
    assert rows[2].fc == 0.0
    assert spark.range(1).select(clip01(F.lit(float("nan")))).first()[0] is None


def test_forecast_metrics_example(spark):
    df = spark.createDataFrame([("BA", 0.1, 0.2, 100.0, 20.0), ("BA", 0.5, 0.4, 200.0, 80.0)],
                               "area_code string, p double, target_fc double, capacity_mw double, wind_generation_mw double")
    r = forecast_metrics(df, ["area_code"]).first()
    assert (r.mae_mw, r.nmae_pct, r.mae_fc_pct, r.r2) == pytest.approx((15.0, 7.5, 10.0, 0.0))


@pytest.mark.parametrize("champ,chall,cf,hf,cn,hn,reason", [
    (900.0, 800.0, 9, 9, 7.0, 6.0, "MAE_IMPROVED_SAME_OOT"),
    (800.0, 900.0, 9, 9, 6.0, 7.0, "REJECTED"),
    (800.0, 801.0, 9, 8, 7.00, 7.04, "PARSIMONY_WITHIN_NMAE_TOLERANCE_SAME_OOT"),
    (800.0, 801.0, 9, 8, 7.00, 7.06, "REJECTED"),
    (800.0, 800.0, 9, 9, 7.00, 7.00, "REJECTED"),
])
def test_gate_rules(spark, champ, chall, cf, hf, cn, hn, reason):
    df = spark.createDataFrame([("BA", champ, chall, cn, hn, cf, hf, 720, T(2026, 9, 1, 3), T(2026, 10, 1, 2))],
                               "area_code string, champion_mae_mw double, challenger_mae_mw double, "
                               "champion_nmae_pct double, challenger_nmae_pct double, champion_features int, "
                               "challenger_features int, oot_rows int, oot_start timestamp, oot_end timestamp")
    r = gate_decision(df, True).first()
    assert r.reason == reason and r.decision == ("REJECT" if reason == "REJECTED" else "PROMOTE")
    assert r.delta_mae_mw == pytest.approx(chall - champ)


def test_first_champion(spark):
    df = spark.createDataFrame([("BA", None, 800.0, None, 6.8, None, 9, 10, T(2026, 9, 1, 3), T(2026, 9, 1, 12))],
                               "area_code string, champion_mae_mw double, challenger_mae_mw double, "
                               "champion_nmae_pct double, challenger_nmae_pct double, champion_features int, "
                               "challenger_features int, oot_rows int, oot_start timestamp, oot_end timestamp")
    assert gate_decision(df, False).first().reason == "FIRST_CHAMPION"


def test_hourly_and_daily_comparison(spark):
    start = T(2026, 10, 1, 3)
    rows = [("BA", start + dt.timedelta(hours=i), 100.0, 40.0 if i < 72 else None) for i in range(96)]
    rows[5] = ("BA", rows[5][1], 100.0, 0.0)  # zero truth is valid
    part = spark.createDataFrame(rows, "area_code string, ts timestamp, capacity_mw double, wind_generation_mw double")
    for f in ["temperature_2m", "wind_speed_100m"]:
        part = part.withColumn(f, F.lit(1.0))
    model = LinearModel(1, "m", 1, ("temperature_2m",), (0.0,), 0.5)
    h = monitoring.compare_hourly(part, model, "run-1")
    hr = {r.ts: r for r in h.collect()}
    assert hr[start].error_mw == pytest.approx(10.0) and hr[start + dt.timedelta(hours=5)].error_mw == pytest.approx(50.0)
    assert not hr[start + dt.timedelta(hours=80)].truth_valid and hr[start + dt.timedelta(hours=80)].observed_mw is None
    d = {r.local_day: r for r in monitoring.compare_daily(h).collect()}
    assert [d[k].valid_hours for k in sorted(d)] == [24, 24, 24, 0]
    assert [d[k].status for k in sorted(d)] == ["COMPLETE_DAY", "COMPLETE_DAY", "COMPLETE_DAY", "NO_TRUTH"]
    assert d[dt.date(2026, 10, 2)].nmae_pct == pytest.approx(10.0) and d[dt.date(2026, 10, 4)].nmae_pct is None


def test_performance_drift_boundaries(spark):
    def run(truth, baseline):
        part = spark.createDataFrame([("BA", T(2026, 10, 1, 3), 100.0, truth, 1.0)],
                                     "area_code string, ts timestamp, capacity_mw double, wind_generation_mw double, "
                                     "temperature_2m double")
        model = LinearModel(1, "m", 1, ("temperature_2m",), (0.0,), 0.5, oot_nmae_pct=baseline)
        return monitoring.compare_performance(monitoring.compare_hourly(part, model, "r"), baseline).first()
    a = run(65.0, 10.0)
    assert a.delta_pp == pytest.approx(5.0) and a.drift and a.status == "AVAILABLE"
    b = run(60.0, 9.0)
    assert b.delta_pp == pytest.approx(1.0) and not b.drift


def test_expanding_folds_by_row_count(spark):
    df = spark.createDataFrame([("BA", T(2024, 1, 1) + dt.timedelta(hours=i)) for i in range(12)],
                               "area_code string, ts timestamp")
    got = {r.fold: r for r in periods.expanding_folds(df, ["area_code"], 3).collect()}
    assert [(got[i].train_rows, got[i].valid_rows) for i in range(3)] == [(3, 3), (6, 3), (9, 3)]
    assert got[0].valid_start == T(2024, 1, 1, 3) and got[2].valid_end == T(2024, 1, 1, 11)


def test_window_description_complete_month(spark):
    hours = [T(2026, 9, 1, 3) + dt.timedelta(hours=i) for i in range(720)]
    full = spark.createDataFrame([("BA", t) for t in hours], "area_code string, ts timestamp")
    r = periods.describe_months(full, ["area_code"]).first()
    assert r.status == "COMPLETE_MONTH" and r.missing_hours == 0 and r.month == "2026-09"
    less = spark.createDataFrame([("BA", t) for t in hours[:100] + hours[101:]], "area_code string, ts timestamp")
    r = periods.describe_months(less, ["area_code"]).first()
    assert r.status == "PARTIAL_WINDOW" and r.missing_hours == 1


def test_split_bounds_by_policy(spark):
    hours = [T(2024, 3, 21) + dt.timedelta(hours=i) for i in range(0, 22300)]
    gold = spark.createDataFrame([("BA", t) for t in hours if t < T(2026, 10, 1, 3)], "area_code string, ts timestamp")
    for wm, start in [(None, T(2024, 3, 21)), (24, T(2024, 9, 1, 3)), (12, T(2025, 9, 1, 3))]:
        r = periods.split_status(gold, ["area_code"], 2026, 9, wm).first()
        assert r.status == "OK" and r.train_start == start and r.train_end == T(2026, 9, 1, 2)
        assert r.oot_start == T(2026, 9, 1, 3) and r.oot_end == T(2026, 10, 1, 3) and r.oot_rows == 720
    for bad in (0, -1, 1.5, True):
        with pytest.raises(ValueError):
            periods.split_status(gold, ["area_code"], 2026, 9, bad)


def test_month_closure(spark):
    def closed(last):
        hours = [T(2026, 9, 1, 3) + dt.timedelta(hours=i) for i in range(0, 10)] + [last]
        df = spark.createDataFrame([("BA", t) for t in hours], "area_code string, ts timestamp")
        return periods.month_closure(df, ["area_code"]).first().closed
    assert closed(T(2026, 10, 1, 2))
    assert not closed(T(2026, 9, 30, 2))


def test_weather_rejects_ragged_payloads(spark):
    rows = [(1, "BA", 0, 3 * 3600, 3600, [10.0, 12.0, 14.0], [1.0, 2.0, 3.0], [20.0, 21.0, 22.0], T(2024, 1, 1)),
            (2, "BB", 0, 3 * 3600, 3600, [10.0, 12.0], [1.0, 2.0, 3.0], [20.0, 21.0, 22.0], T(2024, 1, 1))]
    schema = ("payload_id long, area_code string, start long, end long, interval int, wind_speed_100m array<double>, "
              "wind_direction_100m array<double>, temperature_2m array<double>, fetched_at timestamp")
    good, bad, ragged = land_weather(spark.createDataFrame(rows, schema))
    assert sorted(r.wind_speed_100m for r in good.collect()) == [10.0, 12.0, 14.0]
    assert [r.payload_id for r in ragged.collect()] == [2]


def test_registry_units_and_dialects(spark):
    rec = "struct<_id:bigint,CodCEG:string,NumUgUsina:string,SigTipoGeracao:string,SigUFUsina:string," \
          "MdaPotenciaLiberadaComercial:string,DatLiberOpComerRealizado:string>"
    pages = spark.createDataFrame(
        [(1, "BA", 1, T(2024, 1, 1), True, (2, [(1, "EOL.1", "1", "EOL", "ba", "4.500,00", "7/3/2024"),
                                                (2, " EOL.1 ", "02", "eol", "BA", "4500.00", "07/03/2024")])),
         (2, "BA", 2, T(2024, 1, 1), False, None),
         (3, "BA", 2, T(2024, 1, 2), True, (1, [(2, " EOL.1 ", "02", "eol", "BA", "4500.00", "07/03/2024"),
                                                (3, "EOL.2", "1", "EOL", "BA", "n/d", "31/02/2024")]))],
        f"page_id long, request_state string, page_number int, fetched_at timestamp, success boolean, "
        f"result struct<total:int, records:array<{rec}>>")
    events, dropped, rejected = capacity_events(pages)
    got = sorted((r.record_id, r.generation_unit, r.capacity_added_mw, r.effective_date) for r in events.collect())
    assert got == [(1, "1", 4.5, dt.date(2024, 3, 7)), (2, "02", 4.5, dt.date(2024, 3, 7))]
    assert {r.drop_reason: r.records for r in dropped.collect()} == {"null_date": 1}
    assert rejected.count() == 0


@pytest.mark.parametrize("full_month,truth,data_drift,perf_drift,requested,expected", [
    (False, "AVAILABLE", True, True, True, False),
    (True, "PARTIAL_GROUND_TRUTH", True, True, True, False),
    (True, "AVAILABLE", False, False, True, False),
    (True, "AVAILABLE", True, False, False, False),
    (True, "AVAILABLE", False, True, True, True),
])
def test_retrain_decision_table(spark, full_month, truth, data_drift, perf_drift, requested, expected):
    hours = 720 if full_month else 100
    part = spark.createDataFrame([("BA", T(2026, 9, 1, 3) + dt.timedelta(hours=i)) for i in range(hours)],
                                 "area_code string, ts timestamp")
    dd = spark.createDataFrame([("BA", data_drift)], "area_code string, drift boolean")
    perf = spark.createDataFrame([("BA", truth, perf_drift)], "area_code string, status string, drift boolean")
    model = LinearModel(1, "m", 1, ("x",), (0.0,), 0.0, trained_to=T(2026, 8, 1, 3))
    r = monitoring.decide_retrain(part, dd, perf, model, requested).first()
    assert r.retrain == expected
    assert r.eligible == (full_month and truth == "AVAILABLE")
    assert not r.overlap_error


def test_retrain_refuses_a_window_inside_training(spark):
    part = spark.createDataFrame([("BA", T(2026, 9, 1, 3) + dt.timedelta(hours=i)) for i in range(720)],
                                 "area_code string, ts timestamp")
    dd = spark.createDataFrame([("BA", True)], "area_code string, drift boolean")
    perf = spark.createDataFrame([("BA", "AVAILABLE", True)], "area_code string, status string, drift boolean")
    # a window starting exactly at the training end counts as overlapping
    model = LinearModel(1, "m", 1, ("x",), (0.0,), 0.0, trained_to=T(2026, 9, 1, 3))
    r = monitoring.decide_retrain(part, dd, perf, model, True).first()
    assert r.overlap_error and not r.retrain
