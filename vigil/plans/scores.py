"""Severity scores: P/F ratio on and off the ventilator, day-one SOFA and
the sepsis cohort, and per-bin SOFA and SIRS.

Every score is a row-wise ladder (first matching rule wins) over a panel
assembled by left joins on the same keys (stay, or stay and bin), so the
joins co-partition on the stay id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.numeric import first_match
from vigil.operators.temporal import anchor_window, interval_join
from vigil.plans import concepts as C
from vigil.plans.blood_gas import _binned_draws, _blood_gas_day1
from vigil.plans.cohort import (_eligible_admissions, _infection_cohort, _infection_onset, day_one_stays, grid,
                                stays)
from vigil.plans.gcs import _gcs_binned, gcs_day1
from vigil.plans.labs import _labs_binned, _labs_day1
from vigil.plans.treatments import (_vasopressor_rates, _vasopressor_rates_given, _weights_day1, highest_rates,
                                    vasopressor_rows)
from vigil.plans.urine import _urine_day1, urine_output_binned
from vigil.plans.ventilation import _ventilation_binned, _ventilation_episodes
from vigil.plans.vitals import _vitals_day1, _vitals_extremes
from vigil.sources.tables import Tables, as_tables

BIN = ["icustay_id", "hour_offset"]
ORGANS = ("respiration", "coagulation", "liver", "cardiovascular", "cns", "renal")


def _pf_day1(t: Tables) -> DataFrame:
    bg = t.stage("blood_gas_day1", _blood_gas_day1).select("icustay_id", "charttime", "pao2fio2")
    ep = t.stage("ventilation_episodes", _ventilation_episodes)
    on_vent = interval_join(bg.select("icustay_id", "charttime").distinct(), ep, ["icustay_id"], "charttime",
                            "starttime", "endtime").distinct().withColumn("_vent", F.lit(1))
    j = bg.join(on_vent, ["icustay_id", "charttime"], "left")
    vent = F.col("_vent") == 1
    return j.groupBy("icustay_id").agg(
        F.min(F.when(~F.coalesce(vent, F.lit(False)), F.col("pao2fio2"))).alias("pao2fio2_novent_min"),
        F.min(F.when(vent, F.col("pao2fio2"))).alias("pao2fio2_vent_min"))


def _pf_binned(t: Tables) -> DataFrame:
    draws = t.stage("blood_gas_binned_draws", _binned_draws).select(*BIN, "pao2fio2")
    vent = t.stage("ventilation_binned", _ventilation_binned).select(*BIN, "mechvent")
    j = draws.join(vent, BIN, "left")
    on = F.coalesce(F.col("mechvent"), F.lit(0)) == 1
    return j.groupBy(*BIN).agg(F.min(F.when(~on, F.col("pao2fio2"))).alias("pao2fio2_novent_min"),
                               F.min(F.when(on, F.col("pao2fio2"))).alias("pao2fio2_vent_min"))


def pf_by_ventilation(spark: SparkSession, source) -> DataFrame:
    """Lowest P/F ratio while ventilated and while not, per stay on day one
    (a draw is ventilated if it falls inside a ventilation episode) and per
    grid bin (ventilated if the bin's ventilation flag is set). ``level``
    is 'day1' (hour_offset NULL) or 'bin'."""
    t = as_tables(spark, source)
    day1 = _pf_day1(t).select(F.lit("day1").alias("level"), "icustay_id",
                              F.lit(None).cast("int").alias("hour_offset"),
                              "pao2fio2_novent_min", "pao2fio2_vent_min")
    binned = _pf_binned(t).select(F.lit("bin").alias("level"), *BIN, "pao2fio2_novent_min",
                                  "pao2fio2_vent_min")
    return day1.unionByName(binned)


def respiration_score(vent_min: Column, novent_min: Column) -> Column:
    return (F.when(vent_min < 100, 4).when(vent_min < 200, 3).when(novent_min < 300, 2)
            .when(novent_min < 400, 1).when(F.coalesce(vent_min, novent_min).isNull(), None).otherwise(0))


def coagulation_score(platelet_min: Column) -> Column:
    return first_match([(platelet_min < 20, 4), (platelet_min < 50, 3), (platelet_min < 100, 2),
                        (platelet_min < 150, 1), (platelet_min.isNull(), None)], 0)


def liver_score(bilirubin_max: Column) -> Column:
    return first_match([(bilirubin_max >= 12.0, 4), (bilirubin_max >= 6.0, 3), (bilirubin_max >= 2.0, 2),
                        (bilirubin_max >= 1.2, 1), (bilirubin_max.isNull(), None)], 0)


def cardiovascular_score(map_min: Column, dopa: Column, epi: Column, norepi: Column, dobu: Column) -> Column:
    return (F.when((dopa > 15) | (epi > 0.1) | (norepi > 0.1), 4)
            .when((dopa > 5) | (epi <= 0.1) | (norepi <= 0.1), 3)
            .when((dopa > 0) | (dobu > 0), 2).when(map_min < 70, 1)
            .when(F.coalesce(map_min, dopa, dobu, epi, norepi).isNull(), None).otherwise(0))


def cns_score(gcs: Column) -> Column:
    return (F.when((gcs >= 13) & (gcs <= 14), 1).when((gcs >= 10) & (gcs <= 12), 2)
            .when((gcs >= 6) & (gcs <= 9), 3).when(gcs < 6, 4).when(gcs.isNull(), None).otherwise(0))


def renal_score(creat_max: Column, urine: Column) -> Column:
    return (F.when(creat_max >= 5.0, 4).when(urine < 200, 4).when(creat_max >= 3.5, 3).when(urine < 500, 3)
            .when(creat_max >= 2.0, 2).when(creat_max >= 1.2, 1)
            .when(F.coalesce(urine, creat_max).isNull(), None).otherwise(0))


def sofa_columns(c: dict[str, Column]) -> dict[str, Column]:
    """The six organ scores from named component columns."""
    return {
        "respiration": respiration_score(c["vent_min"], c["novent_min"]),
        "coagulation": coagulation_score(c["platelet_min"]),
        "liver": liver_score(c["bilirubin_max"]),
        "cardiovascular": cardiovascular_score(c["map_min"], c["dopamine"], c["epinephrine"],
                                               c["norepinephrine"], c["dobutamine"]),
        "cns": cns_score(c["gcs"]),
        "renal": renal_score(c["creatinine_max"], c["urine"]),
    }


def _total(cols) -> Column:
    total = F.lit(0)
    for o in cols:
        total = total + F.coalesce(F.col(o), F.lit(0))
    return total.cast("int")


def _vaso_day1(t: Tables, st: DataFrame) -> DataFrame:
    given = anchor_window(vasopressor_rows(t), st, ["icustay_id"], "t", "earliestOnset", 0, 24)
    return highest_rates(given, ["icustay_id"], t.stage("weights_day1", _weights_day1), ["icustay_id"])


def _lab_extremes(long: DataFrame, keys) -> DataFrame:
    return long.groupBy(*keys).agg(
        F.max(F.when(F.col("analyte") == "creatinine", F.col("value_max"))).alias("creatinine_max"),
        F.max(F.when(F.col("analyte") == "bilirubin", F.col("value_max"))).alias("bilirubin_max"),
        F.min(F.when(F.col("analyte") == "platelet", F.col("value_min"))).alias("platelet_min"))


def _sofa_day1(t: Tables) -> DataFrame:
    coh = t.stage("infection_cohort", _infection_cohort)
    st = (coh.join(stays(t).select("icustay_id", "intime", "outtime"), "icustay_id", "inner")
          .where(F.col("earliestOnset").between(F.col("intime"), F.col("outtime")))
          .select("subject_id", "hadm_id", "icustay_id", "earliestOnset"))
    spark = t.spark
    panel = (st.join(t.stage("vitals_day1", _vitals_day1).select("icustay_id", "mbp_min"), "icustay_id", "left")
             .join(_lab_extremes(t.stage("labs_day1", _labs_day1), ["icustay_id"]), "icustay_id", "left")
             .join(_pf_day1(t), "icustay_id", "left")
             .join(t.stage("urine_output_day1", _urine_day1), "icustay_id", "left")
             .join(gcs_day1(spark, t), "icustay_id", "left")
             .join(_vaso_day1(t, st.select("icustay_id", "earliestOnset")), "icustay_id", "left"))
    comp = {"vent_min": F.col("pao2fio2_vent_min"), "novent_min": F.col("pao2fio2_novent_min"),
            "platelet_min": F.col("platelet_min"), "bilirubin_max": F.col("bilirubin_max"),
            "map_min": F.col("mbp_min"), "dopamine": F.col("rate_dopamine"), "epinephrine": F.col("rate_epinephrine"),
            "norepinephrine": F.col("rate_norepinephrine"), "dobutamine": F.col("rate_dobutamine"),
            "gcs": F.col("gcs_min"), "creatinine_max": F.col("creatinine_max"), "urine": F.col("urine_ml")}
    scored = panel.withColumns(sofa_columns(comp))
    return scored.select("subject_id", "hadm_id", "icustay_id", "earliestOnset",
                         _total(ORGANS).alias("sofa"), *[F.col(o).cast("int") for o in ORGANS])


def sofa_day1(spark: SparkSession, source) -> DataFrame:
    """Day-one SOFA of infection-cohort stays holding their onset: six organ
    scores (NULL when unmeasured) from the day-one vitals, labs, P/F ratios,
    urine, coma score and vasopressor rates; the total counts NULL as 0."""
    return as_tables(spark, source).stage("sofa_day1", _sofa_day1)


def sepsis_cohort_day1(spark: SparkSession, source) -> DataFrame:
    """Infected stays (eligible adults, no long charting gaps, stay holds
    the onset) whose day-one SOFA total is at least 2."""
    return sofa_day1(spark, source).where(F.col("sofa") >= 2)


def cohort_attrition(spark: SparkSession, source) -> DataFrame:
    """Patients, admissions and stays left after each selection step, from all
    ICU stays to the sepsis cohort, with the stays that each step loses."""
    t = as_tables(spark, source)
    ids = ["subject_id", "hadm_id", "icustay_id"]
    onset = t.stage("infection_onset", _infection_onset)
    cohort = t.stage("infection_cohort", _infection_cohort)
    steps = {
        "all": t["icustays"], "infection": onset,
        "eligible": onset.join(t.stage("eligible_admissions", _eligible_admissions).select("hadm_id"),
                               "hadm_id", "left_semi"),
        "no_gap": cohort,
        "onset_in_stay": cohort.join(day_one_stays(t).select("icustay_id"), "icustay_id", "left_semi"),
        "sepsis": cohort.join(sepsis_cohort_day1(spark, t).select("icustay_id"), "icustay_id", "left_semi"),
    }
    counted = reduce(DataFrame.union, (
        df.select(*ids).agg(*(F.count_distinct(i) for i in ids)).toDF("n_patients", "n_admissions", "n_stays")
        .select(F.lit(n).alias("step"), F.lit(name).alias("name"), "*") for n, (name, df) in enumerate(steps.items(), 1)))
    # the window runs over the six rows of the report
    lost = F.lag("n_stays").over(Window.orderBy("step")) - F.col("n_stays")
    return counted.withColumn("stays_lost", lost)


def _sofa_binned(t: Tables, daily_urine: bool = False, charted: bool = True) -> DataFrame:
    spark = t.spark
    g = grid(t).select(*BIN)
    vitals = t.stage("vitals_extremes_imputed", _vitals_extremes).select(*BIN, "mbp_min")
    labs = _lab_extremes(t.stage("labs_binned", _labs_binned), BIN)
    vaso = (t.stage("vasopressor_rates_given", _vasopressor_rates_given) if charted
            else t.stage("vasopressor_rates_binned", _vasopressor_rates))
    urine = urine_output_binned(spark, t).select(*BIN, "urine")
    gcs = t.stage("gcs_binned", _gcs_binned).select(*BIN, "gcs")
    panel = (g.join(vitals, BIN, "left").join(labs, BIN, "left").join(vaso, BIN, "left")
             .join(_pf_binned(t), BIN, "left").join(urine, BIN, "left").join(gcs, BIN, "left"))
    # the SOFA urine limits are daily while a bin holds four hours; by default
    # they apply to the bin volume as is, daily_urine scales it to a day first
    urine_col = F.col("urine") * 6 if daily_urine else F.col("urine")
    comp = {"vent_min": F.col("pao2fio2_vent_min"), "novent_min": F.col("pao2fio2_novent_min"),
            "platelet_min": F.col("platelet_min"), "bilirubin_max": F.col("bilirubin_max"),
            "map_min": F.col("mbp_min"),
            "dopamine": F.col("rate_dopamine"), "epinephrine": F.col("rate_epinephrine"),
            "norepinephrine": F.col("rate_norepinephrine"), "dobutamine": F.col("rate_dobutamine"),
            "gcs": F.col("gcs"), "creatinine_max": F.col("creatinine_max"), "urine": urine_col}
    scored = panel.withColumns({o: F.coalesce(c, F.lit(0)).cast("int") for o, c in sofa_columns(comp).items()})
    return scored.select(*BIN, _total(ORGANS).alias("sofa"), *ORGANS)


def sofa_binned(spark: SparkSession, source, daily_urine: bool = False, charted: bool = True) -> DataFrame:
    """SOFA per grid bin: the day-one ladders over binned components (filled
    mean BP minimum, unfilled lab extremes, vasopressor rates, P/F by
    ventilation flag, filled urine volume, filled coma score); unmeasured
    organs score 0. ``daily_urine`` scales the four-hour urine volume to a
    day before applying the daily limits. Vasopressors count as charted in
    carevue or infused in metavision; only the latter without ``charted``."""
    t = as_tables(spark, source)
    return t.stage(f"sofa_binned_{daily_urine}_{charted}", lambda tt: _sofa_binned(tt, daily_urine, charted))


def _sirs_binned(t: Tables) -> DataFrame:
    g = grid(t).select(*BIN)
    vitals = t.stage("vitals_extremes_imputed", _vitals_extremes).select(
        *BIN, "temp_min", "temp_max", "hr_max", "rr_max")
    long = t.stage("labs_binned", _labs_binned)
    labs = long.groupBy(*BIN).agg(
        F.min(F.when(F.col("analyte") == "wbc", F.col("value_min"))).alias("wbc_min"),
        F.max(F.when(F.col("analyte") == "wbc", F.col("value_max"))).alias("wbc_max"),
        F.max(F.when(F.col("analyte") == "bands", F.col("value_max"))).alias("bands_max"))
    draws = t.stage("blood_gas_binned_draws", _binned_draws)
    paco2 = (draws.where(F.col("specimen_pred") == "ART").groupBy(*BIN)
             .agg(F.min("pco2").alias("paco2_min")))
    p = g.join(vitals, BIN, "left").join(labs, BIN, "left").join(paco2, BIN, "left")
    tmin, tmax, hr, rr = (F.col(c) for c in ("temp_min", "temp_max", "hr_max", "rr_max"))
    wmin, wmax, bands, pa = F.col("wbc_min"), F.col("wbc_max"), F.col("bands_max"), F.col("paco2_min")
    parts = {
        "temp_score": F.when((tmin < 36.0) | (tmax > 38.0), 1).when(tmin.isNull(), None).otherwise(0),
        "heartrate_score": F.when(hr > 90.0, 1).when(hr.isNull(), None).otherwise(0),
        "resp_score": F.when((rr > 20.0) | (pa < 32.0), 1).when(F.coalesce(rr, pa).isNull(), None).otherwise(0),
        "wbc_score": (F.when(wmin < 4.0, 1).when(wmax > 12.0, 1).when(bands > 10, 1)
                      .when(F.coalesce(wmin, bands).isNull(), None).otherwise(0)),
    }
    p = p.withColumns(parts)
    return p.select(*BIN, _total(parts).alias("sirs"), *[F.col(c).cast("int") for c in parts])


def sirs_binned(spark: SparkSession, source) -> DataFrame:
    """SIRS criteria per grid bin (0-4): temperature < 36 or > 38 C, heart
    rate > 90, respiratory rate > 20 or arterial PaCO2 < 32, WBC < 4 or
    > 12 or bands > 10; vitals from the filled extremes."""
    return as_tables(spark, source).stage("sirs_binned", _sirs_binned)
