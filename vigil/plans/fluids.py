"""Fluid volumes per grid bin: blood, plasma, crystalloid and colloid
boluses, other inputs and all outputs in mL, and the running balance.

Every source is reduced to (icustay_id, time, class, mL) rows, unioned,
binned arithmetically against the stay's onset and summed per bin with one
conditional aggregation - one shuffle instead of one join per class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.operators.temporal import assign_bins
from vigil.plans import concepts as C
from vigil.plans.cohort import _infection_onset, grid
from vigil.plans.chart import chart_items
from vigil.sources.tables import Tables, as_tables

BIN = ["icustay_id", "hour_offset"]
CLASSES = ("blood", "plasma", "crystalloid", "colloid", "other", "output")

# Metavision items of each bolus class.
RBC_MV = (225168,)
PLASMA_MV = (220970,)
CRYSTALLOID_MV = (225158, 225828, 225944, 225797, 225159, 225823, 225825, 225827, 225941, 226089)
COLLOID_MV = (220864, 220862, 225174, 225795, 225796)
# Colloid volumes charted as chart values (carevue).
COLLOID_CHART = (2510, 3087, 6937, 3088)
# Items of each class in carevue charts; all other items count as other inputs.
CHARTED = {
    "blood": (30179, 30001, 30004),
    "plasma": (30005, 30180),
    "crystalloid": (
        30015, 30018, 30020, 30021, 30058, 30060, 30061, 30063, 30065, 30159, 30160, 30169, 30190, 40850, 41491,
        42639, 42187, 43819, 41430, 40712, 44160, 42383, 42297, 42453, 40872, 41915, 41490, 46501, 45045, 41984,
        41371, 41582, 41322, 40778, 41896, 41428, 43936, 44200, 41619, 40424, 41457, 41581, 42844, 42429, 41356,
        40532, 42548, 44184, 44521, 44741, 44126, 44110, 44633, 44983, 44815, 43986, 45079, 46781, 45155, 43909,
        41467, 44367, 41743, 40423, 44263, 42749, 45480, 44491, 41695, 46169, 41580, 41392, 45989, 45137, 45154,
        44053, 41416, 44761, 41237, 44426, 43975, 44894, 41380, 42671),
    "colloid": (
        30008, 30009, 42832, 40548, 45403, 44203, 30181, 46564, 43237, 43353, 30012, 46313, 30011, 30016, 42975,
        42944, 46336, 46729, 40033, 45410, 42731),
}
# Bolus thresholds: crystalloids above 248 mL (or 248 mL/h), colloids above 100 mL/h.
CRYSTALLOID_MIN_ML = 248.0
COLLOID_MIN_RATE = 100.0


def _u(c: str) -> Column:
    # unit texts compare ignoring case and trailing blanks
    return F.lower(F.rtrim(F.col(c)))


def _minutes() -> Column:
    return F.timestamp_diff("MINUTE", F.col("starttime"), F.col("endtime"))


def _to_ml(amount: Column) -> Column:
    return F.when(_u("amountuom") == "l", amount * 1000.0).when(_u("amountuom") == "ml", amount)


def charted_volumes(t: Tables) -> DataFrame:
    """(icustay_id, time, class, ml) rows of the carevue input charts.

    Blood and plasma count with any amount; a bag that was only marked as
    stopped counts 0. Crystalloids above 248 up to 2000 mL and colloids above
    100 and below 2000 mL are boluses. Other items count below 5 litres.
    """
    amount, unit = F.col("amount"), _u("amountuom")
    kind = F.lit("other")
    for name, items in CHARTED.items():
        kind = F.when(F.col("itemid").isin(list(items)), name).otherwise(kind)
    given = F.when((amount > 0) | F.col("stopped").isNotNull(), F.coalesce(amount, F.lit(0.0)))
    ml = (F.when(F.col("cls").isin("blood", "plasma"), given)
          .when(F.col("cls") == "crystalloid", F.when(
              (amount > CRYSTALLOID_MIN_ML) & (amount <= 2000) & (unit == "ml"), F.round(amount)))
          .when(F.col("cls") == "colloid", F.when((amount > 100) & (amount < 2000), F.round(amount)))
          .when((amount > 0) & (unit == "l") & (amount < 5), F.round(amount * 1000.0))
          .when((amount > 0) & unit.isin("ml", "cc") & (amount < 5000), F.round(amount)))
    return (t["inputevents_cv"].where("icustay_id is not null").withColumn("cls", kind)
            .select("icustay_id", F.col("charttime").alias("t"), "cls", ml.alias("ml")).where("ml is not null"))


def volume_rows(t: Tables, exclude_classified_from_other: bool = False) -> DataFrame:
    """(icustay_id, time, class, ml) rows of every fluid class, from both
    charting systems.

    By default the 'other' class keeps every metavision input that passes
    its unit and size checks, so classified boluses and blood are counted
    again there (the default definition of the balance columns); set
    ``exclude_classified_from_other`` to count each input once.
    """
    mv = (t["inputevents_mv"].select("icustay_id", "itemid", "starttime", "endtime", "amount", "amountuom",
                                     "rate", "rateuom", "patientweight", "statusdescription")
          .where(F.col("icustay_id").isNotNull()))
    item = F.col("itemid")
    amount, rate = F.col("amount"), F.col("rate")
    blood = mv.where(item.isin(list(RBC_MV)) & (amount > 0)).select(
        "icustay_id", F.col("endtime").alias("t"), F.lit("blood").alias("cls"), amount.alias("ml"))
    plasma = mv.where(item.isin(list(PLASMA_MV)) & (amount > 0)).select(
        "icustay_id", F.col("endtime").alias("t"), F.lit("plasma").alias("cls"), amount.alias("ml"))
    live = mv.where(F.col("statusdescription") != "Rewritten")
    cryst_ok = (((rate.isNotNull()) & (_u("rateuom") == "ml/hour") & (rate > CRYSTALLOID_MIN_ML))
                | (rate.isNotNull() & (_u("rateuom") == "ml/min") & (rate > CRYSTALLOID_MIN_ML / 60.0))
                | (rate.isNull() & (_u("amountuom") == "l") & (amount > CRYSTALLOID_MIN_ML / 1000.0))
                | (rate.isNull() & (_u("amountuom") == "ml") & (amount > CRYSTALLOID_MIN_ML)))
    cryst = live.where(item.isin(list(CRYSTALLOID_MV)) & amount.isNotNull() & (amount > 0) & cryst_ok).select(
        "icustay_id", F.col("starttime").alias("t"), F.lit("crystalloid").alias("cls"),
        F.round(_to_ml(amount)).alias("ml"))
    coll_ok = (((_u("rateuom") == "ml/hour") & (rate > COLLOID_MIN_RATE))
               | ((_u("rateuom") == "ml/min") & (rate > COLLOID_MIN_RATE / 60.0))
               | ((_u("rateuom") == "ml/kg/hour") & (rate * F.col("patientweight") > COLLOID_MIN_RATE)))
    coll_mv = live.where(item.isin(list(COLLOID_MV)) & amount.isNotNull() & (amount > 0) & coll_ok).select(
        "icustay_id", F.col("starttime").alias("t"), F.lit("colloid").alias("cls"),
        F.round(_to_ml(amount)).alias("ml"))
    ce = (chart_items(t).select("icustay_id", "itemid", "charttime", "valuenum")
          .where(F.col("itemid").isin(list(COLLOID_CHART)) & F.col("icustay_id").isNotNull()
                 & (F.col("valuenum") > 100) & (F.col("valuenum") < 2000)))
    coll_ce = ce.select("icustay_id", F.col("charttime").alias("t"), F.lit("colloid").alias("cls"),
                        F.round("valuenum").alias("ml"))
    # other inputs: volume units, or a rate over the infusion's whole minutes (4 h if unknown)
    hours = F.when(F.col("endtime").isNotNull() & F.col("starttime").isNotNull(), _minutes() / 60.0)
    au, ru = _u("amountuom"), _u("rateuom")
    other_ml = (F.when((au == "l") & F.col("rateuom").isNull(), amount * 1000.0)
                .when(au.isin("ml", "cc") & F.col("rateuom").isNull(), amount)
                .when((au == "ul") & F.col("rateuom").isNull(), amount / 1000.0)
                .when(au == "ml/hr", amount * (_minutes() / 60.0))
                .when(au == "ounces", amount * 29.5735)
                .when((ru == "ml/hour") & rate.isNotNull(), rate * F.coalesce(hours, F.lit(4.0)))
                .when((ru == "ml/min") & rate.isNotNull(), rate * F.coalesce(hours * 60.0, F.lit(240.0)))
                .when((ru == "ml/kg/hour") & rate.isNotNull() & F.col("patientweight").isNotNull(),
                      rate * F.col("patientweight") * F.coalesce(hours, F.lit(4.0))))
    amount_ok = (amount.isNotNull() & (amount > 0) & au.isin("ml", "cc", "l", "ul", "ounces", "ml/hr")
                 & (F.when(au == "l", amount < 5.0).when(au.isin("ml", "cc"), amount < 5000)
                    .when(au == "ul", amount < 5_000_000).when(au == "ounces", amount < 169)
                    .when(au == "ml/hr", amount < 200).otherwise(True)))
    rate_ok = (rate.isNotNull() & (rate > 0) & ru.isin("ml/hour", "ml/min", "ml/kg/hour")
               & (F.when(ru == "ml/hour", rate < 2000).when(ru == "ml/min", rate < 33.33)
                  .when(ru == "ml/kg/hour", rate < 30).otherwise(True)))
    other_src = live.where(amount_ok | rate_ok)
    if exclude_classified_from_other:
        classified = [*RBC_MV, *PLASMA_MV, *CRYSTALLOID_MV, *COLLOID_MV]
        other_src = other_src.where(~item.isin(classified))
    other = other_src.select("icustay_id", F.col("starttime").alias("t"), F.lit("other").alias("cls"),
                             F.round(other_ml).alias("ml"))
    out = (t["outputevents"].select("icustay_id", "charttime", "value")
           .where(F.col("value").isNotNull() & F.col("icustay_id").isNotNull())
           .select("icustay_id", F.col("charttime").alias("t"), F.lit("output").alias("cls"),
                   F.round("value").alias("ml")))
    return (blood.unionByName(plasma).unionByName(cryst).unionByName(coll_mv).unionByName(coll_ce)
            .unionByName(other).unionByName(charted_volumes(t)).unionByName(out))


def _fluid_events(t: Tables, exclude_classified_from_other: bool = False) -> DataFrame:
    anchors = t.stage("infection_onset", _infection_onset).select("icustay_id", "earliestOnset")
    rows = assign_bins(volume_rows(t, exclude_classified_from_other), anchors, ["icustay_id"], "t",
                       "earliestOnset", C.GRID_START, C.GRID_STOP, C.GRID_STEP)
    agg = rows.groupBy(*BIN).agg(*[F.sum(F.when(F.col("cls") == c, F.col("ml"))).alias(f"{c}_ml")
                                   for c in CLASSES])
    b = grid(t).select(*BIN).join(agg, BIN, "left")
    return b.select(*BIN, *[F.coalesce(F.col(f"{c}_ml"), F.lit(0.0)).alias(f"{c}_ml") for c in CLASSES])


def fluid_events(spark: SparkSession, source, exclude_classified_from_other: bool = False) -> DataFrame:
    """Per grid bin, mL of red cells and plasma (by end time), crystalloid
    and colloid boluses, other inputs (amounts, or rates over the infusion
    length) and all outputs; 0 where none. An infusion counts wholly in the
    bin of its start (or end) time."""
    t = as_tables(spark, source)
    return t.stage(f"fluid_events_{exclude_classified_from_other}",
                   lambda tt: _fluid_events(tt, exclude_classified_from_other))


def _fluid_balance(t: Tables, exclude_classified_from_other: bool = False) -> DataFrame:
    ev = fluid_events(t.spark, t, exclude_classified_from_other)
    total_in = sum(F.col(f"{c}_ml") for c in CLASSES if c != "output")
    b = ev.select(*BIN, total_in.alias("total_input_4hr"), F.col("output_ml").alias("total_output_4hr"))
    b = b.withColumn("net_balance_4hr", F.round(F.col("total_input_4hr") - F.col("total_output_4hr"), 1))
    run = (Window.partitionBy("icustay_id").orderBy("hour_offset")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return b.select(*BIN, "total_input_4hr", "total_output_4hr", "net_balance_4hr",
                    F.sum("total_input_4hr").over(run).alias("total_input_cumulative"),
                    F.sum("total_output_4hr").over(run).alias("total_output_cumulative"),
                    F.sum("net_balance_4hr").over(run).alias("cumulative_balance"),
                    F.round(F.col("total_output_4hr") / 4.0, 1).alias("hourly_output_rate"))


def fluid_balance(spark: SparkSession, source, exclude_classified_from_other: bool = False) -> DataFrame:
    """Per grid bin: total input (all five input classes), total output,
    net balance (1 decimal), their running totals from the first bin, and
    the hourly output rate (output / 4, 1 decimal). Boluses and blood also count
    as other inputs unless ``exclude_classified_from_other`` is set."""
    t = as_tables(spark, source)
    if exclude_classified_from_other:
        return t.stage("fluid_balance_once", lambda tt: _fluid_balance(tt, True))
    return t.stage("fluid_balance", _fluid_balance)
