"""Mechanical ventilation: numbered episodes on day one and per-bin state.

Chart rows are classified into four flags per chart time (ventilated,
oxygen therapy, extubated, self-extubated); extubation procedures add
extubated rows. Episodes are gaps-and-islands sessions built with window
functions partitioned by stay, so no stay's rows are paired with each
other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.operators.temporal import anchor_window, assign_bins
from vigil.plans import concepts as C
from vigil.plans.cohort import _infection_onset, day_one_stays, grid
from vigil.plans.chart import chart_items
from vigil.sources.tables import Tables, as_tables

BIN = ["icustay_id", "hour_offset"]

# Chart items whose presence means the patient is on a ventilator (minute and
# tidal volume, respiratory, inspiratory, plateau, APRV pressures, PEEP,
# pressure relief, PCV, TCPCV and pressure-support level).
VENT_SETTING_ITEMS = (
    445, 448, 449, 450, 1340, 1486, 1600, 224687,
    639, 654, 681, 682, 683, 684, 224685, 224684, 224686,
    218, 436, 535, 444, 459, 224697, 224695, 224696, 224746, 224747,
    221, 1, 1211, 1655, 2000, 226873, 224738, 224419, 224750, 227187,
    543,
    5865, 5866, 224707, 224709, 224705, 224706,
    60, 437, 505, 506, 686, 220339, 224700,
    3459,
    501, 502, 503, 224702,
    223, 667, 668, 669, 670, 671, 672,
    224701,
)
VENT_MODE_ITEMS = (720, 223849)
VENT_TYPE_ITEM = 223848
EXTUBATION_CHART_ITEM = 640
OXYGEN_ITEMS = (468, 469, 470, 471, 227287, 226732, 223834)
O2_DEVICE_ITEM = 467
# Oxygen-therapy device texts, metavision (226732) and carevue (467).
OXYGEN_DEVICES_MV = ("Nasal cannula", "Face tent", "Aerosol-cool", "Trach mask ", "High flow neb",
                     "Non-rebreather", "Venti mask ", "Medium conc mask ", "T-piece",
                     "High flow nasal cannula", "Ultrasonic neb", "Vapomist")
OXYGEN_DEVICES_CV = ("Cannula", "Nasal Cannula", "Face Tent", "Aerosol-Cool", "Trach Mask",
                     "Hi Flow Neb", "Non-Rebreather", "Venti Mask", "Medium Conc Mask", "Vapotherm",
                     "T-Piece", "Hood", "Hut", "TranstrachealCat", "Heated Neb", "Ultrasonic Neb")
# Extubation procedures (metavision); 225468 is self-extubation.
EXTUBATION_PROCEDURES = (227194, 225468, 225477)
SELF_EXTUBATION_PROCEDURE = 225468
# A ventilated row more than this many hours after the previous one starts a new episode.
NEW_EPISODE_GAP_HOURS = 8

ALL_ITEMS = (*VENT_MODE_ITEMS, VENT_TYPE_ITEM, *VENT_SETTING_ITEMS, EXTUBATION_CHART_ITEM,
             *OXYGEN_ITEMS, O2_DEVICE_ITEM)


def _norm(c: Column) -> Column:
    # text compares ignore case and trailing blanks
    return F.lower(F.rtrim(c))


def _in_texts(c: Column, texts) -> Column:
    return _norm(c).isin([t.lower().rstrip() for t in texts])


def _flag(c: Column) -> Column:
    return F.when(c, 1).otherwise(0)


def vent_chart_flags(t: Tables) -> DataFrame:
    """Per chart row: the four ventilation flags (0/1)."""
    ce = (chart_items(t).select("icustay_id", "itemid", "charttime", "value", "error")
          .where(F.col("itemid").isin(list(ALL_ITEMS)) & F.col("value").isNotNull()
                 & F.col("icustay_id").isNotNull() & (F.col("error").isNull() | (F.col("error") == 0))))
    i, v = F.col("itemid"), F.col("value")
    mech = (((i == 720) & (_norm(v) != "other/remarks")) | ((i == VENT_TYPE_ITEM) & (_norm(v) != "other"))
            | (i == 223849) | ((i == O2_DEVICE_ITEM) & (_norm(v) == "ventilator"))
            | i.isin(list(VENT_SETTING_ITEMS)))
    oxy = (((i == 226732) & _in_texts(v, OXYGEN_DEVICES_MV))
           | ((i == O2_DEVICE_ITEM) & _in_texts(v, OXYGEN_DEVICES_CV)))
    ext = (i == EXTUBATION_CHART_ITEM) & _in_texts(v, ("Extubated", "Self Extubation"))
    self_ext = (i == EXTUBATION_CHART_ITEM) & (_norm(v) == "self extubation")
    return ce.select("icustay_id", "charttime", _flag(mech).alias("mechvent"), _flag(oxy).alias("oxygen"),
                     _flag(ext).alias("extubated"), _flag(self_ext).alias("self_extubated"))


def extubation_procedures(t: Tables) -> DataFrame:
    pm = (t["procedureevents_mv"].select("icustay_id", "itemid", "starttime")
          .where(F.col("itemid").isin(list(EXTUBATION_PROCEDURES)) & F.col("icustay_id").isNotNull()))
    return pm.select("icustay_id", F.col("starttime").alias("charttime"), F.lit(0).alias("mechvent"),
                     F.lit(0).alias("oxygen"), F.lit(1).alias("extubated"),
                     F.when(F.col("itemid") == SELF_EXTUBATION_PROCEDURE, 1).otherwise(0).alias("self_extubated"))


def _per_time(rows: DataFrame, keys) -> DataFrame:
    return rows.groupBy(*keys, "charttime").agg(*[F.max(c).alias(c) for c in
                                                  ("mechvent", "oxygen", "extubated", "self_extubated")])


def sessionize_ventilation(rows: DataFrame) -> DataFrame:
    """Number ventilation episodes per stay from flagged rows.

    A row starts an episode if the previous row of its class (ventilated or
    extubated, versus neither) was an extubation, or it is oxygen therapy
    without ventilation, or it is ventilated more than 8 h after the
    previous ventilated row. Only ventilated or extubated rows belong to an
    episode. Episodes need a ventilated row and non-zero length; they are
    renumbered from 1.
    """
    in_class = (F.col("mechvent") == 1) | (F.col("extubated") == 1)
    order = [F.col("charttime"), F.col("mechvent").desc(), F.col("extubated").desc()]
    by_vent = Window.partitionBy("icustay_id", "mechvent").orderBy(*order)
    by_class = Window.partitionBy("icustay_id", in_class).orderBy(*order)
    prev_vent = F.when(F.col("mechvent") == 1, F.lag("charttime").over(by_vent))
    r = rows.withColumns({"_prev_vent": prev_vent,
                          "_prev_ext": F.lag("extubated").over(by_class)})
    new = ((F.col("_prev_ext") == 1) | ((F.col("mechvent") == 0) & (F.col("oxygen") == 1))
           | (F.col("charttime") > F.col("_prev_vent") + F.expr(f"INTERVAL {NEW_EPISODE_GAP_HOURS} HOURS")))
    r = r.withColumn("_new", F.when(new, 1).otherwise(0))
    # running count with ties sharing a value (RANGE frame)
    running = Window.partitionBy("icustay_id").orderBy("charttime")
    r = r.withColumn("_vnum", F.when(in_class, F.sum("_new").over(running)))
    ep = (r.where(F.col("_vnum").isNotNull()).groupBy("icustay_id", "_vnum")
          .agg(F.min("charttime").alias("starttime"), F.max("charttime").alias("endtime"),
               F.max("mechvent").alias("_any_vent"))
          .where((F.col("starttime") != F.col("endtime")) & (F.col("_any_vent") == 1)))
    num = Window.partitionBy("icustay_id").orderBy("_vnum")
    return ep.select("icustay_id", F.row_number().over(num).cast("int").alias("ventnum"),
                     "starttime", "endtime",
                     (F.timestamp_diff("MINUTE", F.col("starttime"), F.col("endtime")) / 60.0)
                     .alias("duration_hours"))


def _ventilation_episodes(t: Tables) -> DataFrame:
    st = day_one_stays(t).select("icustay_id", "earliestOnset")
    chart = anchor_window(vent_chart_flags(t), st, ["icustay_id"], "charttime", "earliestOnset", 0, 24)
    chart = _per_time(chart, ["icustay_id"])
    proc = extubation_procedures(t).join(st.select("icustay_id"), "icustay_id", "left_semi")
    rows = chart.unionByName(proc).distinct()
    return sessionize_ventilation(rows)


def ventilation_episodes(spark: SparkSession, source) -> DataFrame:
    """Numbered mechanical-ventilation episodes of stays holding their onset,
    from day-one ventilation charting and extubation procedures, with start,
    end and duration in hours."""
    return as_tables(spark, source).stage("ventilation_episodes", _ventilation_episodes)


def _ventilation_binned(t: Tables) -> DataFrame:
    g = grid(t)
    anchors = t.stage("infection_onset", _infection_onset).select("icustay_id", "earliestOnset")
    chart = _per_time(assign_bins(vent_chart_flags(t), anchors, ["icustay_id"], "charttime", "earliestOnset",
                                  C.GRID_START, C.GRID_STOP, C.GRID_STEP), BIN)
    proc = assign_bins(extubation_procedures(t), anchors, ["icustay_id"], "charttime", "earliestOnset",
                       C.GRID_START, C.GRID_STOP, C.GRID_STEP).drop("earliestOnset")
    rows = chart.unionByName(proc)
    agg = rows.groupBy(*BIN).agg(
        F.max("mechvent").alias("mechvent"), F.max("oxygen").alias("oxygen_therapy"),
        F.max("extubated").alias("extubated"), F.max("self_extubated").alias("self_extubated"),
        F.count_if(F.col("mechvent") == 1).alias("vent_measurements"),
        F.count_if(F.col("oxygen") == 1).alias("oxygen_measurements"),
        F.count_if(F.col("extubated") == 1).alias("extubation_events"))
    b = g.select(*BIN).join(agg, BIN, "left")
    zero = ["mechvent", "oxygen_therapy", "extubated", "self_extubated", "vent_measurements",
            "oxygen_measurements", "extubation_events"]
    b = b.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in zero})
    status = (F.when(F.col("mechvent") == 1, "Mechanical_Ventilation")
              .when(F.col("oxygen_therapy") == 1, "Oxygen_Therapy")
              .when(F.col("extubated") == 1, "Extubated").otherwise("No_Support"))
    w = Window.partitionBy("icustay_id").orderBy("hour_offset")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("mechvent").over(w)
    start = F.when((F.col("mechvent") == 1) & (prev.isNull() | (prev == 0)), 1).otherwise(0)
    b = b.withColumns({"vent_status": status, "vent_start": start,
                       "vent_end": F.when((F.col("mechvent") == 0) & (prev == 1), 1).otherwise(0)})
    return b.select(*BIN, *zero, "vent_status", "vent_start", "vent_end",
                    F.sum(F.col("mechvent") * C.GRID_STEP).over(run).alias("cumulative_vent_hours"),
                    F.sum("vent_start").over(run).alias("total_vent_episodes"))


def ventilation_binned(spark: SparkSession, source) -> DataFrame:
    """Per grid bin: ventilation, oxygen and extubation flags and counts, a
    status (ventilated > oxygen > extubated > none), start and end markers,
    running ventilated hours and running episode count. Bins without
    ventilation charting carry zeros and 'No_Support'."""
    return as_tables(spark, source).stage("ventilation_binned", _ventilation_binned)
