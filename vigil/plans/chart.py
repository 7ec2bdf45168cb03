"""The chart rows the pipeline reads, extracted in one pass.

Vitals, coma score, weights, oxygen (SpO2, FiO2), ventilation and charted
colloid volumes all read a few hundred chart items. Instead of one scan of
the (largest) chart table per domain, the rows of those items are selected
once with the columns the domains use and shared as a stage (written below
the shared folder, so later jobs over the same inputs read it directly).
The domains look at the time around a stay's onset only, a small part of all
charting, so the stage holds the rows of that time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.time import add_hours
from vigil.plans import concepts as C
from vigil.plans.cohort import _infection_onset
from vigil.sources.tables import Tables

CHART_COLUMNS = ("icustay_id", "itemid", "charttime", "value", "valuenum", "error")


def pipeline_items() -> list[int]:
    from vigil.plans.fluids import COLLOID_CHART
    from vigil.plans.ventilation import ALL_ITEMS

    items = {c for k in C.VITALS for c in k.codes}
    items.update(C.GCS_MOTOR + C.GCS_VERBAL + C.GCS_EYES)
    items.update(C.WEIGHT_KG + C.WEIGHT_LB + C.WEIGHT_OZ)
    items.update(C.SPO2_ITEMS + C.FIO2_CHART)
    items.update(ALL_ITEMS)
    items.update(COLLOID_CHART)
    return sorted(items)


def _chart_items(t: Tables) -> DataFrame:
    rows = (t["chartevents"].select(*CHART_COLUMNS)
            .where(F.col("itemid").isin(pipeline_items()) & F.col("icustay_id").isNotNull()))
    onsets = (t.stage("infection_onset", _infection_onset).groupBy("icustay_id")
              .agg(F.min("earliestOnset").alias("_first"), F.max("earliestOnset").alias("_last")))
    near = F.col("charttime").between(add_hours("_first", C.GRID_START), add_hours("_last", C.GRID_STOP + C.GRID_STEP))
    return rows.join(onsets, "icustay_id").where(near).select(*CHART_COLUMNS)


def chart_items(t: Tables) -> DataFrame:
    """Chart rows of every item the pipeline uses, from the first to the last
    hour of the grid around a stay's onset."""
    return t.stage("chart_items", _chart_items)
