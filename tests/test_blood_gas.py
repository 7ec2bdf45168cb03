"""Blood gas draws made up for the test, one set for every onset stay."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from vigil.plans import blood_gas, cohort

# minutes after the onset, item, text, number: an arterial, an unlabelled and two venous draws
ROWS = [(60, 50800, "ART", None), (60, 50821, None, 80.0), (60, 50816, None, 50.0), (60, 50818, None, 40.0),
        (60, 50820, None, 7.3), (60, 50813, None, 2.0), (60, 50802, None, -4.0), (60, 50817, None, 101.0),
        (90, 50821, None, 100.0), (90, 50816, None, 40.0), (90, 50820, None, 7.5), (90, 50813, None, 5.0),
        (90, 50960, None, 9.0),
        (100, 50800, "VEN", None), (100, 50821, None, 20.0), (100, 50817, None, 20.0),
        (120, 50800, "VEN", None), (120, 50821, None, 400.0), (120, 50816, None, 100.0),
        (130, 50820, None, 6.9)]  # no PO2, no draw


@pytest.fixture(scope="module")
def folder(spark, sf001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("gas")
    for name in os.listdir(sf001):
        if name not in ("labevents.parquet", "chartevents.parquet"):
            os.symlink(os.path.join(sf001, name), folder / name)
    onset = cohort.infection_onset(spark, sf001).dropDuplicates(["hadm_id"])
    given = spark.createDataFrame(ROWS, "minutes int, itemid int, value string, valuenum double")
    rows = onset.crossJoin(given).select("subject_id", "hadm_id", "itemid", "value", "valuenum",
                                         F.timestamp_add("MINUTE", "minutes", "earliestOnset").alias("charttime"))
    rows.write.parquet(str(folder / "labevents.parquet"))
    # an SpO2 half an hour before the onset counts on day one, not in the bin of the draws
    chart = spark.read.parquet(f"{sf001}/chartevents.parquet")
    spo2 = onset.select("subject_id", "icustay_id", F.lit(220277).alias("itemid"), F.lit(97.0).alias("valuenum"),
                        F.timestamp_add("MINUTE", F.lit(-30), "earliestOnset").alias("charttime"))
    chart.limit(0).unionByName(spo2, allowMissingColumns=True).write.parquet(str(folder / "chartevents.parquet"))
    return str(folder)


def chance(**known: float) -> float:
    z = -0.02544 + 0.04598 * known["po2"]
    for name, factor, mean, offset in blood_gas.SPECIMEN_TERMS:
        z += factor * known[name] if name in known else factor * mean + offset
    return 1 / (1 + math.exp(-z))


def test_summary_per_bin(spark, folder):
    rows = blood_gas.blood_gas_binned(spark, folder).collect()
    assert rows and {r.hour_offset for r in rows} == {0}
    chances = [chance(po2=80, fio2=50, pco2=40, ph=7.3, lactate=2), chance(po2=100, fio2=40, ph=7.5, lactate=5),
               chance(po2=400, fio2=100)]
    assert chance(po2=20, so2=20) < 0.75 < min(chances[1:])  # so only the second venous draw counts as arterial
    for r in rows:
        assert (r.n_draws, r.specimen, r.specimen_pred, r.arterial_share) == (3, "VEN", "VEN", pytest.approx(2 / 3))
        assert r.specimen_prob_mean == pytest.approx(sum(chances) / 3)
        assert (r.last_charttime - r.first_charttime).total_seconds() == 3600
        assert (r.po2_min, r.po2_max, r.po2_mean) == (80, 400, pytest.approx(580 / 3))
        assert (r.pao2fio2_min, r.pao2fio2_max, r.pao2fio2_mean) == (160, 400, pytest.approx(810 / 3))
        assert (r.ph_min, r.ph_max, r.lactate_max, r.baseexcess_min) == (7.3, 7.5, 5, -4)
        assert r.aado2_calc_mean == pytest.approx(0.5 * 713 - 50 - 80)  # only one draw has a PCO2
        assert (r.so2_max, r.magnesium_max, r.spo2_mean, r.aado2_mean) == (None, None, None, None)


def test_draws_of_day_one(spark, folder):
    draws = blood_gas.blood_gas_day1(spark, folder).collect()
    # charted 90, 120 and 150 minutes before; the last is too old
    assert {(r.po2, r.spo2, r.pao2fio2) for r in draws} == {(80, 97, 160), (100, 97, 250), (400, None, 400)}
