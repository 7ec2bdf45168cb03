"""Plain-SQL statements of what the cohort and panel plans compute.

Each constant is a self-contained query over the raw tables (registered as
views under their own names) in the DuckDB dialect. They are written the
direct way - literal range joins, all-pairs joins, ``ROW_NUMBER`` - which
is fine for small test tables and independent of the DataFrame plans, so
the tests can compare the two. Timestamps differences use ``date_sub``,
which counts whole elapsed units like Spark's ``timestamp_diff``.
"""

from __future__ import annotations

from vigil.plans import concepts as C


def _alternation(patterns) -> str:
    """Regex alternation of LIKE bodies ('%' = any run of characters)."""
    return "|".join(p.lower().replace("%", ".*") for p in patterns)


def _in(ids) -> str:
    return ", ".join(str(i) for i in ids)


ABX_REGEX = _alternation(C.ANTIBIOTIC_PATTERNS)
WITHDRAWAL_REGEX = _alternation(C.WITHDRAWAL_PHRASES)

ELIGIBLE_ADMISSIONS_SQL = f"""
WITH adults AS (
  SELECT a.subject_id, a.hadm_id,
         date_sub('second', p.dob, a.admittime) / (365.25 * 86400) AS age_raw
  FROM admissions a JOIN patients p ON a.subject_id = p.subject_id
  WHERE upper(ltrim(a.discharge_location)) NOT LIKE 'HOSPICE%'
)
SELECT subject_id, hadm_id, round(age_raw, 2) AS age
FROM adults
WHERE age_raw >= 18
  AND hadm_id NOT IN (SELECT hadm_id FROM noteevents
                      WHERE hadm_id IS NOT NULL
                        AND regexp_matches(lower(text), '{WITHDRAWAL_REGEX}'))
"""

ANTIBIOTIC_EVENTS_SQL = f"""
WITH abx_items AS (
  SELECT itemid, label FROM d_items
  WHERE coalesce(contains(lower(category), 'antibiotic'), false)
     OR coalesce(regexp_matches(lower(label), '{ABX_REGEX}'), false)
), events AS (
  SELECT subject_id, hadm_id, startdate AS admin_time, drug AS drug_name, 'Prescription' AS source
  FROM prescriptions
  WHERE startdate IS NOT NULL AND regexp_matches(lower(drug), '{ABX_REGEX}')
  UNION ALL
  SELECT m.subject_id, m.hadm_id, m.starttime, i.label, 'MV'
  FROM inputevents_mv m JOIN abx_items i ON m.itemid = i.itemid
  WHERE m.starttime IS NOT NULL
)
SELECT DISTINCT e.subject_id, e.hadm_id, s.icustay_id, e.admin_time, e.drug_name, e.source
FROM events e JOIN icustays s
  ON e.subject_id = s.subject_id AND e.hadm_id = s.hadm_id
 AND e.admin_time BETWEEN s.intime AND s.outtime
"""

INFECTION_ONSET_SQL = f"""
WITH abx AS ({ANTIBIOTIC_EVENTS_SQL}),
cultures AS (
  SELECT DISTINCT s.subject_id, s.hadm_id, s.icustay_id, m.charttime AS t
  FROM microbiologyevents m JOIN icustays s
    ON m.subject_id = s.subject_id AND m.hadm_id = s.hadm_id
   AND m.charttime BETWEEN s.intime AND s.outtime
  WHERE m.charttime IS NOT NULL
), pairs AS (
  SELECT c.subject_id, c.hadm_id, c.icustay_id, least(c.t, a.admin_time) AS onset
  FROM cultures c JOIN abx a ON c.icustay_id = a.icustay_id
  WHERE (c.t < a.admin_time AND date_sub('hour', c.t, a.admin_time) <= 72)
     OR (a.admin_time < c.t AND date_sub('hour', a.admin_time, c.t) <= 24)
), per_adm AS (
  SELECT subject_id, hadm_id, min(onset) AS earliestOnset FROM pairs GROUP BY subject_id, hadm_id
)
SELECT DISTINCT p.subject_id, p.hadm_id, p.icustay_id, a.earliestOnset
FROM pairs p JOIN per_adm a ON p.subject_id = a.subject_id AND p.hadm_id = a.hadm_id
"""

COHORT_GRID_SQL = f"""
SELECT o.subject_id, o.hadm_id, o.icustay_id, o.earliestOnset, CAST(g.h AS INTEGER) AS hour_offset,
       o.earliestOnset + to_hours(CAST(g.h AS BIGINT)) AS bin_start_time,
       o.earliestOnset + to_hours(CAST(g.h + 4 AS BIGINT)) AS bin_end_time
FROM ({INFECTION_ONSET_SQL}) o CROSS JOIN generate_series(-24, 52, 4) AS g(h)
"""

_DAY_ONE_STAYS = f"""
SELECT o.icustay_id, o.earliestOnset
FROM ({INFECTION_ONSET_SQL}) o JOIN icustays s ON o.icustay_id = s.icustay_id
WHERE o.earliestOnset BETWEEN s.intime AND s.outtime
"""

# Vital concepts as SQL CASE branches (the same rules as concepts.VITALS).
_VITAL_CASE = """CASE
    WHEN itemid IN (211, 220045) AND valuenum > 0 AND valuenum < 300 THEN 'hr'
    WHEN itemid IN (51, 442, 455, 6701, 220179, 220050) AND valuenum > 0 AND valuenum < 400 THEN 'sbp'
    WHEN itemid IN (8368, 8440, 8441, 8555, 220180, 220051) AND valuenum > 0 AND valuenum < 300 THEN 'dbp'
    WHEN itemid IN (456, 52, 6702, 443, 220052, 220181, 225312) AND valuenum > 0 AND valuenum < 300 THEN 'mbp'
    WHEN itemid IN (615, 618, 220210, 224690) AND valuenum > 0 AND valuenum < 70 THEN 'rr'
    WHEN itemid IN (223761, 678) AND valuenum > 70 AND valuenum < 120 THEN 'temp'
    WHEN itemid IN (223762, 676) AND valuenum > 10 AND valuenum < 50 THEN 'temp'
    WHEN itemid IN (646, 220277) AND valuenum > 0 AND valuenum <= 100 THEN 'spo2'
    WHEN itemid IN (807, 811, 1529, 3745, 3744, 225664, 220621, 226537) AND valuenum > 0 THEN 'glucose'
  END"""
_VITAL_VALUE = "CASE WHEN itemid IN (223761, 678) THEN (valuenum - 32) / 1.8 ELSE valuenum END"

_VITAL_STATS = ",\n  ".join(
    f"{fn}(v) FILTER (WHERE concept = '{c}') AS {c}_{st}"
    for c in C.VITAL_NAMES for st, fn in (("min", "min"), ("max", "max"), ("mean", "avg")))

_VITAL_EVENTS = f"""
SELECT icustay_id, charttime, {_VITAL_CASE} AS concept, {_VITAL_VALUE} AS v
FROM chartevents
WHERE (error IS NULL OR error = 0) AND valuenum IS NOT NULL AND icustay_id IS NOT NULL
"""

VITALS_DAY1_SQL = f"""
WITH st AS ({_DAY_ONE_STAYS}),
ev AS (
  SELECT e.icustay_id, e.concept, e.v
  FROM ({_VITAL_EVENTS}) e JOIN st ON e.icustay_id = st.icustay_id
  WHERE e.concept IS NOT NULL
    AND e.charttime BETWEEN st.earliestOnset AND st.earliestOnset + INTERVAL 24 HOUR
)
SELECT st.icustay_id,
  {_VITAL_STATS}
FROM st LEFT JOIN ev ON st.icustay_id = ev.icustay_id
GROUP BY st.icustay_id
"""

VITALS_BINNED_SQL = f"""
WITH g AS ({COHORT_GRID_SQL}),
ev AS (
  SELECT g.icustay_id, g.hour_offset, e.concept, e.v
  FROM g JOIN ({_VITAL_EVENTS}) e ON e.icustay_id = g.icustay_id
   AND e.charttime >= g.bin_start_time AND e.charttime < g.bin_end_time
  WHERE e.concept IS NOT NULL
)
SELECT g.icustay_id, g.hour_offset,
  {_VITAL_STATS}
FROM g LEFT JOIN ev ON g.icustay_id = ev.icustay_id AND g.hour_offset = ev.hour_offset
GROUP BY g.icustay_id, g.hour_offset
"""

_FILL = ",\n  ".join(
    f"""coalesce({c}_mean,
           CASE WHEN lag(hour_offset) OVER w = hour_offset - 4 THEN lag({c}_mean) OVER w END,
           CASE WHEN lead(hour_offset) OVER w = hour_offset + 4 THEN lead({c}_mean) OVER w END,
           avg({c}_mean) OVER (PARTITION BY icustay_id),
           (SELECT avg({c}_mean) FROM b),
           {C.VITAL_DEFAULTS[c]}) AS {c}"""
    for c in C.VITAL_NAMES)
_FLAGS = ",\n  ".join(f"CASE WHEN {c}_mean IS NULL THEN 1 ELSE 0 END AS {c}_imputed" for c in C.VITAL_NAMES)

VITALS_IMPUTED_SQL = f"""
WITH b AS ({VITALS_BINNED_SQL}),
f AS (
  SELECT icustay_id, hour_offset,
  {_FILL},
  {_FLAGS}
  FROM b
  WINDOW w AS (PARTITION BY icustay_id ORDER BY hour_offset)
)
SELECT *, CASE WHEN sbp > 30 THEN round(least(hr / sbp, 5.0), 3) END AS shock_index FROM f
"""

LOOKAHEAD_AUDIT_SQL = f"""
WITH b AS ({VITALS_BINNED_SQL}), g AS ({COHORT_GRID_SQL}),
long AS ({" UNION ALL ".join(f"SELECT icustay_id, hour_offset, '{c}' AS concept, {c}_mean AS v FROM b" for c in C.VITAL_NAMES)}),
late AS (SELECT DISTINCT g.icustay_id, g.hour_offset, {_VITAL_CASE} AS concept
         FROM g JOIN chartevents e ON e.icustay_id = g.icustay_id AND charttime >= bin_start_time AND charttime < bin_end_time
         WHERE (error IS NULL OR error = 0) AND (storetime IS NULL OR storetime > bin_end_time)),
f AS (SELECT l.*, k.concept IS NOT NULL AS late, lag(v) OVER w AS before, lead(v) OVER w AS after,
             avg(v) OVER (PARTITION BY l.icustay_id, l.concept) AS mean
      FROM long l LEFT JOIN late k ON k.icustay_id = l.icustay_id AND k.hour_offset = l.hour_offset AND k.concept = l.concept
      WINDOW w AS (PARTITION BY l.icustay_id, l.concept ORDER BY l.hour_offset)),
c AS (SELECT concept, count(*) AS n, count(*) FILTER (WHERE v IS NOT NULL AND NOT late) AS n_known,
             count(*) FILTER (WHERE v IS NOT NULL AND late) AS n_late,
             count(*) FILTER (WHERE v IS NULL AND before IS NOT NULL) AS n_carried,
             count(*) FILTER (WHERE v IS NULL AND before IS NULL AND coalesce(after, mean) IS NOT NULL) AS n_future,
             count(*) FILTER (WHERE v IS NULL AND before IS NULL AND coalesce(after, mean) IS NULL) AS n_default
      FROM f GROUP BY concept)
SELECT *, (n_late + n_future) / n AS lookahead_share FROM c
"""

STAY_COVERAGE_SQL = f"""
SELECT icustay_id, count(*) AS n_bins,
       count(*) FILTER (WHERE hr_imputed = 0) AS n_observed,
       min(hour_offset) FILTER (WHERE hr_imputed = 0) AS min_offset,
       max(hour_offset) FILTER (WHERE hr_imputed = 0) AS max_offset,
       100 * avg(hr_imputed) AS imputed_pct
FROM ({VITALS_IMPUTED_SQL}) GROUP BY icustay_id
"""

URINE_OUTPUT_DAY1_SQL = f"""
WITH st AS ({_DAY_ONE_STAYS}),
ev AS (
  SELECT o.icustay_id,
         CASE WHEN o.itemid = {C.IRRIGANT_IN} AND o.value > 0 THEN -o.value ELSE o.value END AS ml
  FROM outputevents o JOIN st ON o.icustay_id = st.icustay_id
  WHERE o.itemid IN ({_in(C.URINE_ITEMS)}) AND o.value IS NOT NULL
    AND o.charttime BETWEEN st.earliestOnset AND st.earliestOnset + INTERVAL 24 HOUR
)
SELECT st.icustay_id, coalesce(sum(ev.ml), 0.0) AS urine_ml
FROM st LEFT JOIN ev ON st.icustay_id = ev.icustay_id GROUP BY st.icustay_id
"""

WEIGHTS_BINNED_SQL = f"""
WITH g AS ({COHORT_GRID_SQL}),
w AS (
  SELECT icustay_id, charttime,
         CASE WHEN itemid IN ({_in(C.WEIGHT_LB)}) THEN valuenum * {C.LB_TO_KG}
              WHEN itemid IN ({_in(C.WEIGHT_OZ)}) THEN valuenum * {C.OZ_TO_KG}
              ELSE valuenum END AS kg
  FROM chartevents
  WHERE itemid IN ({_in(C.WEIGHT_KG + C.WEIGHT_LB + C.WEIGHT_OZ)})
    AND (error IS NULL OR error = 0) AND valuenum IS NOT NULL AND valuenum <> 0
), b AS (
  SELECT g.icustay_id, g.hour_offset, avg(w.kg) AS weight_raw
  FROM g LEFT JOIN w ON w.icustay_id = g.icustay_id
   AND w.charttime >= g.bin_start_time AND w.charttime < g.bin_end_time
  GROUP BY g.icustay_id, g.hour_offset
)
SELECT icustay_id, hour_offset, weight_raw,
       coalesce(weight_raw, avg(weight_raw) OVER (PARTITION BY icustay_id)) AS weight
FROM b
"""

VASOPRESSOR_RATES_BINNED_SQL = f"""
WITH g AS ({COHORT_GRID_SQL}),
v AS (
  SELECT icustay_id, itemid, starttime, rate FROM inputevents_mv
  WHERE itemid IN ({_in(C.VASOPRESSORS.values())}) AND statusdescription <> 'Rewritten' AND rate > 0
)
SELECT g.icustay_id, g.hour_offset,
  {", ".join(f"max(v.rate) FILTER (WHERE v.itemid = {i}) AS rate_{d}" for d, i in C.VASOPRESSORS.items())}
FROM g LEFT JOIN v ON v.icustay_id = g.icustay_id
 AND v.starttime >= g.bin_start_time AND v.starttime < g.bin_end_time
GROUP BY g.icustay_id, g.hour_offset
"""

FLUID_DOSE_LEVELS_SQL = f"""
WITH g AS ({COHORT_GRID_SQL}),
f AS (
  SELECT m.icustay_id, m.starttime, m.amount FROM inputevents_mv m
  JOIN d_items d ON m.itemid = d.itemid
  WHERE d.category IN ('Fluids/Intake', 'Blood Products/Colloids')
    AND lower(m.amountuom) = 'ml' AND m.statusdescription <> 'Rewritten'
), t AS (
  SELECT g.icustay_id, g.hour_offset, coalesce(sum(f.amount), 0.0) AS total_input
  FROM g LEFT JOIN f ON f.icustay_id = g.icustay_id
   AND f.starttime >= g.bin_start_time AND f.starttime < g.bin_end_time
  GROUP BY g.icustay_id, g.hour_offset
)
SELECT icustay_id, hour_offset, total_input,
  CASE WHEN total_input IS NULL THEN 4 WHEN total_input = 0 THEN 0 WHEN total_input < 0 THEN 1
       WHEN total_input <= 50 THEN 1 WHEN total_input <= 180 THEN 2
       WHEN total_input <= 530 THEN 3 ELSE 4 END AS fluid_level
FROM t
"""

STAY_BIN_ACTIONS_SQL = f"""
WITH f AS ({FLUID_DOSE_LEVELS_SQL}), v AS ({VASOPRESSOR_RATES_BINNED_SQL}),
j AS (
  SELECT f.icustay_id, f.hour_offset, f.fluid_level,
         greatest(coalesce(rate_norepinephrine, 0), coalesce(rate_epinephrine, 0),
                  coalesce(rate_dopamine, 0), coalesce(rate_dobutamine, 0)) AS vaso_dose
  FROM f JOIN v ON f.icustay_id = v.icustay_id AND f.hour_offset = v.hour_offset
), l AS (
  SELECT *, CASE WHEN vaso_dose = 0 THEN 0 WHEN vaso_dose <= 0.08 THEN 1 WHEN vaso_dose <= 0.22 THEN 2
                 WHEN vaso_dose <= 0.45 THEN 3 ELSE 4 END AS vaso_level
  FROM j
)
SELECT icustay_id, hour_offset, fluid_level, vaso_dose, vaso_level,
       5 * fluid_level + vaso_level AS action
FROM l
"""

DEMOGRAPHICS_SQL = f"""
SELECT o.icustay_id, o.subject_id, o.hadm_id,
  round(date_sub('second', p.dob, a.admittime) / (365.25 * 86400), 2) AS age,
  CASE WHEN upper(p.gender) = 'M' THEN 1 ELSE 0 END AS male,
  CASE WHEN upper(a.ethnicity) LIKE '%ASIAN%' THEN 1 ELSE 0 END AS race_asian,
  CASE WHEN upper(a.ethnicity) LIKE '%BLACK%' THEN 1 ELSE 0 END AS race_black,
  CASE WHEN upper(a.ethnicity) LIKE '%HISPANIC%' OR upper(a.ethnicity) LIKE '%LATINO%' THEN 1 ELSE 0 END AS race_latino,
  CASE WHEN upper(a.ethnicity) LIKE '%WHITE%' THEN 1 ELSE 0 END AS race_white,
  CASE WHEN coalesce(upper(a.ethnicity) LIKE '%ASIAN%' OR upper(a.ethnicity) LIKE '%BLACK%'
            OR upper(a.ethnicity) LIKE '%HISPANIC%' OR upper(a.ethnicity) LIKE '%LATINO%'
            OR upper(a.ethnicity) LIKE '%WHITE%', false) THEN 0 ELSE 1 END AS race_other,
  CASE WHEN a.deathtime IS NOT NULL AND a.deathtime <= o.earliestOnset + INTERVAL 90 DAY THEN 1 ELSE 0 END
    AS mortality_90d,
  CAST(a.hospital_expire_flag AS INTEGER) AS died
FROM ({INFECTION_ONSET_SQL}) o
JOIN admissions a ON o.hadm_id = a.hadm_id
JOIN patients p ON o.subject_id = p.subject_id
"""

GAS_LATEST_SPO2_SQL = f"""
WITH draws AS (
  SELECT DISTINCT l.row_id, s.icustay_id, l.charttime, l.valuenum AS po2
  FROM labevents l JOIN icustays s
    ON l.subject_id = s.subject_id AND l.hadm_id = s.hadm_id
   AND l.charttime BETWEEN s.intime AND s.outtime
  WHERE l.itemid = {C.LAB_PO2} AND l.valuenum > 0 AND l.valuenum <= 800 AND l.hadm_id IS NOT NULL
), spo2 AS (
  SELECT icustay_id, charttime, valuenum FROM chartevents
  WHERE itemid IN ({_in(C.SPO2_ITEMS)}) AND valuenum > 0 AND valuenum <= 100
    AND (error IS NULL OR error = 0)
), latest AS (
  SELECT d.row_id, d.icustay_id, max(s.charttime) AS spo2_time
  FROM draws d JOIN spo2 s ON s.icustay_id = d.icustay_id
   AND s.charttime BETWEEN d.charttime - INTERVAL 2 HOUR AND d.charttime
  GROUP BY d.row_id, d.icustay_id
), valued AS (
  SELECT l.row_id, l.icustay_id, l.spo2_time, max(s.valuenum) AS spo2
  FROM latest l JOIN spo2 s ON s.icustay_id = l.icustay_id AND s.charttime = l.spo2_time
  GROUP BY l.row_id, l.icustay_id, l.spo2_time
)
SELECT d.row_id, d.icustay_id, d.charttime, d.po2, v.spo2, v.spo2_time
FROM draws d LEFT JOIN valued v ON d.row_id = v.row_id AND d.icustay_id = v.icustay_id
"""

HEART_RATE_HISTOGRAM_SQL = """
WITH v AS (
  SELECT valuenum AS v FROM chartevents
  WHERE itemid IN (211, 220045) AND (error IS NULL OR error = 0) AND valuenum > 0 AND valuenum < 300
), b AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
binned AS (
  SELECT CASE WHEN b.hi = b.lo THEN 1
              ELSE CAST(least(30, greatest(1, floor((v.v - b.lo) / ((b.hi - b.lo) / 30.0)) + 1)) AS INTEGER)
         END AS bin
  FROM v CROSS JOIN b
)
SELECT CAST(g.bin AS INTEGER) AS bin,
       b.lo + (g.bin - 1) * (b.hi - b.lo) / 30.0 AS bin_low,
       b.lo + g.bin * (b.hi - b.lo) / 30.0 AS bin_high,
       (SELECT count(*) FROM binned WHERE binned.bin = g.bin) AS count
FROM generate_series(1, 30) AS g(bin) CROSS JOIN b
"""

ITEM_VALUE_PROFILE_SQL = """
SELECT itemid, count(*) AS n, avg(valuenum) AS mean, stddev_pop(valuenum) AS sd_pop,
       stddev_samp(valuenum) AS sd_samp, min(valuenum) AS min,
       quantile_cont(valuenum, 0.25) AS q1, quantile_cont(valuenum, 0.5) AS median,
       quantile_cont(valuenum, 0.75) AS q3, max(valuenum) AS max
FROM chartevents
WHERE valuenum IS NOT NULL AND (error IS NULL OR error = 0)
GROUP BY itemid
"""

LATE_CHART_REPORT_SQL = """
SELECT CAST(charttime AS DATE) AS day, itemid, count(*) AS n_rows,
       count(*) FILTER (WHERE date_sub('microsecond', charttime, storetime) > 86400000000) AS n_late,
       max(date_sub('hour', charttime, storetime)) AS max_delay_hours
FROM chartevents WHERE storetime IS NOT NULL
GROUP BY CAST(charttime AS DATE), itemid
"""

LAB_SCALER_SQL = """
WITH s AS (
  SELECT itemid, count(*) AS n, avg(valuenum) AS mean,
         CASE WHEN stddev_pop(valuenum) = 0 THEN 1.0 ELSE stddev_pop(valuenum) END AS sd,
         min(valuenum) AS lo, max(valuenum) AS hi
  FROM labevents WHERE valuenum IS NOT NULL GROUP BY itemid
)
SELECT itemid, n, mean, sd, (lo - mean) / sd AS z_min, (hi - mean) / sd AS z_max FROM s
"""

STAY_LENGTH_BOX_STATS_SQL = """
WITH q AS (
  SELECT first_careunit, quantile_cont(los, 0.25) AS q1, quantile_cont(los, 0.5) AS median,
         quantile_cont(los, 0.75) AS q3
  FROM icustays WHERE los IS NOT NULL GROUP BY first_careunit
)
SELECT q.first_careunit, q.q1, q.median, q.q3,
       min(i.los) FILTER (WHERE i.los >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(i.los) FILTER (WHERE i.los <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE i.los < q.q1 - 1.5 * (q.q3 - q.q1) OR i.los > q.q3 + 1.5 * (q.q3 - q.q1))
         AS n_outliers
FROM q JOIN icustays i ON i.first_careunit = q.first_careunit AND i.los IS NOT NULL
GROUP BY q.first_careunit, q.q1, q.median, q.q3
"""

WITHDRAWAL_PHRASE_COUNTS_SQL = f"""
WITH p AS (SELECT unnest([{", ".join(repr(p) for p in C.WITHDRAWAL_PHRASES)}]) AS phrase)
SELECT p.phrase, count(n.row_id) AS n_notes, count(DISTINCT n.hadm_id) AS n_admissions
FROM p LEFT JOIN noteevents n ON n.text IS NOT NULL AND contains(lower(n.text), p.phrase)
GROUP BY p.phrase
"""

_EVENT_TIMES = """
SELECT c.icustay_id, c.t FROM (
  SELECT icustay_id, charttime AS t FROM chartevents
  UNION SELECT icustay_id, charttime FROM outputevents
  UNION SELECT icustay_id, starttime FROM inputevents_mv
  UNION SELECT icustay_id, startdate FROM prescriptions
) c JOIN icustays s ON c.icustay_id = s.icustay_id AND c.t BETWEEN s.intime AND s.outtime
WHERE s.outtime IS NOT NULL
UNION
SELECT s.icustay_id, l.charttime FROM labevents l JOIN icustays s
  ON l.subject_id = s.subject_id AND l.hadm_id = s.hadm_id AND l.charttime BETWEEN s.intime AND s.outtime
WHERE s.outtime IS NOT NULL
"""

GAP_EXCLUSIONS_SQL = f"""
WITH ev AS ({_EVENT_TIMES}),
pts AS (
  SELECT icustay_id, t FROM ev
  UNION SELECT icustay_id, intime FROM icustays WHERE outtime IS NOT NULL
  UNION SELECT icustay_id, outtime FROM icustays WHERE outtime IS NOT NULL
), gaps AS (
  SELECT icustay_id, date_sub('second', lag(t) OVER (PARTITION BY icustay_id ORDER BY t), t) AS gap
  FROM pts
), per_stay AS (SELECT icustay_id, max(gap) AS g FROM gaps GROUP BY icustay_id)
SELECT s.subject_id, max(p.g) AS max_gap_seconds
FROM per_stay p JOIN icustays s ON p.icustay_id = s.icustay_id
WHERE p.g > 86400
GROUP BY s.subject_id
"""

_LAB_CASE = "CASE\n" + "\n".join(
    f"    WHEN itemid IN ({_in(ids)}) THEN '{name}'" for name, ids, _ in C.LABS) + "\n  END"
_LAB_CAP = "CASE\n" + "\n".join(
    f"    WHEN itemid IN ({_in(ids)}) THEN CASE WHEN valuenum <= {cap} THEN valuenum END"
    for name, ids, cap in C.LABS) + "\n  END"
_LAB_EVENTS = f"""
SELECT subject_id, hadm_id, charttime, {_LAB_CASE} AS analyte, {_LAB_CAP} AS value, valuenum AS raw
FROM labevents
WHERE valuenum > 0 AND hadm_id IS NOT NULL
  AND itemid IN ({_in(sorted({i for _, ids, _ in C.LABS for i in ids}))})
"""
_ANALYTES = "unnest([" + ", ".join(f"'{n}'" for n in C.LAB_NAMES) + "])"

LABS_DAY1_SQL = f"""
WITH o AS ({INFECTION_ONSET_SQL}),
ev AS (
  SELECT o.icustay_id, l.analyte, l.value
  FROM o JOIN ({_LAB_EVENTS}) l ON l.subject_id = o.subject_id AND l.hadm_id = o.hadm_id
  WHERE l.charttime BETWEEN o.earliestOnset - INTERVAL 6 HOUR AND o.earliestOnset + INTERVAL 24 HOUR
), k AS (SELECT o.icustay_id, {_ANALYTES} AS analyte FROM o)
SELECT k.icustay_id, k.analyte, min(ev.value) AS value_min, max(ev.value) AS value_max
FROM k LEFT JOIN ev ON k.icustay_id = ev.icustay_id AND k.analyte = ev.analyte
GROUP BY k.icustay_id, k.analyte
"""

LABS_BINNED_SQL = f"""
WITH g AS ({COHORT_GRID_SQL}),
ev AS (
  SELECT g.icustay_id, g.hour_offset, l.analyte, l.value, l.raw
  FROM g JOIN ({_LAB_EVENTS}) l ON l.subject_id = g.subject_id AND l.hadm_id = g.hadm_id
   AND l.charttime >= g.bin_start_time AND l.charttime < g.bin_end_time
), k AS (SELECT icustay_id, hour_offset, {_ANALYTES} AS analyte FROM g)
SELECT k.icustay_id, k.hour_offset, k.analyte, min(ev.value) AS value_min, max(ev.value) AS value_max,
       avg(ev.value) AS value_mean, count(ev.raw) AS n_measured
FROM k LEFT JOIN ev ON k.icustay_id = ev.icustay_id AND k.hour_offset = ev.hour_offset
 AND k.analyte = ev.analyte
GROUP BY k.icustay_id, k.hour_offset, k.analyte
"""

DEDUPE_CHARTEVENTS_SQL = """
WITH r AS (
  SELECT *, count(*) OVER (PARTITION BY subject_id, hadm_id, icustay_id, itemid, charttime, value, valuenum)
              AS n_copies,
         row_number() OVER (PARTITION BY subject_id, hadm_id, icustay_id, itemid, charttime, value, valuenum
                            ORDER BY storetime NULLS LAST, row_id) AS rn
  FROM chartevents
)
SELECT row_id, subject_id, hadm_id, icustay_id, itemid, charttime, storetime, value, valuenum, n_copies
FROM r WHERE rn = 1
"""

INFECTION_COHORT_SQL = f"""
SELECT o.* FROM ({INFECTION_ONSET_SQL}) o
WHERE o.hadm_id IN (SELECT hadm_id FROM ({ELIGIBLE_ADMISSIONS_SQL}))
  AND o.subject_id NOT IN (SELECT subject_id FROM ({GAP_EXCLUSIONS_SQL}))
"""

FEWEST_BINS_STAYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_observed, icustay_id) AS INTEGER) AS rank,
       icustay_id, n_observed, imputed_pct
FROM ({STAY_COVERAGE_SQL}) ORDER BY n_observed, icustay_id LIMIT 10
"""

_URINE_ROWS = f"""
SELECT icustay_id, charttime,
       CASE WHEN itemid = {C.IRRIGANT_IN} AND value > 0 THEN -value ELSE value END AS ml
FROM outputevents WHERE itemid IN ({_in(C.URINE_ITEMS)}) AND value IS NOT NULL
"""

URINE_OUTPUT_BINNED_SQL = f"""
WITH g AS ({COHORT_GRID_SQL}),
b AS (
  SELECT g.icustay_id, g.hour_offset, coalesce(sum(u.ml), 0.0) AS urine_raw
  FROM g LEFT JOIN ({_URINE_ROWS}) u ON u.icustay_id = g.icustay_id
   AND u.charttime >= g.bin_start_time AND u.charttime < g.bin_end_time
  GROUP BY g.icustay_id, g.hour_offset
), f AS (
  SELECT icustay_id, hour_offset, urine_raw,
    coalesce(CASE WHEN urine_raw > 0 THEN urine_raw END,
             CASE WHEN lag(hour_offset) OVER w = hour_offset - 4 AND lag(urine_raw) OVER w > 0
                  THEN lag(urine_raw) OVER w END,
             CASE WHEN lead(hour_offset) OVER w = hour_offset + 4 AND lead(urine_raw) OVER w > 0
                  THEN lead(urine_raw) OVER w END,
             avg(CASE WHEN urine_raw > 0 THEN urine_raw END) OVER (PARTITION BY icustay_id),
             (SELECT avg(urine_raw) FROM b WHERE urine_raw > 0),
             140.0) AS urine
  FROM b WINDOW w AS (PARTITION BY icustay_id ORDER BY hour_offset)
)
SELECT icustay_id, hour_offset, urine_raw, urine, urine / 4 AS rate,
       CASE WHEN urine_raw <= 0 THEN 1 ELSE 0 END AS urine_imputed,
       CASE WHEN urine / 4 < 35 THEN 1 ELSE 0 END AS oliguria,
       CASE WHEN urine < 17 THEN 1 ELSE 0 END AS anuria
FROM f
"""

URINE_RANK_QUINTILES_SQL = f"""
WITH u AS ({URINE_OUTPUT_DAY1_SQL}),
r AS (SELECT icustay_id, urine_ml, row_number() OVER (ORDER BY urine_ml, icustay_id) AS rank,
             count(*) OVER () AS n FROM u)
SELECT icustay_id, urine_ml, rank,
       CAST(CASE WHEN n <= 1 THEN 0 ELSE greatest(0, ceil(5.0 * (rank - 1) / (n - 1)) - 1) END AS INTEGER)
         AS level
FROM r
"""

_GCS_PARTS = f"""
SELECT icustay_id, charttime,
  max(CASE WHEN itemid IN ({_in(C.GCS_MOTOR)}) THEN valuenum END) AS motor,
  max(CASE WHEN itemid IN ({_in(C.GCS_VERBAL)}) THEN
        CASE WHEN lower(trim(value)) IN ('1.0 et/trach', 'no response-ett') THEN 0 ELSE valuenum END END)
    AS verbal,
  max(CASE WHEN itemid IN ({_in(C.GCS_EYES)}) THEN valuenum END) AS eyes
FROM chartevents
WHERE itemid IN ({_in(C.GCS_MOTOR + C.GCS_VERBAL + C.GCS_EYES)}) AND (error IS NULL OR error = 0)
  AND icustay_id IS NOT NULL
GROUP BY icustay_id, charttime
"""


def _gcs_score(m, v, e, pm, pv, pe):
    return (f"CASE WHEN {v} = 0 OR ({v} IS NULL AND {pv} = 0) THEN 15 "
            f"WHEN {pv} = 0 THEN coalesce({m}, 6) + coalesce({v}, 5) + coalesce({e}, 4) "
            f"ELSE coalesce({m}, {pm}, 6) + coalesce({v}, {pv}, 5) + coalesce({e}, {pe}, 4) END")


GCS_DAY1_SQL = f"""
WITH st AS ({_DAY_ONE_STAYS}),
p AS (
  SELECT g.* FROM ({_GCS_PARTS}) g JOIN st ON g.icustay_id = st.icustay_id
  WHERE g.charttime BETWEEN st.earliestOnset AND st.earliestOnset + INTERVAL 24 HOUR
), l AS (
  SELECT *, lag(charttime) OVER w AS pt, lag(motor) OVER w AS lm, lag(verbal) OVER w AS lv,
         lag(eyes) OVER w AS le
  FROM p WINDOW w AS (PARTITION BY icustay_id ORDER BY charttime)
), k AS (
  SELECT icustay_id, motor, verbal, eyes,
         CASE WHEN date_sub('microsecond', pt, charttime) < 21600000000 THEN lm END AS pm,
         CASE WHEN date_sub('microsecond', pt, charttime) < 21600000000 THEN lv END AS pv,
         CASE WHEN date_sub('microsecond', pt, charttime) < 21600000000 THEN le END AS pe
  FROM l
)
SELECT st.icustay_id,
       CAST(coalesce(min({_gcs_score("k.motor", "k.verbal", "k.eyes", "k.pm", "k.pv", "k.pe")}), 15) AS INTEGER)
         AS gcs_min
FROM st LEFT JOIN k ON st.icustay_id = k.icustay_id
GROUP BY st.icustay_id
"""

GCS_BINNED_SQL = f"""
WITH g AS ({COHORT_GRID_SQL}),
b AS (
  SELECT g.icustay_id, g.hour_offset, max(p.motor) AS motor, max(p.verbal) AS verbal, max(p.eyes) AS eyes
  FROM g LEFT JOIN ({_GCS_PARTS}) p ON p.icustay_id = g.icustay_id
   AND p.charttime >= g.bin_start_time AND p.charttime < g.bin_end_time
  GROUP BY g.icustay_id, g.hour_offset
), l AS (
  SELECT *, CASE WHEN lag(hour_offset) OVER w = hour_offset - 4 THEN lag(motor) OVER w END AS pm,
            CASE WHEN lag(hour_offset) OVER w = hour_offset - 4 THEN lag(verbal) OVER w END AS pv,
            CASE WHEN lag(hour_offset) OVER w = hour_offset - 4 THEN lag(eyes) OVER w END AS pe
  FROM b WINDOW w AS (PARTITION BY icustay_id ORDER BY hour_offset)
), r AS (
  SELECT icustay_id, hour_offset,
         CAST(CASE WHEN motor IS NOT NULL OR verbal IS NOT NULL OR eyes IS NOT NULL
                   THEN {_gcs_score("motor", "verbal", "eyes", "pm", "pv", "pe")} END AS INTEGER) AS gcs_raw
  FROM l
)
SELECT icustay_id, hour_offset, gcs_raw,
       CAST(coalesce(gcs_raw,
                     CASE WHEN lag(hour_offset) OVER w = hour_offset - 4 THEN lag(gcs_raw) OVER w END,
                     CASE WHEN lag(hour_offset, 2) OVER w = hour_offset - 8 THEN lag(gcs_raw, 2) OVER w END,
                     15) AS INTEGER) AS gcs,
       CASE WHEN gcs_raw IS NULL THEN 1 ELSE 0 END AS gcs_imputed
FROM r WINDOW w AS (PARTITION BY icustay_id ORDER BY hour_offset)
"""

SURVIVAL_BY_EPISODE_SQL = f"""
WITH d AS ({DEMOGRAPHICS_SQL}), g AS ({COHORT_GRID_SQL})
SELECT 'episode' AS level, count(*) AS n, avg(1 - died) AS survival FROM d
UNION ALL
SELECT 'row', count(*), avg(1 - d.died) FROM g JOIN d ON g.icustay_id = d.icustay_id
"""

OUTCOME_BY_ACTION_SQL = f"""
WITH a AS ({STAY_BIN_ACTIONS_SQL}), d AS ({DEMOGRAPHICS_SQL}),
j AS (SELECT a.action, d.died FROM a JOIN d ON a.icustay_id = d.icustay_id)
SELECT CAST(x.action AS INTEGER) AS action, count(j.action) AS n_rows, avg(1 - j.died) AS survival
FROM generate_series(0, 24) AS x(action) LEFT JOIN j ON j.action = x.action
GROUP BY x.action
"""

ACTION_DISTRIBUTION_SQL = f"""
WITH a AS ({STAY_BIN_ACTIONS_SQL}),
c AS (
  SELECT CAST(x.action AS INTEGER) AS action, count(a.action) AS count
  FROM generate_series(0, 24) AS x(action) LEFT JOIN a ON a.action = x.action GROUP BY x.action
), s AS (
  SELECT action, count, count * 1.0 / (SELECT count(*) FROM a) AS share,
         CAST(action // 5 AS INTEGER) AS fluid_level, CAST(action % 5 AS INTEGER) AS vaso_level FROM c
)
SELECT *, sum(share) OVER (PARTITION BY fluid_level) AS fluid_share,
          sum(share) OVER (PARTITION BY vaso_level) AS vaso_share
FROM s
"""

MODAL_ACTION_BY_OUTCOME_SQL = f"""
WITH a AS ({STAY_BIN_ACTIONS_SQL}), d AS ({DEMOGRAPHICS_SQL}),
c AS (SELECT icustay_id, action, count(*) AS k FROM a GROUP BY icustay_id, action),
m AS (
  SELECT icustay_id, action FROM (
    SELECT *, row_number() OVER (PARTITION BY icustay_id ORDER BY k DESC, action) AS rn FROM c) WHERE rn = 1
), j AS (SELECT d.died, m.action FROM m JOIN d ON m.icustay_id = d.icustay_id),
dom AS (SELECT CAST(x.died AS INTEGER) AS died, CAST(y.action AS INTEGER) AS action
        FROM generate_series(0, 1) AS x(died) CROSS JOIN generate_series(0, 24) AS y(action))
SELECT dom.died, dom.action, count(j.action) AS n_stays
FROM dom LEFT JOIN j ON j.died = dom.died AND j.action = dom.action
GROUP BY dom.died, dom.action
"""

COMPARE_SOURCE_PROFILES_SQL = f"""
WITH e AS (
  SELECT e.concept, e.v, s.dbsource FROM ({_VITAL_EVENTS}) e JOIN icustays s ON e.icustay_id = s.icustay_id
  WHERE e.concept IS NOT NULL
), p AS (
  SELECT concept,
         avg(v) FILTER (WHERE dbsource = 'carevue') AS mean_carevue,
         stddev_pop(v) FILTER (WHERE dbsource = 'carevue') AS sd_carevue,
         avg(v) FILTER (WHERE dbsource = 'metavision') AS mean_metavision,
         stddev_pop(v) FILTER (WHERE dbsource = 'metavision') AS sd_metavision
  FROM e GROUP BY concept
)
SELECT *, round_even(mean_metavision - mean_carevue, 2) AS mean_diff,
          round_even(sd_metavision - sd_carevue, 2) AS sd_diff
FROM p WHERE mean_carevue IS NOT NULL OR mean_metavision IS NOT NULL
"""

SPLIT_BY_STAY_SQL = f"""
WITH s AS (SELECT DISTINCT icustay_id FROM ({INFECTION_ONSET_SQL})),
r AS (SELECT icustay_id, row_number() OVER (ORDER BY md5('42:' || CAST(icustay_id AS VARCHAR)), icustay_id) AS r,
             count(*) OVER () AS n FROM s),
k AS (SELECT *, ceil(0.1 * n) AS n_test FROM r)
SELECT icustay_id,
       CASE WHEN r <= n_test THEN 'test' WHEN r <= n_test + least(ceil(0.1 * n), greatest(n - n_test, 0)) THEN 'val'
            ELSE 'train' END AS split
FROM k
"""

STRATIFIED_SPLIT_SQL = """
WITH r AS (
  SELECT hadm_id, CAST(hospital_expire_flag AS INTEGER) AS hospital_expire_flag,
         row_number() OVER (PARTITION BY hospital_expire_flag
                            ORDER BY md5('42:' || CAST(hadm_id AS VARCHAR)), hadm_id) AS r,
         count(*) OVER (PARTITION BY hospital_expire_flag) AS m
  FROM admissions
), k AS (SELECT *, floor((m * 15 + 50) / 100) AS part FROM r)
SELECT hadm_id, hospital_expire_flag,
       CASE WHEN r <= part THEN 'test' WHEN r <= 2 * part THEN 'val' ELSE 'train' END AS split
FROM k
"""

VASOPRESSOR_DOSE_QUARTILES_SQL = f"""
WITH v AS ({VASOPRESSOR_RATES_BINNED_SQL}),
d AS (
  SELECT icustay_id, hour_offset,
         coalesce(rate_norepinephrine, 0) + coalesce(rate_epinephrine, 0) + coalesce(rate_dopamine, 0)
           + coalesce(rate_dobutamine, 0) AS dose
  FROM v
), q AS (
  SELECT list_sort(list_distinct([quantile_cont(dose, 0.0), quantile_cont(dose, 0.25), quantile_cont(dose, 0.5),
                                   quantile_cont(dose, 0.75), quantile_cont(dose, 1.0)])) AS e
  FROM d WHERE dose > 0
)
SELECT icustay_id, hour_offset, dose,
       CAST(CASE WHEN dose <= 0 THEN 0
                 ELSE 1 + len(list_filter(CASE WHEN len(e) > 2 THEN e[2:len(e) - 1] ELSE [] END, lambda x: x < dose))
            END AS INTEGER) AS level
FROM d CROSS JOIN q
"""

def _re_escape(label: str) -> str:
    return "".join("\\" + ch if ch in "()[]*+?.^$|{}\\" else ch for ch in label)


def _echo_text(label: str) -> str:
    return (f"CASE WHEN strpos(text, '{label}') > 0 "
            f"THEN trim(regexp_extract(text, '{_re_escape(label)}([^\\r\\n]*)', 1)) END")


def _echo_number(label: str) -> str:
    return (f"TRY_CAST(nullif(regexp_extract(text, '{_re_escape(label)}[^\\r\\n0-9]*([0-9]+(?:\\.[0-9]+)?)', 1), '')"
            " AS DOUBLE)")


_ECHO_TIME = r"Date/Time: \[\*\*(\d{1,4})-(\d{1,2})-(\d{1,2})\*\*\] at (\d{1,2}):(\d{2})"

ECHO_REPORTS_SQL = f"""
WITH n AS (
  SELECT row_id, subject_id, hadm_id, chartdate, text,
         {_echo_text("BP (mm Hg):")} AS bp,
         [{", ".join(f"TRY_CAST(nullif(regexp_extract(text, '{_ECHO_TIME}', {i}), '') AS INTEGER)" for i in range(1, 6))}]
           AS p
  FROM noteevents WHERE trim(category) = 'Echo'
)
SELECT row_id, subject_id, hadm_id,
       coalesce(try(make_timestamp(p[1], p[2], p[3], p[4], p[5], 0)),
                CAST(chartdate AS TIMESTAMP) + INTERVAL 12 HOUR) AS charttime,
       {_echo_text("Indication:")} AS indication,
       {_echo_number("Height: (in)")} AS height,
       {_echo_number("Weight (lb):")} AS weight,
       {_echo_number("BSA (m2):")} AS bsa,
       bp,
       TRY_CAST(nullif(regexp_extract(bp, '^\\s*(\\d+)\\s*/', 1), '') AS INTEGER) AS systolic,
       TRY_CAST(nullif(regexp_extract(bp, '/\\s*(\\d+)', 1), '') AS INTEGER) AS diastolic,
       {_echo_number("HR (bpm):")} AS hr,
       {_echo_text("Status:")} AS status,
       {_echo_text("Test:")} AS test,
       {_echo_text("Doppler:")} AS doppler,
       {_echo_text("Contrast:")} AS contrast,
       {_echo_text("Technical Quality:")} AS quality
FROM n
"""

def _constraint_rules() -> list[str]:
    from vigil.sources import schemas
    from vigil.sources.constraints import ITEM_CHILDREN, PARENTS

    def dups(table: str, col: str, kind: str) -> str:
        return (f"SELECT '{kind}:{table}.{col}' AS rule, CAST(coalesce(sum(c) FILTER (WHERE c > 1), 0) AS BIGINT) "
                f"AS violations FROM (SELECT {col}, count(*) AS c FROM {table} GROUP BY {col})")

    def orphans(table: str, col: str, parent: str, pcol: str) -> str:
        return (f"SELECT 'fk:{table}.{col}' AS rule, count(*) AS violations FROM {table} "
                f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)")

    rules = []
    for table in schemas.RAW_TABLES:
        cols = [c for c, _ in schemas.COLUMNS[table]]
        rules.append(dups(table, "row_id", "pk"))
        rules += [dups(table, c, "unique") for c in schemas.UNIQUE_KEYS.get(table, [])]
        rules += [f"SELECT 'notnull:{table}.{c}' AS rule, count(*) FILTER (WHERE {c} IS NULL) AS violations "
                  f"FROM {table}" for c in schemas.NOT_NULL.get(table, [])]
        rules += [orphans(table, c, pt, pc) for c, (pt, pc) in PARENTS.items() if c in cols and pt != table]
        if table in ITEM_CHILDREN:
            rules.append(orphans(table, "itemid", "d_items", "itemid"))
    return rules


CHECK_CONSTRAINTS_SQL = "\nUNION ALL\n".join(_constraint_rules())


def _events_of(table: str, time: str) -> str:
    return f"SELECT DISTINCT '{table}' AS source, row_id, subject_id, hadm_id, {time} AS event_time FROM {table}"


PATIENT_EVENT_LOG_SQL = f"""
WITH e AS ({" UNION ALL ".join([
    *(_events_of(table, "charttime") for table in ("chartevents", "labevents", "outputevents", "inputevents_cv")),
    *(_events_of(table, "starttime") for table in ("inputevents_mv", "procedureevents_mv")),
    _events_of("prescriptions", "startdate"),
    *(_events_of(table, "coalesce(charttime, CAST(chartdate AS TIMESTAMP))")
      for table in ("microbiologyevents", "noteevents"))])})
SELECT source, row_id, subject_id, hadm_id, event_time, row_number() OVER w AS seq,
       date_sub('second', lag(event_time) OVER w, event_time) AS gap_seconds
FROM e WHERE event_time IS NOT NULL
WINDOW w AS (PARTITION BY subject_id ORDER BY event_time, source, row_id)
"""

KIDNEY_INJURY_STAGES_SQL = """
WITH v AS (SELECT subject_id, charttime, max(valuenum) AS creatinine FROM labevents
           WHERE itemid = 50912 AND valuenum > 0 AND valuenum <= 150 GROUP BY ALL),
l AS (SELECT v.*, (SELECT min(o.creatinine) FROM v o WHERE o.subject_id = v.subject_id
                    AND o.charttime BETWEEN v.charttime - INTERVAL 48 HOUR AND v.charttime) AS low_48h,
                  (SELECT min(o.creatinine) FROM v o WHERE o.subject_id = v.subject_id
                    AND o.charttime BETWEEN v.charttime - INTERVAL 7 DAY AND v.charttime) AS low_7d FROM v),
r AS (SELECT DISTINCT s.icustay_id, l.charttime, l.creatinine, l.low_48h, l.low_7d,
             round(l.creatinine - l.low_48h, 3) AS rise, round(l.creatinine / l.low_7d, 3) AS ratio
      FROM l JOIN icustays s ON s.subject_id = l.subject_id AND l.charttime BETWEEN s.intime AND s.outtime)
SELECT icustay_id, charttime, creatinine, low_48h, low_7d,
       CASE WHEN ratio >= 3 OR (creatinine >= 4 AND (rise >= 0.3 OR ratio >= 1.5)) THEN 3
            WHEN ratio >= 2 THEN 2 WHEN rise >= 0.3 OR ratio >= 1.5 THEN 1 ELSE 0 END AS stage
FROM r
"""

_VASO_DRUG = "CASE " + " ".join(f"WHEN itemid IN ({_in((item, *C.VASOPRESSORS_CV[drug]))}) THEN '{drug}'"
                               for drug, item in C.VASOPRESSORS.items()) + " END"

VASOPRESSOR_COURSES_SQL = f"""
WITH st AS (SELECT DISTINCT o.icustay_id, o.hadm_id, o.earliestOnset AS t0
            FROM ({INFECTION_ONSET_SQL}) o JOIN icustays s ON o.icustay_id = s.icustay_id
            WHERE o.earliestOnset BETWEEN s.intime AND s.outtime),
kg AS (SELECT icustay_id, charttime, CASE WHEN itemid IN ({_in(C.WEIGHT_LB)}) THEN valuenum * {C.LB_TO_KG}
              WHEN itemid IN ({_in(C.WEIGHT_OZ)}) THEN valuenum * {C.OZ_TO_KG} ELSE valuenum END AS kg
       FROM chartevents WHERE itemid IN ({_in(C.WEIGHT_KG + C.WEIGHT_LB + C.WEIGHT_OZ)})
         AND (error IS NULL OR error = 0) AND valuenum <> 0),
echo AS ({ECHO_REPORTS_SQL}),
weights AS (SELECT icustay_id, coalesce(
    (SELECT avg(kg) FROM kg WHERE kg.icustay_id = st.icustay_id AND charttime BETWEEN t0 AND t0 + INTERVAL 24 HOUR),
    (SELECT avg(weight * {C.LB_TO_KG}) FROM echo
     WHERE echo.hadm_id = st.hadm_id AND charttime BETWEEN t0 AND t0 + INTERVAL 24 HOUR)) AS weight FROM st),
cv AS (SELECT icustay_id, itemid, {_VASO_DRUG} AS drug, charttime AS s,
              CASE WHEN stopped IN ('Stopped', 'D/C''d') THEN 0 ELSE rate END AS rate FROM inputevents_cv),
entries AS (SELECT icustay_id, drug, s, bool_or(rate > 0) AS runs,
                   max(CASE WHEN itemid IN ({_in(C.VASOPRESSORS_CV_PER_MINUTE)}) THEN rate / nullif(weight, 0)
                            ELSE rate END) FILTER (WHERE rate > 0) AS rate
            FROM cv JOIN weights USING (icustay_id) WHERE drug IS NOT NULL AND rate IS NOT NULL GROUP BY ALL),
charted AS (SELECT *, least(lead(s) OVER (PARTITION BY icustay_id, drug ORDER BY s), s + INTERVAL 4 HOUR) AS e
            FROM entries),
runs AS (SELECT icustay_id, drug, s, e, rate FROM charted WHERE runs
         UNION ALL SELECT icustay_id, {_VASO_DRUG}, starttime, endtime, rate FROM inputevents_mv
         WHERE statusdescription <> 'Rewritten' AND rate > 0 AND endtime > starttime AND {_VASO_DRUG} IS NOT NULL
           AND icustay_id IN (SELECT icustay_id FROM st)),
edges AS (SELECT icustay_id, drug, s AS t FROM runs UNION SELECT icustay_id, drug, e FROM runs),
spans AS (SELECT *, lead(t) OVER (PARTITION BY icustay_id, drug ORDER BY t) AS u FROM edges),
given AS (SELECT p.icustay_id, p.drug, t, u, max(rate) AS rate, date_sub('second', t, u) AS n
          FROM spans p JOIN runs r ON p.icustay_id = r.icustay_id AND p.drug = r.drug AND r.s <= t AND r.e > t GROUP BY ALL),
marked AS (SELECT *, CASE WHEN t = lag(u) OVER w THEN 0 ELSE 1 END AS fresh FROM given
           WINDOW w AS (PARTITION BY icustay_id, drug ORDER BY t)),
numbered AS (SELECT *, CAST(sum(fresh) OVER (PARTITION BY icustay_id, drug ORDER BY t) AS INTEGER) AS course FROM marked)
SELECT icustay_id, drug, course, min(t) AS starttime, max(u) AS endtime, sum(n) / 3600 AS hours, max(rate) AS rate_max,
       sum(rate * n) / sum(n) FILTER (WHERE rate IS NOT NULL) AS rate_mean
FROM numbered GROUP BY icustay_id, drug, course
"""

SEPTIC_SHOCK_ONSET_SQL = f"""
WITH c AS ({VASOPRESSOR_COURSES_SQL}),
st AS (SELECT DISTINCT o.icustay_id, o.subject_id, o.hadm_id, o.earliestOnset, s.outtime
       FROM ({INFECTION_ONSET_SQL}) o JOIN icustays s ON o.icustay_id = s.icustay_id
       WHERE o.earliestOnset BETWEEN s.intime AND s.outtime),
lab AS (SELECT st.icustay_id, charttime, max(valuenum) AS v
        FROM labevents l JOIN st ON l.subject_id = st.subject_id AND l.hadm_id = st.hadm_id
        WHERE itemid = 50813 AND valuenum > 0 AND valuenum <= 50 GROUP BY ALL),
moments AS (SELECT icustay_id, earliestOnset AS t FROM st UNION SELECT icustay_id, starttime FROM c
            UNION SELECT icustay_id, charttime FROM lab),
held AS (SELECT m.icustay_id, m.t, arg_max(lab.v, lab.charttime) AS lactate
         FROM moments m JOIN st ON m.icustay_id = st.icustay_id AND m.t BETWEEN earliestOnset AND outtime
         JOIN lab ON lab.icustay_id = m.icustay_id AND lab.charttime BETWEEN m.t - INTERVAL 24 HOUR AND m.t
         WHERE EXISTS (SELECT 1 FROM c WHERE c.icustay_id = m.icustay_id AND c.starttime <= m.t AND c.endtime > m.t)
         GROUP BY ALL),
shock AS (SELECT icustay_id, min(t) AS shock_time, arg_min(lactate, t) AS lactate FROM held WHERE lactate > 2 GROUP BY ALL)
SELECT st.icustay_id, earliestOnset, shock_time, date_sub('second', earliestOnset, shock_time) / 3600 AS hours_to_shock,
       lactate, (SELECT max(died) FROM ({DEMOGRAPHICS_SQL}) d WHERE d.icustay_id = st.icustay_id) AS died
FROM st LEFT JOIN shock ON st.icustay_id = shock.icustay_id
"""

# name of the plan -> statement of what it returns
BY_QUERY = {
    "lookahead_audit": LOOKAHEAD_AUDIT_SQL,
    "vasopressor_courses": VASOPRESSOR_COURSES_SQL,
    "septic_shock_onset": SEPTIC_SHOCK_ONSET_SQL,
    "patient_event_log": PATIENT_EVENT_LOG_SQL,
    "kidney_injury_stages": KIDNEY_INJURY_STAGES_SQL,
    "eligible_admissions": ELIGIBLE_ADMISSIONS_SQL,
    "antibiotic_events": ANTIBIOTIC_EVENTS_SQL,
    "infection_onset": INFECTION_ONSET_SQL,
    "cohort_grid": COHORT_GRID_SQL,
    "vitals_day1": VITALS_DAY1_SQL,
    "vitals_binned": VITALS_BINNED_SQL,
    "vitals_imputed": VITALS_IMPUTED_SQL,
    "stay_coverage": STAY_COVERAGE_SQL,
    "urine_output_day1": URINE_OUTPUT_DAY1_SQL,
    "weights_binned": WEIGHTS_BINNED_SQL,
    "vasopressor_rates_binned": VASOPRESSOR_RATES_BINNED_SQL,
    "fluid_dose_levels": FLUID_DOSE_LEVELS_SQL,
    "stay_bin_actions": STAY_BIN_ACTIONS_SQL,
    "demographics": DEMOGRAPHICS_SQL,
    "gas_latest_spo2": GAS_LATEST_SPO2_SQL,
    "heart_rate_histogram": HEART_RATE_HISTOGRAM_SQL,
    "item_value_profile": ITEM_VALUE_PROFILE_SQL,
    "late_chart_report": LATE_CHART_REPORT_SQL,
    "lab_scaler": LAB_SCALER_SQL,
    "stay_length_box_stats": STAY_LENGTH_BOX_STATS_SQL,
    "withdrawal_phrase_counts": WITHDRAWAL_PHRASE_COUNTS_SQL,
    "gap_exclusions": GAP_EXCLUSIONS_SQL,
    "labs_day1": LABS_DAY1_SQL,
    "labs_binned": LABS_BINNED_SQL,
    "dedupe_chartevents": DEDUPE_CHARTEVENTS_SQL,
    "infection_cohort": INFECTION_COHORT_SQL,
    "fewest_bins_stays": FEWEST_BINS_STAYS_SQL,
    "urine_output_binned": URINE_OUTPUT_BINNED_SQL,
    "urine_rank_quintiles": URINE_RANK_QUINTILES_SQL,
    "gcs_day1": GCS_DAY1_SQL,
    "gcs_binned": GCS_BINNED_SQL,
    "survival_by_episode": SURVIVAL_BY_EPISODE_SQL,
    "outcome_by_action": OUTCOME_BY_ACTION_SQL,
    "action_distribution": ACTION_DISTRIBUTION_SQL,
    "modal_action_by_outcome": MODAL_ACTION_BY_OUTCOME_SQL,
    "compare_source_profiles": COMPARE_SOURCE_PROFILES_SQL,
    "split_by_stay": SPLIT_BY_STAY_SQL,
    "stratified_split": STRATIFIED_SPLIT_SQL,
    "vasopressor_dose_quartiles": VASOPRESSOR_DOSE_QUARTILES_SQL,
    "echo_reports": ECHO_REPORTS_SQL,
    "check_constraints": CHECK_CONSTRAINTS_SQL,
}
